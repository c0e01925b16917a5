"""File access from Python workers, where the Hadoop FileSystem API is unavailable."""

from __future__ import annotations

from urllib.parse import quote

from pyarrow.fs import FileSystem

from stayscore.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path.

    Supports local, HDFS, S3, GCS and Azure paths.
    """
    scheme, _, path = qualified_path.partition(":")
    return FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}:{quote(path, '/:@')}")

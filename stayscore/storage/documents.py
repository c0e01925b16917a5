"""Read and write small text and JSON files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable
from datetime import datetime, timezone
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession


def _get_hadoop_fs_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path."""
    hadoop_path = _get_hadoop_fs_class(spark, "Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def path_segment(name: str) -> str:
    """Escape a data value as a single path segment, preventing path traversal."""
    escaped = quote(name, safe="")
    return escaped if escaped.strip(".") else "%" + escaped


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def get_utc_timestamp() -> str:
    """Return the current UTC time in the ISO 8601 format used in reports."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's entries, non-recursively."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_text(spark, path))


def write_text(
    spark: SparkSession, path: str, text: str | Iterable[str], replace: bool = False
) -> None:
    """Write text to a hidden temporary file and rename it, so readers never see a partial write.

    Large content can be passed as an iterable of chunks.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not replace and fs.exists(hadoop_path):
        raise FileExistsError(path)
    tmp_path = _get_hadoop_fs_class(spark, "Path")(
        hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(tmp_path, False)
    try:
        for chunk in [text] if isinstance(text, str) else text:
            stream.write(chunk.encode())
    finally:
        stream.close()
    if fs.rename(tmp_path, hadoop_path):
        return
    if not replace:
        raise FileExistsError(path)
    _rename_with_overwrite(spark, fs, tmp_path, hadoop_path)


def _rename_with_overwrite(spark: SparkSession, fs, src, dst) -> None:
    """Rename with ``OVERWRITE``, which is atomic on HDFS; a plain rename fails if ``dst`` exists."""
    rename_enum = _get_hadoop_fs_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _get_hadoop_fs_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    context.rename(src, dst, options)


def write_json(
    spark: SparkSession, path: str, document: Any, replace: bool = False
) -> None:
    """Serialize a document to JSON and write it with ``write_text``."""
    write_text(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n", replace
    )

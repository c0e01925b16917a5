"""Atomic output commits on non-transactional file systems.

A job writes to a new folder under its output root, then adds a versioned JSON commit record to
``_commits``. Readers use the latest commit, so an interrupted job never exposes partial output, a
rerun supersedes earlier output, and no existing file is overwritten or deleted. Each root supports
only one writer at a time.
"""

from __future__ import annotations

import bisect
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from stayscore.storage.documents import exists, list_names, read_json, write_json


class CommitLog:
    """Commit log for an output root. ``latest`` is the latest record, or empty if there is none."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = self._count_records()
        self.latest: dict = (
            read_json(spark, self._record(self.version)) if self.version else {}
        )

    @property
    def folders(self) -> list[str]:
        """Names of the data folders referenced by the latest commit."""
        return self.latest.get("folders", [])

    def new_folder_name(self) -> str:
        """Generate a unique data folder name for the next commit."""
        return f"v{self.version + 1:05d}-{uuid.uuid4().hex[:12]}"

    def commit(self, record: dict) -> None:
        """Append a commit record. Fails if another writer committed since this log was opened."""
        write_json(self.spark, self._record(self.version + 1), record)
        self.version += 1
        self.latest = record

    def _record(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _count_records(self) -> int:
        """Count commits by binary search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._record(version))

        upper = 1
        while not is_missing(upper):
            upper *= 2
        return (
            bisect.bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_missing)
            - 1
        )


@contextmanager
def publish(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a new folder path and commit it as the root's current output if the block succeeds."""
    log = CommitLog(spark, root)
    folder_name = log.new_folder_name()
    yield f"{log.root}/{folder_name}"
    log.commit({"folders": [folder_name]})


def get_published_folder(spark: SparkSession, root: str) -> str | None:
    """Return the root's current output folder, or None if nothing has been committed."""
    log = CommitLog(spark, root)
    return f"{log.root}/{log.folders[0]}" if log.folders else None


def list_superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """List data folders that new readers will not use and that the root's owner may delete."""
    log = CommitLog(spark, root)
    matches = (
        re.fullmatch(r"v(\d+)-\w+", name) for name in list_names(spark, log.root)
    )
    candidates = {
        match[0] for match in matches if match and int(match[1]) <= log.version
    }
    return [f"{log.root}/{name}" for name in sorted(candidates - set(log.folders))]


def resolve_current_folder(spark: SparkSession, path: str) -> str:
    """Return the current output folder if the path is an output root, otherwise the path itself."""
    return get_published_folder(spark, path) or path.rstrip("/")

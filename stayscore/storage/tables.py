"""Parquet tables updated incrementally through atomic commits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayscore.storage.commits import CommitLog
from stayscore.storage.documents import get_folder_size


class StoredTable:
    """A table made up of Parquet folders and the writing job's progress metadata.

    ``progress`` is committed atomically with the data, so a restarted job can skip exactly the
    batches that were already committed.

    With ``combine``, the table has one row per key and ``add`` performs an upsert. The function
    must reduce rows to one per key, with the same result for any ordering or grouping. Batches are
    stored alongside existing data and merged on read, so the cost of an update scales with the
    batch size rather than the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_folders: int = 16,
    ) -> None:
        self._log = CommitLog(spark, root)
        self._combine = combine
        self._max_folders = max_folders

    @property
    def exists(self) -> bool:
        """Whether anything has been committed."""
        return bool(self._log.latest)

    @property
    def progress(self) -> dict:
        """Progress metadata merged across all commits, with later values taking precedence."""
        return self._log.latest.get("progress", {})

    @property
    def is_folded(self) -> bool:
        """Whether the table has at most one data folder and so needs no merge on read."""
        return len(self._log.folders) <= 1

    def read(self, as_stored: bool = False) -> DataFrame:
        """Read the committed rows. With ``as_stored``, the caller must merge the batches."""
        if not self.exists:
            raise FileNotFoundError(f"There is no table at {self._log.root}")
        stored_df = self._read(self._log.folders)
        return stored_df if as_stored or self.is_folded else self._combine(stored_df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's contents with ``df``."""
        self._commit(self._combine(df), [], {})

    def add(
        self, df: DataFrame, progress: dict | None = None, folded: bool = False
    ) -> None:
        """Append or upsert a batch. Set ``folded`` if it already has one row per key.

        Once the table reaches ``max_folders``, the newest folders are compacted with the batch.
        """
        batch_df = df if folded else self._combine(df)
        retained_folders = self._settled_folders()
        if folders_to_compact := self._log.folders[len(retained_folders) :]:
            batch_df = self._combine(
                batch_df.unionByName(self._read(folders_to_compact))
            )
        self._commit(batch_df, retained_folders, progress or {})

    def _settled_folders(self) -> list[str]:
        """Return the folders to exclude from compaction (all of them below ``max_folders``).

        Older folders much larger than all newer ones combined are kept to limit write amplification.
        """
        folders = self._log.folders
        if len(folders) < self._max_folders:
            return folders
        sizes = [
            get_folder_size(self._log.spark, f"{self._log.root}/{name}")
            for name in folders
        ]
        cutoffs = (
            n for n in range(1, len(sizes) - 1) if sizes[n - 1] > 2 * sum(sizes[n:])
        )
        return folders[: max(cutoffs, default=0)]

    def _read(self, folders: list[str]) -> DataFrame:
        reader = self._log.spark.read.schema(
            StructType.fromJson(self._log.latest["schema"])
        )
        return reader.parquet(*(f"{self._log.root}/{name}" for name in folders))

    def _commit(
        self, df: DataFrame, retained_folders: list[str], progress: dict
    ) -> None:
        folder_name = self._log.new_folder_name()
        df.write.parquet(f"{self._log.root}/{folder_name}")
        self._log.commit(
            {
                "folders": [*retained_folders, folder_name],
                "schema": df.schema.jsonValue(),
                "progress": self.progress | progress,
            }
        )

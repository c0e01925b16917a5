"""Exactly-once stream processing through event deduplication and idempotent batch commits.

Events can arrive arbitrarily late, so there is no watermark. Seen IDs are kept on disk in RocksDB,
at a few bytes each. Aggregates are stored in the output tables, not in the state store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stayscore.runtime.sizing import is_local_mode, get_task_count
from stayscore.runtime.tasks import register_pickle_by_value
from stayscore.storage.scratch import scratch_scope
from stayscore.storage.tables import StoredTable

register_pickle_by_value(__name__)

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def deduplicate_events(events_df: DataFrame, event_id: str) -> DataFrame:
    """Deduplicate events by ID, no matter how late the duplicates arrive.

    Streaming deduplication shuffles every row, so each Arrow batch is first deduplicated map-side.
    This prevents a heavily duplicated event from causing skew in the task that handles its ID.
    """
    df = events_df.mapInArrow(
        partial(_drop_local_duplicates, event_id=event_id), events_df.schema
    )
    return df.dropDuplicates([event_id])


def _drop_local_duplicates(
    batches: Iterator[pa.RecordBatch], event_id: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, indices = np.unique(
            batch[event_id].to_numpy(zero_copy_only=False), return_index=True
        )
        yield batch.take(indices)


def add_batch(table: StoredTable, batch_df: DataFrame, batch_id: int) -> bool:
    """Write a micro-batch unless it is already committed, and return whether it was written."""
    if table.progress.get("batch_id", -1) >= batch_id:
        return False
    table.add(batch_df, {"batch_id": batch_id})
    return True


def create_empty_batch(events_df: DataFrame) -> DataFrame:
    """Create an empty batch, used to derive the output schema before any data has arrived."""
    return events_df.sparkSession.createDataFrame([], events_df.schema)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job with a root path for its checkpoint and tables, and a trigger interval.

    Without an ``interval`` such as ``"1 minute"``, the job processes all available data and stops.
    """

    root: str
    interval: str | None = None

    def run(self, spark: SparkSession, writer: DataStreamWriter) -> None:
        """Start the streaming query from its checkpoint and wait for it to terminate."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _apply_stream_defaults(spark):
            query = writer.trigger(**trigger).start(
                checkpointLocation=f"{self.root}/checkpoint"
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def maintain(
        self,
        table_name: str,
        events_df: DataFrame,
        changes: Callable[[DataFrame], DataFrame],
        combine: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Upsert each micro-batch's ``changes`` into a keyed table and return its contents."""
        spark = events_df.sparkSession
        table_path = f"{self.root}/{table_name}"

        @scratch_scope()
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table = StoredTable(batch_df.sparkSession, table_path, combine)
            if not add_batch(table, changes(batch_df), batch_id):
                # A replayed batch must still be evaluated so that the state store records its IDs.
                batch_df.write.format("noop").mode("append").save()

        self.run(spark, events_df.writeStream.foreachBatch(upsert_batch))
        result = StoredTable(spark, table_path, combine)
        return (
            result.read()
            if result.exists
            else combine(changes(create_empty_batch(events_df)))
        )


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup."""
    # The state partition count is fixed after the first run, and only a cluster can scale out.
    cores = spark.sparkContext.defaultParallelism
    num_partitions = cores if is_local_mode(spark) else get_task_count(spark)
    defaults = {
        f"{_STATE_STORE}.providerClass": _ROCKSDB,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)

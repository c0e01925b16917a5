"""Incremental aggregates that count each event exactly once, regardless of batching or order."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayscore.functions.sql import literal, is_in
from stayscore.runtime.frames import aggregate
from stayscore.storage.scratch import materialize, scratch_scope
from stayscore.storage.tables import StoredTable


@dataclass(frozen=True)
class PeriodSpec:
    """Groups events into periods of one ``unit`` (week or month).

    The ``time`` column must be non-null and identical across duplicates of an event.
    """

    event_id: str
    time: str
    unit: str

    @property
    def start(self) -> str:
        """SQL expression for the start date of an event's period."""
        return f"trunc(to_date({self.time}), {literal(self.unit)})"

    def fingerprints(self, events_df: DataFrame) -> dict[date, str]:
        """Return a checksum of event IDs per period start, reading only the ID and time columns."""
        checksum = f"concat(count(*), ':', sum(CAST(xxhash64({self.event_id}) AS DECIMAL(28))))"
        return dict(aggregate(events_df, [self.start], checksum).collect())

    def within(self, column: str, start_dates: Iterable[date]) -> str:
        """Build a timestamp range predicate for the periods, enabling file and row group skipping."""
        bounds = (f"TIMESTAMP_NTZ'{start}'" for start in start_dates)
        ranges = (
            f"({column} >= {ts} AND {column} < {ts} + INTERVAL 1 {self.unit})"
            for ts in bounds
        )
        return " OR ".join(ranges) or "FALSE"


class LedgerTable:
    """A keyed aggregate table that commits processed event IDs atomically with its totals.

    Input can be the full event log or any subset. Periods whose ID checksum is unchanged since
    their last load are skipped. Events in other periods are deduplicated against the stored IDs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        periods: PeriodSpec,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._periods = periods
        self._combine = combine
        self._table = StoredTable(spark, root, self._combine_stored)

    def read(self) -> DataFrame:
        """Return the aggregated totals."""
        totals_df = _select_totals(self._table.read(as_stored=True))
        return totals_df if self._table.is_folded else self._combine(totals_df)

    def unseen(self, events_df: DataFrame, start_dates: list[date]) -> DataFrame:
        """Return the distinct events in the given periods that have not been processed yet."""
        periods = self._periods
        incoming_df = events_df.filter(
            periods.within(periods.time, start_dates)
        ).distinct()
        if not self._table.exists:
            return incoming_df
        processed_df = self._table.read().filter(
            periods.within("_event_time", start_dates)
        )
        processed_ids_df = processed_df.selectExpr(f"_event_id AS {periods.event_id}")
        return incoming_df.join(processed_ids_df, periods.event_id, "left_anti")

    @scratch_scope()
    def absorb(
        self,
        events_df: DataFrame,
        compute_updates: Callable[[DataFrame], DataFrame],
        period_by_period: bool = False,
    ) -> list[date]:
        """Atomically merge updates from new events and return the processed periods' start dates."""
        periods = self._periods
        checksums = periods.fingerprints(events_df)
        pending = sorted(
            d for d in checksums if checksums[d] != self._table.progress.get(str(d))
        )
        if self._table.exists and not pending:
            return []
        sorted_df = self.unseen(events_df, pending).sortWithinPartitions(periods.time)
        # Spark can skip Parquet pages with a DATE predicate, but not with a TIMESTAMP_NTZ one.
        new_events_df = materialize(
            sorted_df.selectExpr("*", f"{periods.start} AS _period")
        )
        for start_dates in (
            [[d] for d in pending] if period_by_period and pending else [pending]
        ):
            batch_df = new_events_df.filter(is_in("_period", start_dates)).drop(
                "_period"
            )
            ids_df = batch_df.select(periods.event_id, periods.time).toDF(
                "_event_id", "_event_time"
            )
            updates_df = self._combine_totals(compute_updates(batch_df), ids_df)
            self._table.add(
                updates_df, {str(d): checksums[d] for d in start_dates}, folded=True
            )
        return pending

    def _combine_totals(self, totals_df: DataFrame, ids_df: DataFrame) -> DataFrame:
        return self._combine(totals_df).unionByName(ids_df, allowMissingColumns=True)

    def _combine_stored(self, df: DataFrame) -> DataFrame:
        ids_df = df.filter("_event_time IS NOT NULL").select("_event_id", "_event_time")
        return self._combine_totals(_select_totals(df), ids_df)


def _select_totals(df: DataFrame) -> DataFrame:
    # The time filter alone is correct, but only the ID filter lets the scan skip event ID files.
    return df.filter("_event_time IS NULL AND _event_id IS NULL").drop(
        "_event_id", "_event_time"
    )

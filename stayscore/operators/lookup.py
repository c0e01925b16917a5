"""Lookup joins that choose a broadcast or salted join from the lookup table's measured size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from stayscore.functions.sql import quote
from stayscore.runtime.frames import aggregate
from stayscore.runtime.sizing import is_small, get_size_limit, get_task_count
from stayscore.storage.scratch import materialize


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table that records whether it is small enough to broadcast."""

    table: DataFrame
    broadcastable: bool
    local_records: list[dict] | None = None

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        """Materialize a DataFrame as a lookup table and measure its size.

        The data is written to the shared scratch directory unless its input fits in a single task,
        so an expensive table is never computed twice.
        """
        spark = df.sparkSession
        max_rows = get_size_limit(spark, "localRows")
        max_bytes = get_size_limit(spark, "broadcastBytes")
        is_small_input = is_small(df)
        source_df = df if is_small_input else materialize(df)
        # Fetch one row past the limit to detect whether the sample contains the whole table.
        sample = source_df.limit(max_rows + 1).toArrow()
        if sample.num_rows <= max_rows and sample.nbytes <= max_bytes:
            return cls(
                spark.createDataFrame(sample, source_df.schema),
                True,
                sample.to_pylist(),
            )
        materialized_df = materialize(df) if is_small_input else source_df
        size_bytes = materialized_df.selectExpr(
            "sum(octet_length(to_json(struct(*))))"
        ).first()[0]
        return cls(materialized_df, (size_bytes or 0) <= max_bytes)

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return (
            self.table.isEmpty()
            if self.local_records is None
            else not self.local_records
        )

    def __iter__(self) -> Iterator[dict]:
        """Iterate over the rows as dictionaries, fetching large tables one partition at a time."""
        if self.local_records is not None:
            return iter(self.local_records)
        return (row.asDict(recursive=True) for row in self.table.toLocalIterator())

    def join_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        condition: str = "TRUE",
    ) -> DataFrame:
        """Join ``df`` to this table on null-safe key equality and an additional condition.

        Above the broadcast threshold, hot keys are salted by source partition ID, which also
        spreads exact duplicates. Only the lookup rows for hot keys are replicated.
        """
        if self.broadcastable or df.isStreaming:
            lookup_df = broadcast(self.table) if self.broadcastable else self.table
            return self._join(df, lookup_df, on, how, condition)
        join_keys = list(map(quote, on))
        num_tasks = get_task_count(df.sparkSession)
        key_counts_df = materialize(aggregate(df, join_keys, "count(*) AS _rows"))
        skew_threshold = (key_counts_df.selectExpr("sum(_rows)").first()[0] or 0) // (
            2 * num_tasks
        )
        # Fewer than 2 * num_tasks keys can exceed the threshold. Salt buckets scale with a key's
        # row count, so all hot keys together need fewer than 10 * num_tasks replicas.
        num_salts_expr = (
            f"int(least(ceil(4 * _rows / {skew_threshold + 1}), {num_tasks})) AS _salts"
        )
        hot_keys_df = broadcast(
            key_counts_df.filter(f"_rows > {skew_threshold}").selectExpr(
                *join_keys, num_salts_expr
            )
        )

        def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
            joined_df = self._join(input_df, hot_keys_df, on, "left", "TRUE")
            return joined_df.selectExpr("* EXCEPT (_salts)", f"{salt_expr} AS _salt")

        salted_df = add_salt(df, "spark_partition_id() % coalesce(_salts, 1)")
        replicated_df = add_salt(
            self.table, "explode(sequence(0, coalesce(_salts, 1) - 1))"
        )
        return self._join(
            salted_df, replicated_df, [*on, "_salt"], how, condition
        ).drop("_salt")

    def _join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: Sequence[str],
        how: str,
        condition: str,
    ) -> DataFrame:
        aliases = {key: f"_side_key{i}" for i, key in enumerate(on)}
        key_conditions = [
            f"{quote(key)} {self._equality(key)} {alias}"
            for key, alias in aliases.items()
        ]
        predicate = expr(" AND ".join([*key_conditions, f"({condition})"]))
        return df.join(lookup_df.withColumnsRenamed(aliases), predicate, how).drop(
            *aliases.values()
        )

    def _equality(self, key: str) -> str:
        """Return ``<=>``, or the cheaper ``=`` if the lookup key is known to have no nulls."""
        is_local = self.local_records is not None
        return (
            "="
            if is_local and all(record[key] is not None for record in self)
            else "<=>"
        )

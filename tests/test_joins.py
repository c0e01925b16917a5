"""Tests for the two joins that handle skewed keys: the as-of join and the lookup join."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from stayscore.operators.as_of import join_as_of
from stayscore.operators.lookup import LookupTable
from stayscore.runtime.frames import create_local_dataframe


@pytest.mark.parametrize(
    ("small_bytes", "time_type"),
    [(1 << 30, "timestamp_ntz"), (0, "timestamp_ntz"), (0, "timestamp")],
)
def test_as_of_join_matches_latest_fact_at_or_before_event(
    spark, limits, small_bytes, time_type
):
    rng = random.Random(12)

    def generate_rows(count: int, days: list[int]) -> list[tuple]:
        keys = rng.choices(
            ["hot", None, *map(str, range(60))], [60, 30] + [1] * 60, k=count
        )
        offsets = [
            timedelta(rng.choice(days), microseconds=rng.randrange(3)) for _ in keys
        ]
        return [(n, keys[n], datetime(2025, 3, 1) + offsets[n]) for n in range(count)]

    events = generate_rows(900, list(range(40)))
    facts = generate_rows(300, [3, 4, 5, 30, 31])
    expected = {
        event_id: max(
            (
                (fact_ts, fact_id)
                for fact_id, fact_key, fact_ts in facts
                if key and fact_key == key and fact_ts <= event_ts
            ),
            default=(None, None),
        )[1]
        for event_id, key, event_ts in events
    }
    left_df = create_local_dataframe(
        spark, events, f"event int, key string, seen {time_type}"
    )
    right_df = create_local_dataframe(
        spark, facts + facts[:50], f"fact int, key string, made {time_type}"
    )
    with limits(smallInputBytes=small_bytes):
        joined_df = join_as_of(left_df, right_df, "key", "seen", "made", "fact")
    assert sorted(joined_df.select("event", "match.fact").collect()) == sorted(
        expected.items()
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"localRows": 0}, {"broadcastBytes": 0}],
    ids=["local", "stored", "salted"],
)
def test_lookup_join_returns_same_rows_for_every_strategy(spark, limits, sizes):
    df = spark.range(300).selectExpr("id", "IF(id < 200, 0, nullif(id % 4, 3)) AS key")
    entries = [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (9, "e")]
    with limits(**sizes):
        lookup = LookupTable.of(
            create_local_dataframe(spark, entries, "key bigint, word string")
        )
    expected = [
        (row_id, key, word)
        for row_id, key in df.collect()
        for word in [word for lookup_key, word in entries if lookup_key == key]
        or [None]
    ]
    assert lookup.broadcastable == ("broadcastBytes" not in sizes)
    assert sorted(lookup.join_to(df, ["key"], "left").collect()) == expected


def test_salted_join_spreads_duplicate_hot_key_rows_across_partitions(spark, limits):
    duplicates_df = spark.range(0, 4_000, numPartitions=4).selectExpr(
        "id DIV 4000 AS key"
    )
    with limits(broadcastBytes=0):
        lookup = LookupTable.of(create_local_dataframe(spark, [(0,)], "key bigint"))
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        partition_ids_df = lookup.join_to(
            duplicates_df, ["key"], "left_semi"
        ).selectExpr("spark_partition_id()")
        partition_sizes = Counter(partition_ids_df.collect())
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert partition_sizes.total() == 4_000 and len(partition_sizes) > 1

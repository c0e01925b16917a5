"""Test deduplication of redelivered requests with many categorical columns."""

import itertools
from datetime import date, datetime

import pytest

from stayscore.layout import CATEGORICAL
from stayscore.operators import drift
from stayscore.queries.catalog import discover_queries
from stayscore.runtime.frames import compact_distinct, create_local_dataframe
from stayscore.sources.tables import read_table
from tests.measuring import collect_operator_metrics

# Synthetic test data: strings that resemble separators or hex, and invalid UTF-8 bytes.
_TEXTS = [
    None,
    *(b"", b"a", b"61", b"a\x1f", b"\x1fa", b"\x1f", b"1F", b"\0", b"00", b"a,\n"),
    *(text.encode() for text in ("\xe9", "é", "�", "\U0001f4de")),
    *(b"\xff", b"\xe2\x1f", b"\xe2\x82", b"\xac", b"\xed\xa0\x80"),
]


def test_compact_distinct_preserves_string_bytes(spark):
    expected = set(itertools.product(_TEXTS, [1, None], _TEXTS, _TEXTS))
    binary_df = create_local_dataframe(
        spark, [*expected] * 2, "a binary, id int, b binary, c binary"
    )
    df = binary_df.selectExpr(
        "string(a) AS a", "id", "string(b) AS `b.x`", "string(c) AS c"
    )
    distinct_df = compact_distinct(df.repartition(2), ["c", "a", "b.x"])
    assert distinct_df.dtypes == df.dtypes
    actual = distinct_df.selectExpr(
        "binary(a)", "id", "binary(`b.x`)", "binary(c)"
    ).collect()
    assert len(actual) == len(expected) and set(map(tuple, actual)) == expected


@pytest.mark.parametrize("text", [[], ["plan"]])
def test_compact_distinct_with_few_columns_or_no_rows(spark, text):
    df = create_local_dataframe(spark, [("",), ("",), (None,), (None,)], "plan string")
    assert sorted(compact_distinct(df, text).collect(), key=str) == [("",), (None,)]
    assert compact_distinct(df.filter("FALSE"), text).isEmpty()


def test_hot_key_is_deduplicated_before_shuffle(spark):
    df = spark.range(9_000, numPartitions=3).selectExpr(
        "id % 1 AS id", "string(id % 1) AS plan"
    )
    assert collect_operator_metrics(
        compact_distinct(df, ["plan"]), "Exchange", "shuffleRecordsWritten"
    ) == [3]


@pytest.mark.parametrize("name", ["category_drift", "impute_most_frequent"])
def test_query_shuffles_fewer_bytes_than_plain_distinct(spark, larger_warehouse, name):
    def get_shuffle_bytes(df) -> int:
        return sum(collect_operator_metrics(df, "Exchange", "shuffleBytesWritten"))

    requests_df = read_table(spark, larger_warehouse, "score_requests")
    baseline_df = requests_df.select("request_id", *CATEGORICAL).distinct()
    assert (
        0
        < get_shuffle_bytes(discover_queries()[name](spark, larger_warehouse))
        < 0.7 * get_shuffle_bytes(baseline_df)
    )


def test_drift_distinguishes_null_from_empty_and_drops_only_duplicates(spark):
    monday = datetime(2025, 3, 3)
    tuesday = datetime(2025, 3, 4)
    # Synthetic test data, including the control characters.
    requests = [
        (1, monday, "a\x1fb"),
        (1, monday, " a\x1fb"),
        (1, tuesday, "a\x1fb"),
        (2, monday, None),
        (2, monday, " "),
        (None, monday, "\0"),
        (None, monday, "\0"),
        (3, None, "a\x1fb"),
    ]
    requests_df = create_local_dataframe(
        spark, requests, "request_id int, requested_at timestamp_ntz, plan string"
    )
    train_df = create_local_dataframe(spark, [("a\x1fb",)], "plan string")
    baseline = drift.category_baseline(train_df, ["plan"])
    [weekly_drift] = drift.category_drift(requests_df, ["plan"], baseline).collect()
    assert weekly_drift[:6] == (date(2025, 3, 3), "plan", 5, 1, 2, pytest.approx(0.6))


def test_imputation_distinguishes_null_from_empty_and_drops_only_duplicates(
    spark, tmp_path
):
    # Synthetic test data, including the control characters.
    requests = [
        (1, None),
        (1, None),
        (1, "a"),
        (2, " "),
        (3, "b\x1f"),
        (3, " b\x1f"),
        (None, "\0"),
    ]
    tables = {
        "subscribers": create_local_dataframe(spark, [("a",)], "town string"),
        "score_requests": create_local_dataframe(
            spark, requests, "request_id bigint, town string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    imputed = discover_queries()["impute_most_frequent"](spark, str(tmp_path)).collect()
    assert sorted(
        ((row.request_id, row.town, row.n_missing) for row in imputed), key=str
    ) == [
        (1, "a", 14),
        (1, "a", 15),
        (2, "", 14),
        (3, "b\x1f", 14),
        (None, "\0", 14),
    ]
    assert {row[name] for row in imputed for name in CATEGORICAL if name != "town"} == {
        None
    }

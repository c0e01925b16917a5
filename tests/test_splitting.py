import itertools
from collections import Counter, defaultdict

import pytest

from stayscore.operators import splitting
from stayscore.operators.splitting import SplitSettings
from stayscore.queries import features, profiling
from stayscore.runtime.frames import create_local_dataframe
from tests import brute_force
from tests.comparing import assert_same_rows, records


def _rows(spark, n_neg: int, n_pos: int):
    return spark.range(n_neg + n_pos).selectExpr(
        "id", f"bigint(id >= {n_neg}) AS label"
    )


def test_split_has_exact_sizes_and_is_independent_of_partitioning(spark):
    df = _rows(spark, 5_174, 1_869)
    split = splitting.stratified_split(df, ["id"])
    actual = records(split.rows)
    counts = [split.label_counts(name) for name in ("train", "val", "test")]
    assert counts == [(3_622, 1_308), (517, 187), (1_035, 374)]
    assert Counter((row["split_name"], row["label"]) for row in actual) == split.sizes
    assert (
        650
        < sum(row["split_name"] == "train" for row in actual if row["id"] < 1_000)
        < 750
    )
    assert_same_rows(splitting.stratified_split(df.repartition(7), ["id"]).rows, actual)
    assert (
        records(splitting.stratified_split(df, ["id"], SplitSettings(seed=1)).rows)
        != actual
    )


def test_split_with_single_positive_warns_and_preserves_sizes(spark, caplog):
    actual = records(splitting.stratified_split(_rows(spark, 9, 1), ["id"]).rows)
    assert Counter(row["split_name"] for row in actual) == {
        "train": 6,
        "val": 1,
        "test": 3,
    }
    assert "stratify" in caplog.text


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [((0.25, 0), {"train": 30, "test": 10}), ((0, 0), {"train": 40})],
)
def test_allows_empty_splits(spark, sizes, expected):
    split = splitting.stratified_split(
        _rows(spark, 28, 12), ["id"], SplitSettings(*sizes)
    )
    assert Counter(row.split_name for row in split.rows.collect()) == expected


@pytest.mark.parametrize("sizes", [(-0.1, 0.1), (0.5, 0.5), (float("nan"), 0.1)])
def test_rejects_invalid_split_sizes(sizes):
    with pytest.raises(ValueError):
        SplitSettings(*sizes)


def _assert_segments(rows: list[dict], *segment_cols: str) -> None:
    segments = defaultdict(list)
    for row in rows:
        segments[tuple(row[name] for name in segment_cols)].append(row)
    for segment in segments.values():
        brute_force.assert_split_sizes(segment)
        n_pos = sum(row["label"] for row in segment)
        _, n_train_neg = brute_force.expected_split_counts(
            (len(segment) - n_pos, n_pos), 0.2 + 0.1
        )
        metadata = {(row["segment_rows"], row["stratified"]) for row in segment}
        assert metadata == {(len(segment), n_train_neg is not None)}


def test_small_segments_have_expected_sizes_and_stratification(spark, caplog):
    rows = [
        (f"{n_neg}/{n_pos}" if n_neg else None, n_pos, label)
        for n_neg, n_pos in itertools.product(range(14), repeat=2)
        for label in [0] * n_neg + [1] * n_pos
    ]
    keyed_rows = [(key, *row) for key, row in enumerate(rows)]
    df = create_local_dataframe(
        spark, keyed_rows, "id int, a string, b int, label bigint"
    )
    _assert_segments(
        records(splitting.split_by_segment(df, ["id"], ["a", "b"])), "a", "b"
    )
    assert "segments are too small" in caplog.text


def test_unstratified_fallback_assigns_single_positive_without_bias(spark):
    df = spark.range(10_000).selectExpr(
        "id", "id DIV 10 AS s", "bigint(id % 10 = 0) AS label"
    )
    positives = (
        splitting.split_by_segment(df, ["id"], ["s"]).filter("label = 1").collect()
    )
    expected = {"train": 600, "val": 100, "test": 300}
    assert Counter(row.split_name for row in positives) == pytest.approx(
        expected, abs=50
    )


def test_customer_split_queries_return_expected_sizes(spark, awkward_warehouse):
    rows = records(features.stratified_split(spark, awkward_warehouse))
    customers = brute_force.table(awkward_warehouse, "subscribers")
    labels = [(row["row_id"], brute_force.label(row["churn"])) for row in customers]
    valid_labels = sorted(pair for pair in labels if pair[1] is not None)
    assert sorted((row["row_id"], row["label"]) for row in rows) == valid_labels
    brute_force.assert_split_sizes(rows)
    report = features.split_report(spark, awkward_warehouse).collect()
    sizes = Counter((row["split_name"], row["label"]) for row in rows)
    assert {(row.split_name, row.label): row.n_rows for row in report} == sizes
    segment_rows = records(features.split_by_segment(spark, awkward_warehouse))
    _assert_segments(segment_rows, "town", "plan_name")


def test_sample_is_deterministic_and_returns_raw_rows(
    spark, warehouse, awkward_warehouse
):
    sample = records(profiling.sample_rows(spark, warehouse))
    assert [row.pop("draw_no") for row in sample] == [1, 2, 3, 4, 5]
    ids = [row["row_id"] for row in sample]
    expected = [
        row
        for row in brute_force.table(warehouse, "subscribers")
        if row["row_id"] in ids
    ]
    assert_same_rows(sample, expected)
    assert [
        row.row_id for row in profiling.sample_rows(spark, awkward_warehouse).collect()
    ] == ids
    assert [
        row.row_id for row in profiling.sample_rows(spark, warehouse, seed=1).collect()
    ] != ids

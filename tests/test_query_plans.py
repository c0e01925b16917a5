"""Tests for physical plan properties that determine query performance on large tables."""

import re

import pytest

from stayscore.operators.splitting import stratified_split
from stayscore.queries.catalog import discover_queries
from stayscore.queries.inputs import load_scored_requests
from stayscore.sources.csv_records import read_blocks
from stayscore.sources.tables import read_table

# The JVM interprets methods above this size instead of JIT-compiling them.
_MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture
def explain(spark, capsys):
    """Yield a function that returns a DataFrame's query plan as text, with AQE disabled."""

    def get_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield get_plan
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_scoring_prunes_columns_and_avoids_shuffles_and_python_udfs(
    spark, warehouse, explain
):
    plan = explain(load_scored_requests(spark, warehouse).select("request_id", "proba"))
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"\bExchange|Python|Arrow|agent_note|town", plan)


def test_salted_scoring_prunes_columns(spark, warehouse, limits, explain):
    with limits(localRows=0, broadcastBytes=0):
        plan = explain(
            load_scored_requests(spark, warehouse).select("request_id", "proba"),
            "formatted",
        )
    assert "_salt" in plan and not re.search("agent_note|town", plan)


def test_csv_bodies_are_scanned_once(spark, warehouse, at_scale, explain):
    plan = explain(read_blocks(read_table(spark, warehouse, "raw_files")), "formatted")
    assert len(re.findall("ReadSchema: .*body", plan)) == 1
    assert "MapInArrow" not in explain(
        discover_queries()["read_raw_files"](spark, warehouse)
    )


def test_split_assignment_avoids_shuffle(spark, explain):
    df = spark.range(100).selectExpr("id", "id % 2 AS label")
    assert "Exchange" not in explain(stratified_split(df, ["id"]).rows)


def test_filters_are_pushed_down_to_scan(spark, warehouse, explain):
    plan = explain(discover_queries()["class_weights"](spark, warehouse), "formatted")
    assert "EqualTo(split_name,train)" in plan
    assert (
        "ReadSchema: struct<model_group:string,split_name:string,label:double>" in plan
    )


@pytest.mark.parametrize("name", ["churn_rate_by_category", "retention_list"])
def test_top_n_limit_is_applied_before_shuffle(spark, warehouse, explain, name):
    assert re.search(
        "WindowGroupLimit .* Partial",
        explain(discover_queries()[name](spark, warehouse)),
    )


def test_ranking_windows_are_partitioned_by_slice_for_large_runs(
    spark, warehouse, at_scale, explain
):
    plan = explain(discover_queries()["roc_curve"](spark, warehouse))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_slice" in window for window in windows)
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    [
        "clean_subscribers",
        "fit_transform_splits",
        "retention_list",
        "compare_pending_version",
        "category_drift",
        "impute_most_frequent",
    ],
)
def test_codegen_methods_are_below_jit_size_limit(spark, warehouse, explain, name):
    code = explain(discover_queries()[name](spark, warehouse), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < _MAX_COMPILED_METHOD_BYTES
    )

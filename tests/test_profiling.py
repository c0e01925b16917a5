import math

import numpy as np
import pandas as pd
import pytest

from stayscore.layout import CATEGORICAL
from stayscore.operators import association
from stayscore.operators.correlation import correlation_matrix
from stayscore.operators.profiling import Outliers, find_outliers, histograms
from stayscore.operators.quantiles import describe
from stayscore.queries import profiling
from stayscore.queries.inputs_sql import CUSTOMERS_CTES
from stayscore.runtime.frames import create_local_dataframe
from tests import brute_force
from tests.comparing import records, run_sql


def test_quantiles_are_exact_across_distributions(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "smooth": rng.normal(size=60_001),
            "tied": np.where(rng.random(60_001) < 0.4, 0.0, rng.normal(size=60_001)),
            "crowded": np.append(1e9 + rng.random(60_000) ** 8, 1e9 + 1e5),
            "spread": np.exp(rng.uniform(-300, 300, size=60_001)),
        }
    )
    probs = [0.0, 0.1234, 0.3, 0.5, 0.99999, 1.0]
    actual = describe(spark.createDataFrame(pdf).repartition(5), list(pdf), probs)
    for name in pdf:
        assert actual[name].quantiles == pytest.approx(
            np.quantile(pdf[name], probs), rel=1e-15
        )


def test_find_outliers_handles_sparse_zero_iqr_infinite_and_all_null_columns(spark):
    columns = (
        [1, 2, 3, 10] + [None] * 4,
        [0] * 7 + [1],
        [1] * 4 + [math.inf] * 4,
        [None] * 8,
    )
    df = create_local_dataframe(
        spark, zip(*columns), "a double, b int, c double, d double"
    )
    assert find_outliers(df, df.columns) == {
        "a": Outliers(4, 1.75, 4.75, -2.75, 9.25, 1, 1),
        "b": Outliers(8, 0, 0, 0, 0, 1, 0),
        "c": Outliers(8, 1, None, None, None, 0, 0),
        "d": Outliers(0, None, None, None, None, 0, 0),
    }


def test_histograms_match_numpy_at_bin_edges(spark):
    values = [n / 10 for n in range(31)] + [0.1 * n for n in range(31)]
    df = create_local_dataframe(
        spark, [(value, None) for value in values], "x double, empty double"
    )
    actual = [row.n_values for row in histograms(df, df.columns).collect()]
    assert actual == np.histogram(values, bins=30)[0].tolist()


def test_correlation_handles_large_offsets_missing_values_and_pairwise_zero_variance(
    spark,
):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        rng.integers(0, 50, size=(400, 3)), columns=["a", "b", "c"], dtype=float
    )
    pdf["a"] += pdf["b"]
    pdf.loc[::3, "b"] = np.nan
    pdf["c"] = np.where(pdf["b"].isna(), pdf["c"], 0.1)
    expected = pdf.corr()
    pdf["a"] += 1e9
    df = spark.createDataFrame(pdf).repartition(3)
    actual = {
        (a, b): r for a, b, _, r in correlation_matrix(df, ["a", "b", "c"]).collect()
    }
    assert actual.pop(("b", "c")) is None
    assert actual == pytest.approx(
        {pair: expected.loc[pair] for pair in actual}, abs=1e-7
    )


def test_mutual_information_for_identical_and_independent_columns(spark):
    df = create_local_dataframe(
        spark,
        [(y, x, y) for x in "ab" for y in ("u", None)],
        "a string, b string, y string",
    )
    actual = association.mutual_information(df, ["b", "a"], "y").collect()
    assert list(map(tuple, actual)) == [
        ("a", 2, pytest.approx(math.log(2)), 1),
        ("b", 2, 0.0, 2),
    ]


def test_approx_distinct_counts_are_within_error_bound(spark, awkward_warehouse):
    requests = brute_force.table(awkward_warehouse, "score_requests")
    for row in records(profiling.approx_distinct_counts(spark, awkward_warehouse)):
        name = row["column_name"]
        values = [request[name] for request in requests if not pd.isna(request[name])]
        if name == "total_charges":
            values = [
                value for value in map(brute_force.number, values) if value is not None
            ]
        elif name in CATEGORICAL:
            values = [value.strip() for value in values]
        assert row["non_null"] == len(values)
        assert row["distinct_estimate"] == pytest.approx(len(set(values)), rel=0.05)


def test_approx_quartiles_are_within_rank_error(spark, larger_warehouse):
    sql = f"WITH {CUSTOMERS_CTES} SELECT column_name, x FROM customer_numbers WHERE isfinite(x)"
    values_by_column = (
        run_sql(larger_warehouse, sql).to_pandas().groupby("column_name").x
    )
    actual = profiling.approx_quartiles(spark, larger_warehouse).collect()
    assert len(actual) == 12
    for name, probability, n_values, estimate in actual:
        values = values_by_column.get_group(name)
        tolerance = 0.001 * n_values + 1
        assert n_values == len(values)
        assert (values < estimate).sum() - tolerance <= probability * n_values
        assert (values <= estimate).sum() + tolerance >= probability * n_values

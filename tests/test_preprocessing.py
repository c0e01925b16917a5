import numpy as np
import pytest

from stayscore.layout import CATEGORICAL, NUMERIC
from stayscore.operators.preprocessing import Preprocessing
from stayscore.queries import features
from stayscore.queries.inputs_sql import CUSTOMERS_CTES
from stayscore.runtime.frames import create_local_dataframe
from tests import brute_force
from tests.comparing import records, run_sql

_SCHEMA = (
    "id int, spread double, constant int, blank double, plan string, paper boolean"
)
_TRAIN = [
    (1, 1.0, 5, None, "b", True),
    (2, 2.0, 5, None, " b", True),
    (3, 3.0, 5, None, "a", False),
    (4, 10.0, 5, None, "a", None),
]


@pytest.mark.parametrize("inline", [256, 1], ids=["listed", "joined"])
def test_saved_preprocessing_imputes_scales_and_ignores_unseen_categories(
    spark, limits, tmp_path, inline
):
    train_df = create_local_dataframe(spark, _TRAIN, _SCHEMA)
    with limits(inlineCategories=inline):
        fitted = Preprocessing.fit(
            train_df, ["spread", "constant", "blank"], ["plan", "paper"]
        )
    fitted.save(spark, str(tmp_path))
    loaded = Preprocessing.load(spark, str(tmp_path))
    names = [row.feature_name for row in sorted(loaded.feature_table(spark).collect())]
    assert names == [
        "constant",
        "spread",
        "paper_false",
        "paper_true",
        "plan_a",
        "plan_b",
    ]

    new_rows = [
        (5, None, None, 1.0, None, None),
        (6, float("inf"), 7, None, "z", False),
    ]
    scaled_median = 2.5 / np.std([1, 2, 3, 10])
    assert dict(
        loaded.transform(
            create_local_dataframe(spark, new_rows, _SCHEMA), ["id"]
        ).collect()
    ) == {
        5: pytest.approx([5, scaled_median, 0, 1, 1, 0]),
        6: pytest.approx([7, scaled_median, 1, 0, 0, 0]),
    }
    with pytest.raises(ValueError, match="spread, plan"):
        loaded.transform(train_df.drop("plan", "spread"), ["id"])


def test_holdout_rows_do_not_leak_into_fitted_statistics(spark, awkward_warehouse):
    rows = records(features.fit_transform_splits(spark, awkward_warehouse))
    cleaned = records(
        run_sql(awkward_warehouse, f"WITH {CUSTOMERS_CTES} FROM customers")
    )
    by_id = {row["row_id"]: row for row in cleaned}
    train = [by_id[row["row_id"]] for row in rows if row["split_name"] == "train"]
    encode = brute_force.encoder(train, NUMERIC, CATEGORICAL)
    expected = encode([by_id[row["row_id"]] for row in rows])
    np.testing.assert_allclose([row["features"] for row in rows], expected, rtol=1e-9)

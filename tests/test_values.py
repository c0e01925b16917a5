import math

import pytest

from stayscore.functions.metrics import rounded_ratio
from stayscore.functions.sql import double_array_literal, literal
from stayscore.functions.values import (
    json_field,
    json_number,
    parse_label,
    parse_number,
    strip,
)
from stayscore.operators.cleaning import find_invalid_labels, clean_table, labelled
from stayscore.runtime.frames import create_local_dataframe
from tests.comparing import records


def _apply(spark, build_expr, texts) -> dict:
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.selectExpr("text", build_expr("text")).collect())


def test_sql_literals_round_trip(spark):
    values = [
        "",
        "it's",
        "a\\nb",
        "${env:HOME}",
        "\0",
        "\U0001f600",
        -(2**63),
        5e-324,
        -math.inf,
        True,
    ]
    row = (
        spark.range(1)
        .selectExpr(
            *map(literal, values),
            double_array_literal([0.1, -1e300]),
            double_array_literal([]),
        )
        .first()
    )
    assert list(row) == [*values, [0.1, -1e300], []]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {
        "\t a\xa0": "a",
        "a b": "a b",
        "\u3000": "",
        "": "",
        "\xe9 ": "\xe9",
        None: None,
    }
    assert _apply(spark, strip, expected) == expected


def test_parse_number_accepts_only_decimals_and_infinities(spark):
    expected = {
        " 1.5 ": 1.5,
        "1e3": 1000,
        ".5": 0.5,
        "-INF": -math.inf,
        "+Infinity": math.inf,
    }
    expected |= dict.fromkeys(
        [" ", "", "1d", "1,000", "0x1p3", "NaN", "e5", ".", "\u0661", None]
    )
    assert _apply(spark, parse_number, expected) == expected


def test_parse_label_ignores_case_and_surrounding_whitespace(spark):
    expected = {
        "Yes": 1,
        " no": 0,
        "TRUE\xa0": 1,
        "0": 0,
        "1.0": None,
        "y": None,
        None: None,
    }
    assert _apply(spark, parse_label, expected) == expected


def test_json_number_requires_valid_json_and_numeric_value(spark):
    valid_json = '{"a": {"b": 1}}'
    expected = {valid_json: 1.0, '{"a": {"b": 0.25}}': 0.25, '{"a": {"b": 1e-7}}': 1e-7}
    # These malformed documents are synthetic test cases.
    malformed = [
        valid_json[:-1],
        valid_json + " x",
        valid_json + "]",
        valid_json + ", {}",
        "",
    ]
    expected |= dict.fromkeys(['{"a": {"b": "1"}}', "{}", *malformed])
    assert (
        _apply(spark, lambda text: json_number(json_field(text, "a.b")), expected)
        == expected
    )


def test_rounded_ratio_rounds_half_to_even(spark):
    ratios = [
        rounded_ratio(numerator, "2000", 3)
        for numerator in ("125", "1", "3", "7", "2000")
    ]
    assert list(spark.range(1).selectExpr(*ratios).first()) == [
        0.062,
        0.0,
        0.002,
        0.004,
        1.0,
    ]


def test_cleaning_drops_id_only_rows_and_is_idempotent(spark):
    rows = [
        (1, "a", None, None),
        (2, "b", " ", None),
        (3, "c", " 2 ", " "),
        (4, None, None, "x "),
    ]
    raw_df = create_local_dataframe(
        spark, rows, "key int, id string, `charge.eur` string, plan string"
    )
    cleaned_df = clean_table(raw_df, ["charge.eur"], ["plan"], ["id"])
    assert list(map(tuple, cleaned_df.collect())) == [(3, 2.0, ""), (4, None, "x")]
    assert records(clean_table(cleaned_df, ["charge.eur"], ["plan"])) == records(
        cleaned_df
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [("boolean", [True, False, None]), ("double", [1.0, 0.0, math.nan])],
)
def test_converts_boolean_and_numeric_targets_to_labels(spark, caplog, kind, values):
    df = create_local_dataframe(spark, [(value,) for value in values], f"gone {kind}")
    assert [row.label for row in labelled(df, "gone", report=True).collect()] == [1, 0]
    assert "Dropped 1 rows" in caplog.text


def test_raises_on_non_binary_or_missing_target(spark):
    df = create_local_dataframe(spark, [(0.0,), (0.5,), (2.0,)], "gone double")
    with pytest.raises(ValueError, match=r"\[0.5, 2.0\]"):
        labelled(df, "gone")
    with pytest.raises(ValueError, match="churn"):
        labelled(df, "churn")
    assert list(map(tuple, find_invalid_labels(df, "gone", listed=1).collect())) == [
        (0.5, 1, 2)
    ]

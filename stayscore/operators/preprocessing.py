"""Feature preprocessing that is fitted on training data and can then be applied to any dataset.

Numeric columns are imputed with the median and scaled by the standard deviation. Categorical
columns are imputed with the mode and one-hot encoded. The transform is a projection, except for
high-cardinality columns, whose vocabulary is kept in a DataFrame and joined.
"""

from __future__ import annotations

import itertools
import math
import platform
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from stayscore import __version__
from stayscore.functions.sql import (
    array_of,
    double_array_literal,
    literal,
    is_in,
    quote,
)
from stayscore.functions.values import finite_or_null
from stayscore.operators.cleaning import clean_values, nullify_non_finite
from stayscore.operators.lookup import LookupTable
from stayscore.operators.ordering import with_row_index
from stayscore.operators.quantiles import NumericSummary, describe
from stayscore.runtime.frames import (
    aggregate,
    with_codegen_barrier,
    count_categories,
    create_local_dataframe,
    window_clause,
)
from stayscore.runtime.sizing import get_size_limit
from stayscore.runtime.tasks import run_concurrently
from stayscore.storage.documents import read_json, write_json
from stayscore.storage.scratch import materialize

UNSEEN = -1

_FORMAT = 1
_FEATURE_SCHEMA = (
    "feature_no int, feature_name string, source_column string, category string,"
    " fill_number double, fill_category string, divisor double"
)


@dataclass(frozen=True)
class NumericRule:
    """Encoding rule for a numeric column. ``fill`` is None if the training data had no values."""

    column: str
    fill: float | None
    divisor: float

    def scaled(self) -> str:
        """Return the SQL expression that imputes and scales the cleaned column."""
        imputed_expr = (
            f"coalesce({finite_or_null(quote(self.column))}, {literal(self.fill)})"
        )
        return f"({imputed_expr} / {literal(self.divisor)})"


@dataclass(frozen=True)
class CategoricalRule:
    """Encoding rule for a categorical column. ``categories`` is None if too large to inline."""

    column: str
    fill: str | None
    size: int
    categories: list[str] | None

    def filled(self) -> str:
        """Return the SQL expression that imputes the cleaned column."""
        return f"coalesce({quote(self.column)}, {literal(self.fill)})"


def fit_numeric_rules(df: DataFrame, columns: Sequence[str]) -> list[NumericRule]:
    """Fit each column's exact median over finite values and post-imputation standard deviation."""
    if not columns:
        return []
    cleaned_df = nullify_non_finite(clean_values(df, numeric=columns), columns)
    summaries = describe(cleaned_df, columns, [0.5])
    return [
        NumericRule(name, summary.quantiles[0], _imputed_stddev(summary))
        for name, summary in summaries.items()
    ]


def _imputed_stddev(summary: NumericSummary) -> float:
    """Return the population standard deviation after median imputation, or 1 if constant."""
    if summary.minimum == summary.maximum:
        return 1.0
    non_null_rate = summary.count / (summary.count + summary.missing)
    delta = summary.mean - summary.quantiles[0]
    return (
        math.sqrt(
            non_null_rate * summary.variance
            + non_null_rate * (1 - non_null_rate) * delta * delta
        )
        or 1.0
    )


def most_frequent_values(
    df: DataFrame, columns: Sequence[str], top_n: int
) -> dict[str, list[str]]:
    """Return each cleaned column's ``top_n`` values by descending count, then ascending value."""
    rank_expr = f"row_number() {window_clause(['column_name'], 'n_rows DESC, category')} AS place"
    ranked_df = (
        count_categories(df, columns)
        .filter("category IS NOT NULL")
        .selectExpr("*", rank_expr)
    )
    top_values = defaultdict(list)
    for row in sorted(
        ranked_df.filter(f"place <= {top_n:d}").collect(), key=lambda row: row.place
    ):
        top_values[row.column_name].append(row.category)
    return {name: top_values[name] for name in columns}


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return each trimmed column's mode (the lowest value on ties), or None if it has no values."""
    top_values = most_frequent_values(clean_values(df, text=columns), columns, 1)
    return {name: values[0] if values else None for name, values in top_values.items()}


def fit_categorical_rules(
    df: DataFrame, columns: Sequence[str]
) -> tuple[list[CategoricalRule], DataFrame | None]:
    """Fit the categorical rules and build a vocabulary table for any high-cardinality columns."""
    if not columns:
        return [], None
    cleaned_df = clean_values(df, text=columns)
    inline_limit = get_size_limit(df.sparkSession, "inlineCategories")
    top_values = most_frequent_values(cleaned_df, columns, inline_limit + 1)
    high_cardinality_cols = [
        name for name in columns if len(top_values[name]) > inline_limit
    ]
    vocab_df, sizes = (
        _build_vocabulary_table(cleaned_df, high_cardinality_cols)
        if high_cardinality_cols
        else (None, {})
    )
    rules = [
        (
            CategoricalRule(name, values[0], sizes[name], None)
            if name in sizes
            else CategoricalRule(
                name, values[0] if values else None, len(values), sorted(values)
            )
        )
        for name, values in top_values.items()
    ]
    return rules, vocab_df


def _build_vocabulary_table(
    cleaned_df: DataFrame, columns: list[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Return the vocabulary and each column's cardinality. ``code`` is the rank within a column."""
    categories_df = (
        count_categories(cleaned_df, columns)
        .filter("category IS NOT NULL")
        .drop("n_rows")
    )
    indexed_df = materialize(
        with_row_index(categories_df, ["column_name", "category"], "position")
    )
    column_ranges = aggregate(
        indexed_df, ["column_name"], "min(position)", "count(*)"
    ).collect()
    offset_expr = _case_by_column({name: offset for name, offset, _ in column_ranges})
    code_expr = f"int(position - {offset_expr}) + 1 AS code"
    vocab_df = indexed_df.selectExpr("column_name", "category", code_expr)
    return vocab_df, {name: size for name, _, size in column_ranges}


def _case_by_column(values: Mapping[str, int]) -> str:
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN {literal(value)}" for name, value in values.items()
    )
    return f"CASE column_name {when_clauses} END"


def impute(
    df: DataFrame,
    fill_values: Mapping[str, str | float | None],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return ``keep_cols``, the imputed columns and ``n_missing``, the original nulls per row."""
    imputed_exprs = [
        f"coalesce({quote(name)}, {literal(value)}) AS {quote(name)}"
        for name, value in fill_values.items()
    ]
    null_count_expr = " + ".join(f"int({quote(name)} IS NULL)" for name in fill_values)
    return df.selectExpr(
        *map(quote, keep_cols), *imputed_exprs, f"{null_count_expr} AS n_missing"
    )


@dataclass(frozen=True)
class Preprocessing:
    """Fitted rules. Feature order is numeric by column, then one-hot by column and category."""

    numbers: list[NumericRule]
    categories: list[CategoricalRule]
    vocabulary: DataFrame | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> Preprocessing:
        """Fit the rules on raw or cleaned data. Columns with no values produce no features."""
        numeric_rules, (categorical_rules, vocab_df) = run_concurrently(
            df.sparkSession,
            lambda: fit_numeric_rules(df, sorted(numeric_cols)),
            lambda: fit_categorical_rules(df, sorted(categorical_cols)),
        )
        return cls(
            [rule for rule in numeric_rules if rule.fill is not None],
            categorical_rules,
            vocab_df,
        )

    @property
    def width(self) -> int:
        """The number of encoded features."""
        return len(self.numbers) + sum(rule.size for rule in self.categories)

    @property
    def columns(self) -> list[str]:
        """The source columns required for encoding."""
        return [rule.column for rule in (*self.numbers, *self.categories)]

    @property
    def _scaled(self) -> list[str]:
        return [f"_scaled{i}" for i in range(len(self.numbers))]

    @property
    def _blocks(self) -> list[tuple[CategoricalRule, str, int]]:
        """Each categorical rule with its code column and offset (first feature index minus 1)."""
        sizes = (rule.size for rule in self.categories)
        offsets = itertools.accumulate(sizes, initial=len(self.numbers) - 1)
        return [
            (rule, f"_code{i}", next(offsets)) for i, rule in enumerate(self.categories)
        ]

    def transform(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Encode raw or cleaned data, returning ``keep_cols`` and a dense ``features`` array."""
        encoded_df = with_codegen_barrier(self.encode(df, keep_cols))
        return encoded_df.selectExpr(
            *map(quote, keep_cols), f"{self.feature_array()} AS features"
        )

    def encode(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Encode raw or cleaned data, returning ``keep_cols`` and one column per source column.

        Numeric columns are scaled. Categorical columns are mapped to a code: the 1-based index in
        the column's vocabulary, or 0 if unseen in training. Shuffle the data in this compact form
        before expanding it with one of the expressions below.
        """
        cleaned_df = clean_values(
            df,
            [rule.column for rule in self.numbers],
            [rule.column for rule in self.categories],
        )
        exprs = [
            f"{rule.scaled()} AS {name}"
            for rule, name in zip(self.numbers, self._scaled)
        ]
        for rule, code_col, _ in self._blocks:
            if rule.categories is None:
                cleaned_df = self._join_codes(cleaned_df, rule, code_col)
                exprs.append(f"coalesce({code_col}, 0) AS {code_col}")
            else:
                vocab_array = array_of(map(literal, rule.categories))
                exprs.append(
                    f"array_position({vocab_array}, {rule.filled()}) AS {code_col}"
                )
        return with_codegen_barrier(cleaned_df).selectExpr(
            *map(quote, keep_cols), *exprs
        )

    def _join_codes(
        self, df: DataFrame, rule: CategoricalRule, code_col: str
    ) -> DataFrame:
        vocab_df = self.vocabulary.filter(f"column_name = {literal(rule.column)}")
        code_lookup = LookupTable.of(
            vocab_df.selectExpr("category AS _value", f"code AS {code_col}")
        )
        keyed_df = df.selectExpr("*", f"{rule.filled()} AS _value")
        return code_lookup.join_to(keyed_df, ["_value"], "left").drop("_value")

    def number_array(self) -> str:
        """Return an array expression of an encoded row's scaled numeric features."""
        return array_of(self._scaled, "DOUBLE")

    def slot_array(self) -> str:
        """Return an array expression of each categorical column's active index, or ``UNSEEN``."""
        indices = (
            f"IF({code_col} > 0, {code_col} + {offset}, {UNSEEN})"
            for _, code_col, offset in self._blocks
        )
        return f"CAST({array_of(indices, 'INT')} AS ARRAY<INT>)"

    def unseen_count(self) -> str:
        """Return an expression counting an encoded row's categories that were unseen in training."""
        return " + ".join(
            ["0", *(f"int({code_col} <=> 0)" for _, code_col, _ in self._blocks)]
        )

    def feature_array(self) -> str:
        """Return an expression for an encoded row's dense feature array.

        Each one-hot vector is sliced from a constant array of zeros with a 1 in the middle, so the
        expression stays small regardless of cardinality.
        """
        parts = [self.number_array()]
        for rule, code_col, _ in self._blocks:
            if rule.size:
                zeros = f"array_repeat(0D, {rule.size})"
                start = f"int({rule.size + 2} - {code_col})"
                parts.append(
                    f"slice(concat({zeros}, array(1D), {zeros}), {start}, {rule.size})"
                )
        return f"concat({', '.join(parts)})"

    def feature_text(self) -> str:
        """Return an expression formatting an encoded row's features as CSV with a trailing comma."""
        parts = [f"concat({name}, ',')" for name in self._scaled]
        for rule, code_col, _ in self._blocks:
            parts += [
                f"repeat('0.0,', int({code_col} - 1))",
                f"IF({code_col} > 0, '1.0,', '')",
                f"repeat('0.0,', int({rule.size} - {code_col}))",
            ]
        return f"concat_ws('', {array_of(parts)})"

    def weigh(
        self, df: DataFrame, weights: Sequence[float], keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return ``keep_cols`` and ``weighted_sum``, the dot product of features and weights.

        Each categorical column needs one lookup. High-cardinality columns join a weights table.
        """
        encoded_df = with_codegen_barrier(self.encode(df, keep_cols))
        terms = [
            f"{literal(weight)} * {name}" for weight, name in zip(weights, self._scaled)
        ]
        for rule, code_col, offset in self._blocks:
            category_weights = [0.0, *weights[offset + 1 : offset + 1 + rule.size]]
            if rule.categories is None:
                schema = f"{code_col} int, {code_col}_weight double"
                weights_df = create_local_dataframe(
                    df.sparkSession, enumerate(category_weights), schema
                )
                encoded_df = LookupTable.of(weights_df).join_to(encoded_df, [code_col])
                terms.append(f"{code_col}_weight")
            elif rule.size:
                terms.append(
                    f"get({double_array_literal(category_weights)}, int({code_col}))"
                )
        sum_expr = f"{' + '.join(terms) or '0D'} AS weighted_sum"
        return encoded_df.selectExpr(*map(quote, keep_cols), sum_expr)

    def feature_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per encoded feature, with its imputation and scaling statistics."""
        records = [
            (i, rule.column, rule.column, None, rule.fill, None, rule.divisor)
            for i, rule in enumerate(self.numbers)
        ]
        records += [
            (
                offset + code,
                f"{rule.column}_{category}",
                rule.column,
                category,
                None,
                rule.fill,
                None,
            )
            for rule, _, offset in self._blocks
            for code, category in enumerate(rule.categories or (), 1)
        ]
        features_df = create_local_dataframe(spark, records, _FEATURE_SCHEMA)
        for rule, _, offset in self._blocks:
            if rule.categories is None:
                vocab_features_df = self.vocabulary.filter(
                    is_in("column_name", [rule.column])
                ).selectExpr(
                    f"code + {offset} AS feature_no",
                    "concat(column_name, '_', category) AS feature_name",
                    "column_name AS source_column",
                    "category",
                    f"{literal(rule.fill)} AS fill_category",
                )
                features_df = features_df.unionByName(
                    vocab_features_df, allowMissingColumns=True
                )
        return features_df

    def renamed(self, column_mapping: Mapping[str, str]) -> Preprocessing:
        """Return a copy with the source columns renamed according to ``column_mapping``."""
        vocab_df = self.vocabulary
        return Preprocessing(
            [
                replace(rule, column=column_mapping[rule.column])
                for rule in self.numbers
            ],
            [
                replace(rule, column=column_mapping[rule.column])
                for rule in self.categories
            ],
            (
                None
                if vocab_df is None
                else vocab_df.replace(dict(column_mapping), subset="column_name")
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write ``preprocessing.json``, stamped with what wrote it, and any vocabulary table."""
        if self.vocabulary is not None:
            self.vocabulary.write.parquet(f"{path}/vocabulary")
        payload = {
            "format": _FORMAT,
            "versions": {
                "stayscore": __version__,
                "spark": spark.version,
                "python": platform.python_version(),
            },
            "numbers": list(map(asdict, self.numbers)),
            "categories": list(map(asdict, self.categories)),
        }
        write_json(spark, f"{path}/preprocessing.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessing:
        """Load rules written by ``save``. Raise ``ValueError`` for an unsupported format version."""
        payload = read_json(spark, f"{path}/preprocessing.json")
        if payload.get("format", _FORMAT) != _FORMAT:
            raise ValueError(
                f"{path} holds preprocessing in the format of {payload['versions']}"
            )
        categorical_rules = [CategoricalRule(**rule) for rule in payload["categories"]]
        has_vocab_table = any(rule.categories is None for rule in categorical_rules)
        return cls(
            [NumericRule(**rule) for rule in payload["numbers"]],
            categorical_rules,
            spark.read.parquet(f"{path}/vocabulary") if has_vocab_table else None,
        )

"""Encode raw rows using a saved feature list, exactly as the registered models expect."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayscore.functions.sql import literal, is_in, quote
from stayscore.functions.values import is_finite
from stayscore.operators.cleaning import clean_values
from stayscore.operators.preprocessing import NumericRule


@dataclass(frozen=True)
class SavedFeature:
    """An encoded column: a scaled numeric value or a one-hot indicator for a source category."""

    feature_name: str
    source_column: str
    category: str | None
    fill_value: str
    divisor: float


@dataclass(frozen=True)
class SavedEncoding:
    """Feature definitions in model order. Encoding is a projection, so it also works on streams."""

    features: list[SavedFeature]
    numeric: list[str]
    categorical: list[str]

    @classmethod
    def from_table(
        cls, features_df: DataFrame, numeric_columns: Sequence[str]
    ) -> SavedEncoding:
        """Load the encoding from a table with one row per output column (f0, f1 and so on)."""
        features = [SavedFeature(**row.asDict()) for row in features_df.collect()]
        features.sort(key=lambda feature: int(feature.feature_name.removeprefix("f")))
        sources = dict.fromkeys(feature.source_column for feature in features)
        numeric = [name for name in sources if name in numeric_columns]
        return cls(features, numeric, [name for name in sources if name not in numeric])

    @property
    def names(self) -> list[str]:
        """The encoded column names, in the order of the models' coefficients."""
        return [feature.feature_name for feature in self.features]

    @property
    def sources(self) -> list[str]:
        """The raw input column names."""
        return [*self.numeric, *self.categorical]

    def clean(self, df: DataFrame) -> DataFrame:
        """Clean the source columns, raising an error that lists any that are missing."""
        return clean_values(df, self.numeric, self.categorical)

    def encode(self, df: DataFrame) -> DataFrame:
        """Clean the rows and append the encoded columns. Unseen categories encode as all zeros."""
        feature_exprs = (
            f"{self._value(feature)} AS {quote(feature.feature_name)}"
            for feature in self.features
        )
        return self.clean(df).selectExpr("*", *feature_exprs)

    def is_known(self, source: str) -> str:
        """Build a predicate for whether a cleaned value has its own encoding (null if missing)."""
        if source in self.numeric:
            return f"IF({is_finite(quote(source))}, TRUE, NULL)"
        categories = {
            feature.category
            for feature in self.features
            if feature.source_column == source
        }
        has_indicator = is_in(quote(source), sorted(categories - {None}))
        return f"IF({quote(source)} IS NULL, NULL, {has_indicator})"

    def _value(self, feature: SavedFeature) -> str:
        if feature.source_column in self.numeric:
            rule = NumericRule(
                feature.source_column, float(feature.fill_value), feature.divisor
            )
            return rule.scaled()
        imputed_expr = (
            f"coalesce({quote(feature.source_column)}, {literal(feature.fill_value)})"
        )
        return f"double({imputed_expr} <=> {literal(feature.category)})"

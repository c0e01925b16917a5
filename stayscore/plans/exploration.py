"""Table profiling and exploratory data analysis (EDA) of raw exports."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from stayscore.functions.sql import literal, quote
from stayscore.functions.values import LABEL_MAPPING
from stayscore.operators.association import (
    mutual_information,
    rate_by_category,
    target_correlation,
)
from stayscore.operators.cleaning import has_any_value, labelled
from stayscore.operators.missing import null_profile
from stayscore.operators.profiling import (
    ColumnProfile,
    histograms,
    outlier_table,
    profile_columns,
)
from stayscore.operators.splitting import SplitSettings
from stayscore.runtime.frames import aggregate, create_local_dataframe
from stayscore.runtime.tasks import run_concurrently
from stayscore.sources.files import below, ends_in
from stayscore.sources.raw_exports import TARGET_HEADER, ExportTable, load_exports
from stayscore.storage.commits import publish
from stayscore.storage.documents import get_utc_timestamp, write_json
from stayscore.storage.scratch import scratch_scope

_TOP_ASSOCIATIONS = 5
_MAX_TARGET_VALUES = 500_000
_MISSING_TARGET = "nan"

# Default settings used by the preprocessing and training jobs.
MODELLING_PLAN = {
    "splits": asdict(SplitSettings()) | {"stratify": True},
    "numeric_imputer": "median",
    "categorical_imputer": "most_frequent",
    "encoder": "onehot_ignore_unknown",
    "scale_numeric": True,
    "label_mapping": LABEL_MAPPING,
    "class_weight": "balanced",
}


def target_counts(df: DataFrame, target: str) -> dict[str, int]:
    """Count rows per target value for reports, most frequent first. Nulls appear as ``nan``."""
    value_expr = (
        f"coalesce(string({quote(target)}), {literal(_MISSING_TARGET)}) AS value"
    )
    counts = (
        aggregate(df, [value_expr], "count(*)").limit(_MAX_TARGET_VALUES + 1).collect()
    )
    if len(counts) > _MAX_TARGET_VALUES:
        raise ValueError(
            "The target column has far too many distinct values to be an outcome"
        )
    return dict(Counter(dict(sorted(counts))).most_common())


@dataclass(frozen=True)
class TableProfile:
    """Column profiles and class distribution of a cleaned table, excluding all-null rows."""

    columns: list[ColumnProfile]
    target_counts: dict[str, int]
    empty_rows: int

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str], target: str) -> TableProfile:
        """Profile the given columns, which must include the target.

        All-null rows are counted once and subtracted, because filtering them out would force every
        pass to read every column.
        """
        profiles, class_counts, empty_count = run_concurrently(
            df.sparkSession,
            lambda: profile_columns(df, columns, target),
            lambda: target_counts(df, target),
            df.filter(f"NOT {has_any_value(columns)}").count,
        )
        adjusted_profiles = [
            replace(
                profile,
                n_rows=profile.n_rows - empty_count,
                null_count=profile.null_count - empty_count,
            )
            for profile in profiles
        ]
        return cls(
            adjusted_profiles,
            dict(Counter(class_counts) - Counter({_MISSING_TARGET: empty_count})),
            empty_count,
        )

    @property
    def n_rows(self) -> int:
        """The number of rows with at least one non-null value."""
        return self.columns[0].n_rows

    def renamed(self, column_mapping: Mapping[str, str]) -> TableProfile:
        """Return a copy of the profile with its columns renamed."""
        columns = [
            replace(profile, column_name=column_mapping[profile.column_name])
            for profile in self.columns
        ]
        return replace(self, columns=columns)

    def document(self) -> dict:
        """Build the contents of ``report.json``."""
        profiles = {profile.column_name: profile for profile in self.columns}
        columns_by_kind = {
            kind: [name for name, profile in profiles.items() if profile.kind == kind]
            for kind in ("target", "numeric", "categorical")
        }
        return {
            "rows": self.n_rows,
            "columns": list(profiles),
            "numeric_cols": columns_by_kind["numeric"],
            "categorical_cols": columns_by_kind["categorical"],
            "null_counts": {
                name: profile.null_count for name, profile in profiles.items()
            },
            "nunique": {
                name: profile.distinct_count for name, profile in profiles.items()
            },
            "outliers_iqr_count": {
                name: profiles[name].outlier_count
                for name in columns_by_kind["numeric"]
            },
            "target": columns_by_kind["target"][0],
            "target_counts": self.target_counts,
        }


@scratch_scope()
def explore(
    files: DataFrame, output: str, prefix: str = "", target: str = TARGET_HEADER
) -> DataFrame:
    """Run EDA on the plain CSV exports under ``prefix`` and return the summary statistics.

    Publishes ``summary.json``, ``plan.json``, the data for standard EDA charts (``histograms``,
    ``outliers``, ``churn_rates``) and the ``quarantine`` table of overlong records.
    """
    spark = files.sparkSession
    exports_df = files.filter(f"{below(prefix)} AND {ends_in(['.csv'], any_case=True)}")
    with publish(spark, output) as folder:
        table = load_exports(exports_df, target, f"{folder}/quarantine")
        labelled_df = labelled(table.rows, table.target)

        def write_report(name: str, report_df: DataFrame) -> None:
            table.with_header_names(report_df).coalesce(1).write.parquet(
                f"{folder}/{name}"
            )

        sections, *_ = run_concurrently(
            spark,
            lambda: _summarize(table),
            lambda: write_report("histograms", histograms(table.rows, table.numeric)),
            lambda: write_report("outliers", outlier_table(table.rows, table.numeric)),
            lambda: write_report(
                "churn_rates", rate_by_category(labelled_df, table.categorical)
            ),
        )
        details = {name: stats for name, stats in sections.items() if name != "shape"}
        summary = {
            **sections["shape"],
            "target": target,
            **details,
            "generated_at": get_utc_timestamp(),
        }
        write_json(spark, f"{folder}/summary.json", summary)
        write_json(spark, f"{folder}/plan.json", {"target": target, **MODELLING_PLAN})
    summary_rows = [
        (section, name, float(value))
        for section, stats in sections.items()
        for name, value in stats.items()
    ]
    return create_local_dataframe(
        spark, summary_rows, "section string, name string, figure double"
    )


def _summarize(table: ExportTable) -> dict[str, dict[str, float]]:
    labelled_df = table.rows.selectExpr(
        "*", f"CASE {table.target} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS label"
    )
    class_counts, null_counts, correlations, mutual_info_scores = run_concurrently(
        table.rows.sparkSession,
        lambda: target_counts(table.rows, table.target),
        lambda: null_profile(table.rows, list(table.headers)).collect(),
        lambda: target_correlation(labelled_df, table.numeric).collect(),
        lambda: mutual_information(
            table.rows, table.categorical, table.target
        ).collect(),
    )

    def get_top_features(ranking: list, metric: str) -> dict[str, float]:
        return {
            table.headers[row.column_name]: round(row[metric], 3)
            for row in ranking
            if row.place <= _TOP_ASSOCIATIONS and row[metric] is not None
        }

    return {
        "shape": {"rows": sum(class_counts.values()), "cols": len(table.headers)},
        "target_counts": class_counts,
        "null_columns": {
            table.headers[row.column_name]: row.null_count for row in null_counts
        },
        "top_numeric_corr": get_top_features(correlations, "correlation"),
        "top_categorical_mi": get_top_features(mutual_info_scores, "mutual_info"),
    }

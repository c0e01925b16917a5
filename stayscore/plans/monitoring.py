"""Data drift monitoring: scheduled checks against a baseline computed from the training data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from stayscore.functions.sql import array_of, literal, struct_of
from stayscore.operators import drift
from stayscore.operators.lookup import LookupTable
from stayscore.runtime.frames import create_local_dataframe, sum_by_key
from stayscore.runtime.tasks import run_concurrently
from stayscore.storage.commits import publish, get_published_folder
from stayscore.storage.documents import read_json, write_json
from stayscore.storage.ledger import LedgerTable, PeriodSpec

log = logging.getLogger(__name__)

_REQUEST_WEEKS = PeriodSpec("request_id", "requested_at", "week")
_NUMERIC_SCHEMA = (
    "column_name string, baseline_missing_rate double, baseline_mean double,"
    " baseline_deviation double"
)
_SHARE_SCHEMA = "column_name string, category string, baseline_share double"


@dataclass(frozen=True)
class DriftTolerances:
    """Maximum allowed weekly drift from the baseline.

    Each threshold is increased by ``noise`` times the worst-case standard error for the week's
    request count, to avoid false positives in low-traffic weeks.
    """

    missing_rate_rise: float = 0.05
    mean_shift: float = 0.1
    unseen_rate: float = 0.01
    category_distance: float = 0.1
    noise: float = 2.0

    def judge(self, weekly_df: DataFrame, **observed: str) -> DataFrame:
        """Return one row per week, column and check with the observed and allowed values."""
        checks_expr = array_of(
            struct_of(
                check_name=literal(name),
                observed=metric_expr,
                allowed=self._allowed(name),
            )
            for name, metric_expr in observed.items()
        )
        return weekly_df.selectExpr(
            "week_start", "column_name", "n_requests", f"inline({checks_expr})"
        )

    def _allowed(self, check_name: str) -> str:
        stddev = 1.0 if check_name == "mean_shift" else 0.5
        margin_expr = f"{literal(self.noise * stddev)} / sqrt(n_requests)"
        return f"{literal(getattr(self, check_name))} + {margin_expr}"


class DriftMonitor:
    """Runs weekly drift checks, storing the baseline and weekly aggregates at one location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location

    @property
    def has_baseline(self) -> bool:
        """Whether a baseline has been published at this location."""
        return get_published_folder(self._spark, self._location) is not None

    def set_baseline(
        self,
        training_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        tolerances: DriftTolerances = DriftTolerances(),
    ) -> None:
        """Publish ``constraints.json`` and the category shares, resetting the check history."""
        shares_df = drift.category_baseline(training_df, categorical_cols)
        with publish(self._spark, self._location) as folder:
            numeric_profiles, _ = run_concurrently(
                self._spark,
                lambda: drift.numeric_baseline(training_df, numeric_cols).collect(),
                lambda: shares_df.write.parquet(f"{folder}/shares"),
            )
            constraints = {
                "tolerances": asdict(tolerances),
                "numeric": [profile.asDict() for profile in numeric_profiles],
                "categorical": list(categorical_cols),
            }
            write_json(self._spark, f"{folder}/constraints.json", constraints)

    def check(self, requests_df: DataFrame) -> DataFrame:
        """Incrementally ingest new requests and return all drift violations to date.

        Weekly aggregates are persisted, so the input may be the full request log or any subset of
        it. A late-arriving request updates the results for the week it was made in.
        """
        folder = get_published_folder(self._spark, self._location)
        if folder is None:
            raise FileNotFoundError(f"There is no baseline at {self._location}")
        constraints = read_json(self._spark, f"{folder}/constraints.json")
        numeric_cols = [profile["column_name"] for profile in constraints["numeric"]]
        categorical_cols = constraints["categorical"]

        def aggregate_by_week(new_df: DataFrame) -> DataFrame:
            counts_df = drift.weekly_counts(new_df, categorical_cols)
            return drift.weekly_sums(new_df, numeric_cols).unionByName(
                counts_df, allowMissingColumns=True
            )

        ledger = LedgerTable(
            self._spark, f"{folder}/weeks", _REQUEST_WEEKS, _sum_by_category
        )
        updated_weeks = ledger.absorb(
            drift.clean_requests(requests_df, numeric_cols, categorical_cols),
            aggregate_by_week,
        )
        checks_df = self._judge(ledger.read(), constraints, folder)
        violations = LookupTable.of(checks_df.filter("observed > allowed"))
        if num_violations := sum(
            violation["week_start"] in updated_weeks for violation in violations
        ):
            log.warning(
                "%d drift violations in the %d weeks just checked",
                num_violations,
                len(updated_weeks),
            )
        return violations.table

    def _judge(self, totals: DataFrame, constraints: dict, folder: str) -> DataFrame:
        tolerances = DriftTolerances(**constraints["tolerances"])
        profiles = constraints["numeric"]
        profiles_df = create_local_dataframe(
            self._spark, [profile.values() for profile in profiles], _NUMERIC_SCHEMA
        )
        shares_df = self._spark.read.schema(_SHARE_SCHEMA).parquet(f"{folder}/shares")
        sums_df = totals.filter("n_values IS NOT NULL")
        counts_df = totals.filter("n_values IS NULL")
        numeric_checks = tolerances.judge(
            drift.drift_from_sums(sums_df, profiles_df),
            missing_rate_rise="missing_rate - baseline_missing_rate",
            mean_shift="abs(mean_shift)",
        )
        category_checks = tolerances.judge(
            drift.drift_from_counts(
                counts_df, len(constraints["categorical"]), shares_df
            ),
            missing_rate_rise="null_rate_rise",
            unseen_rate="n_unseen / n_requests",
            category_distance="distance",
        )
        return numeric_checks.union(category_checks)


def _sum_by_category(totals: DataFrame) -> DataFrame:
    return sum_by_key(totals, ["week_start", "column_name", "category"])

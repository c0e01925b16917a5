import numpy as np
import pandas as pd
import pytest

from stayscore.queries.evaluation import calibrate_scores_job


def _brute_force_isotonic_fit(score_counts: pd.DataFrame) -> list[float]:
    """Compute each fitted value n as the max over i <= n of the min over j >= n of mean(i..j)."""
    cum_positives, cum_rows = (
        np.append(0, score_counts[name].cumsum()) for name in ("sum", "size")
    )

    def min_mean(start: int, index: int) -> float:
        return (
            (cum_positives[index + 1 :] - cum_positives[start])
            / (cum_rows[index + 1 :] - cum_rows[start])
        ).min()

    return [
        max(min_mean(start, n) for start in range(n + 1))
        for n in range(len(score_counts))
    ]


def test_calibration_matches_isotonic_fit_on_validation_split(
    spark, awkward_warehouse, at_scale
):
    actual = calibrate_scores_job(spark, awkward_warehouse).toArrow().to_pandas()
    scores = pd.read_parquet(f"{awkward_warehouse}/scored_examples.parquet")
    valid_scores = scores[scores.label.isin([0, 1]) & scores.proba.between(0, 1)]
    assert set(actual.job_name) == set(
        valid_scores[valid_scores.split_name == "test"].job_name
    )
    for job, job_result in actual.sort_values("proba").groupby("job_name"):
        job_scores = valid_scores[valid_scores.job_name == job]
        val, test = (
            job_scores[job_scores.split_name == split]
            .groupby("proba")
            .label.agg(["size", "sum"])
            for split in ("val", "test")
        )
        counts = job_result[["proba", "n_rows", "positives"]]
        assert (counts.to_numpy() == test.reset_index().to_numpy()).all()
        if val.empty:
            assert job_result.calibrated.isna().all()
        else:
            expected = np.interp(test.index, val.index, _brute_force_isotonic_fit(val))
            assert job_result.calibrated.to_numpy() == pytest.approx(expected)
            assert job_result.calibrated.is_monotonic_increasing

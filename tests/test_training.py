from collections import Counter

import numpy as np
import pytest

from stayscore.layout import CATEGORICAL, NUMERIC
from stayscore.operators import training_set
from stayscore.operators.logistic import (
    FitResult,
    LinearModel,
    FitProblem,
    fit_model,
    fit_models,
)
from stayscore.operators.training_set import WHOLE, LossRequest, TrainingSet
from stayscore.plans.registry import Registry
from stayscore.plans.training import cross_validate, load_model
from stayscore.queries import training
from stayscore.queries.inputs_sql import (
    CUSTOMERS_CTES,
    MATCHED_OUTCOMES_CTES,
    REQUESTS_CTES,
)
from stayscore.runtime.frames import create_local_dataframe
from stayscore.storage.commits import get_published_folder
from tests import brute_force
from tests.brute_force import (
    balanced,
    fit_logistic_regression,
    objective,
    predict,
    read_usable_rows,
)
from tests.comparing import assert_same_rows, records, run_sql


def _assert_minimizes_objective(x, y, params, reported: float) -> None:
    weights = balanced(y)
    assert reported == pytest.approx(
        objective(x, y, weights, np.array(params)), rel=1e-9
    )
    assert reported == pytest.approx(
        objective(x, y, weights, fit_logistic_regression(x, y, weights)), rel=1e-5
    )


def _point(model: dict) -> np.ndarray:
    return np.array([*model["coefficients"], model["intercept"]])


def _make_small_training_set(spark, x, y) -> TrainingSet:
    df = create_local_dataframe(
        spark, zip(x.tolist(), y.tolist()), "x array<double>, label bigint"
    )
    return TrainingSet.of_array(df, "x", x.shape[1])


def _make_noisy_data() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3))
    return x, (x[:, 0] + rng.normal(size=200) > 0.8).astype(int)


def test_training_minimizes_objective_and_saves_model(
    spark, awkward_warehouse, tmp_path
):
    terms = training.train_logistic(spark, awkward_warehouse, str(tmp_path)).collect()
    x, y, _ = read_usable_rows(awkward_warehouse, "train")
    params = [term.coefficient for term in terms]
    _assert_minimizes_objective(x, y, params, terms[0].objective)
    assert terms[0].n_rows == len(y)
    assert load_model(spark, str(tmp_path)) == LinearModel(params[:-1], params[-1])


def test_converges_with_poor_initialization_and_unscaled_feature(spark, limits):
    x, y = _make_noisy_data()
    x[:, 2] *= 1e6
    initial_fit = FitResult(LinearModel([-40.0, 25.0, 0.0], 60.0))
    weights = tuple(len(y) / (2 * np.bincount(y)))
    with limits(trainingSumBytes=0), _make_small_training_set(spark, x, y) as dataset:
        fit = fit_models(dataset, {"far": FitProblem(weights, start=initial_fit)})[
            "far"
        ]
    _assert_minimizes_objective(
        x, y, [*fit.model.coefficients, fit.model.intercept], fit.objective
    )


def test_outlier_does_not_stall_warm_start(spark):
    x, y = _make_noisy_data()
    x[0, 0], y[0] = 1e6, 0
    weights = tuple(len(y) / (2 * np.bincount(y)))
    problems = {
        slope: FitProblem(weights, start=FitResult(LinearModel([slope, 0.0, 0.0], 0.0)))
        for slope in (1.5, -1e-3)
    }
    passes = []
    with _make_small_training_set(spark, x, y) as dataset:
        fits = fit_models(dataset, problems, after_pass=passes.append)
    assert len(passes) < 25
    for fit in fits.values():
        _assert_minimizes_objective(
            x, y, [*fit.model.coefficients, fit.model.intercept], fit.objective
        )


def test_converges_when_cache_is_cleared_between_passes(spark):
    x, y = _make_noisy_data()
    problems = {"all": FitProblem(tuple(len(y) / (2 * np.bincount(y))))}
    with _make_small_training_set(spark, x, y) as dataset:
        fit = fit_models(
            dataset, problems, after_pass=lambda _: spark.catalog.clearCache()
        )["all"]
    _assert_minimizes_objective(
        x, y, [*fit.model.coefficients, fit.model.intercept], fit.objective
    )


def _make_large_partition_set(spark) -> TrainingSet:
    df = spark.range(100_000, numPartitions=1).selectExpr("id % 2 AS label")
    return TrainingSet.of_array(df, "array_repeat(double(label), 24)", 24)


@pytest.mark.parametrize("sum_bytes", [64 << 20, 0], ids=["fetched", "added up"])
def test_training_pass_limits_arrow_batch_size(spark, limits, monkeypatch, sum_bytes):
    original_sum_losses = training_set._sum_losses

    def reject_large_batches(batches, **kwargs):
        for batch in batches:
            if batch.nbytes > 6 << 20:
                raise MemoryError(f"A batch holds {batch.nbytes} bytes")
            yield from original_sum_losses([batch], **kwargs)

    monkeypatch.setattr(training_set, "_sum_losses", reject_large_batches)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with limits(trainingSumBytes=sum_bytes), _make_large_partition_set(
        spark
    ) as dataset:
        [loss] = dataset.measure([LossRequest([WHOLE], (1.0, 1.0), np.zeros(25))])
        assert spark.conf.get(conf_key) == spark.newSession().conf.get(conf_key)
    assert loss.weight == 100_000
    assert loss.gradient.tolist() == [-25_000] * 24 + [0]


def test_caches_one_block_per_columnar_batch(spark):
    conf_key = "spark.sql.inMemoryColumnarStorage.batchSize"
    with _make_large_partition_set(spark) as dataset:
        assert spark.conf.get(conf_key) == spark.newSession().conf.get(conf_key)
        assert dataset.label_counts() == (50_000, 50_000)
        cached_rdds = spark.sparkContext._jsc.getPersistentRDDs()
        assert cached_rdds[max(cached_rdds)].count() == dataset._blocks.count()


def test_warns_at_iteration_limit_and_rejects_insufficient_class_counts(spark, caplog):
    x, y = _make_noisy_data()
    fit, _ = fit_model(_make_small_training_set(spark, x, y), max_iterations=1)
    assert fit.iterations == 1 and "limit of 1 iterations" in caplog.text
    with pytest.raises(ValueError, match="each label"):
        fit_model(_make_small_training_set(spark, x, 0 * y))
    imbalanced_df = spark.range(30).selectExpr(
        "id", "double(id) AS x", "bigint(id < 4) AS label"
    )
    with pytest.raises(ValueError, match="at least 5"):
        cross_validate(imbalanced_df, ["x"], ["id"])


def test_tuning_selects_best_hyperparameters_on_validation_set(
    spark, warehouse, tmp_path
):
    trials = training.tune_logistic(spark, warehouse, str(tmp_path)).collect()
    (x, y, _), (val_x, val_y, _) = read_usable_rows(
        warehouse, "train"
    ), read_usable_rows(warehouse, "val")
    assert len(trials) == 8
    for trial in trials:
        weights = balanced(y) if trial.weight_mode == "balanced" else np.ones(len(y))
        params = fit_logistic_regression(x, y, weights, trial.c_value)
        expected_metrics = brute_force.metrics(val_y, predict(val_x, params))
        min_objective = objective(x, y, weights, params, trial.c_value)
        assert trial.objective == pytest.approx(min_objective, rel=1e-5)
        assert trial.val_roc_auc == pytest.approx(
            expected_metrics["roc_auc"], abs=0.005
        )
        assert trial.val_pr_auc == pytest.approx(expected_metrics["pr_auc"], abs=0.005)
        if trial.chosen:
            assert load_model(spark, str(tmp_path)).intercept == pytest.approx(
                params[-1], abs=0.01
            )
    best = min(trials, key=lambda row: (-row.val_pr_auc, row.c_value, row.weight_mode))
    assert [trial for trial in trials if trial.chosen] == [best]


def test_cross_validation_returns_out_of_fold_predictions(spark, warehouse):
    rows_by_id = {
        row.row_id: row
        for row in training.cross_validate_logistic(spark, warehouse).collect()
    }
    x, y, ids = read_usable_rows(warehouse, "train")
    assert sorted(rows_by_id) == sorted(ids)
    folds, scores = (
        np.array([rows_by_id[key][name] for key in ids]) for name in ("fold", "proba")
    )
    for label in (0, 1):
        assert np.ptp(list(Counter(folds[y == label]).values())) <= 1
    for fold in range(1, 6):
        held_out = folds == fold
        params = fit_logistic_regression(
            x[~held_out], y[~held_out], balanced(y[~held_out])
        )
        assert scores[held_out] == pytest.approx(
            predict(x[held_out], params), abs=0.005
        )


@pytest.mark.parametrize("sum_bytes", [64 << 20, 30_000], ids=["one wave", "two waves"])
def test_per_group_models_minimize_objective(spark, warehouse, limits, sum_bytes):
    with limits(trainingSumBytes=sum_bytes):
        groups = records(training.train_per_group(spark, warehouse))
    _, all_labels, _ = read_usable_rows(warehouse, "train")
    _, ungrouped_labels, _ = read_usable_rows(warehouse, "train", model_group=None)
    assert sum(group["n_rows"] for group in groups) == len(all_labels) - len(
        ungrouped_labels
    )
    for group in groups:
        x, y, _ = read_usable_rows(warehouse, "train", model_group=group["model_group"])
        assert (group["n_rows"], group["positives"]) == (len(y), y.sum())
        if 0 < y.sum() < len(y):
            _assert_minimizes_objective(x, y, _point(group), group["objective"])
        else:
            assert (
                group["coefficients"]
                is group["intercept"]
                is group["objective"]
                is None
            )


@pytest.fixture(params=[512, 8], ids=["narrow", "wide"])
def any_width(request, limits):
    with limits(newtonWidth=request.param):
        yield


def test_convergence_is_based_on_gradient(spark, any_width):
    x, y = _make_noisy_data()
    x = np.hstack([x, x**2, x**3])
    with _make_small_training_set(spark, x, y) as dataset:
        (capped_fit, _), (full_fit, _) = fit_model(
            dataset, max_iterations=1
        ), fit_model(dataset)
    assert full_fit.converged and not capped_fit.converged
    assert full_fit.start_objective == pytest.approx(len(y) * np.log(2))


def test_interrupted_refit_resumes_from_last_pass(
    spark, warehouse, tmp_path, monkeypatch, any_width
):
    original_measure, calls = TrainingSet.measure, []

    def fail_on_third_pass(self, loss_requests):
        calls.append(loss_requests)
        if len(calls) == 3:
            raise InterruptedError
        return original_measure(self, loss_requests)

    monkeypatch.setattr(TrainingSet, "measure", fail_on_third_pass)
    with pytest.raises(InterruptedError):
        training.refit_serving_models(spark, warehouse, str(tmp_path))
    assert get_published_folder(spark, str(tmp_path)) is None
    groups = records(training.refit_serving_models(spark, warehouse, str(tmp_path)))
    assert any(
        (before.point == after.point).all() for before, after in zip(calls[1], calls[3])
    )

    versions = {
        row["version_id"]: row for row in brute_force.table(warehouse, "model_versions")
    }
    for group in groups:
        x, y, _ = read_usable_rows(warehouse, "train", model_group=group["model_group"])
        start_loss = objective(x, y, balanced(y), _point(versions[group["version_id"]]))
        assert (
            group["objective"]
            <= group["start_objective"]
            == pytest.approx(start_loss, rel=1e-9)
        )
        _assert_minimizes_objective(x, y, _point(group), group["objective"])


@pytest.mark.parametrize("width_limit", [512, 8], ids=["narrow", "wide"])
def test_model_bundle_scores_raw_requests(
    spark, awkward_warehouse, limits, width_limit
):
    with limits(newtonWidth=width_limit):
        actual = records(training.train_raw_and_score(spark, awkward_warehouse))
    train = records(
        run_sql(
            awkward_warehouse, f"WITH {CUSTOMERS_CTES} FROM customers WHERE label >= 0"
        )
    )
    requests = records(
        run_sql(awkward_warehouse, f"WITH {REQUESTS_CTES} FROM requests ORDER BY 1")
    )
    encode = brute_force.encoder(train, NUMERIC, CATEGORICAL)
    x = encode(train)
    y = np.array([row["label"] for row in train])
    expected = predict(encode(requests), fit_logistic_regression(x, y, balanced(y)))
    actual.sort(key=lambda row: row["request_id"])
    assert [row["proba"] for row in actual] == pytest.approx(expected, abs=0.005)
    assert {row["feature_count"] for row in actual} == {x.shape[1]}
    assert all(row["pred"] == (row["proba"] >= 0.5) for row in actual)


def test_retraining_compares_on_test_set_and_is_idempotent(spark, warehouse, tmp_path):
    groups = records(training.retrain_and_compare(spark, warehouse, str(tmp_path)))
    versions = brute_force.table(warehouse, "model_versions")
    for group in groups:
        group_versions = {
            row["version_id"]: row
            for row in versions
            if row["model_group"] == group["model_group"]
        }
        x, y, _ = read_usable_rows(warehouse, "train", model_group=group["model_group"])
        test_x, test_y, _ = read_usable_rows(
            warehouse, "test", model_group=group["model_group"]
        )
        serving_pr_auc, candidate_pr_auc = (
            brute_force.metrics(test_y, predict(test_x, params))["pr_auc"]
            for params in (
                _point(group_versions[group["version_id"]]),
                fit_logistic_regression(x, y, balanced(y)),
            )
        )
        assert group["test_rows"] == len(test_y)
        assert group["serving_pr_auc"] == pytest.approx(serving_pr_auc)
        assert group["candidate_pr_auc"] == pytest.approx(candidate_pr_auc, abs=0.005)
        assert (
            group["new_version_no"]
            == max(row["version_no"] for row in group_versions.values()) + 1
        )
    assert_same_rows(
        training.retrain_and_compare(spark, warehouse, str(tmp_path)), groups
    )
    assert Registry(spark, str(tmp_path)).versions().count() == len(versions) + len(
        groups
    )


def test_monthly_backtest_trains_on_point_in_time_data(
    spark, awkward_warehouse, at_scale
):
    months = records(training.backtest_retraining_job(spark, awkward_warehouse))
    sql = f"WITH {MATCHED_OUTCOMES_CTES} FROM matched WHERE label IS NOT NULL AND proba IS NOT NULL"
    examples = run_sql(awkward_warehouse, sql).to_pandas()
    examples["month"] = examples.observed_at.dt.to_period("M").dt.start_time.dt.date
    assert sum(month["test_rows"] for month in months) == len(examples)
    assert any(month["coefficients"] for month in months)
    for month in months:
        group_examples = examples[examples.model_group == month["model_group"]]
        train = group_examples[group_examples.known_at.dt.date < month["month_start"]]
        test = group_examples[group_examples.month == month["month_start"]]
        assert (month["train_rows"], month["test_rows"]) == (len(train), len(test))
        serving_metrics = brute_force.metrics(
            test.label.to_numpy(), test.proba.to_numpy()
        )
        assert month["serving_roc_auc"] == pytest.approx(serving_metrics["roc_auc"])
        if train.label.nunique() < 2:
            assert (
                month["coefficients"]
                is month["objective"]
                is month["retrained_roc_auc"]
                is None
            )
            continue
        x = np.stack(train.features)
        y = train.label.to_numpy()
        _assert_minimizes_objective(x, y, _point(month), month["objective"])
        scores = predict(np.stack(test.features), _point(month))
        retrained_metrics = brute_force.metrics(test.label.to_numpy(), scores)
        assert month["retrained_roc_auc"] == pytest.approx(retrained_metrics["roc_auc"])

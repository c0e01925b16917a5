import json
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from stayscore.operators.preprocessing import Preprocessing
from stayscore.operators.splitting import SplitSettings
from stayscore.plans import batch_scoring, workflow
from stayscore.plans.exploration import explore
from stayscore.plans.preprocess import preprocess
from stayscore.plans.registry import Registry
from stayscore.plans.training import load_model, train_from_files
from stayscore.queries import jobs
from stayscore.queries.files import verify_predictions_job
from stayscore.queries.inputs_sql import VERSIONS_CTES
from stayscore.queries.profiling import profile_report
from stayscore.runtime.frames import create_local_dataframe
from stayscore.sources.column_contract import ColumnContract, SavedArtifacts
from stayscore.storage.commits import get_published_folder
from tests import brute_force
from tests.awkward_data import create_file_table
from tests.brute_force import (
    FEATURES,
    fit_logistic_regression,
    predict,
    read_split_matrix,
)
from tests.comparing import assert_same_rows, records, run_sql


def _read_json(folder: Path, name: str):
    return json.loads((folder / name).read_text())


def _mutual_information(pairs: list[tuple]) -> float:
    n, (xs, ys) = len(pairs), map(Counter, zip(*pairs))
    return sum(
        k / n * math.log(k * n / (xs[x] * ys[y]))
        for (x, y), k in Counter(pairs).items()
    )


def _top_five(scores: dict[str, float]) -> dict[str, float]:
    ranked = sorted(scores, key=lambda name: (-round(scores[name], 12), name))
    return {name: round(scores[name], 3) for name in ranked[:5]}


def test_eda_matches_pandas(spark, awkward_warehouse, tmp_path):
    stats = jobs.eda_job(spark, awkward_warehouse, str(tmp_path)).collect()
    numeric, categorical, cleaned = brute_force.read_typed_exports(
        awkward_warehouse, r"(?i)\.csv$"
    )
    rows = list(cleaned.values())
    pdf = pd.DataFrame(rows, columns=[*numeric, *categorical, "Churn"])
    numeric_pdf = pdf[numeric].astype(float).replace([np.inf, -np.inf], np.nan)
    correlations = (
        numeric_pdf.assign(y=pdf.Churn.map({"Yes": 1, "No": 0})).corr().y.drop("y")
    )
    expected = {
        "shape": {"rows": len(pdf), "cols": pdf.shape[1]},
        "target_counts": Counter(pdf.Churn.fillna("nan")),
        "null_columns": {name: n for name, n in pdf.isna().sum().items() if n},
        "top_numeric_corr": _top_five(correlations.dropna().to_dict()),
        "top_categorical_mi": _top_five(
            {
                c: _mutual_information([(row.get(c), row.get("Churn")) for row in rows])
                for c in categorical
            }
        ),
    }
    assert {(section, name): value for section, name, value in stats} == {
        (section, name): values[name]
        for section, values in expected.items()
        for name in values
    }
    folder = Path(get_published_folder(spark, str(tmp_path)))
    assert (
        _read_json(folder, "summary.json")["top_numeric_corr"]
        == expected["top_numeric_corr"]
    )
    assert _read_json(folder, "plan.json")["splits"]["test_size"] == 0.2
    assert set(pd.read_parquet(folder / "outliers").column_name) == set(numeric)


def test_preprocessing_fits_on_train_only(spark, awkward_warehouse, at_scale, tmp_path):
    rows = records(jobs.preprocess_job(spark, awkward_warehouse, str(tmp_path)))
    numeric, categorical, cleaned = brute_force.read_typed_exports(awkward_warehouse)
    labels = {key: brute_force.label(row.get("Churn")) for key, row in cleaned.items()}
    keys = [(row["object_key"], row["record_no"]) for row in rows]
    assert sorted(keys) == sorted(key for key in labels if labels[key] is not None)
    assert [row["label"] for row in rows] == [labels[key] for key in keys]
    brute_force.assert_split_sizes(rows)

    train = {key: row for key, row in zip(keys, rows) if row["split_name"] == "train"}
    encode = brute_force.encoder([cleaned[key] for key in train], numeric, categorical)
    expected = encode([cleaned[key] for key in keys])
    np.testing.assert_allclose([row["features"] for row in rows], expected, rtol=1e-9)
    weights = brute_force.balanced(np.array([row["label"] for row in train.values()]))
    assert [row["class_weight"] for row in train.values()] == pytest.approx(weights)

    folder = Path(get_published_folder(spark, str(tmp_path)))
    parts = (
        pd.read_csv(part, float_precision="round_trip")
        for part in folder.glob("train/*.csv")
    )
    written_pdf = pd.concat(parts).set_index(["object_key", "record_no"])
    assert list(written_pdf) == _read_json(folder, "artifacts/columns.json")["columns"]
    assert dict(zip(written_pdf.index, written_pdf.to_numpy().tolist())) == {
        key: [*row["features"], row["label"]] for key, row in train.items()
    }
    report = _read_json(folder, "report.json")
    assert report["numeric_cols"] == numeric and report["splits"]["train_rows"] == len(
        train
    )
    assert report["dropped_labels"] == len(cleaned) - len(rows)
    assert Preprocessing.load(spark, f"{folder}/artifacts").width == expected.shape[1]


def test_handles_exports_with_no_numeric_columns_and_reserved_column_names(
    spark, tmp_path
):
    files_df = create_file_table(
        spark, {"a.csv": b"label,object_key,Churn\n" + b"a,x,Yes\nb,x,No\n" * 10}
    )
    stats = {
        (section, name): n
        for section, name, n in explore(files_df, f"{tmp_path}/e").collect()
    }
    assert stats["top_categorical_mi", "label"] == 0.693
    encoded = preprocess(
        files_df, f"{tmp_path}/p", settings=SplitSettings(0, 0)
    ).collect()
    actual = Counter((row.split_name, row.label, *row.features) for row in encoded)
    assert actual == {("train", 1, 1, 0, 1): 10, ("train", 0, 0, 1, 1): 10}


def test_input_validation_is_independent_of_broadcast_limit(
    spark, warehouse, limits, tmp_path
):
    files_df = create_file_table(
        spark, {"a.csv": b"n,plan,Churn\n" + b"1,x,Yes\n2,y,No\n" * 10}
    )
    with limits(broadcastBytes=0):
        assert ("shape", "rows", 20) in explore(files_df, f"{tmp_path}/e").collect()
        assert preprocess(files_df, f"{tmp_path}/p").count() == 20
        assert profile_report(spark, warehouse).count() == 20


def test_high_cardinality_categories_use_lookup_tables(spark, tmp_path, capsys):
    body = "code,Churn\n" + "".join(f"k{n},{n % 2}\n" for n in range(3_000))
    preprocess(create_file_table(spark, {'a,"b"\n.csv': body.encode()}), str(tmp_path))
    folder = Path(get_published_folder(spark, str(tmp_path)))
    feature_names = _read_json(folder, "artifacts/schema.json")[
        "feature_names_after_encoding"
    ]
    train_pdf = pd.concat(map(pd.read_csv, folder.glob("train/*.csv")))
    assert len(feature_names) == len(train_pdf) == 2_099 and set(
        train_pdf.object_key
    ) == {'a,"b"\n.csv'}
    features = train_pdf.filter(regex=r"^f\d+$").to_numpy()
    assert (features.sum(axis=1) == 1).all()
    active_features = [feature_names[index] for index in features.argmax(axis=1)]
    assert active_features == [
        f"code_k{record_no - 1}" for record_no in train_pdf.record_no
    ]

    fitted = Preprocessing.load(spark, f"{folder}/artifacts")
    df = create_local_dataframe(
        spark, [(feature_names[7].removeprefix("code_"),), ("new",)], "code string"
    )
    weighted_df = fitted.weigh(df, [n + 0.125 for n in range(fitted.width)], [])
    weighted_df.explain("extended")
    assert (
        sorted(weighted_df.collect()) == [(0,), (7.125,)]
        and ".125" not in capsys.readouterr().out
    )


def test_training_uses_label_column_from_schema(spark, tmp_path):
    ColumnContract(["f0"], "gone").save(spark, f"{tmp_path}/artifacts")
    artifacts = SavedArtifacts.load(spark, f"{tmp_path}/artifacts")
    assert artifacts.contract == ColumnContract(["f0"], "gone")
    body = b"gone,f0,label\n1,5,0\n0,-5,1\n"
    files_df = create_file_table(
        spark, {f"{split}/a.csv": body for split in ("train", "val", "test")}
    )
    train_from_files(files_df, artifacts, f"{tmp_path}/model", prefix="")
    assert load_model(spark, f"{tmp_path}/model").coefficients[0] > 0


def test_training_uses_saved_class_weights(spark, larger_warehouse, tmp_path):
    metrics = jobs.train_job(spark, larger_warehouse, str(tmp_path)).collect()
    bodies = {
        f["object_key"]: f["body"]
        for f in brute_force.table(larger_warehouse, "artifact_files")
    }
    class_weights = json.loads(bodies["artifacts/preprocess/class_weights.json"])
    x, y = read_split_matrix(larger_warehouse, "train")
    params = fit_logistic_regression(
        x, y, np.where(y == 1, class_weights["1"], class_weights["0"])
    )
    assert load_model(spark, str(tmp_path)).coefficients == pytest.approx(
        params[:-1], abs=1e-3
    )
    assert Counter(row.split_name for row in metrics) == {"val": 6, "test": 4}
    folder = Path(get_published_folder(spark, str(tmp_path)))
    for split in ("val", "test"):
        x, y = read_split_matrix(larger_warehouse, split)
        exact = brute_force.metrics(y, predict(x, params))
        for _, metric, n_rows, positives, value in (
            row for row in metrics if row[0] == split
        ):
            assert (n_rows, positives) == (len(y), y.sum())
            assert value == pytest.approx(exact[metric], abs=0.005)
            assert (
                value == _read_json(folder, "model/metrics.json")[f"{split}/{metric}"]
            )


def test_failed_training_does_not_save_model(spark, tmp_path):
    bodies = {
        f"{split}/a.csv": b"f0,label\n1,0\n" for split in ("train", "val", "test")
    }
    with pytest.raises(ValueError, match="each label"):
        train_from_files(
            create_file_table(spark, bodies), SavedArtifacts(), str(tmp_path), prefix=""
        )
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))


def test_evaluation_matches_exhaustive_threshold_search(spark, warehouse, tmp_path):
    x, y = read_split_matrix(warehouse, "test")
    runs = [
        run
        for run in brute_force.table(warehouse, "training_runs")
        if run["coefficients"]
    ]
    runs.sort(key=lambda run: (run["created_at"], run["job_name"]))
    expected = []
    for group, run in {run["model_group"]: run for run in runs}.items():
        scores = predict(x, np.array([*run["coefficients"], run["intercept"]]))
        best = brute_force.find_best_threshold(y, scores)
        exact = brute_force.metrics(y, scores)
        shifted = float(scores[scores < best].max(initial=0))
        for operating_point, threshold in {
            "default": 0.5,
            "best": best,
            "shifted": shifted,
        }.items():
            expected.append(
                {
                    "model_group": group,
                    "point": operating_point,
                    "job_name": run["job_name"],
                }
                | {"threshold": threshold, "f1": brute_force.f1(y, scores, threshold)}
                | brute_force.compute_confusion_counts(y, scores, threshold)
                | {"roc_auc": exact["roc_auc"], "pr_auc": exact["pr_auc"]}
            )
    assert_same_rows(jobs.evaluate_job(spark, warehouse, str(tmp_path)), expected)

    _, best, _ = records(
        jobs.evaluate_job(spark, warehouse, str(tmp_path), groups=["family"])
    )
    folder = tmp_path / "evaluation" / best["job_name"]
    report = _read_json(folder, "evaluation.json")
    assert report["test"]["threshold_star"] == best["threshold"]
    assert f"{best['roc_auc']:.3f}" in (folder / "model_card.md").read_text()
    assert pd.read_parquet(report["tables"]["sweep"]).f1.max() == pytest.approx(
        best["f1"]
    )
    with pytest.raises(LookupError):
        jobs.evaluate_job(spark, warehouse, str(tmp_path), groups=["nobody"])


def test_batch_scoring_uses_latest_snapshot(spark, larger_warehouse, tmp_path):
    processed_files = brute_force.table(larger_warehouse, "processed_files")
    _, latest_key = max(
        (file["modified_at"], file["object_key"])
        for file in processed_files
        if file["object_key"].startswith(("data/processed/", "artifacts/preprocess/"))
        and file["object_key"].endswith("test.csv")
    )
    pattern = latest_key.rpartition("/")[0] + r"/[^/]*test\.csv"
    snapshot = brute_force.read_encoded_records(larger_warehouse, pattern, FEATURES)
    sql = f"WITH {VERSIONS_CTES} FROM serving WHERE model_group = 'consumer'"
    [model] = records(run_sql(larger_warehouse, sql))
    params = np.array([*model["coefficients"], model["intercept"]])
    expected = [
        {"object_key": key, "record_no": record_no, "version_id": model["version_id"]}
        | {"proba": proba, "pred": int(proba >= model["threshold"])}
        for (key, record_no), proba in zip(
            snapshot, predict(np.array([*snapshot.values()]), params)
        )
    ]
    assert_same_rows(
        jobs.batch_score_job(spark, larger_warehouse, str(tmp_path)), expected
    )
    rescored_df = jobs.batch_score_job(
        spark, larger_warehouse, str(tmp_path), threshold=0
    )
    assert_same_rows(rescored_df, [row | {"pred": 1} for row in expected])
    with pytest.raises(LookupError, match="wholesale"):
        jobs.batch_score_job(spark, larger_warehouse, str(tmp_path), group="wholesale")


def test_reconciliation_accounts_for_every_input_record(spark, tmp_path):
    bodies = {
        "a": b"f0\n0\n0",
        "b": b"f0\n0\nx\n1,2",
        "c": b"g\n1\n2",
        "d": b"f0\n",
        "e": b"",
    }
    files_df = create_file_table(spark, bodies)
    contract = ColumnContract(["f0"])
    output = str(tmp_path)
    serving_model = {
        "coefficients": [1.0],
        "intercept": 0.0,
        "version_id": 1,
        "threshold": 0.5,
    }
    with pytest.raises(FileNotFoundError):
        batch_scoring.reconcile(files_df, contract, output)
    batch_scoring.score_files(files_df, contract, serving_model, output)
    assert sorted(batch_scoring.reconcile(files_df, contract, output).collect()) == [
        ("a", "complete", 2, 0, 2, 2, 0.5),
        ("b", "incomplete", 3, 2, 1, 1, 0.5),
        ("c", "missing_features", 2, 2, 0, 0, None),
        ("d", "empty", 0, 0, 0, 0, None),
        ("e", "missing_features", 0, 0, 0, 0, None),
    ]
    # Inject faults: a duplicate prediction, an orphan prediction, and a record with no prediction.
    extra_csv = "object_key,record_no,proba,pred\na,1,0.5,1\nstray,1,0.5,1\n"
    Path(get_published_folder(spark, output), "predictions/extra.csv").write_text(
        extra_csv
    )
    with pytest.raises(ValueError, match="a, lost, stray"):
        batch_scoring.reconcile(
            create_file_table(spark, bodies | {"lost": b"f0\n1\n"}), contract, output
        )


def test_latest_snapshot_passes_reconciliation_and_verification(
    spark, warehouse, tmp_path
):
    reconciled = jobs.reconcile_predictions_job(
        spark, warehouse, str(tmp_path)
    ).collect()
    assert all(
        file.predictions + file.rejected == file.n_records for file in reconciled
    )
    verified = verify_predictions_job(spark, warehouse, output=str(tmp_path)).collect()
    assert {(file.file_status, file.bad_lines) for file in verified} == {("ok", 0)}
    assert (
        sum(file.flagged for file in verified)
        == sum(file.flagged for file in reconciled)
        > 0
    )


def test_standalone_saved_model_scores_every_raw_record(
    spark, awkward_warehouse, tmp_path
):
    rows = records(jobs.score_raw_exports_job(spark, awkward_warehouse, str(tmp_path)))
    numeric, categorical, cleaned = brute_force.read_typed_exports(awkward_warehouse)
    raw = brute_force.read_export_records(awkward_warehouse)[1]
    keys = [(row["object_key"], row["record_no"]) for row in rows]
    assert sorted(keys) == sorted(cleaned)
    assert [row["customer_id"] for row in rows] == [
        raw[key].get("customerID") for key in keys
    ]
    brute_force.assert_split_sizes([row for row in rows if row["label"] is not None])
    train = [
        row | cleaned[key]
        for key, row in zip(keys, rows)
        if row["split_name"] == "train"
    ]
    encode = brute_force.encoder(train, numeric, categorical)
    y = np.array([row["label"] for row in train])
    params = fit_logistic_regression(encode(train), y, brute_force.balanced(y))
    expected = predict(encode([cleaned[key] for key in keys]), params)
    assert [row["proba"] for row in rows] == pytest.approx(expected, abs=0.005)
    metadata = _read_json(
        Path(get_published_folder(spark, f"{tmp_path}/model")),
        "model/preprocessing.json",
    )
    assert metadata["versions"]["spark"] == spark.version


def _raise_interrupted(*_, **__):
    raise InterruptedError


def test_interrupted_workflow_skips_completed_stages_on_resume(
    spark, warehouse, tmp_path
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(batch_scoring, "score_files", _raise_interrupted)
        jobs.raw_to_predictions_job(spark, warehouse, str(tmp_path))
    with pytest.MonkeyPatch.context() as patch:
        for completed_stage in (
            "preprocess",
            "train_from_files",
            "evaluate_newest_runs",
        ):
            patch.setattr(workflow, completed_stage, _raise_interrupted)
        rows = records(jobs.raw_to_predictions_job(spark, warehouse, str(tmp_path)))
    with pytest.raises(ValueError, match="other settings"):
        workflow.Workflow(str(tmp_path), target="Left").run(
            create_file_table(spark, {})
        )
    [version] = Registry(spark, f"{tmp_path}/registry").versions().collect()
    assert (version.version_no, version.approval_status) == (1, "Approved")

    brute_force.assert_split_sizes(rows)
    numeric, categorical, cleaned = brute_force.read_typed_exports(warehouse)
    joined = [row | cleaned[row["object_key"], row["record_no"]] for row in rows]
    train, test = (
        [row for row in joined if row["split_name"] == s] for s in ("train", "test")
    )
    encode = brute_force.encoder(train, numeric, categorical)
    y, test_y = (
        np.array([row["label"] for row in split_rows]) for split_rows in (train, test)
    )
    scores = np.array([row["proba"] for row in test])
    params = fit_logistic_regression(encode(train), y, brute_force.balanced(y))
    assert scores == pytest.approx(predict(encode(test), params), abs=0.005)
    assert {row["threshold"] for row in rows} == {
        brute_force.find_best_threshold(test_y, scores)
    }
    assert all(row["pred"] == (row["proba"] >= row["threshold"]) for row in test)
    assert sum(row["proba"] is not None for row in rows) == len(test)

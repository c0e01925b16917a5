import random
from pathlib import Path

import pandas as pd
import pytest

from stayscore.cli import main
from stayscore.storage.commits import get_published_folder
from stayscore.storage.tables import StoredTable


def test_stages_run_sequentially_on_csv_exports(spark, tmp_path):
    rng = random.Random(5)
    lines = [f"{n},{'yes' if n + rng.gauss(0, 10) < 30 else 'no'}" for n in range(100)]
    (tmp_path / "raw/march").mkdir(parents=True)
    (tmp_path / "raw/march/a.csv").write_text("\n".join(["months,Left", *lines]))
    raw, splits, model, store, registry, scores = (
        f"{tmp_path}/{name}"
        for name in ("raw", "splits", "model", "store", "registry", "scores")
    )
    main(["explore", raw, f"{tmp_path}/eda", "--target", "Left"])
    main(
        [
            "preprocess",
            raw,
            splits,
            "--target",
            "Left",
            "--test-size",
            ".25",
            "--val-size",
            ".25",
        ]
    )
    main(["train", splits, model, "--c", "10"])
    main(["evaluate", splits, model, "first", store])
    main(["register", model, "first", store, registry])
    with pytest.raises(LookupError, match="no approved version"):
        main(["score", splits, store, registry, scores])
    main(["decide", registry, "1", "--note", "fine"])
    main(["score", splits, store, registry, scores])
    predictions = pd.concat(
        map(
            pd.read_csv,
            Path(get_published_folder(spark, scores)).glob("predictions/*.csv"),
        )
    )
    assert len(predictions) == 25 and 0 < predictions.pred.sum() < 25
    main(["reconcile", splits, scores, "--save", f"{tmp_path}/accounts"])
    assert pd.read_parquet(tmp_path / "accounts").predictions.sum() == 25

    (tmp_path / "april").mkdir()
    (tmp_path / 'april/new, "unlabelled".csv').write_text(
        "town,months\nX,2\nY,95\nZ,\n"
    )
    main(["score-exports", model, f"{tmp_path}/april", scores])
    main(["verify", scores, "--save", f"{tmp_path}/verified"])
    report = pd.read_parquet(tmp_path / "verified")
    assert set(report.file_status) == {"ok"}
    assert report[["predictions", "bad_lines", "flagged"]].sum().tolist() == [3, 0, 1]


def test_ingest_rerun_loads_only_new_files(spark, tmp_path):
    (tmp_path / "uploads").mkdir()
    for name, text in (
        ("a.csv", "tenure,Churn\n1,Yes\n"),
        ("b.csv", "Churn,tenure\nNo, 2\n"),
    ):
        (tmp_path / "uploads" / name).write_text(text)
        main(["ingest", f"{tmp_path}/uploads", f"{tmp_path}/loaded"])
    customers_df = StoredTable(spark, f"{tmp_path}/loaded/customers").read()
    actual = customers_df.select("object_key", "tenure", "label").collect()
    assert sorted(actual) == [("a.csv", 1, 1), ("b.csv", 2, 0)]


def test_verify_reports_empty_files(spark, tmp_path):
    folder = tmp_path / "batch [1] %41"
    folder.mkdir()
    (folder / "good.out").write_text("proba,pred\n0.5,1\n")
    (folder / "nothing.out").touch()
    main(["verify", str(folder), "--save", f"{tmp_path}/result"])
    statuses = pd.read_parquet(tmp_path / "result").set_index("object_key").file_status
    assert sorted(statuses.items()) == [("good.out", "ok"), ("nothing.out", "empty")]


def test_query_runs_by_name_and_saves_artifacts(spark, warehouse, tmp_path):
    output_args = ["--location", f"{tmp_path}/report", "--save", f"{tmp_path}/result"]
    main(["query", "profile_report", warehouse, *output_args])
    assert len(pd.read_parquet(tmp_path / "result")) == 20
    assert Path(
        get_published_folder(spark, f"{tmp_path}/report"), "report.json"
    ).exists()

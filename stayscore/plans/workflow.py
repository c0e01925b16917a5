"""End-to-end workflow from raw exports to predictions, resumable at every stage."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from stayscore.functions.sql import literal
from stayscore.operators.splitting import SplitSettings
from stayscore.operators.versions import APPROVED, PENDING
from stayscore.plans import batch_scoring
from stayscore.plans.evaluation import evaluate_newest_runs
from stayscore.plans.evaluation_documents import evaluation_path
from stayscore.plans.preprocess import ARTIFACTS_FOLDER, preprocess, read_membership
from stayscore.plans.registry import Registry, register_evaluated
from stayscore.plans.training import TrainSettings, as_training_run, train_from_files
from stayscore.sources.column_contract import ColumnContract, SavedArtifacts
from stayscore.sources.files import read_folder
from stayscore.sources.raw_exports import RECORD_KEY, TARGET_HEADER
from stayscore.storage.commits import get_published_folder
from stayscore.storage.documents import exists, read_json, write_json
from stayscore.storage.scratch import scratch_scope

_JOB_NAME = "workflow-model"


@dataclass(frozen=True)
class Workflow:
    """Preprocess, train, evaluate, register, approve and score under one root folder.

    Each stage reads the previous stage's output and is skipped if its own is already published.
    """

    root: str
    group: str = "churn"
    target: str = TARGET_HEADER
    split: SplitSettings = SplitSettings()
    training: TrainSettings = TrainSettings()

    @scratch_scope()
    def run(self, files_df: DataFrame) -> DataFrame:
        """Run the unfinished stages; return every labelled record with its split and prediction."""
        spark = files_df.sparkSession
        self._pin_settings(spark)
        splits_path = self._preprocess(files_df)
        artifacts = SavedArtifacts.load(spark, f"{splits_path}/{ARTIFACTS_FOLDER}")
        run_df = self._train(read_folder(spark, splits_path, "*.csv"), artifacts)
        test_files_df = read_folder(spark, splits_path, "*.csv", "test")
        evaluations_df = self._evaluate(run_df, test_files_df, artifacts.contract)
        serving_model = self._register_and_approve(run_df, evaluations_df)
        scores_path = self._score(test_files_df, artifacts.contract, serving_model)
        return _outcome(spark, splits_path, scores_path, serving_model["threshold"])

    def _preprocess(self, files_df: DataFrame) -> str:
        spark = files_df.sparkSession
        output = f"{self.root}/preprocess"
        if not get_published_folder(spark, output):
            preprocess(files_df, output, self.target, self.split)
        return get_published_folder(spark, output)

    def _train(self, split_files_df: DataFrame, artifacts: SavedArtifacts) -> DataFrame:
        spark = split_files_df.sparkSession
        output = f"{self.root}/train"
        if not get_published_folder(spark, output):
            train_from_files(
                split_files_df, artifacts, output, self.training, prefix=""
            )
        return as_training_run(spark, output, self.group, _JOB_NAME)

    def _evaluate(
        self, run: DataFrame, files_df: DataFrame, contract: ColumnContract
    ) -> DataFrame:
        spark = files_df.sparkSession
        output = f"{self.root}/evaluate"
        if not exists(
            spark, evaluation_path(f"{output}/{ARTIFACTS_FOLDER}", _JOB_NAME)
        ):
            evaluate_newest_runs(
                run, files_df, contract, f"{output}/{ARTIFACTS_FOLDER}", prefix=""
            )
        return read_folder(spark, output, "*.json")

    def _register_and_approve(self, run: DataFrame, evaluations_df: DataFrame) -> dict:
        registry = Registry(run.sparkSession, f"{self.root}/registry")
        if registry.versions().isEmpty():
            register_evaluated(registry, evaluations_df, run)
        version = registry.versions().first()
        if version and version.approval_status == PENDING:
            registry.set_status(
                version.version_id, APPROVED, "Approved by the workflow"
            )
        return batch_scoring.get_approved_model(
            registry.versions(), evaluations_df, self.group
        )

    def _score(
        self, files_df: DataFrame, contract: ColumnContract, serving_model: dict
    ) -> str:
        spark = files_df.sparkSession
        output = f"{self.root}/score"
        if not get_published_folder(spark, output):
            batch_scoring.score_files(
                files_df, contract, serving_model, output, key_columns=RECORD_KEY
            )
        return get_published_folder(spark, output)

    def _pin_settings(self, spark: SparkSession) -> None:
        """Refuse to resume with other settings than the finished stages ran with."""
        path = f"{self.root}/settings.json"
        settings = {
            name: value for name, value in asdict(self).items() if name != "root"
        }
        if not exists(spark, path):
            write_json(spark, path, settings)
        elif read_json(spark, path) != settings:
            raise ValueError(
                f"This workflow was started with other settings; see {path}"
            )


def _outcome(
    spark: SparkSession, splits: str, scores: str, threshold: float
) -> DataFrame:
    predictions_df = batch_scoring.read_scores(spark, scores)
    membership_df = read_membership(spark, splits)
    test_df = membership_df.filter("split_name = 'test'").join(
        predictions_df, list(RECORD_KEY), "left"
    )
    unscored_df = membership_df.filter("split_name != 'test'")
    return test_df.unionByName(unscored_df, allowMissingColumns=True).selectExpr(
        *RECORD_KEY,
        "label",
        "split_name",
        "proba",
        f"{literal(threshold)} AS threshold",
        "pred",
    )

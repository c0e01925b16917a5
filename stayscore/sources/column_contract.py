"""Metadata files that describe the encoded data's schema and preprocessing for downstream jobs."""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from stayscore.functions.sql import literal
from stayscore.functions.values import LABEL_MAPPING
from stayscore.layout import PREPROCESS_PREFIX
from stayscore.operators.preprocessing import Preprocessing
from stayscore.runtime.frames import aggregate
from stayscore.sources.files import read_documents
from stayscore.storage.documents import (
    escape_glob,
    exists,
    read_text,
    write_json,
    write_text,
)

LABEL = "label"

_NAMES_PER_WRITE = 10_000


@dataclass(frozen=True)
class ColumnContract:
    """The feature columns in model input order, and the label column."""

    features: list[str]
    label: str = LABEL

    @classmethod
    def parse(cls, text: str, label: str = LABEL) -> ColumnContract:
        """Parse ``columns.json``, which is either ``{"columns": [...]}`` or a bare list."""
        try:
            document = json.loads(text)
        except json.JSONDecodeError as error:
            raise ValueError(f"The column contract is not JSON: {error}") from error
        names = document.get("columns") if isinstance(document, dict) else document
        if not (
            isinstance(names, list) and all(isinstance(name, str) for name in names)
        ):
            raise ValueError(
                "The column contract must be a list of names, bare or under 'columns'"
            )
        return cls([name for name in names if name not in (label, LABEL)], label)

    @classmethod
    def infer(cls, blocks: DataFrame, label: str = LABEL) -> ColumnContract:
        """Infer a contract from the file headers, with columns in order of first appearance.

        The last column is used as the label if no column is named ``label``.
        """
        header_columns = blocks.selectExpr(
            "object_key", "posexplode(header) AS (position, name)"
        )
        first_occurrences = aggregate(
            header_columns, ["name"], "min(struct(object_key, position)) AS first"
        ).collect()
        columns = [
            row.name for row in sorted(first_occurrences, key=lambda row: row.first)
        ]
        if not columns:
            raise ValueError(
                "There is no column contract, and no header to infer one from"
            )
        label = label if label in columns else columns[-1]
        return cls([name for name in columns if name != label], label)

    def save(
        self,
        spark: SparkSession,
        folder: str,
        feature_names: Iterable[str] | None = None,
        raw_target: str | None = None,
    ) -> None:
        """Write ``columns.json``, and ``schema.json`` with the label and encoded feature names.

        The feature names are streamed in batches, so they need not fit in memory.
        """
        write_json(
            spark, f"{folder}/columns.json", {"columns": [*self.features, self.label]}
        )
        metadata = {
            "raw_target": raw_target,
            "label_column": self.label,
            "label_mapping": LABEL_MAPPING,
            "feature_count": len(self.features),
            "feature_names_after_encoding": [],
        }

        def iter_json_chunks() -> Iterator[str]:
            yield json.dumps(metadata, indent=2).rpartition("]")[0]
            batches = itertools.batched(
                feature_names or self.features, _NAMES_PER_WRITE
            )
            for batch_index, names in enumerate(batches):
                yield (", " if batch_index else "") + json.dumps(
                    names, ensure_ascii=False
                )[1:-1]
            yield "]\n}\n"

        write_text(spark, f"{folder}/schema.json", iter_json_chunks())


@dataclass(frozen=True)
class SavedArtifacts:
    """Preprocessing artifacts for downstream jobs. An artifact is None if its file is missing."""

    contract: ColumnContract | None = None
    class_weights: dict[int, float] | None = None
    label: str = LABEL
    preprocessing: Preprocessing | None = None

    @classmethod
    def read(
        cls, artifacts: DataFrame, prefix: str = PREPROCESS_PREFIX
    ) -> SavedArtifacts:
        """Read the column contract, label column name and class weights from a file table."""
        keys = [
            f"{prefix}{name}.json" for name in ("columns", "class_weights", "schema")
        ]
        label_expr = "get_json_object(string(body), '$.label_column')"
        body_expr = (
            f"IF(object_key = {literal(keys[-1])}, {label_expr}, string(body)) AS body"
        )
        contents = read_documents(artifacts.selectExpr("object_key", body_expr), keys)
        return cls._parse(*map(contents.get, keys))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SavedArtifacts:
        """Load the same artifacts as ``read``, plus the fitted preprocessing, from a folder."""
        paths = f"{folder}/columns.json", f"{folder}/class_weights.json"
        contents = (
            read_text(spark, path) if exists(spark, path) else None for path in paths
        )
        artifacts = cls._parse(
            *contents, _read_saved_label(spark, f"{folder}/schema.json")
        )
        if exists(spark, f"{folder}/preprocessing.json"):
            return replace(artifacts, preprocessing=Preprocessing.load(spark, folder))
        return artifacts

    @classmethod
    def _parse(
        cls, columns_json: str | None, weights_json: str | None, label: str | None
    ) -> SavedArtifacts:
        label = label or LABEL
        return cls(
            None if columns_json is None else ColumnContract.parse(columns_json, label),
            (
                None
                if weights_json is None
                else {int(k): float(v) for k, v in json.loads(weights_json).items()}
            ),
            label,
        )

    def required_contract(self) -> ColumnContract:
        """Return the column contract, or raise ``FileNotFoundError`` if it is missing."""
        if self.contract is None:
            raise FileNotFoundError("Found no column contract (columns.json)")
        return self.contract


def _read_saved_label(spark: SparkSession, schema_path: str) -> str | None:
    """Read only ``label_column`` with Spark, because the file also lists the whole vocabulary."""
    if not exists(spark, schema_path):
        return None
    row = spark.read.json(
        escape_glob(schema_path), "label_column string", multiLine=True
    ).first()
    return row.label_column if row else None

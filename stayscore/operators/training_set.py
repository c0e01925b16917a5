"""Encoded training data cached on the executors for iterative model fitting."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stayscore.functions.sql import array_of, literal, is_in, quote, struct_of
from stayscore.runtime.frames import aggregate
from stayscore.runtime.session import session_setting
from stayscore.runtime.sizing import get_size_limit
from stayscore.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

WHOLE = "all"

_BLOCK_SCHEMA = "part string, n_rows bigint, positives bigint, labels binary, numbers binary, slots binary"
_BLOCK_ROWS = 4_096
# Spark counts a block as one row, so its per-batch row limit does not keep Arrow batches small.
_SMALL_ARROW_BATCHES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
# Otherwise the cache combines blocks into arrays so large they use up to twice their size in heap.
_BLOCKS_CACHED_SINGLY = "spark.sql.inMemoryColumnarStorage.batchSize", "1"


class LossRequest(NamedTuple):
    """A request to evaluate the class-weighted log loss on the given parts at ``point``.

    ``point`` is the parameter vector: the coefficients followed by the intercept.
    """

    parts: Sequence[str]
    weights: tuple[float, float]
    point: np.ndarray


class LossResult(NamedTuple):
    """The result of a ``LossRequest``: total sample weight, loss, gradient and Hessian."""

    weight: float
    value: float
    gradient: np.ndarray
    curvature: np.ndarray

    @staticmethod
    def length(width: int) -> int:
        """Return the flattened length of the four fields for a model with ``width`` features."""
        return 2 + (width + 1) + (width + 1) ** 2

    @classmethod
    def unpack(cls, sums: np.ndarray, width: int) -> LossResult:
        """Unpack the four fields from the flat array that tasks accumulate into."""
        gradient, hessian = np.split(sums[2:], [width + 1])
        return cls(sums[0], sums[1], gradient, hessian.reshape(width + 1, width + 1))


class TrainingSet:
    """Rows of ``label``, ``numbers`` and ``slots``, in named parts such as groups or folds.

    ``numbers`` holds the leading dense features, and ``slots`` the indices of the remaining
    (one-hot) features that are set to 1.

    Rows stay in their input partitions, so a part that holds most of the data causes no skew.
    Each task packs its rows into matrices once; a pass then costs a few matrix products per block.
    Lost blocks are recomputed from lineage. Use it as a context manager.
    """

    def __init__(
        self, encoded_df: DataFrame, width: int, part: str | None = None
    ) -> None:
        self.width = width
        self.is_wide = width > get_size_limit(encoded_df.sparkSession, "newtonWidth")
        part_expr = f"string({quote(part)})" if part else literal(WHOLE)
        self._rows = encoded_df.selectExpr(
            f"{part_expr} AS part", "label", "numbers", "slots"
        )
        sorted_df = self._rows.sortWithinPartitions("part") if part else self._rows
        self._blocks = sorted_df.mapInArrow(_pack_blocks, _BLOCK_SCHEMA)

    @classmethod
    def of_array(
        cls, rows: DataFrame, features: str, width: int, part: str | None = None
    ) -> TrainingSet:
        """Create a training set from one dense array expression containing all features."""
        dense_df = rows.selectExpr(
            "*", f"{features} AS numbers", f"{array_of([], 'INT')} AS slots"
        )
        return cls(dense_df, width, part)

    @classmethod
    def of_columns(
        cls, rows: DataFrame, features: Sequence[str], part: str | None = None
    ) -> TrainingSet:
        """Create a training set from one numeric column per feature."""
        features_expr = array_of(
            (f"double({quote(name)})" for name in features), "DOUBLE"
        )
        return cls.of_array(rows, features_expr, len(features), part)

    def __enter__(self) -> TrainingSet:
        with session_setting(self._blocks.sparkSession, *_BLOCKS_CACHED_SINGLY):
            self._blocks.persist()
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    @cached_property
    def probes_per_pass(self) -> int:
        """The number of loss requests whose results fit within the size limit of one pass."""
        max_bytes = get_size_limit(self._rows.sparkSession, "trainingSumBytes")
        return max(1, max_bytes // (8 * LossResult.length(self.width)))

    def part_sizes(self) -> DataFrame:
        """Return ``n_rows`` and ``positives`` for each ``part``."""
        if self.is_wide:
            return aggregate(
                self._rows, ["part"], "count(*) AS n_rows", "sum(label) AS positives"
            )
        return aggregate(
            self._blocks,
            ["part"],
            "sum(n_rows) AS n_rows",
            "sum(positives) AS positives",
        )

    def label_counts(self) -> tuple[int, int]:
        """Return the row counts for label 0 and label 1 in a set that is not divided into parts."""
        sizes = {
            part: (n_rows - n_pos, n_pos)
            for part, n_rows, n_pos in self.part_sizes().collect()
        }
        return sizes.get(WHOLE, (0, 0))

    def measure(self, probes: Sequence[LossRequest]) -> list[LossResult]:
        """Evaluate all loss requests in one pass.

        Python workers hold a few blocks at a time regardless of partition size, and tasks emit only
        partial sums. If there are too many to collect to the driver, Spark aggregates them first.
        """
        totals = np.zeros((len(probes), LossResult.length(self.width)))
        requested_parts = sorted({part for probe in probes for part in probe.parts})
        sums_df = self._blocks.filter(is_in("part", requested_parts)).mapInArrow(
            partial(_sum_losses, probes=probes, width=self.width),
            "probe bigint, sums array<double>",
        )
        if self._task_count * len(probes) < self.probes_per_pass:
            table = _collect_as_arrow(sums_df)
            for probe, values in zip(
                table["probe"].to_pylist(), table["sums"].to_numpy()
            ):
                totals[probe] += values
        else:
            entries_df = sums_df.selectExpr(
                "probe", "posexplode(sums) AS (entry, value)"
            )
            table = _collect_as_arrow(
                aggregate(entries_df, ["probe", "entry"], "sum(value) AS value")
            )
            totals[table["probe"].to_numpy(), table["entry"].to_numpy()] = table[
                "value"
            ].to_numpy()
        return [LossResult.unpack(total, self.width) for total in totals]

    @cached_property
    def _task_count(self) -> int:
        return self._blocks.rdd.getNumPartitions()

    def as_vectors(
        self, parts: Sequence[str], weights: tuple[float, float]
    ) -> DataFrame:
        """Return the given parts as ``label``, ``weight`` and sparse ``features`` for MLlib."""
        active_indices = "filter(slots, slot -> slot >= 0)"
        vector_expr = struct_of(
            type="0Y",
            size=str(self.width),
            indices=f"concat(transform(numbers, (number, position) -> position), {active_indices})",
            values=f"concat(numbers, array_repeat(1D, size({active_indices})))",
        )
        rows = self._rows.filter(is_in("part", parts)).selectExpr(
            "double(label) AS label",
            f"IF(label = 1, {literal(weights[1])}, {literal(weights[0])}) AS weight",
            f"{vector_expr} AS features",
        )
        # SQL cannot cast a struct to a vector, but the two have the same layout in Arrow.
        schema = StructType(rows.schema.fields[:2]).add("features", VectorUDT())
        return rows.mapInArrow(lambda batches: batches, schema)


def _collect_as_arrow(sums: DataFrame) -> pa.Table:
    with session_setting(sums.sparkSession, *_SMALL_ARROW_BATCHES):
        return sums.toArrow()


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack consecutive rows of the same part into blocks of serialized arrays."""
    for batch in batches:
        labels = batch["label"].to_numpy().astype(bool)
        dense_values = batch["numbers"].flatten().to_numpy().reshape(len(batch), -1)
        one_hot_indices = (
            batch["slots"].flatten().fill_null(-1).to_numpy().reshape(len(batch), -1)
        )
        part_codes = batch["part"].dictionary_encode().indices.to_numpy()
        part_starts = np.flatnonzero(np.diff(part_codes)) + 1
        bounds = sorted(
            {*part_starts.tolist(), *range(0, len(batch), _BLOCK_ROWS), len(batch)}
        )
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "part": batch["part"][start].as_py(),
                    "n_rows": end - start,
                    "positives": int(labels[start:end].sum()),
                    "labels": labels[start:end].tobytes(),
                    "numbers": dense_values[start:end].tobytes(),
                    "slots": one_hot_indices[start:end].tobytes(),
                }
                for start, end in itertools.pairwise(bounds)
            ]
        )


def _build_design_matrix(block: dict, width: int) -> np.ndarray:
    """Build the block's dense design matrix, with a trailing intercept column of ones.

    Unseen categories have index -1, which maps to the intercept column and so has no effect.
    """
    n_rows = block["n_rows"]
    dense_values = np.frombuffer(block["numbers"]).reshape(n_rows, -1)
    one_hot_indices = np.frombuffer(block["slots"], np.int32).reshape(n_rows, -1)
    design = np.zeros((n_rows, width + 1))
    design[:, : dense_values.shape[1]] = dense_values
    design[np.arange(n_rows)[:, None], one_hot_indices] = 1.0
    design[:, -1] = 1.0
    return design


def _sum_losses(
    batches: Iterator[pa.RecordBatch], probes: Sequence[LossRequest], width: int
) -> Iterator[pa.RecordBatch]:
    request_indices_by_part = defaultdict(list)
    for index, probe in enumerate(probes):
        for part in probe.parts:
            request_indices_by_part[part].append(index)
    totals = defaultdict(float)
    for batch in batches:
        for block in batch.to_pylist():
            design = _build_design_matrix(block, width)
            labels = np.frombuffer(block["labels"], bool)
            for index in request_indices_by_part[block["part"]]:
                totals[index] += _compute_loss_sums(design, labels, probes[index])
    if totals:
        yield pa.RecordBatch.from_pydict(
            {"probe": list(totals), "sums": list(totals.values())}
        )


def _compute_loss_sums(
    design: np.ndarray, labels: np.ndarray, probe: LossRequest
) -> np.ndarray:
    """Return weight, loss, gradient and Hessian as a flat array, without overflow at any margin."""
    sign = np.where(labels, 1.0, -1.0)
    weight = np.where(labels, probe.weights[1], probe.weights[0])
    margin = sign * (design @ probe.point)
    exp_term = np.exp(-np.abs(margin))
    loss = np.log1p(exp_term) + np.maximum(-margin, 0.0)
    error_prob = np.where(margin > 0, exp_term, 1.0) / (1.0 + exp_term)
    scaled_design = design * (np.sqrt(weight * exp_term) / (1.0 + exp_term))[:, None]
    gradient = -(weight * sign * error_prob) @ design
    hessian = scaled_design.T @ scaled_design
    return np.concatenate([[weight.sum(), weight @ loss], gradient, hessian.ravel()])

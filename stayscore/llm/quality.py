"""Document quality classifier using a factorization machine on word, structure and metadata features.

The model is trained on a bounded sample of labelled documents. Scoring requires no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from stayscore.functions.sql import array_of
from stayscore.llm.factorization import FactorizationMachine, SparseRows
from stayscore.llm.tables import (
    ROW_KEY,
    sample_by_hash,
    stored_steps,
    with_text_columns,
)
from stayscore.llm.words import TokenizedTexts, as_bytes, list_array, segment_sums
from stayscore.runtime.frames import aggregate
from stayscore.storage.scratch import materialize

# Character classes whose relative frequencies are used as structural features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "|\t",
    "#$%&*+=@^_~<>{}[]\\/",
    "\n",
)
_BYTE_CLASS_MASKS = np.array(
    [
        [chr(byte) in char_class for char_class in _CHARACTER_CLASSES]
        for byte in range(256)
    ]
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 6
_WORD_BUCKETS = 1 << 14
_METADATA_BUCKETS = 1 << 10


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine with its feature scaling parameters and metadata expressions."""

    machine: FactorizationMachine
    centre: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the predicted probability of good quality.

        Each row is scored independently on its full text, with null treated as an empty string.
        Empty input returns no rows.
        """
        model = self.machine
        mean = self.centre
        scale = self.spread

        def score_batch(texts: pa.Array, metadata: pa.Array) -> list[np.ndarray]:
            word_vectors, statistics = _text_features(texts)
            features = _assemble_features(
                word_vectors, (statistics - mean) / scale, metadata
            )
            return [model.probabilities(features)]

        return with_text_columns(
            documents, score_batch, "score double", _hash_metadata(self.metadata)
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    sample_documents: int = 6_000,
) -> QualityModel:
    """Fit a model to ``labels.quality`` (0 or 1, by ``doc_id``) on up to ``sample_documents`` texts.

    ``metadata`` lists SQL expressions over the documents to use as categorical features, with null
    as its own category. Labels that are not 0 or 1 or have no matching document are ignored, and
    multiple labels for one id are averaged. With no labelled documents, every score is 0.5.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    with stored_steps(documents):
        targets = materialize(
            aggregate(valid_labels, ["doc_id"], "avg(quality) AS label")
        )
        sampled_targets = sample_by_hash(
            targets, "xxhash64(doc_id)", str(targets.count()), sample_documents
        )
        inputs = documents.select(
            "doc_id",
            "text",
            F.expr(ROW_KEY).alias("row_key"),
            _hash_metadata(metadata).alias("metadata"),
        )
        featurized = with_text_columns(
            inputs.join(broadcast(sampled_targets), "doc_id"),
            _extract_feature_arrays,
            "features array<int>, values array<float>, statistics array<double>",
        )
        examples = featurized.drop("text").dropDuplicates(["row_key"])
        sample = examples.orderBy("row_key").limit(sample_documents).toArrow()
    columns = {name: sample[name].combine_chunks() for name in sample.column_names}
    word_vectors = SparseRows(
        columns["features"].flatten().to_numpy(),
        columns["values"].flatten().to_numpy(),
        columns["features"].offsets.to_numpy(),
    )
    statistics = columns["statistics"].flatten().to_numpy().reshape(-1, _NUM_STATISTICS)
    scaling_data = statistics if len(sample) else np.zeros((1, _NUM_STATISTICS))
    mean = scaling_data.mean(axis=0)
    scale = scaling_data.std(axis=0) + 0.02
    features = _assemble_features(
        word_vectors, (statistics - mean) / scale, columns["metadata"]
    )
    n_features = _WORD_BUCKETS + _METADATA_BUCKETS + _NUM_STATISTICS
    model = FactorizationMachine.fit(features, columns["label"].to_numpy(), n_features)
    return QualityModel(model, mean, scale, tuple(metadata))


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hash_exprs = (
        f"pmod(xxhash64({index}, string({expr})), {_METADATA_BUCKETS})"
        for index, expr in enumerate(metadata)
    )
    return F.expr(array_of(hash_exprs, "BIGINT"))


def _assemble_features(
    word_vectors: SparseRows, statistics: np.ndarray, metadata: pa.Array
) -> SparseRows:
    if not len(metadata):
        return word_vectors
    categories = metadata.flatten().to_numpy().reshape(len(metadata), -1)
    statistic_indices = _WORD_BUCKETS + _METADATA_BUCKETS + np.arange(_NUM_STATISTICS)
    with_metadata = word_vectors.extended(_WORD_BUCKETS + categories, np.float32(0.5))
    return with_metadata.extended(statistic_indices, statistics.clip(-6, 6) / 2)


def _extract_feature_arrays(texts: pa.Array) -> list[pa.Array]:
    word_vectors, statistics = _text_features(texts)
    sparse_arrays = [
        list_array(array, word_vectors.bounds)
        for array in (word_vectors.features, word_vectors.values)
    ]
    return [*sparse_arrays, list_array(statistics)]


def _text_features(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return each text's L2-normalized hashed bag-of-words vector and structural statistics."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    n_words = np.maximum(words.lengths, 1)
    row_indices = np.repeat(np.arange(len(texts)), words.lengths)
    word_keys = row_indices * _WORD_BUCKETS + (words.hashes() % _WORD_BUCKETS).astype(
        np.int64
    )
    unique_keys, counts = np.unique(word_keys, return_counts=True)
    offsets = np.searchsorted(unique_keys, np.arange(len(texts) + 1) * _WORD_BUCKETS)
    term_frequencies = counts / n_words[unique_keys // _WORD_BUCKETS]
    word_vectors = SparseRows(
        (unique_keys % _WORD_BUCKETS).astype(np.int32),
        np.sqrt(term_frequencies).astype(np.float32),
        offsets,
    )

    def compute_word_fraction(matched_rows: np.ndarray) -> np.ndarray:
        return np.bincount(matched_rows, minlength=len(texts)) / n_words

    bigrams = (word_keys[:-1] * _WORD_BUCKETS + word_keys[1:] % _WORD_BUCKETS)[
        row_indices[:-1] == row_indices[1:]
    ]
    bigrams.sort()
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in as_bytes(texts)
        ]
    )
    n_bytes = np.maximum(byte_counts.sum(axis=1), 1)
    statistics = [
        np.sqrt(byte_counts @ _BYTE_CLASS_MASKS / n_bytes[:, None]),
        np.log(n_words),
        np.log(n_bytes / n_words),
        np.diff(offsets) / n_words,
        np.sqrt(segment_sums(np.square(term_frequencies), offsets)),
        compute_word_fraction(row_indices[1:][word_keys[1:] == word_keys[:-1]]),
        compute_word_fraction(
            bigrams[1:][bigrams[1:] == bigrams[:-1]] // _WORD_BUCKETS**2
        ),
    ]
    return word_vectors, np.column_stack(statistics)

"""Word- and document-level language identification, with support for code-switching.

A conditional random field is fitted on a bounded sample, then labels the words of each line using
the forward-backward algorithm. Inference requires no shuffle. Each document is assigned the most
common language among its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stayscore.functions.sql import literal
from stayscore.llm.crf import WordTagger
from stayscore.llm.tables import (
    ROW_KEY,
    sample_by_hash,
    with_join_hint,
    stored_steps,
    temp_column_name,
    with_text_columns,
)
from stayscore.llm.words import TokenizedTexts, concat_ranges, segment_sums
from stayscore.runtime.frames import aggregate
from stayscore.storage.scratch import materialize

UNDETERMINED = "und"

_MAX_CHAIN_LENGTH = 1_024


@dataclass(frozen=True)
class LanguageModel:
    """The learned ``languages`` in code point order, and their tagger (None if untrained)."""

    languages: tuple[str, ...] = ()
    tagger: WordTagger | None = None

    def tag(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word probabilities for ``und`` and each language, and each text's offsets.

        With a trained model, a word is undetermined if and only if it contains no letters.
        """
        lines = pc.split_pattern(texts.fill_null(""), "\n")
        sequences = TokenizedTexts.of(lines.flatten())
        offsets = sequences.bounds[lines.offsets.to_numpy()]
        if self.tagger is None:
            return np.ones((len(sequences.codes), 1)), offsets
        marginals, has_letters = self.tagger.tag(_split_long_lines(sequences))
        return (
            np.column_stack([~has_letters, marginals * has_letters[:, None]]),
            offsets,
        )

    def names(self, indices: np.ndarray) -> pa.Array:
        """Map column indices of the ``tag`` probability matrix to language codes."""
        return pa.array([UNDETERMINED, *self.languages]).take(indices)


def fit_language_model(
    documents: DataFrame, sample_documents: int = 4_000, excerpt_length: int = 600
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using a sample roughly balanced across languages.

    The sample contains one random excerpt from each of at most ``sample_documents`` distinct rows.
    Rows with a null ``lang`` or ``text`` and excerpts with no letters are excluded.
    """
    labelled = documents.filter("lang IS NOT NULL AND text IS NOT NULL")
    n_starts_expr = f"greatest(length(text) - {excerpt_length}, 0) + 1"
    excerpt_expr = f"substring(text, int(pmod(row_key, {n_starts_expr})) + 1, {excerpt_length}) AS excerpt"
    keyed = labelled.selectExpr("string(lang) AS lang", f"{ROW_KEY} AS row_key", "text")
    with stored_steps(documents):
        lang_counts = materialize(aggregate(keyed, ["lang"], "count(*) AS population"))
        excerpts = keyed.join(with_join_hint(lang_counts), "lang").selectExpr(
            "* EXCEPT (text)", excerpt_expr
        )
        sampled_df = sample_by_hash(excerpts, "row_key", "population", sample_documents)
        sample = sampled_df.filter(f"excerpt RLIKE {literal(r'\p{L}')}").toArrow()
    if not len(sample):
        return LanguageModel()
    languages = sorted(set(sample["lang"].to_pylist()))
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    tokens = TokenizedTexts.of(sample["excerpt"].combine_chunks())
    return LanguageModel(
        tuple(languages), WordTagger.fit(tokens, labels, len(languages))
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the expected fraction of words in the predicted language.

    Words with no letters are ignored, and ties go to the first language. Null texts and texts with
    no letters get ``und`` with score 0, as do all texts if the model is untrained. Each row is
    classified independently on its full text. Existing columns with these names are overwritten,
    and empty input produces empty output.
    """
    schema = "lang_pred string, score double"
    return with_text_columns(
        documents, lambda texts: _predict_dominant_language(texts, model), schema
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, least_score: float = 0.5
) -> DataFrame:
    """Keep rows whose dominant language scores at least ``least_score``, preserving all columns."""

    def meets_threshold(texts: pa.Array) -> list[np.ndarray]:
        _, scores = _predict_dominant_language(texts, model)
        return [(scores > 0) & (scores >= least_score)]

    flag_col = temp_column_name()
    return (
        with_text_columns(documents, meets_threshold, f"{flag_col} boolean")
        .filter(flag_col)
        .drop(flag_col)
    )


def label_words(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``word_langs``, the most likely language of each word (empty for null text)."""

    def predict_word_languages(texts: pa.Array) -> list[pa.Array]:
        probabilities, offsets = model.tag(texts)
        languages = model.names(probabilities.argmax(axis=1))
        return [pa.ListArray.from_arrays(offsets.astype(np.int32), languages)]

    return with_text_columns(
        documents, predict_word_languages, "word_langs array<string>"
    )


def _split_long_lines(lines: TokenizedTexts) -> TokenizedTexts:
    """Split very long lines into chunks so that they can be tagged together as a batch."""
    chunk_counts = -(-lines.lengths // _MAX_CHAIN_LENGTH)
    chunk_offsets = (
        concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * _MAX_CHAIN_LENGTH
    )
    starts = np.repeat(lines.bounds[:-1], chunk_counts) + chunk_offsets
    return lines._replace(bounds=np.append(starts, lines.bounds[-1]))


def _predict_dominant_language(
    texts: pa.Array, model: LanguageModel
) -> tuple[pa.Array, np.ndarray]:
    expected_counts = segment_sums(*model.tag(texts))
    expected_counts[:, 0] = 0
    scores = expected_counts.max(axis=1) / np.maximum(expected_counts.sum(axis=1), 0.5)
    return model.names(expected_counts.argmax(axis=1)), scores

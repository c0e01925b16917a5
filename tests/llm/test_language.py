"""Language identification tests using two synthetic languages generated from syllables."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from stayscore.llm.crf import forward_backward
from stayscore.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
    label_words,
)
from tests.llm.corpora import documents, make_edge_case_rows

_SYLLABLES = {
    "north": "kr \xf6 sk ung tz".split(),
    "south": "la mi \xf1o ve ia".split(),
}
_SCHEMA = "doc_id bigint, text string, lang string"


def _generate_text(rng: random.Random, language: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES[language], k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    languages = ["north"] * 300 + ["south"] * 12
    rows = [
        (n, f"ok {_generate_text(rng, lang, 30)} ok", lang)
        for n, lang in enumerate(languages)
    ]
    rows += [
        (None, None, "silent"),
        (1, "1 2 3", "digits"),
        (2, "unlabelled", None),
        rows[0],
    ]
    return fit_language_model(documents(spark, rows, _SCHEMA), sample_documents=20)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(9, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = [0, 3, 3, 4, 9]
    marginals = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in itertools.pairwise(sorted(set(offsets))):
        positions = np.arange(start, stop)
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))))
        scores = emissions[positions, paths].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(emissions, np.array(offsets), transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_word_labels_follow_language_switch_and_use_context_for_shared_words(
    spark, model
):
    rng = random.Random(13)
    north = _generate_text(rng, "north", 2)
    south = _generate_text(rng, "south", 2)
    text = f"{north} ok {north} 42 {south} ok {south}"
    [row] = label_words(documents(spark, [(1, text)]), model).collect()
    assert row.word_langs == ["north"] * 5 + ["und"] + ["south"] * 5


def test_detects_language_switch_within_long_line(model):
    rng = random.Random(15)
    texts = [
        None,
        f"{_generate_text(rng, 'north', 2_500)} {_generate_text(rng, 'south', 1_500)}",
        "",
    ]
    marginals, offsets = model.tag(pa.array(texts))
    assert offsets.tolist() == [0, 0, 4_000, 4_000]
    assert (
        model.names(marginals.argmax(axis=1)).to_pylist()
        == ["north"] * 2_500 + ["south"] * 1_500
    )
    assert not len(model.tag(pa.array([None], pa.string()))[0])


def test_predicts_known_language_unless_text_has_no_letters(spark, model):
    rng = random.Random(14)
    mixed_text = (
        f"{_generate_text(rng, 'north', 6)}\n{_generate_text(rng, 'south', 14).upper()}"
    )
    corpus_df = documents(
        spark, [(1, mixed_text), (2, "12 ... \xb2"), *make_edge_case_rows(10)]
    )
    rows = identify_language(corpus_df, model).collect()
    assert model.languages == ("north", "south") and len(rows) == 14
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in model.languages if has_letter else row.lang_pred == "und"
        )
        assert 0.5 <= row.score <= 1 if has_letter else row.score == 0
    [mixed_row] = [row for row in rows if row.doc_id == 1]
    assert (mixed_row.lang_pred, mixed_row.score) == (
        "south",
        pytest.approx(0.7, abs=0.02),
    )
    filtered_df = filter_by_language_score(corpus_df, model, least_score=0.75)
    assert filtered_df.columns == corpus_df.columns
    assert filtered_df.count() == sum(row.score >= 0.75 for row in rows)


def test_language_is_undetermined_without_training_labels(spark):
    corpus_df = documents(spark, [(1, "some text", None)], _SCHEMA)
    [row] = identify_language(corpus_df, fit_language_model(corpus_df)).collect()
    assert (row.lang_pred, row.score) == ("und", 0)

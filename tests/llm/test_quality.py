import itertools
import random

import numpy as np
import pytest

from stayscore.llm.factorization import FactorizationMachine, SparseRows
from stayscore.llm.quality import fit_quality
from stayscore.runtime.frames import create_local_dataframe
from tests.llm.corpora import documents, make_edge_case_rows, generate_words


def test_linear_time_margin_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=9), rng.normal(size=(3, 9))
    )
    rows = SparseRows(
        np.array([0, 2, 3, 7, 4]), rng.normal(size=5), np.array([0, 4, 4, 5])
    )
    for margin, (start, stop) in zip(
        model.margins(rows), itertools.pairwise(rows.bounds)
    ):
        entries = list(zip(rows.features[start:stop], rows.values[start:stop]))
        linear = sum(model.linear[feature] * value for feature, value in entries)
        pairwise = sum(
            model.factors[:, i] @ model.factors[:, j] * x_i * x_j
            for (i, x_i), (j, x_j) in itertools.combinations(entries, 2)
        )
        assert margin == pytest.approx(model.bias[0] + linear + pairwise)


def test_factorization_machine_learns_xor():
    rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    xor_labels = np.array([0, 1, 1, 0])
    model = FactorizationMachine.fit(rows, xor_labels, width=4)
    assert model.probabilities(rows) == pytest.approx(xor_labels, abs=0.05)


def test_model_fit_on_bounded_sample_detects_junk_and_scores_edge_cases(spark):
    rng = random.Random(11)
    # Synthetic junk: a single uppercase word, repeated.
    texts = [generate_words(rng, 50) if n % 2 else [f"W{n}!!"] * 50 for n in range(200)]
    rows = [*enumerate(map(" ".join, texts)), *make_edge_case_rows(1_000)]
    labels = [(n, n % 2) for n in range(120)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (-5, 1),
    ]
    corpus_df = documents(spark, rows).selectExpr(
        "*", "nullif(doc_id % 3, 0) AS channel"
    )
    labels_df = create_local_dataframe(spark, labels, "doc_id bigint, quality int")
    scored = (
        fit_quality(corpus_df, labels_df, ["channel"], sample_documents=60)
        .score(corpus_df)
        .collect()
    )
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert all(
        round(row.score) == row.doc_id % 2 for row in scored if row.doc_id in range(200)
    )


def test_scores_default_to_half_without_labels(spark):
    corpus_df = documents(spark, [(1, "some text"), (2, None)])
    model = fit_quality(
        corpus_df, create_local_dataframe(spark, [], "doc_id bigint, quality int")
    )
    assert [row.score for row in model.score(corpus_df).collect()] == [0.5, 0.5]

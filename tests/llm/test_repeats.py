import itertools
import random

import pytest

from stayscore.llm.repeats import remove_repeats
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    split_words,
)


def _brute_force_repeats(rows: list[tuple], window: int) -> list[tuple]:
    first_doc_ids, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        words = split_words(text)
        removed = [False] * len(words)
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if (
                first_doc_ids.setdefault(
                    " ".join(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed[start : start + window] = [True] * window
        flag_pairs = itertools.pairwise([False, *removed, False])
        spans = list(
            itertools.batched((n for n, (a, b) in enumerate(flag_pairs) if a != b), 2)
        )
        kept_text = " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
        results.append((doc_id, spans, len(words), sum(removed), kept_text))
    return results


def _make_corpus(window: int) -> list[tuple]:
    rng = random.Random(window)
    passage = generate_words(rng, window + 10)
    page = generate_words(rng, 6 * window)
    texts = [
        generate_words(rng, rng.randrange(30), 3) + passage + generate_words(rng, 20, 3)
        for _ in range(40)
    ]
    texts += [page] * 30 + [replace_random_words(rng, page, 3) for _ in range(10)]
    texts += [page[5 : 5 + length] for length in (window - 1, window, window + 1)]
    texts += [["la"] * length for length in (window - 1, window, 3 * window)]
    texts += [
        ["x", "y", "z"] * window,
        ["y", "z", "x"] * window,
        generate_words(rng, window) * 3,
    ]
    texts += [
        [word.upper() for word in page],
        *(generate_words(rng, 200, 2) for _ in range(5)),
    ]
    ids = rng.sample(range(-300, 300), len(texts))
    return [
        *zip(ids, (rng.choice([" ", "\n\t"]).join(text) for text in texts)),
        *make_edge_case_rows(1_000),
    ]


@pytest.mark.parametrize(
    ("window", "group_suffixes", "broadcast_bytes"),
    [(50, 1 << 14, 1 << 20), (50, 24, 0), (7, 60, 1 << 20)],
    ids=["roomy", "crowded", "short"],
)
def test_remove_repeats_matches_brute_force(
    spark, limits, window, group_suffixes, broadcast_bytes
):
    rows = _make_corpus(window)
    with limits(broadcastBytes=broadcast_bytes):
        deduplicated = remove_repeats(
            documents(spark, rows), window, group_suffixes
        ).collect()
    actual = [
        (
            row.doc_id,
            list(map(tuple, row.spans)),
            row.n_words,
            row.n_removed,
            row.kept_text,
        )
        for row in deduplicated
    ]
    assert sort_rows(actual) == sort_rows(_brute_force_repeats(rows, window))
    assert {row.row_key for row in deduplicated} == {"extra"}

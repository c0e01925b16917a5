import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from stayscore.llm.components import EDGE_SCHEMA, connected_components
from stayscore.llm.minhash import MinHash
from stayscore.llm.near_duplicates import find_near_duplicates
from stayscore.llm.tiles import assign_tiles, filter_shared_buckets
from stayscore.runtime.frames import create_local_dataframe
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    label_connected_components,
    split_words,
)


def _shingles(text: str | None) -> set:
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words}


def _brute_force_duplicates(rows: list[tuple]) -> list[tuple]:
    docs = [(doc_id, _shingles(text)) for doc_id, text in rows]
    docs_with_id = [
        (doc_id, shingles) for doc_id, shingles in docs if doc_id is not None
    ]
    edges = [
        (src, dst)
        for (src, left), (dst, right) in itertools.combinations(docs_with_id, 2)
        if (n_shared := len(left & right))
        and 100 * n_shared >= 85 * (len(left) + len(right) - n_shared)
    ]
    components = label_connected_components(dict(docs_with_id), edges)
    return [
        (n, len(shingles), components.get(n), n == components.get(n))
        for n, shingles in docs
    ]


def _make_corpus() -> list[tuple]:
    rng = random.Random(2)
    base, mutated, boundary = (
        generate_words(rng, 120),
        generate_words(rng, 200),
        generate_words(rng, 104),
    )
    texts = [
        replace_random_words(rng, base, rng.choice([0, 1, 1, 2, 3, 5]))
        for _ in range(150)
    ]
    texts += [mutated := replace_random_words(rng, mutated, 2) for _ in range(25)]
    texts += [boundary, boundary[:89], boundary[16:]]
    texts += [base[:60] + generate_words(rng, rng.randrange(1, 40)) for _ in range(40)]
    texts += [
        ["Two", "words"],
        ["tWO", "\n", "WORDS"],
        ["\xc9"],
        ["\xe9"],
        ["a"] * 5,
        ["a"] * 90,
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    return [*zip(ids, map(" ".join, texts)), *make_edge_case_rows(1_000)]


@pytest.mark.parametrize(
    ("block_shingles", "broadcast_bytes"),
    [(1 << 19, 1 << 20), (2_048, 0)],
    ids=["roomy", "tight"],
)
def test_components_match_brute_force(spark, limits, block_shingles, broadcast_bytes):
    rows = _make_corpus()
    with limits(broadcastBytes=broadcast_bytes):
        components_df = find_near_duplicates(
            documents(spark, rows), MinHash(0.85), block_shingles
        )
    assert sort_rows(components_df.collect()) == sort_rows(
        _brute_force_duplicates(rows)
    )


def test_tiles_pair_resolved_rows_only_with_unresolved_rows(spark):
    members_df = spark.range(1_003).selectExpr(
        "id AS row_key", "7L AS bucket", "1L AS load"
    )
    flagged_df = filter_shared_buckets(members_df).selectExpr(
        "*", "row_key % 400 != 0 AS settled"
    )
    assignments_df = assign_tiles(flagged_df, block_load=10).selectExpr("inline(tiles)")
    tile_sizes = assignments_df.groupBy("low_block", "high_block").count().collect()
    assert len(tile_sizes) == 101 and max(row["count"] for row in tile_sizes) == 10 + 3


def test_connected_components_resolves_long_chains_and_hubs_across_tasks(spark):
    rng = random.Random(3)
    path = rng.sample(range(100), 100)
    edges = [
        *itertools.pairwise(path),
        *((999, n) for n in range(200, 260)),
        (500, 500),
        (1, None),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges * 2, EDGE_SCHEMA), task_links=40
    )
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in [*range(201, 260), 999]
    ]
    assert sorted(components_df.collect()) == expected


def test_pruning_bounds_match_beta_posterior():
    minhash = MinHash(threshold=0.85, miss_probability=1e-4)
    similarity = np.linspace(0, 1, 200_001)

    def compute_tail_probability(n_matches: int, n_compared: int) -> float:
        density = similarity**n_matches * (1 - similarity) ** (n_compared - n_matches)
        return density[similarity >= 0.85].sum() / density.sum()

    for batch, min_matches in enumerate(minhash.least_matches, 1):
        assert compute_tail_probability(min_matches - 1, 32 * batch) < 1e-4
        assert compute_tail_probability(min_matches, 32 * batch) >= 1e-4
    n_bands, rows_per_band = minhash.banding
    assert (1 - 0.85**rows_per_band) ** n_bands <= 1e-4


def test_signatures_estimate_jaccard_and_only_dissimilar_pairs_are_pruned():
    rng, minhash = random.Random(4), MinHash(0.85)
    base = generate_words(rng, 400)
    texts = [
        " ".join(replace_random_words(rng, base, n_edits))
        for n_edits in [0, *[6] * 200, *[40] * 200]
    ]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    query, *candidates = map(_shingles, texts)
    jaccard = np.array(
        [len(query & candidate) / len(query | candidate) for candidate in candidates]
    )
    errors = (signatures[1:] == signatures[0]).mean(axis=1) - jaccard
    assert np.std(errors / np.sqrt(jaccard * (1 - jaccard))) < 1.2 / math.sqrt(
        minhash.length
    )
    assert minhash.survivors(signatures, 0, np.arange(1, 401)).tolist() == list(
        range(1, 201)
    )

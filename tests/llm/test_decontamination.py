import itertools
import random

import pytest

from stayscore.llm.decontamination import (
    SEED_MASKS,
    MATCHES,
    WINDOW,
    find_overlaps,
    flag_contaminated,
)
from stayscore.runtime.frames import create_local_dataframe
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_words,
)

_BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_seed_masks_tolerate_all_allowed_substitutions():
    placements = [
        {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for shift in range(WINDOW - len(mask) + 1)
    ]
    for mismatch_positions in itertools.combinations(range(WINDOW), WINDOW - MATCHES):
        assert any(placement.isdisjoint(mismatch_positions) for placement in placements)


def _brute_force_overlap(doc_words: list[str], item_words: list[str]):
    for shift in range(-len(item_words), len(doc_words)):
        aligned_positions = range(
            max(shift, 0), min(shift + len(item_words), len(doc_words))
        )
        matches = [
            pos
            for pos in aligned_positions
            if doc_words[pos] == item_words[pos - shift]
        ]
        windows = (
            [pos for pos in matches if start <= pos < start + 16] for start in matches
        )
        overlap = [
            n
            for window in windows
            if len(window) >= max(8, min(13, len(item_words)))
            for n in window
        ]
        if overlap:
            yield min(overlap), max(overlap) + 1, min(overlap) - shift


@pytest.mark.parametrize("broadcast_bytes", [1 << 25, 0], ids=["broadcast", "shuffled"])
def test_overlaps_match_brute_force(spark, limits, broadcast_bytes):
    rng = random.Random(6)
    items = [generate_words(rng, length) for length in (7, 8, 12, 14, 16, 20, 40)] + [
        ["ha"] * 15
    ]
    texts = [
        generate_words(rng, rng.randrange(4))
        + replace_random_words(rng, item, n_edits)
        + generate_words(rng, rng.randrange(4))
        for item in items
        for n_edits in (0, 1, 2, 3, 3, 3, 4, 5, 7)
    ]
    expected = [
        (doc_id, item_id, *overlap)
        for (doc_id, text), (item_id, item) in itertools.product(
            enumerate(texts), enumerate(items)
        )
        for overlap in _brute_force_overlap(text, item)
    ]
    corpus_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = create_local_dataframe(
        spark, enumerate(map(" ".join, items)), _BENCHMARK_SCHEMA
    )
    with limits(broadcastBytes=broadcast_bytes):
        overlaps_df = find_overlaps(corpus_df, benchmark_df).drop("row_key")
    assert len(expected) > 20 and sort_rows(overlaps_df.collect()) == sort_rows(
        expected
    )


def test_flags_contamination_per_row_regardless_of_doc_id(spark):
    item = generate_words(random.Random(7), 20)
    leaked_text = " ".join(item)
    reformatted_text = "So: " + ", -- ".join(item).upper() + "!"
    contaminated_rows = [
        (1, leaked_text),
        (1, leaked_text),
        (2, reformatted_text),
        (None, leaked_text),
    ]
    clean_rows = [
        (1, "another text"),
        (3, " ".join(item[:12])),
        *make_edge_case_rows(100),
    ]
    items = [(9, leaked_text), (9, leaked_text), (5, leaked_text), (6, None), (7, "")]
    benchmark_df = create_local_dataframe(spark, items, _BENCHMARK_SCHEMA)
    flagged_df = flag_contaminated(
        documents(spark, contaminated_rows + clean_rows), benchmark_df
    )
    actual_df = flagged_df.select(
        "doc_id", "text", "contaminated", "n_items", "overlap_words", "item_id"
    )
    expected = [(*row, True, 2, 20, 5) for row in contaminated_rows]
    expected += [(*row, False, 0, 0, None) for row in clean_rows]
    assert sort_rows(actual_df.collect()) == sort_rows(expected)

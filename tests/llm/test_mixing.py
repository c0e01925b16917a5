import random
from collections import Counter

import pytest

from stayscore.llm.mixing import cyclic_weights, plan_mix
from tests.llm.corpora import documents, make_edge_case_rows, split_words

_SCHEMA = "doc_id bigint, text string, source string"


def test_samples_approximate_capped_targets_and_are_nested_across_budgets(spark):
    rng, rows = random.Random(8), []
    source_sizes = {"B": 1_000, "a": 30_000, "\xe9": 5_000, None: 4_000}
    for source, remaining in source_sizes.items():
        while remaining:
            size = min(remaining, rng.randint(0, 12))
            rows.append((len(rows), "w " * size, source))
            remaining -= size
    targets = {
        0.05: {"B": 2_000 / 3, "a": 2_000 / 9, "\xe9": 4_000 / 9, None: 2_000 / 3},
        0.4: {"B": 2_000, "a": 14_000 / 6, "\xe9": 14_000 / 3, None: 7_000},
        1.5: {"B": 2_000, "a": 40_000, "\xe9": 10_000, None: 8_000},
        3.0: {source: 2 * size for source, size in source_sizes.items()},
    }
    mix = plan_mix(
        documents(spark, rows, _SCHEMA), cyclic_weights([3, 1, 2]), list(targets), 2
    )
    previous_copies = [0] * len(rows)
    for budget, expected in targets.items():
        report, sampled_words = sorted(mix.report(budget).collect()), Counter()
        for row, (_, _, source), min_copies in zip(
            report, rows, previous_copies, strict=True
        ):
            assert (row.source_size, row.target) == (
                source_sizes[source],
                pytest.approx(expected[source]),
            )
            assert min_copies <= row.copies <= 2 and row.taken == row.copies * row.size
            sampled_words[source] += row.taken
        assert all(
            abs(sampled_words[source] - target) <= 6
            for source, target in expected.items()
        )
        previous_copies = [row.copies for row in report]


def test_edge_case_row_copies_match_report_after_repartitioning(spark, limits):
    rows = [
        (*row, source) for row in make_edge_case_rows(1) for source in ("a", None)
    ] + [(50, "", "blank")]
    corpus_df = documents(spark, rows, _SCHEMA)
    with limits(broadcastBytes=0):
        mix = plan_mix(corpus_df, cyclic_weights([3, 1, 2]), [1.5], 2)
        report = mix.report(1.5).collect()
        mixed_df = mix.apply(corpus_df.repartition(3), 1.5)
    expected = Counter(
        (row.doc_id, row.size) for row in report for _ in range(row.copies)
    )
    assert len(report) == len(rows) and mixed_df.columns == corpus_df.columns
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mixed_df.collect())
        == expected
    )

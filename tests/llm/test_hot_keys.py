"""Test on synthetic data that splitting hot keys spreads rows across tasks without changing results."""

import random

import pytest

from stayscore.llm.archive import restore_records, store_records
from stayscore.llm.embedding_duplicates import find_embedding_duplicates
from stayscore.llm.near_duplicates import find_near_duplicates
from stayscore.llm.repeats import remove_repeats
from stayscore.llm.tables import N_ROWS, join_group_stats
from stayscore.llm.warc import describe_records, build_warc_records
from stayscore.runtime.frames import aggregate, create_local_dataframe
from stayscore.storage.scratch import materialize
from tests.llm.corpora import documents, replace_random_words, sort_rows, generate_words

_NO_OPTIMIZATION_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "23",
}


@pytest.fixture
def unaided(spark):
    original_conf = {name: spark.conf.get(name) for name in _NO_OPTIMIZATION_CONF}
    for name, value in _NO_OPTIMIZATION_CONF.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def all_hot(limits):
    with limits(broadcastBytes=0, hotKeyRows=3):
        yield


def test_skewed_join_key_is_spread_across_partitions(spark, limits, unaided):
    skewed_df = spark.range(0, 12_000, 1, 20).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key"
    )
    stats_df = materialize(
        aggregate(skewed_df, ["key"], "count(*) AS size", N_ROWS).where("key < 100")
    )
    with limits(broadcastBytes=0, hotKeyRows=200):
        joined_df = join_group_stats(skewed_df, stats_df, ["key"], "left")
    assert joined_df.columns == ["key", "size"]
    joined_pdf = joined_df.selectExpr("size", "spark_partition_id() AS task").toPandas()
    assert joined_pdf["size"].fillna(0).value_counts().to_dict() == {
        4_000: 4_000,
        1: 66,
        0: 7_934,
    }
    assert joined_pdf["task"].value_counts().max() < 1_500


def test_hot_payloads_are_archived_and_restored(spark, all_hot, tmp_path):
    bodies = ["large" * 200, "small", None]
    rows = [(n, "http://a.test/", bodies[n % 3]) for n in range(30)]
    pages_df = documents(spark, rows, "page_id bigint, url string, html string")
    store_records(build_warc_records(pages_df, "2025-01-01T00:00:00Z"), str(tmp_path))
    metadata_df = describe_records(restore_records(spark, str(tmp_path)))
    actual = metadata_df.select("page_id", "payload_bytes", "refers_to").collect()
    expected = [
        (n, [1000, 5, 0][n % 3], 27 if n in range(0, 27, 3) else None)
        for n in range(30)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_near_duplicates_form_one_component_under_skew(spark, all_hot):
    rng = random.Random(31)
    words = generate_words(rng, 300)
    texts = [
        *[words] * 8,
        *(replace_random_words(rng, words, 1) for _ in range(12)),
        generate_words(rng, 300),
    ]
    corpus_df = documents(spark, enumerate(map(" ".join, texts)))
    actual = (
        find_near_duplicates(corpus_df, block_shingles=2048).orderBy("doc_id").collect()
    )
    assert [row.component_id for row in actual] == [0] * 20 + [20]


def test_repeated_passage_is_kept_only_in_first_document_under_skew(spark, all_hot):
    passage = " ".join(generate_words(random.Random(32), 60))
    corpus_df = documents(
        spark, ((n, f"before{n} {passage} after{n}") for n in range(20))
    )
    actual = remove_repeats(corpus_df, group_suffixes=16).orderBy("doc_id").collect()
    assert [row.n_removed for row in actual] == [0] + [60] * 19


def test_embedding_duplicates_keep_all_edges_under_skew(spark, all_hot):
    rng = random.Random(33)
    centroid = [rng.gauss(0, 1) for _ in range(16)]
    rows = [(n, 1, [x + rng.gauss(0, 0.01) for x in centroid]) for n in range(20)]
    rows.append((20, 1, [-x for x in centroid]))
    vectors_df = create_local_dataframe(
        spark, rows, "vec_id bigint, label int, embedding array<double>"
    )
    actual = (
        find_embedding_duplicates(vectors_df.repartition(2), block_vectors=8)
        .orderBy("vec_id")
        .collect()
    )
    assert [(row.n_links, row.component_id) for row in actual] == [(19, 0)] * 20 + [
        (0, 20)
    ]

import random
from collections import Counter

import pytest

import corpus_pipeline
from stayscore.llm.token_files import checksum_token_files
from stayscore.runtime.frames import create_local_dataframe
from stayscore.storage.commits import CommitLog
from stayscore.storage.scratch import materialize
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_words,
)

_SCHEMA = "doc_id bigint, text string, lang string, source string"


def _write_warehouse(
    spark, folder, rows: list[tuple], benchmark_texts: list[str]
) -> str:
    documents(spark, rows, _SCHEMA).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = create_local_dataframe(
        spark, enumerate(benchmark_texts), "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(15)
    texts, benchmark_words = [
        generate_words(rng, 200) for _ in range(30)
    ], generate_words(rng, 20)
    texts += [
        ["12", "..."],
        texts[0],
        replace_random_words(rng, texts[1], 2),
        generate_words(rng, 50) + benchmark_words,
    ]
    rows = [(n, " ".join(text), "w", f"s{n % 2}") for n, text in enumerate(texts)]
    rows += [(*row, None, None) for row in make_edge_case_rows(100)]
    warehouse = _write_warehouse(spark, tmp_path, rows, [" ".join(benchmark_words)])

    docs_df = spark.read.parquet(f"{warehouse}/documents.parquet")
    schema = docs_df.schema
    id_counts = {"input": Counter(row[0] for row in rows)}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == schema
        docs_df = materialize(stage(spark, docs_df, warehouse))
        id_counts[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )
    assert set(id_counts["input"] - id_counts["language_id"]) == {
        30,
        100,
        101,
        102,
        None,
    }
    assert set(id_counts["language_id"] - id_counts["near_dedup"]) == {31, 32, 110}
    assert set(id_counts["near_dedup"] - id_counts["decontamination"]) == {33}
    assert set(id_counts["source_mixing"]) <= set(id_counts["decontamination"])
    assert all(id_counts["source_mixing"][doc_id] == 2 for doc_id in range(30))
    assert id_counts["token_output"] == id_counts["source_mixing"]


def test_interrupted_build_resumes_and_writes_token_files(spark, tmp_path, monkeypatch):
    rng = random.Random(16)
    output_dir = f"{tmp_path}/corpus"
    rows = [(n, " ".join(generate_words(rng, 40)), "w", "s") for n in range(8)]
    warehouse = _write_warehouse(
        spark, tmp_path, [*rows, (8, *rows[0][1:])], [rows[7][1]]
    )
    with monkeypatch.context() as patch, pytest.raises(FileNotFoundError):
        patch.setenv("TOKENIZER_DIR", str(tmp_path))
        corpus_pipeline.build_corpus(spark, warehouse, output_dir)

    checksums = sorted(
        corpus_pipeline.build_corpus(spark, warehouse, output_dir).collect()
    )
    assert {row.doc_id for row in checksums} == set(range(7))
    assert (
        sorted(checksum_token_files(spark, f"{output_dir}/token_output").collect())
        == checksums
    )
    assert (
        sorted(corpus_pipeline.build_corpus(spark, warehouse, output_dir).collect())
        == checksums
    )
    versions = [
        CommitLog(spark, f"{output_dir}/{name}").version
        for name, _ in corpus_pipeline.STAGES
    ]
    assert versions == [1] * len(corpus_pipeline.STAGES)


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, _write_warehouse(spark, tmp_path, [], []))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and not result.collect()
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.remove_near_copies, corpus_pipeline.decontaminate]
)
def test_null_rows_are_not_dropped_as_duplicates_or_contamination(
    spark, tmp_path, stage
):
    rows = [(None, None, None, None)] * 2 + [(1, None, None, None), (2, "", None, None)]
    warehouse = _write_warehouse(spark, tmp_path, [], [None, ""])
    assert stage(spark, documents(spark, rows, _SCHEMA), warehouse).count() == 4

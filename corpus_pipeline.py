"""Convert raw documents into token files for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the warehouse folder. All but the
last preserve their input columns, including any extra ones. Every stage processes texts of any
length without truncation and returns an empty DataFrame for empty input.

Run it with ``spark-submit corpus_pipeline.py WAREHOUSE OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from stayscore.llm.decontamination import drop_contaminated
from stayscore.llm.language import fit_language_model, filter_by_language_score
from stayscore.llm.minhash import MinHash
from stayscore.llm.near_duplicates import drop_near_duplicates
from stayscore.llm.queries import (
    MIX_BUDGET,
    export_tokens,
    read_corpus_table,
    plan_training_mix,
)
from stayscore.llm.token_files import checksum_token_files
from stayscore.runtime.session import build_session
from stayscore.storage.commits import publish, get_published_folder
from stayscore.storage.documents import escape_glob
from stayscore.storage.scratch import scratch_scope


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters, or where no known language covers at least half the words.

    The model is trained on rows with a non-null ``lang``. If there are none, the result is empty.
    """
    return filter_by_language_score(docs, fit_language_model(docs), least_score=0.5)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingle similarity >= 0.8), keeping each cluster's smallest id.

    Documents with no words or a null id are retained without clustering. Rows with the same id and
    text are deduplicated.
    """
    return drop_near_duplicates(docs, MinHash(threshold=0.8, shingle_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the benchmark table. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target size."""
    return plan_training_mix(docs).apply(docs, MIX_BUDGET)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row, including duplicates, to token files and return its location and checksum."""
    return export_tokens(docs)


STAGES = [
    ("language_id", filter_language),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_scope() as keep_result:
        for _, stage in STAGES:
            with scratch_scope() as keep_stage_result:
                docs = keep_stage_result(stage(spark, docs, sf_dir))
        return keep_result(docs)


def build_corpus(spark: SparkSession, warehouse: str, output: str) -> DataFrame:
    """Like ``run``, but publish each stage's documents and the token files to ``output/<stage>``.

    Stages that are already published are skipped, so an interrupted build resumes where it stopped.
    Use a new output folder whenever the input changes.
    """
    *document_stages, (token_stage, _) = STAGES
    docs = read_corpus_table(spark, warehouse, "documents")
    for name, stage in document_stages:
        root = f"{output}/{name}"
        if not get_published_folder(spark, root):
            with scratch_scope(), publish(spark, root) as folder:
                stage(spark, docs, warehouse).write.parquet(folder)
        docs = spark.read.schema(docs.schema).parquet(
            escape_glob(get_published_folder(spark, root))
        )
    tokens_root = f"{output}/{token_stage}"
    if get_published_folder(spark, tokens_root):
        return checksum_token_files(spark, tokens_root)
    return export_tokens(docs, tokens_root)


def main() -> None:
    """Build the corpus from command-line arguments and print its document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "warehouse", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    manifest_df = build_corpus(
        build_session("corpus-pipeline"), args.warehouse, args.output
    )
    n_documents, n_tokens = manifest_df.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    print(f"{n_documents} documents with {n_tokens} tokens are in {args.output}")


if __name__ == "__main__":
    main()

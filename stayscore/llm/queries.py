"""Queries that run the corpus operators with production settings on a warehouse directory.

Each query takes ``(spark, warehouse)``. Queries that write files also take a ``location``, which
defaults to a new path in the shared scratch directory. Tokenizer files are loaded from
``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stayscore.llm.archive import restore_records, store_records
from stayscore.llm.decontamination import flag_contaminated
from stayscore.llm.embedding_duplicates import find_embedding_duplicates
from stayscore.llm.language import fit_language_model, identify_language
from stayscore.llm.lattice import LatticeHash
from stayscore.llm.minhash import MinHash
from stayscore.llm.mixing import MixPlan, cyclic_weights, plan_mix
from stayscore.llm.near_duplicates import find_near_duplicates
from stayscore.llm.quality import fit_quality
from stayscore.llm.repeats import remove_repeats
from stayscore.llm.token_counts import WordPieceAutomaton, count_tokens
from stayscore.llm.token_files import checksum_token_files, write_token_files
from stayscore.llm.tokenizing import CachedWordEncoder
from stayscore.llm.warc import describe_records, build_warc_records
from stayscore.storage.documents import get_utc_timestamp
from stayscore.storage.scratch import new_scratch_path

MIX_BUDGET = 1.5


def read_corpus_table(
    spark: SparkSession, warehouse: str, table_name: str
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{warehouse}/{table_name}.parquet")


def plan_training_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus with cyclic source weights 3, 1, 2 and at most two epochs."""
    return plan_mix(documents, cyclic_weights([3, 1, 2]), [MIX_BUDGET], most_passes=2)


def export_tokens(
    documents: DataFrame, location: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's position and checksum."""
    spark = documents.sparkSession
    location = location or new_scratch_path(spark, "tokens")
    encoder = CachedWordEncoder(_tokenizer_path(tokenizer_dir, "word_bpe_49k.json"))
    write_token_files(documents, location, encoder, end_id=2)
    return checksum_token_files(spark, location)


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(n_folds: int, fold: int) -> str:
    """Build a SQL predicate for whether ``doc_id`` hashes to ``fold``. Null ids match no fold."""
    return f"(crc32(binary(string(doc_id))) % {n_folds} <=> {fold})"


def archived_pages(
    spark: SparkSession, warehouse: str, location: str | None = None
) -> DataFrame:
    """Archive every page as a WARC record, then return metadata for the restored records."""
    location = location or new_scratch_path(spark, "archive")
    pages = read_corpus_table(spark, warehouse, "pages")
    store_records(
        build_warc_records(pages, get_utc_timestamp(), revisit_bytes=1000), location
    )
    return describe_records(restore_records(spark, location)).drop("record_id")


def near_duplicate_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on five-word shingles."""
    documents = read_corpus_table(spark, warehouse, "documents")
    return find_near_duplicates(documents, MinHash(threshold=0.85))


def word_piece_counts(
    spark: SparkSession, warehouse: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using greedy WordPiece matching on a 32,000-token vocabulary."""
    vocab_path = _tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    documents = read_corpus_table(spark, warehouse, "documents")
    token_counts = count_tokens(
        documents, WordPieceAutomaton.from_sentencepiece(vocab_path)
    )
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def benchmark_contamination(spark: SparkSession, warehouse: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the longest overlap."""
    documents = read_corpus_table(spark, warehouse, "documents")
    flagged = flag_contaminated(
        documents, read_corpus_table(spark, warehouse, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", "n_items", "overlap_words", "item_id"
    )


def source_mix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report each document's word count in the training mix, along with its source's target."""
    return plan_training_mix(read_corpus_table(spark, warehouse, "documents")).report(
        MIX_BUDGET
    )


def near_duplicate_embeddings(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each embedding's links and cluster within its label, at a cosine threshold of 0.98."""
    embeddings = read_corpus_table(spark, warehouse, "embeddings")
    return find_embedding_duplicates(embeddings, LatticeHash(threshold=0.98))


def repeated_passages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and text hashes."""
    deduplicated = remove_repeats(
        read_corpus_table(spark, warehouse, "documents"), window=50
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def quality_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a fifth of the labels."""
    documents = read_corpus_table(spark, warehouse, "documents")
    holdout_expr = _in_fold(5, 0)
    train_labels = read_corpus_table(spark, warehouse, "labels").filter(
        f"NOT {holdout_expr}"
    )
    scored = fit_quality(
        documents, train_labels, metadata=["floor(log2(n_chars))"]
    ).score(documents)
    return scored.selectExpr(
        "doc_id",
        f"{holdout_expr} AS held_out",
        "score",
        "int(score >= 0.3D) AS predicted",
    )


def token_stream(
    spark: SparkSession,
    warehouse: str,
    location: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and return each document's position and checksum."""
    return export_tokens(
        read_corpus_table(spark, warehouse, "documents"), location, tokenizer_dir
    )


def document_languages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict each document's primary language, holding out a third of the corpus from training."""
    documents = read_corpus_table(spark, warehouse, "documents")
    holdout_expr = _in_fold(3, 1)
    predictions = identify_language(
        documents, fit_language_model(documents.filter(f"NOT {holdout_expr}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{holdout_expr} AS held_out", "lang_pred", "score"
    )

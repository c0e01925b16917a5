"""Cross-document passage deduplication using prefix-partitioned suffix trees.

Only suffixes that can be part of a repeat are indexed: those that start at a window's anchor
(minimizer) whose n-gram also occurs in another document. This filter misses no repeats. Suffixes
are truncated to the words their windows need and partitioned into groups of bounded size by their
shortest sufficiently rare prefix. One task builds the subtree for each group.

A passage shared by many documents causes skew, with more suffixes under one anchor than a task
should hold. In that case, an aggregation deduplicates identical suffixes, keeping the earliest.
The rest are exploded into one suffix per window and repartitioned by longer prefixes.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stayscore.llm.suffix_tree import Minimizers, find_maximal_repeats
from stayscore.llm.tables import (
    N_ROWS,
    join_document_results,
    join_group_stats,
    select_keyed_texts,
    stored_steps,
    with_text_columns,
)
from stayscore.llm.words import TokenizedTexts, as_bytes, split_text_batches
from stayscore.runtime.frames import aggregate, window_clause, union_all
from stayscore.storage.scratch import materialize

# Identical suffixes within a text are shuffled as one row that lists all their word positions.
_DOCUMENT_COLUMNS = ["doc_id", "row_key", "positions"]
_DOCUMENT_SCHEMA = "doc_id bigint, row_key bigint, positions array<int>"


def with_repeated_spans(
    documents: DataFrame, window: int = 50, group_suffixes: int = 1 << 14
) -> DataFrame:
    """Add ``spans``, the ``[start, stop)`` word ranges that duplicate an earlier document.

    A word is in a span if it is part of ``window`` consecutive words that also occur in a document
    with a smaller ``doc_id``. Spans are sorted, disjoint and non-adjacent. ``group_suffixes`` is
    the mean subtree size; it bounds per-task memory and does not affect the result.

    Null texts and texts shorter than a window have no spans. Repeats within one text, or among
    rows that share an id, are ignored. Rows with a null id are excluded from matching.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word")
    ngram_size = max(1, 2 * window // 5)
    with stored_steps(documents) as persist_result:
        texts = select_keyed_texts(documents).filter("doc_id IS NOT NULL")
        suffixes = _anchored_suffixes(texts, window, ngram_size)
        repeats = []
        for max_prefix_length in (ngram_size, window):
            partitioned, skewed = _partition_by_prefix(
                materialize(suffixes), max_prefix_length, group_suffixes
            )
            repeats.append(materialize(_search_subtrees(partitioned, window)))
            if skewed is None:
                break
            duplicates, first_occurrences = _split_duplicate_suffixes(
                materialize(skewed)
            )
            repeats.append(duplicates)
            suffixes = _explode_windows(first_occurrences, window)
        spans = persist_result(_merge_spans(union_all(repeats)))
    return join_document_results(documents, spans, spans="array()")


def remove_repeats(
    documents: DataFrame, window: int = 50, group_suffixes: int = 1 << 14
) -> DataFrame:
    """Add ``spans`` (see ``with_repeated_spans``), ``n_words``, ``n_removed`` and ``kept_text``.

    ``kept_text`` contains the words outside the spans, joined by single spaces, and is empty for a
    null text. Long texts are not truncated, existing columns with these names are replaced, and
    empty input returns no rows.
    """
    with_spans = with_repeated_spans(documents, window, group_suffixes)
    schema = "n_words bigint, n_removed bigint, kept_text binary"
    deduplicated = with_text_columns(with_spans, _remove_spans, schema, col("spans"))
    return deduplicated.withColumn("kept_text", col("kept_text").cast("string"))


def _anchored_suffixes(texts: DataFrame, window: int, ngram_size: int) -> DataFrame:
    def generate_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = TokenizedTexts.of(batch["text"])
            anchors = Minimizers.of(words, window, ngram_size)
            row_indices = words.owners(anchors.position)
            is_run_start = (np.diff(row_indices, prepend=-1) != 0) | (
                np.diff(anchors.gram, prepend=0) != 0
            )
            keys = batch.select(["doc_id", "row_key"]).take(row_indices[is_run_start])
            yield keys.append_column("gram", pa.array(anchors.gram[is_run_start]))

    def generate_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield _extract_suffixes(batch, window, ngram_size)

    ngrams = materialize(
        texts.mapInArrow(generate_ngrams, "doc_id bigint, row_key bigint, gram bigint")
    )
    ngram_stats = aggregate(
        ngrams, ["gram"], "min(doc_id) < max(doc_id) AS shared", N_ROWS
    )
    shared_ngrams = join_group_stats(
        ngrams, materialize(ngram_stats.filter("shared").drop("shared")), ["gram"]
    )
    ngrams_by_text = materialize(
        aggregate(shared_ngrams, ["row_key"], "collect_set(gram) AS grams")
    )
    # Never broadcast these lists: their size grows with the amount of repeated text.
    return texts.join(ngrams_by_text.hint("merge"), "row_key").mapInArrow(
        generate_suffixes, f"{_DOCUMENT_SCHEMA}, context string, suffix string"
    )


def _extract_suffixes(
    batch: pa.RecordBatch, window: int, ngram_size: int
) -> pa.RecordBatch:
    """Extract the suffix and left context at each anchor whose n-gram is in the batch's ``grams``."""
    words = TokenizedTexts.of(batch["text"])
    anchors = Minimizers.of(words, window, ngram_size)
    row_indices = words.owners(anchors.position)
    offsets = anchors.position - words.bounds[row_indices]
    spans = np.column_stack(
        [row_indices, offsets - anchors.lead, offsets, offsets + anchors.follow]
    )
    candidate_spans = spans[np.isin(anchors.gram, batch["grams"].flatten().to_numpy())]
    texts = as_bytes(batch["text"])
    positions = defaultdict(list)
    for row_index, row_spans in itertools.groupby(
        candidate_spans.tolist(), key=lambda span: span[0]
    ):
        row_words = texts[row_index].split()
        for _, start, offset, stop in row_spans:
            context = b" ".join(row_words[start:offset])
            suffix = b" ".join(row_words[offset:stop])
            positions[row_index, context, suffix].append(offset)
    rows, contexts, suffixes = ([key[i] for key in positions] for i in range(3))
    keys = batch.select(["doc_id", "row_key"]).take(pa.array(rows, pa.int64()))
    return pa.record_batch(
        {
            "doc_id": keys["doc_id"],
            "row_key": keys["row_key"],
            "positions": pa.array(positions.values(), pa.list_(pa.int32())),
            "context": pa.array(contexts, pa.binary()).view(pa.string()),
            "suffix": pa.array(suffixes, pa.binary()).view(pa.string()),
        }
    )


def _partition_by_prefix(
    suffixes: DataFrame, max_prefix_length: int, group_suffixes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Assign each suffix to a ``subtree`` based on its shortest rare prefix.

    Also return the skewed suffixes that have no rare prefix, or None if there are none. Prefix
    lengths grow by a factor of three, and all are counted in a single pass.
    """
    powers = (3**exponent for exponent in itertools.count())
    lengths = [
        *itertools.takewhile(lambda n: n < max_prefix_length, powers),
        max_prefix_length,
    ]
    hash_exprs = ", ".join(
        f"xxhash64({n}, substring_index(suffix, ' ', {n}))" for n in lengths
    )
    df = suffixes.selectExpr("*", f"array({hash_exprs}) AS prefixes")
    prefix_groups = df.selectExpr("posexplode(prefixes) AS (level, prefix)").groupBy(
        "level", "prefix"
    )
    frequent_prefixes = materialize(
        prefix_groups.count().filter(f"count > {max(1, group_suffixes // 2)}")
    )
    rare_prefix_exprs = []
    for level in range(len(lengths)):
        prefix_stats = frequent_prefixes.selectExpr(
            "prefix", f"TRUE AS frequent{level}", "count AS n_rows"
        )
        with_prefix = df.withColumn("prefix", col("prefixes")[level])
        df = join_group_stats(with_prefix, prefix_stats, ["prefix"], "left")
        rare_prefix_exprs.append(
            f"IF(frequent{level} IS NULL, prefixes[{level}], NULL)"
        )
    n_subtrees = max(1, math.ceil(suffixes.count() / group_suffixes))
    subtree_expr = (
        f"pmod(coalesce({', '.join(rare_prefix_exprs)}), {n_subtrees}) AS subtree"
    )
    last_level = len(lengths) - 1
    partitioned = df.filter(f"frequent{last_level} IS NULL").selectExpr(
        *suffixes.columns, subtree_expr
    )
    if frequent_prefixes.filter(f"level = {last_level}").isEmpty():
        return partitioned, None
    return partitioned, df.filter(f"frequent{last_level} IS NOT NULL").select(
        *suffixes.columns
    )


def _search_subtrees(partitioned: DataFrame, window: int) -> DataFrame:
    def search_subtree(group: pa.Table) -> pa.Table:
        suffixes = TokenizedTexts.of(group["suffix"].combine_chunks())
        contexts = TokenizedTexts.of(group["context"].combine_chunks())
        left_extent, right_extent = find_maximal_repeats(
            suffixes, contexts, group["doc_id"].to_numpy(), window
        )
        extents = group.select(_DOCUMENT_COLUMNS).append_column("lead", [left_extent])
        return extents.append_column("follow", [right_extent]).filter(right_extent > 0)

    return partitioned.groupBy("subtree").applyInArrow(
        search_subtree, f"{_DOCUMENT_SCHEMA}, lead int, follow int"
    )


def _split_duplicate_suffixes(suffixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split (context, suffix) rows into duplicates of an earlier document and first occurrences."""
    df = suffixes.selectExpr(
        "*",
        "unhex(sha2(concat(context, char(10), suffix), 256)) AS digest",
        "IF(context = '', 0, size(split(context, ' '))) AS lead",
        "size(split(suffix, ' ')) AS follow",
    )
    first_ids = materialize(
        aggregate(df, ["digest"], "min(doc_id) AS first_id", N_ROWS)
    )
    df = join_group_stats(df, first_ids, ["digest"])
    duplicates = df.filter("doc_id > first_id").select(
        *_DOCUMENT_COLUMNS, "lead", "follow"
    )
    return duplicates, df.filter("doc_id <= first_id").distinct()


def _explode_windows(suffixes: DataFrame, window: int) -> DataFrame:
    """Explode each suffix into one row per window it represents, each with an empty context."""
    words_expr = "split(concat_ws(' ', nullif(context, ''), suffix), ' ') AS words"
    shift_expr = f"explode(sequence(0, lead + follow - {window})) AS shift"
    return (
        suffixes.selectExpr(*_DOCUMENT_COLUMNS, "lead", "follow", words_expr)
        .selectExpr("*", shift_expr)
        .selectExpr(
            "doc_id",
            "row_key",
            "transform(positions, place -> place - lead + shift) AS positions",
            "'' AS context",
            f"array_join(slice(words, shift + 1, {window}), ' ') AS suffix",
        )
    )


def _merge_spans(repeats: DataFrame) -> DataFrame:
    key_columns = ["doc_id", "row_key"]
    occurrences = repeats.selectExpr(
        *key_columns, "lead", "follow", "explode(positions) AS place"
    )
    spans = occurrences.selectExpr(
        *key_columns, "place - lead AS start", "place + follow AS stop"
    ).distinct()
    preceding_window = window_clause(key_columns, "start, stop", until="1 PRECEDING")
    with_group_starts = spans.selectExpr(
        "*", f"IF(start <= max(stop) {preceding_window}, NULL, start) AS opening"
    )
    span_groups = with_group_starts.selectExpr(
        *key_columns,
        f"max(opening) {window_clause(key_columns, 'start, stop', running=True)} AS first",
        "stop",
    )
    merged = aggregate(span_groups, [*key_columns, "first"], "max(stop) AS stop")
    spans_expr = "sort_array(collect_list(struct(first AS start, stop))) AS spans"
    return aggregate(merged, key_columns, spans_expr)


def _remove_spans(
    texts: pa.Array, spans: pa.Array
) -> tuple[list[int], list[int], list[bytes]]:
    n_words, n_removed, kept_texts = [], [], []
    for text, row_spans in zip(as_bytes(texts), spans.to_pylist()):
        words = text.split()
        n_words.append(len(words))
        for span in reversed(row_spans):
            del words[span["start"] : span["stop"]]
        n_removed.append(n_words[-1] - len(words))
        kept_texts.append(b" ".join(words))
    return n_words, n_removed, kept_texts

"""Benchmark contamination detection using spaced seeds, tolerant of word substitutions.

A seed is a hash of the words selected by a fixed mask. A document overlaps a benchmark item if 13
of 16 aligned words match. For any placement of the three mismatches, at least one mask fits in the
window and skips all of them, so joining on seeds has no false negatives. Each seed row includes its
surrounding context, so the corpus is scanned once and document text is never shuffled.

Words are lowercased and stripped of non-alphanumeric characters before comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stayscore.llm.tables import (
    join_document_results,
    select_keyed_texts,
    with_join_hint,
    stored_steps,
    temp_column_name,
)
from stayscore.llm.words import (
    TokenizedTexts,
    ngram_hashes,
    concat_ranges,
    split_text_batches,
)
from stayscore.runtime.frames import aggregate
from stayscore.storage.scratch import materialize

SEED_MASKS = ("1111111", "1110100111", "111001010011", "11010001000111")
WINDOW, MATCHES = 16, 13
# Items under MATCHES words must match in full. Items under this minimum are too generic to flag.
MIN_ITEM_WORDS = 8

# A seed's context covers every window that can contain the seed.
_LEFT_CONTEXT_WORDS = WINDOW - min(map(len, SEED_MASKS))
_CONTEXT_OFFSETS = np.arange(-_LEFT_CONTEXT_WORDS, WINDOW)
_FILTER_BITS = 26
_SEEDS_PER_BATCH = 1 << 16
_VALID_TEXT = "make_valid_utf8(text) AS text"
_SEED_SCHEMA = "seed bigint, place int, n_words int, context binary"


def find_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per overlapping document, benchmark item and alignment.

    ``benchmark`` has the columns ``item_id`` and ``text``. Document words in [``start``, ``stop``)
    match the item's words from ``item_start``, allowing for substitutions. Null and short texts
    never match. Duplicate rows on either side count once, and a null id is treated as a regular id.
    """
    with stored_steps(documents) as persist:
        items = benchmark.selectExpr(
            "bigint(item_id) AS item_id", _VALID_TEXT
        ).distinct()
        item_seeds = materialize(
            items.mapInArrow(_generate_seeds, f"item_id bigint, {_SEED_SCHEMA}")
        )
        bits = _build_seed_filter(item_seeds)
        texts = select_keyed_texts(documents).selectExpr(
            "doc_id", "row_key", _VALID_TEXT
        )
        doc_seeds = texts.mapInArrow(
            lambda batches: _generate_seeds(batches, bits),
            f"doc_id bigint, row_key bigint, {_SEED_SCHEMA}",
        )
        item_aliases = {
            name: f"item_{name}" for name in ("place", "n_words", "context")
        }
        # Materialize the seeds so that a task does not need two Python workers at once.
        candidates = materialize(doc_seeds.drop("n_words"))
        hits = candidates.join(
            with_join_hint(item_seeds.withColumnsRenamed(item_aliases)), "seed"
        )
        windows = hits.mapInArrow(
            _verify_seed_hits,
            "doc_id bigint, row_key bigint, item_id bigint, shift int, start int, stop int",
        )
        alignment_keys = ["doc_id", "row_key", "item_id", "shift"]
        overlaps = aggregate(
            windows, alignment_keys, "min(start) AS start", "max(stop) AS stop"
        )
        return persist(
            overlaps.selectExpr("* EXCEPT (shift)", "start - shift AS item_start")
        )


def flag_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``contaminated``, ``n_items``, ``overlap_words`` and ``item_id`` columns.

    The last two describe the longest overlap, with ties broken by the smallest ``item_id``. Each
    row is checked independently on its full text. Null and empty texts are never flagged, and an
    empty benchmark flags nothing. Existing columns with these names are overwritten, and empty
    input produces empty output.
    """
    with stored_steps(documents) as persist:
        summary = aggregate(
            find_overlaps(documents, benchmark),
            ["doc_id", "row_key"],
            "count(DISTINCT struct(item_id)) AS n_items",
            "max(stop - start) AS overlap_words",
            "min_by(item_id, struct(start - stop, item_id)) AS item_id",
        )
        flagged = persist(summary.selectExpr("*", "TRUE AS contaminated"))
    return join_document_results(
        documents,
        flagged,
        contaminated="FALSE",
        n_items="0",
        overlap_words="0",
        item_id="NULL",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows that overlap any benchmark item, preserving all columns."""
    flag_col = temp_column_name()
    with stored_steps(documents) as persist:
        contaminated_keys = (
            find_overlaps(documents, benchmark).select("doc_id", "row_key").distinct()
        )
        flagged = persist(contaminated_keys.withColumn(flag_col, lit(True)))
    return (
        join_document_results(documents, flagged, **{flag_col: "FALSE"})
        .filter(f"NOT {flag_col}")
        .drop(flag_col)
    )


def _build_seed_filter(seeds: DataFrame) -> np.ndarray:
    """Build a fixed-size bitmap of the seeds, used to discard most non-matches before the join."""
    slots = seeds.selectExpr(f"shiftrightunsigned(seed, {64 - _FILTER_BITS}) AS slot")
    nonzero_blocks = aggregate(
        slots, ["slot DIV 64"], "bit_or(shiftleft(1L, int(slot % 64)))"
    ).toArrow()
    bits = np.zeros(1 << _FILTER_BITS - 6, "<i8")
    bits[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return bits.view(np.uint8)


def _generate_seeds(
    batches: Iterator[pa.RecordBatch], bits: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield seeds for every mask and position, filtered by the ``bits`` bitmap if provided."""
    for batch in split_text_batches(batches):
        tokens = TokenizedTexts.of(batch["text"])
        tokens = tokens.respelled(_normalize_vocabulary(tokens.vocabulary))
        hashes = tokens.hashes()
        for mask in SEED_MASKS:
            seeds = ngram_hashes(
                hashes, [offset for offset, bit in enumerate(mask) if bit == "1"]
            )
            starts = concat_ranges(
                tokens.bounds[:-1], np.maximum(tokens.lengths - len(mask) + 1, 0)
            )
            if bits is not None:
                slots = (seeds[starts] >> 64 - _FILTER_BITS).astype(np.int32)
                starts = starts[bits[slots >> 3] >> (slots & 7) & 1 == 1]
            for batch_start in range(0, len(starts), _SEEDS_PER_BATCH):
                positions = starts[batch_start : batch_start + _SEEDS_PER_BATCH]
                yield _build_seed_batch(
                    batch.drop_columns("text"),
                    tokens,
                    hashes,
                    positions,
                    seeds[positions],
                )


def _normalize_vocabulary(vocabulary: pa.Array) -> pa.Array:
    lowercased = pc.utf8_lower(vocabulary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    stripped = pc.replace_substring_regex(
        lowercased.filter(has_non_alnum), r"[^\pL\pN]+", ""
    )
    return pc.replace_with_mask(lowercased, has_non_alnum, stripped)


def _build_seed_batch(
    keys: pa.RecordBatch,
    tokens: TokenizedTexts,
    hashes: np.ndarray,
    starts: np.ndarray,
    seeds: np.ndarray,
) -> pa.RecordBatch:
    """Build seed rows with a context of 32-bit word hashes, zero-padded at text boundaries."""
    text_indices = tokens.owners(starts)
    context_positions = starts[:, None] + _CONTEXT_OFFSETS
    in_bounds = (context_positions >= tokens.bounds[text_indices, None]) & (
        context_positions < tokens.bounds[text_indices + 1, None]
    )
    contexts = np.where(
        in_bounds, hashes.take(context_positions, mode="clip") | 1, 0
    ).astype("<u4")
    columns = {
        **{name: keys[name].take(text_indices) for name in keys.column_names},
        "seed": seeds.view(np.int64),
        "place": (starts - tokens.bounds[text_indices]).astype(np.int32),
        "n_words": tokens.lengths[text_indices].astype(np.int32),
        "context": [context.tobytes() for context in contexts],
    }
    return pa.record_batch(columns)


def _verify_seed_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield hits that fall in a window with enough matching words, along with the matched span."""
    window_masks = np.array(
        [
            (_CONTEXT_OFFSETS >= -n) & (_CONTEXT_OFFSETS < WINDOW - n)
            for n in range(_LEFT_CONTEXT_WORDS + 1)
        ]
    )
    window_masks = window_masks.astype(np.float32)
    for hits in batches:
        doc_context, item_context = (
            np.frombuffer(b"".join(hits[name].to_pylist()), "<u4").reshape(
                -1, len(_CONTEXT_OFFSETS)
            )
            for name in ("context", "item_context")
        )
        is_equal = (doc_context == item_context) & (doc_context != 0)
        min_matches = hits["item_n_words"].to_numpy().clip(MIN_ITEM_WORDS, MATCHES)
        valid_windows = is_equal @ window_masks.T >= min_matches[:, None]
        matched = is_equal & (valid_windows @ window_masks > 0)
        positions = hits["place"].to_numpy()
        columns = {
            **{name: hits[name] for name in ("doc_id", "row_key", "item_id")},
            "shift": positions - hits["item_place"].to_numpy(),
            "start": (positions + _CONTEXT_OFFSETS[matched.argmax(axis=1)]).astype(
                np.int32
            ),
            "stop": (positions + WINDOW - matched[:, ::-1].argmax(axis=1)).astype(
                np.int32
            ),
        }
        yield pa.record_batch(columns).filter(valid_windows.any(axis=1))

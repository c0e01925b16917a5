"""Reproducible random samples, splits and folds of exact size.

A seeded hash of each row's key gives a random sort key (``_draw``) that is independent of the
physical layout. Its leading bits divide each label's rows into equal-width buckets (``_cell``).
Cumulative counts give each bucket's offset, so rows only ever need sorting within a bucket.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from stayscore.functions.sql import array_of, literal, is_in, quote
from stayscore.layout import SPLITS
from stayscore.operators.ordering import slice_count
from stayscore.runtime.frames import (
    aggregate,
    with_non_inlined_columns,
    window_clause,
    with_row_number,
)

log = logging.getLogger(__name__)

_MIN_BUCKET_BITS = 6
_TEMP_COLUMNS = ("_draw", "_redraw", "_cell")


@dataclass(frozen=True)
class SplitSettings:
    """The test and validation holdout fractions and the random seed."""

    test_size: float = 0.2
    val_size: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        if not (self.test_size >= 0 and self.val_size >= 0 and self.held_share < 1):
            raise ValueError(
                "Test and val size must each be at least 0 and sum to less than 1"
            )

    @property
    def held_share(self) -> float:
        """The fraction of all rows held out from training."""
        return float(self.test_size + self.val_size)

    @property
    def test_share_of_held(self) -> float:
        """The fraction of held-out rows assigned to the test split."""
        return 1 - self.val_size / self.held_share if self.held_share else 0.0


@dataclass(frozen=True)
class SplitResult:
    """Rows with their assigned split or fold, and the row count per (split or fold, label)."""

    rows: DataFrame
    sizes: dict[tuple[str | int, int], int]

    def label_counts(self, split: str | int) -> tuple[int, int]:
        """Return the row counts for label 0 and label 1 in the given split or fold."""
        return self.sizes.get((split, 0), 0), self.sizes.get((split, 1), 0)


def sample_rows(
    df: DataFrame, key_cols: Sequence[str], n_rows: int, seed: int = 42
) -> DataFrame:
    """Sample exactly ``n_rows`` rows, or all if there are fewer, numbered by ``draw_no``.

    The keys are sampled first so that the scan of the remaining columns can use data skipping.
    """

    def take_sample(candidates_df: DataFrame) -> DataFrame:
        return (
            _with_random_keys(candidates_df, key_cols, seed)
            .orderBy("_draw", "_redraw")
            .limit(n_rows)
        )

    sampled_keys = take_sample(df.select(*map(quote, key_cols))).collect()
    key_filters = (
        is_in(quote(name), {row[name] for row in sampled_keys}) for name in key_cols
    )
    sampled_df = take_sample(df.filter(" AND ".join(key_filters)))
    numbered_df = with_row_number(sampled_df, "_draw", "_redraw", name="draw_no")
    return numbered_df.selectExpr("draw_no", *map(quote, df.columns))


def stratified_split(
    df: DataFrame, key_cols: Sequence[str], settings: SplitSettings = SplitSettings()
) -> SplitResult:
    """Add ``split_name``, giving train, val and test exact sizes and the same ``label`` balance.

    The first step separates train from the holdout, and the second splits the holdout into val and
    test. A step that cannot be stratified falls back to unstratified sampling and logs a warning.
    The rows themselves are never shuffled: each row's random sort key is compared with the split
    boundaries for its label.
    """
    keyed_df = _with_random_keys(df, key_cols, settings.seed)
    boundaries = _find_boundary_rows(
        keyed_df, _with_split_offsets(_count_by_bucket(keyed_df, []), settings, [])
    )
    active_by_step = {
        "first": settings.held_share > 0,
        "second": settings.test_size > 0 and settings.val_size > 0,
    }
    for step, is_active in active_by_step.items():
        if is_active and boundaries and not boundaries[0][f"{step}_stratified"]:
            log.warning(
                "Too few rows to stratify the split's %s step; it ignores labels", step
            )
    return _assign_splits(keyed_df, boundaries, SPLITS, "split_name", "string")


def stratified_folds(
    df: DataFrame, key_cols: Sequence[str], n_folds: int = 5, seed: int = 42
) -> SplitResult:
    """Add a 1-based ``fold`` column. Within each ``label``, fold sizes differ by at most one."""
    keyed_df = _with_random_keys(df, key_cols, seed)
    offsets_expr = array_of(
        f"IF(label = 1, positives, negatives) * {fold} DIV {n_folds:d}"
        for fold in range(n_folds)
    )
    boundaries = _find_boundary_rows(
        keyed_df,
        _count_by_bucket(keyed_df, []).selectExpr("*", f"{offsets_expr} AS starts"),
    )
    return _assign_splits(keyed_df, boundaries, range(1, n_folds + 1), "fold", "int")


def split_by_segment(
    df: DataFrame,
    key_cols: Sequence[str],
    segment_cols: Sequence[str],
    settings: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Split each segment independently, following the rules of ``stratified_split``.

    Adds ``segment_rows``, ``stratified`` (for the first step) and ``split_name``, and logs how many
    segments were too small to stratify. There is no limit on the number or size of segments.
    """
    segmented_df = df.selectExpr(
        "*", f"struct({', '.join(map(quote, segment_cols))}) AS _segment"
    )
    totals_df = aggregate(
        segmented_df,
        ["_segment"],
        "sum(1 - label) AS negatives",
        "sum(label) AS positives",
    )
    first_step = _step(
        "first", "negatives", "positives", settings.held_share, settings.seed, []
    )
    if (
        n_unstratified := totals_df.selectExpr(*first_step)
        .filter("NOT first_stratified")
        .count()
    ):
        log.warning(
            "%d segments are too small to stratify and ignore labels", n_unstratified
        )

    keyed_df = _with_random_keys(segmented_df, key_cols, settings.seed)
    bucket_cols = ["_segment", "label", "_cell"]
    buckets_df = _with_split_offsets(
        _count_by_bucket(keyed_df, ["_segment"]), settings, ["_segment"]
    ).selectExpr(
        *bucket_cols,
        "struct(preceding, starts, negatives + positives AS total, first_stratified) AS _plan",
    )
    train, val, test = map(literal, SPLITS)
    ranked_df = keyed_df.selectExpr(
        "*", f"row_number() {window_clause(bucket_cols, '_draw, _redraw')} AS _rank"
    )
    # A sort-merge join reuses the window's shuffle and sort order, and never broadcasts the rows.
    joined_df = ranked_df.join(buckets_df.hint("merge"), bucket_cols)
    return joined_df.selectExpr(
        "*", "_plan.preceding + _rank - 1 AS _position"
    ).selectExpr(
        *map(quote, df.columns),
        "_plan.total AS segment_rows",
        "_plan.first_stratified AS stratified",
        f"CASE WHEN _position < _plan.starts[1] THEN {train} WHEN _position < _plan.starts[2]"
        f" THEN {val} ELSE {test} END AS split_name",
    )


def _with_random_keys(df: DataFrame, key_cols: Sequence[str], seed: int) -> DataFrame:
    """Append each row's random sort key, a tiebreaker for hash collisions, and its bucket."""
    hash_args = ", ".join([literal(seed), *map(quote, key_cols)])
    bucket_bits = max(_MIN_BUCKET_BITS, slice_count(df).bit_length())
    return df.selectExpr(
        "*",
        f"xxhash64({hash_args}) AS _draw",
        f"xxhash64('again', {hash_args}) AS _redraw",
        f"shiftright(_draw, {64 - bucket_bits}) AS _cell",
    )


def _count_by_bucket(keyed_df: DataFrame, segment_cols: list[str]) -> DataFrame:
    """Return each (segment, label, bucket)'s size, offset in its stratum, and both label totals."""
    counts_df = aggregate(
        keyed_df, [*segment_cols, "_cell"], "sum(1 - label) AS n0", "sum(label) AS n1"
    )
    by_label_df = counts_df.selectExpr("*", "stack(2, 0L, n0, 1L, n1) AS (label, size)")
    stratum_cols = [*segment_cols, "label"]
    return by_label_df.selectExpr(
        *stratum_cols,
        "_cell",
        "size",
        f"sum(size) {window_clause(stratum_cols, '_cell', running=True)} - size AS preceding",
        f"sum(n0) {window_clause(stratum_cols)} AS negatives",
        f"sum(n1) {window_clause(stratum_cols)} AS positives",
    )


def _step(
    step: str,
    n_neg: str,
    n_pos: str,
    fraction: float,
    seed: int,
    segment_cols: list[str],
) -> list[str]:
    """Build expressions for the per-label row counts kept when a step holds out ``fraction``.

    Label 0 keeps its proportional quota, rounded to the nearest row. Stratification fails only if
    a label or one side of the split has at most one row. Unstratified sampling then has just two
    outcomes, the quota rounded down or up, so stochastic rounding is exactly equivalent to it.
    """
    total, kept = f"{step}_total", f"{step}_kept"
    n_classes = f"int({n_neg} > 0) + int({n_pos} > 0)"
    hash_args = ", ".join([literal(seed), literal(step), n_neg, n_pos, *segment_cols])
    rounding = f"IF({step}_stratified, {total} DIV 2, pmod(xxhash64({hash_args}), greatest({total}, 1)))"
    return [
        f"{n_neg} + {n_pos} AS {total}",
        f"{total} - ceil({literal(fraction)} * {total}) AS {kept}",
        f"{n_neg} != 1 AND {n_pos} != 1 AND least({kept}, {total} - {kept}) >= {n_classes}"
        f" AS {step}_stratified",
        f"(CAST({kept} AS DECIMAL(17)) * {n_neg} + {rounding}) DIV greatest({total}, 1) AS {kept}0",
        f"{kept} - {kept}0 AS {kept}1",
    ]


def _with_split_offsets(
    buckets_df: DataFrame, settings: SplitSettings, segment_cols: list[str]
) -> DataFrame:
    """Append ``starts``, the start offsets of train, val and test in the label's random order."""
    holdout_counts = "(negatives - first_kept0)", "(positives - first_kept1)"
    first_step = _step(
        "first",
        "negatives",
        "positives",
        settings.held_share,
        settings.seed,
        segment_cols,
    )
    second_step = _step(
        "second",
        *holdout_counts,
        settings.test_share_of_held,
        settings.seed,
        segment_cols,
    )
    n_train, n_val = (
        f"IF(label = 1, {step}_kept1, {step}_kept0)" for step in ("first", "second")
    )
    return buckets_df.selectExpr(
        "*",
        *first_step,
        *second_step,
        f"array(0L, {n_train}, {n_train} + {n_val}) AS starts",
    )


def _find_boundary_rows(keyed_df: DataFrame, buckets_df: DataFrame) -> list[Row]:
    """Find the first row of each (label, split), sorting only the bucket that contains it."""
    starts_df = buckets_df.selectExpr(
        "*", "posexplode_outer(starts) AS (part, start)"
    ).filter("start >= preceding AND start < preceding + size")
    # There is only one start offset per label and split, so this side is safe to broadcast.
    candidates_df = keyed_df.select("label", *_TEMP_COLUMNS).join(
        starts_df.hint("broadcast"), ["label", "_cell"]
    )
    position = f"preceding + row_number() {window_clause(['label', 'part'], '_draw, _redraw')} - 1"
    return (
        candidates_df.selectExpr("*", f"{position} AS position")
        .filter("position = start")
        .collect()
    )


def _assign_splits(
    keyed_df: DataFrame,
    boundaries: list[Row],
    splits: Sequence,
    output_col: str,
    data_type: str,
) -> SplitResult:
    """Assign each row to the last split of its label that starts at or before the row."""
    branches = ["WHEN FALSE THEN NULL"]
    sizes = {}
    end_by_label = {}
    for boundary in sorted(boundaries, key=lambda row: -row.part):
        sort_key = literal(boundary["_draw"])
        tiebreaker = literal(boundary["_redraw"])
        at_or_after = (
            f"(_draw > {sort_key} OR (_draw = {sort_key} AND _redraw >= {tiebreaker}))"
        )
        branches.append(
            f"WHEN label = {boundary.label} AND {at_or_after} THEN {literal(splits[boundary.part])}"
        )
        end = end_by_label.get(
            boundary.label, boundary.positives if boundary.label else boundary.negatives
        )
        sizes[splits[boundary.part], boundary.label] = end - boundary.start
        end_by_label[boundary.label] = boundary.start
    assigned_df = with_non_inlined_columns(
        keyed_df, **{output_col: f"CAST(CASE {' '.join(branches)} END AS {data_type})"}
    )
    return SplitResult(assigned_df.drop(*_TEMP_COLUMNS), sizes)

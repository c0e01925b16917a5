"""Weighted source mixing using hash-based sampling, which avoids sorting documents.

Each source's target is met with full passes over the source, plus the documents whose hash is below
a threshold. A histogram of word counts by source and hash bucket locates the bucket containing the
threshold, and only that bucket is subdivided. All budgets use the same hashes and passes, so a
smaller mix is always a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stayscore.functions.sql import double_array_literal, literal
from stayscore.llm.tables import with_join_hint, stored_steps, temp_column_name
from stayscore.llm.words import WORD_PATTERN
from stayscore.operators.ordering import with_row_index
from stayscore.runtime.frames import aggregate, window_clause, union_all
from stayscore.storage.scratch import materialize

_BUCKET_BITS, _HASH_BITS = 10, 60
_SAMPLING_HASH = (
    f"shiftrightunsigned(xxhash64('mix', bigint(doc_id), text), {64 - _HASH_BITS})"
)
_WORD_COUNT = f"bigint(coalesce(regexp_count(text, {literal(WORD_PATTERN)}), 0))"


@dataclass(frozen=True)
class MixPlan:
    """Materialized document ``sizes`` and the sampling ``rules`` for each source and budget."""

    sizes: DataFrame
    rules: DataFrame
    budgets: Sequence[float]

    def report(self, budget: float) -> DataFrame:
        """Return each row's ``size``, source size and ``target``, sampled words and copy count."""
        return self._with_rule(self.sizes, budget, "rule").selectExpr(
            "doc_id",
            "size",
            "rule.source_size",
            "rule.target",
            f"size * {_copy_count('rule', 'draw')} AS taken",
            f"{_copy_count('rule', 'draw')} AS copies",
        )

    def apply(self, documents: DataFrame, budget: float) -> DataFrame:
        """Resample the documents for ``budget``, emitting one row per copy with all its columns."""
        rule_col = temp_column_name()
        copy_col = temp_column_name()
        repeats = expr(
            f"explode(array_repeat(0, {_copy_count(rule_col, _SAMPLING_HASH)}))"
        )
        return (
            self._with_rule(documents, budget, rule_col)
            .withColumn(copy_col, repeats)
            .drop(rule_col, copy_col)
        )

    def _with_rule(self, df: DataFrame, budget: float, rule_col: str) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"This mix was planned for the budgets {self.budgets}, not {budget}"
            )
        rules = self.rules.filter(f"budget = {literal(float(budget))}")
        rule_lookup = with_join_hint(rules.selectExpr(f"struct(*) AS {rule_col}"))
        return df.join(rule_lookup, expr(f"{rule_col}.source <=> source"))


def _copy_count(rule_col: str, hash_expr: str) -> str:
    return f"({rule_col}.passes + int({hash_expr} < {rule_col}.threshold))"


def cyclic_weights(weights: Sequence[float]) -> Callable[[DataFrame], DataFrame]:
    """Return a function assigning weights round-robin to sources in code point order, null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        with_null_flag = sources.selectExpr("*", "source IS NULL AS unnamed")
        ranked = with_row_index(with_null_flag, ["unnamed", "source"], "rank")
        weight_expr = (
            f"{double_array_literal(weights)}[int(rank % {len(weights)})] AS weight"
        )
        return ranked.selectExpr(*sources.columns, weight_expr)

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weight_fn: Callable[[DataFrame], DataFrame],
    budgets: Sequence[float],
    most_passes: float,
) -> MixPlan:
    """Compute sampling rules for each budget, expressed as a multiple of the corpus word count.

    ``weight_fn`` adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``. Each
    budget is allocated to sources in proportion to weight. Targets are capped at ``most_passes``
    times the source size, and the excess is redistributed. Each source's sampled size is within
    half a document of its target.

    A null source is treated as its own source, null text has size 0, and sources without a positive
    weight are not sampled. Rows with the same id and text are sampled together, like one larger
    document. Text is never truncated, other columns are ignored, and empty input gives an empty mix.
    """
    with stored_steps(documents) as persist:
        doc_stats = documents.selectExpr(
            "doc_id", "source", f"{_WORD_COUNT} AS size", f"{_SAMPLING_HASH} AS draw"
        )
        sizes = persist(doc_stats)
        source_sizes = materialize(
            aggregate(sizes, ["source"], "sum(size) AS source_size")
        )
        sources = materialize(
            weight_fn(source_sizes).selectExpr(
                "source",
                "source_size",
                "greatest(double(weight), 0D) AS weight",
                f"source_size * {literal(float(most_passes))} AS cap",
            )
        )
        targets = union_all(
            _allocate_budget(sources, budget) for budget in sorted(set(budgets))
        )
        return MixPlan(sizes, persist(_with_thresholds(targets, sizes)), budgets)


def _allocate_budget(sources: DataFrame, budget: float) -> DataFrame:
    """Allocate by water-filling: raise words per unit weight until uncapped sources use the rest."""
    words_per_weight = 0.0
    while True:
        is_capped = f"cap <= weight * {literal(words_per_weight)}"
        remaining_budget = f"{literal(float(budget))} * sum(source_size) - sum(IF({is_capped}, cap, 0))"
        next_words_per_weight = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(IF({is_capped}, 0, weight)))"
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return sources.selectExpr(
        "source",
        f"{literal(float(budget))} AS budget",
        "source_size",
        f"least(cap, weight * {literal(words_per_weight)}) AS target",
        "int(coalesce(floor(try_divide(target, source_size)), 0)) AS passes",
    )


def _with_thresholds(targets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add each target's ``threshold`` by narrowing its hash range down to a single hash."""
    searches = targets.selectExpr(
        "*", "0L AS threshold", "target - passes * source_size AS wanted"
    )
    resolved = [searches.filter("wanted <= 0")]
    searches = materialize(searches.filter("wanted > 0"))
    shift = _HASH_BITS
    while not searches.isEmpty():
        shift -= _BUCKET_BITS
        rounded_threshold = "lowest + int(2 * (wanted - below) >= words)"
        narrowed = materialize(
            _find_boundary_buckets(searches, sizes, shift).selectExpr(
                *targets.columns,
                f"IF(lowest = highest, {rounded_threshold}, shiftleft(bucket, {shift})) AS threshold",
                "IF(lowest = highest, 0D, wanted - below) AS wanted",
            )
        )
        resolved.append(narrowed.filter("wanted <= 0"))
        searches = narrowed.filter("wanted > 0")
    return union_all(resolved).drop("wanted")


def _find_boundary_buckets(
    searches: DataFrame, sizes: DataFrame, shift: int
) -> DataFrame:
    """Find the bucket in each search range where the cumulative word count reaches ``wanted``."""
    parent_shift = shift + _BUCKET_BITS
    in_range = (
        "search.source <=> source"
        f" AND shiftright(search.threshold, {parent_shift}) = shiftright(draw, {parent_shift})"
    )
    search_lookup = with_join_hint(searches.selectExpr("struct(*) AS search"))
    histogram = aggregate(
        sizes.filter("size > 0")
        .join(search_lookup, expr(in_range))
        .select("search.*", "draw", "size"),
        [*searches.columns, f"shiftright(draw, {shift}) AS bucket"],
        "sum(size) AS words",
        "min(draw) AS lowest",
        "max(draw) AS highest",
    )
    preceding_words_expr = f"sum(words) {window_clause(['source', 'budget'], 'bucket', running=True)} - words AS below"
    return histogram.selectExpr("*", preceding_words_expr).filter(
        "below < wanted AND wanted <= below + words"
    )

"""Split CSV files that are too large for one task into blocks of numbered records.

Spark's text source reads such a file as parallel input splits. Whether a line starts a record or
continues a quoted field depends on the preceding lines, so each split numbers its lines for both
initial quote states. One summary row per split then resolves the actual state and record offset.
As in smaller files, only a leading quote opens a quoted field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stayscore.functions.sql import literal, full_match, is_in
from stayscore.operators.lookup import LookupTable
from stayscore.runtime.frames import aggregate, window_clause
from stayscore.storage.documents import escape_glob
from stayscore.storage.scratch import materialize

_SPLIT_KEYS = ["uri", "split"]
_BLANK_LINES = ("", "\r")
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}'
)


def split_huge_files(
    files: LookupTable, record_pattern: str, quoted: bool, records_per_block: int
) -> DataFrame:
    """Split the files listed by ``object_key``, ``path`` and ``uri`` into blocks of records."""
    lines = materialize(_count_within_splits(files, quoted))
    numbered_lines = (
        _build_split_lookup(lines, files)
        .join_to(lines, _SPLIT_KEYS)
        .selectExpr(
            "*",
            "records_before + IF(in_quotes, starts_if_inside, starts_if_outside) - 1 AS record_no",
        )
    )

    def assemble_blocks(block_lines: DataFrame) -> DataFrame:
        line_feed = literal("\n")
        sorted_lines_expr = "sort_array(collect_list(struct(split, line, value))).value"
        group_keys = [
            "object_key",
            "text_encoding",
            f"record_no DIV {records_per_block} AS block",
        ]
        raw_blocks = aggregate(
            block_lines,
            group_keys,
            f"array_join({sorted_lines_expr}, {line_feed}) AS bytes",
        )
        decode_expr = (
            "IF(text_encoding = 'utf-8', bytes, decode(binary(bytes), 'ISO-8859-1'))"
        )
        records_expr = f"regexp_extract_all({decode_expr} || {line_feed}, {literal(record_pattern)}, 0)"
        return raw_blocks.selectExpr("* EXCEPT (bytes)", f"{records_expr} AS records")

    headers = assemble_blocks(numbered_lines.filter("record_no <= 0")).selectExpr(
        "object_key", "get(records, 0) AS header_line"
    )
    return (
        LookupTable.of(headers)
        .join_to(assemble_blocks(numbered_lines), ["object_key"])
        .selectExpr(
            "* EXCEPT (block, records)",
            f"greatest(block * {records_per_block}, 1) AS first_record_no",
            "IF(block = 0, slice(records, 2, size(records)), records) AS records",
        )
    )


def _with_initial_quote_states(
    transitions: DataFrame, partition_by: list[str], order_by: str
) -> DataFrame:
    """Flag whether each line or split starts inside quotes, for both states of the first one.

    ``opens`` and ``stays`` indicate whether a row ends inside quotes when it starts outside or
    inside them, respectively. Each transition therefore preserves, toggles or resets the state,
    so the current state is the last reset value with all later toggles applied.
    """
    preceding_window = window_clause(partition_by, order_by, until="1 PRECEDING")
    with_parity = transitions.selectExpr(
        "*", f"count_if(opens AND NOT stays) {preceding_window} % 2 = 1 AS flipped"
    )
    last_reset_expr = (
        f"last(IF(opens = stays, opens != flipped, NULL), TRUE) {preceding_window}"
    )
    return with_parity.selectExpr(
        "* EXCEPT (flipped)",
        f"coalesce({last_reset_expr}, FALSE) != flipped AS quoted_if_outside",
        f"coalesce({last_reset_expr}, TRUE) != flipped AS quoted_if_inside",
    )


def _count_within_splits(files: LookupTable, quoted: bool) -> DataFrame:
    """Read lines with a running count of record starts per split, for both initial quote states."""
    paths = [escape_glob(file["path"]) for file in files]
    quote = literal('"')
    has_quote = f"({literal(quoted)} AND contains(value, {quote}))"
    lines = files.table.sparkSession.read.text(paths, lineSep="\n").selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value",
        f"{has_quote} AND {full_match('value', _ENDS_IN_QUOTES_PATTERN)} AS opens",
        f"NOT {has_quote} OR {full_match(f'concat({quote}, value)', _ENDS_IN_QUOTES_PATTERN)} AS stays",
    )
    running_window = window_clause(_SPLIT_KEYS, "line", running=True)
    is_non_blank = f"NOT {is_in('value', _BLANK_LINES)}"
    return _with_initial_quote_states(lines, _SPLIT_KEYS, "line").selectExpr(
        "*",
        f"count_if({is_non_blank} AND NOT quoted_if_outside) {running_window} AS starts_if_outside",
        f"count_if({is_non_blank} AND NOT quoted_if_inside) {running_window} AS starts_if_inside",
    )


def _build_split_lookup(lines: DataFrame, files: LookupTable) -> LookupTable:
    """Build a lookup of each split's file key, encoding, initial quote state and record offset."""
    split_summaries = aggregate(
        lines,
        _SPLIT_KEYS,
        "max_by(IF(quoted_if_outside, stays, opens), line) AS opens",
        "max_by(IF(quoted_if_inside, stays, opens), line) AS stays",
        "max(starts_if_outside) AS if_outside",
        "max(starts_if_inside) AS if_inside",
        "bool_and(is_valid_utf8(value)) AS valid",
    )
    record_count = "IF(quoted_if_outside, if_inside, if_outside)"
    return LookupTable.of(
        files.join_to(
            _with_initial_quote_states(split_summaries, ["uri"], "split"), ["uri"]
        ).selectExpr(
            *_SPLIT_KEYS,
            "object_key",
            f"IF(bool_and(valid) {window_clause(['uri'])}, 'utf-8', 'latin-1') AS text_encoding",
            "quoted_if_outside AS in_quotes",
            f"sum({record_count}) {window_clause(['uri'], 'split', running=True)} - {record_count} AS records_before",
        )
    )

"""Read and validate batch scoring output, stored as files of ``proba,pred`` lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from stayscore.functions.sql import full_match
from stayscore.functions.values import DECIMAL, matches_trimmed
from stayscore.layout import BATCH_PREFIX
from stayscore.runtime.frames import aggregate
from stayscore.sources.csv_records import read_blocks, read_lines
from stayscore.sources.files import below
from stayscore.storage.scratch import materialize

log = logging.getLogger(__name__)

HEADER = "proba,pred"
KEYED_HEADER = f"object_key,record_no,{HEADER}"
_ROW_KEY_PATTERN = '(?:"(?:[^"]++|"")*+"|[^,"]*+),[0-9]++,'


def read_output_lines(
    files: DataFrame,
    folder: str = BATCH_PREFIX,
    suffix: str = ".out",
    keyed: bool = False,
) -> DataFrame:
    """Parse each line after the header; ``proba`` and ``pred`` are null for invalid predictions.

    ``file_status`` is ``ok``, ``bad_header`` or ``empty``. A file without data lines yields one row
    with a null ``record_no``. In ``keyed`` files, each prediction is prefixed with a row key.
    """
    header, key_pattern = (KEYED_HEADER, _ROW_KEY_PATTERN) if keyed else (HEADER, "")
    status_expr = (
        "CASE WHEN header_line IS NULL THEN 'empty'"
        f" WHEN {matches_trimmed('header_line', f'(?i:{header})')} THEN 'ok' ELSE 'bad_header' END"
    )
    blocks = read_blocks(files.filter(below(folder, suffix)), quoted=keyed)
    is_well_formed = full_match("record", f"{key_pattern}{DECIMAL},[01]")
    proba_expr = f"IF({is_well_formed}, double(split_part(record, ',', -2)), NULL)"
    lines = read_lines(blocks.selectExpr("*", f"{status_expr} AS file_status"))
    return lines.selectExpr("*", f"{proba_expr} AS number").selectExpr(
        "object_key",
        "file_status",
        "record_no",
        "IF(number >= 0 AND number <= 1, number, NULL) AS proba",
        "IF(proba IS NULL, NULL, int(endswith(record, '1'))) AS pred",
    )


def verify_output(
    files: DataFrame,
    folder: str = BATCH_PREFIX,
    suffix: str = ".out",
    keyed: bool = False,
) -> DataFrame:
    """Report each output file's status and line counts, warning on empty files and bad headers."""
    report = materialize(
        aggregate(
            read_output_lines(files, folder, suffix, keyed),
            ["object_key", "file_status"],
            "count(proba) AS predictions",
            "count(record_no) - count(proba) AS bad_lines",
            "count_if(pred = 1) AS flagged",
            "avg(proba) AS mean_proba",
        )
    )
    status_counts = aggregate(
        report, ["file_status"], "count(*)", "min(object_key)"
    ).collect()
    if not status_counts:
        raise FileNotFoundError(f"Found no {suffix} file below {folder!r}")
    for status, count, example_key in status_counts:
        if status != "ok":
            log.warning(
                "%d output files have status %s, such as %s", count, status, example_key
            )
    return report

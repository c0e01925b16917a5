"""Read raw customer CSV exports with varying columns, column order and encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayscore.functions.sql import array_of, literal, is_in, quote, struct_of
from stayscore.functions.values import (
    BOOLEAN,
    INTEGER,
    NUMBER,
    parse_number,
    matches_trimmed,
    strip,
)
from stayscore.layout import DATA_COLUMNS, IDENTIFIER
from stayscore.operators.cleaning import split_columns_by_type
from stayscore.runtime.frames import aggregate, with_codegen_barrier, with_columns
from stayscore.runtime.tasks import run_concurrently
from stayscore.sources.csv_records import (
    HAS_EXTRA_FIELDS,
    to_quarantine_records,
    find_records_with_extra_fields,
    read_blocks,
    read_records,
    with_header,
)
from stayscore.sources.files import ends_in, require_files
from stayscore.storage.scratch import materialize

RECORD_KEY = ("object_key", "record_no")
EXPORT_ENDINGS = (".csv", ".csv.gz")
TARGET_HEADER = "Churn"
_MAX_COLUMNS = 100_000

# Header aliases for the customer ID column.
IDENTIFIER_HEADERS = ("customerID", "CustomerID", "customer_id")

# Columns coerced to numeric even though some exports contain non-numeric values in them.
COERCED_HEADERS = ("TotalCharges",)

# Strings that export tools use to represent null.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# CSV headers are the customer table's column names in PascalCase, except for these.
_LOWER_CASE_HEADERS = ("tenure", "household")
DEFAULT_HEADER_ALIASES = {IDENTIFIER: IDENTIFIER_HEADERS} | {
    name: (name if name in _LOWER_CASE_HEADERS else name.title().replace("_", ""),)
    for name in DATA_COLUMNS
}


def _value(field: str) -> str:
    return f"IF({is_in(field, ['', *NULL_TOKENS])}, NULL, {field})"


def align_records(
    blocks_df: DataFrame,
    header_aliases: Mapping[str, Sequence[str]] = DEFAULT_HEADER_ALIASES,
) -> DataFrame:
    """Align records to a common schema with one string column per ``header_aliases`` entry.

    Missing fields, empty fields and null tokens become null. ``extras`` maps unrecognized headers
    to their non-null values. A record with more fields than its header is flagged ``overlong`` and
    keeps its raw text in ``record``. A file with no records yields one row with null ``record_no``.
    """
    index_exprs = (
        " + ".join(f"int(array_position(header, {literal(name)}))" for name in aliases)
        + " - 1"
        for aliases in header_aliases.values()
    )
    is_known = is_in(
        "name", (name for aliases in header_aliases.values() for name in aliases)
    )
    indexed_df = blocks_df.selectExpr(
        "*",
        f"{array_of(index_exprs, 'INT')} AS _own",
        f"array_compact(transform(header, (name, at) -> IF({is_known}, NULL, at))) AS _other",
    )
    value_expr = _value("get(fields, at)")
    extras_expr = (
        f"transform(_other, at -> {struct_of(name='header[at]', value=value_expr)})"
    )
    df = read_records(indexed_df).selectExpr(
        "*", f"transform(_own, at -> {value_expr}) AS _values"
    )
    return df.selectExpr(
        *RECORD_KEY,
        *(
            f"get(_values, {i}) AS {quote(name)}"
            for i, name in enumerate(header_aliases)
        ),
        f"map_from_entries(filter({extras_expr}, extra -> extra.value IS NOT NULL)) AS extras",
        f"IF(record_no IS NULL, NULL, {HAS_EXTRA_FIELDS}) AS overlong",
        "IF(overlong, record, NULL) AS record",
    )


def filter_valid_records(aligned_df: DataFrame) -> DataFrame:
    """Return the aligned records that have no more fields than their header."""
    return aligned_df.filter("NOT overlong").drop("overlong", "record")


def read_exports(
    files_df: DataFrame,
    quarantine_path: str,
    header_aliases: Mapping[str, Sequence[str]] = DEFAULT_HEADER_ALIASES,
) -> DataFrame:
    """Read plain and gzipped exports as string columns, quarantining records with extra fields.

    The files are parsed once and materialized to a scratch table.
    """
    blocks_df = read_blocks(
        require_files(files_df.filter(ends_in(EXPORT_ENDINGS)), "CSV file")
    )
    aligned_df = materialize(align_records(blocks_df, header_aliases))
    to_quarantine_records(aligned_df.filter("overlong")).write.parquet(quarantine_path)
    return filter_valid_records(aligned_df)


def audit_exports(files_df: DataFrame) -> DataFrame:
    """Report each CSV file's encoding, record counts and columns missing relative to the others."""
    records_df = read_records(
        read_blocks(files_df.filter(ends_in(EXPORT_ENDINGS, any_case=True)))
    )
    counts_df = aggregate(
        records_df,
        ["object_key", "text_encoding", "header_line"],
        "count(record_no) AS n_records",
        "count_if(array_size(fields) < size(header)) AS short_records",
        f"count_if({HAS_EXTRA_FIELDS}) AS long_records",
    )
    audit_df = materialize(with_header(counts_df))
    all_headers_df = (
        audit_df.selectExpr("explode(header) AS name")
        .filter(f"NOT {is_in('name', IDENTIFIER_HEADERS)}")
        .selectExpr("sort_array(collect_set(name))")
    )
    return audit_df.withColumn("_names", all_headers_df.scalar()).selectExpr(
        "object_key",
        "text_encoding",
        "size(header) AS n_columns",
        "n_records",
        "short_records",
        "long_records",
        f"array_contains(header, {literal(TARGET_HEADER)}) AS has_target",
        "array_except(_names, header) AS absent_columns",
    )


def infer_types(blocks_df: DataFrame) -> DataFrame:
    """Infer each column's type from its values across all files.

    Uses the first of bigint, double, boolean and string that can represent every value. All-null
    columns default to double.
    """
    cells_df = read_records(blocks_df).selectExpr(
        f"IF({HAS_EXTRA_FIELDS}, NULL, fields) AS fields",
        "posexplode(header) AS (position, name)",
    )
    values_df = cells_df.selectExpr(
        "name", f"{_value('get(fields, position)')} AS value"
    )
    fits_bigint = (
        f"(length(value) < 19 OR try_cast({strip('value')} AS BIGINT) IS NOT NULL)"
    )
    type_expr = (
        f"CASE WHEN {matches_trimmed('value', NUMBER)}"
        f" THEN IF({matches_trimmed('value', INTEGER)} AND {fits_bigint}, 'bigint', 'double')"
        f" WHEN {matches_trimmed('value', BOOLEAN)} THEN 'boolean'"
        " WHEN value IS NOT NULL THEN 'string' END"
    )
    name_expr = f"IF({is_in('name', IDENTIFIER_HEADERS)}, {literal(IDENTIFIER_HEADERS[0])}, name)"
    counts_df = aggregate(
        values_df.selectExpr(f"{name_expr} AS column_name", f"{type_expr} AS type"),
        ["column_name"],
        "count(type) AS non_null",
        "count_if(type = 'bigint') AS integers",
        "count_if(type = 'boolean') AS booleans",
        "count_if(type IN ('boolean', 'string')) AS non_numeric",
    )
    return counts_df.selectExpr(
        "column_name",
        "CASE WHEN non_null > 0 AND integers = non_null THEN 'bigint'"
        " WHEN non_numeric = 0 THEN 'double'"
        " WHEN booleans = non_null THEN 'boolean' ELSE 'string' END AS column_type",
        "IF(non_numeric = 0, 'numeric', 'categorical') AS kind",
        "non_null",
        "non_numeric",
    )


@dataclass(frozen=True)
class ExportTable:
    """Cleaned, typed export records without the customer ID, keyed by file and record number.

    CSV headers may differ only in case or contain any character, so columns get generated names
    that preserve the headers' sort order. ``headers`` maps these names to the original headers.
    """

    rows: DataFrame
    headers: dict[str, str]
    numeric: list[str]
    categorical: list[str]
    target: str

    def with_header_names(self, report_df: DataFrame) -> DataFrame:
        """Replace the generated names in a report's ``column_name`` with the original headers."""
        return report_df.replace(self.headers, subset="column_name")


def load_exports(files_df: DataFrame, target: str, quarantine_path: str) -> ExportTable:
    """Parse the files into a typed scratch table, quarantining records with extra fields."""
    blocks_df = read_blocks(require_files(files_df, "CSV file")).persist()
    try:
        table, _ = run_concurrently(
            files_df.sparkSession,
            lambda: _build_typed_table(blocks_df, target),
            lambda: find_records_with_extra_fields(blocks_df).write.parquet(
                quarantine_path
            ),
        )
    finally:
        blocks_df.unpersist()
    return table


def _build_typed_table(blocks_df: DataFrame, target: str) -> ExportTable:
    inferred_columns = infer_types(blocks_df).limit(_MAX_COLUMNS + 1).collect()
    if len(inferred_columns) > _MAX_COLUMNS:
        raise ValueError(
            "The exports name too many columns for a table; do some lack a header?"
        )
    types = {
        column["column_name"]: column["column_type"] for column in inferred_columns
    }
    types.pop(IDENTIFIER_HEADERS[0], None)
    if target not in types:
        raise ValueError(f"No export has the target column {target}")
    names = {header: f"c{i:05d}" for i, header in enumerate(sorted(types))}

    def build_cast(header: str) -> str:
        if header in COERCED_HEADERS:
            return parse_number(names[header])
        is_numeric = header != target and types[header] in ("bigint", "double")
        return f"CAST({strip(names[header])} AS {types[header] if is_numeric else 'string'})"

    aligned_df = align_records(
        blocks_df, {name: [header] for header, name in names.items()}
    )
    valid_df = with_codegen_barrier(filter_valid_records(aligned_df).drop("extras"))
    df = materialize(
        with_columns(valid_df, {names[header]: build_cast(header) for header in names})
    )
    columns_by_type = split_columns_by_type(
        df, [name for header, name in names.items() if header != target]
    )
    headers = {name: header for header, name in names.items()}
    return ExportTable(df, headers, *columns_by_type, names[target])

"""Read and write CSV files of encoded numeric features, validated against a column contract."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stayscore.functions.sql import array_of, literal, full_match, is_in, struct_of
from stayscore.functions.values import DECIMAL
from stayscore.layout import PROCESSED_PREFIX, SPLITS
from stayscore.runtime.frames import aggregate, with_non_inlined_columns
from stayscore.sources.column_contract import LABEL, ColumnContract
from stayscore.sources.csv_records import read_blocks, read_records, with_header
from stayscore.sources.files import directly_in
from stayscore.storage.documents import (
    escape_glob,
    exists,
    resolve_hadoop_path,
    write_text,
)
from stayscore.storage.scratch import materialize

# Use standard CSV quoting and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Limits each output file to tens of megabytes, a good size for one task to read back.
_CELLS_PER_FILE = 5_000_000


def _locate_features(blocks: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the 1-based header ``positions`` of present features and the names of ``missing`` ones.

    ``adjoining`` flags the common case where the features are contiguous and in contract order.
    """
    feature_names = array_of(map(literal, features))
    positions_expr = (
        f"transform({feature_names}, name -> int(array_position(header, name)))"
    )
    return blocks.selectExpr(
        "*",
        f"array_remove({positions_expr}, 0) AS positions",
        f"array_except({feature_names}, header) AS missing",
        f"slice(header, coalesce(get(positions, 0), 1), {len(features)}) = {feature_names} AS adjoining",
    )


def _parse_features(blocks_with_positions: DataFrame) -> DataFrame:
    """Parse each record's available ``features`` as doubles, setting ``fault`` if it is invalid.

    For strings of digits, signs, decimal points and exponents, a cast accepts exactly the valid
    decimals, so one character check per record replaces a regex match per field.
    """
    feature_fields = (
        "IF(adjoining, slice(fields, coalesce(get(positions, 0), 1), size(positions)),"
        " transform(positions, position -> get(fields, position - 1)))"
    )
    records = read_records(blocks_with_positions).selectExpr(
        "*", f"{feature_fields} AS _picked"
    )
    is_numeric = full_match("array_join(_picked, '')", "[-+.0-9eE]*+")
    parsed = with_non_inlined_columns(
        records, features=f"IF({is_numeric}, try_cast(_picked AS ARRAY<DOUBLE>), NULL)"
    )
    # array_contains returns null when there is no match and the array contains a null.
    has_invalid_feature = " OR ".join(
        f"array_contains(features, double('{infinity}')) IS NOT FALSE"
        for infinity in ("inf", "-inf")
    )
    return parsed.selectExpr(
        "*",
        "CASE WHEN record_no IS NULL THEN NULL"
        " WHEN size(fields) != size(header) THEN 'the field count differs from the header'"
        f" WHEN {has_invalid_feature} THEN 'a feature is no finite number' END AS fault",
    )


def check_files(files: DataFrame, contract: ColumnContract) -> DataFrame:
    """Report each file's header mismatches against the contract and its invalid record count."""
    counts = aggregate(
        _parse_features(_locate_features(read_blocks(files), contract.features)),
        ["object_key", "header_line"],
        "count(record_no) AS n_records",
        "count(fault) AS bad_records",
    )
    expected_columns = array_of(map(literal, [*contract.features, contract.label]))
    return _locate_features(with_header(counts), contract.features).selectExpr(
        "object_key",
        "missing AS missing_features",
        f"array_except(header, {expected_columns}) AS extra_columns",
        "positions != sort_array(positions) AS reordered",
        "n_records",
        "bad_records",
        "size(missing) = 0 AND bad_records = 0 AS passes",
    )


def screen_records(files: DataFrame, contract: ColumnContract) -> DataFrame:
    """Return each record's key and whether it is ``accepted`` for scoring.

    ``lacks`` flags files with missing features. A file without records yields one row with a null
    ``record_no``.
    """
    return _parse_features(
        _locate_features(read_blocks(files), contract.features)
    ).selectExpr(
        "object_key",
        "record_no",
        "size(missing) > 0 AS lacks",
        "record_no IS NOT NULL AND NOT lacks AND fault IS NULL AS accepted",
    )


def validate_records(
    blocks: DataFrame,
    contract: ColumnContract,
    labelled: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each record's ``features`` and ``label``, or its rejection ``reason``.

    A file missing a required column is rejected entirely, as one row with a null ``record_no``.
    Columns named in ``carry``, such as a row key, pass through as strings in the ``carried`` array.
    """
    required_columns = [*carry, contract.label] if labelled else list(carry)
    checked_blocks = _screen_files(
        _locate_features(blocks, contract.features), required_columns
    )
    records = _parse_features(checked_blocks).filter(
        "record_no IS NOT NULL OR file_fault IS NOT NULL"
    )
    field_exprs = [
        f"get(fields, others[{index}])" for index in range(len(required_columns))
    ]
    columns = [f"{array_of(field_exprs[: len(carry)])} AS carried"]
    reason_exprs = ["file_fault", "fault"]
    if labelled:
        label_expr = f"IF({full_match(field_exprs[-1], DECIMAL)}, double({field_exprs[-1]}), NULL)"
        columns.append(f"CASE {label_expr} WHEN 0 THEN 0L WHEN 1 THEN 1L END AS label")
        reason_exprs.append("IF(label IS NULL, 'the label is neither 0 nor 1', NULL)")
    return records.selectExpr(
        "object_key",
        "record_no",
        "features",
        *columns,
        f"coalesce({', '.join(reason_exprs)}) AS reason",
        "IF(reason IS NULL, NULL, record) AS record",
    )


def _screen_files(
    blocks_with_positions: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Add the 0-based header positions of required non-feature columns as ``others``.

    A file missing any feature or required column has its records replaced by one ``file_fault``.
    """
    column_names = array_of(map(literal, required_columns))
    return blocks_with_positions.selectExpr(
        "* EXCEPT (records)",
        f"concat(missing, array_except({column_names}, header)) AS lacking",
        f"transform({column_names}, name -> int(array_position(header, name)) - 1) AS others",
        "IF(size(lacking) = 0, records, NULL) AS records",
        "IF(size(lacking) > 0 AND first_record_no = 1,"
        " concat('the file lacks ', array_join(lacking, ', ')), NULL) AS file_fault",
    )


def get_rejections(validated_records: DataFrame) -> DataFrame:
    """Return the rejected files and records in the quarantine schema."""
    return validated_records.filter("reason IS NOT NULL").select(
        "object_key", "record_no", "reason", "record"
    )


@dataclass(frozen=True)
class EncodedSplits:
    """Accepted and rejected records of the dataset splits, and the contract that was applied."""

    rows: DataFrame
    rejected: DataFrame
    contract: ColumnContract


def read_splits(
    files: DataFrame,
    contract: ColumnContract | None,
    splits: Sequence[str] = SPLITS,
    prefix: str = PROCESSED_PREFIX,
    strict: bool = False,
    label: str = LABEL,
) -> EncodedSplits:
    """Parse the CSV files directly in each split's folder once, materializing a scratch table.

    If no contract is given, one is inferred using ``label`` as the label column. Raises if a split
    has no files or, in strict mode, if any file or record is rejected.
    """
    split_files = files.filter(
        " OR ".join(directly_in(f"{prefix}{split}/", ".csv") for split in splits)
    )
    split_name_expr = (
        "substring_index(substring_index(object_key, '/', -2), '/', 1) AS split_name"
    )
    found_splits = {
        row.split_name
        for row in split_files.selectExpr(split_name_expr).distinct().collect()
    }
    if missing_splits := [split for split in splits if split not in found_splits]:
        raise FileNotFoundError(
            f"Found no CSV file for these splits: {', '.join(missing_splits)}"
        )
    blocks = read_blocks(split_files)
    contract = contract or ColumnContract.infer(blocks, label)
    validated_records = materialize(validate_records(blocks, contract).drop("carried"))
    if strict and (
        rejection := get_rejections(validated_records)
        .orderBy("object_key", "record_no")
        .first()
    ):
        raise ValueError(
            f"Rejected {rejection.object_key}, record {rejection.record_no}: {rejection.reason}"
        )
    accepted_records = validated_records.filter("reason IS NULL").selectExpr(
        "object_key", "record_no", split_name_expr, "features", "label"
    )
    return EncodedSplits(accepted_records, get_rejections(validated_records), contract)


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a new folder of CSV files, each with a header."""
    max_records = max(1, _CELLS_PER_FILE // len(df.columns))
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=max_records).csv(folder)


def read_csv(spark: SparkSession, folders: str | list[str], schema: str) -> DataFrame:
    """Read the output of ``write_csv``, failing on a mismatched header or malformed record."""
    options = CSV_OPTIONS | {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "multiLine": True,
    }
    return spark.read.schema(schema).options(**options).csv(folders)


def csv_field(value_expr: str) -> str:
    """Build an expression that formats a string as a CSV field, quoting it only when necessary."""
    quote = literal('"')
    special_chars = literal('[",\r\n]')
    quoted_expr = (
        f"concat({quote}, replace({value_expr}, {quote}, repeat({quote}, 2)), {quote})"
    )
    return f"IF(rlike({value_expr}, {special_chars}), {quoted_expr}, {value_expr})"


def write_splits(
    df: DataFrame, folder: str, header_expr: str, line_expr: str, width: int
) -> None:
    """Write one CSV folder per ``split_name`` into a new folder, in one pass and with no shuffle.

    ``header_expr`` and ``line_expr`` are string expressions for about ``width`` fields, so the
    query plan does not grow with the column count. Rows are sorted into file order while still
    compact, before being expanded to CSV lines.
    """
    spark = df.sparkSession
    staging_dir = f"{folder}/_staging"
    max_records = max(1, _CELLS_PER_FILE // width)
    numbered_rows = df.filter(is_in("split_name", SPLITS)).selectExpr(
        "*",
        f"monotonically_increasing_id() % {2**33} AS _place",
        f"_place DIV {max_records} AS _file",
    )
    # The first row of each file number also emits a header row for every split.
    record_tag = struct_of(_split="split_name", _is_record="TRUE")
    header_tags = (
        struct_of(_split=literal(split), _is_record="FALSE") for split in SPLITS
    )
    explode_expr = f"inline(IF(_place % {max_records} = 0, {array_of([*header_tags, record_tag])}, array({record_tag})))"
    sorted_rows = numbered_rows.selectExpr("*", explode_expr).sortWithinPartitions(
        "_split", "_file", "_is_record"
    )
    lines = sorted_rows.selectExpr(
        "_split", "_file", f"IF(_is_record, {line_expr}, {header_expr}) AS value"
    )
    lines.write.partitionBy("_split", "_file").text(staging_dir)
    _rename_part_files(spark, staging_dir, folder)
    for split in SPLITS:
        if not exists(spark, f"{folder}/{split}"):
            header_line = spark.range(1).selectExpr(header_expr).first()[0]
            write_text(spark, f"{folder}/{split}/header.csv", f"{header_line}\n")


def _rename_part_files(spark: SparkSession, staging_dir: str, folder: str) -> None:
    """Rename Spark's ``_split=train/_file=0/part.txt`` to ``train/part-0.csv``."""
    fs, staging_path = resolve_hadoop_path(spark, staging_dir)
    for entry in fs.globStatus(
        resolve_hadoop_path(spark, f"{escape_glob(staging_dir)}/*/*/*.txt")[1]
    ):
        split, file_index, name = (
            part.split("=")[-1] for part in str(entry.getPath()).split("/")[-3:]
        )
        _, target = resolve_hadoop_path(
            spark, f"{folder}/{split}/{name.removesuffix('.txt')}-{file_index}.csv"
        )
        if not (fs.mkdirs(target.getParent()) and fs.rename(entry.getPath(), target)):
            raise OSError(f"Cannot move {entry.getPath()} to {target}")
    fs.delete(staging_path, True)


def read_written_splits(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the output of ``write_splits``, deriving ``split_name`` from each file's folder."""
    df = read_csv(spark, [f"{folder}/{split}" for split in SPLITS], schema)
    return df.selectExpr("*", "split_part(_metadata.file_path, '/', -2) AS split_name")

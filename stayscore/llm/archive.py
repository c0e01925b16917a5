"""A content-addressed archive of WARC records.

The ``payloads`` table stores deduplicated payloads, keyed by SHA-256 address. The ``headers`` table
stores each record's payload address and the exact bytes before and after the payload. Joining the
two reconstructs the original records byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscore.llm.tables import N_ROWS, salted_join, stored_steps
from stayscore.llm.warc import split_records
from stayscore.runtime.frames import aggregate, with_non_inlined_columns
from stayscore.storage.commits import publish, get_published_folder
from stayscore.storage.documents import escape_glob

_CONTENT_ADDRESS = "unhex(sha2(payload, 256))"
_SCHEMAS = {
    "headers": "head binary, address binary, tail binary",
    "payloads": "address binary, payload binary",
}


def store_records(records_df: DataFrame, root: str) -> None:
    """Publish the ``record`` column as the archive at ``root``, superseding any previous version.

    Payloads are deduplicated by their bytes, and nothing is published if there is a hash collision.
    Duplicate, malformed and null records round-trip unchanged.
    """
    spark = records_df.sparkSession
    parts_df = with_non_inlined_columns(
        split_records(records_df),
        address=f"IF(length(payload) > 0, {_CONTENT_ADDRESS}, NULL)",
    )
    tables = {
        "headers": parts_df.select("head", "address", "tail"),
        "payloads": parts_df.filter("address IS NOT NULL")
        .select("address", "payload")
        .distinct(),
    }
    with stored_steps(records_df), publish(spark, root) as folder:
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}", compression="zstd")
        address_counts_df = _read(spark, folder, "payloads").groupBy("address").count()
        if (address_counts_df.selectExpr("max(count)").first()[0] or 0) > 1:
            raise ValueError("Different payloads have the same SHA-256 address")


def restore_records(spark: SparkSession, root: str) -> DataFrame:
    """Reconstruct the archived ``record`` column. Reading fails on a missing or corrupt payload."""
    folder = get_published_folder(spark, root)
    if folder is None:
        raise FileNotFoundError(f"No archive has been published at {root}")
    headers_df = _read(spark, folder, "headers")
    error_expr = "raise_error(concat('Payload ', lower(hex(address)), ' is {}'))"
    payloads_df = _read(spark, folder, "payloads").selectExpr(
        "address",
        f"IF({_CONTENT_ADDRESS} = address, payload, {error_expr.format('corrupt')}) AS payload",
    )
    with_payload_df = headers_df.filter("address IS NOT NULL")
    address_counts_df = aggregate(with_payload_df, ["address"], N_ROWS)
    joined_df = salted_join(
        with_payload_df, payloads_df, ["address"], address_counts_df, "left"
    )
    record_expr = f"concat(head, coalesce(payload, {error_expr.format('missing')}), tail) AS record"
    no_payload_df = headers_df.filter("address IS NULL").selectExpr(
        "concat(head, tail) AS record"
    )
    return joined_df.selectExpr(record_expr).union(no_payload_df)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[table]).parquet(escape_glob(f"{folder}/{table}"))

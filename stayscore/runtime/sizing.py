"""Size thresholds for choosing between a fast path for small data and a scalable plan.

Thresholds never affect results. Each can be set on the session as ``spark.stayscore.<name>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_LIMITS = {
    # Input up to this on-disk size fits in one task, so it needs no skew handling.
    "smallInputBytes": 5 << 20,
    # Lookup tables up to this many rows are kept in driver memory.
    "localRows": 2_000,
    # Larger lookup tables are broadcast up to this measured size, and shuffled above it.
    "broadcastBytes": 32 << 20,
    # CSV files are distributed so that each task parses about this many on-disk bytes.
    "largeFileBytes": 32 << 20,
    # Within a directory, a file above this size also has its read split across tasks.
    "hugeFileBytes": 256 << 20,
    # Maximum size of the gradient and Hessian sums returned by one training pass.
    "trainingSumBytes": 64 << 20,
    # New models with more features use MLlib's L-BFGS, which needs no full Hessian matrix.
    "newtonWidth": 512,
    # Columns with higher cardinality are encoded with a join instead of an inline list.
    "inlineCategories": 256,
}

UNKNOWN_BYTES = 2**63 - 1


def get_size_limit(spark: SparkSession, name: str) -> int:
    """Return the named limit from the session config, falling back to ``DEFAULT_LIMITS``."""
    return int(spark.conf.get(f"spark.stayscore.{name}", str(DEFAULT_LIMITS[name])))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total on-disk size of all inputs; return at least ``UNKNOWN_BYTES`` if unknown."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame's entire input is known to fit in one task."""
    return estimate_input_bytes(df) <= get_size_limit(
        df.sparkSession, "smallInputBytes"
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_task_count(spark: SparkSession) -> int:
    """Return the number of post-shuffle tasks needed to fully utilise the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)

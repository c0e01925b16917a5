"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayscore.runtime.sizing import is_local_mode
from stayscore.storage.documents import resolve_hadoop_path

_SCRATCH_ROOT_KEY = "spark.stayscore.scratchRoot"
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory.

    It must be configured except in local mode, which falls back to a temporary directory that is
    deleted when the application exits.
    """
    configured_root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get(_SCRATCH_ROOT_KEY, None)
    )
    if configured_root:
        return configured_root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    fs, hadoop_path = resolve_hadoop_path(
        spark, f"file://{tempfile.mkdtemp(prefix='stayscore-')}"
    )
    fs.deleteOnExit(hadoop_path)
    spark.conf.set(_SCRATCH_ROOT_KEY, hadoop_path.toString())
    return hadoop_path.toString()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a cache, this survives executor loss, and later scans benefit from column pruning. The
    table is deleted when the enclosing ``scratch_scope`` or the application exits.
    """
    return _materialize_in(_scope.get(), rows)


def _materialize_in(scope: ExitStack | None, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if scope:
        scope.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch tables that ``materialize`` wrote within the block.

    Yields a ``materialize`` variant bound to the parent scope, for results that outlive the block.
    """
    parent_scope = _scope.get()
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield partial(_materialize_in, parent_scope)

"""File tables: one row per stored file, with its ``object_key``, ``modified_at`` and ``body``.

Jobs take their input files in this form, whether they are stored in a folder or packed into a
Parquet table, which is the cheaper way to store millions of small uploads.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from pathlib import PurePosixPath
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from stayscore.functions.sql import literal, full_match, is_in
from stayscore.runtime.frames import create_local_dataframe
from stayscore.runtime.tasks import register_pickle_by_value
from stayscore.storage.documents import escape_glob, resolve_hadoop_path
from stayscore.storage.task_files import resolve_arrow_path

register_pickle_by_value(__name__)

_FILE_COLUMNS = (
    "convert_timezone('UTC', modificationTime) AS modified_at",
    "content AS body",
    "length AS size_bytes",
    "path",
    "_metadata.file_path AS uri",
)
_WRITER_FILES = re.compile(r"/_temporary/|/_SUCCESS$")


def read_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    subfolder: str = "",
    keep_empty: bool = False,
) -> DataFrame:
    """Recursively read a folder on any Hadoop file system as a file table keyed by relative path.

    Files outside the subfolder, or whose names do not match the pattern, are never opened, and
    hidden files are excluded. Spark lists empty files but does not scan them; ``keep_empty`` adds
    them back with a null ``modified_at``.
    """
    root = _qualify_path(spark, folder)
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    files = reader.load(escape_glob(f"{root}/{subfolder}"), "binaryFile").selectExpr(
        *_FILE_COLUMNS
    )
    if keep_empty:
        paths = (unquote(uri).replace(":///", ":/", 1) for uri in files.inputFiles())
        listed_files = create_local_dataframe(
            spark,
            [(path, b"", 0) for path in paths if PurePosixPath(path).match(pattern)],
            "path string, body binary, size_bytes bigint",
        )
        empty_files = listed_files.join(files.select("path"), "path", "left_anti")
        files = files.unionByName(empty_files, allowMissingColumns=True)
    return files.selectExpr(_relative_key_expr(root), "*")


def _qualify_path(spark: SparkSession, folder: str) -> str:
    return resolve_hadoop_path(spark, folder)[1].toString().rstrip("/")


def _list_hidden_files(
    spark: SparkSession, root: str
) -> Iterator[tuple[str, int, int]]:
    """Yield the path, modification time and size of files Spark skips for a ``.`` or ``_`` prefix.

    Uncommitted Hadoop output and ``_SUCCESS`` markers are excluded.
    """
    level_glob = escape_glob(root)
    fs, _ = resolve_hadoop_path(spark, root)

    def glob_status(pattern: str):
        return fs.globStatus(resolve_hadoop_path(spark, pattern)[1])

    while glob_status(f"{level_glob}/*"):
        for entry in glob_status(f"{level_glob}/[._]*"):
            file_iterator = fs.listFiles(entry.getPath(), True)
            while file_iterator.hasNext():
                file_status = file_iterator.next()
                path = file_status.getPath().toString()
                if not _WRITER_FILES.search(path, len(root)):
                    yield path, file_status.getModificationTime(), file_status.getLen()
        level_glob += "/[!._]*"


def _read_bodies(paths: pa.Array) -> pa.Array:
    def read_bytes(path: str) -> bytes:
        fs, fs_path = resolve_arrow_path(path)
        with fs.open_input_file(fs_path) as file:
            return file.read()

    return pa.array(map(read_bytes, paths.to_pylist()), pa.binary())


def _with_hidden_files(files: DataFrame, root: str) -> DataFrame:
    hidden_files = list(_list_hidden_files(files.sparkSession, root))
    if not hidden_files:
        return files
    listed_files = create_local_dataframe(
        files.sparkSession, hidden_files, "path string, at bigint, size_bytes bigint"
    )
    file_metadata = listed_files.repartition(len(hidden_files)).selectExpr(
        _relative_key_expr(root),
        "convert_timezone('UTC', timestamp_millis(at)) AS modified_at",
        "size_bytes",
        "path",
    )
    read_body_udf = arrow_udf(_read_bodies, "binary")
    return files.unionByName(
        file_metadata.withColumn("body", read_body_udf("path")),
        allowMissingColumns=True,
    )


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the keys and paths of files uploaded under a folder.

    A name that starts with a dot or an underscore marks an upload in progress, to be renamed on
    completion. ``read_batch_files`` converts a micro-batch to a file table.
    """
    root = _qualify_path(spark, folder)
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return reader.load(root, "binaryFile", schema).selectExpr(
        _relative_key_expr(root), "path"
    )


def read_batch_files(batch: DataFrame) -> DataFrame:
    """Return the file table for a micro-batch from a packed table or from ``watch_folder``.

    A ``watch_folder`` batch is bounded by ``files_per_batch``, and its files may be of any size.
    """
    if "body" in batch.columns:
        return batch
    listed_files = batch.collect()
    if not listed_files:
        return batch.selectExpr("object_key", "binary(NULL) AS body")
    root = listed_files[0].path.removesuffix(f"/{listed_files[0].object_key}")
    files = batch.sparkSession.read.load(
        [escape_glob(file.path) for file in listed_files], "binaryFile"
    )
    return files.selectExpr(_relative_key_expr(root), *_FILE_COLUMNS)


def _relative_key_expr(root: str) -> str:
    return f"substr(path, {len(root) + 2}) AS object_key"


def open_files(spark: SparkSession, path: str, keep_empty: bool = False) -> DataFrame:
    """Read a packed file table if the path ends in ``.parquet``, otherwise all files under it."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    visible_files = read_folder(spark, path, keep_empty=keep_empty)
    return _with_hidden_files(visible_files, _qualify_path(spark, path))


def below(prefix: str, suffix: str = "") -> str:
    """Build a predicate matching object keys with the given prefix and suffix."""
    prefix_literal = literal(prefix)
    suffix_literal = literal(suffix)
    return f"(startswith(object_key, {prefix_literal}) AND endswith(object_key, {suffix_literal}))"


def directly_in(folder: str, suffix: str) -> str:
    """Build a predicate like ``below`` that excludes subfolders. ``folder`` ends with a slash."""
    return (
        f"({below(folder, suffix)} AND locate('/', object_key, {len(folder) + 1}) = 0)"
    )


def ends_in(suffixes: Iterable[str], any_case: bool = False) -> str:
    """Build a predicate matching object keys that end with any of the suffixes."""
    if any_case:
        return full_match(
            "object_key", f"(?si).*(?:{'|'.join(map(re.escape, suffixes))})"
        )
    return (
        "("
        + " OR ".join(f"endswith(object_key, {literal(suffix)})" for suffix in suffixes)
        + ")"
    )


def require_files(files: DataFrame, description: str) -> DataFrame:
    """Return ``files`` unchanged, or raise ``FileNotFoundError`` if it is empty."""
    if files.isEmpty():
        raise FileNotFoundError(f"Found no {description}")
    return files


def read_documents(files: DataFrame, keys: Iterable[str]) -> dict[str, str]:
    """Collect the text of a few small files by object key, omitting missing files."""
    documents = files.filter(is_in("object_key", keys)).selectExpr(
        "object_key", "string(body)"
    )
    return dict(documents.collect())


def get_latest_snapshot(
    files: DataFrame, prefixes: Iterable[str], suffix: str
) -> DataFrame:
    """Return the files with ``suffix`` in the folder of the latest such file under any prefix."""
    candidates = files.filter(" OR ".join(below(prefix, suffix) for prefix in prefixes))
    sort_columns = ["modified_at", "object_key"]
    latest_file = (
        candidates.select(sort_columns).orderBy(sort_columns, ascending=False).first()
    )
    if latest_file is None:
        raise FileNotFoundError(f"Found no file ending in {suffix} to score")
    folder, separator, _ = latest_file.object_key.rpartition("/")
    return files.filter(directly_in(folder + separator, suffix))

"""Store a corpus as one stream of token ids in binary files, with random access to any token.

Documents are range-partitioned by id, and each task streams its partition to one ``.dac`` file. A
file is a sequence of segments, each holding whole documents in this little-endian layout::

    per document:  int64 id  uint8 "id is null"  uint32 number of tokens
    all their tokens as directly addressable codes

The Parquet table ``index`` has one row per segment with its file, its byte ``offset`` and its
start position in the stream. Every task attempt writes to a unique file name and only indexed
files are read, so failed or retried tasks cannot corrupt the output.
"""

from __future__ import annotations

import itertools
import math
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id

from stayscore.llm.addressable_codes import DacReader, encode_values
from stayscore.llm.tables import (
    select_keyed_texts,
    with_join_hint,
    stored_steps,
    with_offsets,
)
from stayscore.llm.tokenizing import TextEncoder
from stayscore.llm.words import lengths_to_offsets, list_array, split_text_batches
from stayscore.runtime.sizing import UNKNOWN_BYTES, estimate_input_bytes, get_task_count
from stayscore.storage.commits import publish, get_published_folder
from stayscore.storage.documents import escape_glob, resolve_hadoop_path
from stayscore.storage.scratch import materialize
from stayscore.storage.task_files import resolve_arrow_path

_SEGMENT_SCHEMA = (
    "part int, file string, offset bigint, n_documents bigint, n_tokens bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint"
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
_STORED_BYTES_PER_FILE = 48 << 20
_ENCODE_BATCH_BYTES = 2 << 20
_POSITIONS_PER_RANGE = 1 << 22


class _TokenBatch(NamedTuple):
    """Document ids, token counts and concatenated token ids for consecutive documents."""

    doc_ids: pa.Array
    counts: np.ndarray
    ids: np.ndarray


def write_token_files(
    documents: DataFrame,
    root: str,
    encoder: TextEncoder,
    end_id: int,
    n_files: int | None = None,
    segment_tokens: int = 1 << 20,
) -> None:
    """Publish each text's token ids plus ``end_id`` to ``root``, in ascending ``doc_id`` order.

    Null text is treated as empty and produces only ``end_id``. Every row is written, including
    duplicates. Rows with the same id are ordered by a hash of their text, and null ids sort last.
    Texts are never truncated, other columns are ignored, and empty input produces an empty index.
    ``n_files`` defaults to an estimate based on the input size.
    """
    spark = documents.sparkSession
    sort_cols = [col("doc_id").asc_nulls_last(), col("row_key")]
    # Duplicate rows are interchangeable, so the source partition id can spread them across files.
    rows = select_keyed_texts(documents).withColumn("origin", spark_partition_id())
    partitioned = rows.repartitionByRange(
        n_files or _estimate_file_count(documents), *sort_cols, "origin"
    )
    ordered = partitioned.sortWithinPartitions(*sort_cols).select("doc_id", "text")
    with stored_steps(documents), publish(spark, root) as folder:
        folder_uri = _qualify_path(spark, folder)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slices = split_text_batches(batches, _ENCODE_BATCH_BYTES)
            encoded = (_encode_batch(batch, encoder, end_id) for batch in slices)
            return _write_file(folder_uri, _iter_segments(encoded, segment_tokens))

        segments = materialize(ordered.mapInArrow(write_partition, _SEGMENT_SCHEMA))
        index = with_offsets(segments, ["part", "offset"], "n_tokens", "start")
        index.write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` in the stream, ``n_tokens`` and ``ids``."""
    return _read_documents(
        spark,
        root,
        "ids array<int>",
        lambda ids, bounds: list_array(ids.view("<i4"), bounds),
    )


def checksum_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Like ``read_token_files``, but replace the ids with a CRC-32 of their little-endian bytes."""

    def compute_checksums(ids: np.ndarray, bounds: np.ndarray) -> list[int]:
        return [zlib.crc32(document) for document in np.split(ids, bounds[1:-1])]

    return _read_documents(spark, root, "ids_crc32 bigint", compute_checksums)


def lookup_tokens(positions: DataFrame, root: str) -> DataFrame:
    """Return the ``token_id`` at each distinct ``position`` that lies within the stream.

    Each lookup takes a few small reads and decodes only the requested token.
    """
    index, folder_uri = _load_index(positions.sparkSession, root)
    bin_size = _POSITIONS_PER_RANGE
    binned_index = index.selectExpr(
        "*",
        f"explode(sequence(start DIV {bin_size}, (start + n_tokens - 1) DIV {bin_size})) AS stretch",
    )
    requested = positions.selectExpr("bigint(position) AS position").distinct()
    condition = f"stretch = position DIV {bin_size} AND position >= start AND position < start + n_tokens"
    matched = requested.join(
        with_join_hint(binned_index), expr(condition)
    ).sortWithinPartitions("position")

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = resolve_arrow_path(folder_uri)
        for batch in batches:
            for start, rows in itertools.groupby(
                batch.to_pylist(), lambda row: row["start"]
            ):
                rows = list(rows)
                token_positions = [row["position"] for row in rows]
                with fs.open_input_file(f"{folder}/{rows[0]['file']}") as file:
                    reader = _open_segment_reader(file, rows[0])
                    token_ids = [
                        reader[position - start] for position in token_positions
                    ]
                yield pa.record_batch(
                    {"position": token_positions, "token_id": token_ids}
                )

    return matched.mapInArrow(read_tokens, "position bigint, token_id bigint")


def _estimate_file_count(documents: DataFrame) -> int:
    spark = documents.sparkSession
    input_bytes = estimate_input_bytes(documents)
    if input_bytes >= UNKNOWN_BYTES:
        return get_task_count(spark)
    return max(
        math.ceil(input_bytes / _STORED_BYTES_PER_FILE),
        spark.sparkContext.defaultParallelism,
    )


def _qualify_path(spark: SparkSession, folder: str) -> str:
    return resolve_hadoop_path(spark, folder)[1].toString()


def _encode_batch(
    batch: pa.RecordBatch, encoder: TextEncoder, end_id: int
) -> _TokenBatch:
    ids, counts = encoder.encode(batch["text"])
    # Copy the document ids so that the Arrow buffer they share with the texts can be freed.
    doc_ids = pa.concat_arrays([batch["doc_id"]])
    return _TokenBatch(doc_ids, counts + 1, np.insert(ids, np.cumsum(counts), end_id))


def _iter_segments(
    encoded: Iterable[_TokenBatch], segment_tokens: int
) -> Iterator[_TokenBatch]:
    def concat_batches(batches: list[_TokenBatch]) -> _TokenBatch:
        doc_ids, counts, ids = zip(*batches)
        return _TokenBatch(
            pa.concat_arrays(doc_ids), np.concatenate(counts), np.concatenate(ids)
        )

    buffer = []
    for batch in encoded:
        buffer.append(batch)
        if sum(len(buffered.ids) for buffered in buffer) >= segment_tokens:
            yield concat_batches(buffer)
            buffer = []
    if buffer:
        yield concat_batches(buffer)


def _write_file(
    folder_uri: str, segments: Iterator[_TokenBatch]
) -> Iterator[pa.RecordBatch]:
    """Write the partition's token file, then yield its index rows. Skip empty partitions."""
    first = list(itertools.islice(segments, 1))
    if not first:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens/part-{partition_id:06d}-{uuid.uuid4().hex[:12]}.dac"
    index_rows = []
    fs, folder = resolve_arrow_path(folder_uri)
    fs.create_dir(f"{folder}/tokens")
    with fs.open_output_stream(f"{folder}/{file_name}") as file:
        for doc_ids, counts, ids in itertools.chain(first, segments):
            sizes = {"n_documents": len(counts), "n_tokens": len(ids)}
            index_rows.append(
                {
                    "part": np.int32(partition_id),
                    "file": file_name,
                    "offset": file.tell(),
                    **sizes,
                }
            )
            entries = np.rec.fromarrays(
                [doc_ids.fill_null(0), doc_ids.is_null(), counts], _ENTRY_DTYPE
            )
            file.write(entries.tobytes())
            file.write(encode_values(ids))
    yield pa.RecordBatch.from_pylist(index_rows)


def _load_index(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    folder = get_published_folder(spark, root)
    if folder is None:
        raise FileNotFoundError(f"No token files have been published at {root}")
    index = spark.read.schema(f"{_SEGMENT_SCHEMA}, start bigint").parquet(
        escape_glob(f"{folder}/index")
    )
    return index, _qualify_path(spark, folder)


def _open_segment_reader(file: pa.NativeFile, segment: dict) -> DacReader:
    base = segment["offset"] + _ENTRY_DTYPE.itemsize * segment["n_documents"]
    return DacReader(lambda offset, length: file.read_at(length, base + offset))


def _read_segment(file: pa.NativeFile, segment: dict) -> _TokenBatch:
    entry_bytes = file.read_at(
        _ENTRY_DTYPE.itemsize * segment["n_documents"], segment["offset"]
    )
    entries = np.frombuffer(entry_bytes, _ENTRY_DTYPE)
    doc_ids = pa.array(
        entries["doc_id"].astype(np.int64), mask=entries["is_null"].astype(bool)
    )
    return _TokenBatch(
        doc_ids,
        entries["n_tokens"].astype(np.int64),
        _open_segment_reader(file, segment).decode(),
    )


def _read_documents(
    spark: SparkSession, root: str, column_ddl: str, compute: Callable
) -> DataFrame:
    index, folder_uri = _load_index(spark, root)
    column_names = ["doc_id", "start", "n_tokens", column_ddl.split()[0]]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = resolve_arrow_path(folder_uri)
        for segment in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{folder}/{segment['file']}") as file:
                doc_ids, counts, ids = _read_segment(file, segment)
            bounds = lengths_to_offsets(counts)
            starts = segment["start"] + bounds[:-1]
            yield pa.record_batch(
                [doc_ids, starts, counts, compute(ids, bounds)], column_names
            )

    return index.repartition(get_task_count(spark)).mapInArrow(
        read_partition, f"{_DOCUMENT_SCHEMA}, {column_ddl}"
    )

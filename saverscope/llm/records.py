"""Write a corpus as length-delimited records of token ids, and read it back.

Documents are range-partitioned by id, and each task streams its partition into record files, each
with an offset index; see `record_files`. Every task attempt writes to unique file names. The
manifest, a Parquet table that Spark commits last, lists the files from successful attempts, and
readers only open files in the manifest. At worst, a lost executor leaves unread orphan files.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, ifnull, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saverscope.llm.batches import split_batches_by_size, encode_text_as_bytes
from saverscope.llm.encoding import Encoder, worker_encoder
from saverscope.llm.record_files import CorruptRecordError, Record, RecordFile
from saverscope.operators.series import preceding_window
from saverscope.session import ship_library, get_shuffle_partitions
from saverscope.sources.files import Folder

FILE_BYTES = 256 << 20
_ENCODING_BATCH_BYTES = 4 << 20
_READING_BATCH_BYTES = 4 << 20


def write_records(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one record per row to the new folder `path`: the text's token ids, then `end_id`.

    Records are sorted by `doc_id` across files. Token ids use two bytes if the vocabulary fits,
    otherwise four. `tokenizer_file` is a `tokenizers` library definition file on the driver.

    Null or empty text produces a record containing only `end_id`. Null ids sort last, ties are
    broken by text hash, and duplicate rows are preserved. Other columns are ignored. Empty input
    produces an empty manifest. The write fails if `path` already has a manifest.
    """
    if not 0 <= end_id < 1 << 32:
        raise ValueError("end_id must fit in 32 unsigned bits")
    spark = docs.sparkSession
    ship_library(spark)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_dtype = (
        "<u2" if max(Encoder(tokenizer_json).largest_id, end_id) < 1 << 16 else "<u4"
    )
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    data_dir = _resolve_data_dir(spark, path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        end_token = np.array([end_id], id_dtype)
        for batch in split_batches_by_size(batches, _ENCODING_BATCH_BYTES):
            encoded = worker_encoder(tokenizer_broadcast.value).encode(
                batch["text"].to_pylist()
            )
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                yield Record(doc_id, np.concatenate([ids, end_token], dtype=id_dtype))
            # Arrow's allocator would otherwise retain every batch's working memory.
            pa.default_memory_pool().release_unused()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = encode_batches(batches)
        partition_id = TaskContext.get().partitionId()
        for file_index, first_record in enumerate(records):
            name = f"{partition_id:07}-{file_index:07}-{uuid.uuid4().hex}"
            n_records, n_tokens = RecordFile(data_dir, name).write(
                chain([first_record], records), file_bytes
            )
            yield pa.record_batch(
                {"name": [name], "n_records": [n_records], "n_tokens": [n_tokens]}
            )

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_docs = (
        encode_text_as_bytes(docs.select(col("doc_id").cast("long"), "text"))
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    manifest = sorted_docs.mapInArrow(
        write_partition, "name string, n_records long, n_tokens long"
    )
    manifest.write.parquet(f"{path}/manifest")


def read_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read each record's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    If `shuffle_seed` is set, the files are read in seeded random order, as are the records within
    each file (using its index). A corrupt record fails the job.
    """
    return _read_record_files(
        spark, path, shuffle_seed, "ids array<long>", lambda ids: ids.astype(np.int64)
    )


def read_record_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_records`, but return `ids_crc32`, the CRC-32 of the ids as 32-bit integers."""
    return _read_record_files(
        spark, path, None, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4"))
    )


def _read_record_files(
    spark: SparkSession,
    path: str,
    seed: int | None,
    ids_field_ddl: str,
    convert_ids: Callable[[np.ndarray], Any],
) -> DataFrame:
    ship_library(spark)
    data_dir = _resolve_data_dir(spark, path)
    schema = f"doc_id long, start long, n_tokens long, {ids_field_ddl}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_file(
        name: str, n_records: int, n_tokens: int, start: int
    ) -> Iterator[tuple]:
        indices = None
        if seed is not None:
            indices = (
                np.random.default_rng([seed, start]).permutation(n_records).tolist()
            )
        for token_offset, record in RecordFile(data_dir, name).read(indices):
            n_tokens -= len(record.ids)
            yield record.doc_id, start + token_offset, len(record.ids), convert_ids(
                record.ids
            )
        if n_tokens:
            raise CorruptRecordError(
                f"{name} does not hold the tokens that the manifest lists"
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in read_file(**file)
        )
        for chunk in _batch_rows(rows):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    # The manifest has only one row per file, so a single task can compute the running token total.
    preceding_tokens = F.sum("n_tokens").over(preceding_window(Window.orderBy("name")))
    manifest = spark.read.parquet(f"{path}/manifest").withColumn(
        "start", ifnull(preceding_tokens, lit(0))
    )
    sort_key = col("start") if seed is None else xxhash64("start", lit(seed))
    partitioned = manifest.repartitionByRange(
        get_shuffle_partitions(spark), sort_key
    ).sortWithinPartitions(sort_key)
    return partitioned.mapInArrow(read_partition, schema)


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += 256 + 8 * row[2]
        if batch_bytes >= _READING_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _resolve_data_dir(spark: SparkSession, path: str) -> str:
    """Resolve the data directory as Spark does, so record files end up next to the manifest."""
    return Folder(spark, f"{path}/data").qualified_path()

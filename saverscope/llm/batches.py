"""Apply Python functions to the texts of a DataFrame in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saverscope.llm.columns import text_or_empty
from saverscope.session import ship_library

ColumnBatch = Mapping[str, Any]

BATCH_BYTES = 2 << 20


def encode_text_as_bytes(df: DataFrame) -> DataFrame:
    """Cast `text` to UTF-8 bytes, replacing null with an empty value."""
    return df.withColumn("text", text_or_empty().cast("binary"))


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[ColumnBatch]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to batches of `df`, with `text` passed as non-null bytes.

    `func` yields mappings from column name to values. Any `schema` column it omits is set to null.
    """
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, batch_bytes):
            for columns in func(batch):
                nulls = pa.nulls(len(next(iter(columns.values()))))
                arrays = [
                    pa.array(columns.get(field.name, nulls), field.type)
                    for field in arrow_schema
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return encode_text_as_bytes(df).mapInArrow(process_partition, schema)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `batch_bytes` of text, excluding its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        chunk_ids = (np.cumsum(sizes) - sizes) // batch_bytes
        boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(sizes)]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)

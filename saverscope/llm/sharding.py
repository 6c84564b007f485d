"""Bin-pack indivisible groups of rows into fixed-capacity shards using best-fit decreasing.

Best-fit decreasing treats equal-sized groups as interchangeable, so the plan is computed from a
histogram of group sizes and the groups themselves stay on the executors. Fewer than sqrt(2T) + 1
distinct sizes can sum to at most T, which bounds the histogram at 15 million entries for 100 TB.
Spark then numbers the groups of each size and joins them to the plan on that row number. The result
is identical to placing the groups one at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    octet_length,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from saverscope.llm.columns import quoted, text_hash, text_or_empty
from saverscope.llm.packing import Placement, best_fit_decreasing, find_min_capacity
from saverscope.operators.series import preceding_window, series_window
from saverscope.session import materialize, get_shuffle_partitions

# Row numbers per block in the range join with the plan. Bounds the placements joined to each group.
_JOIN_BLOCK_SIZE = 1024


def stored_size_bytes() -> Column:
    """Return the text's size in UTF-8 bytes, plus one byte for a separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add `shard` and `slot` (position within the shard), both numbered consecutively from 0.

    Pass either the per-shard `capacity` or the number of `shards`. With `shards`, the smallest
    sufficient capacity is used, which keeps shard sizes balanced. Rows with the same `group` (the
    text by default) go to the same shard, and a group that exceeds the capacity gets its own.
    `size` defaults to `stored_size_bytes`. Slots are ordered by a hash of the id and group, so
    copies of a text are spread across the shard.

    Null or negative sizes count as 0, and null is treated as a regular group key. Equal-sized
    groups are placed in a deterministic order. Duplicate rows each get their own slot. Existing
    columns with the same names are overwritten.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    keyed_docs = docs.select(
        struct((text_hash() if group is None else group).alias("key")).alias("group"),
        greatest(stored_size_bytes() if size is None else size, lit(0))
        .cast("long")
        .alias("size"),
        "doc_id",
        struct(*map(quoted, docs.drop("shard", "slot").columns)).alias("row"),
    )
    groups = materialize(
        keyed_docs.groupBy("group").agg(F.sum("size").alias("size")), "groups"
    )
    size_counts = (
        groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    histogram = list(
        zip(size_counts["size"].to_pylist(), size_counts["count"].to_pylist())
    )
    placements = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, shards)
    )

    group_shards = (
        _with_row_number(groups, "size", ["group"], "number")
        .withColumn("block", expr(f"number div {_JOIN_BLOCK_SIZE}"))
        .join(_placements_to_df(docs.sparkSession, placements), ["size", "block"])
        .filter("number BETWEEN first AND last")
    )
    sharded = keyed_docs.join(
        materialize(group_shards.select("group", "shard"), "shards"), "group"
    )
    return _with_row_number(sharded, "shard", ["doc_id", "group"], "slot").select(
        "row.*", "shard", "slot"
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new folder, partitioned by shard, in slot order."""
    partitioned = assigned.repartitionByRange("shard", "slot")
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _placements_to_df(
    spark: SparkSession, placements: Sequence[Placement]
) -> DataFrame:
    columns = {
        name: pa.array([placement[i] for placement in placements], pa.int64())
        for i, name in enumerate(Placement._fields)
    }
    block_expr = f"explode(sequence(first div {_JOIN_BLOCK_SIZE}, last div {_JOIN_BLOCK_SIZE})) AS block"
    plan = spark.createDataFrame(pa.table(columns))
    return plan.selectExpr("size", "first", "last", "int(bin) AS shard", block_expr)


def _with_row_number(
    df: DataFrame, key: str, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number per `key` without shuffling all of a key's rows to one task.

    Rows are numbered within hash buckets, then offset by the row count of the preceding buckets.
    """
    n_buckets = 4 * get_shuffle_partitions(df.sparkSession)
    # Buckets are contiguous hash ranges, so row numbers do not depend on the bucket count.
    bucketed = df.withColumn("hash", shiftrightunsigned(xxhash64(*order_cols), 32))
    bucketed = bucketed.withColumn("bucket", shiftright(col("hash") * n_buckets, 32))
    bucket_offset = coalesce(
        F.sum("count").over(preceding_window(series_window([key], "bucket"))), lit(0)
    )
    offsets = (
        bucketed.groupBy(key, "bucket")
        .count()
        .select(key, "bucket", bucket_offset.alias("offset"))
    )
    index_in_bucket = (
        row_number().over(series_window([key, "bucket"], "hash", *order_cols)) - 1
    )
    numbered = bucketed.join(offsets, [key, "bucket"]).withColumn(
        output_col, col("offset") + index_in_bucket
    )
    return numbered.drop("hash", "bucket", "offset")

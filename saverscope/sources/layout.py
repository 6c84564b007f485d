"""Partitioning scheme for multi-series tables, so each partition can be rewritten independently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from saverscope.operators.sizing import estimate_num_partitions
from saverscope.session import get_shuffle_partitions

PARTITION_COLUMN = "part"
# A table's bucket count is fixed when it is first written.
BUCKETS_CONFIG_KEY = "spark.saverscope.buckets"
_SHUFFLE_PARTITIONS_PER_BUCKET = 4
# A bucket that is also partitioned by year may hold this many tasks' worth of rows.
_TASKS_PER_DATED_BUCKET = 2


def build_bucket_partition_sql(
    spark: SparkSession,
    series_key: Sequence[str],
    date_col: str | None = None,
    num_rows: int = 0,
) -> str:
    """Build the partition SQL: a hash bucket of `series_key`, plus the year of `date_col` if given.

    Tables grow by adding series, so the default bucket count scales with the cluster size, or with
    `num_rows` if that requires more buckets. A single-series table has one partition.
    """
    if not series_key:
        return "0L"
    default_buckets = -(
        -get_shuffle_partitions(spark) // _SHUFFLE_PARTITIONS_PER_BUCKET
    )
    default_buckets = max(
        default_buckets,
        estimate_num_partitions(
            spark, num_rows // _TASKS_PER_DATED_BUCKET if date_col else num_rows
        ),
    )
    num_buckets = int(spark.conf.get(BUCKETS_CONFIG_KEY, str(default_buckets)))
    bucket_sql = f"pmod(xxhash64({', '.join(series_key)}), {num_buckets})"
    return (
        f"year({date_col}) * {10 ** len(str(num_buckets))}L + {bucket_sql}"
        if date_col
        else bucket_sql
    )


def count_rows_by_partition(df: DataFrame, partition_by: str) -> dict[str, int]:
    """Return the row count for each partition value in `df`."""
    counts_df = (
        df.selectExpr(f"{partition_by} AS {PARTITION_COLUMN}")
        .groupBy(PARTITION_COLUMN)
        .count()
    )
    return dict(
        sorted(counts_df.selectExpr(f"string({PARTITION_COLUMN})", "count").collect())
    )

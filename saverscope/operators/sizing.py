"""Repartitioning that scales the number of partitions with the row count.

Adaptive query execution (AQE) only coalesces shuffle partitions, and does so by compressed size.
Price series compress well and are often expanded after the shuffle, so without explicit sizing the
per-task sorts grow with the table until they spill.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from saverscope.operators.frames import once_per_frame
from saverscope.session import get_shuffle_partitions

ROWS_PER_TASK_SETTING = "spark.saverscope.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000


@once_per_frame
def row_count(df: DataFrame) -> int:
    """Return the row count of `df`, memoized so that all plans built on it share one count."""
    return df.count()


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Estimate the number of partitions needed to sort `num_rows` rows in memory."""
    return max(
        1,
        -(
            -num_rows
            // int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))
        ),
    )


def repartition_by_size(df: DataFrame, keys: Sequence[str], num_rows: int) -> DataFrame:
    """Repartition by `keys` into enough partitions to process `num_rows` rows downstream."""
    num_partitions = estimate_num_partitions(df.sparkSession, num_rows)
    if num_partitions == 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_partitions, get_shuffle_partitions(df.sparkSession)), *keys
    )

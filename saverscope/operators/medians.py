"""Exact medians of groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, percentile_approx

from saverscope.operators.series import series_window, expanding_window


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute the exact `median` and `row_count` per group for a column of finite doubles.

    Spark's `median` holds an entire group in one task's memory. Instead, a quantile sketch first
    finds lower and upper bounds on the median. Values outside the bounds only need to be counted,
    which collapses all but about `8 / accuracy` of the group into two rows before the shuffle.

    The bounds are broadcast, so the number of groups must be limited, e.g. one per calendar date.
    """
    quantiles = [0.5 - 3 / accuracy, 0.5 + 3 / accuracy]
    bounds_df = df.groupBy(*keys).agg(
        percentile_approx(value_col, quantiles, accuracy).alias("_bracket")
    )
    bucket_sql = f"""CASE WHEN {value_col} < _bracket[0] THEN double('-inf')
                         WHEN {value_col} > _bracket[1] THEN double('inf') ELSE {value_col} END"""
    value_counts_df = (
        df.join(broadcast(bounds_df), list(keys))
        .groupBy(*keys, expr(f"{bucket_sql} AS _value"))
        .count()
    )

    def value_at_rank(rank: str) -> str:
        return f"min(_value) FILTER (WHERE _through >= {rank})"

    median_sql = f"({value_at_rank('(row_count + 1) div 2')} + {value_at_rank('row_count div 2 + 1')}) / 2"
    error_sql = "raise_error('The quantile sketch did not bracket the median')"
    return (
        value_counts_df.withColumns(
            {
                "_through": F.sum("count").over(
                    expanding_window(series_window(keys, "_value"))
                ),
                "row_count": F.sum("count").over(Window.partitionBy(*keys)),
            }
        )
        .groupBy(*keys, "row_count")
        .agg(
            expr(
                f"if(abs({median_sql}) < double('inf'), {median_sql}, {error_sql}) AS median"
            )
        )
    )

"""Operators on time series that have at most one row per key and day.

Such a series has at most 366 rows per year regardless of table size, so a plain window per series
is safe and parallelism comes from the number of series. For series without that bound, see
`saverscope.operators.chunks`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, lag, lead, least, ln, row_number

from saverscope.functions.calendar import explode_days
from saverscope.functions.numeric import growth_factor

# Maximum weight used by `with_ewma`, well below the point where a double overflows.
_MAX_EWMA_WEIGHT = 1e100
# Multiples of 1 / _EXACT_STEPS sum exactly in a double, up to totals of several billion.
_EXACT_STEPS = 2**20


def series_window(keys: Sequence[str], *order: str) -> WindowSpec:
    """Return a window partitioned by `keys` and sorted ascending by `order`."""
    return Window.partitionBy(*keys).orderBy(*order)


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return the window frame from the first row of the series through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def rolling_window(window: WindowSpec, length: int) -> WindowSpec:
    """Return the window frame of the last `length` rows, including the current row."""
    return window.rowsBetween(1 - length, Window.currentRow)


def with_log_returns(df: DataFrame, window: WindowSpec, value_col: str) -> DataFrame:
    """Add `log_return` since the previous row, ignoring date gaps; drop each series' first row."""
    return (
        df.withColumn("_previous", lag(value_col).over(window))
        .filter("_previous IS NOT NULL")
        .withColumn("log_return", ln(growth_factor(value_col, "_previous")))
        .drop("_previous")
    )


def with_rolling_stddev(
    df: DataFrame, window: WindowSpec, value_col: str, length: int
) -> DataFrame:
    """Add `deviation`: the sample standard deviation of the last `length` values, e.g. log returns.

    A sliding frame would be re-aggregated for every row. Instead, running sums add the incoming
    value and subtract the outgoing one. Each sum is split into an exact quantized part and a small
    remainder, so an outlier leaves no residual rounding error. Values far from zero must be
    centred first.
    """
    if length < 1:
        raise ValueError(f"length must be at least 1, not {length}")

    def cumulative(aggregate: str) -> Column:
        return F.expr(aggregate).over(expanding_window(window))

    def quantize(expr: str) -> str:
        return f"rint({expr} * {_EXACT_STEPS}) / {_EXACT_STEPS}"

    def rolling_sum(template: str) -> Column:
        new, old = (
            f"coalesce({template.format(name)}, 0D)" for name in (value_col, "_leaving")
        )
        remainder_sum = cumulative(
            f"sum(({new} - {quantize(new)}) - ({old} - {quantize(old)}))"
        )
        return cumulative(f"sum({quantize(new)} - {quantize(old)})") + remainder_sum

    rolling_stats = {
        "_count": cumulative(f"count({value_col})") - cumulative("count(_leaving)"),
        "_sum": rolling_sum("{0}"),
        "_squares": rolling_sum("{0} * {0}"),
    }
    variance_sql = "greatest(_squares - _sum * _sum / _count, 0D) / (_count - 1)"
    return (
        df.withColumn("_leaving", lag(value_col, length).over(window))
        .withColumns(rolling_stats)
        .selectExpr(
            *df.columns, f"if(_count > 1, sqrt({variance_sql}), NULL) AS deviation"
        )
    )


def last_per_period(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, period: str
) -> DataFrame:
    """Return each series' last observation per 'month' or 'year', keeping its original date."""
    return (
        df.groupBy(*keys, F.expr(f"trunc({date_col}, '{period}') AS _period"))
        .agg(
            F.expr(f"max({date_col}) AS {date_col}"),
            F.expr(f"max_by({value_col}, {date_col}) AS {value_col}"),
        )
        .drop("_period")
    )


def with_last_valid_day(
    df: DataFrame, keys: Sequence[str], date_col: str, end_date: Column
) -> DataFrame:
    """Add `last_day`: the day before the series' next row, capped at `end_date`."""
    next_date = lead(date_col).over(series_window(keys, date_col))
    return df.withColumn("last_day", least(date_sub(next_date, 1), end_date))


def forward_fill_daily(
    df: DataFrame, keys: Sequence[str], date_col: str, end_date: Column
) -> DataFrame:
    """Forward-fill each series to one row per `cal_date`, through `end_date`.

    Dates are generated from the gaps between rows after the shuffle, so only the observed rows
    are shuffled and no join to a calendar table is needed.
    """
    intervals_df = with_last_valid_day(df, keys, date_col, end_date)
    return intervals_df.withColumn("cal_date", explode_days(date_col, "last_day")).drop(
        "last_day"
    )


def with_ewma(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, decay: float
) -> DataFrame:
    """Add `ewma`: `decay * previous ewma + (1 - decay) * value`, seeded with the first value.

    The recurrence unrolls to `decay^n` times a running sum of values weighted by `decay^-i`. Those
    weights would overflow on a long series, so the sum restarts every few thousand rows and the
    decayed totals of earlier blocks are added back in. No history is truncated.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie strictly between 0 and 1, not {decay}")
    block_size = max(1, int(math.log(_MAX_EWMA_WEIGHT) / -math.log(decay)))
    weighted_sql = f"{value_col} * if(_block = 0 AND _step = 0, 1D, 1 - {decay}D) / pow({decay}D, _step)"
    carry_sql = f"aggregate(_totals, 0D, (older, total) -> older * {decay**block_size}D + total)"
    block_window = expanding_window(series_window([*keys, "_block"], date_col))
    history_window = preceding_window(series_window(keys, "_block", date_col))
    return (
        df.withColumn("_row", row_number().over(series_window(keys, date_col)) - 1)
        .selectExpr(
            "*", f"_row div {block_size} AS _block", f"_row % {block_size} AS _step"
        )
        .withColumn("_sum", F.expr(f"sum({weighted_sql})").over(block_window))
        .withColumn("_own", F.expr(f"_sum * pow({decay}D, _step)"))
        .withColumn(
            "_totals",
            F.expr(f"collect_list(if(_step = {block_size - 1}, _own, NULL))").over(
                history_window
            ),
        )
        .selectExpr(
            *df.columns, f"_own + {carry_sql} * pow({decay}D, _step + 1) AS ewma"
        )
    )

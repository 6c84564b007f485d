"""Aggregates that return null, rather than an error or floating-point noise, on degenerate input."""

from __future__ import annotations

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when

from saverscope.functions.numeric import pct_to_factor

TRADING_DAYS_PER_YEAR = 252


def annualised_volatility_pct(
    daily_stddev: Column, periods_per_year: int = TRADING_DAYS_PER_YEAR
) -> Column:
    """Annualise the standard deviation of daily log returns, as a percentage."""
    return daily_stddev * math.sqrt(periods_per_year) * 100


def correlation(x: str, y: str, window: WindowSpec | None = None) -> Column:
    """Compute the Pearson correlation of two columns over a group or a window.

    The columns must be null on the same rows. Returns null for fewer than two rows or a constant
    column, where `corr` would fail in ANSI mode or return floating-point noise.
    """

    def aggregate(agg_sql: str) -> Column:
        return expr(agg_sql) if window is None else expr(agg_sql).over(window)

    def is_non_constant(column: str) -> Column:
        return aggregate(f"min({column})") < aggregate(f"max({column})")

    stddev_product = aggregate(f"stddev_pop({x})") * aggregate(f"stddev_pop({y})")
    return when(
        is_non_constant(x) & is_non_constant(y),
        try_divide(aggregate(f"covar_pop({x}, {y})"), stddev_product),
    )


def compound_factor(rate_pct: str, window: WindowSpec) -> Column:
    """Return the product of `1 + rate_pct / 100` over a window frame, skipping null rates.

    An empty frame returns 1. A rate of -100% or less cannot be compounded, so any frame
    containing one returns null.
    """
    min_rate = coalesce(F.min(rate_pct).over(window), lit(0))
    product = coalesce(F.product(pct_to_factor(rate_pct)).over(window), lit(1.0))
    return when(min_rate > -100, product)

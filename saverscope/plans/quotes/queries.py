"""Reporting queries over the raw FX quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saverscope.plans.quotes import intraday, revisions
from saverscope.sources.inputs import TableSource, open_tables


def daily_quote_bars(spark: SparkSession, data: TableSource) -> DataFrame:
    """Aggregate polled quotes to daily grain: open, high, low, close and mean per pair and date."""
    return intraday.daily_quote_bars(open_tables(spark, data).read("fx_quotes"))


def quote_running_peak(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the running peak, drawdown and rebased value over each pair's quotes."""
    return intraday.compute_quote_running_peak(
        open_tables(spark, data).read("fx_quotes")
    )


def quote_rolling_volatility(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return log returns and their 30-observation rolling standard deviation for each pair."""
    return intraday.compute_quote_rolling_volatility(
        open_tables(spark, data).read("fx_quotes")
    )


def asof_quote_at_request(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the latest USD quote as of the time of each lookup request."""
    tables = open_tables(spark, data)
    return intraday.asof_quote_at_request(
        tables.read("lookup_requests"), tables.read("markets"), tables.read("fx_quotes")
    )


def fx_revision_history(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return every version of each quoted rate with its validity interval (SCD Type 2)."""
    return revisions.fx_revision_history(open_tables(spark, data).read("fx_quotes"))


def fx_history_revision_impact(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the published monthly FX metrics that merging the pending quotes would change."""
    tables = open_tables(spark, data)
    return revisions.fx_history_revision_impact(
        tables.read("exchange_rates"), tables.read("fx_quotes")
    )

"""Entry points that run a stream over all available input and return its final table.

The input directory is never modified. Each call writes to a new scratch warehouse on shared
cluster storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from saverscope.sources.warehouse import Warehouse
from saverscope.streaming import boards, ingest, ledgers


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the series tables and marts from all feeds and return the annual summary."""
    return _run_available_now(spark, data_dir, ingest.start_refresh).read(
        "annual_summary"
    )


def stream_fx_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert quotes into the exchange rates and return each rate with its source quote ID."""
    rates_df = _run_available_now(spark, data_dir, ingest.start_fx_upsert).read(
        "exchange_rates"
    )
    return rates_df.selectExpr(
        "base_currency",
        "target_currency",
        "rate_date",
        "rate",
        "loaded_at",
        "delivery_id AS quote_id",
    )


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rate for each currency pair."""
    return _run_available_now(spark, data_dir, boards.start_latest_rates).read(
        boards.LATEST_RATES
    )


def stream_fx_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly average rates, using the latest revision of each daily rate."""
    return _run_available_now(spark, data_dir, boards.start_monthly_averages).read(
        boards.MONTHLY_AVERAGES
    )


def stream_index_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each equity index's peak, current and max drawdown, regardless of arrival order."""
    return _run_available_now(spark, data_dir, boards.start_index_monitor).read(
        boards.INDEX_MONITOR
    )


def stream_gold_local_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local-currency gold price for each distinct live USD quote."""
    return _run_available_now(spark, data_dir, ledgers.start_gold_pricing).read(
        ledgers.GOLD_QUOTES
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call, failure and timeout counts per feed and hour."""
    return _run_available_now(spark, data_dir, ledgers.start_feed_health).read(
        ledgers.FEED_HEALTH
    )


def _run_available_now(
    spark: SparkSession, data_dir: str, start: Callable[[Warehouse], StreamingQuery]
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, data_dir)
    query = start(warehouse)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return warehouse

"""Streams that count each delivery exactly once, however late a duplicate arrives.

Tracking every ID in streaming state would cause unbounded state growth, so each micro-batch is
deduplicated against the target table instead. That table is partitioned by fetch date, which a
redelivery shares with its original, so only the partitions for the batch's dates are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from saverscope.functions.calendar import truncate_to_hour
from saverscope.plans.marts.gold import GoldCalendar, build_local_gold_price_columns
from saverscope.plans.marts.staging import Staging
from saverscope.sources.layout import count_rows_by_partition
from saverscope.sources.quotes import filter_live_quotes
from saverscope.sources.responses import HTTP_OK
from saverscope.sources.schemas import USD
from saverscope.sources.warehouse import Warehouse
from saverscope.streaming.runner import AVAILABLE_NOW, KeyedTable, Pace, start_stream

GOLD_QUOTES = "gold_local_quotes"
FEED_CALLS = "feed_calls"
FEED_HEALTH = "feed_health"

_FETCH_DATE_SQL = "date(fetched_at)"
_FEED_HEALTH_TABLE = KeyedTable(FEED_HEALTH, ["feed"], ["window_start"], "window_start")


def start_gold_pricing(
    warehouse: Warehouse, trigger_config: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that appends a local gold price to `GOLD_QUOTES` for each live USD quote.

    Prices use the last stored gold close as of the quote's date.
    """

    def append_gold_prices(batch_df: DataFrame) -> None:
        calendar = GoldCalendar(Staging(warehouse).gold)
        prices_df = (
            calendar.attach(batch_df, "rate_date")
            .drop("rate_date")
            .withColumns(build_local_gold_price_columns())
        )
        warehouse.append_new(GOLD_QUOTES, prices_df, "quote_id", _FETCH_DATE_SQL)

    usd_quotes_df = (
        filter_live_quotes(
            warehouse.inputs.stream("fx_quotes", trigger_config.files_per_batch)
        )
        .filter(f"base_currency = '{USD}'")
        .selectExpr(
            "quote_id", "target_currency", "fetched_at", "rate AS usd_rate", "rate_date"
        )
    )
    return start_stream(
        warehouse, GOLD_QUOTES, usd_quotes_df, append_gold_prices, trigger_config
    )


def start_feed_health(
    warehouse: Warehouse, trigger_config: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that logs provider calls in `FEED_CALLS` and hourly counts in `FEED_HEALTH`."""

    def update_feed_health(batch_df: DataFrame) -> None:
        warehouse.append_new(FEED_CALLS, batch_df, "response_id", _FETCH_DATE_SQL)
        affected_calls_df = warehouse.read(
            FEED_CALLS, count_rows_by_partition(batch_df, _FETCH_DATE_SQL)
        )
        _FEED_HEALTH_TABLE.update(
            warehouse, compute_hourly_feed_health(affected_calls_df)
        )

    calls_df = warehouse.inputs.stream(
        "feed_responses", trigger_config.files_per_batch
    ).selectExpr(
        "response_id",
        "feed",
        "status",
        "fetched_at",
        "coalesce(body, '') = '' AS is_blank",
    )
    return start_stream(
        warehouse, FEED_HEALTH, calls_df, update_feed_health, trigger_config
    )


def compute_hourly_feed_health(calls_df: DataFrame) -> DataFrame:
    """Count successes, timeouts and failures per feed and clock hour from deduplicated calls."""
    success_condition = f"status = {HTTP_OK}"
    return calls_df.groupBy(
        "feed", truncate_to_hour("fetched_at").alias("window_start")
    ).agg(
        expr("count(*) AS responses"),
        expr(f"count_if({success_condition}) AS ok_count"),
        expr("count_if(status IS NULL) AS timeout_count"),
        expr(f"count_if(NOT {success_condition}) AS error_count"),
        expr(f"count_if({success_condition} AND is_blank) AS blank_count"),
        expr(f"max(fetched_at) FILTER (WHERE {success_condition}) AS last_ok_at"),
    )

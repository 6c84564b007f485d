"""Streaming summary tables in which each micro-batch rewrites only the affected partitions.

The latest-rates stream keeps one quote per currency pair in streaming state. Summaries that
arbitrarily late data can change need their full history, which is stored in a table instead.
Duplicate rows affect neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, year
from pyspark.sql.streaming import StreamingQuery

from saverscope.functions.numeric import rounded_change_pct, rounded_ratio
from saverscope.operators.frames import latest_per_key
from saverscope.operators.series import preceding_window, series_window
from saverscope.plans.marts.assets import index_drawdown
from saverscope.sources.layout import PARTITION_COLUMN
from saverscope.sources.quotes import QUOTE_ORDER, filter_complete_quotes
from saverscope.sources.schemas import CURRENCY_PAIR_KEY
from saverscope.sources.warehouse import Warehouse
from saverscope.streaming.runner import AVAILABLE_NOW, KeyedTable, Pace, start_stream

LATEST_RATES = "latest_rates"
MONTHLY_AVERAGES = "fx_monthly_averages"
INDEX_MONITOR = "index_monitor"

_LATEST_RATES_TABLE = KeyedTable(LATEST_RATES, CURRENCY_PAIR_KEY)
_DAILY_QUOTES_TABLE = KeyedTable(
    "fx_daily_quotes", CURRENCY_PAIR_KEY, ["rate_date"], "rate_date", QUOTE_ORDER
)
_SEEN_LEVELS_TABLE = KeyedTable("index_levels_seen", ["country"], ["id"], "index_date")
_INDEX_YEARS_TABLE = KeyedTable("index_years", ["country"], ["year"])


def start_latest_rates(
    warehouse: Warehouse, trigger_config: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that maintains the latest rate per currency pair in `LATEST_RATES`.

    Quotes are ordered by `rate_date` first, so a revision of an earlier date never overwrites a
    later date's rate. Quotes dated after their fetch date are ignored.
    """
    quotes_df = filter_complete_quotes(
        warehouse.inputs.stream("fx_quotes", trigger_config.files_per_batch)
    )
    valid_df = quotes_df.filter("rate_date <= date(fetched_at)").drop("source")
    latest_df = latest_per_key(valid_df, CURRENCY_PAIR_KEY, ["rate_date", *QUOTE_ORDER])
    rates_df = latest_df.selectExpr(
        "base_currency", "target_currency", "rate", "rate_date", *QUOTE_ORDER
    )
    return start_stream(
        warehouse,
        LATEST_RATES,
        rates_df,
        lambda df: _LATEST_RATES_TABLE.update(warehouse, df),
        trigger_config,
    )


def start_monthly_averages(
    warehouse: Warehouse, trigger_config: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that maintains each pair's monthly mean of daily rates in `MONTHLY_AVERAGES`.

    The daily rate is the latest quote for that date, so a revision replaces the earlier value
    rather than being counted twice. Dates whose rate is revised to zero or less are excluded.
    """

    def update_monthly_averages(batch_df: DataFrame) -> None:
        daily_partitions = _DAILY_QUOTES_TABLE.update(warehouse, batch_df)
        month_col = expr("trunc(rate_date, 'month') AS month")
        monthly_df = (
            daily_partitions.rows.filter("rate > 0")
            .groupBy(PARTITION_COLUMN, "base_currency", "target_currency", month_col)
            .agg(expr("count(*) AS day_count"), expr("sum(rate) AS total"))
            .withColumn("avg_monthly_rate", rounded_ratio(["total"], ["day_count"]))
        )
        daily_partitions.replace_in(MONTHLY_AVERAGES, monthly_df.drop("total"))

    quotes_df = filter_complete_quotes(
        warehouse.inputs.stream("fx_quotes", trigger_config.files_per_batch)
    )
    return start_stream(
        warehouse,
        MONTHLY_AVERAGES,
        quotes_df.drop("source"),
        update_monthly_averages,
        trigger_config,
    )


def start_index_monitor(
    warehouse: Warehouse, trigger_config: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that tracks each index's peak, current and max drawdown in `INDEX_MONITOR`.

    A late-arriving level can change the running peak for every later date. Only the levels for its
    year are reread; later years are recomputed from their yearly summaries. Expects one level per
    index and date; use `ingest.start_refresh` for revised levels.
    """

    def update_index_monitor(batch_df: DataFrame) -> None:
        history_df = _SEEN_LEVELS_TABLE.update(warehouse, batch_df).rows.withColumn(
            "year", year("index_date")
        )
        yearly_df = (
            index_drawdown(history_df, keys=["country", "year"])
            .groupBy("country", "year")
            .agg(
                expr("max(index_date) AS last_date"),
                expr("max_by(asi_value, index_date) AS last_value"),
                expr("max(asi_value) AS high"),
                expr("min(asi_value) AS low"),
                expr("min(drawdown_from_peak_pct) AS fall_within_year_pct"),
                expr("count(*) AS observations"),
            )
        )
        yearly_partitions = _INDEX_YEARS_TABLE.update(warehouse, yearly_df)
        yearly_partitions.replace_in(
            INDEX_MONITOR, _combine_yearly_summaries(yearly_partitions.rows)
        )

    valid_df = warehouse.inputs.stream(
        "index_levels", trigger_config.files_per_batch
    ).filter("asi_value > 0")
    levels_df = valid_df.select("id", "country", "index_date", "asi_value")
    return start_stream(
        warehouse, INDEX_MONITOR, levels_df, update_index_monitor, trigger_config
    )


def _combine_yearly_summaries(yearly_df: DataFrame) -> DataFrame:
    """Aggregate the yearly summaries into one row per index.

    A year's maximum drawdown is the worse of its intra-year drawdown and the decline from the peak
    of all prior years to that year's low.
    """
    prior_peak = F.max("high").over(
        preceding_window(series_window(["country"], "year"))
    )
    drawdown_from_prior_peak = rounded_change_pct("low", "earlier_peak")
    return (
        yearly_df.withColumn("earlier_peak", prior_peak)
        .groupBy(PARTITION_COLUMN, "country")
        .agg(
            expr("max(last_date) AS latest_date"),
            expr("max_by(last_value, last_date) AS latest_value"),
            expr("max(high) AS peak_value"),
            rounded_change_pct("max_by(last_value, last_date)", "max(high)").alias(
                "drawdown_pct"
            ),
            F.min(least("fall_within_year_pct", drawdown_from_prior_peak)).alias(
                "max_drawdown_pct"
            ),
            expr("sum(observations) AS observations"),
        )
    )

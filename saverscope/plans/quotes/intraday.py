"""Daily OHLC bars, running metrics and as-of joins over each currency pair's quotes.

A redelivered quote is an exact duplicate row, so grouping by any set of columns that includes
`quote_id` counts each quote once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import expr, lag, stddev_samp

from saverscope.functions.numeric import growth_factor, simple_return
from saverscope.operators.chunks import SeriesChunker, asof_join
from saverscope.operators.series import series_window, with_log_returns, rolling_window
from saverscope.operators.skew import salted_join
from saverscope.plans.marts.currencies import VOLATILITY_WINDOW
from saverscope.plans.marts.savings import PRINCIPAL
from saverscope.session import materialize
from saverscope.sources.quotes import QUOTE_ORDER, filter_live_quotes
from saverscope.sources.schemas import USD, HOME_COUNTRY, CURRENCY_PAIR_KEY

_QUOTE_COLUMNS = ("quote_id", "base_currency", "target_currency", "fetched_at")


def daily_quote_bars(quotes: DataFrame) -> DataFrame:
    """Aggregate positive rates into open, high, low, close and mean per pair and rate date."""
    valid_df = (
        quotes.filter("rate > 0 AND rate_date IS NOT NULL").drop("source").distinct()
    )
    ordered_rate_sql = f"struct({', '.join(QUOTE_ORDER)}, rate)"
    bars_df = valid_df.groupBy(*CURRENCY_PAIR_KEY, "rate_date").agg(
        expr(f"min({ordered_rate_sql}).rate AS open_rate"),
        expr("max(rate) AS high_rate"),
        expr("min(rate) AS low_rate"),
        expr(f"max({ordered_rate_sql}).rate AS close_rate"),
        expr("double(sum(rate)) / count(*) AS mean_rate"),
        expr("count(*) AS quote_count"),
    )
    prev_close = lag("close_rate").over(series_window(CURRENCY_PAIR_KEY, "rate_date"))
    return bars_df.withColumn("previous", prev_close).select(
        "base_currency",
        "target_currency",
        *bars_df.columns[len(CURRENCY_PAIR_KEY) :],
        (simple_return("close_rate", "previous") * 100).alias("change_pct"),
    )


def compute_quote_running_peak(
    quotes: DataFrame, principal: int = PRINCIPAL
) -> DataFrame:
    """Compute the running peak, drawdown and rebased `principal` over each pair's live quotes."""
    chunker, chunked_df = _chunk_live_quotes(quotes)
    extremes_df = chunker.with_running_extremes(
        chunked_df,
        greatest={"running_peak": "rate"},
        least={"first_quote": f"struct({', '.join(QUOTE_ORDER)}, rate)"},
    )
    return extremes_df.select(
        *_QUOTE_COLUMNS,
        "rate",
        "running_peak",
        (simple_return("rate", "running_peak") * 100).alias("drawdown_pct"),
        (growth_factor("rate", "first_quote.rate") * principal).alias("rebased_value"),
    )


def compute_quote_rolling_volatility(
    quotes: DataFrame, window_size: int = VOLATILITY_WINDOW
) -> DataFrame:
    """Compute log returns and their rolling stddev over `window_size` live quotes per pair."""

    def with_rolling_stddev(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        stddev = stddev_samp("log_return").over(
            rolling_window(window_spec, window_size)
        )
        return with_log_returns(df, window_spec, "rate").withColumn(
            "rolling_stddev", stddev
        )

    chunker, chunked_df = _chunk_live_quotes(quotes)
    volatility_df = chunker.look_back(chunked_df, window_size, with_rolling_stddev)
    return volatility_df.select(*_QUOTE_COLUMNS, "log_return", "rolling_stddev")


def asof_quote_at_request(
    requests: DataFrame, markets: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Join each request to the latest live USD quote for its market as of the request time."""
    requests_df = requests.selectExpr(
        "request_id",
        "requested_at",
        f"upper(coalesce(country, '{HOME_COUNTRY}')) AS country",
    )
    currencies_df = markets.select("country", "currency")
    enriched_df = salted_join(
        requests_df, currencies_df, ["country"], "request_id", "left"
    ).drop("country")
    # Materialize to avoid recomputation: the as-of join counts and samples its inputs first.
    enriched_df = materialize(enriched_df, "located-requests")
    usd_quotes_df = (
        filter_live_quotes(quotes)
        .filter(f"base_currency = '{USD}'")
        .selectExpr(
            "target_currency AS currency", "quote_id", "rate", "source", "fetched_at"
        )
    )
    joined_df = asof_join(
        enriched_df,
        usd_quotes_df,
        ["currency"],
        ("requested_at", "request_id"),
        QUOTE_ORDER,
    )
    return joined_df.select("request_id", "requested_at", *usd_quotes_df.columns)


def _chunk_live_quotes(quotes: DataFrame) -> tuple[SeriesChunker, DataFrame]:
    live_df = filter_live_quotes(quotes).select(*_QUOTE_COLUMNS, "rate")
    chunker = SeriesChunker.sample(live_df, CURRENCY_PAIR_KEY, QUOTE_ORDER)
    return chunker, chunker.one_per_position(live_df)

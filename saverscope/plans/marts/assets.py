"""Marts for USD, gold and equity performance from a local-currency saver's perspective."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, first

from saverscope.functions.calendar import explode_days
from saverscope.functions.numeric import rounded_change_pct, rounded_ratio
from saverscope.functions.statistics import correlation
from saverscope.operators.frames import union_all
from saverscope.operators.series import (
    series_window,
    expanding_window,
    with_last_valid_day,
)
from saverscope.plans.marts.alignment import (
    join_markets_on_currency,
    month_end_returns,
    build_price_intervals,
)
from saverscope.plans.marts.gold import (
    GoldCalendar,
    gold_calendar,
    build_local_gold_price_columns,
)
from saverscope.plans.marts.savings import PRINCIPAL
from saverscope.plans.marts.staging import select_usd_rates

CORRELATION_COLUMN_PAIRS = {
    "usd_gold_correlation": ("usd_return", "gold_return"),
    "usd_asi_correlation": ("usd_return", "asi_return"),
    "gold_asi_correlation": ("gold_return", "asi_return"),
}


def build_anchored_price_intervals(
    markets: DataFrame, fx: DataFrame, gold: GoldCalendar, index: DataFrame
) -> DataFrame:
    """Build price intervals with each market's first day (`anchor_date`) and prices on that day."""
    history_window = expanding_window(series_window(["country"], "day"))
    anchored = build_price_intervals(markets, fx, gold, index).withColumns(
        {
            "anchor_date": first("first_day").over(history_window),
            "anchor_usd": first("usd_rate").over(history_window),
            "anchor_asi": first("asi_value").over(history_window),
        }
    )
    return (
        gold.attach(anchored, "anchor_date")
        .withColumnRenamed("gold_close_usd", "anchor_gold")
        .drop("gold_date")
    )


def with_positions(
    days: DataFrame, gold: GoldCalendar, principal: int = PRINCIPAL
) -> DataFrame:
    """Add the value of the USD, gold and index positions on each row's `price_date`.

    `days` holds `build_anchored_price_intervals` rows with a `price_date` inside the interval.
    """
    return gold.attach(days, "price_date").withColumns(
        {
            "usd_position": rounded_ratio(["usd_rate"], ["anchor_usd"], principal),
            "gold_position": rounded_ratio(
                ["usd_rate", "gold_close_usd"], ["anchor_usd", "anchor_gold"], principal
            ),
            "index_position": rounded_ratio(["asi_value"], ["anchor_asi"], principal),
        }
    )


def returns_comparison(
    markets: DataFrame,
    fx: DataFrame,
    gold: DataFrame,
    index: DataFrame,
    principal: int = PRINCIPAL,
) -> DataFrame:
    """Compute the daily local-currency value of `principal` invested in USD, gold or the index.

    The investment starts on the first day on which the market has all three prices.
    """
    calendar = gold_calendar(gold)
    intervals = build_anchored_price_intervals(markets, fx, calendar, index)
    daily_prices = intervals.withColumn(
        "price_date", explode_days("first_day", "last_day")
    )
    return with_positions(daily_prices, calendar, principal).selectExpr(
        "country",
        "price_date",
        "usd_rate",
        "gold_close_usd",
        "asi_value",
        "usd_position",
        "gold_position",
        "index_position",
    )


def gold_local_price(markets: DataFrame, fx: DataFrame, gold: DataFrame) -> DataFrame:
    """Convert each gold close to every market's currency at the latest USD rate as of that date."""
    calendar = gold_calendar(gold)
    end_date = expr(calendar.last_date)
    rate_intervals = with_last_valid_day(
        select_usd_rates(fx), ["currency"], "rate_date", end_date
    )
    price_dates = explode_days(
        f"greatest(rate_date, {calendar.first_date})", "last_day"
    )
    # Gold has one close per date, so it is small enough to broadcast.
    gold_closes = broadcast(gold.select("price_date", "gold_close_usd"))
    return (
        join_markets_on_currency(markets, rate_intervals)
        .withColumn("price_date", price_dates)
        .join(gold_closes, "price_date")
        .selectExpr("country", "price_date", "gold_close_usd", "usd_rate")
        .withColumns(build_local_gold_price_columns())
    )


def index_drawdown(index: DataFrame, keys: Sequence[str] = ("country",)) -> DataFrame:
    """Compute each index's drawdown from its running peak, on its own trading days."""
    running_peak = F.max("asi_value").over(
        expanding_window(series_window(keys, "index_date"))
    )
    return (
        index.select(*keys, "index_date", "asi_value")
        .withColumn("running_peak_to_date", running_peak)
        .withColumn(
            "drawdown_from_peak_pct",
            rounded_change_pct("asi_value", "running_peak_to_date"),
        )
    )


def annual_summary(
    markets: DataFrame,
    fx: DataFrame,
    gold: DataFrame,
    index: DataFrame,
    inflation: DataFrame,
    deposits: DataFrame,
) -> DataFrame:
    """Summarize rates, year-end prices and price changes for each market and year with index data.

    A year-end price is the last observation in that year and is never forward-filled from another
    year. Changes are relative to the market's previous row, even if it is several years earlier.
    """

    def get_year_end_prices(
        df: DataFrame, keys: list[str], date_col: str, price_col: str, alias: str
    ) -> DataFrame:
        grouped = df.groupBy(*keys, expr(f"year({date_col}) AS year"))
        return grouped.agg(expr(f"max_by({price_col}, {date_col}) AS {alias}"))

    def build_yoy_change(price_col: str, alias: str) -> Column:
        return rounded_change_pct(price_col, f"previous.{price_col}").alias(alias)

    year_end_usd = get_year_end_prices(
        select_usd_rates(fx), ["currency"], "rate_date", "usd_rate", "year_end_usd_rate"
    )
    annual_metrics = union_all(
        [
            get_year_end_prices(
                index, ["country"], "index_date", "asi_value", "year_end_asi"
            ),
            join_markets_on_currency(markets, year_end_usd),
            inflation.select("country", "year", "inflation_rate_pct"),
            deposits.select("country", "year", "deposit_rate_pct"),
        ]
    )
    # One row per year, so it is small enough to broadcast.
    year_end_gold = broadcast(
        get_year_end_prices(
            gold, [], "price_date", "gold_close_usd", "year_end_gold_usd"
        )
    )
    previous_prices = expr(
        "lag(struct(year_end_usd_rate, year_end_gold_usd, year_end_asi))"
    )
    return (
        annual_metrics.repartition("country")
        .groupBy("country", "year")
        .agg(*(expr(f"max({name}) AS {name}") for name in annual_metrics.columns[2:]))
        .filter("year_end_asi IS NOT NULL")
        .join(markets, "country", "left_semi")
        .join(year_end_gold, "year", "left")
        .withColumn(
            "previous", previous_prices.over(series_window(["country"], "year"))
        )
        .select(
            "country",
            "year",
            "inflation_rate_pct",
            "deposit_rate_pct",
            "year_end_usd_rate",
            build_yoy_change("year_end_usd_rate", "depreciation_yoy_pct"),
            "year_end_gold_usd",
            build_yoy_change("year_end_gold_usd", "gold_return_yoy_pct"),
            "year_end_asi",
            build_yoy_change("year_end_asi", "asi_return_yoy_pct"),
        )
    )


def build_correlation_columns(window: WindowSpec | None = None) -> list[Column]:
    """Build the three pairwise correlations of month-end returns, over a group or a window."""
    return [
        F.round(correlation(x, y, window), 3).alias(name)
        for name, (x, y) in CORRELATION_COLUMN_PAIRS.items()
    ]


def asset_correlation(
    markets: DataFrame, fx: DataFrame, gold: DataFrame, index: DataFrame
) -> DataFrame:
    """Compute pairwise correlations of monthly USD, gold and index returns for every market."""
    returns = month_end_returns(markets, fx, gold, index)
    correlations = returns.groupBy("country").agg(
        *build_correlation_columns(), expr("count(usd_return) AS months_used")
    )
    return (
        markets.select("country")
        .join(correlations, "country", "left")
        .fillna(0, "months_used")
    )

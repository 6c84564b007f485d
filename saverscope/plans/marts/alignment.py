"""Align each market's USD rate, gold price and equity index on a common calendar.

The three series trade on different days, so each is forward-filled. A market's USD rate and index
are merged into date intervals in which neither changes, and only then exploded to days or month
ends, so the exploded rows are never shuffled. Gold is shared by all markets and is looked up by
date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lag, last, last_day, lead, struct

from saverscope.functions.calendar import explode_months
from saverscope.functions.numeric import simple_return
from saverscope.operators.frames import union_all
from saverscope.operators.series import series_window, last_per_period, expanding_window
from saverscope.operators.sizing import row_count, repartition_by_size
from saverscope.operators.skew import salted_join
from saverscope.plans.marts.gold import GoldCalendar, gold_calendar
from saverscope.plans.marts.staging import select_usd_rates
from saverscope.sources.schemas import USD, CURRENCY_PAIR_KEY

RETURN_COLUMN_BY_PRICE = {
    "usd_rate": "usd_return",
    "gold_close_usd": "gold_return",
    "asi_value": "asi_return",
}
_DAYS_PER_MONTH = 30


def join_markets_on_currency(markets: DataFrame, currency_rows: DataFrame) -> DataFrame:
    """Join each `country` to the rows for its `currency`; many countries may share a currency."""
    market_currencies = markets.select("country", "currency")
    joined = salted_join(
        market_currencies,
        currency_rows,
        ["currency"],
        "country",
        rows_per_salt=32,
        sized_by=markets,
    )
    return joined.drop("currency")


def build_price_intervals(
    markets: DataFrame,
    fx: DataFrame,
    gold: GoldCalendar,
    index: DataFrame,
    days_per_row: int = 1,
) -> DataFrame:
    """Build per-market intervals (`first_day` to `last_day`) of constant `usd_rate` and `asi_value`.

    Intervals start once all three series have data, and end at the latest date in gold, the index
    or the currency's rates against any base. `is_last` flags a market's final interval.

    Partitions are sized for the exploded output (one row per market every `days_per_row` days),
    regardless of how few intervals a market has.
    """
    latest_non_usd_dates = (
        fx.filter(f"base_currency != '{USD}'")
        .groupBy(expr("target_currency AS currency"))
        .agg(expr("max(rate_date) AS rate_date"))
    )
    rates = join_markets_on_currency(
        markets, union_all([select_usd_rates(fx), latest_non_usd_dates])
    )
    events = union_all(
        [
            rates.selectExpr("country", "rate_date AS day", "usd_rate"),
            index.selectExpr("country", "index_date AS day", "asi_value"),
        ]
    )
    estimated_rows = row_count(markets) * gold.day_count // days_per_row
    day_window = series_window(["country"], "day")
    # When events share a day, only the last has a later `next_day`, and the forward fill has
    # already given it the values of the others.
    return (
        repartition_by_size(events, ["country"], estimated_rows)
        .withColumns(
            {
                "usd_rate": last("usd_rate", ignorenulls=True).over(
                    expanding_window(day_window)
                ),
                "asi_value": last("asi_value", ignorenulls=True).over(
                    expanding_window(day_window)
                ),
                "next_day": lead("day").over(day_window),
            }
        )
        .filter("usd_rate IS NOT NULL AND asi_value IS NOT NULL")
        .selectExpr(
            "country",
            "day",
            "usd_rate",
            "asi_value",
            f"greatest(day, {gold.first_date}) AS first_day",
            f"coalesce(next_day - 1, greatest(day, {gold.last_date})) AS last_day",
            "next_day IS NULL AS is_last",
        )
        .filter("first_day <= last_day")
    )


def month_end_returns(
    markets: DataFrame, fx: DataFrame, gold: DataFrame, index: DataFrame
) -> DataFrame:
    """Compute each market's three prices and their monthly returns at every `month_end`.

    The final partial month is included, months with no new observations have zero returns, and
    gold stays in USD.
    """
    calendar = gold_calendar(gold)
    intervals = build_price_intervals(
        markets,
        last_per_period(fx, CURRENCY_PAIR_KEY, "rate_date", "rate", "month"),
        calendar,
        last_per_period(index, ["country"], "index_date", "asi_value", "month"),
        _DAYS_PER_MONTH,
    )
    month_ends = (
        intervals.withColumn("month", explode_months("first_day", "last_day"))
        .withColumn("month_end", last_day("month"))
        .filter("month_end <= last_day OR is_last")
    )
    previous_prices = lag(struct(*RETURN_COLUMN_BY_PRICE)).over(
        series_window(["country"], "month_end")
    )
    return (
        calendar.attach(month_ends, "month_end")
        .withColumn("previous", previous_prices)
        .select(
            "country",
            "month_end",
            *RETURN_COLUMN_BY_PRICE,
            *(
                simple_return(price, f"previous.{price}").alias(name)
                for price, name in RETURN_COLUMN_BY_PRICE.items()
            ),
        )
    )

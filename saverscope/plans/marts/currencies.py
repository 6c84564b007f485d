"""Exchange rate history, returns and volatility for each currency pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc

from saverscope.functions.numeric import (
    rounded_change_pct,
    rounded_ratio,
    simple_return,
)
from saverscope.functions.statistics import (
    TRADING_DAYS_PER_YEAR,
    annualised_volatility_pct,
)
from saverscope.operators.frames import scalar_aggregate
from saverscope.operators.series import (
    forward_fill_daily,
    series_window,
    with_log_returns,
    last_per_period,
    with_rolling_stddev,
)
from saverscope.operators.sizing import row_count, repartition_by_size
from saverscope.plans.marts.staging import select_usd_rates
from saverscope.sources.schemas import CURRENCY_PAIR_KEY

VOLATILITY_WINDOW = 30
MONTHS_PER_YEAR = 12


def fx_history(fx: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute each pair's monthly average rate and its change over twelve observed months.

    Missing months are not filled, so after a gap the comparison looks back more than a year.
    Averages are kept as an exact sum and count until they are rounded. `within` lists additional
    grouping columns, such as a scenario.
    """
    keys = [*CURRENCY_PAIR_KEY, *within]
    month_window = series_window(keys, "month")
    return (
        fx.groupBy(*keys, expr("trunc(rate_date, 'month') AS month"))
        .agg(expr("sum(rate) AS total"), expr("count(*) AS days"))
        .withColumn(
            "earlier",
            expr(f"lag(struct(total, days), {MONTHS_PER_YEAR})").over(month_window),
        )
        .select(
            *within,
            "base_currency",
            "target_currency",
            "month",
            rounded_ratio(["total"], ["days"]).alias("avg_monthly_rate"),
            rounded_change_pct("total * earlier.days", "earlier.total * days").alias(
                "yoy_change_pct"
            ),
        )
    )


def daily_log_returns(fx: DataFrame) -> DataFrame:
    """Add the `log_return` since the previous rate, dropping each pair's first row."""
    return with_log_returns(
        repartition_by_size(fx, CURRENCY_PAIR_KEY, row_count(fx)),
        series_window(CURRENCY_PAIR_KEY, "rate_date"),
        "rate",
    )


def fx_volatility(
    fx: DataFrame,
    window_size: int = VOLATILITY_WINDOW,
    periods_per_year: int = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Compute the annualised standard deviation of each pair's last `window_size` log returns.

    The volatility is null when the window contains only one return.
    """
    day_window = series_window(CURRENCY_PAIR_KEY, "rate_date")
    volatility = F.round(
        annualised_volatility_pct(col("deviation"), periods_per_year), 2
    )
    return with_rolling_stddev(
        daily_log_returns(fx), day_window, "log_return", window_size
    ).select(
        "base_currency",
        "target_currency",
        "rate_date",
        "rate",
        volatility.alias("rolling_30d_annualized_volatility_pct"),
    )


def fill_daily_fx(fx: DataFrame) -> DataFrame:
    """Forward-fill each pair's rate daily, from its first date to the latest date of any pair."""
    return forward_fill_daily(
        fx, CURRENCY_PAIR_KEY, "rate_date", scalar_aggregate(fx, "max(rate_date)")
    ).selectExpr(
        "base_currency",
        "target_currency",
        "cal_date",
        "rate",
        "rate_date AS observed_date",
        "datediff(cal_date, rate_date) AS age_days",
    )


def monthly_dollar_returns(fx: DataFrame) -> DataFrame:
    """Compute the USD `monthly_return` in each `currency` from the last rate of each month.

    Gaps are not filled: a return exists only where two consecutive months both have a rate.
    """
    monthly_closes = last_per_period(
        select_usd_rates(fx), ["currency"], "rate_date", "usd_rate", "month"
    )
    month_window = series_window(["currency"], "month")
    return (
        monthly_closes.withColumn("month", trunc("rate_date", "month"))
        .withColumn("previous", expr("lag(struct(month, usd_rate))").over(month_window))
        .filter("add_months(previous.month, 1) = month")
        .select(
            "currency",
            "month",
            simple_return("usd_rate", "previous.usd_rate").alias("monthly_return"),
        )
    )

"""Risk metrics: drawdown episodes, rolling correlations and EWMA volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lead, sqrt

from saverscope.functions.numeric import rounded_change_pct
from saverscope.functions.statistics import annualised_volatility_pct
from saverscope.operators.series import (
    series_window,
    expanding_window,
    rolling_window,
    with_ewma,
)
from saverscope.plans.marts.assets import build_correlation_columns
from saverscope.plans.marts.currencies import daily_log_returns
from saverscope.sources.schemas import CURRENCY_PAIR_KEY

# Weight of the previous day's variance in the EWMA update.
EWMA_DECAY = 0.94


def drawdown_episodes(index_levels: DataFrame) -> DataFrame:
    """Return one row per index drawdown with its peak, trough and recovery date, if recovered.

    A value equal to the peak counts as a recovery and starts a new peak, so the latest peak date
    identifies an episode.
    """
    daily_window = series_window(["country"], "index_date")
    return (
        index_levels.withColumns(
            {
                "peak": expr("max(struct(asi_value, index_date))").over(
                    expanding_window(daily_window)
                ),
                "next_date": lead("index_date").over(daily_window),
            }
        )
        .filter("asi_value < peak.asi_value")
        .groupBy("country", "peak")
        .agg(
            expr("min(struct(asi_value, index_date)) AS trough"),
            expr("max_by(next_date, index_date) AS recovery_date"),
            expr("count(*) AS observations"),
        )
        .withColumn(
            "depth_pct", rounded_change_pct("trough.asi_value", "peak.asi_value")
        )
        .selectExpr(
            "country",
            "peak.index_date AS peak_date",
            "peak.asi_value AS peak_value",
            "trough.index_date AS trough_date",
            "trough.asi_value AS trough_value",
            "recovery_date",
            "depth_pct",
            "observations",
            "datediff(recovery_date, peak.index_date) AS days_to_recover",
        )
    )


def rolling_asset_correlation(
    month_ends: DataFrame, window_months: int = 12
) -> DataFrame:
    """Compute pairwise asset correlations over each full window of `window_months` monthly returns."""
    window = rolling_window(series_window(["country"], "month_end"), window_months)
    return (
        month_ends.select(
            "country",
            "month_end",
            *build_correlation_columns(window),
            count("usd_return").over(window).alias("returns"),
        )
        .filter(f"returns = {window_months}")
        .drop("returns")
    )


def ewma_volatility(fx: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """Compute each currency pair's annualised volatility from the EWMA of squared log returns."""
    squared_returns = daily_log_returns(fx).selectExpr(
        *CURRENCY_PAIR_KEY, "rate_date", "pow(log_return, 2) AS square"
    )
    return with_ewma(
        squared_returns, CURRENCY_PAIR_KEY, "rate_date", "square", decay
    ).select(
        "base_currency",
        "target_currency",
        "rate_date",
        annualised_volatility_pct(sqrt("ewma")).alias("ewma_volatility_pct"),
    )

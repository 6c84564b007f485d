"""Entry points for the insight queries, computed from the stored series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saverscope.plans.insights import (
    backtests,
    neighbours,
    peers,
    risk,
    savers,
    sketches,
    strategies,
)
from saverscope.plans.marts import queries as marts
from saverscope.plans.marts.staging import Staging
from saverscope.sources.inputs import TableSource, open_tables


def market_overview(spark: SparkSession, source: TableSource) -> DataFrame:
    """Summarise real cash value, deposit rates versus inflation and asset performance per market."""
    return savers.market_overview(Staging.of(spark, source))


def real_asset_values(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return inflation-adjusted year-end values of cash, USD, gold and equities per market."""
    return savers.real_asset_values(Staging.of(spark, source))


def deposit_growth(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the nominal and real value of 1,000,000 held on deposit since 2020."""
    staged = Staging.of(spark, source)
    return savers.deposit_growth(staged.inflation, staged.deposits)


def best_asset_by_year(spark: SparkSession, source: TableSource) -> DataFrame:
    """Rank cash, deposits, USD, gold and equities by return for each market and year."""
    return savers.best_asset_by_year(marts.annual_summary(spark, source))


def holding_period_odds(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return how often each asset gained over a month, a year and three years, across entry dates."""
    return strategies.holding_period_odds(marts.returns_comparison(spark, source))


def savings_plan_yield(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the money-weighted annual growth of a fixed monthly investment in each asset."""
    return strategies.compute_savings_plan_yield(marts.month_end_returns(spark, source))


def minimum_variance_mix(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each market's minimum-variance portfolio of USD, gold and equities."""
    return strategies.compute_minimum_variance_weights(
        marts.month_end_returns(spark, source)
    )


def strategy_backtest(spark: SparkSession, source: TableSource) -> DataFrame:
    """Backtest 1,000,000 under buy-and-hold, monthly rebalancing and 12-month momentum."""
    return backtests.strategy_backtest(marts.month_end_returns(spark, source))


def value_at_risk_backtest(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each asset's one-day 99% value at risk and how often it was breached."""
    return backtests.value_at_risk_backtest(marts.returns_comparison(spark, source))


def drawdown_episodes(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each equity index's drawdowns with their peak, trough, depth and recovery."""
    return risk.drawdown_episodes(Staging.of(spark, source).index)


def rolling_asset_correlation(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the correlations between USD, gold and equities over trailing 12-month windows."""
    return risk.rolling_asset_correlation(marts.month_end_returns(spark, source))


def ewma_volatility(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return exponentially weighted FX volatility, which reacts quickly to a devaluation."""
    return risk.ewma_volatility(Staging.of(spark, source).fx)


def peer_currency_correlation(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return pairwise correlations of monthly returns against USD within each peer group."""
    staged = Staging.of(spark, source)
    return peers.peer_currency_correlation(staged.markets, staged.fx)


def currency_blocs(spark: SparkSession, source: TableSource) -> DataFrame:
    """Group markets whose currencies are linked by strong correlations, directly or transitively."""
    staged = Staging.of(spark, source)
    return peers.currency_blocs(staged.markets, staged.fx)


def approx_similar_currencies(spark: SparkSession, source: TableSource) -> DataFrame:
    """Find each currency's five approximate nearest neighbours by monthly returns against USD.

    The `neighbours.BITS_SETTING` config key controls the number of LSH buckets per hash table.
    """
    bits = int(spark.conf.get(neighbours.BITS_SETTING, str(neighbours.DEFAULT_BITS)))
    return neighbours.approx_similar_currencies(Staging.of(spark, source).fx, bits=bits)


def approx_return_quantiles(spark: SparkSession, source: TableSource) -> DataFrame:
    """Estimate quantiles of daily FX log returns per base currency and month."""
    return sketches.estimate_return_quantiles(Staging.of(spark, source).fx)


def approx_daily_coverage(spark: SparkSession, source: TableSource) -> DataFrame:
    """Estimate distinct currency pairs, natural keys and quotes per ingestion day and overall."""
    return sketches.estimate_daily_coverage(
        open_tables(spark, source).read("fx_quotes")
    )

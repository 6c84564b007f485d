"""Read-only queries that compute the staging models and marts from the stored series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saverscope.plans.marts import alignment, assets, currencies, savings
from saverscope.plans.marts.staging import Staging
from saverscope.sources.inputs import TableSource


def staging_series(spark: SparkSession, data: TableSource) -> DataFrame:
    """Register the five staging models as `stg_*` views and return their union in long format."""
    staging = Staging.of(spark, data)
    staging.register_views()
    return staging.long_form()


def purchasing_power(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the real value of 1,000,000 held in cash since 2020, at the start of each year."""
    inflation = Staging.of(spark, data).inflation
    savings.report_invalid_inflation(inflation)
    return savings.purchasing_power(inflation)


def impossible_inflation(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return inflation rates of -100% or less, which end a country's purchasing power series."""
    return savings.find_invalid_inflation(Staging.of(spark, data).inflation)


def real_savings_return(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the inflation-adjusted return on bank deposits per country and year."""
    staging = Staging.of(spark, data)
    return savings.compute_real_savings_return(staging.inflation, staging.deposits)


def fx_history(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each currency pair's monthly mean rate and its year-over-year change."""
    return currencies.fx_history(Staging.of(spark, data).fx)


def fx_volatility(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each currency pair's annualised volatility over a rolling window of 30 daily returns."""
    return currencies.fx_volatility(Staging.of(spark, data).fx)


def fill_daily_fx(spark: SparkSession, data: TableSource) -> DataFrame:
    """Forward-fill each currency pair's rate to every calendar day and include the rate's age."""
    return currencies.fill_daily_fx(Staging.of(spark, data).fx)


def returns_comparison(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each market's daily local value of 1,000,000 invested in dollars, gold or equities."""
    staging = Staging.of(spark, data)
    return assets.returns_comparison(
        staging.markets, staging.fx, staging.gold, staging.index
    )


def gold_local_price(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the gold price per ounce and per gram in each market's currency."""
    staging = Staging.of(spark, data)
    return assets.gold_local_price(staging.markets, staging.fx, staging.gold)


def index_drawdown(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each equity index's drawdown from its running peak on every trading day."""
    return assets.index_drawdown(Staging.of(spark, data).index)


def annual_summary(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return inflation, the deposit rate, and year-end prices and changes per market and year."""
    staging = Staging.of(spark, data)
    return assets.annual_summary(
        staging.markets,
        staging.fx,
        staging.gold,
        staging.index,
        staging.inflation,
        staging.deposits,
    )


def month_end_returns(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return aligned month-end dollar, gold and index prices and their returns per market."""
    staging = Staging.of(spark, data)
    return alignment.month_end_returns(
        staging.markets, staging.fx, staging.gold, staging.index
    )


def asset_correlation(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the correlations between monthly dollar, gold and equity returns per market."""
    staging = Staging.of(spark, data)
    return assets.asset_correlation(
        staging.markets, staging.fx, staging.gold, staging.index
    )

"""Queries that fit the statistical models on the stored series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saverscope.plans.marts.staging import Staging
from saverscope.plans.models import forecasts, passthrough, regimes, segments
from saverscope.sources.inputs import TableSource


def inflation_passthrough_model(spark: SparkSession, data: TableSource) -> DataFrame:
    """Estimate the pass-through from annual depreciation against the dollar to inflation."""
    staging = Staging.of(spark, data)
    samples = passthrough.passthrough_samples(
        staging.markets, staging.fx, staging.inflation
    )
    return passthrough.fit_inflation_passthrough(samples)


def volatility_forecast(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each currency pair's forecast and actual monthly volatility from 2025 onwards."""
    return forecasts.volatility_forecast(Staging.of(spark, data).fx)


def devaluation_warning(spark: SparkSession, data: TableSource) -> DataFrame:
    """Estimate the probability that the dollar rises more than 5% against a currency in a month."""
    return forecasts.devaluation_warning(Staging.of(spark, data).fx)


def market_segments(spark: SparkSession, data: TableSource) -> DataFrame:
    """Cluster countries into four segments by inflation and real deposit return."""
    staging = Staging.of(spark, data)
    return segments.market_segments(
        segments.savings_climates(staging.inflation, staging.deposits)
    )


def volatility_regimes(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each currency pair's calm and turbulent periods with their transition dates."""
    return regimes.volatility_regimes(Staging.of(spark, data).fx)

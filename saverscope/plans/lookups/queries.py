"""Batch queries that serve the requests in `lookup_requests`, route by route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saverscope.plans.lookups import catalog, outcomes, routes
from saverscope.plans.lookups.serving import serve_requests
from saverscope.sources.inputs import TableSource, open_tables


def validate_requests(spark: SparkSession, data: TableSource) -> DataFrame:
    """Validate each request's parameters and return its verdict and HTTP status."""
    return routes.validate_requests(open_tables(spark, data).read("lookup_requests"))


def request_outcomes(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each request's final status and row count, with 404 for valid ones with no rows."""
    tables = open_tables(spark, data)
    return outcomes.compute_request_outcomes(tables, tables.read("lookup_requests"))


def indicator_catalog(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the five stored indicators with their frequency and size."""
    return catalog.build_indicator_catalog(open_tables(spark, data))


def lookup_indicators(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the list of available indicators, which is the same for every request."""
    return _run_route_lookup(spark, data, routes.CATALOG_ROUTE)


def lookup_fx_latest(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the latest exchange rate of each base currency against a market's currency."""
    return _run_route_lookup(spark, data, "fx_latest")


def lookup_fx_range(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return one currency pair's exchange rates over a date range."""
    return _run_route_lookup(spark, data, "fx_range")


def lookup_gold_latest(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the latest gold closing price."""
    return _run_route_lookup(spark, data, "gold_latest")


def lookup_gold_range(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return gold closing prices over a date range."""
    return _run_route_lookup(spark, data, "gold_range")


def lookup_index_latest(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return a country's latest equity index level."""
    return _run_route_lookup(spark, data, "index_latest")


def lookup_index_range(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return a country's equity index levels over a date range."""
    return _run_route_lookup(spark, data, "index_range")


def lookup_inflation_latest(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return a country's latest annual inflation rate."""
    return _run_route_lookup(spark, data, "inflation_latest")


def lookup_inflation_range(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return a country's inflation rates over a range of years."""
    return _run_route_lookup(spark, data, "inflation_range")


def lookup_interest_latest(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return a country's latest interest rate of any type."""
    return _run_route_lookup(spark, data, "interest_latest")


def lookup_interest_range(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return all of a country's interest rates over a range of years."""
    return _run_route_lookup(spark, data, "interest_range")


def lookup_purchasing_power(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the purchasing power of cash over a range of years."""
    return _run_route_lookup(spark, data, "purchasing_power")


def lookup_real_savings_return(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return a country's real return on deposits for every year."""
    return _run_route_lookup(spark, data, "real_savings_return")


def lookup_returns_comparison(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the daily USD, gold and index positions over a date range."""
    return _run_route_lookup(spark, data, "returns_comparison")


def lookup_fx_volatility(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return rolling volatility against one or all base currencies, with a shared row limit."""
    return _run_route_lookup(spark, data, "fx_volatility")


def lookup_gold_local_price(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return gold prices in a market's currency over a date range."""
    return _run_route_lookup(spark, data, "gold_local_price")


def lookup_index_drawdown(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return an equity index's drawdown over a date range."""
    return _run_route_lookup(spark, data, "index_drawdown")


def lookup_annual_summary(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return a market's annual summary over a range of years."""
    return _run_route_lookup(spark, data, "annual_summary")


def lookup_asset_correlation(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return a market's three pairwise asset correlations."""
    return _run_route_lookup(spark, data, "asset_correlation")


def _run_route_lookup(spark: SparkSession, data: TableSource, route: str) -> DataFrame:
    tables = open_tables(spark, data)
    return serve_requests(tables, route, tables.read("lookup_requests"))

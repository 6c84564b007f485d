"""The catalogue of stored indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from saverscope.operators.frames import union_all
from saverscope.sources.inputs import Tables
from saverscope.sources.schemas import SERIES_TABLES, SeriesTable

# The description, source and frequency of each stored table.
INDICATORS = {
    "exchange_rates": (
        "Local currency per unit of a base currency",
        "frankfurter",
        "daily",
    ),
    "gold_prices": (
        "Closing price of a troy ounce of gold in dollars",
        "stooq, goldapi",
        "daily",
    ),
    "index_levels": (
        "Level of the all-share index",
        "ngxpulse",
        "daily (trading days only)",
    ),
    "inflation": (
        "Yearly change in consumer prices, in percent",
        "worldbank",
        "annual",
    ),
    "interest_rates": (
        "Interest per year by type of rate, in percent",
        "worldbank",
        "annual",
    ),
}


def explode_indicators() -> Column:
    """Return a generator expression that yields one row per indicator without reading any table."""
    return inline(
        array(*(struct(*_build_indicator_columns(name)) for name in INDICATORS))
    )


def build_indicator_catalog(tables: Tables) -> DataFrame:
    """Build one row per stored table with its row and series counts before any cleaning."""

    def describe_table(table: SeriesTable) -> DataFrame:
        rows_per_series = tables.read(table.name).groupBy(*table.series_keys).count()
        return rows_per_series.select(
            *_build_indicator_columns(table.name),
            expr("coalesce(sum(count), 0) AS row_count"),
            expr("count_if(count > 0) AS series_count"),
        )

    return union_all(map(describe_table, SERIES_TABLES))


def _build_indicator_columns(indicator: str) -> list[Column]:
    values = indicator, *INDICATORS[indicator]
    column_names = "indicator", "description", "source", "frequency"
    return [lit(value).alias(name) for value, name in zip(values, column_names)]

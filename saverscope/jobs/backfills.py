"""Loading history: all of it into an empty store, or chosen dates into one that has gaps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from saverscope.functions.calendar import explode_months
from saverscope.jobs.loads import RowSelector, create_series_tables, load_responses
from saverscope.jobs.upserts import UpsertResult
from saverscope.operators.sizing import repartition_by_size
from saverscope.plans.quality.series_audits import (
    backfill_gap_plan,
    read_daily_observations,
)
from saverscope.sources.responses import ANNUAL_FEEDS, HISTORY_FEEDS
from saverscope.sources.schemas import SeriesTable
from saverscope.sources.warehouse import Warehouse

GAP_PLAN = "backfill_gap_plan"
RANGES_SCHEMA = (
    "table_name string, series string, base string, gap_start date, gap_end date"
)


def initial_backfill(warehouse: Warehouse, only: RowSelector | None = None) -> None:
    """Set up the five stored tables and fill them from the landed history and annual pages."""
    create_series_tables(warehouse)
    feeds = [*HISTORY_FEEDS, *ANNUAL_FEEDS]
    load_responses(warehouse, warehouse.read("feed_responses"), feeds, only=only)


def backfill(warehouse: Warehouse, only: RowSelector) -> list[UpsertResult]:
    """Load some dates of the landed FX, gold and index history; all others stay as they are."""
    return load_responses(
        warehouse, warehouse.read("feed_responses"), HISTORY_FEEDS, only=only
    )


def between(start: date | None, end: date | None) -> RowSelector:
    """The days from `start` through `end` in every series, and the years that they fall in."""
    first, last = start or date.min, end or date.max
    if first > last:
        raise ValueError(f"The range from {start} to {end} is reversed")

    def select(table: SeriesTable, rows: DataFrame) -> DataFrame:
        ends = [
            f"DATE '{day}'" if table.is_daily else day.year for day in (first, last)
        ]
        return rows.filter(f"{table.period} BETWEEN {ends[0]} AND {ends[1]}")

    return select


def within(ranges: DataFrame) -> RowSelector:
    """The days that lie in a range of their own series; `ranges` has `RANGES_SCHEMA`."""
    # With the month in the key, a day meets a few ranges however many its series has.
    months = ranges.withColumn("month", explode_months("gap_start", "gap_end"))

    def select(table: SeriesTable, rows: DataFrame) -> DataFrame:
        own = months.filter(col("table_name") == table.name).selectExpr(
            _series_join_key("series", "base"), "month", "gap_start", "gap_end"
        )
        days = rows.selectExpr(
            "*",
            _series_join_key(table.series_label, table.base_label),
            f"trunc({table.period}, 'month') AS month",
        )
        # The join deals the days over as many tasks as the ranges.
        own = repartition_by_size(
            own, ["series_code", "month"], own.count() + days.count()
        )
        is_inside = f"""
            days.series_code = own.series_code AND days.month = own.month
            AND {table.period} BETWEEN gap_start AND gap_end"""
        # Ranges compress so well on disk that millions of them would pass for a small broadcast.
        own = own.alias("own").hint("merge")
        return (
            days.alias("days")
            .join(own, expr(is_inside), "left_semi")
            .select(*rows.columns)
        )

    return select


def plan_gap_backfill(warehouse: Warehouse) -> RowSelector:
    """The gaps that the stored daily series have now, which are published as `GAP_PLAN`."""
    warehouse.replace(GAP_PLAN, backfill_gap_plan(read_daily_observations(warehouse)))
    return within(warehouse.read(GAP_PLAN))


def _series_join_key(series: str, base: str) -> str:
    """SQL for both labels as one join key, which no two series share."""
    return f"concat({series}, {base}, ' ', length({base})) AS series_code"

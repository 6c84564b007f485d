"""Wrappers that run each batch job once on an input folder and return its output.

The input folder is never modified. Every call writes to a new scratch warehouse on the cluster's
shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saverscope.jobs import backfills, runs
from saverscope.jobs.loads import (
    RESPONSE_OUTCOMES,
    load_quotes,
    load_responses,
    publish_response_outcomes,
)
from saverscope.jobs.publishing import QUALITY_REPORT, run_quality_checks, publish_marts
from saverscope.jobs.upserts import UpsertResult
from saverscope.operators.frames import latest_per_key, union_all
from saverscope.plans.marts.registry import describe_marts
from saverscope.plans.quality.rules import MART_RULES, STAGING_RULES
from saverscope.sources import responses
from saverscope.sources.inputs import InputFolder
from saverscope.sources.schemas import (
    COMMON_VALUE_TYPE,
    EXCHANGE_RATES,
    SERIES_TABLES,
    SeriesTable,
)
from saverscope.sources.warehouse import Warehouse


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five scheduled feeds, rebuild the nine marts, and return the quality report."""
    warehouse = Warehouse.scratch(spark, data_dir)
    runs.daily_refresh(warehouse)
    return warehouse.read(QUALITY_REPORT)


def incremental_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, run an incremental load that preserves newer corrections, and return its changes."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_responses(warehouse, warehouse.read("feed_responses"), responses.HISTORY_FEEDS)
    runs.incremental_daily_run(warehouse)
    return warehouse.read(runs.DAILY_CHANGES)


def backfill_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps in the daily series, and return all rows with their merge action."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return union_all(
        warehouse.read(result.table.name).selectExpr(
            *result.table.labels,
            f"{result.table.period} AS obs_date",
            f"cast({result.table.value} AS decimal(18,6)) AS value",
            "source",
            "loaded_at",
            f"{_first_load_action_sql(result)} AS action",
        )
        for result in backfills.backfill(
            warehouse, backfills.plan_gap_backfill(warehouse)
        )
    )


def initial_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill five empty tables from the landed history, and return all rows in long format."""
    warehouse = Warehouse.scratch(spark, data_dir)
    backfills.initial_backfill(warehouse)
    return union_all(
        warehouse.read(table.name).selectExpr(
            *table.labels,
            f"string({table.period}) AS period",
            f"cast({table.value} AS {COMMON_VALUE_TYPE}) AS value",
            "source",
            "loaded_at",
        )
        for table in SERIES_TABLES
    )


def rerun_single_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load yesterday's responses, rebuild the marts, and return each market's latest positions."""
    warehouse = Warehouse.scratch(spark, data_dir)
    runs.rerun_single_day(warehouse)
    return latest_per_key(
        warehouse.read("returns_comparison"), ["country"], ["price_date"]
    )


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nine marts, and return the row, series and null counts for each."""
    warehouse = Warehouse.scratch(spark, data_dir)
    publish_marts(warehouse)
    return describe_marts(warehouse)


def staging_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the five staging models against their quality rules."""
    warehouse = Warehouse.scratch(spark, data_dir)
    run_quality_checks(warehouse, STAGING_RULES)
    return warehouse.read(QUALITY_REPORT).drop("model_rows")


def mart_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nine marts and check them against their quality rules."""
    warehouse = Warehouse.scratch(spark, data_dir)
    publish_marts(warehouse)
    run_quality_checks(warehouse, MART_RULES)
    return warehouse.read(QUALITY_REPORT).drop("model_rows")


def load_fx_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily FX responses, and return the exchange rates."""
    return _load_feed(spark, data_dir, responses.FX_DAILY)


def backfill_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the date-range FX responses, and return the exchange rates."""
    return _load_feed(spark, data_dir, responses.FX_RANGE)


def load_gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily gold quotes, and return the gold prices."""
    return _load_feed(spark, data_dir, responses.GOLD_DAILY)


def backfill_gold_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed gold history files, and return the gold prices."""
    return _load_feed(spark, data_dir, responses.GOLD_CSV)


def load_index_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily equity index responses, and return the index levels."""
    return _load_feed(spark, data_dir, responses.INDEX_DAILY)


def backfill_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the date-range equity index responses, and return the index levels."""
    return _load_feed(spark, data_dir, responses.INDEX_RANGE)


def refresh_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every landed inflation page, and return the inflation table."""
    return _load_feed(spark, data_dir, responses.INFLATION_PAGES)


def refresh_deposit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every landed deposit rate page, and return the interest rates of all types."""
    return _load_feed(spark, data_dir, responses.DEPOSIT_PAGES)


def upsert_fx_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the flattened quotes, and return the exchange rates with each row's merge action."""
    warehouse = Warehouse.scratch(spark, data_dir)
    result = load_quotes(warehouse, warehouse.read("fx_quotes"))
    return _read_series_table(
        warehouse, EXCHANGE_RATES, f"{_first_load_action_sql(result)} AS merge_action"
    )


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unloadable responses, and return the validation outcome of every response."""
    warehouse = Warehouse.scratch(spark, data_dir)
    publish_response_outcomes(warehouse, warehouse.read("feed_responses"))
    return warehouse.read(RESPONSE_OUTCOMES)


def decode_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed observations from all accepted responses, without deduplicating versions."""
    responses_df = InputFolder(spark, data_dir).read("feed_responses")
    return responses.explode_observations(responses.decode_responses(responses_df))


def _load_feed(spark: SparkSession, data_dir: str, feed: responses.Feed) -> DataFrame:
    warehouse = Warehouse.scratch(spark, data_dir)
    load_responses(warehouse, warehouse.read("feed_responses"), [feed])
    return _read_series_table(warehouse, feed.table)


def _first_load_action_sql(result: UpsertResult) -> str:
    """Return SQL that derives a row's merge action from its `id` and `delivery_id`.

    Only valid for a table that has been loaded exactly once.
    """
    return f"""CASE WHEN delivery_id IS NULL THEN 'untouched'
                    WHEN id >= {result.new_ids.start} AND id < {result.new_ids.stop} THEN 'inserted'
                    ELSE 'updated' END"""


def _read_series_table(
    warehouse: Warehouse, table: SeriesTable, *extra: str
) -> DataFrame:
    df = warehouse.read(table.name)
    key_columns = [name for name in df.columns if name in table.key]
    return df.selectExpr(*key_columns, table.value, "source", "loaded_at", *extra)

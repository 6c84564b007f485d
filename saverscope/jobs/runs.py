"""End-to-end pipeline runs, triggered manually or by a scheduler."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from saverscope.jobs.loads import FETCH_MONTH, load_responses
from saverscope.jobs.publishing import run_quality_checks, publish_marts, refresh_marts
from saverscope.operators.checks import RuleResult
from saverscope.operators.merge import Precedence
from saverscope.session import materialize
from saverscope.sources.responses import ANNUAL_FEEDS, DAILY_FEEDS, filter_by_feeds
from saverscope.sources.warehouse import Warehouse

SCHEDULED_FEEDS = (*DAILY_FEEDS, *ANNUAL_FEEDS)
PROCESSED_RESPONSES = "handled_responses"
DAILY_CHANGES = "daily_changes"


def daily_refresh(
    warehouse: Warehouse, precedence: Precedence = Precedence.ALWAYS
) -> list[RuleResult]:
    """Load all landed daily and annual responses, rebuild the marts, and return failing rules."""
    load_responses(
        warehouse, warehouse.read("feed_responses"), SCHEDULED_FEEDS, precedence
    )
    publish_marts(warehouse)
    return run_quality_checks(warehouse)


def incremental_daily_run(warehouse: Warehouse) -> list[RuleResult]:
    """Run an incremental version of `daily_refresh` that loads only unprocessed responses.

    A stored value is overwritten only by one fetched later, which preserves backfilled corrections.
    `DAILY_CHANGES` records the merge action for each delivered key. Responses are marked as
    processed only after all five loads finish, so an interrupted run keeps the data it already
    loaded and the next run reprocesses those responses.
    """
    unprocessed_df = _get_unprocessed_responses(
        warehouse, filter_by_feeds(warehouse.read("feed_responses"), SCHEDULED_FEEDS)
    )
    load_responses(
        warehouse,
        unprocessed_df,
        SCHEDULED_FEEDS,
        Precedence.FETCHED_LATER,
        report=DAILY_CHANGES,
    )
    processed_df = unprocessed_df.select("response_id", "fetched_at")
    warehouse.append_new(PROCESSED_RESPONSES, processed_df, "response_id", FETCH_MONTH)
    return refresh_marts(warehouse)


def rerun_single_day(
    warehouse: Warehouse,
    run_date: date | None = None,
    days_back: int = 1,
    precedence: Precedence = Precedence.ALWAYS,
) -> None:
    """Load the daily feeds for the date `days_back` days before `run_date`, and rebuild the marts.

    `run_date` defaults to the fetch date of the latest response.
    """
    responses_df = warehouse.read("feed_responses")
    run_date = run_date or responses_df.selectExpr("date(max(fetched_at))").first()[0]
    if run_date:
        target_day_df = responses_df.filter(
            col("request_date") == run_date - timedelta(days=days_back)
        )
        load_responses(warehouse, target_day_df, DAILY_FEEDS, precedence)
    publish_marts(warehouse)


def _get_unprocessed_responses(
    warehouse: Warehouse, responses_df: DataFrame
) -> DataFrame:
    """Return the responses that no earlier run has processed.

    Anti-joins on ids alone, then reads bodies only from the earliest new `fetched_at` onward.
    """
    if not warehouse.has(PROCESSED_RESPONSES):
        return responses_df
    processed_df = warehouse.read(PROCESSED_RESPONSES)
    unprocessed_ids_df = responses_df.select("response_id", "fetched_at").join(
        processed_df, "response_id", "left_anti"
    )
    materialized_ids_df = materialize(unprocessed_ids_df, "new-responses")
    min_fetched_at = lit(
        materialized_ids_df.selectExpr("string(min(fetched_at))").first()[0]
    ).cast("timestamp_ntz")
    return responses_df.filter(col("fetched_at") >= min_fetched_at).join(
        materialized_ids_df, "response_id", "left_semi"
    )

"""Read-only data quality audits of the stored series and incoming deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saverscope.operators.checks import find_violating_row_ids
from saverscope.plans.marts.staging import Staging
from saverscope.plans.quality import delivery_audits, series_audits
from saverscope.plans.quality.rules import STAGING_RULES
from saverscope.plans.quality.series_audits import read_daily_observations
from saverscope.sources.inputs import TableSource, open_tables
from saverscope.sources.responses import decode_responses


def staging_rule_violations(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the IDs of the stored rows that violate each staging rule."""
    return find_violating_row_ids(Staging.of(spark, data).models(), STAGING_RULES, "id")


def series_coverage(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each daily series' date range, first and last values, longest gap and staleness."""
    return series_audits.series_coverage(
        read_daily_observations(open_tables(spark, data))
    )


def backfill_gap_plan(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the date ranges to backfill, since the daily run never replays a missed day."""
    return series_audits.backfill_gap_plan(
        read_daily_observations(open_tables(spark, data))
    )


def price_spike_screen(spark: SparkSession, data: TableSource) -> DataFrame:
    """Detect misplaced decimal points, which pass the positive-price filter and distort the marts."""
    return series_audits.price_spike_screen(
        read_daily_observations(open_tables(spark, data))
    )


def cross_rate_check(spark: SparkSession, data: TableSource) -> DataFrame:
    """Check GBP and EUR rates against the cross rate implied by all currencies on the same day."""
    return series_audits.cross_rate_check(Staging.of(spark, data).fx)


def quote_rule_violations(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return incoming quotes that violate a not-null, accepted-values or range rule."""
    return delivery_audits.quote_rule_violations(
        open_tables(spark, data).read("fx_quotes")
    )


def quote_key_conflicts(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return duplicate keys in incoming quotes, distinguishing identical from conflicting rates."""
    return delivery_audits.quote_key_conflicts(
        open_tables(spark, data).read("fx_quotes")
    )


def rejection_summary(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count the landed responses that cannot be loaded, per feed and reason."""
    responses = open_tables(spark, data).read("feed_responses")
    return delivery_audits.rejection_summary(decode_responses(responses))


def response_retry_plan(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the provider requests that never received a usable response and must be retried."""
    responses = open_tables(spark, data).read("feed_responses")
    return delivery_audits.response_retry_plan(decode_responses(responses))


def gold_source_reconciliation(spark: SparkSession, data: TableSource) -> DataFrame:
    """Reconcile the two gold providers against each other and against the stored close."""
    tables = open_tables(spark, data)
    return delivery_audits.gold_source_reconciliation(
        tables.read("feed_responses"), tables.read("gold_prices")
    )

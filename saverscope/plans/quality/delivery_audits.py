"""Data quality audits of incoming quotes and provider responses before they are merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from saverscope.operators.checks import Rule, find_rule_violations
from saverscope.operators.frames import union_all
from saverscope.plans.quality.rules import QUOTE_RULES
from saverscope.sources.responses import (
    GOLD_CSV,
    GOLD_DAILY,
    Feed,
    decode_responses,
    explode_observations,
    filter_by_feeds,
    find_unloadable_responses,
)
from saverscope.sources.schemas import GOLD_PRICES

_NATURAL_KEY = ("base_currency", "target_currency", "rate_date")


def quote_rule_violations(
    quotes: DataFrame, rules: Sequence[Rule] = QUOTE_RULES
) -> DataFrame:
    """Return one row per quote and violated rule, with the number of times it was delivered."""
    key_cols = ("quote_id", "column_name", "rule")
    detail_cols = ("base_currency", "target_currency", "rate", "rate_date")
    violation_counts = (
        find_rule_violations(quotes, rules).groupBy(*key_cols, *detail_cols).count()
    )
    return violation_counts.selectExpr(*key_cols, "count AS occurrences", *detail_cols)


def quote_key_conflicts(quotes: DataFrame) -> DataFrame:
    """Find duplicate (currency pair, date) keys and flag those with conflicting rates.

    Counts are aggregated in stages, by quote and then by rate, to avoid skew: a hot key stays
    distributed across partitions until only its subtotals remain.
    """
    return (
        quotes.filter("rate_date IS NOT NULL")
        .groupBy("quote_id", *_NATURAL_KEY, "rate")
        .count()
        .groupBy(*_NATURAL_KEY, "rate")
        .agg(
            expr("sum(count) AS row_count"),
            expr("count(*) AS quote_count"),
            expr("count_if(count > 1) AS repeated_ids"),
        )
        .groupBy(*_NATURAL_KEY)
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("sum(quote_count) AS quote_count"),
            expr("sum(repeated_ids) AS repeated_ids"),
            expr("count(rate) AS distinct_rates"),
            expr("min(rate) AS min_rate"),
            expr("max(rate) AS max_rate"),
            expr("count(rate) > 1 AS is_conflict"),
        )
        .filter("row_count > 1")
    )


def rejection_summary(decoded_responses: DataFrame) -> DataFrame:
    """Count unloadable responses per feed, outcome and reason, with first and last fetch times."""
    return (
        find_unloadable_responses(decoded_responses)
        .groupBy("feed", "outcome", "reason")
        .agg(
            expr("count(*) AS responses"),
            expr("min(fetched_at) AS first_fetched_at"),
            expr("max(fetched_at) AS last_fetched_at"),
            expr("max(response_id) AS example_response_id"),
        )
    )


def response_retry_plan(decoded_responses: DataFrame) -> DataFrame:
    """Return the provider requests to retry because every attempt failed or was rejected.

    An empty response, such as one for a closed market, counts as a success and is not retried.
    """
    return (
        decoded_responses.filter("outcome != 'unknown_feed'")
        .groupBy("feed", "base", "quote", "country", "range_start", "request_date")
        .agg(
            expr("count(*) AS attempts"),
            expr("count_if(outcome = 'failed') AS failed_attempts"),
            expr("count_if(outcome = 'rejected') AS rejected_attempts"),
            expr("max(fetched_at) AS last_attempt_at"),
        )
        .filter("attempts = failed_attempts + rejected_attempts")
    )


def gold_source_reconciliation(
    responses: DataFrame, stored_gold: DataFrame
) -> DataFrame:
    """Compare each date's stored gold close with the value each provider's load would write."""

    def build_latest_close_sql(feed: Feed) -> str:
        latest_sql = f"max(struct(fetched_at, response_id, value)) FILTER (WHERE feed = '{feed.name}')"
        return f"cast(({latest_sql}).value AS {GOLD_PRICES.value_type})"

    feeds = (GOLD_CSV, GOLD_DAILY)
    observations = explode_observations(
        decode_responses(filter_by_feeds(responses, feeds), feeds)
    )
    close_cols = "stored_close, csv_close, quote_close"
    return (
        union_all(
            [stored_gold, observations.withColumn("price_date", expr("date(period)"))]
        )
        .groupBy("price_date")
        .agg(
            expr("max(close_usd) AS stored_close"),
            expr(f"{build_latest_close_sql(GOLD_CSV)} AS csv_close"),
            expr(f"{build_latest_close_sql(GOLD_DAILY)} AS quote_close"),
        )
        .selectExpr(
            "*",
            f"cast(greatest({close_cols}) - least({close_cols}) AS decimal(14,2)) AS spread",
            f"""CASE WHEN array_size(array_compact(array({close_cols}))) = 1 THEN 'single'
                     WHEN spread = 0 THEN 'agree' ELSE 'differ' END AS verdict""",
        )
    )

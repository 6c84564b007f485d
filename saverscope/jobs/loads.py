"""Load landed responses and quotes into the series tables.

Invalid records are quarantined with a reason and never block valid ones. Loads are idempotent:
the result depends only on the set of deliveries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from saverscope.jobs.upserts import UpsertResult, upsert
from saverscope.operators.frames import union_all
from saverscope.operators.merge import Precedence
from saverscope.session import cached, materialize, run_concurrently
from saverscope.sources.quotes import prepare_quote_deliveries, find_rejected_quotes
from saverscope.sources.responses import (
    FEEDS,
    Feed,
    decode_responses,
    filter_by_feeds,
    prepare_response_deliveries,
    summarize_response_outcomes,
    find_unloadable_responses,
)
from saverscope.sources.schemas import EXCHANGE_RATES, SERIES_TABLES, SeriesTable
from saverscope.sources.warehouse import Warehouse

RESPONSE_OUTCOMES = "response_outcomes"
RESPONSE_QUARANTINE = "quarantined_responses"
QUOTE_QUARANTINE = "quarantined_quotes"

FETCH_MONTH = "trunc(date(fetched_at), 'month')"

# Takes a table and its deliveries, and returns the deliveries to load.
RowSelector = Callable[[SeriesTable, DataFrame], DataFrame]


def create_series_tables(warehouse: Warehouse) -> None:
    """Create the five series tables, empty, if they do not already exist.

    Each schema gets an extra `delivery_id` column for the delivery that set the row's value, if any.
    """
    for table in SERIES_TABLES:
        warehouse.create(table.name, f"{table.schema}, delivery_id bigint")


def load_responses(
    warehouse: Warehouse,
    responses_df: DataFrame,
    feeds: Sequence[Feed],
    precedence: Precedence = Precedence.ALWAYS,
    only: RowSelector | None = None,
    report: str | None = None,
) -> list[UpsertResult]:
    """Decode the responses for `feeds` once, and upsert them into their tables concurrently.

    Each response is validated in full before `only` filters its rows. If `report` is given, the
    changes are published to a table with that name. Loading all feeds also quarantines responses
    that match no known feed.
    """
    selected_df = (
        responses_df
        if set(feeds) == set(FEEDS)
        else filter_by_feeds(responses_df, feeds)
    )
    with cached(decode_responses(selected_df, feeds)) as decoded_df:

        def load_table(table: SeriesTable) -> UpsertResult:
            deliveries_df = prepare_response_deliveries(decoded_df, table)
            if only:
                # Materialize because the upsert reads its input repeatedly and the selector may join.
                deliveries_df = materialize(
                    only(table, deliveries_df), "selected-deliveries"
                )
            return upsert(
                warehouse, table, deliveries_df, precedence, keep_changes=bool(report)
            )

        load_tasks = [
            partial(load_table, table)
            for table in dict.fromkeys(feed.table for feed in feeds)
        ]
        quarantine_task = partial(quarantine_responses, warehouse, decoded_df)
        *results, _ = run_concurrently(warehouse.spark, [*load_tasks, quarantine_task])
        if report:
            warehouse.replace(report, union_all(result.changes() for result in results))
    return results


def publish_response_outcomes(warehouse: Warehouse, responses_df: DataFrame) -> None:
    """Publish every response's outcome and quarantine the invalid ones, without loading any."""
    with cached(decode_responses(responses_df)) as decoded_df:
        run_concurrently(
            warehouse.spark,
            [
                partial(
                    warehouse.replace,
                    RESPONSE_OUTCOMES,
                    summarize_response_outcomes(decoded_df),
                ),
                partial(quarantine_responses, warehouse, decoded_df),
            ],
        )


def quarantine_responses(warehouse: Warehouse, decoded_df: DataFrame) -> None:
    """Quarantine each unloadable response once, with its body and rejection reason."""
    warehouse.append_new(
        RESPONSE_QUARANTINE,
        find_unloadable_responses(decoded_df),
        "response_id",
        FETCH_MONTH,
    )


def load_quotes(
    warehouse: Warehouse,
    quotes_df: DataFrame,
    precedence: Precedence = Precedence.ALWAYS,
) -> UpsertResult:
    """Upsert flattened FX quotes into the exchange rates table and quarantine rejected quotes."""
    rejected_df = find_rejected_quotes(quotes_df)
    result, _ = run_concurrently(
        warehouse.spark,
        [
            partial(
                upsert,
                warehouse,
                EXCHANGE_RATES,
                prepare_quote_deliveries(quotes_df),
                precedence,
            ),
            partial(
                warehouse.append_new,
                QUOTE_QUARANTINE,
                rejected_df,
                "quote_id",
                FETCH_MONTH,
            ),
        ],
    )
    return result

"""Streams that upsert incoming records into the series tables.

These streams are stateless. Each stored row records the delivery that last set it. Late or replayed
deliveries are compared against that, so they never overwrite newer data.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from saverscope.jobs.loads import load_quotes, load_responses
from saverscope.jobs.publishing import refresh_marts
from saverscope.operators.merge import Precedence
from saverscope.sources.responses import FEEDS
from saverscope.sources.warehouse import Warehouse
from saverscope.streaming.runner import AVAILABLE_NOW, Pace, start_stream


def start_refresh(
    warehouse: Warehouse, trigger_config: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that loads all feed responses, then rebuilds and validates stale marts."""

    def load_and_refresh(batch_df: DataFrame) -> None:
        load_responses(warehouse, batch_df, FEEDS, Precedence.NEWER_DELIVERY)
        refresh_marts(warehouse)

    responses_df = warehouse.inputs.stream(
        "feed_responses", trigger_config.files_per_batch
    )
    return start_stream(
        warehouse, "refresh", responses_df, load_and_refresh, trigger_config
    )


def start_fx_upsert(
    warehouse: Warehouse, trigger_config: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that upserts flattened FX quotes into the exchange rates table."""
    quotes_df = warehouse.inputs.stream("fx_quotes", trigger_config.files_per_batch)
    upsert_quotes = partial(
        load_quotes, warehouse, precedence=Precedence.NEWER_DELIVERY
    )
    return start_stream(
        warehouse, "fx_upsert", quotes_df, upsert_quotes, trigger_config
    )

"""Filtering and validation of flattened, polled FX quotes, including duplicates and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from saverscope.sources.responses import FX_DAILY
from saverscope.sources.schemas import (
    EXCHANGE_RATES,
    MAX_BASE_LENGTH,
    MAX_SERIES_LENGTH,
    MAX_SOURCE_LENGTH,
)

# Quotes are ordered by fetch time, with ties broken by arrival order.
QUOTE_ORDER = ("fetched_at", "quote_id")

_REJECTION_REASON_SQL = f"""
    CASE WHEN rate IS NULL THEN 'missing_rate'
         WHEN rate_date IS NULL THEN 'missing_date'
         WHEN length(base_currency) > {MAX_BASE_LENGTH} THEN 'base_too_long'
         WHEN length(target_currency) > {MAX_SERIES_LENGTH} THEN 'target_too_long'
         WHEN length(source) > {MAX_SOURCE_LENGTH} THEN 'source_too_long'
    END"""


def filter_complete_quotes(quotes: DataFrame) -> DataFrame:
    """Return quotes with a non-null rate and date, including zero and negative rates."""
    return quotes.filter("rate IS NOT NULL AND rate_date IS NOT NULL")


def filter_live_quotes(quotes: DataFrame) -> DataFrame:
    """Return positive quotes whose rate date is their fetch date, which excludes revisions."""
    return quotes.filter("rate > 0 AND rate_date = date(fetched_at)")


def find_rejected_quotes(quotes: DataFrame) -> DataFrame:
    """Return quotes that violate the target table's constraints, with a `reason` column added."""
    return quotes.selectExpr("*", f"{_REJECTION_REASON_SQL} AS reason").filter(
        "reason IS NOT NULL"
    )


def prepare_quote_deliveries(quotes: DataFrame) -> DataFrame:
    """Return valid quotes, projected to the schema used to merge them into the target table."""
    return quotes.filter(f"{_REJECTION_REASON_SQL} IS NULL").selectExpr(
        *EXCHANGE_RATES.key,
        "rate",
        f"coalesce(source, '{FX_DAILY.source}') AS source",
        "fetched_at AS loaded_at",
        "quote_id AS delivery_id",
    )

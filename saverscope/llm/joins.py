"""Helpers for joining narrow result tables back to wide document rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from saverscope.session import materialize

MAX_BROADCAST_SETTING = "spark.saverscope.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_HASHED_ROW = 192


def materialize_lookup_table(
    df: DataFrame, label: str, payload_bytes_sql: str = "0"
) -> DataFrame:
    """Materialize `df` as a lookup table with one row per join key; see `broadcast_if_small`."""
    return broadcast_if_small(materialize(df, label), payload_bytes_sql)


def materialize_shuffle_table(df: DataFrame, label: str) -> DataFrame:
    """Like `materialize_lookup_table`, but never broadcast, for tables that grow with the corpus."""
    return materialize(df, label).hint("shuffle_hash")


def broadcast_if_small(
    materialized_df: DataFrame, payload_bytes_sql: str = "0"
) -> DataFrame:
    """Mark a materialized table for broadcast if its measured size is within `MAX_BROADCAST_SETTING`.

    `payload_bytes_sql` is a SQL expression for a row's size beyond a few fixed-width fields. Larger
    tables use a shuffle hash join, which avoids sorting the documents and lets adaptive query
    execution split skewed partitions.
    """
    max_bytes = materialized_df.sparkSession.conf.get(
        MAX_BROADCAST_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES)
    )
    size_row = materialized_df.selectExpr(
        f"sum({_BYTES_PER_HASHED_ROW} + coalesce({payload_bytes_sql}, 0))"
    ).first()
    return (
        broadcast(materialized_df)
        if (size_row[0] or 0) <= int(max_bytes)
        else materialized_df.hint("shuffle_hash")
    )

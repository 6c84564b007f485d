"""Upsert deliveries into a table that keeps one current value per natural key."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, shiftright

from saverscope.operators.frames import union_all
from saverscope.operators.series import series_window, expanding_window
from saverscope.operators.sizing import repartition_by_size

_ID_UPPER_BOUND = 1 << 63
_ID_BLOCK_BITS = 48


class Precedence(Enum):
    """SQL conditions on `new` and `old` under which the latest delivery updates an existing row."""

    ALWAYS = "true"
    # For streaming, where the result must not depend on batch order.
    NEWER_DELIVERY = """old.delivery_id IS NULL OR
                        (new.loaded_at, new.delivery_id) >= (old.loaded_at, old.delivery_id)"""
    # Preserves an existing correction that was fetched later or at the same time.
    FETCHED_LATER = "old.loaded_at IS NULL OR new.loaded_at > old.loaded_at"


def merge_deliveries(
    existing_df: DataFrame,
    deliveries_df: DataFrame,
    partition_col: str,
    key_cols: Sequence[str],
    value_col: str,
    first_ids_df: DataFrame,
    source_follows_value: bool = False,
    precedence: Precedence = Precedence.ALWAYS,
    size: int = 0,
) -> DataFrame:
    """Upsert deliveries into `existing_df`, adding `action`, `old_value` and `delivered_value`.

    Both inputs have `partition_col`, `key_cols`, `value_col`, `source`, `loaded_at` and
    `delivery_id`, and `existing_df` also has `id`. Each input is deduplicated by key, keeping the
    row with the greatest (loaded_at, delivery_id). The action is `inserted`, `updated`, `kept` if
    `precedence` favours the existing row, or `untouched` if the key has no delivery.

    An existing row keeps its id and source. A new row gets the source of its first delivery and a
    sequential id starting at its partition's `first_id` in `first_ids_df`, which is broadcast. With
    `source_follows_value`, the source comes from the delivery that supplies the value instead.

    Deliveries are aggregated map-side to one row per key, so hot keys add no cost. Existing rows
    are shuffled once, by `partition_col`, into enough tasks for `size`, the combined row count of
    both inputs. Each task's output is sorted by `key_cols`.
    """
    merge_keys = [partition_col, *key_cols]
    fields = f"loaded_at, delivery_id, {value_col}, source"
    latest_deliveries_df = deliveries_df.groupBy(*merge_keys).agg(
        expr(f"max(struct({fields})) AS new"),
        expr("min(struct(loaded_at, delivery_id, source)).source AS first_source"),
    )
    action_sql = f"""
        CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'untouched'
             WHEN {precedence.value} THEN 'updated' ELSE 'kept' END"""
    running_insert_count = expr("count_if(old IS NULL)").over(
        expanding_window(series_window([partition_col], *key_cols))
    )

    def resolve_field(field: str) -> str:
        return f"if(action IN ('inserted', 'updated'), new.{field}, old.{field}) AS {field}"

    original_source_sql = "if(old IS NULL, first_source, old.source) AS source"
    combined_df = union_all(
        [
            existing_df.selectExpr(*merge_keys, f"struct({fields}, id) AS old"),
            latest_deliveries_df,
        ]
    )
    return (
        repartition_by_size(combined_df, [partition_col], size)
        .groupBy(*merge_keys)
        .agg(
            *(expr(f"max({name}) AS {name}") for name in ("old", "new", "first_source"))
        )
        .withColumn("inserted", running_insert_count)
        .join(broadcast(first_ids_df), partition_col, "left")
        .withColumn("action", expr(action_sql))
        .selectExpr(
            "if(old IS NULL, first_id + (inserted - 1), old.id) AS id",
            *merge_keys,
            resolve_field(value_col),
            resolve_field("source") if source_follows_value else original_source_sql,
            resolve_field("loaded_at"),
            resolve_field("delivery_id"),
            "action",
            f"old.{value_col} AS old_value",
            f"new.{value_col} AS delivered_value",
        )
    )


def find_unused_id_range(existing_df: DataFrame) -> range:
    """Return the unused ids above the maximum id, or the largest gap found if too few remain."""
    id_blocks_df = existing_df.groupBy(shiftright("id", _ID_BLOCK_BITS)).agg(
        F.min("id"), F.max("id")
    )
    used_ranges = [block[1:] for block in sorted(id_blocks_df.collect())] or [(0, 0)]
    gap_starts = [-_ID_UPPER_BOUND, *(max_id + 1 for _, max_id in used_ranges)]
    gaps = list(
        map(
            range, gap_starts, [*(min_id for min_id, _ in used_ranges), _ID_UPPER_BOUND]
        )
    )
    if gaps[-1].start < _ID_UPPER_BOUND // 2:
        return gaps[-1]
    return max(gaps, key=lambda gap: gap.stop - gap.start)

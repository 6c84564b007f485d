"""A salted join that distributes hot keys across many tasks.

Adaptive query execution (AQE) also splits skewed joins, but it measures shuffle bytes rather than
output size, and skips broadcast joins and joins whose input is an aggregate or a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from saverscope.operators.frames import once_per_frame
from saverscope.session import get_shuffle_partitions

SALT_COLUMN = "_salt"

# Only the most frequent keys are salted, which bounds the data collected and broadcast. Any other
# key has under a quarter of a partition's rows and is joined without salting.
_HOT_KEYS_PER_PARTITION = 4
_SALTS_PER_PARTITION = 8


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    row_id: str,
    how: str = "inner",
    rows_per_salt: int = 1000,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of `skewed_df`.

    Key frequencies are counted first; pass `sized_by` to count them on a cheaper DataFrame with
    roughly the same keys. A key with more than `rows_per_salt` rows is spread over several salts
    by the hash of `row_id`, and its rows in `lookup_df` are replicated once per salt. Other keys
    are not replicated, and without any hot keys this is a plain join.
    """
    hot_keys_df = _find_hot_keys(
        skewed_df if sized_by is None else sized_by, tuple(on), rows_per_salt
    )
    if hot_keys_df is None:
        return skewed_df.join(lookup_df, list(on), how)

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        # A hot key can be small in bytes yet produce many output rows, so repartition explicitly
        # to keep its tasks from being coalesced or replaced by a broadcast join.
        return (
            df.join(broadcast(hot_keys_df), list(on), "left")
            .selectExpr(*df.columns, f"{salt_sql} AS {SALT_COLUMN}")
            .repartition(get_shuffle_partitions(df.sparkSession), *on, SALT_COLUMN)
        )

    left = add_salt(skewed_df, f"pmod(xxhash64({row_id}), coalesce(_salts, 1))")
    right = add_salt(lookup_df, "explode(sequence(0L, coalesce(_salts, 1) - 1))")
    return left.join(right, [*on, SALT_COLUMN], how).drop(SALT_COLUMN)


@once_per_frame
def _find_hot_keys(
    df: DataFrame, on: Sequence[str], rows_per_salt: int
) -> DataFrame | None:
    """Return the hot keys with their salt count in `_salts`, or None if there are none."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    max_salts = _SALTS_PER_PARTITION * num_partitions
    hot_keys_df = (
        df.groupBy(*on)
        .count()
        .filter(f"count > {rows_per_salt}")
        .orderBy(desc("count"))
        .limit(_HOT_KEYS_PER_PARTITION * num_partitions)
        .selectExpr(*on, f"least(ceil(count / {rows_per_salt}), {max_salts}) AS _salts")
    )
    arrow_table = hot_keys_df.toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table, hot_keys_df.schema)
        if len(arrow_table)
        else None
    )

"""Pairwise comparison within groups, tiled so that no task has to hold an entire large group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from saverscope.operators.skew import salted_join
from saverscope.session import ship_library, get_shuffle_partitions

TileComparison = Callable[[pd.DataFrame, pd.DataFrame | None], pd.DataFrame]


def compare_in_tiles(
    members: DataFrame,
    group: Sequence[str],
    member_id: str,
    compare: TileComparison,
    schema: str,
    block_size: int = 512,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply `compare` to tiles that cover each pair of members in a group exactly once.

    Each group is hashed into blocks of about `block_size` members. `compare(block, None)` handles
    pairs within one block, and `compare(block, other)` handles pairs across two blocks. Only
    members are shuffled, never pairs, and `compare` decides which results to keep.

    If `members` is expensive to compute, pass a cheaper superset as `sized_by` for the group sizes.
    """
    ship_library(members.sparkSession)
    sizing_df = members if sized_by is None else sized_by
    block_counts_df = sizing_df.groupBy(*group).agg(
        expr(f"ceil(count(*) / {block_size}) AS _blocks")
    )
    tile_keys = [*group, "_first_block", "_second_block"]
    tiled_df = (
        salted_join(members, block_counts_df, group, member_id, sized_by=sized_by)
        .selectExpr(
            *members.columns,
            f"pmod(hash({member_id}), _blocks) AS _block",
            "explode(sequence(0L, _blocks - 1)) AS _other_block",
        )
        .withColumn("_first_block", least("_block", "_other_block"))
        .withColumn("_second_block", greatest("_block", "_other_block"))
    )

    def compare_tile(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        first_block, second_block = key[-2:]
        if first_block == second_block:
            return compare(pdf, None)
        in_first_block = pdf["_block"] == first_block
        if in_first_block.all() or not in_first_block.any():
            return pd.DataFrame()
        return compare(pdf[in_first_block], pdf[~in_first_block])

    # Tiles are small in bytes but compute-heavy, so the partitions must not be coalesced.
    repartitioned_df = tiled_df.repartition(
        get_shuffle_partitions(members.sparkSession), *tile_keys
    )
    return repartitioned_df.groupBy(*tile_keys).applyInPandas(compare_tile, schema)

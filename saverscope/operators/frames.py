"""Small helpers for combining and reducing DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from functools import reduce, wraps
from threading import Lock
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

T = TypeVar("T")


def once_per_frame(function: Callable[..., T]) -> Callable[..., T]:
    """Remember what a function found by running a job on a frame, while that frame lives."""
    known: WeakKeyDictionary[DataFrame, tuple[Lock, dict]] = WeakKeyDictionary()

    @wraps(function)
    def remembering(rows: DataFrame, *arguments: Hashable) -> T:
        lock, results = known.setdefault(rows, (Lock(), {}))
        with lock:
            if arguments not in results:
                results[arguments] = function(rows, *arguments)
            return results[arguments]

    return remembering


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column that a frame lacks is null in its rows."""
    return reduce(
        lambda top, bottom: top.unionByName(bottom, allowMissingColumns=True), frames
    )


def scalar_aggregate(rows: DataFrame, aggregate: str) -> Column:
    """An aggregate over all of `rows`, as a scalar subquery for use in any other frame."""
    return rows.selectExpr(aggregate).scalar()


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The whole row that comes last in `order`, for each key.

    This is an aggregate rather than a ranked window, so each task reduces a hot key to one row
    before the shuffle. Without keys it gives the last row of all, and none for an empty input.
    """
    others = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(
        expr(f"max(struct({', '.join([*order, *others])})) AS last")
    )
    return (latest if keys else latest.filter("last IS NOT NULL")).select(
        *keys, "last.*"
    )

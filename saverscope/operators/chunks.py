"""Window computations on series that are too large for a single task.

Partitioning a window by key sends a hot key to a single task. This module samples the data to find
long series and the boundaries that split them into chunks of similar size. Each chunk is windowed
independently and then corrected using neighbouring chunks: either their aggregates (`carry`) or
their last few rows (`look_back`). Short series are not split and need no correction, so the data
exchanged is bounded by the number of boundaries. Boundaries affect task balance, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    desc,
    monotonically_increasing_id,
    row_number,
)

from saverscope.operators.frames import latest_per_key, union_all
from saverscope.operators.series import (
    preceding_window,
    series_window,
    expanding_window,
)
from saverscope.session import get_shuffle_partitions

CHUNK_COLUMN = "_chunk"
# ID of a series that is split into chunks; null for all other series.
_BOUNDARY_SERIES_COLUMN = "_cut_series"

# Caps the size of the collected sample and of every table broadcast in this module.
MAX_CHUNK_BOUNDARIES = 100_000
_SAMPLES_PER_PARTITION = 16
# A series or position with fewer samples than this is far smaller than a partition.
_MIN_SAMPLES = 3


@dataclass(frozen=True)
class SeriesChunker:
    """Splits the series identified by `keys` into chunks by ranges of `order`."""

    keys: Sequence[str]
    order: Sequence[str]
    # One row per long series, with its sorted chunk boundaries in `_cuts`.
    cuts: DataFrame
    most_cuts: int
    # Whether many rows of a series share one sort position, e.g. a heavily duplicated row.
    is_crowded: bool

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sample_size: int | None = None,
    ) -> SeriesChunker:
        """Choose chunk boundaries from about `sample_size` rows (default: a few per partition).

        `df` is scanned twice and only needs to approximate the data that will be chunked, so pass
        it before any expensive transformation. The boundaries are collected eagerly so that
        retried tasks cannot see different ones.
        """
        spark = df.sparkSession
        sample_size = min(
            sample_size or _SAMPLES_PER_PARTITION * get_shuffle_partitions(spark),
            MAX_CHUNK_BOUNDARIES // 2,
        )
        long_series_df = (
            df.sample(fraction=min(1.0, sample_size / max(df.count(), 1)), seed=0)
            .selectExpr(
                f"{_struct_sql(keys)} AS _series", f"{_struct_sql(order)} AS _position"
            )
            .limit(MAX_CHUNK_BOUNDARIES)
            .groupBy("_series")
            .agg(
                F.expr("count(*) AS _samples"),
                F.expr("sort_array(collect_list(_position)) AS _cuts"),
            )
            .filter(f"_samples >= {_MIN_SAMPLES}")
            .withColumn(_BOUNDARY_SERIES_COLUMN, monotonically_increasing_id())
        )
        arrow_table = long_series_df.toArrow()
        boundaries = arrow_table["_cuts"].to_pylist()
        return cls(
            keys,
            order,
            cuts=spark.createDataFrame(arrow_table, long_series_df.schema),
            most_cuts=max(map(len, boundaries), default=0),
            is_crowded=any(
                a == b
                for positions in boundaries
                for a, b in zip(positions, positions[_MIN_SAMPLES - 1 :])
            ),
        )

    @property
    def window(self) -> WindowSpec:
        """The ordered window partitioned by series and chunk."""
        return series_window(
            [*self.keys, CHUNK_COLUMN, _BOUNDARY_SERIES_COLUMN], *self.order
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `CHUNK_COLUMN`: the number of boundaries in the row's series at or before the row.

        The binary search is unrolled so that it stays within Spark's generated code.
        """
        search_df = df.selectExpr(
            "*",
            f"{_struct_sql(self.keys)} AS _series",
            f"{_struct_sql(self.order)} AS _position",
            f"0 AS {CHUNK_COLUMN}",
        ).join(broadcast(self.cuts), "_series", "left")
        for bit in reversed(range(self.most_cuts.bit_length())):
            step = f"if(get(_cuts, {CHUNK_COLUMN} + {(1 << bit) - 1}) <= _position, {1 << bit}, 0)"
            search_df = search_df.withColumn(
                CHUNK_COLUMN, F.expr(f"{CHUNK_COLUMN} + {step}")
            )
        # The optimizer traces a join key back through projections, doubling the expression at
        # every search step. A generator acts as an optimization barrier and prevents this.
        chunk_sql = f"explode(array({CHUNK_COLUMN})) AS {CHUNK_COLUMN}"
        return search_df.selectExpr(*df.columns, _BOUNDARY_SERIES_COLUMN, chunk_sql)

    def one_per_position(
        self, df: DataFrame, tie_break: Sequence[str] = ()
    ) -> DataFrame:
        """Assign chunks and deduplicate on `keys` and `order`, keeping the last row by `tie_break`.

        This normally shares its shuffle and sort with downstream windows. Rows at the same sort
        position cannot be split across chunks, so heavily duplicated data is deduplicated first,
        with map-side aggregation and a separate shuffle.
        """
        if self.is_crowded:
            return self.assign(latest_per_key(df, [*self.keys, *self.order], tie_break))
        position = _struct_sql(self.order)
        next_position = F.expr(f"lead({position})").over(
            self.window.orderBy(*self.order, *tie_break)
        )
        with_next_df = self.assign(df).withColumn("_following", next_position)
        return with_next_df.filter(f"NOT _following <=> {position}").drop("_following")

    def carry(
        self,
        df: DataFrame,
        aggregates: Mapping[str, str],
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Add columns derived from other chunks of the same series. Requires assigned chunks.

        `aggregates` maps names to per-chunk SQL aggregates. `build_columns` derives the new columns
        from those, given a window over the series' chunks. They are null for unsplit series.
        """
        chunk_keys = [_BOUNDARY_SERIES_COLUMN, CHUNK_COLUMN]
        chunk_aggregates_df = (
            df.filter(f"{_BOUNDARY_SERIES_COLUMN} IS NOT NULL")
            .groupBy(*chunk_keys)
            .agg(
                *(
                    F.expr(f"{aggregate} AS {name}")
                    for name, aggregate in aggregates.items()
                )
            )
        )
        columns = build_columns(series_window([_BOUNDARY_SERIES_COLUMN], CHUNK_COLUMN))
        carry_df = chunk_aggregates_df.withColumns(dict(columns)).select(
            *chunk_keys, *columns
        )
        return df.join(broadcast(carry_df), chunk_keys, "left")

    def with_running_extremes(
        self,
        df: DataFrame,
        greatest: Mapping[str, str],
        least: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add running maxima and minima of SQL expressions. Requires assigned chunks."""
        agg_functions = {
            **dict.fromkeys(greatest, "max"),
            **dict.fromkeys(least or {}, "min"),
        }
        aggregates = {
            name: f"{agg_functions[name]}({expr})"
            for name, expr in {**greatest, **(least or {})}.items()
        }
        with_carry_df = self.carry(
            df,
            aggregates,
            lambda chunks_window: {
                name: F.expr(f"{function}({name})").over(
                    preceding_window(chunks_window)
                )
                for name, function in agg_functions.items()
            },
        )
        combiners = {"max": F.greatest, "min": F.least}
        running_window = expanding_window(self.window)
        return with_carry_df.withColumns(
            {
                name: combiners[agg_functions[name]](
                    name, F.expr(aggregate).over(running_window)
                )
                for name, aggregate in aggregates.items()
            }
        )

    def look_back(
        self,
        df: DataFrame,
        depth: int,
        compute: Callable[[DataFrame, WindowSpec], DataFrame],
    ) -> DataFrame:
        """Apply a window computation that reads at most `depth` rows back. Requires assigned chunks.

        Each chunk is padded with the preceding `depth` rows, which may span several short chunks.
        These overlap rows are dropped afterwards, so `compute` must preserve its input columns.
        """
        chunk_keys = [*self.keys, CHUNK_COLUMN]
        fields = [
            *self.order,
            *(c for c in df.columns if c not in (*chunk_keys, *self.order)),
        ]
        newest_first = Window.partitionBy(*chunk_keys).orderBy(*map(desc, self.order))
        preceding_chunks = series_window(self.keys, CHUNK_COLUMN).rowsBetween(
            -depth, -1
        )
        overlap_df = (
            df.filter(f"{_BOUNDARY_SERIES_COLUMN} IS NOT NULL")
            .withColumn("_age", row_number().over(newest_first))
            .filter(f"_age <= {depth}")
            .groupBy(*chunk_keys)
            .agg(F.expr(f"sort_array(collect_list({_struct_sql(fields)})) AS _tail"))
            .withColumn("_tails", collect_list("_tail").over(preceding_chunks))
            .selectExpr(
                *chunk_keys,
                f"inline(slice(reverse(flatten(_tails)), 1, {depth}))",
                "true AS _borrowed",
            )
        )
        result_df = compute(union_all([df, overlap_df]), self.window)
        return result_df.filter("_borrowed IS NULL").drop("_borrowed")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: tuple[str, str],
    right_order: tuple[str, str],
    sample_size: int | None = None,
) -> DataFrame:
    """Left-join each row to the latest right row with the same key at or before its time.

    Each order is a (time, id) pair of columns; ties on the right are broken by the greatest id.
    Apart from `keys`, the two sides must not share column names. Both sides are unioned into one
    timeline and the right row is forward-filled as a struct, which avoids a many-to-many join.
    """
    right = right.dropna(subset=[*keys, right_order[0]])
    right_cols = [
        *right_order,
        *(c for c in right.columns if c not in (*keys, *right_order)),
    ]

    def to_events(
        df: DataFrame, order: tuple[str, str], is_left: bool, *columns: str
    ) -> DataFrame:
        time_col, id_col = order
        order_exprs = f"{time_col} AS _time", f"{is_left} AS _left", f"{id_col} AS _id"
        return df.selectExpr(*columns, *order_exprs)

    left_events = to_events(left, left_order, True, "*")
    right_events = to_events(
        right, right_order, False, *keys, f"{_struct_sql(right_cols)} AS _match"
    )
    event_order = ["_time", "_left", "_id"]
    chunker = SeriesChunker.sample(
        union_all([left_events, right_events]), keys, event_order, sample_size
    )
    timeline_df = union_all(
        [left_events, right_events.distinct() if chunker.is_crowded else right_events]
    )
    return (
        chunker.with_running_extremes(
            chunker.assign(timeline_df), {"_latest": "_match"}
        )
        .filter("_left")
        .select(*left.columns, "_latest.*")
    )


def _struct_sql(columns: Sequence[str]) -> str:
    return f"struct({', '.join(columns)})"

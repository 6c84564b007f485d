"""Range lookups using binary search over sorted arrays.

A series has at most one row per date, so each subject's series fit in a single row as sorted
arrays. Each request joins to that row and binary-searches it for both range bounds. The cost then
scales with the number of rows returned, and the output, which is far larger than either input, is
never sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from saverscope.functions.parsing import let_sql

_BINARY_SEARCH_STEPS_SQL = (
    f"array({', '.join(str(1 << bit) for bit in reversed(range(30)))})"
)


def collect_series_arrays(
    df: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Collect a `series` array per key, sorted by `base_currency`, with `rows` sorted by period."""
    value_cols = [
        name for name in df.columns if name not in (*keys, "base_currency", period_col)
    ]
    sorted_rows_sql = f"sort_array(collect_list(struct({', '.join([period_col, *value_cols])}))) AS rows"
    if "base_currency" not in df.columns:
        single_series_sql = (
            f"array(struct(string(NULL) AS base_currency, {sorted_rows_sql})) AS series"
        )
        return df.groupBy(*keys).agg(expr(single_series_sql))
    return (
        df.groupBy(*keys, "base_currency")
        .agg(expr(sorted_rows_sql))
        .groupBy(*keys)
        .agg(expr("sort_array(collect_list(struct(base_currency, rows))) AS series"))
    )


def build_result_count_sql(period_col: str) -> str:
    """Build SQL that counts the rows in `series` matching a request, before any row limit."""
    return f"aggregate({_spans(period_col)}, 0L, (total, span) -> total + span.length)"


def explode_result_rows(
    joined: DataFrame, period_col: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode each request's first `row_limit` matching rows from `series`, numbered by `row_no`."""
    offset_sql = (
        "aggregate(slice(spans, 1, place), 0, (total, other) -> total + other.length)"
    )
    length_sql = f"greatest(least(span.length, int(row_limit) - {offset_sql}), 0)"
    slices_sql = let_sql(
        "spans",
        _spans(period_col),
        f"""transform(spans, (span, place) -> named_struct(
                'base_currency', series[place].base_currency,
                'earlier', {offset_sql},
                'rows', slice(series[place].rows, span.skipped + 1, {length_sql})))""",
    )
    return (
        joined.selectExpr(*passthrough_cols, f"inline({slices_sql})")
        .selectExpr(
            *passthrough_cols,
            "base_currency",
            "earlier",
            "posexplode(rows) AS (place, row)",
        )
        .selectExpr(
            *passthrough_cols, "base_currency", "earlier + place + 1 AS row_no", "row.*"
        )
    )


def _spans(period_col: str) -> str:
    """Build SQL for the offset (`skipped`) and `length` of the requested range in each series."""

    def build_binary_search_sql(comparison: str) -> str:
        predicate = f"get(one.rows, found + step - 1).{period_col} {comparison}"
        return f"aggregate({_BINARY_SEARCH_STEPS_SQL}, 0, (found, step) -> found + if({predicate}, step, 0))"

    end_sql = f"if(range_end IS NULL, array_size(one.rows), {build_binary_search_sql('<= range_end')})"
    length_sql = f"if(base != one.base_currency, 0, {end_sql} - skipped)"
    span_sql = let_sql(
        "skipped",
        build_binary_search_sql("< range_start"),
        f"struct(skipped, {length_sql} AS length)",
    )
    return f"transform(series, one -> {span_sql})"

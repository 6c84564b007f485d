"""Assign shingle sets to cells (candidate buckets) so that any two similar sets share a cell.

Every filter here is a necessary condition for similarity, so pruning causes no false negatives.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lag,
    last,
    when,
)

from saverscope.llm.joins import materialize_lookup_table
from saverscope.llm.shingles import min_prefix_overlap_sql, overlap_upper_bound_sql
from saverscope.operators.series import expanding_window
from saverscope.session import materialize

# Larger cells skip the sketch filter: their sets are all kept instead of collected and compared.
_MAX_FILTERED_CELL_SIZE = 64


def assign_cells(
    prefixes: DataFrame, sketches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the `set_id` and `cells` of every set that may have a match.

    Sets that share a prefix shingle are assigned to a cell, and those whose sketch rules out every
    other member are removed from it. Each cell is then merged into the `home` cell of a remaining
    member, so that a cluster of near-duplicates ends up in roughly one cell.
    """
    candidates = materialize(_find_candidate_sets(prefixes, threshold), "cells")
    cell_stats = (
        candidates.withColumn("cell", explode("cells"))
        .groupBy("cell")
        .agg(F.min("home").alias("first_home"), count("*").alias("members"))
        .filter("members > 1")
    )
    cell_members = (
        candidates.join(sketches.dropDuplicates(["set_id"]), "set_id")
        .withColumn("cell", explode("cells"))
        .join(materialize_lookup_table(cell_stats, "occupancy"), "cell")
    )
    return (
        _filter_by_sketch(cell_members, threshold)
        .groupBy("set_id")
        .agg(collect_set("cell").alias("cells"))
    )


def _find_candidate_sets(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `cells` and `home` (the most frequent cell) for each set with enough prefix overlap.

    The sets containing a shingle are sorted by size and split wherever the size gap is too large
    for a match. Each resulting run is a cell, identified by the id of its first set.
    """
    # Common shingles already have a cell, so salt them to spread their rows and avoid skew.
    salted = prefixes.withColumn(
        "shingle", expr("nvl2(cell, shingle ^ set_id, shingle)")
    )
    shingle_window = Window.partitionBy("shingle")
    size_window = shingle_window.orderBy("size", "set_id")
    numerator, denominator = threshold.as_integer_ratio()
    continues_run = (
        lag("size").over(size_window) * denominator >= col("size") * numerator
    )

    def drop_singletons(df: DataFrame, window: WindowSpec) -> DataFrame:
        has_multiple_sets = F.min("set_id").over(window) < F.max("set_id").over(window)
        return df.withColumn("has_company", has_multiple_sets).filter(
            "cell IS NOT NULL OR has_company"
        )

    runs = (
        drop_singletons(salted, shingle_window)
        .withColumn("starts_run", when(continues_run, None).otherwise(col("set_id")))
        .withColumn(
            "run",
            last("starts_run", ignorenulls=True).over(expanding_window(size_window)),
        )
    )
    return (
        drop_singletons(runs, Window.partitionBy("shingle", "run"))
        .groupBy("set_id", "size")
        .agg(
            expr("collect_set(coalesce(cell, run)) AS cells"),
            expr("mode(coalesce(cell, run), true) AS home"),
            expr("count(*) AS shared"),
        )
        .filter(f"shared >= {min_prefix_overlap_sql('size', threshold)}")
    )


def _filter_by_sketch(cell_members: DataFrame, threshold: Fraction) -> DataFrame:
    numerator, denominator = threshold.as_integer_ratio()
    max_overlap_sql = f"if(a.size >= b.size, {overlap_upper_bound_sql('a', 'b')}, {overlap_upper_bound_sql('b', 'a')})"
    may_match_sql = f"a.set_id != b.set_id AND {max_overlap_sql} * {numerator + denominator} >= (a.size + b.size) * {numerator}"
    retained_sets_sql = (
        f"filter(sets, a -> is_large OR exists(sets, b -> {may_match_sql}))"
    )
    return (
        cell_members.withColumn("is_large", col("members") > _MAX_FILTERED_CELL_SIZE)
        .groupBy(
            "is_large", expr("if(is_large, set_id, cell) AS gathering"), "first_home"
        )
        .agg(expr("collect_list(struct(set_id, size, sketch, home)) AS sets"))
        .selectExpr("*", f"explode(array({retained_sets_sql})) AS staying")
        .withColumn("cell", expr("if(is_large, first_home, array_min(staying.home))"))
        .selectExpr("cell", "explode(staying.set_id) AS set_id")
    )

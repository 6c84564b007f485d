"""Mixing sources to target weights, by repeating and thinning their documents.

Tokens are summed per source, the weights become token targets, and a target over its source's
size is the rate at which that source's documents are repeated. Only built-in functions run, and
only one row per source and task is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from saverscope.llm.columns import index_range, quoted, text_or_empty, word_count
from saverscope.llm.joins import materialize_lookup_table
from saverscope.operators.chunks import SeriesChunker
from saverscope.operators.series import preceding_window
from saverscope.session import materialize

_PLAN_COLUMNS = ("size", "source_size", "target", "rate", "n_copies")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    budget: float = 1.0,
    max_epochs: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add to each document its `size`, `source_size`, `target`, `rate` and `n_copies` in the mix.

    The sources share `budget` times the size of the corpus by their `weights`, a mapping or rows
    of (`source`, `weight`). No target exceeds `max_epochs` times its source's size: the excess is
    shared again among the others. A document gets floor(rate) copies, and one more with the
    probability of the fraction, drawn from a hash of `seed`, its id and its text. The mix is
    therefore the same in every run and under any partitioning.

    `size` defaults to the number of words, 0 for a null or empty text. Null is a source like any
    other. A source without a positive weight or without any size gets no copies. Repeated rows
    each count and draw alike. Added columns replace those of the same name.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative and max_epochs must be positive")
    if isinstance(weights, Mapping):
        listed = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            listed, "source string, weight double"
        )
    tokens = word_count(text_or_empty()) if size is None else coalesce(size, lit(0))
    sized = docs.withColumn("size", tokens.cast("long"))
    rates = _compute_sampling_rates(sized, weights, budget, max_epochs)

    rate = col("rates.rate")
    draw = (
        shiftrightunsigned(xxhash64(lit(seed), "docs.doc_id", "docs.text"), 11)
        / 2.0**53
    )
    copies = floor(rate) + (draw < rate - floor(rate)).cast("int")
    return (
        sized.drop(*_PLAN_COLUMNS[1:])
        .alias("docs")
        .join(rates.alias("rates"), expr("docs.source <=> rates.source"))
        .select(
            "docs.*",
            "source_size",
            "target",
            "rate",
            copies.cast("int").alias("n_copies"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    budget: float = 1.0,
    max_epochs: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: each row, with its columns as they were, as often as `plan_mix` decides."""
    tokens = word_count(text_or_empty()) if size is None else size
    row = struct(*map(quoted, docs.columns))
    packed = docs.select(
        "doc_id", "text", "source", tokens.alias("size"), row.alias("row")
    )
    planned = plan_mix(packed, weights, budget, max_epochs, col("size"), seed)
    return explode_copies(planned).select("row.*")


def explode_copies(planned: DataFrame) -> DataFrame:
    """Each row of `plan_mix` `n_copies` times, with the number of the `copy` from 0."""
    return planned.withColumn("copy", explode(index_range(col("n_copies"))))


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Deal the weights in `cycle` to the sources in turn, in code point order with null last."""
    distinct = docs.select("source").distinct()
    sources = materialize(
        distinct.selectExpr("0 AS list", "isnull(source) AS last", "*"), "mix"
    )
    chunks = SeriesChunker.sample(sources, ["list"], ["last", "source"])
    counted = chunks.carry(
        chunks.assign(sources),
        {"sources": "count(*)"},
        lambda earlier: {"earlier": F.sum("sources").over(preceding_window(earlier))},
    )
    place = coalesce("earlier", lit(0)) + row_number().over(chunks.window) - 1
    weight = lit([float(weight) for weight in cycle])[(place % len(cycle)).cast("int")]
    return counted.select("source", weight.alias("weight"))


def _compute_sampling_rates(
    sized: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    totals = (
        sized.selectExpr("source", "size", "0D AS weight")
        .unionByName(
            weights.selectExpr("source", "0L AS size", "double(weight) AS weight")
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            expr("greatest(sum(weight), 0D) AS weight"),
        )
    )
    sources = materialize(
        totals.withColumn("cap", col("source_size") * float(max_epochs)), "mix"
    )
    target = least("cap", col("weight") * _tokens_per_weight(sources, budget))
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    rates = sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )
    return materialize_lookup_table(rates, "mix-rates", "octet_length(source)")


def _tokens_per_weight(sources: DataFrame, budget: float) -> float:
    """What one unit of weight gets once the excess of every capped source is shared out.

    Each pass caps the sources that the last share filled, and shares the rest of the budget anew.
    """
    share = 0.0
    while True:
        is_open = col("cap") > col("weight") * share
        total, capped, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_open, 0.0).otherwise(col("cap"))),
            # Summed exactly, so that the share does not depend on the order of the rows.
            F.sum(when(is_open, col("weight").cast("decimal(38,18)"))),
        ).first()
        if not open_weight:
            return share
        raised = (budget * total - capped) / float(open_weight)
        if raised <= share * (1 + 1e-12):
            return share
        share = raised

"""Exact self-join of documents on the Jaccard similarity of their word n-gram sets.

1. A statistics pass computes set sizes and counts common shingles, which defines the global shingle
   order. Identical texts are then deduplicated into one row with a copy count.
2. Similar texts have similar sizes and share prefix shingles. Texts that share such a shingle are
   assigned to the same cell; see `cells`. Most texts have too little overlap and are pruned.
3. Each cell is split into size-bounded blocks, and each pair of blocks is joined with a prefix
   tree. A task emits each text's link count and local component, never the individual pairs.
4. The local components are merged into global connected components.

Shingles are compared by their 64-bit hashes. The cost is linear in corpus size, except that counting
links among m distinct near-duplicates of one text takes m * m comparisons, spread across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from saverscope.llm import shingles
from saverscope.llm.batches import map_text_batches, encode_text_as_bytes
from saverscope.llm.cells import assign_cells
from saverscope.llm.columns import quoted, text_hash, text_or_empty
from saverscope.llm.hashing import HashLookup, distinct
from saverscope.llm.joins import broadcast_if_small, materialize_lookup_table
from saverscope.llm.prefix_tree import find_similar_sets
from saverscope.llm.shingles import ShingleOrder
from saverscope.operators.components import connected_components
from saverscope.operators.frames import scalar_aggregate
from saverscope.session import materialize, get_shuffle_partitions

# Caps the broadcast shingle order. Other shingles rank as rare, which does not affect results.
MAX_COMMON_SHINGLES = 1 << 19
BLOCK_BYTES = 4 << 20
_TEXTS_PER_BLOCK = 1024

_NODE_TYPE = "struct<no_id: boolean, doc_id: long, text_key: binary>"


def jaccard_components(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row.

    A text's shingle set is its distinct word n-grams, with A-Z lowercased; a text with fewer than
    `n` words forms a single shingle. Two rows are linked when their Jaccard similarity is at least
    `threshold`. `component_id` is the smallest id in the row's connected component.

    Null, empty and blank texts have empty sets and no links. Duplicate rows count as ordinary
    copies. `component_id` is null only if every id in the component is null. Only `doc_id` and
    `text` are read. `block_bytes` controls task size and does not affect results.
    """
    doc_stats, linked_texts = _similarity_join(docs, n, threshold, block_bytes)
    return doc_stats.join(
        materialize_lookup_table(linked_texts, "linked-texts"), "text_key", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(root IS NULL, doc_id, root.doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Keep one row per component of `jaccard_components`, with its columns unchanged.

    The row with the smallest id is kept, with ties broken by content hash. Rows without words
    belong to no component and are all kept.
    """
    _, linked_texts = _similarity_join(docs, n, threshold, block_bytes)
    dedup_lookup = linked_texts.selectExpr(
        "text_key", "node = root AS leads", "node.doc_id AS keeper", "tied"
    )
    flagged_docs = docs.select(
        "doc_id",
        text_hash().alias("text_key"),
        struct(*map(quoted, docs.columns)).alias("row"),
    ).join(materialize_lookup_table(dedup_lookup, "verdicts"), "text_key", "left")
    untied_docs = flagged_docs.filter(
        "leads IS NULL OR (leads AND doc_id <=> keeper AND NOT tied)"
    )
    tiebreak_window = Window.partitionBy("text_key").orderBy(xxhash64(to_json("row")))
    row_number = F.row_number().over(tiebreak_window)
    tied_docs = flagged_docs.filter("leads AND doc_id <=> keeper AND tied").withColumn(
        "place", row_number
    )
    return untied_docs.select("row.*").union(
        tied_docs.filter("place = 1").select("row.*")
    )


def _similarity_join(
    docs: DataFrame, n: int, threshold: float, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and set size, and each linked text's `node`, `root` and `n_links`."""
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be positive, and threshold above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    keyed_docs = docs.select(
        col("doc_id").cast("long"),
        "text",
        text_hash().alias("text_key"),
        octet_length(text_or_empty()).cast("long").alias("text_bytes"),
    ).withColumn("set_id", xxhash64("text_key"))
    shingle_stats = map_text_batches(
        keyed_docs, partial(shingles.take_census, n=n), shingles.SHINGLE_STATS_SCHEMA
    )
    shingle_stats = materialize(shingle_stats, "census")
    doc_stats = shingle_stats.filter("text_key IS NOT NULL")
    unique_texts = materialize(_deduplicate_texts(doc_stats), "texts")
    order_broadcast = docs.sparkSession.sparkContext.broadcast(
        ShingleOrder(_find_common_shingles(shingle_stats))
    )

    prefixes = map_text_batches(
        keyed_docs.select("set_id", "text"),
        lambda batch: shingles.emit_prefix_shingles(
            batch, n, exact_threshold, order_broadcast.value
        ),
        shingles.PREFIX_SCHEMA,
    )
    cells = assign_cells(
        prefixes,
        doc_stats.selectExpr("xxhash64(text_key) AS set_id", "sketch"),
        exact_threshold,
    )
    candidates = unique_texts.withColumn("set_id", xxhash64("text_key")).join(
        cells, "set_id"
    )
    tiles = _build_tiles(keyed_docs.select("text_key", "text"), candidates, block_bytes)
    edges = tiles.groupBy("cell", "low", "high").applyInArrow(
        lambda tile: _join_tile(tile, n, exact_threshold, order_broadcast.value),
        f"node {_NODE_TYPE}, other {_NODE_TYPE}, partners long",
    )
    edges = materialize(edges, "links")

    roots = connected_components(edges.select("node", "other"))
    exact_duplicates = unique_texts.filter("copies > 1").selectExpr(
        "node", "copies - 1 AS partners", "tied"
    )
    linked_texts = (
        exact_duplicates.unionByName(edges.drop("other"), allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            expr("coalesce(min(root), node) AS root"),
            expr("sum(partners) AS n_links"),
            expr("coalesce(any(tied), false) AS tied"),
        )
    )
    return doc_stats, linked_texts.withColumn("text_key", col("node.text_key"))


def _deduplicate_texts(doc_stats: DataFrame) -> DataFrame:
    """Deduplicate non-blank texts. `node` sorts by smallest id; `tied` flags repeated or null ids."""
    return (
        doc_stats.filter("n_shingles > 0")
        .groupBy("text_key", "text_bytes")
        .agg(
            expr("min(doc_id) AS doc_id"),
            expr("count(*) AS copies"),
            expr("count(DISTINCT doc_id) < count(*) AS tied"),
        )
        .withColumn("node", expr("struct(doc_id IS NULL AS no_id, doc_id, text_key)"))
        .drop("doc_id")
    )


def _find_common_shingles(shingle_stats: DataFrame) -> pa.Table:
    """Collect shingles above 1 / `MAX_COMMON_SHINGLES` of the total count, which bounds their number."""
    counts = shingle_stats.filter("shingle IS NOT NULL")
    return (
        counts.groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.min("cell").alias("cell"))
        .filter(
            col("holders")
            > scalar_aggregate(counts, f"sum(holders) div {MAX_COMMON_SHINGLES}")
        )
        .toArrow()
    )


def _build_tiles(
    texts: DataFrame, candidates: DataFrame, block_bytes: int
) -> DataFrame:
    """Replicate each candidate's text to every block pair (`low`, `high`) that includes its block."""
    projected = candidates.select("text_key", "text_bytes", "node", "copies", "cells")
    materialized_candidates = materialize(projected, "candidates")
    block_fraction = greatest(
        col("text_bytes") / block_bytes, lit(1 / _TEXTS_PER_BLOCK)
    )
    block_counts = (
        materialized_candidates.withColumn("cell", explode("cells"))
        .groupBy("cell")
        .agg(ceil(F.sum(block_fraction)).alias("blocks"), count("*").alias("members"))
        .filter("members > 1")
        .selectExpr("cell", "least(blocks, members) AS blocks")
    )
    return (
        encode_text_as_bytes(texts)
        .join(
            broadcast_if_small(materialized_candidates, "8 * size(cells)"), "text_key"
        )
        .dropDuplicates(["text_key"])
        .withColumn("cell", explode("cells"))
        .join(materialize_lookup_table(block_counts, "blocks"), "cell")
        .withColumn("block", expr("pmod(xxhash64(text_key, cell), blocks)"))
        .withColumn("partner", expr("explode(sequence(0L, blocks - 1))"))
        .selectExpr(
            "cell",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "block",
            "node",
            "copies",
            "filter(cells, other -> other < cell) AS earlier_cells",
            "text",
        )
        # Fix the partition count: near-duplicates compress well, so shuffle size understates the work.
        .repartition(get_shuffle_partitions(texts.sparkSession), "cell", "low", "high")
    )


def _join_tile(
    tile: pa.Table, n: int, threshold: Fraction, order: ShingleOrder
) -> pa.Table:
    """Return each linked text in a tile, its local root and the total copy count of its matches."""
    nodes = tile["node"].to_pylist()
    sort_keys = [
        (node["no_id"], node["doc_id"] or 0, node["text_key"]) for node in nodes
    ]
    tile = tile.take(sorted(range(len(nodes)), key=sort_keys.__getitem__))
    copies = tile["copies"].to_numpy()
    earlier_cells = tile["earlier_cells"].to_pylist()
    cell_masks: dict[int, np.ndarray] = {}
    for row_index, cells in enumerate(earlier_cells):
        for cell in cells:
            cell_masks.setdefault(cell, np.zeros(len(nodes), bool))[row_index] = True

    link_counts = np.zeros(len(nodes), np.int64)
    component_ids = np.arange(len(nodes))
    for row_index, matches in _iter_similar_rows(tile, n, threshold, order):
        # A pair that shares several cells is counted only in the first.
        new_matches = matches
        for cell in earlier_cells[row_index]:
            new_matches = new_matches[~cell_masks[cell][new_matches]]
        link_counts[row_index] += copies[new_matches].sum()
        link_counts[new_matches] += copies[row_index]
        ids_to_merge = component_ids[np.append(matches, row_index)]
        if ids_to_merge.min() < ids_to_merge.max():
            component_ids[np.isin(component_ids, ids_to_merge, kind="table")] = (
                ids_to_merge.min()
            )
    linked_indices = np.flatnonzero(
        (link_counts > 0) | (component_ids != np.arange(len(nodes)))
    )
    node = tile["node"]
    columns = (
        node.take(linked_indices),
        node.take(component_ids[linked_indices]),
        link_counts[linked_indices],
    )
    return pa.table(list(columns), names=["node", "other", "partners"])


def _iter_similar_rows(
    tile: pa.Table, n: int, threshold: Fraction, order: ShingleOrder
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield rows of the low block with their matches in the high block, emitting each pair once."""
    shingle_sets = shingles.build_shingle_sets(tile["text"].to_pylist(), n)
    all_shingles = np.sort(np.concatenate(shingle_sets))
    shared_shingles = distinct(all_shingles[1:][all_shingles[1:] == all_shingles[:-1]])
    lookup = HashLookup(shared_shingles)
    ranks = np.argsort(order.arrange(shared_shingles))
    paths = [
        np.sort(ranks[lookup.find(shingle_set)[1]]) for shingle_set in shingle_sets
    ]
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])

    block_ids = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    join_sides = np.flatnonzero(block_ids == low), np.flatnonzero(block_ids == high)
    for row_index, matches in find_similar_sets(paths, sizes, *join_sides, threshold):
        yield row_index, matches[matches > row_index] if low == high else matches

"""Approximate nearest-neighbour search over currency returns using locality-sensitive hashing.

Cross-polytope LSH assigns each return vector to the bucket of its closest random direction (Andoni
et al., "Practical and Optimal LSH for Angular Distance", 2015) and needs fewer hash tables than
hyperplane LSH. Exact similarities are computed only within buckets, which avoids an all-pairs
comparison. Large buckets are split into tiles, never sampled or truncated.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, pandas_udf, posexplode, row_number

from saverscope.operators.skew import salted_join
from saverscope.operators.tiles import compare_in_tiles
from saverscope.plans.insights.peers import return_histories, build_return_matrices
from saverscope.session import materialize, ship_library

BITS_SETTING = "spark.saverscope.neighbours.bits"
DEFAULT_BITS = 3

_CURRENCIES_PER_BLOCK = 1024
_SIMULATED_PAIRS = 4000
_PROJECTIONS_PER_STEP = 1 << 22


def approx_similar_currencies(
    fx: DataFrame,
    top_k: int = 5,
    min_similarity: float = 0.7,
    bits: int = DEFAULT_BITS,
    tables: int | None = None,
) -> DataFrame:
    """Find each currency's `top_k` neighbours by cosine similarity of monthly returns against USD.

    Missing months count as zero returns, and ties are broken by ascending currency code. Two
    currencies are compared if they share one of `2 ** bits` buckets in any of `tables` hash tables,
    which defaults to `estimate_num_hash_tables(bits, min_similarity)`. Whether a pair collides is
    independent of all other currencies. For best performance, choose `bits` so that a bucket holds
    a few hundred currencies.
    """
    if bits < 1:
        raise ValueError("bits must be positive")
    nonzero_histories = return_histories(fx).where(
        "exists(returns, change -> change != 0)"
    )
    histories = materialize(
        nonzero_histories.withColumn(
            "fingerprint", expr("sha2(to_json(struct(months, returns)), 256)")
        ),
        "return-histories",
    )
    # Among currencies with identical histories, only the first `top_k + 1` by code can be returned
    # as neighbours. The rest skip the search and reuse the results of the last retained duplicate.
    duplicate_rank = row_number().over(
        Window.partitionBy("fingerprint").orderBy("currency")
    )
    search_histories = histories.withColumn("copy", duplicate_rank).where(
        f"copy <= {top_k + 1}"
    )
    last_duplicates = search_histories.where(f"copy = {top_k + 1}")
    representatives = last_duplicates.selectExpr("fingerprint", "currency AS last_copy")
    search_keys = salted_join(
        histories, representatives, ["fingerprint"], "currency", "left"
    ).selectExpr("currency", "least(currency, last_copy) AS searched")

    ship_library(fx.sparkSession)
    bucket_ids = _compute_lsh_buckets(
        bits, tables or estimate_num_hash_tables(bits, min_similarity)
    ).alias("buckets")
    hashed = materialize(
        search_histories.select("currency", "months", "returns", bucket_ids), "buckets"
    )
    exploded_buckets = posexplode("buckets").alias("hash_table", "bucket")
    candidates = compare_in_tiles(
        hashed.select("currency", "months", "returns", exploded_buckets),
        ["hash_table", "bucket"],
        "currency",
        partial(_find_nearest_in_tile, top_k, min_similarity),
        "searched string, neighbour string, similarity double",
        block_size=_CURRENCIES_PER_BLOCK,
    )
    similarity_window = Window.partitionBy("searched").orderBy(
        desc("similarity"), "neighbour"
    )
    nearest = (
        candidates.repartition("searched")
        .groupBy("searched", "neighbour")
        .agg(expr("max(similarity) AS similarity"))
        .withColumn("place", row_number().over(similarity_window))
        .where(f"place <= {top_k}")
    )
    return salted_join(search_keys, nearest, ["searched"], "currency").select(
        "currency", "neighbour", "similarity"
    )


def estimate_num_hash_tables(bits: int, similarity: float, recall: float = 0.98) -> int:
    """Estimate the hash tables needed for a pair at `similarity` to collide with probability `recall`.

    The per-table collision probability has no closed form, so it is estimated with a seeded
    Monte Carlo simulation.
    """
    rng = np.random.default_rng(0)
    noise_scale = math.sqrt(1 - similarity**2)
    collisions = 0
    for _ in range(_SIMULATED_PAIRS):
        projection, noise = rng.normal(size=(2, 1 << bits - 1))
        collisions += _cross_polytope_hash(projection) == _cross_polytope_hash(
            similarity * projection + noise_scale * noise
        )
    collision_prob = max(collisions, 1) / _SIMULATED_PAIRS
    return (
        1
        if collision_prob >= recall
        else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    )


def _cross_polytope_hash(projections: np.ndarray) -> np.ndarray:
    return np.concatenate([projections, -projections], axis=-1).argmax(axis=-1)


def _compute_lsh_buckets(bits: int, tables: int) -> Column:
    """Return an array column with a return history's bucket ID in each hash table.

    Each month seeds its own coordinates of the random directions, so hashes are consistent across
    batches.
    """

    @pandas_udf("array<bigint>")
    def hash_histories(months: pd.Series, returns: pd.Series) -> pd.Series:
        histories = pd.DataFrame({"months": months, "returns": returns})
        vectors = np.nan_to_num(build_return_matrices(histories, histories[:0])[0])
        chunks = np.array_split(
            vectors, 1 + (len(vectors) << bits) // _PROJECTIONS_PER_STEP
        )
        month_rngs = [
            np.random.default_rng(month)
            for month in np.unique(np.concatenate(list(months)))
        ]
        bucket_ids = []
        for _ in range(tables):
            directions = np.array(
                [rng.normal(size=1 << bits - 1) for rng in month_rngs]
            )
            bucket_ids.append(
                np.concatenate(
                    [_cross_polytope_hash(chunk @ directions) for chunk in chunks]
                )
            )
        return pd.Series(list(np.column_stack(bucket_ids)))

    return hash_histories("months", "returns")


def _find_nearest_in_tile(
    top_k: int, min_similarity: float, block: pd.DataFrame, other: pd.DataFrame | None
) -> pd.DataFrame:
    def select_top_k(
        codes: np.ndarray, candidates: np.ndarray, cosines: np.ndarray
    ) -> pd.DataFrame:
        top_indices = np.argsort(-cosines, axis=1, kind="stable")[:, :top_k]
        matches = pd.DataFrame(
            {
                "searched": np.repeat(codes, top_indices.shape[1]),
                "neighbour": candidates[top_indices.ravel()],
                "similarity": np.take_along_axis(cosines, top_indices, axis=1).ravel(),
            }
        )
        return matches[matches["similarity"] >= min_similarity]

    sides = [
        side.sort_values("currency")
        for side in (block, block if other is None else other)
    ]
    left_codes, right_codes = (side["currency"].to_numpy() for side in sides)
    left, right = (np.nan_to_num(matrix) for matrix in build_return_matrices(*sides))
    norm_products = np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    cosines = np.minimum(left @ right.T / norm_products, 1.0)
    if other is None:
        np.fill_diagonal(cosines, -np.inf)
        return select_top_k(left_codes, right_codes, cosines)
    matches_by_side = select_top_k(left_codes, right_codes, cosines), select_top_k(
        right_codes, left_codes, cosines.T
    )
    return pd.concat(matches_by_side)

"""Correlations of currency returns against USD within peer groups of comparable markets.

Each market is shuffled as a single row holding its monthly returns. Peer groups are compared in
tiles, so even a heavily skewed group is distributed across many tasks.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from saverscope.functions.calendar import month_index
from saverscope.operators.components import connected_components
from saverscope.operators.skew import salted_join
from saverscope.operators.tiles import TileComparison, compare_in_tiles
from saverscope.plans.marts.currencies import monthly_dollar_returns
from saverscope.session import materialize

MIN_MONTHS = 12
LINK_CORRELATION_THRESHOLD = 0.8

# A variance below this fraction of its raw sum of squares has lost too much precision to
# catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-4
_PAIRS_PER_BATCH = 4096


def return_histories(fx: DataFrame) -> DataFrame:
    """Collect `months` and USD `returns` arrays for each currency with at least `MIN_MONTHS` returns."""
    return (
        monthly_dollar_returns(fx)
        .withColumn("month", month_index("month"))
        .groupBy("currency")
        .agg(expr("sort_array(collect_list(struct(month, monthly_return))) AS history"))
        .where(f"array_size(history) >= {MIN_MONTHS}")
        .selectExpr(
            "currency", "history.month AS months", "history.monthly_return AS returns"
        )
    )


def build_return_matrices(
    block: pd.DataFrame, other: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Convert two sets of `return_histories` to matrices aligned by month, with NaN for gaps."""
    histories = pd.concat([block, other])
    months, columns = np.unique(
        np.concatenate(histories["months"].tolist()), return_inverse=True
    )
    rows = np.repeat(np.arange(len(histories)), histories["months"].map(len))
    matrix = np.full((len(histories), len(months)), np.nan)
    matrix[rows, columns] = np.concatenate(histories["returns"].tolist())
    return matrix[: len(block)], matrix[len(block) :]


def peer_currency_correlation(markets: DataFrame, fx: DataFrame) -> DataFrame:
    """Compute the correlation of monthly returns for each pair of peers over their common months.

    The result is a correlation matrix per peer group, so its size is quadratic in the group size.
    The correlation is null if either currency's returns are constant over those months.
    """
    schema = "peer_group string, one string, other string, months_used bigint, correlation double"
    return _compare_peers(markets, fx, _compute_pair_correlations, schema).selectExpr(
        "peer_group",
        "least(one, other) AS country_a",
        "greatest(one, other) AS country_b",
        "months_used",
        "round(correlation, 3) AS correlation",
    )


def currency_blocs(
    markets: DataFrame, fx: DataFrame, threshold: float = LINK_CORRELATION_THRESHOLD
) -> DataFrame:
    """Assign each market to a bloc: its connected component in the peer correlation graph.

    Two peers share an edge if their correlation, rounded to 3 decimal places, is at least
    `threshold`. The full edge list is never shuffled: each tile emits only a market's degree and
    the smallest market in its component within that tile.
    """
    schema = "node string, other string, links bigint"
    tile_results = _compare_peers(
        markets, fx, partial(_reduce_to_component_edges, threshold), schema
    )
    component_edges = materialize(tile_results, "bloc-links")
    roots = connected_components(component_edges.drop("links")).toDF("country", "root")
    degrees = component_edges.groupBy(expr("node AS country")).agg(
        expr("sum(links) AS links")
    )
    members = (
        markets.join(roots, "country", "left")
        .join(degrees, "country", "left")
        .selectExpr(
            "country", "coalesce(root, country) AS bloc", "nvl(links, 0) AS link_count"
        )
    )
    non_root_counts = roots.groupBy(expr("root AS bloc")).count()
    return salted_join(
        members, non_root_counts, ["bloc"], "country", "left"
    ).selectExpr("country", "bloc", "coalesce(count, 0) + 1 AS bloc_size", "link_count")


def _compare_peers(
    markets: DataFrame, fx: DataFrame, compare_fn: TileComparison, schema: str
) -> DataFrame:
    peer_markets = markets.where("peer_group IS NOT NULL").select(
        "peer_group", "country", "currency"
    )
    peer_histories = salted_join(
        peer_markets, return_histories(fx), ["currency"], "country"
    )
    return compare_in_tiles(
        peer_histories,
        ["peer_group"],
        "country",
        compare_fn,
        schema,
        sized_by=peer_markets,
    )


def _compute_correlation_matrix(
    block: pd.DataFrame, other: pd.DataFrame | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return common-month counts and correlations between the markets in `block` and `other`.

    Sums over each pair's common months are computed as matrix products with the non-null masks.
    The few pairs with a constant or near-constant side are recomputed from centered returns for
    numerical stability. When `other` is None, `block` is compared with itself and counts outside
    the strict upper triangle are zeroed, so each pair is counted once.
    """
    left, right = build_return_matrices(block, block if other is None else other)
    left_mask, right_mask = (1.0 * ~np.isnan(side) for side in (left, right))
    x, y = (
        np.nan_to_num(side - np.nanmedian(side, 1, keepdims=True))
        for side in (left, right)
    )
    month_counts = (left_mask @ right_mask.T).astype(np.int64)
    if other is None:
        month_counts = np.triu(month_counts, 1)
    safe_counts = np.maximum(month_counts, 1)
    x_sum = x @ right_mask.T
    x_squares = (x * x) @ right_mask.T
    y_sum = left_mask @ y.T
    y_squares = left_mask @ (y * y).T
    xx = x_squares - x_sum**2 / safe_counts
    yy = y_squares - y_sum**2 / safe_counts
    xy = x @ y.T - x_sum * y_sum / safe_counts

    is_unstable = (xx < _CANCELLATION_TOLERANCE * x_squares) | (
        yy < _CANCELLATION_TOLERANCE * y_squares
    )
    unstable_pairs = np.argwhere(is_unstable & (month_counts >= MIN_MONTHS))
    for start in range(0, len(unstable_pairs), _PAIRS_PER_BATCH):
        pairs = rows, columns = tuple(
            unstable_pairs[start : start + _PAIRS_PER_BATCH].T
        )
        common_mask = ~np.isnan(left[rows] + right[columns])
        a, b = (
            _center_returns(side, common_mask, month_counts[pairs])
            for side in (left[rows], right[columns])
        )
        xx[pairs], yy[pairs], xy[pairs] = (
            (u * v).sum(axis=1) for u, v in ((a, a), (b, b), (a, b))
        )
    has_variance = (xx > 0) & (yy > 0)
    return month_counts, xy / np.sqrt(np.where(has_variance, xx * yy, np.nan))


def _center_returns(
    returns: np.ndarray, common_mask: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Subtract each row's mean over the common months and set all other months to zero.

    The row maximum is subtracted first so that constant returns produce exact zeros.
    """
    row_max = np.where(common_mask, returns, -np.inf).max(axis=1, keepdims=True)
    shifted = np.where(common_mask, returns - row_max, 0.0)
    return (
        shifted - (shifted.sum(axis=1) / np.maximum(counts, 1))[:, None]
    ) * common_mask


def _compute_pair_correlations(
    block: pd.DataFrame, other: pd.DataFrame | None
) -> pd.DataFrame:
    month_counts, correlations = _compute_correlation_matrix(block, other)
    rows, columns = np.nonzero(month_counts >= MIN_MONTHS)
    return pd.DataFrame(
        {
            "peer_group": block["peer_group"].to_numpy()[rows],
            "one": block["country"].to_numpy()[rows],
            "other": (block if other is None else other)["country"].to_numpy()[columns],
            "months_used": month_counts[rows, columns],
            "correlation": correlations[rows, columns],
        }
    )


def _reduce_to_component_edges(
    threshold: float, block: pd.DataFrame, other: pd.DataFrame | None
) -> pd.DataFrame:
    month_counts, correlations = _compute_correlation_matrix(block, other)
    rows, columns = np.nonzero(
        (month_counts >= MIN_MONTHS) & (correlations >= threshold - 0.0005)
    )
    countries, node_ids = np.unique(
        pd.concat([block, other])["country"], return_inverse=True
    )
    src = node_ids[rows]
    dst = node_ids[columns + (0 if other is None else len(block))]
    labels = np.arange(len(countries))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
        labels = labels[labels]
    degrees = np.bincount(np.concatenate([src, dst]), minlength=len(countries))
    component_edges = pd.DataFrame(
        {"node": countries, "other": countries[labels], "links": degrees}
    )
    return component_edges[degrees > 0]

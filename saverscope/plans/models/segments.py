"""Market segmentation by k-means clustering of countries on inflation and real deposit returns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ln

from saverscope.functions.numeric import pct_to_factor
from saverscope.plans.marts.savings import join_inflation_and_deposits
from saverscope.session import materialize

FEATURES = ("mean_inflation", "inflation_spread", "mean_real_return")
MIN_YEARS = 3

_MAX_ITERATIONS = 300
_MAX_INITIALIZATIONS = 20


def savings_climates(inflation: DataFrame, deposits: DataFrame) -> DataFrame:
    """Compute each country's log inflation mean and standard deviation, and mean log real return."""
    return (
        join_inflation_and_deposits(inflation, deposits)
        .filter("inflation_rate_pct > -100 AND deposit_rate_pct > -100")
        .withColumn("prices", ln(pct_to_factor("inflation_rate_pct")))
        .withColumn("interest", ln(pct_to_factor("deposit_rate_pct")))
        .groupBy("country")
        .agg(
            F.expr("avg(prices) AS mean_inflation"),
            F.expr("stddev_samp(prices) AS inflation_spread"),
            F.expr("avg(interest - prices) AS mean_real_return"),
            F.expr("count(*) AS years"),
        )
        .filter(f"years >= {MIN_YEARS}")
        .drop("years")
    )


def market_segments(features: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign each country a `segment` by k-means over the standardised `FEATURES`.

    Segments are numbered from 1 in ascending order of inflation.
    """
    country_features = materialize(features, "savings-climates")
    # Round away floating-point summation error so that identical countries compare equal.
    feature_exprs = [f"round({name}, 12)" for name in FEATURES]
    feature_stats = country_features.selectExpr(
        *(
            f"struct(avg({expr}), stddev_pop({expr}), min({expr}) < max({expr}))"
            for expr in feature_exprs
        )
    ).first()
    standardised_exprs = (
        f"({expr} - ({mean}D)) / {stddev}D" if has_variance else "0D"
        for expr, (mean, stddev, has_variance) in zip(feature_exprs, feature_stats)
    )
    points = country_features.selectExpr(
        "*", f"array({', '.join(standardised_exprs)}) AS point"
    )
    distances_sql = ", ".join(
        " + ".join(
            f"pow(point[{axis}] - ({coordinate}D), 2)"
            for axis, coordinate in enumerate(centroid)
        )
        for centroid in sorted(_fit_centroids(points.select("point"), num_segments))
    )
    nearest_centroid_sql = (
        f"array_position(array({distances_sql}), array_min(array({distances_sql})))"
    )
    segment_sql = f"int({nearest_centroid_sql if distances_sql else 'NULL'}) AS segment"
    return points.selectExpr(*country_features.columns, segment_sql)


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    """Return the centroids of `k` non-empty clusters, or the distinct points if at most `k` exist."""
    distinct_points = points.distinct().take(k + 1)
    if len(distinct_points) <= k:
        return [row.point for row in distinct_points]
    vectors = points.select(array_to_vector(col("point")).alias("features"))
    for seed in range(_MAX_INITIALIZATIONS):
        model = KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS).fit(vectors)
        cluster_sizes = model.summary.clusterSizes
        if len(cluster_sizes) == k and min(cluster_sizes) > 0:
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_INITIALIZATIONS} starts"
    )

"""Approximate aggregations over very large groups using fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate

from saverscope.plans.marts.currencies import daily_log_returns

PERCENTILES = (1, 5, 50, 95, 99)


def estimate_return_quantiles(fx: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate percentiles of all currencies' daily log returns per base currency and month.

    The relative rank error of each estimate is at most about `1 / accuracy`.
    """
    probabilities_sql = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    return (
        daily_log_returns(fx)
        .groupBy("base_currency", F.expr("trunc(rate_date, 'month') AS month"))
        .agg(
            F.expr("count(*) AS return_count"),
            F.expr(
                f"percentile_approx(log_return, array({probabilities_sql}), {accuracy}) AS quantiles"
            ),
        )
        .selectExpr(
            "base_currency",
            "month",
            "return_count",
            *(
                f"quantiles[{i}] AS p{percentile:02d}"
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def estimate_daily_coverage(quotes: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimate distinct currency pairs, natural keys and quotes per ingestion day and overall.

    The `all` row merges the daily HyperLogLog sketches. The default sketch size gives a standard
    error of 0.8%.
    """
    pair_cols = "base_currency, target_currency"
    key_exprs = {
        "approx_pairs": f"xxhash64({pair_cols})",
        "approx_keys": f"nvl2(rate_date, xxhash64({pair_cols}, rate_date), NULL)",
        "approx_quotes": "quote_id",
    }
    daily_sketches = quotes.groupBy(F.expr("date(fetched_at) AS day")).agg(
        F.expr("count(*) AS row_count"),
        *(
            hll_sketch_agg(F.expr(expr), log2_buckets).alias(name)
            for name, expr in key_exprs.items()
        ),
    )
    merged_sketches = daily_sketches.selectExpr(
        "'all' AS period",
        "coalesce(sum(row_count), 0) AS row_count",
        *(f"hll_union_agg({name}) AS {name}" for name in key_exprs),
    )
    return (
        daily_sketches.selectExpr("string(day) AS period", "row_count", *key_exprs)
        .unionByName(merged_sketches)
        .withColumns({name: hll_sketch_estimate(name) for name in key_exprs})
    )

"""Historical analysis of lump-sum investing, monthly savings plans and minimum-variance portfolios."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, explode, expr, first, lit

from saverscope.functions.parsing import let_sql

HORIZONS_IN_DAYS = (30, 365, 1095)
MONTHLY_PAYMENT = 10_000

# SQL expression for each asset's price in the local currency.
LOCAL_PRICE_EXPRS = {
    "usd": "usd_rate",
    "gold": "gold_close_usd * usd_rate",
    "index": "asi_value",
}

# Enough iterations for bisection to converge to double precision.
_BISECTION_STEPS = 60


def holding_period_odds(
    daily_prices: DataFrame, horizons: Sequence[int] = HORIZONS_IN_DAYS
) -> DataFrame:
    """Compute each asset's growth statistics per holding horizon across all entry dates.

    `daily_prices` must have one row per market and calendar day, as `returns_comparison` does. Each
    market's prices are collected into one array, whose size is bounded by the number of calendar
    days. Exit prices are the same array offset by the horizon.
    """

    def zip_exit_entry_sql(prices_col: str, operator: str) -> str:
        entry_prices = f"slice({prices_col}, 1, window_count)"
        exit_prices = f"slice({prices_col}, 1 + horizon_days, window_count)"
        return f"zip_with({exit_prices}, {entry_prices}, (sold, bought) -> sold {operator} bought)"

    prices_sql = ", ".join(
        f"{price} AS {asset}" for asset, price in LOCAL_PRICE_EXPRS.items()
    )
    stack_args = ", ".join(
        f"""'{asset}',
            array_size(array_remove({zip_exit_entry_sql(f"history.{asset}", ">")}, false)),
            sort_array({zip_exit_entry_sql(asset, "/")})"""
        for asset in LOCAL_PRICE_EXPRS
    )
    return (
        daily_prices.groupBy("country")
        .agg(
            expr(
                f"sort_array(collect_list(struct(price_date, {prices_sql}))) AS history"
            )
        )
        .withColumns(
            {name: expr(f"history.{name}::array<double>") for name in LOCAL_PRICE_EXPRS}
        )
        .withColumn("horizon_days", explode(lit(list(horizons))))
        .withColumn("window_count", expr("array_size(history) - horizon_days"))
        .filter("window_count > 0")
        .selectExpr(
            "*",
            f"stack({len(LOCAL_PRICE_EXPRS)}, {stack_args}) AS (asset, gains, growths)",
        )
        .selectExpr(
            "country",
            "horizon_days",
            "asset",
            "bigint(window_count) AS window_count",
            "bigint(gains) AS gain_count",
            "growths[0] AS min_growth",
            "aggregate(growths, 0D, (total, next) -> total + next) / window_count AS mean_growth",
            "(growths[(window_count - 1) div 2] + growths[window_count div 2]) / 2"
            " AS median_growth",
            "growths[window_count - 1] AS max_growth",
        )
    )


def compute_savings_plan_yield(
    month_ends: DataFrame, payment: int = MONTHLY_PAYMENT
) -> DataFrame:
    """Compute the money-weighted annual growth of investing `payment` in an asset every month end.

    The last month end is the valuation date, so no purchase is made on it.
    """
    latest_first_window = Window.partitionBy("country").orderBy(desc("month_end"))
    prices_sql = ", ".join(
        f"double({price}) AS {asset}" for asset, price in LOCAL_PRICE_EXPRS.items()
    )
    return (
        month_ends.selectExpr(
            "country", "month_end", f"struct(month_end, {prices_sql}) AS bought"
        )
        .withColumn("valued", first("bought").over(latest_first_window))
        .filter("month_end < valued.month_end")
        .groupBy("country")
        .agg(
            expr("count(*) AS payments"),
            *(
                expr(f"sum(valued.{name} / bought.{name}) AS {name}")
                for name in LOCAL_PRICE_EXPRS
            ),
        )
        .unpivot(["country", "payments"], list(LOCAL_PRICE_EXPRS), "asset", "multiple")
        .withColumn("log_growth", _solve_annuity_log_growth("multiple", "payments"))
        .selectExpr(
            "country",
            "asset",
            "payments",
            f"{payment} * multiple AS final_value",
            "exp(12 * log_growth) AS annual_growth_factor",
        )
    )


def compute_minimum_variance_weights(
    month_ends: DataFrame, min_months: int = 12
) -> DataFrame:
    """Compute long-only minimum-variance portfolio weights of the three assets per market.

    The optimum is a single asset, the best two-asset portfolio or the unconstrained three-asset
    solution. Each has a closed form in the covariances, so all seven candidates are evaluated.
    """
    # Local-currency returns of USD, gold and the index; `ug` is the covariance of `u` and `g`.
    local_gold_return = "(1 + gold_return) * (1 + usd_return) - 1"
    returns = {"u": "usd_return", "g": local_gold_return, "i": "asi_return"}
    covariances = (
        expr(f"covar_samp({returns[a]}, {returns[b]}) AS {a}{b}")
        for a, b in combinations_with_replacement(returns, 2)
    )
    # Unnormalised weights. The last candidate uses the row sums of the covariance matrix's adjugate.
    candidates_sql = """stack(7,
        1D, 0D, 0D,
        0D, 1D, 0D,
        0D, 0D, 1D,
        gg - ug, uu - ug, 0D,
        ii - ui, 0D, uu - ui,
        0D, ii - gi, gg - gi,
        (gg * ii - gi * gi) + (ui * gi - ug * ii) + (ug * gi - ui * gg),
        (ui * gi - ug * ii) + (uu * ii - ui * ui) + (ug * ui - uu * gi),
        (ug * gi - ui * gg) + (ug * ui - uu * gi) + (uu * gg - ug * ug)) AS (u, g, i)"""
    variance_sql = "u * u * uu + g * g * gg + i * i * ii + 2 * (u * g * ug + u * i * ui + g * i * gi)"
    return (
        month_ends.groupBy("country")
        .agg(expr("count(usd_return) AS months_used"), *covariances)
        .filter(f"months_used >= {min_months}")
        .selectExpr("*", candidates_sql)
        .filter("least(u, g, i) >= 0 AND u + g + i > 0")
        .withColumns({weight: expr(f"{weight} / (u + g + i)") for weight in returns})
        .groupBy("country", "months_used")
        .agg(
            expr(
                f"min(struct(greatest({variance_sql}, 0D) AS variance, u, g, i)) AS best"
            )
        )
        .selectExpr(
            "country",
            "months_used",
            "best.u AS usd_weight",
            "best.g AS gold_weight",
            "best.i AS index_weight",
            "best.variance AS mix_variance",
        )
    )


def _solve_annuity_log_growth(multiple: str, periods: str) -> Column:
    """Solve `g + g^2 + ... + g^periods = multiple` for `ln(g)` by bisection.

    The mean of the terms lies between the first and last terms, which gives the initial bracket.
    """
    log_mean = f"ln({multiple} / {periods})"
    bounds = f"{log_mean}, {log_mean} / {periods}"
    midpoint_value = (
        f"try_divide(exp(middle) * expm1({periods} * middle), expm1(middle))"
    )
    bisection_step = let_sql(
        "middle",
        "(bracket[0] + bracket[1]) / 2",
        f"if({midpoint_value} < {multiple}, array(middle, bracket[1]), array(bracket[0], middle))",
    )
    return expr(
        f"""aggregate(sequence(1, {_BISECTION_STEPS}), array(least({bounds}), greatest({bounds})),
                      (bracket, step) -> {bisection_step}, bracket -> (bracket[0] + bracket[1]) / 2)"""
    )

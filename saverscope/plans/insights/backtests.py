"""Per-market backtests of three allocation strategies and of daily value at risk (VaR)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    first,
    lag,
    max_by,
    product,
    row_number,
)

from saverscope.functions.statistics import TRADING_DAYS_PER_YEAR
from saverscope.operators.series import (
    preceding_window,
    series_window,
    expanding_window,
)
from saverscope.plans.insights.strategies import LOCAL_PRICE_EXPRS
from saverscope.plans.marts.savings import PRINCIPAL

_STRATEGIES = ("hold", "rebalance", "momentum")
_LOSS_SENTINEL = "double('-inf')"


def strategy_backtest(
    month_ends: DataFrame, principal: int = PRINCIPAL, lookback: int = 12
) -> DataFrame:
    """Compute the monthly value and running peak of `principal` under three strategies.

    The backtest starts after `lookback` months. `hold` buys the assets in equal weights,
    `rebalance` restores those weights every month, and `momentum` allocates everything to
    `chosen_asset`, the best performer of the last `lookback` months. Ties are broken in the order
    USD, gold, index.
    """
    monthly_window = series_window(["country"], "month_end")
    prices_sql = ", ".join(
        f"double({price}) AS {asset}" for asset, price in LOCAL_PRICE_EXPRS.items()
    )

    def mean_growth_sql(base_col: str) -> str:
        growth_sum = " + ".join(
            f"price.{asset} / {base_col}.{asset}" for asset in LOCAL_PRICE_EXPRS
        )
        return f"({growth_sum}) / {len(LOCAL_PRICE_EXPRS)}"

    held_asset_cases = " ".join(
        f"WHEN '{name}' THEN price.{name} / previous.{name}"
        for name in LOCAL_PRICE_EXPRS
    )
    growth_exprs = {
        "rebalance": mean_growth_sql("previous"),
        "momentum": f"CASE held_asset {held_asset_cases} END",
    }
    stack_args = ", ".join(
        f"'{name}', {principal} * {name}, {principal} * {name}_peak"
        for name in _STRATEGIES
    )
    lagged_prices = expr(
        f"lag(struct(usd_rate, gold_close_usd, asi_value), {lookback})"
    ).over(monthly_window)
    return (
        month_ends.withColumn("earlier", lagged_prices)
        .filter("earlier IS NOT NULL")
        .selectExpr(
            "country",
            "month_end",
            f"struct({prices_sql}) AS price",
            f"{_best_performing_asset_sql()} AS winner",
        )
        .withColumns(
            {
                "start": first("price").over(expanding_window(monthly_window)),
                "previous": lag("price").over(monthly_window),
                "held_asset": lag("winner").over(monthly_window),
            }
        )
        .withColumn("hold", expr(mean_growth_sql("start")))
        .withColumns(
            {
                name: product(expr(f"coalesce({growth}, 1D)")).over(
                    expanding_window(monthly_window)
                )
                for name, growth in growth_exprs.items()
            }
        )
        .withColumns(
            {
                f"{name}_peak": F.max(name).over(expanding_window(monthly_window))
                for name in _STRATEGIES
            }
        )
        .selectExpr(
            "*",
            f"stack({len(_STRATEGIES)}, {stack_args}) AS (strategy, value, peak_value)",
        )
        .selectExpr(
            "country",
            "strategy",
            "month_end",
            "value",
            "peak_value",
            "if(strategy = 'momentum', winner, NULL) AS chosen_asset",
        )
    )


def value_at_risk_backtest(
    daily_prices: DataFrame, history: int = TRADING_DAYS_PER_YEAR, tail: int = 3
) -> DataFrame:
    """Count the weekdays whose loss exceeded the historical VaR, per market, asset and year.

    VaR is the smallest of the `tail` largest losses in the preceding `history` weekdays, and
    expected shortfall is their mean. A sliding window would re-sort those losses for every row.
    Instead, rows are split into blocks of `history`, so each window is a suffix of one block plus
    a prefix of the next, and the top losses of both can be computed as running maxima.
    """
    daily_window = series_window(["country"], "price_date")
    block_window = series_window(["country", "block"], "price_date")
    prices = {
        asset: expr(f"double({price})") for asset, price in LOCAL_PRICE_EXPRS.items()
    }
    prev_prices = {
        asset: lag(price).over(daily_window) for asset, price in prices.items()
    }
    losses = (
        daily_prices.filter("weekday(price_date) < 5")
        .select(
            "country",
            "price_date",
            (row_number().over(daily_window) - 2).alias("earlier_losses"),
            *(
                ((prev_prices[asset] - prices[asset]) / prev_prices[asset]).alias(asset)
                for asset in prices
            ),
        )
        .filter("earlier_losses >= 0")
        .withColumn("block", expr(f"earlier_losses div {history}"))
    )
    ranked = _with_top_losses(losses, block_window, "start", tail)
    ranked = _with_top_losses(
        ranked, block_window.orderBy(desc("price_date")), "end", tail
    )

    def top_losses_sql(asset: str, segment: str) -> str:
        return (
            f"array({', '.join(f'{asset}_{segment}_{rank}' for rank in range(tail))})"
        )

    suffix_losses = {
        f"{asset}_end": expr(
            f"lag(array_append({top_losses_sql(asset, 'end')}, {asset}), {history})"
        )
        for asset in prices
    }
    stack_args = ", ".join(
        f"'{asset}', {asset}, sort_array(concat({top_losses_sql(asset, 'start')}, {asset}_end), false)"
        for asset in prices
    )
    shortfall = sum(col("worst")[rank] for rank in range(tail)) / tail
    return (
        ranked.withColumns(
            {name: column.over(daily_window) for name, column in suffix_losses.items()}
        )
        .filter(f"earlier_losses >= {history}")
        .selectExpr("*", f"stack({len(prices)}, {stack_args}) AS (asset, loss, worst)")
        .groupBy("country", "asset", expr("year(price_date) AS year"))
        .agg(
            expr("count(*) AS days_tested"),
            expr(f"count_if(loss - worst[{tail - 1}] > 1e-9) AS breaches"),
            expr("max(loss) AS worst_loss"),
            expr("max(price_date) AS last_date"),
            expr(f"max_by(worst[{tail - 1}], price_date) AS value_at_risk"),
            max_by(shortfall, "price_date").alias("expected_shortfall"),
        )
    )


def _with_top_losses(
    losses: DataFrame, window: WindowSpec, segment: str, top_k: int
) -> DataFrame:
    """Add `<asset>_<segment>_<rank>` columns with the `top_k` largest losses in preceding rows.

    Each rank after the first is the running maximum of the smaller of a row's loss and the
    previous rank's value at that row.
    """
    for rank in range(top_k):
        columns = {}
        for asset in LOCAL_PRICE_EXPRS:
            candidate_sql = (
                f"least({asset}, {asset}_{segment}_{rank - 1})" if rank else asset
            )
            running_max = expr(f"max({candidate_sql})").over(preceding_window(window))
            columns[f"{asset}_{segment}_{rank}"] = coalesce(
                running_max, expr(_LOSS_SENTINEL)
            )
        losses = losses.withColumns(columns)
    return losses


def _best_performing_asset_sql() -> str:
    """Build SQL that selects the asset with the highest growth since `earlier`, without rounding."""
    gold_factors = "gold_close_usd * earlier.asi_value", "usd_rate"
    index_factors = "asi_value * earlier.gold_close_usd", "earlier.usd_rate"
    return f"""
        CASE WHEN gold_close_usd > earlier.gold_close_usd
                  THEN if({_product_gte_sql(gold_factors, index_factors)}, 'gold', 'index')
             WHEN usd_rate * earlier.asi_value >= asi_value * earlier.usd_rate THEN 'usd'
             ELSE 'index' END"""


def _product_gte_sql(left: Sequence[str], right: Sequence[str]) -> str:
    """Build SQL for `left >= right`, where each side is the product of a decimal(25,4) and a rate.

    The products exceed the 38-digit decimal precision limit, so the integer and fractional parts
    of the rates are multiplied separately. Beyond 1e20 the integer-part difference alone determines
    the result, so it is clamped there to leave enough precision for the fractional part.
    """

    def difference_sql(template: str, sql_type: str) -> str:
        return " - ".join(
            f"{factor} * cast({template.format(rate)} AS {sql_type})"
            for factor, rate in (left, right)
        )

    limit = f"{10**20}BD"
    integer_diff = f"greatest(least({difference_sql('floor({})', 'decimal(12,0)')}, {limit}), -{limit})"
    return f"cast({integer_diff} AS decimal(25,4)) + {difference_sql('{} % 1', 'decimal(6,6)')} >= 0"

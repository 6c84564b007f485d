"""Annual savings metrics: asset rankings and inflation-adjusted values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, lit, rank

from saverscope.functions.numeric import rounded_change_pct
from saverscope.functions.statistics import compound_factor
from saverscope.operators.frames import latest_per_key
from saverscope.operators.series import (
    preceding_window,
    series_window,
    expanding_window,
)
from saverscope.plans.marts.assets import build_anchored_price_intervals, with_positions
from saverscope.plans.marts.gold import GoldCalendar
from saverscope.plans.marts.savings import (
    BASE_YEAR,
    POSITIVE_RETURN,
    PRINCIPAL,
    join_inflation_and_deposits,
    purchasing_power,
    compute_real_savings_return,
)
from saverscope.plans.marts.staging import Staging

_POSITION_COLUMNS = {
    "usd": "usd_position",
    "gold": "gold_position",
    "index": "index_position",
}


def market_overview(staged: Staging, principal: int = PRINCIPAL) -> DataFrame:
    """Build one row per market with real cash value, deposits versus inflation and the best asset.

    Only each market's last day is valued, which avoids exploding price intervals into daily rows.
    Ties for the best asset are broken in the order cash, USD, gold, index.
    """
    latest_cash = latest_per_key(
        purchasing_power(staged.inflation, principal=principal).selectExpr(
            "country", "year AS cash_year", "real_value_of_1m AS cash_real_value"
        ),
        ["country"],
        ["cash_year"],
    )
    deposit_stats = (
        compute_real_savings_return(staged.inflation, staged.deposits)
        .groupBy("country")
        .agg(
            expr("count(*) AS years_compared"),
            expr(
                f"count_if(real_return_flag = '{POSITIVE_RETURN}') AS years_beating_inflation"
            ),
        )
    )
    value_exprs = {"cash": f"{principal}D", **_POSITION_COLUMNS}
    best_asset_cases = " ".join(
        f"WHEN {value} THEN '{asset}'" for asset, value in value_exprs.items()
    )
    gold_calendar = GoldCalendar(staged.gold)
    latest_prices = (
        build_anchored_price_intervals(
            staged.markets, staged.fx, gold_calendar, staged.index
        )
        .filter("is_last")
        .withColumnRenamed("last_day", "price_date")
    )
    positions = with_positions(latest_prices, gold_calendar, principal).selectExpr(
        "country",
        "anchor_date",
        "price_date AS as_of_date",
        *_POSITION_COLUMNS.values(),
        f"CASE greatest({', '.join(value_exprs.values())}) {best_asset_cases} END AS best_asset",
    )
    return (
        staged.markets.select("country", "currency")
        .join(latest_cash, "country", "left")
        .join(deposit_stats, "country", "left")
        .join(positions, "country", "left")
        .fillna(0, ["years_compared", "years_beating_inflation"])
    )


def real_asset_values(staged: Staging, principal: int = PRINCIPAL) -> DataFrame:
    """Compute year-end values of cash, USD, gold and the index in constant first-year prices.

    Inflation is compounded over whole years, starting with the investment year. A missing rate is
    treated as zero inflation, and `years_missing` is the running count of such years.
    """
    years_sql = "explode(sequence(year(first_day), year(last_day)))"
    gold_calendar = GoldCalendar(staged.gold)
    year_ends = (
        build_anchored_price_intervals(
            staged.markets, staged.fx, gold_calendar, staged.index
        )
        .withColumn("year", expr(years_sql))
        .filter("make_date(year, 12, 31) <= last_day OR is_last")
        .withColumn("price_date", expr("least(make_date(year, 12, 31), last_day)"))
    )
    cumulative_window = expanding_window(series_window(["country"], "year"))
    return (
        with_positions(year_ends, gold_calendar, principal)
        .join(staged.inflation, ["country", "year"], "left")
        .withColumns(
            {
                "price_factor": compound_factor(
                    "inflation_rate_pct", cumulative_window
                ),
                "missing": expr("count_if(inflation_rate_pct IS NULL)").over(
                    cumulative_window
                ),
            }
        )
        .selectExpr(
            "country",
            "year",
            "price_date",
            "price_factor",
            "int(missing) AS years_missing",
            *(
                f"try_divide({value}, price_factor) AS real_{asset}"
                for asset, value in {"cash": principal, **_POSITION_COLUMNS}.items()
            ),
        )
    )


def deposit_growth(
    inflation: DataFrame,
    deposits: DataFrame,
    base_year: int = BASE_YEAR,
    principal: int = PRINCIPAL,
) -> DataFrame:
    """Compute the start-of-year balances of `principal` held on deposit since `base_year`.

    Years missing either the deposit rate or the inflation rate are skipped entirely. After either
    rate reaches -100% or less, the nominal balance, price factor and real balance are all null.
    """
    prior_years_window = preceding_window(series_window(["country"], "year"))
    return (
        join_inflation_and_deposits(inflation, deposits)
        .filter(f"year >= {base_year}")
        .withColumns(
            {
                "interest": compound_factor("deposit_rate_pct", prior_years_window),
                "prices": compound_factor("inflation_rate_pct", prior_years_window),
            }
        )
        .selectExpr(
            "country",
            "year",
            f"nvl2(prices, {principal} * interest, NULL) AS nominal_balance",
            "nvl2(interest, prices, NULL) AS price_factor",
            "try_divide(nominal_balance, price_factor) AS real_balance",
        )
    )


def best_asset_by_year(annual_summary: DataFrame) -> DataFrame:
    """Rank cash, deposits, USD, gold and the index by local-currency return per market and year.

    A year is included only if the summary also contains the previous year. Ties share a rank.
    """
    price_exprs = {
        "usd": "year_end_usd_rate",
        "gold": "year_end_gold_usd * year_end_usd_rate",
        "index": "year_end_asi",
    }
    prices_sql = ", ".join(
        f"{price} AS {asset}" for asset, price in price_exprs.items()
    )
    returns = {
        "cash": lit(0.0),
        "deposit": expr("double(round(deposit_rate_pct, 2))"),
        **{
            asset: rounded_change_pct(price, f"prior.{asset}")
            for asset, price in price_exprs.items()
        },
    }
    rank_window = Window.partitionBy("country", "year").orderBy(desc("return_pct"))
    return (
        annual_summary.withColumn(
            "prior",
            expr(f"lag(struct(year, {prices_sql}))").over(
                series_window(["country"], "year")
            ),
        )
        .filter("prior.year = year - 1")
        .withColumns(returns)
        .unpivot(
            ["country", "year", "inflation_rate_pct"],
            list(returns),
            "asset",
            "return_pct",
        )
        .filter("return_pct IS NOT NULL")
        .withColumn("asset_rank", rank().over(rank_window))
        .withColumn("beats_inflation", expr("return_pct > double(inflation_rate_pct)"))
        .drop("inflation_rate_pct")
    )

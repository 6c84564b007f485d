"""Registry of the nine marts, mapping each name to its builder and key columns."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from saverscope.operators.frames import union_all
from saverscope.plans.marts import assets, currencies, savings
from saverscope.plans.marts.staging import Staging
from saverscope.sources.inputs import Tables

_COUNTRY_KEY = ("country",)
_PAIR_KEY = ("base_currency", "target_currency")


@dataclass(frozen=True)
class Mart:
    """An analytical table keyed by its series columns and an optional period column."""

    series: tuple[str, ...]
    period: str | None
    build: Callable[[Staging], DataFrame]

    @property
    def key(self) -> tuple[str, ...]:
        return (*self.series, self.period) if self.period else self.series


MARTS = {
    "purchasing_power": Mart(
        _COUNTRY_KEY, "year", lambda s: savings.purchasing_power(s.inflation)
    ),
    "fx_history": Mart(_PAIR_KEY, "month", lambda s: currencies.fx_history(s.fx)),
    "real_savings_return": Mart(
        _COUNTRY_KEY,
        "year",
        lambda s: savings.compute_real_savings_return(s.inflation, s.deposits),
    ),
    "returns_comparison": Mart(
        _COUNTRY_KEY,
        "price_date",
        lambda s: assets.returns_comparison(s.markets, s.fx, s.gold, s.index),
    ),
    "fx_volatility": Mart(
        _PAIR_KEY, "rate_date", lambda s: currencies.fx_volatility(s.fx)
    ),
    "gold_local_price": Mart(
        _COUNTRY_KEY,
        "price_date",
        lambda s: assets.gold_local_price(s.markets, s.fx, s.gold),
    ),
    "index_drawdown": Mart(
        _COUNTRY_KEY, "index_date", lambda s: assets.index_drawdown(s.index)
    ),
    "annual_summary": Mart(
        _COUNTRY_KEY,
        "year",
        lambda s: assets.annual_summary(
            s.markets, s.fx, s.gold, s.index, s.inflation, s.deposits
        ),
    ),
    "asset_correlation": Mart(
        _COUNTRY_KEY,
        None,
        lambda s: assets.asset_correlation(s.markets, s.fx, s.gold, s.index),
    ),
}


def read_or_build(tables: Tables, name: str) -> DataFrame:
    """Read a stored table or published mart, or build an unpublished mart from the full history."""
    return tables.read(name) if tables.has(name) else MARTS[name].build(Staging(tables))


def describe_marts(tables: Tables) -> DataFrame:
    """Return the row, series and null cell counts for each mart."""

    def compute_series_stats(name: str) -> DataFrame:
        df = read_or_build(tables, name)
        null_count_sql = " + ".join(f"int({column} IS NULL)" for column in df.columns)
        return (
            df.groupBy(*MARTS[name].series)
            .agg(
                expr("count(*) AS row_count"),
                expr(f"sum({null_count_sql}) AS null_cells"),
            )
            .selectExpr(f"'{name}' AS mart", "row_count", "null_cells")
        )

    mart_names = tables.spark.tvf.explode(lit(list(MARTS))).toDF("mart")
    return (
        union_all([*map(compute_series_stats, MARTS), mart_names])
        .groupBy("mart")
        .agg(
            expr("coalesce(sum(row_count), 0) AS row_count"),
            expr("count(row_count) AS series_count"),
            expr("coalesce(sum(null_cells), 0) AS null_cells"),
        )
    )

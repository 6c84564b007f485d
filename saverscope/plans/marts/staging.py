"""Staging models: the cleaned series that all marts are built from."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from saverscope.operators.frames import union_all
from saverscope.sources.inputs import TableSource, Tables, open_tables
from saverscope.sources.schemas import (
    COMMON_VALUE_TYPE,
    DEPOSIT_RATE_TYPE,
    USD,
    EXCHANGE_RATES,
    GOLD_PRICES,
    INDEX_LEVELS,
    INFLATION,
    INTEREST_RATES,
)


class Staging:
    """Lazy views of the stored series with invalid rows filtered out.

    Prices must be positive. Percentages only need to be non-null, since zero and negative
    inflation and interest rates are valid. Codes are never trimmed or case-normalised.
    """

    def __init__(self, tables: Tables) -> None:
        self._tables = tables

    @classmethod
    def of(cls, spark: SparkSession, data: TableSource) -> Staging:
        return cls(open_tables(spark, data))

    @cached_property
    def markets(self) -> DataFrame:
        return self._tables.read("markets")

    @cached_property
    def fx(self) -> DataFrame:
        return (
            self._tables.read(EXCHANGE_RATES.name)
            .filter("rate > 0")
            .selectExpr(
                "id",
                "base_currency",
                "target_currency",
                "rate",
                "rate_date",
                "loaded_at",
            )
        )

    @cached_property
    def gold(self) -> DataFrame:
        return (
            self._tables.read(GOLD_PRICES.name)
            .filter("close_usd > 0")
            .selectExpr(
                "id", "price_date", "close_usd AS gold_close_usd", "source", "loaded_at"
            )
        )

    @cached_property
    def index(self) -> DataFrame:
        return (
            self._tables.read(INDEX_LEVELS.name)
            .filter("asi_value > 0")
            .selectExpr("id", "country", "index_date", "asi_value", "loaded_at")
        )

    @cached_property
    def inflation(self) -> DataFrame:
        return (
            self._tables.read(INFLATION.name)
            .filter("inflation IS NOT NULL")
            .selectExpr(
                "id", "country", "year", "inflation AS inflation_rate_pct", "loaded_at"
            )
        )

    @cached_property
    def deposits(self) -> DataFrame:
        return (
            self._tables.read(INTEREST_RATES.name)
            .filter(f"rate_type = '{DEPOSIT_RATE_TYPE}' AND rate_pct IS NOT NULL")
            .selectExpr(
                "id",
                "country",
                "year",
                "rate_type",
                "rate_pct AS deposit_rate_pct",
                "loaded_at",
            )
        )

    def models(self) -> dict[str, DataFrame]:
        """Return the five staging models keyed by view name."""
        return {
            "stg_exchange_rates": self.fx,
            "stg_gold_prices": self.gold,
            "stg_index_levels": self.index,
            "stg_inflation": self.inflation,
            "stg_interest_rates": self.deposits,
        }

    def register_views(self) -> None:
        """Register the five staging models as temporary views for `spark.sql`."""
        for name, df in self.models().items():
            df.createOrReplaceTempView(name)

    def long_form(self) -> DataFrame:
        """Union the five staging models into long-format (series, base, period, value) rows."""
        model_specs = (
            (EXCHANGE_RATES, self.fx, "rate"),
            (GOLD_PRICES, self.gold, "gold_close_usd"),
            (INDEX_LEVELS, self.index, "asi_value"),
            (INFLATION, self.inflation, "inflation_rate_pct"),
            (INTEREST_RATES, self.deposits, "deposit_rate_pct"),
        )
        return union_all(
            df.selectExpr(
                f"'{table.name}' AS table_name",
                "id",
                f"{table.series_label} AS series",
                f"{table.base_label} AS base",
                f"string({table.period}) AS period",
                f"cast({value_col} AS {COMMON_VALUE_TYPE}) AS value",
                "source" if "source" in df.columns else "string(NULL) AS source",
                "loaded_at",
            )
            for table, df, value_col in model_specs
        )


def select_usd_rates(fx: DataFrame) -> DataFrame:
    """Select the price of one US dollar as `usd_rate`, per `currency` and `rate_date`."""
    return fx.filter(f"base_currency = '{USD}'").selectExpr(
        "target_currency AS currency", "rate_date", "rate AS usd_rate"
    )

"""Purchasing power of cash and real returns on bank deposits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from saverscope.functions.numeric import rounded_ratio
from saverscope.functions.statistics import compound_factor
from saverscope.operators.series import preceding_window, series_window
from saverscope.session import make_scratch_path

logger = logging.getLogger(__name__)

PRINCIPAL = 1_000_000
BASE_YEAR = 2020
POSITIVE_RETURN = "positive_real_return"
NEGATIVE_RETURN = "negative_real_return"


def purchasing_power(
    inflation: DataFrame, base_year: int = BASE_YEAR, principal: int = PRINCIPAL
) -> DataFrame:
    """Compute the real value of `principal` held in cash since `base_year`, at each year's start.

    A missing year is treated as zero inflation. The price level is undefined after a rate of -100%
    or less, so subsequent values are null; `find_invalid_inflation` returns those rates.
    """
    factor = compound_factor(
        "inflation_rate_pct", preceding_window(series_window(["country"], "year"))
    )
    return (
        inflation.filter(f"year >= {base_year}")
        .withColumn("cumulative_inflation_factor", factor)
        .selectExpr(
            "country",
            "year",
            "inflation_rate_pct",
            "cumulative_inflation_factor",
            f"round(try_divide({principal}, cumulative_inflation_factor), 2) AS real_value_of_1m",
        )
    )


def find_invalid_inflation(
    inflation: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Return inflation rates of -100% or less, which end a country's purchasing power series."""
    return inflation.filter(
        f"year >= {base_year} AND inflation_rate_pct <= -100"
    ).select("country", "year", "inflation_rate_pct")


def report_invalid_inflation(inflation: DataFrame) -> None:
    """Write any invalid inflation rates to the shared scratch directory and log the path."""
    invalid_rates = find_invalid_inflation(inflation)
    if count := invalid_rates.count():
        path = make_scratch_path(invalid_rates.sparkSession, "impossible-inflation")
        invalid_rates.write.parquet(path)
        log_invalid_inflation(count, path)


def log_invalid_inflation(count: int, location: str) -> None:
    if count:
        message = (
            "Inflation of -100%% or less ends purchasing power: see the %d rates in %s"
        )
        logger.warning(message, count, location)


def join_inflation_and_deposits(inflation: DataFrame, deposits: DataFrame) -> DataFrame:
    """Inner join inflation and deposit rates on country and year."""
    return inflation.join(deposits, ["country", "year"]).select(
        "country", "year", "inflation_rate_pct", "deposit_rate_pct"
    )


def compute_real_savings_return(inflation: DataFrame, deposits: DataFrame) -> DataFrame:
    """Compute and flag the real deposit return, by simple difference and by the Fisher equation."""
    spread_sql = "deposit_rate_pct - inflation_rate_pct"
    flag_sql = f"if({spread_sql} > 0, '{POSITIVE_RETURN}', '{NEGATIVE_RETURN}')"
    return join_inflation_and_deposits(inflation, deposits).withColumns(
        {
            "approx_real_return_pct": expr(f"double(round({spread_sql}, 2))"),
            "fisher_real_return_pct": rounded_ratio(
                [spread_sql], ["100 + inflation_rate_pct"], 100
            ),
            "real_return_flag": expr(flag_sql),
        }
    )

"""Data quality checks on the daily series: coverage, gaps, spikes and cross-rate consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    datediff,
    expr,
    lead,
    sort_array,
    when,
)

from saverscope.functions.calendar import weekday_index_to_date, weekday_index
from saverscope.functions.numeric import growth_factor
from saverscope.operators.frames import scalar_aggregate, union_all
from saverscope.operators.medians import exact_medians
from saverscope.operators.series import (
    preceding_window,
    series_window,
    expanding_window,
)
from saverscope.sources.inputs import Tables
from saverscope.sources.schemas import BASE_CURRENCIES, USD, SERIES_TABLES

_SERIES_KEY = ("series", "base", "table_name")
_LABEL_COLUMNS = ("table_name", "series", "base")

_MIN_VALUES_FOR_MEDIAN = 3
# Weekdays per bitmap block, one for each bit of a long.
_BITMAP_BLOCK_SIZE = 64


def read_daily_observations(tables: Tables) -> DataFrame:
    """Union the three daily tables, uncleaned, into a common (series, obs_date, value) schema."""
    return union_all(
        tables.read(table.name).selectExpr(
            f"'{table.name}' AS table_name",
            "id",
            f"{table.series_label} AS series",
            f"{table.base_label} AS base",
            f"{table.period} AS obs_date",
            f"cast({table.value} AS decimal(18,6)) AS value",
        )
        for table in SERIES_TABLES
        if table.is_daily
    )


def series_coverage(observations: DataFrame) -> DataFrame:
    """Return row counts, first and last positive values, longest gap and staleness per series."""
    dated_df = observations.withColumn(
        "usable_date", expr("if(value > 0, obs_date, NULL)")
    )
    prev_date = F.max("usable_date").over(
        preceding_window(series_window(_SERIES_KEY, "obs_date"))
    )
    return (
        dated_df.withColumn("previous", prev_date)
        .groupBy(*_LABEL_COLUMNS)
        .agg(
            expr("count(*) AS row_count"),
            expr("count(usable_date) AS usable_count"),
            expr("min(usable_date) AS first_date"),
            expr("min_by(value, usable_date) AS oldest_value"),
            expr("max(usable_date) AS last_date"),
            expr("max_by(value, usable_date) AS newest_value"),
            expr("max(datediff(usable_date, previous)) AS longest_gap_days"),
        )
        .withColumn(
            "days_behind",
            datediff(scalar_aggregate(dated_df, "max(usable_date)"), "last_date"),
        )
    )


def backfill_gap_plan(observations: DataFrame) -> DataFrame:
    """Find weekday ranges with no positive value per series, up to the latest date of any series.

    Weekdays are indexed consecutively and packed into 64-bit bitmap blocks. Only the blocks are
    shuffled and sorted, and no calendar has to be generated. A gap ends at a set bit that follows
    an unset bit, or after the last block of the series. A weekend observation sets no bit, but it
    can mark the start of a series.
    """
    valid_df = observations.filter("value > 0 AND obs_date IS NOT NULL")
    bitmaps_df = (
        valid_df.withColumn("number", weekday_index("obs_date"))
        .withColumn("present", expr("if(weekday(obs_date) < 5, number, NULL)"))
        .groupBy(
            *_LABEL_COLUMNS,
            expr(f"number - pmod(number, {_BITMAP_BLOCK_SIZE}) AS block"),
        )
        .agg(
            expr(
                f"coalesce(bit_or(shiftleft(1L, pmod(present, {_BITMAP_BLOCK_SIZE}))), 0) AS bits"
            ),
            expr("min(number) AS earliest"),
            expr("max(present) AS last_present"),
        )
    )
    block_window = series_window(_SERIES_KEY, "block")
    open_gap_start = coalesce(
        F.max("last_present").over(preceding_window(block_window)) + 1,
        F.min("earliest").over(expanding_window(block_window)),
    )
    in_block_sql = f"place < {_BITMAP_BLOCK_SIZE}"
    next_present = when(expr(in_block_sql), expr("block + place"))
    return (
        bitmaps_df.withColumns(
            {
                "open_since": open_gap_start,
                "is_last": lead("block").over(block_window).isNull(),
            }
        )
        .withColumn("place", expr(f"explode(sequence(0, {_BITMAP_BLOCK_SIZE}))"))
        .filter(
            f"if({in_block_sql}, getbit(bits & ~shiftleft(bits, 1), place) = 1, is_last)"
        )
        .withColumn("newest", scalar_aggregate(valid_df, "max(obs_date)"))
        .withColumn("next_present", next_present.otherwise(weekday_index("newest + 1")))
        .selectExpr(
            *_LABEL_COLUMNS,
            "next_present",
            f"if({in_block_sql}, bits & ~shiftleft(-1L, place), bits) AS earlier",
            "if(earlier = 0, open_since, block + length(bin(earlier))) AS first_missing",
        )
        .filter("first_missing < next_present")
        .select(
            *_LABEL_COLUMNS,
            weekday_index_to_date("first_missing").alias("gap_start"),
            weekday_index_to_date("next_present - 1").alias("gap_end"),
            expr("next_present - first_missing AS missing_days"),
        )
    )


def price_spike_screen(
    observations: DataFrame, half_window: int = 5, factor: int = 2
) -> DataFrame:
    """Return positive values more than `factor` times above or below their rolling median.

    These are usually misplaced decimal points. The window covers the current row and up to
    `half_window` rows on either side.
    """
    centered_window = series_window(_SERIES_KEY, "obs_date").rowsBetween(
        -half_window, half_window
    )
    twice_median_sql = (
        "sorted[(array_size(sorted) - 1) div 2] + sorted[array_size(sorted) div 2]"
    )
    return (
        observations.filter("value > 0")
        .withColumn("nearby", collect_list("value").over(centered_window))
        .filter(f"array_size(nearby) >= {_MIN_VALUES_FOR_MEDIAN}")
        # The median lies between the min and max, so most rows can be ruled out without sorting.
        .filter(f"array_max(nearby) > {factor} * array_min(nearby)")
        .withColumn("sorted", sort_array("nearby"))
        .withColumn("twice_median", expr(twice_median_sql))
        .filter(
            f"2 * value > {factor} * twice_median OR {2 * factor} * value < twice_median"
        )
        .selectExpr(
            *observations.columns,
            "double(twice_median) / 2 AS local_median",
            "double(value) / local_median AS ratio",
        )
    )


def cross_rate_check(fx_rates: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compute the GBP/USD and EUR/USD cross rates implied by each target currency per day.

    All currencies should imply the same cross rate, so one that deviates from the daily median by
    more than `tolerance` has a bad rate and is flagged as an outlier.
    """
    group_keys = ["base_currency", "rate_date"]
    cross_bases = [base for base in BASE_CURRENCIES if base != USD]
    pivot_exprs = (
        expr(f"max(if(base_currency = '{b}', rate, NULL)) AS {b}")
        for b in BASE_CURRENCIES
    )
    # All three passes below reuse this shuffle.
    implied_df = (
        fx_rates.filter("rate_date IS NOT NULL")
        .groupBy("target_currency", "rate_date")
        .agg(*pivot_exprs)
        .withColumns({base: growth_factor(base, USD) for base in cross_bases})
        .unpivot(
            ["target_currency", "rate_date"],
            cross_bases,
            "base_currency",
            "implied_rate",
        )
        .filter("implied_rate IS NOT NULL")
    )
    # Safe to broadcast: there are at most two medians per date, one for each base currency.
    medians_df = broadcast(exact_medians(implied_df, group_keys, "implied_rate"))
    return implied_df.join(medians_df, group_keys).selectExpr(
        "base_currency",
        "target_currency",
        "rate_date",
        "implied_rate",
        "median AS median_rate",
        "row_count AS peer_count",
        f"""row_count >= {_MIN_VALUES_FOR_MEDIAN} AND
            implied_rate / median NOT BETWEEN {1 - tolerance}D AND {1 + tolerance}D
            AS is_outlier""",
    )

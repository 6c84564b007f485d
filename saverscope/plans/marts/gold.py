"""Date lookups on the gold price series, which is shared by all markets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lead

from saverscope.functions.calendar import explode_days
from saverscope.functions.numeric import rounded_ratio
from saverscope.operators.frames import once_per_frame
from saverscope.operators.series import series_window

GRAMS_PER_TROY_OUNCE = "31.1035"


class GoldCalendar:
    """As-of lookup of the latest cleaned gold close for any date.

    Gold has one close per date. The calendar is forward-filled from the first to the last close of
    each year with data, so it has at most 366 rows per year and is safe to broadcast. The
    constructor collects these yearly date bounds to the driver. `first_date` and `last_date` are
    SQL expressions for the bounds of the whole series, and evaluate to null if it is empty.
    `day_count` is the number of days in the calendar.
    """

    def __init__(self, gold: DataFrame) -> None:
        closes = gold.selectExpr(
            "year(price_date) AS year", "price_date", "gold_close_usd"
        )
        date_bounds = expr(
            "array(string(min(price_date)), string(max(price_date))) AS edges"
        )
        num_days = expr(
            "coalesce(datediff(max(price_date), min(price_date)) + 1, 0) AS days"
        )
        yearly_stats = sorted(
            closes.groupBy("year").agg(date_bounds, num_days).collect()
        )
        self.day_count = sum(row.days for row in yearly_stats)
        date_ranges = [
            [f"DATE '{bound}'" for bound in row.edges] for row in yearly_stats
        ]
        self._spans = date_ranges or [["date(NULL)", "date(NULL)"]]
        self.first_date, self.last_date = self._spans[0][0], self._spans[-1][1]

        next_date = lead("price_date").over(series_window(["year"], "price_date"))
        self._days = (
            closes.withColumn("next_date", next_date)
            .withColumn(
                "gold_day",
                explode_days("price_date", "coalesce(next_date - 1, price_date)"),
            )
            .selectExpr("gold_day", "price_date AS gold_date", "gold_close_usd")
        )

    def attach(self, df: DataFrame, date_col: str) -> DataFrame:
        """Add `gold_date` and `gold_close_usd` as of `date_col`, dropping unmatched rows."""
        when_clauses = " ".join(
            f"WHEN {date_col} >= {start} THEN least({date_col}, {end})"
            for start, end in self._spans[::-1]
        )
        return (
            df.selectExpr("*", f"CASE {when_clauses} END AS gold_day")
            .join(broadcast(self._days), "gold_day")
            .drop("gold_day")
        )


@once_per_frame
def gold_calendar(gold: DataFrame) -> GoldCalendar:
    """Return the calendar for `gold`, memoized so that all plans on that DataFrame share it."""
    return GoldCalendar(gold)


def build_local_gold_price_columns() -> dict[str, Column]:
    """Build local-currency gold prices per ounce and gram from `gold_close_usd` and `usd_rate`."""
    ounce_price_factors = ["gold_close_usd", "usd_rate"]
    return {
        "gold_price_per_oz": rounded_ratio(ounce_price_factors),
        "gold_price_per_gram": rounded_ratio(
            ounce_price_factors, [GRAMS_PER_TROY_OUNCE]
        ),
    }

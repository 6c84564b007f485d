"""Test column functions against exact arithmetic and Python's `datetime`."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from saverscope.functions.calendar import (
    explode_days,
    explode_months,
    weekday_index_to_date,
    weekday_index,
)
from saverscope.functions.numeric import (
    growth_factor,
    rounded_change_pct,
    rounded_ratio,
)
from saverscope.functions.statistics import compound_factor, correlation
from saverscope.operators.series import preceding_window, series_window
from tests.support import create_df, collect_sorted_rows


def round_to_cents(value: Fraction) -> float:
    return math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)), value) / 100


def test_rounded_ratio_is_exact_at_and_near_ties(spark):
    rng = random.Random(1)
    cases = []
    for _ in range(1000):
        divisor = Decimal(rng.randrange(1, 10 ** rng.randrange(1, 12))).scaleb(-3)
        tie = divisor * Decimal(rng.randrange(-99_995, 99_995, 10)).scaleb(-3)
        sign = rng.choice([1, -1])
        cases += [
            (tie + Decimal(offset).scaleb(-6), sign * divisor) for offset in (-1, 0, 1)
        ]
    df = create_df(spark, cases, "a decimal(18,6), b decimal(18,6)")
    for a, b, ratio in df.withColumn("ratio", rounded_ratio(["a"], ["b"])).collect():
        assert ratio == round_to_cents(Fraction(a) / Fraction(b)), (a, b)


def test_rounded_ratio_resolves_near_ties_beyond_double_precision(spark):
    df = create_df(
        spark, [("100000000000.004999",), ("100000000000.005000",)], "a decimal(18,6)"
    )
    assert collect_sorted_rows(df.select(rounded_ratio(["a"]))) == [
        (100000000000.0,),
        (100000000000.01,),
    ]


def test_rounded_change_avoids_negative_zero_and_is_null_for_zero_base(spark):
    changes = [("99999.99", "100000"), ("1", "0")]
    df = create_df(spark, changes, "new decimal(14,2), old decimal(14,2)")
    assert (
        repr(collect_sorted_rows(df.select(rounded_change_pct("new", "old"))))
        == "[(None,), (0.0,)]"
    )


def test_growth_factor_is_identical_for_equal_relative_changes(spark):
    changes = [("0.11", "0.1"), ("0.121", "0.11"), ("0.1331", "0.121"), ("3.3", "3")]
    df = create_df(spark, changes, "new decimal(18,6), old decimal(18,6)")
    assert set(collect_sorted_rows(df.select(growth_factor("new", "old")))) == {(1.1,)}


def test_correlation_is_null_for_constant_column_or_single_row(spark):
    points = [("flat", 0.1, y) for y in range(7)] + [
        ("one", 1, 2),
        ("two", 1, 2),
        ("two", 2, 1),
    ]
    df = create_df(spark, points, "name string, x double, y double").repartition(3)
    result_df = df.groupBy("name").agg(F.round(correlation("x", "y"), 9))
    assert collect_sorted_rows(result_df) == [
        ("flat", None),
        ("one", None),
        ("two", -1.0),
    ]


def test_compound_factor_skips_nulls_and_is_null_after_total_loss(spark):
    rates = [
        ("a", 1, 100),
        ("a", 2, None),
        ("a", 3, -50),
        ("a", 4, -100),
        ("a", 5, 1),
        ("a", 6, 1),
    ]
    df = create_df(spark, rates, "name string, year int, rate decimal(18,14)")
    factors_df = df.select(
        "year",
        compound_factor("rate", preceding_window(series_window(["name"], "year"))),
    )
    assert [factor for _, factor in collect_sorted_rows(factors_df)] == [
        1,
        2,
        2,
        1,
        None,
        None,
    ]


def test_date_ranges_are_inclusive_and_empty_when_reversed(spark):
    bounds = [("2024-01-31", "2024-03-01"), ("2024-05-02", "2024-05-01")]
    df = create_df(spark, bounds, "a date, b date")
    assert len(collect_sorted_rows(df.select(explode_days("a", "b")))) == 31
    assert collect_sorted_rows(df.select(explode_months("a", "b"))) == [
        (date(2024, m, 1),) for m in (1, 2, 3)
    ]


def test_weekday_index_round_trips_and_rolls_weekends_forward(spark):
    days = [(date(1969, 12, 20) + timedelta(days=offset),) for offset in range(30)]
    indexed_df = create_df(spark, days, "day date").withColumn(
        "number", weekday_index("day")
    )
    for day, actual in collect_sorted_rows(
        indexed_df.select("day", weekday_index_to_date("number"))
    ):
        assert actual == day + timedelta(days={5: 2, 6: 1}.get(day.weekday(), 0))

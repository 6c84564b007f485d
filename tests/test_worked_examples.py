"""Test audit, quote analysis and insight queries on small tables with hand-calculated results."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from itertools import cycle

import pytest
from pytest import approx

from saverscope.plans.insights.backtests import (
    strategy_backtest,
    value_at_risk_backtest,
)
from saverscope.plans.marts.gold import GoldCalendar
from saverscope.queries import QUERIES
from tests.support import create_df, collect_sorted_rows, write_tables


def make_fx_rows(target: str, rates_by_date: dict, base: str = "USD") -> list[dict]:
    pair = {"base_currency": base, "target_currency": target}
    return [
        {**pair, "rate_date": day, "rate": rate} for day, rate in rates_by_date.items()
    ]


def make_index_rows(levels_by_date: dict) -> list[dict]:
    return [
        {"country": "NG", "index_date": day, "asi_value": levels_by_date[day]}
        for day in levels_by_date
    ]


def make_gold_rows(closes_by_date: dict) -> list[dict]:
    return [
        {"price_date": day, "close_usd": close} for day, close in closes_by_date.items()
    ]


def key_by_january_date(values_by_day: dict) -> dict:
    """Convert day-of-month keys to dates in January 2024, which starts on a Monday."""
    return {date(2024, 1, day): value for day, value in values_by_day.items()}


def one_week() -> dict:
    def make_quote(
        quote_id: int, day: int, hour: int, rate: int | None, base: str = "USD"
    ) -> dict:
        (fx_row,) = make_fx_rows("NGN", key_by_january_date({day: rate}), base)
        return {
            **fx_row,
            "quote_id": quote_id,
            "fetched_at": f"2024-01-03 {hour}:00:00",
        }

    def make_response(
        feed: str, day: int, status: int | None, body: str | None = None
    ) -> dict:
        request_fields = {
            "request_date": date(2024, 1, day),
            "fetched_at": "2024-01-09",
        }
        return {"feed": feed, "status": status, "body": body, **request_fields}

    return {
        "exchange_rates": [
            *make_fx_rows("NGN", key_by_january_date({1: 10, 2: 0, 5: 12, 8: 110})),
            *make_fx_rows("GHS", key_by_january_date({8: 2})),
            *make_fx_rows("KES", key_by_january_date({8: 4})),
            *make_fx_rows("NGN", key_by_january_date({8: 132}), "GBP"),
            *make_fx_rows("GHS", key_by_january_date({8: "2.4"}), "GBP"),
            *make_fx_rows("KES", key_by_january_date({8: 6}), "GBP"),
        ],
        "gold_prices": make_gold_rows(key_by_january_date({5: 2000, 8: 2010})),
        "index_levels": make_index_rows(
            key_by_january_date({1: 100, 2: 80, 3: 60, 4: 100, 5: 120, 8: 90})
        ),
        "fx_quotes": [
            make_quote(1, 2, 10, 11),
            make_quote(2, 2, 11, 14),
            make_quote(2, 2, 11, 14),
            make_quote(3, 2, 12, 14),
            make_quote(4, 2, 13, 9),
            make_quote(5, 3, 14, 18),
            make_quote(6, 4, 15, None, "usd"),
        ],
        # The response bodies are synthetic.
        "feed_responses": [
            make_response("gold_daily", 5, None),
            make_response("gold_daily", 5, 200, '{"price":2000}'),
            make_response("gold_daily", 8, 503),
            make_response("gold_daily", 8, 200, "<html>"),
            make_response(
                "gold_csv", 8, 200, "Date,Close\n2024-01-04,1990\n2024-01-08,2013"
            ),
        ],
    }


def one_year() -> dict:
    """Build 2021 tables where USD gains 25%, gold gains 20% in USD, and the index loses 10%."""
    start, end = "2020-12-31", "2021-12-31"
    annual_rows = [
        {"country": "NG", "rate_type": "deposit", "year": year} for year in (2020, 2021)
    ]
    return {
        "markets": [{"country": "NG", "currency": "NGN"}],
        "exchange_rates": make_fx_rows("NGN", {start: 400, end: 500}),
        "gold_prices": make_gold_rows({start: 1000, end: 1200}),
        "index_levels": make_index_rows({start: 100, end: 90}),
        "inflation": [
            {**row, "inflation": pct} for row, pct in zip(annual_rows, (25, 28))
        ],
        "interest_rates": [
            {**row, "rate_pct": pct} for row, pct in zip(annual_rows, (10, 30))
        ],
    }


def twelve_returns() -> dict:
    """Build tables that yield twelve monthly returns per series.

    NGN, GHS and gold are positively correlated, KES and the index are negatively
    correlated with them, and XOF is pegged.
    """
    months = [date(2023 + month // 12, month % 12 + 1, 15) for month in range(13)]
    rate_cycles = {"NGN": (10, 20), "GHS": (5, 6), "KES": (20, 10), "XOF": (7,)}
    monthly_rates = {
        code: dict(zip(months, cycle(rates))) for code, rates in rate_cycles.items()
    }
    return {
        "markets": [
            {"country": code[:2], "currency": code, "peer_group": "all"}
            for code in rate_cycles
        ],
        "exchange_rates": [
            row
            for code in rate_cycles
            for row in make_fx_rows(code, monthly_rates[code])
        ],
        "gold_prices": make_gold_rows(monthly_rates["GHS"]),
        "index_levels": make_index_rows(monthly_rates["KES"]),
    }


USD_NGN_FILTER = "base_currency = 'USD' AND target_currency = 'NGN'"

# Query name -> (input table factory, result filter, columns to compare, expected rows).
EXAMPLES = {
    "series_coverage": (
        one_week,
        "series = 'NGN' AND base = 'USD'",
        "row_count usable_count oldest_value newest_value longest_gap_days days_behind",
        [(4, 3, 10, 110, 4, 0)],
    ),
    "backfill_gap_plan": (
        one_week,
        "true",
        "series day(gap_start) day(gap_end) missing_days",
        [("NGN", 2, 4, 3)],
    ),
    "price_spike_screen": (
        one_week,
        "true",
        "series value local_median",
        [("NGN", 110, 12)],
    ),
    "cross_rate_check": (
        one_week,
        "true",
        "target_currency implied_rate median_rate is_outlier",
        [("GHS", 1.2, 1.2, False), ("KES", 1.5, 1.2, True), ("NGN", 1.2, 1.2, False)],
    ),
    "quote_rule_violations": (
        one_week,
        "true",
        "quote_id column_name rule",
        [
            (6, "base_currency", "accepted_values"),
            (6, "rate", "not_null"),
            (6, "rate_date", "accepted_range"),
        ],
    ),
    "quote_key_conflicts": (
        one_week,
        "true",
        "day(rate_date) row_count quote_count repeated_ids distinct_rates min_rate max_rate",
        [(2, 5, 4, 1, 3, 9, 14)],
    ),
    "gold_source_reconciliation": (
        one_week,
        "true",
        "day(price_date) spread verdict",
        [(4, 0, "single"), (5, 0, "agree"), (8, 3, "differ")],
    ),
    "rejection_summary": (
        one_week,
        "true",
        "reason responses example_response_id",
        [("http_error", 1, 3), ("malformed_body", 1, 4), ("timeout", 1, 1)],
    ),
    "response_retry_plan": (
        one_week,
        "true",
        "feed day(request_date) failed_attempts rejected_attempts",
        [("gold_daily", 8, 1, 1)],
    ),
    "fill_daily_fx": (
        one_week,
        USD_NGN_FILTER,
        "rate age_days",
        [(10, 0), (10, 1), (10, 2), (10, 3), (12, 0), (12, 1), (12, 2), (110, 0)],
    ),
    "daily_quote_bars": (
        one_week,
        "true",
        "open_rate high_rate low_rate close_rate mean_rate quote_count change_pct",
        [(11, 14, 9, 9, 12, 4, None), (18, 18, 18, 18, 18, 1, 100)],
    ),
    "fx_revision_history": (
        one_week,
        "day(rate_date) = 2",
        "version_no rate hour(valid_from) hour(valid_to) is_current",
        [(1, 11, 10, 11, False), (2, 14, 11, 13, False), (3, 9, 13, None, True)],
    ),
    "fx_history_revision_impact": (
        one_week,
        "true",
        "change_type old_avg_rate new_avg_rate",
        [("changed", 44, 31.8)],
    ),
    "drawdown_episodes": (
        one_week,
        "true",
        "peak_value trough_value depth_pct observations days_to_recover",
        [(100, 60, -40, 2, 3), (120, 90, -25, 1, None)],
    ),
    "market_overview": (
        one_year,
        "true",
        "cash_real_value years_beating_inflation usd_position gold_position best_asset",
        [(800_000, 1, 1_250_000, 1_500_000, "gold")],
    ),
    "real_asset_values": (
        one_year,
        "year = 2021",
        "price_factor real_cash real_usd real_gold real_index",
        [approx((1.6, 625_000, 781_250, 937_500, 562_500))],
    ),
    "deposit_growth": (
        one_year,
        "true",
        "nominal_balance price_factor real_balance",
        [(1_000_000, 1, 1_000_000), approx((1_100_000, 1.25, 880_000))],
    ),
    "best_asset_by_year": (
        one_year,
        "true",
        "asset_rank asset return_pct beats_inflation",
        [
            (1, "gold", 50, True),
            (2, "deposit", 30, True),
            (3, "usd", 25, False),
            (4, "cash", 0, False),
            (5, "index", -10, False),
        ],
    ),
    "holding_period_odds": (
        one_year,
        "asset = 'gold'",
        "horizon_days window_count gain_count median_growth max_growth",
        [(30, 336, 1, 1, 1.5), (365, 1, 1, 1.5, 1.5)],
    ),
    "rolling_asset_correlation": (
        twelve_returns,
        "true",
        "usd_gold_correlation usd_asi_correlation gold_asi_correlation",
        [(1, -1, -1)],
    ),
    "peer_currency_correlation": (
        twelve_returns,
        "country_a = 'GH'",
        "country_b months_used correlation",
        [("KE", 12, -1), ("NG", 12, 1), ("XO", 12, None)],
    ),
    "currency_blocs": (
        twelve_returns,
        "true",
        "country bloc bloc_size link_count",
        [
            ("GH", "GH", 2, 1),
            ("KE", "KE", 1, 0),
            ("NG", "GH", 2, 1),
            ("XO", "XO", 1, 0),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_calculated_result(spark, tmp_path, name):
    make_tables, condition, columns, expected = EXAMPLES[name]
    result_df = QUERIES[name](spark, write_tables(tmp_path, **make_tables()))
    assert (
        collect_sorted_rows(result_df.filter(condition), *columns.split()) == expected
    )


def test_gold_calendar_forward_fills_outlier_date_without_expanding_range(spark):
    gold_rows = [("0001-01-02", 1), ("2024-01-03", 2), ("2024-01-05", 3)]
    calendar = GoldCalendar(
        create_df(spark, gold_rows, "price_date date, gold_close_usd decimal(10,2)")
    )
    lookup_dates = [
        "0001-01-01",
        "1999-12-31",
        "2024-01-02",
        "2024-01-04",
        "2030-01-01",
    ]
    priced_df = calendar.attach(
        create_df(spark, [(day,) for day in lookup_dates], "day date"), "day"
    )
    assert collect_sorted_rows(priced_df, "gold_close_usd") == [(1,), (1,), (2,), (3,)]
    assert calendar._days.count() == 4


def test_reports_every_country_with_invalid_inflation(spark, tmp_path, caplog):
    rows = [
        {"country": f"C{i:03}", "year": 2021, "inflation": -100} for i in range(200)
    ]
    with caplog.at_level(logging.WARNING, "saverscope"):
        QUERIES["purchasing_power"](spark, write_tables(tmp_path, inflation=rows))
    count, path = caplog.records[-1].args
    assert count == 200
    assert collect_sorted_rows(spark.read.parquet(path), "country") == [
        (row["country"],) for row in rows
    ]


MONTH_END_SCHEMA = (
    "country string, month_end date, usd_rate decimal(18,6), gold_close_usd decimal(10,2), "
    "asi_value decimal(14,2)"
)


def test_backtest_computes_hold_momentum_and_rebalance_values(spark):
    monthly_prices = [(1, 1, 1), (1, 1, 2), (2, 1, 2), (2, 1, 8)]
    rows = [
        ("NG", date(2024, month, 1), *prices)
        for month, prices in enumerate(monthly_prices, start=1)
    ]
    monthly_df = create_df(spark, rows, MONTH_END_SCHEMA)
    result_df = strategy_backtest(monthly_df, principal=300, lookback=1)
    assert collect_sorted_rows(
        result_df.filter("month(month_end) = 4"), "strategy", "value"
    ) == [
        ("hold", approx(800)),
        ("momentum", approx(300)),
        ("rebalance", approx(1000)),
    ]
    choices = collect_sorted_rows(
        result_df.filter("strategy = 'momentum'"), "month_end", "chosen_asset"
    )
    assert [asset for _, asset in choices] == ["index", "usd", "index"]


def test_momentum_compares_growth_at_full_decimal_precision(spark):
    start_prices = "499999999999.999999", "49999999.99", "249999999999.99"
    end_rates = {"below": "999999999999.999997", "equal": "999999999999.999998"}
    rows = [(name, "2024-01-31", *start_prices) for name in end_rates]
    rows += [
        (name, "2024-02-29", end_rates[name], "99999999.98", "999999999999.96")
        for name in end_rates
    ]
    result_df = strategy_backtest(
        create_df(spark, rows, MONTH_END_SCHEMA), lookback=1
    ).dropna()
    assert collect_sorted_rows(result_df, "country", "chosen_asset") == [
        ("below", "index"),
        ("equal", "gold"),
    ]


def test_value_at_risk_uses_trailing_loss_window(spark):
    # The index loses 50%, 20%, 25%, 10% and, after a weekend, 40%.
    index_levels = [1000, 500, 400, 300, 270, 1, 1, 162]
    rows = [
        ("NG", date(2024, 1, 1) + timedelta(n), 1, 1, level)
        for n, level in enumerate(index_levels)
    ]
    daily_df = create_df(spark, rows, MONTH_END_SCHEMA).withColumnRenamed(
        "month_end", "price_date"
    )
    result_df = value_at_risk_backtest(daily_df, history=3, tail=2).filter(
        "asset = 'index'"
    )
    columns = (
        "days_tested",
        "breaches",
        "worst_loss",
        "value_at_risk",
        "expected_shortfall",
    )
    assert collect_sorted_rows(result_df, *columns) == [approx((2, 1, 0.4, 0.2, 0.225))]

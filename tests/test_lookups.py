"""Test batch lookups: pruning to the requested markets and the outcome of each request."""

from __future__ import annotations

from datetime import date

import pytest

from saverscope.plans.lookups import queries
from saverscope.plans.lookups.routes import ROUTES
from saverscope.plans.lookups.serving import read_requested_rows
from saverscope.plans.marts import assets
from saverscope.sources.inputs import InputFolder
from tests.support import (
    assert_frames_equal,
    create_df,
    collect_sorted_rows,
    write_tables,
)

INDEX_LEVELS_BY_DATE = {
    "2024-01-01": 100,
    "2024-01-02": 200,
    "2024-01-03": 150,
    "2024-01-06": 120,
}
REQUESTS = [
    {"route": "index_drawdown", "start_date": "2024-01-03", "end_date": "2024-01-03"},
    {"route": "returns_comparison", "start_date": "2024-01-03", "row_limit": 2},
    {"route": "returns_comparison", "country": "gh"},
    {"route": "index_drawdown", "start_date": "2024-01-04", "end_date": "2024-01-05"},
    {"route": "fx_latest", "country": "ZZ"},
    {"route": "fx_latest", "row_limit": 0},
    {"route": "fx_volatility", "row_limit": 0},
    {"route": "indicators", "base": "junk"},
    {"route": "Indicators"},
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    currencies = {"NG": "NGN", "GH": "GHS"}
    rate_row = {"base_currency": "USD", "rate_date": "2024-01-01", "rate": 10}
    return write_tables(
        tmp_path_factory.mktemp("requests"),
        markets=[
            {"country": country, "currency": code}
            for country, code in currencies.items()
        ],
        exchange_rates=[
            {**rate_row, "target_currency": code} for code in currencies.values()
        ],
        gold_prices=[{"price_date": "2024-01-01", "close_usd": 2000}],
        index_levels=[
            {"country": country, "index_date": day, "asi_value": level}
            for country in currencies
            for day, level in INDEX_LEVELS_BY_DATE.items()
        ],
        lookup_requests=REQUESTS,
    )


def test_reports_row_count_and_status_per_request(spark, folder):
    outcomes_df = queries.request_outcomes(spark, folder)
    outcomes = collect_sorted_rows(outcomes_df, "request_id", "rows_served", "status")
    expected = [
        (1, 200),
        (2, 200),
        (6, 200),
        (0, 404),
        (0, 404),
        (1, 200),
        (0, 422),
        (5, 200),
    ]
    assert [row[1:] for row in outcomes] == [*expected, (0, 404)]


def test_date_filter_preserves_running_peak_and_anchor_date(spark, folder):
    drawdowns_df = queries.lookup_index_drawdown(spark, folder)
    assert collect_sorted_rows(
        drawdowns_df, "running_peak_to_date", "drawdown_from_peak_pct"
    ) == [(200, -25)]
    positions_df = queries.lookup_returns_comparison(spark, folder).filter(
        "request_id = 2"
    )
    actual = collect_sorted_rows(
        positions_df, "row_no", "day(price_date)", "index_position"
    )
    assert actual == [(1, 3, 1_500_000), (2, 4, 1_500_000)]


def test_unrequested_markets_and_dates_are_pruned(spark, folder, monkeypatch):
    captured_dfs = []
    original_fn = assets.with_positions
    monkeypatch.setattr(
        assets,
        "with_positions",
        lambda *args: captured_dfs.append(args[0]) or original_fn(*args),
    )
    ranges = [("NG", "2024-01-02", "2024-01-02"), ("NG", "2024-01-03", "2024-01-03")]
    requests_df = create_df(
        spark, ranges, "country string, range_start date, range_end date"
    )
    result_df = read_requested_rows(
        InputFolder(spark, folder), ROUTES["returns_comparison"], requests_df
    )
    assert collect_sorted_rows(result_df, "country", "price_date") == [
        ("NG", date(2024, 1, day)) for day in (2, 3)
    ]
    assert set(collect_sorted_rows(captured_dfs[0], "country")) == {("NG",)}


def test_indicators_lookup_matches_catalog(spark, folder):
    indicators_df = queries.lookup_indicators(spark, folder)
    assert set(collect_sorted_rows(indicators_df, "request_id")) == {(8,)}
    catalog_df = queries.indicator_catalog(spark, folder)
    assert_frames_equal(
        indicators_df.drop("request_id"), catalog_df.drop("row_count", "series_count")
    )

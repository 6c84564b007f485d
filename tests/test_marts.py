"""Test marts and single lookups against hand-calculated results for one small market."""

from __future__ import annotations

from datetime import date

import pytest

from saverscope.plans.lookups.queries import indicator_catalog
from saverscope.plans.lookups.routes import ROUTES
from saverscope.plans.lookups.serving import RequestError, lookup
from saverscope.plans.marts import assets, queries, savings
from saverscope.plans.marts.staging import Staging
from saverscope.session import run_concurrently
from saverscope.sources.inputs import InputFolder
from tests.support import (
    assert_frames_equal,
    collect_sorted_rows,
    run_reference_sql,
    write_tables,
)

# (date, USD rate, GBP rate, gold close, index level)
PRICES = [
    ("2020-11-25", None, None, 1800, None),
    ("2020-11-27", 380, None, None, None),
    ("2020-11-30", None, None, 1780, 35000),
    ("2020-12-30", 400, None, None, None),
    ("2020-12-31", None, None, 1900, 40000),
    ("2021-01-04", 404, None, None, None),
    ("2021-01-29", 410, None, 1850, 42000),
    ("2021-02-26", 0, None, 1730, 39900),
    ("2021-03-31", 451, None, 1700, 39060),
    ("2021-04-02", None, 620, None, None),
]
INFLATION = {2019: "11.4", 2020: "13.2", 2021: "17.0", 2022: None, 2023: "24.5"}
DEPOSIT_RATES = {2019: "11.4", 2020: "14.0", 2021: "4.2", 2022: "5.0"}
PARAMETERS = {
    "country": "ng",
    "base": "usd",
    "start_date": date(2021, 1, 1),
    "end_date": date(2021, 4, 1),
    "start_year": 2021,
    "row_limit": 2,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        markets=[{"country": "NG", "currency": "NGN"}],
        exchange_rates=[
            {
                "base_currency": base,
                "target_currency": "NGN",
                "rate_date": day,
                "rate": rate,
            }
            for day, usd, gbp, _, _ in PRICES
            for base, rate in (("USD", usd), ("GBP", gbp))
            if rate is not None
        ],
        gold_prices=[{"price_date": p[0], "close_usd": p[3]} for p in PRICES if p[3]],
        index_levels=[
            {"country": "NG", "index_date": p[0], "asi_value": p[4]}
            for p in PRICES
            if p[4]
        ],
        inflation=[
            {"country": "NG", "year": y, "inflation": pct}
            for y, pct in INFLATION.items()
        ],
        interest_rates=[
            {"country": "NG", "year": year, "rate_type": "deposit", "rate_pct": rate}
            for year, rate in DEPOSIT_RATES.items()
        ],
        lookup_requests=[{"route": route, **PARAMETERS} for route in ROUTES],
    )


def test_purchasing_power_declines_from_second_year(spark, folder):
    actual = collect_sorted_rows(
        queries.purchasing_power(spark, folder), "year", "real_value_of_1m"
    )
    assert actual == [(2020, 1_000_000), (2021, 883_392.23), (2023, 755_036.09)]


def test_deposit_rate_equal_to_inflation_counts_as_negative_real_return(spark, folder):
    returns_df = queries.real_savings_return(spark, folder)
    assert collect_sorted_rows(returns_df, "year", *returns_df.columns[-3:]) == [
        (2019, 0, 0, "negative_real_return"),
        (2020, 0.8, 0.71, "positive_real_return"),
        (2021, -12.8, -10.94, "negative_real_return"),
    ]


def test_monthly_averages_skip_months_without_valid_rate(spark, folder):
    averages = collect_sorted_rows(
        queries.fx_history(spark, folder), "month", "avg_monthly_rate"
    )
    assert [average for _, average in averages] == [380, 400, 407, 451, 620]


def test_positions_span_anchor_date_to_latest_rate_of_any_base_currency(spark, folder):
    daily_df = queries.returns_comparison(spark, folder)
    positions = {
        str(row[0]): row[1:]
        for row in collect_sorted_rows(daily_df, "price_date", *daily_df.columns[-3:])
    }
    assert len(positions) == 124
    assert positions["2020-11-30"] == (1_000_000, 1_000_000, 1_000_000)
    assert positions["2021-01-02"] == (1_052_631.58, 1_123_595.51, 1_142_857.14)
    assert positions["2021-02-28"] == (1_078_947.37, 1_048_639.86, 1_140_000)
    assert positions["2021-04-02"] == (1_186_842.11, 1_133_500.89, 1_116_000)


def test_volatility_is_null_until_second_return(spark, folder):
    volatility_df = queries.fx_volatility(spark, folder)
    assert [row[-1] for row in collect_sorted_rows(volatility_df)] == [
        None,
        46.41,
        35.90,
        62.80,
    ]


def test_gold_local_price_forward_fills_usd_rate(spark, folder):
    assert [
        row[-2:] for row in collect_sorted_rows(queries.gold_local_price(spark, folder))
    ] == [
        (676_400, 21_746.75),
        (760_000, 24_434.55),
        (758_500, 24_386.32),
        (709_300, 22_804.51),
        (766_700, 24_649.96),
    ]


def test_drawdown_running_peak_never_resets(spark, folder):
    actual = [
        row[-2:] for row in collect_sorted_rows(queries.index_drawdown(spark, folder))
    ]
    assert actual == [(35000, 0), (40000, 0), (42000, 0), (42000, -5), (42000, -7)]


def test_annual_summary_uses_latest_values_for_partial_year(spark, folder):
    assert [
        row[4:] for row in collect_sorted_rows(queries.annual_summary(spark, folder))
    ] == [
        (400, None, 1900, None, 40000, None),
        (451, 12.75, 1700, -10.53, 39060, -2.35),
    ]


def test_asset_correlation_includes_partial_month(spark, folder):
    assert collect_sorted_rows(queries.asset_correlation(spark, folder)) == [
        ("NG", 0.321, 0.183, 0.881, 5)
    ]


def test_principal_and_base_year_are_configurable(spark, folder):
    staging = Staging.of(spark, folder)
    purchasing_power_df = savings.purchasing_power(
        staging.inflation, base_year=2021, principal=117
    )
    assert collect_sorted_rows(purchasing_power_df, "year", "real_value_of_1m") == [
        (2021, 117),
        (2023, 100),
    ]
    daily_df = assets.returns_comparison(
        staging.markets, staging.fx, staging.gold, staging.index, 380
    )
    assert collect_sorted_rows(daily_df, "max(usd_position)") == [(451,)]


def test_staging_series_are_registered_as_sql_views(spark, folder):
    queries.staging_series(spark, folder)
    assert collect_sorted_rows(
        spark.sql("SELECT count(*), min(rate) FROM stg_exchange_rates")
    ) == [(6, 380)]


def test_catalog_counts_raw_rows_and_series(spark, folder, empty_dir):
    count_columns = ("row_count", "series_count")
    assert collect_sorted_rows(
        indicator_catalog(spark, folder), "indicator", "frequency", *count_columns
    ) == [
        ("exchange_rates", "daily", 7, 2),
        ("gold_prices", "daily", 6, 1),
        ("index_levels", "daily (trading days only)", 5, 1),
        ("inflation", "annual", 5, 1),
        ("interest_rates", "annual", 4, 1),
    ]
    assert (
        collect_sorted_rows(indicator_catalog(spark, empty_dir), *count_columns)
        == [(0, 0)] * 5
    )


def test_single_lookup_matches_batch_lookup(spark, folder):
    def assert_route_matches(route):
        expected = run_reference_sql(folder, f"lookup_{route}")
        result_columns = [
            name
            for name in expected.column_names
            if name not in ("request_id", "row_no")
        ]
        assert len(expected) > 0
        result_df = lookup(InputFolder(spark, folder), route, **PARAMETERS)
        assert_frames_equal(result_df, expected.select(result_columns))

    run_concurrently(
        spark, [lambda route=route: assert_route_matches(route) for route in ROUTES]
    )


def test_date_filter_preserves_running_peak(spark, folder):
    result_df = lookup(
        InputFolder(spark, folder), "index_drawdown", start_date=date(2021, 2, 1)
    )
    assert [row.drawdown_from_peak_pct for row in result_df.collect()] == [-5, -7]


def test_unknown_country_returns_no_rows(spark, folder):
    assert lookup(InputFolder(spark, folder), "fx_latest", country=" NG").isEmpty()


@pytest.mark.parametrize(
    ("route", "parameters", "verdict", "status"),
    [
        ("silver_latest", {}, "unknown_route", 404),
        ("gold_range", {"start_date": date(2021, 1, 1)}, "missing_parameter", 422),
        ("index_drawdown", {"row_limit": 5001}, "bad_limit", 422),
        ("fx_latest", {"base": "ZZZ"}, "bad_base", 400),
        ("annual_summary", {"start_year": 2021, "end_year": 0}, "reversed_range", 400),
    ],
)
def test_invalid_parameters_raise_request_error(
    spark, folder, route, parameters, verdict, status
):
    with pytest.raises(RequestError) as exc_info:
        lookup(InputFolder(spark, folder), route, **parameters)
    assert (exc_info.value.verdict, exc_info.value.status) == (verdict, status)

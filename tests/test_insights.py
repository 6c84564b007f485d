"""Test the analyses that have no reference SQL query against brute-force implementations."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pytest

from saverscope.operators.tiles import compare_in_tiles
from saverscope.plans.insights import neighbours, peers, queries
from saverscope.plans.marts.staging import Staging
from saverscope.session import session_defaults
from tests.support import (
    assert_frames_equal,
    collect_sorted_rows,
    run_reference_sql,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write one peer group: a chain where only nearby currencies correlate, plus exact duplicates."""
    rng = np.random.default_rng(9)
    shocks = rng.normal(0, 0.01, (70, 36))
    return_series = [shocks[n : n + 10].sum(axis=0) for n in range(60)] + [
        rng.normal(0, 0.03, 36)
    ] * 30
    codes = [f"C{number:02d}" for number in rng.permutation(len(return_series))]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        markets=[
            {"country": code, "currency": code, "peer_group": "all"} for code in codes
        ],
        exchange_rates=[
            {
                "base_currency": "USD",
                "target_currency": code,
                "rate_date": f"{2020 + month // 12}-{month % 12 + 1:02d}-15",
                "rate": f"{rate:.6f}",
            }
            for code, returns in zip(codes, return_series)
            for month, rate in enumerate(100 * np.cumprod(1 + returns))
        ],
    )


def test_savings_plan_yield_reproduces_final_value(spark, folder):
    expected = {}
    for country, monthly_pdf in (
        run_reference_sql(folder, "month_end_returns").to_pandas().groupby("country")
    ):
        usd, gold, index = (
            monthly_pdf.sort_values("month_end").iloc[:, 2:5].to_numpy(float).T
        )
        for asset, prices in {"usd": usd, "gold": gold * usd, "index": index}.items():
            if len(prices) > 1:
                units = (10_000 / prices[:-1]).sum()
                expected[country, asset] = len(prices) - 1, units * prices[-1]

    actual = collect_sorted_rows(queries.savings_plan_yield(spark, folder))
    assert [row[:2] for row in actual] == sorted(expected)
    for country, asset, payments, final_value, annual_growth in actual:
        assert (payments, final_value) == pytest.approx(
            expected[country, asset], rel=1e-12
        )
        future_value = sum(
            10_000 * annual_growth ** (months / 12) for months in range(1, payments + 1)
        )
        assert future_value == pytest.approx(final_value, rel=1e-11)
        assert final_value != 10_000 * payments or annual_growth == 1


def test_minimum_variance_weights_are_no_worse_than_grid_search(spark, folder):
    steps = range(301)
    grid = (
        np.array([(a, b, 300 - a - b) for a in steps for b in steps if a + b <= 300])
        / 300
    )
    by_country = (
        run_reference_sql(folder, "month_end_returns")
        .to_pandas()
        .dropna()
        .groupby("country")
    )
    actual = collect_sorted_rows(queries.minimum_variance_mix(spark, folder))
    assert [row[:2] for row in actual] == [
        (c, len(m)) for c, m in by_country if len(m) >= 12
    ]
    for country, _, *weights, variance in actual:
        usd, gold, index = by_country.get_group(country).iloc[:, 5:].to_numpy().T
        returns = np.array([usd, (1 + gold) * (1 + usd) - 1, index])
        assert min(weights) >= 0 and sum(weights) == pytest.approx(1, abs=1e-12)
        assert variance == pytest.approx(
            np.var(weights @ returns, ddof=1), rel=1e-9, abs=1e-15
        )
        assert (
            variance
            <= ((grid @ np.cov(returns)) * grid).sum(axis=1).min() * (1 + 1e-9) + 1e-15
        )


def test_return_quantiles_are_within_rank_error(spark, folder):
    returns = run_reference_sql(folder, "daily_log_returns").to_pandas()
    months = returns["rate_date"].map(lambda day: day.replace(day=1))
    grouped_returns = returns.groupby(["base_currency", months])["log_return"]
    groups = {key: np.sort(values) for key, values in grouped_returns}
    actual = collect_sorted_rows(queries.approx_return_quantiles(spark, folder))
    assert [row[:3] for row in actual] == [
        (*key, len(values)) for key, values in groups.items()
    ]
    for base, month, count, *estimates in actual:
        for quantile, estimate in zip((0.01, 0.05, 0.5, 0.95, 0.99), estimates):
            ranks = (
                math.floor((quantile - 0.002) * count),
                math.ceil((quantile + 0.002) * count) + 1,
            )
            low, high = groups[base, month][np.clip(ranks, 1, count) - 1]
            assert low - 1e-12 <= estimate <= high + 1e-12


def test_coverage_estimates_are_within_five_percent(spark, folder):
    exact_coverage = run_reference_sql(folder, "exact_daily_coverage").sort_by("period")
    expected = [tuple(row.values()) for row in exact_coverage.to_pylist()]
    actual = collect_sorted_rows(queries.approx_daily_coverage(spark, folder))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for estimates, counts in zip(actual, expected):
        assert estimates[2:] == pytest.approx(counts[2:], rel=0.05)


def assert_neighbour_recall(spark, input_dir, **lsh_options):
    returns = run_reference_sql(input_dir, "monthly_dollar_returns").to_pandas()
    vectors = returns.pivot(index="currency", columns="month", values="monthly_return")
    vectors = vectors[
        (vectors.count(axis=1) >= 12) & (vectors.abs().sum(axis=1) > 0)
    ].fillna(0)
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    cosines = unit_vectors @ unit_vectors.T
    expected_pairs = set()
    for currency, row in cosines.round(12).iterrows():
        candidates = row.drop(currency)
        nearest = sorted(
            (-cosine, code) for code, cosine in candidates.items() if cosine >= 0.7
        )
        expected_pairs.update((currency, code) for _, code in nearest[:5])

    actual = collect_sorted_rows(
        neighbours.approx_similar_currencies(
            Staging.of(spark, input_dir).fx, **lsh_options
        )
    )
    pairs = [row[:2] for row in actual]
    assert len(set(pairs)) == len(pairs)
    for currency, neighbour, similarity in actual:
        assert currency != neighbour and similarity >= 0.7
        assert similarity == pytest.approx(cosines.loc[currency, neighbour], abs=1e-12)
        assert sum(pair[0] == currency for pair in pairs) <= 5
    assert len(expected_pairs.intersection(pairs)) >= 0.95 * len(expected_pairs)


def test_similar_currencies_have_exact_scores_and_high_recall(
    spark, sample_dir, awkward_dir, empty_dir
):
    assert_neighbour_recall(spark, sample_dir)
    assert_neighbour_recall(spark, awkward_dir)
    assert queries.approx_similar_currencies(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "hashing", [{"bits": 1}, {"bits": 5}, {"bits": 7, "tables": 20}]
)
def test_similar_currencies_with_duplicates_and_split_buckets(
    spark, crowded_dir, monkeypatch, hashing
):
    monkeypatch.setattr(neighbours, "_CURRENCIES_PER_BLOCK", 8)
    assert_neighbour_recall(spark, crowded_dir, **hashing)


@pytest.mark.parametrize("name", ["peer_currency_correlation", "currency_blocs"])
def test_peer_group_spanning_many_tiles_matches_reference_sql(
    spark, crowded_dir, monkeypatch, name
):
    monkeypatch.setattr(
        peers, "compare_in_tiles", partial(compare_in_tiles, block_size=12)
    )
    assert_frames_equal(
        getattr(queries, name)(spark, crowded_dir), run_reference_sql(crowded_dir, name)
    )


def test_similar_currencies_reads_hash_bits_from_session_config(spark, sample_dir):
    with session_defaults(spark, {neighbours.BITS_SETTING: "0"}):
        with pytest.raises(ValueError, match="bits must be positive"):
            queries.approx_similar_currencies(spark, sample_dir)

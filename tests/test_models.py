"""Tests for model samples, accuracy on held-out months, and degenerate inputs."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from saverscope.plans.marts.staging import Staging
from saverscope.plans.models import forecasts, passthrough, queries, regimes, segments
from tests.support import (
    assert_frames_equal,
    create_df,
    collect_sorted_rows,
    run_reference_sql,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_passthrough_matches_least_squares(spark, folder):
    matrix = run_reference_sql(folder, "passthrough_samples").to_pandas().to_numpy()
    coefficients, (residual,), *_ = np.linalg.lstsq(matrix[:, 1:], matrix[:, 0])
    r_squared = 1 - residual / (matrix[:, 0].var() * len(matrix))
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            queries.inflation_passthrough_model(spark, folder)
        )
    }
    for term, coefficient in zip(
        ("intercept", "depreciation", "prior_inflation"), coefficients
    ):
        assert actual[term] == pytest.approx(
            (coefficient, len(matrix), r_squared), rel=1e-9
        )


@pytest.mark.parametrize(
    ("samples", "has_fit"),
    [
        ([], False),
        ([(0.1, 0.3, 0.2), (0.4, 0.1, 0.7)], False),
        ([(x, 0.1, x * x) for x in (0.1, 0.2, 0.7, 0.9)], False),
        ([(x * x, x, 3 * x + 0.1) for x in (0.1, 0.2, 0.7, 0.9)], False),
        ([(0.1, x, x * x) for x in (0.1, 0.2, 0.7, 0.9)], True),
    ],
)
def test_passthrough_handles_rank_deficient_input_and_constant_target(
    spark, samples, has_fit
):
    samples_df = create_df(
        spark, samples, "inflation double, depreciation double, prior_inflation double"
    )
    fit_df = passthrough.fit_inflation_passthrough(samples_df)
    actual = collect_sorted_rows(
        fit_df, "coefficient IS NOT NULL", "sample_count", "r_squared"
    )
    assert actual == [(has_fit, len(samples), None)] * 3


def test_volatility_forecast_scores_every_sample_and_beats_naive_baseline(
    spark, folder
):
    scored_df = queries.volatility_forecast(spark, folder)
    assert_frames_equal(
        scored_df.drop("forecast_pct"), run_reference_sql(folder, "volatility_samples")
    )
    previous, actual, forecast = np.log1p(
        collect_sorted_rows(scored_df, *scored_df.columns[-3:])
    ).T
    assert forecast.min() >= 0
    assert np.mean((forecast - actual) ** 2) <= 0.85 * np.mean((previous - actual) ** 2)


def test_devaluation_warning_scores_every_sample(spark, folder):
    scored_df = queries.devaluation_warning(spark, folder).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_frames_equal(
        scored_df.drop("probability"), run_reference_sql(folder, "devaluation_samples")
    )


def test_devaluation_warning_meets_auc_threshold_and_is_calibrated(spark, data_root):
    scored_pdf = (
        queries.devaluation_warning(spark, str(data_root / "sf0.1"))
        .toArrow()
        .to_pandas()
    )
    devalued = scored_pdf["devalued"]
    probability = scored_pdf["probability"]
    positives = devalued.sum()
    auc = (
        (probability.rank()[devalued].sum() - positives * (positives + 1) / 2)
        / positives
        / (~devalued).sum()
    )
    assert positives >= 200 and auc >= 0.72
    assert probability.mean() == pytest.approx(devalued.mean(), abs=0.04)


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (forecasts.volatility_forecast, "actual_pct"),
        (forecasts.devaluation_warning, "devalued"),
    ],
)
def test_forecast_has_no_lookahead_leakage(spark, sample_dir, model, outcome):
    fx_df = Staging.of(spark, sample_dir).fx
    perturbed_rate_expr = "cast(if(rate_date >= '2025-01-01', rate * day(rate_date), rate) AS decimal(18,6))"
    baseline_df, perturbed_df = (
        model(rates_df).where("month = '2025-01-01'").drop(outcome)
        for rates_df in (fx_df, fx_df.withColumn("rate", expr(perturbed_rate_expr)))
    )
    assert not baseline_df.isEmpty()
    assert_frames_equal(perturbed_df, baseline_df)


def test_forecasts_fall_back_without_usable_training_data(spark, awkward_dir):
    fx_df = Staging.of(spark, awkward_dir).fx
    volatility_df = forecasts.volatility_forecast(fx_df, first_scored_year=2000)
    assert collect_sorted_rows(
        volatility_df, "bool_and(forecast_pct = previous_pct)"
    ) == [(True,)]
    never_devalued_df = forecasts.devaluation_warning(fx_df, threshold=1000)
    assert set(collect_sorted_rows(never_devalued_df, "probability")) == {(0.5,)}


def test_volatility_forecast_is_zero_for_single_pegged_currency(spark, awkward_dir):
    fx_df = Staging.of(spark, awkward_dir).fx
    pegged_df = fx_df.where("base_currency = 'USD' AND target_currency = 'PEGC'")
    assert set(
        collect_sorted_rows(forecasts.volatility_forecast(pegged_df), "forecast_pct")
    ) == {(0,)}


def test_countries_are_assigned_to_nearest_centroid(spark, folder):
    segments_df = queries.market_segments(spark, folder)
    assert_frames_equal(
        segments_df.drop("segment"), run_reference_sql(folder, "savings_climates")
    )
    segments_pdf = segments_df.toArrow().to_pandas()
    features = segments_pdf[list(segments.FEATURES)]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(segments_pdf["segment"]).mean()
    assert list(centroids.sort_values("mean_inflation").index) == [1, 2, 3, 4]
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) + 1 == segments_pdf["segment"]).all()


@pytest.mark.parametrize(
    "levels", [[0.1] * 5, [0.1, 0.3, 0.1, 0.2], [0.1, 0.2, 0.3, 0.4, 0.4]]
)
def test_small_input_gets_one_segment_per_distinct_feature_vector(spark, levels):
    schema = ", ".join(f"{name} double" for name in segments.FEATURES)
    segments_df = segments.market_segments(
        create_df(spark, [(level, 0.7, 0.7) for level in levels], schema)
    )
    expected = sorted((level, sorted(set(levels)).index(level) + 1) for level in levels)
    assert collect_sorted_rows(segments_df, "mean_inflation", "segment") == expected


def test_detects_dates_of_synthetic_regime_switches(spark, tmp_path):
    rng = np.random.default_rng(10)
    start = date(2022, 1, 1)
    stddevs_by_currency = {
        "SWITCH": np.repeat([0.002, 0.01, 0.002], [200, 100, 200]),
        "STEADY": np.full(500, 0.005),
        "PEGGED": np.zeros(500),
        "SHORT": np.full(3, 0.005),
    }
    rates = [
        {
            "base_currency": "USD",
            "target_currency": currency,
            "rate_date": start + timedelta(days=day),
            "rate": f"{rate:.6f}",
        }
        for currency, scale in stddevs_by_currency.items()
        for day, rate in enumerate(100 * np.exp(np.cumsum(rng.normal(0, scale))))
    ]
    spells_df = queries.volatility_regimes(
        spark, write_tables(tmp_path, exchange_rates=rates)
    )
    start_offset_expr = f"datediff(start_date, '{start}')"
    actual = collect_sorted_rows(
        spells_df, "target_currency", "spell_no", "regime", start_offset_expr
    )
    assert actual == [
        ("PEGGED", 1, "calm", 1),
        ("SHORT", 1, "calm", 1),
        ("STEADY", 1, "calm", 1),
        ("SWITCH", 1, "calm", 1),
        ("SWITCH", 2, "turbulent", pytest.approx(200, abs=5)),
        ("SWITCH", 3, "calm", pytest.approx(300, abs=5)),
    ]


def test_regime_fit_is_robust_to_decimal_point_errors():
    is_turbulent = np.repeat([False, True, False, True], 150)
    returns = np.random.default_rng(11).normal(0, np.where(is_turbulent, 0.012, 0.004))
    returns[50:52] = np.log(10), -np.log(10)
    predicted = regimes.fit_regimes(returns).turbulence > 0.5
    assert np.mean(predicted == is_turbulent) > 0.95
    assert not predicted[40:60].any()
    _, stddev, is_jump = regimes.fit_regimes(returns)
    assert np.flatnonzero(is_jump).tolist() == [50, 51]
    assert sorted(set(stddev)) == pytest.approx([0.004, 0.012], rel=0.15)


def test_returns_after_peg_break_are_classified_as_turbulent():
    floating_returns = np.random.default_rng(12).normal(0, 0.01, 100)
    returns = np.concatenate([np.zeros(400), [0.01], floating_returns])
    assert list(regimes.fit_regimes(returns).turbulence > 0.5) == list(returns != 0)


def test_regime_spells_alternate_and_cover_every_return(spark, folder):
    pair_cols = ["base_currency", "target_currency"]
    returns_by_pair = (
        run_reference_sql(folder, "daily_log_returns").to_pandas().groupby(pair_cols)
    )
    spells_pdf = (
        queries.volatility_regimes(spark, folder)
        .orderBy("spell_no")
        .toArrow()
        .to_pandas()
    )
    assert (
        spells_pdf.groupby(pair_cols)["observations"]
        .sum()
        .equals(returns_by_pair.size())
    )
    assert spells_pdf["confidence"].between(0.5, 1).all()
    for _, group in spells_pdf.groupby(pair_cols):
        assert list(group["spell_no"]) == list(range(1, len(group) + 1))
        assert (group["regime"].to_numpy()[1:] != group["regime"].to_numpy()[:-1]).all()
        assert (
            group["start_date"].to_numpy()[1:] > group["end_date"].to_numpy()[:-1]
        ).all()
        calm, turbulent = (
            group[group["regime"] == r]["volatility_pct"] for r in ("calm", "turbulent")
        )
        assert calm.empty or turbulent.empty or calm.max() < turbulent.min()


@pytest.mark.parametrize(
    "name",
    [
        "volatility_forecast",
        "devaluation_warning",
        "market_segments",
        "volatility_regimes",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).collect() == []

"""Volatility regime detection (calm or turbulent) for each currency pair.

Each pair is fitted with a two-state hidden Markov model (HMM) in which daily returns are Gaussian
with a state-dependent standard deviation, apart from rare jumps. Spark prepares the returns,
collects each pair's full series within one task (its size is bounded by the number of days), and
groups the fitted states into consecutive runs. Only the model fitting runs in NumPy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, pandas_udf

from saverscope.functions.calendar import weekday_index
from saverscope.functions.statistics import annualised_volatility_pct
from saverscope.operators.series import series_window, expanding_window
from saverscope.plans.marts.currencies import daily_log_returns
from saverscope.session import ship_library, get_shuffle_partitions
from saverscope.sources.schemas import CURRENCY_PAIR_KEY

# Pairs with fewer non-zero returns than this are assigned a single regime.
MIN_NONZERO_RETURNS = 30

_MAX_ITERATIONS = 30
_CONVERGENCE_TOLERANCE = 0.1
# Jump density is constant across return sizes and states, so a one-off devaluation or a misplaced
# decimal point does not count as evidence for the turbulent regime.
_JUMP_DENSITY = 0.002
# Pseudo-counts added to the transition counts, as a prior that regimes last weeks rather than days.
_PRIOR_TRANSITIONS = np.array([[20.0, 1.0], [1.0, 20.0]])


class RegimeFit(NamedTuple):
    """Per-day model estimates for one currency pair."""

    # Posterior probability of the turbulent regime.
    turbulence: np.ndarray
    # Fitted standard deviation of daily returns in the more likely regime.
    deviation: np.ndarray
    is_jump: np.ndarray


def volatility_regimes(fx: DataFrame) -> DataFrame:
    """Return one row per pair and run of consecutive returns in the same `regime`.

    `start_date` is the date of the transition into the run, and `confidence` is the mean
    probability of its regime. `volatility_pct` is the pair's fitted annualised volatility in that
    regime. It excludes `jumps` (outliers under both regimes), which are counted separately. If two
    regimes fit no better than one by the Bayesian information criterion (BIC), the pair has a
    single calm run. Returns spanning several weekdays are rescaled to a one-day horizon.
    """
    ship_library(fx.sparkSession)

    @pandas_udf(
        "turbulence array<double>, deviation array<double>, is_jump array<boolean>"
    )
    def fit_regimes_udf(returns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(fit_regimes, returns), columns=RegimeFit._fields)

    day_window = series_window(CURRENCY_PAIR_KEY, "rate_date")
    weekday = weekday_index("rate_date")
    # Fitting is CPU-heavy relative to its input size, so the partitions must not be coalesced.
    repartitioned = fx.repartition(
        get_shuffle_partitions(fx.sparkSession), *CURRENCY_PAIR_KEY
    )
    return (
        daily_log_returns(
            repartitioned.withColumn("gap", weekday - lag(weekday).over(day_window))
        )
        .withColumn("log_return", expr("log_return / sqrt(greatest(gap, 1))"))
        .groupBy(*CURRENCY_PAIR_KEY)
        .agg(expr("sort_array(collect_list(struct(rate_date, log_return))) AS day"))
        .withColumn("fit", fit_regimes_udf("day.log_return"))
        .selectExpr(*CURRENCY_PAIR_KEY, "day", "fit.*")
        .selectExpr(
            *CURRENCY_PAIR_KEY,
            f"inline(arrays_zip(day, {', '.join(RegimeFit._fields)}))",
        )
        .selectExpr(*CURRENCY_PAIR_KEY, "day.rate_date", *RegimeFit._fields)
        .withColumn("regime", expr("if(turbulence > 0.5, 'turbulent', 'calm')"))
        .withColumn("regime_before", lag("regime").over(day_window))
        .withColumn(
            "spell_no",
            expr("count_if(NOT regime <=> regime_before)").over(
                expanding_window(day_window)
            ),
        )
        .groupBy("base_currency", "target_currency", "spell_no", "regime")
        .agg(
            expr("min(rate_date) AS start_date"),
            expr("max(rate_date) AS end_date"),
            expr("count(*) AS observations"),
            annualised_volatility_pct(F.max("deviation")).alias("volatility_pct"),
            expr("count_if(is_jump) AS jumps"),
            expr("avg(greatest(turbulence, 1 - turbulence)) AS confidence"),
        )
    )


def fit_regimes(returns: np.ndarray) -> RegimeFit:
    """Fit the regime model to one pair's returns by expectation-maximisation."""
    nonzero_squares = returns[returns != 0] ** 2
    if len(nonzero_squares) < MIN_NONZERO_RETURNS:
        zeros = np.zeros(len(returns))
        return RegimeFit(zeros, zeros + np.sqrt(np.mean(returns**2)), zeros > 0)
    median_square, p95_square = np.quantile(nonzero_squares, [0.5, 0.95])
    scaled_squares = returns**2 / median_square
    one_state_fit, one_state_loglik = _fit_hmm(scaled_squares, np.array([2.0]))
    two_state_fit, two_state_loglik = _fit_hmm(
        scaled_squares, np.array([1.0, p95_square / median_square])
    )
    best_fit = (
        two_state_fit
        if two_state_loglik - one_state_loglik > 1.5 * np.log(len(scaled_squares))
        else one_state_fit
    )
    return best_fit._replace(deviation=best_fit.deviation * np.sqrt(median_square))


def _fit_hmm(
    squared_returns: np.ndarray, variances: np.ndarray
) -> tuple[RegimeFit, float]:
    """Fit an HMM from one or two initial variances and return the fit and its log-likelihood."""
    transition_counts = _PRIOR_TRANSITIONS
    loglik = -np.inf
    for _ in range(_MAX_ITERATIONS):
        normal_density = np.exp(-squared_returns / (2 * variances[:, None])) / np.sqrt(
            variances[:, None]
        )
        emissions = normal_density + _JUMP_DENSITY
        if len(variances) == 1:
            posteriors = np.ones_like(emissions)
            new_loglik = np.log(emissions).sum()
        else:
            posteriors, expected_counts, new_loglik = _run_forward_backward(
                emissions, transition_counts
            )
            transition_counts = expected_counts + _PRIOR_TRANSITIONS
        weights = posteriors * normal_density / emissions
        raw_variances = (
            weights @ squared_returns / np.maximum(weights.sum(axis=1), 1e-9)
        )
        variances = np.maximum(raw_variances, 1e-3)
        improvement = new_loglik - loglik
        loglik = new_loglik
        if improvement < _CONVERGENCE_TOLERANCE:
            break
    turbulent_prob = 1 - posteriors[raw_variances.argmin()]
    stddev = np.sqrt(
        np.where(turbulent_prob > 0.5, raw_variances.max(), raw_variances.min())
    )
    return RegimeFit(turbulent_prob, stddev, weights.sum(axis=0) < 0.5), loglik


def _run_forward_backward(
    emissions: np.ndarray, transition_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the state posteriors, expected transition counts and log-likelihood."""
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    forward = _run_forward_filter(transition_matrix, emissions)
    backward = _run_forward_filter(transition_matrix.T, emissions[:, ::-1])[:, ::-1]
    predicted = np.column_stack([(0.5, 0.5), transition_matrix.T @ forward[:, :-1]])
    state_weights = predicted * backward
    normalisers = state_weights.sum(axis=0)
    expected_counts = transition_matrix * (
        forward[:, :-1] @ (backward / normalisers)[:, 1:].T
    )
    return (
        state_weights / normalisers,
        expected_counts,
        np.log((predicted * emissions).sum(axis=0)).sum(),
    )


def _run_forward_filter(
    transition_matrix: np.ndarray, emissions: np.ndarray
) -> np.ndarray:
    """Return each day's filtered state probabilities, given the observations up to that day.

    These are cumulative products of 2x2 matrices, computed with a parallel prefix scan so that the
    loop takes log2(days) iterations instead of one per day.
    """
    products = transition_matrix[:, :, None] * emissions
    products[:, :, 0] = emissions[:, 0]
    offset = 1
    while offset < emissions.shape[1]:
        combined = np.einsum(
            "ijt,jkt->ikt", products[:, :, :-offset], products[:, :, offset:]
        )
        products[:, :, offset:] = combined / combined.sum(axis=(0, 1))
        offset *= 2
    return products[0] / products[0].sum(axis=0)

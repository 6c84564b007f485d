"""Next-month forecasts for currencies, trained on earlier years and scored on later ones.

Every feature of a month is taken from the months before it, so no forecast sees its own future.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, lag, ln, log1p, stddev_samp

from saverscope.functions.numeric import simple_return
from saverscope.functions.statistics import annualised_volatility_pct
from saverscope.operators.series import preceding_window, series_window
from saverscope.plans.marts.currencies import daily_log_returns
from saverscope.plans.marts.staging import select_usd_rates
from saverscope.session import materialize
from saverscope.sources.schemas import CURRENCY_PAIR_KEY

FIRST_SCORED_YEAR = 2025
MIN_RETURNS_PER_MONTH = 10
DEVALUATION_THRESHOLD = 0.05

# Just enough shrinkage to give one finite solution when the training set is tiny or degenerate.
_RIDGE_PENALTY = 1e-4
# The ratio of a normal distribution's deviation to its median absolute value.
_MAD_SCALE_FACTOR = 1.4826
# Monthly moves are clipped to this size in features, since larger ones are mostly bad data.
_MAX_ABS_RETURN = 0.2


def volatility_forecast(
    fx: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Each pair's forecast and actual volatility for every month from `first_scored_year` on.

    Volatility clusters in time and reverts to a level of its own, so its logarithm is regressed
    on that of the last month, the last quarter and all earlier months. Estimates from the median
    move stand beside the plain ones, because a single bad rate cannot inflate them.
    """
    months = series_window(CURRENCY_PAIR_KEY, "month")
    plain = log1p("actual_pct")
    robust = log1p("robust_pct")
    features = {
        "last_month": lag(plain).over(months),
        "long_run": avg(plain).over(preceding_window(months)),
        "robust_last_month": lag(robust).over(months),
        "robust_last_quarter": avg(robust).over(months.rowsBetween(-3, -1)),
        "robust_long_run": avg(robust).over(preceding_window(months)),
    }
    median_move = expr(f"median(abs(log_return)) * {_MAD_SCALE_FACTOR}")
    samples = materialize(
        daily_log_returns(fx)
        .groupBy(*CURRENCY_PAIR_KEY, expr("trunc(rate_date, 'month') AS month"))
        .agg(
            annualised_volatility_pct(stddev_samp("log_return")).alias("actual_pct"),
            annualised_volatility_pct(median_move).alias("robust_pct"),
            expr("count(*) AS returns"),
        )
        .filter(f"returns >= {MIN_RETURNS_PER_MONTH}")
        .withColumns(features)
        .withColumn("previous", expr("lag(struct(month, actual_pct))").over(months))
        .filter("add_months(previous.month, 1) = month"),
        "volatility-samples",
    )
    training = _build_training_set(
        samples, first_scored_year, "log1p(actual_pct)", list(features)
    )
    forecast = "previous.actual_pct"
    if not training.isEmpty():
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(training)
        forecast = (
            f"greatest(expm1({_build_linear_predictor_sql(model, list(features))}), 0D)"
        )
    return samples.filter(f"year(month) >= {first_scored_year}").selectExpr(
        "base_currency",
        "target_currency",
        "month",
        "previous.actual_pct AS previous_pct",
        "actual_pct",
        f"{forecast} AS forecast_pct",
    )


def devaluation_warning(
    fx: DataFrame,
    first_scored_year: int = FIRST_SCORED_YEAR,
    threshold: float = DEVALUATION_THRESHOLD,
) -> DataFrame:
    """The chance that the dollar rises by more than `threshold` in a month, and whether it did.

    A logistic regression on the last month's move and daily turbulence, and on the currency's
    long-run drift and typical move. Unless training saw both outcomes, the probability is 0.5.
    """
    days = series_window(["currency"], "rate_date")
    months = series_window(["currency"], "month")
    # Moves grow with the square root of time, which makes thinly quoted currencies comparable.
    daily_move = """try_divide(abs(ln(double(usd_rate) / prior.usd_rate)),
                               sqrt(datediff(rate_date, prior.rate_date)))"""
    clipped = expr(
        f"greatest(least(monthly_return, {_MAX_ABS_RETURN}D), -{_MAX_ABS_RETURN}D)"
    )
    features = {
        "last_move": lag(clipped).over(months),
        "last_turbulence": ln(lag("median_daily_move").over(months) + 0.0005),
        "drift": avg(clipped).over(preceding_window(months)),
        "typical_move": ln(avg(F.abs(clipped)).over(preceding_window(months)) + 0.002),
    }
    samples = materialize(
        select_usd_rates(fx)
        .withColumn("prior", expr("lag(struct(rate_date, usd_rate))").over(days))
        .groupBy("currency", expr("trunc(rate_date, 'month') AS month"))
        .agg(
            expr("max_by(usd_rate, rate_date) AS close"),
            expr(f"median({daily_move}) AS median_daily_move"),
        )
        .withColumn("prior", expr("lag(struct(month, close))").over(months))
        .filter("add_months(prior.month, 1) = month")
        .withColumn("monthly_return", simple_return("close", "prior.close"))
        .withColumns({**features, "previous_month": lag("month").over(months)})
        .filter("add_months(previous_month, 1) = month")
        .selectExpr(
            "currency", "month", f"monthly_return > {threshold}D AS devalued", *features
        ),
        "devaluation-samples",
    )
    training = _build_training_set(
        samples, first_scored_year, "double(devalued)", list(features)
    )
    probability = "0.5D"
    if training.selectExpr("min(label) < max(label)").first()[0]:
        model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(training)
        probability = (
            f"1 / (1 + exp(-({_build_linear_predictor_sql(model, list(features))})))"
        )
    return samples.filter(f"year(month) >= {first_scored_year}").selectExpr(
        "currency", "month", "devalued", f"{probability} AS probability"
    )


def _build_training_set(
    samples: DataFrame, first_scored_year: int, label: str, features: Sequence[str]
) -> DataFrame:
    return samples.filter(f"year(month) < {first_scored_year}").select(
        expr(f"{label} AS label"), array_to_vector(array(*features)).alias("features")
    )


def _build_linear_predictor_sql(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> str:
    """The fitted linear predictor as SQL, so that scoring stays in generated code."""
    terms = (
        f"({float(weight)}D) * {name}"
        for weight, name in zip(model.coefficients, features)
    )
    return " + ".join([f"({model.intercept}D)", *terms])

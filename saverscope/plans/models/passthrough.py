"""Exchange rate pass-through from depreciation against the dollar to consumer prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, ln, year

from saverscope.functions.numeric import growth_factor, pct_to_factor
from saverscope.operators.series import series_window, last_per_period
from saverscope.plans.marts.alignment import join_markets_on_currency
from saverscope.plans.marts.staging import select_usd_rates

# Two predictors are collinear when 1 - r^2 between them does not exceed this tolerance.
_COLLINEARITY_TOLERANCE = 1e-12


def passthrough_samples(
    markets: DataFrame, fx: DataFrame, inflation: DataFrame
) -> DataFrame:
    """Compute log `inflation`, `depreciation` and `prior_inflation` per market and year."""
    year_end_rates = last_per_period(
        select_usd_rates(fx), ["currency"], "rate_date", "usd_rate", "year"
    )
    previous_row = expr("lag(struct(year, usd_rate, inflation))").over(
        series_window(["country"], "year")
    )
    return (
        join_markets_on_currency(
            markets, year_end_rates.withColumn("year", year("rate_date"))
        )
        .join(inflation.filter("inflation_rate_pct > -100"), ["country", "year"])
        .withColumn("inflation", ln(pct_to_factor("inflation_rate_pct")))
        .withColumn("previous", previous_row)
        .filter("previous.year = year - 1")
        .withColumn("depreciation", ln(growth_factor("usd_rate", "previous.usd_rate")))
        .selectExpr(
            "country",
            "year",
            "inflation",
            "depreciation",
            "previous.inflation AS prior_inflation",
        )
    )


def fit_inflation_passthrough(samples: DataFrame) -> DataFrame:
    """Regress inflation on depreciation and prior inflation by OLS, returning one row per term.

    The covariances come from a single aggregation, and the normal equations are solved in closed
    form. If a predictor is constant or the two are collinear, there is no unique solution and the
    estimates are null.
    """
    moments = samples.selectExpr(
        "depreciation AS d", "prior_inflation AS p", "inflation AS y"
    ).selectExpr(
        "count(*) AS sample_count",
        *(f"avg({name}) AS mean_{name}" for name in "dpy"),
        *(f"min({name}) < max({name}) AS {name}_varies" for name in "dpy"),
        *(
            f"covar_pop({a}, {b}) AS {a}{b}"
            for a, b in ("dd", "dp", "pp", "dy", "py", "yy")
        ),
    )
    is_full_rank = f"d_varies AND p_varies AND dd * pp - dp * dp > {_COLLINEARITY_TOLERANCE} * dd * pp"
    return moments.selectExpr(
        "*",
        f"if({is_full_rank}, dd * pp - dp * dp, NULL) AS determinant",
        "(dy * pp - py * dp) / determinant AS slope_d",
        "(py * dd - dy * dp) / determinant AS slope_p",
    ).selectExpr(
        """stack(3, 'intercept', mean_y - slope_d * mean_d - slope_p * mean_p,
                    'depreciation', slope_d,
                    'prior_inflation', slope_p) AS (term, coefficient)""",
        "sample_count",
        "if(y_varies, try_divide(slope_d * dy + slope_p * py, yy), NULL) AS r_squared",
    )

"""Data quality rules for the staging models, marts and incoming quotes, grouped by model."""

from __future__ import annotations

from saverscope.operators.checks import (
    accepted_range,
    accepted_values,
    not_null,
    unique,
)
from saverscope.plans.marts.assets import CORRELATION_COLUMN_PAIRS
from saverscope.plans.marts.savings import NEGATIVE_RETURN, POSITIVE_RETURN
from saverscope.sources.responses import GOLD_CSV, GOLD_DAILY
from saverscope.sources.schemas import BASE_CURRENCIES

STAGING_RULES = {
    "stg_exchange_rates": [
        unique("id"),
        *not_null("id", "rate", "rate_date"),
        accepted_values("base_currency", BASE_CURRENCIES),
    ],
    "stg_gold_prices": [
        unique("id"),
        *not_null("id", "gold_close_usd"),
        accepted_values("source", [GOLD_CSV.source, GOLD_DAILY.source]),
    ],
    "stg_index_levels": [
        unique("id"),
        unique("country", "index_date"),
        *not_null("id", "index_date", "asi_value"),
    ],
    "stg_inflation": [unique("id"), *not_null("id", "inflation_rate_pct")],
    "stg_interest_rates": [unique("id"), *not_null("id", "deposit_rate_pct")],
}

MART_RULES = {
    "purchasing_power": [
        unique("country", "year"),
        *not_null(
            "year",
            "inflation_rate_pct",
            "cumulative_inflation_factor",
            "real_value_of_1m",
        ),
    ],
    "fx_history": [
        *not_null("base_currency", "month", "avg_monthly_rate"),
        accepted_values("base_currency", BASE_CURRENCIES),
    ],
    "real_savings_return": [
        unique("country", "year"),
        *not_null("year", "inflation_rate_pct", "deposit_rate_pct"),
        *not_null(
            "approx_real_return_pct", "fisher_real_return_pct", "real_return_flag"
        ),
        accepted_values("real_return_flag", [POSITIVE_RETURN, NEGATIVE_RETURN]),
    ],
    "returns_comparison": [
        unique("country", "price_date"),
        *not_null("price_date", "usd_rate", "gold_close_usd", "asi_value"),
        *not_null("usd_position", "gold_position", "index_position"),
    ],
    "fx_volatility": [
        unique("base_currency", "target_currency", "rate_date"),
        *not_null("base_currency", "rate_date", "rate"),
    ],
    "gold_local_price": [
        unique("country", "price_date"),
        *not_null("price_date", "gold_close_usd", "usd_rate"),
        *not_null("gold_price_per_oz", "gold_price_per_gram"),
    ],
    "index_drawdown": [
        unique("country", "index_date"),
        *not_null(
            "index_date", "asi_value", "running_peak_to_date", "drawdown_from_peak_pct"
        ),
        accepted_range("drawdown_from_peak_pct", high="0"),
    ],
    "annual_summary": [unique("country", "year"), *not_null("year")],
    "asset_correlation": [
        *not_null("months_used"),
        *(accepted_range(name, "-1", "1") for name in CORRELATION_COLUMN_PAIRS),
    ],
}

QUOTE_RULES = [
    *not_null("rate", "rate_date"),
    accepted_values("base_currency", BASE_CURRENCIES),
    accepted_range("rate", low="0.000001"),
    accepted_range("rate_date", low="DATE '2020-01-01'", high="date(fetched_at)"),
]

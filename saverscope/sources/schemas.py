"""Explicit schemas for all input tables. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass

HOME_COUNTRY = "NG"
USD = "USD"
BASE_CURRENCIES = ("USD", "GBP", "EUR")
GOLD_SYMBOL = "XAU"
DEPOSIT_RATE_TYPE = "deposit"

# The target currency comes first because its higher cardinality speeds up sorts.
CURRENCY_PAIR_KEY = ("target_currency", "base_currency")

# Maximum lengths, in characters, of stored string columns.
MAX_BASE_LENGTH = 3
MAX_SERIES_LENGTH = 10
MAX_SOURCE_LENGTH = 50


@dataclass(frozen=True)
class SeriesTable:
    """Definition of a time series table with one current value per series and day or year.

    Cross-table reports identify a series by two labels: `series` (a currency, a country or gold)
    and `base` (the base currency, or an empty string).
    """

    name: str
    own_columns: str
    series_keys: tuple[str, ...]
    period: str
    period_type: str
    value: str
    value_type: str
    series_label: str
    base_label: str = "''"
    # Whether a revision also overwrites the row's `source`.
    source_follows_value: bool = False

    @property
    def key(self) -> tuple[str, ...]:
        """The natural key columns."""
        return (*self.series_keys, self.period)

    @property
    def is_daily(self) -> bool:
        return self.period_type == "date"

    @property
    def schema(self) -> str:
        return f"id bigint, {self.own_columns}, source string, loaded_at timestamp_ntz"

    @property
    def columns(self) -> list[str]:
        return [column_ddl.split()[0] for column_ddl in self.schema.split(", ")]

    @property
    def labels(self) -> tuple[str, str, str]:
        """SQL expressions for the `table_name`, `series` and `base` report columns."""
        return (
            f"'{self.name}' AS table_name",
            f"{self.series_label} AS series",
            f"{self.base_label} AS base",
        )


EXCHANGE_RATES = SeriesTable(
    name="exchange_rates",
    own_columns="base_currency string, target_currency string, rate decimal(18,6), rate_date date",
    series_keys=CURRENCY_PAIR_KEY,
    period="rate_date",
    period_type="date",
    value="rate",
    value_type="decimal(18,6)",
    series_label="target_currency",
    base_label="base_currency",
)
GOLD_PRICES = SeriesTable(
    name="gold_prices",
    own_columns="price_date date, close_usd decimal(10,2)",
    series_keys=(),
    period="price_date",
    period_type="date",
    value="close_usd",
    value_type="decimal(10,2)",
    series_label=f"'{GOLD_SYMBOL}'",
    source_follows_value=True,
)
INDEX_LEVELS = SeriesTable(
    name="index_levels",
    own_columns="country string, index_date date, asi_value decimal(14,2)",
    series_keys=("country",),
    period="index_date",
    period_type="date",
    value="asi_value",
    value_type="decimal(14,2)",
    series_label="country",
)
INFLATION = SeriesTable(
    name="inflation",
    own_columns="country string, year int, inflation decimal(18,14)",
    series_keys=("country",),
    period="year",
    period_type="int",
    value="inflation",
    value_type="decimal(18,14)",
    series_label="country",
)
INTEREST_RATES = SeriesTable(
    name="interest_rates",
    own_columns="country string, year int, rate_type string, rate_pct decimal(18,14)",
    series_keys=("country", "rate_type"),
    period="year",
    period_type="int",
    value="rate_pct",
    value_type="decimal(18,14)",
    series_label="country",
)
SERIES_TABLES = (EXCHANGE_RATES, GOLD_PRICES, INDEX_LEVELS, INFLATION, INTEREST_RATES)

# Wide enough to hold values from any series table without loss of precision.
COMMON_VALUE_TYPE = "decimal(26,14)"

SCHEMAS = {
    **{table.name: table.schema for table in SERIES_TABLES},
    "markets": "country string, currency string, market_name string, peer_group string",
    "feed_responses": (
        "response_id bigint, feed string, base string, quote string, country string, "
        "range_start date, request_date date, status int, fetched_at timestamp_ntz, body string"
    ),
    "fx_quotes": (
        "quote_id bigint, base_currency string, target_currency string, rate decimal(18,6), "
        "rate_date date, source string, fetched_at timestamp_ntz"
    ),
    "lookup_requests": (
        "request_id bigint, route string, country string, base string, start_date date, "
        "end_date date, start_year int, end_year int, row_limit int, requested_at timestamp_ntz"
    ),
}

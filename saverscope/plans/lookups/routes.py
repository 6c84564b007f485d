"""Route definitions and parameter validation for lookup requests."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from saverscope.sources.schemas import BASE_CURRENCIES

DEFAULT_ROW_LIMIT = 1000
MAX_ROW_LIMIT = 5000

PARAMETER_TYPES = {
    "country": "string",
    "base": "string",
    "start_date": "date",
    "end_date": "date",
    "start_year": "bigint",
    "end_year": "bigint",
    "row_limit": "bigint",
}

ACCEPTED = "accepted"
NOT_FOUND = "not_found"

# HTTP status code for each verdict.
HTTP_STATUS_BY_VERDICT = {
    ACCEPTED: 200,
    "bad_base": 400,
    "reversed_range": 400,
    "unknown_route": 404,
    NOT_FOUND: 404,
    "missing_parameter": 422,
    "bad_limit": 422,
}


class ParameterUsage(Enum):
    """Whether a route ignores, accepts or requires a parameter."""

    IGNORED = "ignored"
    OPTIONAL = "optional"
    REQUIRED = "required"


@dataclass(frozen=True)
class Route:
    """A route's source table and accepted parameters.

    `subject` is the lookup key column, matched against the request's country or that country's
    currency; gold has none. A route that accepts dates also accepts a row limit. A `latest` route
    returns only the most recent `period` of each series.
    """

    table: str
    subject: str | None = "country"
    period: str | None = None
    latest: bool = False
    base: ParameterUsage = ParameterUsage.IGNORED
    dates: ParameterUsage = ParameterUsage.IGNORED
    years: ParameterUsage = ParameterUsage.IGNORED

    @property
    def has_limit(self) -> bool:
        return self.dates is not ParameterUsage.IGNORED

    @property
    def order(self) -> list[str]:
        """Sort columns for the result rows."""
        base_cols = [] if self.base is ParameterUsage.IGNORED else ["base_currency"]
        return [*base_cols, self.period] if self.period else base_cols


CURRENCY_COLUMN = "target_currency"

ROUTES = {
    "fx_latest": Route(
        "exchange_rates",
        CURRENCY_COLUMN,
        "rate_date",
        latest=True,
        base=ParameterUsage.OPTIONAL,
    ),
    "fx_range": Route(
        "exchange_rates",
        CURRENCY_COLUMN,
        "rate_date",
        base=ParameterUsage.REQUIRED,
        dates=ParameterUsage.REQUIRED,
    ),
    "gold_latest": Route("gold_prices", None, "price_date", latest=True),
    "gold_range": Route(
        "gold_prices", None, "price_date", dates=ParameterUsage.REQUIRED
    ),
    "index_latest": Route("index_levels", period="index_date", latest=True),
    "index_range": Route(
        "index_levels", period="index_date", dates=ParameterUsage.REQUIRED
    ),
    "inflation_latest": Route("inflation", period="year", latest=True),
    "inflation_range": Route("inflation", period="year", years=ParameterUsage.OPTIONAL),
    "interest_latest": Route("interest_rates", period="year", latest=True),
    "interest_range": Route(
        "interest_rates", period="year", years=ParameterUsage.OPTIONAL
    ),
    "purchasing_power": Route(
        "purchasing_power", period="year", years=ParameterUsage.OPTIONAL
    ),
    "real_savings_return": Route("real_savings_return", period="year"),
    "returns_comparison": Route(
        "returns_comparison", period="price_date", dates=ParameterUsage.OPTIONAL
    ),
    "fx_volatility": Route(
        "fx_volatility",
        CURRENCY_COLUMN,
        "rate_date",
        base=ParameterUsage.OPTIONAL,
        dates=ParameterUsage.OPTIONAL,
    ),
    "gold_local_price": Route(
        "gold_local_price", period="price_date", dates=ParameterUsage.OPTIONAL
    ),
    "index_drawdown": Route(
        "index_drawdown", period="index_date", dates=ParameterUsage.OPTIONAL
    ),
    "annual_summary": Route(
        "annual_summary", period="year", years=ParameterUsage.OPTIONAL
    ),
    "asset_correlation": Route("asset_correlation"),
}

# Takes no parameters and returns the same rows for every request; see `catalog.explode_indicators`.
CATALOG_ROUTE = "indicators"


def build_route_predicate(condition: Callable[[Route], bool]) -> str:
    """Build a SQL predicate matching requests whose `route` satisfies `condition`."""
    return f"route IN ({', '.join(repr(name) for name, route in ROUTES.items() if condition(route))})"


VERDICT_SQL = f"""
    CASE WHEN NOT route IN {(*ROUTES, CATALOG_ROUTE)} THEN 'unknown_route'
         WHEN {build_route_predicate(lambda route: route.dates is ParameterUsage.REQUIRED)}
              AND (start_date IS NULL OR end_date IS NULL) THEN 'missing_parameter'
         WHEN {build_route_predicate(lambda route: route.base is ParameterUsage.REQUIRED)}
              AND base IS NULL THEN 'missing_parameter'
         WHEN {build_route_predicate(lambda route: route.has_limit)}
              AND row_limit NOT BETWEEN 1 AND {MAX_ROW_LIMIT} THEN 'bad_limit'
         WHEN {build_route_predicate(lambda route: route.base is not ParameterUsage.IGNORED)}
              AND upper(base) NOT IN {BASE_CURRENCIES} THEN 'bad_base'
         WHEN {build_route_predicate(lambda route: route.dates is not ParameterUsage.IGNORED)}
              AND start_date > end_date THEN 'reversed_range'
         WHEN {build_route_predicate(lambda route: route.years is not ParameterUsage.IGNORED)}
              AND start_year > end_year THEN 'reversed_range'
         ELSE '{ACCEPTED}' END"""


def add_http_status(df: DataFrame) -> DataFrame:
    """Add the HTTP `status` for each row's `verdict`."""
    when_clauses = " ".join(
        f"WHEN '{verdict}' THEN {status}"
        for verdict, status in HTTP_STATUS_BY_VERDICT.items()
    )
    return df.withColumn("status", expr(f"CASE verdict {when_clauses} END"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's verdict and status, based only on its parameters.

    Parameters that a route does not accept are ignored, even if they are invalid.
    """
    return add_http_status(
        requests.selectExpr("request_id", "route", f"{VERDICT_SQL} AS verdict")
    )

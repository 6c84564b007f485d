"""Compute the final status and result row count of each lookup request."""

from __future__ import annotations

from pyspark.sql import DataFrame

from saverscope.operators.frames import union_all
from saverscope.operators.skew import salted_join
from saverscope.plans.lookups.catalog import INDICATORS
from saverscope.plans.lookups.ranges import (
    build_result_count_sql,
    collect_series_arrays,
)
from saverscope.plans.lookups.routes import (
    ACCEPTED,
    CATALOG_ROUTE,
    CURRENCY_COLUMN,
    DEFAULT_ROW_LIMIT,
    NOT_FOUND,
    ROUTES,
    VERDICT_SQL,
    Route,
    ParameterUsage,
    build_route_predicate,
    add_http_status,
)
from saverscope.plans.marts.registry import MARTS
from saverscope.plans.marts.staging import Staging
from saverscope.sources.inputs import Tables
from saverscope.sources.schemas import HOME_COUNTRY


def compute_request_outcomes(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return `rows_served`, verdict and status per request; valid ones with no rows are `not_found`.

    Result rows are never materialized. Only each route's periods are computed, and the row count
    comes from the positions of the request's range bounds in its subject's sorted periods.
    """
    staging = Staging(tables)

    def load_periods(route_name: str, route: Route) -> DataFrame:
        is_stored = tables.has(route.table)
        df = (
            tables.read(route.table) if is_stored else MARTS[route.table].build(staging)
        )
        return _select_route_periods(route_name, route, df)

    route_periods = union_all(
        load_periods(name, route) for name, route in ROUTES.items()
    )
    series = collect_series_arrays(route_periods, ["route", "subject"], "period")
    normalized_requests = _normalize_requests(requests, staging.markets)
    rows_served_sql = f"""
        CASE WHEN route = '{CATALOG_ROUTE}' THEN {len(INDICATORS)}L
             WHEN verdict != '{ACCEPTED}' OR series IS NULL THEN 0L
             ELSE least({build_result_count_sql("period")}, row_limit) END"""
    return add_http_status(
        salted_join(
            normalized_requests, series, ["route", "subject"], "request_id", "left"
        ).selectExpr(
            "request_id",
            "route",
            f"{rows_served_sql} AS rows_served",
            f"if(verdict = '{ACCEPTED}' AND rows_served = 0, '{NOT_FOUND}', verdict) AS verdict",
        )
    )


def _select_route_periods(route_name: str, route: Route, df: DataFrame) -> DataFrame:
    """Project a route's rows to the columns that requests filter on."""
    period_sql = route.period if route.years is not ParameterUsage.IGNORED else "0"
    projected = df.selectExpr(
        f"'{route_name}' AS route",
        f"{route.subject or repr('')} AS subject",
        (
            "base_currency"
            if route.base is not ParameterUsage.IGNORED
            else "string(NULL) AS base_currency"
        ),
        f"{f'unix_date({route.period})' if route.has_limit else period_sql} AS period",
    )
    return projected.distinct() if route.latest else projected


def _normalize_requests(requests: DataFrame, markets: DataFrame) -> DataFrame:
    """Normalize requests to one schema, nulling range bounds and limits that a route ignores."""
    is_date_route = build_route_predicate(lambda route: route.has_limit)
    is_year_route = build_route_predicate(
        lambda route: route.years is not ParameterUsage.IGNORED
    )

    def build_bound_sql(bound: str) -> str:
        when_clauses = f"WHEN {is_date_route} THEN unix_date({bound}_date) WHEN {is_year_route} THEN {bound}_year"
        return f"CASE {when_clauses} END AS range_{bound}"

    subject_sql = f"""
        CASE WHEN {build_route_predicate(lambda route: route.subject == CURRENCY_COLUMN)} THEN currency
             WHEN {build_route_predicate(lambda route: route.subject is None)} THEN ''
             ELSE country END"""
    normalized = requests.selectExpr(
        "request_id",
        "route",
        f"{VERDICT_SQL} AS verdict",
        f"upper(coalesce(country, '{HOME_COUNTRY}')) AS country",
        "upper(base) AS base",
        build_bound_sql("start"),
        build_bound_sql("end"),
        f"if({is_date_route}, coalesce(row_limit, {DEFAULT_ROW_LIMIT}), NULL) AS row_limit",
    )
    currencies = markets.select("country", "currency")
    with_currency = salted_join(
        normalized, currencies, ["country"], "request_id", "left"
    )
    # Give requests with no matching market a unique subject to avoid skew on a null join key.
    return with_currency.selectExpr(
        "*", f"coalesce({subject_sql}, concat('no market ', request_id)) subject"
    )

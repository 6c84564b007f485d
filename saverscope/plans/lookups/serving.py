"""Serve lookup requests.

Stored series are returned uncleaned, including the zero and negative prices that the marts filter
out. Marts are computed only for the requested markets, but over their full history, so a narrow
range never changes an anchor date, a running peak or the start of compounding.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, row_number, trunc

from saverscope.functions.calendar import explode_months
from saverscope.operators.frames import latest_per_key, scalar_aggregate
from saverscope.operators.series import series_window
from saverscope.operators.skew import salted_join
from saverscope.plans.lookups.catalog import explode_indicators
from saverscope.plans.lookups.ranges import explode_result_rows, collect_series_arrays
from saverscope.plans.lookups.routes import (
    ACCEPTED,
    CATALOG_ROUTE,
    CURRENCY_COLUMN,
    DEFAULT_ROW_LIMIT,
    PARAMETER_TYPES,
    ROUTES,
    HTTP_STATUS_BY_VERDICT,
    VERDICT_SQL,
    Route,
    ParameterUsage,
)
from saverscope.plans.marts.registry import read_or_build
from saverscope.session import get_shuffle_partitions
from saverscope.sources.inputs import Tables
from saverscope.sources.schemas import HOME_COUNTRY

_METADATA_COLUMNS = {"id", "source", "loaded_at", "delivery_id"}
_OUTPUT_COLUMN_ALIASES = {"inflation": "inflation_rate_pct"}

# A date range request can return thousands of rows, so keep the number per salt bucket low.
_RANGES_PER_SALT = 64


class RequestError(ValueError):
    """Raised when a request fails validation."""

    def __init__(self, verdict: str) -> None:
        super().__init__(f"{verdict} (status {HTTP_STATUS_BY_VERDICT[verdict]})")
        self.verdict = verdict
        self.status = HTTP_STATUS_BY_VERDICT[verdict]


class _MarketFilteredTables:
    """Table provider that filters market data to the given countries or currencies."""

    def __init__(self, tables: Tables, subjects: DataFrame) -> None:
        self.spark, self.has = tables.spark, tables.has
        self._tables, self._subjects = tables, subjects

    def read(self, name: str) -> DataFrame:
        df = self._tables.read(name)
        filter_keys = self._subjects
        if CURRENCY_COLUMN in df.columns and filter_keys.columns != [CURRENCY_COLUMN]:
            filter_keys = self.read("markets").selectExpr(
                f"currency AS {CURRENCY_COLUMN}"
            )
        if filter_keys.columns[0] not in df.columns:
            return df
        return df.join(filter_keys, filter_keys.columns, "left_semi").select(
            *df.columns
        )


def serve_requests(tables: Tables, route_name: str, requests: DataFrame) -> DataFrame:
    """Serve all valid `requests` for one route as a batch, tagging result rows with `request_id`.

    Routes with a row limit return the oldest rows, numbered by `row_no`. Requests that are
    invalid or match no data produce no rows.
    """
    if route_name == CATALOG_ROUTE:
        route_requests = requests.filter(f"route = '{CATALOG_ROUTE}'")
        return route_requests.select("request_id", explode_indicators())
    route = ROUTES[route_name]
    valid_requests = requests.filter(
        f"route = '{route_name}' AND {VERDICT_SQL} = '{ACCEPTED}'"
    )
    normalized_requests = valid_requests.selectExpr(
        "request_id", *_build_parameter_exprs(route)
    )
    route_requests = normalized_requests
    if route.subject == CURRENCY_COLUMN:
        route_requests = salted_join(
            normalized_requests,
            _read_market_currencies(tables),
            ["country"],
            "request_id",
        )
    if route.has_limit and route.subject:
        return _serve_range_requests(
            route,
            route_requests,
            read_requested_rows(tables, route, normalized_requests),
        )

    route_rows = read_route_rows(tables, route)
    if route.has_limit:
        ranked = _join_and_rank_by_month(route, route_requests, route_rows).filter(
            "row_no <= row_limit"
        )
        return ranked.selectExpr("request_id", "row_no", *route_rows.columns)
    if route.subject:
        matched = salted_join(
            route_requests, route_rows, [route.subject], "request_id"
        ).filter(_build_request_filter(route))
        return matched.selectExpr("request_id", *route_rows.columns)
    row_subquery = route_rows.selectExpr("struct(*)").scalar()
    return (
        route_requests.withColumn("row", row_subquery)
        .filter("row IS NOT NULL")
        .select("request_id", "row.*")
    )


def lookup(
    tables: Tables, route_name: str, **parameters: str | int | date | None
) -> DataFrame:
    """Return the sorted result of a single request, with its filters pushed down to the file scan.

    `parameters` accepts any key in `PARAMETER_TYPES`. Raises `RequestError` if validation fails.
    """
    if unknown_params := parameters.keys() - PARAMETER_TYPES.keys():
        raise TypeError(f"No route takes {', '.join(sorted(unknown_params))}")
    if route_name == CATALOG_ROUTE:
        return tables.spark.range(1, numPartitions=1).select(explode_indicators())
    if route_name not in ROUTES:
        raise RequestError("unknown_route")
    route = ROUTES[route_name]
    raw_request = tables.spark.range(1, numPartitions=1).select(
        lit(route_name).alias("route"),
        *(
            lit(parameters.get(name)).cast(dtype).alias(name)
            for name, dtype in PARAMETER_TYPES.items()
        ),
    )
    request = raw_request.selectExpr(
        f"{VERDICT_SQL} AS verdict", *_build_parameter_exprs(route)
    ).first()
    if request.verdict != ACCEPTED:
        raise RequestError(request.verdict)

    route_rows = read_route_rows(tables, route)
    filter_literals = {
        name: lit(request[name]) for name in ("base", "range_start", "range_end")
    }
    filtered = (
        route_rows.withColumns(filter_literals)
        .filter(_build_request_filter(route))
        .drop(*filter_literals)
    )
    if route.subject == CURRENCY_COLUMN:
        market = (
            tables.read("markets").filter(col("country") == request.country).first()
        )
        filtered = filtered.filter(
            col(CURRENCY_COLUMN) == (market.currency if market else None)
        )
    elif route.subject:
        filtered = filtered.filter(col("country") == request.country)
    ordered = filtered.orderBy(*route.order, *route_rows.columns)
    return ordered.limit(request.row_limit) if route.has_limit else ordered


def read_route_rows(tables: Tables, route: Route) -> DataFrame:
    """Read all rows that a route can return, casting decimals to doubles."""
    table = read_or_build(tables, route.table)
    df = table.selectExpr(
        *(
            (
                f"double({name}) AS {_OUTPUT_COLUMN_ALIASES.get(name, name)}"
                if "decimal" in dtype
                else name
            )
            for name, dtype in table.dtypes
            if name not in _METADATA_COLUMNS
        )
    )
    if not route.latest:
        return df
    series_keys = [
        name
        for name in (route.subject, *route.order)
        if name not in (None, route.period)
    ]
    if "rate_type" in df.columns:
        # A year can have several rate types; break ties by taking the first in code point order.
        latest_rate = expr(
            "min(struct(-bigint(year), year, rate_type, rate_pct)) AS newest"
        )
        return (
            df.groupBy(*series_keys)
            .agg(latest_rate)
            .select(*series_keys, "newest.*")
            .select(*df.columns)
        )
    return latest_per_key(df, series_keys, [route.period]).select(*df.columns)


def read_requested_rows(tables: Tables, route: Route, requests: DataFrame) -> DataFrame:
    """Filter `read_route_rows` to each requested subject, from its first to last requested date."""
    date_ranges = _aggregate_date_ranges(requests, "country")
    if route.subject == CURRENCY_COLUMN:
        date_ranges = _aggregate_date_ranges(
            date_ranges.join(_read_market_currencies(tables), "country"),
            CURRENCY_COLUMN,
        )
    if not tables.has(route.table):
        tables = _MarketFilteredTables(tables, date_ranges.select(route.subject))
    join_condition = f"{route.subject} = subject AND {route.period} BETWEEN range_start AND range_end"
    subject_ranges = date_ranges.withColumnRenamed(route.subject, "subject")
    return read_route_rows(tables, route).join(
        subject_ranges, expr(join_condition), "left_semi"
    )


def _aggregate_date_ranges(requests: DataFrame, key_col: str) -> DataFrame:
    return requests.groupBy(key_col).agg(
        expr(f"min(coalesce(range_start, DATE '{date.min}')) AS range_start"),
        expr(f"max(coalesce(range_end, DATE '{date.max}')) AS range_end"),
    )


def _read_market_currencies(tables: Tables) -> DataFrame:
    return tables.read("markets").selectExpr(
        "country", f"currency AS {CURRENCY_COLUMN}"
    )


def _build_parameter_exprs(route: Route) -> list[str]:
    unit = "date" if route.years is ParameterUsage.IGNORED else "year"
    return [
        f"upper(coalesce(country, '{HOME_COUNTRY}')) AS country",
        "upper(base) AS base",
        f"start_{unit} AS range_start",
        f"end_{unit} AS range_end",
        f"coalesce(row_limit, {DEFAULT_ROW_LIMIT}) AS row_limit",
    ]


def _build_request_filter(route: Route) -> Column:
    """Build the predicate that matches rows against a request's base currency and range."""
    conditions = ["true"]
    if route.base is not ParameterUsage.IGNORED:
        conditions.append("(base IS NULL OR base = base_currency)")
    if (
        route.dates is not ParameterUsage.IGNORED
        or route.years is not ParameterUsage.IGNORED
    ):
        conditions.append(f"(range_start IS NULL OR {route.period} >= range_start)")
        conditions.append(f"(range_end IS NULL OR {route.period} <= range_end)")
    return expr(" AND ".join(conditions))


def _serve_range_requests(
    route: Route, requests: DataFrame, route_rows: DataFrame
) -> DataFrame:
    join_keys = [route.subject]
    series = collect_series_arrays(route_rows, join_keys, route.period)
    joined = salted_join(
        requests, series, join_keys, "request_id", rows_per_salt=_RANGES_PER_SALT
    )
    results = explode_result_rows(joined, route.period, ["request_id", *join_keys])
    return results.select("request_id", "row_no", *route_rows.columns)


def _join_and_rank_by_month(
    route: Route, requests: DataFrame, route_rows: DataFrame
) -> DataFrame:
    """Range-join requests to a single daily series by month and number each request's rows.

    The series has at most one row per date, so it is small enough to broadcast.
    """
    date_bounds = scalar_aggregate(
        route_rows, f"struct(min({route.period}) AS first, max({route.period}) AS last)"
    )
    months = explode_months(
        "greatest(range_start, stored.first)", "least(range_end, stored.last)"
    )
    return (
        requests.repartition(
            get_shuffle_partitions(requests.sparkSession), "request_id"
        )
        .withColumn("stored", date_bounds)
        .withColumn("month", months)
        .join(
            broadcast(route_rows.withColumn("month", trunc(route.period, "month"))),
            "month",
        )
        .filter(_build_request_filter(route))
        .withColumn(
            "row_no", row_number().over(series_window(["request_id"], *route.order))
        )
    )

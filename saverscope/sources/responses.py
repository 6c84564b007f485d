"""Decoding and validation of raw data provider responses.

Each distinct response is decoded on its own row, in a single pass over all feeds, so an invalid
entry rejects only the response that contains it. A feed defines only how to parse its body into
an array of string entries; type casting and validation are shared.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from saverscope.functions.parsing import (
    allow_duplicate_json_keys,
    let_sql,
    split_csv_fields,
    split_csv_lines,
    cast_variant,
    variant_to_string,
    is_json_null_or_missing,
    parse_date,
    parse_integer,
    parse_json,
    parse_number,
)
from saverscope.sources.schemas import (
    COMMON_VALUE_TYPE,
    DEPOSIT_RATE_TYPE,
    EXCHANGE_RATES,
    GOLD_PRICES,
    GOLD_SYMBOL,
    INDEX_LEVELS,
    INFLATION,
    INTEREST_RATES,
    MAX_BASE_LENGTH,
    MAX_SERIES_LENGTH,
    SeriesTable,
)

HTTP_OK = 200


def _build_entry_sql(series: str, period: str, value: str, base: str = "''") -> str:
    return f"named_struct('series', {series}, 'base', {base}, 'period', {period}, 'value', {value})"


def _parse_body_sql(data_type: str) -> str:
    return cast_variant(parse_json("body"), data_type)


def _parse_fx_daily_sql() -> str:
    """Build SQL to extract the first rate, using the request date even if the body's differs."""
    entry_sql = _build_entry_sql(
        "quote", "string(request_date)", "item.rate", base="base"
    )
    return f"transform(slice({_parse_body_sql('array<struct<rate: string>>')}, 1, 1), item -> {entry_sql})"


def _parse_fx_range_sql() -> str:
    """Build SQL to extract every rate, using the dates in the response body."""
    entry_sql = _build_entry_sql("quote", "item.date", "item.rate", base="base")
    return f"transform({_parse_body_sql('array<struct<date: string, rate: string>>')}, item -> {entry_sql})"


def _parse_index_sql() -> str:
    """Build SQL to extract the history of a successful response; a closed market has no entries."""
    history_sql = cast_variant(
        "reply.history", "array<struct<date: string, value: string>>"
    )
    return let_sql(
        "reply",
        _parse_body_sql("struct<success: variant, history: variant>"),
        f"""CASE WHEN to_json(reply.success) = 'true' AND NOT {is_json_null_or_missing("reply.history")}
                 THEN transform({history_sql}, item -> {_build_entry_sql("country", "item.date", "item.value")})
                 WHEN reply IS NOT NULL THEN array() END""",
    )


def _parse_gold_quote_sql() -> str:
    """Build SQL to extract the close, falling back to the spot price.

    A response with an `error` key has no entries.
    """

    def null_if_zero(field: str) -> str:
        is_zero_sql = f"try_cast(to_json({field}) AS DOUBLE) <=> 0"
        return f"CASE WHEN NOT {is_zero_sql} THEN {cast_variant(field, 'string')} END"

    close_prices_sql = (
        f"{null_if_zero('reply.price_close')}, {null_if_zero('reply.close')}"
    )
    price_sql = f"coalesce({close_prices_sql}, reply.price)"
    entry_sql = _build_entry_sql(f"'{GOLD_SYMBOL}'", "string(request_date)", price_sql)
    return let_sql(
        "reply",
        _parse_body_sql(
            "struct<error: variant, price_close: variant, close: variant, price: string>"
        ),
        f"""CASE WHEN reply IS NOT NULL THEN
                filter(array({entry_sql}), item -> reply.error IS NULL AND item.value IS NOT NULL)
            END""",
    )


def _parse_gold_csv_sql() -> str:
    """Build SQL to extract CSV rows with both a Date and a Close, locating columns by header."""

    def get_field(column: str) -> str:
        return f"get(cells, int(array_position(get(sheet, 0), '{column}')) - 1)"

    entry_sql = _build_entry_sql(
        f"'{GOLD_SYMBOL}'", get_field("Date"), get_field("Close")
    )
    return let_sql(
        "sheet",
        f"transform({split_csv_lines('body')}, line -> {split_csv_fields('line')})",
        f"""CASE WHEN array_contains(get(sheet, 0), 'Date')
                  AND array_contains(get(sheet, 0), 'Close')
                 THEN filter(transform(slice(sheet, 2, array_size(sheet)), cells -> {entry_sql}),
                             item -> item.period != '' AND item.value != '') END""",
    )


def _parse_annual_sql() -> str:
    """Build SQL to extract a `[metadata, records]` page, skipping null (withdrawn) values."""
    records_sql = cast_variant(
        "get(page, 1)",
        "array<struct<country: struct<id: variant>, date: string, value: string>>",
    )
    entry_sql = _build_entry_sql(
        variant_to_string("item.country.id"), "item.date", "item.value"
    )
    return let_sql(
        "page",
        _parse_body_sql("array<variant>"),
        f"""CASE WHEN NOT {is_json_null_or_missing("get(page, 1)")}
                 THEN transform(filter({records_sql}, item -> item.value IS NOT NULL), item -> {entry_sql})
                 WHEN page IS NOT NULL THEN array() END""",
    )


@dataclass(frozen=True)
class Feed:
    """A type of provider request, with its target table and parser.

    `entries` is a SQL expression that parses a raw response into (series, base, period, value)
    string entries, or returns null if the body does not match the feed's format.
    """

    name: str
    table: SeriesTable
    source: str
    entries: str


FX_DAILY = Feed("fx_daily", EXCHANGE_RATES, "frankfurter", _parse_fx_daily_sql())
FX_RANGE = Feed("fx_range", EXCHANGE_RATES, "frankfurter", _parse_fx_range_sql())
GOLD_DAILY = Feed("gold_daily", GOLD_PRICES, "goldapi", _parse_gold_quote_sql())
GOLD_CSV = Feed("gold_csv", GOLD_PRICES, "stooq", _parse_gold_csv_sql())
INDEX_DAILY = Feed("index_daily", INDEX_LEVELS, "ngxpulse", _parse_index_sql())
INDEX_RANGE = Feed("index_range", INDEX_LEVELS, "ngxpulse", _parse_index_sql())
INFLATION_PAGES = Feed("inflation", INFLATION, "worldbank", _parse_annual_sql())
DEPOSIT_PAGES = Feed("deposit", INTEREST_RATES, "worldbank", _parse_annual_sql())

DAILY_FEEDS = (FX_DAILY, GOLD_DAILY, INDEX_DAILY)
HISTORY_FEEDS = (FX_RANGE, GOLD_CSV, INDEX_RANGE)
ANNUAL_FEEDS = (INFLATION_PAGES, DEPOSIT_PAGES)
FEEDS = (*DAILY_FEEDS, *HISTORY_FEEDS, *ANNUAL_FEEDS)

_REJECTION_REASON_SQL = f"""
    CASE WHEN entries IS NULL THEN 'malformed_body'
         WHEN exists(entries, entry -> entry.series IS NULL OR entry.base IS NULL)
              THEN 'missing_code'
         WHEN exists(entries, entry -> length(entry.series) > {MAX_SERIES_LENGTH}
                                       OR length(entry.base) > {MAX_BASE_LENGTH})
              THEN 'code_too_long'
         WHEN exists(entries, entry -> entry.period IS NULL) THEN 'bad_period'
         WHEN exists(entries, entry -> entry.value IS NULL) THEN 'bad_value'
         WHEN array_size(entries) > array_size(array_distinct(
                  transform(entries, entry -> concat(entry.period, ' ', entry.series))))
              THEN 'repeated_key'
    END"""


def filter_by_feeds(responses: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the rows that belong to one of `feeds`."""
    return responses.filter(_build_feed_predicate(feeds))


def decode_responses(responses: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Deduplicate and decode responses, adding `outcome`, failure `reason` and parsed `entries`.

    The outcome is `unknown_feed`, `failed` (timeout or HTTP error), `empty` (a valid body with no
    entries), `rejected` or `accepted`. Duplicates are collapsed first and counted in `deliveries`.
    That shuffle is much cheaper than parsing and distributes the parsing evenly across the
    cluster. The body is retained only for responses that cannot be loaded.
    """
    allow_duplicate_json_keys(responses.sparkSession)
    entries_sql = f"CASE WHEN status = {HTTP_OK} THEN {_build_feed_case_sql(feeds, _cast_entries_sql)} END"
    reason_sql = f"""
        CASE WHEN NOT {_build_feed_predicate(feeds)} THEN 'unknown_feed'
             WHEN status IS NULL THEN 'timeout'
             WHEN status != {HTTP_OK} THEN 'http_error'
             ELSE {_REJECTION_REASON_SQL} END"""
    outcome_sql = """
        CASE WHEN reason = 'unknown_feed' THEN 'unknown_feed'
             WHEN reason IN ('timeout', 'http_error') THEN 'failed'
             WHEN reason IS NOT NULL THEN 'rejected'
             WHEN array_size(entries) = 0 THEN 'empty'
             ELSE 'accepted' END"""
    # Predicate pushdown inlines projected expressions into the filter, which would parse each body
    # once per check. explode_outer prevents this: filters on generator output are not pushed down.
    return (
        responses.groupBy(*responses.columns)
        .agg(expr("count(*) AS deliveries"))
        .withColumn("entries", expr(entries_sql))
        .withColumn("reason", expr(f"explode_outer(array({reason_sql}))"))
        .withColumns(
            {"outcome": expr(outcome_sql), "body": expr("nvl2(reason, body, NULL)")}
        )
    )


def explode_observations(decoded_df: DataFrame) -> DataFrame:
    """Explode accepted responses into one row per entry."""
    return decoded_df.selectExpr(
        "response_id",
        "feed",
        "inline(CASE WHEN reason IS NULL THEN entries END)",
        "fetched_at",
    )


def prepare_response_deliveries(decoded_df: DataFrame, table: SeriesTable) -> DataFrame:
    """Return the accepted entries for `table`, projected to the schema used to merge into it."""
    feeds = [feed for feed in FEEDS if feed.table is table]
    key_exprs = {
        table.series_label: "series",
        table.base_label: "base",
        "rate_type": f"'{DEPOSIT_RATE_TYPE}'",
        table.period: f"cast(period AS {table.period_type})",
    }
    return explode_observations(filter_by_feeds(decoded_df, feeds)).selectExpr(
        *(f"{key_exprs[name]} AS {name}" for name in table.key),
        f"cast(value AS {table.value_type}) AS {table.value}",
        f"{_build_feed_case_sql(feeds, lambda feed: repr(feed.source))} AS source",
        "fetched_at AS loaded_at",
        "response_id AS delivery_id",
    )


def find_unloadable_responses(decoded_df: DataFrame) -> DataFrame:
    """Return failed, rejected and unknown-feed responses with their raw columns and reason."""
    return decoded_df.filter("reason IS NOT NULL").drop("entries", "deliveries")


def summarize_response_outcomes(decoded_df: DataFrame) -> DataFrame:
    """Return the outcome, accepted row count and delivery count of each distinct response."""
    row_count_sql = "bigint(if(reason IS NULL, array_size(entries), 0)) AS row_count"
    return decoded_df.selectExpr(
        "response_id", "feed", "outcome", row_count_sql, "deliveries"
    )


def _build_feed_predicate(feeds: Sequence[Feed]) -> str:
    return "(" + " OR ".join(f"feed = '{feed.name}'" for feed in feeds) + ")"


def _build_feed_case_sql(
    feeds: Sequence[Feed], build_sql: Callable[[Feed], str]
) -> str:
    """Build a CASE expression that evaluates the SQL from `build_sql` for each row's feed."""
    feeds_by_sql: dict[str, list[Feed]] = {}
    for feed in feeds:
        feeds_by_sql.setdefault(build_sql(feed), []).append(feed)
    when_clauses = " ".join(
        f"WHEN {_build_feed_predicate(group)} THEN {sql}"
        for sql, group in feeds_by_sql.items()
    )
    return f"CASE {when_clauses} END"


def _cast_entries_sql(feed: Feed) -> str:
    """Build SQL to cast entries to the table's types; an invalid period or value becomes null."""
    parse_period = parse_date if feed.table.is_daily else parse_integer
    typed_entry_sql = _build_entry_sql(
        "entry.series",
        f"string({parse_period('entry.period')})",
        f"cast({parse_number('entry.value', feed.table.value_type)} AS {COMMON_VALUE_TYPE})",
        base="entry.base",
    )
    return f"transform({feed.entries}, entry -> {typed_entry_sql})"

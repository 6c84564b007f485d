"""FX rate revision history and the impact of revisions on published metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lead, row_number, xxhash64

from saverscope.operators.chunks import SeriesChunker
from saverscope.operators.frames import latest_per_key, union_all
from saverscope.operators.series import preceding_window
from saverscope.operators.sizing import row_count, repartition_by_size
from saverscope.plans.marts.currencies import fx_history
from saverscope.sources.quotes import filter_complete_quotes, prepare_quote_deliveries
from saverscope.sources.schemas import EXCHANGE_RATES, CURRENCY_PAIR_KEY

_NATURAL_KEY = EXCHANGE_RATES.key


def fx_revision_history(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the rate for each currency pair and rate date.

    A new version starts whenever the rate differs from the previous one. Quotes with the same
    fetch timestamp are deduplicated, keeping the last to arrive.
    """

    def with_previous_rate(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        return df.withColumn("previous", lag("rate").over(window_spec))

    complete_df = filter_complete_quotes(quotes).drop("source")
    chunker = SeriesChunker.sample(complete_df, _NATURAL_KEY, ["fetched_at"])
    deduped_df = chunker.one_per_position(complete_df, tie_break=["quote_id"])
    changes_df = chunker.look_back(deduped_df, 1, with_previous_rate).filter(
        "NOT rate <=> previous"
    )
    with_chunk_stats_df = chunker.carry(
        changes_df,
        {"versions": "count(*)", "first_start": "min(fetched_at)"},
        lambda window_spec: {
            "earlier_versions": F.sum("versions").over(preceding_window(window_spec)),
            "next_chunk_start": lead("first_start").over(window_spec),
        },
    )
    numbered_df = with_chunk_stats_df.withColumns(
        {
            "in_chunk": row_number().over(chunker.window),
            "next_start": lead("fetched_at").over(chunker.window),
        }
    )
    return numbered_df.selectExpr(
        "base_currency",
        "target_currency",
        "rate_date",
        "coalesce(earlier_versions, 0) + in_chunk AS version_no",
        "rate",
        "quote_id",
        "fetched_at AS valid_from",
        "coalesce(next_start, next_chunk_start) AS valid_to",
        "valid_to IS NULL AS is_current",
    )


def fx_history_revision_impact(stored_rates: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the rows of the `fx_history` mart that merging `quotes` would add, remove or change.

    Both versions of the mart are built in one pass, as two scenarios of each series, so downstream
    effects on later year-over-year changes are included. The stored rates are shuffled once, by
    pair, then merged, averaged and compared in the same task.
    """
    deliveries_df = prepare_quote_deliveries(quotes).drop("source")
    candidates_df = _filter_latest_deliveries(deliveries_df, row_count(quotes))
    latest_df = latest_per_key(
        candidates_df, _NATURAL_KEY, ["loaded_at", "delivery_id"]
    )
    rates_df = union_all(
        [
            stored_rates.selectExpr(
                *_NATURAL_KEY, "rate AS stored", "true AS is_stored"
            ),
            latest_df.selectExpr(
                *_NATURAL_KEY, "rate AS revised", "false AS is_stored"
            ),
        ]
    )
    # Follow join semantics: a key containing a null never matches the other side.
    side_sql = f"if({' OR '.join(f'{name} IS NULL' for name in _NATURAL_KEY)}, is_stored, NULL) AS side"
    key_window = Window.partitionBy(*_NATURAL_KEY, "side")
    scenarios_df = (
        repartition_by_size(
            rates_df, CURRENCY_PAIR_KEY, row_count(stored_rates) + row_count(quotes)
        )
        .selectExpr("*", side_sql)
        .withColumns(
            {
                "revised": F.max("revised").over(key_window),
                "has_stored": F.max("is_stored").over(key_window),
            }
        )
        .filter("is_stored OR NOT has_stored")
        .selectExpr(
            *_NATURAL_KEY,
            "stack(2, false, stored, true, coalesce(revised, stored)) AS (is_new, rate)",
        )
        .filter("rate > 0")
    )
    metrics_sql = "struct(avg_monthly_rate AS rate, yoy_change_pct AS yoy)"
    return (
        fx_history(scenarios_df, within=["is_new"])
        .groupBy(*CURRENCY_PAIR_KEY, "month")
        .agg(
            expr(f"max({metrics_sql}) FILTER (WHERE NOT is_new) AS old"),
            expr(f"max({metrics_sql}) FILTER (WHERE is_new) AS new"),
        )
        .filter("NOT old <=> new")
        .selectExpr(
            "base_currency",
            "target_currency",
            "month",
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                    ELSE 'changed' END AS change_type""",
            "old.rate AS old_avg_rate",
            "new.rate AS new_avg_rate",
            "old.yoy AS old_yoy_pct",
            "new.yoy AS new_yoy_pct",
        )
    )


def _filter_latest_deliveries(deliveries: DataFrame, num_rows: int) -> DataFrame:
    """Prefilter deliveries to those with the latest `loaded_at` per key, without sorting.

    The semi join uses a hash of the key and timestamp, which spreads a hot key across all tasks.
    A hash collision only keeps an extra stale row, which later deduplication removes.
    """
    max_loaded_at_df = deliveries.groupBy(*_NATURAL_KEY).agg(
        expr("max(loaded_at) AS loaded_at")
    )
    join_hash = xxhash64(*_NATURAL_KEY, "loaded_at").alias("stamp")
    latest_hashes_df = repartition_by_size(
        max_loaded_at_df.select(join_hash), ["stamp"], num_rows
    ).hint("shuffle_hash")
    hashed_df = repartition_by_size(
        deliveries.select("*", join_hash), ["stamp"], num_rows
    )
    return hashed_df.join(latest_hashes_df, "stamp", "left_semi").drop("stamp")

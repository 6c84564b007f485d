"""Tests that streams produce the same tables regardless of arrival order or crashes."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from saverscope.jobs.loads import QUOTE_QUARANTINE, RESPONSE_QUARANTINE
from saverscope.sources.quotes import find_rejected_quotes
from saverscope.sources.schemas import SCHEMAS
from saverscope.streaming import boards, ingest, ledgers
from saverscope.streaming.runner import Pace
from tests.support import (
    assert_frames_equal,
    append_input_file,
    collect_sorted_rows,
    run_reference_sql,
    stop_before_publishing,
    write_tables,
)


@pytest.fixture
def replay(warehouse_over, awkward_dir, tmp_path):
    """Stream a table in three shuffled batches, crashing once before the output is published."""

    def run_replay(start_stream, source, output):
        tables = {
            name: pq.read_table(f"{awkward_dir}/{name}.parquet") for name in SCHEMAS
        }
        shuffled_indices = np.random.default_rng(8).permutation(len(tables[source]))
        first_batch, *later_batches = (
            tables[source].take(indices)
            for indices in np.array_split(shuffled_indices, 3)
        )
        warehouse = warehouse_over(
            write_tables(tmp_path, **{**tables, source: first_batch})
        )
        trigger = Pace(files_per_batch=1)
        start_stream(warehouse, trigger).awaitTermination()
        for batch in later_batches:
            append_input_file(tmp_path, source, batch)
        with stop_before_publishing(output), pytest.raises(StreamingQueryException):
            start_stream(warehouse, trigger).awaitTermination()
        start_stream(warehouse, trigger).awaitTermination()
        return warehouse

    return run_replay


@pytest.mark.parametrize(
    ("name", "start", "source", "output"),
    [
        (
            "stream_latest_rates",
            boards.start_latest_rates,
            "fx_quotes",
            boards.LATEST_RATES,
        ),
        (
            "stream_fx_monthly_average",
            boards.start_monthly_averages,
            "fx_quotes",
            boards.MONTHLY_AVERAGES,
        ),
        (
            "stream_index_drawdown",
            boards.start_index_monitor,
            "index_levels",
            boards.INDEX_MONITOR,
        ),
        (
            "stream_gold_local_price",
            ledgers.start_gold_pricing,
            "fx_quotes",
            ledgers.GOLD_QUOTES,
        ),
        (
            "stream_feed_health",
            ledgers.start_feed_health,
            "feed_responses",
            ledgers.FEED_HEALTH,
        ),
    ],
)
def test_summary_is_correct_after_out_of_order_data_and_crash(
    replay, awkward_dir, name, start, source, output
):
    assert_frames_equal(
        replay(start, source, output).read(output), run_reference_sql(awkward_dir, name)
    )


def test_late_quote_does_not_overwrite_newer_quote(replay, awkward_dir):
    warehouse = replay(ingest.start_fx_upsert, "fx_quotes", QUOTE_QUARANTINE)
    rates_df = warehouse.read("exchange_rates").withColumnRenamed(
        "delivery_id", "quote_id"
    )
    expected = run_reference_sql(awkward_dir, "stream_fx_upsert")
    assert_frames_equal(rates_df.select(*expected.column_names), expected)

    identity_cols = ("id", "base_currency", "target_currency", "rate_date", "source")
    stored_rows = collect_sorted_rows(rates_df, *identity_cols)
    assert set(
        collect_sorted_rows(warehouse.inputs.read("exchange_rates"), *identity_cols)
    ) < set(stored_rows)
    assert len({row[0] for row in stored_rows}) == len(stored_rows)
    rejected_df = find_rejected_quotes(warehouse.read("fx_quotes")).distinct()
    assert_frames_equal(warehouse.read(QUOTE_QUARANTINE), rejected_df)


@pytest.mark.parametrize(
    ("start", "source", "output"),
    [
        (boards.start_latest_rates, "fx_quotes", boards.LATEST_RATES),
        (boards.start_monthly_averages, "fx_quotes", boards.MONTHLY_AVERAGES),
        (boards.start_index_monitor, "index_levels", boards.INDEX_MONITOR),
    ],
)
def test_micro_batch_rewrites_only_affected_buckets(
    warehouse_over, tmp_path, start, source, output
):
    def make_row(row_id, code, day):
        pair = {"base_currency": "USD", "target_currency": code}
        quote = {**pair, "rate_date": day, "fetched_at": day}
        level = {"country": code, "index_date": day, "asi_value": row_id}
        return {"id": row_id, "quote_id": row_id, "rate": row_id, **quote, **level}

    initial_rows = [make_row(i, f"C{i}", "2025-01-02") for i in range(1, 30)]
    warehouse = warehouse_over(write_tables(tmp_path, **{source: initial_rows}))
    start(warehouse).awaitTermination()
    files_before = set(warehouse.read(output).inputFiles())
    append_input_file(tmp_path, source, [make_row(99, "C1", "2025-01-03")])
    start(warehouse).awaitTermination()
    after_df = warehouse.read(output)
    assert len(files_before - set(after_df.inputFiles())) == 1 < len(files_before)
    assert after_df.count() == len(initial_rows)


def test_marts_are_rebuilt_only_when_stale(warehouse_over, tmp_path):
    def make_response(response_id, status):
        request = {
            "feed": "fx_daily",
            "base": "USD",
            "quote": "NGN",
            "request_date": "2025-01-02",
        }
        response = {
            "status": status,
            "fetched_at": "2025-01-03",
            "body": f'[{{"rate":{response_id}}}]',
        }
        return {"response_id": response_id, **request, **response}

    warehouse = warehouse_over(
        write_tables(tmp_path, feed_responses=[make_response(1, 200)])
    )
    with stop_before_publishing("fx_history"), pytest.raises(StreamingQueryException):
        ingest.start_refresh(warehouse).awaitTermination()
    append_input_file(tmp_path, "feed_responses", [make_response(2, 503)])
    ingest.start_refresh(warehouse, Pace(files_per_batch=1)).awaitTermination()
    assert collect_sorted_rows(warehouse.read("fx_history"), "avg_monthly_rate") == [
        (1,)
    ]
    assert warehouse.version("fx_history").number == 1
    assert warehouse.read(RESPONSE_QUARANTINE).count() == 1


def test_running_stream_deletes_month_when_only_rate_is_revised_to_zero(
    warehouse_over, tmp_path
):
    def make_quote(quote_id, rate):
        dates = {"rate_date": "2025-01-31", "fetched_at": "2025-02-01"}
        pair = {"base_currency": "USD", "target_currency": "NGN"}
        return {"quote_id": quote_id, "rate": rate, **pair, **dates}

    warehouse = warehouse_over(
        write_tables(tmp_path, fx_quotes=[make_quote(1, "1.005")])
    )
    query = boards.start_monthly_averages(warehouse, Pace(interval="100 milliseconds"))
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(
            warehouse.read(boards.MONTHLY_AVERAGES), "avg_monthly_rate"
        ) == [(1.01,)]
        append_input_file(tmp_path, "fx_quotes", [make_quote(2, "0")])
        query.processAllAvailable()
        assert warehouse.read(boards.MONTHLY_AVERAGES).isEmpty()
    finally:
        query.stop()

"""Test load jobs and end-to-end runs: upserts, quarantining and crash recovery."""

from __future__ import annotations

import logging
import re
from datetime import date
from decimal import Decimal

import pytest

from saverscope.jobs import backfills, loads, runs
from saverscope.session import session_defaults
from saverscope.sources.layout import BUCKETS_CONFIG_KEY
from saverscope.sources.responses import FEEDS, FX_RANGE, GOLD_DAILY, INDEX_DAILY
from saverscope.sources.schemas import SERIES_TABLES
from tests.support import (
    SimulatedCrash,
    assert_frames_equal,
    append_input_file,
    collect_sorted_rows,
    stop_before_publishing,
    write_tables,
)

SCHEDULED_FEEDS_FILTER = (
    "feed IN ('fx_daily', 'gold_daily', 'index_daily', 'inflation', 'deposit')"
)
PAIR = {"base_currency": "USD", "target_currency": "NGN"}


def test_loads_preserve_existing_ids_assign_new_ids_and_are_idempotent(
    warehouse_over, awkward_dir
):
    warehouse = warehouse_over(awkward_dir)
    responses_df = warehouse.read("feed_responses")
    loads.load_responses(warehouse, responses_df, FEEDS)
    table_names = [loads.RESPONSE_QUARANTINE, *(table.name for table in SERIES_TABLES)]
    first_load = {name: warehouse.read(name) for name in table_names}

    for table in SERIES_TABLES:
        before = collect_sorted_rows(
            warehouse.inputs.read(table.name), "id", *table.key
        )
        after = collect_sorted_rows(first_load[table.name], "id", *table.key)
        assert set(before) < set(after)
        assert (
            len({row[0] for row in after})
            == len({row[1:] for row in after})
            == len(after)
        )

    loads.load_responses(warehouse, responses_df.repartition(3), FEEDS)
    for name in table_names:
        assert_frames_equal(warehouse.read(name), first_load[name])


def test_rejected_responses_are_quarantined_with_all_columns(
    warehouse_over, awkward_dir
):
    warehouse = warehouse_over(awkward_dir)
    responses_df = warehouse.read("feed_responses")
    loads.publish_response_outcomes(warehouse, responses_df)
    rejected_df = warehouse.read(loads.RESPONSE_OUTCOMES).filter(
        "outcome NOT IN ('accepted', 'empty')"
    )
    quarantine_df = warehouse.read(loads.RESPONSE_QUARANTINE)
    expected_df = responses_df.join(rejected_df, "response_id", "semi").distinct()
    assert_frames_equal(quarantine_df.select(*responses_df.columns), expected_df)
    assert quarantine_df.filter("reason IS NULL").isEmpty()


def test_incremental_load_reads_and_rewrites_only_affected_partition(
    spark, warehouse_over, tmp_path
):
    other_pairs = [{**PAIR, "target_currency": f"C{number}"} for number in range(40)]
    days = "2023-06-01", "2024-06-01"
    input_dir = write_tables(
        tmp_path,
        exchange_rates=[
            {**p, "rate": 1, "rate_date": d} for p in (PAIR, *other_pairs) for d in days
        ],
        fx_quotes=[
            {**PAIR, "rate": 2, "rate_date": "2024-06-01", "fetched_at": "2025-01-01"},
            {**PAIR, "rate": 3, "rate_date": "2024-06-02", "fetched_at": "2025-01-01"},
            {
                **PAIR,
                "rate": None,
                "rate_date": "2023-06-01",
                "fetched_at": "2025-01-01",
            },
        ],
    )
    warehouse = warehouse_over(input_dir)
    quotes_df = warehouse.read("fx_quotes")
    with session_defaults(spark, {BUCKETS_CONFIG_KEY: "4"}):
        loads.load_quotes(warehouse, quotes_df.limit(0))
    files_before = set(warehouse.read("exchange_rates").inputFiles())
    load_result = loads.load_quotes(warehouse, quotes_df)
    rates_df = warehouse.read("exchange_rates")
    replaced_files = files_before - set(rates_df.inputFiles())
    assert (len(files_before), len(replaced_files), rates_df.count()) == (8, 1, 83)
    assert set(load_result.merged.inputFiles()) == {
        *replaced_files,
        *quotes_df.inputFiles(),
    }
    plan = load_result.merged._jdf.queryExecution().executedPlan().toString()
    assert (
        len(re.findall("Exchange hashpartitioning", plan)) == 2
        and "SinglePartition" not in plan
    )

    assert collect_sorted_rows(
        rates_df.filter("target_currency = 'NGN'"), "id", "int(rate)", "source"
    ) == [
        (1, 1, None),
        (2, 2, None),
        (83, 3, "frankfurter"),
    ]
    changes = collect_sorted_rows(load_result.changes(), "action", "int(old_value)")
    assert changes == [("inserted", None), ("updated", 1)]
    quarantine_df = warehouse.read(loads.QUOTE_QUARANTINE)
    assert collect_sorted_rows(quarantine_df, "quote_id", "reason") == [
        (3, "missing_rate")
    ]


def test_load_handles_max_bigint_id_and_duplicate_keys(warehouse_over, tmp_path):
    existing_rows = [
        {"id": 2**63 - 1, "rate": 1, "rate_date": "2024-06-01"},
        {"id": 5, "rate": 7, "rate_date": "2024-06-02", "loaded_at": "2024-06-02"},
        {"id": 6, "rate": 4, "rate_date": "2024-06-02", "loaded_at": "2024-06-03"},
    ]
    base_quote = {**PAIR, "rate": 2, "fetched_at": "2025-01-01"}
    quotes = [{**base_quote, "rate_date": date(2024, 6, day)} for day in (1, 3, 4)]
    input_dir = write_tables(
        tmp_path, exchange_rates=[PAIR | row for row in existing_rows], fx_quotes=quotes
    )
    warehouse = warehouse_over(input_dir)
    for batch_filter in ("quote_id < 3", "true"):
        loads.load_quotes(warehouse, warehouse.read("fx_quotes").filter(batch_filter))
    rows = collect_sorted_rows(
        warehouse.read("exchange_rates"), "day(rate_date)", "int(rate)", "id"
    )
    assert rows[:2] == [(1, 2, 2**63 - 1), (2, 4, 6)]
    assert len({5, *(row[2] for row in rows)}) == 5


def test_daily_run_preserves_corrections_and_processes_each_response_once(
    warehouse_over, tmp_path
):
    def make_response(response_id, feed, fetched_at, rate):
        request_fields = {
            "base": "USD",
            "quote": "NGN",
            "request_date": "2025-01-02",
            "status": 200,
        }
        body = f'[{{"date":"2025-01-02","rate":{rate}}}]'
        response_fields = {
            "response_id": response_id,
            "fetched_at": fetched_at,
            "body": body,
        }
        return {"feed": feed, **request_fields, **response_fields}

    def run_and_get_changes():
        runs.incremental_daily_run(warehouse)
        value_exprs = "int(old_value)", "int(delivered_value)", "int(value)"
        return collect_sorted_rows(
            warehouse.read(runs.DAILY_CHANGES), "action", *value_exprs
        )

    responses = [
        make_response(1, "fx_daily", "2025-01-03", 1),
        make_response(2, "fx_range", "2025-01-05", 2),
    ]
    warehouse = warehouse_over(write_tables(tmp_path, feed_responses=responses))
    loads.load_responses(warehouse, warehouse.read("feed_responses"), [FX_RANGE])
    with stop_before_publishing(runs.PROCESSED_RESPONSES), pytest.raises(
        SimulatedCrash
    ):
        run_and_get_changes()
    assert run_and_get_changes() == [("kept", 2, 1, 2)]
    assert run_and_get_changes() == []
    assert warehouse.version("fx_history").number == 1
    append_input_file(
        tmp_path,
        "feed_responses",
        [responses[0], make_response(3, "fx_daily", "2025-01-06", 3)],
    )
    assert run_and_get_changes() == [("updated", 2, 3, 3)]
    assert collect_sorted_rows(warehouse.read("fx_history"), "avg_monthly_rate") == [
        (3,)
    ]


def test_market_closed_responses_publish_no_new_version(warehouse_over, tmp_path):
    day = "2025-01-01"
    base_response = {
        "country": "NG",
        "request_date": day,
        "status": 200,
        "fetched_at": day,
    }
    responses = [
        {**base_response, "feed": "gold_daily", "body": '{"error":"market closed"}'},
        {
            **base_response,
            "feed": "index_daily",
            "body": '{"success":true,"history":[]}',
        },
    ]
    warehouse = warehouse_over(write_tables(tmp_path, feed_responses=responses))
    loads.create_series_tables(warehouse)
    loads.load_responses(
        warehouse, warehouse.read("feed_responses"), [GOLD_DAILY, INDEX_DAILY]
    )
    assert {warehouse.version(table.name).number for table in SERIES_TABLES} == {1}
    assert warehouse.read(loads.RESPONSE_QUARANTINE).isEmpty()


def test_initial_backfill_resumes_without_losing_or_duplicating_rows(
    warehouse_over, awkward_dir
):
    interrupted = warehouse_over(awkward_dir)
    baseline = warehouse_over(awkward_dir)
    with stop_before_publishing("index_levels", skip=1), pytest.raises(SimulatedCrash):
        backfills.initial_backfill(interrupted)
    assert interrupted.read("index_levels").isEmpty()
    backfills.initial_backfill(interrupted)
    backfills.initial_backfill(baseline)
    for table in SERIES_TABLES:
        assert_frames_equal(*(w.read(table.name) for w in (interrupted, baseline)))


def test_rerun_loads_only_run_date_minus_days_back(warehouse_over, tmp_path):
    base_response = {"feed": "gold_daily", "status": 200, "fetched_at": "2025-01-09"}
    responses = [
        {
            **base_response,
            "request_date": date(2025, 1, day),
            "body": f'{{"price":{day}}}',
        }
        for day in (2, 3, 8)
    ]
    warehouse = warehouse_over(write_tables(tmp_path, feed_responses=responses))
    runs.rerun_single_day(warehouse, date(2025, 1, 5), days_back=2)
    actual = collect_sorted_rows(
        warehouse.read("gold_prices"), "price_date", "close_usd"
    )
    assert actual == [(date(2025, 1, 3), Decimal(3))]

"""Tests that per-task work stays bounded as tables grow, without changing the results."""

from __future__ import annotations

import random
import re
import statistics
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from saverscope.jobs import backfills, loads
from saverscope.operators.series import series_window, with_rolling_stddev
from saverscope.operators.sizing import ROWS_PER_TASK_SETTING
from saverscope.queries import QUERIES
from saverscope.session import session_defaults, get_shuffle_partitions
from saverscope.sources.responses import FX_DAILY
from saverscope.sources.schemas import EXCHANGE_RATES, INDEX_LEVELS
from tests.support import (
    assert_frames_equal,
    create_df,
    collect_sorted_rows,
    run_reference_sql,
    write_tables,
)

NUM_MARKETS = 24
DAYS = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(420)]
ROWS_PER_TASK = 500


@pytest.fixture(scope="module")
def many_markets_dir(tmp_path_factory) -> str:
    # Markets and prices are synthetic test data.
    rng = random.Random(7)

    def make_series(date_col: str, value_col: str, **labels: str) -> list[dict]:
        return [
            {date_col: day, value_col: f"{rng.uniform(90, 110):.2f}", **labels}
            for day in DAYS
        ]

    markets = [{"country": f"M{i}", "currency": f"C{i}"} for i in range(NUM_MARKETS)]
    rates, levels = [], []
    for market in markets:
        pair = {"base_currency": "USD", "target_currency": market["currency"]}
        rates += make_series("rate_date", "rate", **pair)
        levels += make_series("index_date", "asi_value", country=market["country"])
    return write_tables(
        tmp_path_factory.mktemp("many_markets"),
        markets=markets,
        exchange_rates=rates,
        index_levels=levels,
        gold_prices=make_series("price_date", "close_usd", source="stooq"),
    )


@pytest.fixture
def needed_tasks(spark):
    """Lower the rows-per-task setting and yield the task count for one row per market and day."""
    num_tasks = -(-NUM_MARKETS * len(DAYS) // ROWS_PER_TASK)
    assert num_tasks > get_shuffle_partitions(spark)
    with session_defaults(spark, {ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK)}):
        yield num_tasks


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def get_shuffle_partition_counts(plan: str, first_key_pattern: str) -> list[int]:
    """Return the partition count of each shuffle whose first key matches, last shuffle first."""
    return [
        int(n)
        for n in re.findall(
            rf"hashpartitioning\({first_key_pattern}#[^)]*, (\d+)\)", plan
        )
    ]


@pytest.mark.parametrize("name", ["value_at_risk_backtest", "returns_comparison"])
def test_market_day_partitions_scale_with_row_count(
    spark, many_markets_dir, needed_tasks, plan_of, name
):
    result_df = QUERIES[name](spark, many_markets_dir)
    assert get_shuffle_partition_counts(plan_of(result_df), "country") == [needed_tasks]
    assert_frames_equal(result_df, run_reference_sql(many_markets_dir, name))


def test_gap_detection_aggregates_weekday_bitmaps_before_shuffle(
    spark, tmp_path, plan_of
):
    rng = random.Random(3)
    calendars = [
        rng.sample(DAYS, size) for size in (1, 1, 2, 3, 5, 9, 40, 200, 400, 419, 420)
    ]
    calendars += [DAYS[5::7], [DAYS[6], DAYS[201], DAYS[400]], DAYS[:100] + DAYS[300:]]
    calendars += [DAYS[:i] + DAYS[i + 1 : 100] for i in range(92)]
    levels = [
        {"country": f"M{i}", "index_date": day, "asi_value": 1}
        for i, days in enumerate(calendars)
        for day in days
    ]
    input_dir = write_tables(tmp_path, index_levels=levels)
    gaps_df = QUERIES["backfill_gap_plan"](spark, input_dir)
    pre_shuffle_plan = plan_of(gaps_df).rpartition("Exchange hashpartitioning")[2]
    assert "partial_bit_or" in pre_shuffle_plan
    assert_frames_equal(gaps_df, run_reference_sql(input_dir, "backfill_gap_plan"))


def test_date_range_join_partitions_scale_with_row_count(
    spark, warehouse_over, many_markets_dir, needed_tasks, plan_of
):
    ranges = [
        ("index_levels", "M1", "", "2024-01-31", "2024-02-01"),
        ("index_levels", "M1", "", "2024-02-01", "2024-02-02"),
        ("index_levels", "M", "2", "2024-01-01", "2024-12-31"),
        ("exchange_rates", "M3", "", "2024-01-01", "2024-12-31"),
    ]
    range_filter = backfills.within(create_df(spark, ranges, backfills.RANGES_SCHEMA))
    filtered_df = range_filter(
        INDEX_LEVELS, warehouse_over(many_markets_dir).read(INDEX_LEVELS.name)
    )
    plan = plan_of(filtered_df)
    assert (
        get_shuffle_partition_counts(plan, "series_code") == [needed_tasks] * 2
        and "Broadcast" not in plan
    )
    assert collect_sorted_rows(filtered_df, "country", "index_date") == [
        ("M1", day) for day in DAYS[30:33]
    ]


def test_revision_impact_partitions_scale_with_row_count(
    spark, many_markets_dir, needed_tasks, plan_of
):
    plan = plan_of(QUERIES["fx_history_revision_impact"](spark, many_markets_dir))
    assert get_shuffle_partition_counts(plan, r"\w+_currency")[0] == needed_tasks
    assert "Sort" not in plan.partition("LeftSemi")[2] and "SortMergeJoin" not in plan


def test_revision_impact_matches_reference_with_small_partitions(spark, awkward_dir):
    name = "fx_history_revision_impact"
    with session_defaults(spark, {ROWS_PER_TASK_SETTING: "200"}):
        assert_frames_equal(
            QUERIES[name](spark, awkward_dir), run_reference_sql(awkward_dir, name)
        )


@pytest.mark.parametrize("name", ["ewma_volatility", "fx_volatility"])
def test_daily_return_partitions_scale_with_row_count(
    spark, many_markets_dir, needed_tasks, plan_of, name
):
    result_df = QUERIES[name](spark, many_markets_dir)
    assert get_shuffle_partition_counts(plan_of(result_df), r"\w+_currency") == [
        needed_tasks
    ]
    assert_frames_equal(result_df, run_reference_sql(many_markets_dir, name))


def test_buckets_and_merge_partitions_scale_with_table_size(
    warehouse_over, many_markets_dir, needed_tasks, plan_of
):
    warehouse = warehouse_over(many_markets_dir)
    before_df = warehouse.read(EXCHANGE_RATES.name)
    load_result = loads.load_quotes(warehouse, warehouse.read("fx_quotes"))
    assert (
        get_shuffle_partition_counts(plan_of(load_result.merged), "part")[0]
        == needed_tasks
    )
    after_df = warehouse.read(EXCHANGE_RATES.name)
    rows_per_file = collect_sorted_rows(
        after_df.groupBy("_metadata.file_path").count(), "count"
    )
    assert max(rows_per_file)[0] <= NUM_MARKETS * len(DAYS) // 4
    assert_frames_equal(after_df.select(*before_df.columns), before_df)


def test_volatility_plan_has_no_sliding_window_frame(spark, many_markets_dir, plan_of):
    plan = plan_of(QUERIES["fx_volatility"](spark, many_markets_dir))
    assert not re.search(r"RowFrame, -\d+, currentrow", plan)


def test_rolling_stddev_is_numerically_stable_after_spike(spark):
    rng = random.Random(5)
    values = [rng.gauss(0, 1e-4) for _ in range(300)]
    values[40:42] = [27.631021, -27.631021]
    rows = [("a", *row) for row in enumerate(values)]
    df = create_df(spark, rows, "name string, day int, x double")
    result_df = with_rolling_stddev(df, series_window(["name"], "day"), "x", 30)
    first, *rest = (
        stddev for _, stddev in collect_sorted_rows(result_df, "day", "deviation")
    )
    expected = [
        statistics.stdev(values[max(0, end - 30) : end]) for end in range(2, 301)
    ]
    assert first is None and rest == pytest.approx(expected, rel=1e-12, abs=0)


def test_reported_changes_are_read_back_without_recomputing_merge(
    warehouse_over, awkward_dir, plan_of
):
    baseline_warehouse = warehouse_over(awkward_dir)
    reporting_warehouse = warehouse_over(awkward_dir)
    responses_df = baseline_warehouse.read("feed_responses")
    (baseline_result,) = loads.load_responses(
        baseline_warehouse, responses_df, [FX_DAILY]
    )
    (reporting_result,) = loads.load_responses(
        reporting_warehouse, responses_df, [FX_DAILY], report="changes"
    )
    assert "Exchange" not in plan_of(reporting_result.changes())
    assert not reporting_warehouse.read("changes").isEmpty()
    assert_frames_equal(reporting_warehouse.read("changes"), baseline_result.changes())
    assert_frames_equal(
        reporting_warehouse.read(EXCHANGE_RATES.name),
        baseline_warehouse.read(EXCHANGE_RATES.name),
    )


def test_only_label_columns_are_dictionary_encoded(warehouse_over, many_markets_dir):
    warehouse = warehouse_over(many_markets_dir)
    levels_df = warehouse.read(INDEX_LEVELS.name)
    positions_df = levels_df.selectExpr(
        "country", "asi_value", "double(asi_value) AS position"
    )
    warehouse.replace("positions", positions_df)
    for path in warehouse.read("positions").inputFiles():
        row_group = pq.read_metadata(path).row_group(0)
        assert [row_group.column(n).has_dictionary_page for n in range(3)] == [
            True,
            False,
            False,
        ]
    assert_frames_equal(warehouse.read("positions"), positions_df)

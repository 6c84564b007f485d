"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re
from datetime import date
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from saverscope.plans.lookups.serving import lookup
from saverscope.queries import QUERIES, READ_ONLY_QUERIES
from saverscope.session import run_concurrently
from saverscope.sources.inputs import InputFolder
from tests.support import assert_frames_equal, run_reference_sql

NUMPY_QUERIES = {
    "peer_currency_correlation",
    "currency_blocs",
    "approx_similar_currencies",
    "volatility_regimes",
}


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, *args):
        written_dfs.append(writer._df)
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return written_dfs


@pytest.mark.parametrize(
    "name", [*READ_ONLY_QUERIES, "backfill_date_ranges", "stream_index_drawdown"]
)
def test_no_cross_join_global_window_or_row_udf(
    spark, sample_dir, explain, written, name
):
    plan = "".join(map(explain, [QUERIES[name](spark, sample_dir), *written]))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC) |specifiedwindowframe)", plan
    )
    assert (name in NUMPY_QUERIES) == bool(re.search("EvalPython|InPandas", plan))


@pytest.mark.parametrize(
    "name", ["fx_volatility", "ewma_volatility", "index_drawdown", "drawdown_episodes"]
)
def test_series_windows_use_one_shuffle_with_pushdown_and_column_pruning(
    spark, sample_dir, explain, name
):
    plan = explain(QUERIES[name](spark, sample_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert re.search(r"PushedFilters: .*GreaterThan\(", plan)
    assert "loaded_at" not in plan


def test_single_lookup_pushes_down_filters(spark, sample_dir, explain):
    date_range = {"start_date": date(2024, 1, 1), "end_date": date(2024, 2, 1)}
    plan = explain(
        lookup(InputFolder(spark, sample_dir), "fx_range", base="gbp", **date_range)
    )
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    for predicate in (
        "target_currency,NGN",
        "base_currency,GBP",
        "rate_date,2024-01-01",
    ):
        assert predicate in re.search("PushedFilters: .*", plan).group()


def test_results_do_not_depend_on_session_settings(spark, awkward_dir):
    other_session = spark.newSession()
    # The delivery timestamps span this time zone's spring-forward DST transition.
    other_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    other_session.conf.set("spark.sql.ansi.enabled", "false")
    other_session.conf.set("spark.sql.adaptive.enabled", "false")
    other_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    other_session.conf.set("spark.sql.shuffle.partitions", "3")

    def assert_matches_reference(name):
        assert_frames_equal(
            QUERIES[name](other_session, awkward_dir),
            run_reference_sql(awkward_dir, name),
        )

    query_names = [
        "asof_quote_at_request",
        "cross_rate_check",
        "fx_revision_history",
        "initial_backfill",
        "lookup_returns_comparison",
        "month_end_returns",
        "stream_feed_health",
    ]
    run_concurrently(
        other_session, [partial(assert_matches_reference, name) for name in query_names]
    )

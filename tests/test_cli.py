"""End-to-end CLI tests, from loading an empty warehouse to serving lookup requests."""

from __future__ import annotations

import json

import pytest

from saverscope import cli
from saverscope.jobs.backfills import RANGES_SCHEMA
from tests.support import (
    assert_frames_equal,
    create_df,
    run_reference_sql,
    write_tables,
)


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    path_args = ["--input", awkward_dir, "--warehouse", str(tmp_path / "warehouse")]
    return lambda *args: cli.main([*map(str, args), *path_args])


def test_gold_csv_files_can_be_loaded_and_queried(run, tmp_path, capsys):
    csv_path = tmp_path / "gold.csv"
    csv_path.write_text(
        "Open,Date,Close\n1,2030-01-02,2500.505\n", encoding="utf-8-sig"
    )
    assert run("load-gold-files", csv_path) == 0
    assert run("ask", "gold_latest") == 0
    assert json.loads(capsys.readouterr().out) == {
        "price_date": "2030-01-02",
        "close_usd": 2500.51,
    }


def test_failed_rules_set_exit_code_but_marts_stay_readable(run, capsys):
    assert run("build-marts") == 0
    assert run("check") == cli.EXIT_RULES_FAILED
    assert run("ask", "returns_comparison", "--country", "aa", "--row-limit", 1) == 0
    assert json.loads(capsys.readouterr().out)["usd_position"] == 1_000_000


@pytest.mark.parametrize("option", [("--base", "CHF"), ("--country", "VOID")])
def test_rejected_request_or_empty_result_sets_exit_code(run, option):
    assert run("ask", "fx_latest", *option) == cli.EXIT_REQUEST_REFUSED


def test_table_can_be_exported_after_its_stream_runs(spark, run, awkward_dir, tmp_path):
    export_path = str(tmp_path / "export")
    assert run("table", "latest_rates") == cli.EXIT_USAGE
    assert run("stream", "latest-rates") == 0
    assert run("table", "latest_rates", "--output", export_path) == 0
    assert_frames_equal(
        spark.read.parquet(export_path),
        run_reference_sql(awkward_dir, "stream_latest_rates"),
    )


def test_indicators_are_served_without_warehouse(spark, empty_dir, capsys):
    assert (
        cli.main(["ask", "indicators", "--row-limit", "0", "--input", empty_dir]) == 0
    )
    records = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [record["frequency"].split()[0] for record in records] == ["daily"] * 3 + [
        "annual"
    ] * 2


def test_backfills_selected_dates_and_keeps_newer_values(spark, tmp_path, capsys):
    history_csv = "Date,Close\n" + "\n".join(
        f"2025-01-0{day},{day}" for day in range(1, 8)
    )
    newer = {"feed": "gold_csv", "body": history_csv, "fetched_at": "2025-01-09"}
    older = {"feed": "gold_daily", "body": '{"price":99}', "fetched_at": "2025-01-03"}
    responses = [
        {**response, "status": 200, "request_date": "2025-01-02"}
        for response in (newer, older)
    ]
    input_dir = write_tables(tmp_path / "input", feed_responses=responses)
    path_args = ["--input", input_dir, "--warehouse", str(tmp_path / "warehouse")]

    def run_and_get_closes(*command):
        assert cli.main([*command, *path_args]) == 0
        date_args = ["--start-date", "2025-01-01", "--end-date", "2025-01-31"]
        cli.main(["ask", "gold_range", *date_args, *path_args])
        return [
            json.loads(line)["close_usd"]
            for line in capsys.readouterr().out.splitlines()
        ]

    gap_dates = {"gold_prices": "2025-01-07", "index_levels": "2025-01-06"}
    ranges = [(table, "XAU", "", day, day) for table, day in gap_dates.items()]
    create_df(spark, ranges, RANGES_SCHEMA).write.parquet(str(tmp_path / "ranges"))
    assert run_and_get_closes(
        "backfill", "--start", "2025-01-02", "--end", "2025-01-03"
    ) == [2, 3]
    assert run_and_get_closes("fill-gaps", "--ranges", str(tmp_path / "ranges")) == [
        2,
        3,
        7,
    ]
    assert run_and_get_closes("load", "gold_daily", "--keep-newer") == [2, 3, 7]
    assert run_and_get_closes("load", "gold_daily") == [99, 3, 7]

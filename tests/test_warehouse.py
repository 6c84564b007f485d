"""Tests that warehouse tables are published atomically."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from saverscope.session import make_scratch_path, session_defaults, get_shared_dir
from saverscope.sources.layout import PARTITION_COLUMN
from saverscope.sources.warehouse import MissingTable
from tests.support import create_df, collect_sorted_rows


@pytest.fixture
def warehouse(warehouse_over, empty_dir):
    return warehouse_over(empty_dir)


def test_failed_write_preserves_previous_version(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    failing_df = warehouse.read("numbers").selectExpr(
        "if(id = 2, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(PySparkException):
        warehouse.replace("numbers", failing_df)
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (1,), (2,)]


def test_self_overwrite_preserves_reader_snapshot(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    snapshot_df = warehouse.read("numbers")
    warehouse.replace("numbers", snapshot_df.selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(warehouse.read("numbers")) == [(10,), (11,)]
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]
    (unused_dir,) = warehouse.unused_folders("numbers")
    assert collect_sorted_rows(spark.read.parquet(unused_dir)) == [(0,), (1,)]


def test_write_based_on_stale_version_is_rejected(spark, warehouse):
    def make_df(*rows):
        return create_df(spark, rows, f"id int, {PARTITION_COLUMN} int")

    warehouse.replace_partitions(
        "numbers", make_df((1, 2024), (2, 2025)), based_on=None
    )
    base_version = warehouse.version("numbers")
    warehouse.replace_partitions("numbers", make_df((3, 2025)), based_on=base_version)
    with pytest.raises(FileExistsError):
        warehouse.replace_partitions(
            "numbers", make_df((4, 2025)), based_on=base_version
        )
    assert collect_sorted_rows(warehouse.read("numbers")) == [(1,), (3,)]
    assert collect_sorted_rows(warehouse.read("numbers", {"2024"})) == [(1,)]


def test_append_new_deduplicates_by_id(spark, warehouse):
    def append_ids(*ids):
        warehouse.append_new(
            "log", create_df(spark, [(n,) for n in ids], "id int"), "id", "id % 2"
        )

    append_ids(1, 1, 2)
    append_ids(2, 3)
    version_before = warehouse.version("log")
    append_ids(3, 1)
    assert warehouse.version("log") == version_before
    assert collect_sorted_rows(warehouse.read("log")) == [(1,), (2,), (3,)]


def test_fragmented_partition_is_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr("saverscope.sources.warehouse.MAX_FOLDERS_PER_PARTITION", 2)
    for num_rows in range(1, 6):
        warehouse.append_new("log", spark.range(num_rows), "id", "'today'")
        assert len(warehouse.version("log").folders["today"]) <= 2
    assert collect_sorted_rows(warehouse.read("log")) == [(n,) for n in range(5)]


def test_missing_table_error_includes_table_name(warehouse):
    assert not warehouse.has("fx_history")
    with pytest.raises(MissingTable, match="fx_history"):
        warehouse.read("fx_history")


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_is_under_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert make_scratch_path(session, "job").startswith(
        "hdfs:///shared/saverscope/job-"
    )


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_shared_dir(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", {}))


def test_session_defaults_preserve_explicit_settings_and_reset_on_exit(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.streaming.minBatchesToRetain"
    with session_defaults(spark, {explicit_key: "99", unset_key: "7"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("8", "7")
    assert spark.conf.get(unset_key) == "100"

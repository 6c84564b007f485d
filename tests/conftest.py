"""Shared pytest fixtures for the Spark session and input directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from saverscope.session import build_session, build_local_settings
from saverscope.sources.inputs import InputFolder
from saverscope.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    catalog_dir = str(tmp_path_factory.mktemp("catalog"))
    session = build_session(
        {**build_local_settings(cores=8), "spark.sql.warehouse.dir": catalog_dir}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse_over(spark, tmp_path_factory):
    """Return a factory that creates an empty warehouse backed by an input directory."""

    def create_warehouse(data_dir: str) -> Warehouse:
        return Warehouse(
            InputFolder(spark, data_dir), str(tmp_path_factory.mktemp("warehouse"))
        )

    return create_warehouse

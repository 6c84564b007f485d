"""Test helpers for building input directories from Python rows and comparing results."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from saverscope.sources.schemas import SCHEMAS, SERIES_TABLES
from saverscope.sources.warehouse import Warehouse
from saverscope.statements import build_sql_query

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_type(type_name: str) -> pa.DataType:
    if type_name.startswith("decimal"):
        return pa.decimal128(
            *map(int, type_name.removeprefix("decimal(").rstrip(")").split(","))
        )
    return _ARROW_TYPES[type_name]


def _to_arrow_table(rows: Sequence[Sequence], schema: str) -> pa.Table:
    columns = {}
    for index, (name, type_name) in enumerate(
        field.split(" ") for field in schema.split(", ")
    ):
        string_values = [
            None if row[index] is None else str(row[index]) for row in rows
        ]
        columns[name] = pa.array(string_values, pa.string()).cast(
            _to_arrow_type(type_name)
        )
    return pa.table(columns)


def create_df(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples. Dates and decimals may be passed as strings."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def append_input_file(
    input_dir: Path | str, table_name: str, rows: Sequence[dict] | pa.Table
) -> None:
    """Atomically append one Parquet file to an input table.

    Values may be passed as strings. Omitted columns default to null, except for ID columns,
    which are numbered from 1.
    """
    if not isinstance(rows, pa.Table):
        columns = [field.split(" ")[0] for field in SCHEMAS[table_name].split(", ")]
        filled_rows = [
            [
                row.get(column, row_number if column.endswith("id") else None)
                for column in columns
            ]
            for row_number, row in enumerate(rows, start=1)
        ]
        rows = _to_arrow_table(filled_rows, SCHEMAS[table_name])
    temp_path = Path(input_dir) / f"{table_name}.parquet" / "_draft"
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, temp_path)
    temp_path.rename(temp_path.with_name(f"{uuid.uuid4().hex}.parquet"))


def write_tables(input_dir: Path, **tables: Sequence[dict] | pa.Table) -> str:
    """Write all input tables and return the directory path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        append_input_file(input_dir, table_name, tables.get(table_name, []))
    return str(input_dir)


def create_duckdb_connection(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a copy of each table in `input_dir`."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(input_dir) / f"{table_name}.parquet"
        path_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE TABLE {table_name} AS SELECT * FROM '{path_pattern}'"
        )
    return connection


def run_reference_sql(
    source: str | duckdb.DuckDBPyConnection, query_name: str
) -> pa.Table:
    """Run the named reference SQL query against an input directory or a DuckDB connection."""
    connection = create_duckdb_connection(source) if isinstance(source, str) else source
    return connection.sql(build_sql_query(query_name)).to_arrow_table()


def merge_responses_in_duckdb(
    connection: duckdb.DuckDBPyConnection, condition: str
) -> duckdb.DuckDBPyConnection:
    """Merge the feed responses that match the SQL `condition` into the DuckDB series tables."""
    connection.execute(f"DELETE FROM feed_responses WHERE NOT ({condition})")
    for table in SERIES_TABLES:
        merge_query = build_sql_query(f"merged_{table.name}")
        connection.execute(f"CREATE OR REPLACE TABLE {table.name} AS {merge_query}")
    return connection


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_publishing(table_name: str, skip: int = 0) -> Iterator[None]:
    """Simulate a crash after a table's files are written but before the version is published."""
    original_publish = Warehouse._publish
    call_counter = count()

    def publish_or_crash(warehouse, name, *args):
        if name == table_name and next(call_counter) >= skip:
            raise SimulatedCrash(name)
        original_publish(warehouse, name, *args)

    with patch.object(Warehouse, "_publish", publish_or_crash):
        yield


def collect_sorted_rows(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect the given SQL expressions (default: all columns) as sorted tuples, nulls first."""
    selected_df = df.selectExpr(*exprs) if exprs else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_frames_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows are equal, ignoring row order.

    Doubles are compared with a tolerance that allows for floating-point error but stays below
    a tenth of a cent.
    """
    actual_table, expected_table = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert len(actual_table) == len(expected_table)
    fields = sorted(
        actual_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields]
    actual_table, expected_table = actual_table.sort_by(
        sort_keys
    ), expected_table.sort_by(sort_keys)
    for field in fields:
        left, right = actual_table[field.name], expected_table[field.name]
        if left.equals(right):
            continue
        if pa.types.is_floating(field.type):
            x, y = left.to_numpy(), right.to_numpy()
            tolerance = np.minimum(1e-9 * np.abs(y) + 1e-11, 1e-4 + 1e-14 * np.abs(y))
            both_null = left.is_null().to_numpy() & right.is_null().to_numpy()
            matches = (np.abs(x - y) <= tolerance) | both_null
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        mismatch_indices = np.flatnonzero(~matches)[:3]
        assert matches.all(), (
            f"{(~matches).sum()} rows differ in {field.name}:\n"
            f"{actual_table.take(mismatch_indices).to_pylist()}\n{expected_table.take(mismatch_indices).to_pylist()}"
        )

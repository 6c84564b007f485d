"""Small synthetic text corpora and assertion helpers for the tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit, xxhash64

from saverscope.statements import build_sql_query
from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use internally for temporary columns and aliases.
INTERNAL_COLUMN_NAMES = (
    "text_key row docs leaks rates removals size group hash bucket cell node first last col a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text in which every fifth word is a stop word."""
    rng = random.Random(seed)
    letters = "abcdeéfghiklmnoprstu"
    random_words = (
        "".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(num_words)
    )
    return " ".join(
        "the" if index % 5 == 2 else word for index, word in enumerate(random_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"new{rng.randrange(9)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case document rows.

    Covers null, empty, whitespace-only and very long text; null, duplicate and extreme IDs; and an
    exact duplicate row.
    """
    return [
        (-5, None),
        (-4, ""),
        (-3, " \n\t\r\n"),
        (-(2**63), generate_text(900, 30)),
        (2**63 - 1, "ünïcödé 文字 🙂 " * 7),
        (None, generate_text(901, 40)),
        (None, generate_text(902, 40)),
        (None, None),
        (9000, generate_text(903, 60)),
        (9000, generate_text(903, 60)),
        (9000, generate_text(904, 60)),
        (9001, generate_text(905, 40_000)),
        (9002, "x" * 100_000),
    ]


def create_documents_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_df(spark, rows, schema).repartition(3, xxhash64("doc_id"))


def add_extra_columns(docs_df: DataFrame, *names: str) -> DataFrame:
    """Add a map column for each name in `names` and `INTERNAL_COLUMN_NAMES`."""
    map_col = create_map(lit("extra"), lit(1))
    return docs_df.withColumns(dict.fromkeys([*INTERNAL_COLUMN_NAMES, *names], map_col))


def assert_extra_columns_preserved(
    result_df: DataFrame, *excluded_columns: str
) -> None:
    row = result_df.first()
    assert all(
        row[name] == {"extra": 1}
        for name in INTERNAL_COLUMN_NAMES
        if name not in excluded_columns
    )
    assert len(set(result_df.columns)) == len(result_df.columns)


def count_row_values(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in `columns`."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def assert_native_plan(df: DataFrame, shuffles: bool = True) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
    assert shuffles or "Exchange" not in plan


def run_reference_sql_on_documents(data_dir: str, name: str) -> pa.Table:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE TABLE documents AS SELECT * FROM '{data_dir}/documents.parquet'"
    )
    return connection.sql(build_sql_query(name)).to_arrow_table()

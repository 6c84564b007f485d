"""Test source mixing against hand-computed targets and expected sampling statistics."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from saverscope.llm import queries
from saverscope.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_native_plan,
    count_row_values,
    create_documents_df,
    make_edge_case_rows,
    add_extra_columns,
)

SOURCED_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"tiny": 10, "small": 100, "large": 590, None: 300, "wordless": 0}
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    weights = {"tiny": 8, "small": 2, "large": 4, None: 2, "wordless": 5, "absent": 7}
    plan_df = plan_mix(
        create_documents_df(spark, rows, SOURCED_DOCUMENT_SCHEMA),
        weights,
        budget=1.0,
        max_epochs=2,
    )
    # Capping `tiny` at 20 raises `small` from 125 to 245, so it is capped too, leaving 780 for the rest.
    expected = {"tiny": 20, "small": 200, "large": 520, None: 260, "wordless": 0}
    assert dict(plan_df.select("source", "target").collect()) == pytest.approx(expected)


def test_oversized_budget_repeats_weighted_sources_for_max_epochs(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "a b", "x"), (2, "c", "y"), (3, "d", "unweighted")],
        SOURCED_DOCUMENT_SCHEMA,
    )
    mixed_df = mix_sources(docs_df, {"x": 1, "y": 100}, budget=50, max_epochs=3)
    assert count_row_values(mixed_df, "doc_id") == {(1,): 3, (2,): 3}


def test_fractional_rates_use_seeded_sampling(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'w' AS text", "string(id % 2) AS source"
    )
    weights = {"0": 23, "1": 7}

    def count_copies(df, seed=0):
        return count_row_values(
            mix_sources(df, weights, budget=1.5, seed=seed), "source", "doc_id"
        )

    baseline = count_copies(docs_df)
    histogram = Counter((source, count) for (source, _), count in baseline.items())
    assert histogram.keys() == {("0", 2), ("0", 3), ("1", 1)}
    assert histogram["0", 3] == pytest.approx(3000, abs=200)
    assert histogram["1", 1] == pytest.approx(7000, abs=200)
    assert (
        count_copies(docs_df.repartition(5))
        == baseline
        != count_copies(docs_df, seed=1)
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["", "B", "a", "src10", "src2", "é", "\uffff", "🙂", None]
    docs_df = create_documents_df(
        spark,
        [(doc_id, "w", source) for doc_id, source in enumerate(sources * 2)],
        SOURCED_DOCUMENT_SCHEMA,
    )
    assert dict(assign_round_robin_weights(docs_df, (3, 1, 2)).collect()) == dict(
        zip(sources, [3, 1, 2] * 3)
    )


def test_handles_edge_cases_empty_input_and_column_collisions(spark):
    rows = [(*row, None) for row in make_edge_case_rows()]
    docs_df = add_extra_columns(
        create_documents_df(spark, rows, SOURCED_DOCUMENT_SCHEMA),
        "target",
        "rate",
        "n_copies",
        "weight",
    )
    plan_df = plan_mix(docs_df, {None: 1}, budget=2)
    assert_extra_columns_preserved(plan_df, "size")
    expected = Counter(
        (doc_id, len((text or "").split()), 2) for doc_id, text, _ in rows
    )
    assert count_row_values(plan_df, "doc_id", "size", "n_copies") == expected
    mixed_df = mix_sources(docs_df, {None: 1}, budget=2, size=length("text"))
    assert_native_plan(mixed_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert count_row_values(mixed_df, "doc_id", "text", "source") == Counter(rows * 2)
    empty_df = create_documents_df(spark, [], SOURCED_DOCUMENT_SCHEMA)
    assert (
        mix_sources(empty_df, assign_round_robin_weights(empty_df, (1, 2))).count() == 0
    )


def test_default_mix_is_within_tolerance_of_targets(spark, sample_dir):
    mix_df = queries.source_mix(spark, sample_dir)
    by_source = mix_df.groupBy("source", "source_size", "target")
    source_totals = by_source.agg(F.sum("taken").alias("taken")).collect()
    corpus_size = sum(row.source_size for row in source_totals)
    assert sum(row.target for row in source_totals) == pytest.approx(1.5 * corpus_size)
    assert all(
        row.taken == pytest.approx(row.target, rel=0.25) for row in source_totals
    )
    assert mix_df.filter("taken > 2 * size").isEmpty()

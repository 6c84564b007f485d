"""Test sharding against a reference bin packer that places one group at a time."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from saverscope.llm import queries
from saverscope.llm.packing import best_fit_decreasing, find_min_capacity
from saverscope.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    count_row_values,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_extra_columns,
)

SIZES_STRATEGY = st.lists(st.integers(0, 30), max_size=60)


def pack_bins_reference(sizes: list[int], capacity: int) -> list[list[int]]:
    bins: list[list[int]] = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            bin_items for bin_items in bins if sum(bin_items) + size <= capacity
        ]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def build_histogram(sizes: list[int]) -> list[tuple[int, int]]:
    return sorted(Counter(sizes).items(), reverse=True)


def assert_contiguous_slots(rows) -> None:
    counts = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(len(counts)) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


@settings(database=None, deadline=None)
@given(SIZES_STRATEGY, st.integers(1, 40))
def test_histogram_packing_matches_per_item_packing(sizes, capacity):
    bins = defaultdict(list)
    for placement in best_fit_decreasing(build_histogram(sizes), capacity):
        bins[placement.bin] += [placement.size] * (placement.last - placement.first + 1)
    assert bins == dict(enumerate(pack_bins_reference(sizes, capacity)))


@settings(database=None, deadline=None)
@given(SIZES_STRATEGY, st.integers(1, 9))
def test_min_capacity_fits_within_bin_limit(sizes, max_bins):
    assert (
        len(
            pack_bins_reference(
                sizes, find_min_capacity(build_histogram(sizes), max_bins)
            )
        )
        <= max_bins
    )


def test_shard_assignment_matches_best_fit_reference(spark, tmp_path):
    same_size_rows = [(doc_id, f"{doc_id:05}") for doc_id in range(3000)]
    varied_size_rows = [
        (doc_id, generate_text(doc_id % 150, doc_id % 150))
        for doc_id in range(3000, 3200)
    ]
    rows = [
        *same_size_rows,
        *varied_size_rows,
        *make_edge_case_rows(),
        *[(4000, "a third of all rows")] * 1600,
    ]
    docs_df = add_extra_columns(create_documents_df(spark, rows), "shard", "slot")
    assigned_df = assign_shards(docs_df, capacity=5000)
    assert_extra_columns_preserved(assigned_df)
    assigned_rows = assigned_df.select("doc_id", "text", "shard", "slot").collect()
    assert Counter((row.doc_id, row.text) for row in assigned_rows) == Counter(rows)
    assert_contiguous_slots(assigned_rows)

    group_sizes_by_shard = defaultdict(Counter)
    for row in assigned_rows:
        group_sizes_by_shard[row.shard][row.text or ""] += (
            len((row.text or "").encode()) + 1
        )
    expected = pack_bins_reference(
        list(sum(group_sizes_by_shard.values(), Counter()).values()), 5000
    )
    assert [
        sorted(group_sizes_by_shard[shard].values(), reverse=True)
        for shard in sorted(group_sizes_by_shard)
    ] == expected

    write_shards(
        assigned_df.select("doc_id", "text", "shard", "slot"), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert count_row_values(written_df, "doc_id", "text", "shard", "slot") == Counter(
        map(tuple, assigned_rows)
    )


def test_skewed_group_leaves_other_shards_balanced(spark):
    docs_df = spark.range(900).selectExpr(
        "id AS doc_id", "if(id < 300, NULL, id) AS site"
    )
    assigned_df = assign_shards(docs_df, shards=4, group=col("site"), size=lit(1))
    assert count_row_values(assigned_df, "shard") == {
        (0,): 300,
        (1,): 200,
        (2,): 200,
        (3,): 200,
    }


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    assert assign_shards(create_documents_df(spark, []), shards=8).count() == 0
    for options in ({}, {"capacity": 5, "shards": 2}, {"shards": 0}):
        with pytest.raises(ValueError):
            assign_shards(create_documents_df(spark, []), **options)


def test_balances_sample_data_across_eight_shards(spark, sample_dir):
    rows = queries.balanced_shards(spark, sample_dir).collect()
    assert_contiguous_slots(rows)
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert sum(shard_sizes) == sum(row.size for row in rows) and max(
        shard_sizes
    ) < 1.001 * min(shard_sizes)
    text_checksums = {row.text_crc32 for row in rows}
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(text_checksums)

"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from saverscope.llm import queries
from saverscope.llm.hashing import hash_words
from saverscope.llm.jaccard import drop_near_duplicates, jaccard_components
from saverscope.llm.joins import MAX_BROADCAST_SETTING
from saverscope.llm.prefix_tree import find_similar_sets
from saverscope.session import session_defaults
from tests.llm.corpus import (
    count_row_values,
    create_documents_df,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    run_reference_sql_on_documents,
    add_extra_columns,
)
from tests.support import assert_frames_equal


def is_similar(left: set, right: set, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * (
        len(left) + len(right) - len(left & right)
    )


def find_pairs_brute_force(rows: list[tuple], n: int, threshold: Fraction) -> Counter:
    def build_shingles(text: str) -> set:
        words = re.findall(rb"[^ \t-\r]+", text.encode().lower())
        starts = range(max(len(words) - n, 0) + 1)
        return {tuple(words[start : start + n]) for start in starts} - {()}

    shingle_sets = [build_shingles(text or "") for _, text in rows]
    neighbors = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and is_similar(left, right, threshold)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    result = Counter()
    for row_index, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {row_index}
        while frontier:
            visited |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in neighbors[node]
            } - visited
        ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        result[
            doc_id,
            len(shingle_sets[row_index]),
            min(ids, default=None),
            len(neighbors[row_index]),
        ] += 1
    return result


def make_edge_case_corpus() -> list[tuple]:
    """Build rows with near duplicates, a similarity chain, exact duplicates, shared boilerplate and very short texts."""
    near_duplicates = [
        mutate_text(generate_text(1, 120), seed, seed % 5) for seed in range(150)
    ]
    words = generate_text(2, 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 5)]
    boilerplate_texts = [
        f"{generate_text(3, 80)} {generate_text(seed, seed % 30)}"
        for seed in range(10, 70)
    ]
    short_texts = [
        "Hi there",
        "hi\tTHERE",
        "hi there you",
        "É",
        "é",
        "a a a a a a",
        "a a a a a a a",
    ]
    texts = [
        *near_duplicates,
        *chain,
        *boilerplate_texts,
        *short_texts,
        *[generate_text(4, 50)] * 100,
    ]
    shuffled_id_rows = [(i * 7919 % 1009, text) for i, text in enumerate(texts)]
    return [
        *shuffled_id_rows,
        (None, generate_text(4, 50)),
        (None, generate_text(901, 40)),
        *make_edge_case_rows(),
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.binary(max_size=40).map(lambda text: text.replace(b"\x01", b" ")), min_size=1
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = [word for text in texts for word in text.split(b" ") if word]
    hashes = np.concatenate(hash_words(texts)).tolist()
    assert len(hashes) == len(words)
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@settings(database=None, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9)), min_size=1, max_size=20), st.integers(1, 10)
)
def test_prefix_tree_matches_brute_force(sets, threshold_tenths):
    threshold = Fraction(threshold_tenths, 10)
    indices = np.arange(len(sets))
    paths = [np.array(sorted(elements), int) for elements in sets]
    matches = find_similar_sets(
        paths, np.array(list(map(len, sets))), indices, indices, threshold
    )
    assert sorted(
        (left, right) for left, neighbors in matches for right in neighbors
    ) == [
        (i, j)
        for i, j in product(indices, repeat=2)
        if is_similar(sets[i], sets[j], threshold)
    ]


def test_components_match_brute_force(spark):
    rows = make_edge_case_corpus()
    result_df = jaccard_components(
        add_extra_columns(create_documents_df(spark, rows), "n_shingles"), 4, 0.85
    )
    assert count_row_values(result_df, *result_df.columns) == find_pairs_brute_force(
        rows, 4, Fraction(85, 100)
    )


def test_small_blocks_and_shuffle_joins_do_not_change_results(spark):
    rows = make_edge_case_corpus()
    no_broadcast_conf = {
        MAX_BROADCAST_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_defaults(spark, no_broadcast_conf):
        result_df = jaccard_components(
            create_documents_df(spark, rows), 5, 0.8, block_bytes=20_000
        )
        assert count_row_values(
            result_df, *result_df.columns
        ) == find_pairs_brute_force(rows, 5, Fraction(4, 5))


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(5, 200)
    other_text = generate_text(6, 200)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (None, other_text),
    ]
    rows += [
        (None, other_text),
        (8, generate_text(7, 20)),
        (9, None),
        (9, None),
        (10, ""),
    ]
    docs_df = add_extra_columns(
        create_documents_df(spark, rows), "leads", "keeper", "tied", "place"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert count_row_values(deduplicated_df, "doc_id", "text") == Counter(
        [rows[1], *rows[5:]]
    )


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    assert jaccard_components(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        jaccard_components(create_documents_df(spark, []), threshold=0)


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql_on_documents(sample_dir, "similar_documents")
    assert_frames_equal(queries.similar_documents(spark, sample_dir), expected)

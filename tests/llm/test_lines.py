"""Test line deduplication against a brute-force search over all runs of lines."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from saverscope.llm.lines import remove_repeated_runs
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    count_row_values,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_extra_columns,
)


def remove_repeated_lines_reference(
    texts: list[str], min_lines: int, min_bytes: int
) -> list[str]:
    earliest_end: dict[tuple, tuple] = {}
    results = []
    for doc_index, text in enumerate(texts):
        lines = text.split("\n")
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        removed_indices = set()
        for start in range(len(non_blank_indices)):
            for end in range(start, len(non_blank_indices)):
                run = tuple(
                    lines[i].strip() for i in non_blank_indices[start : end + 1]
                )
                if len(run) >= min_lines or len("".join(run).encode()) >= min_bytes:
                    if earliest_end.setdefault(run, (doc_index, end)) < (
                        doc_index,
                        start,
                    ):
                        removed_indices.update(
                            range(non_blank_indices[start], non_blank_indices[end] + 1)
                        )
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


@pytest.mark.parametrize("min_lines, min_bytes", [(1, 200), (3, 12), (5, 200)])
def test_line_deduplication_matches_brute_force(spark, min_lines, min_bytes):
    rng = random.Random(min_lines)
    line_pool = ["a", "b", " b\r", "c", "d", "éééé", "a long line of text", "", " "]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(25))) for _ in range(120)]
    result_df = remove_repeated_runs(
        create_documents_df(spark, list(enumerate(texts))), min_lines, min_bytes
    )
    expected = remove_repeated_lines_reference(texts, min_lines, min_bytes)
    assert count_row_values(result_df, "doc_id", "text") == Counter(enumerate(expected))


def test_keeps_shared_passage_only_in_first_document(spark):
    passage = generate_text(1, 55)
    rows = [
        (doc_id, f"Title\nown {doc_id}\n{passage}\nend {doc_id}")
        for doc_id in range(3000)
    ]
    result_df = remove_repeated_runs(create_documents_df(spark, rows))
    expected = [
        rows[0],
        *((doc_id, f"Title\nown {doc_id}\nend {doc_id}") for doc_id in range(1, 3000)),
    ]
    assert count_row_values(result_df, "doc_id", "text") == Counter(expected)


def test_handles_edge_cases_empty_input_and_column_collisions(spark):
    duplicate_text = "one\ntwo\n\nthree"
    many_lines = "\n".join(map(str, range(20_000)))
    extra_rows = [
        (None, duplicate_text),
        (7, duplicate_text),
        (7, duplicate_text),
        (8, f"{many_lines}\n{many_lines}"),
    ]
    rows = [*make_edge_case_rows(), *extra_rows]
    docs_df = add_extra_columns(
        create_documents_df(spark, rows), "removed_lines", "around", "document"
    )
    result_df = remove_repeated_runs(docs_df)
    expected = [
        *make_edge_case_rows(),
        (None, ""),
        (7, duplicate_text),
        (7, duplicate_text),
        (8, many_lines),
    ]
    assert count_row_values(result_df, "doc_id", "text") == Counter(expected)
    assert_extra_columns_preserved(result_df)
    assert remove_repeated_runs(create_documents_df(spark, [])).count() == 0

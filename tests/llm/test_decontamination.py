"""Test decontamination against exhaustive scoring and injected leaks. All items here are synthetic."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from saverscope.llm import queries
from saverscope.llm.decontamination import (
    to_question_answer_pairs,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from saverscope.llm.leak_search import LeakRules
from saverscope.llm.wand import BlockMaxIndex
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    count_row_values,
    create_documents_df,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    add_extra_columns,
)
from tests.support import assert_frames_equal, create_df

QUESTION_SCHEMA = "item_id bigint, question string, answer string"
TEXT_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("block_size", [1, 4, 32])
def test_block_max_wand_matches_exhaustive_scoring(block_size):
    rng = np.random.default_rng(block_size)
    has_term = rng.random((40, 500)) < rng.random((40, 1)) ** 3
    impacts = rng.integers(1, 100, (40, 500)) * has_term
    impacts[:, 0] = 1
    terms, items = np.nonzero(impacts)
    index = BlockMaxIndex(terms, items, impacts[terms, items], block_size)
    for _ in range(60):
        query = rng.choice(40, rng.integers(0, 15), replace=False)
        threshold = rng.integers(1, 400)
        scores = impacts[query].sum(axis=0)
        expected = [
            (item, scores[item]) for item in np.flatnonzero(scores >= threshold)
        ]
        assert list(index.search(query, threshold)) == expected


def test_detects_and_classifies_injected_leaks(spark):
    items = [
        (item_id, f"{generate_text(item_id, 30)}?", generate_text(item_id + 100, 6))
        for item_id in range(20)
    ]
    items += [
        (20, generate_text(20, 600), "42"),
        (21, "Which river flows through Zembla?", "Onhava"),
    ]
    question, answer = items[0][1:]
    cases = [
        (f"{question} {answer}", (0, "question_and_answer")),
        (
            f"Q: “{question.upper().replace(' ', ', ')}”\nA: {answer}",
            (0, "question_and_answer"),
        ),
        (f"{mutate_text(question, 1, 3)} {answer}", (0, "question_and_answer")),
        (question, (0, "question")),
        (f"{items[20][1]} The answer is 42.", (20, "question_and_answer")),
        (" ".join(items[20][1].split()[300:313]), (20, "excerpt")),
        ("which river flows through zembla: onhava", (21, "question_and_answer")),
        (" ".join(question.split()[:7]), None),
        (" ".join(sorted(question.split())), None),
        (answer, None),
    ]
    # Inject the same leak at every offset relative to the passage boundaries.
    cases += [
        (f"{generate_text(50, offset)} {items[1][1]}", (1, "question"))
        for offset in range(130)
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id + 200, 90)} {text} {generate_text(doc_id + 400, 70)}",
        )
        for doc_id, (text, _) in enumerate(cases)
    ]
    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_df(spark, items, QUESTION_SCHEMA)
    leaks_df = find_leaks(docs_df, benchmark_df)
    expected = Counter(
        (doc_id, *leak) for doc_id, (_, leak) in enumerate(cases) if leak
    )
    assert count_row_values(leaks_df, "doc_id", "item_id", "leak") == expected
    assert_frames_equal(find_leaks(docs_df, benchmark_df, shard_words=500), leaks_df)


def test_scores_are_normalized_bm25(spark):
    items = ["a b c d e f g h i j j", "a b k l m n", "a o p q"]
    benchmark_df = create_df(
        spark,
        [(item_id, text, None) for item_id, text in enumerate(items)],
        QUESTION_SCHEMA,
    )
    rules = LeakRules(term_words=1)
    (leak,) = find_leaks(
        create_documents_df(spark, [(1, "a b c d e f g h i")]), benchmark_df, rules
    ).collect()

    def bm25_weight(doc_freq: int, term_freq: int = 1) -> float:
        idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * 11 / 7))

    matched_weight = bm25_weight(3) + bm25_weight(2) + 7 * bm25_weight(1)
    assert leak.score == pytest.approx(
        matched_weight / (matched_weight + bm25_weight(1, 2)), abs=1e-4
    )
    assert (leak.question_overlap, leak.answer_overlap, leak.longest_run) == (
        9 / 11,
        None,
        9,
    )


def test_uses_last_sentence_of_plain_text_item_as_answer(spark):
    items_df = create_df(
        spark, [(1, "One. Two?\nThree."), (2, "Only one."), (3, None)], TEXT_SCHEMA
    )
    assert sorted(map(tuple, to_question_answer_pairs(items_df).collect())) == [
        (1, "One. Two?\n", "Three."),
        (2, "Only one.", ""),
        (3, None, None),
    ]


def test_handles_edge_cases_empty_input_and_column_collisions(spark):
    item = generate_text(1, 25)
    null_id_item = generate_text(2, 25)
    items = [
        (5, item),
        (5, item),
        (4, item),
        (None, null_id_item),
        (6, None),
        (7, ""),
        (8, "the"),
    ]
    benchmark_df = create_df(spark, items, TEXT_SCHEMA)
    contaminated_rows = [
        (None, item),
        (9000, f"{generate_text(3, 30_000)} {item}"),
        (1, null_id_item),
        (1, null_id_item),
    ]
    docs_df = add_extra_columns(
        create_documents_df(spark, [*make_edge_case_rows(), *contaminated_rows]),
        "score",
        "item_id",
        "n_items",
    )
    flagged_df = flag_contaminated(docs_df, benchmark_df)
    assert_extra_columns_preserved(flagged_df)
    expected = [(None, True, 2, 4), (9000, True, 2, 4), *[(1, True, 1, None)] * 2]
    expected += [(doc_id, False, 0, None) for doc_id, _ in make_edge_case_rows()]
    assert count_row_values(
        flagged_df, "doc_id", "contaminated", "n_items", "item_id"
    ) == Counter(expected)

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and count_row_values(
        clean_df, "doc_id", "text"
    ) == Counter(make_edge_case_rows())
    assert (
        drop_contaminated(docs_df, create_df(spark, [], TEXT_SCHEMA)).count()
        == docs_df.count()
    )
    assert flag_contaminated(create_documents_df(spark, []), benchmark_df).count() == 0


def test_flags_all_verbatim_leaks_in_sample_data(spark, sample_dir):
    items = [
        row.text for row in queries.read_table(spark, sample_dir, "benchmark").collect()
    ]
    doc_rows = queries.read_table(spark, sample_dir).select("doc_id", "text").collect()
    verbatim_ids = {
        doc_id for doc_id, text in doc_rows if any(item in text for item in items)
    }
    flagged_rows = (
        queries.contaminated_documents(spark, sample_dir)
        .filter("contaminated")
        .collect()
    )
    assert verbatim_ids and verbatim_ids <= {row.doc_id for row in flagged_rows}
    assert all(row.longest_run >= 8 for row in flagged_rows)

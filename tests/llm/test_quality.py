"""Test quality rules against pure-Python counts, handcrafted texts and the sample data's labels."""

from __future__ import annotations

import random
import re
from collections import Counter

from saverscope.llm import queries
from saverscope.llm.quality import QualityRule, evaluate_quality, drop_low_quality
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_native_plan,
    count_row_values,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    run_reference_sql_on_documents,
    add_extra_columns,
)
from tests.support import assert_frames_equal

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "🙂",
        "#",
        "\n",
        "\r\n",
        "\v",
        "\xa0",
        "a b a b a ",
    ]
    texts = ("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300))
    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected = Counter(
        (doc_id, *compute_reference_counts(text or "")) for doc_id, text in rows
    )
    assert (
        count_row_values(
            evaluate_quality(create_documents_df(spark, rows)), "doc_id", *COUNT_COLUMNS
        )
        == expected
    )


def test_each_rule_flags_only_its_own_violation(spark):
    # Each synthetic text violates only the rule it is keyed by.
    words = generate_text(1, 100).split()
    lines = [" ".join(words[start : start + 10]) for start in range(0, 100, 10)]
    text_by_rule = {
        "": " ".join(words),
        "too_short": " ".join(words[:9]),
        "repeated_phrases": " ".join(words + words[:12]),
        "odd_word_length": " ".join(word * 9 for word in words[:20]),
        "many_symbols": " | ".join(words),
        "many_exclamations": " ! ".join(words),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "few_stop_words": " ".join(word for word in words if word != "the"),
        "repeated_lines": "\n".join([" ".join(words), *["x" * 250] * 3]),
        "mostly_bullets": "\n".join(f"• {line}" for line in lines),
        "many_cut_lines": "\n".join(f"{line}..." for line in lines),
    }
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(text_by_rule.values())]
    quality_df = evaluate_quality(
        create_documents_df(spark, rows, "doc_id bigint, text string, lang string")
    )
    actual = [
        (",".join(row.failed_rules), row.kept)
        for row in quality_df.sort("doc_id").collect()
    ]
    assert actual == [(rule, rule == "") for rule in text_by_rule]


def test_thresholds_are_inclusive(spark):
    words = generate_text(2, 50).split()
    word_lists = [words[:10], words[:45] + words[:5], words[:44] + words[:5]]
    docs_df = create_documents_df(
        spark,
        [(doc_id, " ".join(doc_words)) for doc_id, doc_words in enumerate(word_lists)],
    )
    assert sorted(count_row_values(drop_low_quality(docs_df), "doc_id")) == [(0,), (1,)]
    short_docs_df = drop_low_quality(docs_df, [QualityRule("long", "n_words", most=49)])
    assert sorted(count_row_values(short_docs_df, "doc_id")) == [(0,), (2,)]
    assert drop_low_quality(docs_df, []).count() == 3


def test_stop_word_rule_applies_only_to_supported_languages(spark):
    text = generate_text(3, 100).replace("the ", "")
    rows = [(1, text, "en"), (2, text, "fi"), (3, text, None)]
    docs_df = create_documents_df(
        spark, rows, "doc_id bigint, text string, lang string"
    )
    assert sorted(count_row_values(drop_low_quality(docs_df), "doc_id")) == [(2,), (3,)]


def test_handles_empty_input_and_column_collisions(spark):
    assert evaluate_quality(create_documents_df(spark, [])).count() == 0
    docs_df = add_extra_columns(
        create_documents_df(spark, [(1, generate_text(4, 20)), (2, None)]),
        "kept",
        "N_WORDS",
    )
    assert_extra_columns_preserved(evaluate_quality(docs_df))
    assert count_row_values(evaluate_quality(docs_df), "n_words", "kept") == {
        (20, True): 1,
        (0, False): 1,
    }
    assert drop_low_quality(docs_df).schema == docs_df.schema


def test_report_matches_reference_sql_and_labels(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    assert_native_plan(quality_df, shuffles=False)
    expected = run_reference_sql_on_documents(sample_dir, "quality_counts")
    assert_frames_equal(quality_df.select(*expected.column_names), expected)
    labelled_df = quality_df.filter("NOT base_failed").join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.99

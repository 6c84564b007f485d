"""Test the pipeline from documents to token records on a corpus with a known outcome for every row."""

from __future__ import annotations

from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from saverscope.llm.queries import RECORD_TOKENIZER, tokenizer_path
from saverscope.llm.records import read_records
from saverscope.session import session_defaults
from tests.llm.corpus import (
    count_row_values,
    mutate_text,
    generate_text,
    add_extra_columns,
)
from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(spark, data_dir, rows, items) -> str:
    docs_df = add_extra_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "kept", "n_copies", "start"
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = create_df(spark, items, "item_id bigint, text string")
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_applies_every_stage(spark, tmp_path):
    item = generate_text(99, 30)
    # With 100 words in each of three sources, weights of 3, 1 and 2 give rates of 2, 5/6 and 5/3.
    doubled_rows = [
        (1, generate_text(1, 50), "en", "a", None),
        (None, generate_text(2, 50), None, "a", None),
    ]
    sampled_rows = [
        (3, generate_text(3, 100), "en", "b", None),
        (4, generate_text(4, 100), "en", None, None),
    ]
    dropped_rows = [
        doubled_rows[0],
        (10, None, None, None, None),
        (11, "", "en", "a", 0),
        (12, generate_text(5, 80).replace(" ", " | "), "en", "a", None),
        (13, mutate_text(generate_text(4, 100), 1, 1), "en", "a", None),
        (14, f"{generate_text(6, 20_000)} {item}", "en", "a", None),
    ]
    data_dir = write_corpus(
        spark, tmp_path, [*doubled_rows, *sampled_rows, *dropped_rows], [(0, item)]
    )
    with session_defaults(
        spark, {corpus_pipeline.OUTPUT_SETTING: str(tmp_path / "records")}
    ):
        copy_counts = count_row_values(corpus_pipeline.run(spark, data_dir), "doc_id")
    assert copy_counts.keys() <= {(1,), (None,), (3,), (4,)}
    assert (
        copy_counts[1,] == copy_counts[None,] == 2
        and copy_counts[3,] in (0, 1)
        and copy_counts[4,] in (1, 2)
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(RECORD_TOKENIZER))
    records = read_records(spark, str(tmp_path / "records")).collect()
    expected = [
        row[:2]
        for row in (*doubled_rows, *sampled_rows)
        for _ in range(copy_counts[row[:1]])
    ]
    decoded = [(row.doc_id, tokenizer.decode(row.ids[:-1])) for row in records]
    assert Counter(decoded) == Counter(expected)


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )

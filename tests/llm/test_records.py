"""Test token records: lossless round trips, binary layout and corruption detection."""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from saverscope.llm import queries
from saverscope.llm.encoding import Encoder, worker_encoder
from saverscope.llm.record_files import (
    CorruptRecordError,
    Record,
    RecordFile,
    serialize_record,
    deserialize_record,
)
from saverscope.llm.records import read_records, write_records
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_extra_columns,
)

FRAGMENTS = [
    *" \t\n\r\x1c\x85\xa0\u2003\u3000a1.é文🙂'",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return queries.tokenizer_path(queries.RECORD_TOKENIZER)


@pytest.fixture(scope="module")
def definition(tokenizer_file) -> str:
    return Path(tokenizer_file).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def encode(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(database=None, deadline=None, max_examples=300)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_cached_word_encoding_matches_full_text_encoding(definition, encode, texts):
    encoded = worker_encoder(definition).encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == [encode(text) for text in texts]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = queries.tokenizer_path("word_bpe_49k.json")
    texts = ["Some  Words,\nhere", ""]
    encoded = Encoder(Path(path).read_text(encoding="utf-8")).encode(
        list(map(str.encode, texts))
    )
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in encoded] == [encoding.ids for encoding in expected]


def test_record_binary_layout_and_corruption_detection():
    def masked_crc(data: bytes) -> bytes:
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    length = struct.pack("<Q", 14)
    payload = struct.pack("<qBBHH", 7, 0, 2, 513, 0)
    serialized = serialize_record(Record(7, np.array([513, 0], "<u2")))
    assert serialized == length + masked_crc(length) + payload + masked_crc(payload)
    for offset in range(len(serialized)):
        # Simulate corruption with a bit flip or a truncation at this offset.
        flipped = (
            serialized[:offset]
            + bytes([serialized[offset] ^ 1])
            + serialized[offset + 1 :]
        )
        for corrupted in (flipped, serialized[:offset]):
            with pytest.raises(CorruptRecordError):
                deserialize_record(corrupted)


def test_round_trip_in_id_order_and_shuffled(spark, tmp_path, tokenizer_file, encode):
    rows = [
        *make_edge_case_rows(),
        *((n * 37 % 101, generate_text(n, n)) for n in range(101)),
    ]
    docs_df = add_extra_columns(create_documents_df(spark, rows), "ids", "start")
    path = str(tmp_path / "with space")
    write_records(docs_df, path, tokenizer_file, end_id=0, file_bytes=2000)
    # Simulate an orphaned file from a failed task attempt, which is not listed in the manifest.
    RecordFile(f"{path}/data", "0000000-0000000-lost").write(
        [Record(1, np.zeros(3, "<u2"))], 99
    )

    records = sorted(read_records(spark, path).collect(), key=lambda row: row.start)
    assert Counter((row.doc_id, *row.ids) for row in records) == Counter(
        (doc_id, *encode(text), 0) for doc_id, text in rows
    )
    assert [row.doc_id for row in records] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in records] == [
        0,
        *accumulate(row.n_tokens for row in records[:-1]),
    ]

    shuffled = read_records(spark, path, shuffle_seed=1).collect()
    assert (
        shuffled != records and sorted(shuffled, key=lambda row: row.start) == records
    )
    assert read_records(spark, path, shuffle_seed=1).collect() == shuffled
    with pytest.raises(AnalysisException):
        write_records(docs_df, path, tokenizer_file, end_id=0)


def test_handles_token_ids_above_uint16_and_empty_input(
    spark, tmp_path, tokenizer_file
):
    for name, rows in {"wide": [(1, None)], "empty": []}.items():
        write_records(
            create_documents_df(spark, rows),
            str(tmp_path / name),
            tokenizer_file,
            end_id=70_000,
        )
        records = read_records(spark, str(tmp_path / name)).collect()
        assert [row.ids for row in records] == [[70_000]] * len(rows)


def test_report_matches_reference_tokenizer(spark, sample_dir, encode):
    doc_rows = sorted(
        queries.read_table(spark, sample_dir).select("doc_id", "text").collect()
    )
    token_ids = [np.array([*encode(text), 0], "<u4") for _, text in doc_rows]
    start_offsets = accumulate(map(len, token_ids), initial=0)
    expected = list(
        zip(
            (row.doc_id for row in doc_rows),
            start_offsets,
            map(len, token_ids),
            map(zlib.crc32, token_ids),
        )
    )
    assert (
        sorted(map(tuple, queries.token_records(spark, sample_dir).collect()))
        == expected
    )

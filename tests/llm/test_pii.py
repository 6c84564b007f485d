"""Test that pseudonymization is format-preserving, consistent and reversible. All values and keys here are synthetic."""

from __future__ import annotations

import ipaddress
import re
import unicodedata
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, floor, lit

from saverscope.llm import queries
from saverscope.llm.feistel import digit, permute
from saverscope.llm.pii import pseudonymize, depseudonymize
from saverscope.llm.pii_formats import DAY_FIRST_FORMATS
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_native_plan,
    count_row_values,
    create_documents_df,
    make_edge_case_rows,
    add_extra_columns,
)

TEST_KEY = "a key made up for the tests"

PII_TYPE_BY_VALUE = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "4111111111111112": "account",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "123-45-6789": "ssn",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "Zoé.doe42@mail.example.com": "email",
    "00112233445566778899aabbccddeeff": "secret",
}
NON_PII_SAMPLES = (
    "1985-02-29 2024-13-01 1066-10-14 300.1.2.3 10.01.2.3 1.2.3.4.5 666-12-3456 123-00-4567"
    " 1700000000001 version 3.11 x4111111111111111 0.4111111111111111 +3 +12345 me@home 2024"
)


def pseudonymize_texts(spark, texts, key=TEST_KEY, **options) -> list:
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    return pseudonymize(docs_df, key, **options).orderBy("doc_id").collect()


def passes_luhn(number: str) -> bool:
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    rearranged = (iban[4:] + iban[:4]).replace(" ", "")
    return int("".join(str(int(character, 36)) for character in rearranged)) % 97 == 1


def shape(value: str) -> str:
    return "".join(unicodedata.category(c) if c.isalnum() else c for c in value)


def test_feistel_network_is_invertible_permutation_of_domain(spark):
    id_col = col("id")
    radices = (7, 1, 10, 3)
    digit_cols = [id_col % 7, lit(0), floor(id_col / 7) % 10, floor(id_col / 70)]
    permuted = permute(array(*map(digit, digit_cols, radices)), TEST_KEY, lit("tweak"))
    inverse_input = array(
        *(
            digit(col("there")[position], radix)
            for position, radix in enumerate(radices)
        )
    )
    rows = (
        spark.range(210)
        .select(array(*digit_cols).alias("own"), permuted.alias("there"))
        .withColumn(
            "back", permute(inverse_input, TEST_KEY, lit("tweak"), inverse=True)
        )
        .collect()
    )
    assert sorted(row.there for row in rows) == sorted(row.own for row in rows)
    assert all(row.back == row.own for row in rows)
    assert sum(row.there == row.own for row in rows) < 8


def test_replaces_every_value_and_preserves_format(spark):
    rows = pseudonymize_texts(spark, [f"({value})." for value in PII_TYPE_BY_VALUE])
    assert [row.kinds for row in rows] == [
        [pii_type] for pii_type in PII_TYPE_BY_VALUE.values()
    ]
    pseudonyms = {value: row.text[1:-2] for value, row in zip(PII_TYPE_BY_VALUE, rows)}
    for value, pii_type in PII_TYPE_BY_VALUE.items():
        assert pseudonyms[value] != value
        if pii_type == "ipv4":
            assert ipaddress.ip_address(pseudonyms[value])
        else:
            assert shape(pseudonyms[value]) == shape(value)
        assert pii_type not in ("card", "account") or passes_luhn(
            pseudonyms[value]
        ) == (pii_type == "card")
        assert pii_type != "iban" or passes_mod_97(pseudonyms[value])
    assert pseudonyms["+44 20 7946 0958"].startswith("+44 ")
    assert pseudonyms["Zoé.doe42@mail.example.com"].endswith("@mail.example.com")

    # The same value maps to the same pseudonym regardless of formatting.
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.findall(r"\d", pseudonyms["+1 (202) 555-0143"])[1:] == re.findall(
        r"\d", pseudonyms["202-555-0143"]
    )
    date_formats = {
        "1984-02-29": "%Y-%m-%d",
        "29.02.1984": "%d.%m.%Y",
        "02/29/1984": "%m/%d/%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], date_format)
                for value, date_format in date_formats.items()
            }
        )
        == 1
    )


def test_pseudonyms_are_consistent_and_depend_on_key(spark):
    dates = [
        (date(1999, 12, 1) + timedelta(offset)).isoformat() for offset in range(400)
    ]
    texts = [
        " ".join(dates),
        "; ".join(reversed(dates)),
        NON_PII_SAMPLES,
        f"{dates[0]}T10:30",
    ]
    forward_row, reversed_row, non_pii_row, timestamp_row = pseudonymize_texts(
        spark, texts
    )
    pseudonyms = forward_row.text.split(" ")
    assert (
        pseudonyms == reversed_row.text.split("; ")[::-1]
        and timestamp_row.text == f"{pseudonyms[0]}T10:30"
    )
    assert (
        len(set(map(date.fromisoformat, pseudonyms))) == forward_row.n_replaced == 400
    )
    assert (non_pii_row.text, non_pii_row.n_replaced) == (NON_PII_SAMPLES, 0)
    assert (
        pseudonymize_texts(spark, texts[:1], key="another made-up key")[0].text
        != forward_row.text
    )
    assert pseudonymize_texts(spark, ["29/02/1984"], formats=DAY_FIRST_FORMATS)[
        0
    ].kinds == ["date"]


def test_round_trip_is_lossless_with_edge_cases_and_column_collisions(spark):
    rows = [
        *make_edge_case_rows(),
        (1, " and ".join(PII_TYPE_BY_VALUE)),
        (2, NON_PII_SAMPLES),
        (3, "7 " * 50_000),
    ]
    docs_df = add_extra_columns(create_documents_df(spark, rows), "kinds", "n_replaced")
    restored_df = depseudonymize(pseudonymize(docs_df, TEST_KEY), TEST_KEY)
    assert count_row_values(restored_df, "doc_id", "text") == Counter(rows)
    assert_extra_columns_preserved(restored_df)
    assert pseudonymize(create_documents_df(spark, []), TEST_KEY).count() == 0
    with pytest.raises(ValueError):
        pseudonymize(docs_df, "")


def test_replaces_all_pii_in_sample_data(spark, sample_dir):
    result_df = queries.pseudonymized_documents(spark, sample_dir)
    assert_native_plan(result_df, shuffles=False)
    pseudonymized_by_id = dict(result_df.select("doc_id", "text").collect())
    pii_pattern = (
        r"\d{16}|\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|[0-9a-fA-F]{40}"
    )
    for doc_id, text in (
        queries.read_table(spark, sample_dir).select("doc_id", "text").collect()
    ):
        matches = re.findall(pii_pattern, text)
        assert (
            not any(value in pseudonymized_by_id[doc_id] for value in matches)
            if matches
            else pseudonymized_by_id[doc_id] == text
        )

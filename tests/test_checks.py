"""Test that each type of data quality rule reports only its own violations."""

from __future__ import annotations

import pytest

from saverscope.operators.checks import (
    accepted_range,
    accepted_values,
    check_model,
    not_null,
    find_violating_row_ids,
    unique,
)
from saverscope.plans.quality.rules import MART_RULES, STAGING_RULES
from tests.support import create_df, collect_sorted_rows

RULES = [
    unique("id"),
    unique("code", "day"),
    unique("code"),
    unique("number"),
    *not_null("code", "day"),
    accepted_values("code", ["USD", "it's"]),
    accepted_range("number", low="-1", high="63"),
    accepted_range("id", high="5"),
]


@pytest.fixture
def rows(spark):
    return create_df(
        spark,
        [
            (1, "USD", "2024-01-01", -1),
            (2, "USD", "2024-01-01", 63),
            (3, "USD", "2024-01-01", 127),
            (4, "usd", "2024-01-01", -65),
            (5, None, None, None),
            (6, None, None, None),
            (7, "it's", "2024-01-02", 0),
        ],
        "id bigint, code string, day date, number int",
    )


def test_reports_failure_count_per_rule(rows):
    results = check_model("m", rows, RULES)
    assert [result.failures for result in results] == [0, 1, 1, 0, 2, 2, 1, 2, 2]
    assert {result.model_rows for result in results} == {7}
    assert results[1][:3] == ("m", "code,day", "unique")


def test_empty_model_passes_all_rules(rows):
    assert {result[3:] for result in check_model("m", rows.limit(0), RULES)} == {(0, 0)}


def test_violating_rows_are_reported_once_per_rule(rows):
    violations_df = find_violating_row_ids({"m": rows}, {"m": RULES}, "id").filter(
        "id IN (3, 4)"
    )
    assert collect_sorted_rows(violations_df, "id", "column_name", "rule") == [
        (3, "code", "unique"),
        (3, "code,day", "unique"),
        (3, "number", "accepted_range"),
        (4, "code", "accepted_values"),
        (4, "number", "accepted_range"),
    ]


def test_supports_model_with_only_uniqueness_rules(rows):
    violations_df = find_violating_row_ids(
        {"m": rows}, {"m": [unique("id"), unique("code")]}, "id"
    )
    assert collect_sorted_rows(violations_df, "id") == [(1,), (2,), (3,)]


def test_all_declared_rules_are_distinct():
    assert sum(len(set(rules)) for rules in STAGING_RULES.values()) == 20
    assert sum(len(set(rules)) for rules in MART_RULES.values()) == 47

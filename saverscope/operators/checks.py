"""Declarative data quality rules and their evaluation.

Null values fail only `not_null`, and string comparisons are exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from saverscope.operators.frames import union_all
from saverscope.session import run_concurrently

# SQL templates that convert a key's last column to an integer, by data type.
_TO_NUMERIC_SQL = {"date": "unix_date({})", "int": "{}", "bigint": "{}"}


@dataclass(frozen=True)
class Rule:
    """A data quality check on one or more columns.

    `broken_when` is a SQL predicate that matches violating rows, or None for uniqueness rules.
    """

    name: str
    columns: tuple[str, ...]
    broken_when: str | None = None

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


class RuleResult(NamedTuple):
    """The result of one rule. `failures` counts violating rows, or duplicate keys for `unique`."""

    model: str
    column_name: str
    rule: str
    failures: int
    model_rows: int


def not_null(*columns: str) -> list[Rule]:
    """Create a not-null rule for each column."""
    return [Rule("not_null", (column,), f"{column} IS NULL") for column in columns]


def unique(*columns: str) -> Rule:
    """Create a rule that requires `columns` to form a unique key."""
    return Rule("unique", columns)


def accepted_values(column: str, values: Sequence[str]) -> Rule:
    """Create a rule that restricts `column` to `values`."""
    return Rule(
        "accepted_values",
        (column,),
        f"{column} NOT IN ({', '.join(map(_sql_string_literal, values))})",
    )


def accepted_range(
    column: str, low: str | None = None, high: str | None = None
) -> Rule:
    """Create an inclusive range rule. Bounds are SQL expressions and may refer to other columns."""
    out_of_range = f"{column} < {low or 'NULL'} OR {column} > {high or 'NULL'}"
    return Rule("accepted_range", (column,), out_of_range)


def find_rule_violations(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row once per row-level rule it violates, adding `column_name` and `rule`."""
    row_rules = [rule for rule in rules if rule.broken_when]
    labels_sql = ", ".join(
        f"if({rule.broken_when}, ({_sql_string_literal(rule.column_name)}, {_sql_string_literal(rule.name)}), NULL)"
        for rule in row_rules
    )
    invalid_df = rows.filter(" OR ".join(f"({rule.broken_when})" for rule in row_rules))
    explode_labels_sql = (
        f"inline(array_compact(array({labels_sql}))) AS (column_name, rule)"
    )
    return invalid_df.selectExpr("*", explode_labels_sql)


def find_duplicate_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `count`, ignoring keys that contain a null."""
    return (
        rows.dropna(subset=list(columns)).groupBy(*columns).count().filter("count > 1")
    )


def find_violating_row_ids(
    models: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Rule]], row_id: str
) -> DataFrame:
    """Return the `model`, `column_name`, `rule` and `row_id` of every rule violation.

    All rows that share a key violate its uniqueness rule. Finding them requires a full shuffle,
    so it runs only when a cheaper scan has detected duplicates.
    """

    def find_model_violations(model: str) -> DataFrame:
        rows = models[model].withColumn("model", lit(model))
        has_row_rules = any(rule.broken_when for rule in rules[model])
        violation_dfs = (
            [find_rule_violations(rows, rules[model])] if has_row_rules else []
        )
        violation_dfs += [
            _find_uniqueness_violations(rows, rule)
            for rule in rules[model]
            if not rule.broken_when
        ]
        return union_all(
            df.select("model", "column_name", "rule", row_id) for df in violation_dfs
        )

    spark = next(iter(models.values())).sparkSession
    return union_all(
        run_concurrently(
            spark, [partial(find_model_violations, model) for model in rules]
        )
    )


def check_models(
    models: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Rule]]
) -> list[RuleResult]:
    """Evaluate the rules of all models concurrently. Only counts are collected to the driver."""
    checks = [partial(check_model, name, models[name], rules[name]) for name in rules]
    spark = next(iter(models.values())).sparkSession
    return [result for results in run_concurrently(spark, checks) for result in results]


def check_model(model: str, rows: DataFrame, rules: Sequence[Rule]) -> list[RuleResult]:
    """Evaluate `rules` on one model. Row-level rules and the first uniqueness rule share a scan."""
    row_rules = [rule for rule in rules if rule.broken_when]
    key_rules = [rule for rule in rules if not rule.broken_when]
    num_rows, num_duplicates, *counts = _count_violations(
        rows, key_rules[0].columns if key_rules else (), row_rules
    )
    failures = dict(zip(row_rules, counts))
    for rule in key_rules:
        if rule is not key_rules[0]:
            _, num_duplicates = _count_violations(rows, rule.columns, [])
        failures[rule] = (
            find_duplicate_keys(rows, rule.columns).count() if num_duplicates else 0
        )
    return [
        RuleResult(model, rule.column_name, rule.name, failures[rule], num_rows)
        for rule in rules
    ]


def _find_uniqueness_violations(rows: DataFrame, rule: Rule) -> DataFrame:
    """Return the rows that violate a uniqueness rule, labelled as in `find_rule_violations`."""
    _, num_duplicates = _count_violations(rows, rule.columns, [])
    labelled_df = rows.withColumns(
        {"column_name": lit(rule.column_name), "rule": lit(rule.name)}
    )
    if not num_duplicates:
        return labelled_df.limit(0)
    return labelled_df.join(
        find_duplicate_keys(rows, rule.columns), list(rule.columns), "semi"
    )


def _count_violations(
    rows: DataFrame, keys: Sequence[str], row_rules: Sequence[Rule]
) -> list[int]:
    """Count total rows, duplicate rows by `keys`, and violations of each row-level rule.

    Grouping by a unique key would shuffle every row. Most keys end in a dense date or integer
    column, so 64 consecutive values are grouped into one bitmap, with one bit per value. A group
    contains duplicates if and only if it has more rows than set bits.
    """
    group_cols, distinct_count_sql = list(keys), "1"
    template = _TO_NUMERIC_SQL.get(dict(rows.dtypes)[keys[-1]]) if keys else None
    if template:
        numeric_key = f"bigint({template.format(keys[-1])})"
        group_cols[-1] = expr(f"shiftright({numeric_key}, 6)")
        distinct_count_sql = (
            f"bit_count(bit_or(shiftleft(1L, int({numeric_key} & 63))))"
        )
    count_exprs = [
        "count(*)",
        f"count(*) - {distinct_count_sql}",
        *(f"count_if({rule.broken_when})" for rule in row_rules),
    ]
    counts_df = rows.groupBy(*group_cols).agg(
        expr(f"array({', '.join(count_exprs)}) AS counts")
    )
    total_exprs = (f"coalesce(sum(counts[{i}]), 0)" for i in range(len(count_exprs)))
    return list(counts_df.selectExpr(*total_exprs).first())


def _sql_string_literal(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"

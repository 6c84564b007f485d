"""Deleting runs of lines that occur earlier in the corpus, found by winnowing.

Of every window of lines, the one with the least hash is a fingerprint (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Two copies of a window choose the same line, so no repeat is missed.
Positions are joined on their fingerprints, and those that meet another are extended backwards and
forwards over their windows. Overlapping matches add up to the whole repeated run.

Each extension is compared with its earliest equal, which an aggregate finds. A line that millions
of documents share therefore forms no pairs. Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    get,
    inline,
    lit,
    octet_length,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from saverscope.llm.columns import (
    id_sort_key,
    index_range,
    let,
    text_hash,
    text_or_empty,
)
from saverscope.llm.joins import materialize_lookup_table, materialize_shuffle_table
from saverscope.session import materialize

_TRIM_CHARS = " \t\v\f\r"


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_bytes: int = 200
) -> DataFrame:
    """Delete later repeats from `text`, and add the `removed_lines` as line numbers from 0.

    A run counts if it has `min_lines` lines or `min_bytes` bytes, so that a heading or a greeting
    alone stays. It is deleted if the same lines occur in a document with a smaller id, or wholly
    before it in its own. Lines are compared without their padding, by length and 64-bit hash. Blank
    lines are skipped in comparing, and deleted only from within a deleted run.

    A null text stays null, and a full copy of an earlier text becomes empty. Null ids come last.
    Rows with the same id are ordered by a hash of their texts; if those are equal too they are one
    document and get the same result. Added columns replace those of the same name.
    """
    removals = materialize_lookup_table(
        find_repeated_lines(docs, min_lines, min_bytes),
        "removals",
        "4 * size(removed_lines)",
    )
    same_id = expr("docs.doc_id <=> removals.doc_id")
    same_text = text_hash("docs.text") == col("removals.text_key")
    removed = coalesce("removals.removed_lines", array())
    marked = (
        docs.drop("removed_lines")
        .alias("docs")
        .join(removals.alias("removals"), same_id & same_text, "left")
        .select("docs.*", removed.alias("removed_lines"))
    )
    kept = let(
        split("text", "\n"),
        lambda lines: transform(
            array_except(index_range(F.size(lines)), "removed_lines"),
            lambda number: lines[number],
        ),
    )
    text = when(F.size("removed_lines") == 0, col("text")).otherwise(
        array_join(kept, "\n")
    )
    return marked.withColumn("text", text)


def find_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_bytes: int = 200
) -> DataFrame:
    """The `doc_id`, `text_key` and `removed_lines` of each document that has a later repeat."""
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    if min_lines == 1:
        # The same runs count, and windows of two lines reach the blank lines within them.
        min_lines, min_bytes = 2, 1
    positions = materialize(
        _select_fingerprints(docs, min_lines, min_bytes), "fingerprints"
    )
    shared = positions.groupBy("fingerprint").count().filter("count > 1").drop("count")
    extensions = transform(
        _windows_with_center_minimum(col("around"), min_lines, min_bytes),
        lambda run: struct(
            xxhash64(run["hash"], run["bytes"]).alias("run"),
            run[0]["number"].alias("first"),
            element_at(run, -1)["number"].alias("last"),
        ),
    )
    matched = positions.join(
        materialize_shuffle_table(shared, "shared-fingerprints"), "fingerprint"
    )
    runs = materialize(
        matched.select("document", "fingerprint", inline(extensions)), "runs"
    )

    earliest = (
        runs.groupBy("fingerprint", "run")
        .agg(
            expr("min(struct(document, last AS line)) AS earliest_end"),
            count("*").alias("n"),
        )
        .filter("n > 1")
    )
    return (
        runs.join(
            materialize_shuffle_table(earliest, "earliest-runs"), ["fingerprint", "run"]
        )
        .filter("struct(document, first AS line) > earliest_end")
        .withColumn("line", explode(sequence("first", "last")))
        .groupBy("document.id.doc_id", "document.text_key")
        .agg(expr("sort_array(collect_set(line)) AS removed_lines"))
    )


def _select_fingerprints(docs: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Each line that is the least of a window, with the lines `around` it that windows reach."""
    described = transform(
        transform(
            split(text_or_empty(), "\n"), lambda line: btrim(line, lit(_TRIM_CHARS))
        ),
        lambda line, number: struct(
            xxhash64(line).alias("hash"),
            octet_length(line).alias("bytes"),
            number.alias("number"),
        ),
    )
    reach = range(1 - min_lines, min_lines)
    surroundings = let(
        F.filter(described, lambda line: line["bytes"] > 0),
        lambda lines: transform(
            lines, lambda _, place: array(*(get(lines, place + step) for step in reach))
        ),
    )
    chosen = F.filter(
        surroundings,
        lambda around: F.size(
            _windows_with_center_minimum(around, min_lines, min_bytes)
        )
        > 0,
    )
    document = struct(id_sort_key().alias("id"), text_hash().alias("text_key"))
    return (
        docs.select(document.alias("document"), "text")
        .select("document", explode(chosen).alias("around"))
        .withColumn("fingerprint", col("around")[min_lines - 1]["hash"])
    )


def _windows_with_center_minimum(
    around: Column, min_lines: int, min_bytes: int
) -> Column:
    """The windows whose least line, the last on a tie, is the middle one of `around`."""
    middle = min_lines - 1
    own = around[middle]["hash"]

    def window(first: int, last: int) -> Column:
        size = sum(
            around[place]["bytes"].cast("long") for place in range(first, last + 1)
        )
        is_won = lit(True) if last - first + 1 == min_lines else size >= min_bytes
        for place in range(first, middle):
            is_won &= around[place]["hash"] >= own
        for place in range(middle + 1, last + 1):
            is_won &= around[place]["hash"] > own
        return when(is_won, F.slice(around, first + 1, last - first + 1))

    spans = [(a, b) for a in range(middle + 1) for b in range(middle, a + min_lines)]
    return array_compact(array(*(window(*span) for span in spans)))

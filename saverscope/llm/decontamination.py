"""Detect training documents that leak benchmark items, using BM25 retrieval and verification.

Spark computes BM25 weights for the items' terms. The weights are stored in a broadcast block-max
inverted index, which is queried with every passage of every document. Each item above the score
threshold is then verified by the overlap of its question and answer with the passage and its
context. The corpus is only scanned. A benchmark too large for one index is split into size-bounded
shards, which share global statistics and require one corpus scan each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    log1p,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    struct,
    substr,
)

from saverscope.llm.batches import ColumnBatch, map_text_batches
from saverscope.llm.columns import text_hash, unique_column_name, text_or_empty
from saverscope.llm.hashing import hash_ngrams
from saverscope.llm.joins import materialize_lookup_table
from saverscope.llm.leak_search import (
    SCORE_SCALE,
    BenchmarkItem,
    Leak,
    LeakRules,
    LeakSearch,
    hash_normalized_words,
)
from saverscope.operators.frames import union_all
from saverscope.session import materialize

# Limits how much is collected and broadcast at a time, at about 80 bytes per word.
SHARD_WORDS = 1_000_000

_LEAKS_SCHEMA = (
    "doc_id long, text_key binary, item_id long, leak string, score double,"
    " question_overlap double, answer_overlap double, longest_run long"
)
_LEAKS_PER_BATCH = 10_000
_LAST_SENTENCE_PREFIX_PATTERN = r"(?s)^.*[.?!:]\s+(?=\S)"


def to_question_answer_pairs(benchmark: DataFrame) -> DataFrame:
    """Return (`item_id`, `question`, `answer`). The last sentence of a plain `text` is the answer."""
    if "question" in benchmark.columns:
        answer = col("answer") if "answer" in benchmark.columns else lit(None)
        return benchmark.select(
            "item_id", "question", answer.cast("string").alias("answer")
        )
    prefix = regexp_extract("text", _LAST_SENTENCE_PREFIX_PATTERN, 0)
    question = coalesce(nullif(prefix, lit("")), "text")
    answer = substr("text", length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return one row per `docs` row and leaked benchmark item, ignoring case and punctuation.

    `leak` is `question_and_answer`, `question` or `excerpt`. Each row also has the best passage's
    `score`, the fractions of question and answer words matched, and the `longest_run`.

    Null and empty texts never match, nor do items that are null or shorter than four words.
    Duplicate items count once. Null ids on either side are preserved.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("long"), text_hash().alias("text_key"), "text"
    )
    shard_results = []
    for items in _iter_item_shards(
        _compute_item_weights(to_question_answer_pairs(benchmark), rules), shard_words
    ):
        search_broadcast = spark.sparkContext.broadcast(LeakSearch(items, rules))
        leaks = map_text_batches(
            texts,
            lambda batch, bc=search_broadcast: _search_batch(batch, bc.value),
            _LEAKS_SCHEMA,
        )
        shard_results.append(materialize(leaks, "leaks"))
        search_broadcast.destroy()
    return (
        union_all(shard_results)
        if shard_results
        else spark.createDataFrame([], _LEAKS_SCHEMA)
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add `contaminated`, `n_items` (distinct leaked item ids) and the top `find_leaks` match.

    The top match has the highest score, with ties broken by the smallest `item_id`; its columns are
    null for clean rows. The result depends only on the text, so duplicate rows and null ids need no
    special handling. Added columns replace existing columns of the same name.
    """
    best_leak = F.min(struct((-col("score")).alias("rank"), *Leak._fields))
    leaks = (
        find_leaks(docs, benchmark, rules)
        .groupBy("text_key")
        .agg(
            expr("count(DISTINCT struct(item_id)) AS n_items"), best_leak.alias("best")
        )
    )
    # Add the join key as a column so that the text is not shuffled if the caller drops it.
    join_key = unique_column_name(docs, "text_key")
    join_condition = col(f"docs.{join_key}") == col("leaks.text_key")
    return (
        docs.drop("contaminated", "n_items", *Leak._fields)
        .withColumn(join_key, text_hash())
        .alias("docs")
        .join(
            materialize_lookup_table(leaks, "leaking-texts").alias("leaks"),
            join_condition,
            "left",
        )
        .selectExpr(
            "docs.*",
            "leaks.n_items IS NOT NULL AS contaminated",
            "coalesce(leaks.n_items, 0) AS n_items",
            *(f"leaks.best.{name}" for name in Leak._fields),
        )
        .drop(join_key)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the rows with no `find_leaks` match, with their columns unchanged."""
    contaminated_keys = find_leaks(docs, benchmark, rules).select("text_key").distinct()
    join_condition = text_hash("docs.text") == col("leaks.text_key")
    leaks = materialize_lookup_table(contaminated_keys, "leaking-texts").alias("leaks")
    return docs.alias("docs").join(leaks, join_condition, "left_anti")


def _compute_item_weights(qa_pairs: DataFrame, rules: LeakRules) -> DataFrame:
    """Return each item's words, terms, BM25 weights and the weight fraction of a full match."""
    texts = qa_pairs.distinct().select(
        col("item_id").cast("long"),
        col("question").alias("text"),
        text_or_empty("answer").cast("binary").alias("answer"),
    )
    schema = "item_id long, words array<long>, question_words long, terms array<long>"
    hashed_items = map_text_batches(
        texts, partial(_hash_items, term_words=rules.term_words), schema
    )
    indexed_items = hashed_items.filter("size(terms) > 0").withColumn(
        "item", monotonically_increasing_id()
    )
    items = materialize(indexed_items, "items")
    num_items, avg_length = items.selectExpr(
        "count(*)", "coalesce(avg(size(terms)), 1)"
    ).first()

    terms = items.selectExpr("item", "size(terms) AS length", "explode(terms) AS term")
    postings = terms.groupBy("item", "length", "term").agg(
        count("*").alias("frequency")
    )
    doc_frequencies = (
        items.selectExpr("explode(array_distinct(terms)) AS term")
        .groupBy("term")
        .count()
    )
    idf = log1p((num_items - col("count") + 0.5) / (col("count") + 0.5))
    length_norm = rules.k1 * (1 - rules.b + rules.b * col("length") / avg_length)
    weight = idf * col("frequency") * (rules.k1 + 1) / (col("frequency") + length_norm)
    item_weights = (
        postings.join(doc_frequencies, "term")
        .withColumn("weight", weight)
        .groupBy("item")
        .agg(expr("sort_array(collect_list(struct(term, weight))) AS weights"))
    )
    return materialize(items.join(item_weights, "item"), "weighted-items").selectExpr(
        "item_id",
        "words",
        "question_words",
        "weights.term AS terms",
        "weights.weight AS weights",
        f"least({rules.full_terms} / size(terms), 1) AS full_share",
    )


def _iter_item_shards(
    weighted_items: DataFrame, shard_words: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield items in shards of at most `shard_words` words; a longer item gets its own shard."""
    shard, num_words = [], 0
    for (
        item_id,
        words,
        question_words,
        terms,
        weights,
        full_share,
    ) in weighted_items.toLocalIterator():
        if shard and num_words + len(words) > shard_words:
            yield shard
            shard, num_words = [], 0
        impacts = np.ceil(np.array(weights) * SCORE_SCALE / (sum(weights) * full_share))
        shard.append(
            BenchmarkItem(
                item_id, np.array(words), question_words, np.array(terms), impacts
            )
        )
        num_words += len(words)
    if shard:
        yield shard


def _hash_items(batch: pa.RecordBatch, term_words: int) -> Iterator[ColumnBatch]:
    questions, answers = (
        hash_normalized_words(batch[name].to_pylist()) for name in ("text", "answer")
    )
    words = [np.concatenate(parts) for parts in zip(questions, answers)]
    yield {
        "item_id": batch["item_id"],
        "words": words,
        "question_words": [len(question) for question in questions],
        "terms": [hash_ngrams(item_words, term_words) for item_words in words],
    }


def _search_batch(batch: pa.RecordBatch, search: LeakSearch) -> Iterator[ColumnBatch]:
    matches = search.leaks(batch["text"].to_pylist())
    for chunk in batched(matches, _LEAKS_PER_BATCH):
        row_indices, leaks = zip(*chunk)
        doc_columns = {
            name: batch[name].take(list(row_indices)) for name in ("doc_id", "text_key")
        }
        yield doc_columns | dict(zip(Leak._fields, zip(*leaks)))

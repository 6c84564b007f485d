"""Queries that run the operators on the tables in a corpus folder and report per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
)

from saverscope.llm import (
    decontamination,
    jaccard,
    lines,
    mixing,
    pii,
    quality,
    records,
    sharding,
    token_counts,
)
from saverscope.llm.columns import text_hash, text_or_empty
from saverscope.session import materialize, make_scratch_path

# Default mix: weights 3, 1, 2 are assigned to sources round-robin, the total budget is 1.5x the
# corpus size, and each source is capped at two epochs.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2

RECORD_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0
TOKEN_COUNT_MODEL = "piece_bpe_32k.model"

PSEUDONYM_KEY_SETTING = "spark.saverscope.pseudonym.secret"
# Fallback so the report can run without a configured key. It is public and offers no protection.
_DEMO_KEY = "saverscope trial key"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """Return the path of `name` in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each text, using the key configured in `PSEUDONYM_KEY_SETTING`."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _DEMO_KEY)
    return pii.pseudonymize(read_table(spark, folder).select("doc_id", "text"), key)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of lines from each text and report the number of lines removed."""
    deduped = lines.remove_repeated_runs(
        read_table(spark, folder).select("doc_id", "text")
    )
    return deduped.selectExpr(
        "doc_id", "text", "bigint(size(removed_lines)) AS n_removed_lines"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's counts, whether it fails a base rule, and its result for all rules."""
    base_rules = lit([rule.name for rule in quality.BASE_RULES])
    return quality.evaluate_quality(read_table(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words the default mix samples from each document, and its source's target."""
    docs = read_table(spark, folder)
    weights = mixing.assign_round_robin_weights(docs, MIX_WEIGHTS)
    report_cols = "doc_id", "size", "source_size", "target"
    plan = mixing.plan_mix(docs, weights, MIX_BUDGET, MIX_MAX_EPOCHS)
    row_number = monotonically_increasing_id().alias("row_number")
    plan = materialize(
        plan.select(*report_cols, "source", "n_copies", row_number), "mix-plan"
    )
    sampled_sizes = (
        mixing.explode_copies(plan)
        .groupBy("row_number")
        .agg(F.sum("size").alias("taken"))
    )
    return plan.join(sampled_sizes, "row_number", "left").selectExpr(
        *report_cols, "coalesce(taken, 0) AS taken", "source"
    )


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document's most likely segmentation under `TOKEN_COUNT_MODEL`."""
    pieces = token_counts.read_pieces(tokenizer_path(TOKEN_COUNT_MODEL))
    return token_counts.count_tokens(read_table(spark, folder), pieces)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's connected component and edges at Jaccard 0.85 on 4-word shingles."""
    return jaccard.jaccard_components(read_table(spark, folder), n=4, threshold=0.85)


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token records to shared scratch storage and read back their checksums."""
    path = make_scratch_path(spark, "records")
    tokenizer_file = tokenizer_path(RECORD_TOKENIZER)
    records.write_records(
        read_table(spark, folder), path, tokenizer_file, END_OF_DOCUMENT_ID
    )
    return records.read_record_checksums(spark, path)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating identical texts."""
    digests = read_table(spark, folder).select(
        "doc_id",
        sharding.stored_size_bytes().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        text_hash().alias("text_key"),
    )
    assigned = sharding.assign_shards(
        materialize(digests, "digests"),
        shards=8,
        group=col("text_key"),
        size=col("size"),
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents contaminated by a `benchmark` item, with the evidence for the best match."""
    docs = read_table(spark, folder).select("doc_id", "text")
    benchmark = read_table(spark, folder, "benchmark").select("item_id", "text")
    return decontamination.flag_contaminated(docs, benchmark).drop("text")

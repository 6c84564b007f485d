"""From raw documents to token records: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the session, the previous stage's output, and the corpus folder. All but the last
preserve the input schema, including any extra columns. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from saverscope.llm import decontamination, jaccard, mixing, quality, records
from saverscope.llm.queries import (
    END_OF_DOCUMENT_ID,
    MIX_BUDGET,
    MIX_MAX_EPOCHS,
    MIX_WEIGHTS,
    RECORD_TOKENIZER,
    read_table,
    tokenizer_path,
)
from saverscope.session import build_session, materialize, make_scratch_path

logger = logging.getLogger(__name__)

# Config key for the token record output path. Defaults to a new folder in `spark.checkpoint.dir`.
OUTPUT_SETTING = "spark.saverscope.corpus.output"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard 0.8, five-word shingles).

    Duplicate rows are reduced to one, and non-null ids take precedence over null ids.
    """
    return jaccard.drop_near_duplicates(docs, n=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a `benchmark` item. An empty benchmark drops nothing."""
    benchmark_df = read_table(spark, sf_dir, "benchmark").select("item_id", "text")
    return decontamination.drop_contaminated(docs, benchmark_df)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to match the standard mix.

    Upsampled copies keep their original id.
    """
    weights = mixing.assign_round_robin_weights(docs, MIX_WEIGHTS)
    return mixing.mix_sources(docs, weights, MIX_BUDGET, MIX_MAX_EPOCHS)


def write_token_records(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write one record per row, including duplicates and null ids, and read back the checksums."""
    path = spark.conf.get(OUTPUT_SETTING, None) or make_scratch_path(spark, "corpus")
    records.write_records(
        docs, path, tokenizer_path(RECORD_TOKENIZER), END_OF_DOCUMENT_ID
    )
    logger.info("Wrote token records to %s", path)
    return records.read_record_checksums(spark, path)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_records", write_token_records),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        logger.info("Finished %s", name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token records")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    checksums_df = run(build_session({OUTPUT_SETTING: args.output}), args.corpus)
    checksums_df.selectExpr("count(*) AS records", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()

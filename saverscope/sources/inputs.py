"""Batch and streaming readers for the input directory."""

from __future__ import annotations

from dataclasses import dataclass
from os import PathLike
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from saverscope.sources.schemas import SCHEMAS


class Tables(Protocol):
    """Interface for reading tables by name, implemented by `InputFolder` and `Warehouse`."""

    spark: SparkSession

    def has(self, name: str) -> bool: ...

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class InputFolder:
    """A read-only directory with one `<name>.parquet` file or subdirectory per input table."""

    spark: SparkSession
    path: str

    def has(self, name: str) -> bool:
        return name in SCHEMAS

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single-file path, but accepts a glob that matches it.
        return reader.parquet(f"{self.path}/{{{name}.parquet}}")


# Input to a read-only query: an input directory path, or a table provider such as a warehouse.
TableSource = str | PathLike | Tables


def open_tables(spark: SparkSession, data: TableSource) -> Tables:
    """Resolve `data` to a `Tables`, wrapping a path in an `InputFolder`."""
    return InputFolder(spark, str(data)) if isinstance(data, str | PathLike) else data


def read_gold_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read downloaded gold history files as raw responses of the `gold_csv` feed.

    The file modification time is used as `fetched_at`, so the latest download takes precedence
    when files overlap on a date.
    """
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(
            "xxhash64(path, modificationTime) AS response_id",
            "'gold_csv' AS feed",
            "string(NULL) AS base",
            "string(NULL) AS quote",
            "string(NULL) AS country",
            "date(NULL) AS range_start",
            "date(NULL) AS request_date",
            "200 AS status",
            "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
            " AS fetched_at",
            "string(content) AS body",
        )
    )

"""Helpers for starting streaming queries and upserting their output into a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from saverscope.operators.frames import latest_per_key, union_all
from saverscope.session import materialize, session_defaults
from saverscope.sources.layout import (
    PARTITION_COLUMN,
    build_bucket_partition_sql,
    count_rows_by_partition,
)
from saverscope.sources.warehouse import Warehouse

# State is never evicted, so store it on disk with RocksDB rather than on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream.

    With an `interval` such as "1 minute", the stream keeps polling for new files. Without one, it
    processes all available files and stops, and the next run resumes from the checkpoint.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    trigger_config: Pace,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to `write_batch`.

    `write_batch` must be idempotent because batches can be replayed.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, _: write_batch(batch_df))
    )
    with session_defaults(warehouse.spark, _STATE_STORE_SETTINGS):
        return writer.start()


@dataclass(frozen=True)
class RewrittenPartitions:
    """The partitions an upsert rewrote (None for all) and their `rows`, with `PARTITION_COLUMN`."""

    warehouse: Warehouse
    partitions: Collection[str] | None
    rows: DataFrame

    def replace_in(self, name: str, derived_df: DataFrame) -> None:
        """Overwrite the same partitions of another table with data derived from `rows`."""
        version = self.warehouse.version(name)
        self.warehouse.replace_partitions(
            name, derived_df.repartition(PARTITION_COLUMN), version, self.partitions
        )


@dataclass(frozen=True)
class KeyedTable:
    """A table keyed by `series` and `within`, partitioned by series bucket and the year of `day`.

    On a key conflict, the latest row ordered by the `newest` columns is kept. Ties go to the
    incoming row.
    """

    name: str
    series: Sequence[str]
    within: Sequence[str] = ()
    day: str | None = None
    newest: Sequence[str] = ()

    def update(
        self, warehouse: Warehouse, updates_df: DataFrame
    ) -> RewrittenPartitions:
        """Upsert `updates_df` and commit the affected partitions.

        `updates_df` is evaluated exactly once, because each action on a stateful micro-batch would
        rerun its state store operations.
        """
        version = warehouse.version(self.name)
        notes = version.notes if version else {}
        partition_by = notes.get("partition_by") or build_bucket_partition_sql(
            warehouse.spark, self.series, self.day
        )
        affected_partitions = None
        if notes:
            updates_df = materialize(updates_df, "updates")
            affected_partitions = count_rows_by_partition(
                updates_df, partition_by
            ).keys()
        existing_dfs = (
            [warehouse.read(self.name, affected_partitions)] if version else []
        )
        combined_df = union_all(
            [updates_df.selectExpr("*", "true AS is_update"), *existing_dfs]
        )
        merged_df = latest_per_key(
            combined_df, [*self.series, *self.within], [*self.newest, "is_update"]
        )
        partition_col = expr(partition_by).alias(PARTITION_COLUMN)
        merged_df = merged_df.select(*updates_df.columns, partition_col).repartition(
            PARTITION_COLUMN
        )
        notes = {"partition_by": partition_by}
        warehouse.replace_partitions(
            self.name, merged_df, version, affected_partitions, notes
        )
        return RewrittenPartitions(
            warehouse,
            affected_partitions,
            warehouse.read(self.name, affected_partitions).select("*", partition_col),
        )

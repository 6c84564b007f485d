"""Upsert deliveries into a stored table, at a cost proportional to the affected partitions."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from saverscope.operators.merge import (
    Precedence,
    merge_deliveries,
    find_unused_id_range,
)
from saverscope.sources.layout import (
    PARTITION_COLUMN,
    build_bucket_partition_sql,
    count_rows_by_partition,
)
from saverscope.sources.schemas import COMMON_VALUE_TYPE, SeriesTable
from saverscope.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_CHANGE_COLUMNS = ("action", "old_value", "delivered_value")


@dataclass(frozen=True)
class UpsertResult:
    """The result of upserting one load into one table."""

    table: SeriesTable
    # The id range reserved for inserted rows.
    new_ids: range
    # The output of `merge_deliveries` for the rewritten partitions.
    merged: DataFrame

    def changes(self) -> DataFrame:
        """Return the action and the old, delivered and final values for each delivered key."""
        table = self.table
        value_columns = {name: name for name in ("old_value", "delivered_value")} | {
            "value": table.value
        }
        return self.merged.filter("action != 'untouched'").selectExpr(
            *table.labels,
            f"string({table.period}) AS period",
            "action",
            *(
                f"cast({column} AS {COMMON_VALUE_TYPE}) AS {name}"
                for name, column in value_columns.items()
            ),
            "source",
            "loaded_at",
        )


def upsert(
    warehouse: Warehouse,
    table: SeriesTable,
    deliveries: DataFrame,
    precedence: Precedence = Precedence.ALWAYS,
    keep_changes: bool = False,
) -> UpsertResult:
    """Merge `deliveries` into a stored table and publish the result; see `merge_deliveries`.

    Only the affected partitions are read and rewritten. The table's version metadata records the
    partition expression and the unused id range. The first load into a warehouse computes both and
    imports the whole table from the input folder.

    With `keep_changes`, the change columns are persisted with each row, so that
    `UpsertResult.changes` reads them back instead of recomputing the merge.
    """
    version = warehouse.version(table.name)
    metadata = version.notes if version else {}
    partition_by = metadata.get("partition_by") or _initial_partition_sql(
        warehouse, table, deliveries
    )
    partition_counts = count_rows_by_partition(deliveries, partition_by)
    affected_partitions = partition_counts.keys() if metadata else None
    existing_df = warehouse.read(table.name, affected_partitions)
    delivery_id_sql = "delivery_id" if version else "bigint(NULL) AS delivery_id"
    existing_df = existing_df.selectExpr(*table.columns, delivery_id_sql)

    num_delivered = sum(partition_counts.values())
    unused_ids = range(*metadata.get("unused_ids", [0]))
    if unused_ids.stop - unused_ids.start <= num_delivered:
        unused_ids = find_unused_id_range(warehouse.read(table.name))
    *first_ids, next_id = accumulate(
        partition_counts.values(), initial=unused_ids.start
    )
    if next_id > unused_ids.stop:
        raise OverflowError(f"{table.name} has no run of {num_delivered} unused ids")
    first_id_arrays = [
        pa.array(column, pa.int64())
        for column in (map(int, partition_counts), first_ids)
    ]

    merged_df = merge_deliveries(
        existing_df.withColumn(PARTITION_COLUMN, expr(partition_by)),
        deliveries.withColumn(PARTITION_COLUMN, expr(partition_by)),
        PARTITION_COLUMN,
        table.key,
        table.value,
        warehouse.spark.createDataFrame(
            pa.table(first_id_arrays, [PARTITION_COLUMN, "first_id"])
        ),
        table.source_follows_value,
        precedence,
        size=existing_df.count() + num_delivered,
    )
    if version and not partition_counts:
        logger.info("Nothing to load into %s", table.name)
    else:
        hidden_columns = _CHANGE_COLUMNS if keep_changes else ()
        columns = [*existing_df.columns, *hidden_columns, PARTITION_COLUMN]
        output_df = merged_df.select(*columns).sortWithinPartitions(
            PARTITION_COLUMN, *table.key
        )
        metadata = {
            "partition_by": partition_by,
            "unused_ids": [next_id, unused_ids.stop],
        }
        warehouse.replace_partitions(
            table.name,
            output_df,
            version,
            affected_partitions,
            metadata,
            hidden_columns,
        )
        logger.info("Published %s", table.name)
        if keep_changes:
            merged_df = warehouse.read(
                table.name,
                partition_counts,
                [output_df.schema[name] for name in hidden_columns],
            )
    return UpsertResult(table, range(unused_ids.start, next_id), merged_df)


def _initial_partition_sql(
    warehouse: Warehouse, table: SeriesTable, deliveries: DataFrame
) -> str:
    """Return SQL for partitions small enough to be merged in memory after the first load."""
    num_rows = (
        warehouse.read(table.name).count() + deliveries.count()
        if table.series_keys
        else 0
    )
    date_column = table.period if table.is_daily else None
    return build_bucket_partition_sql(
        warehouse.spark, table.series_keys, date_column, num_rows
    )

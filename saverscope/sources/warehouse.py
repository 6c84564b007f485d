"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes it before the new rows are written, so an interrupted job
would lose data. Instead, every write goes to a new directory and is committed by a small numbered
manifest that lists the table's data directories:

    <root>/<table>/data/<write id>/[part=<value>/]*.parquet
    <root>/<table>/versions/0000000007.json

Readers use the latest manifest, so they never see a partial write. An interrupted write only leaves
an orphaned directory. Each table supports one writer at a time. Data is never deleted;
`unused_folders` lists the directories that a retention job may remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import FractionalType, StructField, StructType

from saverscope.session import make_scratch_path
from saverscope.sources.files import Folder
from saverscope.sources.inputs import InputFolder
from saverscope.sources.layout import PARTITION_COLUMN, count_rows_by_partition

# An append compacts any affected partition that already spans this many directories.
MAX_FOLDERS_PER_PARTITION = 32


class MissingTable(LookupError):
    """Raised when a table exists in neither the warehouse nor the input directory."""


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot: its schema and the data directories of each partition."""

    number: int
    schema: dict
    folders: dict[str, list[str]]
    # Custom metadata that later writes can look up without scanning the table.
    notes: dict = field(default_factory=dict)


class Warehouse:
    """A store for job output tables that falls back to the input directory on reads.

    `partition_by` arguments are low-cardinality SQL expressions whose values are non-null and safe
    in a directory name, such as a year or a date.
    """

    def __init__(self, inputs: InputFolder, root: str) -> None:
        self.spark = inputs.spark
        self.inputs = inputs
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Create a scratch warehouse on shared cluster storage for one run over `data_dir`."""
        return cls(InputFolder(spark, data_dir), make_scratch_path(spark, "warehouse"))

    def version(self, name: str) -> TableVersion | None:
        """Return the table's current version, or None if it has no commits in this warehouse."""
        manifest_dir = self._pointers(name)
        latest_file = manifest_dir.last_name("*.json")
        return (
            TableVersion(**json.loads(manifest_dir.read_text(latest_file)))
            if latest_file
            else None
        )

    def has(self, name: str) -> bool:
        return self.inputs.has(name) or self.version(name) is not None

    def read(
        self,
        name: str,
        partitions: Collection[str] | None = None,
        hidden_fields: Sequence[StructField] = (),
    ) -> DataFrame:
        """Read a committed table or some of its partitions, falling back to the input table.

        `hidden_fields` adds columns that `replace_partitions` wrote to the data files but excluded
        from the table schema.
        """
        version = self.version(name)
        if version is None:
            if not self.inputs.has(name):
                raise MissingTable(f"No table {name} has been published in {self.root}")
            return self.inputs.read(name)
        paths = [
            f"{self.root}/{name}/{folder}"
            for partition, folders in version.folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]
        schema = StructType([*StructType.fromJson(version.schema), *hidden_fields])
        if not paths:
            null_columns = (
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def create(self, name: str, schema: str) -> None:
        """Create an empty table if it does not exist."""
        if self.version(name) is None:
            self._publish(name, None, StructType.fromDDL(schema), {})

    def replace(self, name: str, df: DataFrame, notes: dict | None = None) -> None:
        """Atomically overwrite the whole table with `df`."""
        previous = self.version(name)
        folder = _generate_data_path()
        _create_writer(df).parquet(f"{self.root}/{name}/{folder}")
        self._publish(name, previous, df.schema, {"all": [folder]}, notes)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        based_on: TableVersion | None,
        partitions: Collection[str] | None = (),
        notes: dict | None = None,
        hidden_columns: Sequence[str] = (),
    ) -> None:
        """Overwrite `partitions` (all if None) and any others in `df`'s `PARTITION_COLUMN`.

        Raises `FileExistsError` and leaves the table unchanged if a version newer than `based_on`
        has been committed. `hidden_columns` are written but excluded from the table schema.
        """
        existing = based_on.folders if based_on and partitions is not None else {}
        retained = {
            partition: folders
            for partition, folders in existing.items()
            if partition not in partitions
        }
        written = self._write_parts(name, df)
        self._publish(
            name,
            based_on,
            df.drop(PARTITION_COLUMN, *hidden_columns).schema,
            retained | written,
            notes,
        )

    def append_new(
        self, name: str, df: DataFrame, id_column: str, partition_by: str
    ) -> None:
        """Idempotently append the distinct rows whose `id_column` value is not yet in the table.

        Rows with the same ID must be exact duplicates. They then share a partition, so only the
        partitions present in `df` need to be scanned.
        """
        previous = self.version(name)
        folders = dict(previous.folders) if previous else {}
        output_df = df.distinct()
        if folders:
            affected_partitions = (
                count_rows_by_partition(df, partition_by).keys() & folders.keys()
            )
            existing_ids_df = self.read(name, affected_partitions).select(id_column)
            to_compact = {
                p
                for p in affected_partitions
                if len(folders[p]) >= MAX_FOLDERS_PER_PARTITION
            }
            output_df = self.read(name, to_compact).unionByName(
                output_df.join(existing_ids_df, id_column, "left_anti")
            )
            folders |= dict.fromkeys(to_compact, [])
        output_df = output_df.withColumn(PARTITION_COLUMN, expr(partition_by)).hint(
            "rebalance", PARTITION_COLUMN
        )
        for partition, new_folders in self._write_parts(name, output_df).items():
            folders[partition] = [*folders.get(partition, []), *new_folders]
        if previous is None or folders != previous.folders:
            self._publish(name, previous, df.schema, folders)

    def unused_folders(self, name: str) -> list[str]:
        """Return the write directories that the current version does not reference.

        They are safe to delete while no job is writing the table or reading an older version of it.
        """
        version = self.version(name)
        folders = version.folders.values() if version else []
        referenced_ids = {
            folder.split("/")[1]
            for partition_folders in folders
            for folder in partition_folders
        }
        data_dir = f"{self.root}/{name}/data"
        write_ids = Folder(self.spark, data_dir).names("*")
        return [
            f"{data_dir}/{write_id}"
            for write_id in write_ids
            if write_id not in referenced_ids
        ]

    def _write_parts(self, name: str, df: DataFrame) -> dict[str, list[str]]:
        folder = _generate_data_path()
        path = f"{self.root}/{name}/{folder}"
        _create_writer(df).partitionBy(PARTITION_COLUMN).parquet(path)
        return {
            partition_dir.removeprefix(f"{PARTITION_COLUMN}="): [
                f"{folder}/{partition_dir}"
            ]
            for partition_dir in Folder(self.spark, path).names(f"{PARTITION_COLUMN}=*")
        }

    def _publish(
        self,
        name: str,
        previous: TableVersion | None,
        schema: StructType,
        folders: dict[str, list[str]],
        notes: dict | None = None,
    ) -> None:
        version_number = previous.number + 1 if previous else 1
        version = TableVersion(version_number, schema.jsonValue(), folders, notes or {})
        manifest = json.dumps(asdict(version)).encode()
        self._pointers(name).create(f"{version.number:010d}.json", manifest)

    def _pointers(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{name}/versions")


def _create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer with dictionary encoding disabled for high-cardinality prices and ratios."""
    fractional_columns = [
        field.name for field in df.schema if isinstance(field.dataType, FractionalType)
    ]
    return df.write.options(
        **{f"parquet.enable.dictionary#{name}": False for name in fractional_columns}
    )


def _generate_data_path() -> str:
    return f"data/{uuid.uuid4().hex}"

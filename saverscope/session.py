"""Helpers for Spark session setup, shared scratch storage and concurrent actions."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from typing import TypeVar
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from saverscope.sources.files import Folder

T = TypeVar("T")

# These settings only affect performance and timestamp display, never query results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Price series compress well and many plans expand them to calendar days after a shuffle,
    # so even a small shuffle partition can be expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording the Python call site of every column expression makes plans five times slower
    # to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh runs over a hundred stages and a stream repeats them, so cache generated code
    # and reuse it across plans and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_SHIP_LOCK = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults, overridden by `settings`."""
    options = {"spark.app.name": "saverscope", **SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.config(map=options).getOrCreate()


def build_local_settings(cores: int, memory: str = "4g") -> dict[str, str]:
    """Return Spark settings for local mode, tuned for many small tasks."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "4m",
        "spark.sql.files.openCostInBytes": "256k",
    }


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: `spark.checkpoint.dir`.

    A local session that names none gets a temporary folder. On a cluster that folder would exist
    on one machine only, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="saverscope-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/saverscope/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate the lineage of `df` by writing it to shared storage, which survives executor loss."""
    path = make_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    with _SHIP_LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS:
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for py_file in package_dir.rglob("*.py"):
                zip_file.writestr(
                    py_file.relative_to(package_dir.parent).as_posix(),
                    py_file.read_bytes(),
                )
        zip_dir = make_scratch_path(spark, "library")
        zip_name = f"saverscope-{uuid.uuid4().hex}.zip"
        Folder(spark, zip_dir).create(zip_name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{zip_dir}/{zip_name}")
        _SHIPPED_CONTEXTS.add(spark.sparkContext)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `df` and unpersist it on exit.

    Lineage is preserved, so cached blocks lost with an executor are recomputed.
    """
    # Without this, a small cached result keeps one block per shuffle partition.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_defaults(df.sparkSession, coalesce_settings):
        df.persist()
    try:
        # Populate the cache now, or concurrent readers would each compute the result.
        df.count()
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    The threads inherit the caller's job group and tags. If an action fails, the others run to
    completion and the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

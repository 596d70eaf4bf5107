"""Spark session setup and helpers for storing intermediate results in a shared directory."""

from __future__ import annotations

import atexit
import io
import json
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from grantlake.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance and housekeeping; results don't depend on them.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_CACHE_COALESCING_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SMALL_TABLE_BYTES = 128 << 20
_LIBRARY_ARCHIVE = "grantlake-modules.zip"
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("grantlake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="grantlake-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/grantlake-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_work_table(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet, by default under the shared directory, and read them back.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner
    size statistics. Upstream shuffle files are deleted immediately, as they won't be read again.
    """
    spark = rows.sparkSession
    path = path or new_work_dir(spark)
    with _temporarily_enable(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to Python workers so they can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _settings_lock:
        if not package_dir.is_dir() or any(
            f.endswith(_LIBRARY_ARCHIVE) for f in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        path = files.qualify_path(spark, f"{new_work_dir(spark)}/{_LIBRARY_ARCHIVE}")
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(files.to_spark_uri(spark, path))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The bytes that ``spark.sql.autoBroadcastJoinThreshold`` allows a broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def create_literal_df(
    spark: SparkSession,
    rows: Iterable[Mapping[str, object]],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Create a small DataFrame, such as job metrics, without starting a Python worker."""
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    row_array = from_json(lit(json.dumps(list(rows))), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(inline(row_array))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` for expensive per-row work, only if it is small and has few files."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    has_few_tasks = (
        size_bytes < _SMALL_TABLE_BYTES and len(df.inputFiles()) * 2 < parallelism
    )
    return df.repartition(parallelism) if has_few_tasks else df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist them on exit.

    By default Spark caches every shuffle partition, however small, and each would later become
    a task and a file. Partition coalescing is enabled for this cache only.
    """
    with _settings_lock, _temporarily_enable(rows.sparkSession, _CACHE_COALESCING_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently so small tables don't leave the cluster idle.

    Waits for all actions to finish before raising the first failure.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def _temporarily_enable(spark: SparkSession, setting: str) -> Iterator[None]:
    """Enable a setting within the context. If calls overlap, the one that enabled it resets it."""
    if spark.conf.get(setting) == "true":
        yield
        return
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, "false")

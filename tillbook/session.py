"""Spark session setup, shared scratch storage and concurrent job execution."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import TillbookError
from tillbook.operators.sizes import file_bytes
from tillbook.sources.files import Folder
from tillbook.tasks import in_small_tasks, is_small, read_in_small_tasks

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# None of these settings affects results.
TUNING = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# In local mode, use every core even for small shuffles, and list folders without a Spark job.
SINGLE_MACHINE_TUNING = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 8),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for these jobs. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("tillbook").config(map=TUNING)
    if master:
        builder = builder.master(master)
        if is_single_process(master):
            builder = builder.config(map=SINGLE_MACHINE_TUNING)
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_single_process(master: str) -> bool:
    return master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session that names none falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not is_single_process(context.master):
            raise TillbookError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillbook-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` with a reliable checkpoint that survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table in the shared folder.

    Unlike a checkpoint, a table has a size that Spark knows at planning time. If it is small,
    joins broadcast it and avoid shuffling the other side.
    """
    path = scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_in_small_tasks(rows: DataFrame, fan_out: int = 1) -> DataFrame:
    """Like :func:`store`, but with tasks sized by :func:`tillbook.tasks.in_small_tasks`."""
    return _write_and_read_back(
        rows, scratch_folder(rows.sparkSession, "table"), fan_out
    )


def materialize_if_large(rows: DataFrame, fan_out: int = 1) -> DataFrame:
    """Materialize a job's result if its input is large, to limit downstream task memory.

    With a small input, ``rows`` stays lazy. Otherwise :func:`materialize_in_small_tasks` is used.
    """
    return (
        rows
        if is_small(file_bytes(rows), fan_out)
        else materialize_in_small_tasks(rows, fan_out)
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize_in_small_tasks`, but delete the table when the context exits."""
    spark = rows.sparkSession
    folder = Folder(spark, shared_folder(spark))
    with folder.temporary_child() as staging_dir:
        yield _write_and_read_back(rows, f"{folder.path}/{staging_dir}/rows")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on a few items, one thread each, so that their Spark jobs share the cluster.

    Wait for all actions to finish before raising the first failure, if any.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def _write_and_read_back(rows: DataFrame, path: str, fan_out: int = 1) -> DataFrame:
    in_small_tasks(rows, fan_out).write.parquet(path)
    spark, schema = rows.sparkSession, rows.schema
    return read_in_small_tasks(
        spark, lambda session: session.read.schema(schema).parquet(path)
    )

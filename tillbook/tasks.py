"""Limit task size so that larger inputs use more tasks instead of more memory per task.

Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition
count. Narrow rows of ids take 10 to 30 times their compressed size in a hash table or a sort.
``repartition`` would also set the task count, but loses map-side aggregation and skew join
splitting. Large steps therefore run in a separate session that copies the caller's configuration
and overrides the size settings. The caller's session is never modified, and any of its settings
that already produce smaller tasks are preserved.
"""

import math
import uuid
from collections.abc import Callable, Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.sizes import (
    ADVISORY_SIZE_SETTING,
    byte_setting,
    file_bytes,
    shuffle_tasks,
)

# Target compressed bytes read per task, from files or from a shuffle.
TASK_BYTES = 16 << 20
# Estimated ratio of shuffle size to input file size. AQE coalesces partitions that end up small.
SHUFFLE_GROWTH = 2
# At this many output directories, a task sorts its rows instead of keeping a writer open for each.
MAX_OPEN_FILES = 32

_SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_SKEW_THRESHOLD_SETTING = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def is_small(input_bytes: int, fan_out: int = 1) -> bool:
    """Return whether the entire input fits in a single task."""
    return input_bytes * fan_out <= TASK_BYTES


def read_in_small_tasks(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``read`` with a capped file split size and return the result bound to ``spark``."""
    df = read(spark)
    if byte_setting(spark, _SPLIT_SIZE_SETTING) <= TASK_BYTES:
        return df
    if not df.isStreaming and is_small(file_bytes(df)):
        return df
    # The split size comes from the configuration of the session that opened the files.
    return in_session(
        read(_session_with(spark, {_SPLIT_SIZE_SETTING: TASK_BYTES})), spark
    )


def in_small_tasks(
    df: DataFrame, fan_out: int = 1, input_bytes: int | None = None
) -> DataFrame:
    """Return ``df`` with its shuffle partition count scaled to the input size.

    The result may be bound to a different session. Write it out and read it back before returning
    it to the caller.

    Args:
        fan_out: Approximate number of rows a task holds per input row.
        input_bytes: Input size. Defaults to the size of the files that ``df`` reads.
    """
    spark = df.sparkSession
    task_bytes = max(TASK_BYTES // fan_out, 1)
    total_bytes = file_bytes(df) if input_bytes is None else input_bytes
    if is_small(total_bytes, fan_out):
        return df
    initial_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None) or shuffle_tasks(df)
    )
    num_partitions = max(
        initial_partitions, math.ceil(total_bytes * SHUFFLE_GROWTH / task_bytes)
    )
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        _INITIAL_PARTITIONS_SETTING: num_partitions,
        ADVISORY_SIZE_SETTING: min(
            byte_setting(spark, ADVISORY_SIZE_SETTING), task_bytes
        ),
        _SKEW_THRESHOLD_SETTING: min(
            byte_setting(spark, _SKEW_THRESHOLD_SETTING), 2 * task_bytes
        ),
    }
    return in_session(df, _session_with(spark, settings))


def session_for_shards(spark: SparkSession, shares: int) -> SparkSession:
    """Create a session for writing and reading a table as ``shares`` shard directories.

    The session uses concurrent writers to avoid a sort. It divides the file split size by the shard
    count, so a task reads as many rows of a shard as one split of the whole table would contain.
    """
    split_bytes = max(
        min(byte_setting(spark, _SPLIT_SIZE_SETTING), TASK_BYTES) // shares, 1
    )
    return _session_with(
        spark, {_OPEN_FILES_SETTING: MAX_OPEN_FILES, _SPLIT_SIZE_SETTING: split_bytes}
    )


def in_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Bind the logical plan of ``df`` to ``session`` without executing it."""
    if df.sparkSession is session:
        return df
    view_name = f"tillbook_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def _session_with(spark: SparkSession, settings: Mapping[str, int]) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-wide settings cannot be set at runtime, but both sessions already share them.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session

"""Size estimation and skew detection. These affect the query plan, never the result."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, xxhash64

logger = logging.getLogger(__name__)

# Approximate ratio of shuffle size to Parquet size.
COMPRESSION_RATIO = 4
HOT_KEY_SAMPLE = 0.01
ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@dataclass(frozen=True)
class Sample:
    """A lazy sample with fraction ``HOT_KEY_SAMPLE``, drawn only if a plan needs it."""

    draw: Callable[[], DataFrame]

    def transform(self, func: Callable[..., DataFrame], *args: object) -> "Sample":
        """Lazily apply a transformation to the sample. ``func`` must operate row by row."""
        return Sample(lambda: func(self.draw(), *args))


def planned_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def file_bytes(df: DataFrame) -> int:
    """Return the total input file size of ``df``, excluding checkpoints and database tables."""
    leaf_seq = df._jdf.queryExecution().analyzed().collectLeaves()
    leaves = (leaf_seq.apply(i) for i in range(leaf_seq.size()))
    relations = (
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    )
    sizes = {relation.hashCode(): relation.sizeInBytes() for relation in relations}
    unknown_size = byte_setting(df.sparkSession, "spark.sql.defaultSizeInBytes")
    return sum(size for size in sizes.values() if size != unknown_size)


def byte_setting(spark: SparkSession, config_key: str) -> int:
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(config_key))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planned size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return planned_bytes(df) <= threshold


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the estimated shuffle size of all inputs fits the advisory partition size."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return input_bytes * COMPRESSION_RATIO <= byte_setting(
        df.sparkSession, ADVISORY_SIZE_SETTING
    )


def shuffle_tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_key_predicate(data: DataFrame | Sample, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys larger than half an average partition, or ``None`` if none are.

    Key frequencies are estimated from a sample. There are at most two hot keys per partition.
    """
    key_hash = xxhash64(*keys)
    sample = (
        data.draw() if isinstance(data, Sample) else data.sample(HOT_KEY_SAMPLE, seed=0)
    )
    max_hot_keys = 2 * shuffle_tasks(sample)
    counts = sample.select(key_hash.alias("hash")).rollup("hash").count()
    top_counts = dict(counts.orderBy(desc("count")).take(max_hot_keys + 1))
    threshold = max(1, top_counts.pop(None, 0) / max_hot_keys)
    hot_hashes = [key for key, count in top_counts.items() if count > threshold]
    if not hot_hashes:
        return None
    logger.info("splitting %d hot value(s) of %s", len(hot_hashes), ", ".join(keys))
    return key_hash.isin(hot_hashes)

"""Skew-aware window operations on time-ordered events.

A window partitioned by key sorts each key in one task, which is a bottleneck for hot keys. These
are detected by sampling the events, or ``sample_of``, and split into time buckets. Only one summary
row per bucket enters the key-level window, and the time range bounds the number of buckets.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, when

from tillbook.functions.times import floor_div
from tillbook.operators.joins import split_join, union_all
from tillbook.operators.sizes import hot_key_predicate


def running_extreme(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    agg_func: Callable[[str], Column],
    bucket_width: int,
    sample_of: DataFrame | None = None,
) -> DataFrame:
    """Replace ``value_col`` with its running ``F.max`` or ``F.min`` per key, including tied times.

    If the value's first field is its timestamp, this is an as-of join. Timestamps must not be null.
    """
    time_order = col(time_col).asc_nulls_first()
    is_hot = hot_key_predicate(events if sample_of is None else sample_of, keys)
    if is_hot is None:
        running_window = Window.partitionBy(*keys).orderBy(time_order)
        return events.withColumn(value_col, agg_func(value_col).over(running_window))

    bucketed = events.withColumn(
        "_bucket", when(is_hot, floor_div(col(time_col), bucket_width))
    )
    key_window = Window.partitionBy(*keys).orderBy("_bucket")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggregates = (
        bucketed.filter(is_hot)
        .groupBy(*keys, "_bucket")
        .agg(agg_func(value_col).alias(value_col))
        .withColumn(value_col, agg_func(value_col).over(preceding_window))
    )
    running_window = Window.partitionBy(*keys, "_bucket").orderBy(time_order)
    return (
        union_all([bucketed, prefix_aggregates])
        .withColumn(value_col, agg_func(value_col).over(running_window))
        .filter(col(time_col).isNotNull())
        .drop("_bucket")
    )


def sessionize_events(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: int,
    min_events: int = 1,
    sample_of: DataFrame | None = None,
) -> DataFrame:
    """Return events in sessions of at least ``min_events``, with the session's ``run_start`` time.

    A session continues while consecutive events are at most ``max_gap`` apart. A hot key's buckets
    are too narrow to contain a session boundary, so each is treated as a single interval.
    """
    key_window = Window.partitionBy(*keys).orderBy("_first")
    gap = col("_first") - lag("_last").over(key_window)
    is_session_start = gap.isNull() | (gap > max_gap)

    def assign_sessions(intervals: DataFrame) -> DataFrame:
        return (
            intervals.withColumn("run_start", when(is_session_start, col("_first")))
            .withColumn("run_start", F.max("run_start").over(key_window))
            .withColumn(
                "_size", F.sum("_size").over(Window.partitionBy(*keys, "run_start"))
            )
            .filter(col("_size") >= min_events)
            .drop("_first", "_last", "_size")
        )

    event_intervals = events.withColumns(
        {"_first": col(time_col), "_last": col(time_col), "_size": lit(1)}
    )
    is_hot = hot_key_predicate(events if sample_of is None else sample_of, keys)
    if is_hot is None:
        return assign_sessions(event_intervals)

    bucketed = events.filter(is_hot).withColumn(
        "_bucket", floor_div(col(time_col), max_gap + 1)
    )
    bucket_intervals = bucketed.groupBy(*keys, "_bucket").agg(
        F.min(time_col).alias("_first"),
        F.max(time_col).alias("_last"),
        count("*").alias("_size"),
    )
    hot_sessions = split_join(
        bucketed, assign_sessions(bucket_intervals), [*keys, "_bucket"]
    ).drop("_bucket")
    return assign_sessions(event_intervals.filter(~is_hot)).unionByName(hot_sessions)

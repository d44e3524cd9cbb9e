"""Row numbering and ranking without moving a table or a large group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from tillbook.functions.times import floor_div
from tillbook.operators.joins import split_join
from tillbook.session import checkpoint


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. Output partitions follow the same order.

    Rows are range-partitioned and each partition is numbered independently. Only per-partition
    statistics are collected to the driver to compute the offsets.
    """
    partition_id = col("_part")
    position = col("_position")
    position_cols = {
        "_part": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = sorted(
        sorted_df.groupBy(partition_id).agg(F.min(position), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_number = 1
    for index, first_position, row_count in partition_stats:
        offsets[index] = next_number - first_position
        next_number += row_count
    return sorted_df.select(
        (position + lit(offsets)[partition_id]).alias(output_col), *df.columns
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the group limit in every task before the shuffle, so large groups stay cheap.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)


def rank_among_peers(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add each group's ``peers``, ``peer_total`` and exact ``peer_median`` for a count column, and
    each row's descending ``peer_rank``. Ties share a rank.

    The windows run over a histogram of the values. Counts that sum to n have fewer than
    sqrt(2n) + 1 distinct values, regardless of the group's size.
    """
    value, frequency, peers, rank = map(col, [value_col, "count", "peers", "peer_rank"])
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(value.desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )

    def get_value_at(position: Column) -> Column:
        covers_position = (rank <= position) & (position < rank + frequency)
        return F.max(when(covers_position, value)).over(group_window)

    median = (
        get_value_at(floor_div(peers + 1, 2)) + get_value_at(floor_div(peers, 2) + 1)
    ) / 2
    peer_stats = {
        "peers": F.sum(frequency).over(group_window),
        "peer_total": F.sum(value * frequency).over(group_window),
        "peer_rank": F.sum(frequency).over(running_window) - frequency + 1,
    }
    histogram = df.groupBy(*keys, value_col).count().withColumns(peer_stats)
    return split_join(
        df,
        histogram.withColumn("peer_median", median).drop("count"),
        [*keys, value_col],
    )

"""Skew-resistant joins and union helpers.

Both joins are equivalent to ``rows.join(lookup, keys, how)`` with the columns of ``rows`` first,
and both broadcast the lookup if it is small enough. They differ in how they shuffle a larger one:
use :func:`salted_join` for rows read from a table, which are cheap to sample, and
:func:`split_join` for rows produced by an aggregation.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tillbook.operators.sizes import (
    Sample,
    fits_broadcast,
    hot_key_predicate,
    shuffle_tasks,
)

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def split_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed partitions."""
    join_fn = _broadcast_join if fits_broadcast(lookup) else _shuffle_join
    return join_fn(rows, lookup, keys, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    sample_of: DataFrame | Sample | None = None,
) -> DataFrame:
    """Join with salting to spread the hot keys of ``rows`` across all tasks.

    AQE alone is not enough for source rows: it detects skew by compressed size, and many identical
    rows compress to almost nothing. Instead, hot keys are detected from a sample and their rows are
    salted by input partition id, which is deterministic across task retries. Only the lookup rows
    for hot keys are replicated for every salt value.

    Args:
        sample_of: Data with a similar key distribution, to sample if ``rows`` is streaming or is
            expensive to compute. Joins on one table can share a scan by passing the same
            :class:`Sample`.
    """
    if fits_broadcast(lookup):
        return _broadcast_join(rows, lookup, keys, how)
    is_hot_key = hot_key_predicate(rows if sample_of is None else sample_of, keys)
    if is_hot_key is None:
        return _shuffle_join(rows, lookup, keys, how)
    max_salt = when(is_hot_key, shuffle_tasks(rows) - 1).otherwise(0)
    salted_rows = rows.withColumn("_salt", spark_partition_id() % (max_salt + 1))
    replicated_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return _shuffle_join(salted_rows, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows with no match in ``keys_df``, but only if this can be done without a shuffle.

    This prunes most of a large table early when only a few of its keys are needed.
    """
    if fits_broadcast(rows) or not fits_broadcast(keys_df):
        return rows
    return _broadcast_join(rows, keys_df.distinct(), keys_df.columns, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _broadcast_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: JoinType
) -> DataFrame:
    joined = rows.join(broadcast(lookup), list(keys), how)
    return joined.select(*dict.fromkeys([*rows.columns, *joined.columns]))


def _shuffle_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: JoinType
) -> DataFrame:
    """Join on a single struct of the keys, which forces dedicated shuffles for the join.

    Spark splits a skewed partition only if the join does not share its shuffle with an upstream or
    downstream aggregation. Here, lookups are usually grouped by key and results are grouped again.
    """
    join_key = struct(*keys)
    if how in ("inner", "left_semi"):
        rows = rows.dropna(subset=list(keys))
    lookup = lookup.dropna(subset=list(keys)).withColumn("_key", join_key).drop(*keys)
    return rows.join(lookup, join_key == col("_key"), how).drop("_key")

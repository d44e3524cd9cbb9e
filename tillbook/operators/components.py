"""Connected components by randomized contraction.

Implements Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
Each iteration merges every node into its neighbor with the lowest hash. This removes a constant
fraction of the nodes regardless of graph topology, so even a long chain converges in a
logarithmic number of iterations. Fully contracted components drop out of later iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillbook.operators.joins import salted_join
from tillbook.session import store


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Compute connected components from an edge list with two non-null columns.

    Returns ``node`` and ``component`` for every node with an edge to another node. The component
    label is the id of an arbitrary node in that component.
    """
    edges = _normalize_edges(edge_list.toDF("a", "b"))
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mappings.append(store(_min_hash_neighbors(edges, seed=len(mappings))))
        edges = _normalize_edges(
            _apply_merges(edges, [("a", mappings[-1]), ("b", mappings[-1])])
        )
    return _apply_merges(
        mappings[0], [("component", mapping) for mapping in mappings[1:]]
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    # Use a table rather than a checkpoint: checkpoints propagate size estimates, which each
    # iteration's joins multiply until query planning takes longer than execution.
    return store(ordered.filter(col("a") != col("b")).distinct())


def _min_hash_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbors."""
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("target"),
        least(hash_a, hash_b).alias("hash"),
    )
    return candidates.groupBy("node").agg(min_by("target", "hash").alias("component"))


def _apply_merges(
    materialized_df: DataFrame, column_mappings: list[tuple[str, DataFrame]]
) -> DataFrame:
    """Apply each ``(column, mapping)`` pair in order, replacing node ids with their merge targets."""
    df = materialized_df
    for column, mapping in column_mappings:
        df = salted_join(
            df,
            mapping.toDF(column, "_target"),
            [column],
            "left",
            sample_of=materialized_df,
        )
        df = df.withColumn(column, coalesce("_target", column)).drop("_target")
    return df

"""Connected components over links between near-duplicates."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from tillbook.llm.frames import materialize
from tillbook.operators.components import connected_components
from tillbook.operators.joins import split_join

LINKS_PER_TASK = 1_000_000


def find_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component`` from a materialized edge list (``a``, ``b``).

    Each task contracts a bounded bucket of links to star graphs. Stars from different tasks are
    then merged by distributed contraction.
    """
    num_buckets = max(1, math.ceil(links.count() / links_per_task))
    bucketed = links.select(
        "a", "b", pmod(xxhash64("a", "b"), lit(num_buckets)).alias("share")
    )
    stars = materialize(
        bucketed.groupBy("share").applyInArrow(
            _contract_to_stars, "node long, component long"
        )
    )
    return stars if num_buckets == 1 else materialize(connected_components(stars))


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An unmatched node is its own component."""
    df = split_join(df, components, ["node"], "left")
    return df.withColumn("component", coalesce("component", "node"))


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node in their connected component."""
    labels = np.arange(num_nodes)
    while not np.array_equal(left := labels[src], right := labels[dst]):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed
    return labels


def _contract_to_stars(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    return pa.table(
        {"node": nodes, "component": nodes[label_components(len(nodes), *endpoints)]}
    )

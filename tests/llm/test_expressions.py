from bisect import bisect_right
from itertools import accumulate
from operator import add

import numpy as np
from pyspark.sql.functions import col, collect_list

from tests.llm.corpus import reachable_nodes, collect_records, table
from tillbook.llm.expressions import partition_point, prefix_scan
from tillbook.llm.groups import find_components


def test_prefix_scan_and_binary_search_across_array_lengths(spark):
    arrays_df = table(
        spark, [(list(range(0, 2 * n, 2)),) for n in range(40)], "values array<int>"
    )
    values = col("values")
    index = partition_point(values, lambda value: value <= 30).alias("found")
    for row in collect_records(
        arrays_df.select(values, prefix_scan(values, add).alias("totals"), index)
    ):
        assert row["totals"] == list(accumulate(row["values"], initial=0))
        assert row["found"] == bisect_right(row["values"], 30)


def test_connected_components_are_independent_of_edge_partitioning(spark):
    pairs = np.random.default_rng(0).integers(0, 60, (40, 2)).tolist()
    edges = [(a, b) for a, b in pairs if a != b]
    expected = set(
        map(
            frozenset,
            reachable_nodes({n for edge in edges for n in edge}, edges).values(),
        )
    )
    for edges_per_task in (1000, 15):
        components_df = find_components(
            table(spark, edges, "a long, b long"), edges_per_task
        )
        result_df = components_df.groupBy("component").agg(
            collect_list("node").alias("nodes")
        )
        assert {
            frozenset(row["nodes"]) for row in collect_records(result_df)
        } == expected

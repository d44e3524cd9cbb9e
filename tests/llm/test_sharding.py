import random
from collections import defaultdict

from tests.llm.corpus import collect_records, table, with_conflicting_columns
from tests.support import physical_plan, rows
from tillbook.llm.sharding import assign_shards

RECORD_SCHEMA = "doc_id long, host string, size long"


def test_shards_are_balanced_sorted_ranges_with_skewed_key(spark):
    rng = random.Random(0)
    hosts = [
        "m-hot" if n % 3 == 0 else f"{rng.randrange(16**3):03x}" for n in range(12_000)
    ]
    records = [
        (n, host, 1 + int(rng.expovariate(0.01))) for n, host in enumerate(hosts)
    ]
    result = assign_shards(table(spark, records, RECORD_SCHEMA), 8, "host", "size")
    assert "Python" not in physical_plan(
        result
    ) and "SinglePartition" not in physical_plan(result)
    sorted_rows = sorted(
        collect_records(result), key=lambda row: (row["shard"], row["slot"])
    )
    assert [(row["host"], row["doc_id"]) for row in sorted_rows] == sorted(
        (h, n) for n, h, _ in records
    )

    target_size = sum(size for *_, size in records) / 8
    shards_by_host = defaultdict(set)
    for shard in range(8):
        shard_rows = [row for row in sorted_rows if row["shard"] == shard]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row["size"] for row in shard_rows) / target_size - 1) < 0.02
        for row in shard_rows:
            shards_by_host[row["host"]].add(shard)
    assert [host for host, shards in shards_by_host.items() if len(shards) > 1] == [
        "m-hot"
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    records = [
        (None, None, None),
        (1, None, -5),
        *[(2, "a", 10)] * 3,
        (3, "b", 10**12),
        (4, "c", 0),
    ]
    input_df = with_conflicting_columns(
        table(spark, records, RECORD_SCHEMA)
    ).withColumnRenamed("id", "shard")
    sharded_df = assign_shards(input_df, 4, "host", "size")
    assert sharded_df.columns == [*input_df.columns, "slot"]
    assert rows(sharded_df, "slot", "doc_id", "range") == [
        (slot, doc_id, "range") for slot, (doc_id, _, _) in enumerate(records)
    ]

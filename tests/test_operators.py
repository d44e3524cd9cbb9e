"""Test the generic operators against brute-force results on skewed data."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import make_df, sort_rows, physical_plan, rows
from tillbook.operators import overlaps
from tillbook.operators.components import connected_components
from tillbook.operators.joins import salted_join, split_join
from tillbook.operators.overlaps import top_partners
from tillbook.operators.ranking import number_rows
from tillbook.operators.timelines import sessionize_events, running_extreme


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [split_join, salted_join])
def test_skew_joins_match_standard_join(spark, configure, join, how):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = [(a, b) for a in (None, 1, 2) for b in (None, 1, 2)]
    left = make_df(spark, "a b x", [(*key, n) for n, key in enumerate(keys * 300)])
    right = make_df(spark, "a b y", [(*key, n) for n, key in enumerate(keys[:6] * 2)])
    assert rows(join(left, right, ["a", "b"], how)) == rows(
        left.join(right, ["a", "b"], how)
    )


@pytest.mark.parametrize("size", [0, 3, 500])
def test_row_numbers_are_consecutive_across_partitions(spark, configure, size):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(size)
    values = [(rng.choice([None, 7, 7, rng.randrange(99)]), n) for n in range(size)]
    numbered_df = number_rows(make_df(spark, "key n", values), ["key", "n"], "line")
    assert rows(numbered_df) == [
        (line, *row) for line, row in enumerate(sort_rows(values), 1)
    ]


@pytest.mark.parametrize(
    "hot_keys, bucket_width", [([], 7), ([1], 1), ([1], 7), ([1, 2], 1000)]
)
def test_running_extreme_propagates_across_buckets(spark, hot_keys, bucket_width):
    rng = random.Random(3)
    events = [
        (rng.choice([1, 1, 2]), rng.randrange(-60, 60), rng.choice([None, None, n]))
        for n in range(150)
    ]

    def get_running_max(key, ts):
        window_values = [
            v for k, t, v in events if k == key and t <= ts and v is not None
        ]
        return max(window_values, default=None)

    sample = make_df(spark, "key", [(key,) for key in hot_keys] * 2000)
    result = running_extreme(
        make_df(spark, "key at value", events),
        ["key"],
        "at",
        "value",
        F.max,
        bucket_width,
        sample,
    )
    assert ("_bucket" in physical_plan(result)) == bool(hot_keys)
    assert rows(result) == sort_rows(
        (key, ts, get_running_max(key, ts)) for key, ts, _ in events
    )


@pytest.mark.parametrize("hot_keys", [[], [1]])
@pytest.mark.parametrize("max_gap", [0, 3, 10])
def test_sessions_split_only_when_max_gap_is_exceeded(spark, max_gap, hot_keys):
    rng = random.Random(4)
    events = sorted(
        (rng.choice([1, 1, 2]), rng.randrange(-300, 300)) for _ in range(300)
    )
    sessions = []
    for key, ts in events:
        if (
            not sessions
            or sessions[-1][-1][0] != key
            or ts - sessions[-1][-1][1] > max_gap
        ):
            sessions.append([])
        sessions[-1].append((key, ts))

    sample = make_df(spark, "key", [(key,) for key in hot_keys] * 2000)
    result = sessionize_events(
        make_df(spark, "key at", events), ["key"], "at", max_gap, 2, sample
    )
    assert ("_bucket" in physical_plan(result)) == bool(hot_keys)
    assert rows(result) == [
        (*event, s[0][1]) for s in sessions if len(s) > 1 for event in s
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [(n, n + 1) for n in range(30_000)]
    star = [(40_000, n) for n in range(40_001, 50_000)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    nodes_by_component = defaultdict(set)
    edges_df = make_df(spark, "a b", [*chain, *star, *cycle, (-9, -9)])
    for node, component in rows(connected_components(edges_df)):
        nodes_by_component[component].add(node)

    expected = [{-1, -2, -3}, {*range(30_001)}, {*range(40_000, 50_000)}]
    assert sorted(nodes_by_component.values(), key=min) == expected
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert rows(connected_components(make_df(spark, "a b", []))) == []


@pytest.mark.parametrize("wide_above", [0, 3, 20, 1000])
def test_top_partners_is_independent_of_fanout_threshold(spark, wide_above):
    rng = random.Random(wide_above)
    fanouts = [60, 40, 30, 30, 8, 8, 5, *[2] * 25, 1]
    merchants_by_user = [rng.sample(range(-5, 60), fanout) for fanout in fanouts]
    assert_top_partners(spark, [*merchants_by_user, merchants_by_user[2]], wide_above)


def test_unrelated_high_fanout_users_generate_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(0)
    candidate_counts = []
    count_shared = overlaps._with_shared_wide

    def record_candidate_count(pairs_df, members_df):
        candidate_counts.append(pairs_df.count())
        return count_shared(pairs_df, members_df)

    monkeypatch.setattr(overlaps, "_with_shared_wide", record_candidate_count)
    high_fanout_users = [rng.sample(range(1000), 60) for _ in range(60)]
    low_fanout_users = [
        range(start, start + 4) for start in range(0, 1000, 4) for _ in range(6)
    ]
    assert_top_partners(spark, high_fanout_users + low_fanout_users, wide_above=32)
    assert sum(candidate_counts) < 60 * 60 * 59 / 20


def test_pairs_with_identical_profiles_span_multiple_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    profile_columns = {"profile": lit(7), "other_profile": lit(7)}
    pairs_df = spark.range(0, 40_000, numPartitions=8).withColumns(profile_columns)
    members_df = spark.range(2).select(
        lit(7).alias("profile"), col("id").alias("user_id")
    )

    result = overlaps._with_shared_wide(pairs_df, members_df)

    sizes = rows(
        result.groupBy(spark_partition_id()).agg(F.sum("wide").alias("wide")), "wide"
    )
    assert sum(size for (size,) in sizes) == 80_000 and len(sizes) > 1


def assert_top_partners(spark, merchants_by_user, wide_above):
    pair_counts = Counter(
        pair for ids in merchants_by_user for pair in permutations(ids, 2)
    )
    partners = defaultdict(list)
    for (merchant, partner), count in pair_counts.items():
        partners[merchant].append((-count, partner))
    expected = [
        (merchant, rank, partner, -count)
        for merchant in sorted(partners)
        for rank, (count, partner) in enumerate(sorted(partners[merchant])[:3], 1)
    ]

    visits = [
        (merchant, user)
        for user, ids in enumerate(merchants_by_user)
        for merchant in ids
    ]
    result = top_partners(make_df(spark, "business_id user_id", visits), 3, wide_above)
    assert (
        rows(result, "business_id", "peer_rank", "other_business_id", "shared_users")
        == expected
    )


def test_user_of_every_merchant_does_not_cause_pair_explosion(spark):
    num_merchants = 50_000
    visits_df = spark.range(num_merchants).select(
        col("id").alias("business_id"), lit(1).cast("long").alias("user_id")
    )
    partner_counts_df = top_partners(visits_df, 2).groupBy("other_business_id").count()
    assert rows(partner_counts_df) == [
        (0, num_merchants - 1),
        (1, num_merchants - 1),
        (2, 2),
    ]

"""Tests for applying a CDC batch that is too large to broadcast."""

import random
import re

import pytest

from tests.golden_data import DAY_END, DAY_FROM
from tests.support import assert_matches_sql, physical_plan
from tillbook import streaming
from tillbook.warehouse import FactTable


@pytest.mark.parametrize("hot_share", [0, 0.6])
def test_only_skewed_slices_are_reshuffled_for_aggregation(
    spark, source_with, configure, monkeypatch, hot_share
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "4",
        }
    )
    rng = random.Random(0)
    plans = []
    original_replace_slices = FactTable.replace_slices

    # Synthetic bookings and changes, with duplicate ids and timestamps outside any daily period.
    def make_booking():
        business_id = 1 if rng.random() < hot_share else rng.choice([None, *range(200)])
        created_at = rng.choice(
            [None, DAY_FROM * 1000, DAY_END * 1000 + 1, (DAY_END + 1) * 1000]
        )
        user_id = rng.choice([None, 1, 2])
        status = rng.choice(["completed", "pending"])
        return (
            rng.choice([None, rng.randrange(9000)]),
            business_id,
            10,
            100,
            user_id,
            status,
            created_at,
        )

    def spy_replace_slices(table, rows, slices):
        plans.append(physical_plan(rows))
        return original_replace_slices(table, rows, slices)

    monkeypatch.setattr(FactTable, "replace_slices", spy_replace_slices)
    operations = ["insert", "update", "delete", "UPDATE"]
    changes = [
        (n, rng.choice(operations), rng.randrange(100), *make_booking()[1:], 0)
        for n in rng.sample(range(300), 300)
    ]
    bookings = [make_booking() for _ in range(20_000)]
    source = source_with(deal_bookings=bookings, deal_booking_changes=changes)

    result = streaming.stream_booking_changes(spark, source)

    assert_matches_sql(result, source, "stream_booking_changes")
    has_user_shuffle = [
        bool(re.search(r"Exchange hashpartitioning\(.*user_id", plan)) for plan in plans
    ]
    assert has_user_shuffle == [hot_share > 0] * 3

"""Tests that task count scales with input size regardless of ``spark.sql.shuffle.partitions``."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from tests import golden_data
from tests.support import (
    assert_matches_sql,
    append_source_file,
    physical_plan,
    rows,
    write_source,
)
from tillbook import statements, tasks
from tillbook.cli import JOBS
from tillbook.sources.reader import Source

SINGLE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def busy(tmp_path_factory):
    # Two days of synthetic bookings.
    randrange = random.Random(0).randrange
    start_ms = golden_data.DAY_FROM * 1000
    deal_ids = [randrange(2000) for _ in range(6000)]
    bookings = [
        (
            n,
            deal_id // 4,
            10,
            deal_id,
            randrange(1500),
            "completed",
            start_ms + randrange(2 * 86_400_000),
        )
        for n, deal_id in enumerate(deal_ids)
    ]
    deals = [
        (deal_id, f"deal {deal_id}", None if deal_id % 3 else 0)
        for deal_id in range(2000)
    ]
    source_dir = tmp_path_factory.mktemp("busy")
    append_source_file(source_dir, "deal_bookings", bookings)
    return write_source(source_dir, {**golden_data.TABLES, "deals": deals})


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame write."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


def shuffle_partition_counts(key, *plans):
    matches = re.findall(
        rf"Exchange hashpartitioning\(.*\b{key}#.*, (\d+)\),", "\n".join(plans)
    )
    return [int(count) for count in matches]


def test_task_count_scales_without_changing_session_conf(
    spark, busy, configure, monkeypatch
):
    configure({**SINGLE_PARTITION_CONF, "spark.tillbook.example": "kept"})
    conf_before = spark.conf.getAll
    partition_counts = []
    for task_bytes in (32 << 10, 8 << 10):
        monkeypatch.setattr(tasks, "TASK_BYTES", task_bytes)
        bookings_df = Source(spark, busy).table("deal_bookings")
        counts_df = tasks.in_small_tasks(bookings_df.groupBy("user_id").count())
        partition_counts += shuffle_partition_counts(
            "user_id", physical_plan(counts_df)
        )

        assert (
            bookings_df.sparkSession is spark and bookings_df.rdd.getNumPartitions() > 1
        )
        assert counts_df.sparkSession.conf.get("spark.tillbook.example") == "kept"
        assert "partial_count" in physical_plan(counts_df)
    assert partition_counts[1] > 3 * partition_counts[0] > 3
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize(
    "name, key",
    [
        ("province_rollup", "user_id"),
        ("stream_booking_changes", "user_id"),
        ("deal_recommendations", "user_id"),
        ("shared_customers", "business_id"),
        ("stream_daily_deal_facts", "user_id"),
        ("deal_place_history", "user_id"),
        ("expired_deal_facts", "deal_id"),
        ("local_zone_deal_facts", "deal_id"),
    ],
)
def test_large_input_overrides_session_shuffle_partitions(
    spark, busy, configure, monkeypatch, written_plans, name, key
):
    configure(SINGLE_PARTITION_CONF)
    with monkeypatch.context() as patch:
        patch.setattr(tasks, "TASK_BYTES", 8 << 10)
        result_df = JOBS[name](spark, busy)

    assert (
        min(shuffle_partition_counts(key, *written_plans, physical_plan(result_df))) > 1
    )
    assert result_df.sparkSession is spark and "Exchange" not in physical_plan(
        result_df
    )
    if name in statements.names():
        assert_matches_sql(result_df, busy, name)
    else:
        assert rows(result_df) == rows(JOBS[name](spark, busy))

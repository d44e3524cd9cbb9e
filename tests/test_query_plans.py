"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.golden_data import DAY_END, DAY_FROM
from tests.support import physical_plan, rows
from tillbook.cli import JOBS
from tillbook.model import DAILY_DEAL, REPORTS
from tillbook.operators.joins import salted_join, split_join
from tillbook.operators.sizes import hot_key_predicate
from tillbook.periods import Span
from tillbook.plans import merchants, reports
from tillbook.sources.reader import Source
from tillbook.warehouse import Warehouse

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
DAY_SPAN = Span(DAY_FROM, DAY_END)


def find_table_scans(table, plan):
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plan)


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_fact_build_scans_bookings_once_and_shuffles_by_user_first(
    spark, golden, report
):
    plan = physical_plan(
        Warehouse(spark, golden).facts(report).facts_within([DAY_SPAN])
    )
    shuffles = re.findall(r"Exchange hashpartitioning\(business_id.*", plan)

    assert len(find_table_scans(report.kind.table, plan)) == 1
    assert ["user_id" in shuffle for shuffle in shuffles] == [False, True]
    assert "Expand" not in plan and "SortAggregate" not in plan


def test_date_and_business_filters_are_pushed_down(spark, golden):
    facts_df = (
        Warehouse(spark, golden)
        .facts(DAILY_DEAL)
        .facts_within([DAY_SPAN], business_id=2)
    )
    (scan,) = find_table_scans("deal_bookings", physical_plan(facts_df))
    assert f"GreaterThanOrEqual(created_at,{DAY_FROM * 1000})" in scan
    assert f"LessThan(created_at,{(DAY_END + 1) * 1000})" in scan
    assert "EqualTo(business_id,2)" in scan


@pytest.mark.parametrize(
    "name, most",
    [
        ("expired_deal_facts", 1),
        ("deal_place_history", 1),
        ("deal_request_outcomes", 2),
        # One scan each for the initial build, sampling, finding affected slices and their rebuild.
        ("incremental_monthly_refresh", 4),
    ],
)
def test_booking_scan_count_with_sampling(
    spark, awkward, configure, monkeypatch, name, most
):
    configure(NO_BROADCAST)
    scan_count = spark.sparkContext.accumulator(0)
    original_from_files = Source._from_files

    def record_scan(batches):
        scan_count.add(1)
        yield from batches

    def read_with_scan_count(source, table, paths):
        df = original_from_files(source, table, paths)
        return df.mapInArrow(record_scan, df.schema) if table == "deal_bookings" else df

    monkeypatch.setattr(Source, "_from_files", read_with_scan_count)
    JOBS[name](spark, awkward).collect()
    assert 1 <= scan_count.value <= most


def test_detects_all_hot_keys_above_threshold(spark, configure):
    configure({"spark.sql.shuffle.partitions": "400"})
    events_df = spark.range(0, 3_000_000, numPartitions=2).select(
        (col("id") % 300).alias("key")
    )
    assert (
        spark.range(400)
        .toDF("key")
        .filter(hot_key_predicate(events_df, ["key"]))
        .count()
        == 300
    )


def test_unified_bookings_scan_prunes_unused_columns(spark, golden):
    plan = physical_plan(merchants.booking_spikes(spark, golden))
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<business_id:bigint,created_at:bigint>"
    }


def test_top_n_limit_is_applied_before_shuffle(spark, golden):
    plan = physical_plan(merchants.top_offers_per_merchant(spark, golden))
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)


def test_dimension_joins_respect_broadcast_threshold(spark, golden, configure):
    configure(NO_BROADCAST)
    assert "Broadcast" not in physical_plan(reports.daily_deal_report(spark, golden))
    assert "Broadcast" not in physical_plan(reports.deal_place_history(spark, golden))


def test_single_merchant_report_prefilters_large_dimension(
    spark, source_with, configure
):
    source = source_with(deals=[(deal, f"deal {deal}", None) for deal in range(20_000)])
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    report_df = reports.monthly_deal_report(spark, source, business_id=2)
    plan = physical_plan(report_df)
    assert re.search(r"BroadcastHashJoin \[id#.*\[deal_id#.*LeftSemi", plan)
    assert rows(report_df, "deal_id") == [(200,), (201,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_splits_hot_key_between_two_aggregations(spark, configure, how):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    key = when(col("id") % 4 > 0, 0).otherwise(col("id")).alias("key")
    events_df = spark.range(0, 40_000, numPartitions=8).select(key, "id")
    lookup_df = spark.range(1000).select((col("id") % 500).alias("key")).distinct()

    result = split_join(events_df, lookup_df, ["key"], how).groupBy("key").sum("id")
    result.collect()
    assert "skew=true" in physical_plan(result)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_identical_hot_key_rows_across_partitions(
    spark, configure, how
):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    hot_key = None if how == "left_anti" else 0
    key = when(col("id") % 4 > 0, hot_key).otherwise(col("id")).alias("key")
    events_df = spark.range(0, 40_000, numPartitions=32).select(key)
    lookup_df = spark.range(1000).select((col("id") % 500).alias("key")).distinct()

    result = salted_join(events_df, lookup_df, ["key"], how)

    assert rows(result) == rows(events_df.join(lookup_df, "key", how))
    sizes = [
        size for (size,) in rows(result.groupBy(spark_partition_id()).count(), "count")
    ]
    assert max(sizes) < sum(sizes) / 5

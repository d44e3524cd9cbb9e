"""Test source scan counts in multi-step jobs and verify that reducing scans preserves results."""

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col, spark_partition_id, when

from tests import golden_data as gold
from tests.golden_data import DAY_END, NOON_MS
from tests.support import assert_matches_sql, list_data_files, rows, read_stored_facts
from tillbook import streaming
from tillbook.plans import facts
from tillbook.session import shared_folder
from tillbook.sources.reader import Source
from tillbook.sources.shares import dealt
from tillbook.streaming import versions

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def passes(spark, monkeypatch):
    """Count scans per source table. Only accurate for tables stored as a single small file."""
    counts = defaultdict(lambda: spark.sparkContext.accumulator(0))
    read_files = Source._from_files

    def read_with_scan_count(source, table, paths):
        df = read_files(source, table, paths)
        counter = counts[table]

        def record_scan(batches):
            counter.add(1)
            yield from batches

        return df.mapInArrow(record_scan, df.schema)

    monkeypatch.setattr(Source, "_from_files", read_with_scan_count)
    return lambda table: counts[table].value


def test_concurrent_writers_share_single_source_scan(spark, awkward, configure, passes):
    configure(NO_BROADCAST)
    result = facts.concurrent_merchant_refresh(spark, awkward)
    assert_matches_sql(result, awkward, "concurrent_merchant_refresh")
    assert list(map(passes, ["deal_bookings", "reservation_bookings", "places"])) == [
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("writers", [1, 3])
def test_writer_without_bookings_clears_its_slice(
    spark, golden, source_with, tmp_path, writers
):
    facts.daily_deal_facts(spark, golden, str(tmp_path))
    requests = [
        (1, "daily_deal", 2, DAY_END),
        (2, "daily_deal", None, DAY_END),
        (3, None, 1, None),
    ]
    cleared_source = source_with(deal_bookings=[], report_requests=requests * 2)
    facts.concurrent_merchant_refresh(
        spark, cleared_source, str(tmp_path), writers=writers
    )
    assert rows(read_stored_facts(spark, tmp_path)) == gold.DAILY_DEAL_FACTS[:4]


def test_request_date_overflow_does_not_abort_other_writers(
    spark, source_with, tmp_path
):
    # The second request has a synthetic timestamp that triggers the overflow.
    requests = [(1, "daily_deal", 1, DAY_END), (2, "daily_deal", 2, 2**63 - 1)]
    source = source_with(report_requests=requests)
    with pytest.raises(ArithmeticException):
        facts.concurrent_merchant_refresh(spark, source, str(tmp_path), writers=2)
    assert rows(read_stored_facts(spark, tmp_path)) == gold.DAILY_DEAL_FACTS[:4]
    assert not list(Path(shared_folder(spark).removeprefix("file:")).glob("_staged-*"))


def test_sharding_keeps_hot_key_distributed_across_partitions(spark, configure):
    # Raise the file open cost so Spark does not combine small files into one partition.
    configure({"spark.sql.files.openCostInBytes": "6m"})
    key = when(col("id") % 4 > 0, -1).when(col("id") % 8 > 0, 3).alias("key")
    with dealt(spark.range(0, 3200, numPartitions=32).select(key), "key", 3) as shards:
        assert [shard.count() for shard in shards] == [400, 0, 2400]
        assert set(rows(shards[2].groupBy(spark_partition_id()).count(), "count")) == {
            (75,)
        }


def test_change_stream_samples_bookings_once(spark, awkward, configure, passes):
    # With one shuffle partition, a slice needs half of all rows to be hot and read separately.
    configure({**NO_BROADCAST, "spark.sql.shuffle.partitions": "1"})
    result = streaming.stream_booking_changes(spark, awkward)
    assert_matches_sql(result, awkward, "stream_booking_changes")
    # One scan each for the initial build, sampling and indexing, plus three per-batch rebuilds.
    assert passes("deal_bookings") == 6


def test_index_has_unique_bookings_in_balanced_ranges(
    spark, source_with, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "IDS_PER_RANGE", 8000)
    monkeypatch.setattr(versions, "IDS_PER_TASK", 500)
    # Synthetic bookings: one hot ID accounts for a fifth of the rows, and some IDs are null.
    ids = [*range(-4000, 20_000), *[7] * 6000, *[None] * 100]
    source = source_with(
        deal_bookings=[
            (booking_id, 1, 10, 100, 1, "pending", NOON_MS) for booking_id in ids
        ],
        deal_booking_changes=[(1, "delete", 7, *[None] * 7)],
    )

    result = streaming.stream_booking_changes(spark, source, str(tmp_path))

    assert rows(result, "booked") == [(23_999,)]
    range_dirs = list(tmp_path.glob("_streams/*/versions/journal/shelf=*/filed=-1"))
    sizes = [spark.read.parquet(str(range_dir)).count() for range_dir in range_dirs]
    assert sum(sizes) == 24_000 and max(sizes) < 1.5 * versions.IDS_PER_RANGE
    assert all(len(list_data_files(range_dir)) <= 16 for range_dir in range_dirs)


@pytest.mark.parametrize(
    "bookings", [[], [(None, 1, 10, 100, 1, None, NOON_MS)] * 2000]
)
def test_changes_apply_when_no_booking_has_an_id(
    spark, source_with, monkeypatch, bookings
):
    monkeypatch.setattr(versions, "IDS_PER_RANGE", 1000)
    insert = (1, "insert", 5, 1, 10, 100, 2, "completed", NOON_MS, None)
    source = source_with(deal_bookings=bookings, deal_booking_changes=[insert])
    result = streaming.stream_booking_changes(spark, source)
    assert_matches_sql(result, source, "stream_booking_changes")


def test_backfill_builds_province_lookup_once(spark, awkward, passes):
    assert_matches_sql(facts.fact_backfill(spark, awkward), awkward, "fact_backfill")
    assert (passes("places"), passes("provinces")) == (1, 1)


@pytest.mark.parametrize("places", [[], [(None, 1, None), (10, None, None)]])
def test_backfill_with_empty_lookup_clears_facts(spark, source_with, tmp_path, places):
    assert rows(facts.fact_backfill(spark, source_with(), str(tmp_path)))
    assert (
        rows(facts.fact_backfill(spark, source_with(places=places), str(tmp_path)))
        == []
    )

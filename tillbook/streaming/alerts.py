"""Append-only streaming jobs that emit one merchant alert per qualifying event."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, pmod, xxhash64

from tillbook.functions.times import DAY, MILLIS_PER_SECOND, WEEK, floor_div
from tillbook.model import DEAL
from tillbook.operators.changes import filter_redemptions
from tillbook.operators.expiry import booked_after_expiry
from tillbook.operators.joins import split_join, prefilter_by_keys, union_all
from tillbook.session import run_concurrently
from tillbook.sources.schemas import schema_of
from tillbook.sources.tables import PartitionedTable
from tillbook.streaming.journal import Journal
from tillbook.streaming.runner import BATCH_BYTES, BatchHandler, StreamRunner
from tillbook.warehouse import Warehouse

MATCH_COLUMNS = (
    "id",
    "business_id",
    "created_at",
    "change_id",
    "changed_at",
    "delay_ms",
)
EVENT_COLUMNS = ("id", "business_id", "at", "change_id")
ID_BUCKETS = 8


def stream_expired_bookings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
    interval: str | None = None,
) -> DataFrame:
    """Append an alert for each booking made after its deal expired.

    The file sink tracks committed batches, so replaying a batch does not create duplicates.
    """
    warehouse = Warehouse(spark, source, target)
    runner = StreamRunner(warehouse, "expired_bookings", batch_bytes, interval)
    deals = warehouse.source.table("deals")
    static_bookings = warehouse.source.bookings(DEAL)
    alerts = booked_after_expiry(
        runner.read(DEAL.table), deals, sample_of=static_bookings
    )
    path = f"{warehouse.path}/expired_booking_alerts"
    runner.run(alerts.writeStream.format("parquet").option("path", path))
    return spark.read.schema(alerts.schema).parquet(path)


def stream_redemption_match(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    within_days: int = 7,
    batch_bytes: int = BATCH_BYTES,
    interval: str | None = None,
) -> DataFrame:
    """Join the booking and change streams to find deals redeemed within ``within_days`` of booking.

    Either side may arrive first, with unbounded delay. Each match is appended exactly once, even if
    its booking or change is delivered multiple times.
    """
    warehouse = Warehouse(spark, source, target)
    runner = StreamRunner(warehouse, "redemption_match", batch_bytes, interval)
    bookings, changes = run_concurrently(
        spark, runner.read, [DEAL.table, "deal_booking_changes"]
    )
    matches = match_table(warehouse)
    matcher = redemption_matcher(matches, f"{runner.path}/journal", within_days)
    runner.for_each_batch(redemption_events(bookings, changes), matcher)
    return matches.read().drop("batch")


def match_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of matches, partitioned by the id of the batch that completed each match."""
    path = f"{warehouse.path}/redemption_matches"
    schema = schema_of([*MATCH_COLUMNS, "batch"])
    return PartitionedTable(warehouse.spark, path, schema, partition="batch")


def redemption_events(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Union bookings and redemptions into one stream. Only redemptions have a ``change_id``."""
    booked = bookings.select("id", "business_id", col("created_at").alias("at"))
    redeemed = filter_redemptions(changes).select(
        "id", "change_id", col("changed_at").alias("at")
    )
    return union_all([booked.dropna(), redeemed.dropna()])


def redemption_matcher(
    matches: PartitionedTable, journal_path: str, within_days: int
) -> BatchHandler:
    """Build a handler that appends the matches completed by a batch of :func:`redemption_events`.

    Events are partitioned by week and by a hash bucket of their id. A batch reads only its own
    buckets for the weeks in the match window, regardless of how long the streams have run. A match
    is assigned to the batch in which the later of its two sides was first seen.
    """
    window_ms = within_days * DAY * MILLIS_PER_SECOND
    weeks = math.ceil(within_days * DAY / WEEK)
    offsets = [week * ID_BUCKETS for week in range(-weeks, weeks + 1)]
    bucket = pmod(xxhash64("id"), lit(ID_BUCKETS))
    partition_key = floor_div(col("at"), WEEK * MILLIS_PER_SECOND) * ID_BUCKETS + bucket
    schema = schema_of([*EVENT_COLUMNS, "place"])
    journal = Journal(
        matches.spark, journal_path, schema, "place", lambda df: df.distinct()
    )

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        partitions = journal.record(
            batch.distinct().withColumn("place", partition_key), batch_id
        )
        if not partitions:
            return
        candidates = journal.read(
            {key + offset for key in partitions for offset in offsets}
        )
        incoming_ids = candidates.filter(col("batch") == batch_id).select("id")
        events = (
            prefilter_by_keys(candidates, incoming_ids)
            .groupBy(*EVENT_COLUMNS)
            .agg(F.min("batch").alias("batch"))
        )
        matches.overwrite(_matches(events, window_ms).filter(col("batch") == batch_id))

    return match_batch


def _matches(events: DataFrame, window_ms: int) -> DataFrame:
    """Range join deduplicated bookings and redemptions on id and time bin.

    A matching redemption falls in the same bin as its booking or in the next one.
    """
    is_booking = col("change_id").isNull()
    time_bin = floor_div(col("at"), window_ms + 1)
    bookings = events.filter(is_booking).select(
        "id",
        time_bin.alias("slot"),
        "business_id",
        col("at").alias("created_at"),
        "batch",
    )
    redemptions = events.filter(~is_booking).select(
        "id",
        explode(array(time_bin, time_bin - 1)).alias("slot"),
        "change_id",
        col("at").alias("changed_at"),
        col("batch").alias("change_batch"),
    )
    delay_ms = col("changed_at") - col("created_at")
    return (
        split_join(bookings, redemptions, ["id", "slot"])
        .filter(delay_ms.between(0, window_ms))
        .withColumns({"delay_ms": delay_ms, "batch": greatest("batch", "change_batch")})
    )

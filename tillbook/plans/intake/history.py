"""SCD Type 2 history of deal bookings, with each version's validity range in the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from tillbook.model import DEAL
from tillbook.operators.changes import filter_valid_changes
from tillbook.operators.joins import salted_join, split_join, union_all
from tillbook.operators.timelines import running_extreme
from tillbook.session import scratch_folder, staged
from tillbook.sources.reader import Source
from tillbook.sources.schemas import DEAL_BOOKING_COLUMNS, schema_of
from tillbook.sources.slices import SliceTable

ID_BUCKETS = 16
# Maximum number of changes that a single task sorts for one frequently updated booking.
CHANGES_PER_BUCKET = 1 << 20

_STARTS = ("from_change_id", "from_ms", "op")
_ENDS = ("to_change_id", "to_ms", "ended_by")
_LOADED = "_LOADED"


def deal_booking_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain every version of each deal booking, with the changes that opened and closed it.

    The first run does a full load of the bookings and the change log. Later runs ingest only new
    changes, including late arrivals, and replace just the affected bookings' versions. Deletes are
    stored as tombstones, since one may close a late-arriving version, but are not returned.
    """
    tables = Source(spark, source)
    path = f"{target or scratch_folder(spark, 'history')}/deal_booking_history"
    schema = schema_of([*DEAL_BOOKING_COLUMNS, *_STARTS, *_ENDS, "bucket"])
    history = SliceTable(spark, path, schema, ["id", "bucket"], partition="bucket")
    change_log = filter_valid_changes(tables.table("deal_booking_changes")).distinct()
    change_log = change_log.withColumnsRenamed(
        {"change_id": "from_change_id", "changed_at": "from_ms"}
    )

    if history.folder.has(_LOADED):
        _ingest_changes(history, change_log)
    else:
        history.overwrite(
            _build_versions(tables.bookings(DEAL), change_log),
            clear=history.partitions(),
        )
        history.folder.touch(_LOADED)
    versions = (
        history.read().filter(~col("op").eqNullSafe("delete")).drop("op", "bucket")
    )
    return versions.withColumn("is_current", col("to_change_id").isNull())


def _ingest_changes(history: SliceTable, change_log: DataFrame) -> None:
    existing = history.read().drop(*_ENDS)
    is_change = col("from_change_id").isNotNull()
    ingested_ids = existing.select("from_change_id")
    with staged(
        split_join(change_log, ingested_ids, ingested_ids.columns, "left_anti")
    ) as new_changes:
        slices = _with_id_bucket(new_changes.select("id").distinct())
        with staged(
            split_join(existing, slices.select("id"), ["id"], "left_semi")
        ) as affected_versions:
            changes = union_all([affected_versions.filter(is_change), new_changes])
            written = history.replace_slices(
                _build_versions(affected_versions.filter(~is_change), changes), slices
            )
    history.compact_crowded(written)


def _build_versions(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Close each original booking with its first change, and each distinct change with the next."""
    change_id = col("from_change_id")
    version_end = struct(
        *(col(start_col).alias(end_col) for start_col, end_col in zip(_STARTS, _ENDS))
    )
    first_changes = changes.groupBy("id").agg(F.min(version_end).alias("end"))
    originals = salted_join(bookings, first_changes, ["id"], "left")

    # Find the next change with a running min over the reversed log, offsetting each change by one
    # step so that it does not match itself.
    version_ends = changes.select(
        "id", (-change_id).alias("step"), version_end.alias("end")
    )
    timeline = union_all([changes.withColumn("step", -change_id - 1), version_ends])
    with_ends = running_extreme(
        timeline, ["id"], "step", "end", F.min, CHANGES_PER_BUCKET, changes
    )
    return _with_id_bucket(
        union_all([originals, with_ends.filter(change_id.isNotNull())]).select(
            "*", "end.*"
        )
    )


def _with_id_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", pmod(xxhash64("id"), lit(ID_BUCKETS)))

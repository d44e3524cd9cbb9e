"""Apply the change data capture (CDC) log to deal bookings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, max_by, struct

from tillbook.functions.flags import is_completed
from tillbook.model import DEAL
from tillbook.operators.bookings import period_stamp
from tillbook.operators.joins import salted_join, union_all
from tillbook.operators.sizes import Sample
from tillbook.periods import Calendar

# Supported operations (case-sensitive). Any other value is ignored.
OPERATIONS = ("insert", "update", "delete")
SLICE_STAMP_KEYS = ("business_id", "stamp")


def is_valid_operation() -> Column:
    return col("op").isin(*OPERATIONS)


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(col("id").isNotNull() & is_valid_operation())


def filter_redemptions(changes: DataFrame) -> DataFrame:
    """Filter to deal redemptions: updates with status ``completed``."""
    return changes.filter(
        col("id").isNotNull() & (col("op") == "update") & is_completed()
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the valid change with the highest ``change_id`` for each booking.

    Changes are ordered by log position, not by timestamp or arrival order. Partial aggregation
    before the shuffle keeps a frequently updated booking from overloading a single task.
    """
    value_cols = [column for column in changes.columns if column != "id"]
    latest = max_by(struct(*value_cols), "change_id").alias("latest")
    return (
        filter_valid_changes(changes).groupBy("id").agg(latest).select("id", "latest.*")
    )


def get_superseded_rows(
    bookings: DataFrame, changes: DataFrame, sample: Sample | None = None
) -> DataFrame:
    """Return the booking rows to replace or delete: all rows whose id has a valid change."""
    return salted_join(bookings, _changed_ids(changes), ["id"], "left_semi", sample)


def get_unchanged_rows(
    bookings: DataFrame, changes: DataFrame, sample: Sample | None = None
) -> DataFrame:
    """Return the booking rows with no valid change, including those with duplicate or null ids."""
    return salted_join(bookings, _changed_ids(changes), ["id"], "left_anti", sample)


def get_upsert_rows(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the booking rows to upsert: one per id whose latest change is not a delete."""
    return (
        get_latest_changes(changes)
        .filter(col("op") != "delete")
        .select(*bookings.columns)
    )


def apply_changes(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the changes into the bookings. This operation is idempotent."""
    return get_unchanged_rows(bookings, changes).unionByName(
        get_upsert_rows(bookings, changes)
    )


def apply_slice_changes(
    period_bookings: DataFrame, slice_changes: DataFrame, calendar: Calendar
) -> DataFrame:
    """Apply changes to bookings with a period ``stamp``, returning only the affected slices.

    ``slice_changes`` has one row per slice and changed ``id`` that has ever belonged to it, with
    that id's latest ``change``. Rows are partitioned by slice, so a single shuffle covers selecting
    the slices, applying the changes and aggregating the result. Callers must exclude hot slices.
    """
    change = col("change")
    is_upsert = col("enters")
    value_cols = [
        name
        for name in period_bookings.columns
        if name not in (*SLICE_STAMP_KEYS, "created_at")
    ]
    belongs_to_slice = (
        (change["op"] != "delete")
        & change["business_id"].eqNullSafe(col("business_id"))
        & period_stamp(change["created_at"], DEAL, calendar).eqNullSafe(col("stamp"))
    )
    changes = slice_changes.select(
        *SLICE_STAMP_KEYS,
        *(change[name].alias(name) for name in value_cols),
        belongs_to_slice.alias("enters")
    )
    # ``enters`` is non-null only on change rows, so its count is the number of changes.
    is_retained = (col("of_booking") == 0) & (col("of_slice") > 0)
    return (
        union_all([period_bookings.drop("created_at"), changes])
        .repartition(*SLICE_STAMP_KEYS)
        .withColumn(
            "of_booking",
            count(is_upsert).over(Window.partitionBy(*SLICE_STAMP_KEYS, "id")),
        )
        .withColumn(
            "of_slice", count(is_upsert).over(Window.partitionBy(*SLICE_STAMP_KEYS))
        )
        .filter(is_upsert | is_retained)
        .select(*SLICE_STAMP_KEYS, *value_cols)
    )


def get_affected_versions(
    bookings: DataFrame, changes: DataFrame, sample: Sample | None = None
) -> DataFrame:
    """Return every version of each changed booking, to identify all slices it has belonged to.

    Intermediate versions are included because an earlier run over a shorter log may have stored one.
    """
    versions = (
        filter_valid_changes(changes)
        .filter(col("op") != "delete")
        .select(*bookings.columns)
    )
    return get_superseded_rows(bookings, changes, sample).unionByName(versions)


def _changed_ids(changes: DataFrame) -> DataFrame:
    return filter_valid_changes(changes).select("id").distinct()

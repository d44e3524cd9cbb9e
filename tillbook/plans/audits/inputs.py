"""Data quality audits for input rows that load without error but lack their intended effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, when

from tillbook.functions.times import MILLIS_PER_SECOND, in_spans
from tillbook.model import DEAL
from tillbook.operators.changes import is_valid_operation, filter_valid_changes
from tillbook.operators.joins import salted_join, union_all
from tillbook.periods import Span
from tillbook.sources.reader import Source
from tillbook.sources.schemas import TIME_COLUMNS

# The years 2000 through 2099, in epoch seconds.
PLAUSIBLE_TIME_SPAN = Span(946_684_800, 4_102_444_799)


def change_log_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count change log entries by their effect when merged into the bookings.

    A change is ignored as ``null_id`` or ``unknown_op``, or is ``superseded`` by a later one.
    A booking's latest change is classified by actual effect, not declared operation: ``updates``,
    ``inserts``, ``deletes`` or ``deletes_nothing``. ``deliveries`` includes duplicate entries;
    ``changes`` does not.
    """
    reader = Source(spark, source)
    changes = reader.table("deal_booking_changes").select("id", "change_id", "op")
    booking_state = (
        union_all([filter_valid_changes(changes), reader.bookings(DEAL).select("id")])
        .groupBy("id")
        .agg(
            F.max("change_id").alias("latest"), bool_or(isnull("op")).alias("is_stored")
        )
        .dropna(subset=["latest"])
    )
    is_delete = col("op") == "delete"
    is_stored = col("is_stored")
    effect = (
        when(col("id").isNull(), "null_id")
        .when(col("op").isNull() | ~is_valid_operation(), "unknown_op")
        .when(col("change_id") < col("latest"), "superseded")
        .when(is_delete & is_stored, "deletes")
        .when(is_delete, "deletes_nothing")
        .when(is_stored, "updates")
        .otherwise("inserts")
    )
    delivery_counts = changes.groupBy(*changes.columns).count()
    return (
        salted_join(delivery_counts, booking_state, ["id"], "left", sample_of=changes)
        .groupBy(effect.alias("effect"))
        .agg(count("*").alias("changes"), F.sum("count").alias("deliveries"))
    )


def time_unit_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count each timestamp column's values that fall outside 2000-2099 in its declared unit.

    Jobs never infer units, so a deal booking timestamped in seconds is reported in January 1970,
    and a deal whose expiry is in milliseconds never expires. ``problem`` is ``in_seconds`` or
    ``in_milliseconds`` if the value would be plausible in that unit, and otherwise ``implausible``.
    """
    reader = Source(spark, source)
    value = col("value")
    problem = (
        when(in_spans(value, [PLAUSIBLE_TIME_SPAN]), "in_seconds")
        .when(
            in_spans(value, [PLAUSIBLE_TIME_SPAN], MILLIS_PER_SECOND), "in_milliseconds"
        )
        .otherwise("implausible")
    )
    out_of_range = union_all(
        reader.table(table)
        .select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).alias("value"),
        )
        .filter(
            value.isNotNull()
            & ~in_spans(value, [PLAUSIBLE_TIME_SPAN], ticks_per_second)
        )
        for table, column, ticks_per_second in TIME_COLUMNS
    )
    return out_of_range.groupBy(
        "table_name", "column_name", problem.alias("problem")
    ).agg(
        count("*").alias("row_count"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )

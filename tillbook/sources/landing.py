"""The landing zone layout: copies of the source tables, with bookings partitioned by UTC day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from tillbook.functions import times
from tillbook.model import BOOKING_KINDS
from tillbook.periods import Calendar, Span
from tillbook.sources.files import Folder
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.tables import PartitionedTable

SLICE = "slice_name"
UNDATED = "undated"
BEYOND_DATES = "beyond_dates"
TICKS_PER_SECOND = {kind.table: kind.ticks_per_second for kind in BOOKING_KINDS}


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def landed_table(spark: SparkSession, folder: str, table: str) -> PartitionedTable:
    """Return a table in a landing folder. The folder can be used as the source of any job."""
    schema = StructType([*SCHEMAS[table], StructField(SLICE, StringType())])
    sort_columns = ["business_id" if table in TICKS_PER_SECOND else "id"]
    return PartitionedTable(
        spark, table_path(folder, table), schema, SLICE, sort_columns
    )


def slice_name(table: str) -> Column:
    """Return a row's partition value: ``all`` for dimensions, or the UTC date for bookings.

    Null booking timestamps map to ``undated``, and out-of-range ones to ``beyond_dates``.
    """
    if table not in TICKS_PER_SECOND:
        return lit("all")
    day = times.local_date(col("created_at"), TICKS_PER_SECOND[table])
    fallback = when(col("created_at").isNull(), UNDATED).otherwise(BEYOND_DATES)
    return coalesce(day.cast("string"), fallback)


def paths_for(
    spark: SparkSession, folder: str, table: str, spans: Sequence[Span] | None
) -> list[str]:
    """Return the paths to read for ``spans``, pruning partitions if the table was landed by day."""
    path = table_path(folder, table)
    partitions = [] if spans is None else Folder(spark, path).names(f"{SLICE}=*")
    matching = [
        name for name in partitions if _may_overlap(name.partition("=")[2], spans)
    ]
    return [f"{path}/{name}" for name in matching or partitions[:1]] or [path]


def _may_overlap(partition_value: str, spans: Sequence[Span]) -> bool:
    try:
        day = Calendar().period(date.fromisoformat(partition_value))
    except (ValueError, OverflowError):
        return partition_value != UNDATED
    return any(span.overlaps(day) for span in spans)

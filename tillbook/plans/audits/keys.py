"""Referential integrity and uniqueness audits. The source does not enforce key constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from tillbook.functions.flags import is_completed
from tillbook.model import BOOKING_KINDS, BookingKind
from tillbook.operators.joins import salted_join, union_all
from tillbook.sources.reader import Source
from tillbook.sources.schemas import DIMENSIONS, FOREIGN_KEYS


def dimension_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find dimension ids that drop or duplicate report rows, and count the rows referencing them.

    An id is ``missing`` if it has no dimension row, ``conflicting`` if its rows differ, and
    ``repeated`` if its rows are exact duplicates.
    """
    reader = Source(spark, source)
    dimension_counts = [
        reader.table(name)
        .groupBy(*reader.table(name).columns)
        .agg(count("*").alias("dimension_rows"))
        .select(lit(name).alias("table_name"), "id", "dimension_rows")
        for name in DIMENSIONS
    ]
    references = [
        reader.table(table).select(
            lit(dimension).alias("table_name"), col(column).alias("id")
        )
        for table, column, dimension in FOREIGN_KEYS
    ]
    row_count = col("dimension_rows")
    variants = col("variants")
    problem = (
        when(row_count == 0, "missing")
        .when(variants > 1, "conflicting")
        .otherwise("repeated")
    )
    return (
        union_all([*dimension_counts, *references])
        .dropna(subset=["id"])
        .groupBy("table_name", "id")
        .agg(
            coalesce(F.sum(row_count), lit(0)).alias("dimension_rows"),
            count(row_count).alias("variants"),
            count_if(row_count.isNull()).alias("referring_rows"),
        )
        .filter(row_count != 1)
        .select(
            "table_name",
            "id",
            problem.alias("problem"),
            row_count,
            variants,
            "referring_rows",
        )
    )


def repeated_booking_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate booking ids and reservation codes, which inflate ``booked``.

    ``variants`` is 1 for exact duplicates and higher when the rows conflict.
    """
    reader = Source(spark, source)
    return union_all(
        _find_duplicate_keys(reader.bookings(kind), kind) for kind in BOOKING_KINDS
    )


def _find_duplicate_keys(bookings: DataFrame, kind: BookingKind) -> DataFrame:
    # Duplicates are rare, so find them using only the key column before comparing full rows.
    duplicate_keys = (
        bookings.groupBy(kind.key).count().filter(col("count") > 1).select(kind.key)
    )
    key = col(kind.key).cast("string")
    row_count = col("count")
    return (
        salted_join(
            bookings.dropna(subset=[kind.key]), duplicate_keys, [kind.key], "left_semi"
        )
        .groupBy(*bookings.columns)
        .count()
        .groupBy(lit(kind.name).alias("kind"), key.alias("booking_key"))
        .agg(
            F.sum(row_count).alias("copies"),
            count("*").alias("variants"),
            count_distinct("business_id").alias("business_count"),
            F.sum(row_count * is_completed().cast("long")).alias("completed"),
        )
    )

"""Ingestion into the landing zone, a copy of the source that downstream jobs can read instead.

Bookings are partitioned by day, so a daily build scans one or two partitions, not the whole table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tillbook.functions.flags import any_null
from tillbook.model import DEAL
from tillbook.operators.changes import get_affected_versions, apply_changes
from tillbook.operators.joins import union_all
from tillbook.session import run_concurrently, scratch_folder
from tillbook.sources.landing import SLICE, landed_table, slice_name
from tillbook.sources.reader import Source
from tillbook.sources.schemas import DIMENSIONS, SCHEMAS, STAR_TABLES
from tillbook.sources.tables import PartitionedTable


def source_table_extract(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Copy the bookings and dimensions unchanged to the landing zone, and return a manifest.

    Nothing is written if any table has a missing or mistyped column. A rerun overwrites the
    previous copy. The manifest counts total rows and rows with nulls per slice, as read back.
    """
    tables = Source(spark, source)
    tables.check(*STAR_TABLES)
    target = target or scratch_folder(spark, "landing")

    def extract_table(name: str) -> DataFrame:
        target_table = landed_table(spark, target, name)
        _land(tables, name, target_table)
        table_name_col = lit(name).alias("table_name")
        counts = [
            count("*").alias("row_count"),
            count_if(any_null(*SCHEMAS[name].names)).alias("rows_with_null"),
        ]
        if name in DIMENSIONS:
            return target_table.read().agg(
                table_name_col, slice_name(name).alias(SLICE), *counts
            )
        return target_table.read().groupBy(table_name_col, SLICE).agg(*counts)

    return union_all(run_concurrently(spark, extract_table, STAR_TABLES))


def deal_booking_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the change log into the landed deal bookings, and return the merged table.

    Runs an initial load if the landing table is empty. Only the old and new day partitions of
    changed bookings are rewritten. The merge deletes all rows of a changed id before inserting the
    current one, so it is idempotent, even after a partial failure.
    """
    tables = Source(spark, source)
    changes = tables.table("deal_booking_changes")
    partition_col = slice_name(DEAL.table)
    target_table = landed_table(
        spark, target or scratch_folder(spark, "landing"), DEAL.table
    )
    target_table.recover()
    if not target_table.partitions():
        _land(tables, DEAL.table, target_table)

    existing = target_table.read()
    affected_partitions = (
        get_affected_versions(existing.drop(SLICE), changes)
        .select(partition_col)
        .distinct()
    )
    days = [name for (name,) in affected_partitions.collect()]
    merged = apply_changes(existing.filter(col(SLICE).isin(days)).drop(SLICE), changes)
    target_table.overwrite(merged.withColumn(SLICE, partition_col), clear=days)
    return target_table.read().drop(SLICE)


def _land(tables: Source, name: str, target_table: PartitionedTable) -> None:
    df = tables.table(name).withColumn(SLICE, slice_name(name))
    target_table.overwrite(df, clear=target_table.partitions())

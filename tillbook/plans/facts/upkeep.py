"""Fact table maintenance: file compaction and data repair."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tillbook.errors import SchemaMismatchError, TableNotFoundError
from tillbook.model import DEAL, MONTHLY_DEAL, get_report
from tillbook.operators.changes import apply_changes
from tillbook.operators.facts import find_discrepancies
from tillbook.operators.joins import split_join
from tillbook.periods import distinct_period_stamps
from tillbook.session import staged, store
from tillbook.sources.progress import Progress
from tillbook.sources.slices import FILE_BYTES
from tillbook.warehouse import SLICE_KEYS, FactTable, Warehouse


def compact_facts(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    report: str,
    file_bytes: int = FILE_BYTES,
    first_day: date | None = None,
    last_day: date | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Compact a fact table's replaced slices into fewer files, without changing any fact.

    Already compacted periods are skipped, and merchant refreshes can run concurrently.
    Returns one row per period with facts: the totals as read back, the ``stored_rows`` across all
    its files, and its number of non-empty files before and after.
    """
    if file_bytes < 1:
        raise ValueError("the file size must be positive")
    table = _require_existing_table(
        Warehouse(spark, source, target, zone).facts(get_report(report))
    )
    periods = list(
        filter(table.calendar.span(first_day, last_day).covers, table.partitions())
    )

    def get_storage_stats(file_count_col: str) -> DataFrame:
        aggs = count("*").alias("stored_rows"), count_distinct("file").alias(
            file_count_col
        )
        return table.stored_rows(periods).groupBy("created_at").agg(*aggs)

    stats_before = store(get_storage_stats("files_before").drop("stored_rows"))
    table.compact(periods, file_bytes)
    sums = (F.sum(metric).alias(metric) for metric in DEAL.metrics)
    counts = count("*").alias("row_count"), count_distinct("business_id").alias(
        "business_count"
    )
    totals = table.read(periods).groupBy("created_at").agg(*counts, *sums)
    summary = totals.join(stats_before, "created_at", "left").join(
        get_storage_stats("files_after"), "created_at"
    )
    return summary.select(*totals.columns, "stored_rows", "files_before", "files_after")


def repair_monthly_facts(
    spark: SparkSession, source: str, target: str, *, zone: str = "UTC"
) -> DataFrame:
    """Reconcile an existing monthly deal fact table with the updated bookings, and repair it.

    The table may have been populated in any way, as long as it is partitioned by month. Its
    ``missing``, ``orphan``, ``wrong`` and ``doubled`` facts are stored in ``monthly_deal_findings``
    and returned. Findings are persisted before the affected (merchant, month) slices are replaced.
    An interrupted repair keeps its findings and resumes on the next call.
    """
    warehouse = Warehouse(spark, source, target, zone)
    tables = warehouse.source
    fact_table = _require_existing_table(warehouse.facts(MONTHLY_DEAL))
    progress = Progress(spark, f"{warehouse.path}/_progress/repair")
    progress.start_over_if_finished()
    path = f"{warehouse.path}/monthly_deal_findings/run={progress.run}"
    bookings = apply_changes(
        tables.bookings(DEAL), tables.table("deal_booking_changes")
    )
    with staged(fact_table.facts_of(bookings)) as expected_facts:
        discrepancies = find_discrepancies(fact_table.read(), expected_facts, DEAL)
        progress.once(
            "findings", partial(discrepancies.write.parquet, path, mode="overwrite")
        )
        findings = spark.read.schema(discrepancies.schema).parquet(path)
        slices = findings.select(*SLICE_KEYS).distinct()
        fact_table.replace_slices(
            split_join(expected_facts, slices, SLICE_KEYS, "left_semi"), slices
        )
        fact_table.mark_built(distinct_period_stamps(expected_facts))
    progress.finish()
    return findings


def _require_existing_table(table: FactTable) -> FactTable:
    if not table.folder.has():
        raise TableNotFoundError(table.folder.path)
    with table.folder.locked():
        table.recover()
    for name in table.folder.names("[!_.]*"):
        if not name.removeprefix("created_at=").lstrip("-").isdecimal():
            raise SchemaMismatchError(
                f"{table.folder.path}: {name} is not the folder of a period"
            )
    return table

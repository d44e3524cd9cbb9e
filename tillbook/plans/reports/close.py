"""Nightly close: build all fact tables and reports in one restartable job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, count_distinct, lit

from tillbook.model import DEFAULT_DAY, REPORTS, Report
from tillbook.operators.joins import union_all
from tillbook.session import run_concurrently
from tillbook.sources.progress import Progress
from tillbook.sources.schemas import STAR_TABLES
from tillbook.warehouse import Warehouse


def nightly_close(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    day: date = DEFAULT_DAY,
    zone: str = "UTC",
    reopen: bool = False,
    whole_last_second: bool = False,
) -> DataFrame:
    """Write the four fact tables and four reports for a day and its month; return a manifest.

    All source schemas are validated before anything is written. The four pairs run concurrently,
    and each report starts when its facts are complete. Completed outputs are recorded and skipped
    on a rerun. ``reopen`` reprocesses a day that was already closed, for instance to pick up
    late-arriving bookings. The manifest has one row per output, aggregated from the stored data.
    Periods in which slices were replaced since the last close are also compacted.
    """
    warehouse = Warehouse(spark, source, target, zone, whole_last_second)
    warehouse.source.check(*STAR_TABLES)
    progress = Progress(spark, f"{warehouse.path}/_progress/close-{day}")
    if reopen:
        progress.start_over_if_finished()

    def write_outputs(report: Report) -> DataFrame:
        facts = warehouse.facts(report)
        entries = warehouse.entries(report)
        period_end = facts.calendar.period(day).last
        if report.gated:
            progress.once(
                f"{report.name}_history", lambda: warehouse.store_history(report, day)
            )
        progress.once(f"{report.name}_facts", lambda: facts.refresh(day))
        progress.once(
            f"{report.name}_compaction", lambda: facts.compact(facts.update_counts())
        )
        progress.once(
            f"{report.name}_report",
            lambda: entries.overwrite(
                warehouse.read_report(report, day), clear=[period_end]
            ),
        )
        return _manifest_row(
            f"{report.name}_facts", period_end, facts.read([period_end])
        ).union(
            _manifest_row(
                f"{report.name}_report",
                period_end,
                _entry_totals(entries.read([period_end])),
            )
        )

    manifest = union_all(run_concurrently(spark, write_outputs, REPORTS))
    progress.finish()
    return manifest


def _entry_totals(entries: DataFrame) -> DataFrame:
    zero = lit(0).cast("long")
    return entries.withColumns(
        {
            metric: aggregate(
                f"places.{metric}", zero, lambda total, count: total + count
            )
            for metric in ("booked", "used")
        }
    )


def _manifest_row(output_name: str, period_end: int, df: DataFrame) -> DataFrame:
    return df.agg(
        lit(output_name).alias("output_name"),
        lit(period_end).cast("long").alias("created_at"),
        F.count("*").alias("row_count"),
        count_distinct("business_id").alias("business_count"),
        coalesce(F.sum("booked"), lit(0)).alias("booked"),
        coalesce(F.sum("used"), lit(0)).alias("used"),
    )

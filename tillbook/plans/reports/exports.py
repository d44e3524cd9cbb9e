"""Export reports and facts as files for downstream systems."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.model import (
    DEAL,
    DEFAULT_DAY,
    MONTHLY_DEAL,
    NAME_COLUMNS,
    REPORTS,
    Report,
)
from tillbook.operators.dimensions import join_dimension_names
from tillbook.operators.joins import union_all
from tillbook.operators.ranking import number_rows
from tillbook.operators.reports import merchant_documents
from tillbook.session import run_concurrently
from tillbook.sources.schemas import STAR_TABLES
from tillbook.sources.tables import PartitionedTable
from tillbook.warehouse import Warehouse

LISTING_ORDER = (
    "business_id",
    "place_id",
    "deal_id",
    "created_at",
    "province_id",
    *NAME_COLUMNS,
)


def report_json_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    day: date = DEFAULT_DAY,
    zone: str = "UTC",
    whole_last_second: bool = False,
) -> DataFrame:
    """Write every merchant's four reports as JSON documents, then read them back and return them.

    Each report and period is written to the partition ``json/<report>/created_at=<period_end>``,
    which a rerun overwrites. Each line holds one ``business_id``, its entry and place counts, and
    its response ``body``: an array of entries sorted by offer id. Null names are written as null.
    """
    warehouse = Warehouse(spark, source, target, zone, whole_last_second)
    warehouse.source.check(*STAR_TABLES)

    def export_report(report: Report) -> DataFrame:
        documents = merchant_documents(warehouse.answer(report, day), report.kind)
        period_end = warehouse.calendar(report).period(day).last
        path = f"{warehouse.path}/json/{report.name}"
        open_table = partial(PartitionedTable, spark, path, file_format="json")
        open_table(documents.schema).overwrite(documents, clear=[period_end])
        # Declare ``body`` as a string in the read schema to get the raw JSON text.
        stored = open_table(documents.withColumn("body", lit("")).schema).read(
            [period_end]
        )
        return stored.select(lit(report.name).alias("report"), "*")

    return union_all(run_concurrently(spark, export_report, REPORTS))


def named_fact_export(
    spark: SparkSession, source: str, target: str | None = None, *, zone: str = "UTC"
) -> DataFrame:
    """Export all monthly deal facts with dimension names, numbered by business, place and deal.

    The output is written to ``named_monthly_deal_facts`` as Parquet. Reading the files in filename
    order yields the rows in sorted order.
    """
    warehouse = Warehouse(spark, source, target, zone)
    facts = warehouse.all_facts(MONTHLY_DEAL).read()
    enriched_facts = join_dimension_names(
        facts, warehouse.source.dimensions(DEAL), DEAL
    )
    numbered_facts = number_rows(enriched_facts, LISTING_ORDER, "line_number")
    path = f"{warehouse.path}/named_monthly_deal_facts"
    numbered_facts.write.parquet(path, mode="overwrite")
    return spark.read.schema(numbered_facts.schema).parquet(path)

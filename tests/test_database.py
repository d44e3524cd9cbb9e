"""JDBC tests against an in-memory database embedded in the test session's process."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

from tests import golden_data as gold
from tests.golden_data import NOON
from tests.support import assert_matches_sql, make_df, sort_rows, physical_plan, rows
from tillbook.model import DEAL, DEFAULT_DAY
from tillbook.periods import Calendar, Span
from tillbook.plans import facts, intake, reports
from tillbook.sources.database import TABLE_SETTING, Database, embedded_url
from tillbook.sources.reader import Source
from tillbook.sources.schemas import SCHEMAS, TEXT_COLUMNS, schema_of

COLUMNS = "business_id created_at"
SCHEMA = schema_of(COLUMNS.split())


@pytest.fixture
def database(spark):
    return Database(spark, embedded_url(spark), rows_per_task=25)


def load(database, table_name, df):
    column_defs = [
        f"{name} {'CLOB' if name in TEXT_COLUMNS else 'BIGINT'}" for name in df.columns
    ]
    database.execute(f"CREATE TABLE {table_name} ({', '.join(column_defs)})")
    df.write.jdbc(database.url, table_name, mode="append")


def test_jobs_read_from_jdbc_source(spark, database, golden, configure):
    configure({f"{TABLE_SETTING}places": "outlets"})
    for name, data in gold.TABLES.items():
        load(
            database,
            "outlets" if name == "places" else name,
            make_df(spark, name, data),
        )

    assert_matches_sql(
        reports.daily_deal_report(spark, database.url), golden, "daily_deal_report"
    )
    manifest = intake.source_table_extract(spark, database.url)
    assert_matches_sql(manifest, golden, "source_table_extract")

    single_day_df = Source(spark, database.url).bookings(
        DEAL, [Calendar().period(DEFAULT_DAY)]
    )
    assert single_day_df.columns == SCHEMAS[DEAL.table].names
    assert f"*GreaterThanOrEqual(CREATED_AT,{gold.DAY_FROM * 1000})" in physical_plan(
        single_day_df
    )


def test_partitioned_reads_are_balanced_and_complete(spark, database):
    data = [(None, None), (0, 0), (1, -5), *((n, NOON + 3600 * n) for n in range(97))]
    load(database, "bookings", make_df(spark, COLUMNS, data))

    def get_partition_sizes(ranges, condition="true"):
        df = database.read("bookings", SCHEMA, ranges)
        assert rows(df) == sort_rows(data)
        return rows(df.filter(condition).groupBy(spark_partition_id()).count(), "count")

    for ranges in (
        database.ranges_by_width("bookings", "business_id"),
        database.ranges_by_time("bookings", 1),
    ):
        sizes = get_partition_sizes(ranges)
        assert len(sizes) == 4 and max(sizes) <= (30,)
    recent_span = Span(NOON + 3600 * 47, NOON + 3600 * 96)
    ranges = database.ranges_by_time("bookings", 1, recent_span)
    assert get_partition_sizes(ranges, f"created_at >= {recent_span.first}") == [
        (25,),
        (25,),
    ]


def test_publish_overwrites_period_atomically(spark, database):
    def read_fact_rows():
        return rows(spark.read.jdbc(database.url, "facts"))

    period = {"created_at": 100}
    database.execute(
        "CREATE TABLE facts (business_id BIGINT CHECK (business_id <> 13), created_at BIGINT)"
    )
    database.publish(make_df(spark, COLUMNS, [(1, 100), (2**40, 200)]), "facts")

    with pytest.raises(Py4JJavaError, match="constraint"):
        database.publish(
            make_df(spark, COLUMNS, [(12, 100), (13, 100)]), "facts", period
        )
    assert read_fact_rows() == [(1, 100), (2**40, 200)]

    duplicates_df = make_df(spark, COLUMNS, [(12, 100), (12, 100)])
    database.publish(duplicates_df, "facts", period)
    assert read_fact_rows() == [(12, 100), (2**40, 200)]

    database.publish(make_df(spark, COLUMNS, []), "facts", period)
    assert read_fact_rows() == [(2**40, 200)]
    tables = rows(database.distinct("sys.systables", "tablename"))
    assert [name for (name,) in tables if name.startswith("FACTS")] == ["FACTS"]


def test_rejects_sql_injection_in_table_name(database):
    with pytest.raises(ValueError, match="plain SQL name"):
        database.create_fact_table("facts; SELECT 1", ["business_id"])

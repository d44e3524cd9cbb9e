"""Test helpers for writing small source datasets and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import statements
from tillbook.model import get_report
from tillbook.sources.schemas import SCHEMAS, schema_of
from tillbook.warehouse import Warehouse

Tables = Mapping[str, Sequence[tuple]]


def shared_tables_path(scale_factor: str) -> str:
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(data_dir, scale_factor)


def make_arrow_table(schema: StructType, data: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in data]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, table_or_columns: str, data: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with a source table's schema or the given space-separated columns."""
    schema = SCHEMAS.get(table_or_columns) or schema_of(table_or_columns.split())
    return spark.createDataFrame(make_arrow_table(schema, data), schema)


def write_source(source_dir: Path, tables: Tables) -> str:
    """Write the source tables to a directory as Parquet. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        if not (source_dir / f"{name}.parquet").is_dir():
            pq.write_table(
                make_arrow_table(schema, tables.get(name, [])),
                source_dir / f"{name}.parquet",
            )
    return str(source_dir)


def append_source_file(
    source_dir: Path, table_name: str, data: Iterable[tuple]
) -> None:
    """Atomically add a Parquet file to a source table stored as a directory."""
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], data), table_dir / f".{filename}"
    )
    (table_dir / f".{filename}").rename(table_dir / filename)


def list_data_files(directory: Path) -> set[Path]:
    """Return the data files under a directory. Names are unique, so a rewrite changes the set."""
    return set(directory.rglob("part-*"))


def read_stored_facts(
    spark: SparkSession, target: Path, report: str = "daily_deal"
) -> DataFrame:
    """Read the current state of a fact table, with slice replacements applied."""
    return Warehouse(spark, "unused", str(target)).facts(get_report(report)).read()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(data: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [(v is not None, repr(v) if isinstance(v, list) else v) for v in row]

    return sorted(data, key=sort_key)


def sql(source: str, statement: str) -> pa.Table:
    """Run SQL on a source directory in DuckDB, expanding ``${name}`` to library statements."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statements.expand(statement)).to_arrow_table()


def assert_matches_sql(df: DataFrame, source: str, statement_name: str) -> None:
    """Assert that ``df`` matches the named library SQL statement in columns, types and rows."""
    actual = df.toArrow()
    expected = sql(source, statements.load(statement_name))
    assert actual.column_names == expected.column_names
    for actual_item, expected_item in zip(actual.schema, expected.schema):
        assert actual_item.type == expected_item.type or pa.types.is_list(
            actual_item.type
        ), actual_item.name
    assert actual.num_rows == expected.num_rows
    for actual_item, expected_item in zip(rows(actual), rows(expected)):
        assert actual_item == expected_item or all(
            map(_is_close, actual_item, expected_item)
        ), (actual_item, expected_item)


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12)
    return one == other


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

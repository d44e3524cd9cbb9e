"""Helpers for small test corpora. All texts, names, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.support import make_arrow_table

TEXT_SCHEMA = "doc_id long, text string"
# Names that the operators use for internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "node",
    "size",
    "count",
    "id",
    "range",
    "item",
    "spans",
    "odd.name",
)


def table(
    spark: SparkSession, values: Iterable[tuple], ddl: str = TEXT_SCHEMA
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(make_arrow_table(schema, values), schema).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that may collide with an operator's internal ones, each set to its own name."""
    return df.selectExpr(
        "*", *(f"'{n}' AS `{n}`" for n in CONFLICTING_COLUMNS if n not in df.columns)
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def random_words(count: int, seed: int) -> list[str]:
    """Generate random seven-letter words. Duplicates are possible but rare."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(count)
    ]


def random_text(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def reachable_nodes(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def run_reference_sql(source_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()

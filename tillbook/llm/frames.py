"""Helpers for reading corpus tables, materializing results and passing input columns through."""

from collections.abc import Callable, Iterator, Mapping
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.operators.joins import JoinType
from tillbook.operators.sizes import planned_bytes
from tillbook.session import store

Model = TypeVar("Model")

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Parquet files in this size range benefit from parallelism but usually have a single row group.
UNSPLITTABLE_BYTES = range(256 << 10, 128 << 20)
TEXTS_PER_BATCH = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``. Repartition a single small file across cores by its first column."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if planned_bytes(df) in UNSPLITTABLE_BYTES and len(df.inputFiles()) == 1:
        return df.repartition(spark.sparkContext.defaultParallelism, df[0])
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch directory and let Spark delete its upstream shuffle files.

    Otherwise each step's copy of the corpus would stay on the executors' disks until a later
    garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return store(df)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def join_wide_to_narrow(
    wide_df: DataFrame, narrow_df: DataFrame, key: str, how: JoinType = "inner"
) -> DataFrame:
    """Join wide rows (texts or long arrays) to a narrow table with a unique join key.

    The narrow side grows with the corpus, so it is never broadcast, and small test runs use the
    same plan as large ones. A shuffle hash join built on the narrow side avoids sorting the texts.
    """
    return wide_df.join(narrow_df.hint("shuffle_hash"), key, how)


def text_or_empty(column: Column | str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(column, lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a document key that tolerates null or duplicate ids. Only duplicate rows share one."""
    return struct(
        F.col(id_column).alias("id"), xxhash64(text_column).alias("text_hash")
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Unpack the :func:`pack_row` struct and add ``results``, replacing same-named columns."""
    inputs = {name: F.col("row")[name] for name in df.schema["row"].dataType.names}
    outputs = {
        name.lower(): col.alias(name)
        for name, col in [*inputs.items(), *results.items()]
    }
    return df.select(*outputs.values())


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass of arrays and return a function that rebuilds it on executors.

    Only its fields are sent, since executors may be unable to import its class by name.
    """
    model_class, fields = type(model), spark.sparkContext.broadcast(vars(model))
    return lambda: model_class(**fields.value)


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices small enough to convert to Python objects."""
    for batch in batches:
        for offset in range(0, len(batch), TEXTS_PER_BATCH):
            yield batch.slice(offset, TEXTS_PER_BATCH)


def map_texts(
    df: DataFrame, func: Callable[[bytes], tuple], result_ddl: str
) -> DataFrame:
    """Replace ``text`` with the ``result_ddl`` columns that ``func`` computes from its UTF-8 bytes.

    Null text is treated as empty.
    """
    passthrough = df.drop("text").schema
    result_schema = StructType.fromDDL(result_ddl)
    schema = StructType([*passthrough, *result_schema])
    types = to_arrow_schema(result_schema).types

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            *other_columns, texts = batch.columns
            result_columns = map(pa.array, zip(*map(func, texts.to_pylist())), types)
            yield pa.record_batch([*other_columns, *result_columns], names=schema.names)

    return df.select(
        *passthrough.names, text_or_empty("text").cast("binary")
    ).mapInArrow(map_batches, schema)

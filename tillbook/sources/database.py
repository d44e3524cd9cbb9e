"""Parallel reads and atomic writes for a relational database over JDBC."""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillbook.errors import DatabaseUnavailableError, TableNotFoundError
from tillbook.functions.times import HOUR
from tillbook.periods import Span
from tillbook.session import is_single_process

URL_SETTING = "spark.tillbook.database.url"
# Config key prefix: append a source table's name to override its name in the database.
TABLE_SETTING = "spark.tillbook.database.table."
CHECK_TIMEOUT_SECONDS = 10


def embedded_url(spark: SparkSession) -> str:
    """Return the URL of a new in-memory Derby test database, visible only to this process."""
    if not is_single_process(spark.sparkContext.master):
        raise DatabaseUnavailableError(
            f"set {URL_SETTING}: executors cannot see an embedded database"
        )
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", null_stream_method
    )
    return f"jdbc:derby:memory:tillbook_{uuid.uuid4().hex};create=true"


def connect(spark: SparkSession, url: str | None = None) -> "Database":
    """Check and return the database at ``url``, else the session's, else an embedded one."""
    database = Database(
        spark, url or spark.conf.get(URL_SETTING, None) or embedded_url(spark)
    )
    database.check_connection()
    return database


class Database:
    """A database identified by a JDBC URL. Its driver JAR must be on Spark's classpath.

    Rows move only between executors and the database. Table and column names are used unquoted.

    Args:
        max_connections: The maximum number of tasks connected to the database at once.
        rows_per_task: The target number of rows per read task, each of which opens a connection.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        max_connections: int = 32,
        rows_per_task: int = 250_000,
    ):
        self.spark = spark
        self.url = url
        self.connections = max_connections
        self.rows_per_task = rows_per_task

    def check_connection(self) -> None:
        """Fail fast if the database is unreachable, redacting the URL as it may hold a password."""
        try:
            with self._transaction() as connection:
                is_valid = connection.isValid(CHECK_TIMEOUT_SECONDS)
        except Py4JJavaError as error:
            reason = str(error.java_exception.getMessage()).replace(
                self.url, "the given URL"
            )
            raise DatabaseUnavailableError(
                f"cannot connect to the database: {reason}"
            ) from None
        if not is_valid:
            raise DatabaseUnavailableError("the database does not answer")

    def execute(self, *statements: str) -> None:
        """Run SQL statements in one transaction."""
        with self._transaction() as connection:
            statement = connection.createStatement()
            for sql in statements:
                statement.execute(sql)

    def schema(self, table: str) -> StructType:
        return self.spark.read.jdbc(self.url, _identifier(table)).schema

    def read(self, table: str, schema: StructType, predicates: list[str]) -> DataFrame:
        """Read a table with a declared schema, using one partition per predicate."""
        schema_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in schema
        )
        options = {"customSchema": schema_ddl, "fetchsize": "10000"}
        df = self.spark.read.jdbc(
            self.url, _identifier(table), predicates=predicates, properties=options
        )
        return df.select(*(col(name).alias(name) for name in schema.names))

    def read_facts(
        self, table: str, schema: StructType, filters: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Read a fact table, optionally restricted to the column values in ``filters``."""
        if not self.has_table(table):
            raise TableNotFoundError(table)
        return self.read(
            table, schema, self.ranges_by_width(table, "place_id", filters)
        )

    def ranges_by_width(
        self, table: str, column: str, filters: Mapping[str, int] | None = None
    ) -> list[str]:
        """Build partition predicates for equal-width id ranges, applying any ``filters``."""
        table, column = _identifier(table), _identifier(column)
        stats = f"MIN({column}) AS lo, MAX({column}) AS hi, COUNT({column}) AS n"
        predicate = _equality_predicate(filters or {})
        low, high, num_rows = self._query(
            f"SELECT {stats} FROM {table} WHERE {predicate}"
        ).first()
        num_tasks = self._tasks_for(num_rows)
        boundaries = {
            low + (high - low + 1) * i // num_tasks for i in range(1, num_tasks)
        }
        return [
            f"({clause}) AND {predicate}"
            for clause in _ranges(column, sorted(boundaries))
        ]

    def ranges_by_time(
        self, table: str, ticks_per_second: int, span: Span = Span()
    ) -> list[str]:
        """Build ``created_at`` partition predicates that balance the rows within ``span``.

        Boundaries come from row counts per 15-minute bucket, computed in the database. Equal-width
        ranges would be skewed: a few outliers in 1970 would put all other rows in the last range.
        """
        bucket_width = HOUR // 4 * ticks_per_second
        conditions = ["created_at IS NOT NULL"]
        if span.first is not None:
            conditions.append(f"created_at >= {span.first * ticks_per_second}")
        if span.last is not None:
            conditions.append(f"created_at < {(span.last + 1) * ticks_per_second}")
        subquery = (
            f"SELECT created_at - MOD(created_at, {bucket_width}) AS lo"
            f" FROM {_identifier(table)} WHERE {' AND '.join(conditions)}"
        )
        counts = self._query(
            f"SELECT lo, COUNT(*) AS n FROM ({subquery}) s GROUP BY lo"
        ).collect()
        total_rows = sum(num_rows for _, num_rows in counts)
        rows_per_partition = total_rows / self._tasks_for(total_rows)
        boundaries, cumulative_rows = [], 0
        for bucket_start, num_rows in sorted(counts):
            if cumulative_rows >= rows_per_partition * (len(boundaries) + 1):
                boundaries.append(int(bucket_start))
            cumulative_rows += num_rows
        return _ranges("created_at", boundaries)

    def distinct(self, table: str, column: str) -> DataFrame:
        """Return a column's distinct values, pushing the query down to the database."""
        return self._query(
            f"SELECT DISTINCT {_identifier(column)} FROM {_identifier(table)}"
        )

    def has_table(self, table: str) -> bool:
        try:
            self.execute(f"SELECT 1 FROM {_identifier(table)} WHERE 1 = 0")
        except Py4JJavaError as error:
            # Standard SQLSTATE class 42 covers references to undefined objects.
            if str(error.java_exception.getSQLState()).startswith("42"):
                return False
            raise
        return True

    def create_fact_table(self, table: str, columns: Sequence[str]) -> None:
        """Create a table of ``BIGINT NOT NULL`` columns if it does not exist."""
        if not self.has_table(table):
            fields = ", ".join(
                f"{_identifier(column)} BIGINT NOT NULL" for column in columns
            )
            self.execute(f"CREATE TABLE {table} ({fields})")

    def publish(
        self, facts: DataFrame, table: str, replace: Mapping[str, int] | None = None
    ) -> None:
        """Append facts, first deleting the rows that match the column values in ``replace``.

        Executors load a staging table in parallel, and one transaction then moves its rows into
        ``table``, so readers see the change atomically. Facts are unique, so ``DISTINCT`` safely
        removes duplicates from task retries. An empty ``replace`` matches all rows.
        """
        staging = f"{_identifier(table)}_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(facts.columns)
        deletes = (
            []
            if replace is None
            else [f"DELETE FROM {table} WHERE {_equality_predicate(replace)}"]
        )
        insert_sql = (
            f"INSERT INTO {table} ({columns}) SELECT DISTINCT {columns} FROM {staging}"
        )
        self.create_fact_table(staging, facts.columns)
        try:
            options = {"numPartitions": str(self.connections), "batchsize": "10000"}
            facts.write.jdbc(self.url, staging, mode="append", properties=options)
            self.execute(*deletes, insert_sql)
        finally:
            self.execute(f"DROP TABLE {staging}")

    def _tasks_for(self, num_rows: int) -> int:
        return min(max(math.ceil(num_rows / self.rows_per_task), 1), self.connections)

    def _query(self, sql: str) -> DataFrame:
        return self.spark.read.format("jdbc").options(url=self.url, query=sql).load()

    @contextmanager
    def _transaction(self) -> Iterator:
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(self.url)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _identifier(name: str) -> str:
    if not all(part.isidentifier() for part in name.split(".")):
        raise ValueError(f"{name!r} is not a plain SQL name")
    return name


def _equality_predicate(filters: Mapping[str, int]) -> str:
    conditions = [
        f"{_identifier(column)} = {int(value)}" for column, value in filters.items()
    ]
    return " AND ".join(conditions) or "1 = 1"


def _ranges(column: str, bounds: Sequence[int]) -> list[str]:
    """Build non-overlapping range predicates that cover every row, including nulls."""
    if not bounds:
        return ["1 = 1"]
    inner = [
        f"{column} >= {low} AND {column} < {high}"
        for low, high in zip(bounds, bounds[1:])
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner,
        f"{column} >= {bounds[-1]}",
    ]

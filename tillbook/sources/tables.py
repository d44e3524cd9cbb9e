"""Partitioned file-based tables that are updated by overwriting whole partitions."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StringType, StructType

from tillbook.operators.sizes import fits_one_task
from tillbook.sources.files import Folder
from tillbook.tasks import in_small_tasks, read_in_small_tasks

logger = logging.getLogger(__name__)

Partition = int | str

SMALL_WRITE_TASKS = 8

# The JSON writer omits null fields by default.
KEEP_NULLS = {"ignoreNullFields": "false"}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    order: Sequence[str],
    period_col: str,
    file_format: str = "parquet",
    spread: bool = True,
) -> list[Partition]:
    """Overwrite the partitions present in ``df`` and return the ``period_col`` values written.

    Uses Spark's dynamic partition overwrite: tasks write to a hidden staging directory, and the
    completed partitions are renamed into place only after every task has succeeded. A failed write
    therefore leaves no partial partition, and ``df`` may read from the partitions it overwrites.
    If ``spread`` is false, ``df`` is written without repartitioning.
    """
    observation = Observation()
    (
        in_small_tasks(_repartition_for_write(df, partition_by) if spread else df)
        .observe(observation, collect_set(period_col).alias("periods"))
        .sortWithinPartitions(*partition_by, *order)
        .write.partitionBy(*partition_by)
        .options(partitionOverwriteMode="dynamic", **KEEP_NULLS)
        .save(path, file_format, mode="overwrite")
    )
    return sorted(observation.get["periods"])


def _repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition so that small partitions get one file and large ones are split across tasks.

    Rebalancing would coalesce a small write into a single task that opens its output files
    sequentially. Small writes use a fixed number of tasks instead, to open the files in parallel.
    """
    if fits_one_task(df):
        return df.repartition(SMALL_WRITE_TASKS, *partition_by)
    return df.hint("rebalance", *partition_by)


class PartitionedTable:
    """A file-based table with one directory per value of ``partition``, a time period column.

    Every write overwrites whole partitions; see :func:`overwrite_partitions`. There is no locking,
    so a table with concurrent writers must be a :class:`~tillbook.sources.slices.SliceTable`.

    Args:
        order: Sort columns within each file. Enables row group skipping when filtering by business.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: str = "created_at",
        order: Sequence[str] = ("business_id",),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.schema = schema
        self.partition = partition
        self.order = order
        self.file_format = file_format
        self.folder = Folder(spark, path)

    def partitions(self) -> list[Partition]:
        """List the partitions that have a directory, including those that were cleared."""
        return sorted(map(self._value, self.folder.names(self._pattern(None))))

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or the given partitions without listing the others.

        A missing table or partition is treated as empty.
        """
        paths = [self.folder.path] if self.folder.has() else []
        if paths and partitions is not None:
            partition_dirs = self.folder.names(self._pattern(partitions))
            paths = [f"{self.folder.path}/{name}" for name in partition_dirs]
        if not paths:
            return empty_dataframe(self.spark, self.schema)

        def read_files(session: SparkSession) -> DataFrame:
            reader = session.read.schema(self.schema).option(
                "basePath", self.folder.path
            )
            return reader.load(paths, self.file_format)

        return read_in_small_tasks(self.spark, read_files).select(*self.schema.names)

    def overwrite(
        self, df: DataFrame, clear: Collection[Partition] = (), spread: bool = True
    ) -> list[Partition]:
        """Overwrite the partitions present in ``df`` and return their values.

        Partitions listed in ``clear`` are also overwritten: those with no rows in ``df`` are emptied.
        """
        self.recover()
        df = df.select(*self.schema.names)
        path, key = self.folder.path, self.partition
        written = overwrite_partitions(
            df, path, [key], self.order, key, self.file_format, spread
        )
        emptied = list(
            filter(self.folder.has, map(self._name, set(clear) - set(written)))
        )
        for name in emptied:
            empty_df = empty_dataframe(self.spark, self.schema).drop(self.partition)
            empty_df.write.save(
                f"{self.folder.path}/{name}", self.file_format, mode="overwrite"
            )
        logger.info(
            "%s: %d partition(s) written, %d emptied",
            self.folder.path,
            len(written),
            len(emptied),
        )
        return written

    def recover(self) -> None:
        """Restore partitions left missing by an application crash during commit.

        Spark replaces a partition in two steps: it deletes the old directory, then renames the new
        one. After a crash between the two, the complete new partition is still in staging.
        """
        for staged_dir, target_dir in self._interrupted_swaps():
            if not self.folder.has(target_dir):
                self.folder.move(staged_dir, target_dir)

    def _interrupted_swaps(self) -> list[tuple[str, str]]:
        """Return (staged, target) paths of fully written partitions missing from the table."""
        success_markers = self.folder.names(".spark-staging-*/_SUCCESS")
        patterns = (
            marker.replace("_SUCCESS", self._pattern(None))
            for marker in success_markers
        )
        staged_dirs = [
            name for pattern in patterns for name in self.folder.names(pattern)
        ]
        moves = [(name, name.partition("/")[2]) for name in staged_dirs]
        return [
            (source, target) for source, target in moves if not self.folder.has(target)
        ]

    def _name(self, value: Partition) -> str:
        return f"{self.partition}={value}"

    def _value(self, path: str) -> Partition:
        """Parse the partition value from a path relative to the table root."""
        parse = str if self.schema[self.partition].dataType == StringType() else int
        return parse(path.partition("/")[0].partition("=")[2])

    def _pattern(self, partitions: Collection[Partition] | None) -> str:
        """Build a glob matching the given partition directories, or all of them if ``None``."""
        if partitions is None:
            return self._name("*")
        values = ",".join(map(str, partitions))
        return self._name(values if len(partitions) == 1 else f"{{{values}}}")

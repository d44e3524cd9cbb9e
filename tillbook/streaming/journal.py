"""Persist micro-batch state in a file-based journal and incrementally refresh tables from it."""

from collections import Counter
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillbook.operators.joins import split_join
from tillbook.sources.schemas import schema_of
from tillbook.sources.slices import SliceTable
from tillbook.sources.tables import PartitionedTable, overwrite_partitions
from tillbook.tasks import read_in_small_tasks

Reducer = Callable[[DataFrame], DataFrame]

MOST_BATCHES = 16
# Sentinel batch id for rows that were compacted or that predate the stream.
EARLIER = -1


class Journal(PartitionedTable):
    """A log of each micro-batch's rows, stored in ``shelf=<n>/filed=<batch id>`` directories.

    Rows are partitioned by one of their columns, such as the period, and a lookup reads only the
    requested partitions. Writes are idempotent even for rows with no deduplication key, because a
    replayed batch overwrites its own directories. A partition is compacted once it holds
    ``MOST_BATCHES`` batches, so the number of files to read does not grow with the stream's age.

    Args:
        shelf: The column that provides each row's partition value.
        merge: Compacts the rows of multiple batches into a minimal equivalent set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        shelf: str,
        merge: Reducer,
    ):
        storage_schema = StructType([*schema, *schema_of(["batch", "shelf"])])
        super().__init__(
            spark, path, storage_schema, partition="shelf", order=schema.names[:1]
        )
        self.shelf = shelf
        self.merge = merge
        # Partitions that may need compaction. Initially None, meaning all must be checked.
        self._grown: list[int] | None = None

    def record(self, df: DataFrame, batch_id: int) -> list[int]:
        """Write a batch and return its partitions. All earlier batches must be committed."""
        self.recover()
        batch_dirs = self.folder.names(f"{self._pattern(self._grown)}/filed=*")
        batch_counts = Counter(map(self._value, batch_dirs))
        if to_compact := [
            key for key, count in batch_counts.items() if count >= MOST_BATCHES
        ]:
            committed_df = (
                self.read(to_compact).filter(col("batch") < batch_id).drop("batch")
            )
            self.overwrite(self._labelled(self.merge(committed_df), EARLIER))
        self._grown = self.file(df, batch_id)
        return self._grown

    def file(self, df: DataFrame, batch_id: int, spread: bool = True) -> list[int]:
        """Write rows under a batch id without compacting, and return the partitions written."""
        output_df = self._labelled(df, batch_id).withColumn("filed", col("batch"))
        path, keys = self.folder.path, ["shelf", "filed"]
        return overwrite_partitions(
            output_df, path, keys, self.order, "shelf", spread=spread
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read all rows recorded in the given partitions, including their ``batch`` column."""
        partition_dirs = self.folder.names(self._pattern(partitions))
        paths = [f"{self.folder.path}/{name}" for name in partition_dirs]

        def read_files(session: SparkSession) -> DataFrame:
            return session.read.schema(self.schema).parquet(
                *paths, recursiveFileLookup=True
            )

        return read_in_small_tasks(self.spark, read_files).drop("shelf")

    def _labelled(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumns(
            {"batch": lit(batch_id).cast("long"), "shelf": col(self.shelf)}
        )


class AffectedSlices(NamedTuple):
    """The slices affected by a batch, their periods, and their summaries merged across all batches.

    ``unmerged`` holds every journal row in those periods and can be read without a shuffle.
    """

    slices: DataFrame
    periods: list[int]
    summaries: DataFrame
    unmerged: DataFrame


class SliceRefresher:
    """A ``foreachBatch`` handler that replaces the table slices affected by each batch.

    The journal and table writes are both idempotent, so replaying a batch after a restart is safe.

    Args:
        table: The target table.
        journal_path: Location of the per-batch summaries, partitioned by period.
        summarise: Reduces a batch to the state to persist, including the slice keys.
        merge: Combines the summaries of multiple batches.
        rebuild: Returns the table's rows for the affected slices.
    """

    def __init__(
        self,
        table: SliceTable,
        journal_path: str,
        summarise: Reducer,
        merge: Reducer,
        rebuild: Callable[[AffectedSlices], DataFrame],
    ):
        self.table = table
        self.journal_path = journal_path
        self.summarise = summarise
        self.merge = merge
        self.rebuild = rebuild
        self._journal: Journal | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        table, summary = self.table, self.summarise(batch)
        self._journal = self._journal or Journal(
            table.spark, self.journal_path, summary.schema, table.partition, self.merge
        )
        periods = self._journal.record(summary, batch_id)
        if not periods:
            return
        journal_df = self._journal.read(periods)
        slices = (
            journal_df.filter(col("batch") == batch_id)
            .select(*table.slice_keys)
            .distinct()
        )
        summaries = split_join(
            journal_df.drop("batch"), slices, table.slice_keys, "left_semi"
        )
        touched = AffectedSlices(slices, periods, self.merge(summaries), journal_df)
        table.replace_slices(self.rebuild(touched), slices)
        table.compact_crowded(periods)

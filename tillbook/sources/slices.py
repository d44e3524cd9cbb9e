"""Partitioned tables that support replacing an individual slice, such as one merchant's day."""

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate, batched, chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillbook.operators.joins import split_join, union_all
from tillbook.operators.sizes import fits_broadcast
from tillbook.sources.tables import Partition, PartitionedTable, overwrite_partitions
from tillbook.tasks import read_in_small_tasks

logger = logging.getLogger(__name__)

FILE_BYTES = 128 << 20
# Above this many updates, reading a partition costs more than compacting it.
MOST_UPDATES = 64
PARTITIONS_PER_COMPACTION = 128

_UPDATE = "_update-"


class SliceTable(PartitionedTable):
    """A merge-on-read table whose partitions hold base files and versioned updates.

    An update is a subfolder with the new rows of some slices and a marker row for each slice. It
    is staged and renamed into place, so it commits atomically and modifies no other file. Writers
    hold the table lock only for those renames and for full partition overwrites, which also clear
    the partition's updates.

    Other engines ignore updates and see each partition as of its last overwrite or compaction.

    Args:
        slice_keys: The columns that identify a slice, including ``partition``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        slice_keys: Sequence[str],
        partition: str = "created_at",
    ):
        super().__init__(spark, path, schema, partition, order=slice_keys[:1])
        self.slice_keys = slice_keys

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read each slice from its latest update, or from the base files if it has none."""
        if self._interrupted_swaps():
            with self.folder.locked():
                self.recover()
        base_df = super().read(partitions)
        update_dirs = self._updates(partitions)
        if not update_dirs:
            return base_df
        version = regexp_extract("file", rf"/{_UPDATE}(\d+)/[^/]+$", 1).cast("int")
        versioned_df = self._read_files(update_dirs).withColumn("version", version)
        # Wrap the join keys in a struct to make the join null-safe.
        key = struct(*self.slice_keys).alias("slice")
        latest_df = (
            versioned_df.filter("is_mark")
            .groupBy(key)
            .agg(F.max("version").alias("latest"))
        )
        updates_df = versioned_df.filter(~col("is_mark"))
        passthrough_dfs = []
        if not fits_broadcast(latest_df):
            # Rows in the highest version cannot have been superseded, so they skip the shuffle.
            max_version = max(int(name.rpartition(_UPDATE)[2]) for name in update_dirs)
            passthrough_dfs.append(updates_df.filter(col("version") == max_version))
            updates_df = updates_df.filter(col("version") < max_version)
        keyed_df = union_all([base_df, updates_df]).select("*", key)
        current_df = split_join(keyed_df, latest_df, ["slice"], "left").filter(
            "version <=> latest"
        )
        return union_all(
            df.select(*self.schema.names) for df in (current_df, *passthrough_dfs)
        )

    def stored_rows(self, partitions: Collection[Partition]) -> DataFrame:
        """Read existing partitions, including superseded rows, with each row's source ``file``."""
        folders = [*map(self._name, partitions), *self._updates(partitions)]
        return self._read_files(folders).filter("is_mark IS NOT TRUE").drop("is_mark")

    def overwrite(
        self, df: DataFrame, clear: Collection[Partition] = (), spread: bool = True
    ) -> list[Partition]:
        with self.folder.locked():
            return super().overwrite(df, clear, spread)

    def replace_slices(self, df: DataFrame, slices: DataFrame) -> list[Partition]:
        """Replace the contents of ``slices`` with ``df`` and return the affected partitions.

        A slice with no rows in ``df`` becomes empty. Concurrent writers are supported: if two
        replace the same slice, the last to commit wins. Every row must belong to one of the
        listed slices.
        """
        markers = slices.select(*self.slice_keys, lit(True).alias("is_mark"))
        updates = union_all(
            [df.select(*self.schema.names, lit(False).alias("is_mark")), markers]
        )
        with self.folder.temporary_child() as staging:
            path = f"{self.folder.path}/{staging}"
            key = self.partition
            written = overwrite_partitions(updates, path, [key], self.order, key)
            with self.folder.locked():
                self.recover()
                counts = self.update_counts(written)
                for value in written:
                    name = self._name(value)
                    self.folder.move(
                        f"{staging}/{name}", f"{name}/{_UPDATE}{counts[value] + 1}"
                    )
        logger.info(
            "%s: slices replaced in %d partition(s)", self.folder.path, len(written)
        )
        return written

    def update_counts(
        self, partitions: Collection[Partition] | None = None
    ) -> Counter[Partition]:
        return Counter(map(self._value, self._updates(partitions)))

    def compact(
        self, partitions: Collection[Partition], file_bytes: int = FILE_BYTES
    ) -> None:
        """Rewrite partitions that have updates or too many files, keeping only current rows.

        Concurrent slice updates wait for the current batch and commit on top of it. File sizes are
        known only after writing, so a partition that shrinks significantly gets a second pass.
        """
        for batch in batched(sorted(partitions), PARTITIONS_PER_COMPACTION):
            with self.folder.locked():
                self.recover()
                while file_counts := self._files_wanted(batch, file_bytes):
                    self.overwrite(
                        self._in_files(file_counts), clear=file_counts, spread=False
                    )

    def compact_crowded(self, partitions: Collection[Partition]) -> None:
        """Compact any of the given partitions with more than ``MOST_UPDATES`` updates."""
        counts = self.update_counts(partitions)
        self.compact([value for value, count in counts.items() if count > MOST_UPDATES])

    def _files_wanted(
        self, partitions: Collection[Partition], size: int
    ) -> dict[Partition, int]:
        """Return the target file count for each partition that needs compaction."""
        pattern = self._pattern(partitions)
        sizes = defaultdict(list)
        base_files = self.folder.entries(f"{pattern}/[!_.]*")
        update_files = self.folder.entries(f"{pattern}/{_UPDATE}*/[!_.]*")
        for entry in base_files + update_files:
            sizes[self._value(entry.name)].append(entry.size)
        updated = {self._value(entry.name) for entry in update_files}
        targets = {
            key: max(1, math.ceil(sum(lengths) / size))
            for key, lengths in sizes.items()
        }
        return {
            key: n
            for key, n in targets.items()
            if key in updated or n < len(sizes[key])
        }

    def _in_files(self, counts: Mapping[Partition, int]) -> DataFrame:
        """Repartition current rows to one task per file, given each partition's file count."""

        def lookup(values: Collection[int]) -> Column:
            return create_map(*map(lit, chain(*zip(counts, values))))[
                col(self.partition)
            ]

        *offsets, num_tasks = accumulate(counts.values(), initial=0)
        bucket = pmod(xxhash64(*self.schema.names), lookup(counts.values()))
        return self.read(counts).repartitionById(
            num_tasks, (lookup(offsets) + bucket).cast("int")
        )

    def _updates(self, partitions: Collection[Partition] | None) -> list[str]:
        return self.folder.names(f"{self._pattern(partitions)}/{_UPDATE}*")

    def _read_files(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add("is_mark", "boolean")

        def read(session: SparkSession) -> DataFrame:
            reader = session.read.schema(schema).option("basePath", self.folder.path)
            df = reader.parquet(*(f"{self.folder.path}/{name}" for name in folders))
            return df.select(*schema.names, col("_metadata.file_path").alias("file"))

        return read_in_small_tasks(self.spark, read)

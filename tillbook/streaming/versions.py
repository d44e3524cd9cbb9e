"""Look up all versions of the bookings in a batch of changes without a full table scan."""

import hashlib
import math
from functools import cached_property

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_multiply

from tillbook.model import DEAL
from tillbook.operators.bookings import in_periods
from tillbook.operators.changes import get_latest_changes
from tillbook.operators.joins import split_join, union_all
from tillbook.operators.sizes import HOT_KEY_SAMPLE, planned_bytes
from tillbook.periods import Calendar
from tillbook.sources.files import Folder
from tillbook.sources.reader import Source
from tillbook.sources.schemas import SCHEMAS, schema_of
from tillbook.sources.tables import empty_dataframe
from tillbook.streaming.journal import EARLIER, Journal

IDS_PER_RANGE = 4_000_000
IDS_PER_TASK = 250_000


class BookingVersions:
    """A journal of each booking's original slice and change history, partitioned by id range.

    The business and period of the base bookings are indexed once, and reindexed only if that
    table's files change. Each batch then reads only the ranges that contain its ids.
    """

    def __init__(self, source: Source, path: str, calendar: Calendar):
        self.source = source
        self.calendar = calendar
        self.folder = Folder(source.spark, path)
        self.changes = SCHEMAS["deal_booking_changes"]
        schema = schema_of(dict.fromkeys(["id", *self.changes.names, "id_range"]))
        self.journal = Journal(
            source.spark,
            f"{path}/journal",
            schema,
            "id_range",
            lambda df: df.distinct(),
        )

    def of_batch(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Record a batch and return all known versions of its bookings as change records.

        A booking's base version contains only its id, business and period end time.
        """
        self._index_bookings()
        id_ranges = self.journal.record(
            self._ranged(get_latest_changes(changes)), batch_id
        )
        journal_df = self.journal.read(id_ranges)
        changed_ids = journal_df.filter(col("batch") == batch_id).select("id")
        return split_join(journal_df, changed_ids, ["id"], "left_semi").select(
            *self.changes.names
        )

    def _index_bookings(self) -> None:
        bookings = self.source.bookings(DEAL)
        paths_hash = hashlib.sha256(
            "\n".join(sorted(bookings.inputFiles())).encode()
        ).hexdigest()
        marker = f"_INDEXED-{paths_hash}-{planned_bytes(bookings)}"
        if not self.folder.has(marker):
            # The period end maps to the same period as the exact time and compresses far better.
            period_end = try_multiply("stamp", lit(DEAL.ticks_per_second))
            created_at = coalesce(period_end, "created_at").alias("created_at")
            index_df = in_periods(bookings, DEAL, self.calendar).select(
                "id", "business_id", created_at
            )
            tasks_per_range = math.ceil(IDS_PER_RANGE / IDS_PER_TASK)
            bounds = self._piece_starts(IDS_PER_RANGE / tasks_per_range)
            self._choose_ranges(bounds[::tasks_per_range])
            # A single shuffle deduplicates the rows and limits each task to writing a few ranges.
            index_df = (
                _repartition_by_id_range(index_df.dropna(), bounds)
                .distinct()
                .drop("piece")
            )
            versions = union_all(
                [empty_dataframe(self.source.spark, self.changes), index_df]
            )
            self.journal.recover()
            self.journal.file(self._ranged(versions), EARLIER, spread=False)
            self.folder.touch(marker)

    def _ranged(self, df: DataFrame) -> DataFrame:
        bucketed_df = self._ranges.transform(df)
        return bucketed_df.withColumn("id_range", col("id_range").cast("long"))

    def _piece_starts(self, size: float) -> list[float]:
        """Return the lower id bounds that split the bookings into ranges of about ``size`` rows.

        Bounds are estimated from the source's sample, unless the ranges are so small that the
        sample would miss them.
        """
        df = self.source.bookings(DEAL)
        if size * HOT_KEY_SAMPLE >= 1:
            df = self.source.sample(DEAL).draw()
            size = size * HOT_KEY_SAMPLE
        ids = df.select("id")
        num_ranges = math.ceil(ids.count() / size)
        probabilities = [i / num_ranges for i in range(1, num_ranges)]
        bounds = (
            ids.approxQuantile("id", probabilities, 0.25 / num_ranges)
            if probabilities
            else []
        )
        return sorted({0.0, *bounds})

    def _choose_ranges(self, bounds: list[float]) -> None:
        if not self.folder.has("_RANGES_CHOSEN"):
            bounds_df = self.source.spark.range(1).select(lit(bounds).alias("starts"))
            bounds_df.write.parquet(f"{self.folder.path}/ranges", mode="overwrite")
            self.folder.touch("_RANGES_CHOSEN")

    @cached_property
    def _ranges(self) -> Bucketizer:
        """Bucketizer for evenly populated id ranges, computed once and stored with the journal."""
        bounds_row = self.source.spark.read.parquet(
            f"{self.folder.path}/ranges"
        ).first()
        return _id_bucketizer(bounds_row.starts, "id_range")


def _repartition_by_id_range(df: DataFrame, bounds: list[float]) -> DataFrame:
    """Repartition into one task per id range, adding the range number as ``piece``.

    ``repartitionByRange`` would need an extra scan to compute its own bounds.
    """
    bucketed_df = _id_bucketizer(bounds, "piece").transform(df)
    bucketed_df = bucketed_df.withColumn("piece", col("piece").cast("int"))
    return bucketed_df.repartitionById(len(bounds) + 1, "piece")


def _id_bucketizer(bounds: list[float], output_col: str) -> Bucketizer:
    splits = [-math.inf, *bounds, math.inf]
    return Bucketizer(
        splits=splits, inputCol="id", outputCol=output_col, handleInvalid="keep"
    )

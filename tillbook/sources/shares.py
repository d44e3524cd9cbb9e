"""Source sharding: read the source once for several builds, each using one shard of bookings."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from tillbook.functions.times import in_spans
from tillbook.model import BookingKind
from tillbook.periods import Span
from tillbook.session import shared_folder
from tillbook.sources.files import Folder
from tillbook.sources.reader import Source
from tillbook.sources.tables import PartitionedTable
from tillbook.tasks import in_session, session_for_shards


class SourceShard(Source):
    """A previously read shard of a source's bookings, along with its province lookup.

    Booking kinds missing from ``bookings`` are read from the underlying source.
    """

    def __init__(
        self,
        source: Source,
        bookings: Mapping[BookingKind, DataFrame],
        lookup: DataFrame,
    ):
        super().__init__(source.spark, source.location)
        self._source = source
        self._bookings = bookings
        self._lookup = lookup

    def bookings(
        self, kind: BookingKind, spans: Sequence[Span] | None = None
    ) -> DataFrame:
        if kind not in self._bookings:
            return self._source.bookings(kind, spans)
        df = self._bookings[kind]
        if spans is None:
            return df
        return df.filter(in_spans(col("created_at"), spans, kind.ticks_per_second))

    def place_provinces(self) -> DataFrame:
        return self._lookup


@contextmanager
def dealt(rows: DataFrame, key: str, count: int) -> Iterator[list[DataFrame]]:
    """Shard ``rows`` into scratch tables by ``key`` modulo ``count``, dropping null keys.

    This takes one scan and no shuffle, so the rows of a hot key stay distributed across tasks. The
    tables are deleted when the context exits.
    """
    spark = rows.sparkSession
    session = session_for_shards(spark, count)
    folder = Folder(spark, shared_folder(spark))
    sharded_df = rows.dropna(subset=[key]).withColumn("share", pmod(key, lit(count)))
    with folder.temporary_child() as name:
        table = PartitionedTable(
            session, f"{folder.path}/{name}/rows", sharded_df.schema, "share"
        )
        in_session(sharded_df, session).write.partitionBy("share").parquet(
            table.folder.path
        )
        yield [
            in_session(table.read([shard_id]).drop("share"), spark)
            for shard_id in range(count)
        ]

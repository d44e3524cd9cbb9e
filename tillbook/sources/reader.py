"""Reading a job's source tables from Parquet or JDBC."""

from collections.abc import Sequence
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.times import in_spans
from tillbook.model import DEAL, RESERVATION, BookingKind
from tillbook.operators.bookings import union_bookings
from tillbook.operators.dimensions import Dimensions, place_provinces
from tillbook.operators.sizes import HOT_KEY_SAMPLE, Sample
from tillbook.periods import Span
from tillbook.session import run_concurrently, checkpoint
from tillbook.sources import landing
from tillbook.sources.database import TABLE_SETTING, Database
from tillbook.sources.schemas import SCHEMAS, check_schema
from tillbook.tasks import read_in_small_tasks


class Source:
    """Source tables at one location, always read with their declared schemas.

    The location is a JDBC URL, or a folder with a Parquet file or folder ``<table>.parquet`` for
    each table. Parquet would read a missing column as nulls, so opening a table with a missing
    column or an incompatible type raises :class:`~tillbook.errors.SchemaMismatchError`.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)
        self.database = (
            Database(spark, location) if self.location.startswith("jdbc:") else None
        )
        self._opened: dict[tuple[str, ...], DataFrame] = {}
        self._samples: dict[BookingKind, DataFrame] = {}

    def check(self, *tables: str) -> None:
        """Open and validate tables up front, so that a job fails before writing anything."""
        run_concurrently(self.spark, self.table, tables)

    def reopen(self) -> None:
        """Clear cached tables and samples so that later reads see new or replaced files."""
        self._opened.clear()
        self._samples.clear()

    def table(self, name: str) -> DataFrame:
        return self._open(name, None)

    def bookings(
        self, kind: BookingKind, spans: Sequence[Span] | None = None
    ) -> DataFrame:
        """Read bookings of one kind, optionally filtered to those created within ``spans``."""
        df = self._open(kind.table, spans)
        if spans is None:
            return df
        return df.filter(in_spans(col("created_at"), spans, kind.ticks_per_second))

    def sample(self, kind: BookingKind, spans: Sequence[Span] | None = None) -> Sample:
        """Return a sample of :meth:`bookings` that joins can reuse to detect hot keys.

        This takes at most one scan, and none if the full table has already been sampled.
        """

        @cache
        def get_sample() -> DataFrame:
            if kind in self._samples:
                in_range = in_spans(
                    col("created_at"), spans or [Span()], kind.ticks_per_second
                )
                return self._samples[kind].filter(in_range)
            sample_df = self.bookings(kind, spans).sample(HOT_KEY_SAMPLE, seed=0)
            # Checkpointing computes the last stage twice. Shuffle first to avoid a second scan.
            sample_df = checkpoint(sample_df.hint("rebalance", "created_at"))
            if spans is None:
                self._samples[kind] = sample_df
            return sample_df

        return Sample(get_sample)

    def all_bookings(self, spans: Sequence[Span] | None = None) -> DataFrame:
        """Union both booking kinds; see :func:`tillbook.operators.bookings.union_bookings`."""
        return union_bookings(
            self.bookings(DEAL, spans), self.bookings(RESERVATION, spans)
        )

    def place_provinces(self) -> DataFrame:
        return place_provinces(self.table("places"), self.table("provinces"))

    def dimensions(self, kind: BookingKind) -> Dimensions:
        return Dimensions(
            *map(self.table, ["businesses", "places", "provinces", kind.offer_table])
        )

    def _open(self, name: str, spans: Sequence[Span] | None) -> DataFrame:
        if self.database:
            return self._from_database(name, spans)
        paths = tuple(landing.paths_for(self.spark, self.location, name, spans))
        if paths not in self._opened:
            self._opened[paths] = self._from_files(name, paths)
        return self._opened[paths]

    def _from_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        try:
            check_schema(name, self.spark.read.parquet(*paths).schema)
        except AnalysisException as error:
            # Treat a folder with no files yet as an empty table.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        schema = SCHEMAS[name]
        df = read_in_small_tasks(
            self.spark, lambda spark: spark.read.schema(schema).parquet(*paths)
        )
        return df.select(*schema.names)

    def _from_database(self, name: str, spans: Sequence[Span] | None) -> DataFrame:
        table = self.spark.conf.get(TABLE_SETTING + name, name)
        check_schema(name, self.database.schema(table))
        if name in landing.TICKS_PER_SECOND:
            span = Span(spans[0].first, spans[-1].last) if spans else Span()
            predicates = self.database.ranges_by_time(
                table, landing.TICKS_PER_SECOND[name], span
            )
        else:
            predicates = self.database.ranges_by_width(table, SCHEMAS[name].names[0])
        return self.database.read(table, SCHEMAS[name], predicates)

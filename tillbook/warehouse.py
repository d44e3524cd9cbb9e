"""Persisted fact tables and the merchant reports served from them."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.errors import CalendarMismatchError
from tillbook.model import Report
from tillbook.operators.bookings import (
    validate_business_id,
    filter_by_business,
    in_periods,
    within_slices,
)
from tillbook.operators.changes import (
    SLICE_STAMP_KEYS,
    apply_slice_changes,
    get_upsert_rows,
    get_unchanged_rows,
)
from tillbook.operators.expiry import exclude_blocked_businesses
from tillbook.operators.facts import (
    build_facts,
    facts_from_user_counts,
    user_counts_by_period,
)
from tillbook.operators.joins import (
    salted_join,
    split_join,
    prefilter_by_keys,
    union_all,
)
from tillbook.operators.reports import report_entries
from tillbook.operators.sizes import (
    HOT_KEY_SAMPLE,
    Sample,
    file_bytes,
    fits_broadcast,
    hot_key_predicate,
)
from tillbook.periods import Calendar, Span
from tillbook.session import scratch_folder, store
from tillbook.sources.files import Folder
from tillbook.sources.reader import Source
from tillbook.sources.schemas import entry_schema, fact_schema
from tillbook.sources.slices import SliceTable
from tillbook.tasks import in_small_tasks

SLICE_KEYS = ("business_id", "created_at")


class FactTable(SliceTable):
    """One of the four fact tables, partitioned by period, with refresh and backfill operations.

    Monthly facts are aggregated from bookings rather than rolled up from daily facts, because
    distinct user counts are not additive.

    Marker files track which time spans are *built*, meaning computed for all businesses. A period
    containing only some businesses' slices is not built. The first write also records the calendar.
    A different calendar is rejected after that, as its periods would overlap the stored ones.
    """

    def __init__(self, source: Source, path: str, report: Report, calendar: Calendar):
        super().__init__(source.spark, path, fact_schema(report.kind), SLICE_KEYS)
        self.source = source
        self.kind = report.kind
        self.calendar = calendar
        self._marker("ZONE", calendar.zone)

    def overwrite(
        self, df: DataFrame, clear: Collection[int] = (), spread: bool = True
    ) -> list[int]:
        with self._in_own_calendar():
            return super().overwrite(df, clear, spread)

    def replace_slices(self, df: DataFrame, slices: DataFrame) -> list[int]:
        with self._in_own_calendar():
            return super().replace_slices(df, slices)

    def read_period(self, day: date, business_id: int | None = None) -> DataFrame:
        """Read the stored facts for the period containing ``day``."""
        return filter_by_business(
            self.read([self.calendar.period(day).last]), business_id
        )

    def facts_of(self, bookings: DataFrame) -> DataFrame:
        """Aggregate ``bookings`` into fact rows without writing them."""
        return build_facts(
            bookings, self.source.place_provinces(), self.kind, self.calendar
        )

    def facts_within(
        self, spans: Sequence[Span], business_id: int | None = None
    ) -> DataFrame:
        """Aggregate the source bookings within ``spans`` into fact rows without writing them."""
        return self.facts_of(
            filter_by_business(self.source.bookings(self.kind, spans), business_id)
        )

    def refresh(self, day: date, business_id: int | None = None) -> None:
        """Rebuild the period containing ``day``, for all businesses or a single business."""
        period = self.calendar.period(day)
        facts = self.facts_within([period], business_id)
        if business_id is None:
            self.store_built(facts, [period.last])
        else:
            key_cols = (lit(value).cast("long") for value in (business_id, period.last))
            self.replace_slices(
                facts, self.spark.range(1).select(*key_cols).toDF(*SLICE_KEYS)
            )

    def rebuild(self, *spans: Span) -> list[int]:
        """Rebuild every period within ``spans`` in one pass, clearing those without bookings."""
        existing_partitions = [
            ts for ts in self.partitions() if any(s.covers(ts) for s in spans)
        ]
        return self.store_built(self.facts_within(spans), existing_partitions)

    def store_built(self, facts: DataFrame, clear: Collection[int]) -> list[int]:
        """Overwrite whole partitions with facts for all businesses and mark them as built."""
        written_partitions = self.overwrite(facts, clear)
        self.mark_built({*written_partitions, *clear})
        return written_partitions

    def append_missing(self, before: date | None = None) -> list[int]:
        """Backfill missing or partially populated periods and return their timestamps.

        If ``before`` is given, only periods that ended before that day are backfilled. Built
        periods are not rewritten, and their bookings are not read.
        """
        with self.folder.locked():
            self.recover()
            built_spans = self._built()
            complete = [
                ts for ts in self.partitions() if any(s.covers(ts) for s in built_spans)
            ]
            return self.rebuild(*self.calendar.gaps(complete, before))

    def ensure_built(self, span: Span) -> None:
        """Backfill any unbuilt parts of ``span``, which must have an end. Usually a no-op."""
        if span.without(self._built()):
            with self.folder.locked():
                if missing_spans := span.without(self._built()):
                    self.rebuild(*missing_spans)
                    self._record(span)

    def mark_built(self, timestamps: Collection[int]) -> None:
        """Mark the given periods as complete for all businesses."""
        built_spans = self._built()
        for span in self.calendar.spans_of(timestamps):
            if span.without(built_spans):
                self._record(span)

    def correct_slices(
        self, facts: DataFrame, slices: DataFrame, timestamps: Collection[int]
    ) -> None:
        """Replace slices and mark their periods as built. Call after :meth:`append_missing`.

        A period still missing after the backfill had no bookings, so these slices make it complete.
        """
        self.mark_built(timestamps)
        self.replace_slices(facts, slices)

    def facts_of_slices(
        self, slices: DataFrame, timestamps: Collection[int], changes: DataFrame
    ) -> DataFrame:
        """Compute facts for the ``(business_id, created_at)`` slices with ``changes`` applied.

        Only reads bookings for the periods in ``timestamps``, which must cover the slices.
        """
        spans = self.calendar.spans_of(timestamps)
        bookings = self.source.bookings(self.kind, spans)
        return self._joined_facts(
            bookings, self.source.sample(self.kind, spans), slices, changes
        )

    def facts_of_filed_changes(
        self,
        slices: DataFrame,
        timestamps: Collection[int],
        slice_changes: DataFrame,
        sample_of: DataFrame,
    ) -> DataFrame:
        """Compute :meth:`facts_of_slices` from changes that are already keyed by slice.

        Without broadcast joins, bookings would be shuffled by slice, by id and twice more for
        aggregation. In that case only skewed slices are joined; the rest need a single shuffle.

        Args:
            slice_changes: The latest ``change`` per id, repeated for each of that id's slices.
            sample_of: A DataFrame with roughly the same slices as ``slice_changes`` that is
                cheaper to sample.
        """
        if fits_broadcast(slices) and fits_broadcast(slice_changes.select("id")):
            return self.facts_of_slices(
                slices, timestamps, slice_changes.select("change.*")
            )
        spans = self.calendar.spans_of(timestamps)
        keys = SLICE_STAMP_KEYS
        bookings = self._counted(self.source.bookings(self.kind, spans))
        slice_changes, affected_slices = (
            df.withColumnRenamed("created_at", "stamp")
            for df in (slice_changes, slices)
        )
        booking_sample = self.source.sample(self.kind, spans)
        change_sample = sample_of.sample(HOT_KEY_SAMPLE, seed=0).withColumnRenamed(
            "created_at", "stamp"
        )
        sampled_keys = union_all(
            df.select(*keys)
            for df in (self._counted(booking_sample.draw()), change_sample)
        )
        sampled_keys = in_small_tasks(
            sampled_keys, input_bytes=file_bytes(bookings) + file_bytes(slice_changes)
        )
        is_hot_key = hot_key_predicate(Sample(lambda: sampled_keys), keys)
        fact_dfs = []
        if is_hot_key is not None:
            hot_bookings = bookings.filter(is_hot_key)
            hot_changes = slice_changes.filter(is_hot_key).select("change.*")
            hot_slices = affected_slices.filter(is_hot_key).withColumnRenamed(
                "stamp", "created_at"
            )
            fact_dfs.append(
                self._joined_facts(
                    hot_bookings.drop("stamp"), booking_sample, hot_slices, hot_changes
                )
            )
            bookings, slice_changes = bookings.filter(
                ~is_hot_key
            ), slice_changes.filter(~is_hot_key)
        bookings = prefilter_by_keys(bookings, affected_slices.select(*keys))
        user_counts = user_counts_by_period(
            apply_slice_changes(bookings, slice_changes, self.calendar), self.kind
        )
        fact_dfs.append(
            facts_from_user_counts(
                user_counts, self.source.place_provinces(), self.kind
            )
        )
        return union_all(fact_dfs)

    def _counted(self, bookings: DataFrame) -> DataFrame:
        period_bookings = in_periods(bookings, self.kind, self.calendar)
        return period_bookings.dropna(subset=list(self.kind.group_ids))

    def _joined_facts(
        self, bookings: DataFrame, sample: Sample, slices: DataFrame, changes: DataFrame
    ) -> DataFrame:
        filter_to_slices = partial(
            within_slices, slices=slices, kind=self.kind, calendar=self.calendar
        )
        period_sample = sample.transform(in_periods, self.kind, self.calendar)
        existing = filter_to_slices(
            bookings, join=partial(salted_join, sample_of=period_sample)
        )
        upserts = filter_to_slices(get_upsert_rows(bookings, changes), join=split_join)
        return self.facts_of(
            get_unchanged_rows(existing, changes, sample).unionByName(upserts)
        )

    def _built(self) -> list[Span]:
        bounds = (
            name.removeprefix("_built/").split("_")
            for name in self.folder.names("_built/*")
        )
        return [
            Span(None if first == "start" else int(first), int(last))
            for first, last in bounds
        ]

    def _record(self, span: Span) -> None:
        self.folder.touch(
            f"_built/{'start' if span.first is None else span.first}_{span.last}"
        )

    @contextmanager
    def _in_own_calendar(self) -> Iterator[None]:
        markers = [self._marker("ZONE", self.calendar.zone)]
        if self.kind.ticks_per_second > 1:
            markers.append(
                self._marker("WHOLE_LAST_SECOND", self.calendar.whole_last_second)
            )
        yield
        for marker in markers:
            if not self.folder.has(marker):
                self.folder.touch(marker)

    def _marker(self, setting: str, value: object) -> str:
        """Return the marker file name for a setting, raising if an existing marker conflicts."""
        marker = f"_{setting}-{value}".replace("/", ".")
        for existing in self.folder.names(f"_{setting}-*"):
            if existing != marker:
                raise CalendarMismatchError(
                    f"{self.folder.path} is marked {existing}, not {marker}"
                )
        return marker


class Warehouse:
    """A directory of fact and report tables built from a single source in a single time zone.

    If ``target`` is omitted, tables are written to a new directory under ``spark.checkpoint.dir``;
    behavior is otherwise the same. If ``whole_last_second`` is omitted, each table keeps its
    existing setting.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None = None,
        zone: str = "UTC",
        whole_last_second: bool | None = None,
    ):
        self.spark = spark
        self.source = Source(spark, source)
        self.path = str(target or scratch_folder(spark, "warehouse")).rstrip("/")
        self.zone = zone
        self.whole_last_second = whole_last_second

    def calendar(self, report: Report) -> Calendar:
        whole_last_second = self.whole_last_second
        if whole_last_second is None:
            table_folder = Folder(self.spark, f"{self.path}/{report.name}_facts")
            whole_last_second = table_folder.has("_WHOLE_LAST_SECOND-True")
        return Calendar(report.grain, self.zone, whole_last_second)

    def facts(self, report: Report) -> FactTable:
        path = f"{self.path}/{report.name}_facts"
        return FactTable(self.source, path, report, self.calendar(report))

    def all_facts(self, report: Report) -> FactTable:
        """Backfill unbuilt periods and return the fact table, for jobs that read all periods."""
        table = self.facts(report)
        table.append_missing()
        return table

    def entries(self, report: Report) -> SliceTable:
        """Return the serving table that holds a report's precomputed entries."""
        path = f"{self.path}/{report.name}_report"
        keys = [*SLICE_KEYS, report.kind.entry_id]
        return SliceTable(self.spark, path, entry_schema(report.kind), keys)

    def answer(
        self,
        report: Report,
        day: date,
        business_id: int | None = None,
        check_expiry: bool = True,
    ) -> DataFrame:
        """Serve a report request. Only daily requests refresh their slice first."""
        if business_id is not None:
            validate_business_id(business_id)
        self.store_history(report, day, check_expiry)
        if report.grain == "day":
            self.facts(report).refresh(day, business_id)
        return self.read_report(report, day, business_id, check_expiry)

    def store_history(
        self, report: Report, day: date, check_expiry: bool = True
    ) -> None:
        """Backfill any unbuilt periods that a report reads but does not refresh.

        Monthly reports need the requested month; the expiry check needs all earlier days.
        """
        table = self.facts(report)
        period = table.calendar.period(day)
        if report.grain == "month":
            table.ensure_built(period)
        elif check_expiry and report.gated:
            table.ensure_built(Span(None, period.first - 1))

    def read_report(
        self,
        report: Report,
        day: date,
        business_id: int | None = None,
        check_expiry: bool = True,
    ) -> DataFrame:
        """Return report entries for the period containing ``day``, without refreshing the facts.

        When ``check_expiry`` is true, the daily deal report is filtered by
        :func:`~tillbook.operators.expiry.exclude_blocked_businesses`, using all stored days as
        the history.
        """
        table = self.facts(report)
        facts = table.read_period(day, business_id)
        if check_expiry and report.gated:
            deals = self.source.table("deals")
            period_end = table.calendar.period(day).last
            facts = exclude_blocked_businesses(
                facts, table.read(), deals, period_end, business_id
            )
        if business_id is not None:
            # Materialize a copy that stays readable if a build or compaction rewrites the partition.
            facts = store(facts)
        return report_entries(facts, self.source.dimensions(report.kind), report.kind)

import unicodedata
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests import awkward_data
from tests import golden_data as gold
from tests.golden_data import DAY_MS, NOON, NOON_MS
from tests.support import assert_matches_sql, list_data_files, make_df, sort_rows, rows
from tillbook.errors import SchemaMismatchError
from tillbook.functions.phones import is_valid_phone
from tillbook.model import BOOKING_KINDS
from tillbook.operators.facts import build_facts
from tillbook.periods import Calendar
from tillbook.plans import facts, intake
from tillbook.sources.reader import Source
from tillbook.sources.schemas import STAR_TABLES


def test_landed_tables_match_source_after_rerun(spark, golden, awkward, tmp_path):
    intake.source_table_extract(spark, golden, str(tmp_path))
    manifest = intake.source_table_extract(spark, awkward, str(tmp_path))

    assert_matches_sql(manifest, awkward, "source_table_extract")
    landing_source = Source(spark, str(tmp_path))
    expected_tables = awkward_data.generate_tables(seed=1)
    for name in STAR_TABLES:
        assert rows(landing_source.table(name)) == sort_rows(expected_tables[name])


def test_build_from_landed_bookings_prunes_partitions(spark, golden, tmp_path):
    intake.source_table_extract(spark, golden, str(tmp_path))
    (pruned_file,) = list_data_files(
        tmp_path / "deal_bookings.parquet" / "slice_name=2019-09-30"
    )
    pruned_file.write_bytes(
        b"corrupted on purpose, so that reading this day would fail"
    )

    for zone in ("UTC", "Asia/Ho_Chi_Minh"):
        options = {"day": date(2019, 9, 23), "zone": zone}
        result = facts.daily_deal_facts(spark, str(tmp_path), **options)
        assert rows(result) == rows(facts.daily_deal_facts(spark, golden, **options))


@pytest.mark.parametrize(
    "columns, problem",
    [
        ({"id": [1]}, "name is missing"),
        ({"id": [1.5], "name": ["a"]}, "id is double, not bigint"),
    ],
)
def test_schema_mismatch_aborts_extract(spark, source_with, tmp_path, columns, problem):
    source = source_with()
    pq.write_table(pa.table(columns), f"{source}/businesses.parquet")
    with pytest.raises(SchemaMismatchError, match=problem):
        intake.source_table_extract(spark, source, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_accepts_narrower_integer_types_and_extra_columns(spark, source_with):
    source = Source(spark, source_with())
    compatible_table = pa.table(
        {"note": ["x"], "name": ["Alpha"], "id": pa.array([1], pa.int32())}
    )
    pq.write_table(compatible_table, f"{source.location}/businesses.parquet")
    source.check("businesses")
    assert rows(source.table("businesses")) == [(1, "Alpha")]


def test_upsert_moves_bookings_and_rewrites_only_affected_partitions(
    spark, source_with, tmp_path
):
    moved_row = (5, 2, 20, 201, 1, "completed", NOON_MS + DAY_MS)
    undated_row = (77, None, None, None, None, None, None)
    source = source_with(
        deal_booking_changes=[
            (3, "update", *moved_row, 1),
            (2, "delete", 5, *[None] * 6, 2),
            (4, "insert", *undated_row, None),
            (5, "UPDATE", 13, *[None] * 7),
        ]
    )
    intake.source_table_extract(spark, source, str(tmp_path))
    unaffected_partition = tmp_path / "deal_bookings.parquet" / "slice_name=2019-09-23"
    files_before = list_data_files(unaffected_partition)
    expected = sort_rows(
        [moved_row, undated_row, *(row for row in gold.DEAL_BOOKINGS if row[0] != 5)]
    )

    for _ in range(2):
        assert (
            rows(intake.deal_booking_upsert(spark, source, str(tmp_path))) == expected
        )
    assert list_data_files(unaffected_partition) == files_before


def test_upsert_recovers_from_failure_between_partition_writes(
    spark, source_with, tmp_path
):
    old_row, new_row = (
        (5, 1, 10, 100, 1, "pending", created_at)
        for created_at in (NOON_MS, NOON_MS + DAY_MS)
    )
    intake.source_table_extract(
        spark, source_with(deal_bookings=[old_row, new_row]), str(tmp_path)
    )
    source = source_with(
        deal_bookings=[old_row], deal_booking_changes=[(1, "update", *new_row, None)]
    )
    assert rows(intake.deal_booking_upsert(spark, source, str(tmp_path))) == [new_row]


def test_quarantine_preserves_all_rows_and_leaves_facts_unchanged(
    spark, awkward, tmp_path
):
    intake.booking_quarantine(spark, awkward, str(tmp_path))
    source = Source(spark, awkward)
    for kind in BOOKING_KINDS:
        bookings = source.bookings(kind)
        validated_df = spark.read.parquet(f"{tmp_path}/validated_{kind.table}")
        assert rows(validated_df, *bookings.columns) == rows(bookings)

        accepted_df = validated_df.filter("verdict = 'accepted'")
        facts_df = build_facts(accepted_df, source.place_provinces(), kind, Calendar())
        assert_matches_sql(facts_df, awkward, f"all_daily_{kind.name}_facts")


def test_phone_validation_accepts_all_unicode_numerals(spark):
    numerals = [
        c for c in map(chr, range(0x20000)) if unicodedata.category(c).startswith("N")
    ]
    phones = make_df(spark, "phone", [(numeral * 10,) for numeral in numerals])
    assert rows(phones.filter(~is_valid_phone(col("phone")))) == []


def test_manifest_includes_empty_dimension_table(spark, source_with):
    manifest = intake.source_table_extract(spark, source_with(deals=[]))
    assert ("deals", "all", 0, 0) in rows(manifest)


def test_phone_numbers_are_validated_without_normalization(
    spark, source_with, tmp_path
):
    # All phone numbers are synthetic.
    valid = ["0123456789", "01234567890", "٠١٢٣٤٥٦٧٨٩", "𝟘" * 10, "½²Ⅷ4567890"]
    invalid = [
        None,
        "",
        "012345678",
        "012345678901",
        "0123456789\n",
        " 0123456789",
        "𝟘" * 5,
    ]
    source = source_with(user_phones=[(None, phone) for phone in valid + invalid])

    validated_df = intake.phone_validation(spark, source, str(tmp_path))

    assert dict(rows(validated_df, "phone", "is_valid")) == {
        p: p in valid for p in valid + invalid
    }
    assert rows(spark.read.parquet(f"{tmp_path}/phone_counts")) == [
        (len(valid), len(invalid))
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_handles_out_of_range_microsecond_timestamps(
    spark, source_with, tmp_path, zone
):
    epoch_micros = NOON * 1_000_000
    reservations = [
        (1, place_id, 500, 1, "K", "pending", epoch_micros) for place_id in (10, 30)
    ]
    source = source_with(deal_bookings=[], reservation_bookings=reservations)
    landing_dir = f"{tmp_path}/landing"

    manifest = rows(intake.source_table_extract(spark, source, landing_dir))
    assert ("reservation_bookings", "beyond_dates", 2, 0) in manifest
    rejected_df = intake.booking_quarantine(spark, source, str(tmp_path), zone=zone)
    assert rows(rejected_df, "created_at", "reason") == [(epoch_micros, "no_province")]
    assert spark.read.parquet(f"{tmp_path}/validated_reservation_bookings").count() == 2
    period_ends = dict(
        rows(facts.fact_backfill(spark, landing_dir, zone=zone), "grain", "created_at")
    )
    assert (
        epoch_micros <= period_ends["day"] < epoch_micros + 86400
        and period_ends["day"] <= period_ends["month"]
    )

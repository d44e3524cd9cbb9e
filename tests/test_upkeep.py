"""Tests for fact table compaction and repair, and for the booking history."""

import random

import pytest

from tests import awkward_data
from tests import golden_data as gold
from tests.golden_data import AUGUST_END, DAY_END, MONTH_END, NOON
from tests.support import (
    assert_matches_sql,
    list_data_files,
    make_df,
    rows,
    read_stored_facts,
    write_source,
)
from tillbook.errors import SchemaMismatchError, TableNotFoundError
from tillbook.model import DEAL
from tillbook.plans import facts, intake
from tillbook.warehouse import FactTable


def test_compaction_preserves_facts_and_drops_superseded_rows(
    spark, source_with, tmp_path
):
    source = source_with(
        deal_booking_changes=[
            (1, "delete", 5, *[None] * 7),
            (2, "delete", 11, *[None] * 7),
        ],
        report_requests=[
            (1, "daily_deal", 1, NOON - 86400),
            (2, "daily_deal", 2, NOON),
        ],
    )
    rows_before = rows(facts.daily_slice_replace(spark, source, str(tmp_path)))

    summary_df = facts.compact_facts(spark, source, str(tmp_path), report="daily_deal")
    assert rows(summary_df) == [(DAY_END, 5, 2, 8, 4, 6, 3, 5, 2, 1)]
    assert rows(spark.read.parquet(f"{tmp_path}/daily_deal_facts")) == rows_before

    compacted_files = list_data_files(tmp_path)
    facts.compact_facts(spark, source, str(tmp_path), report="daily_deal")
    assert list_data_files(tmp_path) == compacted_files


def test_repair_resumes_after_failure_and_is_idempotent(
    spark, golden, tmp_path, monkeypatch
):
    first, second, third, _, *others = gold.MONTHLY_DEAL_FACTS
    miscounted = (*second[:7], None, MONTH_END)
    orphan = (None, 10, 1, 100, 2, None, 1, 1, AUGUST_END)
    existing_rows = [first, first, second, miscounted, third, orphan, *others]
    writer = make_df(spark, " ".join(DEAL.fact_columns), existing_rows).write
    writer.partitionBy("created_at").parquet(f"{tmp_path}/monthly_deal_facts")
    files_before = list_data_files(tmp_path)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FactTable, "replace_slices", lambda *_: 1 / 0)
        facts.repair_monthly_facts(spark, golden, str(tmp_path))
    assert list_data_files(tmp_path / "monthly_deal_findings")

    assert rows(facts.repair_monthly_facts(spark, golden, str(tmp_path))) == [
        (None, 10, 1, 100, AUGUST_END, "orphan", 1, 2, 0, None, None, None, None),
        (1, 10, 1, 100, MONTH_END, "doubled", 2, 10, 8, 5, 4, 3, 2),
        (1, 10, 1, 101, MONTH_END, "wrong", 2, 2, 0, 1, 0, 1, 0),
        (1, 11, 2, 100, MONTH_END, "missing", 0, 0, 0, 2, 1, 1, 1),
    ]
    assert (
        rows(read_stored_facts(spark, tmp_path, "monthly_deal"))
        == gold.MONTHLY_DEAL_FACTS
    )
    assert files_before < list_data_files(tmp_path)
    assert rows(facts.repair_monthly_facts(spark, golden, str(tmp_path))) == []


def test_maintenance_rejects_missing_or_invalid_fact_table(spark, golden, tmp_path):
    with pytest.raises(TableNotFoundError, match="monthly_deal_facts"):
        facts.repair_monthly_facts(spark, golden, str(tmp_path))
    spark.range(1).write.parquet(f"{tmp_path}/monthly_deal_facts")
    with pytest.raises(SchemaMismatchError, match="not the folder of a period"):
        facts.compact_facts(spark, golden, str(tmp_path), report="monthly_deal")


def test_history_from_out_of_order_batches_matches_full_load(spark, tmp_path):
    tables = awkward_data.generate_tables(seed=3)
    target = tmp_path / "target"
    change_log = tables["deal_booking_changes"]
    random.Random(0).shuffle(change_log)
    for batch_index in range(3):
        batch_tables = {**tables, "deal_booking_changes": change_log[batch_index::3]}
        batch_source = write_source(tmp_path / f"piece-{batch_index}", batch_tables)
        intake.deal_booking_history(spark, batch_source, str(target))
    full_source = write_source(tmp_path / "whole", tables)
    files_before = list_data_files(target)

    history_df = intake.deal_booking_history(spark, full_source, str(target))
    assert_matches_sql(history_df, full_source, "deal_booking_history")
    assert list_data_files(target) == files_before

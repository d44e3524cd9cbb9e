"""Tests for stored tables, including failure recovery, and for temporary staging storage."""

import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error, when, xxhash64

from tests.support import list_data_files, make_df, rows
from tillbook.errors import TillbookError
from tillbook.session import run_concurrently, shared_folder, staged
from tillbook.sources import files
from tillbook.sources.schemas import schema_of
from tillbook.sources.slices import SliceTable
from tillbook.sources.tables import PartitionedTable

COLUMNS = "business_id booked created_at"
KEYS = "business_id created_at"
STORED_ROWS = [(1, 1, 100), (1, 3, 200), (2, 2, 100)]


@pytest.fixture
def table(spark, tmp_path):
    slice_table = SliceTable(
        spark, str(tmp_path), schema_of(COLUMNS.split()), KEYS.split()
    )
    slice_table.overwrite(make_df(spark, COLUMNS, STORED_ROWS))
    return slice_table


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = PartitionedTable(
        spark, str(tmp_path / "absent"), schema_of(COLUMNS.split())
    )
    assert (
        rows(missing_table.read())
        == rows(missing_table.read([100]))
        == missing_table.partitions()
        == []
    )


def test_replace_slices_updates_inserts_and_deletes_in_one_call(spark, table):
    slices_df = make_df(spark, KEYS, [(1, 100), (1, 200), (3, -1)])
    table.replace_slices(make_df(spark, COLUMNS, [(1, 9, 100), (3, 4, -1)]), slices_df)
    assert rows(table.read()) == [(1, 9, 100), (2, 2, 100), (3, 4, -1)]


def test_failed_write_leaves_table_unchanged(spark, table, tmp_path):
    files_before = list_data_files(tmp_path)
    booked = when(col("id") == 999, raise_error("task failed")).otherwise(col("id"))
    failing_df = spark.range(1000).select(
        col("id").alias("business_id"),
        booked.alias("booked"),
        lit(100).alias("created_at"),
    )
    with pytest.raises(Exception, match="task failed"):
        table.overwrite(failing_df, clear=[100, 200])
    with pytest.raises(Exception, match="task failed"):
        table.replace_slices(failing_df, make_df(spark, KEYS, [(1, 100)]))
    assert list_data_files(tmp_path) == files_before
    assert rows(table.read()) == STORED_ROWS


def test_recovers_partition_lost_in_interrupted_commit(spark, table, tmp_path):
    staging_dir = tmp_path / ".spark-staging-interrupted"
    staging_dir.mkdir()
    (staging_dir / "_SUCCESS").touch()
    for period_end, staged_rows in ((300, [(5, 5), (6, 6)]), (200, [(1, 99)])):
        partition_dir = staging_dir / f"created_at={period_end}"
        make_df(spark, "business_id booked", staged_rows).write.parquet(
            str(partition_dir)
        )

    slices_df = make_df(spark, KEYS, [(5, 300)])
    table.replace_slices(make_df(spark, COLUMNS, [(5, 7, 300)]), slices_df)

    assert rows(table.read()) == [*STORED_ROWS, (5, 7, 300), (6, 6, 300)]


def test_recover_ignores_partially_written_partition(spark, table, tmp_path):
    partition_dir = tmp_path / ".spark-staging-interrupted" / "created_at=300"
    make_df(spark, "business_id booked", [(5, 5)]).write.parquet(str(partition_dir))
    table.recover()
    assert table.partitions() == [100, 200]
    assert rows(table.read()) == STORED_ROWS


def test_large_partition_is_written_by_multiple_tasks(
    spark, table, tmp_path, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    large_df = spark.range(0, 100_000, numPartitions=8).select("id", "id", lit(100))
    table.overwrite(large_df.toDF(*COLUMNS.split()))
    assert len(list_data_files(tmp_path / "created_at=100")) > 1


def test_read_returns_latest_slice_version(spark, table):
    for booked in range(11):
        update_df = make_df(spark, COLUMNS, [(1, booked, 100)])
        table.replace_slices(update_df, make_df(spark, KEYS, [(1, 100)]))
    assert rows(table.read([100])) == [(1, 10, 100), (2, 2, 100)]


def test_compaction_preserves_concurrent_slice_update(
    spark, table, tmp_path, monkeypatch
):
    other_writer = SliceTable(spark, str(tmp_path), table.schema, table.slice_keys)
    table.replace_slices(
        make_df(spark, COLUMNS, [(1, 7, 100)]), make_df(spark, KEYS, [(1, 100)])
    )
    concurrent_update = make_df(spark, COLUMNS, [(2, 8, 100)]), make_df(
        spark, KEYS, [(2, 100)]
    )
    lock_attempted = threading.Event()
    claim = other_writer.folder._claim
    overwrite = table.overwrite
    monkeypatch.setattr(
        other_writer.folder, "_claim", lambda name: lock_attempted.set() or claim(name)
    )

    with ThreadPoolExecutor() as pool:

        def overwrite_with_concurrent_writer(*args, **kwargs):
            pool.submit(other_writer.replace_slices, *concurrent_update)
            assert lock_attempted.wait(120)
            return overwrite(*args, **kwargs)

        monkeypatch.setattr(table, "overwrite", overwrite_with_concurrent_writer)
        table.compact([100])
    assert rows(table.read([100])) == [(1, 7, 100), (2, 8, 100)]


def test_compaction_respects_target_file_size(spark, table, tmp_path):
    large_df = spark.range(30_000).select("id", xxhash64("id"), lit(100).cast("long"))
    table.replace_slices(*[large_df.toDF(*COLUMNS.split())] * 2)
    table.compact([100], file_bytes=100_000)
    sizes = [
        file.stat().st_size for file in list_data_files(tmp_path / "created_at=100")
    ]
    assert len(sizes) > 1 and all(60_000 < size < 110_000 for size in sizes)
    assert table.read([100]).count() == 30_000


def test_stale_lock_expires_and_active_lock_is_renewed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "LEASE_SECONDS", 4)
    (tmp_path / "_locks").mkdir()
    (tmp_path / "_locks" / "of-a-dead-writer").touch()
    os.utime(tmp_path / "_locks" / "of-a-dead-writer", (time.time() - 5,) * 2)
    with files.Folder(spark, str(tmp_path)).locked():
        time.sleep(5)
        assert not files.Folder(spark, str(tmp_path))._claim("_locks/rival")


def test_staged_table_is_removed_after_use(spark):
    with staged(spark.range(3)) as staged_df:
        assert rows(staged_df) == [(0,), (1,), (2,)]
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert file.is_relative_to(urlparse(shared_folder(spark)).path)
    assert not file.parent.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(TillbookError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_finishes_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: results.append(6 // n), [0, 2, 3])
    assert sorted(results) == [2, 3]

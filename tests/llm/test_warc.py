import base64
import gzip
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    random_text,
    collect_records,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows
from tillbook.llm import warc

PAGE_SCHEMA = "page_id long, url string, html string"
URL = "https://example.com/"


def round_trip_archives(chunks, output_dir, **options):
    return warc.read_archives(
        warc.write_archives(chunks, str(output_dir), **options), chunk_bytes=1000
    )


def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        (1, URL, large_html),
        (7, None, large_html),
        (None, URL, large_html),
        (2, URL, small_html),
        (3, URL, small_html),
        (3, URL, small_html),
        (4, URL + "\r\nWARC-Type: revisit", None),
        (5, URL, ""),
        (6, URL, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    ]
    chunks = warc.build_page_records(
        with_conflicting_columns(table(spark, pages, PAGE_SCHEMA)), chunk_bytes=300
    )
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 7)
            if html == large_html and page_id != 7
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *type_and_ref)
        )
    assert rows(
        warc.build_page_index(round_trip_archives(chunks, tmp_path, in_order=True))
    ) == sort_rows(expected)
    archive_content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert archive_content.count(large_html.encode()) == 1


def test_shuffled_chunks_produce_valid_record_with_running_digests(spark, tmp_path):
    payload = random_text(30_000, seed=0).encode()
    pages = table(spark, [(1, URL, payload.decode())], PAGE_SCHEMA)
    chunks = warc.build_page_records(
        pages, datetime(2020, 1, 2, tzinfo=UTC), chunk_bytes=777
    )
    actual_chunks = collect_records(
        round_trip_archives(chunks.union(chunks).repartition(3, "chunk_no"), tmp_path)
    )
    assert b"".join(chunk["data"] for chunk in actual_chunks) == payload
    for chunk_no, chunk in enumerate(actual_chunks):
        assert chunk["chunk_no"] == chunk_no and len(chunk["data"]) <= 1000
        assert (
            chunk["digest_so_far"] == sha1(payload[: chunk["bytes_so_far"]]).hexdigest()
        )
    assert [chunk["intact"] for chunk in actual_chunks if chunk["is_last"]] == [True]

    (path,) = tmp_path.iterdir()
    header, block = gzip.decompress(path.read_bytes()).split(b"\r\n\r\n", 1)
    assert (
        header.startswith(b"WARC/1.1\r\n")
        and b"WARC-Date: 2020-01-02T00:00:00Z" in header
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.startswith(b"HTTP/1.1 200") and block.endswith(payload + b"\r\n\r\n")


def test_large_archive_is_read_in_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SPLIT_BYTES", 2000)
    pages = table(
        spark, [(n, URL, random_text(100, seed=n)) for n in range(30)], PAGE_SCHEMA
    ).coalesce(1)
    splits = warc.write_archives(
        warc.build_page_records(pages), f"file://{tmp_path}", in_order=True
    )
    assert splits.count() > 5
    assert rows(warc.build_page_index(warc.read_archives(splits)), "page_id") == [
        (n,) for n in range(30)
    ]
    with pytest.raises(ValueError, match="not empty"):
        warc.write_archives(warc.build_page_records(pages), str(tmp_path))


def test_missing_chunk_fails_write_and_leaves_no_archive(spark, tmp_path):
    chunks = warc.build_page_records(
        table(spark, [(1, URL, "x" * 50)], PAGE_SCHEMA), chunk_bytes=10
    )
    with pytest.raises(Exception, match="lacks its chunk 2"):
        warc.write_archives(chunks.filter(col("chunk_no") != 2), str(tmp_path))
    assert not list(tmp_path.glob("*.warc.gz"))


def test_reads_and_validates_third_party_archives(spark, tmp_path):
    # Synthetic records: the second is deliberately corrupted, and the file is later truncated.
    digest = base64.b32encode(sha1(b"hello").digest())
    header = (
        b"WARC/1.0\r\nwarc-payload-digest: sha1:%s\r\nNote: a\r\n b\r\nNote: c\r\n"
        % digest
    )
    record_template = header + b"content-length: 5\r\n\r\n%s\r\n\r\n"
    content = record_template % b"hello" + record_template % b"hallo"
    (tmp_path / "other.warc").write_bytes(content)
    chunks = warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    actual = rows(chunks.select("data", "intact", col("headers")["Note"]))
    assert actual == [(b"hallo", False, "a b\nc"), (b"hello", True, "a b\nc")]
    (tmp_path / "other.warc").write_bytes(content[:-6])
    with pytest.raises(Exception, match="cut short"):
        warc.read_archives(warc.list_archives(spark, str(tmp_path))).collect()

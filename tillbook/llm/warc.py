"""Read and write WARC 1.1 archives as a table of chunks, so no record has to fit in memory.

A record is a sequence of rows sharing a ``record_id``, with ``chunk_no`` starting at 0. Each row
holds a bounded chunk of the payload in ``data`` and repeats the record's ``headers`` and
``http_head``. The writer streams these rows into one gzip member per record. The reader streams
them back, each with the running length and SHA-1 of the payload.

Tasks open the archives through ``pyarrow.fs``, so a folder must be an absolute path or a URI that
is accessible from all executors.
"""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BufferedReader
from itertools import chain, count
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    format_string,
    greatest,
    lit,
    map_filter,
    md5,
    posexplode,
    regexp_replace,
    sequence,
    sha1,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.frames import materialize, text_or_empty
from tillbook.operators.joins import split_join
from tillbook.sources.files import Folder

CHUNK_BYTES = 64 << 10
BATCH_BYTES = 4 << 20
SPLIT_BYTES = 64 << 20
MAX_HEADER_BYTES = 1 << 20
GZIP_LEVEL, GZIP_FORMAT = 3, 31

# Defined by the WARC standard.
VERSION_LINE = "WARC/1.1"
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"

PAGE_HEADER = "WARC-Page-ID"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: %d\r\n\r\n"
CHUNK_SCHEMA = (
    "record_id string, chunk_no long, headers map<string,string>, http_head binary, data binary,"
    " bytes_so_far long, digest_so_far string, is_last boolean, intact boolean"
)


def build_page_records(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunk table with one WARC record per row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record, and the others become revisit records that refer to it and have no
    payload. Null html becomes an empty payload, a null url becomes ``about:blank``, and a null id
    sorts lowest. Duplicate rows produce identical records, long pages produce more chunks, and an
    empty input produces no records. Other columns are ignored. Records are dated ``captured_at``,
    which defaults to the current time.
    """
    payload = col("payload")
    url = regexp_replace(coalesce("url", lit("about:blank")), r"[\r\n\t]", "")
    html = text_or_empty("html").cast("binary")
    records = pages.select("page_id", url.alias("url"), html.alias("payload"))
    # SHA-1 collisions can be crafted, so compare payloads on a second hash as well.
    fingerprint_cols = {
        "digest": sha1(payload),
        "check": xxhash64(payload),
        "bytes": F.length(payload),
    }
    records = records.withColumns(fingerprint_cols)
    records = records.withColumn(
        "record_id", _uuid(to_json(struct("page_id", "url", "digest")))
    )
    payload_groups = records.where(col("bytes") >= min_revisit_bytes).groupBy(
        "digest", "check"
    )
    canonical_page = F.max(struct("page_id", "record_id", "url"))
    originals = payload_groups.agg(
        canonical_page.alias("original"), F.count("*").alias("pages")
    )
    duplicate_payloads = materialize(originals.where(col("pages") > 1))
    records = split_join(records, duplicate_payloads, ["digest", "check"], "left")

    is_revisit = col("record_id") != col("original.record_id")
    stored_payload = when(is_revisit, lit(b"")).otherwise(payload)
    http_head = format_string(HTTP_HEADER_TEMPLATE, "bytes").cast("binary")
    records = records.withColumns({"payload": stored_payload, "http_head": http_head})
    date = lit(
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        PAGE_HEADER: col("page_id").cast("string"),
        "Content-Type": lit(HTTP_RESPONSE_CONTENT_TYPE),
        "Content-Length": (F.length("http_head").cast("long") + F.length(payload)).cast(
            "string"
        ),
    }
    headers = create_map(
        *chain(*((lit(name), value) for name, value in fields.items()))
    )
    chunk_starts = sequence(
        lit(1), greatest(F.length(payload), lit(1)), lit(chunk_bytes)
    )
    chunks = transform(
        chunk_starts, lambda start: substring(payload, start, chunk_bytes)
    )
    return records.select(
        "record_id",
        posexplode(chunks).alias("chunk_no", "data"),
        map_filter(headers, lambda _, value: value.isNotNull()).alias("headers"),
        "http_head",
    )


def write_archives(chunks: DataFrame, folder: str, in_order: bool = False) -> DataFrame:
    """Write a chunk table to a new folder, one ``.warc.gz`` file per non-empty partition.

    Returns the ``path``, ``start`` and ``end`` of file splits that can be read independently.
    Each file is written under a temporary name and renamed once complete, so task retries leave no
    partial or duplicate records. A record with missing or corrupt chunks fails the write.

    Args:
        in_order: Whether each record's chunks are already contiguous and sorted, as in the output
            of :func:`build_page_records` or :func:`read_archives`. If false, chunks are
            repartitioned by record, deduplicated and sorted.
    """
    if Folder(chunks.sparkSession, folder).names("[!._]*"):
        raise ValueError(f"{folder} is not empty")
    chunks = chunks.select("record_id", "chunk_no", "headers", "http_head", "data")
    if not in_order:
        chunks = chunks.repartition("record_id").dropDuplicates(
            ["record_id", "chunk_no"]
        )
        chunks = chunks.sortWithinPartitions("record_id", "chunk_no")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, 64)
            for batch in batches
            for offset in range(0, len(batch), 64)
        )
        rows = chain.from_iterable(batch_slice.to_pylist() for batch_slice in slices)
        if (first_row := next(rows, None)) is None:
            return
        fs, base_dir = _resolve_filesystem(folder)
        name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        temp_path = f"{base_dir}/.{name}.{uuid.uuid4().hex}"
        split_offsets = [0]
        fs.create_dir(base_dir)
        with fs.open_output_stream(temp_path, None, buffer_size=BATCH_BYTES) as sink:
            for first_chunk in chain([first_row], rows):
                if sink.tell() - split_offsets[-1] >= SPLIT_BYTES:
                    split_offsets.append(sink.tell())
                _write_record(first_chunk, rows, sink)
            split_offsets.append(sink.tell())
        # Never overwrite another attempt's file: it has the same records, but their order may differ.
        if (existing_file := fs.get_file_info(f"{base_dir}/{name}")).is_file:
            fs.delete_file(temp_path)
            split_offsets = [0, existing_file.size]
        else:
            fs.move(temp_path, f"{base_dir}/{name}")
        paths = [f"{folder.rstrip('/')}/{name}"] * (len(split_offsets) - 1)
        yield pa.record_batch(
            {"path": paths, "start": split_offsets[:-1], "end": split_offsets[1:]}
        )

    return materialize(
        chunks.mapInArrow(write_partition, "path string, start long, end long")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's ``.warc`` and ``.warc.gz`` files as splits for :func:`read_archives`."""
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.select(
        "path", lit(0).cast("long").alias("start"), col("length").alias("end")
    )


def read_archives(splits: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the file splits returned by :func:`write_archives` or :func:`list_archives`.

    ``bytes_so_far`` and ``digest_so_far`` are cumulative, so the ``is_last`` chunk describes the
    whole payload. On that chunk, ``intact`` indicates whether the payload matches the record's
    declared SHA-1, and is null if there is none to compare. An empty payload yields one empty chunk.
    Repeated header values are joined with newlines. A truncated or malformed archive fails the read.
    """
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            for chunk in _read_part(**split, chunk_bytes=chunk_bytes):
                buffer.append(chunk)
                buffered_bytes += (
                    len(chunk["data"])
                    + len(chunk["http_head"])
                    + 100 * len(chunk["headers"])
                )
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    splits = splits.select("path", "start", "end")
    return splits.repartitionByRange(
        max(1, splits.count()), "path", "start"
    ).mapInArrow(read_partition, CHUNK_SCHEMA)


def build_page_index(chunks: DataFrame) -> DataFrame:
    """Build an index of archived pages from :func:`read_archives` output, one row per record.

    ``payload_bytes`` and ``payload_digest`` are computed from the stored payload. A revisit takes
    them from the response it ``refers_to``; all three columns are null if that response is missing.
    """
    headers = col("headers")
    records = chunks.where("is_last").select(
        headers[PAGE_HEADER].cast("long").alias("page_id"),
        headers["WARC-Type"].alias("record_type"),
        coalesce(headers["WARC-Refers-To"], "record_id").alias("holder"),
        col("bytes_so_far").alias("payload_bytes"),
        col("digest_so_far").alias("payload_digest"),
    )
    records = materialize(records)
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = records.where(col("record_type") == "response")
    payload_lookup = responses.select(
        "holder", *payload_cols, col("page_id").alias("refers_to")
    ).distinct()
    revisits = records.where(col("record_type") == "revisit").drop(*payload_cols)
    resolved_revisits = split_join(revisits, payload_lookup, ["holder"], "left")
    index = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return index.select("page_id", *payload_cols, "record_type", "refers_to")


def _uuid(name: Column) -> Column:
    """Build a name-based UUID formatted as a WARC record id."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    local_path = re.sub("^file:/+", "/", path)
    if local_path.startswith("/"):
        return pyarrow.fs.LocalFileSystem(), local_path
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def _write_record(
    first_chunk: dict, remaining_chunks: Iterator[dict], sink: pa.NativeFile
) -> None:
    """Write a record as one gzip member, consuming chunks until its content length is reached."""
    headers = dict(first_chunk["headers"])
    lines = [
        f"{name}: {value}"
        for name, values in headers.items()
        for value in values.split("\n")
    ]
    http_head = first_chunk["http_head"] or b""
    compressor = zlib.compressobj(GZIP_LEVEL, wbits=GZIP_FORMAT)
    digest = hashlib.sha1()
    sink.write(
        compressor.compress(
            "\r\n".join([VERSION_LINE, *lines, "", ""]).encode() + http_head
        )
    )
    normalized_headers = {name.lower(): value for name, value in headers.items()}
    remaining_bytes = int(normalized_headers["content-length"]) - len(http_head)
    record_id = first_chunk["record_id"]
    for chunk_no, chunk in enumerate(chain([first_chunk], remaining_chunks)):
        if (chunk["record_id"], chunk["chunk_no"]) != (record_id, chunk_no):
            raise ValueError(f"record {record_id} lacks its chunk {chunk_no}")
        data = chunk["data"] or b""
        digest.update(data)
        sink.write(compressor.compress(data))
        if (remaining_bytes := remaining_bytes - len(data)) <= 0:
            break
    if (
        remaining_bytes
        or _matches_declared_digest(normalized_headers, digest.digest()) is False
    ):
        raise ValueError(
            f"the chunks of record {record_id} differ from its length or digest"
        )
    sink.write(compressor.compress(RECORD_END) + compressor.flush())


def _read_part(path: str, start: int, end: int, chunk_bytes: int) -> Iterator[dict]:
    fs, fs_path = _resolve_filesystem(path)
    with fs.open_input_file(fs_path) as file:
        raw = file.get_stream(start, end - start)
        stream = gzip.open(raw) if path.endswith(".gz") else BufferedReader(raw)
        while line := stream.readline(MAX_HEADER_BYTES):
            if line.startswith(b"WARC/"):
                yield from _read_record(stream, chunk_bytes)
            elif line.strip():
                raise ValueError(
                    f"{path} has {line[:40]!r} where a record should start"
                )


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield one record's chunks. The stream must be positioned just after the version line."""
    headers: dict[str, str] = {}
    header_text = _read_header(stream, MAX_HEADER_BYTES).decode(errors="replace")
    for line in re.sub(r"\r?\n[ \t]+", " ", header_text).strip().split("\n"):
        name, _, value = map(str.strip, line.partition(":"))
        headers[name] = f"{headers[name]}\n{value}" if name in headers else value
    normalized_headers = {name.lower(): value for name, value in headers.items()}
    record_id = normalized_headers.get("warc-record-id")
    length = normalized_headers.get("content-length", "")
    if not length.isdecimal():
        raise ValueError(f"record {record_id} has no length")
    is_http = normalized_headers.get("content-type", "").startswith("application/http")
    http_head = (
        _read_header(stream, min(int(length), MAX_HEADER_BYTES)) if is_http else b""
    )

    payload_bytes = int(length) - len(http_head)
    bytes_read = 0
    digest = hashlib.sha1()
    for chunk_no in count():
        data = stream.read(read_size := min(chunk_bytes, payload_bytes - bytes_read))
        if len(data) < read_size:
            raise ValueError(f"record {record_id} is cut short")
        digest.update(data)
        bytes_read += read_size
        yield {
            "record_id": record_id,
            "chunk_no": chunk_no,
            "headers": headers,
            "http_head": http_head,
            "data": data,
            "bytes_so_far": bytes_read,
            "digest_so_far": digest.hexdigest(),
            "is_last": bytes_read == payload_bytes,
            "intact": (
                _matches_declared_digest(normalized_headers, digest.digest())
                if bytes_read == payload_bytes
                else None
            ),
        }
        if bytes_read == payload_bytes:
            return


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, but no more than ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _matches_declared_digest(headers: dict[str, str], digest: bytes) -> bool | None:
    """Check ``digest`` against the record's declared SHA-1, in hexadecimal or Base32.

    Returns ``None`` for revisit records and records that declare no SHA-1.
    """
    algorithm, _, declared = (
        headers.get("warc-payload-digest", "").lower().partition(":")
    )
    if algorithm != "sha1" or headers.get("warc-type") == "revisit":
        return None
    return (
        declared == digest.hex()
        or declared == base64.b32encode(digest).decode().lower()
    )

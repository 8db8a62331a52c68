"""Write web pages as WARC archives and read compressed archives in parallel splits.

Records follow WARC 1.1, with one gzip member per record. Executors open the files through PyArrow,
so the folder must be accessible to PyArrow on every executor: a shared mount, HDFS, S3, Google Cloud
Storage or Azure.
"""

from __future__ import annotations

import argparse
import base64
import gzip
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import count
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from notetriage.errors import ConfigurationError
from notetriage.llm.corpus import (
    explode_copies,
    skew_safe_left_join,
    text_or_empty,
    with_group_totals,
)
from notetriage.session import SESSION_DEFAULTS
from notetriage.sources.files import SUCCESS_MARKER, Folder
from notetriage.sources.scratch import ScratchTable, create_scratch_folder

MIN_REVISIT_BYTES = 1000

_MIN_BYTES_PER_TASK = 1 << 20
_MOST_REPEATS_PER_TASK = 10_000

RECORD_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("offset", pa.int64()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
    ]
)
PAGE_ID_FIELD = "Page-ID"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Upper bound on a stored (uncompressed) deflate block, after which a new block header is required.
_MAX_STORED_BLOCK_BYTES = 1 << 16
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
_BATCH_BYTES = 4 << 20
# Estimated memory overhead per record, excluding the payload.
_RECORD_BYTES = 1000

# DuckDB equivalent of ``archived_pages``, used as the reference in tests.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM payloads
"""


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write ``pages`` as WARC archives, read them back, and summarise each page's record."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    folder = folder or create_scratch_folder(spark, "archives").path
    write_archives(pages, folder)
    return describe_captures(read_archives(spark, folder))


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to an empty folder and return the files written.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    becomes the response, and all others, including duplicates of that row, become revisits. A null html
    is written as an empty payload and a null url as ``about:blank``. A null id is omitted from the
    record and sorts before any other id. Other columns are ignored, and empty input produces no archives.
    """
    output_dir = Folder(pages.sparkSession, folder)
    if output_dir.names():
        raise ConfigurationError(f"{folder} is not empty")
    _check_accessible(output_dir.uri())
    output_dir.create()
    payload = text_or_empty("html").cast("binary")
    page = F.struct(
        F.col("page_id").cast("long").alias("id"),
        F.make_valid_utf8(text_or_empty("url")).alias("url"),
    )
    keyed = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )

    # Duplicate rows get the same salt. If there are many, count and number them first to avoid skew.
    if (
        keyed.groupBy("page")
        .count()
        .where(F.col("count") > _MOST_REPEATS_PER_TASK)
        .isEmpty()
    ):
        numbered = keyed.withColumn("copy", F.lit(1))
    else:
        copy_counts = keyed.groupBy("page", "digest", "payload").agg(
            F.count("*").alias("copies")
        )
        numbered = explode_copies(copy_counts, spread_by=F.xxhash64("page", "digest"))
    captures = numbered.withColumn("capture", F.struct("page", "copy"))
    with_original = with_group_totals(
        captures, "digest", spread_by="capture", original=(F.max, "page")
    )

    duplicate_window = Window.partitionBy("digest", "salt", "capture").orderBy(
        "capture"
    )
    copy_number = F.col("copy") + F.row_number().over(duplicate_window) - 1
    is_original = (F.col("page") == F.col("original")) & (F.col("copy") == 1)
    is_revisit = ~is_original & (F.length("payload") >= min_revisit_bytes)
    records = with_original.withColumn("copy", copy_number).select(
        F.col("page.id").alias("page_id"),
        "page.url",
        "payload",
        _record_id(F.col("page"), F.col("copy")).alias("record_id"),
        F.when(is_revisit, _record_id(F.col("original"), F.lit(1))).alias("refers_to"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        write_files, folder=output_dir.uri(), date=date, file_bytes=file_bytes
    )
    files = ScratchTable(
        records.mapInArrow(write_partition, "path string, records long, bytes long")
    ).rows
    output_dir.touch(SUCCESS_MARKER)
    return files


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = 16 << 20
) -> DataFrame:
    """Read the records of every ``*.warc.gz`` matched by a file name, folder or glob.

    Files are split into byte ranges. A task scans its range for the gzip magic, validates each candidate
    by inflating it and parsing the record header, and emits the records that start in the range.
    The result does not depend on ``range_bytes``. A file compressed as a single member is not
    splittable, but its task still holds only a few records in memory at a time.

    Returns ``path, offset, record_type, record_id, refers_to, url, page_id, headers, payload``. HTTP
    headers are stripped from the payload, which is otherwise unchanged. Each run of corrupt bytes
    produces one row of type ``damaged``. A folder without archives produces no rows.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = ScratchTable(
        reader.load(path).select("path", "length"),
        size=F.sum("length"),
        first=F.min("path"),
    )
    if files.totals["first"]:
        _check_accessible(files.totals["first"])
    start = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    ).alias("start")
    split_starts = files.rows.where(F.col("length") > 0).select("path", start)
    n_tasks = math.ceil(
        (files.totals["size"] or 0) / max(range_bytes, _MIN_BYTES_PER_TASK)
    )
    records = (
        split_starts.withColumn("end", F.col("start") + range_bytes)
        .repartition(max(n_tasks, spark.sparkContext.defaultParallelism))
        .mapInArrow(read_ranges, from_arrow_schema(RECORD_SCHEMA))
    )
    headers = F.col("headers")
    return records.select(
        "path",
        "offset",
        F.coalesce(headers["warc-type"], F.lit("damaged")).alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        headers[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        "headers",
        "payload",
    )


def describe_captures(records: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to`` per response or revisit.

    Size and SHA-1 are computed from the stored payload. A revisit uses the payload of its response, and
    ``refers_to`` is that response's ``page_id``. All three are null if the response is missing.
    """
    summary = F.struct(
        "page_id",
        F.length("payload").cast("long").alias("bytes"),
        F.sha1("payload").alias("digest"),
    )
    captures = ScratchTable(
        records.select("record_type", "record_id", "refers_to", summary.alias("own"))
    ).rows
    responses = captures.where(F.col("record_type") == "response")
    originals = responses.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max("own").alias("stored")
    )
    revisits = skew_safe_left_join(
        captures.where(F.col("record_type") == "revisit"),
        originals,
        "refers_to",
        "record_id",
    )
    return revisits.unionByName(responses.withColumn("stored", F.col("own"))).select(
        "own.page_id",
        F.col("stored.bytes").alias("payload_bytes"),
        F.col("stored.digest").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("stored.page_id")).alias(
            "refers_to"
        ),
    )


def _record_id(page: Column, copy_number: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without an extra join."""
    name_hash = F.md5(F.concat_ws(" ", F.to_json(page), F.hex("digest"), copy_number))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def write_files(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write one partition's pages and yield ``(path, records, bytes)`` for each file.

    Each file is written to a hidden temporary path and renamed once complete, so readers never see
    partial output from a failed attempt. Retries are idempotent: they produce the same names and bytes.
    """
    filesystem, directory = _resolve_filesystem(folder)
    members = (
        _encode_record(page, date) for batch in batches for page in _iter_pages(batch)
    )
    member = next(members, None)
    for file_index in count():
        if member is None:
            return
        name = f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
        temp_path = f"{directory}/.{uuid.uuid4().hex}.open"
        n_records = size = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_READ_BYTES
        ) as file:
            while member is not None and size < file_bytes:
                file.write(member)
                n_records, size, member = (
                    n_records + 1,
                    size + len(member),
                    next(members, None),
                )
        filesystem.move(temp_path, f"{directory}/{name}")
        yield pa.record_batch(
            {"path": [f"{folder}/{name}"], "records": [n_records], "bytes": [size]}
        )


def read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the records that start in each ``(path, start, end)`` split. Corrupt data yields a row with null headers."""
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        filesystem, path = _resolve_filesystem(split["path"])
        with filesystem.open_input_file(path) as file:
            for offset, headers, payload in Archive(file).records(
                split["start"], split["end"]
            ):
                rows.append(
                    {
                        "path": split["path"],
                        "offset": offset,
                        "headers": headers,
                        "payload": payload,
                    }
                )
                buffered_bytes += len(payload or b"") + _RECORD_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


class _GzipMember(NamedTuple):
    start: int
    end: int
    records: Iterable[tuple[dict[str, str], bytes]]


class _InvalidMemberError(Exception):
    """The bytes at a candidate offset are not a gzip member containing complete records."""


class Archive:
    """Reader for a compressed archive that can start at any byte offset."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(
        self, start: int, end: int
    ) -> Iterator[tuple[int, dict | None, bytes | None]]:
        """Yield ``(offset, headers, payload)`` for the range, matching a sequential read of the file.

        If corrupt data follows a record, the range that owns that record yields ``(offset, None, None)``
        and resumes at the next valid member. The first range does the same if the file starts with corrupt data.
        """
        expected_offset = 0 if start == 0 else None
        for member in self._members(self._safe_start(start, end), end):
            if expected_offset not in (None, member.start):
                yield expected_offset, None, None
            if member.start >= start:
                yield from ((member.start, *record) for record in member.records)
                expected_offset = member.end
        if (
            expected_offset not in (None, self._size)
            and self._member_at(expected_offset) is None
        ):
            yield expected_offset, None, None

    def _safe_start(self, start: int, end: int) -> int:
        """Return the offset of a top-level member at or before the first member in the range.

        An archive nested in a record's payload may be stored verbatim, which makes its members look
        valid. However, a contiguous chain of them cannot be longer than one stored deflate block. If
        the chain from the first candidate ends within that length, the search restarts further back.
        """
        lookback = 0
        while lookback < start:
            first_member = member = next(self._members(start - lookback, end), None)
            if first_member is None:
                return end
            while (
                member
                and member.end < self._size
                and member.end - first_member.start <= _MAX_STORED_BLOCK_BYTES
            ):
                member = self._member_at(member.end)
            if member:
                return first_member.start
            lookback = max(2 * lookback, _MAX_STORED_BLOCK_BYTES)
        return 0

    def _members(self, start: int, end: int) -> Iterator[_GzipMember]:
        while (candidate := self._find_magic(start, end)) is not None:
            member = self._member_at(candidate)
            start = member.end if member else candidate + 1
            if member:
                yield member

    def _find_magic(self, start: int, end: int) -> int | None:
        for offset in range(start, min(end, self._size), _INFLATE_BYTES):
            index = self._read(
                offset, min(_INFLATE_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            ).find(_GZIP_MAGIC)
            if index >= 0:
                return offset + index
        return None

    def _member_at(self, start: int) -> _GzipMember | None:
        """Return the member at ``start`` if it inflates, passes its checksum and contains complete records.

        A large multi-record member is not buffered. It is inflated again lazily when its records are read.
        """
        records, n_records, buffered_bytes = [], 0, 0
        try:
            for end, parsed in self._inflate(start):
                n_records += len(parsed)
                if buffered_bytes < _BATCH_BYTES:
                    records += parsed
                    buffered_bytes += sum(
                        len(payload) + _RECORD_BYTES for _, payload in parsed
                    )
        except (zlib.error, _InvalidMemberError):
            return None
        if len(records) < n_records:
            return _GzipMember(
                start,
                end,
                (record for _, parsed in self._inflate(start) for record in parsed),
            )
        return _GzipMember(start, end, records) if records else None

    def _inflate(
        self, start: int
    ) -> Iterator[tuple[int, list[tuple[dict[str, str], bytes]]]]:
        """Inflate a member in chunks, yielding the offset reached and the records completed by each chunk."""
        inflater = zlib.decompressobj(wbits=31)
        content = bytearray()
        position = start
        while not inflater.eof:
            data = self._read(position, _INFLATE_BYTES)
            position += len(data)
            content += inflater.decompress(data)
            parsed = list(iter(partial(_pop_record, content), None))
            if not data or inflater.eof and content:
                raise _InvalidMemberError
            yield position - len(inflater.unused_data), parsed

    def _read(self, start: int, length: int) -> bytes:
        end = min(start + length, self._size)
        if (
            not self._buffer_start
            <= start
            <= end
            <= self._buffer_start + len(self._buffer)
        ):
            self._buffer, self._buffer_start = (
                self._file.read_at(_READ_BYTES, start),
                start,
            )
        return self._buffer[start - self._buffer_start : end - self._buffer_start]


def _pop_record(content: bytearray) -> tuple[dict[str, str], bytes] | None:
    """Pop the first record from ``content`` if complete, lowercasing field names and stripping HTTP headers."""
    if not _VERSION_PREFIX.startswith(content[: len(_VERSION_PREFIX)]):
        raise _InvalidMemberError
    if (header_end := content.find(_BLANK_LINE)) < 0:
        return None
    lines = re.sub(
        r"\r\n[ \t]+", " ", content[:header_end].decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (x.partition(":") for x in lines[1:])
    }
    if "warc-type" not in headers or not re.fullmatch(
        "[0-9]{1,18}", headers.get("content-length", "")
    ):
        raise _InvalidMemberError
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(headers["content-length"])
    if len(content) < block_end + len(_BLANK_LINE):
        return None
    if not content.startswith(_BLANK_LINE, block_end):
        raise _InvalidMemberError
    block = bytes(content[block_start:block_end])
    del content[: block_end + len(_BLANK_LINE)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(_BLANK_LINE)[2] if is_http else block


def _encode_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE,
        compresslevel=3,
        mtime=0,
    )


def _iter_pages(batch: pa.RecordBatch) -> Iterator[dict]:
    for offset in range(0, batch.num_rows, 256):
        yield from batch.slice(offset, 256).to_pylist()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Spark-style URI (with a scheme, not percent-encoded)."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{quote(rest, safe='/:@')}"
    )


def _check_accessible(uri: str) -> None:
    """Fail fast if PyArrow cannot access a URI, e.g. one that needs Spark's own file systems or credentials."""
    try:
        filesystem, path = _resolve_filesystem(uri)
        filesystem.get_file_info(path)
    except (OSError, pa.ArrowException) as error:
        raise ConfigurationError(
            f"Archives are opened through PyArrow, which cannot reach {uri}"
        ) from error


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Write pages as WARC archives, or read archives into a table."
    )
    parser.add_argument("action", choices=["write", "read"])
    parser.add_argument(
        "source",
        help="Parquet table with page_id, url and html; or the archives to read",
    )
    parser.add_argument(
        "output", help="new folder for the archives, or for their records"
    )
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("warc").config(map=SESSION_DEFAULTS).getOrCreate()
    )
    if args.action == "write":
        write_archives(spark.read.parquet(args.source), args.output)
    else:
        read_archives(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()

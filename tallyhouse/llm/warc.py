"""Read and write web archives (ISO 28500, WARC 1.1) with one gzip member per record.

Tasks stream archives through `pyarrow.fs`, so any shared filesystem it supports can be used. Each task keeps only
one batch of records in memory, regardless of archive size.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.batches import SLICE_BYTES, limit_arrow_batches
from tallyhouse.operators.skew import join_lookup
from tallyhouse.storage import Location

ARCHIVE_BYTES = 256 << 20
# Non-standard header fields that link a record to its source row.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
MANIFEST_SCHEMA = pa.schema(
    {"path": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "error": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = zlib.MAX_WBITS + 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES, _MAX_LINE_BYTES = 64 << 10, 64 << 20


class CorruptRecordError(Exception):
    """Raised when a record has invalid framing or fails digest validation."""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row under a new `output_dir` and return the archive manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a
    response and the others as revisits that refer to it. Rows tied for that id are all responses; null ids sort lowest.
    Null html becomes an empty payload, a null url becomes `about:blank`, and other columns are ignored. Empty input
    produces no archives.

    Each task attempt writes its own files. Only files listed in the manifest, which Spark commits as a whole, are valid.
    """
    spark = pages.sparkSession
    limit_arrow_batches(spark)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    duplicates = (
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("n_pages"),
        )
        .where("n_pages > 1")
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_batches,
        (Location(spark, output_dir) / "archives").uri(),
        date,
        archive_bytes,
    )
    manifest = join_lookup(hashed_pages, duplicates, ["content"], "left").mapInArrow(
        write_partition, from_arrow_schema(MANIFEST_SCHEMA)
    )
    manifest.write.parquet(
        manifest_path := str(Location(spark, output_dir) / "manifest")
    )
    return spark.read.schema(manifest.schema).parquet(manifest_path)


def read_archives(archives: DataFrame) -> DataFrame:
    """Sequentially read each archive URI in the `path` column into rows matching `RECORD_SCHEMA`.

    `offset` is the start of the record's gzip member, and `headers` has lowercase names. `payload` is the content block
    without any HTTP headers. A revisit has no payload; its `payload_bytes` is the declared HTTP Content-Length. A
    corrupt record yields a row with `error` set, and reading resumes at the next member. Null paths are skipped,
    duplicate paths are read again, empty files yield no records, and other columns are ignored.
    """
    paths = archives.select("path").where(col("path").isNotNull())
    return paths.repartition(max(paths.count(), 1)).mapInArrow(
        _read_batches, from_arrow_schema(RECORD_SCHEMA)
    )


def read_records(stream: io.RawIOBase) -> Iterator[dict]:
    """Yield the records of a single archive from a seekable stream."""
    read_ahead = b""
    while read_ahead := read_ahead or stream.read(_CHUNK_BYTES):
        offset = stream.tell() - len(read_ahead)
        member = _GzipMemberReader(stream, read_ahead)
        try:
            record = _try_parse_record(io.BufferedReader(member))
            read_ahead = member.finish()
        except zlib.error as error:
            record, read_ahead = {
                "error": f"broken gzip member: {error}"
            }, _find_next_member(stream, offset + 1)
        yield {"offset": offset, **record}


class _GzipMemberReader(io.RawIOBase):
    """A reader that lazily decompresses a single gzip member."""

    def __init__(self, stream: io.RawIOBase, read_ahead: bytes):
        self._stream = stream
        self._ahead = read_ahead
        self._inflater = zlib.decompressobj(_GZIP)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._inflate(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def finish(self) -> bytes:
        """Consume the rest of the member and return any bytes read past its end."""
        while self._inflate(_CHUNK_BYTES):
            pass
        return self._inflater.unused_data

    def _inflate(self, max_bytes: int) -> bytes:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._ahead or self._stream.read(_CHUNK_BYTES)
            data, self._ahead = (
                self._inflater.decompress(compressed, max_bytes),
                self._inflater.unconsumed_tail,
            )
            if not (compressed or data or self._inflater.eof):
                raise zlib.error("the archive ends inside it")
        return data


def _find_next_member(stream: io.RawIOBase, offset: int) -> bytes:
    """Scan from `offset` for the next gzip magic number and return the buffered bytes starting at it."""
    stream.seek(offset)
    buffer = b""
    while chunk := stream.read(_CHUNK_BYTES):
        buffer = buffer[-len(_GZIP_MAGIC) :] + chunk
        if (magic_index := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[magic_index:]
    return b""


def _try_parse_record(member: io.BufferedReader) -> dict:
    try:
        return _validate_record(*_read_headers_and_block(member))
    except CorruptRecordError as error:
        return {"error": str(error)}


def _read_headers_and_block(member: io.BufferedReader) -> tuple[dict[str, str], bytes]:
    """Parse a record's WARC headers and read its content block of Content-Length bytes."""
    if not member.readline(_MAX_LINE_BYTES).startswith(b"WARC/"):
        raise CorruptRecordError("no WARC version line")
    headers, name = {}, ""
    while (
        line := member.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and headers:
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.strip().lower()] = value.strip()
    if (remaining_bytes := _parse_length(headers.get("content-length", ""))) is None:
        raise CorruptRecordError("no valid Content-Length")
    chunks = []
    while chunk := member.read(min(remaining_bytes, SLICE_BYTES)):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    if remaining_bytes or member.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise CorruptRecordError("the member isn't one record of its Content-Length")
    return headers, b"".join(chunks)


def _validate_record(headers: dict[str, str], block: bytes) -> dict:
    _check_digest(headers, "warc-block-digest", block)
    http_headers, payload = b"", block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_headers, _, payload = block.partition(_BLANK_LINE)
    record = {"record_type": headers.get("warc-type"), "headers": list(headers.items())}
    if record["record_type"] == "revisit":
        length_match = re.search(
            r"(?im)^content-length: *(\S+)", http_headers.decode("latin-1")
        )
        return {
            **record,
            "payload_bytes": _parse_length(length_match[1]) if length_match else None,
        }
    # Truncated and segmented records carry the digest of the full payload, so it can't be verified here.
    if "warc-truncated" not in headers and "warc-segment-number" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return {**record, "payload": payload, "payload_bytes": len(payload)}


def _parse_length(text: str) -> int | None:
    return int(text) if re.fullmatch("[0-9]{1,18}", text) else None


def _check_digest(headers: Mapping[str, str], field: str, data: bytes) -> None:
    if field not in headers:
        return
    algorithm, _, expected_digest = headers[field].lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        raise CorruptRecordError(f"{field} has an unknown algorithm")
    digest = hashlib.new(algorithm, data).digest()
    if expected_digest.rstrip("=") not in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    ):
        raise CorruptRecordError(f"{field} doesn't match")


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        fs, path = FileSystem.from_uri(uri)
        buffered_records, n_bytes = [], 0
        with fs.open_input_file(path) as stream:
            for record in read_records(stream):
                buffered_records.append({"path": uri, **record})
                n_bytes += len(record.get("payload", b"")) + 1000
                if n_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_records, RECORD_SCHEMA)
                    buffered_records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_records, RECORD_SCHEMA)


def _write_batches(
    folder_uri: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(folder_uri)
    members = (
        zlib.compress(_serialize_page_record(page, date), wbits=_GZIP)
        for batch in batches
        for page in batch.to_pylist()
    )
    for first_member in members:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        n_bytes = 0
        fs.create_dir(folder)
        with fs.open_output_stream(
            f"{folder}/{file_name}", compression=None, buffer_size=SLICE_BYTES
        ) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                n_records, n_bytes = n_records + 1, n_bytes + len(member)
                if n_bytes >= archive_bytes:
                    break
        yield pa.record_batch(
            [[f"{folder_uri}/{file_name}"], [n_records], [n_bytes]],
            schema=MANIFEST_SCHEMA,
        )


def _serialize_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block = http_headers + _BLANK_LINE + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _build_record_id(page, page["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page),
        PAGE_ID: page["page_id"],
        "WARC-Block-Digest": _compute_digest(block),
        "WARC-Payload-Digest": _compute_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(original, page["content"], date),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _build_record_id(page: dict, content_hash: bytes, date: str) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by any task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, str((page['page_id'], page['url'], content_hash.hex(), date))).urn}>"


def _escape_target_uri(page: dict) -> str:
    """Percent-encode the page URL so it is safe to use in a header line."""
    return quote(page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;=")


def _compute_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"

import base64
import gzip
import io
import random
from hashlib import sha1, sha256

import pytest

from tallyhouse.llm import jobs, warc
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_marker_columns
from tests.support import assert_rows_equal, make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(block=b"hello", *headers, length=None):
    """Build a synthetic WARC record as a gzip member, mimicking a third-party writer."""
    lines = [
        "WARC/1.0",
        "warc-type: resource",
        f"Content-Length: {len(block) if length is None else length}",
        *headers,
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", mtime=0
    )


def read(*members):
    return list(warc.read_records(io.BytesIO(b"".join(members))))


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_duplicate_payloads_are_stored_as_revisit_records(
    spark, either_size, source, output, min_bytes
):
    htmls = [
        *EDGE_CASE_TEXTS,
        *["<p>hot</p>"] * 30,
        "one",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(0, 200_000),
    ]
    rows = [(n, f"https://site.example/{n}", html) for n, html in enumerate(htmls)]
    rows += [
        (99, None, "twice"),
        (99, None, "twice"),
        (None, "a\r\nWARC-Type: x", "twice"),
        (None, "", "no id"),
    ]
    pages_df = with_marker_columns(
        make_df(spark, rows, PAGES_SCHEMA), "payload", "content", "original"
    )
    pages_df.write.parquet(str(source / "pages.parquet"))
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        max_page_id = max(
            (
                n
                for n, _, other_html in rows
                if n is not None and (other_html or "") == (html or "")
            ),
            default=None,
        )
        type_and_ref = (
            ("revisit", max_page_id)
            if page_id != max_page_id and len(payload) >= min_bytes
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert_rows_equal(
        jobs.archive_pages(
            spark, str(source), str(output), min_revisit_bytes=min_bytes
        ),
        expected,
    )


def test_archives_roll_over_and_offsets_point_to_record_starts(spark, tmp_path):
    rows = [
        (n, f"https://site.example/{n}", generate_text(n % 15, 300)) for n in range(20)
    ]
    manifest_df = warc.write_archives(
        make_df(spark, rows, PAGES_SCHEMA, 1),
        str(tmp_path / "a b é"),
        archive_bytes=4000,
    )
    records = warc.read_archives(
        manifest_df.union(make_df(spark, [(None, 0, 0)], manifest_df.schema.toDDL()))
    ).collect()
    assert (
        manifest_df.count() > 3
        and sum(row.n_records for row in manifest_df.collect()) == len(records) == 20
    )
    records_by_id = {row.headers["warc-record-id"]: row for row in records}
    for row in records:
        response = records_by_id[
            row.headers.get("warc-refers-to", row.headers["warc-record-id"])
        ]
        assert response.payload.decode() == rows[int(row.headers["page-id"])][2]
        archive = (
            tmp_path / "a b é" / "archives" / row.path.rpartition("/")[2]
        ).read_bytes()
        assert gzip.decompress(archive[row.offset :]).startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}".encode()
        )


def test_empty_input_produces_no_records(spark, output):
    assert (
        warc.read_archives(
            warc.write_archives(make_df(spark, [], PAGES_SCHEMA), str(output))
        ).collect()
        == read()
        == []
    )


def test_reads_third_party_records_across_chunk_boundaries():
    large_payload = random.Random(0).randbytes(300_000)
    digest_header = f"WARC-Block-Digest: sha256:{sha256(large_payload).hexdigest()}"
    records = read(
        record(large_payload, digest_header),
        record(b"", "Note: folded", "\tline"),
        record(bytes(5_000_000)),
    )
    assert [row["payload"] for row in records] == [large_payload, b"", bytes(5_000_000)]
    assert ("note", "folded line") in records[1]["headers"]


# These gzip members are intentionally corrupt.
@pytest.mark.parametrize(
    ("member", "error"),
    [
        (record(length=4), "Content-Length"),
        (record(length=10**15), "Content-Length"),
        (record(length="x"), "Content-Length"),
        (record(b"hello", "WARC-Block-Digest: sha1:AAAA"), "warc-block-digest"),
        (record(b"hello", "WARC-Payload-Digest: sha1:AAAA"), "warc-payload-digest"),
        (gzip.compress(b"no record", mtime=0), "version"),
        (record()[:-8] + bytes(8), "gzip"),
        (record()[:30], "gzip"),
        (b"not gzip", "gzip"),
    ],
    ids=range(9),
)
def test_reader_reports_corrupt_record_and_continues(member, error):
    before, corrupt, after = read(record(b"before"), member, record(b"after"))
    assert (before["payload"], after["payload"]) == (b"before", b"after")
    assert error in corrupt["error"] and after["offset"] == corrupt["offset"] + len(
        member
    )
    assert [error in row["error"] for row in read(member)] == [True]

"""Tests for WARC archives using round trips and reference SQL."""

import io
import json
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import lit

from tallyhouse.definitions import load_definition
from tallyhouse.llm import queries, warc
from tallyhouse.llm.seekable_zstd import FrameReader
from tests.llm import made_up
from tests.support import assert_matches_sql, assert_same_rows

PAGE_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
)
# Synthetic pages. One URL and one payload deliberately contain WARC record syntax.
ROWS = [
    *[(n, f"https://example.org/{n}", f"<p>{n % 7}</p>" * 200) for n in range(40)],
    (
        50,
        "https://example.org/a b\r\nWARC-Type: revisit",
        "x\r\n\r\nWARC/1.1\r\nContent-Length: 0",
    ),
    (51, None, None),
    (52, "", ""),
    (53, "https://example.org/é", "é" * 500),
    (54, None, "é" * 500),
    (54, None, "é" * 500),
    (None, None, "é" * 500),
    (55, None, "s" * 999),
    (56, None, "s" * 999),
    (None, None, "n" * 2000),
    (None, None, "n" * 2000),
    (3, None, "long " * 400_000),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "out"
    pages_df = made_up.frame(spark, ROWS, PAGE_SCHEMA).withColumns(
        {"digest": lit(0), "payload": lit(0)}
    )
    captured_at = datetime(2025, 1, 2, tzinfo=UTC)
    return archive_dir, warc.write_archive(
        pages_df, str(archive_dir), 1000, 2000, 6000, captured_at
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_archive_listing_matches_reference_sql(spark, tmp_path, rows):
    data_dir = made_up.write_input_tables(
        tmp_path, pages=made_up.table(rows, PAGE_SCHEMA)
    )
    listing_df = queries.archived_pages(spark, data_dir)
    assert_matches_sql(listing_df, data_dir, load_definition("archived_pages"))


def test_round_trip_restores_all_payloads(spark, archive):
    records = warc.read_archive(spark, str(archive[0])).collect()
    payloads = {
        (r.page_id, r.payload_digest): r.payload
        for r in records
        if r.payload is not None
    }
    restored = [
        (
            r.page_id,
            payloads[
                r.page_id if r.refers_to is None else r.refers_to, r.payload_digest
            ],
        )
        for r in records
    ]
    expected = [(page_id, (html or "").encode()) for page_id, _, html in ROWS]
    assert sorted(restored, key=repr) == sorted(expected, key=repr)


def test_bundles_are_valid_zstd_with_embedded_index(archive):
    archive_dir, index_df = archive
    entries = index_df.collect()
    assert len({entry.bundle for entry in entries}) > 3 and any(
        entry.offset for entry in entries
    )
    for entry in entries:
        data = (archive_dir / entry.bundle).read_bytes()
        frames = FrameReader(io.BytesIO(data))
        record = frames.content(entry.frame)[entry.offset : entry.offset + entry.length]
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert (
            f"<{entry.record_id}>\r\nWARC-Date: 2025-01-02T00:00:00Z".encode() in record
        )
        location = {
            name: entry[name] for name in ("record_id", "frame", "offset", "length")
        }
        assert location in json.loads(frames.content(len(frames) - 1))
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        assert decompressed == b"".join(map(frames.content, range(len(frames) - 1)))
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(io.BytesIO(data[:-1]))


def test_fetches_individual_records_by_id(archive):
    archive_dir, index_df = archive
    actual = warc.fetch_records(
        index_df.filter("page_id IN (1, 36, 50)"), str(archive_dir)
    )
    expected = [
        (1, "https://example.org/1", 36),
        (36, "https://example.org/36", None),
        (50, "https://example.org/a%20b%0D%0AWARC-Type:%20revisit", None),
    ]
    assert_same_rows(actual.select("page_id", "url", "refers_to"), expected)

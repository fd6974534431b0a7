"""Store web pages as WARC 1.1 records in seekable Zstandard bundles with payload deduplication.

A bundle groups whole records into independent frames. Its last frame is a skippable frame that maps
each record id to a frame and offset, followed by a seek table. Reading a record therefore only
decompresses one frame, and ``zstd -d`` still produces a plain WARC file.

An archive folder contains ``bundles/*.warc.zst`` and a Parquet ``index`` of all records. Each task
attempt writes its own files and Spark commits the index, so readers never see orphaned files from
a lost executor.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha1, struct, xxhash64

from tallyhouse.llm.batches import map_partitions
from tallyhouse.llm.seekable_zstd import FrameReader, FrameWriter
from tallyhouse.llm.storage import create_file, open_file, settle
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import write_table

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
_RECORD_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 1 << 19,
    bundle_bytes: int = 1 << 27,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record per row (``page_id``, ``url``, ``html``) to a new folder; return its index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records. Frames and bundles roll over
    after reaching the given uncompressed size, so a record is never split. ``captured_at`` defaults
    to the current time.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and invalid URI
    characters are percent-encoded. Null page ids sort lowest. Rows with the same id and payload are
    all written and share a record id and type. Extra columns are ignored, and empty input produces
    an empty index.
    """
    folder = Folder(pages.sparkSession, folder).absolute()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        records = ((page, _serialize_record(page, date)) for page in _rows(batches))
        for bundle in _chunk_records(records, bundle_bytes):
            yield _write_bundle(folder, _chunk_records(bundle, frame_bytes))

    annotated = _with_revisit_targets(pages, min_revisit_bytes)
    return write_table(
        map_partitions(annotated, write_bundles, _INDEX_SCHEMA), f"{folder}/index"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records in an archive, validating payloads against their digests.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) always describe the full payload. For a revisit
    record, ``payload`` is null and ``refers_to`` is the page id of the original response.
    """
    bundles = settle(spark.read.parquet(f"{folder}/index").select("bundle").distinct())
    repartitioned = bundles.repartition(max(bundles.count(), 1))
    return _read_records(
        repartitioned,
        folder,
        lambda reader, _: json.loads(reader.content(len(reader) - 1)),
    )


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Like :func:`read_archive`, but fetch by ``record_id``, reading only the required frames."""
    index = record_ids.sparkSession.read.parquet(f"{folder}/index")
    entries = index.join(record_ids.select("record_id"), "record_id", "left_semi")
    sorted_entries = entries.repartition("bundle", "frame").sortWithinPartitions(
        "bundle", "frame"
    )
    return _read_records(sorted_entries, folder, lambda _, rows: rows)


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column identifying the page that each row duplicates, if any.

    Duplicates are detected from digests alone and joined back by page id, so the payloads of a
    heavily duplicated page are not all shuffled to one task.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    # SHA-1 collisions can be crafted, so require a second hash to match as well.
    pages = pages.withColumn("checksum", xxhash64("payload"))
    hash_cols = ["digest", "checksum"]
    candidates = settle(
        pages.filter(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    originals = candidates.groupBy(*hash_cols).agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("copies")
    )
    revisits = join_null_safe(candidates, originals.filter("copies > 1"), hash_cols)
    revisits = revisits.filter("NOT page_id <=> original.page_id")
    revisits = settle(revisits.select("page_id", *hash_cols, "original").distinct())
    return join_null_safe(pages, revisits, ["page_id", *hash_cols], "left")


def _serialize_record(page: dict, date: str) -> bytes:
    original = page["original"]
    digest = page["digest"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = (
        block % len(page["payload"])
        + _BLANK_LINE
        + (b"" if original else page["payload"])
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{_record_id(page['page_id'], digest)}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_record_id(original['page_id'], digest)}>",
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _parse_record(record: bytes) -> tuple:
    fields, block = _split_header(record)
    http_headers, payload = _split_header(block[: int(fields["Content-Length"])])
    record_id = fields["WARC-Record-ID"].strip("<>")
    record_type = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if record_type == "revisit":
        size = int(http_headers["Content-Length"])
        payload = None
    elif hashlib.sha1(payload).hexdigest() == digest:
        size = len(payload)
    else:
        raise ValueError(f"The payload of {record_id} does not match its digest")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return (
        record_id,
        page_id,
        fields["WARC-Target-URI"],
        record_type,
        refers_to,
        size,
        digest,
        payload,
    )


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic id, so a revisit can reference an original written by any task."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"page:{page_id}:{digest}").urn


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _write_bundle(folder: str, frames: Iterable[Iterable[tuple[dict, bytes]]]) -> list:
    """Write one bundle and return its index entries in columnar form."""
    name = f"bundles/{uuid.uuid4().hex}.warc.zst"
    entries = []
    with create_file(f"{folder}/{name}") as file:
        writer = FrameWriter(file)
        for frame, records in enumerate(frames):
            content = bytearray()
            for page, record in records:
                record_id = _record_id(page["page_id"], page["digest"])
                entries.append(
                    (record_id, page["page_id"], name, frame, len(content), len(record))
                )
                content += record
            writer.add(content)
        locations = [
            {"record_id": record_id, "frame": frame, "offset": offset, "length": length}
            for record_id, _, _, frame, offset, length in entries
        ]
        writer.add_hidden(json.dumps(locations).encode())
        writer.finish()
    return list(zip(*entries))


def _read_records(
    df: DataFrame,
    folder: str,
    get_locations: Callable[[FrameReader, Iterable[dict]], Iterable[dict]],
) -> DataFrame:
    """Read the records listed by ``get_locations`` for each bundle in ``df``, frame by frame."""
    folder = Folder(df.sparkSession, folder).absolute()

    def read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for bundle, bundle_rows in groupby(_rows(batches), itemgetter("bundle")):
            with open_file(f"{folder}/{bundle}") as file:
                reader = FrameReader(file)
                for frame, entries in groupby(
                    get_locations(reader, bundle_rows), itemgetter("frame")
                ):
                    content = reader.content(frame)
                    spans = map(itemgetter("offset", "length"), entries)
                    yield list(
                        zip(
                            *(
                                _parse_record(content[offset : offset + size])
                                for offset, size in spans
                            )
                        )
                    )

    return map_partitions(df, read_bundles, _RECORD_SCHEMA)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _chunk_records(
    records: Iterator[tuple[dict, bytes]], target_bytes: int
) -> Iterator[Iterator]:
    """Split a record stream into chunks, ending each once it reaches ``target_bytes``."""

    def iter_chunk(first: tuple[dict, bytes]) -> Iterator[tuple[dict, bytes]]:
        chunk_bytes = 0
        for record in chain([first], records):
            yield record
            chunk_bytes += len(record[1])
            if chunk_bytes >= target_bytes:
                return

    return map(iter_chunk, records)

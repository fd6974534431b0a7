"""Exact substring deduplication across documents using suffix arrays.

A window is a fixed-length byte substring of a document. Its anchor (minimizer) is the smallest hash
among its substrings of half that length, so equal windows have equal anchors, and about a dozen
adjacent windows share one. The algorithm has four stages:

1. Count anchors across the corpus to filter out windows that cannot occur in another document.
   This eliminates most windows.
2. Build a suffix array of the remaining windows in each shard to find duplicates within the shard.
3. Shuffle the remaining first occurrences into buckets by anchor, as segments of adjacent windows
   in suffix order. Each bucket merges the shards' sorted runs by binary search to group equal
   segments, then builds a suffix array to resolve partial overlaps.
4. Send the matches back to their shards and remove the duplicate spans from the texts.

Hashes are only used to route windows; every removal is verified by byte comparison. A passage is
shuffled once per shard, however often it occurs there, and windows with a hot anchor are spread
across all buckets to avoid skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallyhouse.llm import ragged
from tallyhouse.llm.batches import OutputSchema
from tallyhouse.llm.shards import SHARD_BYTES, Census, Shards
from tallyhouse.llm.suffix_arrays import lcp_array, merge_runs, suffix_array
from tallyhouse.llm.texts import (
    GOLDEN_GAMMA,
    Texts,
    mix64,
    sliding_uint64,
    span_fingerprints,
)

WINDOWS_PER_BUCKET = 1 << 20
# Hot-key threshold: an anchor that occurs more often than this could fill a bucket on its own.
CROWDED_ANCHOR = 1 << 15
_HASH_CHUNK_SIZE = 1 << 15

_SEGMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("anchor", "<u4"), ("position", "<u4"), ("windows", "<u2")]
)
# A run of windows: duplicates if ``like`` is 0, else the same status as those ``like`` bytes earlier.
_MATCH_DTYPE = np.dtype([("position", "<u4"), ("windows", "<u4"), ("like", "<u4")])
_RESULT_SCHEMA = (
    "doc_id long, text_hash long, n_bytes long, "
    "removed_spans array<struct<start: long, stop: long>>, kept binary"
)


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Deduplicate passages, returning ``doc_id``, ``n_bytes``, ``removed_spans`` and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a ``length``-byte substring that also occurs in
    a document with a smaller id. Substrings are matched against the original input and never cross
    document boundaries. Spans are half-open and maximal, and may split a multi-byte character.

    Documents with the same id are not deduplicated against each other, and documents with a null id
    are excluded from matching. Null text is treated as empty. ``shard_bytes`` only affects
    partitioning.
    """
    if not 16 <= length <= 4096:
        raise ValueError("The length must be between 16 and 4096 bytes")
    shards = Shards(docs, shard_bytes)
    anchor_counter = Census.sized_for(shards, length // 4)
    search = _DuplicateSearch(
        length, anchor_counter, shards.parts_of(WINDOWS_PER_BUCKET), CROWDED_ANCHOR
    )
    match_schema = OutputSchema("shard int, verdicts binary")

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(match_schema.batch, search.merge(batches))

    anchor_counts = anchor_counter.take(shards, search.anchors)
    packet_schema = "bucket int, shard int, entries binary, content binary"
    sorted_runs = shards.visit_with(anchor_counts, search.sort_shard, packet_schema)
    matches = sorted_runs.groupBy("bucket").applyInArrow(
        merge_bucket, match_schema.spark
    )
    return shards.for_every_row(
        shards.visit_with(matches, search.cut, _RESULT_SCHEMA)
    ).drop("text_hash")


@dataclass(frozen=True)
class _DuplicateSearch:
    """The per-shard and per-bucket stages of a duplicate search."""

    length: int
    census: Census
    buckets: int
    crowded_anchor: int

    @property
    def _grams(self) -> int:
        """The number of n-grams from which a window's anchor is chosen."""
        return self.length // 2

    def anchors(self, shard: pa.Table) -> np.ndarray:
        """Return the shard's anchors, one per run of windows sharing an anchor."""
        return self._anchor_runs(shard, Texts.of(shard["text"]))[2]

    def sort_shard(self, shard: pa.Table, anchor_counts: pa.Table) -> list:
        """Build one packet of sorted segments per bucket, plus one of shard-local matches."""
        texts = Texts.of(shard["text"])
        shard_id = shard["shard"][0].as_py()
        starts, sizes, anchors = self._anchor_runs(shard, texts)
        counts = self.census.counts(anchor_counts, anchors)
        starts, sizes, anchors, counts = (
            x[counts > 1] for x in (starts, sizes, anchors, counts)
        )
        _, inverse, local_counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        rows = np.searchsorted(texts.bounds, starts, "right") - 1
        doc_ids = shard["doc_id"].fill_null(0).to_numpy()[rows]

        windows = _WindowGroups(texts.data, starts, sizes, doc_ids, self.length)
        candidates = np.flatnonzero(
            windows.is_first & (counts > local_counts[inverse])[windows.run]
        )
        positions = windows.positions[candidates]
        runs = windows.run[candidates]
        anchors, skewed = anchors[runs], np.flatnonzero(
            counts[runs] > self.crowded_anchor
        )
        window_lengths = np.full(len(skewed), self.length)
        anchors[skewed] = span_fingerprints(
            texts.data, positions[skewed], window_lengths
        )

        bounds = ragged.run_bounds(runs, anchors, positions - np.arange(len(positions)))
        heads, sizes = _split(bounds[:-1], np.diff(bounds), self._grams)
        buckets = (anchors[heads] >> 32).astype(np.int64) % self.buckets
        order = np.argsort(buckets << 32 | windows.rank[candidates[heads]])
        heads, sizes, buckets = heads[order], sizes[order], buckets[order]
        segments = _build_records(
            _SEGMENT_DTYPE,
            doc_ids[runs[heads]],
            anchors[heads],
            positions[heads],
            sizes,
        )
        byte_lengths = sizes + self.length - 1
        packet_bounds = ragged.run_bounds(buckets)
        content = self._rows(texts.data, positions[heads])[self._filled(segments)]

        # Shard-local matches use a dedicated negative bucket id and pass through the merge unchanged.
        local_matches = np.concatenate([windows.repeats(), windows.echoes()])
        payloads = ragged.to_binary(
            content, ragged.lengths_to_bounds(byte_lengths)[packet_bounds]
        ).to_pylist()
        return [
            np.append(buckets[packet_bounds[:-1]], -1 - shard_id),
            np.full(len(packet_bounds), shard_id),
            [
                *ragged.to_binary(segments, packet_bounds).to_pylist(),
                local_matches.tobytes(),
            ],
            [*map(zstandard.ZstdCompressor(level=1).compress, payloads), None],
        ]

    def merge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Yield matches for one bucket, keeping only the earliest of equal segments in memory."""
        segments = np.empty(0, _SEGMENT_DTYPE)
        shard_ids = np.empty(0, np.int32)
        content = self._rows(np.empty(0, np.uint8), np.empty(0, np.int64))
        for batch in batches:
            if batch["bucket"][0].as_py() < 0:
                yield [batch["shard"], batch["entries"]]
                continue
            new_segments, bounds = ragged.from_binary(batch["entries"], _SEGMENT_DTYPE)
            starts = ragged.lengths_to_bounds(
                new_segments["windows"] + self.length - 1
            )[:-1]
            decompressed = map(
                zstandard.ZstdDecompressor().decompress, batch["content"].to_pylist()
            )
            data = np.frombuffer(b"".join(decompressed), np.uint8)
            new_content = self._rows(data, starts) * self._filled(new_segments)
            new_shard_ids = np.repeat(batch["shard"].to_numpy(), np.diff(bounds))
            run_ids = ragged.row_numbers(np.append(0, bounds + len(segments)))
            array_pairs = [
                (segments, new_segments),
                (shard_ids, new_shard_ids),
                (content, new_content),
            ]
            segments, shard_ids, content = map(np.concatenate, array_pairs)

            order = merge_runs(content[:, : self.length], run_ids)
            segments = segments[order]
            shard_ids = shard_ids[order]
            content = content[order]
            keys = content.view(f"S{content.shape[1]}").ravel()
            is_duplicate = _is_later_document(
                segments["doc_id"], ragged.run_bounds(keys, segments["windows"])
            )
            duplicates = segments[is_duplicate]
            yield _build_match_packets(
                shard_ids[is_duplicate], duplicates["position"], duplicates["windows"]
            )
            segments = segments[~is_duplicate]
            shard_ids = shard_ids[~is_duplicate]
            content = content[~is_duplicate]
        yield self._overlaps(segments, shard_ids, content)

    def cut(self, shard: pa.Table, packets: pa.Table) -> list:
        """Remove duplicate spans from the shard's documents and return the result columns."""
        texts = Texts.of(shard["text"])
        matches, _ = ragged.from_binary(packets["verdicts"], _MATCH_DTYPE)
        duplicates = np.flatnonzero(_mark_duplicate_windows(matches, len(texts.data)))
        runs = ragged.run_bounds(duplicates - np.arange(len(duplicates)))
        starts = duplicates[runs[:-1]]
        stops = duplicates[runs[1:] - 1] + self.length
        # Put the row index in the high bits so that spans from adjacent documents are not merged.
        rows = np.searchsorted(texts.bounds, starts, "right") - 1
        starts, stops = ragged.merge_spans(starts + (rows << 32), stops + (rows << 32))
        rows = starts >> 32
        starts = starts & 0xFFFFFFFF
        stops = stops & 0xFFFFFFFF

        doc_starts = texts.bounds[rows]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, stops - doc_starts], ["start", "stop"]
        )
        span_bounds = np.searchsorted(starts, texts.bounds)
        kept_bytes = np.delete(texts.data, ragged.concat_ranges(starts, stops - starts))
        return [
            shard["doc_id"].combine_chunks(),
            shard["text_hash"].combine_chunks(),
            np.diff(texts.bounds),
            ragged.to_lists(spans, span_bounds),
            ragged.to_binary(
                kept_bytes,
                texts.bounds - ragged.lengths_to_bounds(stops - starts)[span_bounds],
            ),
        ]

    def _overlaps(
        self, segments: np.ndarray, shard_ids: np.ndarray, content: np.ndarray
    ) -> list:
        """Find duplicate windows among distinct segments that share an anchor."""
        _, inverse, counts = np.unique(
            segments["anchor"], return_inverse=True, return_counts=True
        )
        candidates = np.flatnonzero(counts[inverse] > 1)
        candidates = candidates[np.argsort(segments["doc_id"][candidates])]
        segments = segments[candidates]
        shard_ids = shard_ids[candidates]
        data = content[candidates][self._filled(segments)]
        sizes = segments["windows"].astype(np.int64)
        starts = ragged.lengths_to_bounds(sizes + self.length - 1)[:-1]
        duplicates = _WindowGroups(
            data, starts, sizes, segments["doc_id"], self.length
        ).repeats()
        segment_indices = np.searchsorted(starts, duplicates["position"], "right") - 1
        positions = (
            duplicates["position"]
            - starts[segment_indices]
            + segments["position"][segment_indices]
        )
        return _build_match_packets(
            shard_ids[segment_indices], positions, duplicates["windows"]
        )

    def _anchor_runs(self, shard: pa.Table, texts: Texts) -> tuple[np.ndarray, ...]:
        """Return the start, window count and anchor of each run of windows sharing an anchor."""
        bounds = texts.bounds[: len(texts.bounds) - shard["doc_id"].null_count]
        chunks = sliding_uint64(texts.data)
        gram_size = self.length - self._grams + 1
        n_windows = bounds[-1] - self.length + 1
        run_starts = [np.empty(0, np.int64)]
        values = [np.empty(0, np.uint64)]
        for start in range(0, n_windows, _HASH_CHUNK_SIZE):
            n_grams = min(_HASH_CHUNK_SIZE, n_windows - start) + self._grams - 1
            aligned = chunks[start : start + n_grams + gram_size - 8].copy()
            hashes = np.zeros(n_grams, np.uint64)
            for offset in (*range(0, gram_size - 8, 8), gram_size - 8):
                hashes ^= hashes >> 32
                hashes += aligned[offset : offset + n_grams]
                hashes *= GOLDEN_GAMMA
            minimizers = _sliding_minimum(hashes, self._grams)
            change_points = np.flatnonzero(ragged.mark_run_starts(minimizers))
            run_starts.append(change_points + start)
            values.append(minimizers[change_points])
        run_starts = np.concatenate(run_starts)
        values = np.concatenate(values)
        run_starts = run_starts[ragged.mark_run_starts(values)]
        values = values[ragged.mark_run_starts(values)]

        # Find the runs that overlap each document and clip them to that document's windows.
        eligible_docs = np.flatnonzero(np.diff(bounds) >= self.length)
        range_starts = bounds[eligible_docs]
        range_stops = bounds[eligible_docs + 1] - self.length + 1
        first_runs = np.searchsorted(run_starts, range_starts, "right") - 1
        run_counts = np.searchsorted(run_starts, range_stops) - first_runs
        runs = ragged.concat_ranges(first_runs, run_counts)
        starts = np.maximum(run_starts[runs], range_starts.repeat(run_counts))
        stops = np.minimum(
            np.append(run_starts, n_windows)[runs + 1], range_stops.repeat(run_counts)
        )
        return starts, stops - starts, mix64(values[runs])

    def _rows(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of bytes per start offset, as wide as the maximum segment length."""
        width = self.length + self._grams - 1
        return sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
            starts
        ]

    def _filled(self, segments: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes in each fixed-width row that belong to its segment."""
        return np.arange(1 - self.length, self._grams) < segments["windows"][:, None]


class _WindowGroups:
    """Groups of equal windows. Input runs must be sorted by both position and document id."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        ids: np.ndarray,
        length: int,
    ) -> None:
        self.positions = ragged.concat_ranges(starts, sizes).astype(np.int32)
        self.run = np.repeat(np.arange(len(starts), dtype=np.int32), sizes)
        order, group_ids = _sort_windows(data, starts, sizes, length)
        is_group_start = ragged.mark_run_starts(group_ids)
        self.rank = np.empty_like(order)
        self.rank[order] = np.arange(len(order), dtype=np.int32)
        self.is_first = is_group_start[self.rank]
        self._ordered = order
        self._late = _is_later_document(
            ids[self.run[order]], ragged.run_bounds(group_ids)
        )[self.rank]

    def repeats(self) -> np.ndarray:
        """Return matches for windows that also occur in a document with a smaller id."""
        positions = self.positions[self._late]
        return _encode_match_runs(positions, np.zeros_like(positions))

    def echoes(self) -> np.ndarray:
        """Return back-references to each window's previous occurrence within its smallest doc id."""
        repeated = np.flatnonzero(~self._late & ~self.is_first)
        previous = self.positions[self._ordered[self.rank[repeated] - 1]]
        return _encode_match_runs(
            self.positions[repeated], self.positions[repeated] - previous
        )


def _sort_windows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return window indices in suffix order and their group ids. Equal windows share a group id."""
    span_starts, span_stops = ragged.merge_spans(starts, starts + sizes + length - 1)
    span_bytes = data[ragged.concat_ranges(span_starts, span_stops - span_starts)]
    order = suffix_array(span_bytes, length)
    group_ids = np.cumsum(lcp_array(span_bytes, order, length) < length, dtype=np.int32)

    shifts = span_starts - ragged.lengths_to_bounds(span_stops - span_starts)[:-1]
    positions = ragged.concat_ranges(
        starts - shifts[np.searchsorted(span_starts, starts, "right") - 1], sizes
    )
    window_indices = np.full(len(span_bytes), -1, np.int32)
    window_indices[positions] = np.arange(len(positions), dtype=np.int32)
    window_indices = window_indices[order]
    window_ranks = np.flatnonzero(window_indices >= 0)
    return window_indices[window_ranks], group_ids[window_ranks]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _split(
    starts: np.ndarray, sizes: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split runs into chunks of at most ``max_size`` elements."""
    n_chunks = (sizes + max_size - 1) // max_size
    offsets = ragged.concat_ranges(np.zeros_like(n_chunks), n_chunks) * max_size
    return starts.repeat(n_chunks) + offsets, np.minimum(
        sizes.repeat(n_chunks) - offsets, max_size
    )


def _is_later_document(doc_ids: np.ndarray, group_bounds: np.ndarray) -> np.ndarray:
    return doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_bounds[:-1]), np.diff(group_bounds)
    )


def _mark_duplicate_windows(matches: np.ndarray, size: int) -> np.ndarray:
    """Return a mask that is True at the start of every duplicate window."""
    mask = np.zeros(size, bool)
    duplicates = matches[matches["like"] == 0]
    backrefs = matches[matches["like"] > 0]
    mask[ragged.concat_ranges(duplicates["position"], duplicates["windows"])] = True
    positions = ragged.concat_ranges(backrefs["position"], backrefs["windows"])
    parent = np.arange(size)
    parent[positions] -= backrefs["like"].repeat(backrefs["windows"])
    while not np.array_equal(
        grandparent := parent[parent[positions]], parent[positions]
    ):
        parent[positions] = grandparent
    mask[positions] = mask[parent[positions]]
    return mask


def _encode_match_runs(positions: np.ndarray, distances: np.ndarray) -> np.ndarray:
    runs = ragged.run_bounds(positions - np.arange(len(positions)), distances)
    return _build_records(
        _MATCH_DTYPE, positions[runs[:-1]], np.diff(runs), distances[runs[:-1]]
    )


def _build_match_packets(
    shard_ids: np.ndarray, positions: np.ndarray, n_windows: np.ndarray
) -> list:
    order = np.argsort(shard_ids.astype(np.int64) << 32 | positions)
    bounds = ragged.run_bounds(shard_ids[order])
    matches = _build_records(_MATCH_DTYPE, positions[order], n_windows[order], 0)
    return [shard_ids[order[bounds[:-1]]], ragged.to_binary(matches, bounds)]


def _build_records(dtype: np.dtype, *fields) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records

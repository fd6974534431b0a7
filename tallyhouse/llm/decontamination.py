"""Detect benchmark contamination in a corpus using a prefix-filtered set containment join.

Each benchmark item is split into sliding windows of words. A window is represented as the set of
its shingles with their offsets, and matches any document span of equal length containing that set.
Shingles are ordered by ascending corpus frequency. A match that may miss m shingles must contain
one of the m + 1 rarest, so only those are used as join keys. Candidate pairs where the window fits
within the document are then verified against the actual words.

The benchmark can be of any size: it stays a DataFrame, and only a Bloom filter of bounded size is
broadcast. The only corpus text shuffled is the context around shingles that pass the filter.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, row_number

from tallyhouse.llm import ragged
from tallyhouse.llm.batches import map_batches, map_partitions
from tallyhouse.llm.documents import (
    document_key,
    select_with_text_hash,
    pack_with_document_key,
)
from tallyhouse.llm.sieve import Sieve
from tallyhouse.llm.storage import settle
from tallyhouse.llm.texts import ALPHANUMERIC, Texts, Words


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria. By default, ten consecutive words must be identical."""

    window: int = 10
    shingle: int = 3
    min_containment: float = 1.0

    def __post_init__(self) -> None:
        if not (1 <= self.shingle <= self.window and 0 < self.min_containment <= 1):
            raise ValueError(
                "Shingles must fit into the window, and containment lie in (0, 1]"
            )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and matched ``item_ids`` for each document.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are runs of letters, digits and
    non-ASCII characters, with A to Z lowercased. An item shorter than the window size forms a
    single window. ``hit_words`` holds the zero-based word positions covered by any match, and
    ``item_ids`` are distinct and sorted as strings.

    Null and empty texts have no words and never match on either side. An item with a null id
    contributes to ``hit_words`` but not ``item_ids``. With an empty benchmark, all lists are empty.
    """
    word_counts_df, hits_df = _find_matches(docs, benchmark, config)
    return word_counts_df.join(hits_df, "document", "left").selectExpr(
        "document.doc_id",
        "n_words",
        "coalesce(hit_words, array()) AS hit_words",
        "coalesce(item_ids, array()) AS item_ids",
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by :func:`detect_contamination`, leaving the rest unchanged."""
    contaminated_df = settle(
        _find_matches(docs, benchmark, config)[1].select("document")
    )
    return (
        pack_with_document_key(docs)
        .join(contaminated_df, "document", "left_anti")
        .select("row.*")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all documents and aggregated matches for the contaminated ones."""
    docs = select_with_text_hash(docs)
    windows_df = settle(_build_benchmark_windows(benchmark, config).distinct())
    widths = [row.width for row in windows_df.select("width").distinct().collect()]
    prefixes_df = settle(_select_prefix_shingles(windows_df, docs, widths, config))
    probed_df = settle(
        _find_candidate_shingles(
            docs, _broadcast_bloom_filter(prefixes_df), widths, config.window
        )
    )

    candidates_df = probed_df.select("document", "n_words", inline("spots"))
    pairs_df = candidates_df.join(prefixes_df, "shingle").filter(
        "n_words >= size(words)"
    )
    pairs_df = pairs_df.withColumn("start", expr("position - offset"))
    pairs_df = pairs_df.filter("start >= 0 AND start + size(words) <= n_words")
    # The optimizer may evaluate this before the bounds check, and slice() fails on a start of 0.
    span_sql = "slice(context, greatest(start - context_start, 0) + 1, size(words))"
    pairs_df = pairs_df.withColumn("span", expr(span_sql))
    shingle_equals_sql = "at -> slice(span, at, width) = slice(words, at, width)"
    overlap_sql = f"size(filter(sequence(1, n_shingles), {shingle_equals_sql}))"
    matches_df = pairs_df.filter(
        f"span = words OR needed < n_shingles AND {overlap_sql} >= needed"
    )

    ranges_sql = "collect_set(struct(start, start + size(words) - 1 AS last))"
    positions_sql = (
        f"flatten(transform({ranges_sql}, found -> sequence(found.start, found.last)))"
    )
    hits_df = matches_df.groupBy("document").agg(
        expr(f"sort_array(array_distinct({positions_sql})) AS hit_words"),
        expr("sort_array(collect_set(item_id)) AS item_ids"),
    )
    return probed_df.drop("spots"), hits_df


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per sliding window with its item id, words, shingles and shingle width."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            words = _split_words(batch["text"])
            sizes = np.minimum(words.counts, config.window)
            for size in np.unique(sizes[sizes > 0]):
                item_indices = np.flatnonzero(sizes == size)
                width = min(size, config.shingle)
                starts = ragged.concat_ranges(
                    words.bounds[item_indices], words.counts[item_indices] - size + 1
                )
                positions = starts[:, None] + np.arange(size)
                offsets = np.arange(len(starts) + 1)
                hashes = words.run_fingerprints(
                    positions[:, : size - width + 1].ravel(), width
                )
                yield [
                    batch["item_id"].take(words.rows[starts]),
                    ragged.to_lists(words.strings(positions.ravel()), offsets * size),
                    ragged.to_lists(
                        hashes.view(np.int64), offsets * (size - width + 1)
                    ),
                    np.full(len(starts), width),
                ]

    items_df = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    )
    schema_ddl = "item_id string, words array<string>, shingles array<long>, width int"
    return map_partitions(items_df, generate_windows, schema_ddl)


def _select_prefix_shingles(
    windows_df: DataFrame, docs: DataFrame, widths: list[int], config: MatchConfig
) -> DataFrame:
    """Select enough of each window's rarest shingles that any match contains at least one."""
    threshold = Fraction(str(config.min_containment))
    shingles_df = windows_df.selectExpr(
        "item_id",
        "words",
        "width",
        "size(shingles) AS n_shingles",
        f"ceil(size(shingles) * {threshold.numerator}L / {threshold.denominator}) AS needed",
        "posexplode(shingles) AS (offset, shingle)",
    )
    bloom_filter = _broadcast_bloom_filter(shingles_df)

    def count_shingles(batch: pa.RecordBatch) -> tuple:
        _, hashes = _filter_shingles(
            _split_words(batch["text"]), bloom_filter.value, widths
        )
        return np.unique(hashes, return_counts=True)

    counts_df = map_batches(
        docs.select("text"), count_shingles, "shingle long, uses long"
    )
    counts_df = counts_df.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    rank_window = Window.partitionBy("item_id", "words").orderBy(
        "uses", "shingle", "offset"
    )
    ranked_df = shingles_df.join(counts_df, "shingle", "left").withColumn(
        "rank", row_number().over(rank_window)
    )
    # Shingles absent from the corpus count toward the prefix length but cannot match in the join.
    return ranked_df.filter("rank <= n_shingles - needed + 1 AND uses > 0").drop(
        "rank", "uses"
    )


def _find_candidate_shingles(
    docs: DataFrame, bloom_filter: Broadcast, widths: list[int], window_size: int
) -> DataFrame:
    """Return each document's shingles that pass the Bloom filter, with context, as ``spots``."""

    def probe_batch(batch: pa.RecordBatch) -> list:
        words = _split_words(batch["text"])
        positions, hashes = _filter_shingles(words, bloom_filter.value, widths)
        next_doc_indices = np.searchsorted(words.bounds, positions, "right")
        doc_starts = words.bounds[next_doc_indices - 1]
        starts = np.maximum(positions - window_size + 1, doc_starts)
        lengths = (
            np.minimum(positions + window_size, words.bounds[next_doc_indices]) - starts
        )
        context_words = words.strings(ragged.concat_ranges(starts, lengths))
        contexts = ragged.to_lists(context_words, ragged.lengths_to_bounds(lengths))
        candidates = pa.StructArray.from_arrays(
            [hashes, positions - doc_starts, starts - doc_starts, contexts],
            ["shingle", "position", "context_start", "context"],
        )
        candidates_per_doc = ragged.to_lists(
            candidates, np.searchsorted(positions, words.bounds)
        )
        return [batch["doc_id"], batch["text_hash"], words.counts, candidates_per_doc]

    candidate_type = "struct<shingle: long, position: int, context_start: int, context: array<string>>"
    schema_ddl = (
        f"doc_id long, text_hash long, n_words long, spots array<{candidate_type}>"
    )
    return map_batches(docs, probe_batch, schema_ddl).select(
        document_key(), "n_words", "spots"
    )


def _filter_shingles(
    words: Words, bloom_filter: Sieve, widths: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and hashes of shingles that pass the Bloom filter, sorted by position."""
    candidates = [np.empty((2, 0), np.int64)]
    for width in widths:
        positions, hashes = words.shingles(width)
        passed = bloom_filter.passes(hashes)
        candidates.append(np.stack([positions[passed], hashes[passed].view(np.int64)]))
    positions, hashes = np.concatenate(candidates, axis=1)
    order = np.argsort(positions, kind="stable")
    return positions[order], hashes[order]


def _broadcast_bloom_filter(shingles_df: DataFrame) -> Broadcast:
    return shingles_df.sparkSession.sparkContext.broadcast(
        Sieve.of(shingles_df, "shingle")
    )


def _split_words(column: pa.Array) -> Words:
    return Texts.of(column).lowered().words(ALPHANUMERIC)

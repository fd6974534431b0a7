"""Near-duplicate document detection using an exact Jaccard join on word shingle sets.

1. Count shingle frequencies and prune documents with too many unique shingles to match any other,
   which eliminates most of a corpus. Documents with identical sets collapse into one node.
2. Compute :mod:`~tallyhouse.llm.signatures` for the remaining nodes. Similar nodes are guaranteed
   to share at least one.
3. Compare each node with the most representative nodes that share its signatures. This connects
   a large cluster of near duplicates with only one or two comparisons per member.
4. Compare the remaining pairs that share a signature across components, so no edge that would
   merge components is missed. Nodes already in the same component are never paired.

Shingles are compared by 64-bit fingerprints, and sets by 128-bit fingerprints.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    struct,
    to_json,
    xxhash64,
)

from tallyhouse.llm import ragged
from tallyhouse.llm.batches import map_batches, map_partitions
from tallyhouse.llm.documents import document_key, pack_with_document_key
from tallyhouse.llm.shards import SHARD_BYTES, Census, Shards
from tallyhouse.llm.signatures import rarity_level, compute_signatures
from tallyhouse.llm.storage import settle
from tallyhouse.llm.texts import NON_SPACE, Texts
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_null_safe, with_group_totals
from tallyhouse.operators.ranking import top_per_group

# Bytes of source text per cell. A task holds one cell's shingle sets in memory during verification.
CELL_BYTES = 32 << 20
_BYTES_PER_WORD = 6
_LEADERS_TRIED = 2
# Spark row ids use 33 bits plus the partition id, leaving the top 10 of 63 bits free.
_ROW_ID_BITS = 53
_SHINGLE_SET_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, set_key binary, "
    "tokens binary, levels binary, oddness long"
)


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the cluster's minimum id) per document.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its
    distinct ``width``-word n-grams, or a single shingle of all its words if it is shorter. Two
    documents match if their Jaccard similarity is at least ``threshold``, and clusters are the
    connected components of those matches.

    Null, empty or blank text has an empty set and matches nothing. Rows with the same id are
    separate documents. Null ids match normally, but ``component_id`` is null only if every id in
    the cluster is null. ``shard_bytes`` affects partitioning only, not the result.
    """
    clusters = _JaccardJoin(docs, width, threshold, shard_bytes).classes()
    return clusters.selectExpr(
        "document.doc_id", "n_shingles", "first.doc_id AS component_id"
    )


def remove_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each :func:`cluster_near_duplicates` cluster.

    Ties are broken by row values. Rows without words belong to no cluster and are all retained.
    """
    clusters = _JaccardJoin(docs, width, threshold, SHARD_BYTES).classes()
    canonical_docs = settle(
        clusters.filter("document = first").select("document", "n_shingles").distinct()
    )
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("document").orderBy(tiebreaker))
    ranked = (
        pack_with_document_key(docs)
        .join(canonical_docs, "document")
        .withColumn("copy", row_number)
    )
    return ranked.filter("copy = 1 OR n_shingles = 0").select("row.*")


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_a``, ``doc_b`` and ``similarity`` for each matching pair of distinct shingle sets.

    Each set is identified by its minimum document id. A cluster of n near duplicates can produce
    O(n^2) pairs, so prefer :func:`cluster_near_duplicates` when cluster membership is enough.
    """
    return _JaccardJoin(docs, width, threshold, SHARD_BYTES).pairs()


class _JaccardJoin:
    """Jaccard self-join over a corpus's materialized shingle sets, nodes and signatures."""

    def __init__(
        self, docs: DataFrame, width: int, threshold: float, shard_bytes: int
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold lie in (0, 1]"
            )
        self._threshold = Fraction(str(threshold))
        shards = Shards(docs, shard_bytes)
        self._cells = shards.parts_of(CELL_BYTES)
        shingle_sets = settle(_build_shingle_sets(shards, width, self._threshold))
        self._members = shards.for_every_row(shingle_sets).select(
            document_key(), "n_shingles", "set_key"
        )
        # Sets of common shingles get lower ids, so min() picks a central member of a cluster.
        node_id = shiftleft("oddness", _ROW_ID_BITS) + monotonically_increasing_id()
        distinct_sets = shingle_sets.filter("length(tokens) > 0").dropDuplicates(
            ["set_key"]
        )
        self._nodes = settle(
            distinct_sets.select(
                node_id.alias("node"), "set_key", "n_shingles", "tokens", "levels"
            )
        )
        postings = settle(_postings(self._nodes, self._threshold))
        leaders = postings.groupBy("signature").agg(
            F.min("node").alias("leader"), count("*").alias("holders")
        )
        shared_signatures = leaders.filter("holders > 1").drop("holders")
        self._postings = settle(
            join_null_safe(postings, shared_signatures, ["signature"])
        )

    def classes(self) -> DataFrame:
        """Return each ``document`` with ``n_shingles`` and its cluster's canonical document, ``first``."""
        clustered = self._firsts().join(self._components(), "set_key")
        clustered = with_group_totals(
            settle(clustered), ["component"], {"least": F.min("first")}
        )
        canonical_docs = self._firsts().join(
            clustered.select("set_key", "least"), "set_key", "left"
        )
        assignments = join_null_safe(self._members, canonical_docs, ["set_key"], "left")
        return assignments.withColumn("first", coalesce("least", "first", "document"))

    def pairs(self) -> DataFrame:
        """Return all matching node pairs, identified by their canonical document ids."""
        singleton_postings = self._postings.withColumns(
            {"component": col("node"), "main": col("leader")}
        )
        edges = self._verified(self._pairs_across(singleton_postings))
        node_docs = self._nodes.join(self._firsts(), "set_key").select("node", "first")
        edges = join_null_safe(edges, node_docs.toDF("a", "first_a"), ["a"])
        return join_null_safe(edges, node_docs.toDF("b", "first_b"), ["b"]).selectExpr(
            "least(first_a, first_b).doc_id AS doc_a",
            "greatest(first_a, first_b).doc_id AS doc_b",
            "similarity",
        )

    def _firsts(self) -> DataFrame:
        non_empty = self._members.filter("n_shingles > 0")
        return non_empty.groupBy("set_key").agg(F.min("document").alias("first"))

    def _components(self) -> DataFrame:
        """Return the connected ``component`` for each node's ``set_key``."""
        leader_counts = (
            self._postings.filter("node != leader").groupBy("node", "leader").count()
        )
        top_leaders = top_per_group(
            leader_counts, ["node"], [desc("count"), "leader"], _LEADERS_TRIED
        )
        leader_edges = self._verified(
            top_leaders.selectExpr("leader AS visitor", "node AS resident")
        )
        nodes = self._nodes.select("node", "set_key")
        nodes = settle(connected_components(nodes, "node", leader_edges, "component"))

        postings = self._postings.drop("leader").join(nodes.drop("set_key"), "node")
        counts_by_signature = (
            postings.groupBy("signature", "component").count().groupBy("signature")
        )
        signature_stats = counts_by_signature.agg(
            F.max(struct("count", "component"))["component"].alias("main"),
            count("*").alias("components"),
        )
        unresolved_postings = settle(
            join_null_safe(
                postings, signature_stats.filter("components > 1"), ["signature"]
            )
        )
        edges = self._verified(self._pairs_across(unresolved_postings))
        for endpoint in ("a", "b"):
            components = nodes.select(col("node").alias(endpoint), "component")
            edges = (
                join_null_safe(edges, components, [endpoint])
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        merged = connected_components(nodes, "component", edges, "merged")
        return merged.selectExpr("set_key", "merged AS component")

    def _pairs_across(self, postings: DataFrame) -> DataFrame:
        """Return cross-component pairs that share a signature and could meet the threshold.

        One side excludes the signature's ``main`` component to avoid joining it with itself.
        """
        numerator = self._threshold.numerator
        denominator = self._threshold.denominator
        non_main_postings = postings.filter("component != main")
        pairs = join_null_safe(
            postings.select("signature", struct("*").alias("b")),
            non_main_postings.select("signature", struct("*").alias("a")),
            ["signature"],
        )
        pairs = pairs.filter(
            "b.component = b.main OR a.component > b.component"
        ).filter(
            f"least(a.room, b.room) * {numerator + denominator} >= (a.n_shingles + b.n_shingles) * {numerator}"
        )
        return pairs.selectExpr("a.node AS visitor", "b.node AS resident").distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, as ``a``, ``b`` and ``similarity``.

        Each build-side (``resident``) set is hashed to one cell, and each probe-side (``visitor``)
        set is replicated to the cells of its candidates. This avoids shuffling sets once per pair.
        """
        pairs = settle(pairs)
        shingle_sets = self._nodes.select("node", "n_shingles", "tokens")
        cell = pmod(xxhash64("resident"), self._cells).alias("cell")
        probe_side = pairs.groupBy(col("visitor").alias("node"), cell)
        probe_side = probe_side.agg(collect_list("resident").alias("partners"))
        build_side = pairs.select(col("resident").alias("node"), cell).distinct()
        rows = join_null_safe(
            probe_side.unionByName(build_side, allowMissingColumns=True),
            shingle_sets,
            ["node"],
        )
        rows = rows.repartition("cell").sortWithinPartitions(
            "cell", isnotnull("partners")
        )
        threshold = self._threshold
        schema = "a long, b long, similarity double"
        return map_partitions(
            rows, lambda batches: _verify_candidates(batches, threshold), schema
        )


def _build_shingle_sets(shards: Shards, width: int, threshold: Fraction) -> DataFrame:
    """Compute each document's shingle set size and key.

    Shared tokens are emitted only for sets that could match, once per distinct set in a shard.
    """
    shingle_counter = Census.sized_for(shards, _BYTES_PER_WORD)

    def summarize_shard(shard: pa.Table, count_packets: pa.Table) -> list:
        fingerprints, bounds = _distinct_shingles(shard, width)
        sizes = np.diff(bounds)
        levels = rarity_level(shingle_counter.counts(count_packets, fingerprints))
        set_keys = [
            xxhash.xxh3_128_digest(fingerprints[start:stop])
            for start, stop in pairwise(bounds)
        ]
        n_shared = ragged.count_per_row(np.flatnonzero(levels > 1), bounds)
        is_candidate = np.zeros(len(sizes), bool)
        is_candidate[list({key: row for row, key in enumerate(set_keys)}.values())] = (
            True
        )
        is_candidate &= n_shared * threshold.denominator >= sizes * threshold.numerator
        token_mask = is_candidate.repeat(sizes) & (levels > 1)
        token_bounds = ragged.lengths_to_bounds(n_shared * is_candidate)
        mean_levels = np.diff(ragged.lengths_to_bounds(levels)[bounds]) / np.maximum(
            sizes, 1
        )
        return [
            shard["doc_id"].combine_chunks(),
            shard["text_hash"].combine_chunks(),
            sizes,
            set_keys,
            ragged.to_binary(fingerprints[token_mask], token_bounds),
            ragged.to_binary(levels[token_mask], token_bounds),
            ((32 - mean_levels) * 31).astype(np.int64),
        ]

    counts = shingle_counter.take(
        shards, lambda shard: _distinct_shingles(shard, width)[0]
    )
    return shards.visit_with(counts, summarize_shard, _SHINGLE_SET_SCHEMA)


def _distinct_shingles(shard: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle fingerprints and the per-text offsets."""
    words = Texts.of(shard["text"]).lowered().words(NON_SPACE)
    widths = np.minimum(words.counts, width)
    sizes = (words.counts - widths + 1) * (widths > 0)
    bounds = ragged.lengths_to_bounds(sizes)
    fingerprints = np.empty(bounds[-1], np.uint64)
    for shingle_width in np.unique(widths[widths > 0]):
        starts = ragged.concat_ranges(
            words.bounds[:-1], sizes * (widths == shingle_width)
        )
        fingerprints[np.repeat(widths == shingle_width, sizes)] = (
            words.run_fingerprints(starts, shingle_width)
        )
    for start, stop in pairwise(bounds):
        fingerprints[start:stop].sort()
    distinct_indices = np.flatnonzero(
        ragged.mark_run_starts(fingerprints, ragged.row_numbers(bounds))
    )
    return fingerprints[distinct_indices], np.searchsorted(distinct_indices, bounds)


def _postings(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    def compute_row_signatures(row: dict) -> tuple[np.ndarray, np.ndarray]:
        levels = np.frombuffer(row["levels"], np.uint8)
        return compute_signatures(
            _unpack_tokens(row), levels, row["n_shingles"], threshold
        )

    def build_postings(batch: pa.RecordBatch) -> list:
        results = list(map(compute_row_signatures, batch.to_pylist()))
        row_indices = np.repeat(
            np.arange(len(results)), [len(max_overlaps) for _, max_overlaps in results]
        )
        signatures, max_overlaps = map(np.concatenate, zip(*results))
        node_metadata = batch.select(["node", "n_shingles"]).take(row_indices)
        return [signatures.view(np.int64), max_overlaps, *node_metadata.columns]

    schema = "signature long, room long, node long, n_shingles long"
    return map_batches(nodes.drop("set_key"), build_postings, schema)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[list]:
    """Yield pairs that meet the threshold. Input must be sorted by cell, build-side rows first."""
    current_cell, build_sets = None, {}
    for batch in batches:
        edges = []
        for row in batch.to_pylist():
            if row["cell"] != current_cell:
                current_cell, build_sets = row["cell"], {}
            tokens = _unpack_tokens(row)
            if row["partners"] is None:
                build_sets[row["node"]] = row["n_shingles"], tokens
            for candidate in row["partners"] or ():
                candidate_size, candidate_tokens = build_sets[candidate]
                aligned_tokens = tokens.take(
                    tokens.searchsorted(candidate_tokens), mode="clip"
                )
                overlap = int(np.count_nonzero(aligned_tokens == candidate_tokens))
                union_size = row["n_shingles"] + candidate_size - overlap
                if overlap * threshold.denominator >= union_size * threshold.numerator:
                    edges.append((row["node"], candidate, overlap / union_size))
        if edges:
            yield list(zip(*edges))


def _unpack_tokens(row: dict) -> np.ndarray:
    return np.frombuffer(row["tokens"], np.uint64)

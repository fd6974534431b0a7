"""Partition a corpus into small shards and count duplicate fingerprints across them.

The number of shards and buckets scales with the corpus, so their size stays bounded. Data is
shuffled as packets: one row of packed arrays per (shard, bucket) pair, which is much cheaper than
one row per value.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from tallyhouse.llm import ragged
from tallyhouse.llm.batches import OutputSchema, prepare_workers
from tallyhouse.llm.documents import select_with_text_hash
from tallyhouse.operators.joins import join_null_safe

SHARD_BYTES = 3 << 20
FINGERPRINTS_PER_BUCKET = 1 << 20
_KEY_COLUMNS = ["doc_id", "text_hash"]
_ROW_BYTES = 64
_MAX_COUNT = np.iinfo(np.uint32).max
_PACKET_SCHEMA = "shard int, bucket int, codes binary, counts binary"


class Shards:
    """Documents hash-partitioned by ID and text to avoid skew from duplicate texts or IDs.

    Texts are shuffled once per query, regardless of the number of passes over the shards. Each pass
    receives a shard as a table of ``shard``, ``doc_id``, ``text_hash`` and ``text``, sorted by ID.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> None:
        prepare_workers(docs.sparkSession)
        docs = select_with_text_hash(docs)
        row_size = coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES
        key_sizes = docs.groupBy(_KEY_COLUMNS).agg(
            F.sum(row_size).alias("bytes"), F.min(row_size).alias("one")
        )
        size_stats = key_sizes.selectExpr(
            "ifnull(sum(bytes), 0)", "ifnull(max(bytes - one), 0)"
        )
        self.total_bytes, max_duplicate_bytes = size_stats.first()
        # Rows with the same ID and text hash to one shard. Deduplicate if they would exceed its size.
        self._all_rows = (
            docs.select(_KEY_COLUMNS) if max_duplicate_bytes > shard_bytes else None
        )
        docs = docs if self._all_rows is None else docs.distinct()
        self._parallelism = docs.sparkSession.sparkContext.defaultParallelism
        shard_id = pmod(xxhash64(*_KEY_COLUMNS), self.parts_of(shard_bytes)).cast("int")
        self._rows = docs.withColumn("shard", shard_id).repartition("shard")

    def parts_of(self, bytes_per_partition: int) -> int:
        """Return the partition count for a target size, at least Spark's default parallelism."""
        return max(ceil(self.total_bytes / bytes_per_partition), self._parallelism)

    def for_every_row(self, results: DataFrame) -> DataFrame:
        """Expand shard results, keyed by ``doc_id`` and ``text_hash``, to one per input row."""
        return (
            results
            if self._all_rows is None
            else join_null_safe(self._all_rows, results, _KEY_COLUMNS)
        )

    def visit(self, func: Callable[[pa.Table], Sequence], schema: str) -> DataFrame:
        """Apply ``func`` to each shard. It must return a list of columns matching ``schema``."""
        output_schema = OutputSchema(schema)

        def process_shard(shard: pa.Table) -> pa.Table:
            return pa.Table.from_batches([output_schema.batch(func(_ordered(shard)))])

        return self._rows.groupBy("shard").applyInArrow(
            process_shard, output_schema.spark
        )

    def visit_with(
        self,
        packets: DataFrame,
        func: Callable[[pa.Table, pa.Table], Sequence],
        schema: str,
    ) -> DataFrame:
        """Like :meth:`visit`, but also pass ``func`` the shard's cogrouped rows of ``packets``."""
        output_schema = OutputSchema(schema)

        def process_shard(shard: pa.Table, shard_packets: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [output_schema.batch(func(_ordered(shard), shard_packets))]
            )

        cogrouped = self._rows.groupBy("shard").cogroup(packets.groupBy("shard"))
        return cogrouped.applyInArrow(process_shard, output_schema.spark)


@dataclass(frozen=True)
class Census:
    """Approximate counter for 64-bit fingerprints across all shards.

    Each fingerprint is shuffled once per shard, encoded as its bucket ID plus 32 bits. About one in
    4,000 therefore collides with another and shares its count. Counts are never underestimated and
    are consistent across shards.
    """

    buckets: int

    @classmethod
    def sized_for(cls, shards: Shards, bytes_per_fingerprint: int) -> "Census":
        """Create a counter with enough buckets to keep each one small."""
        return cls(shards.parts_of(FINGERPRINTS_PER_BUCKET * bytes_per_fingerprint))

    def take(
        self, shards: Shards, fingerprint_func: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Return packets with the global counts of each shard's non-unique fingerprints."""

        def count_shard(shard: pa.Table) -> list:
            codes = np.sort(self._codes(fingerprint_func(shard)))
            runs = ragged.run_bounds(codes)
            codes = codes[runs[:-1]]
            shard_ids = np.full(len(codes), shard["shard"][0].as_py())
            return _build_packets(shard_ids, codes >> 32, codes, np.diff(runs))

        def sum_bucket(bucket: pa.Table) -> pa.Table:
            return pa.Table.from_batches([schema.batch(_filter_repeated_codes(bucket))])

        schema = OutputSchema(_PACKET_SCHEMA)
        return (
            shards.visit(count_shard, _PACKET_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(sum_bucket, schema.spark)
        )

    def counts(self, packets: pa.Table, fingerprints: np.ndarray) -> np.ndarray:
        """Look up each fingerprint's global count in the shard's packets, defaulting to 1."""
        low_bits, bounds = ragged.from_binary(packets["codes"], np.uint32)
        high_bits = np.repeat(
            packets["bucket"].to_numpy().astype(np.uint64), np.diff(bounds)
        )
        indices = pc.index_in(
            self._codes(fingerprints), pa.array(high_bits << 32 | low_bits)
        )
        counts = np.append(
            ragged.from_binary(packets["counts"], np.uint32)[0], np.uint32(1)
        )
        return counts[indices.fill_null(-1).to_numpy()]

    def _codes(self, fingerprints: np.ndarray) -> np.ndarray:
        return (
            fingerprints >> 32
        ) * self.buckets >> 32 << 32 | fingerprints & 0xFFFFFFFF


def _ordered(shard: pa.Table) -> pa.Table:
    """Sort a shard so row positions match across passes, since shuffle order is nondeterministic."""
    return shard.sort_by([(name, "ascending") for name in _KEY_COLUMNS])


def _filter_repeated_codes(bucket: pa.Table) -> list:
    """Filter a bucket's packets to repeated codes and replace their counts with global totals."""
    codes, bounds = ragged.from_binary(bucket["codes"], np.uint32)
    counts, _ = ragged.from_binary(bucket["counts"], np.uint32)
    keys = np.sort(
        codes.astype(np.uint64) << 32 | np.arange(len(codes), dtype=np.uint64)
    )
    order = keys.astype(np.uint32)
    runs = ragged.run_bounds(keys >> 32)
    totals = np.empty(len(codes), np.int64)
    totals[order] = np.repeat(
        np.diff(ragged.lengths_to_bounds(counts[order])[runs]), np.diff(runs)
    )
    repeated = np.flatnonzero(totals > 1)
    sizes = ragged.count_per_row(repeated, bounds)
    shard_ids, bucket_ids = (
        np.repeat(bucket[name].to_numpy(), sizes) for name in ("shard", "bucket")
    )
    return _build_packets(shard_ids, bucket_ids, codes[repeated], totals[repeated])


def _build_packets(
    shard_ids: np.ndarray, bucket_ids: np.ndarray, codes: np.ndarray, counts: np.ndarray
) -> list:
    bounds = ragged.run_bounds(shard_ids, bucket_ids)
    return [
        shard_ids[bounds[:-1]],
        bucket_ids[bounds[:-1]],
        ragged.to_binary(codes.astype(np.uint32), bounds),
        ragged.to_binary(np.minimum(counts, _MAX_COUNT).astype(np.uint32), bounds),
    ]

"""Read and write a tokenized corpus as compact binary files, ordered by document id.

Token ids are replaced by their corpus frequency rank, so the most frequent take one byte, and are
then encoded with :mod:`~tallyhouse.llm.stream_vbyte`. A folder holds ``shards/*.svb`` and a Parquet
``manifest`` listing each shard and its offset in the token stream. Shard format (little-endian)::

    "SVB1", u32 number of ranks, u32 token id of each rank
    blocks of: u32 documents, u64 tokens, u64 data bytes, u32 CRC-32 of the rest of the block,
               (i64 doc_id, u8 id is null, u32 tokens) per document, control bytes, data bytes

Each task attempt writes to a unique file, and Spark commits the manifest, so partial files left by
a lost executor are never listed or read.
"""

import json
import os
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring
from tokenizers import Tokenizer

from tallyhouse.llm import ragged, stream_vbyte
from tallyhouse.llm.batches import map_batches, map_partitions, sanitize_utf8
from tallyhouse.llm.pieces import (
    PLAIN_LETTERS,
    TOKEN_ID,
    UNPRINTABLE_BYTES,
    make_dispatching_coder,
    build_token_ids_column,
    token_ids_type,
    join_pieces,
    map_pieces,
    mark_word_boundaries,
)
from tallyhouse.llm.storage import create_file, open_file, settle
from tallyhouse.llm.texts import Texts
from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import write_table

_MAGIC = b"SVB1"
_FILE_HEADER = struct.Struct("<4sI")
_BLOCK_HEADER = struct.Struct("<IQQI")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
_WORDS_PER_CALL = 256
_WORD_END = "\xff"
_BYTE_TO_CODE_POINT = np.arange(256, dtype="<u2")
_BYTE_TO_CODE_POINT[list(UNPRINTABLE_BYTES.values())] = list(UNPRINTABLE_BYTES)
# Spark reads Parquet in batches of a few thousand rows, so each staged block must be small.
_TOKENS_PER_BLOCK = 1 << 14


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Tokenize all documents, write them to a new ``folder`` and return its manifest.

    ``end_id`` is appended to each document, so null or empty text produces only that id. Null
    document ids sort first, rows with the same id are ordered by text, and duplicates are preserved.
    """
    folder = Folder(docs.sparkSession, folder).absolute()
    staged_blocks = settle(_build_staged_blocks(docs, tokenizer_file, end_id))
    ranked_ids = _ids_by_frequency(staged_blocks)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        indexed_blocks = enumerate(
            chain.from_iterable(batch.to_pylist() for batch in batches)
        )
        for _, consecutive in groupby(
            indexed_blocks, lambda x: (x[1]["part"], x[1]["block"] - x[0])
        ):
            yield _write_shard(folder, (block for _, block in consecutive), ranked_ids)

    schema = "part int, block int, file string, n_documents long, n_tokens long"
    shards = map_partitions(staged_blocks, write_shards, schema)
    # One row per file, so this unpartitioned window stays small at any corpus size.
    start = F.sum("n_tokens").over(Window.orderBy("part", "block")) - col("n_tokens")
    return write_table(shards.withColumn("start", start), f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids``.

    If ``packed`` is set, ids are packed as little-endian 32-bit integers. A corrupt shard raises an
    error.
    """
    folder = Folder(spark, folder).absolute()
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            offset = shard["start"]
            for documents, ids in read_blocks(f"{folder}/{shard['file']}"):
                bounds = ragged.lengths_to_bounds(documents["n_tokens"])
                doc_ids = pa.array(
                    documents["doc_id"].copy(), mask=documents["is_null"].copy()
                )
                starts = offset + bounds[:-1]
                offset = offset + len(ids)
                yield [
                    doc_ids,
                    starts,
                    np.diff(bounds),
                    build_token_ids_column(ids, bounds, packed),
                ]
            if offset != shard["start"] + shard["n_tokens"]:
                raise ValueError(f"{shard['file']} is damaged: it ends early")

    shards = manifest.repartition(max(manifest.count(), 1))
    schema = f"doc_id long, start long, n_tokens long, ids {token_ids_type(packed)}"
    return map_partitions(shards, read_shards, schema)


def read_blocks(uri: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document entries and token ids of each block in a shard. Does not require Spark."""
    with open_file(uri) as file:
        magic, n_ranks = _FILE_HEADER.unpack(file.read(_FILE_HEADER.size))
        if magic != _MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        ranked_ids = np.frombuffer(file.read(n_ranks * TOKEN_ID.itemsize), TOKEN_ID)
        while header := file.read(_BLOCK_HEADER.size):
            n_documents, n_tokens, data_size, checksum = _BLOCK_HEADER.unpack(header)
            sizes = [
                n_documents * _DOCUMENT_DTYPE.itemsize,
                stream_vbyte.control_size(n_tokens),
            ]
            body = np.frombuffer(file.read(sum(sizes) + data_size), np.uint8)
            if zlib.crc32(body) != checksum:
                raise ValueError(
                    f"{uri} is damaged: a block does not match its checksum"
                )
            documents, control, data = np.split(body, np.cumsum(sizes))
            ranks = stream_vbyte.decode(control, data, n_tokens)
            yield documents.view(_DOCUMENT_DTYPE), ranked_ids.take(ranks)


def _build_staged_blocks(
    docs: DataFrame, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Sort and tokenize the corpus into numbered blocks of documents with compressed raw token ids."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    definition = docs.sparkSession.sparkContext.broadcast(definition)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        partition_id = TaskContext.get().partitionId()
        n_blocks = 0
        for batch in batches:
            ids, lengths = _get_encoder(definition.value).encode(batch["text"], end_id)
            documents, bounds = np.empty(
                len(lengths), _DOCUMENT_DTYPE
            ), ragged.lengths_to_bounds(lengths)
            documents["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
            documents["is_null"] = (
                batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
            )
            documents["n_tokens"] = lengths
            block_bounds = ragged.run_bounds(bounds[:-1] // _TOKENS_PER_BLOCK)
            compressed = [
                zstandard.compress(chunk, 1)
                for chunk in np.split(ids, bounds[block_bounds[1:-1]])
            ]
            block_ids = range(n_blocks, n_blocks + len(compressed))
            n_blocks = n_blocks + len(compressed)
            yield [
                [partition_id] * len(compressed),
                block_ids,
                ragged.to_binary(documents, block_bounds),
                compressed,
            ]

    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    partitioned_docs = docs.repartitionByRange("doc_id", substring("text", 1, 32))
    schema = "part int, block int, documents binary, ids binary"
    return map_partitions(
        partitioned_docs.sortWithinPartitions("doc_id", "text"), tokenize, schema
    )


def _decompress_ids(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), TOKEN_ID)


def _ids_by_frequency(staged_blocks: DataFrame) -> np.ndarray:
    """Collect distinct token ids, most frequent first. The result is bounded by vocabulary size."""

    def count_tokens(batch: pa.RecordBatch) -> list:
        frequencies = np.bincount(
            np.concatenate(list(map(_decompress_ids, batch["ids"].to_pylist())))
        )
        return [np.flatnonzero(frequencies), frequencies[frequencies > 0]]

    counts = map_batches(
        staged_blocks.select("ids"), count_tokens, "id long, uses long"
    )
    totals = counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    ranked = totals.sort_by([("uses", "descending"), ("id", "ascending")])
    return ranked["id"].to_numpy().astype(TOKEN_ID)


def _write_shard(folder: str, blocks: Iterator[dict], ranked_ids: np.ndarray) -> list:
    """Write consecutive blocks as one file, and return the columns of its manifest row."""
    first_block = next(blocks)
    n_documents = 0
    n_tokens = 0
    name = f"shards/{first_block['part']:06d}-{first_block['block']:06d}-{uuid.uuid4().hex}.svb"
    id_to_rank = np.zeros(ranked_ids.max() + 1, TOKEN_ID)
    id_to_rank[ranked_ids] = np.arange(len(ranked_ids))
    with create_file(f"{folder}/{name}") as file:
        file.write(_FILE_HEADER.pack(_MAGIC, len(ranked_ids)) + ranked_ids.tobytes())
        for block in chain([first_block], blocks):
            ids, doc_count = (
                _decompress_ids(block["ids"]),
                len(block["documents"]) // _DOCUMENT_DTYPE.itemsize,
            )
            control, data = stream_vbyte.encode(id_to_rank.take(ids))
            body = block["documents"] + control.tobytes() + data.tobytes()
            file.write(
                _BLOCK_HEADER.pack(doc_count, len(ids), len(data), zlib.crc32(body))
                + body
            )
            n_documents, n_tokens = n_documents + doc_count, n_tokens + len(ids)
    return [
        [first_block["part"]],
        [first_block["block"]],
        [name],
        [n_documents],
        [n_tokens],
    ]


class _Encoder:
    """A ``tokenizers`` wrapper that encodes each distinct word once when that gives the same ids."""

    def __init__(self, definition: str) -> None:
        # Each Spark task has one core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._bare_model = Tokenizer(self._tokenizer.model)
        config = json.loads(definition)
        self._specials = [token["content"] for token in config["added_tokens"]]
        self._by_word = _supports_per_word_encoding(config)
        self._coder = make_dispatching_coder(
            f"^ ?[{PLAIN_LETTERS}]{{1,40}}$" if self._by_word else "^$",
            self._encode_words,
            lambda piece: _encode_text(self._tokenizer, piece).tobytes(),
        )

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and per-text counts."""
        texts = Texts.of(sanitize_utf8(column))
        split_mask = mark_word_boundaries(texts, self._specials) & self._by_word
        ids, bounds = map_pieces(texts, split_mask, self._coder, TOKEN_ID)
        return np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode single words without pre-tokenization, which dominates the library's runtime.

        Words are passed directly to the model in batches, separated by a byte that never merges.
        """
        id_chunks = [np.empty(0, TOKEN_ID)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            data = join_pieces(
                words[start : start + _WORDS_PER_CALL], _WORD_END.encode("latin-1")
            )
            byte_level_text = (
                _BYTE_TO_CODE_POINT[np.frombuffer(data, np.uint8)]
                .tobytes()
                .decode("utf-16-le")
            )
            id_chunks.append(_encode_text(self._bare_model, byte_level_text))
        ids = np.concatenate(id_chunks)
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_WORD_END))
        return ragged.to_binary(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, TOKEN_ID
    )


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with the default pre-tokenizer regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and [token for token in model["vocab"] if _WORD_END in token] == [_WORD_END]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"].isalpha()
            for token in config["added_tokens"]
        )
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return the worker process's cached encoder, to avoid reloading the tokenizer for each task."""
    return _Encoder(definition)

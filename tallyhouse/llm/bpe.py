"""BPE encoding and decoding of a corpus using :mod:`~tallyhouse.llm.transducers`.

Both are map-only operations with no shuffle. Each worker holds one vocabulary, one batch and a
bounded cache of the pieces encoded on the fallback path.
"""

from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyhouse.llm import ragged
from tallyhouse.llm.batches import sanitize_utf8, with_batch_columns
from tallyhouse.llm.pieces import (
    TOKEN_ID,
    Coder,
    make_dispatching_coder,
    build_token_ids_column,
    token_ids_type,
    join_pieces,
    map_pieces,
    mark_word_boundaries,
)
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.transducers import StreamDecoder, StreamEncoder, Vocabulary

_CHUNK_SIZE = 1 << 15


def with_token_ids(
    docs: DataFrame, tokenizer_file: str, packed: bool = False
) -> DataFrame:
    """Tokenize ``text`` into ``ids``, stored as little-endian 32-bit integers if ``packed``.

    No special tokens are added, but any that appear in the text are mapped to their ids. Null or
    empty text produces no tokens. Tokenizers other than plain byte-level BPE are rejected.
    """
    definition = _broadcast_tokenizer(docs, tokenizer_file)
    return with_batch_columns(
        docs,
        lambda batch: [_encode_column(batch["text"], definition.value, packed)],
        f"ids {token_ids_type(packed)}",
    )


def with_decoded_text(
    df: DataFrame, tokenizer_file: str, readable: bool = False
) -> DataFrame:
    """Decode ``ids``, which may be packed, into ``decoded``. Null decodes to an empty string.

    See :class:`~tallyhouse.llm.transducers.StreamDecoder` for ``readable`` and for invalid ids.
    """
    definition = _broadcast_tokenizer(df, tokenizer_file)
    return with_batch_columns(
        df,
        lambda batch: [_decode_column(batch["ids"], definition.value, readable)],
        "decoded string",
    )


def with_round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add packed ``ids`` and their ``decoded`` text, using one Python worker instead of two."""
    definition = _broadcast_tokenizer(docs, tokenizer_file)

    def encode_and_decode(batch: pa.RecordBatch) -> list:
        ids = _encode_column(batch["text"], definition.value, packed=True)
        return [ids, _decode_column(ids, definition.value, readable=False)]

    return with_batch_columns(docs, encode_and_decode, "ids binary, decoded string")


def _encode_column(column: pa.Array, definition: str, packed: bool) -> pa.Array:
    texts = Texts.of(sanitize_utf8(column))
    boundaries = mark_word_boundaries(texts, _vocabulary(definition).special_ids)
    return build_token_ids_column(
        *map_pieces(texts, boundaries, _coder(definition), TOKEN_ID), packed
    )


def _decode_column(column: pa.Array, definition: str, readable: bool) -> list[str]:
    decoder = StreamDecoder(_vocabulary(definition), readable)
    if pa.types.is_list(column.type):
        ids = column.flatten().fill_null(-1).to_numpy()
        bounds = ragged.lengths_to_bounds(
            column.value_lengths().fill_null(0).to_numpy()
        )
    else:
        ids, bounds = ragged.from_binary(column, TOKEN_ID)
    return [
        "".join(_feed_chunks(decoder, ids[start:stop]))
        for start, stop in pairwise(bounds)
    ]


def _feed_chunks(transducer: StreamEncoder | StreamDecoder, data: Sequence) -> Iterator:
    for i in range(0, len(data), _CHUNK_SIZE):
        yield transducer.feed(
            data[i : i + _CHUNK_SIZE], final=i + _CHUNK_SIZE >= len(data)
        )


def _broadcast_tokenizer(df: DataFrame, tokenizer_file: str) -> Broadcast:
    """Validate and broadcast a tokenizer so that executors do not need access to the file."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _vocabulary(definition)
    return df.sparkSession.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


@lru_cache(maxsize=1)
def _coder(definition: str) -> Coder:
    vocabulary = _vocabulary(definition)
    char_map = vocabulary.plain_spellings

    def encode_words(words: pa.Array) -> pa.Array:
        translated = join_pieces(words, b"\n").decode().translate(char_map)
        return ragged.to_binary(*vocabulary.merged_words(translated))

    def encode_streaming(piece: str) -> bytes:
        return b"".join(
            array("I", ids) for ids in _feed_chunks(StreamEncoder(vocabulary), piece)
        )

    # A word that fits in the lookahead has no stable token until it ends, so merge it in one call.
    letters = "".join(map(chr, char_map)).strip()
    max_length = min(vocabulary.lookahead, 40)
    return make_dispatching_coder(
        f"^ ?[{letters}]{{1,{max_length}}}$" if letters else "^$",
        encode_words,
        encode_streaming,
    )

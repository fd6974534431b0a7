"""Pre-tokenization and caching helpers that tokenize each distinct word once.

A tokenizer never merges across certain boundaries, such as the space before a word. Texts are split
at those boundaries, the distinct pieces are tokenized, and Arrow gathers the results in text order.
"""

import os
from collections.abc import Callable, Iterable
from functools import lru_cache
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import ragged
from tallyhouse.llm.texts import Texts

# Encodes each distinct piece of text as a packed numeric array.
Coder = Callable[[pa.Array], pa.Array]

TOKEN_ID = np.dtype("<u4")
# Latin, Greek and Cyrillic letters, which never compose with each other under Unicode normalization.
PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to U+0100 onward.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
UNPRINTABLE_BYTES = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))
REMEMBERED_PIECES = 1 << 19
_MAX_CACHED_PIECE_LENGTH = 48
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# UTF-8 lead bytes of two-byte Latin and Cyrillic letters. The excluded trailing bytes rule out the
# non-letters U+00D7 and U+00F7, and U+0130, whose lowercase form ends in a combining mark.
_MULTIBYTE_LETTER_LEAD_BYTES = b"\xc3\xc4\xc5\xc6\xc7\xc8\xc9\xd0\xd1"
_EXCLUDED_TRAILING_BYTES = b"\x97\xb7\xb0"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def map_pieces(
    texts: Texts, split_mask: np.ndarray, coder: Coder, dtype
) -> tuple[np.ndarray, ...]:
    """Encode all pieces, returning values and per-text offsets. ``split_mask`` marks piece starts."""
    split_mask = np.append(split_mask, True)
    split_mask[texts.bounds] = True
    starts = np.flatnonzero(split_mask)
    pieces = (
        ragged.to_binary(texts.data, starts).view(pa.large_string()).dictionary_encode()
    )
    values, bounds = ragged.from_binary(
        coder(pieces.dictionary).take(pieces.indices), dtype
    )
    return values, bounds[np.searchsorted(starts, texts.bounds)]


def make_dispatching_coder(
    pattern: str, batch_coder: Coder, fallback: Callable[[str], bytes]
) -> Coder:
    """Build a coder that vectorizes pieces matching ``pattern`` and encodes the rest in Python.

    The caches are bounded by entry count, so ``pattern`` must match only short pieces.
    """
    batch_coder, cached_fallback = _CachedCoder(batch_coder), lru_cache(
        REMEMBERED_PIECES // 8
    )(fallback)

    def encode_piece(piece: str) -> bytes:
        return (
            cached_fallback(piece)
            if len(piece) <= _MAX_CACHED_PIECE_LENGTH
            else fallback(piece)
        )

    def encode(pieces: pa.Array) -> pa.Array:
        matched = pc.match_substring_regex(pieces, pattern).to_numpy(
            zero_copy_only=False
        )
        fallback_results = pa.array(
            map(encode_piece, pieces.filter(~matched).to_pylist()), pa.large_binary()
        )
        results = pa.concat_arrays(
            [batch_coder(pieces.filter(matched)), fallback_results]
        )
        return results.take(
            np.where(matched, matched.cumsum(), matched.sum() + (~matched).cumsum()) - 1
        )

    return encode


class _CachedCoder:
    """A coder that caches results and evicts the least frequently used half when full."""

    def __init__(self, coder: Coder) -> None:
        self._compute = coder
        self._pieces = pa.array([], pa.large_string())
        self._results = pa.array([], pa.large_binary())
        self._uses = np.empty(0)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[hits]] = hits
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        self._results = pa.concat_arrays([self._results, self._compute(misses)])
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._uses = np.append(self._uses + (input_indices >= 0), np.ones(len(misses)))
        results = self._results.take(cache_indices)
        if len(self._pieces) > REMEMBERED_PIECES:
            retained = np.sort(
                np.argsort(-self._uses, kind="stable")[: REMEMBERED_PIECES // 2]
            )
            self._pieces, self._results = self._pieces.take(
                retained
            ), self._results.take(retained)
            self._uses = self._uses[retained] / 2
        return results


def join_pieces(pieces: pa.Array, terminator: bytes) -> bytes:
    """Concatenate the bytes of all pieces, appending ``terminator`` to each."""
    data, bounds = ragged.from_binary(pieces, np.uint8)
    return np.insert(data, bounds[1:], ord(terminator)).tobytes()


def mark_word_boundaries(texts: Texts, special_tokens: Iterable[str]) -> np.ndarray:
    """Return a mask of byte positions where common BPE pre-tokenizer patterns always split.

    Splits occur before the last space or newline preceding a word, after such a newline, and
    between a letter and punctuation. Positions next to other whitespace or a possible special
    token are not marked.
    """
    special_bytes = [token.encode() for token in special_tokens]
    data = texts.data
    split_mask = np.zeros(len(texts.data), bool)
    if any(byte in token for token in special_bytes for byte in b" \n"):
        return split_mask

    def match_bytes(byte_values: Iterable[int]) -> np.ndarray:
        return texts.translated(bytes(np.isin(range(256), list(byte_values))), bool)

    starts_word = ~match_bytes(
        [
            *range(33),
            *_MULTIBYTE_SPACE_LEAD_BYTES,
            *(token[0] for token in special_bytes),
        ]
    )
    starts_word[texts.bounds[texts.bounds < len(data)]] = False
    starts_word = starts_word[1:]
    is_letter = match_bytes(ascii_letters.encode())[:-1].copy()
    is_letter[1:] |= (
        match_bytes(_MULTIBYTE_LETTER_LEAD_BYTES)[:-2]
        & ~match_bytes(_EXCLUDED_TRAILING_BYTES)[1:-1]
    )
    next_is_punctuation = match_bytes(
        set(punctuation.encode()).difference(*special_bytes)
    )[1:]
    newline_before_word = (data[:-1] == ord("\n")) & starts_word
    split_mask[:-1] = newline_before_word | (data[:-1] == ord(" ")) & starts_word
    split_mask[1:] |= newline_before_word | is_letter & next_is_punctuation
    return split_mask


def token_ids_type(packed: bool) -> str:
    """Return the Spark type for token ids: an array, or packed little-endian 32-bit integers."""
    return "binary" if packed else "array<int>"


def build_token_ids_column(
    ids: np.ndarray, bounds: np.ndarray, packed: bool
) -> pa.Array:
    """Build a column of per-row token ids with the type given by :func:`token_ids_type`."""
    return (
        ragged.to_binary(ids, bounds)
        if packed
        else ragged.to_lists(ids.view("<i4"), bounds)
    )

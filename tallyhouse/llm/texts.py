"""Flat-array representation of text batches: bytes, word offsets and word n-gram fingerprints."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm import ragged

# Lookup tables marking which bytes are part of a word, one per word-splitting mode.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the uint64 at each byte offset from 0 through ``len(data)``, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def span_fingerprints(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit fingerprint of each byte span."""
    chunks = sliding_uint64(data)
    hashes = mix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    active = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[active] - offset
        chunk = (
            chunks[starts[active] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[active] = mix64(hashes[active] * GOLDEN_GAMMA + chunk)
        active = active[remaining > 8]
    for i in active:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes and boundary offsets."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        return cls(*ragged.from_binary(column, np.uint8))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def translated(self, table: bytes, dtype=np.uint8) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), dtype)

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def words(self, word_bytes: bytes) -> "Words":
        """Split each text into words: maximal runs of the bytes marked in ``word_bytes``."""
        in_word = self.translated(word_bytes, bool)
        edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        text_bounds = np.unique(self.bounds)[1:-1]
        text_bounds = np.repeat(
            text_bounds[in_word[text_bounds - 1] & in_word[text_bounds]], 2
        )
        edges = np.insert(edges, np.searchsorted(edges, text_bounds), text_bounds)
        return Words(self.data, edges, np.searchsorted(edges[::2], self.bounds))


@dataclass(frozen=True)
class Words:
    """Words as alternating start/stop offsets into ``data``, grouped into texts by ``bounds``."""

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return ragged.row_numbers(self.bounds)

    @cached_property
    def fingerprints(self) -> np.ndarray:
        """A 64-bit fingerprint of each word."""
        return span_fingerprints(
            self.data, self.edges[::2], self.edges[1::2] - self.edges[::2]
        )

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices`` (all words by default) as an Arrow string array."""
        indices = np.arange(self.bounds[-1]) if indices is None else indices
        words_and_gaps = ragged.to_binary(
            self.data, np.append(self.edges, len(self.data))
        )
        return words_and_gaps.take(2 * indices).view(pa.large_string())

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and fingerprint of each ``width``-word shingle in each text."""
        starts = ragged.concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return starts, self.run_fingerprints(starts, width)

    def run_fingerprints(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Compute a 64-bit fingerprint of the ``width`` words beginning at each index in ``starts``."""
        hashes = self.fingerprints[starts]
        for offset in range(1, width):
            hashes *= GOLDEN_GAMMA
            hashes += self.fingerprints[offset:].take(starts)
        return mix64(hashes)

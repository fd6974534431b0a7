"""Compute the token count of every prefix of a text using dynamic programming.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
that the pair's concatenated text encodes back to the same two tokens. Each prefix therefore has
exactly one last token that is compatible with the last token of the preceding prefix, and its
token count is that prefix's count plus one.
"""

from array import array
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import ragged
from tallyhouse.llm.pieces import make_dispatching_coder, map_pieces
from tallyhouse.llm.texts import Texts

_SPACE_MARK = "\u2581"
_SHORT_WORD_PATTERN = "(?s)^.{1,32}$"
_PAIR_CACHE_SLOTS = 1_000_003
# Produces mismatched counts if the model normalizes text, lacks byte fallback or is not BPE.
_VALIDATION_TEXT = (
    " Unbelievably  ﬁne\tＡ, said the tokenizer's 12 \U0010fffd maintainers\n"
)


class PrefixCounter:
    """Prefix token counter for a SentencePiece model.

    Pieces are stored with plain spaces and assigned IDs starting at 1. ID 0 represents both the
    start of a word and an out-of-vocabulary character that uses byte fallback.
    """

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._scores = {
            processor.id_to_piece(piece_id).replace(
                _SPACE_MARK, " "
            ): processor.get_score(piece_id)
            for piece_id in range(processor.vocab_size())
            if not any(check(piece_id) for check in reserved_checks)
        }
        self._pieces = ["", *self._scores]
        self._lengths = np.array([max(len(piece), 1) for piece in self._pieces])
        self._trie = _Trie(self._pieces)
        self._fits = lru_cache(1 << 16)(self._is_own_encoding)
        self._pairs = np.full(_PAIR_CACHE_SLOTS, -1)
        self._verdicts = np.zeros(_PAIR_CACHE_SLOTS, bool)
        self._coder = make_dispatching_coder(
            _SHORT_WORD_PATTERN, self._steps_of_many, self._steps_of_one
        )

        # Two bytes are never merged unless they are adjacent within a piece or a UTF-8 character.
        self._apart = np.ones((256, 256), bool)
        self._apart[:, 0x80:0xC0] = False
        mergeable_pairs = {
            pair for piece in self._scores for pair in pairwise(piece.encode())
        }
        self._apart[tuple(zip(*mergeable_pairs))] = False

        expected = [
            len(processor.encode(_VALIDATION_TEXT[:end]))
            for end in range(len(_VALIDATION_TEXT) + 1)
        ]
        has_all_chars = set("".join(self._scores)) <= self._scores.keys()
        if not has_all_chars or self.prefix_counts(
            pa.array([_VALIDATION_TEXT])
        ).to_pylist() != [expected]:
            raise ValueError(
                "The model must be BPE, with byte fallback and no normalization"
            )

    def prefix_counts(self, column: pa.Array) -> pa.Array:
        """Return each text's prefix token counts. The model's leading space occupies index 0."""
        plain_text = pc.replace_substring(column, _SPACE_MARK, " ")
        texts = Texts.of(pc.binary_join_element_wise("", plain_text, " "))
        byte_pairs = np.roll(texts.data, 1).astype(np.uint16) << 8 | texts.data
        deltas, bounds = map_pieces(
            texts, self._apart.ravel()[byte_pairs], self._coder, np.int32
        )
        counts = np.cumsum(deltas, dtype=np.int32)
        starts = bounds[:-1]
        counts -= np.repeat(counts[starts] - deltas[starts], np.diff(bounds))
        counts[starts] = 0
        return ragged.to_lists(counts, bounds)

    def _steps_of_one(self, word: str) -> bytes:
        """Return the token count delta for each character of a word."""
        last_tokens = [""]
        counts = [0]
        max_length = self._lengths.max()
        for end in range(1, len(word) + 1):
            # If no piece is compatible, the loop ends on a single character that uses byte fallback.
            for start in range(end)[-max_length:]:
                token = word[start:end]
                if token in self._scores and self._fits(last_tokens[start], token):
                    break
            last_tokens.append(token)
            counts.append(
                counts[start] + (1 if token in self._scores else len(token.encode()))
            )
        return array(
            "i", [current - previous for previous, current in pairwise(counts)]
        ).tobytes()

    def _steps_of_many(self, words: pa.Array) -> pa.Array:
        """Return token count deltas for a batch of short words, vectorized per character position."""
        word_lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            Texts.of(words).data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        bounds = ragged.lengths_to_bounds(word_lengths)
        last_ids = self._trie.longest_endings(code_points, word_lengths)
        byte_counts = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
        counts = np.where(last_ids > 0, 1, byte_counts).astype(np.int32)
        for offset in range(1, word_lengths.max(initial=0)):
            pending = ends = bounds[:-1][word_lengths > offset] + offset
            while len(pending := pending[self._lengths[last_ids[pending]] > 1]):
                piece_lengths = self._lengths[last_ids[pending]]
                previous_ids = np.where(
                    piece_lengths <= offset, last_ids[pending - piece_lengths], 0
                )
                pending = pending[~self._all_fit(previous_ids, last_ids[pending])]
                last_ids[pending] = self._trie.shorter[last_ids[pending]]
            piece_lengths = self._lengths[last_ids[ends]]
            counts[ends] += np.where(
                piece_lengths <= offset, counts[ends - piece_lengths], 0
            )
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[bounds[:-1]] = counts[bounds[:-1]]
        return ragged.to_binary(deltas, bounds)

    def _all_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of compatible piece ID pairs, using a direct-mapped cache."""
        pairs = left * len(self._pieces) + right
        slots = pairs * 7919 % _PAIR_CACHE_SLOTS
        compatible = self._verdicts[slots]
        misses = np.flatnonzero(self._pairs[slots] != pairs)
        unique_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
        id_pairs = (divmod(pair, len(self._pieces)) for pair in unique_pairs.tolist())
        results = [self._fits(self._pieces[a], self._pieces[b]) for a, b in id_pairs]
        compatible[misses] = np.array(results, bool)[inverse]
        self._pairs[slots[misses]], self._verdicts[slots[misses]] = (
            pairs[misses],
            compatible[misses],
        )
        return compatible

    def _is_own_encoding(self, left: str, right: str) -> bool:
        """Check that BPE merging (by score, leftmost first) re-encodes the pair as itself."""
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [self._scores.get(a + b, -np.inf) for a, b in pairwise(symbols)]
            if (best_score := max(scores)) == -np.inf:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == ([left, right] if left else [right])


class _Trie:
    """Trie for longest-match lookup. ``shorter`` links each piece to its longest suffix piece."""

    def __init__(self, pieces: list[str]) -> None:
        piece_ids = {piece: i for i, piece in enumerate(pieces)}
        prefixes = sorted(
            {piece[: end + 1] for piece in pieces for end in range(len(piece))}
        )
        node_ids = {prefix: i for i, prefix in enumerate(["", *prefixes])}
        self._edges = pa.array(
            [
                -1,
                *(node_ids[prefix[:-1]] << 32 | ord(prefix[-1]) for prefix in prefixes),
            ]
        )
        self._piece_at = np.array([piece_ids.get(prefix, 0) for prefix in node_ids])

        def find_longest_suffix(piece: str) -> int:
            return (
                piece_ids[piece[1:]]
                if piece[1:] in piece_ids
                else find_longest_suffix(piece[1:])
            )

        self.shorter = np.array(list(map(find_longest_suffix, pieces)))

    def longest_endings(
        self, code_points: np.ndarray, word_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the ID of the longest piece ending at each code point, within its word."""
        longest = np.zeros(len(code_points), np.int64)
        has_next = np.ones(len(code_points), bool)
        has_next[np.cumsum(word_lengths) - 1] = False
        positions = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        while len(positions):
            nodes = (
                pc.index_in(nodes << 32 | code_points[positions], self._edges)
                .fill_null(0)
                .to_numpy()
            )
            piece_ids = self._piece_at[nodes]
            longest[positions] = np.where(piece_ids > 0, piece_ids, longest[positions])
            active = np.flatnonzero((nodes > 0) & has_next[positions])
            positions = positions[active] + 1
            nodes = nodes[active].astype(np.int64)
        return longest

"""Streaming byte-pair encoding (BPE) and decoding with memory use independent of stream length.

Based on Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023): appending text can only
change tokens within a fixed distance of the end, and the merge list determines that distance.
"""

import codecs
import heapq
import json
import re
from collections import Counter
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tallyhouse.llm import ragged
from tallyhouse.llm.pieces import PLAIN_LETTERS, UNPRINTABLE_BYTES

# Matches the last character that neither combines with the previous one nor continues whitespace.
_LAST_STARTER = regex.compile(r"(?r)[^\p{M}\u1160-\u11FF\s]|(?<!\s)\s")
# Lookahead the split pattern needs to finalize a match; the longest case is a contraction like 'll.
_PATTERN_LOOKAHEAD = 4


class Vocabulary:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON definition.

    Only Unicode normalization and pre-tokenization are delegated to the ``tokenizers`` library.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        _require_plain_byte_level(config)
        self.ids: dict[str, int] = model["vocab"]
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.has_decoder = config["decoder"] is not None
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self.lookahead = compute_lookahead(merges, self.word_end)
        self._ranks = {
            self.ids[a] << 32 | self.ids[b]: rank for rank, (a, b) in enumerate(merges)
        }
        self._products = [self.ids[a + b] for a, b in merges]
        preprocessor_config = config | {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(preprocessor_config))
        self.normalize = (
            preprocessor.normalizer.normalize_str
            if preprocessor.normalizer is not None
            else str
        )
        self.split = preprocessor.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        self.special_pattern = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        )
        self.longest_special = max(map(len, special_tokens), default=0)

    def merged(self, symbols: list[int]) -> list[int | None]:
        """Apply merges in place, leaving each token id at its start position and None elsewhere."""
        ranks, count = self._ranks, len(symbols)
        next_pos = list(range(1, count + 1))
        prev_pos = list(range(-1, count))
        pairs = enumerate(a << 32 | b for a, b in pairwise(symbols))
        queue = sorted((ranks[pair], pos) for pos, pair in pairs if pair in ranks)

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or symbols[left] is None or next_pos[left] == count:
                return None
            return ranks.get(symbols[left] << 32 | symbols[next_pos[left]])

        while queue:
            rank, pos = heapq.heappop(queue)
            if get_pair_rank(pos) != rank:
                continue
            symbols[pos], symbols[next_pos[pos]] = self._products[rank], None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (rank := get_pair_rank(left)) is not None:
                    heapq.heappush(queue, (rank, left))
        return symbols

    def merged_words(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and word boundaries for complete, newline-terminated words.

        Each vectorized pass applies at most one merge per word.
        """
        code_points = np.frombuffer(words.encode("utf-16-le"), "<u2")
        ends = np.flatnonzero(code_points == ord("\n"))
        code_points = np.delete(code_points, ends)
        bounds = np.append(0, ends - np.arange(len(ends)))
        inner_ids, last_ids, pairs, merged_ids = self._tables
        symbols = inner_ids[code_points]
        symbols[bounds[1:] - 1] = last_ids[code_points[bounds[1:] - 1]]
        ranks = np.empty_like(symbols)
        changed = np.arange(len(symbols))
        while len(changed):
            pair_keys = symbols[changed] << 32 | symbols.take(changed + 1, mode="clip")
            ranks[changed] = pc.index_in(pair_keys, pairs).fill_null(len(pairs))
            ranks[bounds[1:] - 1] = len(pairs)
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), bounds[:-1]
            )
            has_merge = best_merges >> 32 < len(pairs)
            pos = best_merges[has_merge] & 0xFFFFFFFF
            symbols[pos] = merged_ids[ranks[pos]]
            symbols = np.delete(symbols, pos + 1)
            ranks = np.delete(ranks, pos + 1)
            bounds = bounds - ragged.lengths_to_bounds(has_merge)
            pos = pos - np.arange(len(pos))
            changed = np.concatenate([pos - 1, pos])
        return symbols.astype("<u4"), bounds

    @cached_property
    def plain_spellings(self) -> dict[int, str]:
        """Translation table from a leading space and plain letters to their pre-tokenized forms.

        Empty if the pre-tokenizer can split a run of those letters into multiple words.
        """

        def pre_tokenize(text: str) -> list[str]:
            return [word for word, _ in self.split(self.normalize(text))]

        if len(pre_tokenize(" a" + "Aa" * self.lookahead)) > 1:
            return {}
        probes = {ord(letter): pre_tokenize(f"a{letter}a") for letter in PLAIN_LETTERS}
        letters = {
            code_point: words[0][1:-1]
            for code_point, words in probes.items()
            if len(words) == 1
        }
        return letters | {ord(" "): pre_tokenize(" a")[0][:-1]}

    @cached_property
    def _tables(self) -> tuple:
        alphabet = list(map(chr, range(max(UNPRINTABLE_BYTES) + 1)))
        inner_ids, last_ids = (
            [self.ids.get(c + suffix, 0) for c in alphabet]
            for suffix in ("", self.word_end)
        )
        pairs = pa.array(list(self._ranks), pa.int64())
        return np.array(inner_ids), np.array(last_ids), pairs, np.array(self._products)

    @cached_property
    def text_bytes(self) -> pa.Array:
        """Decoded bytes indexed by token id, with the end-of-word suffix replaced by a space."""

        def decode_token(token: str) -> bytes:
            stem = token.removesuffix(self.word_end)
            return stem.translate(UNPRINTABLE_BYTES).encode("latin-1") + b" " * (
                stem != token
            )

        return self._by_id(
            lambda t: t.encode() if t in self.special_ids else decode_token(t)
        )

    @cached_property
    def spellings(self) -> pa.Array:
        """Raw vocabulary tokens indexed by token id, each prefixed with a space."""
        return self._by_id(lambda token: b" " + token.encode())

    def _by_id(self, convert) -> pa.Array:
        tokens = {
            token_id: convert(token)
            for token, token_id in (self.ids | self.special_ids).items()
        }
        return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())


def compute_lookahead(merges: list[list[str]], word_end: str = "") -> int:
    """Return how many bytes of a word must follow a token before more input cannot change it.

    Merge rules apply in order. The last token is unstable, and a rule propagates that instability
    one token left only if that token is its left operand and its right operand could be the
    unstable token. The longest such chain is found in one pass. One byte is added because the last
    byte maps to a different symbol at the end of a word. The merge list must produce each token
    only once, before any rule uses it.
    """
    lookaheads, seen = Counter(), set()
    for left, right in merges:
        if left + right in seen:
            raise ValueError(
                f"The merge list makes {left + right!r} twice, or after using it"
            )
        seen.update((left, right, left + right))
        width = len(left.removesuffix(word_end))
        lookaheads[left] = lookaheads[left + right] = max(
            lookaheads[left], lookaheads[right] + width
        )
    return max(lookaheads.values(), default=0) + 1


class StreamEncoder:
    """Incremental encoder that emits each token id of the full text as soon as it is stable.

    Four stages buffer input that the next chunk could affect: a partial special token, a character
    that may still combine, the last few pre-tokenizer characters, and the merge lookahead. Only
    runs of combining marks or whitespace are buffered in full, as normalization requires.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._unscanned = self._unnormalized = self._unsplit = self._unmerged = ""

    @property
    def held(self) -> int:
        """The number of buffered characters awaiting more input."""
        return sum(
            map(
                len,
                (self._unscanned, self._unnormalized, self._unsplit, self._unmerged),
            )
        )

    def feed(self, chunk: str, final: bool = False) -> list[int]:
        """Encode a chunk and return newly stable ids. ``final`` flushes and resets the encoder."""
        text = self._unscanned + chunk
        consumed = 0
        ids = []
        stable_end = len(text) - (0 if final else self._vocabulary.longest_special)
        for match in self._vocabulary.special_pattern.finditer(text):
            if match.start() < stable_end:
                ids += self._normalize(text[consumed : match.start()], final=True)
                ids.append(self._vocabulary.special_ids[match[0]])
                consumed = match.end()
        stable_end = max(stable_end, consumed)
        self._unscanned = text[stable_end:]
        return ids + self._normalize(text[consumed:stable_end], final)

    def _normalize(self, chunk: str, final: bool) -> list[int]:
        text = self._unnormalized + chunk
        stable_end = len(text)
        if not final:
            stable_end = (
                starter.start() if (starter := _LAST_STARTER.search(text)) else 0
            )
        self._unnormalized = text[stable_end:]
        return self._split(self._vocabulary.normalize(text[:stable_end]), final)

    def _split(self, chunk: str, final: bool) -> list[int]:
        text, ids = self._unsplit + chunk, []
        stable_end = len(text) - (0 if final else _PATTERN_LOOKAHEAD)
        self._unsplit = ""
        for word, (start, stop) in self._vocabulary.split(text):
            if stop <= stable_end:
                ids += self._merge(word, final=True)
                continue
            # A long run's suffix still matches the same pattern, so its prefix can be merged now.
            split_pos = max(start, stable_end - _PATTERN_LOOKAHEAD)
            self._unsplit = text[split_pos:]
            return ids + self._merge(
                word[: len(text[start:split_pos].encode())], final=False
            )
        return ids

    def _merge(self, chunk: str, final: bool) -> list[int]:
        vocabulary, word, consumed, tokens = (
            self._vocabulary,
            self._unmerged + chunk,
            0,
            [],
        )
        # A window of 3 * lookahead bytes always has a token boundary in its first 2 * lookahead.
        window = 3 * vocabulary.lookahead
        stable_end = 2 * vocabulary.lookahead
        while len(word) - consumed > window:
            merged = vocabulary.merged(
                [vocabulary.ids[b] for b in word[consumed : consumed + window]]
            )
            boundary = next(
                pos for pos in range(stable_end, 0, -1) if merged[pos] is not None
            )
            tokens += merged[:boundary]
            consumed += boundary
        self._unmerged = "" if final else word[consumed:]
        if final:
            symbols = [*word[consumed:-1], word[-1] + vocabulary.word_end]
            tokens += vocabulary.merged([vocabulary.ids[symbol] for symbol in symbols])
        return [token for token in tokens if token is not None]


class StreamDecoder:
    """Incremental decoder from token ids to text that buffers incomplete UTF-8 sequences.

    Returns decoded text if ``readable`` is set or the tokenizer defines a decoder. Otherwise it
    returns space-separated raw tokens, matching the ``tokenizers`` library. Unknown ids are
    skipped, and invalid byte sequences are replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False) -> None:
        self._spelt = not (readable or vocabulary.has_decoder)
        self._table = vocabulary.spellings if self._spelt else vocabulary.text_bytes
        self._unfinished, self._at_start = b"", True

    def feed(self, ids: np.ndarray | list[int], final: bool = False) -> str:
        """Decode ids and return complete characters. ``final`` flushes and resets the decoder."""
        ids = np.asarray(ids, np.int64)
        tokens = self._table.take(ids[(ids >= 0) & (ids < len(self._table))])
        data = self._unfinished + ragged.from_binary(tokens, np.uint8)[0].tobytes()
        if data and self._at_start:
            data, self._at_start = data[1:] if self._spelt else data, False
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished, self._at_start = data[consumed:], self._at_start or final
        return text


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("lstrip", "rstrip", "single_word", "normalized")
    if (
        config["model"].get("type") != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or (config["decoder"] or last_step)["type"] != "ByteLevel"
        or any(map(config["model"].get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")

"""Tests for the streaming BPE encoder and decoder against the tokenizers library."""

import hashlib
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, pieces, queries
from tallyhouse.llm.pieces import (
    make_dispatching_coder,
    map_pieces,
    tokenizer_path,
    mark_word_boundaries,
)
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.transducers import (
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
    compute_lookahead,
)
from tests.llm import made_up
from tests.support import assert_same_rows

parametrize_tokenizers = pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json"]
)


@cache
def loaded(name: str) -> tuple[Vocabulary, Tokenizer]:
    definition = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    return Vocabulary(definition), Tokenizer.from_str(definition)


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    parts = [*"aeLst'''  \n\t.,!1ẹ́́İΣ日🙂 가<", "ll", "re", "<|endoftext|>"]
    return [
        "".join(part * rng.choice([1, 1, 1, 12]) for part in rng.choices(parts, k=40))
        for _ in range(count)
    ]


def test_lookahead_depends_on_merge_rule_order():
    assert compute_lookahead([["c", "d"], ["b", "c"], ["a", "b"]]) == 4
    assert compute_lookahead([["a", "b"], ["b", "c"], ["c", "d"]]) == 2
    with pytest.raises(ValueError, match="after using it"):
        compute_lookahead([["ab", "a"], ["a", "b"]])


@parametrize_tokenizers
def test_token_ids_are_independent_of_chunk_size(name):
    (vocabulary, tokenizer), rng = loaded(name), random.Random(2)
    encoder = StreamEncoder(vocabulary)
    for text in generate_random_texts(300) + made_up.EDGE_CASE_TEXTS[1:]:
        step = rng.choice([1, 2, 5, 23])
        ids = [
            n
            for i in range(0, len(text), step)
            for n in encoder.feed(text[i : i + step])
        ]
        ids += encoder.feed("", final=True)
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


@parametrize_tokenizers
def test_encodes_very_long_word_in_constant_memory(name):
    (vocabulary, tokenizer), rng = loaded(name), random.Random(3)
    syllables = ["inter", "nation", "al", "aaaa", "the", "re", "ing", "é"]
    chunks = ["".join(rng.choices(syllables, k=20)) for _ in range(400)]
    encoder, ids = StreamEncoder(vocabulary), []
    for chunk in chunks:
        ids += encoder.feed(chunk)
        assert encoder.held < 3 * vocabulary.lookahead + 30
    ids += encoder.feed("", final=True)
    assert ids == tokenizer.encode("".join(chunks), add_special_tokens=False).ids


@parametrize_tokenizers
def test_incremental_decoding_matches_reference_tokenizer(name):
    (vocabulary, tokenizer), rng = loaded(name), random.Random(4)
    decoder = StreamDecoder(vocabulary)
    for _ in range(100):
        # Use mostly single-byte tokens to produce split characters and invalid UTF-8.
        ids = rng.choices(
            [*range(90, 256), *vocabulary.special_ids.values(), 1000, 99_999], k=20
        )
        text = "".join(decoder.feed([token_id]) for token_id in ids) + decoder.feed(
            [], final=True
        )
        assert text == tokenizer.decode(ids, skip_special_tokens=False)


def test_readable_decoding_restores_words():
    vocabulary, tokenizer = loaded("word_bpe_49k.json")
    ids = tokenizer.encode("Crème  Brûlée 🙂!").ids
    assert (
        StreamDecoder(vocabulary, readable=True).feed(ids, final=True)
        == "crème brûlée 🙂! "
    )


def test_full_piece_cache_does_not_affect_output(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_PIECES", 20)
    coder = make_dispatching_coder(
        "^ [a-m]", lambda words: words.cast(pa.large_binary()), str.encode
    )
    for text in (
        made_up.generate_near_duplicate_texts(5, 30) + made_up.EDGE_CASE_TEXTS[1:]
    ):
        texts = Texts.of(pa.array([text, None, text]))
        values, offsets = map_pieces(
            texts, mark_word_boundaries(texts, []), coder, np.uint8
        )
        assert (
            values.tobytes().decode() == text * 2
            and offsets.tolist() == texts.bounds.tolist()
        )


@parametrize_tokenizers
def test_corpus_round_trip_matches_reference_tokenizer(spark, name):
    rows = made_up.build_rows_with_edge_cases(
        generate_random_texts(300) + ["Long text, again.\n" * 9000, "unbroken" * 9000]
    )
    docs = made_up.frame(spark, rows).withColumns({"ids": lit(0), "decoded": lit(0)})
    encoded_df = bpe.with_token_ids(docs, tokenizer_path(name))
    actual = bpe.with_decoded_text(encoded_df, tokenizer_path(name)).collect()
    tokenizer = loaded(name)[1]
    assert len(actual) == len(rows)
    for _, text, ids, decoded in actual:
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_round_trip_digests_hash_packed_ids_and_replace_invalid_utf8(spark):
    tokenizer = loaded("word_bpe_49k.json")[1]
    ids = tokenizer.encode("Hi �").ids
    contents = (np.array(ids, "<u4"), tokenizer.decode(ids).encode())
    digests = [hashlib.sha256(content).hexdigest() for content in contents]
    # The last byte is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'486920FF') AS text")
    assert_same_rows(
        queries.compute_round_trip_digests(docs).drop("ids"), [(1, len(ids), *digests)]
    )
    assert queries.compute_round_trip_digests(made_up.frame(spark, [])).collect() == []

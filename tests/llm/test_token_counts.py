"""Tests for prefix token counts, verified by encoding every prefix with SentencePiece."""

import random

import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import queries, token_counts
from tallyhouse.llm.pieces import tokenizer_path
from tests.llm import made_up
from tests.support import assert_same_rows

TOKENIZER_MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def count():
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(TOKENIZER_MODEL))
    return lambda text: len(tokenizer.encode(text))


def test_prefix_counts_match_sentencepiece(spark, count):
    rng = random.Random(1)
    parts = [*"aeinrst   \n.-=é日🙂▁", "the", "tion", "inter", "national", " " * 15]
    random_texts = ["".join(rng.choices(parts, k=60)) for _ in range(150)]
    rows = [
        (doc_id, text and text[:700])
        for doc_id, text in made_up.build_rows_with_edge_cases(random_texts)
    ]
    docs = made_up.frame(spark, rows).withColumn("prefix_counts", lit("x"))
    actual = token_counts.with_prefix_counts(
        docs, tokenizer_path(TOKENIZER_MODEL)
    ).collect()
    assert len(actual) == len(rows)
    for _, text, counts in actual:
        assert counts == [
            count((text or "")[:end]) for end in range(len(text or "") + 1)
        ]


def test_stored_counts_support_prefix_lookup_and_budget_truncation(
    spark, tmp_path, count
):
    text = "An international organization 🙂 decides"
    docs = made_up.frame(spark, [(1, text)])
    token_counts.with_prefix_counts(
        docs, tokenizer_path(TOKENIZER_MODEL)
    ).write.parquet(f"{tmp_path}/counts")
    stored_df = spark.read.parquet(f"{tmp_path}/counts").selectExpr(
        "*", "explode(sequence(0, 45)) n"
    )
    counts, n = col("prefix_counts"), col("n")
    truncated_text = token_counts.truncate_to_budget(col("text"), counts, n)
    prefixes = [text[:end] for end in range(len(text) + 1)]
    assert any(
        count(shorter) > count(longer)
        for shorter, longer in zip(prefixes, prefixes[1:])
    )
    expected = [
        (n, count(text[:n]), max(p for p in prefixes if count(p) <= n))
        for n in range(46)
    ]
    assert_same_rows(
        stored_df.select(n, token_counts.tokens_in_prefix(counts, n), truncated_text),
        expected,
    )


def test_flags_only_documents_strictly_over_context_limit(spark, tmp_path, count):
    long_text = "Ünbroken" * 30_000
    rows = [(1, "a" + " a" * 4095), (2, "a" + " a" * 4096), (3, long_text), (4, None)]
    data_dir = made_up.write_input_tables(tmp_path, documents=made_up.table(rows))
    actual = queries.context_fit(spark, data_dir).drop("chars_within_limit")
    expected = [
        (1, 8191, 4096, False),
        (2, 8193, 4097, True),
        (3, 270_000, count(long_text), True),
    ]
    assert_same_rows(actual, [*expected, (4, 0, 0, False)])


def test_empty_input_returns_no_rows(spark):
    docs = made_up.frame(spark, [])
    assert (
        token_counts.with_prefix_counts(docs, tokenizer_path(TOKENIZER_MODEL)).collect()
        == []
    )

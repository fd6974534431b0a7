"""Tests for quality filters using a brute-force reference, injected low-quality text and labels."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from tallyhouse.llm import queries
from tallyhouse.llm.quality import (
    jensen_shannon,
    build_language_references,
    with_quality_metrics,
)
from tests.llm import brute_force, made_up
from tests.support import get_sample_data_dir

DOCUMENT_SCHEMA_WITH_LANG = made_up.DOCUMENT_SCHEMA.append(
    pa.field("lang", pa.string())
)


def generate_language_words(
    rng: random.Random, language_seed: int, count: int = 300
) -> list[str]:
    """Sample words from a synthetic language with a Zipf frequency distribution."""
    vocab = made_up.generate_vocabulary(language_seed, 400)
    return rng.choices(vocab, [1 / rank for rank in range(1, 401)], k=count)


def test_jensen_shannon_distance_matches_known_values():
    actual = jensen_shannon(np.array([[4, 0], [0, 9], [3, 3]]), np.array([1.0, 0.0]))
    assert actual == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(1)
    lines = made_up.generate_near_duplicate_texts(1, 30, longest=30) + [
        "",
        " ",
        "<a> & $5",
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(150)]
    rows = made_up.build_rows_with_edge_cases(
        texts + ["go " * 9, " ".join(generate_language_words(rng, 1, 100_000))]
    )
    docs = made_up.frame(
        spark,
        [(*row, rng.choice(["a", "", None])) for row in rows],
        DOCUMENT_SCHEMA_WITH_LANG,
    )
    actual = with_quality_metrics(
        docs.withColumns({"kept": lit("x"), "word": lit(1)})
    ).collect()
    assert len(actual) == len(rows) and {row.base_failed for row in actual} == {
        True,
        False,
    }
    for row in actual:
        assert row[4:10] == brute_force.compute_base_metrics(row.text)
        assert row.word == 1 and not (row.base_failed and row.kept)


def test_rejects_low_quality_and_keeps_atypical_valid_documents(spark):
    rng = random.Random(2)
    valid_samples = [
        (" ".join(generate_language_words(rng, language)), f"l{language}")
        for language in (1, 2) * 20
    ]
    valid_samples += [
        (" ".join(generate_language_words(rng, 1)), lang) for lang in ("l2", None)
    ]
    valid_samples += [
        (" ".join(generate_language_words(rng, 3)), "rare"),
        (" ".join(generate_language_words(rng, 3, 30)), "l1"),
    ]
    # Low-quality cases: all caps, symbol-heavy, numbers only, and keywords without stop words.
    low_quality_texts = [
        " ".join(generate_language_words(rng, 1)).upper(),
        "### ".join(generate_language_words(rng, 1)),
    ]
    low_quality_texts += [
        " ".join(map(str, range(300))),
        " ".join(made_up.generate_vocabulary(1, 400)[100:]),
    ]
    rows = [(1, *row) for row in valid_samples] + [
        (0, text, "l1") for text in low_quality_texts
    ]
    docs = made_up.frame(spark, rows, DOCUMENT_SCHEMA_WITH_LANG)
    references_df = build_language_references(docs)
    top_word_by_lang = {row.lang: row.words[0] for row in references_df.collect()}
    assert top_word_by_lang == {
        f"l{language}": made_up.generate_vocabulary(language, 1)[0]
        for language in (1, 2)
    }
    actual = with_quality_metrics(docs, references_df).collect()
    assert all(row.kept == bool(row.doc_id) for row in actual)
    assert sum(row.word_distance is None for row in actual) == 3


def test_filter_decisions_agree_with_held_out_labels(spark):
    data_dir = get_sample_data_dir("sf0.01")
    labelled_df = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    labelled_df = labelled_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.15


def test_applies_only_base_rules_without_language_references(spark):
    assert (
        with_quality_metrics(
            made_up.frame(spark, [], DOCUMENT_SCHEMA_WITH_LANG)
        ).collect()
        == []
    )
    single_doc_df = made_up.frame(
        spark, [(1, " ".join(map(str, range(300))), "en")], DOCUMENT_SCHEMA_WITH_LANG
    )
    assert [row[-3:] for row in with_quality_metrics(single_doc_df).collect()] == [
        (True, None, None)
    ]

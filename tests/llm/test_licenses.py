"""Tests for license detection against a brute-force reference."""

import random

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.licenses import TEMPLATES, Template, with_license_matches
from tests.llm import brute_force, made_up
from tests.support import assert_same_rows


def test_finds_all_matching_blocks(spark):
    # Embed randomly mutated license notices in synthetic text.
    rng = random.Random(1)
    vocab = made_up.generate_vocabulary(1, 20) + ["the", "of", "license", "free"]
    texts = []
    for template in TEMPLATES * 6:
        notice = made_up.mutate_words(
            template.text.split(), rng, rng.choice([0, 0, 1, 3, 6]), vocab
        )
        padding = [rng.choices(vocab, k=rng.choice([0, 1, 30])) for _ in range(2)]
        texts.append(" ".join(padding[0] + notice + padding[1]))
    rows = made_up.build_rows_with_edge_cases(texts)
    docs = made_up.frame(spark, rows).withColumns(
        {"N_Words": lit("x"), "a.b": lit("mine")}
    )
    actual = with_license_matches(docs)
    assert actual.columns == ["doc_id", "text", "a.b", "n_words", "license_matches"]
    actual = actual.collect()
    assert len(actual) == len(rows)
    assert any(
        0.8 <= match.containment < 1 for row in actual for match in row.license_matches
    )
    for row in actual:
        assert row.n_words == len(brute_force.bare_words(row.text))
        expected = brute_force.license_matches(row.text, TEMPLATES)
        assert list(map(tuple, row.license_matches)) == expected


def test_report_counts_only_exact_key_phrase_matches(spark, tmp_path):
    rows = [
        (1, "CC BY-NC, cc by nc; released under the MIT License."),
        (2, "the license under MIT"),
        (3, "x " * 300_000 + "Apache License, Version 2.0. All rights reserved"),
        (4, "This is free and simple software released into the open domain"),
        (5, "under the"),
        (6, "mit license"),
        (7, None),
    ]
    data_dir = made_up.write_input_tables(tmp_path, documents=made_up.table(rows))
    expected = [
        (1, 11, 3, 0, 7, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (2, 4, 0, None, None, "", "mit", 1.0),
        (
            3,
            300_008,
            1,
            300_000,
            300_000,
            "apache-2",
            "all-rights-reserved,apache-2",
            1.0,
        ),
        (4, 11, 0, None, None, "", "unlicense", 9 / 11),
        (5, 2, 0, None, None, "", "", 0.0),
        (6, 2, 0, None, None, "", "", 0.0),
        (7, 0, 0, None, None, "", "", 0.0),
    ]
    assert_same_rows(queries.license_report(spark, data_dir), expected)


def test_accepts_empty_input_and_rejects_templates_without_words(spark):
    assert with_license_matches(made_up.frame(spark, [])).collect() == []
    with pytest.raises(ValueError, match="needs a word"):
        with_license_matches(made_up.frame(spark, []), [Template("none", "?!")])

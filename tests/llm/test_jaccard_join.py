"""Tests for signatures and the Jaccard similarity join against a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import jaccard_join
from tallyhouse.llm.jaccard_join import (
    cluster_near_duplicates,
    find_similar_pairs,
    remove_near_duplicates,
)
from tallyhouse.llm.signatures import compute_signatures
from tests.llm import brute_force, made_up
from tests.support import assert_same_rows


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(threshold):
    rng = np.random.default_rng(1)
    for _ in range(400):
        union_size = int(rng.integers(1, 200))
        overlap = -(-union_size * threshold.numerator // threshold.denominator)
        tokens = np.sort(rng.integers(0, 2**64, union_size, np.uint64))
        levels = rng.choice(rng.choice([2, 5, 7, 12, 17, 20], 2), union_size).astype(
            np.uint8
        )
        # Worst case: tokens in the symmetric difference sort first.
        diff_indices = np.argsort(levels, kind="stable")[: union_size - overlap]
        split_mask = rng.random(len(diff_indices)) < rng.random()
        overlap_bounds = []
        for missing_indices in (diff_indices[split_mask], diff_indices[~split_mask]):
            indices = np.delete(np.arange(union_size), missing_indices)
            overlap_bounds.append(
                dict(
                    zip(
                        *compute_signatures(
                            tokens[indices], levels[indices], len(indices), threshold
                        )
                    )
                )
            )
        a, b = overlap_bounds
        assert (
            max(min(a[signature], b[signature]) for signature in a.keys() & b.keys())
            >= overlap
        )


def test_frequent_tokens_produce_only_composite_signatures():
    tokens = np.sort(np.random.default_rng(2).integers(0, 2**64, 100, np.uint64))
    rare, _ = compute_signatures(tokens, np.full(100, 2, np.uint8), 100, Fraction(4, 5))
    frequent, _ = compute_signatures(
        tokens, np.full(100, 9, np.uint8), 100, Fraction(4, 5)
    )
    assert rare.tolist() == tokens[:21].tolist()
    assert len(frequent) and not set(frequent) & set(tokens)


@pytest.mark.parametrize(
    ("width", "threshold", "leaders", "shard_bytes"),
    [(5, 0.8, 2, 8000), (2, 0.6, 0, 5000)],
)
def test_clusters_match_brute_force(
    spark, monkeypatch, width, threshold, leaders, shard_bytes
):
    monkeypatch.setattr(jaccard_join, "_LEADERS_TRIED", leaders)
    rng = random.Random(4)
    vocab = made_up.generate_vocabulary(4, 500)
    variants = [
        made_up.mutate_words(vocab[:90], rng, rng.randint(1, 4), vocab)
        for _ in range(120)
    ]
    rows = made_up.build_rows_with_edge_cases(
        made_up.generate_near_duplicate_texts(5, 150) + list(map(" ".join, variants))
    )
    docs = made_up.frame(spark, rows).withColumns(
        {"component_id": lit("x"), "node": lit(0)}
    )
    expected = brute_force.near_duplicate_classes(rows, width, threshold)
    assert (
        50
        < sum(doc_id != min_doc_id for doc_id, _, min_doc_id in expected)
        < len(rows) - 50
    )
    assert_same_rows(
        cluster_near_duplicates(docs, width, threshold, shard_bytes), expected
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = list(enumerate(made_up.generate_near_duplicate_texts(6, 120)))
    first_id_by_shingles = {}
    for doc_id, text in rows:
        first_id_by_shingles.setdefault(
            frozenset(brute_force.word_ngrams(text.split(), 5)), doc_id
        )
    expected = [
        (first_id_by_shingles[a], first_id_by_shingles[b], len(a & b) / len(a | b))
        for a, b in combinations(first_id_by_shingles, 2)
        if brute_force.meets_jaccard_threshold(a, b, 0.8)
    ]
    assert len(expected) > 10
    assert_same_rows(find_similar_pairs(made_up.frame(spark, rows)), expected)


def test_keeps_one_row_per_cluster(spark):
    words = made_up.generate_vocabulary(7, 14)
    long_doc_words = [f"w{i}" for i in range(150_000)]
    rows = [
        (5, " ".join(words)),
        (4, " ".join(words[:12])),
        (4, " ".join(words[:12])),
        (3, " ".join(words[:10])),
        (None, " ".join(long_doc_words)),
        (9, " ".join(long_doc_words[20_000:])),
        (10, " ".join(long_doc_words[:100_000])),
        (None, "no id"),
        (None, "No  ID"),
        (7, None),
        (7, None),
    ]
    docs = made_up.frame(spark, rows).withColumns({"row": lit(1), "a.b": lit("copy")})
    deduped_df = remove_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id"), [(3,), (4,), (9,), (10,), (None,), (7,), (7,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(made_up.frame(spark, [])).collect() == []

"""Tests for suffix arrays and substring deduplication against a brute-force reference."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm import queries, substring_dedup
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.suffix_arrays import lcp_array, merge_runs, suffix_array
from tests.llm import brute_force, made_up
from tests.support import assert_same_rows, get_final_plan

SHORT_BYTES_STRATEGY = st.lists(st.sampled_from(b"\x00\x00a\xff"), max_size=80).map(
    bytes
)


def collect_results(deduped_df) -> Counter:
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed_spans)), bytes(row.kept))
        for row in deduped_df.collect()
    )


@settings(deadline=None, database=None)
@given(SHORT_BYTES_STRATEGY, st.integers(1, 3), st.integers(8, 300))
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repeats, depth):
    text = pattern * repeats
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    padded = text + bytes(depth)
    assert order.tolist() == sorted(
        range(len(text)), key=lambda i: padded[i : i + depth]
    )
    prefixes = [text[i : i + depth] for i in order]
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert lcp_array(data, order, depth).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(*[st.sampled_from([0, 1, 255])] * 3), max_size=6), max_size=9
    )
)
def test_merges_sorted_runs(runs):
    rows = np.array([row for run in runs for row in sorted(run)], np.uint8).reshape(
        -1, 3
    )
    run_ids = np.array(
        [run_id for run_id, run in enumerate(runs) for _ in run], np.int64
    )
    assert rows[merge_runs(rows, run_ids)].tolist() == sorted(rows.tolist())


@pytest.mark.parametrize(
    ("length", "shard_bytes", "crowded"), [(50, 1500, 1 << 15), (17, 9000, 3)]
)
def test_deduplication_matches_brute_force(
    spark, monkeypatch, length, shard_bytes, crowded
):
    monkeypatch.setattr(substring_dedup, "CROWDED_ANCHOR", crowded)
    rng = random.Random(1)
    periodic = [
        "ab" * 30,
        "ab" * 200 + "c" + "ab" * 40,
        "x" * 49,
        "x" * 50,
        "x" * 500,
        "\x00" * 60,
    ]
    binary = ["".join(rng.choices("01", [9, 1], k=300)) for _ in range(12)]
    rows = made_up.build_rows_with_edge_cases(
        made_up.generate_near_duplicate_texts(2, 120) + periodic * 2 + binary
    )
    docs = made_up.frame(spark, rows).withColumns({"shard": lit("x"), "kept": lit(1)})
    actual = collect_results(remove_repeated_passages(docs, length, shard_bytes))
    assert actual == Counter(brute_force.remove_duplicate_substrings(rows, length))


def test_searches_long_text_in_full_and_shuffles_texts_once(spark):
    long_text = random.Random(3).randbytes(600_000).hex()
    docs = made_up.frame(
        spark,
        [(1, long_text[-70:]), (2, long_text), (3, "<" + long_text[500_000:900_000])],
    )
    deduped_df = remove_repeated_passages(docs)
    spans_by_doc = {
        doc_id: spans for doc_id, _, spans, _ in collect_results(deduped_df)
    }
    assert spans_by_doc == {1: (), 2: ((1_199_930, 1_200_000),), 3: ((1, 400_001),)}
    assert get_final_plan(deduped_df).count("ReusedExchange") == 2


def test_matches_do_not_cross_document_boundaries(spark, tmp_path):
    a = "abcdefghijklmnopqrstuvwxyz0123"
    b = "ABCDEFGHIJKLMNOPQRSTUVWXYZ4567"
    documents = made_up.table(
        [(1, a), (2, b), (3, a + b), (4, f"é{a}{b}-{a}{b}"), (5, None)]
    )
    actual = queries.deduplicated_passages(
        spark, made_up.write_input_tables(tmp_path, documents=documents)
    )
    expected = [
        (1, 30, 0, 0, a),
        (2, 30, 0, 0, b),
        (3, 60, 0, 0, a + b),
        (4, 123, 120, 2, "é-"),
    ]
    expected.append((5, 0, 0, 0, ""))
    digests = [
        (*row, hashlib.sha256(text.encode()).hexdigest()) for *row, text in expected
    ]
    assert_same_rows(actual, digests)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(made_up.frame(spark, [])).collect() == []

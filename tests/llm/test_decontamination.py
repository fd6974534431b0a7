"""Tests for benchmark decontamination against brute-force and SQL references."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallyhouse.definitions import load_definition
from tallyhouse.llm import queries, sieve
from tallyhouse.llm.decontamination import (
    MatchConfig,
    detect_contamination,
    remove_contaminated,
)
from tests.llm import brute_force, made_up
from tests.support import assert_matches_sql, assert_same_rows, get_sample_data_dir


def items(spark, rows):
    return made_up.frame(spark, rows).toDF("item_id", "text")


@pytest.mark.parametrize(("share", "blocks"), [(1.0, sieve.MAX_BLOCKS), (0.6, 1)])
def test_detection_matches_brute_force_even_with_saturated_prefilter(
    spark, monkeypatch, share, blocks
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", blocks)
    texts = made_up.generate_near_duplicate_texts(1, 110, longest=40)
    rows = made_up.build_rows_with_edge_cases(texts[20:])
    edge_case_items = [(100, "WE'LL"), (101, "日本語のテキスト"), (None, "word")]
    edge_case_items += [(7, "3.14"), (8, None), (9, "?")]
    benchmark = (
        list(enumerate(texts[:20])) + edge_case_items + [(0, texts[0]), (102, texts[0])]
    )
    docs = made_up.frame(spark, rows).withColumns({"words": lit(1), "item_id": lit(2)})
    actual = detect_contamination(
        docs, items(spark, benchmark), MatchConfig(min_containment=share)
    ).collect()
    expected = brute_force.find_contamination(rows, benchmark, 10, share)
    assert 20 < sum(bool(hits) for _, _, hits, _ in expected) < len(rows) - 10
    assert Counter((a, b, tuple(c), tuple(d)) for a, b, c, d in actual) == Counter(
        expected
    )


def test_overlap_report_matches_reference_sql(spark):
    data_dir = get_sample_data_dir("sf0.001")
    report_df = queries.benchmark_overlap(spark, data_dir)
    assert report_df.filter("contaminated").count() > 0
    assert_matches_sql(report_df, data_dir, load_definition("benchmark_overlap"))


def test_removes_only_documents_with_full_ngram_match(spark):
    benchmark_text = "one two three four five six seven eight nine ten eleven"
    rows = [
        (
            1,
            "filler " * 200_000
            + "Two, three; FOUR five six seven eight nine ten eleven",
        ),
        (1, "one two three four five six seven eight nine"),
        (2, "ten eleven"),
        (None, benchmark_text),
        (None, None),
    ]
    docs = made_up.frame(spark, rows).withColumn("document", lit("mine"))
    clean_df = remove_contaminated(docs, items(spark, [(1, benchmark_text)]))
    assert_same_rows(clean_df, [(*rows[i], "mine") for i in (1, 2, 4)])


def test_handles_empty_documents_or_benchmark(spark):
    rows, empty_rows = [(1, "a few words")], []
    assert (
        detect_contamination(
            made_up.frame(spark, empty_rows), items(spark, rows)
        ).collect()
        == []
    )
    actual = detect_contamination(
        made_up.frame(spark, rows), items(spark, empty_rows)
    ).collect()
    assert list(map(tuple, actual)) == [(1, 3, [], [])]

"""Tests for line-level deduplication against a brute-force reference."""

import random
import re

import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit, xxhash64

from tallyhouse.llm import line_dedup, storage
from tallyhouse.llm.line_dedup import LineMatchConfig, remove_repeated_lines
from tests.llm import brute_force, made_up


@pytest.mark.parametrize(
    "matching", [LineMatchConfig(), LineMatchConfig(width=1, threshold=0.7)]
)
def test_deduplication_matches_brute_force(spark, matching):
    lines = made_up.generate_near_duplicate_texts(1, 400)
    rows = made_up.build_rows_with_edge_cases(
        ["\n".join(lines[i : i + 4] + [" "]) for i in range(0, 400, 4)]
    )
    docs = made_up.frame(spark, rows)
    sorted_rows = docs.orderBy(asc_nulls_last("doc_id"), xxhash64("text")).collect()
    expected = brute_force.remove_duplicate_lines(
        list(map(tuple, sorted_rows)), matching.width, matching.threshold
    )
    actual = remove_repeated_lines(
        docs.withColumn("before", col("text")), matching
    ).collect()
    assert (
        len(actual) == len(rows) and sum(len(row.removed_lines) for row in actual) > 100
    )
    for row in actual:
        assert (row.text, row.removed_lines) == expected[row.doc_id, row.before]
        assert row.n_lines == (0 if row.before is None else row.before.count("\n") + 1)


@pytest.mark.parametrize("width", [3, 5])
def test_prefilters_have_no_false_negatives_at_threshold(spark, width):
    # Sample words independently for each pair: a line, then an edited or extended variant.
    rng, stems, lines = random.Random(width), made_up.generate_vocabulary(3, 4000), []
    vocab = [word[:3] for word in stems[:2000]] + [word + "long" for word in stems]
    for size in [*range(1, 61)] * 15:
        words = rng.choices(vocab, k=size)
        extra = rng.choices(vocab, k=max(size - width + 1, 1) // 4 + rng.randint(0, 1))
        split_index = rng.randint(0, len(extra))
        variants = [
            extra[:split_index] + words + extra[split_index:],
            made_up.mutate_words(words, rng, 1, vocab),
        ]
        lines += [" ".join(words), " ".join(rng.choice(variants))]
    rows = [(i, "\n".join(lines[i : i + 3])) for i in range(0, len(lines), 3)]
    expected = brute_force.remove_duplicate_lines(rows, width, 0.8)
    actual = remove_repeated_lines(
        made_up.frame(spark, rows), LineMatchConfig(width)
    ).collect()
    assert 300 < sum(len(row.removed_lines) for row in actual) < 700
    assert {row.doc_id: (row.text, row.removed_lines) for row in actual} == {
        doc_id: result for (doc_id, _), result in expected.items()
    }


def test_removes_later_duplicates_without_python_udfs(spark, monkeypatch):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return storage.settle(df)

    monkeypatch.setattr(line_dedup, "settle", record_plan_and_materialize)
    words = made_up.generate_vocabulary(2, 16)
    long_line_words = [f"w{i}" for i in range(60_000)]
    # The second line shares exactly 8 of 10 shingles with the first and 10 of 12 with the third.
    first, second, third = (" ".join(words[:count]) for count in (12, 14, 16))
    rows = [
        (2, f"{second}\n\nMenu\n{third}\nown words"),
        (1, f"menu\n{first}\n\nMENU\r"),
        (3, " ".join(long_line_words)),
        (4, " ".join(long_line_words[5000:])),
    ]
    conflicting_columns = {
        name: lit("mine") for name in ("line", "row", "document", "a.b", "n_lines")
    }
    actual = remove_repeated_lines(
        made_up.frame(spark, rows).withColumns(conflicting_columns)
    )
    assert actual.columns[2:] == [*conflicting_columns, "removed_lines"]
    actual = record_plan_and_materialize(actual).collect()
    assert {row.doc_id: (row.text, row.n_lines, row.row) for row in actual} == {
        1: (f"menu\n{first}\n", 4, "mine"),
        2: ("\nown words", 5, "mine"),
        3: (" ".join(long_line_words), 1, "mine"),
        4: ("", 1, "mine"),
    }
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", " ".join(plans))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(made_up.frame(spark, [])).collect() == []

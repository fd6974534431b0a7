"""End-to-end tests for the corpus pipeline on sample documents with injected defects."""

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyhouse.llm.storage import settle
from tests.llm import made_up
from tests.support import get_sample_data_dir


def read_sample_table(name: str):
    return pq.read_table(f"{get_sample_data_dir('sf0.001')}/{name}.parquet")


def test_each_stage_removes_its_injected_defects(spark, tmp_path):
    documents = read_sample_table("documents")
    benchmark = read_sample_table("benchmark")
    clean_ids = {
        row["doc_id"]
        for row in read_sample_table("labels").to_pylist()
        if row["quality"]
    }
    clean_rows = [
        row
        for row in documents.to_pylist()
        if row["doc_id"] in clean_ids and row["lang"] == "en"
    ]
    # Reverse the words of high-quality documents so the synthetic texts duplicate no existing one.
    long_texts = sorted({row["text"] for row in clean_rows}, key=len)[-9::4]
    first, second, third = (text.split()[::-1][:200] for text in long_texts)
    benchmark_text = max(benchmark["text"].to_pylist(), key=len)
    injected_texts = {
        1001: " ".join(first),
        1002: "\n".join(" ".join(first[i : i + 20]) for i in range(0, 200, 20)),
        1003: " ".join(second) + "\n" + " ".join(first),
        1004: " ".join(first),
        1005: " ".join(third) + " " + " ".join(benchmark_text.split()[:12]),
        1006: "### ".join(third),
        1007: None,
    }
    rows = [tuple(row.values()) for row in documents.to_pylist()]
    rows += [
        (doc_id, text, "en", None, None) for doc_id, text in injected_texts.items()
    ]
    docs = made_up.frame(spark, rows + rows[-7:-6], documents.schema)
    docs = docs.withColumns(
        {name: lit("mine") for name in ("kept", "n_lines", "rest", "a.b")}
    )
    data_dir = made_up.write_input_tables(tmp_path, benchmark=benchmark)
    input_dtypes = docs.dtypes
    remaining_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = settle(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        remaining_ids.append(
            sorted(row.doc_id - 1000 for row in docs.filter("doc_id > 1000").collect())
        )
    assert remaining_ids == [[1, 1, 2, 3, 4, 5], [1, 1, 2, 3, 5], [1, 3, 5], [1, 3]]
    trimmed_row = docs.filter("doc_id = 1003").first()
    assert (trimmed_row.text, trimmed_row.n_chars) == (
        " ".join(second),
        len(" ".join(second)),
    )
    assert trimmed_row.kept == trimmed_row.n_lines == "mine"
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert tokens_df.filter("n_tokens > 0").count() == docs.count() > 120


def test_empty_input_returns_no_rows(spark, tmp_path):
    tables = {
        name: read_sample_table(name).slice(0, 0) for name in ("documents", "benchmark")
    }
    tokens_df = corpus_pipeline.run(
        spark, made_up.write_input_tables(tmp_path, **tables)
    )
    assert tokens_df.columns[:2] == ["doc_id", "n_tokens"] and tokens_df.collect() == []

"""Training data pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Nulls, duplicate rows and extra columns are
handled as described in :mod:`tallyhouse.llm`, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from tallyhouse.llm.decontamination import remove_contaminated
from tallyhouse.llm.jaccard_join import remove_near_duplicates
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.quality import with_quality_metrics
from tallyhouse.llm.queries import compute_round_trip_digests, read_table
from tallyhouse.llm.storage import settle


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    metrics_df = with_quality_metrics(_pack_other_columns(docs, "lang"))
    return _unpack_columns(metrics_df.filter("kept"), docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, drop documents that become blank, and recompute ``n_chars``."""
    deduped_df = remove_repeated_lines(_pack_other_columns(docs, "doc_id"))
    valid_df = deduped_df.filter(
        (size("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    return _unpack_columns(valid_df, docs.columns).withColumn(
        "n_chars", length("text").cast("long")
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    return compute_round_trip_digests(docs)


STAGES = [
    ("quality_rules", keep_sound_documents),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_of_each_copy),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def _pack_other_columns(docs: DataFrame, required_col: str) -> DataFrame:
    """Select ``text``, ``required_col`` and a ``rest`` struct of all columns except ``text``.

    Packing the columns prevents name collisions with an operator's output.
    """
    return docs.select(
        "text", required_col, struct("*").dropFields("text").alias("rest")
    )


def _unpack_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(
        *[
            (df[name] if name == "text" else df.rest[name]).alias(name)
            for name in columns
        ]
    )

"""Queries that run each operator on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tallyhouse.llm import (
    bpe,
    decontamination,
    jaccard_join,
    licenses,
    line_dedup,
    quality,
    substring_dedup,
    token_counts,
    token_files,
    warc,
)
from tallyhouse.llm.pieces import tokenizer_path
from tallyhouse.sources.scratch import new_scratch_path

STORAGE_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``pages`` table with its stored schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_dir = output or new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, tokenizer_path(STORAGE_TOKENIZER), END_ID
    )
    tokenized_docs = token_files.read_token_files(spark, output_dir, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def context_fit(
    spark: SparkSession, data_dir: str, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Return each document's size, whether it exceeds the token limit, and how many characters fit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = col("prefix_counts")
    return token_counts.with_prefix_counts(
        docs, tokenizer_path(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        token_counts.total_tokens(counts).alias("n_tokens"),
        (token_counts.total_tokens(counts) > limit).alias("over_limit"),
        token_counts.longest_prefix_within(counts, limit)
        .cast("long")
        .alias("chars_within_limit"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after line deduplication, with the number of lines removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs).select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality.with_quality_metrics(docs).drop("text", "lang")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's passage deduplication counts and a digest of the remaining text."""
    deduplicated_docs = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated_docs.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark contamination by overlapping words and matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of exact key phrase matches and all matched licenses per document.

    ``score`` is the highest template containment of any matching block, or 0 if there is no match.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    matches = col("license_matches")
    phrase_matches = F.filter(
        matches, lambda m: m.verbatim & (m.template < len(licenses.KEY_PHRASES))
    )

    def format_labels(match_array: Column) -> Column:
        return array_join(sort_array(array_distinct(match_array["label"])), ",")

    return licenses.with_license_matches(docs).select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches["start"]).alias("first_word"),
        array_max(phrase_matches["start"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["containment"]), lit(0.0)).alias("score"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, then read back its record metadata."""
    output_dir = output or new_scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), output_dir)
    return warc.read_archive(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token IDs and decoded text."""
    return compute_round_trip_digests(read_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def compute_round_trip_digests(docs: DataFrame) -> DataFrame:
    """Return each document's packed ``ids``, token count, and digests of the IDs and decoded text."""
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    return bpe.with_round_trip(docs.select("doc_id", "text"), tokenizer).select(
        "doc_id",
        expr("length(ids) DIV 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )

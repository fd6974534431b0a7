"""Exact and near-duplicate line removal across a corpus, keeping the first occurrence.

Implements an exact set-similarity join using only DataFrame operations, following Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (2008). Each line is tokenized into word
shingles. With tokens sorted by ascending frequency, two similar lines must share a prefix token.
Candidate pairs are pruned by length and positional filters, then verified by Jaccard similarity.

Most lines have a prefix made up entirely of unique tokens and cannot match any other line. A
prefilter detects them by counting a subset of n-grams slightly shorter than a token: if an n-gram
occurs only once, every token containing it is unique. Only the remaining lines enter the join,
after exact deduplication.

A single earlier match is enough to remove a line. Each line is therefore compared with its most
likely matches first, and only unmatched lines are compared with all candidates. This avoids an
all-pairs comparison within large duplicate clusters. Tokens are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    replace,
    split,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.documents import (
    document_key,
    select_with_text_hash,
    pack_with_document_key,
)
from tallyhouse.llm.storage import settle
from tallyhouse.operators.joins import join_null_safe

_OTHER_WHITESPACE = "\t\v\f\r"


@dataclass(frozen=True)
class _Prefilter:
    """Rule for selecting n-grams to count. Affects the join's input size, never the result.

    The n-gram length is the largest that fits inside ``reach`` consecutive tokens. An n-gram is
    counted if, among its first ``reach`` words, only the first satisfies the ``opening`` predicate.
    This ensures that no token contains two counted n-grams.
    """

    reach: int
    opening: str


# A short word followed by two long ones rarely repeats. The second pass is language-agnostic.
_FIRST_PASS_PREFILTER = _Prefilter(reach=3, opening="length({word}) <= 3")
_SECOND_PASS_PREFILTER = _Prefilter(reach=2, opening="hash({word}) < 0")


@dataclass(frozen=True)
class LineMatchConfig:
    """Shingle width and Jaccard threshold. With a ``width`` of 1, tokens are single words."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold lie in (0, 1]"
            )

    def reaches(self, part: str, whole: str) -> str:
        """Return a SQL predicate for ``part / whole >= threshold`` using integer arithmetic."""
        ratio = Fraction(str(self.threshold))
        return f"({part}) * {ratio.denominator}L >= ({whole}) * {ratio.numerator}L"

    def most_missing(self, size: str) -> str:
        """Return SQL for the maximum number of a line's tokens that a matching line can lack."""
        max_distance = 1 - Fraction(str(self.threshold))
        return f"({size}) * {max_distance.numerator}L DIV {max_distance.denominator}"

    @property
    def last_start(self) -> str:
        """SQL expression for the start index of the last shingle in ``words``."""
        return f"greatest(size(words) - {self.width}, 0)"


def remove_repeated_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate lines in ``text``, adding ``n_lines`` (original count) and ``removed_lines``.

    Lines are split on ``\\n`` and numbered from 0. Words are lowercased and split on ASCII
    whitespace. A line's tokens are its distinct shingles of ``width`` words; a shorter line forms
    a single token. A line is removed if it matches any earlier line, even one that is also
    removed. Lines are ordered by document ID, then by line number.

    Blank lines are always retained. If all lines are removed, the text becomes an empty string.
    Null text stays null and has zero lines. Null IDs sort last, and different texts sharing an ID
    are ordered by hash. Rows with the same ID and text are one document and get the same result.
    """
    texts = select_with_text_hash(docs)
    unique_lines = settle(_prefilter_unique_lines(texts, config))
    lines = settle(_distinct_lines(_get_candidate_lines(texts, unique_lines)))
    candidates = settle(_refine_candidate_lines(lines, config))
    token_sets = settle(
        _build_token_sets(lines.join(_hint_hash_join(candidates), "line_id"), config)
    )
    duplicates = candidates.join(
        _find_near_duplicate_lines(token_sets, config), "number"
    )
    originals = lines.join(duplicates, "line_id", "left_anti")
    kept = unique_lines.union(
        originals.select("place.document", array("place.line_no"))
    )
    kept = kept.groupBy("document.text_hash", "document.doc_id")
    kept = kept.agg(flatten(collect_list("kept")).alias("kept"))
    return _remove_unlisted_lines(docs, settle(kept.select(document_key(), "kept")))


def _remove_unlisted_lines(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Remove non-blank lines that are not listed in ``kept`` for their ``document``."""
    rows = pack_with_document_key(docs.drop("n_lines", "removed_lines")).join(
        _hint_hash_join(kept), "document", "left"
    )
    rows = _with_unlisted_lines(rows, "row.text")
    retained_indices = "array_except(sequence(0, size(lines) - 1), others)"
    deduped_text = expr(
        f"array_join(transform({retained_indices}, at -> lines[at]), '\\n')"
    )
    text = when(F.size("others") > 0, deduped_text).otherwise(col("row.text"))
    return rows.withColumn("row", col("row").withField("text", text)).select(
        "row.*",
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        col("others").alias("removed_lines"),
    )


def _with_unlisted_lines(rows: DataFrame, text_col: str) -> DataFrame:
    """Add ``lines`` (the split text) and ``others`` (non-blank line numbers not in ``kept``)."""
    unlisted_indices = (
        "array_except(sequence(0, size(lines) - 1), coalesce(kept, array()))"
    )
    non_blank_indices = rf"coalesce(filter({unlisted_indices}, at -> get(lines, at) RLIKE r'\S'), array())"
    return rows.withColumn("lines", split(text_col, "\n")).withColumn(
        "others", expr(non_blank_indices)
    )


def _prefilter_unique_lines(texts: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return, per ``document``, a ``kept`` array of line numbers guaranteed to have no match.

    To keep rows small, lines reference their document by ID alone. Documents without a unique ID
    are excluded from the result, so all their lines remain candidates.
    """
    lines = texts.select("doc_id", posexplode(split(_normalize_text("text"), "\n")))
    unique_lines = _find_unmatchable_lines(
        lines.toDF("owner", "line_no", "line"), config, _FIRST_PASS_PREFILTER
    )
    unique_lines = unique_lines.groupBy(col("owner").alias("doc_id"))
    unique_lines = unique_lines.agg(collect_list("line_no").alias("kept"))
    id_counts = texts.groupBy("doc_id").agg(
        count("*").alias("n_rows"), F.min("text_hash").alias("text_hash")
    )
    return unique_lines.join(id_counts.filter("n_rows = 1"), "doc_id").select(
        document_key(), "kept"
    )


def _find_unmatchable_lines(
    lines: DataFrame, config: LineMatchConfig, prefilter: _Prefilter
) -> DataFrame:
    """Return ``owner`` and ``line_no`` for lines with too many unique tokens to have a match.

    The source line of each unique n-gram is taken directly from the aggregation. This avoids a
    join back to the input and lets frequent n-grams be partially aggregated before the shuffle.
    """
    reach = min(prefilter.reach, (config.width + 1) // 2)
    ngram_size = config.width - reach + 1
    max_missing = config.most_missing(f"{config.last_start} + 1")
    ngrams = _with_words(lines).selectExpr(
        "*", f"explode(sequence(0, greatest(size(words) - {ngram_size}, 0))) AS at"
    )
    predicates = [
        f"({prefilter.opening.format(word=word)})" for word in _ngram_words_sql(reach)
    ]
    selected_ngrams = ngrams.filter(" AND NOT ".join(predicates)).selectExpr(
        f"{_ngram_hash_sql(ngram_size)} AS phrase",
        "owner",
        f"shiftleft(bigint(line_no), 32) + {max_missing} AS line_and_slack",
        f"least(at, {config.last_start}) - greatest(at - {reach}, -1) AS n_tokens",
    )
    ngram_counts = selected_ngrams.groupBy("phrase").agg(
        count("*").alias("holders"),
        *[F.min(name).alias(name) for name in selected_ngrams.columns[1:]],
    )
    unique_token_counts = ngram_counts.filter("holders = 1").groupBy(
        "owner", "line_and_slack"
    )
    unique_token_counts = unique_token_counts.agg(F.sum("n_tokens").alias("n_tokens"))
    unique_lines = unique_token_counts.filter("n_tokens > line_and_slack & 4294967295")
    return unique_lines.selectExpr(
        "owner", "int(shiftright(line_and_slack, 32)) AS line_no"
    )


def _get_candidate_lines(texts: DataFrame, unique_lines: DataFrame) -> DataFrame:
    """Return ``document``, ``line_no`` and ``line`` for non-blank lines not in ``unique_lines``."""
    rows = texts.select(document_key(), "text").join(
        _hint_hash_join(unique_lines), "document", "left"
    )
    lines_sql = "transform(others, at -> struct(at AS line_no, lines[at] AS line))"
    return _with_unlisted_lines(rows, "text").selectExpr(
        "document", f"inline({lines_sql})"
    )


def _distinct_lines(candidates: DataFrame) -> DataFrame:
    """Return each distinct ``line``, normalized, with its earliest ``place`` and a ``line_id``."""
    first_occurrences = candidates.groupBy("line").agg(
        F.min(struct("document", "line_no")).alias("place")
    )
    return first_occurrences.select(
        monotonically_increasing_id().alias("line_id"),
        "place",
        _normalize_text("line").alias("line"),
    )


def _refine_candidate_lines(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return each ``line_id`` left after the second prefilter with a ``number`` in corpus order."""
    keyed_lines = lines.selectExpr("line_id AS owner", "0 AS line_no", "line")
    unique_lines = _find_unmatchable_lines(
        keyed_lines, config, _SECOND_PASS_PREFILTER
    ).selectExpr("owner AS line_id")
    candidates = lines.select("line_id", "place").join(
        unique_lines, "line_id", "left_anti"
    )
    sequence_number = monotonically_increasing_id().alias("number")
    return candidates.orderBy("place").select("line_id", sequence_number)


def _build_token_sets(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return each line's ``number`` and its distinct shingle hashes as ``tokens``."""
    start_indices = f"sequence(0, {config.last_start})"
    tokens_sql = f"transform({start_indices}, at -> {_ngram_hash_sql(config.width)})"
    return _with_words(lines).selectExpr(
        "number", f"array_distinct({tokens_sql}) AS tokens"
    )


def _find_near_duplicate_lines(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return the ``number`` of each line that matches a lower-numbered line."""
    prefixes = settle(_select_prefix_tokens(lines, config))
    # Per token, the likeliest matches are the earliest line and the one with fewest rarer tokens.
    line_struct = "struct(number, size, room)"
    top_candidates = prefixes.groupBy("token").agg(
        expr(f"min({line_struct}) AS earliest"),
        expr(f"min_by({line_struct}, struct(size - room, number)) AS plainest"),
    )
    top_candidates = top_candidates.selectExpr(
        "token", "inline(array_distinct(array(earliest, plainest)))"
    )
    first_pass_matches = settle(
        _match_earlier_lines(prefixes, top_candidates, lines, config)
    )
    unmatched_prefixes = prefixes.join(first_pass_matches, "number", "left_anti")
    return first_pass_matches.union(
        _match_earlier_lines(unmatched_prefixes, prefixes, lines, config)
    )


def _select_prefix_tokens(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return each line's prefix tokens with ``room``, the token count from that position onward.

    Tokens are ordered by ascending frequency. Those unique to one line sort first and need no rows.
    Tokens that occur in the same set of lines are adjacent in this order and are collapsed into
    one representative, weighted by the size of the group.
    """
    tokens = lines.selectExpr(
        "number", "size(tokens) AS size", "explode(tokens) AS token"
    )
    token_counts = tokens.groupBy("token").agg(
        count("*").alias("count"), bit_xor(xxhash64("number")).alias("holders_hash")
    )
    shared_tokens = token_counts.filter("count > 1").groupBy("holders_hash", "count")
    shared_tokens = shared_tokens.agg(
        F.min("token").alias("token"), count("*").alias("weight")
    )
    frequency_window = Window.partitionBy("number").orderBy(desc("count"), "token")
    ranked = join_null_safe(tokens, _hint_hash_join(shared_tokens), ["token"])
    ranked = ranked.withColumn("room", F.sum("weight").over(frequency_window))
    return ranked.filter(config.reaches("room", "size")).select(
        "number", "size", "token", "room"
    )


def _match_earlier_lines(
    later: DataFrame, earlier: DataFrame, lines: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the ``number`` of each line in ``later`` matching a preceding line in ``earlier``."""
    earlier = earlier.selectExpr(
        "token", "number AS other", "size AS other_size", "room AS other_room"
    )
    max_overlap = "least(room, other_room)"
    candidates = (
        join_null_safe(later, earlier, ["token"])
        .filter("other < number")
        .filter(config.reaches("least(size, other_size)", "greatest(size, other_size)"))
        .filter(config.reaches(max_overlap, f"size + other_size - {max_overlap}"))
        .select("number", "other")
        .distinct()
    )
    token_sets = lines.select("number", "tokens")
    pairs = join_null_safe(
        candidates, token_sets.toDF("other", "other_tokens"), ["other"]
    )
    pairs = join_null_safe(pairs, token_sets, ["number"])
    overlap = "size(array_intersect(tokens, other_tokens))"
    is_similar = config.reaches(
        overlap, f"size(tokens) + size(other_tokens) - {overlap}"
    )
    return pairs.filter(is_similar).select("number").distinct()


def _normalize_text(text_col: str) -> Column:
    """Lowercase the text and replace each ASCII whitespace character except LF with a space."""
    normalized = col(text_col)
    has_other_whitespace = lit(False)
    for char in _OTHER_WHITESPACE:
        normalized = replace(normalized, lit(char), lit(" "))
        has_other_whitespace |= col(text_col).contains(char)
    return lower(when(has_other_whitespace, normalized).otherwise(col(text_col)))


def _with_words(lines: DataFrame) -> DataFrame:
    """Replace a normalized ``line`` with its ``words``. Splitting on a regex would be slower."""
    return lines.withColumn("words", array_remove(split("line", " "), "")).drop("line")


def _ngram_words_sql(n: int) -> list[str]:
    """Return SQL for each of the ``n`` words starting at index ``at``, null if out of bounds."""
    return [f"get(words, at + {offset})" for offset in range(n)]


def _ngram_hash_sql(n: int) -> str:
    """Return SQL that hashes ``n`` words starting at index ``at``, skipping any out of bounds."""
    return f"xxhash64({', '.join(_ngram_words_sql(n))})"


def _hint_hash_join(build_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on a side with one row per key, to avoid sorting the other side."""
    return build_df.hint("shuffle_hash")

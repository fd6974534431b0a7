"""Quality filtering for documents that do not resemble prose in their language.

Two base rules reject short or repetitive texts. The remaining texts are compared with per-language
reference distributions of character classes and common words, computed from the corpus itself.
Keyword lists lack the common words, while all-caps text, markup and numeric tables have a different
character class distribution. Only word counts are shuffled, never the document text.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tallyhouse.llm import ragged
from tallyhouse.llm.batches import map_partitions, sanitize_utf8, with_batch_columns
from tallyhouse.llm.storage import settle
from tallyhouse.llm.texts import ALPHANUMERIC, NON_SPACE, Texts, Words
from tallyhouse.operators.ranking import top_per_group

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "unprintable",
)
# Exceeds the number of real languages. Caps the references (1 KB each) if ``lang`` has bad values.
MAX_LANGUAGES = 10_000
_SYMBOLS = "#*$%&|<>"
_NOT_LINE_BREAK = bytes(byte != ord("\n") for byte in range(256))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, class_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_class_distance: float = 0.17
    max_word_distance: float = 0.25
    # Function words tend to be short, unlike topic-specific words.
    longest_common_word: int = 5
    # Texts below these lengths skip the corresponding histogram check.
    min_characters_for_classes: int = 100
    min_words_for_common_words: int = 50
    # Also compare each document with the top languages, in case its label is missing or wrong.
    fallback_languages: int = 8


def build_language_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    common_words: int = 20,
    min_documents: int = 5,
) -> DataFrame:
    """Compute ``n_documents``, ``class_shares``, top ``words`` and ``word_shares`` per language.

    Uses all documents that pass the base rules and omits languages with fewer than ``min_documents``
    of them. Class shares are medians across documents, which makes them robust to outliers.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield from _BatchStats(batch["text"], rules).tallies(
                sanitize_utf8(batch["lang"])
            )

    labeled_docs = docs.select(col("lang").cast("string"), "text").where(
        "lang IS NOT NULL"
    )
    schema = "lang string, word string, class int, permille int, n long"
    counts = map_partitions(labeled_docs, count_partition, schema).groupBy(
        "lang", "word", "class", "permille"
    )
    counts = settle(counts.agg(F.sum("n").alias("n")))

    medians = counts.where("word IS NULL").groupBy("lang", "class")
    medians = medians.agg(
        expr("percentile(permille, 0.5, n) AS median"), expr("sum(n) AS n")
    )
    class_stats = medians.groupBy("lang").agg(
        F.max("n").alias("n_documents"),
        expr("sort_array(collect_list(struct(class, median))).median AS medians"),
        expr("greatest(sum(median), 1) AS all_medians"),
    )
    word_counts = counts.where("word IS NOT NULL")
    word_totals = word_counts.groupBy("lang").agg(F.sum("n").alias("all_words"))
    short_words = word_counts.where("word != ''")
    top_words = top_per_group(
        short_words, ["lang"], [desc("n"), "word"], common_words
    ).groupBy("lang")
    top_words = top_words.agg(
        expr("sort_array(collect_list(struct(position, word, n))) AS top")
    )
    eligible_languages = class_stats.where(col("n_documents") >= min_documents)
    return (
        eligible_languages.join(word_totals, "lang")
        .join(top_words, "lang")
        .selectExpr(
            "lang",
            "n_documents",
            "transform(medians, median -> median / all_medians) AS class_shares",
            "top.word AS words",
            "transform(top.n, n -> n / all_words) AS word_shares",
        )
    )


def with_quality_metrics(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document. ``docs`` must also have ``lang``.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their characters, ``n_symbols``
    the characters in ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words covered by repeated n-grams. ``class_distance`` and
    ``word_distance`` are Jensen-Shannon distances (0 to 1) to the nearest reference among the
    document's language and the fallback languages. By default, ``references`` are built from ``docs``.

    A distance is null, and never causes rejection, if the text is too short or has no reference.
    Word distance is computed only if the document's own language has a reference, so text in a rare
    or unlabeled language is not rejected for its vocabulary. Null or empty text has no words and
    fails the base rules.
    """
    references = (
        build_language_references(docs, rules) if references is None else references
    )
    top_references = references.orderBy(desc("n_documents"), "lang").limit(
        MAX_LANGUAGES
    )
    references_by_lang = {
        reference.lang: reference for reference in top_references.collect()
    }
    broadcast_references = docs.sparkSession.sparkContext.broadcast(references_by_lang)

    def compute_metrics(batch: pa.RecordBatch) -> list:
        languages = pc.if_else(
            batch["lang"].is_valid(), sanitize_utf8(batch["lang"]), None
        )
        languages = languages.to_numpy(zero_copy_only=False)
        return _BatchStats(batch["text"], rules).verdicts(
            languages, broadcast_references.value
        )

    return with_batch_columns(docs, compute_metrics, _METRICS_SCHEMA)


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row's histogram and ``reference``."""
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    divergence = (
        entropy((shares + reference) / 2) - (entropy(shares) + entropy(reference)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


class _BatchStats:
    """Word and character statistics for a batch of texts."""

    def __init__(self, column: pa.Array, rules: QualityRules) -> None:
        self.rules = rules
        self.texts = Texts.of(sanitize_utf8(column))
        self.words = self.texts.words(NON_SPACE)
        self.bare_words = self.texts.lowered().words(ALPHANUMERIC)
        self.bytes = np.zeros((len(self.texts), 256), np.int64)
        for row, (start, stop) in enumerate(pairwise(self.texts.bounds)):
            self.bytes[row] = np.bincount(self.texts.data[start:stop], minlength=256)
        self.classes = _count_character_classes(self.texts, self.bytes)
        self.n_repeat_words = _count_repeated_words(self.words, rules.repeat_window)
        is_repetitive = (
            100 * self.n_repeat_words > rules.max_repeat_percent * self.words.counts
        )
        self.base_failed = (self.words.counts < rules.min_words) | is_repetitive

    def tallies(self, languages: pa.Array) -> Iterator[list]:
        """Yield class shares, then word counts, for the documents that pass the base rules."""
        valid_rows = np.flatnonzero(~self.base_failed)
        class_counts = self.classes[valid_rows]
        n_classes = len(CHARACTER_CLASSES)
        permille = (
            1000
            * class_counts
            // np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
        ).ravel()
        class_ids = np.tile(np.arange(n_classes), len(valid_rows))
        ones = np.ones_like(permille)
        yield [
            languages.take(valid_rows.repeat(n_classes)),
            pa.nulls(len(ones)),
            class_ids,
            permille,
            ones,
        ]

        word_indices = np.flatnonzero(~self.base_failed[self.bare_words.rows])
        word_languages = languages.dictionary_encode().take(
            self.bare_words.rows[word_indices]
        )
        words = self.bare_words.strings(word_indices).cast(pa.string())
        is_short = pc.less_equal(pc.utf8_length(words), self.rules.longest_common_word)
        # Group longer words under the empty string so that they still count towards the total.
        word_counts = pa.table(
            {"lang": word_languages, "word": pc.if_else(is_short, words, "")}
        )
        word_counts = word_counts.group_by(
            ["lang", "word"], use_threads=False
        ).aggregate([([], "count_all")])
        for batch in word_counts.to_batches():
            nulls = pa.nulls(len(batch))
            yield [batch["lang"], batch["word"], nulls, nulls, batch["count_all"]]

    def verdicts(self, languages: np.ndarray, references: dict[str, Row]) -> list:
        """Return the metric columns. ``references`` must be sorted by descending document count."""
        rules = self.rules
        n_characters = self.classes.sum(axis=1)
        n_alnum_words = self.bare_words.counts
        fallback_langs = set(islice(references, rules.fallback_languages))
        candidates = [
            references[lang]
            for lang in fallback_langs | set(languages) & references.keys()
        ]
        class_distances, word_distances = np.full((2, len(languages)), np.nan)
        for reference, counts in zip(
            candidates, _count_common_words(self.bare_words, candidates)
        ):
            rows = np.flatnonzero(
                (languages == reference.lang) | (reference.lang in fallback_langs)
            )
            class_shares = np.array(reference.class_shares)
            word_shares = np.array(
                [*reference.word_shares, 1 - sum(reference.word_shares)]
            )
            np.fmin.at(
                class_distances, rows, jensen_shannon(self.classes[rows], class_shares)
            )
            np.fmin.at(word_distances, rows, jensen_shannon(counts[rows], word_shares))

        is_unknown_lang = np.array([lang not in references for lang in languages], bool)
        class_distances[n_characters < rules.min_characters_for_classes] = np.nan
        word_distances[
            (n_alnum_words < rules.min_words_for_common_words) | is_unknown_lang
        ] = np.nan
        n_word_bins = 1 + max(
            (len(reference.words) for reference in candidates), default=0
        )
        # Characters within a word are correlated, so use the word count as the sample size.
        n_words = self.words.counts
        is_outlier = _exceeds_distance_limit(
            class_distances, rules.max_class_distance, len(CHARACTER_CLASSES), n_words
        )
        is_outlier |= _exceeds_distance_limit(
            word_distances, rules.max_word_distance, n_word_bins, n_alnum_words
        )
        return [
            n_words,
            n_characters - self.bytes[:, ~np.frombuffer(NON_SPACE, bool)].sum(axis=1),
            self.bytes[:, list(_SYMBOLS.encode())].sum(axis=1),
            _count_duplicate_lines(self.texts, self.words),
            self.n_repeat_words,
            self.base_failed,
            ~self.base_failed & ~is_outlier,
            pa.array(class_distances, from_pandas=True),
            pa.array(word_distances, from_pandas=True),
        ]


def _exceeds_distance_limit(
    distances: np.ndarray, limit: float, n_bins: int, n_samples: np.ndarray
) -> np.ndarray:
    """Return a mask of distances that exceed ``limit`` by more than the expected sampling noise."""
    sampling_noise = (n_bins - 1) / (8 * np.log(2) * np.maximum(n_samples, 1))
    return distances**2 > limit**2 + sampling_noise


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        class_name = "space"
    elif category in ("Lu", "Lt"):
        class_name = "upper"
    elif character in _SYMBOLS:
        class_name = "symbol"
    else:
        class_by_category = {
            "L": "lower",
            "M": "lower",
            "N": "digit",
            "P": "punctuation",
            "S": "symbol",
        }
        class_name = class_by_category.get(category[0], "unprintable")
    return CHARACTER_CLASSES.index(class_name)


def _count_character_classes(texts: Texts, byte_counts: np.ndarray) -> np.ndarray:
    """Count each text's characters by class. Only non-ASCII characters need decoding."""
    n_classes = len(CHARACTER_CLASSES)
    ascii_classes = np.eye(n_classes, dtype=np.int64)[
        [_classify_character(chr(byte)) for byte in range(128)]
    ]
    code_points = np.frombuffer(
        texts.data[texts.data > 127].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points = np.unique(code_points)
    class_ids = np.array(
        [_classify_character(chr(code_point)) for code_point in unique_code_points],
        np.int64,
    )
    rows = np.repeat(np.arange(len(texts)), byte_counts[:, 0xC0:].sum(axis=1))
    flat_indices = (
        rows * n_classes + class_ids[np.searchsorted(unique_code_points, code_points)]
    )
    non_ascii_counts = np.bincount(
        flat_indices, minlength=len(texts) * n_classes
    ).reshape(-1, n_classes)
    return byte_counts[:, :128] @ ascii_classes + non_ascii_counts


def _count_common_words(words: Words, references: list[Row]) -> Iterator[np.ndarray]:
    """Yield per-text counts of each reference's words, with a final bin for all other words."""
    vocabulary = pa.array(
        {word for ref in references for word in ref.words}, pa.large_string()
    )
    word_ids = pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy()
    rows = words.rows[word_ids >= 0]
    word_ids = word_ids[word_ids >= 0]
    for reference in references:
        n_bins = len(reference.words) + 1
        word_to_bin = pc.index_in(
            vocabulary, pa.array(reference.words, pa.large_string())
        )
        flat_indices = (
            rows * n_bins + word_to_bin.fill_null(n_bins - 1).to_numpy()[word_ids]
        )
        counts = np.bincount(
            flat_indices, minlength=len(words.counts) * n_bins
        ).reshape(-1, n_bins)
        counts[:, -1] = words.counts - counts[:, :-1].sum(axis=1)
        yield counts


def _count_repeated_words(words: Words, window: int) -> np.ndarray:
    starts, hashes = words.shingles(window)
    hashes += words.rows[starts].astype(np.uint64)
    sorted_hashes = np.sort(hashes)
    is_repeated = pc.is_in(
        hashes, pa.array(sorted_hashes[~ragged.mark_run_starts(sorted_hashes)])
    )
    starts = starts[is_repeated.to_numpy(zero_copy_only=False)]
    newly_covered = np.minimum(np.diff(starts, prepend=-window), window)
    return np.bincount(words.rows[starts], newly_covered, len(words.counts)).astype(
        np.int64
    )


def _count_duplicate_lines(texts: Texts, words: Words) -> np.ndarray:
    lines = texts.words(_NOT_LINE_BREAK)
    non_blank = np.flatnonzero(ragged.count_per_row(words.edges[::2], lines.edges)[::2])
    content_ids = lines.strings(non_blank).dictionary_encode().indices.to_numpy()
    sorted_keys = np.sort(lines.rows[non_blank] << 32 | content_ids)
    return np.bincount(
        sorted_keys[~ragged.mark_run_starts(sorted_keys)] >> 32, minlength=len(texts)
    )

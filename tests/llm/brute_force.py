"""Brute-force reference implementations of the operators, on lists of ``(doc_id, text)``."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def bare_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def word_ngrams(words: list[str], n: int) -> list[tuple]:
    """Return all word n-grams. Non-empty input with fewer than ``n`` words yields one tuple."""
    return [
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    ]


def meets_jaccard_threshold(a: set, b: set, threshold: float) -> bool:
    return bool(a and b) and Fraction(len(a & b), len(a | b)) >= Fraction(
        str(threshold)
    )


def near_duplicate_classes(
    rows: list[tuple], ngram_size: int, threshold: float
) -> list[tuple]:
    shingle_sets = [
        set(word_ngrams(split_on_whitespace(lowered(text)), ngram_size))
        for _, text in rows
    ]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], threshold
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]

    def get_min_doc_id(cluster: int) -> int | None:
        ids = [
            row[0]
            for row, label in zip(rows, labels)
            if label == cluster and row[0] is not None
        ]
        return min(ids, default=None)

    return [
        (row[0], len(shingles), get_min_doc_id(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def remove_duplicate_lines(
    sorted_rows: list[tuple], ngram_size: int, threshold: float
) -> dict:
    """Map each row to its remaining text and removed line numbers. Expects earliest rows first."""
    seen, results = [], {}
    for row in dict.fromkeys(sorted_rows):
        retained_lines, removed_line_numbers = [], []
        for line_number, line in enumerate(
            [] if row[1] is None else row[1].split("\n")
        ):
            shingles = set(word_ngrams(split_on_whitespace(line.lower()), ngram_size))
            if any(
                meets_jaccard_threshold(shingles, other, threshold)
                for other in seen
                if shingles & other
            ):
                removed_line_numbers.append(line_number)
            else:
                retained_lines.append(line)
            seen.append(shingles)
        results[row] = (
            None if row[1] is None else "\n".join(retained_lines),
            removed_line_numbers,
        )
    return results


def remove_duplicate_substrings(rows: list[tuple], min_length: int) -> list[tuple]:
    """Return each row's ID, size in bytes, removed spans and retained bytes."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids, results = {}, []
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in encoded_rows:
        duplicate_mask = [False] * len(data)
        for start in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + min_length]] < doc_id
            ):
                duplicate_mask[start : start + min_length] = [True] * min_length
        spans = [
            list(span)
            for is_duplicate, span in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                tuple((span[0], span[-1] + 1) for span in spans),
                retained_bytes,
            )
        )
    return results


def find_contamination(
    rows: list[tuple], benchmark_items: list[tuple], window_size: int, threshold: float
) -> list[tuple]:
    """Return each row's ID, word count, matched word positions and item IDs, using word 3-grams."""
    windows = [
        (item_id, window)
        for item_id, text in benchmark_items
        for window in word_ngrams(bare_words(text), window_size)
    ]
    results = []
    for doc_id, text in rows:
        words = bare_words(text)
        matched_positions = set()
        matched_items = set()
        for item_id, window in windows:
            item_shingles = word_ngrams(list(window), 3)
            doc_shingles = word_ngrams(words, len(item_shingles[0]))
            min_matches = Fraction(str(threshold)) * len(item_shingles)
            for start in range(
                len(words) - len(window) + 1
                if set(item_shingles) & set(doc_shingles)
                else 0
            ):
                if (
                    sum(a == b for a, b in zip(item_shingles, doc_shingles[start:]))
                    >= min_matches
                ):
                    matched_positions.update(range(start, start + len(window)))
                    matched_items.update([] if item_id is None else [str(item_id)])
        results.append(
            (
                doc_id,
                len(words),
                tuple(sorted(matched_positions)),
                tuple(sorted(matched_items)),
            )
        )
    return results


def compute_base_metrics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = word_ngrams(words, 8) if len(words) >= 8 else []
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def license_matches(text: str | None, templates) -> list[tuple]:
    words, matches = bare_words(text), []
    for index, template in enumerate(templates):
        template_words = bare_words(template.text)
        for start, window in enumerate(word_ngrams(words, len(template_words))):
            containment = Fraction(
                len(set(window) & set(template_words)), len(set(template_words))
            )
            if containment >= Fraction(str(template.threshold)):
                matches.append(
                    (
                        index,
                        template.label,
                        start,
                        float(containment),
                        list(window) == template_words,
                    )
                )
    return sorted(matches, key=lambda match: (match[2], match[0]))

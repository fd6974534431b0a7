"""Exact and fuzzy license notice detection using a set-similarity join against templates.

A block is a sliding window with as many words as the template, or the entire text if it is shorter.
It matches if it contains a given fraction of the template's distinct words. Words are ranked by
ascending corpus frequency, and three filters prune nearly all blocks before verification:

- Prefix: a block allowed to miss m words must contain one of the template's m + 1 rarest.
- Length: the text must have at least as many words as the required overlap.
- Position: enough words must remain on both sides after the rarest shared word.

The filters produce no false negatives. Templates ship in the task closure, so no text is shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm import ragged
from tallyhouse.llm.batches import map_batches, with_batch_columns
from tallyhouse.llm.texts import ALPHANUMERIC, Texts, Words

MAX_TEMPLATE_WORDS = 5_000_000
_CELLS_PER_STEP = 1 << 20
_MATCH_SCHEMA = "struct<template: int, label: string, start: long, containment: double, verbatim: boolean>"


@dataclass(frozen=True)
class Template:
    """A license notice and the fraction of its distinct words that a block must contain."""

    label: str
    text: str
    threshold: float = 1.0

    @property
    def words(self) -> list[str]:
        """The template's words, tokenized the same way as documents."""
        return _split_words(pa.array([self.text])).strings().to_pylist()


# Minimal identifying phrases for three licenses.
KEY_PHRASES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)
# Additional license names, which require every word, and sentences from standard license notices.
TEMPLATES = (
    *KEY_PHRASES,
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by", "Creative Commons Attribution 4.0 International"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("all-rights-reserved", "All rights reserved"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        0.8,
    ),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License",
        0.8,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        0.8,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        0.8,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        0.8,
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        0.8,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.8,
    ),
)


def with_license_matches(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add ``n_words`` and ``license_matches``, an array of all matching blocks in text order.

    Words are sequences of letters, digits and non-ASCII characters, with A-Z lowercased. Each match
    has the ``template`` index and ``label``, the zero-based ``start`` word offset, the fraction of
    the template found (``containment``), and whether it is ``verbatim``. Overlapping and tied
    blocks are all included. Null or empty text has no words and no matches.
    """
    template_words = [template.words for template in templates]
    if not all(
        words and 0 < t.threshold <= 1 for t, words in zip(templates, template_words)
    ):
        raise ValueError(
            "Every template needs a word, and a threshold above 0 and up to 1"
        )
    if sum(map(len, template_words)) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_WORDS} words of templates at a time"
        )
    vocabulary = _sort_words_by_frequency(
        docs, sorted({word for words in template_words for word in words})
    )
    rank_by_word = {word: rank for rank, word in enumerate(vocabulary.to_pylist())}
    matchers = [
        _TemplateMatcher(
            np.array([rank_by_word[word] for word in words]), template.threshold
        )
        for template, words in zip(templates, template_words)
    ]
    labels = pa.array([template.label for template in templates], pa.string())

    def scan_batch(batch: pa.RecordBatch) -> list:
        words = _split_words(batch["text"])
        return [
            words.counts,
            _match_templates(words, _ranks(words, vocabulary), matchers, labels),
        ]

    return with_batch_columns(
        docs, scan_batch, f"n_words long, license_matches array<{_MATCH_SCHEMA}>"
    )


class _TemplateMatcher:
    """Matcher for one template whose words are encoded as frequency ranks, rarest first."""

    def __init__(self, word_ranks: np.ndarray, threshold: float) -> None:
        self.wording = word_ranks
        self.tokens = np.unique(word_ranks)
        self.needed = ceil(Fraction(str(threshold)) * len(self.tokens))
        self.prefix = self.tokens[: len(self.tokens) - self.needed + 1]

    def matches(
        self, ranks: np.ndarray, bounds: np.ndarray, anchors: np.ndarray
    ) -> Iterator:
        """Yield starts, containment and verbatim flags for matching blocks that contain an anchor."""
        width = len(self.wording)
        n_tokens = len(self.tokens)
        candidates = self._block_starts(
            anchors[np.isin(ranks[anchors], self.prefix)], bounds
        )
        chunk_size = max(_CELLS_PER_STEP // width, 1)
        for offset in range(0, len(candidates), chunk_size):
            starts = candidates[offset : offset + chunk_size]
            positions = starts[:, None] + np.arange(width)
            text_ends = bounds[np.searchsorted(bounds, starts, "right"), None]
            blocks = np.where(
                positions < text_ends, ranks.take(positions, mode="clip"), -1
            )

            rarest_rank = np.where(
                np.isin(blocks, self.prefix), blocks, self.prefix[-1]
            ).min(axis=1)
            block_remaining = (blocks >= rarest_rank[:, None]).sum(axis=1)
            template_remaining = n_tokens - np.searchsorted(self.tokens, rarest_rank)
            can_match = np.minimum(block_remaining, template_remaining) >= self.needed
            starts = starts[can_match]
            blocks = blocks[can_match]

            shared_ranks = np.sort(np.where(np.isin(blocks, self.tokens), blocks, -1))
            overlap = np.count_nonzero(np.diff(shared_ranks, prepend=-1), axis=1)
            is_match = overlap >= self.needed
            yield starts[is_match], overlap[is_match] / n_tokens, (
                blocks[is_match] == self.wording
            ).all(axis=1)

    def _block_starts(self, anchors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the starts of blocks containing an anchor, in texts that pass the length filter."""
        end_indices = np.searchsorted(bounds, anchors, "right")
        text_starts = bounds[end_indices - 1]
        text_ends = bounds[end_indices]
        width = len(self.wording)
        min_starts = np.maximum(anchors - width + 1, text_starts)
        max_starts = np.minimum(anchors, np.maximum(text_ends - width, text_starts))
        long_enough = text_ends - text_starts >= self.needed
        starts, stops = ragged.merge_spans(
            min_starts[long_enough], max_starts[long_enough] + 1
        )
        return ragged.concat_ranges(starts, stops - starts)


def _match_templates(
    words: Words, ranks: np.ndarray, matchers: list[_TemplateMatcher], labels: pa.Array
) -> pa.Array:
    anchors = np.flatnonzero(
        np.isin(ranks, [rank for matcher in matchers for rank in matcher.prefix])
    )
    results = [
        (np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0), np.empty(0, bool))
    ]
    for template_id, matcher in enumerate(matchers):
        for starts, *rest in matcher.matches(ranks, words.bounds, anchors):
            results.append((np.full(len(starts), template_id, np.int32), starts, *rest))
    template_ids, starts, containment, verbatim = map(np.concatenate, zip(*results))
    text_starts = words.bounds[np.searchsorted(words.bounds, starts, "right") - 1]
    matches = pa.StructArray.from_arrays(
        [
            template_ids,
            labels.take(template_ids),
            starts - text_starts,
            containment,
            verbatim,
        ],
        ["template", "label", "start", "containment", "verbatim"],
    )
    order = np.argsort(starts, kind="stable")
    return ragged.to_lists(
        matches.take(order), np.searchsorted(starts[order], words.bounds)
    )


def _sort_words_by_frequency(docs: DataFrame, template_words: list[str]) -> pa.Array:
    """Return the template words sorted by ascending corpus frequency."""
    vocabulary = pa.array(template_words, pa.large_string())

    def count_words(batch: pa.RecordBatch) -> list:
        frequencies = np.bincount(_ranks(_split_words(batch["text"]), vocabulary) + 1)[
            1:
        ]
        return [np.flatnonzero(frequencies), frequencies[frequencies > 0]]

    batch_counts = map_batches(docs.select("text"), count_words, "word int, uses long")
    frequencies = dict(batch_counts.groupBy("word").sum("uses").collect())
    return vocabulary.take(
        np.argsort([frequencies.get(i, 0) for i in range(len(vocabulary))])
    )


def _split_words(column: pa.Array) -> Words:
    return Texts.of(column).lowered().words(ALPHANUMERIC)


def _ranks(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index. Out-of-vocabulary words get -1, so they sort first."""
    return pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy()

"""Prefix filter signatures that combine frequent tokens to reduce false positive candidate pairs.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). Tokens are sorted by
ascending frequency and grouped into classes. Each rare token is a signature on its own. Frequent
tokens are hashed into buckets, and any k tokens in a bucket form a signature, with k increasing
by class.

Two sets with no common signature share at most k - 1 tokens per bucket, so each additional token
in that bucket implies one token missing from the other set. The prefix is extended until it implies
more mismatches than the threshold allows, which guarantees that similar sets share a signature.
"""

from fractions import Fraction
from math import ceil

import numpy as np

from tallyhouse.llm import ragged
from tallyhouse.llm.texts import mix64

# A level is the bit length of a token's frequency. Pairs, then triples, start at these levels.
COMBINATION_LEVELS = (7, 17)


def rarity_level(counts: np.ndarray) -> np.ndarray:
    """Return each token's level, given the number of sets that contain it. Lower is rarer."""
    return np.frexp(counts)[1].astype(np.uint8)


def compute_signatures(
    tokens: np.ndarray, levels: np.ndarray, set_size: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures and an overlap upper bound for each.

    Each bound is the maximum overlap with a set that shares no earlier signature. ``tokens`` holds
    only the tokens that also occur in other sets, in ascending order; ``set_size`` counts all tokens.
    """
    order = np.argsort(levels, kind="stable")
    tokens, arities = tokens[order], 1 + np.searchsorted(
        COMBINATION_LEVELS, levels[order], "right"
    )
    min_overlap = ceil(threshold * set_size)
    if not (arities[: len(tokens) - min_overlap + 1] > 1).any():
        max_overlaps = np.arange(len(tokens), min_overlap - 1, -1)
        return tokens[: len(max_overlaps)], max_overlaps

    # Both sets in a pair must use the same bucket count, which depends on the smaller set's size.
    scales = range(
        ceil(threshold * min_overlap).bit_length(), min_overlap.bit_length() + 1
    )
    per_scale = [
        _combination_signatures(tokens, arities, (1 << scale) // 8, min_overlap)
        for scale in scales
    ]
    signatures, max_overlaps = map(np.concatenate, zip(*per_scale))
    order = np.lexsort((-max_overlaps, signatures))
    highest_bound_indices = order[ragged.mark_run_starts(signatures[order])]
    return signatures[highest_bound_indices], max_overlaps[highest_bound_indices]


def _combination_signatures(
    tokens: np.ndarray, arities: np.ndarray, n_buckets: int, min_overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate signatures using ``n_buckets`` per class, at most a quarter of ``min_overlap``.

    With that limit, fewer than ``min_overlap`` tokens fail to imply a mismatch, so the prefix can
    always reach the required length. Sets too small for one bucket use single-token signatures.
    """
    arities = arities if n_buckets else np.ones_like(arities)
    buckets = (tokens % max(n_buckets, 1)).astype(np.int64) * 4 + arities
    bucket_order = np.argsort(buckets, kind="stable")
    inverse_order = np.argsort(bucket_order)
    rank_in_bucket = np.arange(len(tokens)) - np.searchsorted(
        buckets[bucket_order], buckets[bucket_order]
    )
    prefix_indices = np.flatnonzero(rank_in_bucket[inverse_order] >= arities - 1)[
        : len(tokens) - min_overlap + 1
    ]

    # Combine each token that implies a mismatch with every choice of earlier tokens in its bucket.
    signatures, positions, remaining = (
        tokens[prefix_indices],
        inverse_order[prefix_indices],
        arities[prefix_indices] - 1,
    )
    max_overlaps = len(tokens) - np.arange(len(prefix_indices))
    while remaining.any():
        n_choices = np.where(remaining > 0, rank_in_bucket[positions], 1)
        positions = ragged.concat_ranges(
            positions - rank_in_bucket[positions], n_choices
        )
        signatures, max_overlaps, remaining = (
            x.repeat(n_choices) for x in (signatures, max_overlaps, remaining)
        )
        signatures = np.where(
            remaining > 0,
            mix64(signatures) + tokens[bucket_order[positions]],
            signatures,
        )
        remaining = np.maximum(remaining - 1, 0)
    return signatures, max_overlaps

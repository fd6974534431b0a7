"""Per-shard suffix arrays, longest common prefix (LCP) arrays, and merging of sorted suffix runs."""

import numpy as np

from tallyhouse.llm import ragged
from tallyhouse.llm.texts import sliding_uint64


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``data``, sorted by the first ``depth`` bytes, then position.

    Uses prefix doubling, based on Larsson and Sadakane, "Faster Suffix Sorting" (2007). Suffixes
    with the same first h bytes form a group. Each pass sorts within groups by the rank of the suffix
    h bytes ahead, which doubles h. Singleton groups are skipped in later passes. The data is
    zero-padded at the end.
    """
    size = len(data) + 1
    position_bits = size.bit_length()
    sorted_depth = min((64 - position_bits) // 8, depth)
    keys = sliding_uint64(data, ">") >> 64 - 8 * sorted_depth << position_bits
    keys |= np.arange(size, dtype=np.uint64)
    keys.sort()
    order = (keys & (1 << position_bits) - 1).astype(np.int32)
    keys >>= position_bits

    ranks = np.empty(size, np.int32)
    slots = np.arange(size, dtype=np.int32)
    suffixes = order
    while len(slots) and sorted_depth < depth:
        is_group_start = ragged.mark_run_starts(keys)
        groups = np.maximum.accumulate(slots * is_group_start)
        ranks[suffixes] = groups
        unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        groups = groups[unsorted]

        step = min(sorted_depth, depth - sorted_depth)
        keys = groups.astype(np.int64) << 32 | ranks.take(suffixes + step, mode="clip")
        key_order = np.argsort(keys, kind="stable")
        keys = keys[key_order]
        suffixes = suffixes[key_order]
        order[slots] = suffixes
        sorted_depth += step
    return order[order < len(data)]


def lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` with its predecessor, capped at ``limit``.

    Based on Kasai et al. (2001), which visits suffixes in text order: if two adjacent suffixes are
    still adjacent after dropping their shared first byte, their LCP decreases by one. Only the last
    pair of each such run needs comparing, and these comparisons are vectorized.
    """
    size = len(order)
    predecessor = np.empty(size, np.int32)
    predecessor[order] = np.append(size, order)[:-1]
    continues_run = np.zeros(size, bool)
    continues_run[:-1] = np.diff(predecessor) == 1
    continues_run &= data == data.take(predecessor, mode="clip")
    run_ends = np.flatnonzero(~continues_run).astype(np.int32)
    match_ends = run_ends + _common_prefix_lengths(
        data, run_ends, predecessor[run_ends], limit
    )
    lengths = np.repeat(match_ends, np.diff(run_ends, prepend=-1)) - np.arange(
        size, dtype=np.int32
    )
    return np.minimum(lengths, limit)[order]


def merge_runs(rows: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Return the indices that merge sorted runs of byte rows, given each row's ascending run id.

    Adjacent runs are merged pairwise until one remains. Rows of the right run are inserted into the
    left by binary search. Keys are prefixed with the pair id so that one search covers all pairs.
    """
    order = np.arange(len(rows))
    prefixed_rows = np.empty((len(rows), 4 + rows.shape[1]), np.uint8)
    prefixed_rows[:, 4:] = rows
    while len(run_ids) and run_ids[0] != run_ids[-1]:
        left = np.flatnonzero(run_ids % 2 == 0)
        right = np.flatnonzero(run_ids % 2)
        run_ids = run_ids // 2
        prefixed_rows[:, :4] = run_ids.astype(">u4")[:, None].view(np.uint8)
        keys = prefixed_rows.view(f"S{prefixed_rows.shape[1]}").ravel()
        merged = np.insert(
            left, np.searchsorted(keys[left], keys[right], "right"), right
        )
        prefixed_rows = prefixed_rows.take(merged, axis=0)
        order = order[merged]
    return order


def _common_prefix_lengths(
    data: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int
) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes, comparing eight bytes at a time."""
    chunks = sliding_uint64(data)
    lengths = np.zeros(len(a), np.int32)
    max_lengths = np.minimum(len(data) - np.maximum(a, b), limit)
    active = np.flatnonzero(max_lengths)
    for offset in range(0, limit, 8):
        difference = chunks[a[active] + offset] ^ chunks[b[active] + offset]
        lengths[active] += np.bitwise_count(~difference & difference - 1) >> 3
        active = active[difference == 0]
        active = active[max_lengths[active] > offset + 8]
    return np.minimum(lengths, max_lengths)

"""NumPy suffix array utilities: per-shard construction, LCP computation and sorted run merging."""

from __future__ import annotations

import numpy as np

from wickwork.llm.arrays import run_start_mask, sliding_uint64

# Two ranks and a position are packed into one 63-bit sort key, which limits the shard size.
_BITS = 21
_INITIAL_DEPTH = (63 - _BITS) // 8
MAX_BYTES = (1 << _BITS) - _INITIAL_DEPTH

# Comparison budget for each LCP extension step, in 8-byte words.
_COMPARED_WORDS = 1 << 16


def suffix_ranks(data: np.ndarray) -> np.ndarray:
    """Return each suffix's rank (the inverse suffix array) using Larsson-Sadakane prefix doubling.

    Suffixes that share their first ``depth`` bytes form a group, and their rank is the group's
    first slot. Sorting a group by the ranks ``depth`` bytes ahead doubles the depth. Singleton
    groups are fully sorted and are skipped in later iterations.
    """
    num_bytes = len(data)
    if num_bytes > MAX_BYTES:
        raise ValueError(f"a shard may have {MAX_BYTES} bytes at most")
    # Sentinel ranks past the end are lower than all others, so shorter suffixes sort first.
    ranks = np.empty(num_bytes + _INITIAL_DEPTH, np.int32)
    ranks[num_bytes:] = np.arange(_INITIAL_DEPTH)[::-1]
    slots = np.arange(_INITIAL_DEPTH, num_bytes + _INITIAL_DEPTH, dtype=np.int32)

    suffixes = np.arange(num_bytes)
    depth = _INITIAL_DEPTH
    keys = (sliding_uint64(data)[:num_bytes].view(">u8") >> 64 - 8 * depth).view(
        np.int64
    )
    while len(suffixes):
        keys <<= _BITS
        keys |= suffixes
        keys.sort()
        suffixes = keys & (1 << _BITS) - 1
        keys >>= _BITS
        is_group_start = run_start_mask(keys)
        group_ranks = np.maximum.accumulate(slots * is_group_start)
        ranks[suffixes] = group_ranks

        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_ranks[unsorted].astype(np.int64) << _BITS | ranks[suffixes + depth]
        depth *= 2
    return ranks[:num_bytes] - _INITIAL_DEPTH


def longest_common_prefixes(
    data: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's lexicographic predecessor and their longest common prefix (LCP) length.

    Uses Kasai's algorithm: in text order, the LCP shrinks by at most one per position, so its end
    offset never decreases. The end offset is carried forward when both suffixes are preceded by
    the same byte (a reducible LCP). Only the remaining positions need a vectorized text comparison.
    """
    num_bytes = len(data)
    positions = np.arange(num_bytes)
    predecessor_by_rank = np.full(num_bytes + 1, num_bytes)
    predecessor_by_rank[ranks + 1] = positions
    predecessors = predecessor_by_rank[ranks]

    words = sliding_uint64(data)
    lcp_ends = np.zeros(num_bytes, np.int64)
    is_reducible = (
        (np.roll(data, 1) == data[predecessors - 1])
        & (predecessors > 0)
        & (predecessors < num_bytes)
    )
    is_reducible[:1] = False
    active = np.flatnonzero(~is_reducible)
    pos, prev_pos = active, predecessors[active]
    while len(active):
        word_offsets = 8 * np.arange(
            max(1, min(_COMPARED_WORDS, num_bytes // 8) // len(active))
        )
        differences = words[np.minimum(pos[:, None] + word_offsets, num_bytes)]
        differences ^= words[np.minimum(prev_pos[:, None] + word_offsets, num_bytes)]
        equal_bytes = np.bitwise_count((differences - 1) & ~differences) >> 3
        equal_bytes[:, 1:] *= np.logical_and.accumulate(
            differences[:, :-1] == 0, axis=1
        )
        match_lengths = np.minimum(
            equal_bytes.sum(axis=1, dtype=int), num_bytes - np.maximum(pos, prev_pos)
        )
        pos = pos + match_lengths
        prev_pos = prev_pos + match_lengths
        lcp_ends[active] = pos
        still_matching = np.flatnonzero(match_lengths == 8 * len(word_offsets))
        active = active[still_matching]
        pos = pos[still_matching]
        prev_pos = prev_pos[still_matching]
    return predecessors, np.maximum.accumulate(lcp_ends) - positions


def as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """Return the rows of a byte matrix as fixed-width strings that NumPy can compare and search."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0]


def merge_runs(group_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort a byte matrix within groups, each made up of sorted runs.

    Runs are merged pairwise, using binary search to insert rows of the second run into the first.
    Each row is prefixed with its pair ID so that a single search handles all pairs.
    """
    strings = as_byte_strings(rows)
    is_group_start = run_start_mask(group_ids)
    run_ids = np.cumsum(is_group_start | np.append(False, strings[1:] < strings[:-1]))
    run_ids -= np.maximum.accumulate(run_ids * is_group_start)
    group_ids = np.cumsum(is_group_start)
    order = np.arange(len(rows))
    slots = np.arange(len(rows))
    while run_ids.any():
        unmerged = np.isin(group_ids, group_ids[run_ids > 0])
        group_ids = group_ids[unmerged]
        run_ids = run_ids[unmerged]
        slots = slots[unmerged]
        is_second_run = run_ids % 2 == 1
        run_ids = run_ids // 2
        pair_ids = np.cumsum(
            run_start_mask(group_ids) | run_start_mask(run_ids)
        ).astype(">u4")
        row_indices = order[slots]
        keys = as_byte_strings(
            np.hstack([pair_ids[:, None].view(np.uint8), rows[row_indices]])
        )
        insertion_points = np.searchsorted(
            keys[~is_second_run], keys[is_second_run], "right"
        )
        order[slots] = np.insert(
            row_indices[~is_second_run], insertion_points, row_indices[is_second_run]
        )
    return order


def adjacent_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the common prefix length between each row of a byte matrix and the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = rows[1:] != rows[:-1]
    return mismatches.argmax(axis=1)

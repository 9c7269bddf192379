"""Build per-shard suffix arrays and longest common prefix (LCP) arrays, and merge sorted runs across shards."""

from __future__ import annotations

import numpy as np

from tillhouse.llm.batches import sliding_uint64_view, is_run_start

# A sort key packs two ranks and a position into 64 bits, which limits the shard size.
_POSITION_BITS = 21
MAX_BYTES = 2**_POSITION_BITS - 1

_FIRST_DEPTH = 4


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions in `data`, sorted by at least the first `depth` bytes of each suffix.

    Uses Larsson-Sadakane prefix doubling. Suffixes with equal prefixes form a group, ranked by its sorted position.
    Each pass sorts the unresolved groups by the rank `prefix_len` bytes ahead, which doubles the sorted prefix length.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"A shard holds at most {MAX_BYTES} bytes")
    # Zero is the end-of-text sentinel in both the initial byte keys and the ranks.
    padded = np.append(data.astype(np.int64) + 1, np.zeros(_FIRST_DEPTH, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(_FIRST_DEPTH):
        keys <<= 9
        keys |= padded[offset : offset + size]
    suffix_array = np.arange(size)
    ranks = np.zeros(size + 1, np.int32)
    suffixes = suffix_array.copy()
    active_indices = suffix_array.copy()
    prefix_len = _FIRST_DEPTH
    while len(active_indices):
        keys <<= _POSITION_BITS
        keys |= suffixes
        keys.sort()
        suffix_array[active_indices] = suffixes = keys & MAX_BYTES
        if prefix_len >= depth:
            break
        is_group_start = is_run_start(keys >> _POSITION_BITS)
        ranks[suffixes] = new_ranks = np.maximum.accumulate(
            (active_indices + 1) * is_group_start
        )
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        suffixes = suffixes[unresolved]
        active_indices = active_indices[unresolved]
        keys = new_ranks[unresolved] << _POSITION_BITS | ranks.take(
            suffixes + prefix_len, mode="clip"
        )
        prefix_len *= 2
    return suffix_array


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length in bytes of each suffix and its predecessor in `suffix_array`, capped at `limit`.

    As in Kasai et al., suffixes are processed in text order: when a suffix and its predecessor both advance past an
    equal byte, their LCP decreases by one. Bytes are compared only at the end of each such chain.
    """
    size = len(data)
    positions = np.arange(size)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    padded = np.append(data, np.zeros(limit + 8, np.uint8))
    continues_chain = np.zeros(size, bool)
    continues_chain[:-1] = (np.diff(predecessors) == 1) & (
        data == padded[predecessors]
    )[:-1]
    chain_ends = np.flatnonzero(~continues_chain)

    words = sliding_uint64_view(padded).copy()
    end_predecessors = predecessors[chain_ends]
    end_lcp = np.zeros(len(chain_ends), np.int64)
    active_indices = np.arange(len(chain_ends))
    for offset in range(0, limit, 8):
        diff_bits = (
            words[chain_ends[active_indices] + offset]
            ^ words[end_predecessors[active_indices] + offset]
        )
        end_lcp[active_indices] = offset + (
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        ).astype(np.int64)
        active_indices = active_indices[diff_bits == 0]
    end_lcp = np.minimum(end_lcp, size - np.maximum(chain_ends, end_predecessors))
    permuted_lcp = (
        np.repeat(end_lcp + chain_ends, np.diff(chain_ends, prepend=-1)) - positions
    )
    return np.minimum(permuted_lcp, limit)[suffix_array]


def argsort_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Return the indices that sort the concatenation of sorted runs, merging the runs pairwise by binary search."""

    def merge(sub_runs: list[np.ndarray], offset: int) -> tuple[np.ndarray, np.ndarray]:
        if len(sub_runs) == 1:
            return sub_runs[0], offset + np.arange(len(sub_runs[0]))
        left, left_order = merge(sub_runs[: len(sub_runs) // 2], offset)
        right, right_order = merge(sub_runs[len(sub_runs) // 2 :], offset + len(left))
        insertion_points = np.searchsorted(left, right, side="right")
        return np.insert(left, insertion_points, right), np.insert(
            left_order, insertion_points, right_order
        )

    return merge(runs, 0)[1]

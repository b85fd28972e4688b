"""Suffix arrays and longest previous factors (LPF), computed in memory within a single task."""

import numpy as np

from caseflow.llm.texts import LOW_BYTE_MASKS, sliding_int64_view

# Each sort key is a three-byte ID for a group of tied suffixes, followed by this many bytes of text.
_BYTES_PER_PASS = 5


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array over the first ``depth`` bytes of each suffix.

    The suffix array holds indices into ``starts``, and each LCP value is relative to the preceding entry. Each pass
    sorts only the suffixes that are still tied, by their next few bytes.
    """
    int64_view = sliding_int64_view(data, ">u8")
    suffix_array = np.arange(len(starts))
    tied = np.arange(len(starts))
    lcp = np.full(len(starts), depth, np.int32)
    lcp[:1] = 0
    for offset in range(0, depth, _BYTES_PER_PASS):
        if not len(tied):
            break
        step = min(_BYTES_PER_PASS, depth - offset)
        suffixes = suffix_array[tied]
        group_ids = np.cumsum(lcp[tied] < depth, dtype=np.uint64)
        keys = (group_ids << 8 * _BYTES_PER_PASS) | (
            int64_view[starts[suffixes] + offset] >> 64 - 8 * step
        )
        sort_order = np.argsort(keys)
        suffix_array[tied], keys = suffixes[sort_order], keys[sort_order]
        key_diff = keys[1:] ^ keys[:-1]
        split_idx = np.flatnonzero(
            (key_diff > 0) & (key_diff <= LOW_BYTE_MASKS[_BYTES_PER_PASS])
        )
        lcp[tied[split_idx + 1]] = (
            offset + step - np.searchsorted(LOW_BYTE_MASKS, key_diff[split_idx])
        )
        tied = tied[np.append(key_diff == 0, False) | np.append(False, key_diff == 0)]
    return suffix_array, lcp


def longest_previous_factors(suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return, for each suffix, the length of its longest common prefix with any suffix of smaller index.

    The best match is the previous or next smaller value in the suffix array (Crochemore and Ilie, 2008).
    """
    prev_lcp = _lcp_with_previous_smaller(suffix_array, lcp)
    next_lcp = _lcp_with_previous_smaller(suffix_array[::-1], np.roll(lcp, -1)[::-1])[
        ::-1
    ]
    lpf = np.empty_like(lcp)
    lpf[suffix_array] = np.maximum(prev_lcp, next_lcp)
    return lpf


def _lcp_with_previous_smaller(suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each entry's LCP with its previous smaller value, by pointer jumping with a running minimum."""
    active = np.arange(len(suffix_array))
    pointer, lcp = active - 1, lcp.copy()
    while len(
        active := active[
            (lcp[active] > 0) & (suffix_array[pointer[active]] > suffix_array[active])
        ]
    ):
        skipped = pointer[active]
        lcp[active], pointer[active] = (
            np.minimum(lcp[active], lcp[skipped]),
            pointer[skipped],
        )
    return lcp

"""Bit-sliced index for finding the words at edit distance 1 from each word in a list, 64 candidates per operation.

Each (position, letter) pair maps to a bitset of the words with that letter at that position. A query iterates over
its letters and maintains four bitsets: the words that match exactly so far, and those that match after one
substitution, insertion or deletion. Insertions use the bitsets of the next position, and deletions the previous one.
"""

import numpy as np

from caseflow.llm.arrays import counts_to_offsets, concat_ranges

LANE_BITS = 64
_ONE = np.uint64(1)
_LOW_BIT_MASKS = np.array([2**n_bits - 1 for n_bits in range(LANE_BITS + 1)], np.uint64)


def find_one_edit_neighbours(
    letters: np.ndarray,
    block_bounds: np.ndarray,
    is_longer: np.ndarray,
    prefix_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's number of neighbours at edit distance 1 in its block, and the first one's row index, if any.

    ``letters`` has one row of small positive codes per word, padded with at least one 0. Block i spans the rows from
    ``block_bounds[i]`` to ``block_bounds[i + 1]``. A pair is counted only if its first mismatch is within the first
    ``prefix_length`` positions and ``is_longer`` is set for at most one of the two words.
    """
    n_words, width = letters.shape
    block_start, block_end = (
        np.repeat(bound, np.diff(block_bounds))
        for bound in (block_bounds[:-1], block_bounds[1:])
    )
    n_lanes = (block_end - 1) // LANE_BITS - block_start // LANE_BITS + 1
    query = np.repeat(np.arange(n_words), n_lanes)
    lane = concat_ranges(block_start // LANE_BITS, n_lanes)

    exact = _rows_below_mask(block_end[query], lane) & ~_rows_below_mask(
        block_start[query], lane
    )
    exact[is_longer[query]] &= _build_letter_bitsets(is_longer.astype(np.intp), 2)[
        0, lane[is_longer[query]]
    ]
    substituted = inserted = deleted = np.zeros_like(exact)

    alphabet_size = letters.max() + 1
    prev_bitsets = curr_bitsets = _build_letter_bitsets(letters[:, 0], alphabet_size)
    for position in range(width):
        next_bitsets = _build_letter_bitsets(
            letters[:, min(position + 1, width - 1)], alphabet_size
        )
        flat_idx = letters[query, position] * curr_bitsets.shape[1] + lane
        matches = curr_bitsets.take(flat_idx)
        first_mismatch = exact & ~matches if position < prefix_length else 0
        substituted = (substituted & matches) | first_mismatch
        inserted = (inserted | first_mismatch) & next_bitsets.take(flat_idx)
        deleted = (deleted & prev_bitsets.take(flat_idx)) | first_mismatch
        exact &= matches
        prev_bitsets = curr_bitsets
        curr_bitsets = next_bitsets

    neighbours = substituted | inserted | deleted
    query_starts = counts_to_offsets(n_lanes)[:-1]
    first_row = np.where(
        neighbours > 0,
        lane * LANE_BITS + np.bitwise_count(~neighbours & (neighbours - _ONE)),
        n_words,
    )
    return np.add.reduceat(
        np.bitwise_count(neighbours), query_starts, dtype=np.int64
    ), np.minimum.reduceat(first_row, query_starts)


def _build_letter_bitsets(letters: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build one bitset per letter, marking the rows that have that letter."""
    lane, bit = np.divmod(np.arange(len(letters)), LANE_BITS)
    bitsets = np.zeros((alphabet_size, lane[-1] + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        letters * bitsets.shape[1] + lane,
        _ONE << bit.astype(np.uint64),
    )
    return bitsets


def _rows_below_mask(row: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _LOW_BIT_MASKS[np.clip(row - lane * LANE_BITS, 0, LANE_BITS)]

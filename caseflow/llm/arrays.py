"""NumPy and Arrow helpers that several operators use inside their tasks."""

import numpy as np
import pyarrow as pa

# The odd constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed 64-bit hashes. The mapping is bijective."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` for every i."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct value, in ascending order."""
    order = np.argsort(values)
    return np.sort(
        np.minimum.reduceat(order, np.flatnonzero(run_start_mask(values[order])))
    )


def rank_in_run(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    index = np.arange(len(values))
    return index - np.maximum.accumulate(np.where(run_start_mask(values), index, 0))


def records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields. Omitted fields are zero-filled."""
    result = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        result[name] = values
    return result


def collect_lists_by_key(
    keys: np.ndarray, **fields: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the distinct keys and each key's rows as a list of structs. The input must be sorted by key."""
    run_starts = np.flatnonzero(run_start_mask(keys))
    rows = pa.StructArray.from_arrays(
        [np.ascontiguousarray(values) for values in fields.values()], list(fields)
    )
    return keys[run_starts], pa.ListArray.from_arrays(
        np.append(run_starts, len(keys)), rows
    )

"""Text batches stored as flat byte arrays, so that tasks can split and hash them without a Python object per word."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caseflow.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
)
from caseflow.operators.batches import Batches

CHUNK_BYTES = 2 * 2**20
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def chunks(batches: Batches, column: str = "text") -> Batches:
    """Slice batches into chunks with about ``CHUNK_BYTES`` of ``column`` each, to bound a task's working memory."""
    for batch in batches:
        byte_offsets = counts_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(byte_offsets // CHUNK_BYTES)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 32) | (data - np.uint8(9) < 5)


def sliding_int64_view(data: np.ndarray, kind: str = "<u8") -> np.ndarray:
    """Return the eight bytes starting at each position as one integer, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1, kind, np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each range."""
    int64_view = sliding_int64_view(data)
    lengths = np.broadcast_to(lengths, starts.shape)
    hashes = mix64(
        (int64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + mix64(lengths)
    )
    long_ranges = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_ranges] - 1) // 8
    range_idx = np.repeat(long_ranges, n_tail_blocks)
    byte_offset = concat_ranges(1, n_tail_blocks) * 8
    tail_blocks = (
        int64_view[starts[range_idx] + byte_offset]
        & LOW_BYTE_MASKS[np.minimum(lengths[range_idx] - byte_offset, 8)]
    )
    hashes[long_ranges] += np.add.reduceat(
        mix64(tail_blocks + mix64(-byte_offset)), counts_to_offsets(n_tail_blocks)[:-1]
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts: their byte ranges in ``data``, and the index of each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends - self.starts)

    def spelled(self, indices: np.ndarray) -> pa.LargeBinaryArray:
        """Return the bytes of the words at the given indices."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).take(
            2 * indices
        )

    def ngrams(
        self, n: int, hashes: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each n-gram within a text. ``hashes`` overrides the word hashes."""
        hashes = self.hashes if hashes is None else hashes
        count = max(len(hashes) - n + 1, 0)
        combined = hashes[:count]
        for step in range(1, n):
            combined = combined * GOLDEN_GAMMA + hashes[step : step + count]
        ngram_starts = np.flatnonzero(self.owners[:count] == self.owners[n - 1 :])
        return ngram_starts, mix64(combined[ngram_starts])


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts concatenated into one buffer: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a view of an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.BinaryArray:
        """Convert the texts to an Arrow binary column."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def lowered(self) -> Self:
        """Return the texts with ASCII letters lowercased."""
        return type(self)(
            self.data + (self.data - np.uint8(65) < 26) * np.uint8(32), self.offsets
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def without(self, mask: np.ndarray) -> Self:
        """Return the texts with the bytes selected by ``mask`` removed."""
        return type(self)(
            self.data[~mask], self.offsets - counts_to_offsets(self.count(mask))
        )

    def words(self, word_mask: np.ndarray | None = None) -> Words:
        """Split each text into maximal runs of the bytes in ``word_mask``. By default, split on ASCII whitespace."""
        word_mask = ~is_space(self.data) if word_mask is None else word_mask
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))

"""Bigram extraction, and bucketed joins between bigrams and per-word statistics.

A bounded vocabulary of common words is dictionary-encoded, and its statistics are broadcast. Every other word is
identified by its hash and assigned to one bucket. Bigrams are partitioned by their uncommon word, so frequent words
cause no task skew, and only bigrams of two uncommon words need word statistics shuffled to them.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.arrays import mix64, counts_to_offsets, run_start_mask
from caseflow.llm.buckets import (
    RecordChunks,
    iter_bounded_chunks,
    concat_records,
    unpack_blocks,
)
from caseflow.llm.texts import Texts, chunks
from caseflow.operators.batches import Batches, map_batches
from caseflow.operators.joins import union_all
from caseflow.operators.sizing import get_shuffle_partitions

# End-of-text token, also used as the context of a text's first token.
BOUNDARY = 0
MAX_COMMON_WORDS = 2**17
_SAMPLE_BYTES = 32 * 2**20
_UNCOMMON_FLAG = np.uint64(2**63)
# The multipliers are odd so that no hash bits are lost, and large so that a key's high bits distinguish codes.
_CONTEXT_STRIDE = np.uint64(2**45 + 15)
_WORD_STRIDE = np.uint64(2**27 + 1)
_DIRECTORY_BITS = 19

# A structured array or dict of arrays with ``context`` and ``word`` fields.
Pairs = np.ndarray | dict[str, np.ndarray]


@dataclass(frozen=True)
class CodeBook:
    """Dictionary encoding of common words: sorted hashes and their codes, which are 1-based frequency ranks."""

    hashes: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(
        cls, docs: DataFrame, n_bytes: int, size: int = MAX_COMMON_WORDS
    ) -> "CodeBook":
        """Build a codebook from the most frequent words in a hash sample. This affects the plan, never the counts."""
        sample = docs.where(
            F.pmod(F.xxhash64("doc_id"), max(ceil(n_bytes / _SAMPLE_BYTES), 1)) == 0
        )
        counts = (
            map_batches(sample, _count_words, "word bigint, n bigint")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        top_words = (
            counts.where("n > 1")
            .orderBy(F.desc("n"), "word")
            .limit(size)
            .toArrow()["word"]
            .to_numpy()
        )
        hashes = top_words.view(np.uint64)
        return cls(np.sort(hashes), np.argsort(hashes).astype(np.uint64) + 1)

    def pairs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bigrams of the texts as parallel arrays of row index, previous token and token."""
        words = Texts.of(texts).lowered().words()
        tokens = np.insert(self._coded(words.hashes), words.offsets[1:], BOUNDARY)
        return (
            np.repeat(np.arange(len(texts)), words.counts + 1),
            np.roll(tokens, 1),
            tokens,
        )

    def _coded(self, word_hashes: np.ndarray) -> np.ndarray:
        """Encode word hashes. They are uniformly distributed, so a prefix lookup needs only a probe or two."""
        directory, hashes, codes = self._search_tables
        positions = directory[(word_hashes >> (64 - _DIRECTORY_BITS)).view(np.int64)]
        pending = np.flatnonzero(hashes[positions] < word_hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[hashes[positions[pending]] < word_hashes[pending]]
        return np.where(
            hashes[positions] == word_hashes,
            codes[positions],
            word_hashes | _UNCOMMON_FLAG,
        )

    @cached_property
    def _search_tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The start offset of each hash prefix, plus the hashes and codes with a sentinel that terminates probing."""
        prefixes = (self.hashes >> (64 - _DIRECTORY_BITS)).view(np.int64)
        sentinel = ~np.uint64(0)
        directory = counts_to_offsets(
            np.bincount(prefixes, minlength=2**_DIRECTORY_BITS)
        )
        return (
            directory,
            np.append(self.hashes, sentinel),
            np.append(self.codes, sentinel),
        )


def is_common(words: np.ndarray) -> np.ndarray:
    """Return a mask of the words that are in the codebook."""
    return words < _UNCOMMON_FLAG


def pair_keys(pairs: Pairs) -> np.ndarray:
    """Return one integer key per bigram. Sorting by it clusters bigrams of two common words, which compress well."""
    context, word = pairs["context"], pairs["word"]
    return (context * _CONTEXT_STRIDE + word * _WORD_STRIDE) | (
        (context | word) & _UNCOMMON_FLAG
    )


def get_bucket_keys(pairs: np.ndarray) -> np.ndarray:
    """Return each bigram's bucket key: its word if uncommon, else its context if uncommon, else the bigram's hash."""
    fallback_keys = np.where(
        is_common(pairs["context"]), mix64(pair_keys(pairs)), pairs["context"]
    )
    return np.where(is_common(pairs["word"]), fallback_keys, pairs["word"])


def lookup_sorted(
    rows: np.ndarray, keys: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return the row matching each query key in the sorted ``keys``, or a row of zeros if there is no match."""
    if not len(keys):
        return np.zeros(len(query_keys), rows.dtype)
    positions = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    matches = rows.take(positions)
    matches[keys[positions] != query_keys] = 0
    return matches


def places(vocab: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return each word's index in the sorted ``vocab``, or -1 if absent. Only uncommon words need a binary search."""
    codes = vocab[is_common(vocab)]
    index_by_code = np.full(int(codes.max(initial=0)) + 2, -1)
    index_by_code[codes] = np.arange(len(codes))
    indices = index_by_code[np.minimum(words, len(index_by_code) - 1).view(np.int64)]
    uncommon = np.flatnonzero(~is_common(words))
    indices[uncommon] = (
        lookup_sorted(
            np.arange(len(codes), len(vocab)) + 1, vocab[len(codes) :], words[uncommon]
        )
        - 1
    )
    return indices


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort 64-bit integer keys, returning the sort indices and the sorted keys.

    NumPy's ``sort`` is several times faster than ``argsort``, so each index is packed below the high bits of its key.
    A second pass fixes the order of the few keys that differ only in the truncated low bits.
    """
    if not len(keys):
        return np.empty(0, np.int64), keys
    deltas = (keys - keys.min()).view(np.uint64)
    index_bits = len(keys).bit_length()
    packed = (
        deltas >> max(int(deltas.max()).bit_length() + index_bits - 64, 0) << index_bits
    )
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & (2**index_bits - 1)).view(np.int64)
    keys = keys[order]
    if (keys[1:] >= keys[:-1]).all():
        return order, keys
    fixup_order = np.argsort(keys, kind="stable")
    return order[fixup_order], keys[fixup_order]


def sum_by_key(rows: np.ndarray, keys: np.ndarray, *fields: str) -> np.ndarray:
    """Sum ``fields`` by key, returning one record per key in ascending order. Other fields must be constant per key."""
    order, keys = sort_with_indices(keys)
    rows = rows.take(order)
    group_starts = np.flatnonzero(run_start_mask(keys))
    totals = rows.take(group_starts)
    for name in fields:
        totals[name] = np.add.reduceat(rows[name], group_starts)
    return totals


def sum_pieces_by_key(
    record_chunks: RecordChunks,
    dtype: np.dtype,
    key_fn: Callable[[np.ndarray], np.ndarray],
    *fields: str
) -> np.ndarray:
    """Apply :func:`sum_by_key` incrementally, keeping only the running totals and one chunk in memory."""
    totals = np.empty(0, dtype)
    for chunk in record_chunks:
        rows = concat_records([totals, chunk], dtype)
        totals = sum_by_key(rows, key_fn(rows), *fields)
    return totals


def join_buckets(
    sides: Sequence[tuple[DataFrame, np.dtype]],
    handler: Callable[..., Batches],
    schema: str,
) -> DataFrame:
    """Cogroup the routed blocks of all sides by bucket and call ``handler`` once per bucket with each side's records.

    The last side is streamed in bounded chunks; the others are fully buffered in memory.
    """
    dtypes = [dtype for _, dtype in sides]

    def iter_blocks(batches: Batches) -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            group_keys, offset = (
                zip(
                    batch["bucket"].to_pylist(), batch["side"].to_pylist(), strict=True
                ),
                0,
            )
            for (bucket, side), group in groupby(group_keys):
                length = len(list(group))
                yield from (
                    (bucket, side, rows)
                    for rows in unpack_blocks(batch.slice(offset, length), dtypes[side])
                )
                offset += length

    def process_partition(batches: Batches) -> Batches:
        for _, bucket_blocks in groupby(iter_blocks(batches), itemgetter(0)):
            buffered = [np.empty(0, dtype) for dtype in dtypes[:-1]]
            streamed = iter(())
            for side, side_blocks in groupby(bucket_blocks, itemgetter(1)):
                if side == len(buffered):
                    streamed = iter_bounded_chunks(
                        map(itemgetter(2), side_blocks), dtypes[side]
                    )
                    break
                buffered[side] = concat_records(
                    map(itemgetter(2), side_blocks), dtypes[side]
                )
            yield from handler(*buffered, streamed)

    tagged = union_all(
        [df.withColumn("side", F.lit(i)) for i, (df, _) in enumerate(sides)]
    )
    n_partitions = get_shuffle_partitions(tagged)
    partitioned = tagged.repartitionById(
        n_partitions, F.pmod("bucket", F.lit(n_partitions)).cast("int")
    )
    return map_batches(
        partitioned.sortWithinPartitions("bucket", "side"), process_partition, schema
    )


def _count_words(batches: Batches) -> Batches:
    for chunk in chunks(batches):
        hashes, counts = np.unique(
            Texts.of(chunk["text"]).lowered().words().hashes, return_counts=True
        )
        yield pa.record_batch({"word": hashes.view(np.int64), "n": counts})

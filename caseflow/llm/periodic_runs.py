"""Detect and collapse periodic runs: consecutively repeated word sequences, typical of a looping generator or scraper.

Every word in a run occurs in it at least ``min_repeats`` times, so a segment can be split at any word that occurs in
it less often. Splitting makes more words rare in the resulting segments, so it is repeated until convergence. This
prunes ordinary prose, and only the remaining candidate segments are scanned at each lag.

Documents are processed independently, in a single pass over the texts with no shuffle.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    concat_ranges,
    records,
)
from caseflow.llm.corpus import deduplicate_by_key
from caseflow.llm.spans import SPAN_DTYPE, coverage_mask, merge_spans
from caseflow.llm.texts import Texts, Words, chunks
from caseflow.operators.batches import Batches, map_batches

RUN_LIST_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUN_DTYPE = np.dtype([("start", "i8"), ("length", "i8"), ("period", "i8")])

# Rolling captions lose only one word per round, so they would need as many rounds as they have words. The scan is
# exact on any segment, so segments that have not converged after this many rounds are scanned as is.
_MAX_SPLIT_ROUNDS = 64


class Segments(NamedTuple):
    """Ranges of consecutive words, indexed across all texts in a batch."""

    starts: np.ndarray
    lengths: np.ndarray

    def where(self, selector: np.ndarray) -> "Segments":
        """Select segments by boolean mask or index array."""
        return Segments(self.starts[selector], self.lengths[selector])

    def split(self, mask: np.ndarray) -> tuple["Segments", np.ndarray]:
        """Return the maximal subsegments where the per-word ``mask`` is true, and each one's parent segment index."""
        bounds = counts_to_offsets(self.lengths)
        continues_prev = np.zeros(len(mask) + 1, bool)
        continues_prev[1:-1] = mask[1:] & mask[:-1]
        continues_prev[bounds] = False
        first = np.flatnonzero(mask & ~continues_prev[:-1])
        last = np.flatnonzero(mask & ~continues_prev[1:])
        parent_idx = np.searchsorted(bounds, first, "right") - 1
        return (
            Segments(
                self.starts[parent_idx] + first - bounds[parent_idx], last - first + 1
            ),
            parent_idx,
        )


def collapse_periodic_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Return each document's ``runs`` and its ``text`` with every run collapsed to its first period.

    A run is a maximal periodic span whose length is at least ``min_length`` words and at least ``min_repeats`` times
    its smallest period. Runs may overlap and nest; they are sorted by start, then period, and word positions are
    0-based. A word is dropped, along with its trailing whitespace, if it falls after the first period of any run that
    contains it. ``n_words`` is the word count of the input text and ``n_dropped`` is the number of words dropped.

    Words are compared byte by byte, and periods may have any length. A null or blank text has no runs. Duplicate ids,
    extra columns and empty tables follow the rules in :mod:`caseflow.llm`.
    """
    if min_repeats < 3:
        raise ValueError(f"a run must repeat at least three times, not {min_repeats}")
    collapse_fn = partial(_collapse_batches, min_length, min_repeats)
    schema = f"doc_id bigint, text binary, n_words bigint, n_dropped bigint, runs {RUN_LIST_TYPE}"
    collapsed = map_batches(
        deduplicate_by_key(docs, "doc_id", "text"), collapse_fn, schema
    )
    return collapsed.withColumn("text", F.col("text").cast("string"))


def find_candidate_segments(
    words: Words, min_length: int, min_repeats: int
) -> Segments:
    """Find segments that may contain a run by repeatedly splitting at words with under ``min_repeats`` occurrences."""
    segments = Segments(words.offsets[:-1], words.counts)
    converged = []
    for _ in range(_MAX_SPLIT_ROUNDS):
        segment_word_keys = words.hashes[concat_ranges(*segments)] + np.repeat(
            mix64(segments.starts), segments.lengths
        )
        codes = _dictionary_encode(pa.array(segment_word_keys))
        parts, parent_idx = segments.split((np.bincount(codes) >= min_repeats)[codes])
        is_unchanged = parts.lengths == segments.lengths[parent_idx]
        is_long_enough = parts.lengths >= min_length
        converged.append(parts.where(is_long_enough & is_unchanged))
        segments = parts.where(is_long_enough & ~is_unchanged)
        if not len(segments.starts):
            break
    return Segments(*map(np.concatenate, zip(*converged, segments, strict=True)))


def find_periodic_runs(
    words: Words, segments: Segments, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return the runs within ``segments``, sorted by start, then period.

    When a segment is divided into blocks of a run's period, the run contains two adjacent equal blocks. Each lag
    therefore costs one rolling hash comparison per block, and words are compared only around matching blocks. Blocks
    inside a run with a shorter period are skipped, which also prevents multiples of a period from being reported.
    """
    word_idx = concat_ranges(*segments)
    word_codes = _dictionary_encode(words.spelled(word_idx))
    packed = Segments(counts_to_offsets(segments.lengths)[:-1], segments.lengths)
    powers = np.cumprod(np.full(len(word_idx), GOLDEN_GAMMA))
    prefix_hashes = np.append(np.uint64(0), np.cumsum(words.hashes[word_idx] * powers))
    max_run_end = np.zeros(len(word_idx), np.int64)
    run_arrays = [np.empty(0, _RUN_DTYPE)]
    for candidates, lags in _iter_doubling_lags(packed, min_repeats):
        n_pairs = candidates.lengths // lags - 1
        lag = np.repeat(lags, n_pairs)
        block = np.repeat(candidates.starts, n_pairs) + concat_ranges(0, n_pairs) * lag
        left_hash = prefix_hashes[block + lag] - prefix_hashes[block]
        right_hash = prefix_hashes[block + 2 * lag] - prefix_hashes[block + lag]
        is_new_match = (left_hash * powers[lag - 1] == right_hash) & (
            max_run_end[block] < block + 2 * lag
        )

        match_ranges, candidate_idx = Segments(np.zeros_like(n_pairs), n_pairs).split(
            is_new_match
        )
        lag = lags[candidate_idx]
        segment = candidates.where(candidate_idx)
        low = np.maximum((match_ranges.starts - 1) * lag, 0)
        high = np.minimum(
            (match_ranges.starts + match_ranges.lengths + 1) * lag,
            segment.lengths - lag,
        )
        runs = _find_periodic_spans(
            word_codes, Segments(segment.starts + low, high - low), lag
        )
        runs = runs[
            runs["length"] >= np.maximum(min_length, min_repeats * runs["period"])
        ]

        np.maximum.at(max_run_end, runs["start"], runs["start"] + runs["length"])
        np.maximum.accumulate(max_run_end, out=max_run_end)
        run_arrays.append(runs)
    runs = np.concatenate(run_arrays)
    runs["start"] = word_idx[runs["start"]]
    return runs[np.lexsort((runs["period"], runs["start"]))]


def _iter_doubling_lags(
    segments: Segments, min_repeats: int
) -> Iterator[tuple[Segments, np.ndarray]]:
    """Yield segments paired with each feasible lag, in batches (1, 2-3, 4-7, ...) so a lag follows its divisors."""
    max_lags = segments.lengths // min_repeats
    for exponent in range(int(max_lags.max(initial=0)).bit_length()):
        n_lags = np.clip(max_lags - 2**exponent + 1, 0, 2**exponent)
        yield segments.where(np.repeat(np.arange(len(n_lags)), n_lags)), concat_ranges(
            2**exponent, n_lags
        )


def _find_periodic_spans(
    word_codes: np.ndarray, windows: Segments, lags: np.ndarray
) -> np.ndarray:
    """Return the maximal spans that start in a window and are periodic with that window's lag."""
    positions = concat_ranges(*windows)
    matches, window_idx = windows.split(
        word_codes[positions]
        == word_codes[positions + np.repeat(lags, windows.lengths)]
    )
    return records(
        _RUN_DTYPE,
        start=matches.starts,
        length=matches.lengths + lags[window_idx],
        period=lags[window_idx],
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _collapse_batches(min_length: int, min_repeats: int, batches: Batches) -> Batches:
    for chunk in chunks(batches):
        texts = Texts.of(chunk["text"])
        words = texts.words()
        runs = find_periodic_runs(
            words,
            find_candidate_segments(words, min_length, min_repeats),
            min_length,
            min_repeats,
        )
        start, length, period = (runs[name].copy() for name in _RUN_DTYPE.names)
        doc_idx = np.searchsorted(words.offsets, start, "right") - 1

        dropped = merge_spans(
            records(SPAN_DTYPE, doc=doc_idx, start=start + period, end=start + length)
        )
        start_byte = np.append(words.starts, len(texts.data))
        end_byte = np.minimum(
            start_byte[dropped["end"]], texts.offsets[dropped["doc"] + 1]
        )
        run_structs = pa.StructArray.from_arrays(
            [start - words.offsets[doc_idx], length, period], _RUN_DTYPE.names
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": texts.without(
                    coverage_mask(
                        len(texts.data), start_byte[dropped["start"]], end_byte
                    )
                ).to_arrow(),
                "n_words": words.counts,
                "n_dropped": np.bincount(
                    dropped["doc"], dropped["end"] - dropped["start"], len(chunk)
                ).astype("i8"),
                "runs": pa.ListArray.from_arrays(
                    np.searchsorted(start, words.offsets), run_structs
                ),
            }
        )

"""Deduplicate long byte substrings using longest previous factors over a partitioned suffix array.

1. Each suffix is keyed by an anchor: the minimizer of its first ``length`` bytes. Suffixes that share those bytes have
   the same anchor. Consecutive suffixes usually do too, so they are shuffled together as one segment of text.
2. Suffixes whose anchor occurs only once cannot match anything, so their text is never shuffled.
3. A suffix array is built for each bucket of anchors. A suffix whose longest previous factor reaches ``length`` is a
   duplicate. Identical segments are sorted only once, and skewed buckets are repartitioned by suffix.

Hashes are used only for partitioning. Every removal is based on an exact byte comparison.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.arrays import (
    GOLDEN_GAMMA,
    collect_lists_by_key,
    records,
    run_start_mask,
)
from caseflow.llm.buckets import (
    BLOCK_SCHEMA,
    KEYED_RECORD_FIELDS,
    RecordChunks,
    choose_bucket_count,
    assign_buckets,
    concat_records,
    sort_partitions_by_id,
    map_buckets,
    pack_keyed_records,
    pack_by_key,
    pack_by_bucket_range,
    find_duplicates_by_document,
    route_blocks,
    unpack_blocks,
)
from caseflow.llm.corpus import passthrough_columns, deduplicate_and_size_documents
from caseflow.llm.spans import (
    DOCUMENT_SPANS_SCHEMA,
    SPAN_DTYPE,
    coverage_mask,
    flatten_spans,
    merge_spans,
    group_spans_by_document,
    with_spans,
)
from caseflow.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from caseflow.llm.texts import (
    LOW_BYTE_MASKS,
    Texts,
    chunks,
    hash_ranges,
    sliding_int64_view,
)
from caseflow.operators.batches import Batches, map_batches
from caseflow.operators.joins import balanced_join
from caseflow.sources.workspace import keeping_only_result, materialize

SEGMENTS_PER_BUCKET = 16_000
_BUCKET_SKEW_FACTOR = 2.5
_SEGMENTS_PER_CHUNK = 65_536
_POSITION_BITS = 16
_RUN = np.dtype([*KEYED_RECORD_FIELDS, ("start", "i4"), ("count", "i1")])
_FLAGGED_BLOCKS_SCHEMA = f"{BLOCK_SCHEMA}, settled boolean"
_DOCUMENT_RUNS_SCHEMA = (
    "doc_id bigint, runs array<struct<anchor:bigint,start:int,count:tinyint>>"
)


def remove_later_copies(
    docs: DataFrame,
    length: int = 100,
    whole_characters: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs earlier, ordered by ``doc_id`` and then position.

    Returns ``doc_id``, the columns in ``keep``, the removed ``spans`` as maximal half-open byte ranges, ``n_bytes``,
    ``n_removed``, and the ``kept`` bytes. Matches may overlap but never cross documents. A match can begin or end
    inside a character; ``whole_characters`` removes such characters entirely, so that ``kept`` is valid UTF-8. Null
    text is treated as empty. IDs, other columns and empty tables follow the rules in :mod:`caseflow.llm`.
    """
    if length < 1:
        raise ValueError("length must be positive")
    docs, n_bytes = deduplicate_and_size_documents(
        docs,
        *passthrough_columns(keep, "text", "spans", "n_bytes", "n_removed", "kept"),
    )
    docs_with_spans = with_spans(
        docs,
        _find_duplicate_spans(
            docs.select("doc_id", "text"), n_bytes, _SuffixProcessor(length)
        ),
    )

    def remove_byte_spans(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            texts = Texts.of(chunk["text"])
            row, start, end = flatten_spans(chunk["spans"])
            remove_mask = coverage_mask(
                len(texts.data), texts.offsets[row] + start, texts.offsets[row] + end
            )
            deduped = texts.without(
                _align_to_char_boundaries(texts.data, remove_mask)
                if whole_characters
                else remove_mask
            )
            yield (
                chunk.drop_columns("text")
                .append_column("n_bytes", pa.array(np.diff(texts.offsets)))
                .append_column(
                    "n_removed", pa.array(np.diff(texts.offsets - deduped.offsets))
                )
                .append_column("kept", deduped.to_arrow())
            )

    schema = (
        docs_with_spans.drop("text")
        .schema.add("n_bytes", "long")
        .add("n_removed", "long")
        .add("kept", "binary")
    )
    return map_batches(docs_with_spans, remove_byte_spans, schema)


def _align_to_char_boundaries(data: np.ndarray, remove_mask: np.ndarray) -> np.ndarray:
    continuation_idx = np.flatnonzero(data & 0xC0 == 0x80)
    while len(
        split_idx := continuation_idx[
            remove_mask[continuation_idx] != remove_mask[continuation_idx - 1]
        ]
    ):
        remove_mask[split_idx] = remove_mask[split_idx - 1] = True
    return remove_mask


@dataclass(frozen=True)
class _SuffixProcessor:
    """Executor-side operations on suffixes truncated to ``length`` bytes."""

    length: int

    @property
    def reach(self) -> int:
        """The number of candidate anchor positions in a suffix, which is also the maximum suffixes per segment."""
        return min(max(2 * self.length // 3, 1), 64)

    @property
    def anchor_length(self) -> int:
        return self.length - self.reach + 1

    @property
    def width(self) -> int:
        return self.length + self.reach - 1

    @property
    def segment(self) -> np.dtype:
        """The segment dtype: the text from ``start``, with ``marks`` as a bitmask of the suffixes it represents."""
        return np.dtype(
            [
                ("doc", "i8"),
                ("start", "i4"),
                ("marks", "<u8"),
                ("text", "u1", (self.width,)),
            ]
        )

    def runs(self, texts: Texts, ids: np.ndarray) -> np.ndarray:
        """Return the runs of consecutive suffixes that share an anchor."""
        anchor_offsets = self._anchor_distances(texts.data)
        is_boundary = np.ones(len(anchor_offsets) + 1, bool)
        is_boundary[1:-1] = anchor_offsets[1:] + 1 != anchor_offsets[:-1]
        valid_ends = np.maximum(texts.offsets[1:] - self.length + 1, texts.offsets[:-1])
        is_boundary[
            np.minimum(np.append(texts.offsets, valid_ends), len(anchor_offsets))
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        doc_idx = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
        is_valid = boundaries[:-1] < valid_ends[doc_idx]
        run_start = boundaries[:-1][is_valid]
        count = np.diff(boundaries)[is_valid]
        doc_idx = doc_idx[is_valid]
        key = hash_ranges(
            texts.data, run_start + anchor_offsets[run_start], self.anchor_length
        )
        start = run_start - texts.offsets[doc_idx]
        # In periodic text the same anchor recurs every period, so merge those runs up to a segment's capacity.
        group_starts = run_start_mask(key) | run_start_mask(doc_idx)
        group_starts[1:] |= (
            start[:-1] // self.reach != (start + count - 1)[1:] // self.reach
        )
        group_starts = np.flatnonzero(group_starts)
        total = np.add.reduceat(count, group_starts)
        return records(
            _RUN,
            key=key[group_starts],
            doc=ids[doc_idx[group_starts]],
            start=start[group_starts],
            count=total,
            repeated=total > count[group_starts],
        )

    def _anchor_distances(self, data: np.ndarray) -> np.ndarray:
        """Return the offset of the minimum-hash position within each suffix. Ties resolve to the leftmost position."""
        int64_view = sliding_int64_view(data)
        anchor_offsets = np.empty(max(len(data) - self.length + 1, 0), np.uint8)
        positions = np.arange(2**_POSITION_BITS, dtype=np.uint64)
        stride = 2**_POSITION_BITS - self.reach
        for start in range(0, len(anchor_offsets), stride):
            count = min(stride, len(anchor_offsets) - start)
            rank = (
                int64_view[start : start + count + self.reach - 1]
                & LOW_BYTE_MASKS[min(self.anchor_length, 8)]
            ) * GOLDEN_GAMMA
            rank = (rank >> _POSITION_BITS << _POSITION_BITS) | positions[: len(rank)]
            window_size = 1
            while step := min(window_size, self.reach - window_size):
                rank = np.minimum(rank[:-step], rank[step:])
                window_size = window_size + step
            anchor_offsets[start : start + count] = rank - positions[:count]
        return anchor_offsets

    def cut(self, n_buckets: int, batches: Batches) -> Batches:
        """Yield segment blocks for each document's runs, and ``settled`` blocks of confirmed duplicate spans."""
        for chunk in chunks(batches):
            texts = Texts.of(chunk["text"])
            ids = chunk["doc_id"].to_numpy()
            windows = sliding_window_view(
                np.append(texts.data, np.zeros(self.width, np.uint8)), self.width
            )
            doc_indices = np.repeat(
                np.arange(len(chunk)), pc.list_value_length(chunk["runs"]).to_numpy()
            )
            columns = [
                doc_indices,
                *(field.to_numpy() for field in chunk["runs"].flatten().flatten()),
            ]
            for offset in range(0, len(doc_indices), _SEGMENTS_PER_CHUNK):
                doc_idx, anchor, start, count = (
                    column[offset : offset + _SEGMENTS_PER_CHUNK] for column in columns
                )
                text = windows[texts.offsets[doc_idx] + start]
                text *= np.arange(self.width) - (self.length - 1) < count[:, None]
                suffix_mask = LOW_BYTE_MASKS[8] >> (64 - count).astype(np.uint64)
                segments = records(
                    self.segment,
                    doc=ids[doc_idx],
                    start=start,
                    marks=suffix_mask,
                    text=text,
                )
                is_duplicate = self._are_copies(segments)
                duplicate_spans = self._spans(segments.compress(is_duplicate))
                yield _with_settled_flag(
                    pack_by_key(duplicate_spans, duplicate_spans["doc"], n_buckets),
                    settled=True,
                )
                yield _with_settled_flag(
                    pack_by_key(
                        segments.compress(~is_duplicate),
                        anchor[~is_duplicate],
                        n_buckets,
                    ),
                    settled=False,
                )

    def deal_out(self, n_buckets: int, batches: Batches) -> Batches:
        """Split blocks into ``n_parts`` sub-buckets by the hash of each full suffix, keeping equal suffixes co-located.

        Duplicates within a block are emitted as ``settled`` here, so a passage that occurs in every document sends
        only one representative per block to its sub-bucket.
        """
        for batch in batches:
            bucket_splits = zip(
                batch["bucket"].to_pylist(), batch["n_parts"].to_pylist(), strict=True
            )
            for (bucket, n_parts), segments in zip(
                bucket_splits, unpack_blocks(batch, self.segment), strict=True
            ):
                segments = segments.take(
                    np.lexsort((segments["start"], segments["doc"]))
                )
                (segment_idx, offset), duplicate_spans = self._first_and_later(segments)
                yield _with_settled_flag(
                    pack_by_key(duplicate_spans, duplicate_spans["doc"], n_buckets),
                    settled=True,
                )
                hashes = hash_ranges(
                    segments["text"].ravel(),
                    segment_idx * self.width + offset,
                    self.length,
                )
                part_keys, part_idx = np.unique(
                    segment_idx * n_parts + assign_buckets(hashes, n_parts),
                    return_inverse=True,
                )
                split_segments = segments.take(part_keys // n_parts)
                split_segments["marks"] = 0
                np.bitwise_or.at(
                    split_segments["marks"],
                    part_idx,
                    np.uint64(1) << offset.astype(np.uint64),
                )
                yield _with_settled_flag(
                    pack_by_bucket_range(
                        split_segments, bucket + (n_buckets + 1) * (part_keys % n_parts)
                    ),
                    settled=False,
                )

    def find_copies(self, n_buckets: int, pieces: RecordChunks) -> Batches:
        """Yield span blocks for the suffixes in one bucket that duplicate an earlier suffix."""
        segments = np.empty(0, self.segment)
        for chunk in pieces:
            segments = concat_records([segments, chunk], self.segment)
            segments = segments.take(np.lexsort((segments["start"], segments["doc"])))
            is_duplicate = self._are_copies(segments)
            duplicate_spans = self._spans(segments.compress(is_duplicate))
            segments = segments.compress(~is_duplicate)
            yield pack_by_key(duplicate_spans, duplicate_spans["doc"], n_buckets)
        _, duplicate_spans = self._first_and_later(segments)
        yield pack_by_key(duplicate_spans, duplicate_spans["doc"], n_buckets)

    def _first_and_later(
        self, segments: np.ndarray
    ) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        """Return each suffix's first occurrence and the spans of its duplicates. Segments must be in corpus order."""
        segment_idx, offset = _locate_marked_suffixes(segments)
        suffix_array, lcp = sort_suffixes(
            segments["text"].ravel(), segment_idx * self.width + offset, self.length
        )
        is_duplicate = longest_previous_factors(suffix_array, lcp) >= self.length
        return (segment_idx[~is_duplicate], offset[~is_duplicate]), self._spans(
            segments, (segment_idx[is_duplicate], offset[is_duplicate])
        )

    def _are_copies(self, segments: np.ndarray) -> np.ndarray:
        """Flag segments with the same ``text`` and ``marks`` as an earlier one. Segments must be in corpus order."""
        content = (
            segments.view(np.uint8)
            .reshape(len(segments), -1)[:, self.segment.fields["marks"][1] :]
            .copy()
        )
        is_duplicate = np.ones(len(segments), bool)
        is_duplicate[
            np.unique(content.view(f"S{content.shape[1]}"), return_index=True)[1]
        ] = False
        return is_duplicate

    def _spans(
        self,
        segments: np.ndarray,
        suffixes: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> np.ndarray:
        """Return the merged byte spans covered by ``suffixes``, which defaults to all marked suffixes."""
        segment_idx, offset = suffixes or _locate_marked_suffixes(segments)
        run_starts = np.flatnonzero(
            run_start_mask(segment_idx)
            | run_start_mask(offset - np.arange(len(offset)))
        )
        doc = segments["doc"][segment_idx[run_starts]]
        start = segments["start"][segment_idx[run_starts]] + offset[run_starts]
        end = start + np.diff(run_starts, append=len(segment_idx)) + self.length - 1
        return merge_spans(records(SPAN_DTYPE, doc=doc, start=start, end=end))


def _locate_marked_suffixes(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index of each marked suffix and its offset within that segment."""
    set_bits = np.flatnonzero(
        np.unpackbits(segments["marks"].copy().view(np.uint8), bitorder="little").view(
            bool
        )
    )
    return set_bits >> 6, set_bits & 63


def _with_settled_flag(blocks: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
    return blocks.append_column("settled", pa.array(np.full(len(blocks), settled)))


@keeping_only_result
def _find_duplicate_spans(
    docs: DataFrame, n_bytes: int, suffixes: _SuffixProcessor
) -> DataFrame:
    runs = materialize(_find_duplicate_anchor_runs(docs, n_bytes, suffixes))
    n_buckets = choose_bucket_count(
        docs, runs.agg(F.sum(F.size("runs.count"))).first()[0] or 0, SEGMENTS_PER_BUCKET
    )
    docs_with_runs = sort_partitions_by_id(docs.join(runs, "doc_id"))
    blocks = materialize(
        map_batches(
            docs_with_runs, partial(suffixes.cut, n_buckets), _FLAGGED_BLOCKS_SCHEMA
        )
    )
    segments = route_blocks(
        blocks.where("NOT settled").drop("settled"), suffixes.segment, n_buckets
    )
    segments, resolved_spans = _rebalance_skewed_buckets(segments, suffixes, n_buckets)
    matched_spans = map_buckets(
        segments,
        suffixes.segment,
        partial(suffixes.find_copies, n_buckets),
        BLOCK_SCHEMA,
    )
    duplicate_spans = route_blocks(
        matched_spans.union(resolved_spans).union(
            blocks.where("settled").drop("settled")
        ),
        SPAN_DTYPE,
        n_buckets,
    )
    return map_buckets(
        duplicate_spans, SPAN_DTYPE, _group_spans_by_document, DOCUMENT_SPANS_SCHEMA
    )


def _find_duplicate_anchor_runs(
    docs: DataFrame, n_bytes: int, suffixes: _SuffixProcessor
) -> DataFrame:
    n_buckets = choose_bucket_count(docs, 2 * n_bytes // (suffixes.reach + 1))

    def extract_runs(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            yield pack_keyed_records(
                suffixes.runs(Texts.of(chunk["text"]), chunk["doc_id"].to_numpy()),
                n_buckets,
            )

    candidates = map_batches(sort_partitions_by_id(docs), extract_runs, BLOCK_SCHEMA)
    duplicates = find_duplicates_by_document(candidates, _RUN, n_buckets)
    return map_buckets(duplicates, _RUN, _group_runs_by_document, _DOCUMENT_RUNS_SCHEMA)


def _rebalance_skewed_buckets(
    segments: DataFrame, suffixes: _SuffixProcessor, n_buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Split buckets skewed by an anchor that occurs in many different contexts, such as at the edge of boilerplate.

    Returns the segment blocks that still need comparing, and the blocks of duplicate spans found while splitting.
    """
    load_factor = F.sum("n_records") / SEGMENTS_PER_BUCKET
    bucket_loads = (
        segments.groupBy("bucket")
        .agg(load_factor.alias("load"))
        .where(F.col("load") > _BUCKET_SKEW_FACTOR)
    )
    skewed_buckets = materialize(
        bucket_loads.select("bucket", F.ceil(2 * F.col("load")).alias("n_parts"))
    )
    if not (n_skewed := skewed_buckets.count()):
        return segments, segments.limit(0)
    joined = balanced_join(
        segments,
        skewed_buckets,
        ["bucket"],
        row_id=["payload"],
        facts_bytes=32 * n_skewed,
    )
    split_blocks = partial(suffixes.deal_out, n_buckets)
    rebalanced = materialize(
        map_batches(
            joined.where("n_parts IS NOT NULL"), split_blocks, _FLAGGED_BLOCKS_SCHEMA
        )
    )
    pending_segments, resolved_spans = (
        rebalanced.where(F.col("settled") == flag).drop("settled")
        for flag in (False, True)
    )
    return (
        joined.where("n_parts IS NULL").drop("n_parts").unionByName(pending_segments),
        resolved_spans,
    )


def _group_runs_by_document(pieces: RecordChunks) -> Batches:
    runs = concat_records(pieces, _RUN)
    runs = runs.take(np.lexsort((runs["start"], runs["doc"])))
    ids, run_lists = collect_lists_by_key(
        runs["doc"],
        anchor=runs["key"].view(np.int64),
        start=runs["start"],
        count=runs["count"],
    )
    yield pa.record_batch({"doc_id": ids, "runs": run_lists})


def _group_spans_by_document(pieces: RecordChunks) -> Batches:
    yield group_spans_by_document(concat_records(pieces, SPAN_DTYPE))

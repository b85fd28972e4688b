"""Token counts that are updated incrementally after edits, without re-encoding whole documents.

Each document stores a segment tree over runs of its pre-tokens. The tree is two arrays in heap order, holding the
character and token counts under each node: node 1 is the root, and the second half are the leaves. An edit locates its
leaves by character count, re-encodes only those leaves, and propagates both sums up to the root. Each step is
vectorized over all the edits in a batch of documents.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.arrays import counts_to_offsets, concat_ranges
from caseflow.llm.corpus import passthrough_columns, deduplicate_by_key
from caseflow.llm.encoding import EncodedBatch, Encoder, broadcast_encoder
from caseflow.llm.segment_trees import SegmentTreeForest
from caseflow.llm.texts import Texts
from caseflow.operators.batches import Batches, map_batches

PRE_TOKENS_PER_LEAF = 16
EDITS_SCHEMA = "array<struct<start:bigint,length:bigint,replacement:string>>"
_TREE_COLUMNS = {
    "n_tokens": "bigint",
    "char_sums": "array<int>",
    "token_sums": "array<int>",
}
_SUM_COLUMNS = ("char_sums", "token_sums")


def count_tokens(
    docs: DataFrame, tokenizer_path: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Count the tokens in each document and build its segment tree.

    Returns ``doc_id``, ``text``, the columns in ``keep``, ``n_tokens``, and the tree as ``char_sums`` and
    ``token_sums``. Persist the result to apply edits later. Null text has zero tokens. IDs, other columns and empty
    tables follow the rules in :mod:`caseflow.llm`.
    """
    docs = deduplicate_by_key(
        docs, "doc_id", "text", *passthrough_columns(keep, "text", *_TREE_COLUMNS)
    )
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def build_trees(batches: Batches) -> Batches:
        for batch in batches:
            yield from map(_with_count_trees, encoder().encode_batch(batch))

    placeholder_columns = {
        name: F.lit(None).cast(data_type) for name, data_type in _TREE_COLUMNS.items()
    }
    return map_batches(docs, build_trees, docs.withColumns(placeholder_columns).schema)


def with_edits(counted: DataFrame, edits: DataFrame) -> DataFrame:
    """Join rows of ``doc_id``, ``start``, ``length`` and ``replacement`` as a deduplicated ``edits`` array."""
    edit = F.struct("start", "length", "replacement")
    edits_by_doc = edits.groupBy("doc_id").agg(
        F.collect_set(edit).cast(EDITS_SCHEMA).alias("edits")
    )
    return counted.drop("edits").join(edits_by_doc, "doc_id", "left")


def apply_edits(counted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply each row's ``edits`` to the output of :func:`count_tokens` or of this function.

    An edit replaces ``length`` characters from ``start``, both relative to the text before any of the edits. Ranges
    are clipped to the text and trimmed where they overlap edits that sort earlier. A null length is treated as 0, a
    null replacement as empty, and edits with a null start are ignored. Returns ``doc_id``, the updated ``text``,
    ``n_tokens`` and tree, ``n_tokens_before``, and ``n_chars_encoded``, the number of characters re-encoded.
    """
    docs = counted.select(
        "doc_id", "text", *_TREE_COLUMNS, F.col("edits").cast(EDITS_SCHEMA)
    )
    schema = (
        docs.drop("edits")
        .schema.add("n_tokens_before", "long")
        .add("n_chars_encoded", "long")
    )
    return map_batches(
        docs,
        partial(
            _apply_edits_to_batches,
            broadcast_encoder(docs.sparkSession, tokenizer_path),
        ),
        schema,
    )


class _Edits(NamedTuple):
    """Sorted, disjoint character ranges, each relative to the text of its ``row``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    replacement: pa.BinaryArray


class _Regions(NamedTuple):
    """Runs of leaves and their character ranges. Region i contains edits ``edit_bounds[i]:edit_bounds[i + 1]``."""

    row: np.ndarray
    first_leaf: np.ndarray
    last_leaf: np.ndarray
    start: np.ndarray
    end: np.ndarray
    edit_bounds: np.ndarray


def _with_count_trees(encoded: EncodedBatch) -> pa.RecordBatch:
    forest = SegmentTreeForest.over(
        _cumulative_counts(encoded), encoded.first_pre_tokens, PRE_TOKENS_PER_LEAF
    )
    return _with_forest_columns(encoded.rows, forest)


def _with_forest_columns(
    batch: pa.RecordBatch, forest: SegmentTreeForest
) -> pa.RecordBatch:
    batch = batch.append_column("n_tokens", pa.array(forest.totals[1]))
    for name, sums in zip(_SUM_COLUMNS, forest.sums, strict=True):
        batch = batch.append_column(name, pa.ListArray.from_arrays(forest.bounds, sums))
    return batch


def _cumulative_counts(encoded: EncodedBatch) -> np.ndarray:
    """Return the cumulative character and token counts before each pre-token."""
    chars_before = encoded.bytes_before - np.searchsorted(
        _find_continuation_bytes(encoded.texts), encoded.bytes_before
    )
    return np.stack([chars_before, encoded.ids_before])


def _find_continuation_bytes(texts: Texts) -> np.ndarray:
    return np.flatnonzero(texts.data & 0xC0 == 0x80)


def _apply_edits_to_batches(
    encoder: Callable[[], Encoder], batches: Batches
) -> Batches:
    for batch in batches:
        is_edited = pc.greater(pc.list_value_length(batch["edits"]).fill_null(0), 0)
        unchanged = batch.drop_columns("edits").filter(pc.invert(is_edited))
        yield _with_edit_metrics(
            unchanged, unchanged["n_tokens"], np.zeros(len(unchanged))
        )
        if len(unchanged) < len(batch):
            yield _apply_edits_to_rows(batch.filter(is_edited), encoder())


def _with_edit_metrics(
    batch: pa.RecordBatch, n_tokens_before: pa.Array, n_chars_encoded: np.ndarray
) -> pa.RecordBatch:
    batch = batch.append_column("n_tokens_before", n_tokens_before)
    return batch.append_column(
        "n_chars_encoded", pa.array(n_chars_encoded.astype(np.int64))
    )


def _apply_edits_to_rows(batch: pa.RecordBatch, encoder: Encoder) -> pa.RecordBatch:
    sums = np.stack([pc.list_flatten(batch[name]).to_numpy() for name in _SUM_COLUMNS])
    forest = SegmentTreeForest(
        sums, counts_to_offsets(pc.list_value_length(batch["char_sums"]).to_numpy())
    )
    edits = _clip_edits(batch["edits"], forest.totals[0])
    regions = _find_affected_regions(forest, edits)
    texts, region_texts = _splice_texts(Texts.of(batch["text"]), edits, regions)
    prefix_sums, bounds = _compute_pre_token_offsets(region_texts, encoder)
    forest = _redistribute_leaves(forest, regions, prefix_sums, bounds)
    result = pa.record_batch(
        {"doc_id": batch["doc_id"], "text": texts.to_arrow().cast(batch["text"].type)}
    )
    result = _with_forest_columns(result, forest).cast(
        batch.drop_columns("edits").schema
    )
    return _with_edit_metrics(
        result,
        batch["n_tokens"],
        np.bincount(regions.row, np.diff(prefix_sums[0, bounds]), len(batch)),
    )


def _clip_edits(lists: pa.ListArray, n_chars: np.ndarray) -> _Edits:
    start, length, replacement = pc.list_flatten(lists).flatten()
    columns = [
        pc.list_parent_indices(lists),
        start,
        length.fill_null(0),
        replacement.fill_null("").cast(pa.binary()),
    ]
    raw_edits = pa.record_batch(
        columns, ["row", "start", "length", "replacement"]
    ).drop_null()
    *numeric_columns, replacement = raw_edits.sort_by(
        [(name, "ascending") for name in raw_edits.column_names]
    ).columns
    row, start, length = (column.to_numpy() for column in numeric_columns)
    text_offset = counts_to_offsets(n_chars)[row]
    text_length = n_chars[row]
    clipped_start = np.clip(start, 0, text_length)
    # With offsets into the concatenated texts, one running maximum gives the furthest end of all preceding edits.
    end = np.maximum.accumulate(
        text_offset
        + clipped_start
        + np.clip(
            np.maximum(length, 0) + np.minimum(start, 0), 0, text_length - clipped_start
        )
    )
    return _Edits(
        row,
        np.maximum(clipped_start, np.append(0, end)[:-1] - text_offset),
        end - text_offset,
        replacement,
    )


def _find_affected_regions(forest: SegmentTreeForest, edits: _Edits) -> _Regions:
    """Find the leaves to re-encode. Edits are padded by one character per side so region boundaries stay valid."""
    first_leaf, start, _ = forest.leaves_at(edits.row, edits.start - 1)
    last_leaf, _, end = forest.leaves_at(edits.row, edits.end)
    tree_offset = forest.bounds[edits.row]
    bounds = np.append(
        np.flatnonzero(
            tree_offset + first_leaf > np.append(-1, tree_offset + last_leaf)[:-1]
        ),
        len(tree_offset),
    )
    first_edit = bounds[:-1]
    last_edit = bounds[1:] - 1
    return _Regions(
        edits.row[first_edit],
        first_leaf[first_edit],
        last_leaf[last_edit],
        start[first_edit],
        end[last_edit],
        bounds,
    )


def _splice_texts(
    texts: Texts, edits: _Edits, regions: _Regions
) -> tuple[Texts, pa.BinaryArray]:
    """Return the edited texts and the updated text of each region."""
    continuation_idx = _find_continuation_bytes(texts)
    char_offsets = texts.offsets - np.searchsorted(continuation_idx, texts.offsets)
    chars_before_continuation = continuation_idx - np.arange(len(continuation_idx))

    def to_byte_ranges(spans: _Edits | _Regions) -> np.ndarray:
        char_ranges = char_offsets[spans.row, None] + np.column_stack(
            [spans.start, spans.end]
        )
        return char_ranges + np.searchsorted(
            chars_before_continuation, char_ranges, "right"
        )

    def split_at_spans(
        data: np.ndarray, spans: np.ndarray
    ) -> tuple[pa.BinaryArray, pa.BooleanArray]:
        slices = Texts(
            data, np.concatenate([[0], spans.ravel(), [len(data)]])
        ).to_arrow()
        return slices, pa.array(np.arange(len(slices)) % 2 == 1)

    edit_ranges = to_byte_ranges(edits)
    data = Texts.of(
        pc.replace_with_mask(
            *split_at_spans(texts.data, edit_ranges), edits.replacement
        )
    ).data
    byte_shifts = counts_to_offsets(
        pc.binary_length(edits.replacement).to_numpy()
        - (edit_ranges[:, 1] - edit_ranges[:, 0])
    )
    offsets = (
        texts.offsets
        + byte_shifts[np.searchsorted(edits.row, np.arange(len(texts.offsets)))]
    )
    region_ranges = (
        to_byte_ranges(regions)
        + byte_shifts[
            np.column_stack([regions.edit_bounds[:-1], regions.edit_bounds[1:]])
        ]
    )
    return Texts(data, offsets), pc.filter(*split_at_spans(data, region_ranges))


def _compute_pre_token_offsets(
    texts: pa.BinaryArray, encoder: Encoder
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character and token offsets of each pre-token, and the index of each text's first pre-token."""
    sizes = [np.empty((2, 0), np.int64)]
    counts = [np.empty(0, np.int64)]
    for encoded in encoder.encode_batch(pa.record_batch({"text": texts})):
        sizes.append(np.diff(_cumulative_counts(encoded)))
        counts.append(np.diff(encoded.first_pre_tokens))
    return np.stack(
        [counts_to_offsets(lengths) for lengths in np.hstack(sizes)]
    ), counts_to_offsets(np.concatenate(counts))


def _redistribute_leaves(
    forest: SegmentTreeForest,
    regions: _Regions,
    prefix_sums: np.ndarray,
    bounds: np.ndarray,
) -> SegmentTreeForest:
    """Spread each region's pre-tokens evenly over its leaves. Overflow past twice the target size gets new leaves."""
    n_pre_tokens = np.diff(bounds)
    n_leaves = regions.last_leaf - regions.first_leaf + 1
    leaf_size = np.clip(-(-n_pre_tokens // n_leaves), 1, 2 * PRE_TOKENS_PER_LEAF)
    n_runs = np.maximum(-(-n_pre_tokens // leaf_size), n_leaves)
    region = np.repeat(np.arange(len(n_runs)), n_runs)
    run = concat_ranges(0, n_runs)
    start, end = (
        np.minimum(
            bounds[region] + (run + step) * leaf_size[region], bounds[region + 1]
        )
        for step in (0, 1)
    )
    sums = prefix_sums[:, end] - prefix_sums[:, start]
    tree = regions.row[region]
    has_leaf = run < n_leaves[region]
    forest.set_leaves(
        tree[has_leaf], (regions.first_leaf[region] + run)[has_leaf], sums[:, has_leaf]
    )
    return forest.with_leaves(
        tree[~has_leaf], regions.last_leaf[region[~has_leaf]], sums[:, ~has_leaf]
    )

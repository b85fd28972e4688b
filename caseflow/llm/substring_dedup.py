"""Remove every passage that occurs more than once, using prefix doubling.

Short word windows are keyed by a hash, and only those with a duplicate key are retained. A window of twice the length
is built only where both halves are duplicates, and is keyed by combining their hashes (Karp, Miller and Rosenberg,
1972). Only the first level reads the text; each later level shuffles just the duplicates from the previous one.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.arrays import mix64, records, run_start_mask
from caseflow.llm.buckets import (
    BLOCK_SCHEMA,
    KEYED_RECORD_FIELDS,
    RecordChunks,
    choose_bucket_count,
    concat_records,
    count_records,
    sort_partitions_by_id,
    map_buckets,
    pack_keyed_records,
    find_duplicates_by_document,
)
from caseflow.llm.corpus import deduplicate_and_size_documents
from caseflow.llm.spans import (
    DOCUMENT_SPANS_SCHEMA,
    SPAN_DTYPE,
    SPAN_LIST_TYPE,
    coverage_mask,
    flatten_spans,
    group_spans_by_document,
    with_spans,
)
from caseflow.llm.texts import Texts, chunks
from caseflow.operators.batches import Batches, map_batches
from caseflow.sources.workspace import keeping_only_result, materialize

_WINDOW = np.dtype([*KEYED_RECORD_FIELDS, ("start", "i4")])
_BYTES_PER_WORD = 6


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shortest: int = 8
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    All occurrences are removed, including the first. Returns ``doc_id``, the remaining ``text``, ``n_words``,
    ``n_removed``, and the removed ``spans`` as half-open ranges of word indices. Each word is removed together with its
    trailing whitespace; the rest of the text is unchanged. Nothing is removed from a null text or one shorter than
    ``window`` words. IDs, other columns and empty tables follow the rules in :mod:`caseflow.llm`.
    """
    docs, n_bytes = deduplicate_and_size_documents(docs)
    docs_with_spans = with_spans(
        docs, _find_duplicate_spans(docs, n_bytes, window_lengths(window, shortest))
    )
    schema = f"doc_id bigint, text binary, n_words bigint, n_removed bigint, spans {SPAN_LIST_TYPE}"
    return map_batches(docs_with_spans, _remove_word_spans, schema).withColumn(
        "text", F.col("text").cast("string")
    )


def window_lengths(window: int, shortest: int) -> list[int]:
    """Return each level's window length, from at least ``shortest`` up to ``window``. Odd-length halves overlap."""
    if window < 1 or shortest < 2:
        raise ValueError("window must be positive and shortest at least 2")
    half = (window + 1) // 2
    return [*window_lengths(half, shortest), window] if half >= shortest else [window]


@keeping_only_result
def _find_duplicate_spans(
    docs: DataFrame, n_bytes: int, lengths: Sequence[int]
) -> DataFrame:
    n_buckets = choose_bucket_count(docs, n_bytes // _BYTES_PER_WORD)
    candidates = map_batches(
        sort_partitions_by_id(docs),
        partial(_hash_initial_windows, lengths[0], n_buckets),
        BLOCK_SCHEMA,
    )
    duplicates = find_duplicates_by_document(candidates, _WINDOW, n_buckets)
    for prev_length, next_length in pairwise(lengths):
        duplicates = materialize(duplicates)
        if not (n_duplicates := count_records(duplicates)):
            break
        n_buckets = choose_bucket_count(docs, n_duplicates)
        candidates = map_buckets(
            duplicates,
            _WINDOW,
            partial(_double_windows, next_length - prev_length, n_buckets),
            BLOCK_SCHEMA,
        )
        duplicates = find_duplicates_by_document(candidates, _WINDOW, n_buckets)
    return map_buckets(
        duplicates,
        _WINDOW,
        partial(_windows_to_spans, lengths[-1]),
        DOCUMENT_SPANS_SCHEMA,
    )


def _hash_initial_windows(length: int, n_buckets: int, batches: Batches) -> Batches:
    for chunk in chunks(batches):
        words = Texts.of(chunk["text"]).words()
        starts, hashes = words.ngrams(length)
        doc_idx = words.owners[starts]
        doc_ids = chunk["doc_id"].to_numpy()
        windows = records(
            _WINDOW,
            key=hashes,
            doc=doc_ids[doc_idx],
            start=starts - words.offsets[doc_idx],
        )
        yield pack_keyed_records(windows, n_buckets)


def _double_windows(shift: int, n_buckets: int, pieces: RecordChunks) -> Batches:
    """Combine each duplicate window with the duplicate window that starts ``shift`` words later."""
    windows = concat_records(pieces, _WINDOW)
    windows = windows.take(np.lexsort((windows["start"], windows["doc"])))
    position = (np.cumsum(run_start_mask(windows["doc"])) << 32) + windows["start"]
    match_idx = np.minimum(
        np.searchsorted(position, position + shift), len(position) - 1
    )
    has_match = position[match_idx] == position + shift
    left = windows.compress(has_match)
    right = windows.take(match_idx[has_match])
    doubled = records(
        _WINDOW,
        key=mix64(mix64(left["key"]) + right["key"]),
        doc=left["doc"],
        start=left["start"],
    )
    yield pack_keyed_records(doubled, n_buckets)


def _windows_to_spans(length: int, pieces: RecordChunks) -> Batches:
    windows = concat_records(pieces, _WINDOW)
    yield group_spans_by_document(
        records(
            SPAN_DTYPE,
            doc=windows["doc"],
            start=windows["start"],
            end=windows["start"] + length,
        )
    )


def _remove_word_spans(batches: Batches) -> Batches:
    for chunk in chunks(batches):
        texts = Texts.of(chunk["text"])
        words = texts.words()
        row, start, end = flatten_spans(chunk["spans"])
        word_starts = np.append(words.starts, len(texts.data))
        end_byte = np.minimum(
            word_starts[words.offsets[row] + end], texts.offsets[row + 1]
        )
        remove_mask = coverage_mask(
            len(texts.data), word_starts[words.offsets[row] + start], end_byte
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": texts.without(remove_mask).to_arrow(),
                "n_words": words.counts,
                "n_removed": np.bincount(row, end - start, len(chunk)).astype(np.int64),
                "spans": chunk["spans"],
            }
        )

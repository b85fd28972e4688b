"""Per-document sets of word shingles, filtered to the shingles that also occur in another document."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caseflow.llm.arrays import (
    first_occurrence_indices,
    mix64,
    counts_to_offsets,
    records,
    run_start_mask,
)
from caseflow.llm.buckets import (
    BLOCK_SCHEMA,
    KEYED_RECORD_FIELDS,
    RecordChunks,
    choose_bucket_count,
    concat_records,
    sort_partitions_by_id,
    map_buckets,
    pack_keyed_records,
    find_duplicates_by_document,
)
from caseflow.llm.corpus import deduplicate_and_size_documents
from caseflow.llm.texts import Texts, Words, chunks
from caseflow.operators.batches import Batches, map_batches

PARITY_WORDS = 16

# A record is either one shingle of a document or the document's header. Only headers have a non-negative ``size``.
_SHINGLE_DTYPE = np.dtype([*KEYED_RECORD_FIELDS, ("size", "i4")])
_BYTES_PER_WORD = 6


def find_shared_shingles(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Return each document's shingle set ``size``, its sorted ``shared`` hashes, and their ``parity`` bitmap.

    A document that shares less than ``percent`` of its shingles with all other documents combined cannot reach that
    similarity with any one of them, so both of its arrays are empty.
    """
    docs, n_bytes = deduplicate_and_size_documents(docs)
    n_buckets = choose_bucket_count(docs, n_bytes // _BYTES_PER_WORD)
    shingle_blocks = map_batches(
        sort_partitions_by_id(docs), partial(_emit_shingles, n, n_buckets), BLOCK_SCHEMA
    )
    shared = find_duplicates_by_document(shingle_blocks, _SHINGLE_DTYPE, n_buckets)
    schema = "doc_id bigint, size bigint, shared array<bigint>, parity array<bigint>"
    return map_buckets(
        shared, _SHINGLE_DTYPE, partial(_collect_shingle_sets, percent), schema
    )


def _hash_shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of each distinct shingle. A text of fewer than ``n`` words is one shingle."""
    starts, hashes = words.ngrams(n)
    short_doc_words = np.flatnonzero((words.counts < n)[words.owners])
    position = short_doc_words - words.offsets[words.owners[short_doc_words]]
    short_doc_hashes = np.add.reduceat(
        mix64(words.hashes[short_doc_words] + mix64(position)),
        np.flatnonzero(position == 0),
    )
    doc_idx = words.owners[np.append(starts, short_doc_words[position == 0])]
    hashes = np.append(hashes, short_doc_hashes)
    distinct_idx = first_occurrence_indices(hashes + mix64(doc_idx))
    return doc_idx[distinct_idx], hashes[distinct_idx]


def _emit_shingles(n: int, n_buckets: int, batches: Batches) -> Batches:
    for chunk in chunks(batches):
        ids = chunk["doc_id"].to_numpy()
        doc_idx, hashes = _hash_shingles(Texts.of(chunk["text"]).lowered().words(), n)
        headers = records(
            _SHINGLE_DTYPE,
            key=mix64(ids),
            doc=ids,
            repeated=True,
            size=np.bincount(doc_idx, minlength=len(ids)),
        )
        shingles = records(_SHINGLE_DTYPE, key=hashes, doc=ids[doc_idx], size=-1)
        yield pack_keyed_records(
            concat_records([headers, shingles], _SHINGLE_DTYPE), n_buckets
        )


def _collect_shingle_sets(percent: int, pieces: RecordChunks) -> Batches:
    rows = concat_records(pieces, _SHINGLE_DTYPE)
    rows = rows.take(np.argsort(rows["key"]))
    rows = rows.take(np.argsort(rows["doc"], kind="stable"))
    is_header = rows["size"] >= 0
    ids = rows["doc"][is_header]
    sizes = rows["size"][is_header].astype(np.int64)
    doc_idx = (np.cumsum(run_start_mask(rows["doc"])) - 1)[~is_header]
    hashes = rows["key"][~is_header].view(np.int64)
    shared_counts = np.bincount(doc_idx, minlength=len(ids))
    is_candidate = (sizes > 0) & (100 * shared_counts >= percent * sizes)
    hashes = hashes[is_candidate[doc_idx]]
    doc_idx = (np.cumsum(is_candidate) - 1)[doc_idx[is_candidate[doc_idx]]]
    parity = np.zeros(is_candidate.sum() * PARITY_WORDS, np.int64)
    np.bitwise_xor.at(
        parity,
        doc_idx * PARITY_WORDS + (hashes >> 6) % PARITY_WORDS,
        1 << (hashes & 63),
    )
    yield pa.record_batch(
        {
            "doc_id": ids,
            "size": sizes,
            "shared": pa.ListArray.from_arrays(
                counts_to_offsets(shared_counts * is_candidate), hashes
            ),
            "parity": pa.ListArray.from_arrays(
                counts_to_offsets(is_candidate * PARITY_WORDS), parity
            ),
        }
    )

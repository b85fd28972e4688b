"""Utilities for spans: half-open ranges of words or bytes to remove from a document."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.arrays import collect_lists_by_key, records, run_start_mask

SPAN_DTYPE = np.dtype([("doc", "i8"), ("start", "i4"), ("end", "i4")])
SPAN_LIST_TYPE = "array<struct<start:int,end:int>>"
DOCUMENT_SPANS_SCHEMA = f"doc_id bigint, spans {SPAN_LIST_TYPE}"


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document, and return them sorted."""
    spans = spans.take(np.lexsort((spans["start"], spans["doc"])))
    doc_offset = np.cumsum(run_start_mask(spans["doc"])) << 32
    running_max_end = np.maximum.accumulate(doc_offset + spans["end"])
    run_starts = np.flatnonzero(
        doc_offset + spans["start"] > np.append(0, running_max_end)[:-1]
    )
    ends = np.maximum.reduceat(spans["end"], run_starts)
    return records(
        SPAN_DTYPE,
        doc=spans["doc"][run_starts],
        start=spans["start"][run_starts],
        end=ends,
    )


def group_spans_by_document(spans: np.ndarray) -> pa.RecordBatch:
    """Return one row per document with its list of merged spans."""
    spans = merge_spans(spans)
    doc_ids, span_lists = collect_lists_by_key(
        spans["doc"], start=spans["start"], end=spans["end"]
    )
    return pa.record_batch({"doc_id": doc_ids, "spans": span_lists})


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join ``spans`` to the documents, defaulting to an empty array. A hash join avoids sorting the texts."""
    joined = docs.join(spans.hint("shuffle_hash"), "doc_id", "left")
    return joined.withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPAN_LIST_TYPE))
    )


def flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span in a list column."""
    flat = spans.flatten()
    counts = pc.list_value_length(spans).to_numpy()
    return (
        np.repeat(np.arange(len(spans)), counts),
        flat.field("start").to_numpy(),
        flat.field("end").to_numpy(),
    )


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the given ranges, which must be sorted and disjoint."""
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))

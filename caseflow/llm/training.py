"""Sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.joins import balanced_join
from caseflow.sources.workspace import materialize

_BYTES_PER_LABEL = 32


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, column: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` labelled documents, sampled by ID hash.

    Labels other than 0 and 1 are ignored, and documents with conflicting labels are dropped. Duplicate IDs are
    deduplicated by keeping the lexicographically smallest text.
    """
    valid_labels = labels.select("doc_id", F.col(column).alias("label")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where("label IN (0, 1)")
    )
    sampled_labels = materialize(
        consistent_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labelled = balanced_join(
        texts,
        sampled_labels,
        ["doc_id"],
        "inner",
        ["doc_id"],
        facts_bytes=_BYTES_PER_LABEL * max_rows,
    )
    return labelled.groupBy("doc_id").agg(
        F.min("text").alias("text"), F.min("label").cast("int").alias("label")
    )

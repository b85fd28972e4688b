"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes the session, the previous stage's output and the data directory. All but the last return the
``documents`` schema. See :mod:`caseflow.llm` for how nulls, duplicate ids, extra columns and empty tables are
handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.corpus import deduplicate_by_key, read_corpus_table
from caseflow.llm.jaccard_join import jaccard_groups
from caseflow.llm.packing import pack_documents
from caseflow.llm.quality import train_quality_model
from caseflow.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_LENGTH,
    build_production_mixture,
    resolve_tokenizer_path,
)
from caseflow.llm.suffix_dedup import remove_later_copies
from caseflow.sources.workspace import keeping_only_result

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_QUALITY = 0.5


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents scoring below ``MIN_QUALITY``, using a model trained on the labelled documents in ``data_dir``.

    Nothing is dropped if there are no usable labels.
    """
    model = train_quality_model(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    return (
        model.score(docs, keep=COLUMNS[1:])
        .where(F.col("score") >= MIN_QUALITY)
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id per cluster (Jaccard similarity >= 80% on 5-word shingles). Texts with no words are all kept."""
    representatives = jaccard_groups(docs, n=5, percent=80).where(
        "doc_id = component_id"
    )
    return deduplicate_by_key(docs, *COLUMNS).join(
        representatives, "doc_id", "left_semi"
    )


def cut_later_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and drop documents that become empty.

    Documents with nothing removed, including those with null or empty text, pass through unchanged.
    """
    docs = docs.select(*COLUMNS, F.col("text").isNotNull().alias("has_text"))
    deduplicated = remove_later_copies(
        docs, length=100, whole_characters=True, keep=(*COLUMNS[2:], "has_text")
    )
    text = F.when(F.col("has_text"), F.col("kept").cast("string"))
    n_chars = F.when(F.col("n_removed") > 0, F.length(text)).otherwise(F.col("n_chars"))
    remaining = deduplicated.where("n_removed = 0 OR n_removed < n_bytes")
    return remaining.withColumns({"text": text, "n_chars": n_chars}).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents according to the production mixture, returning one row per sample in shuffled shards.

    An upsampled document keeps the same id in every row. Documents with no words are never sampled.
    """
    return (
        build_production_mixture(docs)
        .documents(docs, keep=("lang", "n_chars"))
        .select(*COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split all rows, including duplicates, into segments of packed sequences that each preserve source proportions."""
    return pack_documents(
        docs, resolve_tokenizer_path(), END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_later_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the checkpoint directory."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = keeping_only_result(stage)(spark, docs, data_dir)
    return docs

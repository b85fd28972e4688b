"""Schemas and readers for the corpus tables, and deduplication by id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row of ``key`` and ``columns`` per non-null key, keeping the smallest by ``columns`` (nulls first).

    The duplicate check shuffles only the keys. The other columns are shuffled only if a duplicate exists.
    """
    return _deduplicate_and_measure(df, key, columns, F.lit(0))[0]


def passthrough_columns(keep: Sequence[str], *reserved: str) -> list[str]:
    """Return the distinct columns to pass through an operator, excluding ``doc_id`` and its ``reserved`` columns."""
    return [
        name
        for name in dict.fromkeys(keep)
        if name.lower() not in ("doc_id", *reserved)
    ]


def deduplicate_and_size_documents(
    docs: DataFrame, *columns: str
) -> tuple[DataFrame, int]:
    """Deduplicate documents as in :func:`deduplicate_by_key` and estimate their size.

    Returns the ``doc_id``, ``text`` and ``columns``, and the approximate size of the ids and texts in bytes.
    """
    return _deduplicate_and_measure(
        docs,
        "doc_id",
        ("text", *columns),
        8 + F.coalesce(F.octet_length("text"), F.lit(0)),
    )


def _deduplicate_and_measure(
    df: DataFrame, key: str, columns: tuple[str, ...], row_size: Column
) -> tuple[DataFrame, int]:
    df = df.select(F.col(key).cast("bigint").alias(key), *columns).where(
        F.col(key).isNotNull()
    )
    key_stats = df.groupBy(key).agg(
        F.count("*").alias("n_rows"), F.max(row_size).alias("size")
    )
    n_duplicate_keys, total_size = key_stats.agg(
        F.count_if(F.col("n_rows") > 1), F.sum("size")
    ).first()
    if n_duplicate_keys:
        df = (
            df.groupBy(key)
            .agg(F.min(F.struct(*columns)).alias("least"))
            .select(key, "least.*")
        )
    return df, total_size or 0

"""Predefined jobs, each applying one operator with production settings to a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.corpus import read_corpus_table
from caseflow.llm.embedding_dedup import embedding_groups
from caseflow.llm.jaccard_join import jaccard_groups
from caseflow.llm.language_model import train_language_model
from caseflow.llm.mixing import Mixture, mix_sources, cyclic_weights
from caseflow.llm.neighbours import nearest_neighbours
from caseflow.llm.packing import pack_documents
from caseflow.llm.periodic_runs import collapse_periodic_runs
from caseflow.llm.quality import train_quality_model
from caseflow.llm.spelling import extract_words, spelling_variants
from caseflow.llm.substring_dedup import remove_repeated_passages
from caseflow.llm.suffix_dedup import remove_later_copies
from caseflow.llm.toxicity import train_toxicity_model

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LENGTH = 2048
DECISION_THRESHOLD = 0.7
MIN_VARIANT_LENGTH = 6


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def build_production_mixture(docs: DataFrame) -> Mixture:
    """Mix sources with a budget of 1.5x the word count, cyclic weights 3, 1, 2, and at most two epochs per source."""
    return mix_sources(docs, cyclic_weights([3, 1, 2]), budget=1.5, max_epochs=2)


def find_production_variants(occurrences: DataFrame) -> DataFrame:
    """Match words with 6+ letters and 5+ occurrences to a similar spelling that is at least 5x as frequent."""
    return spelling_variants(
        occurrences, min_length=MIN_VARIANT_LENGTH, min_count=5, ratio=5
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Summarize each document's periodic runs of at least six words and four repeats.

    Returns the run count, the longest run, and SHA-256 digests of the runs and the collapsed text.
    """
    collapsed = collapse_periodic_runs(docs, min_length=6, min_repeats=4)
    longest_run = F.get(
        "runs",
        F.array_position("runs.length", F.array_max("runs.length")).cast("int") - 1,
    )
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string("%s,%s,%s\n", run.start, run.length, run.period),
    )
    return collapsed.withColumn("run", longest_run).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "run.*",
        F.expr("1000 * run.length div run.period").alias("exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        _words_digest().alias("collapsed_sha256"),
        "n_words",
        "n_dropped",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity threshold of 85% on four-word shingles."""
    return jaccard_groups(
        read_corpus_table(spark, data_dir, "documents"), n=4, percent=85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages; return each document's removed word count and a digest of the rest."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _words_digest().alias("kept_sha256")
    )


def later_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings; return each document's removed byte count and a digest of the rest."""
    cleaned = remove_later_copies(
        read_corpus_table(spark, data_dir, "documents"), length=100
    )
    n_spans = F.size("spans").cast("bigint").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(3) == 1
    return _with_predictions(
        train_toxicity_model(docs, labels.where(~held_out)).score(docs), held_out
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one quarter of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(4) == 2
    return _with_predictions(
        train_quality_model(docs, labels.where(~held_out)).score(docs), held_out
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences; return each piece's position and a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, resolve_tokenizer_path(tokenizer_dir), END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "copy",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mixture samples from each document, with its source's size and target."""
    sampled = build_production_mixture(
        read_corpus_table(spark, data_dir, "documents")
    ).taken_words()
    return sampled.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "shards",
        "positions",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and duplicate group, linking same-label vectors with cosine similarity >= 0.93."""
    return embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product, among all vectors, of each one whose id is a multiple of 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def misspelt_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus vocabulary, mapping each spelling variant to its much more frequent form."""
    return find_production_variants(
        extract_words(
            read_corpus_table(spark, data_dir, "documents"), MIN_VARIANT_LENGTH
        )
    )


def looping_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of each document's periodic runs and a digest of its text with the repeats removed."""
    return summarize_periodic_runs(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability and perplexity, holding out one seventh of the corpus from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(7) == 2
    model = train_language_model(docs.where(~held_out))
    count_cols = (
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        *count_cols,
        "base_score",
        "score",
        "perplexity"
    )


def _words_digest() -> Column:
    """Return the SHA-256 of the words in ``text``, joined by single spaces."""
    return F.sha2(
        F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")), 256
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _with_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )

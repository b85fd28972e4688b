"""Inverted index for the map's search panel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.labels import MINOR_WORDS
from caseflow.functions.text import canonical_key
from caseflow.settings import CASE

# Searchable card fields and their relevance weights. Task names are excluded because they can contain personal names.
FIELD_WEIGHTS = {
    CASE: 10,
    "municipio": 4,
    "clase": 4,
    "estado": 2,
    "grupo": 1,
    "unidad": 1,
}


def extract_search_terms(text: Column) -> Column:
    """Tokenize text into distinct case-folded terms, removing accents, punctuation and stop words."""
    return F.array_except(F.split(canonical_key(text), " "), F.lit(["", *MINOR_WORDS]))


def build_search_index(cards: DataFrame) -> DataFrame:
    """Build an index with one row per term, case and card field, plus the field weight and an ``is_located`` flag.

    Postings are stored as separate rows, so a high-frequency term is distributed like any other.
    """
    fields = (
        F.struct(
            F.lit(name).alias("field"),
            F.lit(weight).alias("weight"),
            F.col(name).cast("string").alias("text"),
        )
        for name, weight in FIELD_WEIGHTS.items()
    )
    return cards.select(
        CASE, F.isnotnull("lat").alias("is_located"), F.inline(F.array(*fields))
    ).select(
        F.explode(extract_search_terms(F.col("text"))).alias("term"),
        CASE,
        "field",
        "weight",
        "is_located",
    )


def search_cases(index: DataFrame, query: str) -> DataFrame:
    """Return the cases that match every query term by prefix, with a ``score``. Exact matches score double.

    Prefix filters are pushed down to the scan, so only the matching ranges of an index sorted by ``term`` are read.
    """
    query_terms = (
        index.sparkSession.range(1)
        .select(extract_search_terms(F.lit(query)))
        .first()[0]
    )
    term = F.col("term")
    is_match, score = F.lit(False), F.lit(0)
    for prefix in query_terms:
        is_match |= term.startswith(prefix)
        score += F.max(
            F.when(term == prefix, 2 * F.col("weight")).when(
                term.startswith(prefix), F.col("weight")
            )
        )
    return (
        index.where(is_match)
        .groupBy(CASE, "is_located")
        .agg(score.alias("score"))
        .where(F.isnotnull("score"))
    )

"""Detection of person names in free text, which remain after the PII columns are dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.text import canonical_key
from caseflow.operators.joins import balanced_join
from caseflow.operators.sizing import materialize_for_join


def find_rows_with_person_names(
    df: DataFrame, text_col: str, people: DataFrame
) -> DataFrame:
    """Return the rows whose ``text_col`` contains a multi-word name from the single-column DataFrame ``people``.

    Each distinct text is split into n-grams matching the word counts of the names, and the n-grams are joined to the
    names. The cost therefore scales with the number of words in the texts, not with texts times names. The result
    has the match count in ``n_names`` and omits the text column.
    """
    names = (
        people.toDF("name")
        .distinct()
        .select(canonical_key("name").alias("run"))
        .distinct()
    )
    word_counts = names.select(F.size(F.split("run", " "))).distinct().collect()
    ngram_lengths = F.lit([count for (count,) in word_counts if count >= 2]).cast(
        "array<int>"
    )

    ngrams = (
        df.select(text_col)
        .distinct()
        .select(
            _fingerprint(text_col), F.split(canonical_key(text_col), " ").alias("words")
        )
        .withColumn("length", F.explode(ngram_lengths))
        .select(
            "_fingerprint",
            F.explode(_distinct_ngrams(F.col("words"), F.col("length"))).alias("run"),
        )
    )
    match_counts = (
        balanced_join(ngrams, names, ["run"], "left_semi", row_id=["_fingerprint"])
        .groupBy("_fingerprint")
        .agg(F.count("*").cast("int").alias("n_names"))
    )
    rows = df.select(*df.drop(text_col).columns, _fingerprint(text_col))
    return balanced_join(
        rows, materialize_for_join(match_counts), ["_fingerprint"], "inner"
    ).drop("_fingerprint")


def _fingerprint(text_col: str) -> Column:
    """Hash the text with SHA-256, so that a fixed-size digest is shuffled instead of the full text."""
    return F.unhex(F.sha2(text_col, 256)).alias("_fingerprint")


def _distinct_ngrams(words: Column, length: Column) -> Column:
    def build_ngram(start: Column) -> Column:
        # ``slice`` would copy the whole text for every n-gram.
        return F.array_join(
            F.transform(
                F.sequence(start, start + length - 1), lambda index: words[index]
            ),
            " ",
        )

    start_indices = F.when(
        F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)
    )
    return F.array_distinct(F.transform(start_indices, build_ngram))

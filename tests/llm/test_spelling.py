"""Tests for spelling variant detection against brute-force edit enumeration, using synthetic vocabularies."""

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.spelling import _assign_blocks, extract_words, spelling_variants
from tests.llm.corpora import documents, with_duplicate_and_null_ids
from tests.support import make_df, collect_sorted


def reference_spelling_variants(
    counts: Counter, min_length: int = 6, min_count: int = 5, ratio: float = 5
) -> list[tuple]:
    freq = {
        word: count
        for word, count in counts.items()
        if len(word) >= min_length and count >= min_count
    }
    alphabet = set("".join(freq))
    neighbours = {word: set() for word in freq}
    for word in freq:
        edits = {
            word[:i] + letter + word[i + 1 :]
            for i in range(len(word))
            for letter in ("", *alphabet)
        }
        for other in (freq.keys() & edits) - {word}:
            neighbours[word].add(other)
            neighbours[other].add(word)
    best_match = {
        word: min(neighbours[word], key=lambda other: (-freq[other], other))
        for word in freq
        if neighbours[word]
    }
    corrections = {
        word: other
        for word, other in best_match.items()
        if freq[other] >= ratio * freq[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            word,
            corrections.get(word),
            find_root(word),
            freq[word],
            len(neighbours[word]),
            freq.get(corrections.get(word)),
        )
        for word in freq
    )


def make_occurrences_df(counts: Counter) -> DataFrame:
    counts_df = make_df("word string, n int", [*counts.items(), (None, 9)])
    colliding_cols = (
        F.lit("x").alias(name) for name in ("n", "block", "size", "form", "root")
    )
    return counts_df.select(
        F.explode(F.array_repeat("word", "n")).alias("word"), *colliding_cols
    )


@pytest.mark.parametrize("block_words", [2_048, 12])
def test_dense_vocabulary_matches_brute_force_regardless_of_block_size(
    spark, configure, block_words
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "150")
    rng = random.Random(5)
    words = ["".join(rng.choices("aÿ😀", k=rng.randint(0, 8))) for _ in range(4_000)]
    counts = Counter(
        {word: rng.choice([1, 2, 2, 2, 3, 4, 8, 16, 40]) for word in words}
    )
    variants_df = spelling_variants(
        make_occurrences_df(counts),
        min_length=0,
        min_count=2,
        ratio=2,
        block_words=block_words,
    )
    assert collect_sorted(variants_df) == reference_spelling_variants(counts, 0, 2, 2)


def test_resolves_variant_chains_breaks_ties_and_applies_thresholds(spark):
    chain = {
        "receiv": 5,
        "receive": 25,
        "receives": 125,
        "deceives": 625,
        "deceiver": 3_125,
    }
    tie = {"marten": 5, "martin": 30, "garten": 30}
    non_variants = {"bottle": 6, "bottles": 29, "bottled": 4, "botle": 90, "obttle": 99}
    assert collect_sorted(
        spelling_variants(make_occurrences_df(Counter(chain | tie | non_variants)))
    ) == [
        ("bottle", None, "bottle", 6, 1, None),
        ("bottles", None, "bottles", 29, 1, None),
        ("deceiver", None, "deceiver", 3_125, 1, None),
        ("deceives", "deceiver", "deceiver", 625, 2, 3_125),
        ("garten", None, "garten", 30, 1, None),
        ("marten", "garten", "garten", 5, 2, 30),
        ("martin", None, "martin", 30, 1, None),
        ("obttle", None, "obttle", 99, 0, None),
        ("receiv", "receive", "deceiver", 5, 1, 25),
        ("receive", "receives", "deceiver", 25, 2, 125),
        ("receives", "deceives", "deceiver", 125, 2, 625),
    ]


def test_long_words_are_compared_without_truncation(spark):
    word = "ab" * 5_000
    counts = Counter(
        {
            word: 25,
            word[:-1]: 5,
            "x" + word[1:]: 5,
            word[:7_001] + "c" + word[7_001:]: 5,
            word + "yz": 5,
        }
    )
    actual = collect_sorted(
        spelling_variants(make_occurrences_df(counts)).select(
            F.length("word"), F.length("form"), "n_near"
        )
    )
    assert actual == [
        (9_999, 10_000, 1),
        (10_000, None, 3),
        (10_000, 10_000, 1),
        (10_001, 10_000, 1),
        (10_002, None, 0),
    ]


def test_long_common_prefix_does_not_create_oversized_blocks(spark):
    vocabulary_df = spark.range(10_000, 30_000).selectExpr(
        "'international' || id AS word", "5L AS n"
    )
    assert (
        _assign_blocks(vocabulary_df, 500)
        .groupBy("block")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 500
    )


def test_extract_words_lowercases_only_ascii_letters(spark):
    texts = {7: "ÉCOLE d'Été, año2000×3 Straße łódź", 14: None, 21: ""}
    words = collect_sorted(
        extract_words(with_duplicate_and_null_ids(documents(texts)), min_length=2),
        "word",
    )
    assert [word for (word,) in words] == ["año", "straße", "École", "Été", "ód"]


def test_handles_empty_input_and_rejects_ratio_that_allows_cycles(spark):
    assert spelling_variants(extract_words(documents({}))).collect() == []
    with pytest.raises(ValueError, match="ratio"):
        spelling_variants(make_occurrences_df(Counter()), ratio=1)

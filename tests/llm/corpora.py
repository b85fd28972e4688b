"""Small synthetic corpora covering common edge cases."""

import random

from pyspark.sql import DataFrame

from tests.support import make_df

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "count spans size score bucket digest row shard before queue fold label kept n_tokens features".split()
_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
_SYLLABLES = "an be ci do é fu ga ñi or th ü wa 語".split()


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate random words, some non-ASCII, separated by mixed whitespace."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice("       \n\t") for word in words).strip()


def mutate_text(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word replacements or deletions to the text."""
    words = text.split()
    for _ in range(n_edits):
        words[(i := rng.randrange(len(words))) : i + 1] = rng.choice(
            [[], ["the"], [random_text(rng, 1) + "x"]]
        )
    return " ".join(words)


def make_edge_case_texts() -> dict[int, str | None]:
    """Generate duplicate, near-duplicate, overlapping, periodic, blank, null and very long texts with sparse ids."""
    rng = random.Random(1)
    passage = random_text(rng, 60)
    original = random_text(rng, 150)
    chain = [random_text(rng, 200)]
    for _ in range(12):
        chain.append(mutate_text(rng, chain[-1], 3))
    texts = [
        *(random_text(rng, rng.randint(1, 120)) for _ in range(30)),
        *(
            f"{random_text(rng, rng.randint(0, 30))} {passage} {random_text(rng, rng.randint(0, 9))}"
            for _ in range(40)
        ),
        *(mutate_text(rng, original, rng.randint(0, 5)) for _ in range(70)),
        *chain,
        *[original] * 3,
        original.upper(),
        *[
            None,
            None,
            "",
            "",
            " \n\t ",
            "one",
            "ONE",
            "two words",
            "two  words ",
            "words two",
            "a b c\x00d",
        ],
        *["a" * 700, "la " * 90, "é" * 130, "x" + "é" * 60 + "y", "è" + "é" * 60 + "è"],
        (lambda part: f"{part} {random_text(rng, 40_000)} {part}")(
            random_text(rng, 70)
        ),
    ]
    ids = rng.sample(range(-50, 1_000), len(texts) - 1) + [2**62]
    return dict(zip(ids, texts, strict=True))


def documents(
    texts: dict[int, str | None], sources: tuple = ("web", "web", "books", None, "Éa")
) -> DataFrame:
    """Build a multi-partition documents DataFrame from ``texts``, with extra columns to test name collisions."""
    return make_documents_df(
        [
            (id_, text, None, sources[id_ % len(sources)], None)
            for id_, text in texts.items()
        ]
    )


def make_documents_df(rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text, language, source, length) rows, with extra columns to test name collisions."""
    return (
        make_df(_SCHEMA, rows)
        .repartition(3, "doc_id")
        .selectExpr("*", *(f"'x' AS `{name}`" for name in _CONFLICTING_COLUMNS))
    )


def with_duplicate_and_null_ids(docs: DataFrame) -> DataFrame:
    """Add rows that must not affect results: exact duplicates, duplicate ids with later-sorting text, and null ids."""
    subset = docs.where("doc_id % 7 = 0")
    other_cols = [f"`{name}`" for name in docs.columns[2:]]
    modified = subset.where("text IS NOT NULL").selectExpr(
        "doc_id", "text || ' more'", *other_cols
    )
    return (
        docs.union(subset)
        .union(modified)
        .union(subset.selectExpr("NULL", "text", *other_cols))
    )

"""Tests for source mixing targets, sampling, and the splitting tree's distribution."""

import random
import re
from collections import Counter, defaultdict
from math import comb

import pytest
from pyspark.sql import functions as F

from caseflow.llm.mixing import weights_from_table, mix_sources, cyclic_weights
from caseflow.llm.splitting_tree import (
    SOURCES_PER_TREE,
    sample_hypergeometric,
    split_quotas,
)
from tests.llm.corpora import (
    make_edge_case_texts,
    make_documents_df,
    documents,
    random_text,
    with_duplicate_and_null_ids,
)
from tests.support import make_df, physical_plan, collect_sorted

pytestmark = pytest.mark.usefixtures("spark")


def reference_capped_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, redistributing the excess until no target exceeds its cap."""
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: remaining * weight / uncapped_weight
            for source, weight in weights.items()
            if source not in capped
        }
        if not (
            over_cap := [
                source
                for source in targets
                if targets[source] > max_epochs * sizes[source]
            ]
        ):
            return capped | targets
        capped |= {source: max_epochs * sizes[source] for source in over_cap}


def assert_targets_match_cyclic_weights(rows: list) -> None:
    """Check targets and sampled word counts, assuming budget=1.5, max_epochs=2 and cyclic weights (3, 1, 2)."""
    sizes = Counter()
    sampled_words = Counter()
    max_doc_size = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        max_doc_size[row.source] = max(max_doc_size[row.source], row.size)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_capped_targets(
        sizes,
        {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
        2,
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        assert (
            abs(sampled_words[row.source] - row.target) <= max_doc_size[row.source] / 2
        )


def test_sources_meet_their_capped_targets(as_if_huge):
    corpus = make_edge_case_texts()
    mixture = mix_sources(
        with_duplicate_and_null_ids(documents(corpus)),
        cyclic_weights([3, 1, 2]),
        1.5,
        2,
        3_000,
        100,
    )
    rows = mixture.taken_words().collect()
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(
        (id_, len((text or "").encode().split())) for id_, text in corpus.items()
    )
    assert_targets_match_cyclic_weights(rows)


def test_targets_are_met_when_source_sort_spans_multiple_tasks(as_if_huge):
    sources = [
        None,
        *["hot"] * 6_000,
        *(f"{'zé語'[number % 3]}{number}" for number in range(12_000)),
    ]
    docs = make_documents_df(
        [
            (id_, "word " * (id_ % 23), None, source, None)
            for id_, source in enumerate(sources)
        ]
    )
    rows = (
        mix_sources(docs, cyclic_weights([3, 1, 2]), 1.5, 2, shard_words=20_000)
        .taken_words()
        .collect()
    )
    assert len(rows) == len(sources)
    assert_targets_match_cyclic_weights(rows)


def test_shards_are_balanced_mixed_and_independent_of_input_partitioning():
    rng = random.Random(0)
    corpus = {id_: random_text(rng, 10) for id_ in range(1_000)}
    docs = documents(corpus, sources=("a", "a", "a", "b"))

    def mix_documents(docs):
        return mix_sources(
            docs, cyclic_weights([1]), shard_words=2_000, block_words=20
        ).documents(docs)

    mixed_df = mix_documents(docs)
    rows = collect_sorted(mixed_df, "shard", "position", "source", "doc_id", "text")
    assert rows == collect_sorted(
        mix_documents(docs.repartition(5)),
        "shard",
        "position",
        "source",
        "doc_id",
        "text",
    )
    assert [row[:2] for row in rows] == [
        (shard, position) for shard in range(5) for position in range(200)
    ]
    assert all(
        70 < count < 130 for count in Counter((row[0], row[2]) for row in rows).values()
    )
    assert all(text == corpus[id_] for *_, id_, text in rows)
    assert not re.search("Python|Pandas|InArrow", physical_plan(mixed_df))


def test_taken_words_reports_assigned_shards_and_positions():
    docs = documents(dict.fromkeys(range(600), "one two three four five"))
    rows = (
        mix_sources(docs, cyclic_weights([1]), 1.5, shard_words=500, block_words=10)
        .taken_words()
        .collect()
    )
    slots = [
        slot for row in rows for slot in zip(row.shards, row.positions, strict=True)
    ]
    shard_sizes = Counter(shard for shard, _ in slots)
    assert all(row.taken == 5 * len(row.shards) for row in rows) and len(
        set(slots)
    ) == len(slots)
    assert (
        len(shard_sizes) == 9
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 8
    )


def test_sources_with_missing_or_invalid_weights_are_not_sampled():
    docs = make_documents_df(
        [
            (id_, "two words", None, source, None)
            for id_, source in enumerate([None, *"abcd"])
        ]
    )
    weights_df = make_df(
        "source string, weight double",
        [(None, 1.0), ("a", float("nan")), ("b", -1.0), ("c", None)],
    )
    result_df = mix_sources(
        docs, weights_from_table(weights_df), max_epochs=3
    ).taken_words()
    assert collect_sorted(result_df, "source", "target", "taken") == [
        (None, 6, 6),
        *((source, 0, 0) for source in "abcd"),
    ]


@pytest.mark.parametrize("corpus", [{}, {1: None, 2: " "}], ids=["no rows", "no words"])
def test_corpus_without_words_has_zero_targets(corpus):
    result_df = mix_sources(documents(corpus), cyclic_weights([1])).taken_words()
    assert collect_sorted(result_df, "doc_id", "size", "target", "taken") == [
        (id_, 0, 0, 0) for id_ in corpus
    ]


def test_samples_follow_hypergeometric_distribution(spark):
    population, successes, draws = (
        F.lit(value).cast("bigint") for value in (30, 22, 12)
    )
    observed = Counter(
        row[0]
        for row in spark.range(20_000)
        .select(sample_hypergeometric(population, successes, draws, "id"))
        .collect()
    )
    pmf = {
        count: comb(22, count) * comb(8, 12 - count) / comb(30, 12)
        for count in range(4, 13)
    }
    assert observed.keys() <= pmf.keys() and all(
        abs(observed[count] / 20_000 - pmf[count]) < 0.01 for count in pmf
    )


@pytest.mark.parametrize(
    "quotas",
    [
        {0: 1_000_000, 1: 1, 2: 333, 5: 40_000},
        {source: 1 + source % 5 for source in range(0, 9 * SOURCES_PER_TREE, 3)},
    ],
    ids=["one tree", "nine trees"],
)
def test_split_quotas_assigns_each_slot_once_and_balances_shards(quotas):
    assigned, totals = defaultdict(int), Counter()
    ranges_df = split_quotas(
        make_df("source_no int, quota bigint", quotas.items()), 77, 0
    )
    for source, start, count, shard in collect_sorted(
        ranges_df, "source_no", "first", "count", "shard"
    ):
        assert start == assigned[source]
        assigned[source] += count
        totals[shard] += count
    assert (
        assigned == quotas
        and sorted(totals) == list(range(77))
        and max(totals.values()) - min(totals.values()) <= 1
    )

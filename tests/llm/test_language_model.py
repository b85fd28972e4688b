"""Tests for the Pitman-Yor model against exact enumeration and a sequential Gibbs sampler, using synthetic texts."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from caseflow.llm import buckets
from caseflow.llm.arrays import records
from caseflow.llm.language_model import train_language_model
from caseflow.llm.restaurants import PAIR_DTYPE, GibbsSettings
from caseflow.llm.seating import (
    PitmanYorPrior,
    sample_table_counts,
    log_stirling_table,
    sample_new_table_weights,
)
from caseflow.llm.texts import Texts
from caseflow.llm.word_pairs import (
    CodeBook,
    sort_with_indices,
    lookup_sorted,
    pair_keys,
    places,
    sum_by_key,
)
from tests.llm.corpora import (
    make_edge_case_texts,
    documents,
    with_duplicate_and_null_ids,
)
from tests.support import collect_sorted

END_TOKEN = None
MINIMAL_SAMPLING = GibbsSettings(burn_in=0, n_samples=1)


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END_TOKEN]


def reference_add_one_scores(training: list, texts: dict) -> list[tuple]:
    counts = Counter(token for text in training for token in tokenize(text))
    total = counts.total() + len(counts) + 1

    def score_tokens(tokens: list) -> tuple:
        base_score = math.fsum(
            math.log10((counts[token] + 1) / total) for token in tokens
        )
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            pytest.approx(base_score, rel=1e-9),
        )

    return [(id_, *score_tokens(tokenize(texts[id_]))) for id_ in sorted(texts)]


class Restaurant:
    """Reference Chinese restaurant process that tracks the customer count of every table."""

    def __init__(
        self, prior: PitmanYorPrior, parent: "Restaurant | float", rng: random.Random
    ):
        self.prior = prior
        self.parent = parent
        self.rng = rng
        self.tables = defaultdict(list)
        self.n_customers = 0
        self.n_tables = 0

    def weights(self, word) -> list[float]:
        parent_prob = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(word)
        )
        new_table_weight = (
            self.prior.strength + self.prior.discount * self.n_tables
        ) * parent_prob
        return [
            *(size - self.prior.discount for size in self.tables[word]),
            new_table_weight,
        ]

    def probability(self, word) -> float:
        return sum(self.weights(word)) / (self.prior.strength + self.n_customers)

    def move(self, word, delta: int) -> None:
        sizes = self.tables[word]
        weights = self.weights(word) if delta > 0 else sizes
        table_index = self.rng.choices(range(len(weights)), weights)[0]
        updated_sizes = [
            size + delta * (i == table_index) for i, size in enumerate([*sizes, 0])
        ]
        self.tables[word] = [size for size in updated_sizes if size]
        self.n_customers += delta
        if len(self.tables[word]) != len(sizes):
            self.n_tables += delta
            if not isinstance(self.parent, float):
                self.parent.move(word, delta)


def reference_gibbs_scores(
    training: list, texts: dict, sampling: GibbsSettings, n_sweeps: int = 30
) -> dict:
    rng = random.Random(0)
    train_bigrams = [
        pair for text in training for pair in pairwise([END_TOKEN, *tokenize(text)])
    ]
    parent = Restaurant(
        sampling.parent, 1 / (len({word for _, word in train_bigrams}) + 1), rng
    )
    restaurants = defaultdict(lambda: Restaurant(sampling.contexts, parent, rng))
    prob_sums = Counter()
    query_bigrams = {
        pair
        for text in texts.values()
        for pair in pairwise([END_TOKEN, *tokenize(text)])
    }
    for sweep in range(2 * n_sweeps):
        for context, word in train_bigrams:
            for delta in (-1, 1) if sweep else (1,):
                restaurants[context].move(word, delta)
        if sweep >= n_sweeps:
            prob_sums.update(
                {
                    (context, word): restaurants[context].probability(word)
                    for context, word in query_bigrams
                }
            )
    return {
        id_: sum(
            math.log10(prob_sums[pair] / n_sweeps)
            for pair in pairwise([END_TOKEN, *tokenize(text)])
        )
        for id_, text in texts.items()
    }


def make_markov_texts(rng: random.Random, n_texts: int) -> list[str]:
    """Generate texts in which each word depends on the previous word with probability 0.5."""

    def generate_text() -> str:
        word_ids = [0]
        for _ in range(rng.randint(0, 60)):
            successor_id = (7 * word_ids[-1] + rng.randint(1, 3)) % 300
            random_id = int(rng.paretovariate(0.5)) % 300
            word_ids.append(rng.choice([successor_id, random_id]))
        return " ".join(f"w{word_id}" for word_id in word_ids[1:])

    return [generate_text() for _ in range(n_texts)]


def enumerate_table_sizes(n_customers: int) -> list[list[int]]:
    """Return the table sizes for every set partition of ``n_customers`` customers."""
    if n_customers == 0:
        return [[]]
    previous = enumerate_table_sizes(n_customers - 1)
    incremented = [
        [*sizes[:i], sizes[i] + 1, *sizes[i + 1 :]]
        for sizes in previous
        for i in range(len(sizes))
    ]
    return incremented + [[*sizes, 1] for sizes in previous]


def test_gibbs_sweeps_converge_to_exact_posterior_for_single_context():
    prior = PitmanYorPrior(0.6, 1.5)
    customers = np.array([5, 3])
    parent_probs = np.array([0.5, 0.1])
    n_chains = 60_000
    exact = np.zeros((6, 4))
    for first in enumerate_table_sizes(5):
        for second in enumerate_table_sizes(3):
            new_table_weight = math.prod(
                prior.strength + prior.discount * i for i in range(len(first + second))
            )
            size_weight = math.prod(
                i - prior.discount for size in first + second for i in range(1, size)
            )
            exact[len(first), len(second)] += (
                new_table_weight * size_weight * 0.5 ** len(first) * 0.1 ** len(second)
            )
    table_counts = np.ones((n_chains, 2), np.int64)
    sampling = GibbsSettings()
    for sweep in range(8):
        rates = sample_new_table_weights(
            prior,
            table_counts.sum(axis=1),
            sampling.keys(sweep, 0, np.arange(n_chains)),
        )
        weights = np.outer(rates, parent_probs).ravel()
        keys = sampling.keys(sweep, 1, np.arange(2 * n_chains))
        table_counts = sample_table_counts(
            np.tile(customers, n_chains), weights, prior.discount, keys
        ).reshape(-1, 2)
    sampled = np.bincount(table_counts @ [4, 1], minlength=24).reshape(6, 4)
    assert sampled / n_chains == pytest.approx(exact / exact.sum(), abs=0.005)


@pytest.mark.parametrize("discount", [0.3, 0.85])
@pytest.mark.parametrize("weight", [2.0, 40.0, 900.0, 1e5])
def test_table_counts_for_frequent_word_match_exact_mean_and_std(discount, weight):
    n_customers = 2_000
    n_draws = 20_000
    support = np.arange(1, 2_001)
    log_weights = log_stirling_table(n_customers, discount)[-1] + support * np.log(
        weight
    )
    exact = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    samples = sample_table_counts(
        np.full(n_draws, n_customers),
        np.full(n_draws, weight),
        discount,
        np.arange(n_draws, dtype="u8"),
    )
    mean = exact @ support
    std = np.sqrt(exact @ (support - exact @ support) ** 2)
    assert samples.mean() == pytest.approx(
        mean, abs=0.2 * std
    ) and samples.std() == pytest.approx(std, rel=0.1)


@pytest.mark.parametrize("kind", ["i8", "u8"])
@pytest.mark.parametrize(
    "bases", [[5], [-(2**63), -9, 0, 2**40, 2**63 - 50]], ids=["close", "far apart"]
)
def test_sort_with_indices_matches_stable_argsort(kind, bases):
    rng = np.random.default_rng(0)
    keys = (rng.choice(bases, 3_000) + rng.integers(50, size=3_000)).astype(kind)
    order, sorted_keys = sort_with_indices(keys)
    assert order.tolist() == np.argsort(
        keys, kind="stable"
    ).tolist() and sorted_keys.tolist() == sorted(keys.tolist())


def test_word_lookup_resolves_codes_and_hashes_and_flags_unknown_words():
    vocabulary = [0, 2, 5, 2**63 + 1, 2**63 + 7]
    queries = [5, 1, 2**63 + 7, 6, 99, 2**63, 2**64 - 1, 0, 2**63 + 1]
    assert places(np.array(vocabulary, "u8"), np.array(queries, "u8")).tolist() == [
        2,
        -1,
        4,
        -1,
        -1,
        -1,
        -1,
        0,
        3,
    ]


def test_full_codebook_encodes_common_words_and_hashes_others():
    text = pa.array([" ".join(f"w{i}" for i in range(150_000))])
    common_hashes, other_hashes = np.split(Texts.of(text).words().hashes, [130_000])
    tokens = CodeBook(
        np.sort(common_hashes), np.argsort(common_hashes).astype("u8") + 1
    ).pairs(text)[2]
    assert tokens.tolist() == [*range(1, 130_001), *(other_hashes | 2**63).tolist(), 0]


@pytest.fixture(scope="module")
def training() -> list[str]:
    return make_markov_texts(random.Random(1), 150)


@pytest.fixture(scope="module")
def model(spark, training):
    return train_language_model(documents(dict(enumerate(training))), n_common=20)


def test_held_out_scores_match_sequential_sampler_and_beat_unigram_baseline(
    model, training
):
    held_out = dict(
        enumerate([*make_markov_texts(random.Random(2), 60), "w1 unheard of w2"])
    )
    expected = reference_gibbs_scores(training, held_out, GibbsSettings())
    rows = model.score(documents(held_out)).collect()
    assert {row.doc_id: row.score for row in rows} == pytest.approx(
        expected, rel=0.03, abs=0.1
    )
    assert sum(row.score for row in rows) == pytest.approx(
        sum(expected.values()), rel=0.005
    )
    assert sum(row.score for row in rows) > 0.9 * sum(row.base_score for row in rows)
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in rows
    )


def test_probabilities_including_unknown_word_sum_to_one_per_context(model):
    params = model.franchise.menu.value
    franchise = model.franchise
    word_blocks = buckets.unpack_blocks(
        franchise.words.where("kind != 'sums'").toArrow(), params.sampling.word_type
    )
    words = np.concatenate(
        [*word_blocks, records(params.sampling.word_type, word=[2**64 - 1])]
    )
    pairs = np.concatenate(
        list(buckets.unpack_blocks(franchise.pairs.toArrow(), PAIR_DTYPE))
    )
    pairs = sum_by_key(pairs, pair_keys(pairs), "customers", "further_tables")
    assert pairs["further_tables"].any() and len(set(params.parent_customers)) > 1
    word_indices = np.arange(len(words))
    for context in word_indices:
        query_keys = pair_keys(
            records(PAIR_DTYPE, word=words["word"], context=words["word"][context])
        )
        matched_pairs = lookup_sorted(pairs, pair_keys(pairs), query_keys)
        probs = params.averaged(
            matched_pairs, words, np.full(len(words), context), word_indices
        )
        assert probs.sum() == pytest.approx(1) and probs.min() > 0


@pytest.mark.parametrize("n_common", [0, 5_000])
def test_counts_are_exact_on_edge_cases_regardless_of_broadcast_vocabulary_size(
    spark, monkeypatch, n_common
):
    monkeypatch.setattr(buckets, "FAN_OUT", 512 if n_common else 3)
    texts = make_edge_case_texts()
    train_texts = {id_: text for id_, text in texts.items() if id_ % 3}
    trained_model = train_language_model(
        with_duplicate_and_null_ids(documents(train_texts)), MINIMAL_SAMPLING, n_common
    )
    scores_df = trained_model.score(with_duplicate_and_null_ids(documents(texts)))
    assert collect_sorted(
        scores_df, "doc_id", "n_tokens", "n_known", "base_score"
    ) == reference_add_one_scores(train_texts.values(), texts)
    assert trained_model.n_tokens == sum(
        len(tokenize(text)) for text in train_texts.values()
    )
    assert all(-math.inf < score < 0 for (score,) in collect_sorted(scores_df, "score"))


def test_scores_are_independent_of_shuffle_partition_count(spark, configure, training):
    docs = documents(dict(enumerate(training)))
    results = []
    for partitions in "2", "5":
        configure("spark.sql.shuffle.partitions", partitions)
        results.append(
            collect_sorted(
                train_language_model(docs, MINIMAL_SAMPLING, n_common=20).score(docs)
            )
        )
    assert results[0] == results[1]


def test_empty_training_set_gives_every_text_probability_one(spark):
    empty_model = train_language_model(documents({}), MINIMAL_SAMPLING)
    assert collect_sorted(empty_model.score(documents({1: "a b", 2: None}))) == [
        (1, 3, 0, 0, 0, 1),
        (2, 1, 0, 0, 0, 1),
    ]
    assert empty_model.score(documents({})).collect() == []

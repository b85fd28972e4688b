"""Tests for the quality and toxicity classifiers: features, held-out accuracy and edge cases."""

import math
import random
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from caseflow.llm.arrays import GOLDEN_GAMMA, mix64
from caseflow.llm.quality import (
    FtrlOptimizer,
    QualityModel,
    extract_hashed_features,
    train_quality_model,
)
from caseflow.llm.texts import Texts
from caseflow.llm.toxicity import train_toxicity_model
from caseflow.llm.toxicity_features import (
    N_FOLDS,
    Lexicon,
    extract_dense_features,
    assign_fold,
)
from caseflow.llm.training import sample_labelled_docs
from tests.llm.corpora import (
    make_edge_case_texts,
    documents,
    random_text,
    with_duplicate_and_null_ids,
)
from tests.support import make_df, collect_sorted

pytestmark = pytest.mark.usefixtures("spark")

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def add_toxic_words(rng: random.Random, text: str) -> str:
    """Replace every sixth word with a synthetic insult that a model can only learn from the labels."""
    insults = "zorblat!!", "klumpx!!"
    return " ".join(
        rng.choice(insults) if i % 6 == 0 else word
        for i, word in enumerate(text.split())
    )


@pytest.mark.parametrize(
    ("train", "if_spoiled"), [(train_quality_model, 0), (train_toxicity_model, 1)]
)
def test_model_classifies_held_out_texts_and_scores_edge_cases(train, if_spoiled):
    rng = random.Random(0)
    corpus = {id_: random_text(rng, rng.randint(20, 90)) for id_ in range(2_000, 2_400)}
    corpus |= {
        id_: add_toxic_words(rng, text) for id_, text in corpus.items() if id_ % 4 == 0
    }
    labels = make_df(
        LABELS_SCHEMA,
        [(id_, int(id_ % 4 > 0), int(id_ % 4 == 0)) for id_ in range(2_000, 2_300)],
    )
    model = train(with_duplicate_and_null_ids(documents(corpus)), labels)
    all_texts = make_edge_case_texts() | corpus
    scores = collect_sorted(
        model.score(with_duplicate_and_null_ids(documents(all_texts)))
    )
    assert [id_ for id_, _ in scores] == sorted(all_texts) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all(
        (score >= 0.7) == ((id_ % 4 == 0) == if_spoiled)
        for id_, score in scores
        if 2_300 <= id_ < 2_400
    )
    assert len({(all_texts[id_] or "", score) for id_, score in scores}) == len(
        {t or "" for t in all_texts.values()}
    )
    assert model.score(documents({})).count() == 0


@cache
def word_hash(word: bytes) -> int:
    return int(Texts.of(pa.array([word])).words().hashes[0])


@cache
def scrambled(number: int) -> int:
    return int(mix64(np.array([number % 2**64], np.uint64))[0])


def word_shape_features(words: list[bytes]) -> list[int]:
    """Hash each word's repeated-trigram flag with the character classes of its first, second and last bytes."""
    shapes, seen = [], set()
    for i, word in enumerate(words):
        trigram = tuple(word.lower() for word in words[i : i + 3])
        chars = (
            chr(byte) if byte < 128 else "a"
            for byte in (word[0], word[:2][-1], word[-1])
        )
        char_classes = (
            (
                "0"
                if ch.isdigit()
                else "A" if ch.isupper() else "a" if ch.islower() else ch
            )
            for ch in chars
        )
        shapes.append(
            scrambled(
                int.from_bytes(
                    bytes([trigram in seen]) + "".join(char_classes).encode()
                )
            )
        )
        seen.add(trigram)
    return shapes


def reference_quality_score(text: str, weights: np.ndarray) -> float:
    words, counts = text.encode().split(), Counter()
    for hashes in [word_hash(word.lower()) for word in words], [
        shape + 1 for shape in word_shape_features(words)
    ]:
        bigrams = (
            first * int(GOLDEN_GAMMA) + second for first, second in pairwise(hashes)
        )
        counts.update(
            64 + scrambled(ngram) % (len(weights) - 64) for ngram in (*hashes, *bigrams)
        )
    ngram_logit = sum(
        weights[index] * math.sqrt(count / len(words))
        for index, count in counts.items()
    )
    return 1 / (
        1 + math.exp(-weights[0] - weights[(len(words) + 1).bit_length()] - ngram_logit)
    )


def test_quality_scores_match_reference_implementation():
    corpus = make_edge_case_texts() | {5_000: "Page 12! Page 12! page 12!"}
    weights = np.random.default_rng(0).normal(size=999)
    assert collect_sorted(QualityModel(weights, 2).score(documents(corpus))) == [
        (
            id_,
            pytest.approx(
                reference_quality_score(corpus[id_] or "", weights), rel=1e-9
            ),
        )
        for id_ in sorted(corpus)
    ]


def predict_tree(node, features: list[float]) -> float:
    """Traverse a decision tree from ``node`` and return the leaf prediction."""
    while node.numDescendants():
        split = node.split()
        node = (
            node.leftChild()
            if features[split.featureIndex()] <= split.threshold()
            else node.rightChild()
        )
    return node.prediction()


def test_toxicity_scores_match_per_document_tree_traversal():
    rng = random.Random(1)
    corpus = {
        id_: (
            random_text(rng, 30)
            if id_ % 3
            else add_toxic_words(rng, random_text(rng, 30))
        )
        for id_ in range(150)
    } | {150: None}
    noisy_labels = make_df(
        LABELS_SCHEMA,
        [(id_, None, int((id_ % 3 == 0) != (id_ % 7 == 0))) for id_ in range(120)],
    )
    model = train_toxicity_model(documents(corpus), noisy_labels, n_trees=3)
    trees = list(
        zip(
            model.trees.treeWeights,
            (tree._java_obj.rootNode() for tree in model.trees.trees),
            strict=True,
        )
    )
    curve = (
        model.calibration.boundaries.toArray(),
        model.calibration.predictions.toArray(),
    )
    expected = {}
    for id_, fold in documents(corpus).select("doc_id", assign_fold("text")).collect():
        features = extract_dense_features(
            Texts.of(pa.array([corpus[id_]], pa.string())),
            np.array([fold]),
            model.lexicon,
        )
        margin = sum(
            weight * predict_tree(root, [values[0] for values in features.values()])
            for weight, root in trees
        )
        raw_score = 1 / (1 + math.exp(-2 * margin))
        expected[id_] = 0.999 * np.interp(raw_score, *curve) + 0.001 * raw_score
    assert (
        dict(collect_sorted(model.score(documents(corpus)))) == pytest.approx(expected)
        and len(set(expected.values())) > 3
    )


@pytest.mark.parametrize("train", [train_quality_model, train_toxicity_model])
def test_scores_default_to_one_half_without_labels(train):
    docs = documents({1: "some text", 2: None})
    assert collect_sorted(
        train(docs, make_df(LABELS_SCHEMA, [(1, None, None)])).score(docs)
    ) == [(1, 0.5), (2, 0.5)]


def test_single_class_labels_produce_constant_scores():
    docs = documents({1: "some text", 2: "other text"})
    assert collect_sorted(
        train_toxicity_model(docs, make_df(LABELS_SCHEMA, [(1, 1, 0)])).score(docs)
    ) == [(1, 0.0), (2, 0.0)]


def test_training_sample_is_bounded_and_skips_invalid_labels():
    docs = documents({1: "a", 2: "b", 3: "c", 4: None, 5: "e"})
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 0, 0),
        (2, 1, 0),
        (3, 7, 0),
        (4, 0, 0),
        (None, 1, 0),
        (5, None, 0),
    ]
    labels = make_df(LABELS_SCHEMA, rows)
    assert collect_sorted(sample_labelled_docs(docs, labels, "quality", 10)) == [
        (1, "a", 1),
        (4, "", 0),
    ]
    assert sample_labelled_docs(docs, labels, "toxic", 3).count() == 3


def test_unregularised_ftrl_matches_adagrad():
    rng = np.random.default_rng(0)
    optimizer = FtrlOptimizer(alpha=0.3, beta=1, l1=0, l2=0)
    z, n, weights, sum_sq_gradients = np.zeros((4, 5))
    for values, label in zip(
        rng.normal(size=(50, 5)), rng.integers(2, size=50), strict=True
    ):
        optimizer.learn(z, n, np.arange(5), values, label)
        gradient = (1 / (1 + np.exp(-weights @ values)) - label) * values
        sum_sq_gradients += gradient**2
        weights -= 0.3 / (1 + np.sqrt(sum_sq_gradients)) * gradient
    assert optimizer.weights(z, n) == pytest.approx(weights)
    assert not FtrlOptimizer(l1=100).weights(z, n).any()


def test_hashed_features_do_not_depend_on_neighbouring_texts():
    row, index, values = extract_hashed_features(
        Texts.of(pa.array(["a b", "b c D. b c", None])), 2**18, 2
    )
    _, expected_index, expected_values = extract_hashed_features(
        Texts.of(pa.array(["b c D. b c"])), 2**18, 2
    )
    assert (
        index[row == 1].tolist() == expected_index.tolist()
        and values[row == 1].tolist() == expected_values.tolist()
    )


def test_dense_features_match_hand_computed_values():
    # Synthetic abusive text, written for this test.
    lines = pa.array(["YOU big id1ot!", "idiot", "you", None])
    empty_lexicon = Lexicon(np.empty(0, np.int64), np.empty((0, N_FOLDS)))
    arrays = extract_dense_features(Texts.of(lines), np.zeros(4, int), empty_lexicon)
    features = {name: values.tolist() for name, values in arrays.items()}
    assert features["seed_density"] == [1 / 3, 1, 0, 0]
    assert features["second_person_density"] == [1 / 3, 0, 1, 0]
    assert features["second_person_proximity"] == [1 / 2, 0, 0, 0]
    assert features["obfuscation_rate"] == [1 / 3, 0, 0, 0]
    assert features["capital_rate"] == [3 / 14, 0, 0, 0]
    assert (
        features["exclamation_rate"]
        == features["punctuation_rate"]
        == [1 / 14, 0, 0, 0]
    )
    assert not any(values[-1] for values in features.values())

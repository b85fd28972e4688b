"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader (FTRL).

Features cover both the word itself and its shape: case, punctuation and whether it repeats an earlier phrase. Shape
features help a small labelled set generalise to texts with a different vocabulary.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.arrays import first_occurrence_indices, mix64, run_start_mask
from caseflow.llm.corpus import passthrough_columns, deduplicate_by_key
from caseflow.llm.texts import Texts, Words, chunks
from caseflow.llm.training import sample_labelled_docs
from caseflow.operators.batches import Batches, map_batches, map_groups
from caseflow.sources.workspace import discarding_intermediates, materialize

_BYTES_PER_SHARD = 8 * 2**20
# Stop training on a shard once a pass reduces its mean log loss by less than this.
_MIN_IMPROVEMENT = 0.002

# Byte lookup table for word shapes: letters and digits map to their character class, other bytes to themselves.
_FEATURE_KINDS = np.arange(256, dtype=np.uint64)
_FEATURE_KINDS[ord("0") : ord("9") + 1] = ord("0")
_FEATURE_KINDS[ord("A") : ord("Z") + 1] = ord("A")
_FEATURE_KINDS[ord("a") : ord("z") + 1] = _FEATURE_KINDS[128:] = ord("a")


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal (McMahan et al., KDD 2013). Per-coordinate state is ``z`` and the squared gradient sum ``n``."""

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.05

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss; exactly zero where ``abs(z) <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> float:
        """Update the state in place with one sparse example, and return its log loss before the update."""
        old_z, old_n = z[indices], n[indices]
        weights = self.weights(old_z, old_n)
        margin = weights @ values
        gradient = (_sigmoid(margin) - label) * values
        n[indices] = new_n = old_n + gradient**2
        z[indices] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )
        return np.logaddexp(0, margin) - label * margin


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature, over n-grams of up to ``max_n`` words."""

    weights: np.ndarray
    max_n: int

    def score(self, docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Return ``doc_id``, the ``keep`` columns and ``score``, the probability of label 1 given the full text.

        A null or blank text is scored on its length alone. Ids, extra columns and empty tables follow the rules in
        :mod:`caseflow.llm`.
        """
        keep = passthrough_columns(keep, "score")
        docs = deduplicate_by_key(docs, "doc_id", *dict.fromkeys(["text", *keep]))
        weights_bc = docs.sparkSession.sparkContext.broadcast(self.weights)
        max_n = self.max_n

        def add_scores(batches: Batches) -> Batches:
            for chunk in chunks(batches):
                row_idx, feature_idx, values = extract_hashed_features(
                    Texts.of(chunk["text"]), len(weights_bc.value), max_n
                )
                margins = np.bincount(
                    row_idx, weights_bc.value[feature_idx] * values, len(chunk)
                )
                yield chunk.select(["doc_id", *keep]).append_column(
                    "score", pa.array(_sigmoid(margins))
                )

        return map_batches(
            docs, add_scores, docs.select("doc_id", *keep).schema.add("score", "double")
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    max_training_rows: int = 40_000,
    n_features: int = 2**18,
    max_n: int = 2,
    epochs: int = 3,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train a model to predict ``labels[column]`` on a sample of at most ``max_training_rows`` documents.

    Uses iterative parameter mixing (McDonald, Hall and Mann, 2010): the sample is hash-partitioned into shards, and
    in each epoch every shard trains from the shared state before the resulting states are averaged. If there are no
    usable labels, every text scores 0.5.
    """
    spark = docs.sparkSession
    state = np.zeros((2, n_features))
    with discarding_intermediates(spark):
        sample = materialize(
            sample_labelled_docs(docs, labels, column, max_training_rows)
        )
        n_bytes = sample.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
        n_shards = ceil(n_bytes / _BYTES_PER_SHARD)
        shards = sample.groupBy(F.pmod(F.hash("doc_id"), F.lit(n_shards)))
        for _ in range(epochs if n_shards else 0):
            state_bc = spark.sparkContext.broadcast(state)
            deltas = map_groups(
                shards,
                partial(_train_shard, state_bc, optimizer, max_n),
                "i bigint, z double, n double",
            )
            totals = (
                deltas.groupBy("i")
                .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
                .toArrow()
            )
            state[:, totals["i"].to_numpy()] += (
                np.stack([totals["z"], totals["n"]]) / n_shards
            )
            state_bc.destroy()
    return QualityModel(optimizer.weights(*state), max_n)


def extract_hashed_features(
    texts: Texts, n_features: int, max_n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-zero features in COO format (row index, feature index, value), sorted by row.

    An n-gram's value is ``sqrt(count / n_words)``, which puts long and short texts on the same scale. The bias term
    and the text's log2 length bucket have the value 1.
    """
    words = texts.lowered().words()
    row_arrays, feature_arrays = [], []
    for namespace, hashes in enumerate(
        [words.hashes, _hash_shape_features(texts, words)]
    ):
        for n in range(1, max_n + 1):
            starts, ngrams = words.ngrams(n, hashes + np.uint64(namespace))
            row_arrays.append(words.owners[starts])
            feature_arrays.append(
                (ngrams % np.uint64(n_features - 64)).astype(np.int64) + 64
            )
    all_rows = np.arange(len(words.counts))
    row_arrays += [all_rows, all_rows]
    feature_arrays += [
        np.zeros_like(all_rows),
        1 + np.log2(words.counts + 1).astype(np.int64),
    ]
    flat_idx = np.sort(
        np.concatenate(row_arrays) * n_features + np.concatenate(feature_arrays)
    )
    run_starts = np.flatnonzero(run_start_mask(flat_idx))
    row_idx, feature_idx = np.divmod(flat_idx[run_starts], n_features)
    term_freqs = (
        np.diff(run_starts, append=len(flat_idx)) / np.maximum(words.counts, 1)[row_idx]
    )
    return row_idx, feature_idx, np.where(feature_idx < 64, 1.0, np.sqrt(term_freqs))


def _hash_shape_features(texts: Texts, words: Words) -> np.ndarray:
    starts, trigrams = words.ngrams(3)
    is_repeat = np.zeros(len(words.starts), np.uint64)
    is_repeat[starts] = 1
    is_repeat[
        starts[first_occurrence_indices(trigrams + mix64(words.owners[starts]))]
    ] = 0
    shapes = is_repeat
    for position in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shapes = shapes << 8 | _FEATURE_KINDS[texts.data[position]]
    return mix64(shapes)


def _train_shard(
    common: Broadcast, optimizer: FtrlOptimizer, max_n: int, shard: pa.Table
) -> pa.Table:
    """Train on one shard, starting from the broadcast state ``common``, and return the sparse state delta."""
    state, examples = common.value.copy(), []
    for chunk in chunks(shard.sort_by("doc_id").to_batches()):
        row_idx, feature_idx, values = extract_hashed_features(
            Texts.of(chunk["text"]), state.shape[1], max_n
        )
        bounds = pairwise(np.searchsorted(row_idx, np.arange(len(chunk) + 1)))
        for (start, end), label in zip(bounds, chunk["label"].to_pylist(), strict=True):
            examples.append((feature_idx[start:end], values[start:end], label))
    rng, losses = np.random.default_rng(0), []
    while len(losses) < 2 or losses[-2] - losses[-1] >= _MIN_IMPROVEMENT:
        shuffled = (examples[i] for i in rng.permutation(len(examples)))
        losses.append(
            np.mean([optimizer.learn(*state, *example) for example in shuffled])
        )
    delta_z, delta_n = state - common.value
    updated_idx = np.flatnonzero(delta_n)
    return pa.table(
        {"i": updated_idx, "z": delta_z[updated_idx], "n": delta_n[updated_idx]}
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))

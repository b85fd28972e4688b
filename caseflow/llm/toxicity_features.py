"""Dense feature extraction and lexicon fitting for toxicity classification.

The lexicon is learned from labels, so it adapts to the languages in the corpus. It stores words and their stems, each
with a toxicity evidence score. Texts are assigned to folds by hash and always use out-of-fold evidence, so neither a
text's own label nor that of a duplicate leaks into its features.
"""

from dataclasses import dataclass
from functools import cached_property
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.arrays import first_occurrence_indices, mix64
from caseflow.llm.texts import Texts, Words, chunks, hash_ranges
from caseflow.operators.batches import Batches, map_batches

N_FOLDS = 8

# Common English insults, counted even when they are too rare in the labelled data to be learned.
SEED_INSULTS = "dumb fool hate idiot imbecile jerk moron stupid ugly"
# Second-person pronouns in English, Spanish, French and German.
SECOND_PERSON_PRONOUNS = "you your yours yourself tú usted ustedes vosotros tu toi vous votre du dich dir dein euch"
# Leetspeak characters and the letters they replace.
LOOKALIKES, LETTERS = b"013457@$!*", b"oieastasiu"

_STEM_BYTES = (4, 5, 6, 8)
# A toxic term is assumed to be this many times more likely in a toxic text than in a clean one.
_TOXIC_ODDS_RATIO = 100
_MIN_EVIDENCE, _STRONG_EVIDENCE = 4.0, 10.0
_FILTER_BITS = 22


def assign_fold(text: str) -> Column:
    """Assign each row to a fold by hashing its text."""
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(N_FOLDS))


@dataclass(frozen=True)
class Lexicon:
    """Sorted word and stem hashes with their evidence scores for each fold."""

    terms: np.ndarray
    evidence: np.ndarray

    @cached_property
    def _may_hold(self) -> np.ndarray:
        return np.bincount(self.terms % 2**_FILTER_BITS, minlength=2**_FILTER_BITS) > 0

    def look_up(self, terms: np.ndarray, folds: np.ndarray) -> np.ndarray:
        """Return each term's evidence score for its fold, or 0 if the term is not in the lexicon."""
        candidates = np.flatnonzero(self._may_hold[terms & 2**_FILTER_BITS - 1])
        positions = np.minimum(
            np.searchsorted(self.terms, terms[candidates]), len(self.terms) - 1
        )
        scores = np.zeros(len(terms))
        scores[candidates] = self.evidence[positions, folds[candidates]] * (
            self.terms[positions] == terms[candidates]
        )
        return scores


def fit_lexicon(sample: DataFrame, toxic_share: float) -> Lexicon:
    """Build a lexicon of terms whose evidence (the toxic vs. neutral log-likelihood ratio) meets the threshold.

    A term must occur in several toxic texts to qualify, so capping the sample size also bounds the lexicon size.
    """
    precision = 1 / (1 + (1 - toxic_share) / (toxic_share * _TOXIC_ODDS_RATIO))
    toxic_weight = log(precision / toxic_share)
    clean_weight = log((1 - precision) / (1 - toxic_share))
    schema = "term bigint, fold tinyint, toxic int, clean int"
    counts = map_batches(
        sample.select("text", "label", assign_fold("text").alias("fold")),
        _count_terms,
        schema,
    )

    def out_of_fold_evidence(fold: int) -> Column:
        toxic, clean = (
            F.sum(F.when(F.col("fold") != fold, F.col(name)).otherwise(0))
            for name in ("toxic", "clean")
        )
        return toxic * toxic_weight + clean * clean_weight

    term_table = (
        counts.groupBy("term")
        .agg(F.array(*map(out_of_fold_evidence, range(N_FOLDS))).alias("evidence"))
        .where(F.array_max("evidence") >= _MIN_EVIDENCE)
        .toArrow()
        .sort_by("term")
    )
    scores = (
        term_table["evidence"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FOLDS)
    )
    return Lexicon(term_table["term"].to_numpy(), scores * (scores >= _MIN_EVIDENCE))


def extract_dense_features(
    texts: Texts, folds: np.ndarray, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Return a mapping from feature name to an array with one value per text."""
    words, is_obfuscated = _normalize_words(texts)
    n_texts = len(folds)
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(np.diff(texts.offsets), 1)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        hits = np.flatnonzero(values)
        return np.bincount(words.owners[hits], values[hits], n_texts)

    word_evidence, stem_evidence = np.zeros((2, len(words.starts)))
    for i, (indices, terms) in enumerate(_extract_terms(words)):
        evidence = stem_evidence if i else word_evidence
        evidence[indices] = np.maximum(
            evidence[indices], lexicon.look_up(terms, folds[words.owners[indices]])
        )

    features = {}
    for name, evidence in ("word", word_evidence), ("stem", stem_evidence):
        hits, max_evidence = np.flatnonzero(evidence), np.zeros(n_texts)
        np.maximum.at(max_evidence, words.owners[hits], evidence[hits])
        features[f"{name}_density"] = sum_per_text(evidence > 0) / n_words
        features[f"strong_{name}_density"] = (
            sum_per_text(evidence >= _STRONG_EVIDENCE) / n_words
        )
        features[f"{name}_evidence_density"] = sum_per_text(evidence) / n_words
        features[f"strongest_{name}"] = max_evidence
    is_seed = np.isin(words.hashes, _hash_words(SEED_INSULTS))
    is_second_person = np.isin(words.hashes, _hash_words(SECOND_PERSON_PRONOUNS))
    is_insult = is_seed | (np.maximum(word_evidence, stem_evidence) >= _STRONG_EVIDENCE)
    return features | {
        "seed_density": sum_per_text(is_seed) / n_words,
        "second_person_density": sum_per_text(is_second_person) / n_words,
        "second_person_proximity": sum_per_text(
            _proximity_scores(words, is_insult, is_second_person)
        )
        / np.maximum(sum_per_text(is_insult), 1),
        "capital_rate": texts.count(texts.data - np.uint8(65) < 26) / n_bytes,
        "exclamation_rate": texts.count(
            (texts.data == ord("!")) | (texts.data == ord("?"))
        )
        / n_bytes,
        "punctuation_rate": texts.count(_IS_PUNCTUATION[texts.data]) / n_bytes,
        "obfuscation_rate": texts.count(is_obfuscated) / n_words,
    }


_IS_PUNCTUATION = np.array(
    [32 < byte < 127 and not chr(byte).isalnum() for byte in range(256)]
)
_LOOKALIKE_TO_LETTER = np.frombuffer(bytes.maketrans(LOOKALIKES, LETTERS), np.uint8)


def _normalize_words(texts: Texts) -> tuple[Words, np.ndarray]:
    """Lowercase and tokenize, decoding leetspeak between two letters. Return the words and a mask of decoded bytes."""
    data = texts.lowered().data
    is_letter = (data - np.uint8(97) < 26) | (data > 127)
    is_obfuscated = np.zeros(len(data) + 1, bool)
    is_obfuscated[1:-2] = (
        is_letter[:-2] & ~is_letter[1:-1] & (data[1:-1] > 32) & is_letter[2:]
    )
    is_obfuscated[texts.offsets] = is_obfuscated[texts.offsets - 1] = False
    candidates = np.flatnonzero(is_obfuscated)
    is_obfuscated[candidates] = (
        _LOOKALIKE_TO_LETTER[data[candidates]] != data[candidates]
    )
    data[candidates] = _LOOKALIKE_TO_LETTER[data[candidates]]
    return (
        Texts(data, texts.offsets).words(is_letter | is_obfuscated[:-1]),
        is_obfuscated[:-1],
    )


def _hash_words(text: str) -> np.ndarray:
    return Texts.of(pa.array([text])).words().hashes


def _extract_terms(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (word indices, term hashes) for whole words, followed by one such pair per stem length."""
    terms = [(np.arange(len(words.starts)), words.hashes.view(np.int64))]
    for length in _STEM_BYTES:
        indices = np.flatnonzero(words.ends - words.starts >= length)
        terms.append(
            (
                indices,
                ~hash_ranges(words.data, words.starts[indices], length).view(np.int64),
            )
        )
    return terms


def _count_terms(batches: Batches) -> Batches:
    """Count term occurrences in toxic and clean texts per fold, deduplicating words within each text."""
    for chunk in chunks(batches):
        words, _ = _normalize_words(Texts.of(chunk["text"]))
        indices, terms = map(np.concatenate, zip(*_extract_terms(words), strict=True))
        unique_idx = first_occurrence_indices(
            terms.view(np.uint64) + mix64(words.hashes + mix64(words.owners))[indices]
        )
        terms = terms[unique_idx]
        text_idx = words.owners[indices[unique_idx]]
        folds = chunk["fold"].to_numpy()[text_idx]
        _, first_idx, group_ids, counts = np.unique(
            terms ^ folds, return_index=True, return_inverse=True, return_counts=True
        )
        toxic = np.bincount(group_ids, chunk["label"].to_numpy()[text_idx]).astype(
            np.int32
        )
        fold = folds[first_idx].astype(np.int8)
        clean = counts.astype(np.int32) - toxic
        yield pa.record_batch(
            {"term": terms[first_idx], "fold": fold, "toxic": toxic, "clean": clean}
        )


def _proximity_scores(
    words: Words, is_source: np.ndarray, is_target: np.ndarray
) -> np.ndarray:
    """Return each source word's inverse distance to the nearest target word in the same text, and 0 elsewhere."""
    sources = np.flatnonzero(is_source)
    targets = np.flatnonzero(is_target)
    scores = np.zeros(len(is_source))
    next_idx = np.searchsorted(targets, sources)
    for neighbor_idx in (next_idx - 1, next_idx) if len(targets) else ():
        target = targets[np.clip(neighbor_idx, 0, len(targets) - 1)]
        inverse_distance = (words.owners[target] == words.owners[sources]) / np.maximum(
            abs(target - sources), 1
        )
        scores[sources] = np.maximum(scores[sources], inverse_distance)
    return scores

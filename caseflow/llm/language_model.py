"""Text scoring with a hierarchical Pitman-Yor bigram language model (Teh, 2006).

In the Chinese restaurant process representation, each context word is a restaurant whose customers are the tokens
that follow it. Each table sends one customer to a parent restaurant shared by all contexts, whose base distribution
is uniform over the training vocabulary plus one unknown word. A Gibbs sweep resamples the seating of all context
restaurants given the parent's probabilities, then the parent's seating given their tables. Token probabilities are
averaged over the sampled seating arrangements.

All bigrams are retained, in buckets whose number scales with the corpus size. Words are compared by 63-bit hashes.
"""

from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.arrays import records, run_start_mask
from caseflow.llm.buckets import (
    BLOCK_SCHEMA,
    RecordChunks,
    choose_bucket_count,
    concat_records,
    sort_partitions_by_id,
    map_buckets,
    pack_by_key,
    route_blocks,
)
from caseflow.llm.corpus import deduplicate_by_key, deduplicate_and_size_documents
from caseflow.llm.restaurants import (
    N_FREQUENT_WORDS,
    PAIR_DTYPE,
    RestaurantFranchise,
    SeatingSummary,
    GibbsSettings,
    pack_context_requests,
    sample_seatings,
)
from caseflow.llm.texts import chunks
from caseflow.llm.word_pairs import (
    MAX_COMMON_WORDS,
    CodeBook,
    sort_with_indices,
    get_bucket_keys,
    lookup_sorted,
    pair_keys,
    places,
    sum_by_key,
    sum_pieces_by_key,
)
from caseflow.operators.batches import Batches, PortableBroadcast, map_batches
from caseflow.sources.workspace import keeping_only_result, materialize

_BYTES_PER_PAIR = 16
_TOKEN_DTYPE = np.dtype([("context", "u8"), ("word", "u8"), ("doc", "i8"), ("n", "u4")])

# Log probabilities are summed in fixed point at this resolution, so totals do not depend on summation order.
_LOG_UNIT = 2.0**-32
_SUM_FIELDS = ("n_tokens", "n_known", "base_cost", "cost")
_SCORE_DTYPE = np.dtype([("doc", "i8"), *((name, "i8") for name in _SUM_FIELDS)])


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model whose tables are stored in the shared checkpoint directory."""

    book: PortableBroadcast
    franchise: RestaurantFranchise

    @keeping_only_result
    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``score`` (the log10 probability of its text) and per-token ``perplexity``.

        Tokens are the ASCII-lowercased words plus an end-of-text token, so a null or empty text has one token.
        ``n_tokens`` counts all tokens and ``n_known`` those seen in training. ``base_score`` is the log10 probability
        under a unigram baseline with add-one smoothing. See :mod:`caseflow.llm` for the handling of duplicate ids,
        other columns and empty tables.
        """
        docs = sort_partitions_by_id(deduplicate_by_key(docs, "doc_id", "text"))
        franchise = self.franchise
        n_buckets = franchise.n_buckets
        summary = franchise.menu
        frequent_pairs = franchise.frequent_pairs()
        first_pass = materialize(
            map_batches(
                docs,
                partial(_score_frequent_pairs, self.book, summary, frequent_pairs),
                f"{BLOCK_SCHEMA}, is_request boolean",
            )
        )
        requests, local_scores = (
            first_pass.where(F.col("is_request") == flag).drop("is_request")
            for flag in (True, False)
        )
        tokens = route_blocks(
            map_batches(
                docs, partial(_route_remaining_tokens, self.book, summary), BLOCK_SCHEMA
            ),
            _TOKEN_DTYPE,
            n_buckets,
        )
        inputs = [(franchise.pairs, PAIR_DTYPE), (tokens, _TOKEN_DTYPE)]
        bucket_scores = franchise.beside_words(
            requests, inputs, partial(_score_bucket, summary), BLOCK_SCHEMA
        )
        schema = ", ".join(f"{name} bigint" for name in ("doc_id", *_SUM_FIELDS))
        totals = map_buckets(
            route_blocks(bucket_scores.union(local_scores), _SCORE_DTYPE, n_buckets),
            _SCORE_DTYPE,
            _sum_document_scores,
            schema,
        )
        base_score, score = (-F.col(cost) * _LOG_UNIT for cost in ("base_cost", "cost"))
        perplexity = F.pow(10, -score / F.col("n_tokens")).alias("perplexity")
        return totals.select(
            "doc_id",
            "n_tokens",
            "n_known",
            base_score.alias("base_score"),
            score.alias("score"),
            perplexity,
        )

    @property
    def n_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return self.franchise.menu.value.n_tokens


def train_language_model(
    docs: DataFrame,
    sampling: GibbsSettings | None = None,
    n_common: int = MAX_COMMON_WORDS,
) -> LanguageModel:
    """Train a model by counting the bigrams in ``docs`` and Gibbs sampling the seating arrangements.

    ``n_common`` limits the number of words whose counts are broadcast. If ``docs`` is empty, the vocabulary contains
    only the unknown word and every text has probability 1.
    """
    docs, n_bytes = deduplicate_and_size_documents(docs)
    codebook = PortableBroadcast(
        docs.sparkSession, CodeBook.of(docs, n_bytes, n_common)
    )
    n_buckets = choose_bucket_count(docs, n_bytes // _BYTES_PER_PAIR)
    counts = route_blocks(
        map_batches(
            sort_partitions_by_id(docs),
            partial(_count_pairs, codebook, n_buckets),
            BLOCK_SCHEMA,
        ),
        PAIR_DTYPE,
        n_buckets,
    )
    return LanguageModel(
        codebook, sample_seatings(counts, n_buckets, sampling or GibbsSettings())
    )


def _count_pairs(book: PortableBroadcast, n_buckets: int, batches: Batches) -> Batches:
    for chunk in chunks(batches):
        _, context, word = book.value.pairs(chunk["text"])
        pairs = records(PAIR_DTYPE, context=context, word=word, customers=1)
        pairs = sum_by_key(pairs, pair_keys(pairs), "customers")
        yield pack_by_key(pairs, get_bucket_keys(pairs), n_buckets)


def _extract_tokens(book: CodeBook, chunk: pa.RecordBatch) -> dict[str, np.ndarray]:
    row, context, word = book.pairs(chunk["text"])
    return {"context": context, "word": word, "doc": chunk["doc_id"].to_numpy()[row]}


def _aggregate_by_pair(tokens: dict[str, np.ndarray], mask: np.ndarray) -> np.ndarray:
    """Sort the selected tokens by bigram key and collapse each run of the same bigram and document into a count."""
    rows = np.flatnonzero(mask)
    order, keys = sort_with_indices(pair_keys(tokens)[rows])
    rows = rows[order]
    run_starts = np.flatnonzero(
        run_start_mask(keys) | run_start_mask(tokens["doc"][rows])
    )
    first_rows = rows[run_starts]
    fields = {name: values[first_rows] for name, values in tokens.items()}
    return records(_TOKEN_DTYPE, n=np.diff(run_starts, append=len(rows)), **fields)


def _score_frequent_pairs(
    book: PortableBroadcast,
    menu: PortableBroadcast,
    frequent: PortableBroadcast,
    batches: Batches,
) -> Batches:
    """First pass: score bigrams of two high-frequency words map-side, and emit requests for the missing contexts."""
    for chunk in chunks(batches):
        tokens = _extract_tokens(book.value, chunk)
        frequent_tokens = _aggregate_by_pair(tokens, SeatingSummary.is_frequent(tokens))
        scores = _score_tokens(
            menu.value,
            menu.value.common[:N_FREQUENT_WORDS],
            frequent.value,
            frequent_tokens,
        )
        for blocks, is_request in (scores, False), (
            pack_context_requests(tokens, menu.value.n_buckets),
            True,
        ):
            yield blocks.append_column("is_request", pa.repeat(is_request, len(blocks)))


def _route_remaining_tokens(
    book: PortableBroadcast, menu: PortableBroadcast, batches: Batches
) -> Batches:
    """Second pass: route the remaining bigrams to their buckets."""
    for chunk in chunks(batches):
        tokens = _extract_tokens(book.value, chunk)
        tokens = _aggregate_by_pair(tokens, ~SeatingSummary.is_frequent(tokens))
        yield pack_by_key(tokens, get_bucket_keys(tokens), menu.value.n_buckets)


def _score_bucket(
    menu: PortableBroadcast, words: np.ndarray, pairs: np.ndarray, tokens: RecordChunks
) -> Batches:
    pairs = sum_by_key(pairs, pair_keys(pairs), "customers", "further_tables")
    return (_score_tokens(menu.value, words, pairs, chunk) for chunk in tokens)


def _score_tokens(
    menu: SeatingSummary, words: np.ndarray, pairs: np.ndarray, tokens: np.ndarray
) -> pa.RecordBatch:
    """Score the tokens and return partial sums per document, bucketed by document id."""
    order, keys = sort_with_indices(pair_keys(tokens))
    tokens, vocabulary = tokens.take(order), words["word"].copy()
    context_idx, word_idx = (
        places(vocabulary, tokens[field]) for field in ("context", "word")
    )
    # Unknown words have index -1, so append an all-zero sentinel record for them.
    words = concat_records([words, np.zeros(1, words.dtype)], words.dtype)
    per_token = {
        "n_known": (words["count"] > 0)[word_idx],
        "base_cost": _to_fixed_point_costs(menu.add_one(words))[word_idx],
        "cost": _to_fixed_point_costs(
            menu.averaged(
                lookup_sorted(pairs, pair_keys(pairs), keys),
                words,
                context_idx,
                word_idx,
            )
        ),
    }
    terms = {name: values * tokens["n"] for name, values in per_token.items()}
    sums = sum_by_key(
        records(_SCORE_DTYPE, doc=tokens["doc"], n_tokens=tokens["n"], **terms),
        tokens["doc"],
        *_SUM_FIELDS,
    )
    return pack_by_key(sums, sums["doc"], menu.n_buckets)


def _to_fixed_point_costs(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-np.log10(probabilities) / _LOG_UNIT).astype(np.int64)


def _sum_document_scores(pieces: RecordChunks) -> Batches:
    totals = sum_pieces_by_key(pieces, _SCORE_DTYPE, itemgetter("doc"), *_SUM_FIELDS)
    yield pa.record_batch(
        [totals[name].copy() for name in _SCORE_DTYPE.names], ["doc_id", *_SUM_FIELDS]
    )

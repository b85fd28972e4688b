"""Distributed Gibbs sampling for a hierarchical Pitman-Yor model whose restaurants are stored as bucketed records.

Each sweep resamples every pair's table count from scratch, so the only state carried between sweeps is one record
per word: the table count of its own restaurant, and its customer and table counts in the parent. Only pairs seen
more than once are resampled, since a single customer always occupies exactly one table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.arrays import mix64, records, run_start_mask
from caseflow.llm.buckets import (
    BLOCK_SCHEMA,
    RecordChunks,
    assign_buckets,
    concat_records,
    map_buckets,
    pack_by_key,
    pack_by_bucket_range,
    pack_by_bucket,
    route_blocks,
    unpack_blocks,
)
from caseflow.llm.seating import (
    PitmanYorPrior,
    sample_table_counts,
    sample_new_table_weights,
)
from caseflow.llm.word_pairs import (
    Pairs,
    get_bucket_keys,
    is_common,
    join_buckets,
    lookup_sorted,
    pair_keys,
    places,
    sum_by_key,
    sum_pieces_by_key,
)
from caseflow.operators.batches import Batches, PortableBroadcast, map_batches
from caseflow.operators.joins import union_all
from caseflow.operators.sizing import get_shuffle_partitions
from caseflow.session import session_settings
from caseflow.sources.workspace import keeping_only_result, materialize

# ``further_tables`` counts a pair's tables beyond the first, summed over the sampled seatings.
PAIR_DTYPE = np.dtype(
    [("context", "u8"), ("word", "u8"), ("customers", "i8"), ("further_tables", "i8")]
)

# Pairs with both word codes below this are broadcast. Any other pair accounts for at most about 0.1% of all tokens.
N_FREQUENT_WORDS = 2**10

# A sweep shuffles only words and repeated pairs, so each task processes this many times the usual number of buckets.
_SWEEP_LOAD_FACTOR = 4

_SEATING_FIELDS = ("own_tables", "parent_customers", "parent_tables")
_WORD_COUNT_DTYPE = np.dtype(
    [("word", "u8"), ("count", "i8"), ("as_context", "i8"), ("as_dish", "i8")]
)
_REQUEST_DTYPE = np.dtype([("word", "u8"), ("bucket", "u4")])

# A task with multiple outputs writes them to one DataFrame and tags each block with its ``kind``.
_TAGGED_BLOCK_SCHEMA = f"{BLOCK_SCHEMA}, kind string"
_PAIR_KINDS = ("frequent", "repeated", "single")


@dataclass(frozen=True)
class GibbsSettings:
    """Sampler configuration: the priors of both levels, the number of burn-in sweeps and the number of samples."""

    contexts: PitmanYorPrior = PitmanYorPrior(discount=0.85, strength=5)
    parent: PitmanYorPrior = PitmanYorPrior(discount=0.7, strength=50)
    burn_in: int = 2
    n_samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.burn_in < 0 or self.n_samples < 1:
            raise ValueError(
                "a model needs at least one sampled seating, and no negative burn-in"
            )

    @property
    def word_type(self) -> np.dtype:
        """The word record dtype: count, distinct pairs as context and as dish, and the latest sweeps' seating counts."""
        return np.dtype(
            [
                *_WORD_COUNT_DTYPE.descr,
                *((name, "i8", (self.n_samples,)) for name in _SEATING_FIELDS),
            ]
        )

    def keys(self, sweep: int, step: int, values: np.ndarray) -> np.ndarray:
        """Derive a deterministic random key for each value from the seed, sweep and step."""
        return mix64(
            mix64(values)
            ^ np.random.SeedSequence([self.seed, sweep, step]).generate_state(
                1, np.uint64
            )
        )


@dataclass(frozen=True)
class SeatingSummary:
    """The seating state broadcast to every task: the common word records and the totals over all words."""

    sampling: GibbsSettings
    n_buckets: int
    common_block: pa.RecordBatch
    n_words: int
    n_tokens: int
    parent_customers: np.ndarray
    parent_tables: np.ndarray

    @cached_property
    def common(self) -> np.ndarray:
        """The sorted common word records. They are broadcast compressed, at about a tenth of this size."""
        return _unpack_to_array(self.common_block, self.sampling.word_type)

    @staticmethod
    def is_frequent(pairs: Pairs) -> np.ndarray:
        """Return a mask of the pairs whose words are both among the most frequent."""
        return np.maximum(pairs["context"], pairs["word"]) < N_FREQUENT_WORDS

    def add_one(self, words: np.ndarray) -> np.ndarray:
        """Return each word's unigram probability with add-one smoothing, counting the unknown word in the vocabulary."""
        return (words["count"] + 1) / (self.n_tokens + self.n_words + 1)

    def in_parent(
        self, words: np.ndarray, seatings: slice | int = slice(None)
    ) -> np.ndarray:
        """Return each word's probability in the parent restaurant for each of the selected ``seatings``."""
        seating_counts = (
            words["parent_customers"],
            words["parent_tables"],
            self.parent_customers,
            self.parent_tables,
        )
        return self.sampling.parent.predictive(
            *(counts[..., seatings] for counts in seating_counts),
            1 / (self.n_words + 1),
        )

    def averaged(
        self,
        pairs: np.ndarray,
        words: np.ndarray,
        context_idx: np.ndarray,
        word_idx: np.ndarray,
    ) -> np.ndarray:
        """Return P(word | context) for each pair, averaged over the sampled seatings.

        ``context_idx`` and ``word_idx`` index into ``words``. The probability is linear in the pair's table count, so
        the mean count is sufficient. A context's customer count equals its occurrence count, because every word is
        followed by a token and every text has one boundary token at each end.
        """
        prior = self.sampling.contexts
        n_samples = self.sampling.n_samples
        mean_tables = (pairs["customers"] > 0) + pairs["further_tables"] / n_samples
        new_table_weights = prior.strength + prior.discount * words["own_tables"]
        parent_probs = self.in_parent(words) / n_samples
        backoff_mass = np.einsum(
            "ij,ij->i",
            new_table_weights.take(context_idx, axis=0),
            parent_probs.take(word_idx, axis=0),
        )
        normalizer = (prior.strength + words["count"])[context_idx]
        return (
            pairs["customers"] - prior.discount * mean_tables + backoff_mass
        ) / normalizer


@dataclass(frozen=True)
class RestaurantFranchise:
    """The model state: blocks of additive pair records, blocks of words, and the broadcast :class:`SeatingSummary`."""

    pairs: DataFrame
    words: DataFrame
    menu: PortableBroadcast

    @property
    def n_buckets(self) -> int:
        return self.menu.value.n_buckets

    def frequent_pairs(self) -> PortableBroadcast:
        """Aggregate and broadcast the pairs of two frequent words, at most ``N_FREQUENT_WORDS ** 2`` records."""
        pairs = _unpack_to_array(
            _filter_by_kind(self.pairs, "frequent").toArrow(), PAIR_DTYPE
        )
        return PortableBroadcast(
            self.pairs.sparkSession,
            sum_by_key(pairs, pair_keys(pairs), *PAIR_DTYPE.names[2:]),
        )

    def beside_words(
        self,
        asked: DataFrame,
        inputs: Sequence[tuple[DataFrame, np.dtype]],
        handle: Callable[..., Batches],
        schema: str,
    ) -> DataFrame:
        """Run :func:`join_buckets`, first passing ``handle`` the sorted word records that the bucket's pairs need.

        These are the common words, the bucket's own words, and the words requested in ``asked``, which is built with
        :func:`pack_context_requests`.
        """
        word_dtype = self.menu.value.sampling.word_type
        uncommon = _filter_by_kind(self.words, "uncommon")
        lookup_inputs = [
            (uncommon, word_dtype),
            (route_blocks(asked, _REQUEST_DTYPE, self.n_buckets), _REQUEST_DTYPE),
        ]
        requested_words = route_blocks(
            join_buckets(
                lookup_inputs,
                partial(_send_requested_words, self.n_buckets),
                BLOCK_SCHEMA,
            ),
            word_dtype,
            self.n_buckets,
        )
        handle_with_common = partial(_with_common_words, self.menu, handle)
        return join_buckets(
            [(uncommon.union(requested_words), word_dtype), *inputs],
            handle_with_common,
            schema,
        )


def pack_context_requests(pairs: Pairs, n_buckets: int) -> pa.RecordBatch:
    """For each pair of two uncommon words, pack a request to send its context's record to the pair's bucket."""
    uncommon_idx = np.flatnonzero(
        ~is_common(pairs["context"]) & ~is_common(pairs["word"])
    )
    requests = records(
        _REQUEST_DTYPE,
        word=pairs["context"][uncommon_idx],
        bucket=assign_buckets(pairs["word"][uncommon_idx], n_buckets),
    )
    requests = sum_by_key(requests, _request_keys(requests))
    return pack_by_key(requests, requests["word"], n_buckets)


def sample_seatings(
    counts: DataFrame, n_buckets: int, sampling: GibbsSettings
) -> RestaurantFranchise:
    """Run the Gibbs sampler on routed blocks of partial pair counts."""
    sampled = _run_gibbs_sweeps(counts, n_buckets, sampling)
    pairs = sampled.where(_is_kind(*_PAIR_KINDS))
    words = sampled.where(~_is_kind(*_PAIR_KINDS))
    return RestaurantFranchise(
        pairs, words, _broadcast_seating_summary(words, sampling, n_buckets)
    )


@keeping_only_result
def _run_gibbs_sweeps(
    counts: DataFrame, n_buckets: int, sampling: GibbsSettings
) -> DataFrame:
    """Return tagged blocks of the pair counts, each sampled sweep's additional tables, and the final word records."""
    aggregated = materialize(
        map_buckets(
            counts,
            PAIR_DTYPE,
            partial(_sum_pair_counts, n_buckets),
            _TAGGED_BLOCK_SCHEMA,
        )
    )
    word_counts = route_blocks(
        _filter_by_kind(aggregated, "tallies"), _WORD_COUNT_DTYPE, n_buckets
    )
    words = materialize(
        map_buckets(
            word_counts,
            _WORD_COUNT_DTYPE,
            partial(_initialize_seating, sampling, n_buckets),
            _TAGGED_BLOCK_SCHEMA,
        )
    )
    repeated = _filter_by_kind(aggregated, "frequent", "repeated")
    requests = _filter_by_kind(aggregated, "requests")
    outputs = [aggregated]
    with session_settings(counts.sparkSession, _sweep_spark_conf(counts)):
        for sweep in range(sampling.burn_in + sampling.n_samples):
            franchise = RestaurantFranchise(
                repeated, words, _broadcast_seating_summary(words, sampling, n_buckets)
            )
            sample_pairs, sample_parent = (
                partial(step, franchise.menu, sweep)
                for step in (_sample_pair_tables, _sample_parent_tables)
            )
            pair_tables = materialize(
                franchise.beside_words(
                    requests,
                    [(repeated, PAIR_DTYPE)],
                    sample_pairs,
                    _TAGGED_BLOCK_SCHEMA,
                )
            )
            word_counts = route_blocks(
                _filter_by_kind(pair_tables, "tallies"), _WORD_COUNT_DTYPE, n_buckets
            )
            inputs = [
                (_filter_by_kind(words, "common", "uncommon"), sampling.word_type),
                (word_counts, _WORD_COUNT_DTYPE),
            ]
            words = materialize(
                join_buckets(inputs, sample_parent, _TAGGED_BLOCK_SCHEMA)
            )
            franchise.menu.destroy()
            if sweep >= sampling.burn_in:
                outputs.append(pair_tables)
    return words.union(union_all(outputs).where(_is_kind(*_PAIR_KINDS)))


def _sweep_spark_conf(df: DataFrame) -> dict[str, str]:
    """Return Spark settings that reduce the shuffle partitions, as long as every core still gets one."""
    n_partitions = get_shuffle_partitions(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return {
        "spark.sql.shuffle.partitions": str(
            max(n_partitions // _SWEEP_LOAD_FACTOR, min(n_partitions, n_cores))
        )
    }


def _sum_pair_counts(n_buckets: int, pieces: RecordChunks) -> Batches:
    pairs = sum_pieces_by_key(pieces, PAIR_DTYPE, pair_keys, "customers")
    is_frequent = SeatingSummary.is_frequent(pairs)
    is_repeated = pairs["customers"] > 1
    masks_by_kind = {
        "frequent": is_frequent,
        "repeated": ~is_frequent & is_repeated,
        "single": ~is_frequent & ~is_repeated,
    }
    yield from _pack_local_blocks(
        pairs, get_bucket_keys(pairs), n_buckets, masks_by_kind
    )
    yield _tag_blocks(
        "requests", pack_context_requests(pairs.compress(is_repeated), n_buckets)
    )
    yield _pack_word_counts(pairs, 1, pairs["customers"], n_buckets)


def _initialize_seating(
    sampling: GibbsSettings, n_buckets: int, tallies: RecordChunks
) -> Batches:
    """Initialize the seating with one table per pair, which corresponds to Kneser-Ney smoothing."""
    totals = sum_pieces_by_key(
        tallies, _WORD_COUNT_DTYPE, itemgetter("word"), *_WORD_COUNT_DTYPE.names[1:]
    )
    words = records(
        sampling.word_type, **{name: totals[name] for name in _WORD_COUNT_DTYPE.names}
    )
    seating_counts = (
        words["as_context"],
        words["as_dish"],
        sampling.parent.typical_tables(words["as_dish"]),
    )
    return _update_word_seating(words, seating_counts, n_buckets)


def _sample_pair_tables(
    menu: PortableBroadcast, sweep: int, words: np.ndarray, pieces: RecordChunks
) -> Batches:
    """Sample the table count of every repeated pair, conditioned on the parent. This is the first half of a sweep."""
    sampling = menu.value.sampling
    n_buckets = menu.value.n_buckets
    word_keys = words["word"].copy()
    own_tables = words["own_tables"][:, -1].copy()
    parent_probs = menu.value.in_parent(words, seatings=-1)
    for pairs in pieces:
        pairs = pairs.compress(pairs["customers"] > 1)
        context_idx, word_idx = (
            places(word_keys, pairs[field]) for field in ("context", "word")
        )
        new_table_weights = sample_new_table_weights(
            sampling.contexts,
            own_tables[context_idx],
            sampling.keys(sweep, 0, pairs["context"]),
        )
        weights = new_table_weights * parent_probs[word_idx]
        keys = sampling.keys(sweep, 1, pair_keys(pairs))
        tables = sample_table_counts(
            pairs["customers"], weights, sampling.contexts.discount, keys
        )
        additional = records(
            PAIR_DTYPE,
            context=pairs["context"],
            word=pairs["word"],
            further_tables=tables - 1,
        )[tables > 1]
        yield _pack_word_counts(additional, additional["further_tables"], 0, n_buckets)
        if sweep >= sampling.burn_in:
            is_frequent = SeatingSummary.is_frequent(additional)
            yield from _pack_local_blocks(
                additional,
                get_bucket_keys(additional),
                n_buckets,
                {"frequent": is_frequent, "repeated": ~is_frequent},
            )


def _sample_parent_tables(
    menu: PortableBroadcast, sweep: int, words: np.ndarray, tallies: RecordChunks
) -> Batches:
    """Sample each word's table count in the parent, whose customers are the pairs' tables. This completes a sweep."""
    sampling, additional = menu.value.sampling, sum_pieces_by_key(
        tallies, _WORD_COUNT_DTYPE, itemgetter("word"), *_WORD_COUNT_DTYPE.names[1:]
    )
    additional = lookup_sorted(additional, additional["word"], words["word"])
    own_tables, customers = (
        words[field] + additional[field] for field in ("as_context", "as_dish")
    )
    new_table_weight = sample_new_table_weights(
        sampling.parent,
        menu.value.parent_tables[-1:],
        sampling.keys(sweep, 2, np.zeros(1, np.uint64)),
    )
    weights = np.repeat(new_table_weight / (menu.value.n_words + 1), len(words))
    tables = sample_table_counts(
        customers,
        weights,
        sampling.parent.discount,
        sampling.keys(sweep, 3, words["word"]),
    )
    return _update_word_seating(
        words, (own_tables, customers, tables), menu.value.n_buckets
    )


def _update_word_seating(
    words: np.ndarray, seating_counts: Sequence[np.ndarray], n_buckets: int
) -> Batches:
    """Append the new seating counts to a bucket's words, dropping the oldest, and yield the words and their totals.

    The totals are a single word record whose ``word`` field holds the number of words.
    """
    for name, latest in zip(_SEATING_FIELDS, seating_counts, strict=True):
        words[name] = np.column_stack([words[name][:, 1:], latest])
    masks_by_kind = {
        "common": is_common(words["word"]),
        "uncommon": ~is_common(words["word"]),
    }
    yield from _pack_local_blocks(words, words["word"], n_buckets, masks_by_kind)
    sums = _sum_all_words(words)
    sums["word"] = len(words)
    yield _tag_blocks("sums", _pack_single_block(sums))


def _broadcast_seating_summary(
    words: DataFrame, sampling: GibbsSettings, n_buckets: int
) -> PortableBroadcast:
    """Collect and broadcast the common words and the totals over all words, which each task pre-aggregates."""
    word_dtype = sampling.word_type

    def unpack_common_and_sums(blocks: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
        return [
            _unpack_to_array(blocks.filter(pc.equal(blocks["kind"], kind)), word_dtype)
            for kind in ("common", "sums")
        ]

    def pre_aggregate(batches: Batches) -> Batches:
        for common, sums in map(unpack_common_and_sums, batches):
            yield from (
                _tag_blocks("common", _pack_single_block(common)),
                _tag_blocks("sums", _pack_single_block(_sum_all_words(sums))),
            )

    common, sums = unpack_common_and_sums(
        map_batches(
            words.where("kind != 'uncommon'"), pre_aggregate, _TAGGED_BLOCK_SCHEMA
        ).toArrow()
    )
    totals = (
        int(sums["word"].sum()),
        int(sums["count"].sum()),
        *(sums[name].sum(axis=0) for name in _SEATING_FIELDS[1:]),
    )
    summary = SeatingSummary(
        sampling,
        n_buckets,
        _pack_single_block(sum_by_key(common, common["word"])),
        *totals,
    )
    return PortableBroadcast(words.sparkSession, summary)


def _pack_word_counts(
    pairs: np.ndarray,
    tables: np.ndarray | int,
    counts: np.ndarray | int,
    n_buckets: int,
) -> pa.RecordBatch:
    """Aggregate the pairs' contributions to their contexts and words, and pack them as one record per word."""
    all_keys = np.concatenate([pairs["context"], pairs["word"]])
    common_codes = np.arange(
        all_keys.max(initial=0, where=is_common(all_keys)) + 1, dtype=np.uint64
    )
    uncommon = np.sort(all_keys[~is_common(all_keys)])
    words = np.concatenate([common_codes, uncommon[run_start_mask(uncommon)]])
    word_counts, (context_idx, word_idx) = records(
        _WORD_COUNT_DTYPE, word=words
    ), np.split(places(words, all_keys), 2)
    for name, rows, increments in (
        ("as_context", context_idx, tables),
        ("as_dish", word_idx, tables),
        ("count", word_idx, counts),
    ):
        np.add.at(word_counts[name], rows, increments)
    word_counts = word_counts.compress(
        word_counts["as_context"] + word_counts["as_dish"] > 0
    )
    return _tag_blocks(
        "tallies", pack_by_key(word_counts, word_counts["word"], n_buckets)
    )


def _send_requested_words(
    n_buckets: int, words: np.ndarray, asked: RecordChunks
) -> Batches:
    words = sum_by_key(words, words["word"])
    asked = sum_pieces_by_key(asked, _REQUEST_DTYPE, _request_keys)
    matches = lookup_sorted(words, words["word"], asked["word"])
    yield pack_by_bucket(
        matches.compress(matches["count"] > 0),
        asked["bucket"][matches["count"] > 0],
        n_buckets,
    )


def _with_common_words(
    menu: PortableBroadcast,
    handle: Callable[..., Batches],
    words: np.ndarray,
    *others: RecordChunks,
) -> Batches:
    return handle(
        concat_records(
            [menu.value.common, sum_by_key(words, words["word"])], words.dtype
        ),
        *others,
    )


def _request_keys(asked: np.ndarray) -> np.ndarray:
    return asked["word"] + asked["bucket"]


def _sum_all_words(words: np.ndarray) -> np.ndarray:
    return sum_by_key(words, np.zeros(len(words), np.int64), *words.dtype.names)


def _pack_local_blocks(
    rows: np.ndarray,
    keys: np.ndarray,
    n_buckets: int,
    masks_by_kind: dict[str, np.ndarray],
) -> Batches:
    """Pack the rows of each kind into tagged blocks for the bucket they are already in."""
    buckets = assign_buckets(keys, n_buckets)
    return (
        _tag_blocks(kind, pack_by_bucket_range(rows.compress(mask), buckets[mask]))
        for kind, mask in masks_by_kind.items()
    )


def _tag_blocks(kind: str, blocks: pa.RecordBatch) -> pa.RecordBatch:
    return blocks.append_column("kind", pa.repeat(kind, len(blocks)))


def _is_kind(*kinds: str) -> Column:
    return F.col("kind").isin(*kinds)


def _filter_by_kind(blocks: DataFrame, *kinds: str) -> DataFrame:
    return blocks.where(_is_kind(*kinds)).drop("kind")


def _pack_single_block(rows: np.ndarray) -> pa.RecordBatch:
    return pack_by_bucket_range(rows, np.zeros(len(rows), np.int64))


def _unpack_to_array(blocks: pa.RecordBatch | pa.Table, dtype: np.dtype) -> np.ndarray:
    return concat_records([np.empty(0, dtype), *unpack_blocks(blocks, dtype)], dtype)

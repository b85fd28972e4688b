"""Weighted mixing of data sources, using only built-in DataFrame functions.

1. Allocate the word budget by weight, capped at a maximum number of epochs per source.
2. Sample whole epochs of each source plus a random partial epoch, and split the resulting stream into blocks.
3. Distribute each source's exact block count across the shards with a splitting tree.
4. Assign each shard its range of a permutation of the source's blocks, and shuffle the documents within each shard.

Only ids and sizes are shuffled until the texts are joined back, and no task holds a whole source or all the sources.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.corpus import WORD_PATTERN, passthrough_columns, deduplicate_by_key
from caseflow.llm.queues import with_exclusive_prefix_sum
from caseflow.llm.splitting_tree import split_quotas
from caseflow.operators.joins import balanced_join
from caseflow.operators.ordering import with_row_number
from caseflow.sources.workspace import keeping_only_result, materialize

# A prime larger than any block count, so multiplying by it modulo that count permutes the blocks.
_STRIDE = 999_999_999_989
_BYTES_PER_SOURCE = 64

Weighting = Callable[[DataFrame], DataFrame]


def weights_from_table(weights: DataFrame) -> Weighting:
    """Look up weights in a ``source``/``weight`` table with a null-safe join. Duplicate sources use the max weight."""
    max_weights = weights.groupBy(F.col("source").alias("listed")).agg(
        F.max("weight").alias("weight")
    )
    return lambda sources: sources.join(
        max_weights, F.col("source").eqNullSafe(F.col("listed")), "left"
    ).drop("listed")


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Assign weights by cycling through ``pattern``, with sources in code point order and nulls last."""
    weight = F.lit([float(weight) for weight in pattern])[
        F.col("source_no") % len(pattern)
    ]
    return lambda sources: sources.withColumn("weight", weight)


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture of sources.

    ``sizes`` has one row per document: ``doc_id``, ``size``, ``source``, ``source_size`` and the source's ``target``.
    ``draws`` has one row per sample: ``doc_id``, ``epoch``, ``shard`` and ``position`` within that shard.
    """

    sizes: DataFrame
    draws: DataFrame

    def taken_words(self) -> DataFrame:
        """Return ``sizes`` with ``taken``, the number of words sampled from each document, including repeats.

        The ``shards`` and ``positions`` arrays give the location of each sample.
        """
        locations = self.draws.groupBy("doc_id").agg(
            F.collect_list(F.struct("shard", "position")).alias("places")
        )
        sorted_locations = F.sort_array(F.coalesce("places", F.array()))
        new_columns = {
            "taken": F.col("size") * F.size(sorted_locations),
            "shards": sorted_locations["shard"],
            "positions": sorted_locations["position"],
        }
        return (
            self.sizes.join(locations, "doc_id", "left")
            .withColumns(new_columns)
            .drop("places")
        )

    def documents(self, docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Join samples to their ``text``, ``source`` and ``keep`` columns, partitioned by shard and sorted by position."""
        keep = passthrough_columns(keep, "text", "source", *self.draws.columns)
        sampled_docs = self.draws.join(
            deduplicate_by_key(docs, "doc_id", "text", "source", *keep), "doc_id"
        )
        return sampled_docs.repartition("shard").sortWithinPartitions(
            "shard", "position"
        )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: int = 4,
    shard_words: int = 250_000,
    block_words: int = 2_000,
    seed: int = 0,
) -> Mixture:
    """Sample ``budget`` times the word count of ``docs``, split among sources by the ``weight`` from ``weighting``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other sources
    by weight. Documents are sampled whole, so each source ends up within half a document of its target. Null is treated
    as a separate source. Sources whose weight is not a positive number are not sampled. A null or blank text has size 0
    and is never sampled. See :mod:`caseflow.llm` for the handling of ids, other columns and empty tables.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    sizes = materialize(
        deduplicate_by_key(docs, "doc_id", "text", "source").select(
            "doc_id", "source", word_count.alias("size")
        )
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_row_number(sources, ["source"], "source_no").withColumn(
        "source_no", F.col("source_no") - 1
    )
    targets = _with_source_targets(materialize(weighting(sources)), budget, max_epochs)
    name_bytes = F.coalesce(F.octet_length("source"), F.lit(0))
    n_words, n_bytes = targets.agg(
        F.round(F.sum("target"), 1), F.sum(name_bytes + _BYTES_PER_SOURCE)
    ).first()
    sizes = balanced_join(
        sizes, targets, ["source"], row_id=["doc_id"], facts_bytes=n_bytes or 0
    )
    samples = _shuffle_samples(
        sizes, max(ceil((n_words or 0) / shard_words), 1), block_words, seed
    )
    return Mixture(
        sizes.select("doc_id", "size", "source", "source_size", "target"), samples
    )


def _with_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute source targets by water-filling: raise a common words-per-weight level, subject to each source's cap.

    Each iteration divides the budget left by the capped sources among the rest, until the level stops increasing.
    This is Newton's method on a concave function, so it converges in few iterations for any number of sources.
    """
    raw_weight = F.col("weight").cast("double")
    weight = F.when(
        (raw_weight > 0) & (raw_weight < float("inf")), raw_weight
    ).otherwise(0.0)
    cap = (F.col("source_size") * max_epochs * F.signum(weight)).cast("double")

    def compute_next_level(level: float) -> float:
        is_below_cap = weight * level < cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_below_cap, 0.0).otherwise(cap)
        )
        return (
            sources.agg(
                F.try_divide(remaining_budget, F.sum(F.when(is_below_cap, weight)))
            ).first()[0]
            or level
        )

    level = 0.0
    while (next_level := compute_next_level(level)) > level:
        level = next_level
    return sources.select(
        "source",
        "source_no",
        "source_size",
        F.least(cap, weight * level).alias("target"),
    )


@keeping_only_result
def _shuffle_samples(
    sizes: DataFrame, n_shards: int, block_words: int, seed: int
) -> DataFrame:
    def seeded_hash(*columns: str) -> Column:
        return F.xxhash64(F.lit(seed), *columns)

    doc_offsets = with_exclusive_prefix_sum(
        sizes.where("size > 0").drop("source"),
        "source_no",
        "size",
        seeded_hash("doc_id"),
        "doc_id",
    )
    epochs = F.sequence(
        F.lit(0), F.floor(F.col("target") / F.col("source_size")).cast("int")
    )
    samples = materialize(
        doc_offsets.withColumn("epoch", F.explode(epochs))
        .withColumn("before", F.col("epoch") * F.col("source_size") + F.col("before"))
        .where("before + size / 2 < target")
        .select(
            "doc_id",
            "epoch",
            "source_no",
            F.expr(f"before DIV {block_words}").alias("block"),
        )
    )
    quotas = materialize(
        samples.groupBy("source_no").agg((F.max("block") + 1).alias("quota"))
    )
    slots = split_quotas(quotas, n_shards, seed)
    n_bytes = _BYTES_PER_SOURCE * quotas.count()
    slots = balanced_join(
        slots, quotas, ["source_no"], row_id=["shard"], facts_bytes=n_bytes
    )
    slots = slots.withColumn(
        "slot", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
    )
    block = F.pmod(
        F.col("slot").cast("decimal(20)") * _STRIDE + seeded_hash("source_no"), "quota"
    ).cast("bigint")
    sharded = samples.join(
        slots.select("source_no", block.alias("block"), "shard"), ["source_no", "block"]
    )
    shard_window = Window.partitionBy("shard").orderBy(
        seeded_hash("doc_id", "epoch"), "doc_id", "epoch"
    )
    return sharded.select(
        "doc_id",
        "epoch",
        "shard",
        (F.row_number().over(shard_window) - 1).alias("position"),
    )

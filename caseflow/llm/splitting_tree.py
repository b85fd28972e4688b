"""Allocate exact source quotas to shards, distributed as in a uniform shuffle, using only the counts.

If all blocks were shuffled and split in two, the per-source counts in the first part would follow the multivariate
hypergeometric distribution. One such sample therefore splits a node's quotas between its two children, which are split
recursively down to single shards (Sanders et al., 2018). Everything here is a Spark SQL expression.

Each tree covers a bounded number of sources. Shard slots are assigned round-robin, with each tree continuing where the
previous one stopped, which determines how many blocks a tree contributes to any range of shards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.columns import eval_once
from caseflow.llm.queues import with_exclusive_prefix_sum

SOURCES_PER_TREE = 256

# Outcomes more than this many standard deviations from the mean have a probability below double precision.
_DEVIATIONS = 9
_MAX_STD_DEVS = 6


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of ``successes`` items appear in ``draws`` draws without replacement from ``population``.

    Uses weighted reservoir sampling in one pass over the outcomes, deriving each weight from the previous one.
    """
    success_rate = F.coalesce(F.try_divide(successes, population), F.lit(0.0))
    mean = draws * success_rate
    margin = _DEVIATIONS * (F.sqrt(mean * (1 - success_rate)) + 1)
    lower_bound = F.greatest(
        F.lit(0), draws - (population - successes), F.floor(mean - margin)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + margin))

    def update_reservoir(acc: Column, k: Column) -> Column:
        total_weight = acc["seen"] + acc["weight"]
        uniform = F.shiftrightunsigned(F.xxhash64(seed, k), 11) / 2.0**53
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        sample = F.when(uniform * total_weight < acc["weight"], k).otherwise(
            acc["kept"]
        )
        return _fields(weight=acc["weight"] * pmf_ratio, seen=total_weight, kept=sample)

    initial = _fields(weight=F.lit(1.0), seen=F.lit(0.0), kept=lower_bound)
    return F.aggregate(
        F.sequence(lower_bound, upper_bound),
        initial,
        update_reservoir,
        lambda acc: acc["kept"],
    )


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Distribute each ``source_no``'s ``quota`` across shards so that shard totals differ by at most one.

    Returns ``shard``, ``source_no``, and the shard's range of ``count`` slots starting at ``first``. A source's ranges
    are disjoint and add up to its quota. Each node holds one entry per source of its tree that has slots in that node.
    """
    entry = _fields(
        source_no=F.col("source_no"),
        first=F.lit(0).cast("bigint"),
        count=F.col("quota"),
    )
    trees = quotas.groupBy(F.expr(f"source_no DIV {SOURCES_PER_TREE}").alias("tree"))
    nodes = trees.agg(
        F.sort_array(F.collect_list(entry)).alias("ranges"),
        F.sum("quota").alias("total"),
    )
    nodes = with_exclusive_prefix_sum(
        nodes.withColumn("shard", F.lit(0)),
        "shard",
        "total",
        F.xxhash64("tree"),
        "tree",
    )
    nodes = nodes.withColumns(
        {"n_shards": F.lit(n_shards), "after": F.col("before") + F.col("total")}
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(
            "tree", "before", "after", F.inline(_split_node(n_shards, seed))
        )
        if level % _MAX_STD_DEVS == 0:
            nodes = nodes.repartition("tree", "shard")
    return nodes.select("shard", F.inline("ranges"))


def _split_node(total_shards: int, seed: int) -> Column:
    """Return a node's non-empty children. Sources are sampled in order, each from the slots that remain."""
    shard = F.col("shard")
    n_shards = F.col("n_shards")
    total = F.col("total")
    left_shards = F.shiftright(n_shards, 1)

    def count_left_blocks(offset_col: str) -> Column:
        remainder = F.greatest(
            F.least(F.col(offset_col) % total_shards - shard, left_shards), F.lit(0)
        )
        return F.expr(f"{offset_col} DIV {total_shards}") * left_shards + remainder

    left_total = count_left_blocks("after") - count_left_blocks("before")

    def sample_left_count(acc: Column, entry: Column) -> Column:
        source_seed = F.xxhash64(F.lit(seed), shard, n_shards, entry["source_no"])
        return eval_once(
            sample_hypergeometric(
                acc["rest"], entry["count"], acc["wanted"], source_seed
            ),
            lambda count: _fields(
                rest=acc["rest"] - entry["count"],
                wanted=acc["wanted"] - count,
                counts=F.array_append(acc["counts"], count),
            ),
        )

    def build_left_range(entry: Column, count: Column) -> Column:
        return _fields(source_no=entry["source_no"], first=entry["first"], count=count)

    def build_right_range(entry: Column, count: Column) -> Column:
        return _fields(
            source_no=entry["source_no"],
            first=entry["first"] + count,
            count=entry["count"] - count,
        )

    def build_children(acc: Column) -> Column:
        left, right = (
            F.filter(
                F.zip_with("ranges", acc["counts"], build_range),
                lambda entry: entry["count"] > 0,
            )
            for build_range in (build_left_range, build_right_range)
        )
        children = F.array(
            _fields(shard=shard, n_shards=left_shards, total=left_total, ranges=left),
            _fields(
                shard=shard + left_shards,
                n_shards=n_shards - left_shards,
                total=total - left_total,
                ranges=right,
            ),
        )
        return F.filter(children, lambda child: child["total"] > 0)

    initial = _fields(
        rest=total, wanted=left_total, counts=F.array().cast("array<bigint>")
    )
    return F.aggregate("ranges", initial, sample_left_count, build_children)


def _fields(**columns: Column) -> Column:
    return F.struct(*(column.alias(name) for name, column in columns.items()))

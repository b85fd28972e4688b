"""Near-duplicate document clustering with an exact, vertically partitioned Jaccard similarity join.

Shingles are ordered globally from rare to common, and this ordering is partitioned into fragments (Rong et al., ICDE
2017). Each document is split into one segment per fragment. The overlap of a pair is counted per fragment, and the
partial counts are summed.

Prefix filtering limits candidates to pairs that share a shingle in their prefixes, but a large cluster of
near-duplicates still produces too many. Documents that share a prefix shingle are therefore first compared with a
single hub document. The remaining pairs are compared only if they are still in different groups, which yields the
same connected components as comparing all pairs. Joins on skewed keys (a common shingle, a hub or a heavily
duplicated set) are structured so that adaptive query execution (AQE) can split the skewed partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.shingles import PARITY_WORDS, find_shared_shingles
from caseflow.operators.components import component_roots
from caseflow.sources.workspace import keeping_only_result, materialize

DOCUMENTS_PER_TILE = 512

# A shingle's global sort key (``place``) is log2 of its document frequency, followed by this many bits of its hash.
_HASH_BITS = 57


@keeping_only_result
def jaccard_groups(
    docs: DataFrame, n: int = 5, percent: int = 80, fragment_bits: int = 1
) -> DataFrame:
    """Cluster documents by linking pairs whose ``n``-word shingle sets have Jaccard similarity >= ``percent`` percent.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.
    Words are ASCII-lowercased and shingles are compared by hash. A text with fewer than ``n`` words is one shingle;
    a null or blank text has no shingles and matches nothing. Each power-of-two frequency band is split into
    ``2 ** fragment_bits`` fragments. See :mod:`caseflow.llm` for the handling of ids, other columns and empty tables.
    """
    if n < 1 or not 0 < percent <= 100:
        raise ValueError("n must be positive and percent between 1 and 100")
    # Identical sets share all their shingles, so a set with a unique shingle includes its id to get a distinct digest.
    digest_cols = "shared", F.when(F.size("shared") < F.col("size"), F.col("doc_id"))
    digest = F.when(
        F.size("shared") > 0,
        F.array(F.xxhash64(F.lit(1), *digest_cols), F.xxhash64(F.lit(2), *digest_cols)),
    )
    sets = materialize(
        find_shared_shingles(docs, n, percent).withColumn("digest", digest)
    )
    linkable = sets.where(F.col("digest").isNotNull())
    first_values = (F.first(name).alias(name) for name in ("size", "shared", "parity"))
    distinct_sets = materialize(
        linkable.groupBy("digest").agg(F.min("doc_id").alias("doc"), *first_values)
    )
    roots = component_roots(
        _find_spanning_links(
            materialize(_rank_shingles_globally(distinct_sets, percent)),
            percent,
            fragment_bits,
        )
    )
    groups = distinct_sets.join(roots, F.col("doc") == F.col("node"), "left")
    grouped = linkable.join(
        groups.selectExpr("digest", "coalesce(parent, doc) AS component_id"), "digest"
    )
    singletons = sets.where(F.col("digest").isNull()).withColumn(
        "component_id", F.col("doc_id")
    )
    return singletons.unionByName(grouped).selectExpr(
        "doc_id", "size AS n_shingles", "component_id"
    )


def _join_aggregate(df: DataFrame, agg_df: DataFrame, key: str) -> DataFrame:
    """Join an aggregate back on its key, rebalancing it as AQE can only split a hot key between two fresh shuffles."""
    return df.join(agg_df.hint("rebalance"), key)


def _rank_shingles_globally(distinct_sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets that could match another set, with the ordered sort keys (``places``) of their shared shingles."""
    postings = distinct_sets.select("doc", F.explode("shared").alias("shingle"))
    counts = postings.groupBy("shingle").count().where("count > 1")
    frequency_band = F.floor(F.log2("count"))
    sort_key = F.shiftleft(frequency_band, _HASH_BITS).bitwiseOR(
        F.shiftrightunsigned("shingle", 64 - _HASH_BITS)
    )
    ordered = (
        _join_aggregate(postings, counts, "shingle")
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(sort_key)).alias("places"),
            F.sum(frequency_band).alias("commonness"),
        )
    )
    set_stats = distinct_sets.select(
        "doc", "size", "parity", (F.col("size") - F.size("shared")).alias("own")
    )
    return ordered.join(set_stats, "doc").where(
        100 * F.size("places").cast("bigint") >= percent * F.col("size")
    )


def _find_spanning_links(
    sets: DataFrame, percent: int, fragment_bits: int
) -> DataFrame:
    """Return a subset of the similar pairs that has the same connected components as the full similarity graph."""
    segments = _split_into_segments(sets, fragment_bits)
    prefixes = _explode_prefixes(sets, percent)
    hubs = (
        prefixes.groupBy("place")
        .agg(F.max("set").alias("hub"), F.count("*").alias("n"))
        .where("n > 1")
    )
    hub_candidates = (
        _join_aggregate(prefixes, hubs, "place")
        .where("doc != hub.doc")
        .where(_passes_positional_filter("hub", "set", percent))
    )
    hub_links = materialize(
        _verify_candidates(hub_candidates.select("hub", "set"), segments, percent)
    )
    groups = hub_links.groupBy(F.col("b").alias("doc")).agg(
        F.max(F.struct("commonness", "a"))["a"].alias("group")
    )
    grouped = materialize(
        sets.join(groups, "doc", "left").withColumn("group", F.coalesce("group", "doc"))
    )
    cross_group_links = _verify_candidates(
        _cross_group_candidates(grouped, percent), segments, percent
    )
    return hub_links.union(cross_group_links).select("a", "b")


def _split_into_segments(sets: DataFrame, fragment_bits: int) -> DataFrame:
    def get_fragment_id(sort_key: Column) -> Column:
        return F.shiftright(sort_key, _HASH_BITS - fragment_bits)

    fragments = sets.select(
        "doc",
        "places",
        F.explode(F.array_distinct(F.transform("places", get_fragment_id))).alias(
            "part"
        ),
    )
    segment = F.filter(
        "places", lambda sort_key: get_fragment_id(sort_key) == F.col("part")
    )
    return fragments.select(
        "doc", F.col("part").alias("fragment"), segment.alias("segment")
    )


def _explode_prefixes(sets: DataFrame, percent: int, *keep: str) -> DataFrame:
    """Return one row per prefix shingle, i.e. one that could be the first that a ``set`` shares with a similar set.

    The maximum ``set`` struct is the one with the most common shingles, which among edited copies is the original.
    """
    prefix_expr = (
        f"slice(places, 1, int(size(places) - ({percent} * size + 99) DIV 100 + 1))"
    )
    stat_exprs = (
        "doc",
        "size",
        "float(commonness / size) AS commonness",
        "size(places) AS n_places",
    )
    exploded = sets.selectExpr(
        *stat_exprs, *keep, f"{prefix_expr} AS prefix"
    ).selectExpr("*", "posexplode(prefix) AS (at, place)")
    set_expr = (
        "struct(commonness, doc, size, bigint(n_places - at) AS remaining) AS set"
    )
    return exploded.selectExpr("place", "doc", set_expr, *keep)


def _meets_jaccard_threshold(overlap: str, size_sum: str, percent: int) -> Column:
    return F.expr(f"{100 + percent} * {overlap} >= {percent} * {size_sum}")


def _passes_positional_filter(a: str, b: str, percent: int) -> Column:
    """Check that both sets have enough shingles left to reach the threshold, if this is their first shared one."""
    return _meets_jaccard_threshold(
        f"least({a}.remaining, {b}.remaining)", f"({a}.size + {b}.size)", percent
    )


def _passes_bitmap_filter(a: str, b: str, percent: int) -> Column:
    """Check that the threshold is reachable, counting each unique shingle and differing parity bit as a mismatch."""
    size_sum = f"({a}.size + {b}.size)"
    hamming_distance = " + ".join(
        f"bit_count({a}.parity[{word}] ^ {b}.parity[{word}])"
        for word in range(PARITY_WORDS)
    )
    return _meets_jaccard_threshold(
        f"shiftright({size_sum} - {a}.own - {b}.own - ({hamming_distance}), 1)",
        size_sum,
        percent,
    )


def _cross_group_candidates(grouped: DataFrame, percent: int) -> DataFrame:
    """Return cross-group candidate pairs by a tiled join of each posting list with its rows outside the largest group."""
    postings = _explode_prefixes(grouped, percent, "group")
    group_sizes = postings.groupBy("place", "group").count().groupBy("place")
    group_sizes = group_sizes.agg(
        F.max(F.struct("count", "group")).alias("main"), F.sum("count").alias("n")
    )
    multi_group_lists = group_sizes.where("main.count < n").selectExpr(
        "place",
        "main.group AS main_group",
        f"ceil((n - main.count) / {DOCUMENTS_PER_TILE}) AS n_rows",
        f"ceil(n / {DOCUMENTS_PER_TILE}) AS n_columns",
    )
    postings = _join_aggregate(postings, multi_group_lists, "place").join(
        grouped.select("doc", "own", "parity"), "doc"
    )
    postings = materialize(
        postings.withColumn("set", F.struct("set.*", "own", "parity")).drop(
            "own", "parity"
        )
    )

    def build_tile_exprs(hashed: str, replicated: str) -> list[str]:
        return [
            f"pmod(xxhash64(doc), n_{hashed}s) AS `{hashed}`",
            f"explode(sequence(0, n_{replicated}s - 1)) AS `{replicated}`",
        ]

    minority_postings = postings.where("group != main_group")
    minority_postings = minority_postings.selectExpr(
        "place",
        "set AS outsider",
        "group AS outer_group",
        *build_tile_exprs("row", "column"),
    )
    all_postings = postings.selectExpr(
        "place", "set", "group", "main_group", *build_tile_exprs("column", "row")
    )
    return (
        minority_postings.join(all_postings, ["place", "row", "column"])
        .where("group = main_group OR group < outer_group")
        .where(
            _passes_positional_filter("set", "outsider", percent)
            & _passes_bitmap_filter("set", "outsider", percent)
        )
        .select("set", "outsider")
    )


def _verify_candidates(
    candidates: DataFrame, segments: DataFrame, percent: int
) -> DataFrame:
    """Keep pairs of set structs whose overlap summed over fragments meets the threshold, with ``a``'s commonness."""
    a, b = candidates.columns
    pairs = candidates.selectExpr(
        f"{a}.doc AS a",
        f"{b}.doc AS b",
        f"{a}.commonness",
        f"{a}.size + {b}.size AS sizes",
    )
    return (
        pairs.distinct()
        .join(segments.toDF("b", "fragment", "of_b"), "b")
        .join(segments.toDF("a", "fragment", "of_a"), ["a", "fragment"])
        .groupBy(*pairs.columns)
        .agg(F.sum(F.size(F.array_intersect("of_a", "of_b"))).alias("overlap"))
        .where(_meets_jaccard_threshold("overlap", "sizes", percent))
        .select("a", "b", "commonness")
    )

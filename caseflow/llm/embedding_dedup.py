"""Find near-duplicate embeddings by range search on a robust-pruned graph.

1. Collapse exact duplicates into one point. Index each point in the two nearest cells of its label, so cells overlap.
2. Build one graph per shard of a cell, then merge each point's adjacency lists across its shards.
3. For each point, search its nearest cells starting from their medoids, then expand through all nodes in range.
4. Verify the candidates in double precision. Tasks emit counts and spanning links, never all pairs.
5. Audit recall against brute force on a sample, and widen the search until recall is high enough.

By the triangle inequality, all points in the core of a large, dense cluster of near-duplicates are linked. Links within
a core are counted from its size, which keeps the work linear. Links to points outside the core are found by search.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.arrays import mix64, counts_to_offsets, rank_in_run
from caseflow.llm.cells import CellPartitioner
from caseflow.llm.corpus import deduplicate_by_key
from caseflow.llm.flat_graph import FlatGraph
from caseflow.llm.vectors import (
    RecallError,
    as_matrix,
    sample_by_hash,
    is_valid_vector,
    steps,
    l2_normalize,
)
from caseflow.operators.batches import Batches, map_batches, map_groups
from caseflow.operators.components import (
    find_local_components,
    with_connected_components,
)
from caseflow.operators.joins import balanced_join
from caseflow.sources.workspace import keeping_only_result, materialize

_log = logging.getLogger(__name__)

_OVERLAP_FACTOR = 2
_CELL_KEYS = ["label", "cell"]
_SHARD_KEYS = [*_CELL_KEYS, "part"]
_SAMPLES_PER_CELL = 64
_MIN_CLUSTER_SAMPLES = 16
_VISITORS_PER_TASK = 8_192
_WIDENINGS = 4
# Expand the range slightly beyond the threshold, so the search can reach matches through near misses.
_SLACK = 0.03
_BYTES_PER_COUNT = 48


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction and search parameters. The centroids are fitted on at most ``max_sample`` points.

    A label has at most ``max_centroids`` squared cells. Beyond that, each cell is split into more shards.
    """

    shard_size: int = 1_024
    max_centroids: int = 4_096
    max_sample: int = 65_536
    degree: int = 16
    alpha: float = 1.2
    beam: int = 16
    probes: int = 3
    audit_size: int = 2_048
    min_recall: float = 0.97


@keeping_only_result
def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Link the vectors in ``embedding`` that have the same ``label`` and a cosine similarity of at least ``threshold``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component), ``kept`` (whether
    that id is the vector's own), and ``audited_recall``: the mean fraction of true links found per audited point, or
    null if those points have no true links. No link is below the threshold. A vector is never linked if its label is
    null, or if it is null, zero or contains a null or non-finite element. Shorter vectors are padded with zeros.
    Ids, other columns and empty tables follow the rules in :mod:`caseflow.llm`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    digest = F.array(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in (1, 2))
    )
    vectors = deduplicate_by_key(embeddings, "vec_id", "embedding", "label")
    vectors = vectors.withColumn(
        "digest",
        F.when(F.col("label").isNotNull() & is_valid_vector("embedding"), digest),
    )
    first_values = [F.first(name).alias(name) for name in ("label", "embedding")]
    points = vectors.where(F.col("digest").isNotNull()).groupBy("digest")
    points = materialize(
        points.agg(
            F.min("vec_id").alias("point"), F.count("*").alias("copies"), *first_values
        )
    )
    matches, recall = _search_with_recall(points.drop("digest"), threshold, settings)
    link_counts = matches.groupBy("point").agg(F.sum("n_vectors").alias("n_vectors"))
    points = points.select("digest", "point", "copies").join(
        link_counts, "point", "left"
    )
    groups = with_connected_components(points, "point", matches.select("point", "root"))
    n_links = F.coalesce("n_vectors", F.lit(0)) + F.coalesce(
        F.col("copies") - 1, F.lit(0)
    )
    component = F.coalesce("component", "vec_id")
    return balanced_join(
        materialize(vectors.select("vec_id", "digest")),
        groups,
        ["digest"],
        row_id=["vec_id"],
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def _search_with_recall(
    points: DataFrame, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, float | None]:
    """Return the search results and their estimated recall, widening the search until it meets ``min_recall``."""
    labels = points.groupBy("label").agg(
        F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")
    )
    labels = materialize(
        labels.withColumn(
            "n_cells", F.ceil(F.col("n") * _OVERLAP_FACTOR / settings.shard_size)
        )
    )
    totals = labels.agg(F.count("*"), F.sum("n"), F.max("width"), F.max("n_cells"))
    n_labels, n_points, n_dims, max_cells = totals.first()
    if not n_labels:
        return (
            points.select(
                "point",
                F.col("point").alias("root"),
                F.col("copies").alias("n_vectors"),
            ),
            None,
        )
    sample = sample_by_hash(
        points, "point", min(_SAMPLES_PER_CELL * max_cells, settings.max_sample), seed=1
    )
    sample = l2_normalize(as_matrix(sample["embedding"], n_dims))
    min_cluster_size = max(
        len(sample) * settings.shard_size // n_points, _MIN_CLUSTER_SAMPLES
    )
    space = _Space(
        CellPartitioner.fit(
            sample, max_cells, settings.max_centroids, threshold, min_cluster_size
        ),
        threshold,
        settings,
    )
    labels = labels.select("label", "n_cells")
    n_bytes = _BYTES_PER_COUNT * n_labels
    labelled = balanced_join(
        points, labels, ["label"], row_id=["point"], facts_bytes=n_bytes
    )
    graph = _merge_shard_graphs(
        _extended(labelled, space.add_homes, homes="array<bigint>", core="bigint"),
        space,
    )
    ground_truth = materialize(_exact_link_counts(points, space))
    for _ in range(_WIDENINGS + 1):
        matches = materialize(_search_graph(graph, space))
        recall = _estimate_recall(matches, ground_truth)
        _log.info(
            "recall %s with a beam of %d and %d probes",
            recall,
            space.settings.beam,
            space.settings.probes,
        )
        if recall is None or recall >= settings.min_recall:
            return matches, recall
        wider_settings = replace(
            space.settings,
            beam=2 * space.settings.beam,
            probes=2 * space.settings.probes,
        )
        space = replace(space, settings=wider_settings)
    raise RecallError(
        f"recall stayed at {recall:.3f}; raise the degree or the shard size"
    )


def _merge_shard_graphs(points: DataFrame, space: "_Space") -> DataFrame:
    """Return one row per point and shard that stores it, with the point's ``neighbours`` merged across its shards."""
    indexed = materialize(points.withColumn("cell", F.explode("homes")))
    indexed = _assign_groups(indexed, "part", 2 * space.settings.shard_size)
    adjacency = map_groups(
        indexed.groupBy(*_SHARD_KEYS),
        space.build_shard,
        "point bigint, neighbours array<bigint>",
    )
    merged_neighbours = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("neighbours")))
    )
    return materialize(
        indexed.join(
            adjacency.groupBy("point").agg(merged_neighbours.alias("neighbours")),
            "point",
        )
    )


def _search_graph(graph: DataFrame, space: "_Space") -> DataFrame:
    """Search each block of a cell's queries against every shard of the cell, so that splitting a cell loses no links.

    Shards in the block's own core are skipped, since :func:`_links_within_cores` counts those links.
    """
    points = graph.where(F.col("cell") == F.col("homes")[0])
    points = points.select("point", "label", "copies", "embedding", "n_cells", "core")
    queries = _extended(points, space.add_probes, probed="array<bigint>").withColumn(
        "cell", F.explode("probed")
    )
    queries = _assign_groups(materialize(queries), "block", _VISITORS_PER_TASK)

    def replicate_to_groups(df: DataFrame, other_df: DataFrame, name: str) -> DataFrame:
        groups = other_df.selectExpr(
            *_CELL_KEYS, "core AS other_core", "n_groups AS n"
        ).distinct()
        df = _join_stats(df, groups, _CELL_KEYS).where("core = 0 OR core != other_core")
        first_id = _first_group_id("other_core")
        return df.withColumn(
            name, F.explode(F.sequence(first_id, first_id + F.col("n") - 1))
        )

    shards = replicate_to_groups(graph, queries, "block")
    blocks = replicate_to_groups(queries, graph, "part")
    cogrouped = shards.groupBy(*_SHARD_KEYS, "block").cogroup(
        blocks.groupBy(*_SHARD_KEYS, "block")
    )
    matches = map_groups(
        cogrouped,
        space.search_shard,
        "point bigint, root bigint, n_points bigint, n_vectors bigint",
    )
    return matches.unionByName(_links_within_cores(points))


def _links_within_cores(points: DataFrame) -> DataFrame:
    members = points.where("core > 0").select("point", "label", "core", "copies")
    core_aggs = (
        F.min("point").alias("root"),
        F.count("*").alias("n"),
        F.sum("copies").alias("all_copies"),
    )
    members = _join_stats(
        members, members.groupBy("label", "core").agg(*core_aggs), ["label", "core"]
    )
    return members.selectExpr(
        "point", "root", "n - 1 AS n_points", "all_copies - copies AS n_vectors"
    )


def _assign_groups(df: DataFrame, name: str, size: int) -> DataFrame:
    """Hash the rows of each cell and core into ``n_groups`` of up to about ``size``, with the group id in ``name``."""
    keys = [*_CELL_KEYS, "core"]
    group_counts = df.groupBy(*keys).agg(F.ceil(F.count("*") / size).alias("n_groups"))
    group_id = _first_group_id("core") + F.pmod(F.xxhash64("point", "cell"), "n_groups")
    return _join_stats(df, group_counts, keys).withColumn(name, group_id)


def _first_group_id(core: str) -> Column:
    """Return the first group id of a core. Each core has its own disjoint id range."""
    return F.shiftleft(core, 32)


def _join_stats(df: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    stats = materialize(stats)
    return balanced_join(
        df,
        stats,
        keys,
        "inner",
        ["point"],
        facts_bytes=_BYTES_PER_COUNT * stats.count(),
    )


def _extended(
    df: DataFrame, append_columns: Callable[[Batches], Batches], **column_types: str
) -> DataFrame:
    """Apply ``append_columns`` to each batch, extending the schema with ``column_types``."""
    new_columns = {
        name: F.lit(None).cast(data_type) for name, data_type in column_types.items()
    }
    return map_batches(df, append_columns, df.withColumns(new_columns).schema)


def _exact_link_counts(points: DataFrame, space: "_Space") -> DataFrame:
    """For a sample of points, count by brute force the other points with the same label within the threshold."""
    points = points.withColumn("label", F.xxhash64("label"))
    sample = sample_by_hash(points, "point", space.settings.audit_size, seed=2)
    ids = sample["point"].to_numpy()
    labels = sample["label"].to_numpy()
    unit_vectors = space.units(sample)

    def count_links(batches: Batches) -> Batches:
        counts = np.zeros(len(ids), np.int64)
        for batch in steps(batches):
            comparable = (labels[:, None] == batch["label"].to_numpy()) & (
                ids[:, None] != batch["point"].to_numpy()
            )
            counts += (
                comparable & (unit_vectors @ space.units(batch).T >= space.threshold)
            ).sum(axis=1)
        yield pa.record_batch({"point": ids[counts > 0], "n_true": counts[counts > 0]})

    return map_batches(points, count_links, "point bigint, n_true bigint")


def _estimate_recall(matches: DataFrame, ground_truth: DataFrame) -> float | None:
    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    counts = matches.select("point", "n_points").unionByName(
        ground_truth, allowMissingColumns=True
    )
    recalls = counts.groupBy("point").agg(
        F.try_divide(sum_or_zero("n_points"), sum_or_zero("n_true")).alias("share")
    )
    return recalls.agg(F.avg("share")).first()[0]


@dataclass(frozen=True)
class _Space:
    """The search configuration sent to executors, and the functions that their tasks run."""

    cells: CellPartitioner
    threshold: float
    settings: GraphSettings

    def units(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return l2_normalize(as_matrix(rows["embedding"], self.cells.centroids.shape[1]))

    def nearest_cells(self, batch: pa.RecordBatch, count: int) -> pa.ListArray:
        cells = self.cells.nearest(
            self.units(batch), batch["n_cells"].to_numpy(), count
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets((cells >= 0).sum(axis=1)), cells[cells >= 0]
        )

    def add_homes(self, batches: Batches) -> Batches:
        for batch in steps(batches):
            cores = pa.array(self.cells.cores(self.units(batch), self.threshold))
            yield batch.append_column(
                "homes", self.nearest_cells(batch, _OVERLAP_FACTOR)
            ).append_column("core", cores)

    def add_probes(self, batches: Batches) -> Batches:
        for batch in steps(batches):
            yield batch.append_column(
                "probed", self.nearest_cells(batch, self.settings.probes)
            )

    def build_shard(self, shard: pa.Table) -> pa.Table:
        shard = shard.take(np.argsort(mix64(shard["point"].to_numpy())))
        edges = FlatGraph.build(
            self.units(shard),
            self.settings.degree,
            self.settings.beam,
            self.settings.alpha,
        ).edges
        neighbour_ids = shard["point"].to_numpy()[edges[edges >= 0]]
        neighbours = pa.ListArray.from_arrays(
            counts_to_offsets((edges >= 0).sum(axis=1)), neighbour_ids
        )
        return pa.table({"point": shard["point"], "neighbours": neighbours})

    def search_shard(self, shard: pa.Table, queries: pa.Table) -> pa.Table:
        """Return each point's counts of newly linked points and vectors, and the smallest id in its local component.

        Each link is counted once: when the point with the smaller id searches the first of the other point's cells
        that it probes.
        """
        shard = shard.take(np.argsort(mix64(shard["point"].to_numpy())))
        ids = shard["point"].to_numpy()
        copies = shard["copies"].to_numpy()
        shard_vectors = self.units(shard)
        graph = FlatGraph.of(
            shard_vectors,
            _build_shard_edges(shard, _OVERLAP_FACTOR * self.settings.degree),
        )
        primary_cells = pc.list_element(shard["homes"], 0).to_numpy()
        cell = shard["cell"][0].as_py()
        results = []
        for batch in steps(queries.to_batches()):
            query_ids = batch["point"].to_numpy()
            query_vectors = self.units(batch)
            queries_f32 = query_vectors.astype(np.float32)
            query_nodes = _lookup_node_indices(batch["point"], shard)
            visited = graph.search(queries_f32, self.settings.beam, query_nodes)
            reached = graph.expand_range(
                queries_f32, visited, self.threshold - _SLACK
            ) & (query_ids[:, None] < ids)
            for probed in as_matrix(
                batch["probed"], self.settings.probes, np.int64, fill=cell
            ).T:
                reached &= (probed[:, None] != primary_cells) | (primary_cells == cell)
            row = np.flatnonzero(reached.any(axis=1))
            column = np.flatnonzero(reached.any(axis=0))
            linked = reached[np.ix_(row, column)] & (
                query_vectors[row] @ shard_vectors[column].T >= self.threshold
            )
            results.append(
                _summary(
                    linked,
                    query_ids[row],
                    batch["copies"].to_numpy()[row],
                    ids[column],
                    copies[column],
                )
            )
        return pa.concat_tables(results)


def _lookup_node_indices(points: pa.Array, shard: pa.Table) -> np.ndarray:
    """Return each point's row index in the shard, or -1 if it is absent."""
    return pc.index_in(points, shard["point"].combine_chunks()).fill_null(-1).to_numpy()


def _build_shard_edges(shard: pa.Table, degree: int) -> np.ndarray:
    targets = _lookup_node_indices(pc.list_flatten(shard["neighbours"]), shard)
    sources = np.repeat(
        np.arange(len(shard)), pc.list_value_length(shard["neighbours"]).to_numpy()
    )[targets >= 0]
    edges = np.full((len(shard), degree), -1)
    edges[sources, rank_in_run(sources)] = targets[targets >= 0]
    return edges


def _summary(
    linked: np.ndarray,
    row_ids: np.ndarray,
    row_copies: np.ndarray,
    column_ids: np.ndarray,
    column_copies: np.ndarray,
) -> pa.Table:
    """Summarize a link matrix as one row per linked point on either axis, with its component root and link counts."""
    row, column = np.nonzero(linked)
    ids, roots = find_local_components(
        np.column_stack([row_ids[row], column_ids[column]])
    )
    n_points = np.append(linked.sum(axis=1), linked.sum(axis=0))
    n_vectors = np.append(linked @ column_copies, row_copies @ linked)[n_points > 0]
    points = np.append(row_ids, column_ids)[n_points > 0]
    roots = roots[np.searchsorted(ids, points)]
    return pa.table(
        {
            "point": points,
            "root": roots,
            "n_points": n_points[n_points > 0],
            "n_vectors": n_vectors,
        }
    )

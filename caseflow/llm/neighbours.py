"""Approximate maximum inner product search using an inverted file (IVF) index with adaptive list scanning.

Each vector is assigned to the inverted list of its nearest centroid, rotated and split into column blocks. The lists
are concatenated and partitioned into equal-sized shards, so a large list spans many shards. A query is routed only to
the shards of the lists it probes, in two waves. The first scans the nearest lists to get a score threshold (the
``bar`` column). The second scans the remaining lists, pruning those whose norm and angle bounds cannot reach that
threshold. The probe count is tuned against brute-force search on a sample of the queries, and recall is then measured
on a held-out sample.
"""

import logging
from dataclasses import dataclass, replace
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.columns import nested_literal
from caseflow.llm.arrays import counts_to_offsets, concat_ranges, run_start_mask
from caseflow.llm.corpus import deduplicate_by_key
from caseflow.llm.dimension_scan import TopKMatches, BlockedVectors
from caseflow.llm.vectors import (
    RecallError,
    as_lists,
    as_matrix,
    top_k_indices,
    fit_centroids,
    sample_by_hash,
    is_valid_vector,
    steps,
    l2_normalize,
)
from caseflow.operators.batches import Batches, map_batches, map_groups
from caseflow.operators.joins import balanced_join
from caseflow.operators.ordering import top_n_per_key
from caseflow.sources.tables import empty_table
from caseflow.sources.workspace import keeping_only_result, materialize

_log = logging.getLogger(__name__)

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RESULT_SCHEMA = (
    "query_id bigint, rank int, vec_id bigint, score double, audited_recall double"
)
_ASSIGNMENT_COLUMNS = {"list": "bigint", "norm": "double", "angle": "double"}
_QUERIES_PER_TASK = 2_048
_CANDIDATES_PER_SCAN = 512
_BYTES_PER_SHARD = 32
_WIDENINGS = 3
# In radians. Centroids are stored in single precision, and arccos amplifies rounding error at small angles.
_ANGLE_TOLERANCE = 2e-3


@dataclass(frozen=True)
class IndexSettings:
    """Index build and search parameters. Centroids are fitted on at most ``max_sample`` vectors."""

    max_lists: int = 4_096
    max_sample: int = 65_536
    shard_size: int = 8_192
    block_width: int = 32
    deviations: float = 3.0
    audit_size: int = 400
    tuned_recall: float = 0.97
    min_recall: float = 0.93


@keeping_only_result
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find each query's approximate top ``k`` vectors by inner product. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, a 1-based ``rank`` with ties broken by smaller id, ``vec_id``, the exact double-precision
    ``score``, and the ``audited_recall`` of the whole search. A vector with the same id as the query is excluded. If
    there are at most ``k`` candidates, all are returned. Vectors and queries that are null, all zero or contain a null
    or non-finite component are ignored, and shorter ones are zero-padded. See :mod:`caseflow.llm` for the handling of
    ids, other columns and empty tables.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors = deduplicate_by_key(vectors, "vec_id", "embedding").where(
        is_valid_vector("embedding")
    )
    queries = materialize(
        deduplicate_by_key(queries, "vec_id", "embedding").where(
            is_valid_vector("embedding")
        )
    )
    (n_vectors, vector_dim), (n_queries, query_dim) = (
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (vectors, queries)
    )
    if not n_vectors or not n_queries:
        return empty_table(vectors.sparkSession, _RESULT_SCHEMA)
    index, stored = _build_index(
        vectors, n_vectors, max(vector_dim, query_dim), k, settings
    )
    audit_queries = sample_by_hash(queries, "vec_id", settings.audit_size, seed=2)
    ground_truth = _brute_force_search(stored, audit_queries, index)
    index = replace(
        index, probes=_tune_probe_count(index, audit_queries[::2], ground_truth)
    )
    for _ in range(_WIDENINGS + 1):
        results = materialize(_search_index(stored, queries, index))
        recall = _compute_recall(
            results, audit_queries[len(audit_queries) > 1 :: 2], ground_truth
        )
        _log.info(
            "recall %.4f with %d of %d lists",
            recall,
            index.probes,
            len(index.centroids),
        )
        if recall >= settings.min_recall:
            return results.withColumn("audited_recall", F.lit(recall))
        index = replace(index, probes=2 * index.probes, deviations=2 * index.deviations)
    raise RecallError(f"recall stayed at {recall:.3f}")


@dataclass(frozen=True)
class _IvfIndex:
    """Index metadata and executor-side operations. List i occupies slots ``list_bounds[i]:list_bounds[i + 1]``.

    Its vectors have a norm of at most ``max_norms[i]`` and an angle to the centroid of at most ``max_angles[i]``.
    """

    centroids: np.ndarray
    rotation: np.ndarray
    scale: float
    k: int
    settings: IndexSettings
    deviations: float
    list_bounds: np.ndarray | None = None
    max_norms: np.ndarray | None = None
    max_angles: np.ndarray | None = None
    probes: int = 1

    @property
    def block_names(self) -> dict[str, slice]:
        step = self.settings.block_width
        return {
            f"block_{start}": slice(start, start + step)
            for start in range(0, len(self.rotation), step)
        }

    def originals(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return as_matrix(rows["embedding"], len(self.rotation))

    def blocks(self, embeddings: np.ndarray) -> list[np.ndarray]:
        rotated = embeddings / self.scale @ self.rotation
        return [
            rotated[:, columns].astype(np.float32)
            for columns in self.block_names.values()
        ]

    def assign(self, batches: Batches) -> Batches:
        for batch in steps(batches):
            embeddings = self.originals(batch)
            cosines = l2_normalize(embeddings) @ self.centroids.T
            assignments = (
                cosines.argmax(axis=1),
                np.linalg.norm(embeddings, axis=1),
                _cosine_to_angle(cosines.max(axis=1)),
            )
            columns = [
                *batch.columns,
                *assignments,
                *map(as_lists, self.blocks(embeddings)),
            ]
            yield pa.record_batch(
                columns, [*batch.column_names, *_ASSIGNMENT_COLUMNS, *self.block_names]
            )

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and inverted list."""
        min_angles = (
            _cosine_to_angle(l2_normalize(queries) @ self.centroids.T)
            - self.max_angles
            - _ANGLE_TOLERANCE
        )
        norm_products = np.outer(np.linalg.norm(queries, axis=1), self.max_norms)
        return norm_products * (np.cos(np.clip(min_angles, 0, np.pi / 2)) + 1e-9)

    def route(self, is_first_wave: bool, batches: Batches) -> Batches:
        """Emit one row per query and shard with the lists to scan. The first wave extends to cover ``k`` candidates."""
        sizes = np.diff(self.list_bounds)
        shard_size = self.settings.shard_size
        first_shards = self.list_bounds[:-1] // shard_size
        last_shards = (self.list_bounds[1:] - 1) // shard_size
        for batch in steps(batches):
            embeddings = self.originals(batch)
            rank = np.arange(len(sizes))
            ranked = top_k_indices(embeddings @ self.centroids.T, len(sizes))
            is_near = (rank < isqrt(self.probes)) | (
                np.cumsum(sizes[ranked], axis=1) - sizes[ranked] <= self.k
            )
            probed = np.empty(ranked.shape, bool)
            np.put_along_axis(
                probed,
                ranked,
                is_near if is_first_wave else ~is_near & (rank < self.probes),
                axis=1,
            )
            can_reach_threshold = (
                self.ceilings(embeddings) >= batch["bar"].to_numpy()[:, None]
            )
            query_idx, list_ids = np.nonzero(probed & can_reach_threshold & (sizes > 0))
            n_shards = last_shards[list_ids] - first_shards[list_ids] + 1
            shards = concat_ranges(first_shards[list_ids], n_shards)
            query_idx = np.repeat(query_idx, n_shards)
            list_ids = np.repeat(list_ids, n_shards)
            run_starts = np.flatnonzero(
                run_start_mask(query_idx) | run_start_mask(shards)
            )
            routed_queries = batch.take(query_idx[run_starts]).append_column(
                "shard", pa.array(shards[run_starts])
            )
            yield routed_queries.append_column(
                "lists",
                pa.ListArray.from_arrays(
                    np.append(run_starts, len(list_ids)), list_ids
                ),
            )

    def scan_shard(self, shard: pa.Table, routed_queries: pa.Table) -> pa.Table:
        widths = {
            name: len(self.rotation[columns])
            for name, columns in self.block_names.items()
        }
        blocks = [
            as_matrix(shard[name], width, np.float32) for name, width in widths.items()
        ]
        stored = BlockedVectors(
            shard["vec_id"].to_numpy(), self.originals(shard), blocks
        )
        embeddings = self.originals(routed_queries)
        queries = BlockedVectors(
            routed_queries["vec_id"].to_numpy(), embeddings, self.blocks(embeddings)
        )
        top_k = TopKMatches(
            queries,
            routed_queries["bar"].to_numpy(),
            self.k,
            self.scale,
            self.deviations,
        )
        query_idx = np.repeat(
            np.arange(len(routed_queries)),
            pc.list_value_length(routed_queries["lists"]).to_numpy(),
        )
        probed_lists = pc.list_flatten(routed_queries["lists"]).to_numpy()
        stored_lists = shard["list"].to_numpy()
        for list_id in np.unique(probed_lists):
            list_queries = query_idx[probed_lists == list_id]
            members = np.flatnonzero(stored_lists == list_id)
            members = members[np.argsort(stored.ids[members])]
            for start in range(0, len(members), _CANDIDATES_PER_SCAN):
                top_k.scan(
                    list_queries,
                    stored.take(members[start : start + _CANDIDATES_PER_SCAN]),
                )
        hits = np.nonzero(top_k.scores > -np.inf)
        return pa.table(
            {
                "query_id": queries.ids[hits[0]],
                "vec_id": top_k.ids[hits],
                "score": top_k.scores[hits],
            }
        )


def _cosine_to_angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _build_index(
    vectors: DataFrame, count: int, dim: int, k: int, settings: IndexSettings
) -> tuple[_IvfIndex, DataFrame]:
    """Build the index and return it with the vectors, each annotated with its list, column blocks and shard."""
    n_lists = min(isqrt(count), settings.max_lists)
    sample = as_matrix(
        sample_by_hash(vectors, "vec_id", min(64 * n_lists, settings.max_sample), 1)[
            "embedding"
        ],
        dim,
    )
    rotation = np.linalg.qr(np.random.default_rng(0).standard_normal((dim, dim))).Q
    scale = vectors.agg(
        F.max(F.greatest(F.array_max("embedding"), -F.array_min("embedding")))
    ).first()[0]
    index = _IvfIndex(
        fit_centroids(l2_normalize(sample), n_lists),
        rotation,
        scale,
        k,
        settings,
        settings.deviations,
    )
    new_columns = _ASSIGNMENT_COLUMNS | dict.fromkeys(index.block_names, "array<float>")
    schema = vectors.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in new_columns.items()}
    ).schema
    stored = materialize(map_batches(vectors, index.assign, schema))
    sizes, norms, angles = np.zeros((3, len(index.centroids)))
    for list_id, *stats in (
        stored.groupBy("list")
        .agg(F.count("*"), F.max("norm"), F.max("angle"))
        .collect()
    ):
        sizes[list_id], norms[list_id], angles[list_id] = stats
    bounds = counts_to_offsets(sizes)
    start, end = (
        nested_literal(bounds.tolist(), "array<bigint>")[F.col("list") + offset]
        for offset in (0, 1)
    )
    slot = start + F.pmod(F.xxhash64("vec_id"), end - start)
    sharded = stored.drop("norm", "angle").withColumn(
        "shard", F.floor(slot / settings.shard_size)
    )
    return (
        replace(index, list_bounds=bounds, max_norms=norms, max_angles=angles),
        sharded,
    )


def _search_index(stored: DataFrame, queries: DataFrame, index: _IvfIndex) -> DataFrame:
    """Search in two waves. A query with under ``k`` first-wave matches has scanned every vector and skips the second."""
    initial_queries = queries.withColumn("bar", F.lit(-np.inf))
    first_wave = materialize(
        _top_k_per_query(
            _probe_shards(stored, initial_queries, index, is_first_wave=True), index.k
        )
    )
    thresholds = first_wave.where(F.col("rank_no") == index.k).selectExpr(
        "query_id AS vec_id", "score AS bar"
    )
    second_wave = _probe_shards(
        stored, queries.join(thresholds, "vec_id"), index, is_first_wave=False
    )
    top_k = _top_k_per_query(
        first_wave.drop("rank_no").unionByName(second_wave), index.k
    )
    return top_k.select("query_id", F.col("rank_no").alias("rank"), "vec_id", "score")


def _probe_shards(
    stored: DataFrame, queries: DataFrame, index: _IvfIndex, is_first_wave: bool
) -> DataFrame:
    """Run one wave and return each query's top matches from every shard it is routed to."""
    new_columns = {
        "shard": F.lit(None).cast("bigint"),
        "lists": F.lit(None).cast("array<bigint>"),
    }
    routed_queries = materialize(
        map_batches(
            queries,
            partial(index.route, is_first_wave),
            queries.withColumns(new_columns).schema,
        )
    )
    task_counts = routed_queries.groupBy("shard").agg(
        F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("n_tasks")
    )
    n_bytes = _BYTES_PER_SHARD * (
        index.list_bounds[-1] // index.settings.shard_size + 1
    )
    stored, routed_queries = (
        balanced_join(
            df, task_counts, ["shard"], "inner", ["vec_id"], facts_bytes=n_bytes
        )
        for df in (stored, routed_queries)
    )
    stored = stored.withColumn(
        "task", F.explode(F.sequence(F.lit(0), F.col("n_tasks") - 1))
    ).drop("n_tasks")
    routed_queries = routed_queries.withColumn(
        "task", F.pmod(F.xxhash64("vec_id"), "n_tasks")
    ).drop("n_tasks")
    cogrouped = stored.groupBy("shard", "task").cogroup(
        routed_queries.groupBy("shard", "task")
    )
    return map_groups(cogrouped, index.scan_shard, _MATCH_SCHEMA)


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(matches, ["query_id"], [F.desc("score"), "vec_id"], k)


def _brute_force_search(
    stored: DataFrame, audit_queries: pa.Table, index: _IvfIndex
) -> pa.Table:
    """Return the exact top matches for a small query sample, with the inverted list of each match."""
    query_ids = audit_queries["vec_id"].to_numpy()
    embeddings = index.originals(audit_queries)

    def top_k_per_batch(batches: Batches) -> Batches:
        for batch in steps(batches):
            scores = np.where(
                query_ids[:, None] != batch["vec_id"].to_numpy(),
                embeddings @ index.originals(batch).T,
                -np.inf,
            )
            top_k = top_k_indices(scores, index.k)
            query_idx, rank = np.nonzero(np.take_along_axis(scores, top_k, 1) > -np.inf)
            row = top_k[query_idx, rank]
            columns = [
                query_ids[query_idx],
                batch["vec_id"].take(row),
                scores[query_idx, row],
                batch["list"].take(row),
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score", "list"])

    matches = map_batches(
        stored.select("vec_id", "embedding", "list"),
        top_k_per_batch,
        f"{_MATCH_SCHEMA}, list bigint",
    )
    return _top_k_per_query(matches, index.k).toArrow()


def _tune_probe_count(
    index: _IvfIndex, queries: pa.Table, ground_truth: pa.Table
) -> int:
    """Return the smallest probe count whose lists cover a ``tuned_recall`` fraction of these queries' true matches."""
    ground_truth = ground_truth.filter(
        pc.is_in(ground_truth["query_id"], queries["vec_id"].combine_chunks())
    )
    query_idx = pc.index_in(
        ground_truth["query_id"], queries["vec_id"].combine_chunks()
    ).to_numpy()
    list_ranks = np.argsort(
        top_k_indices(
            index.originals(queries) @ index.centroids.T, len(index.centroids)
        ),
        axis=1,
    )
    required_probes = (
        np.append(list_ranks[query_idx, ground_truth["list"].to_numpy()], 0) + 1
    )
    return int(
        np.quantile(required_probes, index.settings.tuned_recall, method="higher")
    )


def _compute_recall(
    results: DataFrame, queries: pa.Table, ground_truth: pa.Table
) -> float:
    """Compute recall@k for these queries. Any result scoring at least as high as the worst true match is a hit."""
    query_ids = queries["vec_id"].combine_chunks()
    ground_truth = ground_truth.filter(pc.is_in(ground_truth["query_id"], query_ids))
    thresholds = ground_truth.group_by("query_id").aggregate([("score", "min")])
    results = (
        results.where(F.col("query_id").isin(query_ids.to_pylist()))
        .toArrow()
        .join(thresholds, "query_id", join_type="inner")
    )
    score = results["score"].to_numpy()
    threshold = results["score_min"].to_numpy()
    return (
        float((score >= threshold - 1e-12 * abs(threshold)).sum() / len(ground_truth))
        if len(ground_truth)
        else 1.0
    )

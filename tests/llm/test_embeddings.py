"""Tests for embedding near-deduplication and nearest-neighbour search against brute-force results."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from caseflow.llm import embedding_dedup, neighbours
from caseflow.llm.cells import CellPartitioner
from caseflow.llm.dimension_scan import (
    TopKMatches,
    BlockedVectors,
    prune_candidate_pairs,
)
from caseflow.llm.embedding_dedup import GraphSettings, embedding_groups
from caseflow.llm.flat_graph import FlatGraph
from caseflow.llm.neighbours import IndexSettings, nearest_neighbours
from caseflow.llm.queries import embedding_duplicates
from caseflow.llm.vectors import RecallError, as_lists, l2_normalize
from caseflow.operators.components import find_local_components
from tests.support import make_df, collect_sorted

pytestmark = pytest.mark.usefixtures("spark")

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("-inf")],
]


def make_embeddings_df(rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of (vec_id, embedding, label) rows, with extra columns to expose name collisions."""
    colliding_cols = (
        f"'x' AS `{name}`"
        for name in ("point", "cell", "digest", "list", "shard", "score", "rank")
    )
    return make_df("vec_id bigint, embedding array<float>, label int", rows).selectExpr(
        "*", *colliding_cols
    )


def make_near_duplicates(
    rng: np.random.Generator, originals: np.ndarray, noise: float
) -> np.ndarray:
    return originals + noise * rng.normal(size=originals.shape)


def assert_dedup_precision_and_recall(
    vectors: np.ndarray, labels: np.ndarray, settings: GraphSettings
) -> None:
    rows = list(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    )
    groups_df = embedding_groups(make_embeddings_df(rows), 0.93, settings)
    ids, n_links, component, is_kept, recall = map(
        np.array, zip(*collect_sorted(groups_df), strict=True)
    )
    normalized = l2_normalize(vectors.astype(float))
    adjacency = (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels)
    true_links = adjacency.sum(axis=1) - 1
    true_component = find_local_components(np.argwhere(adjacency))[1]
    assert (n_links <= true_links).all() and (
        true_component[component] == true_component
    ).all()
    assert (
        np.mean(n_links[true_links > 0] / true_links[true_links > 0])
        >= 0.97
        <= recall[0]
    )
    assert (is_kept == (ids == component)).all() and np.mean(
        component == true_component
    ) > 0.98


def test_dedup_precision_and_recall_with_skewed_cell(monkeypatch, as_if_huge):
    monkeypatch.setattr(embedding_dedup, "_VISITORS_PER_TASK", 300)
    rng = np.random.default_rng(0)
    base = rng.normal(size=(800, 32))
    cluster = make_near_duplicates(rng, np.tile(base[0], (500, 1)), 0.1)
    vectors = np.vstack(
        [base, 3 * make_near_duplicates(rng, base[:300], 0.35), base[:40], cluster]
    ).astype(np.float32)
    labels = np.concatenate(
        [np.arange(count) % 2 for count in (800, 300, 40)] + [np.arange(500) // 490]
    )
    assert_dedup_precision_and_recall(vectors, labels, GraphSettings(shard_size=128))


def test_dedup_handles_varying_cluster_density_with_more_cells_than_centroids():
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(1_200, 32)))
    cluster = np.vstack(
        [
            make_near_duplicates(rng, np.tile(base[0], (300, 1)), noise)
            for noise in (0.01, 0.034, 0.05)
        ]
    )
    vectors = np.vstack(
        [base, make_near_duplicates(rng, base[:600], 0.03), cluster, cluster[:50]]
    ).astype(np.float32)
    settings = GraphSettings(shard_size=96, max_centroids=8)
    assert_dedup_precision_and_recall(vectors, np.zeros(len(vectors), int), settings)


def test_partitioner_isolates_dense_cluster_and_balances_remaining_cells():
    rng = np.random.default_rng(0)
    in_cluster = np.arange(30_000) % 3 == 0
    vectors = rng.normal(size=(len(in_cluster), 32))
    normalized = l2_normalize(np.where(in_cluster[:, None], 1 + 0.1 * vectors, vectors))
    partitioner = CellPartitioner.fit(
        normalized[:4_000], n_cells=400, max_centroids=20, threshold=0.93, clump_size=16
    )
    nearest = partitioner.nearest(normalized, np.full(len(normalized), 400), 3)
    sizes = np.unique(
        nearest[~in_cluster & (nearest[:, 0] > 0), 0], return_counts=True
    )[1]
    assert (
        (nearest[in_cluster, 0] == 0).all()
        and len(sizes) == 400
        and sizes.max() < 3 * sizes.mean()
    )
    assert (
        partitioner.nearest(normalized, np.full(len(normalized), 400), 2)
        == nearest[:, :2]
    ).all()
    assert (partitioner.cores(normalized, 0.93) == in_cluster).all()


def test_partitioner_assigns_distinct_core_to_each_dense_cluster():
    rng = np.random.default_rng(6)
    centres = l2_normalize(rng.standard_normal((200, 32)))
    sample = l2_normalize(
        np.repeat(centres, 20, axis=0) + 0.01 * rng.standard_normal((4_000, 32))
    )
    assert sorted(
        CellPartitioner.fit(np.vstack([sample, -centres]), 8, 64, 0.93, 16).cores(
            centres, 0.93
        )
    ) == [*range(1, 201)]


def test_dedup_job_finds_injected_duplicates_and_reports_null_recall_without_duplicates(
    spark, tmp_path
):
    vectors = np.random.default_rng(7).standard_normal((50, 32))
    rows = [
        (id_, vector.tolist(), 1)
        for id_, vector in enumerate([*vectors, vectors[3] + 0.05])
    ]
    for name, input_rows in ("distinct", rows[:50]), ("planted", rows):
        make_embeddings_df(input_rows).write.parquet(
            f"{tmp_path}/{name}/embeddings.parquet"
        )
    distinct_df, injected_df = (
        embedding_duplicates(spark, f"{tmp_path}/{name}")
        for name in ("distinct", "planted")
    )
    assert set(collect_sorted(distinct_df, "n_links", "audited_recall")) == {(0, None)}
    assert collect_sorted(injected_df.where("n_links > 0")) == [
        (3, 1, 3, True, 1.0),
        (50, 1, 3, False, 1.0),
    ]


def test_dedup_does_not_link_invalid_vectors():
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [5.0], 0),
        (3, [1.0, 0.0], 0),
        (4, [1.0, 0.0], 1),
    ]
    rows += [(5, [1.0, 0.0], None), (6, [1.0, 0.0], None), (None, [1.0, 0.0], 0)]
    rows += [(id_, vector, 0) for id_, vector in enumerate(INVALID_VECTORS * 2, 7)]
    actual = collect_sorted(
        embedding_groups(make_embeddings_df(rows)), "vec_id", "n_links", "component_id"
    )
    assert actual == [
        (1, 2, 1),
        (2, 2, 1),
        (3, 2, 1),
        *((id_, 0, id_) for id_ in range(4, 19)),
    ]


def test_graph_search_maintains_recall_with_dense_cluster():
    rng = np.random.default_rng(0)
    base = rng.normal(size=(700, 64))
    graph = FlatGraph.build(
        l2_normalize(
            np.vstack(
                [base, make_near_duplicates(rng, np.tile(base[0], (700, 1)), 0.1)]
            )
        ),
        16,
        16,
        1.2,
    )
    visited = (
        graph.search(
            l2_normalize(make_near_duplicates(rng, base, 0.1)).astype(np.float32), 16
        )
        > -np.inf
    )
    assert visited.diagonal().mean() > 0.9 and visited.mean() < 0.3


def test_nearest_neighbours_have_exact_scores_and_high_recall(monkeypatch, as_if_huge):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TASK", 100)
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3_000, 40)) * rng.uniform(0.5, 2, (3_000, 1))).astype(
        np.float32
    )
    vectors[2_000:] = vectors[0]
    df = make_embeddings_df(
        [(id_, vector, None) for id_, vector in enumerate(vectors.tolist())]
    )
    settings = IndexSettings(shard_size=500, block_width=16)
    result_df = nearest_neighbours(df, df.where("vec_id % 10 = 0"), 10, settings)
    scores = vectors.astype(float) @ vectors.astype(float).T
    matches = defaultdict(list)
    np.fill_diagonal(scores, -np.inf)
    for query, rank, id_, score, _ in collect_sorted(result_df):
        assert rank == len(matches[query]) + 1 and score == pytest.approx(
            scores[query, id_], rel=1e-12
        )
        matches[query].append((-score, id_))
    assert list(matches) == list(range(0, 3_000, 10))
    assert all(
        len(top_k) == 10 and top_k == sorted(top_k) for top_k in matches.values()
    )
    thresholds = np.sort(scores, axis=1)[:, -10] - 1e-9
    assert (
        np.mean(
            [
                -score >= thresholds[query]
                for query in range(0, 2_000, 10)
                for score, _ in matches[query]
            ]
        )
        >= 0.9
    )
    tied_ids = [id_ for _, id_ in matches[2_990] if id_ == 0 or id_ >= 2_000]
    assert tied_ids and tied_ids == [0, *range(2_000, 2_009)][: len(tied_ids)]


def make_clustered_vectors(n_clusters: int, cluster_size: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = make_near_duplicates(
        rng, np.tile(rng.normal(size=(n_clusters, 32)), (cluster_size, 1)), 0.1
    )
    return (
        (vectors * rng.uniform(0.9, 1.1, (len(vectors), 1)))
        .astype(np.float32)
        .astype(float)
    )


def test_routing_prunes_only_shards_that_cannot_reach_score_threshold():
    vectors = make_clustered_vectors(20, 150)
    df = make_embeddings_df(
        [(id_, vector, None) for id_, vector in enumerate(vectors.tolist())]
    )
    index, indexed_df = neighbours._build_index(
        df["vec_id", "embedding"], 3_000, 32, 10, IndexSettings(shard_size=50)
    )
    list_ids = np.array(
        [list_id for _, list_id in collect_sorted(indexed_df, "vec_id", "list")]
    )
    scores = vectors[:100] @ vectors.T
    assert (index.ceilings(vectors[:100])[:, list_ids] >= scores).all()
    index, thresholds = (
        replace(index, probes=len(index.centroids)),
        np.sort(scores, axis=1)[:, -10],
    )
    queries = pa.record_batch(
        {
            "vec_id": np.arange(100),
            "embedding": as_lists(vectors[:100]),
            "bar": thresholds,
        }
    )
    routes = [
        route
        for phase in (True, False)
        for batch in index.route(phase, [queries])
        for route in batch.to_pylist()
    ]
    probed = {
        (route["vec_id"], list_id) for route in routes for list_id in route["lists"]
    }
    assert probed >= {
        (query, list_ids[vec_id])
        for query, vec_id in np.argwhere(scores >= thresholds[:, None])
    }
    assert len(routes) < 0.35 * 100 * 60


def test_threshold_from_another_shard_prunes_lower_scores_and_keeps_ties():
    vectors = make_clustered_vectors(20, 30)
    candidates = BlockedVectors(
        np.arange(600), vectors, np.hsplit(vectors.astype(np.float32), 2)
    )
    scores = vectors[1:] @ vectors[0]
    top_k = TopKMatches(
        candidates.take(np.array([0])), np.sort(scores)[-3:-2], 10, 1.0, 6.0
    )
    top_k.scan(np.array([0]), candidates)
    assert (
        top_k.ids[top_k.scores > -np.inf].tolist()
        == (np.argsort(-scores)[:3] + 1).tolist()
    )


def test_search_returns_all_valid_candidates_when_fewer_than_k():
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [-2.0], None),
        (3, [0.0, 1.0], 0),
        (4, [0.0, -1.0], 0),
    ]
    df = make_embeddings_df(
        [
            *rows,
            (None, [9.0, 9.0], 0),
            *((id_, vector, 0) for id_, vector in enumerate(INVALID_VECTORS, 5)),
        ]
    )
    result_df = nearest_neighbours(df, df.where("vec_id = 1 OR vec_id > 4"), k=20)
    assert collect_sorted(result_df, "query_id", "rank", "vec_id", "score") == [
        (1, 1, 3, 0),
        (1, 2, 4, 0),
        (1, 3, 2, -2),
    ]


def test_partial_distance_pruning_rarely_rejects_candidates_above_threshold():
    rng = np.random.default_rng(0)
    queries, candidates = (
        l2_normalize(rng.normal(size=(count, 64))).astype(np.float32)
        for count in (100, 2_000)
    )
    retained = np.zeros((100, 2_000), bool)
    retained[
        prune_candidate_pairs(
            np.hsplit(queries, 4), np.hsplit(candidates, 4), np.full(100, 0.3), 3.0
        )
    ] = True
    assert (
        retained[queries @ candidates.T >= 0.3].mean() > 0.98
        and not retained[queries @ candidates.T < 0.299].any()
    )


def test_raises_when_min_recall_is_unreachable(monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_WIDENINGS", 0)
    monkeypatch.setattr(neighbours, "_WIDENINGS", 0)
    df = make_embeddings_df([(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0)])
    with pytest.raises(RecallError):
        embedding_groups(df, settings=GraphSettings(min_recall=1.1))
    with pytest.raises(RecallError):
        nearest_neighbours(df, df, settings=IndexSettings(min_recall=1.1))


def test_empty_input_returns_no_rows():
    assert embedding_groups(make_embeddings_df([])).collect() == []
    assert (
        nearest_neighbours(make_embeddings_df([]), make_embeddings_df([])).collect()
        == []
    )

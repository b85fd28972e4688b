"""Connected components of a graph given as pairs of node ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.batches import Batches, map_batches
from caseflow.operators.joins import balanced_join
from caseflow.sources.workspace import keeping_only_result, materialize

# A task contracts its links in pieces of about this many, at 16 bytes each.
LINKS_PER_PIECE = 500_000


def with_connected_components(
    nodes: DataFrame, node: str, links: DataFrame
) -> DataFrame:
    """Add ``component``: the smallest id that a chain of ``links``, two bigint columns, joins to the node."""
    roots = component_roots(links).toDF(node, "component")
    return nodes.join(roots, node, "left").withColumn(
        "component", F.coalesce("component", node)
    )


@keeping_only_result
def component_roots(links: DataFrame) -> DataFrame:
    """Each linked ``node`` but the smallest of its component, with that smallest as ``parent``.

    Two steps alternate until only stars are left (Kiveris et al., SoCC 2014): every task contracts the links it
    holds, and every link moves on to its parent's parent. The links never multiply, a long chain takes a logarithmic
    number of passes, and links are dealt by their larger end, so the root of a giant component is no hot key.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")
    )
    links = _contract_edges(links)
    while True:
        links = materialize(_contract_edges(links.repartition("node").distinct()))
        if _is_star_forest(links):
            return links
        above = links.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        links = balanced_join(links, above, ["parent"], row_id=["node"])
        links = links.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def find_local_components(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in an array of pairs, and for each the smallest id that those pairs join to it."""
    ids, index = np.unique(pairs, return_inverse=True)
    pairs = index.reshape(-1, 2)
    root = np.arange(len(ids))
    while len(pairs):
        np.minimum.at(root, pairs.max(axis=1), pairs.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        pairs = root[pairs]
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    return ids, ids[root]


def _is_star_forest(links: DataFrame) -> bool:
    ends = links.select(F.posexplode(F.array("parent", "node")).alias("is_child", "id"))
    roles = ends.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n_links")
    )
    return roles.where("is_child = 1 AND n_links > 1").count() == 0


def _contract_edges(links: DataFrame) -> DataFrame:
    # Sorting makes the pieces, and so the output, the same when a task is run again.
    return map_batches(
        links.sortWithinPartitions("node", "parent"),
        _contract_partition,
        "node bigint, parent bigint",
    )


def _contract_partition(batches: Batches) -> Batches:
    held: list[np.ndarray] = []
    for batch in batches:
        pairs = np.column_stack([batch["node"], batch["parent"]])
        if sum(map(len, held)) >= LINKS_PER_PIECE:
            yield _build_star_edges(held)
            # A node whose links straddle two pieces must still bring its parents together.
            last = held[-1][-1:]
            held = [last] if last[0, 0] == pairs[0, 0] else []
        held.append(pairs)
    if held:
        yield _build_star_edges(held)


def _build_star_edges(pieces: list[np.ndarray]) -> pa.RecordBatch:
    ids, roots = find_local_components(np.concatenate(pieces))
    return pa.record_batch({"node": ids[ids != roots], "parent": roots[ids != roots]})

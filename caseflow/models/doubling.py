"""Expected total reward of an absorbing Markov chain, computed by repeated squaring of a tiled matrix.

The transition probabilities and rewards form one augmented matrix, whose n-th power holds the expected reward of the
first n steps and the probability of not yet being absorbed. Each iteration squares it, so paths of a thousand steps
take about fifteen iterations. However, the powers become dense, making each iteration cubic in the number of states.
"""

from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.numbers import integer_divide
from caseflow.operators.batches import Batches, map_batches, map_groups
from caseflow.sources.tables import one_row
from caseflow.sources.workspace import keeping_only_result, materialize

TILE_STATES = 512
_CONVERGENCE_TOLERANCE = 1e-12
_MAX_PASSES = 64
_TILE_SCHEMA = "i bigint, j bigint, walking double, cells binary"


@keeping_only_result
def doubled_totals(rewards: DataFrame, chances: DataFrame) -> DataFrame:
    """Return ``rewards`` with each state's expected ``total``. States must be numbered consecutively from 1.

    ``rewards`` has ``state`` and a non-negative ``reward``; ``chances`` has ``state``, ``target`` and the transition
    probability ``chance``.
    """
    side = min(rewards.count() + 1, TILE_STATES)
    # State 0 represents the constant term: it transitions to itself, and its column holds the rewards.
    augmented_rewards = (
        one_row(rewards.sparkSession)
        .selectExpr("0L AS state", "1D AS reward")
        .unionByName(rewards)
    )
    entries = chances.unionByName(
        augmented_rewards.selectExpr("state", "0L AS target", "reward AS chance")
    )
    entries = entries.withColumns(
        {"i": integer_divide("state", side), "j": integer_divide("target", side)}
    )
    power = materialize(
        map_groups(entries.groupBy("i", "j"), partial(_build_tile, side), _TILE_SCHEMA)
    )
    for _ in range(_MAX_PASSES):
        if power.agg(F.sum("walking")).first()[0] <= _CONVERGENCE_TOLERANCE:
            break
        left = power.selectExpr("i", "j AS k", "cells AS a")
        right = power.selectExpr("i AS k", "j", "cells AS b")
        tile_pairs = (
            left.join(right, "k")
            .repartition("i", "j")
            .sortWithinPartitions("i", "j", "k")
        )
        power = materialize(
            map_batches(tile_pairs, partial(_sum_tile_products, side), _TILE_SCHEMA)
        )
    totals = map_batches(
        power.where("j = 0"),
        partial(_extract_first_column, side),
        "state bigint, total double",
    )
    return rewards.join(totals, "state")


def _serialize_tile(i: int, j: int, tile: np.ndarray) -> pa.RecordBatch:
    max_transient_mass = tile[:, int(j == 0) :].sum(axis=1).max()
    return pa.record_batch(
        {"i": [i], "j": [j], "walking": [max_transient_mass], "cells": [tile.tobytes()]}
    )


def _deserialize_tile(tile_bytes: pa.BinaryScalar, side: int) -> np.ndarray:
    return np.frombuffer(tile_bytes.as_py()).reshape(side, side)


def _build_tile(side: int, entries: pa.Table) -> pa.Table:
    tile = np.zeros((side, side))
    tile[entries["state"].to_numpy() % side, entries["target"].to_numpy() % side] = (
        entries["chance"]
    )
    return pa.Table.from_batches(
        [_serialize_tile(entries["i"][0].as_py(), entries["j"][0].as_py(), tile)]
    )


def _sum_tile_products(side: int, batches: Batches) -> Batches:
    rows = (
        row
        for batch in batches
        for row in zip(batch["i"], batch["j"], batch["a"], batch["b"], strict=True)
    )
    for (i, j), tile_pairs in groupby(
        rows, lambda row: (row[0].as_py(), row[1].as_py())
    ):
        yield _serialize_tile(
            i,
            j,
            sum(
                _deserialize_tile(a, side) @ _deserialize_tile(b, side)
                for *_, a, b in tile_pairs
            ),
        )


def _extract_first_column(side: int, batches: Batches) -> Batches:
    for batch in batches:
        for i, tile_bytes in zip(batch["i"].to_pylist(), batch["cells"], strict=True):
            yield pa.record_batch(
                {
                    "state": i * side + np.arange(side),
                    "total": _deserialize_tile(tile_bytes, side)[:, 0].copy(),
                }
            )

"""Expected total reward of an absorbing Markov chain, solved with sparse GMRES (Saad and Schultz, 1986).

States are partitioned into blocks. Transitions within a block are handled exactly by one small dense solve (a block
Jacobi preconditioner), so only cross-block transitions are iterated. Each iteration joins those transitions to one
value per state and is linear in the number of states and transitions. The Krylov basis stays distributed as an array
column; only its inner products are collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.columns import nested_literal
from caseflow.functions.numbers import integer_divide
from caseflow.models.doubling import doubled_totals
from caseflow.operators.batches import map_groups
from caseflow.operators.joins import balanced_join
from caseflow.sources.workspace import keeping_only_result, materialize

BLOCK_STATES = 512
_PASSES_PER_CYCLE = 30
_MAX_CYCLES = 16
# Relative residual thresholds: a restart cycle exits early at the first, and has stalled if it ends above the second.
_SOLVED_SHARE, _STALLED_SHARE = 1e-12, 0.1
# Convergence tolerance for each equation, relative to the state's total plus the mean reward.
_MAX_RESIDUAL = 1e-10
# A component orthogonal to the basis is rounding noise if it is below this fraction of the vector's squared norm.
_NOISE_FLOOR = 1e-13


@keeping_only_result
def expected_totals(rewards: DataFrame, chances: DataFrame) -> DataFrame:
    """Solve total(s) = reward(s) + sum over t of chance(s, t) * total(t), for states numbered consecutively from 1.

    ``rewards`` has ``state`` and a non-negative ``reward``; ``chances`` has ``state``, ``target`` and the transition
    probability ``chance``. The chain must be absorbing. Each iteration propagates rewards across only one cross-block
    transition, so GMRES stalls if absorption takes hundreds of them. In that case, fall back to repeated squaring.
    """
    operator = _TransitionOperator(materialize(chances))
    totals = _solve_iteratively(operator, rewards)
    if totals is None:
        totals = doubled_totals(rewards, operator.chances)
        if not _has_converged(operator.residuals(totals)):
            raise ArithmeticError("the equations are not met; some walks may never end")
    # Rounding error can leave a total slightly below the state's own reward.
    return totals.select("state", F.greatest("total", "reward").alias("total"))


@dataclass(frozen=True)
class _TransitionOperator:
    """Matrix-vector operations on the transition matrix. Each takes one row per state and overwrites ``value``."""

    chances: DataFrame

    def residuals(self, totals: DataFrame) -> DataFrame:
        """Compute the residual of each state's equation for the given ``total``."""
        propagated = _multiply_by_transitions(
            totals.withColumn("value", F.col("total")), self.chances
        )
        return propagated.withColumn(
            "value", F.col("reward") + F.col("value") - F.col("total")
        )

    def across_blocks(self, rows: DataFrame) -> DataFrame:
        """Compute the expected value after one cross-block transition."""
        return _multiply_by_transitions(
            rows, self.chances.where(_block_id("state") != _block_id("target"))
        )

    def within_blocks(self, rows: DataFrame) -> DataFrame:
        """Compute the expected sum of values accumulated until the chain is absorbed or leaves the block."""
        intra_block = self.chances.where(
            _block_id("state") == _block_id("target")
        ).withColumnRenamed("state", "origin")
        states = rows.withColumn("block", _block_id("state")).groupBy("block")
        transitions = intra_block.withColumn("block", _block_id("origin")).groupBy(
            "block"
        )
        return map_groups(
            states.cogroup(transitions), _solve_block, rows.schema.toNullable().toDDL()
        )


def _block_id(state: str) -> Column:
    return integer_divide(state, BLOCK_STATES)


def _multiply_by_transitions(rows: DataFrame, moves: DataFrame) -> DataFrame:
    joined = balanced_join(
        moves,
        rows.selectExpr("state AS target", "value"),
        ["target"],
        "inner",
        ["state"],
    )
    sums = joined.groupBy("state").agg(
        F.sum(F.col("chance") * F.col("value")).alias("value")
    )
    return (
        rows.drop("value")
        .join(sums, "state", "left")
        .withColumn("value", F.coalesce("value", F.lit(0.0)))
    )


def _solve_block(rows: pa.Table, moves: pa.Table) -> pa.Table:
    rows = rows.sort_by("state")
    origin, target = (
        np.searchsorted(rows["state"].to_numpy(), moves[name].to_numpy())
        for name in ("origin", "target")
    )
    coefficients = np.eye(len(rows))
    np.subtract.at(coefficients, (origin, target), moves["chance"].to_numpy())
    solution = np.linalg.solve(coefficients, rows["value"].to_numpy())
    return rows.drop_columns(["block", "value"]).append_column(
        "value", pa.array(solution)
    )


def _has_converged(residuals: DataFrame) -> bool:
    excess = F.max(
        F.abs("value") - _MAX_RESIDUAL * F.col("total")
    ) - _MAX_RESIDUAL * F.avg("reward")
    return (residuals.agg(excess).collect()[0][0] or 0) <= 0


def _solve_iteratively(
    operator: _TransitionOperator, rewards: DataFrame
) -> DataFrame | None:
    """Run restarted GMRES and return the rewards with their totals, or None if it stalls or fails to converge."""
    initial_guess = operator.within_blocks(rewards.withColumn("value", F.col("reward")))
    totals = materialize(initial_guess.withColumnRenamed("value", "total"))
    for _ in range(_MAX_CYCLES):
        if _has_converged(residuals := operator.residuals(totals)):
            return totals
        totals, relative_residual = _run_gmres_cycle(operator, residuals)
        if relative_residual > _STALLED_SHARE:
            break
    return None


def _run_gmres_cycle(
    operator: _TransitionOperator, residuals: DataFrame
) -> tuple[DataFrame, float]:
    """Apply the optimal correction within a Krylov subspace. Return the updated totals and the relative residual."""
    rows = materialize(
        operator.within_blocks(
            residuals.withColumn("basis", nested_literal([], "array<double>"))
        )
    )
    # In basis coordinates, column 0 is the residual and column k + 1 is the iteration matrix times basis vector k.
    gram, coordinates = np.zeros((2, _PASSES_PER_CYCLE + 1, _PASSES_PER_CYCLE + 1))
    for size in range(_PASSES_PER_CYCLE + 1):
        squared_norm, value_dots, last_basis_dots = _inner_products(rows, size)
        # Project with the computed Gram matrix so that rounding errors in the basis do not grow across iterations.
        gram[size - 1, :size] = gram[:size, size - 1] = last_basis_dots
        projection = np.linalg.solve(gram[:size, :size], value_dots)
        orthogonal_norm = np.sqrt(max(squared_norm - projection @ value_dots, 0))
        coordinates[: size + 1, size] = *projection, orthogonal_norm
        hessenberg = np.eye(size + 1, size) - coordinates[: size + 1, 1 : size + 1]
        rhs = coordinates[: size + 1, 0]
        weights = np.linalg.lstsq(hessenberg, rhs)[0]
        relative_residual = np.linalg.norm(hessenberg @ weights - rhs) / rhs[0]
        if (
            relative_residual <= _SOLVED_SHARE
            or orthogonal_norm**2 <= _NOISE_FLOOR * squared_norm
            or size == _PASSES_PER_CYCLE
        ):
            break
        rows = rows.withColumn(
            "value",
            (F.col("value") - _linear_combination(projection)) / float(orthogonal_norm),
        )
        rows = rows.withColumn("basis", F.array_append("basis", F.col("value")))
        rows = materialize(operator.within_blocks(operator.across_blocks(rows)))
    return (
        rows.select(
            "state",
            "reward",
            (F.col("total") + _linear_combination(weights)).alias("total"),
        ),
        relative_residual,
    )


def _inner_products(rows: DataFrame, size: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the squared norm of ``value``, its dot products with the basis, and those of the last basis vector."""
    dot_exprs = (
        f"sum({vector} * basis[{index}])"
        for vector in ("value", f"basis[{size - 1}]")
        for index in range(size)
    )
    squared_norm, *products = rows.selectExpr(
        "sum(value * value)", *dot_exprs
    ).collect()[0]
    return squared_norm, np.array(products[:size]), np.array(products[size:])


def _linear_combination(weights: np.ndarray) -> Column:
    terms = F.zip_with(
        "basis",
        nested_literal(weights.tolist(), "array<double>"),
        lambda entry, weight: entry * weight,
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

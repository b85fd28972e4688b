"""Tests for expected total rewards of absorbing Markov chains against a dense linear solver."""

import numpy as np
import pytest

from caseflow.models import absorption
from caseflow.sources.workspace import materialize
from tests.support import make_df, collect_sorted

pytestmark = pytest.mark.usefixtures("spark")

Transition = tuple[int, int, float]


def assert_matches_dense_solve(
    rewards: list[float], transitions: list[Transition]
) -> None:
    coefficients = np.eye(len(rewards))
    for state, target, probability in transitions:
        coefficients[state - 1, target - 1] -= probability
    transitions_df = make_df("state bigint, target bigint, chance double", transitions)
    totals_df = absorption.expected_totals(
        make_df("state bigint, reward double", list(enumerate(rewards, 1))),
        transitions_df,
    )
    totals = np.array([total for _, total in collect_sorted(totals_df)])
    assert (
        totals == pytest.approx(np.linalg.solve(coefficients, rewards), rel=1e-8)
        and (totals >= rewards).all()
    )


@pytest.fixture
def tables(monkeypatch) -> list:
    """Record the DataFrames materialized by the sparse solver and disable the step-doubling fallback."""
    materialized_dfs = []
    monkeypatch.setattr(
        absorption,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    monkeypatch.delattr(absorption, "doubled_totals")
    return materialized_dfs


def test_slowly_absorbing_multi_block_chain_with_hub_converges_in_few_passes(tables):
    rng, n_states = np.random.default_rng(0), 1_500
    transitions = [(state, 1, 0.699) for state in range(1, n_states + 1)]
    for state in range(1, n_states + 1):
        transitions += [
            (state, int(target) + 2, 0.01)
            for target in rng.choice(n_states - 1, 30, replace=False)
        ]
    assert_matches_dense_solve(
        (rng.uniform(0, 9, n_states) * rng.integers(2, size=n_states)).tolist(),
        transitions,
    )
    assert len(tables) < 20


def test_single_block_chain_needs_no_sparse_passes(tables):
    assert_matches_dense_solve(
        [2.0, 0.0, 0.0, 5.0], [(1, 1, 2 / 3), (1, 2, 1 / 3), (2, 3, 1.0), (4, 1, 0.5)]
    )
    assert len(tables) == 2


@pytest.mark.parametrize(
    ("rewards", "moves"), [([], []), ([3.0], []), ([0.0, 0.0], [(1, 2, 0.5)])]
)
def test_handles_chains_without_states_transitions_or_rewards(tables, rewards, moves):
    assert_matches_dense_solve(rewards, moves)


def test_short_cycles_restart_from_the_true_residual(tables, monkeypatch):
    monkeypatch.setattr(absorption, "BLOCK_STATES", 2)
    monkeypatch.setattr(absorption, "_PASSES_PER_CYCLE", 2)
    cyclic_transitions = [(state, (state + 2) % 7 + 1, 0.01) for state in range(1, 8)]
    assert_matches_dense_solve([float(state) for state in range(7)], cyclic_transitions)


def test_falls_back_to_doubling_when_solver_stalls(monkeypatch):
    original_fn, calls = absorption.doubled_totals, []
    monkeypatch.setattr(absorption, "BLOCK_STATES", 1)
    monkeypatch.setattr(absorption, "_PASSES_PER_CYCLE", 1)
    monkeypatch.setattr(
        absorption,
        "doubled_totals",
        lambda *args: calls.append(args) or original_fn(*args),
    )
    assert_matches_dense_solve(
        [1.0] * 600, [(state, state + 1, 1.0) for state in range(1, 600)]
    )
    assert calls

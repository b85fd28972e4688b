"""Gibbs sampling steps for the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating only through each dish's table count, so that count is sampled directly, for all of
the dish's customers at once (Buntine and Hutter, 2010). Given its restaurant's weight w from
:func:`sample_new_table_weights` and its probability p in the parent restaurant, a dish with c customers has t tables
with probability proportional to S(c, t) * (w * p) ** t, where the generalised Stirling number S sums over the
seatings with t tables. The dishes are then conditionally independent, so a restaurant of any size can be sampled in
parallel by many tasks.

Every sample is a deterministic function of a 64-bit key, so a retried task produces the same result.
"""

from dataclasses import dataclass

import numpy as np

from caseflow.llm.arrays import mix64

# Stirling numbers are tabulated up to this count. Larger counts use a saddle-point expansion of the same distribution.
MAX_TABULATED_CUSTOMERS = 512
_NEWTON_STEPS = 40


@dataclass(frozen=True)
class PitmanYorPrior:
    """The hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                f"the discount must lie between 0 and 1 and the strength be positive, unlike in {self}"
            )

    def predictive(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray,
        total_tables: np.ndarray,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return the predictive probability of a dish, given its counts and its restaurant's totals."""
        backoff_mass = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + backoff_mass) / (
            self.strength + total_customers
        )

    def typical_tables(self, customers: np.ndarray) -> np.ndarray:
        """Return initial table counts for the sampler, following the power-law growth expected under the prior."""
        return np.floor(customers**self.discount).astype(np.int64)


def sample_new_table_weights(
    prior: PitmanYorPrior, total_tables: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sample the auxiliary variable that decouples each restaurant's dishes. Its mean is the weight of a new table."""
    return prior.discount * _sample_gamma(
        prior.strength / prior.discount + np.maximum(total_tables, 1), keys
    )


def sample_table_counts(
    customers: np.ndarray, weights: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample each dish's table count, given the weight of an additional table for that dish."""
    tables = np.minimum(customers, 1)
    log_stirling = log_stirling_table(
        int(min(customers.max(initial=1), MAX_TABULATED_CUSTOMERS)), discount
    )
    for power in range((len(log_stirling) - 1).bit_length()):
        width = min(2 ** (power + 1), len(log_stirling))
        rows = np.flatnonzero((customers > 2**power) & (customers <= width))
        log_weights = log_stirling[customers[rows] - 1, :width] + np.log(
            weights[rows, None]
        ) * np.arange(width)
        cum_weights = np.exp(
            log_weights - log_weights.max(axis=1, keepdims=True)
        ).cumsum(axis=1)
        tables[rows] += (
            cum_weights < _sample_uniform(keys[rows, None]) * cum_weights[:, -1:]
        ).sum(axis=1)
    rows = np.flatnonzero(customers > MAX_TABULATED_CUSTOMERS)
    mean, variance = _additional_table_moments(
        customers[rows] - 1, weights[rows], discount
    )
    additional_tables = np.rint(mean + np.sqrt(variance) * _sample_normal(keys[rows]))
    tables[rows] += np.clip(additional_tables, 0, customers[rows] - 1).astype(np.int64)
    return tables


def log_stirling_table(max_customers: int, discount: float) -> np.ndarray:
    """Return a lookup table with log S(c, t) at index [c - 1, t - 1], for c up to ``max_customers``."""
    table = np.full((max_customers, max_customers), -np.inf)
    table[0, 0] = 0
    for n_seated in range(1, max_customers):
        prev_row = table[n_seated - 1, :n_seated]
        table[n_seated, :n_seated] = prev_row + np.log(
            n_seated - discount * np.arange(1, n_seated + 1)
        )
        table[n_seated, 1 : n_seated + 1] = np.logaddexp(
            table[n_seated, 1 : n_seated + 1], prev_row
        )
    return table


def _additional_table_moments(
    customers: np.ndarray, weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and variance of the number of tables opened by a large number of additional customers.

    The moments come from the generating function of S. Its saddle point z solves
    weight * z * (1 - z) ** (discount - 1) = customers, and is found by Newton's method on the log odds of z.
    """
    log_odds = target = np.log(customers / weights)
    for _ in range(_NEWTON_STEPS):
        log_z = -np.logaddexp(0, -log_odds)
        log_one_minus_z = -np.logaddexp(0, log_odds)
        slope = 1 - discount * np.exp(log_z)
        log_odds = (
            log_odds - (log_z + (discount - 1) * log_one_minus_z - target) / slope
        )
    mean = -weights * np.expm1(discount * log_one_minus_z) / discount
    return mean, np.maximum(mean - customers * np.exp(log_one_minus_z) / slope, 0)


def _sample_uniform(keys: np.ndarray) -> np.ndarray:
    return ((mix64(keys) >> 12) + 0.5) / 2**52


def _sample_normal(keys: np.ndarray) -> np.ndarray:
    return np.sqrt(-2 * np.log(_sample_uniform(keys))) * np.cos(
        2 * np.pi * _sample_uniform(~keys)
    )


def _sample_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Draw gamma variates with shapes of at least 1 by rejection sampling (Marsaglia and Tsang, 2000)."""
    samples = np.empty(len(shapes))
    pending = np.arange(len(shapes))
    while len(pending):
        scale = shapes[pending] - 1 / 3
        normal = _sample_normal(keys)
        cube = np.maximum(1 + normal / np.sqrt(9 * scale), 1e-100) ** 3
        samples[pending] = scale * cube
        rejected = np.log(_sample_uniform(mix64(keys))) > normal**2 / 2 + scale * (
            1 - cube + np.log(cube)
        )
        pending = pending[rejected]
        keys = mix64(mix64(keys[rejected]))
    return samples

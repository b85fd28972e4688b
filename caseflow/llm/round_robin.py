"""Deficit round-robin scheduling of token queues (Shreedhar and Varghese, 1996), resumable at any window."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class WeightedRoundRobin:
    """Serves queues of ``sizes`` tokens in proportion to their positive ``weights`` until they are exhausted."""

    sizes: np.ndarray
    weights: np.ndarray

    def owed(self, n_tokens: np.ndarray) -> np.ndarray:
        """Return each queue's fair share of the first ``n_tokens`` tokens, with one row per value of ``n_tokens``.

        The share of an exhausted queue is redistributed among the others.
        """
        virtual_times = np.append(0, np.sort(self.sizes / self.weights))
        totals = np.minimum(virtual_times[:, None] * self.weights, self.sizes).sum(
            axis=1
        )
        return np.minimum(
            np.interp(n_tokens, totals, virtual_times)[:, None] * self.weights,
            self.sizes,
        )

    def served(self, n_tokens: int) -> np.ndarray:
        """Return the integer number of tokens served from each queue when a range of windows ends at ``n_tokens``.

        This rounds :meth:`owed` so that no count decreases as ``n_tokens`` grows. Adjacent ranges compute it
        independently, and its difference from the fair share is the deficit carried from one range to the next.
        """

        def counts_at(virtual_time: float) -> np.ndarray:
            return np.minimum(
                np.floor(virtual_time * self.weights + 0.5), self.sizes
            ).astype(np.int64)

        low = 0.0
        high = 2 * float((self.sizes / self.weights).max())
        while low < (mid := (low + high) / 2) < high:
            low, high = (mid, high) if counts_at(mid).sum() <= n_tokens else (low, mid)
        base_counts = counts_at(low)
        cumulative_extra = np.minimum(
            np.cumsum(counts_at(high) - base_counts), n_tokens - base_counts.sum()
        )
        return base_counts + np.diff(cumulative_extra, prepend=0)

    def turns(self, start: int, end: int, window_size: int) -> np.ndarray:
        """Return the tokens allocated from each queue to each window in ``[start, end)``, with one row per window."""
        bounds = np.append(np.arange(start, end, window_size), end)
        fair_shares = self.owed(bounds)
        served = self.served(start)
        deficit = fair_shares[0] - served
        remaining = self.served(end) - served
        allocations = np.empty((len(bounds) - 1, len(served)), np.int64)
        for allocation, quantum, size in zip(
            allocations, np.diff(fair_shares, axis=0), np.diff(bounds), strict=True
        ):
            deficit += quantum
            allocation[:] = np.clip(np.floor(deficit), 0, remaining)
            # Add or remove one token per queue per round, prioritized by deficit, until the window is exactly full.
            while shortfall := size - allocation.sum():
                step = np.sign(shortfall)
                eligible = np.flatnonzero(
                    allocation < remaining if shortfall > 0 else allocation > 0
                )
                allocation[
                    eligible[
                        np.argsort(
                            step * (allocation - deficit)[eligible], kind="stable"
                        )[: abs(shortfall)]
                    ]
                ] += step
            deficit -= allocation
            remaining -= allocation
        return allocations

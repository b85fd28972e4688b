"""Partition the unit sphere into cells. The number of cells can far exceed the size of the training sample.

A cell is one sector of the region around a centroid. A vector's sector is determined by the direction of its residual
from the centroid, so a few thousand centroids and as many directions yield millions of cells.

Plain k-means would spread a large, dense cluster of near-duplicates over more cells than a search can probe. Each
dense cluster found in the sample therefore gets one centroid with one sector, and is excluded when fitting the others.
"""

from dataclasses import dataclass
from math import ceil, sqrt
from typing import Self

import numpy as np

from caseflow.llm.vectors import (
    ROWS_PER_BATCH,
    top_k_indices,
    fit_centroids,
    l2_normalize,
)

_SEEDS_PER_STEP = 512
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CellPartitioner:
    """Assigns unit vectors to cells.

    ``clumps`` holds the centres of the dense clusters, ``centroids`` holds those centres followed by the k-means
    centroids, and ``directions`` holds the sector directions.
    """

    clumps: np.ndarray
    centroids: np.ndarray
    directions: np.ndarray
    max_centroids: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_cells: int,
        max_centroids: int,
        threshold: float,
        clump_size: int,
    ) -> Self:
        """Fit the partitioner to a sample of unit vectors in random order.

        A dense cluster is ``clump_size`` or more vectors with a cosine of at least ``threshold`` to one seed vector.
        """
        cluster_centres, unclustered = _extract_dense_clusters(
            sample, threshold, clump_size
        )
        centroids = np.vstack(
            [cluster_centres, fit_centroids(unclustered, min(n_cells, max_centroids))]
        )
        n_sectors = min(ceil(n_cells / max_centroids), max_centroids)
        directions = l2_normalize(
            np.random.default_rng(0).standard_normal((n_sectors, sample.shape[1]))
        )
        return cls(cluster_centres, centroids, directions, max_centroids)

    def nearest(self, units: np.ndarray, n_cells: np.ndarray, k: int) -> np.ndarray:
        """Return each row's ``k`` nearest cells out of about ``n_cells``, nearest first and padded with -1."""
        is_active = np.arange(len(self.centroids)) < len(self.clumps) + n_cells[:, None]
        cosines = np.where(is_active, units @ self.centroids.T, -np.inf)
        cells, scores = [], []
        for centroid in top_k_indices(cosines, k).T:
            n_sectors = np.where(
                centroid < len(self.clumps), 1, np.ceil(n_cells / self.max_centroids)
            )
            sectors, score_gaps = self._nearest_sectors(
                units, self.centroids[centroid], n_sectors, k
            )
            cells.append(centroid[:, None] + len(self.centroids) * sectors)
            scores.append(
                np.take_along_axis(cosines, centroid[:, None], 1) - score_gaps
            )
        scores = np.hstack(scores)
        cells = np.where(scores > -np.inf, np.hstack(cells), -1)
        return np.take_along_axis(
            cells, np.argsort(-scores, axis=1, kind="stable")[:, :k], 1
        )

    def cores(self, units: np.ndarray, threshold: float) -> np.ndarray:
        """Return the 1-based index of the first dense cluster whose core contains each row, or 0 if there is none.

        A core's angular radius is half the threshold angle, so any two rows in it are within the threshold.
        """
        in_core = (
            units @ self.clumps.T >= sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
        )
        return np.column_stack([~in_core.any(axis=1), in_core]).argmax(axis=1)

    def _nearest_sectors(
        self, units: np.ndarray, centres: np.ndarray, n_sectors: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top ``k`` sectors around its centre, and each sector's score gap to the best one."""
        residuals = units - np.vecdot(units, centres)[:, None] * centres
        is_active = np.arange(len(self.directions)) < n_sectors[:, None]
        projections = np.where(is_active, residuals @ self.directions.T, -np.inf)
        sectors = top_k_indices(projections, k)
        projections = np.take_along_axis(projections, sectors, 1)
        return sectors, projections[:, :1] - projections


def _extract_dense_clusters(
    sample: np.ndarray, threshold: float, clump_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres of all dense clusters and the unclustered rows. Every row is a candidate seed."""
    batches = np.array_split(sample, ceil(len(sample) / ROWS_PER_BATCH))
    is_unassigned = np.ones(len(sample), bool)
    centres = sample[:0]
    for seed_indices in np.array_split(
        np.arange(len(sample)), ceil(len(sample) / _SEEDS_PER_STEP)
    ):
        seeds = sample[seed_indices[is_unassigned[seed_indices]]]
        near_seed = np.vstack([batch @ seeds.T >= threshold for batch in batches])
        sizes = near_seed[is_unassigned].sum(axis=0)
        while sizes.max(initial=0) >= clump_size:
            members = is_unassigned & near_seed[:, sizes.argmax()]
            centres = np.vstack(
                [centres, l2_normalize(sample[members].sum(axis=0, keepdims=True))]
            )
            members |= is_unassigned & (sample @ centres[-1] >= threshold)
            sizes -= near_seed[members].sum(axis=0)
            is_unassigned &= ~members
    return centres, sample[is_unassigned]

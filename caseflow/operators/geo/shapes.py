"""Flat NumPy representation of a batch of nested coordinates, for vectorized processing of its features."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Shapes(NamedTuple):
    """Vertices stored as complex numbers x + iy, with a sorted array of parent indices for each nesting level.

    A path is one ring of a polygon piece, or the single vertex list of a line piece.
    """

    points: np.ndarray
    path_of_point: np.ndarray
    piece_of_path: np.ndarray
    feature_of_piece: np.ndarray
    n_features: int

    @classmethod
    def from_arrow(cls, coords: pa.Array) -> "Shapes":
        """Flatten a ``coords`` column. A null geometry has no pieces."""
        level, parent_indices = coords, []
        for _ in range(3):
            lengths = pc.list_value_length(level).fill_null(0).to_numpy()
            parent_indices.append(np.repeat(np.arange(len(level)), lengths))
            level = level.flatten()
        x, y = (axis.to_numpy(zero_copy_only=False) for axis in level.flatten())
        return cls(x + 1j * y, *reversed(parent_indices), len(coords))

    @property
    def feature_of_path(self) -> np.ndarray:
        return self.feature_of_piece[self.piece_of_path]

    def only(self, mask: np.ndarray) -> "Shapes":
        """Return the same paths with only the vertices selected by ``mask``."""
        return self._replace(
            points=self.points[mask], path_of_point=self.path_of_point[mask]
        )

    def to_arrow(self) -> pa.Array:
        """Convert back to a nested ``coords`` column."""
        return self.nest(
            pa.StructArray.from_arrays([self.points.real, self.points.imag], ["x", "y"])
        )

    def nest(self, vertex_values: pa.Array) -> pa.Array:
        """Nest a flat array of per-vertex values into the same list structure as ``coords``."""
        levels = (
            (self.path_of_point, len(self.piece_of_path)),
            (self.piece_of_path, len(self.feature_of_piece)),
            (self.feature_of_piece, self.n_features),
        )
        nested = vertex_values
        for parent_idx, n_parents in levels:
            offsets = np.searchsorted(parent_idx, np.arange(n_parents + 1)).astype(
                np.int32
            )
            nested = pa.ListArray.from_arrays(offsets, nested)
        return nested


def run_start_mask(ids: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal non-negative ids."""
    return np.diff(ids, prepend=-1) != 0


def run_end_mask(ids: np.ndarray) -> np.ndarray:
    """Return a mask of the last element in each run of equal non-negative ids."""
    return np.diff(ids, append=-1) != 0


def cross(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Return the 2D cross product, which is positive where ``v`` is counterclockwise from ``u``."""
    return u.real * v.imag - u.imag * v.real

"""Clip polygons and lines to a bounding box, one half-plane at a time (Sutherland and Hodgman 1974)."""

import numpy as np

from caseflow.operators.geo.shapes import Shapes, cross, run_end_mask, run_start_mask

# Clipped rings covering at most this fraction of their bounding box are dropped as slivers along the boundary.
_SLIVER_TOLERANCE = 1e-9


def clip(
    shapes: Shapes,
    is_polygon: np.ndarray,
    south_west: np.ndarray,
    north_east: np.ndarray,
) -> Shapes:
    """Clip each feature to its own bounding box. Rings stay closed; a line that exits and re-enters is split."""
    feature_of_path = shapes.feature_of_path
    points = shapes.points
    path_ids = shapes.path_of_point
    run_ids = shapes.path_of_point
    for corner, inward_normal in (
        (south_west, 1),
        (south_west, 1j),
        (north_east, -1),
        (north_east, -1j),
    ):
        feature_ids = feature_of_path[path_ids]
        signed_distance = ((points - corner[feature_ids]) * np.conj(inward_normal)).real
        points, source_idx, run_ids = _clip_to_half_plane(
            points, run_ids, signed_distance, is_polygon[feature_ids]
        )
        path_ids = path_ids[source_idx]

    is_run_start = run_start_mask(run_ids)
    run_ids = np.cumsum(is_run_start) - 1
    path_ids = path_ids[is_run_start]
    feature_ids = feature_of_path[path_ids]
    piece_ids = shapes.piece_of_path[path_ids]
    is_ring = is_polygon[feature_ids]
    points, run_ids = _close_rings(points, run_ids, is_ring)

    offsets = points - south_west[feature_ids][run_ids]
    next_offsets = offsets[
        _next_vertex_indices(run_ids, np.zeros(len(run_ids), dtype=bool))
    ]
    length = np.bincount(run_ids, np.abs(next_offsets - offsets))
    diagonal = (north_east - south_west)[feature_ids]
    area = np.abs(np.bincount(run_ids, cross(offsets, next_offsets))) / (
        2 * diagonal.real * diagonal.imag
    )
    is_exterior = run_start_mask(shapes.piece_of_path)[path_ids]
    piece_area = np.bincount(piece_ids, np.where(is_exterior, area, -area))[piece_ids]
    keep_mask = np.where(
        is_ring, np.minimum(area, piece_area) > _SLIVER_TOLERANCE, length > 0
    )

    is_piece_start = run_start_mask(piece_ids[keep_mask]) | ~is_ring[keep_mask]
    return Shapes(
        points[keep_mask[run_ids]],
        (np.cumsum(keep_mask) - 1)[run_ids[keep_mask[run_ids]]],
        np.cumsum(is_piece_start) - 1,
        feature_ids[keep_mask][is_piece_start],
        shapes.n_features,
    )


def _clip_to_half_plane(
    points: np.ndarray,
    run_ids: np.ndarray,
    signed_distance: np.ndarray,
    in_ring: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return vertices with ``signed_distance >= 0`` and boundary intersections, with their source indices and run ids."""
    next_idx = _next_vertex_indices(run_ids, in_ring)
    is_inside = signed_distance >= 0
    crosses_boundary = is_inside != is_inside[next_idx]
    intersections = points + (points[next_idx] - points) * signed_distance / np.where(
        crosses_boundary, signed_distance - signed_distance[next_idx], 1
    )
    output_mask = np.column_stack([is_inside, crosses_boundary]).ravel()
    is_run_start = np.column_stack(
        [run_start_mask(run_ids), crosses_boundary & ~is_inside & ~in_ring]
    ).ravel()
    return (
        np.column_stack([points, intersections]).ravel()[output_mask],
        np.flatnonzero(output_mask) // 2,
        np.cumsum(is_run_start)[output_mask],
    )


def _next_vertex_indices(run_ids: np.ndarray, in_ring: np.ndarray) -> np.ndarray:
    """Return the index of each vertex's successor in its run. The last maps to the first in a ring, to itself in a line."""
    next_idx = np.arange(len(run_ids)) + 1
    first = np.flatnonzero(run_start_mask(run_ids))
    last = np.flatnonzero(run_end_mask(run_ids))
    next_idx[last] = np.where(in_ring[last], first, last)
    return next_idx


def _close_rings(
    points: np.ndarray, run_ids: np.ndarray, is_ring: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    first = np.flatnonzero(run_start_mask(run_ids))
    last = np.flatnonzero(run_end_mask(run_ids))
    is_open = is_ring & (points[first] != points[last])
    indices = np.insert(np.arange(len(points)), last[is_open] + 1, first[is_open])
    return points[indices], run_ids[indices]

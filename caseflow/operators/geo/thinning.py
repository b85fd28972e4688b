"""Douglas-Peucker simplification that neither collapses rings nor introduces self-intersections."""

import numpy as np

from caseflow.operators.geo.shapes import cross, run_end_mask, run_start_mask

_MIN_RING_VERTICES = 4


def simplify_paths_mask(
    points: np.ndarray, path_ids: np.ndarray, tolerance: np.ndarray, is_ring: np.ndarray
) -> np.ndarray:
    """Return a mask of the vertices to keep after simplification.

    ``path_ids`` is per vertex; ``tolerance`` and ``is_ring`` are per path. A tolerance of 0 keeps every vertex.

    Standard Douglas-Peucker can collapse a small ring or make a path self-intersect. Simplified segments that do
    either are split again at their farthest vertex until none remain (based on Saalfeld 1999).
    """
    keep_mask = (
        run_start_mask(path_ids) | run_end_mask(path_ids) | (tolerance[path_ids] <= 0)
    )
    is_pending = np.ones(len(tolerance), dtype=bool)
    source_checked = np.zeros_like(is_pending)
    source_self_intersects = np.zeros_like(is_pending)
    force_split = np.zeros_like(keep_mask)
    while is_pending.any():
        _run_douglas_peucker(
            points,
            keep_mask,
            np.flatnonzero(~keep_mask & is_pending[path_ids]),
            tolerance[path_ids],
            force_split,
        )
        intersects = _find_self_intersections(
            points, path_ids, keep_mask & is_pending[path_ids], touching=True
        )

        # Restoring vertices cannot fix a path that already self-intersects in the source data.
        needs_check = (
            np.isin(np.arange(len(tolerance)), path_ids[intersects]) & ~source_checked
        )
        source_self_intersects[
            path_ids[
                _find_self_intersections(
                    points, path_ids, needs_check[path_ids], touching=False
                )
            ]
        ] = True
        source_checked |= needs_check

        is_collapsed = is_ring & (
            np.bincount(path_ids[keep_mask], minlength=len(tolerance))
            < _MIN_RING_VERTICES
        )
        starts_simplified_segment = keep_mask & ~np.append(keep_mask[1:], True)
        force_split = starts_simplified_segment & (
            is_collapsed[path_ids] | (intersects & ~source_self_intersects[path_ids])
        )
        is_pending = np.isin(np.arange(len(tolerance)), path_ids[force_split])
    return keep_mask


def _run_douglas_peucker(
    points: np.ndarray,
    keep_mask: np.ndarray,
    candidate_idx: np.ndarray,
    tolerance: np.ndarray,
    force_split: np.ndarray,
) -> None:
    """Split each segment at its farthest candidate vertex until all are within tolerance, updating ``keep_mask`` in place.

    Each iteration processes all segments at once. Segments starting at a ``force_split`` vertex are split at least once.
    """
    kept_idx = np.flatnonzero(keep_mask)
    next_kept_pos = np.searchsorted(kept_idx, candidate_idx)
    start = kept_idx[next_kept_pos - 1]
    end = kept_idx[next_kept_pos]
    must_split = force_split[start]
    while len(candidate_idx):
        distance = _distance_to_segment(
            points[candidate_idx], points[start], points[end]
        )
        is_segment_start = run_start_mask(start)
        segment_offsets = np.flatnonzero(is_segment_start)
        segment_ids = np.cumsum(is_segment_start) - 1
        max_distance = np.maximum.reduceat(distance, segment_offsets)[segment_ids]
        farthest = np.minimum.reduceat(
            np.where(distance == max_distance, candidate_idx, len(points)),
            segment_offsets,
        )[segment_ids]
        should_split = must_split | (max_distance > tolerance[candidate_idx])
        keep_mask[farthest[should_split]] = True
        start = np.where(candidate_idx > farthest, farthest, start)
        end = np.where(candidate_idx < farthest, farthest, end)
        remaining = should_split & (candidate_idx != farthest)
        candidate_idx = candidate_idx[remaining]
        start = start[remaining]
        end = end[remaining]
        must_split = False


def _distance_to_segment(point: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    fraction = ((point - a) / np.where(a == b, 1, b - a)).real
    return np.abs(point - a - np.clip(fraction, 0, 1) * (b - a))


def _find_self_intersections(
    points: np.ndarray, path_ids: np.ndarray, vertex_mask: np.ndarray, touching: bool
) -> np.ndarray:
    """Return a mask of the selected vertices whose segment to the next selected one intersects another in the same path.

    Uses sweep and prune along an oblique axis: only segments whose projections overlap are compared.
    """
    vertex_idx = np.flatnonzero(vertex_mask)
    has_next = ~run_end_mask(path_ids[vertex_idx])
    start = vertex_idx[has_next]
    end = vertex_idx[1:][has_next[:-1]]
    projection = points.real + 0.618 * points.imag
    # Complex numbers sort by real part first, so this orders by path id and then by projection.
    low = path_ids[start] + 1j * np.minimum(projection[start], projection[end])
    high = path_ids[start] + 1j * np.maximum(projection[start], projection[end])
    order = np.argsort(low)
    start = start[order]
    end = end[order]
    overlap_end = np.searchsorted(low[order], high[order], side="right")

    intersects = np.zeros(len(points), dtype=bool)
    left, offset = np.arange(len(start)), 1
    while len(left := left[left + offset < overlap_end[left]]):
        right = left + offset
        pair_intersects = _segments_intersect(
            points[start[left]],
            points[end[left]],
            points[start[right]],
            points[end[right]],
            touching,
        )
        intersects[start[left[pair_intersects]]] = intersects[
            start[right[pair_intersects]]
        ] = True
        offset += 1
    return intersects


def _segments_intersect(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray, touching: bool
) -> np.ndarray:
    """Test whether segments that overlap on the sweep axis cross, or if ``touching``, touch without sharing an endpoint."""
    orientation_product = np.maximum(
        cross(b - a, c - a) * cross(b - a, d - a),
        cross(d - c, a - c) * cross(d - c, b - c),
    )
    shares_endpoint = (a == c) | (a == d) | (b == c) | (b == d)
    return (
        (orientation_product <= 0) & ~shares_endpoint
        if touching
        else orientation_product < 0
    )

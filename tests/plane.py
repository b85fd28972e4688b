"""Brute-force planar geometry used as a reference in job tests. Points are represented as complex numbers."""

import numpy as np


def as_points(path: list) -> np.ndarray:
    """Convert the vertices of a ring or line to an array of complex numbers."""
    return np.array([complex(vertex["x"], vertex["y"]) for vertex in path])


def distance_to_path(point: complex, path: np.ndarray) -> float:
    """Return the minimum distance from the point to any segment of the path."""
    start, delta = path[:-1], np.diff(path)
    fraction = np.clip(
        ((point - start) * delta.conj()).real / np.maximum(abs(delta) ** 2, 1e-300),
        0,
        1,
    )
    return float(abs(start + fraction * delta - point).min())


def ring_contains(ring: np.ndarray, point: complex) -> bool:
    """Return whether the ring contains the point, by winding number. The point must not be on the boundary."""
    return abs(np.angle((ring[1:] - point) / (ring[:-1] - point)).sum()) > np.pi


def is_self_intersecting(path: np.ndarray) -> bool:
    """Return whether any two segments cross, checking all pairs."""
    start = path[:-1, None]
    delta = np.diff(path)[:, None]
    offset = path - start
    orientation = np.sign(delta.real * offset.imag - delta.imag * offset.real)
    straddles = orientation[:, :-1] * orientation[:, 1:] < 0
    return bool((straddles & straddles.T).any())


def douglas_peucker_count(path: np.ndarray, tolerance: float) -> int:
    """Count the vertices retained by the standard recursive Douglas-Peucker algorithm."""
    distances = [distance_to_path(point, path[[0, -1]]) for point in path[1:-1]]
    if max(distances, default=0) <= tolerance:
        return 2
    split = int(np.argmax(distances)) + 1
    return (
        douglas_peucker_count(path[: split + 1], tolerance)
        + douglas_peucker_count(path[split:], tolerance)
        - 1
    )


def area_or_length(geom_type: str, coords: list) -> float:
    """Return the area of a polygon or the length of a line."""
    parts = [[as_points(path) for path in part] for part in coords]
    if "Line" in geom_type:
        return sum(abs(np.diff(part[0])).sum() for part in parts)
    areas = [
        [
            abs(((ring - ring[0])[:-1].conj() * (ring - ring[0])[1:]).imag.sum()) / 2
            for ring in p
        ]
        for p in parts
    ]
    return sum(exterior - sum(holes) for exterior, *holes in areas)

"""Map projections.

Each formula is written once against a ``math`` backend module: ``pyspark.sql.functions`` (the default) for columns,
or NumPy for arrays inside a task.
"""

from dataclasses import dataclass
from types import ModuleType
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Numbers = TypeVar("Numbers", Column, np.ndarray)

WGS84 = "EPSG:4326"

# GRS80 ellipsoid parameters; _N is the third flattening.
_SEMI_MAJOR_AXIS = 6378137.0
_FLATTENING = 1 / 298.257222101
_ECCENTRICITY = (_FLATTENING * (2 - _FLATTENING)) ** 0.5
_N = _FLATTENING / (2 - _FLATTENING)

# Fourth-order Krüger series, accurate to well under a millimetre (Karney 2011, J. Geodesy 85:475).
_RECTIFYING_RADIUS = _SEMI_MAJOR_AXIS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_SPHERE_TO_GRID = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)
_GRID_TO_SPHERE = (
    -_N / 2 + 2 * _N**2 / 3 - 37 * _N**3 / 96 + _N**4 / 360,
    -(_N**2) / 48 - _N**3 / 15 + 437 * _N**4 / 1440,
    -17 * _N**3 / 480 + 37 * _N**4 / 840,
    -4397 * _N**4 / 161280,
)
_CONFORMAL_TO_GEODETIC = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)


@dataclass(frozen=True)
class TransverseMercatorGrid:
    """A Transverse Mercator grid on GRS80, with x as easting and y as northing in metres."""

    crs: str
    origin_latitude: float
    central_meridian: float
    scale: float
    false_easting: float
    false_northing: float

    def to_lon_lat(
        self, x: Numbers, y: Numbers, math: ModuleType = F
    ) -> tuple[Numbers, Numbers]:
        """Convert grid x and y to longitude and latitude in degrees."""
        northing = (y - self._equator) / self._radius
        easting = (x - self.false_easting) / self._radius
        northing, easting = _apply_kruger_series(
            northing, easting, _GRID_TO_SPHERE, math
        )
        conformal_lat = math.asin(math.sin(northing) / math.cosh(easting))
        terms = (
            coeff * math.sin(2 * order * conformal_lat)
            for order, coeff in enumerate(_CONFORMAL_TO_GEODETIC, 1)
        )
        longitude = self.central_meridian + math.degrees(
            math.atan2(math.sinh(easting), math.cos(northing))
        )
        return longitude, math.degrees(sum(terms, conformal_lat))

    def from_lon_lat(
        self, lon: Numbers, lat: Numbers, math: ModuleType = F
    ) -> tuple[Numbers, Numbers]:
        """Project longitude and latitude in degrees to grid x and y."""
        northing, easting = _to_normalized_grid(lon - self.central_meridian, lat, math)
        return (
            self.false_easting + self._radius * easting,
            self._equator + self._radius * northing,
        )

    @property
    def _radius(self) -> float:
        return self.scale * _RECTIFYING_RADIUS

    @property
    def _equator(self) -> float:
        return self.false_northing - self._radius * float(
            _to_normalized_grid(0.0, self.origin_latitude, np)[0]
        )


POLYGON_GRID = TransverseMercatorGrid(
    "EPSG:9377", 4.0, -73.0, 0.9992, 5_000_000.0, 2_000_000.0
)
RIVER_GRID = TransverseMercatorGrid(
    "EPSG:3116", 4.596200416666666, -74.07750791666666, 1.0, 1_000_000.0, 1_000_000.0
)
GRIDS = (POLYGON_GRID, RIVER_GRID)


def to_web_mercator(
    lon: Numbers, lat: Numbers, math: ModuleType = F
) -> tuple[Numbers, Numbers]:
    """Project longitude and latitude in degrees to EPSG:3857 metres."""
    return _SEMI_MAJOR_AXIS * math.radians(lon), _SEMI_MAJOR_AXIS * math.asinh(
        math.tan(math.radians(lat))
    )


def from_web_mercator(
    x: Numbers, y: Numbers, math: ModuleType = F
) -> tuple[Numbers, Numbers]:
    """Convert EPSG:3857 metres to longitude and latitude in degrees."""
    return math.degrees(x / _SEMI_MAJOR_AXIS), math.degrees(
        math.atan(math.sinh(y / _SEMI_MAJOR_AXIS))
    )


def _to_normalized_grid(
    lon_offset: Numbers, lat: Numbers, math: ModuleType
) -> tuple[Numbers, Numbers]:
    """Return northing from the equator and easting from the central meridian, in units of the rectifying radius."""
    sin_lat = math.sin(math.radians(lat))
    offset_rad = math.radians(lon_offset)
    isometric_lat = math.atanh(sin_lat) - _ECCENTRICITY * math.atanh(
        _ECCENTRICITY * sin_lat
    )
    northing = math.atan2(math.sinh(isometric_lat), math.cos(offset_rad))
    easting = math.atanh(math.sin(offset_rad) / math.cosh(isometric_lat))
    return _apply_kruger_series(northing, easting, _SPHERE_TO_GRID, math)


def _apply_kruger_series(
    northing: Numbers, easting: Numbers, coeffs: tuple[float, ...], math: ModuleType
) -> tuple[Numbers, Numbers]:
    terms = [
        (coeff, 2 * order * northing, 2 * order * easting)
        for order, coeff in enumerate(coeffs, 1)
    ]
    return (
        sum((coeff * math.sin(u) * math.cosh(v) for coeff, u, v in terms), northing),
        sum((coeff * math.cos(u) * math.sinh(v) for coeff, u, v in terms), easting),
    )

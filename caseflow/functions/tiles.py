"""XYZ web map tile calculations, with the origin at the north-west corner."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.functions.columns import ColumnOrName, as_column

TILE_PIXELS = 256
_EARTH_CIRCUMFERENCE_METRES = 2 * math.pi * 6378137


def tile_x(lon: ColumnOrName, zoom: Column | int) -> Column:
    """Return the tile x index for a longitude."""
    return F.floor(_tiles_per_axis(zoom) * (as_column(lon) + 180) / 360).cast("int")


def tile_y(lat: ColumnOrName, zoom: Column | int) -> Column:
    """Return the tile y index for a latitude."""
    return F.floor(
        _tiles_per_axis(zoom) * (1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2
    ).cast("int")


def tile_coordinates(
    lat: ColumnOrName, lon: ColumnOrName, zoom: Column | int
) -> dict[str, Column]:
    """Return the ``tile_x`` and ``tile_y`` columns for a point."""
    return {"tile_x": tile_x(lon, zoom), "tile_y": tile_y(lat, zoom)}


def tile_bounds(zoom: Column | int) -> dict[str, Column]:
    """Return the ``west``, ``south``, ``east`` and ``north`` bounds of the tile at ``tile_x`` and ``tile_y``."""

    def to_longitude(edge: Column) -> Column:
        return edge / _tiles_per_axis(zoom) * 360 - 180

    def to_latitude(edge: Column) -> Column:
        return F.degrees(
            F.atan(F.sinh(math.pi * (1 - edge / _tiles_per_axis(zoom) * 2)))
        )

    x, y = F.col("tile_x"), F.col("tile_y")
    return {
        "west": to_longitude(x),
        "south": to_latitude(y + 1),
        "east": to_longitude(x + 1),
        "north": to_latitude(y),
    }


def metres_per_pixel(zoom: Column | int) -> Column:
    """Return the width of a pixel in Web Mercator metres."""
    return _EARTH_CIRCUMFERENCE_METRES / TILE_PIXELS / _tiles_per_axis(zoom)


def _tiles_per_axis(zoom: Column | int) -> Column:
    return F.pow(2.0, F.lit(zoom))

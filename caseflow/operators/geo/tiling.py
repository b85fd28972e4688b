"""Clip features to map tiles and aggregate cases by tile."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.geometry import EDGES, box_edges, envelope
from caseflow.functions.numbers import sum_durations
from caseflow.functions.tiles import (
    TILE_PIXELS,
    metres_per_pixel,
    tile_bounds,
    tile_coordinates,
    tile_x,
    tile_y,
)
from caseflow.operators.cases import VISIT_POINT, filter_located_cases
from caseflow.operators.components import with_connected_components
from caseflow.operators.geo.features import clip_features, simplify_features
from caseflow.operators.joins import balanced_join
from caseflow.settings import BASEMAP_BOX, BASEMAP_ZOOM, CASE, BoundingBox
from caseflow.sources.tables import one_row
from caseflow.sources.workspace import materialize

TILE_KEY = ["tile_x", "tile_y"]

# Padding in degrees, so that a strip's clip box has a non-zero area even when the feature has no height.
_MARGIN = 1e-6

# Four of a tile's eight neighbours. Adjacency is symmetric, so the other four would only add duplicate edges.
_FORWARD_NEIGHBOURS = ((1, -1), (1, 0), (1, 1), (0, 1))


def explode_to_tiles(boxes: DataFrame, zoom: Column | int) -> DataFrame:
    """Return one row per tile covered by each row's ``west``, ``south``, ``east`` and ``north``, dropping those columns."""
    return _explode_tile_y(_explode_tile_x(boxes, zoom), zoom).drop(*EDGES)


def _explode_tile_x(boxes: DataFrame, zoom: Column | int) -> DataFrame:
    return boxes.withColumn(
        "tile_x", F.explode(F.sequence(tile_x("west", zoom), tile_x("east", zoom)))
    )


def _explode_tile_y(boxes: DataFrame, zoom: Column | int) -> DataFrame:
    return boxes.withColumn(
        "tile_y", F.explode(F.sequence(tile_y("north", zoom), tile_y("south", zoom)))
    )


def clip_to_tiles(
    features: DataFrame, tolerance: Column, zooms: Sequence[int]
) -> DataFrame:
    """Clip reprojected features to tiles, returning one row per zoom level, tile and intersecting feature.

    At each zoom level a feature is simplified using its own tolerance or one pixel, whichever is larger. It is clipped
    to tile columns first, so that only the column's strip, not the whole feature, is copied to each tile.
    """
    zoom = F.col("zoom")
    per_zoom = features.withColumn("zoom", F.explode(F.lit(list(zooms))))
    simplified = simplify_features(
        per_zoom, F.greatest(tolerance, metres_per_pixel(zoom))
    )
    bounds = tile_bounds(zoom)
    per_tile_column = _explode_tile_x(simplified.withColumns(envelope()), zoom)
    strips = clip_features(
        per_tile_column,
        bounds["west"],
        F.col("south") - _MARGIN,
        bounds["east"],
        F.col("north") + _MARGIN,
    )
    clipped = clip_features(
        _explode_tile_y(strips.withColumns(envelope()), zoom).drop(*EDGES), **bounds
    )
    return clipped.select("zoom", *TILE_KEY, "layer", "fid", "kind", "coords")


def build_basemap_tiles(
    cases: DataFrame, bbox: BoundingBox = BASEMAP_BOX, zoom: int = BASEMAP_ZOOM
) -> DataFrame:
    """Return the tiles covering ``bbox``, with their bounds, pixel offsets in the mosaic and located case counts."""
    bbox_df = one_row(cases.sparkSession).withColumns(box_edges(bbox))
    origin_tile = tile_coordinates(F.lit(bbox.north), F.lit(bbox.west), zoom)
    counts = (
        _assign_cases_to_tiles(cases, zoom)
        .groupBy(*TILE_KEY)
        .agg(F.count("*").alias("n_cases"))
    )
    return (
        explode_to_tiles(bbox_df, zoom)
        .select(*TILE_KEY)
        .withColumns(tile_bounds(zoom))
        .withColumns(
            {
                f"pixel_{axis}": TILE_PIXELS
                * (F.col(f"tile_{axis}") - origin_tile[f"tile_{axis}"])
                for axis in "xy"
            }
        )
        .join(counts, TILE_KEY, "left")
        .fillna(0, ["n_cases"])
    )


def case_tile_counts(
    cases: DataFrame, zooms: Sequence[int] = range(10, 17)
) -> DataFrame:
    """Aggregate located cases by tile at each zoom level. Lower zoom levels are rolled up from the highest."""
    max_zoom = max(zooms)
    return (
        _assign_cases_to_tiles(cases, max_zoom)
        .groupBy(*TILE_KEY)
        .agg(
            F.count("*").alias("n_cases"),
            F.count_if(F.col("origen_coordenada") == VISIT_POINT).alias("n_visita"),
            F.sum("dias_habiles_sgc").alias("days"),
            F.sum("latitud").alias("latitudes"),
            F.sum("longitud").alias("longitudes"),
        )
        .withColumn("zoom", F.explode(F.lit(list(zooms))))
        .groupBy(
            "zoom",
            *(
                F.expr(f"shiftright({name}, {max_zoom} - zoom)").alias(name)
                for name in TILE_KEY
            ),
        )
        .agg(
            F.sum("n_cases").alias("n_cases"),
            F.sum("n_visita").alias("n_visita"),
            sum_durations("days").alias("total_days"),
            (F.sum("latitudes") / F.sum("n_cases")).alias("mean_lat"),
            (F.sum("longitudes") / F.sum("n_cases")).alias("mean_lon"),
        )
    )


def case_hotspots(cases: DataFrame, zoom: int = 18) -> DataFrame:
    """Cluster located cases by connected components of adjacent tiles, using the minimum case id as the hotspot id.

    The graph connects tiles rather than cases, so any number of cases at one location adds at most four edges.
    """

    def tile_id(dx: int = 0, dy: int = 0) -> Column:
        return (
            F.shiftleft((F.col("tile_x") + dx).cast("bigint"), 32)
            + F.col("tile_y")
            + dy
        )

    case_tiles = materialize(
        _assign_cases_to_tiles(cases, zoom).select(CASE, *TILE_KEY)
    )
    tiles = (
        case_tiles.groupBy(*TILE_KEY)
        .agg(F.min(CASE).alias(CASE), F.count("*").alias("n"))
        .withColumn("tile", tile_id())
    )
    neighbours = F.array(*(tile_id(*offset) for offset in _FORWARD_NEIGHBOURS))
    edges = tiles.select("tile", F.explode(neighbours).alias("neighbour")).join(
        tiles.select(F.col("tile").alias("neighbour")), "neighbour", "left_semi"
    )
    tile_components = with_connected_components(tiles, "tile", edges)
    hotspots = tile_components.groupBy("component").agg(
        F.min(CASE).alias("hotspot_id"),
        F.sum("n").alias("n_cases"),
        F.count("*").alias("n_tiles"),
    )
    tile_hotspots = balanced_join(
        tile_components.select(*TILE_KEY, "component"),
        hotspots,
        ["component"],
        row_id=TILE_KEY,
    )
    return balanced_join(
        case_tiles, tile_hotspots.drop("component"), TILE_KEY, row_id=[CASE]
    )


def _assign_cases_to_tiles(cases: DataFrame, zoom: int) -> DataFrame:
    return filter_located_cases(cases).withColumns(
        tile_coordinates("latitud", "longitud", zoom)
    )

"""Geospatial jobs that process the map layers and join case locations to them."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.geometry import envelope
from caseflow.functions.projection import GRIDS, POLYGON_GRID, RIVER_GRID
from caseflow.operators.cases import get_case_locations
from caseflow.operators.geo import containment, features, networks, proximity, tiling
from caseflow.operators.joins import union_all
from caseflow.operators.ordering import with_row_number
from caseflow.plans.inputs import Inputs, resolve_output_dir
from caseflow.settings import BASEMAP_BOX, BASEMAP_ZOOM, BoundingBox
from caseflow.sources import geojson
from caseflow.sources.published import write_lines
from caseflow.sources.tables import one_row, read_table
from caseflow.sources.workspace import discarding_intermediates, materialize

log = logging.getLogger(__name__)

# Projected coordinate grid of each layer. The source table is named "<layer>_shapes".
LAYER_GRIDS = {"municipality": POLYGON_GRID, "urban": POLYGON_GRID, "river": RIVER_GRID}

# Per-layer mapping from published GeoJSON property to source column.
PUBLISHED_PROPERTIES = {
    "municipality": {"MpNombre": "mpnombre", "MpCodigo": "mpcodigo"},
    "urban": {"MUNICIPIO": "municipio"},
    "river": {"RIO": "rio", "N_QUEBRADA": "n_quebrada"},
}


def read_features(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = ("nombre",)
) -> DataFrame:
    """Parse the named layers' GeoJSON features into typed rows with 2D geometry, flagging invalid features."""
    raw_df = read_table(spark, data_dir, "layer_features").fillna(
        POLYGON_GRID.crs, ["crs"]
    )
    return geojson.parse_features(raw_df, "feature_json", attributes)


def reproject_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject every vertex of the three shape layers to degrees and Web Mercator metres."""
    return union_all(
        [
            features.project_vertices(_load_layer(spark, data_dir, name), grid)
            for name, grid in LAYER_GRIDS.items()
        ]
    )


def simplify_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the vertices retained when each ring and line is simplified to its feature's tolerance."""
    return features.kept_vertices(_load_all_layers(spark, data_dir), F.col("tolerance"))


def tile_cover(
    spark: SparkSession, data_dir: str, zoom: int = BASEMAP_ZOOM
) -> DataFrame:
    """Index features by the tiles that their bounding boxes intersect."""
    envelopes_df = _load_all_layers(spark, data_dir).withColumns(envelope())
    return tiling.explode_to_tiles(envelopes_df, zoom).select(
        "layer", "fid", *tiling.TILE_KEY
    )


def layer_bounds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the bounds files and return each layer's extent and count of features intersecting the mapped area."""
    bounds_df = materialize(compute_layer_bounds(Inputs(spark, data_dir)))
    geojson.write_layer_bounds(
        bounds_df, f"{resolve_output_dir(spark, out_dir)}/map/bounds"
    )
    return bounds_df


def publish_polygon_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the simplified municipality and urban area GeoJSON layers and return the written features."""
    out_dir = resolve_output_dir(spark, out_dir)
    published_dfs = []
    for name in ("municipality", "urban"):
        path, properties = f"{out_dir}/map/{name}", PUBLISHED_PROPERTIES[name]
        geojson.write_geojson(
            features.prepare_polygons(_load_layer(spark, data_dir, name)),
            path,
            properties,
        )
        df = geojson.read_geojson(spark, path, list(properties))
        properties_json = geojson.feature_properties(
            df, {key: key for key in properties}
        )
        published_dfs.append(
            df.select(
                F.lit(name).alias("layer"),
                "fid",
                properties_json.alias("properties"),
                "kind",
                "coords",
            )
        )
    return union_all(published_dfs)


def publish_river_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the simplified river GeoJSON layer and return the written features."""
    path = f"{resolve_output_dir(spark, out_dir)}/map/river"
    properties = PUBLISHED_PROPERTIES["river"]
    geojson.write_geojson(
        features.prepare_rivers(_load_layer(spark, data_dir, "river")), path, properties
    )
    return geojson.read_geojson(spark, path, list(properties)).select(
        "fid",
        F.col("RIO").cast("int").alias("rio"),
        F.col("N_QUEBRADA").alias("n_quebrada"),
        "kind",
        "coords",
    )


def publish_river_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the label file for the main rivers and return the written labels."""
    path = f"{resolve_output_dir(spark, out_dir)}/map/river_labels.geojson"
    geojson.write_labels(
        features.label_points(_load_layer(spark, data_dir, "river")), path, "n_quebrada"
    )
    return geojson.read_labels(spark, path, "n_quebrada")


def publish_named_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the named layers at full resolution with consecutive feature IDs and return the written features."""
    path = f"{resolve_output_dir(spark, out_dir)}/map/named"
    parsed_df = read_features(spark, data_dir, attributes=()).withColumnRenamed(
        "layer_name", "layer"
    )
    valid_df = parsed_df.where(
        (F.col("status") == geojson.OK)
        & F.col("crs").isin([grid.crs for grid in GRIDS])
    )
    with discarding_intermediates(spark):
        wgs84_df = materialize(features.reproject_to_wgs84(valid_df))
        numbered_df = with_row_number(
            wgs84_df, ["fid"], "place", within=["layer"]
        ).withColumn("id", F.col("place") - 1)
        lines_df = geojson.feature_lines(
            numbered_df, {"id": "id", "capa": "layer"}, "layer"
        )
        write_stats = write_lines(lines_df, f"{path}/features", "layer")
        geojson.write_layer_bounds(features.layer_bounds(wgs84_df), f"{path}/bounds")
    n_skipped = (
        read_table(spark, data_dir, "layer_features").count() - write_stats.n_lines
    )
    log.info(
        "published %d features of named layers and skipped %d",
        write_stats.n_lines,
        n_skipped,
    )
    return geojson.read_geojson(spark, f"{path}/features", ["id", "capa"]).select(
        "fid", "capa", F.col("id").cast("bigint").alias("feature_no"), "kind", "coords"
    )


def cut_layer_tiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    zooms: Sequence[int] = range(10, 15),
) -> DataFrame:
    """Publish the three layers simplified and clipped per zoom and tile, for layers too large to serve as one file."""
    path = f"{resolve_output_dir(spark, out_dir)}/map/tiles"
    geojson.write_tiles(
        tiling.clip_to_tiles(
            _load_all_layers(spark, data_dir), F.col("tolerance"), zooms
        ),
        path,
    )
    return geojson.read_tiles(spark, path)


def basemap_tiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    box: BoundingBox = BASEMAP_BOX,
    zoom: int = BASEMAP_ZOOM,
) -> DataFrame:
    """List the basemap tiles with the cases on each, and write the bounds file. No imagery is fetched."""
    geojson.write_basemap_bounds(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/map/basemap_bounds.json",
        box,
        zoom,
    )
    return tiling.build_basemap_tiles(
        get_case_locations(Inputs(spark, data_dir).staged_tasks), box, zoom
    )


def case_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate geolocated cases by tile at every zoom level, so the map does not have to render each point."""
    return tiling.case_tile_counts(Inputs(spark, data_dir).case_mart)


def case_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby permits into hotspots for planning site visits."""
    return tiling.case_hotspots(
        get_case_locations(Inputs(spark, data_dir).staged_tasks)
    )


def locate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each geolocated case's municipality and urban area, flagging mismatches with the declared municipality."""
    inputs = Inputs(spark, data_dir)
    cases_df = get_case_locations(inputs.staged_tasks, attributes=["municipio"])
    municipalities_df = _load_layer(spark, data_dir, "municipality")
    urban_df = _load_layer(spark, data_dir, "urban")
    return containment.locate_cases(
        cases_df, municipalities_df, urban_df, POLYGON_GRID, inputs.places
    )


def nearest_river(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest river reach within one kilometre of each geolocated permit."""
    cases_df = get_case_locations(Inputs(spark, data_dir).staged_tasks)
    return proximity.nearest_river(
        cases_df, _load_layer(spark, data_dir, "river"), RIVER_GRID
    )


def river_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group river reaches into connected components, so a river system can be selected or labelled as a unit."""
    return networks.find_river_networks(_load_layer(spark, data_dir, "river"))


def compute_layer_bounds(inputs: Inputs) -> DataFrame:
    """Compute the bounding box of each of the three layers."""
    # A placeholder row with a null fid keeps a layer in the result even if its table is empty.
    structs = [
        F.struct(F.lit(name).alias("layer"), F.lit(grid.crs).alias("crs"))
        for name, grid in LAYER_GRIDS.items()
    ]
    placeholders_df = one_row(inputs.spark).select(F.inline(F.array(*structs)))
    return features.layer_bounds(
        union_all([_load_all_layers(inputs.spark, inputs.data_dir), placeholders_df])
    )


def serialize_layers(inputs: Inputs) -> dict[str, DataFrame]:
    """Serialize the three simplified layers and the river labels to GeoJSON Feature lines, keyed by layer."""
    shapes = {
        name: _load_layer(inputs.spark, inputs.data_dir, name) for name in LAYER_GRIDS
    }
    simplified = {
        name: features.prepare_polygons(shapes[name])
        for name in ("municipality", "urban")
    }
    simplified["river"] = features.prepare_rivers(shapes["river"])
    serialized = {
        name: geojson.feature_lines(df, PUBLISHED_PROPERTIES[name])
        for name, df in simplified.items()
    }
    return serialized | {
        "river_labels": geojson.label_lines(
            features.label_points(shapes["river"]), "n_quebrada"
        )
    }


def _load_layer(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    shapes_df = read_table(spark, data_dir, f"{name}_shapes").select(
        "fid", *PUBLISHED_PROPERTIES[name].values(), "geom"
    )
    return features.as_features(shapes_df, name, LAYER_GRIDS[name])


def _load_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the features of all three layers in WGS84, with a simplification ``tolerance`` and no attributes."""

    def load_geometry(name: str) -> DataFrame:
        tolerance = (
            features.river_tolerance()
            if name == "river"
            else F.lit(features.POLYGON_TOLERANCE)
        )
        layer_df = _load_layer(spark, data_dir, name)
        return layer_df.select(
            "layer", "fid", "crs", "kind", "coords", tolerance.alias("tolerance")
        )

    return features.reproject_to_wgs84(
        union_all([load_geometry(name) for name in LAYER_GRIDS])
    )

"""Tests for parsing, reprojecting, simplifying, tiling and publishing features. The malformed GeoJSON is synthetic."""

import json
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caseflow.functions.projection import (
    GRIDS,
    RIVER_GRID,
    from_web_mercator,
    to_web_mercator,
)
from caseflow.operators.geo.thinning import simplify_paths_mask
from caseflow.plans import maps
from caseflow.plans.definitions import load_definition
from caseflow.settings import BoundingBox
from tests import plane
from tests.support import (
    read_published_json,
    make_geom,
    run_sql,
    collect_sorted,
    write_inputs,
)

pytestmark = pytest.mark.usefixtures("spark")


def to_degrees(path: list, grid) -> np.ndarray:
    points = plane.as_points(path)
    lon, lat = grid.to_lon_lat(points.real, points.imag, np)
    return lon + 1j * lat


def to_mercator(degrees: np.ndarray) -> np.ndarray:
    x, y = to_web_mercator(degrees.real, degrees.imag, np)
    return x + 1j * y


def read_json_lines(folder: Path) -> list[dict]:
    return [
        json.loads(line)
        for part in folder.rglob("part-*")
        for line in part.read_text("utf-8").splitlines()
    ]


@pytest.fixture(scope="module")
def shapes(small_data) -> dict[tuple[str, int], dict]:
    tables = {
        layer: pq.read_table(f"{small_data}/{layer}_shapes.parquet")
        for layer in maps.LAYER_GRIDS
    }
    return {
        (layer, row["fid"]): row
        for layer, table in tables.items()
        for row in table.to_pylist()
    }


@pytest.mark.parametrize("grid", GRIDS, ids=lambda grid: grid.crs)
def test_projection_maps_origin_and_round_trips_points(grid):
    origin = grid.to_lon_lat(grid.false_easting, grid.false_northing, np)
    assert origin == pytest.approx(
        (grid.central_meridian, grid.origin_latitude), abs=1e-10
    )
    x, y = np.random.default_rng(0).uniform(-6e5, 6e5, (2, 500)) + [
        [grid.false_easting],
        [grid.false_northing],
    ]
    degrees = from_web_mercator(*to_web_mercator(*grid.to_lon_lat(x, y, np), np), np)
    assert np.allclose(grid.from_lon_lat(*degrees, np), (x, y), rtol=0, atol=1e-4)


def test_read_features_matches_stdlib_json_parser(spark, medium_data):
    sources = {
        row["fid"]: row
        for row in pq.read_table(f"{medium_data}/layer_features.parquet").to_pylist()
    }
    rows = maps.read_features(spark, medium_data).collect()
    assert len(rows) == len(sources)
    for row in rows:
        if row.status == "malformed":
            pytest.raises(
                (ValueError, TypeError), json.loads, sources[row.fid]["feature_json"]
            )
            continue
        feature = json.loads(sources[row.fid]["feature_json"])
        assert row.nombre == (feature.get("properties") or {}).get("nombre")
        coords = (feature.get("geometry") or {}).get("coordinates")
        assert (row.status == "ok") == bool(coords)
        if coords:
            by_type = {
                "Polygon": [coords],
                "LineString": [[coords]],
                "MultiLineString": [[line] for line in coords],
            }
            parts = by_type.get(row.kind, coords)
            assert row.coords == [
                [[tuple(vertex[:2]) for vertex in path] for path in part]
                for part in parts
            ]


def assert_valid_simplification(
    path: np.ndarray, kept_indices: list[int], tolerance: float, is_ring: bool
) -> None:
    assert kept_indices == sorted(set(kept_indices)) and (
        kept_indices[0],
        kept_indices[-1],
    ) == (0, len(path) - 1)
    assert len(kept_indices) >= (4 if is_ring else 2)
    for start, end in zip(kept_indices, kept_indices[1:], strict=False):
        assert all(
            plane.distance_to_path(point, path[[start, end]]) <= tolerance + 1e-6
            for point in path[start:end]
        )
    assert not plane.is_self_intersecting(
        path[kept_indices]
    ) or plane.is_self_intersecting(path)


def test_simplification_is_within_tolerance_and_near_douglas_peucker_vertex_count(
    spark, small_data, shapes
):
    vertex_counts = Counter()
    reference_counts = Counter()
    rows = maps.simplify_features(spark, small_data).collect()
    assert len(rows) == sum(
        len(part)
        for row in shapes.values()
        if row["geom"]
        for part in row["geom"]["coords"]
    )
    for layer, fid, part_no, ring_no, n_before, kept_indices in rows:
        source = shapes[layer, fid]
        is_ring = layer != "river"
        path = to_mercator(
            to_degrees(
                source["geom"]["coords"][part_no][ring_no], maps.LAYER_GRIDS[layer]
            )
        )
        tolerance = 8 if is_ring else 20 if source["rio"] == 1 else 50
        assert n_before == len(path)
        assert_valid_simplification(path, kept_indices, tolerance, is_ring)
        vertex_counts[layer] += len(kept_indices)
        reference_counts[layer] += max(
            plane.douglas_peucker_count(path, tolerance), 5 * is_ring
        )
    assert all(
        vertex_counts[layer] <= 1.1 * reference_counts[layer] for layer in vertex_counts
    )


def test_simplification_does_not_introduce_self_intersections():
    rng = np.random.default_rng(0)
    stars = [
        rng.uniform(1, size, 60) * np.exp(1j * np.sort(rng.uniform(0, 6.28, 60)))
        for size in [2, 25, 60] * 60
    ]
    rings = [np.append(star, star[0]) for star in stars] + [np.zeros(6, dtype=complex)]
    angles = np.linspace(0, 40, 400)
    paths = [
        *rings,
        (30 + angles / 3) * np.exp(1j * angles),
        np.cumsum(rng.normal(0, 9, (200, 2)) @ [1, 1j]),
    ]
    path_ids = np.repeat(np.arange(len(paths)), [len(path) for path in paths])
    is_ring = np.arange(len(paths)) < len(rings)
    keep_mask = simplify_paths_mask(
        np.concatenate(paths), path_ids, np.full(len(paths), 8.0), is_ring
    )
    for path_id, path in enumerate(paths):
        assert_valid_simplification(
            path,
            np.flatnonzero(keep_mask[path_ids == path_id]).tolist(),
            8,
            is_ring[path_id],
        )
    assert simplify_paths_mask(
        np.concatenate(paths), path_ids, np.zeros(len(paths)), is_ring
    ).all()


def test_published_layers_contain_features_in_bbox_with_source_vertices(
    spark, small_data, shapes, tmp_path
):
    polygons = maps.publish_polygon_layers(spark, small_data, str(tmp_path)).collect()
    rivers = (
        maps.publish_river_layer(spark, small_data, str(tmp_path))
        .withColumn("layer", F.lit("river"))
        .collect()
    )
    envelopes = run_sql(small_data, load_definition("feature_envelopes")).to_pylist()
    assert sorted((row.layer, row.fid) for row in polygons + rivers) == sorted(
        (row["layer"], row["fid"]) for row in envelopes if row["in_box"]
    )
    for row in polygons + rivers:
        source = shapes[row.layer, row.fid]["geom"]
        assert row.kind == source["kind"]
        for part, source_part in zip(row.coords, source["coords"], strict=True):
            for path, source_path in zip(part, source_part, strict=True):
                offsets = plane.as_points(path)[:, None] - to_degrees(
                    source_path, maps.LAYER_GRIDS[row.layer]
                )
                assert abs(offsets).min(axis=1).max() < 1e-7
    for row in polygons:
        source, columns = (
            shapes[row.layer, row.fid],
            maps.PUBLISHED_PROPERTIES[row.layer],
        )
        assert json.loads(row.properties) == {
            key: source[c] for key, c in columns.items() if source[c] is not None
        }
    assert sum(
        len(read_published_json(tmp_path / "map" / layer)) for layer in maps.LAYER_GRIDS
    ) == len(polygons + rivers)


def test_writes_bounds_file_per_layer(spark, small_data, tmp_path):
    for row in maps.layer_bounds(spark, small_data, str(tmp_path)).collect():
        (bounds,) = read_published_json(
            tmp_path / "map" / "bounds", f"layer={row.layer}"
        )
        assert (bounds["src_crs"], bounds["bbox"]) == (
            row.src_crs,
            [row.west, row.south, row.east, row.north],
        )


def reach(fid: int, rio: int | None, name: str | None, lon: float = -75.5) -> tuple:
    endpoints = [RIVER_GRID.from_lon_lat(lon, lat, np) for lat in (6.2, 6.3)]
    return fid, rio, name, None, make_geom("LineString", [endpoints])


def test_labels_first_sixty_named_main_reaches_in_bbox(spark, tmp_path):
    ineligible = [
        reach(1, 0, "Stream"),
        reach(2, 1, ""),
        reach(3, 1, "Far away", lon=-74),
    ]
    rivers = [*ineligible, *(reach(fid, 1, "Main") for fid in range(80, 9, -1))]
    labels = maps.publish_river_labels(
        spark, write_inputs(tmp_path / "many", river_shapes=rivers), str(tmp_path)
    )
    assert collect_sorted(labels) == [
        (number + 9, number, "Main", -75.5, 6.25) for number in range(1, 61)
    ]
    maps.publish_river_labels(
        spark, write_inputs(tmp_path / "none", river_shapes=ineligible), str(tmp_path)
    )
    assert (
        tmp_path / "map" / "river_labels.geojson"
    ).read_text() == '{"type":"FeatureCollection","features":[]}'


def test_labels_are_within_tolerance_of_river_geometry(spark, small_data, shapes):
    labels = maps.publish_river_labels(spark, small_data).collect()
    assert labels
    for label in labels:
        lines = (
            to_mercator(to_degrees(line, RIVER_GRID))
            for (line,) in shapes["river", label.fid]["geom"]["coords"]
        )
        point = to_mercator(np.complex128(label.lon, label.lat))
        assert min(plane.distance_to_path(point, line) for line in lines) <= 20.1


def test_named_layers_preserve_vertices_and_number_features(
    spark, medium_data, tmp_path
):
    valid_features = sorted(
        maps.read_features(spark, medium_data).where("status = 'ok'").collect()
    )
    published = sorted(
        maps.publish_named_layers(spark, medium_data, str(tmp_path)).collect()
    )
    layer_counts = Counter()
    for source, row in zip(valid_features, published, strict=True):
        assert row[:4] == (
            source.fid,
            source.layer_name,
            layer_counts[row.capa],
            source.kind,
        )
        layer_counts[row.capa] += 1
        grid = next(grid for grid in GRIDS if grid.crs == source.crs)
        for part, source_part in zip(row.coords, source.coords, strict=True):
            for path, source_path in zip(part, source_part, strict=True):
                assert np.allclose(
                    plane.as_points(path),
                    to_degrees(source_path, grid),
                    rtol=0,
                    atol=1e-12,
                )
    for name in layer_counts:
        [bounds] = read_published_json(
            tmp_path / "map" / "named" / "bounds", f"layer={name}"
        )
        west, south, east, north = bounds["bbox"]
        assert (bounds["crs"], bounds["imageOverlay"]) == (
            "EPSG:4326",
            [[south, west], [north, east]],
        )


def test_named_layers_handle_unsafe_names_and_skip_unknown_crs(spark, tmp_path):
    line = '{"geometry":{"type":"LineString","coordinates":[[5000000,2000000],[5000001,2000001]]}}'
    names = ["../../up", "", "_hidden", 'a/b "c"', "río"]
    rows = [
        *((fid, name, None, line) for fid, name in enumerate(names)),
        (9, "other", "EPSG:1", line),
    ]
    published = maps.publish_named_layers(
        spark, write_inputs(tmp_path, layer_features=rows), f"{tmp_path}/out"
    )
    assert collect_sorted(published, "fid", "capa") == list(enumerate(names))
    assert len(read_json_lines(tmp_path / "out" / "map" / "named" / "features")) == len(
        names
    )


def test_basemap_tiles_respect_bbox_and_zoom(spark, small_data, tmp_path):
    tiles = maps.basemap_tiles(
        spark,
        small_data,
        str(tmp_path),
        BoundingBox(west=-80, south=-10, east=-70, north=10),
        zoom=1,
    )
    assert collect_sorted(tiles, "tile_x", "tile_y", "west", "east", "pixel_y") == [
        (0, 0, -180, 0, 0),
        (0, 1, -180, 0, 256),
    ]
    bounds = json.loads((tmp_path / "map" / "basemap_bounds.json").read_text())
    assert (bounds["zoom"], bounds["imageOverlay"]) == (1, [[-10, -80], [10, -70]])

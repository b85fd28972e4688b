"""Test point-in-polygon joins, nearest-line joins and connected components against brute-force results."""

import random
import unicodedata
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from caseflow.functions.projection import POLYGON_GRID, RIVER_GRID
from caseflow.operators import components, sizing
from caseflow.operators.geo import containment, proximity
from caseflow.plans import maps, marts
from caseflow.plans.definitions import load_definition
from caseflow.sources.tables import COORDS_TYPE
from tests import plane
from tests.support import make_df, make_geom, run_sql, collect_sorted, write_inputs

pytestmark = pytest.mark.usefixtures("spark")


def collect_case_points(spark, data_dir: str, grid) -> dict[int, complex]:
    locations = (
        marts.case_location(spark, data_dir).where("latitud IS NOT NULL").collect()
    )
    return {
        row.tramite_id: complex(*grid.from_lon_lat(row.longitud, row.latitud, np))
        for row in locations
    }


def normalize_name(name: str) -> list[bytes]:
    return unicodedata.normalize("NFKD", name).encode("ascii", "ignore").lower().split()


def read_geometry_parts(
    data_dir: str, layer: str
) -> list[tuple[int, list[np.ndarray]]]:
    rows = pq.read_table(f"{data_dir}/{layer}_shapes.parquet").to_pylist()
    return [
        (row["fid"], [plane.as_points(path) for path in part])
        for row in rows
        if row["geom"]
        for part in row["geom"]["coords"]
    ]


@pytest.mark.parametrize("first_wave", [5_000, 5])
def test_point_in_polygon_join_matches_brute_force(
    spark, medium_data, monkeypatch, first_wave
):
    monkeypatch.setattr(containment, "FIRST_WAVE", first_wave)
    municipality_parts = read_geometry_parts(medium_data, "municipality")
    urban_parts = read_geometry_parts(medium_data, "urban")

    def find_containing_fids(parts: list, point: complex) -> list[int]:
        return [
            fid
            for fid, (outer, *holes) in parts
            if plane.ring_contains(outer, point)
            and not any(plane.ring_contains(hole, point) for hole in holes)
        ]

    located_df = maps.locate_cases(spark, medium_data)
    assert collect_sorted(located_df, "tramite_id", "municipality_fid", "is_urban") == [
        (
            case_id,
            min(find_containing_fids(municipality_parts, point), default=None),
            bool(find_containing_fids(urban_parts, point)),
        )
        for case_id, point in sorted(
            collect_case_points(spark, medium_data, POLYGON_GRID).items()
        )
    ]
    cards = run_sql(medium_data, load_definition("labelled_cases")).to_pylist()
    stated_municipalities = {card["tramite_id"]: card["municipio"] for card in cards}
    for case_id, name, stated, agrees in collect_sorted(
        located_df, "tramite_id", "mpnombre", "stated", "agrees"
    ):
        assert stated == stated_municipalities[case_id]
        assert agrees == (
            None if name is None else normalize_name(name) == normalize_name(stated)
        )
    assert {(True,), (False,)} <= set(collect_sorted(located_df, "agrees"))


def test_containment_includes_boundaries_and_excludes_holes():
    outer = [(0, 0), (8, 0), (12, 4), (8, 8), (0, 8), (0, 0)]
    hole = [(2, 2), (6, 2), (6, 6), (2, 6), (2, 2)]
    island = [(3, 3), (3.5, 3), (3, 3.5), (3, 3)]
    shapes = {
        7: make_geom("Polygon", [outer, hole]),
        8: make_geom("MultiPolygon", [outer, hole], [island]),
        1: make_geom("Polygon"),
    }
    polygons_df = make_df(
        f"rank int, coords {COORDS_TYPE}",
        [(rank, shape["coords"]) for rank, shape in shapes.items()],
    )
    expected_ranks = {
        **dict.fromkeys(
            [(1, 4), (1, 2), (0, 0), (4, 8), (10, 2), (12, 4), (2, 3), (4, 6)], 7
        ),
        (3.1, 3.1): 8,
    }
    points_df = make_df(
        "x double, y double",
        [*expected_ranks, (4, 4), (-1, 4), (11, 0), (11, 8), (13, 4)],
    )
    assert {
        (x, y): rank
        for x, y, rank in collect_sorted(
            containment.first_containing(points_df, polygons_df)
        )
    } == expected_ranks


def assert_nearest(
    actual: dict, points: dict, lines: list[tuple[int, np.ndarray]]
) -> None:
    for key, point in points.items():
        distances = [(plane.distance_to_path(point, line), fid) for fid, line in lines]
        min_distance, (fid, distance) = min(distances)[0], actual.get(key, (None, None))
        if min_distance > 1000:
            assert (fid, distance) == (None, None)
        else:
            assert distance == pytest.approx(min_distance, abs=0.01)
            assert fid in {
                candidate_fid
                for metres, candidate_fid in distances
                if metres <= min_distance + 0.01
            }


def test_nearest_river_matches_brute_force(spark, medium_data):
    points = collect_case_points(spark, medium_data, RIVER_GRID)
    actual = {
        case_id: rest
        for case_id, *rest in collect_sorted(maps.nearest_river(spark, medium_data))
    }
    assert actual.keys() == points.keys()
    assert_nearest(
        actual,
        points,
        [(fid, line) for fid, (line,) in read_geometry_parts(medium_data, "river")],
    )


def test_refining_dense_cells_preserves_nearest_line(monkeypatch):
    monkeypatch.setattr(proximity, "MAX_SEGMENTS_PER_CELL", 3)
    monkeypatch.setattr(proximity, "MIN_WORK_TO_REFINE", 0)
    rng = np.random.default_rng(0)
    shared_endpoint_lines = [
        [(500, 500), tuple(500 + rng.uniform(1, 90, 2))] for _ in range(20)
    ]
    edge_case_lines = [
        [(-3000, -2000), (4000, 2500)],
        [(1000, -900), (1000, 1900)],
        [(-700, 40), (-700, 40)],
    ]
    lines = [
        *shared_endpoint_lines,
        *edge_case_lines,
        *(rng.uniform(-300, 300, (3, 2)).tolist() for _ in range(40)),
    ]
    points = [
        (499, 499),
        (500, 500),
        (1000, 0),
        (-710, 45),
        *map(tuple, rng.uniform(-2500, 2500, (60, 2))),
    ]
    lines_df = make_df(
        f"fid int, coords {COORDS_TYPE}",
        [(n, make_geom("", [line])["coords"]) for n, line in enumerate(lines)],
    )
    result_df = proximity.nearest_line(
        make_df("x double, y double", points), lines_df, 1000
    )
    assert_nearest(
        {(x, y): rest for x, y, *rest in collect_sorted(result_df)},
        {point: complex(*point) for point in points},
        [(n, np.array(line) @ [1, 1j]) for n, line in enumerate(lines)],
    )


def test_size_estimate_does_not_trigger_broadcast_of_cells_or_segments(monkeypatch):
    monkeypatch.setattr(proximity, "MAX_SEGMENTS_PER_CELL", 10)
    monkeypatch.setattr(proximity, "MIN_WORK_TO_REFINE", 0)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", -1)
    plans, original_join = [], proximity.balanced_join

    def join_and_record_plan(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        plans.append(joined_df._jdf.queryExecution().sparkPlan().toString())
        return joined_df

    monkeypatch.setattr(proximity, "balanced_join", join_and_record_plan)
    lines = [
        (n, make_geom("", [[(n * 40, 10), (n * 40, 990)]])["coords"]) for n in range(25)
    ]
    points_df = make_df("x double, y double", [(125, 500), (1500, 500)])
    result_df = proximity.nearest_line(
        points_df, make_df(f"fid int, coords {COORDS_TYPE}", lines), 1000
    )
    assert collect_sorted(result_df) == [(125, 500, 3, 5), (1500, 500, 24, 540)]
    assert plans and not any(
        "BroadcastHashJoin [coalesce(cell_x" in plan for plan in plans
    )


@pytest.mark.parametrize("links_per_piece", [500_000, 100])
def test_connected_components_handles_chains_stars_and_cycles(
    monkeypatch, configure, as_if_huge, links_per_piece
):
    monkeypatch.setattr(components, "LINKS_PER_PIECE", links_per_piece)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(0)
    chain = range(1_000)
    star = range(1_000, 1_300)
    random_graph = range(2_000, 2_050)
    pair = (-1, -2)
    isolated = (5_000,)
    edges = [
        *((node + 1, node) for node in chain[:-1]),
        *((star[-1], node) for node in star),
        *(
            (node, rng.choice(range(random_graph[0], node)))
            for node in random_graph[1:]
            for _ in range(3)
        ),
        pair,
        pair[::-1],
    ]
    expected_components = sorted(
        sorted(nodes) for nodes in (chain, star, random_graph, pair, isolated)
    )
    nodes_df = make_df(
        "id bigint", [(node,) for nodes in expected_components for node in nodes]
    )
    actual = defaultdict(list)
    for node, component in collect_sorted(
        components.with_connected_components(
            nodes_df, "id", make_df("one bigint, other bigint", edges)
        )
    ):
        actual[component].append(node)
    assert actual == {nodes[0]: nodes for nodes in expected_components}


def test_river_reaches_connect_only_at_part_endpoints(spark, tmp_path):
    lines = {
        5: make_geom("LineString", [[(0, 0), (1, 1), (2, 0)]]),
        4: make_geom("MultiLineString", [[(9, 9), (-0.0, 0)]], [[(20, 20), (30, 30)]]),
        3: make_geom("LineString", [[(40, 40), (30, 30)]]),
        2: make_geom("LineString", [[(1, 1), (1, 5)]]),
        1: None,
    }
    data_dir = write_inputs(
        tmp_path,
        river_shapes=[(fid, fid % 2, None, None, line) for fid, line in lines.items()],
    )
    assert collect_sorted(maps.river_networks(spark, data_dir)) == [
        (2, 2, 1, 0),
        (3, 3, 3, 2),
        (4, 3, 3, 2),
        (5, 3, 3, 2),
    ]

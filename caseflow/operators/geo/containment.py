"""Point-in-polygon joins using equi-joins on a grid index. Points have ``x`` and ``y`` columns in projected metres."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.columns import nested_literal
from caseflow.functions.geometry import EDGES, envelope, segments
from caseflow.functions.projection import TransverseMercatorGrid
from caseflow.functions.text import fold_text
from caseflow.operators.cards import PlaceLookup, with_municipality_label
from caseflow.operators.cases import filter_located_cases
from caseflow.operators.joins import balanced_join, union_all
from caseflow.operators.ordering import with_row_number
from caseflow.settings import CASE
from caseflow.sources.workspace import keeping_only_result, materialize

POINT_COLUMNS = ["x", "y"]

FIRST_WAVE = 5_000
_RANK_BATCH_GROWTH = 8
_GRID_COLUMNS = ["column_width", "band_height"]
_CELL_KEY = [*_GRID_COLUMNS, "column", "band"]


def project_cases(
    cases: DataFrame, grid: TransverseMercatorGrid, *keep: str
) -> DataFrame:
    """Project the located cases to grid coordinates and materialize the result."""
    x, y = grid.from_lon_lat(F.col("longitud"), F.col("latitud"))
    return materialize(
        filter_located_cases(cases).select(CASE, x.alias("x"), y.alias("y"), *keep)
    )


def locate_cases(
    cases: DataFrame,
    municipalities: DataFrame,
    urban: DataFrame,
    grid: TransverseMercatorGrid,
    places: PlaceLookup,
) -> DataFrame:
    """Return each located case's containing municipality, whether it matches the stated one, and an urban flag."""
    projected = project_cases(cases, grid, "municipio")
    points = projected.select(*POINT_COLUMNS).distinct()
    municipality_matches = first_containing(
        points, municipalities.withColumn("rank", F.col("fid")), "mpnombre"
    )
    # Any containing urban polygon is sufficient, and in random order the first few already cover most points.
    urban_matches = first_containing(
        points, urban.withColumn("rank", F.xxhash64("fid"))
    )
    joined = balanced_join(
        projected,
        municipality_matches.withColumnRenamed("rank", "municipality_fid"),
        POINT_COLUMNS,
        row_id=[CASE],
    )
    joined = balanced_join(
        joined, urban_matches, POINT_COLUMNS, row_id=[CASE], keys_from=projected
    )
    return with_municipality_label(joined, places).select(
        CASE,
        "municipality_fid",
        "mpnombre",
        F.col("municipio").alias("stated"),
        F.when(
            F.isnotnull("mpnombre"), fold_text("municipio") == fold_text("mpnombre")
        ).alias("agrees"),
        F.isnotnull("rank").alias("is_urban"),
    )


@keeping_only_result
def first_containing(
    points: DataFrame, polygons: DataFrame, *attributes: str
) -> DataFrame:
    """Return each distinct point inside a polygon, with the ``rank`` and attributes of the lowest-ranked match.

    Joining each point to every containing polygon would be quadratic where thousands overlap. Polygons are instead
    processed in rank order, in batches of increasing size, and matched points are excluded from later batches.
    """
    matches, rank = [], F.col("rank")
    for max_rank in _rank_batch_limits(polygons):
        matches.append(
            materialize(
                _find_containing_polygons(
                    points, polygons.where(rank <= max_rank), attributes
                )
            )
        )
        points = materialize(points.join(matches[-1], POINT_COLUMNS, "left_anti"))
        polygons = polygons.where(rank > max_rank)
    return union_all(
        [*matches, _find_containing_polygons(points, polygons, attributes)]
    )


def _rank_batch_limits(polygons: DataFrame) -> list[int]:
    """Return the maximum rank of each batch except the last."""
    n_polygons = polygons.count()
    row_numbers = []
    row_number = FIRST_WAVE
    while row_number < n_polygons:
        row_numbers.append(row_number)
        row_number *= _RANK_BATCH_GROWTH
    if not row_numbers:
        return []
    ranks = with_row_number(polygons.select("rank"), ["rank"], "place").where(
        F.col("place").isin(row_numbers)
    )
    return sorted(row["rank"] for row in ranks.collect())


def _find_containing_polygons(
    points: DataFrame, polygons: DataFrame, attributes: tuple[str, ...]
) -> DataFrame:
    """Match points to polygons by ray casting: count the edges of each ring that an eastward ray crosses."""
    edges = materialize(_index_edges_by_cell(polygons, attributes))
    # Cell widths and heights are powers of four, so there are only a few distinct grids to collect.
    grids = [row.asDict() for row in edges.select(*_GRID_COLUMNS).distinct().collect()]
    exploded_grids = F.inline(
        nested_literal(grids, "array<struct<column_width:double,band_height:double>>")
    )
    x, y, a, b = map(F.col, ("x", "y", "a", "b"))
    point_cells = points.select(*POINT_COLUMNS, exploded_grids).withColumns(
        {"column": _column_index(x), "band": _band_index(y)}
    )

    orientation = (b["x"] - a["x"]) * (y - a["y"]) - (b["y"] - a["y"]) * (x - a["x"])
    crosses = ((a["y"] <= y) & (y < b["y"]) & (orientation > 0)) | (
        (b["y"] <= y) & (y < a["y"]) & (orientation < 0)
    )
    touches = (orientation == 0) & _is_between(x, a["x"], b["x"])
    inside = F.col("inside")
    on_edge = F.col("on_edge")
    is_exterior = F.col("ring_no") == 0
    return (
        balanced_join(point_cells, edges, _CELL_KEY, "inner", row_id=POINT_COLUMNS)
        .where(x.between(F.col("west"), F.col("east")) & _is_between(y, a["y"], b["y"]))
        .groupBy(*POINT_COLUMNS, "owner", "ring_no")
        .agg(
            (F.count_if(crosses) % 2 == 1).alias("inside"),
            F.bool_or(touches).alias("on_edge"),
        )
        .where(F.when(is_exterior, inside | on_edge).otherwise(inside & ~on_edge))
        .groupBy(*POINT_COLUMNS, "owner")
        .agg(F.bool_and(is_exterior).alias("in_no_hole"))
        .where("in_no_hole")
        .groupBy(*POINT_COLUMNS)
        .agg(F.min("owner").alias("owner"))
        .select(*POINT_COLUMNS, "owner.rank", *(f"owner.{name}" for name in attributes))
    )


def _index_edges_by_cell(polygons: DataFrame, attributes: tuple[str, ...]) -> DataFrame:
    """Return one row per edge and grid cell it spans, with the cell size chosen per polygon piece.

    Columns are at least as wide as the piece, so it spans at most two. Bands are a few edges high, so a point joins
    only to edges near its own y coordinate. Identical pieces are deduplicated, keeping the lowest rank.
    """
    west, south, east, north = map(F.col, EDGES)
    min_band_height = (
        4 * (north - south) / F.greatest(F.size(F.flatten("rings")), F.lit(1))
    )
    return (
        polygons.select(
            "rank", *attributes, F.posexplode("coords").alias("piece_no", "rings")
        )
        .groupBy("rings")
        .agg(F.min(F.struct("rank", "piece_no", *attributes)).alias("owner"))
        .withColumns(envelope(F.get("rings", 0)))
        .withColumns(
            {
                "column_width": _ceil_power_of_four(east - west),
                "band_height": _ceil_power_of_four(min_band_height),
            }
        )
        .select(
            "owner",
            *_GRID_COLUMNS,
            west,
            east,
            F.posexplode("rings").alias("ring_no", "ring"),
        )
        .select(
            "owner",
            *_GRID_COLUMNS,
            west,
            east,
            "ring_no",
            F.inline(segments(F.col("ring"))),
        )
        .withColumn(
            "column", F.explode(F.sequence(_column_index(west), _column_index(east)))
        )
        .withColumn(
            "band",
            F.explode(F.sequence(_band_index(F.col("a.y")), _band_index(F.col("b.y")))),
        )
    )


def _ceil_power_of_four(value: Column) -> Column:
    return F.pow(4, F.ceil(F.log(4.0, F.greatest(value, F.lit(1)))))


def _column_index(x: Column) -> Column:
    return F.floor(x / F.col("column_width"))


def _band_index(y: Column) -> Column:
    return F.floor(y / F.col("band_height"))


def _is_between(value: Column, bound_a: Column, bound_b: Column) -> Column:
    return value.between(F.least(bound_a, bound_b), F.greatest(bound_a, bound_b))

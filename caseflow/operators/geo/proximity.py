"""Nearest-line search using equi-joins on an adaptive grid that is refined only where lines are dense."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.geometry import segment_distance, segments
from caseflow.functions.projection import TransverseMercatorGrid
from caseflow.operators.geo.containment import POINT_COLUMNS, project_cases
from caseflow.operators.geo.features import explode_paths
from caseflow.operators.joins import balanced_join, union_all
from caseflow.operators.ordering import first_row_per_key
from caseflow.settings import CASE
from caseflow.sources.workspace import keeping_only_result, materialize

# Cells with at most this many segments are searched by brute force.
MAX_SEGMENTS_PER_CELL = 128
# Below this total number of distance computations, brute force is faster than another refinement pass.
MIN_WORK_TO_REFINE = 20_000_000

_SUBDIVISION_FACTOR = 8
# In metres. All segments in a cell this small are equidistant from a point to within a centimetre.
_MIN_CELL_SIZE = 0.007
# Metres added to a distance bound so that rounding never prunes the cell of the segment that set the bound.
_DISTANCE_TOLERANCE = 0.001
_CELL_KEY = ["cell_x", "cell_y"]
# Estimated hash table bytes per row, for a cell key alone and for a cell key with a segment.
_CELL_BYTES, _PIECE_BYTES = 64, 192


def nearest_river(
    cases: DataFrame,
    rivers: DataFrame,
    grid: TransverseMercatorGrid,
    max_distance: float = 1000,
) -> DataFrame:
    """Return each located case's nearest reach and its distance in metres. Both are null beyond ``max_distance``."""
    projected = project_cases(cases, grid)
    nearest = nearest_line(
        projected.select(*POINT_COLUMNS).distinct(), rivers, max_distance
    )
    return balanced_join(projected, nearest, POINT_COLUMNS, row_id=[CASE]).select(
        CASE, F.col("fid").alias("river_fid"), F.col("distance").alias("distance_m")
    )


@keeping_only_result
def nearest_line(points: DataFrame, lines: DataFrame, max_distance: float) -> DataFrame:
    """Return each distinct point within ``max_distance`` of a line, with the nearest line's ``fid`` and ``distance``.

    Each point starts with its 3x3 neighbourhood as candidate cells. A cell is pruned once a segment closer than the
    cell is found. Sparse cells are then searched by brute force and dense cells are subdivided, so the work per point
    stays roughly constant regardless of line density.

    Subdividing multiplies rows without updating Spark's size estimates, so every join is sized from actual row counts.
    """
    size = float(max_distance)
    paths = explode_paths(lines).groupBy("path").agg(F.min("fid").alias("fid"))
    cell_segments = _explode_to_cells(
        paths.select("fid", F.inline(segments(F.col("path")))), size
    )
    candidates = points.withColumn("at_most", F.lit(size))
    for axis in POINT_COLUMNS:
        cell_index = F.floor(F.col(axis) / size)
        candidates = candidates.withColumn(
            f"cell_{axis}", F.explode(F.sequence(cell_index - 1, cell_index + 1))
        )

    distance_dfs = []
    while size > _MIN_CELL_SIZE:
        cell_segments = materialize(cell_segments)
        candidates = materialize(
            _prune_candidate_cells(candidates, cell_segments, size)
        )
        is_dense = F.col("count") > MAX_SEGMENTS_PER_CELL
        dense = candidates.where(is_dense)
        if (dense.agg(F.sum("count")).first()[0] or 0) <= MIN_WORK_TO_REFINE:
            break
        sparse = candidates.where(~is_dense)
        distance_dfs.append(
            _compute_segment_distances(
                sparse,
                _filter_to_candidate_cells(cell_segments, sparse),
                cell_segments.count(),
            )
        )
        size /= _SUBDIVISION_FACTOR
        cell_segments = _explode_to_cells(
            _filter_to_candidate_cells(cell_segments, dense), size
        )
        candidates = _subdivide_cells(dense)
    else:
        cell_segments = materialize(
            first_row_per_key(cell_segments, _CELL_KEY, ["fid"])
        )
    distance_dfs.append(
        _compute_segment_distances(candidates, cell_segments, cell_segments.count())
    )

    return (
        union_all(distance_dfs)
        .where(F.col("distance") <= max_distance)
        .groupBy(*POINT_COLUMNS)
        .agg(
            F.min_by("fid", "distance").alias("fid"),
            F.min("distance").alias("distance"),
        )
    )


def _prune_candidate_cells(
    candidates: DataFrame, cell_segments: DataFrame, size: float
) -> DataFrame:
    """Keep the (point, cell) pairs whose cell may contain the nearest segment, and add the cell's segment ``count``.

    The distance to one segment per cell is used to tighten ``at_most``, the upper bound on the nearest distance.
    """
    centre_offsets = [
        F.abs(F.col(axis) - (F.col(f"cell_{axis}") + 0.5) * size)
        for axis in POINT_COLUMNS
    ]
    distance_to_cell = F.hypot(
        *(F.greatest(offset - size / 2, F.lit(0)) for offset in centre_offsets)
    )
    is_within_bound = distance_to_cell <= F.col("at_most") + _DISTANCE_TOLERANCE
    # Scalar coordinates allow hash aggregation, whereas vertex structs would force a sort-based aggregation.
    first_segment_cols = (
        F.first(f"{endpoint}.{axis}").alias(f"{endpoint}_{axis}")
        for endpoint in "ab"
        for axis in POINT_COLUMNS
    )
    cells = materialize(
        cell_segments.groupBy(*_CELL_KEY).agg(
            F.count("*").alias("count"), *first_segment_cols
        )
    )
    a, b = (
        F.struct(*(F.col(f"{endpoint}_{axis}").alias(axis) for axis in POINT_COLUMNS))
        for endpoint in "ab"
    )
    upper_bound = F.least("at_most", segment_distance(F.col("x"), F.col("y"), a, b))
    return (
        _join_on_cell(
            candidates.where(is_within_bound),
            cells,
            "inner",
            POINT_COLUMNS,
            cells.count() * _PIECE_BYTES,
        )
        .select(
            *POINT_COLUMNS,
            *_CELL_KEY,
            "count",
            F.min(upper_bound)
            .over(Window.partitionBy(*POINT_COLUMNS))
            .alias("at_most"),
        )
        .where(is_within_bound)
    )


def _compute_segment_distances(
    candidates: DataFrame, cell_segments: DataFrame, max_segment_rows: int
) -> DataFrame:
    joined = _join_on_cell(
        candidates,
        cell_segments,
        "inner",
        POINT_COLUMNS,
        max_segment_rows * _PIECE_BYTES,
    )
    return joined.select(
        *POINT_COLUMNS,
        "fid",
        segment_distance(*map(F.col, ("x", "y", "a", "b"))).alias("distance"),
    )


def _filter_to_candidate_cells(
    cell_segments: DataFrame, candidates: DataFrame
) -> DataFrame:
    cells = materialize(candidates.select(*_CELL_KEY).distinct())
    return _join_on_cell(
        cell_segments, cells, "left_semi", ["fid", "a"], cells.count() * _CELL_BYTES
    )


def _join_on_cell(
    df: DataFrame, facts: DataFrame, how: str, row_id: list[str], facts_bytes: int
) -> DataFrame:
    return balanced_join(
        df,
        facts,
        _CELL_KEY,
        how,
        row_id,
        facts_bytes=facts_bytes,
        trust_estimates=False,
    )


def _subdivide_cells(candidates: DataFrame) -> DataFrame:
    subcells = candidates.select(*POINT_COLUMNS, *_CELL_KEY, "at_most")
    for name in _CELL_KEY:
        subcells = subcells.withColumn(
            name,
            F.explode(
                F.sequence(
                    F.col(name) * _SUBDIVISION_FACTOR,
                    (F.col(name) + 1) * _SUBDIVISION_FACTOR - 1,
                )
            ),
        )
    return subcells


def _explode_to_cells(segments_df: DataFrame, size: float) -> DataFrame:
    """Return one row per segment and cell of ``size`` it intersects, restricted to its parent cell if it has one."""
    a, b = F.col("a"), F.col("b")

    def explode_cell_range(name: str, start: Column, end: Column) -> Column:
        first = F.floor(F.least(start, end) / size)
        last = F.floor(F.greatest(start, end) / size)
        if name in segments_df.columns:
            first = F.greatest(first, F.col(name) * _SUBDIVISION_FACTOR)
            last = F.least(last, (F.col(name) + 1) * _SUBDIVISION_FACTOR - 1)
        return F.explode(F.when(first <= last, F.sequence(first, last)))

    def interpolate_y(column_edge: Column, fraction_if_vertical: float) -> Column:
        fraction = F.coalesce(
            F.try_divide(column_edge * size - a["x"], b["x"] - a["x"]),
            F.lit(fraction_if_vertical),
        )
        return a["y"] + F.least(F.greatest(fraction, F.lit(0)), F.lit(1)) * (
            b["y"] - a["y"]
        )

    by_column = segments_df.withColumn(
        "cell_x", explode_cell_range("cell_x", a["x"], b["x"])
    )
    return by_column.withColumn(
        "cell_y",
        explode_cell_range(
            "cell_y",
            interpolate_y(F.col("cell_x"), 0.0),
            interpolate_y(F.col("cell_x") + 1, 1.0),
        ),
    )

"""Tests for all jobs against their reference SQL definitions, using sample, edge-case and empty inputs."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import SparkSession

from caseflow.cli import discover_jobs
from caseflow.plans.definitions import list_definition_names, load_definition
from caseflow.session import create_isolated_session
from tests.awkward import make_edge_case_tables
from tests.support import assert_same_rows, run_sql, write_inputs

pytestmark = pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])

KEYS = {
    "approx_distinct_cases": ["grupo_sgc", "time_span"],
    "approx_hours_percentiles": ["grupo_sgc", "anio"],
    "catalog_layers": ["relation_name", "column_name"],
    "cut_layer_tiles": ["zoom", "tile_x", "tile_y", "layer", "fid"],
    "export_dashboard": ["document_name", "section_name"],
    "predict_work_group": ["fila"],
    "publish_polygon_layers": ["layer", "fid"],
    "publish_site": ["dataset", "item_id"],
    "remaining_hours": ["tarea_id"],
    "simplify_features": ["layer", "fid", "piece_no", "ring_no"],
    **dict.fromkeys(
        ["locate_cases", "nearest_river", "predict_case_days"], ["tramite_id"]
    ),
    **dict.fromkeys(
        [
            "publish_named_layers",
            "publish_river_labels",
            "publish_river_layer",
            "read_features",
        ],
        ["fid"],
    ),
}


@pytest.fixture(scope="module")
def folders(spark, small_data, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": small_data,
        "awkward": write_inputs(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run selected jobs concurrently in isolated sessions, since single-threaded planning dominates on tiny tables."""

    def run_job(session: SparkSession, name: str, tables: str) -> pa.Table:
        # Sessions share one catalog, so prefix table names to avoid collisions.
        options = {"prefix": f"{tables}_"} if name == "catalog_layers" else {}
        return discover_jobs()[name](session, folders[tables], **options).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (params["name"], params["tables"]): pool.submit(
            run_job, create_isolated_session(spark), **params
        )
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", sorted(discover_jobs().keys() & list_definition_names())
)
def test_job_output_matches_sql_definition(results, folders, name, tables):
    assert_same_rows(
        results[name, tables].result(), run_sql(folders[tables], load_definition(name))
    )


@pytest.mark.parametrize(
    "name", sorted(discover_jobs().keys() - list_definition_names())
)
def test_job_without_sql_definition_has_unique_keys_and_finite_values(
    results, name, tables
):
    result = results[name, tables].result()
    assert result.num_rows > 0 or tables != "sample"
    assert (
        result.num_rows == {"export_dashboard": 15, "catalog_layers": 164}.get(name, 0)
        or tables != "empty"
    )
    assert result.group_by(KEYS[name]).aggregate([]).num_rows == result.num_rows
    assert all(
        pc.all(pc.is_finite(c), min_count=0).as_py()
        for c in result.columns
        if pa.types.is_floating(c.type)
    )

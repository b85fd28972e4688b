"""Helpers for building small test tables and comparing results."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseflow.sources.published import list_manifest_files
from caseflow.sources.tables import SCHEMAS

ts = datetime.fromisoformat


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows: Iterable[Sequence | Mapping]) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    ddl = SCHEMAS.get(schema, schema)
    return SparkSession.active().createDataFrame(
        make_arrow_table(ddl, rows), StructType.fromDDL(ddl)
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def eval_expression(
    expression: Column, values: Iterable, data_type: str = "string"
) -> dict:
    """Evaluate an expression on the ``value`` column and return a mapping from each input to its result."""
    return dict(
        make_df(f"value {data_type}", [(value,) for value in values])
        .select("value", expression)
        .collect()
    )


def make_task(
    fila: int,
    case: int = 1,
    order: int | None = None,
    name: str = "Revisar",
    **cells: Any,
) -> dict:
    """Build a raw task record that defaults to two working hours on Wednesday 2024-01-10."""
    times = {
        "iniciatarea": ts("2024-01-10 08:00"),
        "finalizatarea": ts("2024-01-10 10:00"),
    }
    return (
        {
            "fila": fila,
            "codtramite": case,
            "orden": fila if order is None else order,
            "tarea": name,
        }
        | times
        | cells
    )


def make_geom(geom_type: str, *parts: Sequence[Sequence[tuple[float, float]]]) -> dict:
    """Build a geometry from parts, each a list of paths of (x, y) coordinates."""
    return {
        "kind": geom_type,
        "coords": [
            [[{"x": x, "y": y} for x, y in path] for path in part] for part in parts
        ],
    }


def write_inputs(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all input tables as Parquet and return the directory path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Float columns are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (f.name, "ascending")
        for f in actual.schema
        if f.name not in float_cols and not pa.types.is_nested(f.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.drop_columns(float_cols).to_pylist()
        == expected.drop_columns(float_cols).to_pylist()
    )
    for name in float_cols:
        assert actual[name].is_null() == expected[name].is_null()
        assert actual[name].drop_null().to_pylist() == pytest.approx(
            expected[name].drop_null().to_pylist(), rel=1e-9
        )


def physical_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def largest_partition_share(df: DataFrame, column: str) -> float:
    """Return the fraction of rows in the largest partition when ``column`` is computed."""
    sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(column))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def read_stored_bytes(folder: Path) -> bytes:
    """Return the lowercased contents of all files under a directory, decoding Parquet files first."""
    files = [path for path in folder.rglob("*") if path.is_file()]
    decoded = (
        (
            repr(pq.read_table(p).to_pydict()).encode()
            if p.suffix == ".parquet"
            else p.read_bytes()
        )
        for p in files
    )
    return b"\n".join(decoded).lower()


def read_published_json(root: Path, folder: str = "") -> list:
    """Read JSON Lines records from a published folder, locating files only via the manifest, as a browser would."""
    manifest = json.loads((root / "manifest.json").read_text("utf-8"))
    paths = list_manifest_files(SparkSession.active(), str(root), manifest, folder)
    return [
        json.loads(line)
        for path in paths
        for line in (root / path).read_text("utf-8").splitlines()
    ]


def count_input_and_shuffle_rows(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> tuple[int, int]:
    """Count input and shuffle write records across all stages run while building and executing a DataFrame."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    build_df().write.format("noop").mode("overwrite").save()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.shuffleWriteRecords() for stage in stages
    )

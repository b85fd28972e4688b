"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.sources.snapshots import get_current_folder

# Task extract columns in source order, with their bronze types.
EXTRACT_COLUMNS = {
    "codtramite": "bigint",
    "codtarea": "bigint",
    "orden": "bigint",
    "tarea": "string",
    "procesotramite": "string",
    "procesotarea": "string",
    "clasificacionpermiso": "string",
    "tipotramite": "string",
    "estadotramite": "string",
    "estadotarea": "string",
    "estadosgc": "string",
    "agrupacion": "string",
    "grupo": "string",
    "decision": "string",
    "municipio": "string",
    "cm": "string",
    "iniciotramite": "timestamp_ntz",
    "terminatramite": "timestamp_ntz",
    "iniciatarea": "timestamp_ntz",
    "finalizatarea": "timestamp_ntz",
    "fecharadicadosina": "timestamp_ntz",
    "fechadecide": "timestamp_ntz",
    "fechaautoinicio": "timestamp_ntz",
    "aniodecide": "bigint",
    "numerodecide": "string",
    "longitud": "string",
    "latitud": "string",
    "longitudvisita": "string",
    "latitudvisita": "string",
    "codfuncionario": "bigint",
    "funcionario": "string",
    "tercero": "string",
}
DATE_COLUMNS = tuple(
    name for name, kind in EXTRACT_COLUMNS.items() if kind == "timestamp_ntz"
)
INTEGER_COLUMNS = tuple(
    name for name, kind in EXTRACT_COLUMNS.items() if kind == "bigint"
)

# Nested as parts > rings > vertices. A polygon part lists its outer ring first; a line part has one vertex list.
COORDS_TYPE = "array<array<array<struct<x:double,y:double>>>>"
_GEOM_FIELD = f"geom struct<kind:string,coords:{COORDS_TYPE}>"

SCHEMAS = {
    "permit_tasks": "fila bigint, "
    + ", ".join(f"{name} {kind}" for name, kind in EXTRACT_COLUMNS.items()),
    "extract_rows": "fila bigint, extract_id bigint, "
    + ", ".join(f"{name} string" for name in EXTRACT_COLUMNS),
    "extract_files": (
        "extract_id bigint, file_name string, cutoff_at timestamp_ntz, arrived_at timestamp_ntz, "
        "header_names array<string>"
    ),
    "nonworking_days": (
        "id_nolaboral bigint, d_dia timestamp_ntz, year_num int, month_num int, day_num int, weekday_num int"
    ),
    "group_rules": "rule_id bigint, rule_kind string, task_key string, process_key string, work_group string",
    "signers": "signer_name string, list_rank int, work_group string",
    "place_names": "name_key string, place_label string",
    "municipality_shapes": f"fid bigint, mpnombre string, mpcodigo string, {_GEOM_FIELD}",
    "urban_shapes": f"fid bigint, municipio string, shape_leng double, shape_area double, {_GEOM_FIELD}",
    "river_shapes": f"fid bigint, rio int, n_quebrada string, clasificac string, {_GEOM_FIELD}",
    "layer_features": "fid bigint, layer_name string, crs string, feature_json string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema. Raise if it is missing."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        get_current_folder(spark, f"{data_dir}/{name}.parquet")
    )


def one_row(spark: SparkSession) -> DataFrame:
    """Return a single-row DataFrame with no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))

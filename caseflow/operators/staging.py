"""Conform the task log and the calendar to their fixed silver schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseflow.functions.numbers import parse_double_sql
from caseflow.functions.timestamps import parse_mixed_timestamp_sql
from caseflow.sources.tables import DATE_COLUMNS

DAY_OFF = "fecha_no_laborable"

# Maps bronze column names to silver column names.
TASK_COLUMN_MAPPING = {
    "fila": "fila",
    "codtramite": "tramite_id",
    "codtarea": "tarea_id",
    "orden": "tarea_orden",
    "tarea": "tarea_nombre",
    "procesotramite": "proceso",
    "procesotarea": "proceso_tarea",
    "clasificacionpermiso": "clasificacion_permiso",
    "tipotramite": "tipo_tramite",
    "estadotramite": "estado_tramite",
    "estadotarea": "estado_tarea",
    "estadosgc": "estado_sgc",
    "agrupacion": "agrupacion_sgc",
    "grupo": "grupo",
    "decision": "decision",
    "municipio": "municipio",
    "cm": "codigo_municipio",
    "iniciotramite": "fecha_inicio_tramite",
    "terminatramite": "fecha_fin_tramite",
    "iniciatarea": "fecha_inicia_tarea",
    "finalizatarea": "fecha_finaliza_tarea",
    "fechadecide": "fecha_decide",
    "fechaautoinicio": "fecha_auto_inicio",
    "aniodecide": "anio_decide",
    "numerodecide": "numero_decide",
    "longitud": "longitud",
    "latitud": "latitud",
    "longitudvisita": "longitud_visita",
    "latitudvisita": "latitud_visita",
}
_COORDINATE_COLUMNS = ("longitud", "latitud", "longitudvisita", "latitudvisita")


def stage_tasks(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename bronze task columns for silver and parse coordinates. Unmapped columns are dropped unless in ``keep``.

    Date columns stored as strings or numbers are parsed value by value.
    """
    dtypes = {name.lower(): dtype for name, dtype in bronze.dtypes}

    def parse_column_sql(name: str) -> str:
        if name in _COORDINATE_COLUMNS:
            return parse_double_sql(name)
        if name in DATE_COLUMNS and dtypes.get(name) != "timestamp_ntz":
            return parse_mixed_timestamp_sql(f"string({name})")
        return name

    return bronze.selectExpr(
        *(
            f"{parse_column_sql(name)} AS {alias}"
            for name, alias in TASK_COLUMN_MAPPING.items()
        ),
        *keep,
    )


def stage_calendar(bronze: DataFrame) -> DataFrame:
    """Rename bronze calendar columns for silver and cast each non-working day to a date."""
    return bronze.selectExpr(
        "id_nolaboral",
        f"date(d_dia) AS {DAY_OFF}",
        "year_num AS anio",
        "month_num AS mes",
        "day_num AS dia",
        "weekday_num AS dia_semana",
    )

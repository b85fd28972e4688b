"""Import CSV and GeoJSON exports from spreadsheet and GIS tools into a data directory.

The data directory is the raw zone. It retains the PII columns that classification needs, so access must be restricted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.geometry import envelope
from caseflow.functions.numbers import parse_long
from caseflow.functions.projection import GRIDS, WGS84
from caseflow.operators.geo.features import reproject_to_grid, reproject_to_wgs84
from caseflow.operators.ingest import coerce_time_columns, conform_calendar
from caseflow.operators.joins import union_all
from caseflow.plans.maps import LAYER_GRIDS, PUBLISHED_PROPERTIES
from caseflow.settings import ROW
from caseflow.sources.extract_files import read_extract
from caseflow.sources.geojson import read_feature_files
from caseflow.sources.snapshots import write_snapshot
from caseflow.sources.tables import SCHEMAS, empty_table
from caseflow.sources.workspace import discarding_intermediates

_CSV_TABLES = (
    "permit_tasks",
    "nonworking_days",
    "group_rules",
    "signers",
    "place_names",
)
_GEOJSON_TABLES = {f"{layer}_shapes": layer for layer in LAYER_GRIDS}
IMPORTABLE_TABLES = (*_CSV_TABLES, *_GEOJSON_TABLES)
KNOWN_CRS = (WGS84, *(grid.crs for grid in GRIDS))


class WrongCrs(ValueError):
    """Raised when an export's CRS is missing, unsupported or inconsistent with its coordinates."""


def require_known_crs(crs: str | None) -> str:
    """Return ``crs`` if it is a supported source CRS, otherwise raise ``WrongCrs``."""
    if crs not in KNOWN_CRS:
        raise WrongCrs(
            f"the coordinate system must be one of {', '.join(KNOWN_CRS)}, not {crs}"
        )
    return crs


def import_table(
    spark: SparkSession,
    name: str,
    source: str,
    data_dir: str,
    crs: str | None = None,
    one_per_line: bool = False,
) -> int:
    """Overwrite an input table from an exported file or directory, and return the number of rows written.

    Missing columns are filled with nulls, except the row number, which is generated in file name and position order.
    Geometries require a source ``crs`` and are reprojected to their table's grid. Set ``one_per_line`` to treat
    each line as a complete CSV row, regardless of quoting, or a complete GeoJSON Feature.
    """
    target = empty_table(spark, SCHEMAS[name])
    with discarding_intermediates(spark):
        if name in _GEOJSON_TABLES:
            raw_rows = _read_shape_rows(
                spark, _GEOJSON_TABLES[name], source, crs, one_per_line
            )
        else:
            raw_rows = read_extract(
                spark,
                source,
                line_breaks_in_cells=not one_per_line,
                number_as="_number",
            )
            if ROW not in raw_rows.columns:
                raw_rows = raw_rows.withColumn(
                    ROW, (F.col("_number") + 1).cast("string")
                )
        integer_columns = [
            column
            for column, dtype in target.dtypes
            if dtype in ("int", "bigint") and column in raw_rows.columns
        ]
        typed_rows = (
            conform_calendar(raw_rows)
            if name == "nonworking_days"
            else coerce_time_columns(raw_rows)
        )
        typed_rows = typed_rows.withColumns(
            {column: parse_long(column) for column in integer_columns}
        )
        return write_snapshot(
            union_all([target, typed_rows]).to(target.schema),
            f"{data_dir}/{name}.parquet",
        )


def _read_shape_rows(
    spark: SparkSession, layer: str, source: str, crs: str | None, one_per_line: bool
) -> DataFrame:
    crs = require_known_crs(crs)
    properties = PUBLISHED_PROPERTIES[layer]
    grid = LAYER_GRIDS[layer]
    features = read_feature_files(spark, source, list(properties), one_per_line)
    features = features.withColumns(
        {"fid": (F.col("position") + 1).cast("string"), "crs": F.lit(crs)}
    )
    max_abs_coord = features.agg(
        F.max(F.greatest(*map(F.abs, envelope().values())))
    ).first()[0]
    if max_abs_coord is not None and (max_abs_coord <= 180) != (crs == WGS84):
        raise WrongCrs(f"coordinates of up to {max_abs_coord:g} are not in {crs}")
    if crs != grid.crs:
        features = reproject_to_grid(
            features if crs == WGS84 else reproject_to_wgs84(features), grid
        )
    geom = F.when(F.isnotnull("kind"), F.struct("kind", "coords")).alias("geom")
    return features.select(
        "fid", *(F.col(key).alias(column) for key, column in properties.items()), geom
    )

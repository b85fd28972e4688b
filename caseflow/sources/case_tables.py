"""Tables bucketed and sorted by case, with skewed cases stored separately in unbucketed files.

These tables are read back already partitioned, so grouping by case or joining to a table with the same layout
needs no shuffle. The layout is stored in the manifest, so it needs no metastore and is preserved in folder copies.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from uuid import uuid4

from pyspark.sql import Column, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseflow.operators.heavy_hitters import heavy_hitters
from caseflow.operators.layout import ByCase, CaseLayout
from caseflow.session import session_settings
from caseflow.settings import CASE
from caseflow.sources import files
from caseflow.sources.snapshots import VersionManager, read_manifest, read_snapshot
from caseflow.sources.workspace import new_intermediate_path

# Without this, Spark shuffles both sides of a join that has join keys in addition to the bucket column.
BUCKETED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Without this, Spark re-sorts single-file buckets that are already sorted by case.
_SORTED_BUCKET_SETTINGS = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def write_by_case(
    table: ByCase, path: str, case: str = CASE, **counted: Column
) -> dict[str, int]:
    """Create or replace a table. Return ``n_rows`` and the row count for each condition in ``counted``.

    Each partition of the non-skewed cases already corresponds to one bucket, so it is written as a single file.
    """
    spark = table.whole.sparkSession
    layout = table.layout
    metrics = F.count("*").alias("n_rows"), *(
        F.count_if(condition).alias(name) for name, condition in counted.items()
    )
    bucketed_observation = Observation()
    skewed_observation = Observation()
    with VersionManager(spark, path).replacement() as pending, session_settings(
        spark, _SORTED_BUCKET_SETTINGS
    ):
        with _temp_table_name(spark) as table_name:
            writer = (
                table.whole.observe(bucketed_observation, *metrics)
                .write.bucketBy(layout.n_buckets, case)
                .sortBy(case)
            )
            writer.saveAsTable(
                table_name,
                "parquet",
                path=files.qualify_path(spark, f"{pending.folder}/whole"),
            )
        totals = bucketed_observation.get
        if table.crowded is not None:
            table.crowded.observe(skewed_observation, *metrics).write.parquet(
                f"{pending.folder}/crowded"
            )
            totals = {
                name: count + skewed_observation.get[name]
                for name, count in totals.items()
            }
        elif not totals["n_rows"]:
            # Empty buckets produce no files, and SQL readers need at least one to infer the schema.
            table.whole.limit(0).write.parquet(f"{pending.folder}/crowded")
        metadata = {"layout": asdict(layout), "schema": table.whole.schema.jsonValue()}
        pending.notes.update(
            metadata, data=f"{pending.name}/*", n_rows=totals["n_rows"]
        )
    return totals


def read_by_case(spark: SparkSession, path: str, case: str = CASE) -> ByCase:
    """Read a table with its stored layout, or repartition it by case if it was written without one."""
    manifest = read_manifest(spark, path)
    if "layout" not in manifest:
        df = read_snapshot(spark, path)
        return CaseLayout.of(spark, heavy_hitters(df, key=case)).arrange(df, case)
    layout = CaseLayout(**manifest["layout"])
    schema = StructType.fromJson(manifest["schema"]).toNullable()
    folder = files.qualify_path(spark, f"{path}/{manifest['version']}")
    location = f"{folder}/whole".replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        bucket_spec = f"CLUSTERED BY (`{case}`) SORTED BY (`{case}`) INTO {layout.n_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        bucketed_df = spark.table(table_name)
    return ByCase(
        layout,
        bucketed_df,
        (
            spark.read.schema(schema).parquet(f"{folder}/crowded")
            if layout.crowded
            else None
        ),
    )


def materialize_by_case(table: ByCase) -> tuple[ByCase, int]:
    """Materialize a table to intermediate storage, preserving its layout. Return the stored table and its row count."""
    spark = table.whole.sparkSession
    path = new_intermediate_path(spark)
    n_rows = write_by_case(table, path)["n_rows"]
    return read_by_case(spark, path), n_rows


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through its catalog. The table is external, so dropping it keeps the data files.
    """
    table_name = f"caseflow_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

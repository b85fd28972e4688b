"""Publish all data for the static map as a single, portable directory.

The directory follows the export layout of :mod:`caseflow.sources.documents`, with one document per map layer plus the
two dashboard documents. Its manifest also records the directories of each dataset, the bounds and the case histories.
"""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.dashboard import Dashboard
from caseflow.operators.dictionaries import decode
from caseflow.operators.joins import union_all
from caseflow.operators.sizing import materialize_for_join
from caseflow.plans import maps
from caseflow.plans.dashboard import SOURCES
from caseflow.plans.inputs import Inputs, resolve_output_dir
from caseflow.plans.refresh import Stage, refresh
from caseflow.settings import REPORT_TIME
from caseflow.sources import documents, geojson
from caseflow.sources.documents import CASES, TASKS, Export
from caseflow.sources.published import list_manifest_files
from caseflow.sources.snapshots import read_manifest
from caseflow.sources.tables import empty_table

log = logging.getLogger(__name__)

# Site path, relative to the output directory.
SITE_DIR = "site"

# The property used as the feature label in each layer.
_LABEL_PROPERTIES = {
    "municipality": "MpNombre",
    "urban": "MUNICIPIO",
    "river": "N_QUEBRADA",
    "river_labels": "N_QUEBRADA",
}
_ITEM_SCHEMA = (
    "dataset string, item_id bigint, label string, n_entries bigint, file_path string"
)


def publish_site(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Run a refresh, publish the documents and map layers together, and return all items reachable from the manifest.

    If a check fails, the previous release is left unchanged and the result is empty.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    export_fn = partial(_publish_site, Inputs(spark, data_dir), f"{out_dir}/{SITE_DIR}")
    outcome = refresh(spark, data_dir, out_dir, now, ingest=True, export=export_fn)
    return (
        read_site_items(spark, f"{out_dir}/{SITE_DIR}")
        if outcome.reached is Stage.EXPORT
        else empty_table(spark, _ITEM_SCHEMA)
    )


def read_site_items(spark: SparkSession, path: str) -> DataFrame:
    """List each case, history, feature and label in a release with its name, entry count and a file containing it.

    Files are discovered only through the manifest, so the result matches what a browser can access.
    """
    manifest = read_manifest(spark, path)
    reader = spark.read.schema(documents.LINES_SCHEMA).option(
        "basePath", f"{path}/{manifest['data']}"
    )
    relative_path = F.substring_index(
        "_metadata.file_path", f"/{manifest['version']}/", -1
    )
    lines_df = reader.text(
        [f"{path}/{file}" for file in list_manifest_files(spark, path, manifest)]
    )
    export = Export(
        lines_df.withColumn(
            "file_path", F.concat(F.lit(f"{manifest['version']}/"), relative_path)
        )
    )
    item_dfs = [_case_items(export), _history_items(export), _feature_items(export)]
    return union_all([empty_table(spark, _ITEM_SCHEMA), *item_dfs])


def _publish_site(inputs: Inputs, path: str, dashboard: Dashboard) -> None:
    layers = maps.serialize_layers(inputs)
    bounds_df = geojson.bounds_lines(maps.compute_layer_bounds(inputs))
    sections = [
        *documents.build_dashboard_sections(dashboard, SOURCES),
        *(
            documents.as_section(lines_df, name, "features", F.col("value"))
            for name, lines_df in layers.items()
        ),
        documents.as_section(bounds_df, "bounds", F.col("layer"), F.col("value")),
    ]
    history_metadata = {"folder": f"document={TASKS}/section=x/shard={{id % shards}}"}
    manifest_metadata = {
        "datasets": {
            name: f"document={name}" for name in (CASES, TASKS, *layers, "bounds")
        },
        "history": history_metadata
        | {"shards": documents.shard_count(dashboard.n_steps)},
    }
    write_stats = documents.write_sections(sections, path, manifest_metadata)
    log.info("released %s: %d bytes", path, write_stats.n_bytes)
    if write_stats.n_bytes > documents.WARN_BYTES:
        log.warning(
            "the site holds %.1f MB, more than a browser loads comfortably",
            write_stats.n_bytes / 2**20,
        )


def _case_items(export: Export) -> DataFrame:
    cases_df = export.section(CASES, "t").select(
        _number("$[0]").alias("item_id"),
        _number("$[1]").alias("m"),
        F.lit(1).alias("n_entries"),
        "file_path",
    )
    return _join_labels(cases_df, export, CASES, "m")


def _history_items(export: Export) -> DataFrame:
    # Parse only the header and last task of each line. This relies on tasks containing no nested brackets.
    header_json = F.concat(F.substring_index("value", "[", 1), F.lit("[]}"))
    last_task = F.split(
        F.substring_index(F.substring_index("value", "[", -1), "]", 1), ","
    )
    last_task_name_code = last_task[list(documents.TASK_FIELDS).index("n")].try_cast(
        "bigint"
    )
    histories_df = (
        export.section(TASKS, "x")
        .groupBy(documents.parse_case_id().alias("item_id"))
        .agg(
            F.max_by(
                last_task_name_code,
                F.get_json_object(header_json, "$.from").cast("bigint"),
            ).alias("n"),
            F.sum(documents.count_tasks_in_line()).alias("n_entries"),
            F.min("file_path").alias("file_path"),
        )
    )
    return _join_labels(histories_df, export, TASKS, "n")


def _feature_items(export: Export) -> DataFrame:
    label_cols = list(dict.fromkeys(_LABEL_PROPERTIES.values()))
    features_df = geojson.parse_features(
        export.lines.where("section = 'features'"), "value", label_cols, "item_id"
    )
    return features_df.select(
        F.col("document").alias("dataset"),
        "item_id",
        F.coalesce(*label_cols).alias("label"),
        F.coalesce(F.array_size(F.flatten("coords")), F.lit(1)).alias("n_entries"),
        "file_path",
    )


def _join_labels(
    items_df: DataFrame, export: Export, document: str, code_col: str
) -> DataFrame:
    decoded_df = decode(
        items_df,
        materialize_for_join(export.dictionaries(document)),
        {code_col: "label"},
        ["item_id"],
    )
    return decoded_df.withColumn("dataset", F.lit(document))


def _number(json_path: str) -> Column:
    return F.get_json_object("value", json_path).try_cast("bigint")

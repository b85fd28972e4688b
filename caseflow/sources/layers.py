"""Publish tables by medallion layer and name for downstream jobs and SQL queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caseflow.sources import files
from caseflow.sources.snapshots import (
    get_current_folder,
    find_manifest,
    read_manifest,
    read_snapshot,
    write_and_read_snapshot,
)

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"


@dataclass(frozen=True)
class Layers:
    """Session-scoped catalog that exposes each layer's tables as temp views, such as ``gold_case_mart``.

    Tables in the layers listed in ``stored`` are also materialized under ``<root>/<layer>``.
    """

    spark: SparkSession
    root: str | None = None
    stored: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.stored and self.root is None:
            raise ValueError("stored layers need a root folder")

    def publish(self, df: DataFrame, name: str, layer: str = SILVER) -> DataFrame:
        """Create or replace a table and return a DataFrame that reads from its view."""
        view = _view_name(layer, name)
        published_df = (
            write_and_read_snapshot(df, f"{self.folder(layer)}/{name}")
            if layer in self.stored
            else df
        )
        published_df.createOrReplaceTempView(view)
        return self.table(layer, name)

    def table(self, layer: str, name: str) -> DataFrame:
        """Return a published table."""
        return self.spark.table(_view_name(layer, name))

    def folder(self, layer: str) -> str:
        """Return the folder containing a stored layer's tables. For a versioned layer, this is the current version."""
        return get_current_folder(self.spark, f"{self.root}/{layer}")

    def attach(self) -> None:
        """Create temp views in this session for tables stored by another session."""
        for (layer, name), path in self.stored_tables().items():
            read_snapshot(self.spark, path).createOrReplaceTempView(
                _view_name(layer, name)
            )

    def register(self, prefix: str = "") -> None:
        """Give the stored relations lasting names such as ``gold.case_mart``; see :func:`register_table`."""
        for (layer, name), path in self.stored_tables().items():
            register_table(self.spark, prefix + layer, name, path)

    def stored_tables(self) -> dict[tuple[str, str], str]:
        """Return the path of every committed table, keyed by layer and name."""
        folders = {layer: self.folder(layer) for layer in self.stored}
        return {
            (layer, name): f"{folder}/{name}"
            for layer, folder in folders.items()
            for name in files.list_names(self.spark, folder)
            if find_manifest(self.spark, f"{folder}/{name}")
        }


def register_table(spark: SparkSession, namespace: str, name: str, path: str) -> None:
    """Register a catalog view over the current version of a stored table, with lowercase column names.

    An existing view is altered rather than dropped and recreated, so it always resolves to a complete version.
    The view stays pinned to this version until it is registered again.
    """
    manifest = read_manifest(spark, path)
    view = f"{_quote_identifier(namespace)}.{_quote_identifier(name)}"
    columns = (field["name"] for field in manifest["schema"]["fields"])
    projection = ", ".join(
        f"{_quote_identifier(column)} AS {_quote_identifier(column.lower())}"
        for column in columns
    )
    data_path = _quote_identifier(
        files.qualify_path(spark, f"{path}/{manifest['data']}")
    )
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)}")
    command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    spark.sql(f"{command} VIEW {view} AS SELECT {projection} FROM parquet.{data_path}")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _view_name(layer: str, name: str) -> str:
    if layer not in (BRONZE, SILVER, GOLD):
        raise ValueError(f"unknown layer {layer!r}")
    return f"{layer}_{name}"

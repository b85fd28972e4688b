"""Group river reaches that share endpoints into connected networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.components import with_connected_components
from caseflow.operators.geo.features import explode_paths
from caseflow.operators.joins import balanced_join
from caseflow.sources.workspace import materialize


def find_river_networks(rivers: DataFrame) -> DataFrame:
    """Return each non-empty reach with its network's id (the minimum fid), reach count and main-reach count.

    Each reach at a junction is linked only to the reach with the minimum fid there, so a junction of any size adds
    one graph edge per reach rather than one per pair.
    """
    path_endpoints = F.array(
        F.try_element_at("path", F.lit(1)), F.try_element_at("path", F.lit(-1))
    )
    endpoints = materialize(
        explode_paths(rivers)
        .select("fid", "rio", F.inline(path_endpoints))
        .where(F.isnotnull("x"))
    )
    junctions = endpoints.groupBy("x", "y").agg(F.min("fid").alias("lowest"))
    edges = balanced_join(endpoints, junctions, ["x", "y"], row_id=["fid"]).select(
        "fid", "lowest"
    )
    reaches = with_connected_components(
        endpoints.select("fid", "rio").distinct(), "fid", edges
    )
    networks = reaches.groupBy("component").agg(
        F.min("fid").alias("network_id"),
        F.count("*").alias("n_reaches"),
        F.count_if(F.col("rio") == 1).alias("n_main"),
    )
    return balanced_join(reaches, networks, ["component"], row_id=["fid"]).drop(
        "rio", "component"
    )

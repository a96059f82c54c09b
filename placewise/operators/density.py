"""Exact density clustering (DBSCAN) of points on the sphere.

Points are binned into cells small enough that any two points in a cell are within the radius.
Clusters are then connected components of cells rather than points, and neighbours are counted in
bulk per bounding box. Point pairs are never shuffled.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, xxhash64

from placewise.functions.geo import AXES, CHORD_MARGIN, km_to_chord
from placewise.operators.crowds import (
    SITE_KEYS,
    aggregate_sites,
    sum_weights_within_radii,
)
from placewise.operators.graph import connected_components
from placewise.operators.joins import lookup_join
from placewise.session import DISABLE_BROADCAST_SETTINGS, settings
from placewise.sources.scratch import materialize


def find_density_clusters(
    points: DataFrame, id_col: str, radius_km: float, min_neighbours: int
) -> DataFrame:
    """Return each point's count of ``neighbours`` within the radius, ``is_core`` flag and ``cluster``.

    Core points connected by a chain of neighbouring core points form a cluster, identified by their
    smallest ``id_col``. Any other point gets the smallest cluster ID among its core neighbours, or null.
    """
    points = materialize(points.select(id_col, *SITE_KEYS))
    with settings(points.sparkSession, DISABLE_BROADCAST_SETTINGS):
        return materialize(_cluster(points, id_col, radius_km, min_neighbours))


def _cluster(
    points: DataFrame, id_col: str, radius_km: float, min_neighbours: int
) -> DataFrame:
    cell_size = (km_to_chord(radius_km) - CHORD_MARGIN) / math.sqrt(3)
    cell_id = xxhash64(*(floor(col(axis) / cell_size) for axis in AXES))
    sites = materialize(
        aggregate_sites(points, F.min(id_col).alias("first_owner")).withColumn(
            "cell", cell_id
        )
    )
    neighbours = (F.sum("source_weight") - 1).alias("neighbours")
    neighbour_counts = (
        sum_weights_within_radii(sites, sites, "cell", [radius_km])
        .groupBy(*SITE_KEYS)
        .agg(neighbours)
    )
    sites = materialize(
        sites.join(neighbour_counts, list(SITE_KEYS)).withColumn(
            "is_core", col("neighbours") >= min_neighbours
        )
    )
    core_sites = sites.filter("is_core")

    in_range = sum_weights_within_radii(sites, core_sites, "cell", [radius_km])
    nearby_cells = materialize(
        in_range.select(*SITE_KEYS, col("source_group").alias("source_cell")).distinct()
    )
    cell_edges = (
        nearby_cells.join(core_sites, list(SITE_KEYS))
        .filter("cell < source_cell")
        .select("cell", "source_cell")
        .distinct()
    )
    cluster_ids = _assign_cluster_ids(
        core_sites, connected_components(cell_edges).toDF("cell", "component")
    )
    clusters = nearby_cells.join(
        cluster_ids.toDF("source_cell", "cluster"), "source_cell"
    )
    labelled = sites.join(
        clusters.groupBy(*SITE_KEYS).agg(F.min("cluster").alias("cluster")),
        list(SITE_KEYS),
        "left",
    )
    return lookup_join(points, labelled, SITE_KEYS).select(
        id_col, "neighbours", "is_core", "cluster"
    )


def _assign_cluster_ids(core_sites: DataFrame, components: DataFrame) -> DataFrame:
    """Map each core cell to the smallest core point ID in its cluster."""
    cells = (
        core_sites.groupBy("cell")
        .agg(F.min("first_owner").alias("first_owner"))
        .join(components, "cell", "left")
    )
    cells = materialize(cells.withColumn("component", coalesce("component", "cell")))
    cluster_ids = cells.groupBy("component").agg(F.min("first_owner").alias("cluster"))
    return lookup_join(cells, cluster_ids, ["component"]).select("cell", "cluster")

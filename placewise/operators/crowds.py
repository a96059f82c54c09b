"""Sum point weights within a radius of each site without enumerating all point pairs.

Both sides are summarised as bounding boxes on progressively finer grids. Box pairs entirely within
the radius are counted in bulk, and pairs entirely outside it are pruned. Only pairs that straddle
the boundary are subdivided, until they contain few enough points for pairwise comparison.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from placewise.functions.geo import (
    AXES,
    CHORD_MARGIN,
    bounding_box,
    chord_bounds,
    km_to_chord,
    haversine_km,
    unit_vector,
)
from placewise.operators.joins import lookup_join, with_suffix
from placewise.session import (
    DISABLE_BROADCAST_SETTINGS,
    settings,
    get_shuffle_partitions,
)
from placewise.sources.scratch import materialize, materialize_with_count

SITE_KEYS = ("lat", "lon")

# Each level splits every axis into four. Cells at the last level are far below floating-point resolution.
_SPLIT_FACTOR = 4
_MAX_LEVELS = 22
_FEW_COMPARISONS = 1024


def aggregate_sites(
    points: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Group points by position and ``by``, adding the unit vector and the point count as ``weight``."""
    return (
        points.groupBy(*SITE_KEYS, *by)
        .agg(count("*").alias("weight"), *aggregates)
        .withColumns(unit_vector())
    )


def sum_weights_within_radii(
    sites: DataFrame, sources: DataFrame, group_col: str, radii_km: Sequence[float]
) -> DataFrame:
    """Return partial sums of the ``source_weight`` in range, per site, ``radius_km`` and ``source_group``.

    Both inputs come from ``aggregate_sites`` and should be materialized. The result keeps the columns of ``sites``.
    Evaluate it under ``DISABLE_BROADCAST_SETTINGS``, because every joined table grows with the number of sites.
    """
    sources = sources.select(*SITE_KEYS, *AXES, "weight", col(group_col).alias("group"))
    with settings(sites.sparkSession, DISABLE_BROADCAST_SETTINGS):
        return reduce(
            DataFrame.unionByName, _traverse_grid_levels(sites, sources, radii_km)
        )


def _traverse_grid_levels(
    sites: DataFrame, sources: DataFrame, radii_km: Sequence[float]
) -> Iterator[DataFrame]:
    root_size = km_to_chord(max(radii_km)) + 2 * CHORD_MARGIN
    output_cols = [*sites.columns, "radius_km", "source_group", "source_weight"]
    open_pairs = _pair_neighbouring_cells(sites, sources, root_size, radii_km)
    for level in range(1, _MAX_LEVELS + 1):
        sites = sites.withColumns(
            {"_parent": _cell(root_size, level - 1), "_cell": _cell(root_size, level)}
        )
        sources = sources.withColumns(
            {
                "parent": _cell(root_size, level - 1, "group"),
                "cell": _cell(root_size, level, "group"),
            }
        )
        child_pairs = _expand_cell_pairs(
            open_pairs, sites, sources, is_last=level == _MAX_LEVELS
        )
        pairs, open_count = materialize_with_count(child_pairs, col("state") == "open")

        fully_in_range = pairs.filter("state = 'whole'").groupBy(
            "_cell", "radius_km", "source_group"
        )
        yield lookup_join(
            sites,
            fully_in_range.agg(F.sum("source_weight").alias("source_weight")),
            ["_cell"],
        ).select(*output_cols)
        leaf_pairs = (
            pairs.filter("state = 'few'")
            .drop("source_weight")
            .withColumnRenamed("source_cell", "cell_source")
        )
        source_points = with_suffix(
            sources.select("cell", *SITE_KEYS, "weight"), "_source"
        )
        candidates = lookup_join(
            sites, lookup_join(leaf_pairs, source_points, ["cell_source"]), ["_cell"]
        )
        matches = candidates.filter(
            haversine_km("lat", "lon", "lat_source", "lon_source") <= col("radius_km")
        )
        yield matches.withColumnRenamed("weight_source", "source_weight").select(
            *output_cols
        )

        if not open_count:
            return
        parent_exprs = [
            "_cell AS _parent",
            "source_cell AS parent",
            "radius_km",
            "reach",
        ]
        open_pairs = pairs.filter("state = 'open'").selectExpr(*parent_exprs)
        sites = materialize(
            lookup_join(
                sites, open_pairs.selectExpr("_parent AS _cell"), ["_cell"], "left_semi"
            )
        )
        sources = materialize(
            lookup_join(
                sources, open_pairs.selectExpr("parent AS cell"), ["cell"], "left_semi"
            )
        )


def _cell(root_size: float, level: int, *more: str) -> Column:
    return xxhash64(
        *(floor(col(axis) / root_size * _SPLIT_FACTOR**level) for axis in AXES), *more
    )


def _pair_neighbouring_cells(
    sites: DataFrame, sources: DataFrame, root_size: float, radii_km: Sequence[float]
) -> DataFrame:
    """Pair each root source cell (``parent``) with the site cells around it (``_parent``), once per radius."""
    cells = sources.select(
        *(floor(col(axis) / root_size).alias(axis) for axis in AXES), "group"
    ).distinct()
    cells = cells.withColumn("parent", xxhash64(*AXES, "group"))
    for axis in AXES:
        cells = cells.withColumn(axis, explode(sequence(col(axis) - 1, col(axis) + 1)))
    radii = [
        struct(lit(float(km)).alias("radius_km"), lit(km_to_chord(km)).alias("reach"))
        for km in radii_km
    ]
    neighbour_cells = cells.select(xxhash64(*AXES).alias("_parent"), "parent")
    site_cells = sites.select(_cell(root_size, 0).alias("_parent")).distinct()
    return neighbour_cells.join(site_cells, "_parent").select(
        "_parent", "parent", inline(array(*radii))
    )


def _expand_cell_pairs(
    open_pairs: DataFrame, sites: DataFrame, sources: DataFrame, is_last: bool
) -> DataFrame:
    """Split open pairs into child cell pairs and prune those out of range.

    ``state`` is 'whole' (fully in range), 'few' (compare points directly) or 'open' (subdivide further).
    """
    site_cells = sites.groupBy("_parent", "_cell").agg(
        count("*").alias("size"), *bounding_box()
    )
    by_cell = sources.groupBy(
        "parent", col("cell").alias("source_cell"), col("group").alias("source_group")
    )
    source_cells = by_cell.agg(
        count("*").alias("source_size"),
        F.sum("weight").alias("source_weight"),
        *bounding_box("source_")
    )
    # The next join fans out, so repartition even if the input is small.
    expanded = lookup_join(open_pairs, source_cells, ["parent"]).repartition(
        get_shuffle_partitions(sites.sparkSession), "_parent"
    )
    min_chord, max_chord = chord_bounds("", "source_")
    is_leaf = lit(is_last) | (col("size") <= _FEW_COMPARISONS / col("source_size"))
    state = (
        when(max_chord <= col("reach"), "whole")
        .when(is_leaf, "few")
        .otherwise("open")
        .alias("state")
    )
    in_range = expanded.join(site_cells, "_parent").filter(min_chord <= col("reach"))
    return in_range.select(
        "_cell",
        "source_cell",
        "source_group",
        "source_weight",
        "radius_km",
        "reach",
        state,
    )

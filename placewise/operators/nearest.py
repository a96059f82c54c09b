"""Exact k-nearest-neighbour join between two large tables, with no distance limit.

Both tables are summarised as bounding boxes on successively finer grids. At each level, target
cells that cannot contain a nearest neighbour of any point in a cell are pruned, and the cell becomes
a *leaf* once few targets remain. This avoids comparing an isolated point with a whole dense cluster,
or all pairs within a cluster. It is the dual-tree search of Gray and Moore (2000), one join per level.

Only the bounding boxes take part in those joins. Each point is then shuffled once, to its leaf cell,
where a matrix product compares it with the remaining targets.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from placewise.functions.geo import (
    AXES,
    CHORD_MARGIN,
    EARTH_RADIUS_KM,
    chord_to_km,
    bounding_box,
    chord_bounds,
    haversine_km,
    unit_vector,
)
from placewise.operators.joins import lookup_join
from placewise.operators.ranking import top_per_key
from placewise.session import get_shuffle_partitions
from placewise.sources.scratch import (
    IterationState,
    materialize,
    materialize_with_count,
)

# Each level divides every axis by four, from cells of 400 km down to cells of a few micrometres.
_TOP_CELLS_PER_UNIT = 16
_SPLIT_FACTOR = 4
_MAX_LEVELS = 19

# A cell becomes a leaf when it has at most this many targets beyond the requested number of neighbours.
_FEW_TARGETS = 1024
# The points of a leaf cell are processed in shards of about this size.
_SHARD_POINTS = 50_000
_SHARD_KEYS = ("cell", "shard")

_PRODUCTS_PER_BLOCK = 1 << 18
# Well above the floating-point error in a dot product of unit vectors.
_DOT_PRODUCT_MARGIN = 1e-14


def find_nearest_candidates(
    points: DataFrame, targets: DataFrame, count: int, steps_per_km: float = 1000
) -> DataFrame:
    """Pair each point with a small set of candidate targets guaranteed to include its ``count`` nearest.

    ``points`` has ``lat`` and ``lon``; ``targets`` has a unique ``target_id``, ``target_lat`` and
    ``target_lon``. The result has the columns of both and ``distance``, rounded to whole steps
    (metres by default). Targets are ranked by distance, with ties broken by the smallest id.
    """
    points, point_count = materialize_with_count(points)
    targets = materialize(
        top_per_key(targets, ["target_lat", "target_lon"], ["target_id"], count).drop(
            "rank"
        )
    )
    split_cells, candidates = zip(
        *_refine_grid(points, point_count, targets, count, steps_per_km)
    )

    shards = (
        _with_shard(points, split_cells)
        .groupBy(*_SHARD_KEYS)
        .cogroup(reduce(DataFrame.union, candidates).groupBy(*_SHARD_KEYS))
    )
    pairs = shards.applyInArrow(
        _make_candidate_selector(count, steps_per_km),
        StructType([*points.schema, *targets.schema]),
    )
    return pairs.withColumn(
        "distance",
        _quantize_distance(
            haversine_km("lat", "lon", "target_lat", "target_lon"), steps_per_km
        ),
    )


def _refine_grid(
    points: DataFrame,
    point_count: int,
    targets: DataFrame,
    count: int,
    steps_per_km: float,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield, per level, the few cells split into finer cells or shards, and the candidate targets of the leaf cells."""
    open_pairs = points.sparkSession.range(8 * 8).selectExpr(
        "id DIV 8 AS parent", "id % 8 AS target_parent"
    )
    open_points = points = points.select("lat", "lon").withColumns(unit_vector())
    for level in range(_MAX_LEVELS):
        indexed_targets = targets.withColumns(
            unit_vector("target_lat", "target_lon")
        ).withColumn("target_cell", _cell(level))
        target_cells = _summarize_cells(
            indexed_targets, level, "target_", F.min("target_id").alias("first_id")
        )
        # The next join fans out these rows, so repartition them even if there are only a few.
        expanded = lookup_join(
            open_pairs, target_cells.hint("merge"), ["target_parent"]
        )
        expanded = expanded.repartition(
            get_shuffle_partitions(points.sparkSession), "parent"
        )
        child_pairs = expanded.hint("merge").join(
            _summarize_cells(open_points, level, ""), "parent"
        )
        pairs = materialize(
            _prune_target_cells(
                child_pairs, count, steps_per_km, is_last=level == _MAX_LEVELS - 1
            )
        )

        split_cells = (
            pairs.filter("is_open OR shards > 1").drop("target_cell").distinct()
        )
        state = IterationState(
            split_cells, open_points=F.sum(when(col("is_open"), col("size")))
        )
        candidates = lookup_join(
            pairs.filter("NOT is_open"), indexed_targets.hint("merge"), ["target_cell"]
        )
        shard = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
        yield state.rows, candidates.select("cell", shard, *targets.columns)

        if not (open_count := state.totals["open_points"]):
            return
        open_cells = state.rows.filter("is_open").select("cell")
        open_points = lookup_join(
            points.withColumn("cell", _cell(level)), open_cells, ["cell"], "left_semi"
        )
        # Refiltering the materialized points is cheaper than rewriting them, until most are in leaf cells.
        if open_count <= point_count / 4:
            open_points = points = materialize(
                open_points.select("lat", "lon")
            ).withColumns(unit_vector())
            point_count = open_count
        unresolved = pairs.filter("is_open")
        remaining = lookup_join(
            indexed_targets,
            unresolved.select("target_cell").hint("merge"),
            ["target_cell"],
            "left_semi",
        )
        targets = materialize(remaining.select(*targets.columns))
        open_pairs = unresolved.selectExpr(
            "cell AS parent", "target_cell AS target_parent"
        )


def _prune_target_cells(
    pairs: DataFrame, count: int, steps_per_km: float, is_last: bool
) -> DataFrame:
    """Drop target cells whose best target is outranked by ``count`` targets elsewhere, for every point in the cell.

    ``rank_limit`` also compares ids, which prunes dense clusters where all rounded distances are equal.
    The windows include ``parent`` in their partition keys to reuse the join's partitioning and avoid a shuffle.
    """
    min_distance, max_distance = (
        _quantize_distance(chord_to_km(chord), steps_per_km)
        for chord in chord_bounds("", "target_")
    )
    cell_window = "(PARTITION BY parent, cell)"
    running_window = (
        "(PARTITION BY parent, cell ORDER BY far, first_id ROWS UNBOUNDED PRECEDING)"
    )
    return (
        pairs.withColumns({"near": min_distance, "far": max_distance})
        .select(
            "parent",
            "cell",
            "size",
            "target_cell",
            "target_size",
            "first_id",
            "near",
            "far",
        )
        .selectExpr(
            "*",
            f"sum(target_size) OVER {running_window} AS targets_so_far",
            f"count(*) OVER {running_window} AS cells_so_far",
        )
        .selectExpr(
            "*",
            f"min(if(targets_so_far >= {count}, far, NULL)) OVER {cell_window} AS far_limit",
            f"min(if(cells_so_far = {count}, (far, first_id), NULL)) OVER {cell_window} AS rank_limit",
        )
        .filter(
            "(near > far_limit OR (near AS far, first_id) > rank_limit) IS NOT TRUE"
        )
        .selectExpr(
            "cell",
            "size",
            "target_cell",
            f"ceil(size / {_SHARD_POINTS}) AS shards",
            f"NOT {is_last} AND sum(target_size) OVER {cell_window} > {_FEW_TARGETS + count} AS is_open",
        )
    )


def _with_shard(points: DataFrame, split_cells: Sequence[DataFrame]) -> DataFrame:
    """Assign each point its leaf ``cell`` and ``shard`` by traversing the split cells of each level."""
    assigned = points.withColumns(unit_vector()).withColumns(
        {"cell": _cell(0), "shard": lit(0).cast("long")}
    )
    for level, cells in enumerate(split_cells):
        cell = when(col("is_open"), _cell(level + 1)).otherwise(col("cell"))
        shard = when(
            ~col("is_open"), pmod(xxhash64(*points.columns), "shards")
        ).otherwise(col("shard"))
        joined = lookup_join(assigned, cells.drop("size"), ["cell"], "left")
        assigned = joined.withColumns({"cell": cell, "shard": shard}).drop(
            "is_open", "shards"
        )
    return assigned.select(*_SHARD_KEYS, *points.columns)


def _make_candidate_selector(
    count: int, steps_per_km: float
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that pairs a shard's points with their nearest targets, including any within rounding error."""
    steps_per_radian = EARTH_RADIUS_KM * steps_per_km

    def to_unit_vectors(lat: pa.ChunkedArray, lon: pa.ChunkedArray) -> np.ndarray:
        lat_rad = np.radians(lat)
        lon_rad = np.radians(lon)
        components = [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
        return np.nan_to_num(np.column_stack(components))

    def find_candidate_indices(
        point_xyz: np.ndarray, margins: np.ndarray, target_xyz: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = point_xyz @ target_xyz.T
        k = min(count, len(target_xyz))
        kth_score = scores.max(axis=1) if k == 1 else np.partition(scores, -k)[:, -k]
        radius = (
            np.sqrt(np.maximum(2 - 2 * kth_score, 0) + _DOT_PRODUCT_MARGIN)
            + 1 / steps_per_radian
            + 2 * margins
        )
        point_idx, target_idx = np.divmod(
            np.flatnonzero(
                scores >= (1 - radius**2 / 2 - _DOT_PRODUCT_MARGIN)[:, None]
            ),
            len(target_xyz),
        )
        chords = np.linalg.norm(
            point_xyz[point_idx] - target_xyz[target_idx], axis=1
        ) + np.outer([-1, 1], margins[point_idx])
        min_distance, max_distance = np.floor(
            2 * np.arcsin(np.clip(chords / 2, 0, 1)) * steps_per_radian + 0.5
        )
        kth = np.lexsort((target_idx, max_distance, point_idx))[
            np.searchsorted(point_idx, point_idx) + k - 1
        ]
        mask = (min_distance < max_distance[kth]) | (
            (min_distance == max_distance[kth]) & (target_idx <= target_idx[kth])
        )
        return point_idx[mask], target_idx[mask]

    def select_candidates(points: pa.Table, targets: pa.Table) -> pa.Table:
        points = points.drop_columns(_SHARD_KEYS)
        targets = targets.drop_columns(_SHARD_KEYS).sort_by("target_id")
        point_indices = [np.empty(0, int)]
        target_indices = [np.empty(0, int)]
        if len(points) and len(targets):
            point_xyz = to_unit_vectors(points["lat"], points["lon"])
            target_xyz = to_unit_vectors(targets["target_lat"], targets["target_lon"])
            # Coordinates far outside the valid range lose precision when converted to vectors.
            margins = np.fmin(
                CHORD_MARGIN
                + np.spacing(np.maximum(np.abs(points["lat"]), np.abs(points["lon"]))),
                2,
            )
            block_rows = max(_PRODUCTS_PER_BLOCK // len(target_xyz), 1)
            for start in range(0, len(point_xyz), block_rows):
                block = slice(start, start + block_rows)
                point_idx, target_idx = find_candidate_indices(
                    point_xyz[block], margins[block], target_xyz
                )
                point_indices.append(point_idx + start)
                target_indices.append(target_idx)
        columns = (
            points.take(np.concatenate(point_indices)).columns
            + targets.take(np.concatenate(target_indices)).columns
        )
        return pa.table(columns, names=points.column_names + targets.column_names)

    return select_candidates


def _quantize_distance(distance_km: Column, steps_per_km: float) -> Column:
    return floor(distance_km * steps_per_km + 0.5)


def _summarize_cells(
    rows: DataFrame, level: int, prefix: str, *more: Column
) -> DataFrame:
    cells = rows.groupBy(
        _cell(level - 1).alias(f"{prefix}parent"), _cell(level).alias(f"{prefix}cell")
    )
    return cells.agg(F.count("*").alias(f"{prefix}size"), *bounding_box(prefix), *more)


def _cell(level: int) -> Column:
    """Return a row's cell id at ``level``. The search starts from level -1, the Earth's eight octants."""
    if level < 0:
        return expr("bigint(x < 0) * 4 + bigint(y < 0) * 2 + bigint(z < 0)")
    grid_indices = ", ".join(
        f"floor({axis} * {_TOP_CELLS_PER_UNIT * _SPLIT_FACTOR**level}d)"
        for axis in AXES
    )
    return expr(f"xxhash64({level}, {grid_indices})")

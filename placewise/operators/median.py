"""Compute the geometric median per key: the position that minimises the mean distance to its points.

A key may have any number of points, so they are first aggregated into a bounded number of weighted
cells that grow with distance from an approximate centre. Each task solves many keys in a batch.
Aggregating points can only reduce the mean distance, so the cells also give a lower bound on the
true optimum. One pass over the points validates each result against that bound, and keys outside
the tolerance are retried with finer cells and more iterations. Only validated results are
returned.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    first,
    floor,
    greatest,
    hypot,
    lit,
    log2,
    percentile_approx,
    struct,
    xxhash64,
)

from placewise.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    vector_to_lat_lon,
    haversine_km,
    unit_vector,
)
from placewise.operators.joins import lookup_join
from placewise.sources import schemas
from placewise.sources.scratch import materialize, materialize_with_count

# Per attempt: (cell size as a fraction of distance from the centre, maximum solver iterations).
_ATTEMPTS = tuple((1 / (32 << attempt), 2000 << attempt) for attempt in range(6))
_MIN_CELL_SIZE = 1e-4 / EARTH_RADIUS_KM

_RELATIVE_TOLERANCE = 0.007
_ABSOLUTE_TOLERANCE_KM = 0.0005


class MedianConvergenceError(RuntimeError):
    """Raised when the median of one or more keys cannot be verified to be within the tolerance."""


def geometric_medians(points: DataFrame, key: str) -> DataFrame:
    """Return each key's number of ``points``, median ``lat`` and ``lon``, and mean distance to it (``mean_km``)."""
    pending_points = materialize(
        points.select(key, "lat", "lon").withColumns(unit_vector())
    )
    centres = pending_points.groupBy(key).agg(
        *(percentile_approx(axis, 0.5, 50).alias(axis) for axis in AXES)
    )
    results = []
    exceeds_tolerance = ~(
        col("mean_km")
        <= col("lower_bound_km") * (1 + _RELATIVE_TOLERANCE) + _ABSOLUTE_TOLERANCE_KM
    )
    for size_ratio, steps in _ATTEMPTS:
        medians = _run_weiszfeld(
            _aggregate_into_cells(pending_points, centres, key, size_ratio), key, steps
        )
        stats, failed_count = materialize_with_count(
            _compute_distance_stats(pending_points, medians, key), exceeds_tolerance
        )
        results.append(stats.filter(~exceeds_tolerance).drop("lower_bound_km"))
        if not failed_count:
            return reduce(DataFrame.union, results)
        centres = (
            stats.filter(exceeds_tolerance)
            .withColumns(unit_vector())
            .select(key, *AXES)
        )
        pending_points = lookup_join(
            pending_points, centres.select(key), [key], "left_semi"
        )
    sample_keys = [value for (value,) in centres.select(key).orderBy(key).take(20)]
    raise MedianConvergenceError(
        f"no median within the tolerance for {failed_count} values of {key}, among them {sample_keys}"
    )


def _aggregate_into_cells(
    points: DataFrame, centres: DataFrame, key: str, size_ratio: float
) -> DataFrame:
    """Return one row per key with an array of ``cells``, each holding its points' mean vector and ``weight``."""
    offsets = [col(axis) - col(f"centre_{axis}") for axis in AXES]
    distance = hypot(hypot(*offsets[:2]), offsets[2])
    cell_size = F.pow(
        2, floor(log2(greatest(distance * size_ratio, lit(_MIN_CELL_SIZE))))
    )
    return (
        lookup_join(
            points, centres.toDF(key, *(f"centre_{axis}" for axis in AXES)), [key]
        )
        .withColumn("side", cell_size)
        .groupBy(
            key, xxhash64("side", *(floor(offset / col("side")) for offset in offsets))
        )
        .agg(
            *(avg(axis).alias(axis) for axis in AXES),
            count("*").cast("double").alias("weight"),
        )
        .groupBy(key)
        .agg(collect_list(struct(*AXES, "weight")).alias("cells"))
    )


def _compute_distance_stats(
    points: DataFrame, medians: DataFrame, key: str
) -> DataFrame:
    lat, lon = vector_to_lat_lon()
    positions = medians.select(
        key, lat.alias("median_lat"), lon.alias("median_lon"), "lower_bound_km"
    )
    return (
        lookup_join(points, positions, [key])
        .groupBy(key)
        .agg(
            count("*").alias("points"),
            first("median_lat").alias("lat"),
            first("median_lon").alias("lon"),
            avg(haversine_km("lat", "lon", "median_lat", "median_lon")).alias(
                "mean_km"
            ),
            first("lower_bound_km").alias("lower_bound_km"),
        )
    )


def _run_weiszfeld(cells: DataFrame, key: str, steps: int) -> DataFrame:
    """Run Weiszfeld's algorithm on the sphere, vectorised over all keys in each Arrow batch.

    Distances are smoothed by a few centimetres so the iteration cannot stall on a data point. A key
    converges when the gradient of its mean distance allows less than 0.2% further improvement. The optimum
    is at most twice the mean distance away, so the gradient gives a lower bound even if ``steps`` is exhausted.
    """
    radius_km = EARTH_RADIUS_KM
    smoothing = _MIN_CELL_SIZE
    gradient_tolerance = 1e-3

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *vectors, weights = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            vectors = np.stack(vectors)
            key_idx = np.repeat(
                np.arange(len(batch)), batch["cells"].value_lengths().to_numpy()
            )
            weights = weights / np.bincount(key_idx, weights)[key_idx]
            medians = (
                np.stack([np.bincount(key_idx, weights * axis) for axis in vectors])
                + 1e-15
            )
            lower_bounds = np.zeros(len(batch))
            for _ in range(steps):
                medians /= np.linalg.norm(medians, axis=0)
                estimates = medians[:, key_idx]
                cosines = (vectors * estimates).sum(axis=0)
                tangents = vectors - cosines * estimates
                sines = np.linalg.norm(tangents, axis=0)
                inv_dist_weights = weights / np.hypot(sines, smoothing)
                neg_gradients = np.stack(
                    [
                        np.bincount(key_idx, inv_dist_weights * axis, len(batch))
                        for axis in tangents
                    ]
                )
                mean_distances = np.bincount(
                    key_idx, weights * np.arctan2(sines, cosines), len(batch)
                )
                gradient_norms = np.linalg.norm(neg_gradients, axis=0)
                lower_bounds[key_idx] = (
                    mean_distances * np.maximum(1 - 2 * gradient_norms, 0)
                )[key_idx]
                active = gradient_norms > gradient_tolerance
                if not active.any():
                    break
                medians[:, active] += (
                    neg_gradients[:, active]
                    / np.bincount(key_idx, inv_dist_weights, len(batch))[active]
                )
                vectors, weights, key_idx = (
                    vectors[:, active[key_idx]],
                    weights[active[key_idx]],
                    key_idx[active[key_idx]],
                )
            yield pa.record_batch(
                [batch[key], *medians, lower_bounds * radius_km],
                [key, "x", "y", "z", "lower_bound_km"],
            )

    result_fields = dict.fromkeys([*AXES, "lower_bound_km"], schemas.DOUBLE)
    return cells.mapInArrow(
        solve_batches,
        schemas.struct(**{key: cells.schema[key].dataType}, **result_fields),
    )

"""Zone assignment: map each position to its nearest city, with no distance limit.

Cities are always ranked by haversine distance, rounded to the micrometre, with ties broken by
the lowest id. Ranking runs on a candidate set that is guaranteed to contain the nearest city.
Only the candidate search strategy depends on the number of cities:

* up to ``MAX_COMPILED_CITIES``, dot products of unit vectors as column expressions;
* up to ``MAX_BROADCAST_CITIES``, the same dot products as a matrix product per Arrow batch;
* beyond that, a distributed search of the city table.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    from_json,
    get,
    least,
    lit,
    map_from_entries,
    rint,
    when,
)

from placewise.functions.geo import haversine_km, haversine_sql, unit_vector
from placewise.operators.joins import lookup_join
from placewise.operators.nearest import find_nearest_candidates
from placewise.operators.ranking import top_per_key
from placewise.sources.scratch import materialize

# With more cities, the generated method exceeds the JVM's size limit for JIT compilation.
MAX_COMPILED_CITIES = 48
MAX_BROADCAST_CITIES = 20_000

_MICROMETRES_PER_KM = 1e9
# Cities whose dot products differ by more than this are several micrometres apart in distance.
_SHORTLIST_MARGIN = 1e-12
_PRODUCTS_PER_BLOCK = 1 << 22


class _Candidates(NamedTuple):
    """SQL expressions over ``rows``: candidate city ``indices``, and the nearest (``winners``) when ``is_clear``."""

    rows: DataFrame
    indices: str
    is_clear: str
    winners: list[str]


class Zones:
    """Zone lookup over a city table with a unique ``id`` and columns ``city``, ``lat``, ``lng`` and ``timezone``."""

    def __init__(
        self,
        cities: DataFrame,
        max_compiled: int = MAX_COMPILED_CITIES,
        max_broadcast: int = MAX_BROADCAST_CITIES,
    ):
        self._table = cities
        city_rows = cities.orderBy("id").limit(max_broadcast + 1).collect()
        if duplicate_ids := [
            city_id
            for city_id, n in Counter(city.id for city in city_rows).items()
            if n > 1
        ]:
            raise ValueError(f"the city table repeats the ids {duplicate_ids}")
        self._listed = city_rows if len(city_rows) <= max_broadcast else None
        self._is_compiled = 0 < len(city_rows) <= min(max_compiled, max_broadcast)

    @cached_property
    def cities(self) -> DataFrame:
        """The city table, with its lineage truncated."""
        if self._listed is None:
            return materialize(self._table)
        columns = {
            name: [city[name] for city in self._listed] for name in self._table.columns
        }
        return self._table.sparkSession.createDataFrame(
            pa.table(columns), self._table.schema
        )

    @property
    def are_inline(self) -> bool:
        """Whether zone assignment uses only column expressions, and so preserves partitioning."""
        return self._is_compiled

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``zone_id`` to rows with a finite ``lat`` and ``lon``. Return no rows if the city table is empty."""
        return self._nearest(points, ["zone_id"])

    def assign_two(self, points: DataFrame) -> DataFrame:
        """Add ``zone_id`` and ``next_zone_id``, the second-nearest city, or null if there is only one."""
        return self._nearest(points, ["zone_id", "next_zone_id"])

    def describe(self, rows: DataFrame) -> DataFrame:
        """Add the ``city`` and ``city_timezone`` of each row's ``zone_id``."""
        return self._attach(
            rows, "zone_id", {"city": "city", "city_timezone": "timezone"}
        )

    def measure(
        self,
        points: DataFrame,
        zone_col: str = "zone_id",
        output_col: str = "distance_km",
    ) -> DataFrame:
        """Add the distance in km from each point to the centre of the zone in ``zone_col``."""
        with_centres = self._attach(
            points, zone_col, {"_centre_lat": "lat", "_centre_lng": "lng"}
        )
        return with_centres.select(
            *points.columns,
            haversine_km("lat", "lon", "_centre_lat", "_centre_lng").alias(output_col),
        )

    def _attach(
        self, rows: DataFrame, zone_col: str, attributes: Mapping[str, str]
    ) -> DataFrame:
        if self._is_compiled:
            return rows.withColumns(
                {
                    name: self._by_id(source)[col(zone_col)]
                    for name, source in attributes.items()
                }
            )
        lookup = self.cities.select("id", *attributes.values()).toDF(
            zone_col, *attributes
        )
        return lookup_join(rows, lookup, [zone_col], "left")

    def _by_id(self, column: str) -> Column:
        entries = json.dumps(
            [{"id": city.id, "value": city[column]} for city in self._listed]
        )
        schema = f"array<struct<id: long, value: {self._table.schema[column].dataType.simpleString()}>>"
        return map_from_entries(from_json(lit(entries), schema))

    def _nearest(self, points: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Add the ids of the nearest cities as ``output_cols``, nearest first."""
        if self._listed is None:
            return _find_nearest_by_join(points, self.cities, output_cols)
        if not self._listed:
            return points.filter(lit(False)).withColumns(
                dict.fromkeys(output_cols, lit(None).cast("long"))
            )
        cities = _deduplicate_centres(self._listed, len(output_cols))
        centres = _unit_vectors(*np.array([(city.lat, city.lng) for city in cities]).T)
        find_candidates = (
            _find_candidates_by_codegen
            if self._is_compiled
            else _find_candidates_by_matrix
        )
        candidates = find_candidates(points, centres, len(output_cols))
        rows = candidates.rows.select(
            *points.columns, _rank_candidates(cities, candidates).alias("_ids")
        )
        # The one-row explode blocks predicate pushdown, which would copy the whole expression into a zone filter.
        rows = rows.withColumn("_ids", explode(array("_ids")))
        return rows.select(
            *points.columns,
            *(get("_ids", rank).alias(name) for rank, name in enumerate(output_cols)),
        )


def _deduplicate_centres(cities: Sequence[Row], count: int) -> list[Row]:
    """Keep the first ``count`` cities per position. Input must be sorted by id, so the rest always rank lower."""
    position_counts, deduplicated = Counter(), []
    for city in cities:
        position_counts[city.lat, city.lng] += 1
        if position_counts[city.lat, city.lng] <= count:
            deduplicated.append(city)
    return deduplicated


def _unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    lat_rad = np.radians(lat)
    lon_rad = np.radians(lon)
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


def _rank_candidates(cities: Sequence[Row], candidates: _Candidates) -> Column:
    """Return candidate city ids ordered by distance, then id. Distances are computed only for ambiguous rows."""
    cities_json = json.dumps(
        [{"id": city.id, "lat": city.lat, "lng": city.lng} for city in cities]
    )
    city_array = f"from_json('{cities_json}', 'array<struct<id: long, lat: double, lng: double>>')"
    distance = f"rint({haversine_sql('lat', 'lon', '_city.lat', '_city.lng')} * {_MICROMETRES_PER_KM}d)"
    candidate_cities = f"transform({candidates.indices}, _at -> {city_array}[_at])"
    ranked_ids = (
        f"sort_array(transform({candidate_cities}, _city -> ({distance}, _city.id))).id"
    )
    nearest_ids = ", ".join(f"{city_array}[{index}].id" for index in candidates.winners)
    return expr(f"if({candidates.is_clear}, array({nearest_ids}), {ranked_ids})")


def _find_candidates_by_codegen(
    points: DataFrame, centres: np.ndarray, count: int
) -> _Candidates:
    """Build a bitmask per rank of the candidate cities up to that rank. Supports a ``count`` of 1 or 2."""
    scores = [
        f"_x * {x!r}d + _y * {y!r}d + _z * {z!r}d" for x, y, z in centres.tolist()
    ]
    rows = points.withColumns(
        {f"_{axis}": value for axis, value in unit_vector().items()}
    )
    mask_sql = " | ".join(
        f"if({score} >= _bar, {1 << index}L, 0L)" for index, score in enumerate(scores)
    )
    masks, remaining_scores = ["0L"], scores
    for rank in range(1, count + 1):
        masks.append(f"_marks_{rank}")
        threshold = (
            _force_codegen_split(f"greatest(-2d, {', '.join(remaining_scores)})")
            - rank * _SHORTLIST_MARGIN
        )
        rows = rows.withColumn("_bar", threshold).withColumn(
            masks[-1], _force_codegen_split(mask_sql)
        )
        remaining_scores = [
            f"if({masks[-1]} = {1 << index}L, -2d, {score})"
            for index, score in enumerate(scores)
        ]
    indices = (
        f"filter(sequence(0, {len(centres) - 1}), _at -> bit_get({masks[-1]}, _at) = 1)"
    )
    is_clear = " AND ".join(
        f"bit_count({mask}) = {rank}" for rank, mask in enumerate(masks)
    )
    return _Candidates(
        rows,
        indices,
        is_clear,
        [f"bit_count({curr} - {prev} - 1)" for prev, curr in pairwise(masks)],
    )


def _force_codegen_split(expression: str) -> Column:
    """Repeat a long expression so Spark generates a separate method for it; small methods JIT-compile sooner."""
    value = expr(expression)
    return least(value, value)


def _find_candidates_by_matrix(
    points: DataFrame, centres: np.ndarray, count: int
) -> _Candidates:
    margin = _SHORTLIST_MARGIN
    block_rows = _PRODUCTS_PER_BLOCK // len(centres)
    rank = min(count, len(centres))

    @arrow_udf("array<int>")
    def find_candidate_indices(x: pa.Array, y: pa.Array, z: pa.Array) -> pa.Array:
        vectors, blocks = np.column_stack([x, y, z]), []
        for start in range(0, len(vectors), block_rows):
            scores = vectors[start : start + block_rows] @ centres.T
            threshold = (
                scores.max(axis=1)
                if rank == 1
                else np.partition(scores, -rank)[:, -rank]
            )
            row, index = np.nonzero(scores >= threshold[:, None] - margin)
            blocks.append(
                pa.ListArray.from_arrays(
                    np.searchsorted(row, range(len(threshold) + 1)),
                    index.astype(np.int32),
                )
            )
        return pa.concat_arrays(blocks)

    rows = points.withColumn(
        "_shortlist", find_candidate_indices(*unit_vector().values())
    )
    return _Candidates(rows, "_shortlist", "size(_shortlist) = 1", ["_shortlist[0]"])


def _find_nearest_by_join(
    points: DataFrame, cities: DataFrame, output_cols: Sequence[str]
) -> DataFrame:
    targets = cities.select("id", "lat", "lng").toDF(
        "target_id", "target_lat", "target_lon"
    )
    positions = points.select("lat", "lon").distinct()
    distance = rint(
        haversine_km("lat", "lon", "target_lat", "target_lon") * _MICROMETRES_PER_KM
    )
    candidates = find_nearest_candidates(
        positions, targets, len(output_cols), _MICROMETRES_PER_KM
    )
    with_distance = candidates.withColumn("distance", distance)
    ranked = top_per_key(
        with_distance, ["lat", "lon"], ["distance", "target_id"], len(output_cols)
    )
    by_position = ranked.groupBy("lat", "lon").agg(
        *(
            F.max(when(col("rank") == rank, col("target_id"))).alias(name)
            for rank, name in enumerate(output_cols, 1)
        )
    )
    return lookup_join(points, by_position, ["lat", "lon"])

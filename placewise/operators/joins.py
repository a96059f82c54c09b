"""Equi-joins for heavily skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from placewise.session import get_shuffle_partitions
from placewise.sources.scratch import materialize_with_count

TILE_ROWS = 1024
_TILES_PER_TASK = 8


def lookup_join(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup_table`` with one or a few rows per key.

    The join is null-safe, so null keys match each other. This also forces a separate shuffle on both
    sides, even directly after an aggregation on the same keys, which adaptive query execution (AQE)
    requires to split skewed partitions.
    """
    key_aliases = {key: f"_{key}_in_table" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(
        lookup_table.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def join_attributes(rows: DataFrame, key: str, *attributes: DataFrame) -> DataFrame:
    """Left join each attribute table to ``rows``. All inputs must be unique on ``key``."""
    return reduce(lambda acc, df: acc.join(df, key, "left"), attributes, rows)


def with_suffix(rows: DataFrame, suffix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Append ``suffix`` to all column names except ``keep``, to disambiguate a self-join."""
    return rows.toDF(
        *(name if name in keep else name + suffix for name in rows.columns)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys on both sides.

    AQE detects skew by input bytes, so it misses keys whose *output* is large. The cross product for
    each such key is split into a grid of tiles: a left row is replicated across one row of tiles and
    a right row across one column, so each match is produced in exactly one tile.
    Both inputs are read twice, and should be cheap to compute and free of duplicate rows.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    skewed_keys, skewed_count = materialize_with_count(
        _find_skewed_keys(
            left, right, keys, tile_rows, num_partitions * _TILES_PER_TASK
        )
    )
    join_keys = list(keys)
    if skewed_count:
        left = _salt_and_replicate(
            left, skewed_keys, keys, chosen="_tile_row", repeated="_tile_column"
        )
        right = _salt_and_replicate(
            right, skewed_keys, keys, chosen="_tile_column", repeated="_tile_row"
        )
        join_keys += ["_tile_row", "_tile_column"]
    # An explicit partition count stops AQE from coalescing partitions that are small only before the join.
    left, right = (
        side.repartition(num_partitions, *join_keys) for side in (left, right)
    )
    return left.hint("merge").join(right, join_keys).drop("_tile_row", "_tile_column")


def _find_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int,
    max_tiles: int,
) -> DataFrame:
    """Return the keys whose join output exceeds one tile, with the number of tile rows and columns for each."""
    tagged_keys = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        count_if("_is_left").alias("_height"),
        count_if(~col("_is_left")).alias("_width"),
    )
    match_count = col("_height").cast("double") * col("_width")
    tile_size = greatest(lit(tile_rows), sqrt(match_count / max_tiles))
    return key_counts.filter(match_count > tile_rows**2).select(
        *keys,
        least(ceil(col("_height") / tile_size), lit(max_tiles)).alias("_tile_rows"),
        least(ceil(col("_width") / tile_size), lit(max_tiles)).alias("_tile_columns"),
    )


def _salt_and_replicate(
    rows: DataFrame,
    skewed_keys: DataFrame,
    keys: Sequence[str],
    chosen: str,
    repeated: str,
) -> DataFrame:
    num_salts, num_replicas = (
        coalesce(f"{name}s", lit(1)) for name in (chosen, repeated)
    )
    return lookup_join(rows, skewed_keys, keys, "left").select(
        *rows.columns,
        pmod(xxhash64(*rows.columns), num_salts).alias(chosen),
        explode(sequence(lit(0), num_replicas - 1)).alias(repeated),
    )


def label_changes(
    after: DataFrame, before: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``change`` to each row of ``after``: 'inserted', 'updated' or 'unchanged'. Comparisons are null-safe."""
    row_struct = struct(*after.columns)
    change = (
        when(col("_before").isNull(), "inserted")
        .when(col("_before") == row_struct, "unchanged")
        .otherwise("updated")
    )
    joined = lookup_join(
        after, before.select(*keys, row_struct.alias("_before")), keys, "left"
    )
    return joined.select(*after.columns, change.alias("change"))

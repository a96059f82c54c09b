"""Top-N selection per key. Each task reduces its rows before the shuffle, so hot keys add no extra cost."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    row_number,
    sequence,
    struct,
)

from placewise.functions.columns import ColumnOrName
from placewise.operators.joins import tiled_join
from placewise.operators.timeline import with_running_total
from placewise.sources.scratch import materialize


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ascending ``order``, nulls first. The remaining columns break ties."""
    return _extreme_per_key(rows, keys, order, F.min)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ascending ``order``, nulls first. The remaining columns break ties."""
    return _extreme_per_key(rows, keys, order, F.max)


def _extreme_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [
        name for name in rows.columns if name not in keys and name not in order
    ]
    return (
        rows.groupBy(*keys)
        .agg(agg_func(struct(*order, *other_cols)).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based ``rank``."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= count)


def join_top_n(
    requests: DataFrame, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Join each request to the first ``needed`` rows of its key, where ``needed`` is a column of the request.

    Ranks are joined in buckets that double in size, so a request matches fewer than twice the rows it needs.
    """
    ranked = materialize(with_running_total(rows, keys, order, "_place", lit(1)))
    bucketed_requests = requests.withColumn(
        "_band", explode(sequence(lit(1), _bit_length("needed")))
    )
    matched = tiled_join(
        bucketed_requests,
        ranked.withColumn("_band", _bit_length("_place")),
        [*keys, "_band"],
    )
    return matched.filter("_place <= needed").drop("_band", "_place")


def _bit_length(column: str) -> Column:
    return length(F.bin(column))


def preview(rows: DataFrame, order: Sequence[str], count: int = 20) -> DataFrame:
    """Return the first ``count`` rows, sorted by ``order`` so that the preview is deterministic."""
    return rows.orderBy(*order).limit(count)

"""Skew-resistant window operations that split each key's history across tasks.

``Window.partitionBy("user_id")`` sorts all rows of a hot key, such as a bot account, on one core. Here
each history is split into *slices*, and windows run within a slice. Only the *boundary rows*, a key's
first and last in each slice, then enter a per-key window that propagates results between slices.

When ``order`` starts with a time, callers pass a ``period``: a number that is non-decreasing in that
order, such as ``period_of(date)``. Each period is then a slice, and slicing takes one shuffle. Without
a period, rows are first range-partitioned into slices no larger than a partition.

``order`` sorts ascending with nulls first, and must not tie for any two distinct rows of a key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    floor,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampType

from placewise.functions.columns import ColumnOrName, change_flag, coalesce_zero
from placewise.functions.times import utc_date
from placewise.session import get_shuffle_partitions

ColumnNames = Sequence[str]

_PERIOD_DAYS = 7


def period_of(date: ColumnOrName) -> Column:
    """Return the period index of a date. Null maps to a sentinel below every valid index."""
    return coalesce(floor(unix_date(date) / _PERIOD_DAYS), lit(-(1 << 40)))


def with_previous(
    rows: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    columns: ColumnNames,
    period: Column | None = None,
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the key's preceding row, or null for its first row."""
    current = struct(*columns)
    slice_window = _slice_window(keys, order)
    lagged = lag(current).over(slice_window).alias("previous")
    sliced = _partition_by_slice(rows, keys, order, period).select(
        "*", *_slice_position_columns(slice_window), lagged
    )
    previous = coalesce("previous", lag(current).over(_boundary_window(keys)))
    return _colocate_boundary_rows(sliced, keys).select(
        *rows.columns, previous.alias("previous")
    )


def with_running_total(
    rows: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    output_col: str,
    value: Column,
    period: Column | None = None,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value`` per key, including the current row."""
    scanned = _scan(
        _partition_by_slice(rows, keys, order, period),
        keys,
        order,
        value,
        F.sum,
        wanted=lit(True),
    )
    return scanned.select(
        *rows.columns,
        (coalesce_zero("_carried") + coalesce_zero("_local")).alias(output_col),
    )


def as_of_join(
    probes: DataFrame, history: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add ``latest`` to each probe: the most recent ``history`` row for its key at or before the probe's time.

    ``latest`` is a struct of the time and the other history columns, which break ties in column
    order, largest value first. It is null if no row matches; null keys and times never match.
    """
    value_cols = [name for name in history.columns if name not in (key, time_col)]
    valid_history = history.dropna(subset=[key, time_col]).select(
        key, time_col, struct(time_col, *value_cols).alias("_fact")
    )
    merged = valid_history.unionByName(probes, allowMissingColumns=True)
    merged = merged.withColumns(
        {"_is_probe": col("_fact").isNull(), "_tie": xxhash64(*merged.columns)}
    )
    order = [time_col, "_is_probe", "_tie"]
    sliced = _partition_by_slice(
        merged,
        [key],
        order,
        period_of(utc_date(time_col)) if _is_timestamp(merged, time_col) else None,
    )
    scanned = _scan(sliced, [key], order, col("_fact"), F.max, wanted=col("_is_probe"))
    return scanned.select(
        *probes.columns, greatest("_carried", "_local").alias("latest")
    )


def collapse_runs(
    rows: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    value_col: str,
    *extra_cols: str,
    period: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same non-null ``value_col`` (gaps and islands).

    The result has the keys, a 0-based ``run_no``, the value, the ``previous`` run's value, the run's
    ``length``, and its ``first`` and ``last`` row as structs of ``order`` and ``extra_cols``.
    """
    partial_runs = _find_runs_in_slices(
        _partition_by_slice(rows, keys, order, period),
        keys,
        order,
        value_col,
        struct(*order, *extra_cols),
    )
    boundary_window = _boundary_window(keys)
    runs_since_boundary = greatest(
        col("_position") - 1, change_flag(value_col, "previous")
    )
    merged_runs = (
        _colocate_boundary_rows(partial_runs, keys)
        .withColumn(
            "previous", coalesce("previous", lag(value_col).over(boundary_window))
        )
        .withColumn(
            "_run", F.sum(runs_since_boundary).over(_cumulative_window(boundary_window))
        )
        .groupBy(*keys, "_task", "_interior", "_run", value_col)
        .agg(
            F.min(struct("_slice", "_position", "previous", "first")).alias("_start"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
        )
        .select("*", "_start.*")
    )
    # Runs that start on a boundary row are now numbered. The rest use their slice's offset plus their position.
    offset = expr("if(_interior IS NULL, _run - _position, NULL)")
    run_no = F.max(offset).over(Window.partitionBy(*keys, "_slice")) + col("_position")
    return merged_runs.select(
        *keys, run_no.alias("run_no"), value_col, "previous", "length", "first", "last"
    )


def _find_runs_in_slices(
    sliced: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    value_col: str,
    row_struct: Column,
) -> DataFrame:
    """Return the runs within each slice. Only rows that start or end a run are kept after the first window."""
    slice_window = _slice_window(keys, order)
    is_run_start, is_run_end = (
        expr(f"NOT `{value_col}` <=> {neighbour}")
        for neighbour in ("previous", "_next")
    )
    numbered_row = struct("_row_no", row_struct.alias("last"))
    return (
        sliced.select(
            "*",
            row_number().over(slice_window).alias("_row_no"),
            lag(value_col).over(slice_window).alias("previous"),
            lead(value_col).over(slice_window).alias("_next"),
        )
        .filter(is_run_start | is_run_end)
        .withColumn(
            "_end",
            when(is_run_end, numbered_row).otherwise(
                lead(numbered_row).over(slice_window)
            ),
        )
        .filter(is_run_start)
        .select(
            *keys,
            value_col,
            "previous",
            "_slice",
            "_home",
            *_slice_position_columns(slice_window),
            expr("_end._row_no - _row_no + 1 AS length"),
            row_struct.alias("first"),
            "_end.last",
        )
    )


def _scan(
    sliced: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    value: Column,
    agg_func: Callable[[Column], Column],
    wanted: Column,
) -> DataFrame:
    """Return rows matching ``wanted`` with a running aggregate split into ``_local`` and, from earlier slices, ``_carried``."""
    slice_window = _slice_window(keys, order)
    local_agg = agg_func(value).over(_cumulative_window(slice_window)).alias("_local")
    required_rows = sliced.select(
        "*", *_slice_position_columns(slice_window), local_agg
    ).filter(wanted | _is_boundary_row())
    preceding_window = _boundary_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    return (
        _colocate_boundary_rows(required_rows, keys)
        .withColumn(
            "_carried",
            agg_func(expr("if(_closes, _local, NULL)")).over(preceding_window),
        )
        .transform(_repartition_by_id, "_home")
        .withColumn(
            "_carried", first("_carried").over(_slice_window(keys, ["_position"]))
        )
        .filter(wanted)
    )


def _is_timestamp(rows: DataFrame, column: str) -> bool:
    return isinstance(rows.schema[column].dataType, TimestampType)


def _partition_by_slice(
    rows: DataFrame, keys: ColumnNames, order: ColumnNames, period: Column | None
) -> DataFrame:
    """Add ``_slice`` and repartition by its partition id, ``_home``. A key's slices go to consecutive partitions."""
    if period is None:
        # Using the input partition id as the last sort key lets even a large group of identical rows be split.
        period = spark_partition_id()
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        rows = rows.withColumn("_slice", period).repartitionByRange(
            num_partitions, *keys, *order, "_slice"
        )
    rows = rows.withColumn("_slice", period)
    return _repartition_by_id(
        rows.withColumn("_home", _partition_id(rows, keys, col("_slice"))), "_home"
    )


def _colocate_boundary_rows(rows: DataFrame, keys: ColumnNames) -> DataFrame:
    """Shuffle each key's boundary rows to one partition. Other rows stay with their slice, recorded in ``_interior``."""
    interior_slice = when(~_is_boundary_row(), col("_slice"))
    partition_id = when(
        _is_boundary_row(), _partition_id(rows, keys, lit(0))
    ).otherwise(col("_home"))
    return _repartition_by_id(
        rows.withColumns({"_interior": interior_slice, "_task": partition_id}), "_task"
    )


def _partition_id(rows: DataFrame, keys: ColumnNames, offset: Column) -> Column:
    num_partitions = lit(get_shuffle_partitions(rows.sparkSession))
    return pmod(F.hash(lit(0), *keys).cast("long") + offset, num_partitions).cast("int")


def _repartition_by_id(rows: DataFrame, task: str) -> DataFrame:
    """Repartition by explicit partition id, so a key's slices are spread evenly without hash collisions."""
    return rows.repartitionById(get_shuffle_partitions(rows.sparkSession), task)


def _slice_position_columns(slice_window: WindowSpec) -> list[Column]:
    """Return ``_position``, the row number within a key's slice, and ``_closes``, which flags its last row."""
    return [
        row_number().over(slice_window).alias("_position"),
        lead("_slice").over(slice_window).isNull().alias("_closes"),
    ]


def _is_boundary_row() -> Column:
    return expr("_position = 1 OR _closes")


def _slice_window(keys: ColumnNames, order: ColumnNames) -> WindowSpec:
    return Window.partitionBy(*keys, "_slice", "_home").orderBy(*order)


def _boundary_window(keys: ColumnNames) -> WindowSpec:
    """Return an ordered window over each key's boundary rows. Its results for interior rows are unused."""
    return Window.partitionBy(*keys, "_task", "_interior").orderBy(
        "_slice", "_position"
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

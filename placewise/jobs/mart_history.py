"""Change tracking for marts using before-images.

Each update saves the rows it will replace before modifying the mart. This makes it possible to identify changes
when resuming an interrupted update or reporting across several updates.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, struct, when

from placewise.operators.joins import label_changes, lookup_join
from placewise.operators.ranking import first_per_key
from placewise.sources import schemas
from placewise.sources.tables import Table


def save_before_images(
    mart: Table,
    change_id: str,
    keys: Sequence[str],
    outdated_rows: DataFrame,
    new_rows: DataFrame,
) -> None:
    """Save ``outdated_rows`` as before-images and record which keys in ``new_rows`` are inserts."""
    inserted_rows = lookup_join(
        new_rows, outdated_rows.select(*keys), keys, "left_anti"
    ).withColumn("existed", lit(False))
    _get_history_table(mart, change_id).append(
        "rows", outdated_rows.withColumn("existed", lit(True)).union(inserted_rows)
    )


def with_change_type(
    mart: Table,
    change_ids: Sequence[str],
    keys: Sequence[str],
    compared: Sequence[str] = (),
) -> DataFrame:
    """Return the mart with a ``change`` column for the given updates, checking only ``compared`` columns if set."""
    current_rows = mart.read()
    if not change_ids:
        return current_rows.withColumn("change", lit("unchanged"))
    before_images = _get_earliest_before_images(mart, change_ids, keys)
    affected_rows = lookup_join(
        current_rows.select(*keys, *compared) if compared else current_rows,
        before_images,
        keys,
        "left_semi",
    )
    labelled_rows = label_changes(affected_rows, before_images.filter("existed"), keys)
    return lookup_join(
        mart.read(), labelled_rows.select(*keys, "change"), keys, "left"
    ).fillna({"change": "unchanged"})


def get_changed_keys(
    mart: Table, change_ids: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return the keys inserted, deleted or updated by the given changes, with ``changed_columns`` for updates."""
    value_cols = [name for name in mart.schema.names if name not in keys]
    current_rows = mart.read().select(*keys, struct(*value_cols).alias("now"))
    existed = col("existed")
    exists = col("now").isNotNull()
    changed_cols = (
        when(existed & exists & ~col(name).eqNullSafe(col("now")[name]), name)
        for name in value_cols
    )
    diff = lookup_join(
        _get_earliest_before_images(mart, change_ids, keys), current_rows, keys, "left"
    ).select(
        *keys,
        when(existed == exists, "updated")
        .when(exists, "inserted")
        .otherwise("deleted")
        .alias("change"),
        array_compact(array(*changed_cols)).alias("changed_columns"),
    )
    return diff.filter("change <> 'updated' OR size(changed_columns) > 0")


def _get_earliest_before_images(
    mart: Table, change_ids: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return the earliest before-image for each affected key. Change IDs must sort chronologically."""
    empty_df = (
        mart.read().limit(0).withColumns({"existed": lit(False), "before": lit("")})
    )
    versions = (
        _get_history_table(mart, change_id).read().withColumn("before", lit(change_id))
        for change_id in change_ids
    )
    return first_per_key(reduce(DataFrame.union, versions, empty_df), keys, ["before"])


def _get_history_table(mart: Table, change_id: str) -> Table:
    path = (mart.folder / f"_before/{change_id}").uri
    return Table(mart.spark, path, schemas.struct(mart.schema, existed=schemas.BOOLEAN))

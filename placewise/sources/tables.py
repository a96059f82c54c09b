"""Parquet tables with crash-safe, idempotent writes.

Spark's overwrite mode clears the target before it writes, and its append mode duplicates rows when
a job is rerun. Here rows are staged in a hidden folder and then renamed into place under a change
ID, so that a restarted job can tell what is already committed. The table itself remains a plain
Parquet folder. Nothing is deleted: superseded files are kept in a hidden ``previous`` folder, from
which they can be restored. Concurrent writers are not supported.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from placewise.functions.times import month_label, utc_date
from placewise.operators.joins import lookup_join
from placewise.session import SMALL_WRITE_PARALLELISM_SETTINGS, settings
from placewise.sources import schemas
from placewise.sources.files import Location, resolve_location

MAX_PUSHDOWN_KEYS = 10_000

_CHANGES = "_changes"
_PLAN = "plan.json"
_DONE = "done"
_PREVIOUS = "previous"
_STAGED = "staged"
_BLOOM_FILTER_OPTIONS = (
    ("enabled", "true"),
    ("fpp", "0.00001"),
    ("candidates.number", "10"),
)
_ADAPTIVE_BLOOM_FILTER_OPTIONS = {"parquet.bloom.filter.adaptive.enabled": "true"}
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# Each task sorts its rows by partition before writing, so keep its input small enough to fit in memory.
_SMALL_INPUT_PARTITION_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}


@dataclass(frozen=True)
class PartitionSpec:
    """Hive-style partitioning into ``<name>=<value>`` folders. The value must never be null."""

    name: str
    value: Callable[[], Column]


def partition_by_column(name: str) -> PartitionSpec:
    """Partition by an existing date or period column."""
    return PartitionSpec(name, lambda: col(name))


def partition_by_month(date: str) -> PartitionSpec:
    """Partition by the month of a date column."""
    return PartitionSpec("month", lambda: month_label(date))


def partition_by_utc_month(timestamp_column: str) -> PartitionSpec:
    """Partition by the UTC month of a timestamp column."""
    return PartitionSpec("month", lambda: month_label(utc_date(timestamp_column)))


def partition_by_utc_day(timestamp_column: str) -> PartitionSpec:
    """Partition by the UTC day of a timestamp column."""
    return PartitionSpec("day", lambda: utc_date(timestamp_column))


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    folders: Sequence[str] = (),
) -> DataFrame:
    """Read ``path``, or only the given ``folders`` in it. File listing uses one task per core, not per folder."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    with settings(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    ):
        if folders:
            return reader.option("basePath", path).parquet(
                *(f"{path}/{name}" for name in folders)
            )
        return reader.parquet(path)


def project_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    return rows.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in schema
        )
    )


class Table:
    """A Parquet table with a declared schema. Each incremental write is applied once per ``change`` ID.

    Files are sorted by the first of ``keys`` and have a Bloom filter per key, enabling data skipping in ``rows_with``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: PartitionSpec | None = None,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = resolve_location(spark, path)
        self.schema = schema
        self.layout = layout
        self.keys = keys
        self._work = self.folder.parent / f"_{self.folder.name}.work"

    def current_folder(self) -> Location:
        """Return the table's folder, or its backup if a replacement was interrupted between its two renames."""
        swap_records = [] if self.folder.exists() else self._swap_records()
        swap_folder = (
            self._work / (self._work / swap_records[-1]).read_json()
            if swap_records
            else None
        )
        return (
            swap_folder / _PREVIOUS
            if swap_folder and (swap_folder / _STAGED).exists()
            else self.folder
        )

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions.

        A table that was never written reads as empty. One that was published but is missing raises an error.
        """
        return self._scan(partitions).select(*self.schema.names)

    def rows_with(
        self, wanted: DataFrame, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the rows that match ``wanted``, using a null-safe semi join on all of its columns.

        Up to ``MAX_PUSHDOWN_KEYS`` values per key are pushed down to the Parquet reader to skip row groups and
        pages. Larger sets would touch most pages anyway, so they are filtered by the join alone.
        """
        return self._matches(wanted, partitions).drop("_file")

    def partitions_of(self, rows: DataFrame) -> list[str] | None:
        """Return the distinct partition values of ``rows`` as strings, or None if the table is unpartitioned."""
        if self.layout is None:
            return None
        return sorted(
            value
            for (value,) in rows.select(self.layout.value().cast("string"))
            .distinct()
            .collect()
        )

    def has(self, change: str) -> bool:
        """Return whether a change is committed, first completing it if it was interrupted while moving files."""
        self._undo_stopped_swap()
        change_folder = self.folder / f"{_CHANGES}/{change}"
        if (change_folder / _DONE).exists():
            return True
        if (change_folder / _PLAN).exists():
            self._carry_out(change_folder)
            return True
        return False

    def changes(self) -> list[str]:
        """List the change IDs recorded by the last table replacement or started since."""
        return (self.folder / _CHANGES).names()

    def unfinished(self) -> list[str]:
        """List the IDs of changes that were interrupted while moving files."""
        change_folders = [
            self.folder / f"{_CHANGES}/{change}" for change in self.changes()
        ]
        return [
            folder.name
            for folder in change_folders
            if not (folder / _DONE).exists() and (folder / _PLAN).exists()
        ]

    def leftovers(self) -> list[Location]:
        """List the folders of superseded or orphaned data, excluding those needed to recover an interrupted write."""
        if not self.folder.exists():
            return []
        folders = [
            self._work / name
            for name in self._work.names()
            if not name.startswith("swap-")
        ]
        for change in sorted(set(self.changes()).difference(self.unfinished())):
            change_folder = self.folder / f"{_CHANGES}/{change}"
            folders += [
                change_folder / name
                for name in change_folder.names()
                if name.startswith((_PREVIOUS, _STAGED))
            ]
        return folders

    def reopen(self) -> "Table":
        """Roll back any interrupted replacement, check that the table exists, and complete pending commits."""
        self._undo_stopped_swap()
        if not self.folder.exists():
            raise FileNotFoundError(
                f"{self.folder.uri} does not exist; publish it before updating it"
            )
        for change in self.unfinished():
            self.has(change)
        return self

    def replace(self, rows: DataFrame, changes: Iterable[str] = ()) -> DataFrame:
        """Replace the whole table and return the stored rows.

        The old table stays readable until the new one is in place. The change log is replaced
        too: the new table starts with only ``changes`` marked as committed.
        """
        with self.replacement() as staging_folder:
            self._write(rows, staging_folder)
            for change in changes:
                (staging_folder / f"{_CHANGES}/{change}/{_DONE}").make_folder()
        return self.read()

    @contextmanager
    def replacement(self) -> Iterator[Location]:
        """Yield a staging path whose contents replace the table if the block exits without an error."""
        swap_folder = (self._work / uuid4().hex).make_folder()
        staging_folder = swap_folder / _STAGED
        yield staging_folder
        if not staging_folder.names():
            # An empty partitioned write produces no file from which other readers could infer the schema.
            self._no_rows().write.mode("append").parquet(staging_folder.uri)
        self._undo_stopped_swap()
        swap_number = (
            max(
                (int(name.removeprefix("swap-")) for name in self._swap_records()),
                default=0,
            )
            + 1
        )
        (self._work / f"swap-{swap_number:010d}").write_json(swap_folder.name)
        try:
            if self.folder.exists():
                self.folder.move_to(swap_folder / _PREVIOUS)
            staging_folder.move_to(self.folder)
        finally:
            self._undo_stopped_swap()

    def append(self, change: str, rows: DataFrame) -> None:
        """Append ``rows`` unless ``change`` is already committed."""
        if not self.has(change):
            self._commit(change, rows, superseded=[])

    def rewrite(
        self,
        change: str,
        rows: DataFrame,
        partitions: Sequence[str] | None,
        is_grouped: bool = False,
    ) -> None:
        """Clear the given partitions (the whole table if None) and write ``rows``. Other files are untouched.

        Set ``is_grouped`` to skip the rebalance when the rows were read from this table's partitions without a shuffle.
        """
        if self.has(change):
            return
        superseded = self.folder.names()
        if partitions is not None:
            superseded = sorted(
                {f"{self.layout.name}={value}" for value in partitions}.intersection(
                    superseded
                )
            )
        self._commit(change, rows, superseded, is_grouped)

    def update(self, change: str, added: DataFrame, removed: DataFrame) -> None:
        """Delete the rows that match ``removed`` on all of its columns, then insert ``added``.

        To upsert, pass the keys of the added rows as ``removed``. Its columns must determine the partition.
        Only files that contain deleted rows are rewritten.
        """
        if self.has(change):
            return
        affected_files = self._files_with(removed)
        rows = project_to_schema(added, self.schema)
        if affected_files:
            existing_rows = read_parquet(
                self.spark, self.folder.uri, self.schema, affected_files
            ).select(*self.schema.names)
            rows = lookup_join(
                existing_rows, removed, removed.columns, "left_anti"
            ).unionByName(rows)
        self._commit(change, rows, affected_files)

    def _scan(self, partitions: Sequence[str] | None) -> DataFrame:
        folder = self.current_folder()
        if not folder.exists():
            if folder is self.folder and self._swap_records():
                raise FileNotFoundError(
                    f"{folder.uri} was published but is gone; see {self._work.uri} for older rows"
                )
            return self._no_rows().withColumn("_file", lit(""))
        stored_schema = self.schema
        if self.layout and self.layout.name not in self.schema.names:
            stored_schema = schemas.struct(
                self.schema, **{self.layout.name: schemas.STRING}
            )
        rows = read_parquet(self.spark, folder.uri, stored_schema)
        if partitions is not None:
            rows = rows.filter(
                col(self.layout.name).cast("string").isin(list(partitions))
            )
        return rows.select(
            *self.schema.names, col("_metadata.file_path").alias("_file")
        )

    def _matches(
        self, wanted: DataFrame, partitions: Sequence[str] | None
    ) -> DataFrame:
        rows = self._scan(partitions)
        for key in set(self.keys).intersection(wanted.columns):
            values = [
                value
                for (value,) in wanted.select(key)
                .distinct()
                .limit(MAX_PUSHDOWN_KEYS + 1)
                .collect()
            ]
            if len(values) <= MAX_PUSHDOWN_KEYS:
                predicate = col(key).isin(
                    [value for value in values if value is not None]
                )
                rows = rows.filter(
                    predicate | col(key).isNull() if None in values else predicate
                )
        return lookup_join(rows, wanted, wanted.columns, "left_semi")

    def _files_with(self, wanted: DataFrame) -> list[str]:
        """Return the paths of files that contain matching rows, relative to the table's folder."""
        paths = (
            self._matches(wanted, self.partitions_of(wanted))
            .select("_file")
            .distinct()
            .collect()
        )
        return sorted(
            unquote("/".join(path.split("/")[-2 if self.layout else -1 :]))
            for (path,) in paths
        )

    def _swap_records(self) -> list[str]:
        return [name for name in self._work.names() if name.startswith("swap-")]

    def _undo_stopped_swap(self) -> None:
        if (folder := self.current_folder()) is not self.folder and folder.exists():
            folder.move_to(self.folder)

    def _no_rows(self) -> DataFrame:
        null_row = self.spark.range(1).withColumns(
            dict.fromkeys(self.schema.names, lit(None))
        )
        return project_to_schema(null_row, self.schema).limit(0)

    def _write(
        self, rows: DataFrame, target: Location, is_grouped: bool = False
    ) -> None:
        rows = project_to_schema(rows, self.schema)
        partition_columns = []
        if self.layout:
            rows = rows.withColumn(self.layout.name, self.layout.value())
            partition_columns.append(self.layout.name)
            if not is_grouped:
                # Unlike a repartition, a rebalance splits a skewed partition across several tasks.
                rows = rows.hint("rebalance", self.layout.name)
        if self.keys:
            rows = rows.sortWithinPartitions(*partition_columns, self.keys[0])
        bloom_options = {
            f"parquet.bloom.filter.{name}#{key}": value
            for key in self.keys
            for name, value in _BLOOM_FILTER_OPTIONS
        }
        writer = rows.write.options(
            **bloom_options, **_ADAPTIVE_BLOOM_FILTER_OPTIONS, **_COMPRESSION_OPTIONS
        )
        with settings(
            rows.sparkSession,
            SMALL_WRITE_PARALLELISM_SETTINGS
            | (_SMALL_INPUT_PARTITION_SETTINGS if is_grouped else {}),
        ):
            writer.partitionBy(partition_columns).parquet(target.uri)

    def _commit(
        self,
        change: str,
        rows: DataFrame,
        superseded: list[str],
        is_grouped: bool = False,
    ) -> None:
        change_folder = self.folder / f"{_CHANGES}/{change}"
        staging_folder = change_folder / f"staged-{uuid4().hex}"
        self._write(rows, staging_folder, is_grouped)
        (change_folder / _PLAN).write_json(
            {"staged": staging_folder.name, "superseded": superseded}
        )
        self._carry_out(change_folder)

    def _carry_out(self, change_folder: Location) -> None:
        """Apply the file moves in a commit plan. Safe to retry after a failure at any point."""
        plan = (change_folder / _PLAN).read_json()
        for name in plan["superseded"]:
            if not (backup := change_folder / f"{_PREVIOUS}/{name}").exists():
                backup.parent.make_folder()
                (self.folder / name).move_to(backup)
        _move_content(change_folder / plan["staged"], self.folder)
        (change_folder / _DONE).make_folder()


def _move_content(source: Location, target: Location) -> None:
    for name in source.names():
        destination = target / name
        if destination.is_folder():
            _move_content(source / name, destination)
        else:
            (source / name).move_to(destination)

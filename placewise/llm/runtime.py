"""Spark helpers for the corpus operators: Arrow tasks over bounded chunks and intermediate tables on shared storage."""

import io
import zipfile
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placewise.session import settings
from placewise.sources.scratch import (
    get_application_folder,
    materialize,
    create_scratch_folder,
    scratch_scope,
)

CHUNK_BYTES = 1 << 20
_ROW_BYTES = 256
_OUTPUT_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

_applications_with_library: set[str] = set()


def utf8(col_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(col_name).cast("string"), lit("")).cast("binary")


def texts_by_id(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as bytes and ``extra_cols``, dropping all other columns to avoid name collisions."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        utf8("text").alias("text"),
        *extra_cols,
    )


def document_key() -> Column:
    """Build a join key from ``doc_id`` and a hash of ``text``, which distinguishes rows with null or duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(utf8("text")).alias("text_hash"),
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up the shuffle files used to compute it."""
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def materialize_stage(
    spark: SparkSession, stage: Callable[..., DataFrame], *args
) -> DataFrame:
    """Materialize ``stage(spark, *args)`` like ``store``, also cleaning up the stage's intermediate tables."""
    folder = create_scratch_folder(spark, "stage")
    with scratch_scope(spark), settings(spark, _SHUFFLE_CLEANUP_CONF):
        result = stage(spark, *args)
        result.write.parquet(folder.uri)
    return spark.read.schema(result.schema).parquet(folder.uri)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return evenly sized slices of consecutive rows, each about ``chunk_bytes``. Longer texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    total_bytes = max(sizes.sum(), 1)
    chunk_ids = (
        (np.cumsum(sizes) - sizes) * round(total_bytes / chunk_bytes) // total_bytes
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(texts)])]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column, to bound the size of arrays derived from it."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It yields columns keyed by name, which are cast to ``schema``."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Workers are reused, and would otherwise retain this task's peak memory allocation in the next task.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_batches``, but ``func`` takes a single chunk of rows with a binary ``text`` column."""
    return map_batches(
        rows, lambda batches: map(func, iter_chunks(batches, chunk_bytes)), schema
    )


def map_rows(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but ``func`` takes an iterator of named tuples and yields tuples."""
    col_names = StructType.fromDDL(schema).names
    return map_batches(
        rows, lambda batches: _as_columns(func(_as_rows(batches)), col_names), schema
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Group rows by ``keys`` and apply ``func`` to each group. The caller must bound the group size.

    Groups share Arrow batches, so millions of small ones cost far less than with ``applyInArrow``.
    """

    def process_groups(sorted_rows):
        for _, group in groupby(sorted_rows, attrgetter(*keys)):
            yield from func(list(group))

    return map_rows(
        rows.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema
    )


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on Python workers, and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors, once per application, unless it was submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _applications_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = get_application_folder(spark)
    zip_path = folder / f"{folder.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    sc.addPyFile(zip_path.uri)
    _applications_with_library.add(sc.applicationId)


def _as_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        row_type = namedtuple("Row", batch.schema.names)
        rows_per_slice = max(1, len(batch) * _OUTPUT_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            yield from map(
                row_type, *map(_as_values, batch.slice(start, rows_per_slice).columns)
            )


def _as_values(column: pa.Array) -> Sequence:
    is_integer_list = pa.types.is_list(column.type) and pa.types.is_integer(
        column.type.value_type
    )
    return (
        column.to_numpy(zero_copy_only=False) if is_integer_list else column.to_pylist()
    )


def _as_columns(rows: Iterable[tuple], col_names: list[str]) -> Iterator[dict]:
    buffer, estimated_bytes = [], 0
    for row in rows:
        buffer.append(row)
        estimated_bytes += _ROW_BYTES + sum(
            len(value) for value in row if isinstance(value, (bytes, str, list))
        )
        if estimated_bytes >= _OUTPUT_BYTES:
            yield dict(zip(col_names, zip(*buffer)))
            buffer, estimated_bytes = [], 0
    if buffer:
        yield dict(zip(col_names, zip(*buffer)))

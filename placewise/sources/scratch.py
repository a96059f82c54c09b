"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from placewise.session import SMALL_WRITE_PARALLELISM_SETTINGS, settings
from placewise.sources.files import Location, TemporaryFolder, resolve_location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Return a new path in the shared folder, valid until the application or the enclosing ``scratch_scope`` ends."""
    return TemporaryFolder(_scope_folder.get() or get_application_folder(spark), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in a long-running job."""
    folder = create_scratch_folder(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def get_application_folder(spark: SparkSession) -> TemporaryFolder:
    """Return this application's subfolder of the shared folder. It is removed when the application exits."""
    shared_folder = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(
            resolve_location(spark, shared_folder), "placewise"
        )
        _application_folders[cache_key].remove_on_exit()
    return _application_folders[cache_key]


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and return a DataFrame that reads them back.

    This truncates lineage, enables column pruning downstream, and gives Spark accurate size
    statistics for choosing broadcast joins. The result is bound to the ``reader`` session,
    which defaults to the session of ``rows``.
    """
    return _store(rows, create_scratch_folder(rows.sparkSession, "rows"), reader)


def materialize_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize and count ``rows`` in a single pass. If ``condition`` is given, count only matching rows."""
    state = IterationState(
        rows, rows=count("*") if condition is None else count_if(condition)
    )
    return state.rows, state.totals["rows"]


class IterationState:
    """The materialized ``rows`` of an iterative algorithm, with ``totals`` aggregated during the write."""

    def __init__(self, rows: DataFrame, /, **aggregates: Column):
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self._folder: TemporaryFolder | None = None
        self.advance(rows)

    def advance(self, rows: DataFrame) -> None:
        """Materialize the next iteration and delete the previous one's files, invalidating its DataFrames."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession, "step"
        )
        observation = Observation()
        self.rows = _store(
            rows.observe(observation, *self._aggregates) if self._aggregates else rows,
            self._folder,
        )
        self.totals = observation.get if self._aggregates else {}
        if previous_folder is not None:
            previous_folder.remove()


def _store(
    rows: DataFrame, folder: Location, reader: SparkSession | None = None
) -> DataFrame:
    with settings(rows.sparkSession, SMALL_WRITE_PARALLELISM_SETTINGS):
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(folder.uri)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(folder.uri)

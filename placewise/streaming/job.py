"""Base class for streaming jobs: a file source, checkpointing, and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from placewise.sources import schemas
from placewise.sources.files import resolve_location
from placewise.sources.scratch import materialize, scratch_scope
from placewise.sources.tables import PartitionSpec, Table


class DeliveryOrderError(RuntimeError):
    """Raised when an order-dependent job receives a delivery out of order or split across micro-batches."""


class StreamJob(ABC):
    """A streaming query that merges micro-batches of incoming Parquet files into tables.

    The checkpoint, state and output are stored in ``folder``. Restarting with the same folder resumes the job.

    When events can be arbitrarily late, no watermark can evict state, and Spark's state store
    keeps all rows for a key in one task. Such state is stored in tables instead, where batch
    operators can distribute hot keys. Each table commits a micro-batch once, so replays are idempotent,
    provided that ``merge`` writes each table before any table it is derived from.
    """

    source_schema: StructType = schemas.EVENTS

    # Set by jobs whose output depends on delivery order. A micro-batch then reads all available files, regardless
    # of modification time, and fails unless its load dates are later than all previous ones. Each delivery must
    # therefore appear in the source atomically, for example by renaming its folder.
    needs_whole_deliveries = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def reduce(self, events: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the data that ``merge`` needs."""
        return events

    @abstractmethod
    def merge(self, batch: DataFrame, change: str) -> None:
        """Write a reduced micro-batch to the job's tables, using ``change`` as the idempotency key."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def sink(self, events: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the raw events."""
        return events.writeStream.foreachBatch(self._on_batch)

    def start(
        self,
        source_path: str,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Poll for new files every ``interval``, such as "5 minutes". If unset, process available files and stop."""
        writer = self.sink(self._read(source_path, max_files)).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, source_path: str, max_files: int | None = None) -> DataFrame:
        """Process all new files, at most ``max_files`` per micro-batch, and return the output."""
        self.start(source_path, max_files=max_files).awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        schema: StructType,
        layout: PartitionSpec | None = None,
        keys: Sequence[str] = (),
    ) -> Table:
        """Return a table stored in the job's folder."""
        return Table(self.spark, f"{self.folder}/{name}", schema, layout, keys)

    def _read(self, source_path: str, max_files: int | None) -> DataFrame:
        reader = self.spark.readStream.schema(self.source_schema)
        if max_files is not None:
            if self.needs_whole_deliveries:
                raise ValueError(
                    f"{type(self).__name__} takes no file limit, which could split a delivery"
                )
            reader = reader.option("maxFilesPerTrigger", max_files)
        # By default, Spark skips files more than a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        source = resolve_location(self.spark, source_path)
        # The file source requires a folder or a glob pattern, so a single file is passed as a glob.
        return reader.parquet(
            source.uri
            if source.is_folder()
            else f"{source.parent.uri}/{{{source.name}}}"
        )

    def _on_batch(self, events: DataFrame, batch_id: int) -> None:
        change = f"batch-{batch_id:010d}"
        if self.needs_whole_deliveries:
            self._check_order(events, change)
        with scratch_scope(self.spark):
            # Read the batch back in the job's session, since the stream's session may have AQE disabled.
            self.merge(materialize(self.reduce(events), reader=self.spark), change)

    def _check_order(self, batch: DataFrame, change: str) -> None:
        log_folder = resolve_location(
            self.spark, f"{self.folder}/load_dates"
        ).make_folder()
        min_date, max_date = batch.agg(
            F.min("load_date").cast("string"), F.max("load_date").cast("string")
        ).first()
        if min_date is None or (log_folder / change).exists():
            return
        if (entries := log_folder.names()) and min_date <= (
            last_applied_date := (log_folder / entries[-1]).read_json()
        ):
            raise DeliveryOrderError(
                f"rows of {min_date} came after the delivery of {last_applied_date} was applied; replay all into a new folder"
            )
        (log_folder / change).write_json(max_date)

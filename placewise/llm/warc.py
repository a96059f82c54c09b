"""WARC archives: a writer that deduplicates payloads and a reader that recovers records from corrupt files."""

import logging
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import attrgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct

from placewise.llm.runtime import map_rows, store, utf8
from placewise.llm.storage import create_file, create_output_folder, open_file
from placewise.llm.warc_format import (
    CorruptRange,
    Record,
    format_record,
    recover_records,
)

PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

_log = logging.getLogger(__name__)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    compress: bool = True,
) -> None:
    """Write each (``page_id``, ``url``, ``html``) row as a WARC record to a new folder, one archive per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: all rows with the lowest id become response
    records and the rest become revisit records. Null ids rank last, and a null id or url is omitted from the header.
    Null html is treated as empty, and there is no page size limit. Other columns are ignored.
    Empty input produces no archives. ``_SUCCESS`` is written once all archives are complete.
    """
    target = create_output_folder(pages.sparkSession, folder)
    key = struct(
        col("page_id").cast("long").alias("page_id"),
        sha2(utf8("html"), 256).alias("digest"),
    )
    keyed = pages.select(
        key.alias("key"),
        col("url").cast("string").alias("url"),
        utf8("html").alias("payload"),
    )
    eligible = store(
        keyed.filter(length("payload") >= min_revisit_bytes).select("key", "key.*")
    )
    originals = eligible.groupBy("digest").agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    )
    duplicates = eligible.join(store(originals.filter(col("copies") > 1)), "digest")
    revisits = store(
        duplicates.filter(~col("original").eqNullSafe(col("page_id")))
        .select("key", "original")
        .distinct()
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = (
        keyed.repartition("key")
        .join(revisits, "key", "left")
        .sortWithinPartitions("key")
    )
    write = partial(_write_archive, folder=target.uri, date=date, compress=compress)
    record_count = (
        map_rows(records, write, "records long").agg(F.sum("records")).first()[0]
    )
    (target / "_SUCCESS").write_json({"records": record_count or 0})


def scan_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 1 << 29
) -> DataFrame:
    """Return all records and corrupt byte ranges in the archives under ``path``. Each file is streamed by one task.

    All rows have ``archive``, ``offset`` and ``length``. Corrupt ranges are logged as warnings and have the quarantine
    reason in ``problem``; a record or gzip member larger than ``max_record_bytes`` also counts as corrupt. Records
    have ``record_type``, ``record_id``, ``url``, ``refers_to_record``, all header ``fields`` keyed by lowercase name,
    and ``payload``, which is the content block without any HTTP header.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path")
    )
    schema = (
        "archive string, offset long, length long, problem string, record_type string, record_id string, url string, "
        "refers_to_record string, fields map<string, string>, payload binary"
    )
    return map_rows(
        files, partial(_scan_files, max_record_bytes=max_record_bytes), schema
    )


def filter_valid_records(scan_results: DataFrame) -> DataFrame:
    """Return the valid records from the output of ``scan_archives``."""
    return scan_results.filter(col("problem").isNull()).drop("problem")


def filter_corrupt_ranges(scan_results: DataFrame) -> DataFrame:
    """Return the corrupt byte ranges from the output of ``scan_archives``."""
    return scan_results.filter(col("problem").isNotNull()).select(
        "archive", "offset", "length", "problem"
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of ``columns`` from each revisit's target; null for non-revisits or missing targets."""
    originals = records.filter(col("record_type") != "revisit").select(
        col("record_id").alias("refers_to_record"), struct(*columns).alias("original")
    )
    revisits = records.filter(col("record_type") == "revisit")
    resolved = revisits.join(
        store(originals.dropDuplicates(["refers_to_record"])),
        "refers_to_record",
        "left",
    )
    return records.filter(col("record_type") != "revisit").unionByName(
        resolved, allowMissingColumns=True
    )


def _make_record_id(
    page_id: int | None, digest: str, duplicate_index: int, date: str
) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{page_id} {digest} {duplicate_index} {date}')}>"


def _write_archive(
    rows: Iterator[tuple], folder: str, date: str, compress: bool
) -> Iterator[tuple]:
    if (first_row := next(rows, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():08d}.warc{'.gz' if compress else ''}"
    record_count = 0
    with create_file(folder, name) as stream:
        for _, group in groupby(chain([first_row], rows), attrgetter("key")):
            for duplicate_index, row in enumerate(group):
                stream.write(_format_page(row, duplicate_index, date, compress))
                record_count += 1
    yield (record_count,)


def _format_page(row: tuple, duplicate_index: int, date: str, compress: bool) -> bytes:
    page_id, digest = row.key.values()
    is_revisit = row.original is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest, duplicate_index, date),
        "WARC-Date": date,
        "WARC-Target-URI": row.url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), row.url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(row.original, digest, 0, date) if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page_id,
    }
    http_header = _HTTP_HEAD.format(len(row.payload)).encode()
    return format_record(
        fields, http_header if is_revisit else http_header + row.payload, compress
    )


def _scan_files(files: Iterable[tuple], max_record_bytes: int) -> Iterator[tuple]:
    for (path,) in files:
        with open_file(path) as stream:
            for entry in recover_records(stream, stream.size(), max_record_bytes):
                if isinstance(entry, CorruptRange):
                    _log.warning(
                        "quarantined %d bytes at %d of %s: %s",
                        entry.length,
                        entry.offset,
                        path,
                        entry.reason,
                    )
                    yield path, *entry, *[None] * 6
                else:
                    names = (
                        "warc-type",
                        "warc-record-id",
                        "warc-target-uri",
                        "warc-refers-to",
                    )
                    values = map(entry.fields.get, names)
                    yield path, entry.offset, entry.length, None, *values, list(
                        entry.fields.items()
                    ), _extract_payload(entry)


def _extract_payload(record: Record) -> bytes:
    is_http = record.fields.get("content-type", "").startswith("application/http")
    return record.block.partition(b"\r\n\r\n")[2] if is_http else record.block

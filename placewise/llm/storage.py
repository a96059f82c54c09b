"""Streaming I/O for tasks that read and write custom file formats on storage shared by all executors."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from placewise.sources.files import Location, resolve_location


def create_output_folder(spark: SparkSession, uri: str) -> Location:
    """Create an output folder. If it already contains files, raise ``FileExistsError`` rather than overwrite them."""
    folder = resolve_location(spark, uri)
    if folder.names():
        raise FileExistsError(f"{folder.uri} already holds files")
    return folder.make_folder()


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success.

    A failed task leaves no visible file, and a retried task replaces any earlier output.
    """
    filesystem, folder = _resolve_filesystem(folder_uri)
    temp_path = f"{folder}/_draft-{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder}/{name}")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))

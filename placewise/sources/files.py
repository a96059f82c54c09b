"""Path utilities backed by the cluster's configured Hadoop file system."""

import json
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_location(spark: SparkSession, uri: str) -> "Location":
    """Resolve a path through the same Hadoop file system that Spark uses to read and write it."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(uri))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return Location(fs, fs.makeQualified(path))


class Location:
    """A file or directory path, which may not exist."""

    def __init__(self, files: JavaObject, path: JavaObject):
        self._files = files
        self._path = path

    def __truediv__(self, name: str) -> "Location":
        return Location(self._files, self._path.suffix(f"/{name}"))

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._path.toString()

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return Location(self._files, self._path.getParent())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing directory."""
        return self._files.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding hidden ones that start with ``_`` or ``.``."""
        if not self.is_folder():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def make_folder(self) -> "Location":
        """Create this directory and its parents if they do not exist."""
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self.uri}")
        return self

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``. The target must not exist, but its parent directory must."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Create a small JSON file atomically."""
        self.write_bytes(json.dumps(content).encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = self.parent / f"_draft-{uuid4().hex}"
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)


class TemporaryFolder(Location):
    """A uniquely named directory owned by this application, which never deletes any other kind of directory."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent._files, parent._path.suffix(f"/{prefix}-{uuid4().hex}"))

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._path, True)

    def remove_part(self, subpath: Location) -> None:
        """Recursively delete a path inside this directory. Raise ``ValueError`` for any path outside it."""
        if not subpath.uri.startswith(f"{self.uri}/"):
            raise ValueError(f"{subpath.uri} does not lie in {self.uri}")
        self._files.delete(subpath._path, True)

    def remove_on_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self.make_folder()
        self._files.deleteOnExit(self._path)

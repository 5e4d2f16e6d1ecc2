"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

_VERSION_PATTERN = re.compile(r"v(\d+)")


@dataclass(frozen=True)
class Location:
    """A file or directory path, which may not exist."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, for cases where Spark would resolve it differently."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def uri(self) -> str:
        """Return the ``absolute`` path as a percent-encoded URI, for tools other than Spark."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list[str]:
        """List entry names, sorted. A file lists its own name; a missing path lists nothing."""
        statuses = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        if not len(statuses):
            return []
        # Fetch all paths as one "{path,path}" string to avoid a slow JVM round trip per name.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        separator = f",{paths[0].getParent().toString().rstrip('/')}/"
        return sorted(f",{listing[1:-1]}".split(separator)[1:])

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they don't exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Move to ``target`` with a single rename. Raise ``FileExistsError`` if it exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not rename {self.path} to {target.path}.")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file, which must not exist yet."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def draft(self) -> Iterator[Location]:
        """Yield a hidden staging subdirectory to write to and then move into place.

        Spark readers ignore it during the write. Anything not moved is deleted on exit.
        """
        staging_dir = self.new_child("_draft")
        try:
            yield staging_dir
        finally:
            staging_dir.discard()

    def new_child(self, prefix: str) -> OwnedLocation:
        """Return a unique path under this directory."""
        return OwnedLocation(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)

    def scratch(self) -> Location:
        """Create a scratch subdirectory that is deleted when the Spark application exits."""
        scratch_dir = self.new_child("scratch")
        scratch_dir.make_folder()
        scratch_dir._file_system.deleteOnExit(scratch_dir._hadoop_path)
        return scratch_dir

    def version(self, number: int) -> Location:
        """Return the subdirectory for version ``number``."""
        return self / f"v{number:08d}"

    def current_version(self) -> Location:
        """Return the latest version's subdirectory, which won't exist if there are no versions."""
        return self.version(self.latest_version())

    @contextmanager
    def next_version(self) -> Iterator[Location]:
        """Yield a staging directory and commit it as the next version if the block succeeds."""
        with self.draft() as staging_dir:
            yield staging_dir
            staging_dir.move_to(self.version(self.latest_version() + 1))

    def latest_version(self) -> int:
        """Return the highest version number in this directory, or 0 if there are no versions."""
        matches = map(_VERSION_PATTERN.fullmatch, self.children())
        return max((int(match[1]) for match in matches if match), default=0)

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)

    @cached_property
    def _hadoop_path(self):
        return self._java_class("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedLocation(Location):
    """A path generated by this run, and therefore the only kind that it is allowed to delete."""

    def discard(self) -> None:
        """Recursively delete this path."""
        self._file_system.delete(self._hadoop_path, True)

"""Folder operations and versioned folders on any Hadoop-compatible file system.

A table is replaced by writing a new version and then adding a completion marker. Readers use the
latest complete version, so they never see partial writes and an interrupted job corrupts nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_COMPLETION_MARKER = "_COMPLETE"


class Folder:
    """A Hadoop path wrapper for file operations that DataFrame readers and writers don't offer."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_temporary = False

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        statuses = self._files.globStatus(self._hadoop_path.suffix(f"/{pattern}")) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def move_to(self, target: Folder) -> None:
        """Rename this folder to `target`, which must not exist."""
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_note(self, name: str, text: str = "", *, rewrite: bool = False) -> None:
        """Write a small text file in this folder. Fails if it exists, unless `rewrite` is set."""
        with closing(
            self._files.create(self._hadoop_path.suffix(f"/{name}"), rewrite)
        ) as file:
            file.write(text.encode())

    def read_note(self, name: str) -> str:
        with closing(self._files.open(self._hadoop_path.suffix(f"/{name}"))) as file:
            return bytes(file.readAllBytes()).decode()

    def has_note(self, name: str, text: str) -> bool:
        """Return whether a small file exists, is readable and contains exactly `text`."""
        try:
            return self.read_note(name) == text
        except (Py4JJavaError, UnicodeDecodeError):
            return False

    def full_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def create_temporary(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion on exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._hadoop_path)
        self._files.deleteOnExit(self._hadoop_path)
        self._is_temporary = True

    def remove_temporary(self) -> None:
        """Delete this temporary folder now. Only the instance that created it may do so."""
        if not self._is_temporary:
            raise PermissionError(f"{self.path} was not made by this run")
        self._files.delete(self._hadoop_path, True)
        self._files.cancelDeleteOnExit(self._hadoop_path)


class VersionedFolder:
    """A folder with one numbered subfolder per version. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def path(self, version: int) -> str:
        return f"{self._folder.path}/{version:08d}"

    def marked(self, marker: str) -> list[int]:
        """Return the versions that contain the given marker file, oldest first."""
        return self._numbers(f"*/{marker}")

    def mark(self, version: int, marker: str, text: str = "") -> None:
        self._folder.write_note(f"{version:08d}/{marker}", text)

    def marker_text(self, version: int, marker: str) -> str:
        return self._folder.read_note(f"{version:08d}/{marker}")

    def complete(self) -> list[int]:
        """Return the versions that have a completion marker, oldest first."""
        return self.marked(_COMPLETION_MARKER)

    def current(self) -> str | None:
        """Return the path of the latest complete version, or None if there is none."""
        versions = self.complete()
        return self.path(versions[-1]) if versions else None

    def current_note(self, marker: str) -> str | None:
        """Read a marker file from the latest complete version, or return None if no version is."""
        versions = self.complete()
        return self.marker_text(versions[-1], marker) if versions else None

    def find(self, versions: Sequence[int], pattern: str) -> list[str]:
        """Return the paths that match a glob pattern within the given versions."""
        names = ",".join(f"{version:08d}" for version in versions)
        matches = self._folder.matches(f"{{{names}}}/{pattern}") if versions else []
        return [f"{self._folder.path}/{match}" for match in matches]

    def paths_before(self, version: int) -> list[str]:
        """Return the paths of all versions older than `version`, including incomplete ones."""
        return [self.path(older) for older in self._numbers("*") if older < version]

    @contextmanager
    def next(self) -> Iterator[int]:
        """Yield the next version number, and mark that version complete if the block succeeds."""
        version = max(self._numbers("*"), default=0) + 1
        yield version
        self.mark(version, _COMPLETION_MARKER)

    def _numbers(self, pattern: str) -> list[int]:
        names = (match.split("/")[0] for match in self._folder.matches(pattern))
        return sorted(int(name) for name in names if name.isdecimal())

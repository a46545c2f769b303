"""Folder operations for any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A Hadoop path wrapper with the file system operations that the DataFrame API lacks."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        """The parent folder."""
        return Folder(self.spark, self.path.rstrip("/").rpartition("/")[0])

    def contains(self, path: str) -> bool:
        """Return whether the fully qualified ``path`` is a descendant of this folder."""
        return path.startswith(f"{self.qualified().path}/")

    def qualified(self) -> Folder:
        """Return this folder with a scheme and absolute path, as the catalog requires."""
        return Folder(
            self.spark, self._file_system.makeQualified(self._location).toString()
        )

    def has(self, name: str) -> bool:
        """Return whether a direct child with this name exists."""
        return self._file_system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder does not exist."""
        if not self._file_system.exists(self._location):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )

    def partitions(self, column: str) -> dict[str, Folder]:
        """Return the ``column=value`` subfolders, keyed by partition value."""
        prefix = f"{column}="
        return {
            name.removeprefix(prefix): self / name
            for name in self.names()
            if name.startswith(prefix)
        }

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self.files_and_size()[1]

    def files_and_size(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._file_system.getContentSummary(self._location)
        return summary.getFileCount(), summary.getLength()

    def create(self) -> Folder:
        """Create this folder and its parents if missing, and return it."""
        self._file_system.mkdirs(self._location)
        return self

    def remove(self) -> None:
        """Delete this folder recursively. The library only deletes folders that it created in the same run."""
        self._file_system.delete(self._location, True)

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a sibling folder for staging files before moving them here, and delete it on exit."""
        staging_folder = self.parent / f"_staged-{uuid.uuid4().hex}"
        try:
            yield staging_folder
        finally:
            staging_folder.remove()

    def move_to(self, target: Folder) -> None:
        """Rename this folder to ``target``, which must not exist."""
        target.parent.create()
        if self._file_system.exists(target._location) or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def mark(self, name: str) -> None:
        """Create an empty file in this folder. It appears atomically, so it can serve as a commit marker."""
        self.write_text(name, "")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to this folder, overwriting it if it exists."""
        with closing(self._file_system.create(self._child(name), True)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file from this folder."""
        with closing(self._file_system.open(self._child(name))) as stream:
            return stream.readAllBytes().decode()

    def _child(self, name: str) -> JavaObject:
        return self._location.suffix(f"/{name}")

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._location.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

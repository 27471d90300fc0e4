"""Access to directories and small metadata files through the same Hadoop filesystem Spark uses to read tables."""

from __future__ import annotations

import copy
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A fully qualified path. Use ``location / "name"`` for a child path and ``str(location)`` for Spark readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_hadoop(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child._path = f"{self._path.rstrip('/')}/{name}"
        return child

    def __str__(self) -> str:
        return self._path

    def __repr__(self) -> str:
        return f"Location({self._path!r})"

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._to_hadoop(self._path))

    def names(self) -> list[str]:
        """Return sorted child names, excluding dotfiles. Use ``list_files`` for data files, which can be numerous."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._to_hadoop(self._path))
        )
        return sorted(name for name in names if not name.startswith("."))

    def size_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this directory."""
        return self._fs.getContentSummary(self._to_hadoop(self._path)).getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._to_hadoop(self._path))

    def make_temporary_folder(self, prefix: str) -> OwnedLocation:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = OwnedLocation(self / f"{prefix}-{uuid.uuid4().hex}")
        temp_dir.make_folder()
        self._fs.deleteOnExit(self._to_hadoop(str(temp_dir)))
        return temp_dir

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. Raises ``FileExistsError`` if ``target`` already exists."""
        if not target.exists() and self._fs.rename(
            self._to_hadoop(self._path), self._to_hadoop(str(target))
        ):
            return
        raise (
            FileExistsError(str(target))
            if target.exists()
            else OSError(f"Could not move {self} to {target}")
        )

    def read_text(self) -> str:
        """Read this file as UTF-8 text."""
        with closing(self._fs.open(self._to_hadoop(self._path))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def create_file(self, name: str, text: str) -> None:
        """Atomically create a file in this directory.

        Raises ``FileExistsError`` if the file already exists.
        """
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        with closing(self._fs.create(self._to_hadoop(str(temp_file)), False)) as stream:
            stream.write(text.encode("utf-8"))
        try:
            temp_file.move_to(self / name)
        except FileExistsError:
            self._fs.delete(self._to_hadoop(str(temp_file)), False)
            raise


class OwnedLocation(Location):
    """A path that did not exist when this run claimed it, so its contents are safe to delete.

    When used as a context manager, the path is deleted on exit.
    """

    def __init__(self, location: Location):
        if location.exists():
            raise FileExistsError(str(location))
        vars(self).update(vars(location))

    def __enter__(self) -> OwnedLocation:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        """Recursively delete this path."""
        self._fs.delete(self._to_hadoop(self._path), True)

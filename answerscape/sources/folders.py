"""File system helpers for any Hadoop-compatible storage that Spark is configured to use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def has(self, pattern: str) -> bool:
        """Return whether any entry name matches the glob ``pattern``."""
        return bool(self._files.globStatus(self._location.suffix(f"/{pattern}")))

    def holds(self, other: Folder) -> bool:
        """Return whether ``other`` is this folder or one of its descendants."""
        return f"{other.path}/".startswith(f"{self.path.rstrip('/')}/")

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._files.mkdirs(self._location)

    def touch(self, name: str) -> None:
        """Create an empty file in the folder. Fails if it exists."""
        self._files.create((self / name)._location, False).close()

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, whose parent must exist."""
        if not self._files.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def move_into(self, target: Folder) -> None:
        """Move the folder into ``target``, keeping its name."""
        self.move_to(target / self._location.getName())


class ScratchFolder(Folder):
    """A temporary folder, deleted when its ``with`` block ends or else on application exit.

    Only scratch folders support deletion, which protects pre-existing data.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._location)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *error) -> None:
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)

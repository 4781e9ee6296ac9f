"""Path utilities for any file system accessible from the Spark session."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession

from linkloom.validation import require_path


class HadoopPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path.getFileSystem(hadoop_conf)

    def __str__(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        statuses = self._system.globStatus(self._path) or []
        return sorted(status.getPath().toString() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file; fail if it exists."""
        self._system.create(self._path, False).close()

    def move_to(self, target: HadoopPath) -> None:
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


class OwnedFolder(HadoopPath):
    """A directory created and owned by this object. The library only deletes directories created this way."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{path} already exists")
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)


def require_paths_exist(spark: SparkSession, **paths: str) -> None:
    """Raise an error unless each path or glob pattern matches at least one file or directory."""
    for name, path in paths.items():
        require_path(name, path)
        if not HadoopPath(spark, path).matches():
            raise FileNotFoundError(f"{name} {path} does not exist")


def require_new_paths(spark: SparkSession, **paths: str) -> None:
    """Raise an error if any path already exists or two paths refer to the same location."""
    name_by_path: dict[str, str] = {}
    for name, path in paths.items():
        require_path(name, path)
        hadoop_path = HadoopPath(spark, path)
        if hadoop_path.exists():
            raise FileExistsError(f"{name} {path} already exists")
        if name_by_path.setdefault(str(hadoop_path), name) != name:
            raise ValueError(
                f"{name} and {name_by_path[str(hadoop_path)]} are the same folder"
            )

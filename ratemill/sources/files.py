"""File system utilities that work with any URI scheme."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_parquet_folders(
    spark: SparkSession, paths: list[str], schema: StructType | str
) -> DataFrame:
    """Read the Parquet directories in `paths`, or return an empty DataFrame if there are none."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def task_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path for use on executors."""
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


class SharedPath:
    """A Hadoop file or directory path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def qualified(self) -> str:
        """Return the absolute URI, including scheme and authority."""
        return self._system.makeQualified(self._path).toString()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or authority."""
        return self._system.makeQualified(self._path).toUri().getPath()

    def committed_folders(self) -> list[str]:
        """Return the sorted paths of immediate subdirectories that have a `_SUCCESS` marker."""
        markers = self._system.globStatus((self / "*/_SUCCESS")._path) or []
        return sorted(marker.getPath().getParent().toString() for marker in markers)

    def entries(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        statuses = self._system.globStatus((self / "*")._path) or []
        return sorted(status.getPath().getName() for status in statuses)

    def count_matches(self, pattern: str) -> int:
        """Count the entries in this directory that match a glob pattern."""
        return len(self._system.globStatus((self / pattern)._path) or [])

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    @contextmanager
    def created_for_now(self) -> Iterator["SharedPath"]:
        """Create this directory, which must not exist, and delete it if the block succeeds."""
        if self.exists():
            raise FileExistsError(self.location)
        self.make_folder()
        yield self
        self.remove()

    def remove(self) -> None:
        """Delete this directory recursively. Use only on paths the caller created in this run."""
        self._system.delete(self._path, True)

    def rename(self, target: "SharedPath") -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.location} to {target.location}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

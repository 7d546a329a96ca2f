"""Directory listing and marker file helpers for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, including the scheme and host that Spark would use."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path for `path`, or None if it does not resolve to a `file:` URI."""
    fs, hadoop_path = _resolve(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def folders_with_data(spark: SparkSession, parent: str, prefix: str) -> list[str]:
    """Return the sorted names of directories in `parent` that start with `prefix` and have entries visible to Spark."""
    fs, hadoop_path = _resolve(spark, parent)
    names = (name for name in list_names(spark, parent) if name.startswith(prefix))
    return [
        name for name in names if fs.globStatus(hadoop_path.suffix(f"/{name}/[^_.]*"))
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories, unless the file already exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must be on the same file system and must not exist."""
    fs, source_path = _resolve(spark, source)
    if exists(spark, target) or not fs.rename(source_path, _resolve(spark, target)[1]):
        raise OSError(f"{source} could not be moved to {target}.")


class ManagedFolder:
    """A uniquely named directory. These are the only directories that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = f"{prefix}{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._spark = spark

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def own_folder(spark: SparkSession, parent: str, prefix: str = "") -> Iterator[str]:
    """Create a uniquely named directory in `parent`, yield its name, and delete it on success.

    On failure the directory is left in place so that the next run can detect the interrupted operation.
    """
    folder = ManagedFolder(spark, parent, prefix)
    fs, hadoop_path = _resolve(spark, folder.path)
    fs.mkdirs(hadoop_path)
    yield folder.name
    folder.remove()

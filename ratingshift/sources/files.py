"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def iter_data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the data files at or below a path, skipping the hidden and metadata files that Spark ignores."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    root = qualify_path(spark, path)
    file_iterator = fs.listFiles(hadoop_path, True)
    while file_iterator.hasNext():
        file_path = file_iterator.next().getPath().toString()
        if not any(
            part.startswith(("_", "."))
            for part in file_path.removeprefix(root).split("/")
        ):
            yield file_path


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or directory tree, or 0 if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme of the file system that Spark resolves it to."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

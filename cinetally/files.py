"""Path and file utilities backed by the same Hadoop FileSystem API that Spark uses."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Writer option that enables the _SUCCESS marker on clusters that disable it by default.
SUCCESS_MARKER_CONF = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def join(folder: str, *parts: str) -> str:
    """Append path components to a local path or URI."""
    return "/".join([folder.rstrip("/"), *parts])


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and the fully qualified Path for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the _SUCCESS marker of a committed Spark write."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file or folder in bytes."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a marker file."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a text file written by `write_note`, or return None if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def require_paths_exist(spark: SparkSession, *paths: str) -> None:
    """Raise FileNotFoundError listing all missing paths, if there are any."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"missing input: {', '.join(missing)}")


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths resolve to the same canonical path."""
    return _canonical_path(spark, path) == _canonical_path(spark, other_path)


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ValueError if writing to `target` would overwrite or modify `source`."""
    source_prefix, target_prefix = (
        _canonical_path(spark, path) + "/" for path in (source, target)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"output {target} would overwrite input {source}")


def _canonical_path(spark: SparkSession, path: str) -> str:
    uri = resolve_path(spark, path)[1].toUri()
    if uri.getScheme() == "file":
        return spark._jvm.java.io.File(uri.getPath()).getCanonicalPath()
    return uri.toString().rstrip("/")

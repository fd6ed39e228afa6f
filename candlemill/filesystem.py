"""Directory operations on Hadoop-compatible file systems, and sanitization of paths derived from data."""

import hashlib
import posixpath
import re
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

# Maximum file name length on common file systems.
_MAX_NAME_BYTES = 255

# Characters reserved by some file systems or by Spark globs, and leading characters that hide a file from Spark.
_UNSAFE = re.compile(r'[\x00-\x1f\\:*?"<>|\[\]{}]|^[._]')

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _get_hadoop_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def get_arrow_fs_and_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and path, for tasks that open files directly."""
    scheme, _, location = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@=')}"
    )


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in hadoop_fs.listStatus(hadoop_path)
    )


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. This is atomic even on object stores."""
    hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    hadoop_fs.create(hadoop_path, False).close()


def move_directory(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory. The target path must not already exist."""
    hadoop_fs, source_path = _get_hadoop_fs_and_path(spark, source)
    _, target_path = _get_hadoop_fs_and_path(spark, target)
    hadoop_fs.mkdirs(target_path.getParent())
    if hadoop_fs.exists(target_path) or not hadoop_fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def sanitize_relative_path(path: str) -> str:
    """Sanitize a path from settings or data so that it cannot escape the directory it is joined to.

    Safe names are unchanged. Unsafe names, such as ``..``, are rewritten with a hash suffix to avoid collisions.
    """
    return (
        "/".join(
            _sanitize_name(name) for name in path.split("/") if name not in ("", ".")
        )
        or "."
    )


def sanitize_ascii_path(path: str) -> str:
    """Return a sanitized ASCII relative path. A JVM in the C locale cannot open non-ASCII local paths."""
    return sanitize_relative_path(
        re.sub(r"[^\x00-\x7f]+", lambda match: quote(match[0]), path)
    )


def _sanitize_name(name: str) -> str:
    if not _UNSAFE.search(name) and len(name.encode()) <= _MAX_NAME_BYTES:
        return name
    stem, extension = posixpath.splitext(_UNSAFE.sub("-", name))
    return (
        f"{stem[:32]}~{hashlib.sha256(name.encode()).hexdigest()[:16]}{extension[:8]}"
    )

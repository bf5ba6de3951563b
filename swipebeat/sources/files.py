"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local)."""

import json
import posixpath
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, class_name)


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a normalized, fully qualified URI."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted names in ``folder`` starting with ``prefix``, or ``[]`` if it is missing."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return sorted(re.findall(rf"/({re.escape(prefix)}[^/,]*)[,}}]", listing))


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under ``folder``."""
    fs, hadoop_path = _locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a small JSON document."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json_atomically(
    spark: SparkSession, path: str, document: dict[str, Any]
) -> None:
    """Atomically create a small JSON file."""
    create_file_atomically(spark, path, json.dumps(document).encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing a temporary file and renaming it."""
    fs, hadoop_path = _locate(spark, path)
    _, temp_path = _locate(
        spark, posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.tmp")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"could not create {path}; is another writer running?")


def rename(spark: SparkSession, path: str, new_path: str) -> bool:
    """Rename a file and return whether it existed and was renamed."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path) and fs.rename(
        hadoop_path, _locate(spark, new_path)[1]
    )


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted when the application exits."""
    path = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path

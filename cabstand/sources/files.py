"""Helpers for listings, Parquet footers and small text files on any file system Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

_PATH_LIST_DELIMITER = "\0"
_MAX_SINGLE_LOOKUPS = 256


def join(folder: str, *names: str) -> str:
    """Append the path components ``names`` to ``folder``."""
    return "/".join([folder.rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob characters in a literal path, since Spark readers treat every path as a glob."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_url(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an absolute, percent-encoded URL, as in ``_metadata.file_path``."""
    _, hadoop_path = resolve_hadoop_path(spark, qualify_path(spark, path))
    return hadoop_path.toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def find_existing_names(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> list[str]:
    """Return the ``names`` that exist in ``folder``, avoiding a full listing for short lists."""
    if len(names) > _MAX_SINGLE_LOOKUPS:
        existing_names = set(list_names(spark, folder))
        return [name for name in names if name in existing_names]
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not names or not fs.exists(hadoop_path):
        return []
    path_class = _get_java_class(spark, "org.apache.hadoop.fs.Path")
    path_exists = fs.exists
    return [name for name in names if path_exists(path_class(join(folder, name)))]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return sorted(
        path.rpartition("/")[2] for path in _java_array_to_strings(spark, paths)
    )


def list_scanned_urls(df: DataFrame) -> list[str]:
    """Return the percent-encoded URLs of the input files of ``df``."""
    return _java_array_to_strings(df.sparkSession, df._jdf.inputFiles())


def get_modification_times(spark: SparkSession, folder: str) -> dict[str, datetime]:
    """Map each entry directly under ``folder`` to its modification time; empty if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return {
        status.getPath().getName(): datetime.fromtimestamp(
            status.getModificationTime() / 1e3, UTC
        )
        for status in statuses
    }


def read_footer(spark: SparkSession, path: str) -> tuple[str, int]:
    """Return a Parquet file's schema, in Parquet notation, and its row count."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    input_file_class = _get_java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    reader_class = _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    reader = reader_class.open(input_file_class.fromPath(hadoop_path, fs.getConf()))
    try:
        return reader.getFileMetaData().getSchema().toString(), reader.getRecordCount()
    finally:
        reader.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def _java_array_to_strings(spark: SparkSession, array: JavaObject) -> list[str]:
    """Convert a Java array to strings, joining in the JVM to avoid per-element Py4J calls."""
    joined = (
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(array)
        .mkString(_PATH_LIST_DELIMITER)
    )
    return joined.split(_PATH_LIST_DELIMITER) if joined else []


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)

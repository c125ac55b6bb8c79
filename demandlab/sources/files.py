"""Small-file I/O and path utilities for any Hadoop file system configured in Spark."""

import json
import math
import re
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from demandlab.errors import MissingInputError, OutputConflictError


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``MissingInputError`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"nothing found at {path}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under ``path`` and their total size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def register_output_path(spark: SparkSession, path: str) -> None:
    """Write a hidden marker file next to ``path`` to flag it as safe to overwrite on reruns.

    Overwriting clears the folder, so an unregistered path that already contains files raises
    ``OutputConflictError``.
    """
    parent, separator, name = path.rstrip("/").rpartition("/")
    marker_path = f"{parent}{separator}.{name}.output"
    if exists(spark, marker_path):
        return
    if exists(spark, path) and get_file_count_and_size(spark, path)[0]:
        raise OutputConflictError(f"{path} holds files that are not an earlier output")
    write_text(spark, marker_path, "")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON document. JSON has no NaN or infinity, so they become null."""
    text = json.dumps(
        _replace_non_finite(content), ensure_ascii=False, indent=2, default=str
    )
    write_text(spark, path, f"{text}\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document, or return None if the file does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def current_utc_time() -> str:
    """Return the current UTC time as an ISO 8601 string with second precision."""
    return datetime.now(UTC).isoformat(timespec="seconds")


def _replace_non_finite(content: Any) -> Any:
    if isinstance(content, dict):
        return {key: _replace_non_finite(value) for key, value in content.items()}
    if isinstance(content, list | tuple):
        return [_replace_non_finite(value) for value in content]
    if isinstance(content, float) and not math.isfinite(content):
        return None
    return content

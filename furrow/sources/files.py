"""Hadoop FileSystem helpers for small metadata files on local disk, HDFS or object stores."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path segments onto a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that equivalent paths compare equal."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def list_files(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Recursively list non-hidden files with their sizes and modification times.

    Keys are relative to the parent of ``path``, so the listing stays valid if the parent moves.
    """
    fs, hadoop_path = _resolve(spark, path)
    listing = {}
    pending = [(hadoop_path.getName(), fs.getFileStatus(hadoop_path))]
    while pending:
        relative_path, status = pending.pop()
        if not status.isDirectory():
            listing[relative_path] = [status.getLen(), status.getModificationTime()]
            continue
        for child in fs.listStatus(status.getPath()):
            if not (child_name := child.getPath().getName()).startswith((".", "_")):
                pending.append((join(relative_path, child_name), child))
    return listing


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory tree."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def validate_overwrite_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it is safe to overwrite; raise if it holds anything but job output."""
    if unexpected := [
        name for name in list_names(spark, path) if not re.match(r"part-|\w+=", name)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is not a job's output"
        )
    return path


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON file in place, overwriting any existing file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2, default=str).encode())
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file atomically, so that it can serve as a commit marker."""
    temp_path = join(path.rpartition("/")[0], f".draft-{uuid.uuid4().hex}")
    write_json(spark, temp_path, content)
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was committed by another run")


def read_latest_version(spark: SparkSession, folder: str) -> tuple[int, Any]:
    """Return the latest published version's number and content, or ``(0, None)`` if none exists."""
    names = list_names(spark, folder)
    if not names:
        return 0, None
    return int(names[-1].removesuffix(".json")), read_json(
        spark, join(folder, names[-1])
    )


def publish_version(
    spark: SparkSession, folder: str, number: int, content: Any
) -> None:
    """Commit ``content`` as version ``number``; raise if another run has already committed it."""
    write_json_atomic(spark, join(folder, f"{number:012d}.json"), content)

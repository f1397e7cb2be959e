"""File listing and small-file I/O for any file system available to the Spark session."""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_owned_paths: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop file system and path. Local files get no checksum sidecar files."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        fs = fs.getRawFileSystem()
    return fs, hadoop_path


def get_timestamp() -> str:
    """Return the current UTC time in the ISO 8601 format used by manifests and reports."""
    return datetime.now(UTC).isoformat(timespec="seconds")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves the same way in every process."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modified_millis(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def get_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a cheap fingerprint of a file or folder: size, file count and modification time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    # Object stores report synthetic modification times for folders.
    has_mtime = fs.getUri().getScheme() in ("file", "hdfs") or not is_folder(
        spark, path
    )
    mtime = get_modified_millis(spark, path) if has_mtime else None
    return f"{summary.getLength()}-{summary.getFileCount()}-{mtime}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    matches = [
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    ]
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def _make_unique_folder(
    spark: SparkSession, parent: str, prefix: str
) -> tuple[str, Any, Any]:
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path, fs, hadoop_path


def create_application_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the Spark application exits."""
    path, fs, hadoop_path = _make_unique_folder(spark, parent, prefix)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder that is deleted when the context exits."""
    path, fs, hadoop_path = _make_unique_folder(spark, parent, prefix)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def register_owned_path(path: str) -> str:
    """Register an unused path this process will create, so ``delete_owned_paths`` can delete it."""
    _owned_paths.add(path)
    return path


def delete_owned_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Delete the given paths that were created by this process and return the rest."""
    paths = set(paths)
    paths_to_delete = _owned_paths & paths
    for path in paths_to_delete:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        _owned_paths.remove(path)
    return sorted(paths - paths_to_delete)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a path that does not exist yet."""
    fs, hadoop_path = _resolve_hadoop_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"Cannot move {source}: {target} is in the way")
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], hadoop_path):
        raise OSError(f"Could not move {source} to {target}")


def commit_file(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a fully written file to its final path, so readers never see a partial write."""
    _, source = _resolve_hadoop_path(spark, draft)
    fs, target = _resolve_hadoop_path(spark, path)
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context.getFileContext(fs.getUri(), fs.getConf()).rename(
        source, target, options
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    commit_file(spark, temp_path, path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_text(spark, path, json.dumps(document, ensure_ascii=False, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_parquet_file(df: DataFrame, folder: str, name: str) -> None:
    """Write a DataFrame as one Snappy-compressed Parquet file, using a single task."""
    spark = df.sparkSession
    with temporary_folder(spark, folder, "_draft") as temp_folder:
        df.coalesce(1).write.parquet(temp_folder, mode="append", compression="snappy")
        (part_file,) = find_paths(spark, temp_folder, "part-*")
        # On local disk the part file has a checksum sidecar, which would otherwise move with it.
        fs, checksum_path = _resolve_hadoop_path(
            spark, f"{temp_folder}/.{part_file}.crc"
        )
        fs.delete(checksum_path, False)
        commit_file(spark, f"{temp_folder}/{part_file}", f"{folder}/{name}")

"""Read a folder of downloads as a table of landed files."""

from __future__ import annotations

import io
import re
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, xxhash64

from erario.sources import files

_PATH_PATTERN = r"([^/]+)/([^/]+)\.(csv|zip|json)\z"
_PATH_COLUMNS = ("source_name", "module_name", "file_format")


def read_downloads(
    spark: SparkSession, folder: str, max_inline_bytes: int = 2**26
) -> DataFrame:
    """Return one row per file matching ``<folder>/<source>/<module>.<csv|zip|json>``.

    A CSV or ZIP file larger than ``max_inline_bytes`` has a ``path`` instead of ``content``, and
    the executors stream it from storage. File ids are hashed from the path and modification time,
    so they are stable across runs.
    """
    pattern = f"{files.escape_glob(folder)}/*/*.{{csv,zip,json}}"
    files_df = spark.read.format("binaryFile").load(pattern)
    metadata_columns = [
        xxhash64("path", "modificationTime").alias("file_id"),
        col("modificationTime").cast("timestamp_ntz").alias("downloaded_at"),
        *[
            regexp_extract("path", _PATH_PATTERN, i).alias(name)
            for i, name in enumerate(_PATH_COLUMNS, 1)
        ],
        col("length").alias("file_size"),
    ]
    # Spark pushes down filters on length to skip reading a file, but not filters on path.
    is_large = col("length") > max_inline_bytes
    json_df = spark.read.format("binaryFile").load(pattern, pathGlobFilter="*.json")
    inline_df = files_df.filter(~is_large).union(json_df.filter(is_large))
    path_only_df = files_df.filter(is_large & ~col("path").endswith(".json")).select(
        *metadata_columns, "path"
    )
    return inline_df.select(*metadata_columns, "content").unionByName(
        path_only_df, allowMissingColumns=True
    )


class StorageError(Exception):
    """A read from storage failed. This does not imply that the file itself is invalid."""


class _StoredFile(io.RawIOBase):
    def __init__(self, file: NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and path that can be used inside a task.

    Supports local, HDFS, S3, GCS and Azure paths.
    """
    base_uri, location = re.fullmatch(
        r"(\w+:(?://[^/]*)?)?(.*)", path, re.DOTALL
    ).groups("file:")
    return FileSystem.from_uri(base_uri.replace("s3a:", "s3:") + quote(location))


def open_download(path: str) -> BinaryIO:
    fs, arrow_path = resolve_arrow_path(path)
    return io.BufferedReader(_StoredFile(fs.open_input_file(arrow_path)), 2**22)

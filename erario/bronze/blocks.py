"""Split CSV files and CSV members of ZIP archives, of any size, into line-aligned blocks.

Spark cannot decompress ZIP data or hold more than 2 GB in a single value, so this step streams
bytes in Python. Each document is read twice: once to detect its charset and verify any archive
checksums, and once to emit blocks. As a result, a corrupt archive yields no partial data, nothing
is extracted to disk, and a task holds only a few blocks in memory. Decoding and parsing are left
to Spark.

A file is provided either inline as ``content`` or, if large, as a ``path`` with its ``file_size``.
"""

from __future__ import annotations

import codecs
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, expr

from erario.sources.downloads import open_download
from erario.sources.shipping import ship_library

BLOCK_BYTES = 2**18
SPLIT_BYTES = 2**27

_BATCH_BYTES = 2**23
_MAX_OFFSET = 2**62
_CORRUPT_ARCHIVE_ERRORS = (
    *(zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error),
    *(EOFError, OSError, RuntimeError, ValueError),
)
_FILE_METADATA_COLUMNS = (
    "file_id",
    "source_name",
    "module_name",
    "file_format",
    "downloaded_at",
)
_FIELDS = {
    "member_name": ("string", pa.string()),
    "only_member": ("boolean", pa.bool_()),
    "is_utf8": ("boolean", pa.bool_()),
    "file_size": ("bigint", pa.int64()),
    "header": ("binary", pa.binary()),
    "offset": ("bigint", pa.int64()),
    "block": ("binary", pa.binary()),
}


def _read_line_blocks(
    stream: BinaryIO, size: int, start: int = 0, end: int = _MAX_OFFSET
) -> Iterator[dict]:
    """Yield blocks of lines starting in ``[start, end)``. The header is its own block at offset 0."""
    stream.seek(0)
    header = stream.readline().removeprefix(codecs.BOM_UTF8)
    while header in (b"\n", b"\r\n"):
        header = stream.readline()
    if start == 0:
        yield {"header": header, "offset": 0, "block": header}
    elif start > stream.tell():
        stream.seek(start - 1)
        stream.readline()
    while (offset := stream.tell()) < end and (
        block := stream.read(min(size, end - offset))
    ):
        line_remainder = b"" if block.endswith(b"\n") else stream.readline()
        yield {"header": header, "offset": offset, "block": block + line_remainder}


def _is_utf8(blocks: Iterator[dict]) -> bool:
    """Return whether every block is valid UTF-8.

    Always consumes all blocks, because an archive member's checksum is only verified at EOF.
    """
    is_valid = True
    for block in blocks:
        try:
            block["block"].decode()
        except UnicodeDecodeError:
            is_valid = False
    return is_valid


def _detect_split_charset(stream: BinaryIO, file: dict, size: int) -> Iterator[dict]:
    yield {
        "is_utf8": _is_utf8(_read_line_blocks(stream, size, file["start"], file["end"]))
    }


def _iter_csv_blocks(stream: BinaryIO, file: dict, size: int) -> Iterator[dict]:
    metadata = {
        "member_name": "",
        "only_member": True,
        "is_utf8": (
            file["is_utf8"]
            if "is_utf8" in file
            else _is_utf8(_read_line_blocks(stream, size))
        ),
        "file_size": stream.seek(0, io.SEEK_END),
    }
    byte_range = (file["start"], file["end"]) if "start" in file else ()
    return (metadata | block for block in _read_line_blocks(stream, size, *byte_range))


def _iter_member_blocks(stream: BinaryIO, file: dict, size: int) -> Iterator[dict]:
    try:
        archive = zipfile.ZipFile(stream)
        verified = [
            (member, _is_utf8(_read_line_blocks(archive.open(member), size)))
            for member in archive.infolist()
        ]
    except _CORRUPT_ARCHIVE_ERRORS:
        yield {"member_name": "", "only_member": True, "offset": 0}
        return
    csv_members = {
        member.filename: (member, is_utf8)
        for member, is_utf8 in verified
        if member.filename.endswith(".csv")
    }
    for name, (member, is_utf8) in csv_members.items():
        metadata = {
            "member_name": name,
            "only_member": len(csv_members) == 1,
            "is_utf8": is_utf8,
            "file_size": member.file_size,
        }
        yield from (
            metadata | block for block in _read_line_blocks(archive.open(member), size)
        )


def _open(file: dict) -> BinaryIO:
    content = file.get("content")
    return open_download(file["path"]) if content is None else io.BytesIO(content)


def _batch_rows(rows: Iterator[dict]) -> Iterator[list[dict]]:
    batch, buffered_bytes = [], 0
    for row in rows:
        batch.append(row)
        buffered_bytes += len(row.get("header", b"")) + len(row.get("block", b""))
        if buffered_bytes >= _BATCH_BYTES:
            yield batch
            batch, buffered_bytes = [], 0
    if batch:
        yield batch


def _read_files(files: DataFrame, reader: Callable[..., Iterator[dict]]) -> DataFrame:
    """Apply ``reader`` to each file's bytes and attach the file metadata to the output rows."""
    reader = partial(reader, size=BLOCK_BYTES)
    arrow_schema = pa.schema(
        {name: arrow_type for name, (_, arrow_type) in _FIELDS.items()}
    )

    def iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for index in range(len(batch)):
            (file,) = batch.drop_columns("about").slice(index, 1).to_pylist()
            with _open(file) as stream:
                yield from ({"at": index, **row} for row in reader(stream, file))

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _batch_rows(iter_rows(batch)):
                metadata = batch["about"].take([row["at"] for row in rows])
                yield pa.RecordBatch.from_pylist(rows, arrow_schema).append_column(
                    "about", metadata
                )

    ship_library(files.sparkSession)
    packed = files.withColumn("about", F.struct(*_FILE_METADATA_COLUMNS)).drop(
        *_FILE_METADATA_COLUMNS
    )
    fields_ddl = ", ".join(
        f"{name} {spark_type}" for name, (spark_type, _) in _FIELDS.items()
    )
    schema = f"{fields_ddl}, {packed.select('about').schema.toNullable().toDDL()}"
    return packed.mapInArrow(read_batches, schema).select("about.*", *_FIELDS)


def _repartition_splits(splits: DataFrame) -> DataFrame:
    """Repartition to a fixed count so Spark does not coalesce these small but expensive rows."""
    num_partitions = 4 * splits.sparkSession.sparkContext.defaultParallelism
    return splits.repartition(num_partitions, "file_id", "start")


def read_csv_blocks(landed: DataFrame) -> DataFrame:
    """Read CSV files as blocks. Files given by path are read in parallel splits."""
    if "path" not in landed.columns:
        return _read_files(
            landed.select(*_FILE_METADATA_COLUMNS, "content"), _iter_csv_blocks
        )
    start_offsets = expr(f"explode(sequence(0L, file_size, {SPLIT_BYTES})) AS start")
    splits = landed.filter("path IS NOT NULL").select(
        *_FILE_METADATA_COLUMNS, "path", start_offsets
    )
    splits = splits.withColumn("end", col("start") + SPLIT_BYTES)
    split_charsets = _read_files(_repartition_splits(splits), _detect_split_charset)
    file_charsets = split_charsets.groupBy("file_id").agg(
        every("is_utf8").alias("is_utf8")
    )
    large_file_blocks = _read_files(
        _repartition_splits(splits.join(file_charsets, "file_id")), _iter_csv_blocks
    )
    return read_csv_blocks(landed.filter("path IS NULL").drop("path")).union(
        large_file_blocks
    )


def read_member_blocks(archives: DataFrame) -> DataFrame:
    """Read each CSV member as blocks. An archive with any corruption yields one null block."""
    source_columns = [name for name in ("content", "path") if name in archives.columns]
    return _read_files(
        archives.select(*_FILE_METADATA_COLUMNS, *source_columns), _iter_member_blocks
    )

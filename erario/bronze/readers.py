"""Parse landed files, one per input row, into lines of string cells.

All three formats share an output schema: the ``DOCUMENT_KEY``, a ``line_no``, the line's ``kind``
and its ``cells``. Line 0 holds the header, with the file metadata in ``document``. Line numbers
increase monotonically within a document but are not consecutive for CSV data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    size,
    struct,
    when,
)

from erario.bronze.blocks import read_csv_blocks, read_member_blocks
from erario.functions import delimited

LANDING_SCHEMA = (
    "file_id bigint, source_name string, module_name string, file_format string,"
    " downloaded_at timestamp_ntz, content binary"
)
MODULE_KEY = ("source_name", "module_name")
DOCUMENT_KEY = (*MODULE_KEY, "file_id", "member_name")
DICTIONARY_FIELDS = ("variable", "tipo_dato", "descripcion")
DICTIONARY_COLUMNS = ("resource_id", *DICTIONARY_FIELDS)

HEADER = "header"
ROW = "row"
MALFORMED = "malformed"
UNREADABLE = "unreadable"

_DOCUMENT_METADATA_COLUMNS = (
    "file_format",
    "entry_name",
    "downloaded_at",
    "charset",
    "file_size",
)
_RECORDS_PER_CHUNK = 2048
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _classify_lines(
    lines: DataFrame, is_well_formed: Column, cells: Column
) -> DataFrame:
    kind = (
        when(~col("readable"), UNREADABLE)
        .when(col("line_no") == 0, HEADER)
        .when(is_well_formed, ROW)
        .otherwise(MALFORMED)
    )
    metadata = when(col("line_no") == 0, struct(*_DOCUMENT_METADATA_COLUMNS)).alias(
        "document"
    )
    return lines.select(
        *DOCUMENT_KEY, "line_no", metadata, cells.alias("cells"), kind.alias("kind")
    )


def _parse_delimited_lines(blocks: DataFrame) -> DataFrame:
    """Decode blocks and split them into cells.

    Per-line parsing dominates the cost, so the blocks are repartitioned first. This distributes
    even a single large archive member across the cluster.
    """
    charset = when(col("is_utf8"), "utf-8").otherwise("cp1252")
    stem = regexp_extract("member_name", r"([^/]*)\.csv\z", 1)

    def decode_lines(column: str) -> Column:
        return delimited.split_lines(delimited.decode_bytes(col(column), charset))

    with_metadata = blocks.repartition("file_id", "member_name", "offset").withColumns(
        {
            "entry_name": concat_ws(
                "_", "module_name", when(~col("only_member"), stem)
            ),
            "charset": charset,
            "readable": isnotnull("block"),
            "header": get(decode_lines("header"), 0),
        }
    )
    with_delimiter = with_metadata.withColumn(
        "mark", delimited.detect_delimiter(col("header"))
    )
    with_width = with_delimiter.withColumn(
        "width", size(delimited.split_fields(col("header"), col("mark")))
    )
    lines = with_width.select(
        "*", posexplode_outer(decode_lines("block")).alias("position", "line")
    )
    lines = lines.withColumns(
        {
            "line_no": expr("offset + coalesce(position, 0)"),
            "line": delimited.translate_windows_1252(col("line"), col("charset")),
        }
    ).withColumn(
        "fields", coalesce(delimited.split_fields(col("line"), col("mark")), array())
    )
    fields = col("fields")
    cells = when(col("line_no") == 0, fields).otherwise(
        delimited.replace_null_tokens(fields)
    )
    return _classify_lines(lines, size(fields) == col("width"), cells)


def read_csv(landed: DataFrame) -> DataFrame:
    """Parse CSV files into lines. A line is malformed if its field count differs from the header."""
    return _parse_delimited_lines(read_csv_blocks(landed))


def read_zip(landed: DataFrame) -> DataFrame:
    """Parse the CSV members of ZIP archives into lines. Each member is a separate table."""
    return _parse_delimited_lines(read_member_blocks(landed))


def _with_text(landed: DataFrame) -> DataFrame:
    content = col("content")
    with_metadata = landed.withColumns(
        {
            "member_name": lit(""),
            "entry_name": col("module_name"),
            "charset": delimited.charset(content),
            "file_size": length(content).cast("bigint"),
        }
    )
    text = delimited.decode_bytes(delimited.strip_bom(content), col("charset"))
    return with_metadata.withColumn("text", text)


def read_json(landed: DataFrame) -> DataFrame:
    """Parse JSON data dictionaries into one line per record, with the ``DICTIONARY_COLUMNS``."""
    # The parser stops after the first value and returns partial results on error. Append a
    # sentinel field, which it only reaches if the file is a single complete JSON value.
    wrapped = concat(lit('{"values":['), "text", lit('],"complete":true}'))
    wrapper_schema = (
        "values array<struct<result string, records string>>, complete boolean"
    )
    payload = get("parsed.values", 0)
    records = coalesce(from_json(payload["records"], "array<string>"), array())
    documents = (
        _with_text(landed)
        .withColumn("parsed", from_json(wrapped, wrapper_schema, _STRICT_JSON))
        .withColumns(
            {
                "readable": expr(
                    "(parsed.complete AND size(parsed.values) = 1"
                    " AND charset = 'utf-8') IS TRUE"
                ),
                "resource_id": from_json(payload["result"], "resource_id string")[
                    "resource_id"
                ],
            }
        )
        .withColumn("lines", when(col("readable"), array_prepend(records, "{}")))
    )
    lines = documents.selectExpr("*", "posexplode_outer(lines) AS (position, line)")
    lines = lines.withColumn("line_no", expr("coalesce(position, 0L)"))
    lines = lines.repartition(
        "file_id", expr(f"line_no DIV {_RECORDS_PER_CHUNK}")
    ).withColumn(
        "record",
        from_json("line", ", ".join(f"{name} string" for name in DICTIONARY_FIELDS)),
    )
    values = array("resource_id", *[f"record.{name}" for name in DICTIONARY_FIELDS])
    cells = when(col("line_no") == 0, lit(list(DICTIONARY_COLUMNS))).otherwise(values)
    return _classify_lines(lines, lit(True), cells)


READERS = {"csv": read_csv, "zip": read_zip, "json": read_json}

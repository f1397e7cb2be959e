"""Decode and parse delimited text stored in a binary column.

Spark's CSV reader takes one charset, delimiter and schema per scan. All three vary between
downloaded files, so these expressions detect them per row.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    decode,
    is_valid_utf8,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    startswith,
    substr,
    transform,
    translate,
    when,
)

# Placeholders that publishers use for missing values.
NULL_TOKENS = ("", " ", "NA", "NULL", "null", "N/A")

# Windows-1252 differs from Latin-1, which Spark can decode, only in these 32 bytes.
_WINDOWS_BYTES = bytes(range(0x80, 0xA0))


def charset(content: Column) -> Column:
    """Return ``utf-8`` if the entire content is valid UTF-8, otherwise ``cp1252``."""
    return when(is_valid_utf8(content.cast("string")), "utf-8").otherwise("cp1252")


def strip_bom(content: Column) -> Column:
    has_bom = startswith(content, lit(codecs.BOM_UTF8))
    return when(has_bom, substr(content, lit(len(codecs.BOM_UTF8) + 1))).otherwise(
        content
    )


def decode_bytes(content: Column, charset_name: Column) -> Column:
    """Decode bytes. Windows-1252 is read as Latin-1; apply ``translate_windows_1252`` afterwards."""
    latin1_text = decode(content, "ISO-8859-1")
    return when(charset_name == "utf-8", content.cast("string")).otherwise(latin1_text)


def translate_windows_1252(text: Column, charset_name: Column) -> Column:
    """Finish decoding Windows-1252. This slower step can be deferred until after line splitting."""
    cp1252_chars = _WINDOWS_BYTES.decode("cp1252", errors="replace")
    translated = translate(text, _WINDOWS_BYTES.decode("latin-1"), cp1252_chars)
    return when(charset_name == "utf-8", text).otherwise(translated)


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF and drop empty lines."""
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def detect_delimiter(header: Column) -> Column:
    return when(header.contains(";"), ";").otherwise(",")


def _split_on_delimiter(line: Column, delimiter: str) -> Column:
    """Split a line into fields, using a plain split in the common case of no quotes."""
    quoted_pattern = r'"(?:[^"]++|"")*+"'
    field_pattern = rf"{delimiter}({quoted_pattern}(?={delimiter}|\z)|[^{delimiter}]*+)"

    def unquote(field: Column) -> Column:
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(
            field.startswith('"') & field.rlike(rf"\A{quoted_pattern}\z"), unquoted
        ).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(delimiter), line), lit(field_pattern), 1)
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, delimiter)
    )


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a line into fields and unquote them, preserving delimiters inside double quotes."""
    return when(delimiter == ";", _split_on_delimiter(line, ";")).otherwise(
        _split_on_delimiter(line, ",")
    )


def replace_null_tokens(fields: Column) -> Column:
    return transform(fields, lambda field: when(~field.isin(*NULL_TOKENS), field))

"""Parse the catalogue of place categories from the page text of the official annex."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    trim,
    try_element_at,
)

from erario.operators.numbering import with_running_total
from erario.operators.reshape import union_tables
from erario.sources.tables import create_literal_df

# Manual category overrides for places missing from the annex.
CATEGORY_OVERRIDES = {"160405": "G"}
# Prefix of the table heading that repeats between records.
TABLE_HEADING = " NRO UBIGEO"

# A record starts with its sequence number and ubigeo, and ends with a standalone category letter.
_RECORD_MARKER_PATTERN = r"(?:\A| )[0-9]{1,4} ([0-9]{6}) "
_CATEGORY_PATTERN = r"(?<![A-Z])([A-G])(?![A-Z])"
# A marker that follows a word cannot overlap an earlier marker, so it is always a record boundary.
_RECORD_BOUNDARY_PATTERN = r"(?<=[^0-9 ])(?= [0-9]{1,4} [0-9]{6} )"


def fix_replacement_chars(name: Column) -> Column:
    """Replace U+FFFD with N in place names.

    An upstream charset error turns N with tilde (U+00D1) into U+FFFD; N is the closest letter.
    """
    return replace(name, lit("\N{REPLACEMENT CHARACTER}"), lit("N"))


def _split_at_record_boundaries(pages: DataFrame) -> DataFrame:
    """Regroup page text so that no record spans two rows, without concatenating all pages.

    Each page is split at its first unambiguous record boundary. Text before the boundary is
    appended to the passage that started on an earlier page.
    """
    normalized_text = regexp_replace("page_text", r"\s+", " ")
    split_pages = pages.dropna(subset=["page_text"]).select(
        "page_no", split(normalized_text, _RECORD_BOUNDARY_PATTERN, 2).alias("parts")
    )
    with_boundary_count = with_running_total(
        split_pages, "starts", size("parts") - 1, ["page_no"]
    )
    parts = with_boundary_count.selectExpr(
        "page_no",
        "starts - size(parts) + 1 AS opened",
        "posexplode(parts) AS (half, part)",
    )
    sorted_parts = sort_array(collect_list(struct("page_no", "part")))["part"]
    return parts.groupBy((col("opened") + col("half")).alias("passage")).agg(
        regexp_replace(array_join(sorted_parts, " "), " +", " ").alias("text")
    )


def _parse_records(passages: DataFrame) -> DataFrame:
    bodies = split("text", _RECORD_MARKER_PATTERN)
    records = arrays_zip(
        regexp_extract_all("text", lit(_RECORD_MARKER_PATTERN), 1).alias("ubigeo"),
        F.slice(bodies, 2, size(bodies)).alias("body"),
    )
    category_matches = regexp_extract_all("record.body", lit(_CATEGORY_PATTERN), 1)
    parsed = passages.select(
        "passage", posexplode(records).alias("position", "record")
    ).select(
        "passage",
        "position",
        "record.ubigeo",
        try_element_at(category_matches, lit(-1)).alias("categoria"),
        trim(substring_index("record.body", TABLE_HEADING, 1)).alias("names"),
    )
    location = expr(
        "trim(IF(endswith(names, categoria), left(names, length(names) - 1), names))"
    )
    return parsed.dropna(subset=["categoria"]).withColumn(
        "location", fix_replacement_chars(location)
    )


def build_place_catalogue(annex_pages: DataFrame) -> DataFrame:
    """Return the category and location of each ubigeo, keeping the last record for duplicates."""
    overrides = create_literal_df(
        annex_pages.sparkSession,
        [
            {"ubigeo": ubigeo, "override": category}
            for ubigeo, category in CATEGORY_OVERRIDES.items()
        ],
        "ubigeo string, override string",
    )
    last_record = F.max(struct("passage", "position", "categoria", "location"))
    return (
        union_tables(
            [_parse_records(_split_at_record_boundaries(annex_pages)), overrides]
        )
        .groupBy("ubigeo")
        .agg(
            coalesce(F.max("override"), last_record["categoria"]).alias("categoria"),
            coalesce(last_record["location"], lit("")).alias("location"),
        )
    )

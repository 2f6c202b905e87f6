"""Validate the headers and data lines of archived campaign files before data preparation."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrove.campaign.records import faulty_fields, is_valid_contact
from tallygrove.operators.projection import with_projection_barrier
from tallygrove.schemas import CONTACT_FIELDS
from tallygrove.sources.delimited import is_blank, parse_lines, split_fields
from tallygrove.sources.lines import PLACE


def check_headers(lines: DataFrame) -> DataFrame:
    """Report header mismatches against the schema and the data line count for each file in a line archive.

    Columns are read by position, so swapped columns would otherwise go undetected. The comparison ignores
    ASCII case and treats dots as underscores. A file with no line 1 mismatches on every column.
    """
    is_header = F.col("line_no") == 1
    line_counts = lines.groupBy("file_name").agg(
        F.count_if(~is_header & ~is_blank(F.col("line_text"))).alias("data_lines")
    )
    headers = (
        lines.filter(is_header)
        .groupBy("file_name")
        .agg(F.min_by("line_text", "line_id").alias("header"))
    )
    normalized = F.translate("header", ascii_uppercase + ".", ascii_lowercase + "_")
    parsed_headers = split_fields(
        headers.select("file_name", normalized.alias("line_text")), CONTACT_FIELDS
    )

    def name_if_mismatched(name: str) -> Column:
        return F.when(~F.col(name).eqNullSafe(name), name)

    mismatches = F.array_compact(
        F.array(*map(name_if_mismatched, CONTACT_FIELDS.names))
    )
    return line_counts.join(parsed_headers, "file_name", "left").select(
        "file_name",
        F.size(mismatches).alias("mismatches"),
        F.get(mismatches, 0).alias("first_mismatch"),
        "data_lines",
    )


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the location and ``faulty_fields`` of every data line that data preparation would reject."""
    contacts = parse_lines(lines.filter(F.col("line_no") != 1), CONTACT_FIELDS, *PLACE)
    return (
        with_projection_barrier(contacts)
        .filter(~is_valid_contact())
        .select(*PLACE, faulty_fields())
    )

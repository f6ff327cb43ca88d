"""Validation and parsing of late-arriving CSV files, stored as one row per line.

Unlike the main feeds, these files are not assumed to be well formed. Malformed lines are
quarantined with their file name and line number, and the rest of the file is still processed.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    left,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    split,
    try_element_at,
    upper,
    when,
)

from tillhouse.functions.labels import flag
from tillhouse.functions.parsing import parse_column
from tillhouse.schemas import FEEDS, Feed

LINE_KEY = ("file_name", "line_no")
_BYTE_ORDER_MARK = "\ufeff"


class ParsedDelivery(NamedTuple):
    """A feed's delivered lines, excluding headers, each with its file name and line number.

    Attributes:
        records: Lines with the expected field count, parsed into the feed's raw schema.
        malformed: All other lines, with their field count and original text.
    """

    records: DataFrame
    malformed: DataFrame


def _field_count() -> Column:
    return expr("octet_length(line_text) - octet_length(replace(line_text, ',')) + 1")


def _strip_carriage_return() -> Column:
    text = col("line_text")
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def parse_delivery(lines: DataFrame, feed: Feed) -> ParsedDelivery:
    """Split a feed's lines on commas and map the fields to its columns by position.

    The first line of each file is always skipped. Quotes are treated as literal characters,
    whitespace is preserved and empty fields become null. ``lines`` may be a streaming DataFrame.
    """
    data_lines = lines.filter((col("feed") == feed.name) & (col("line_no") != 1))
    field_exprs = [
        f"nullif(parts[{i}], '') AS {column}" for i, column in enumerate(feed.columns)
    ]
    is_well_formed = _field_count() == len(feed.columns)
    records = (
        data_lines.filter(is_well_formed)
        .withColumn("parts", split(_strip_carriage_return(), ","))
        .selectExpr(*LINE_KEY, *field_exprs)
        .withColumns(
            {
                name: parse_column(name, feed.types[name])
                for name in feed.typed_on_arrival
            }
        )
    )
    malformed = data_lines.filter(~is_well_formed).select(
        *LINE_KEY, _field_count().alias("field_count"), "line_text"
    )
    return ParsedDelivery(records, malformed)


def validate_feed_files(lines: DataFrame) -> DataFrame:
    """Return one row per delivered file, summarizing its header, line endings and malformed lines.

    Any line after the first is malformed if its field count does not match the feed's schema.
    Files from an unknown feed are reported as having no header and only malformed data lines.
    """

    def lookup_by_feed(values: list) -> Column:
        return try_element_at(
            map_from_arrays(lit(list(FEEDS)), lit(values)), col("feed")
        )

    expected_header = lookup_by_feed(
        [",".join(feed.columns).upper() for feed in FEEDS.values()]
    )
    expected_field_count = lookup_by_feed(
        [len(feed.columns) for feed in FEEDS.values()]
    )

    text = col("line_text")
    is_first = col("line_no") == 1
    stripped_text = regexp_replace(_strip_carriage_return(), f"^{_BYTE_ORDER_MARK}", "")
    line_checks = lines.select(
        "feed",
        "file_name",
        text.endswith("\r").alias("is_crlf"),
        flag(is_first & text.startswith(_BYTE_ORDER_MARK)).alias("has_bom"),
        flag(is_first & (upper(stripped_text) == expected_header)).alias("has_header"),
        when(
            ~is_first & ~_field_count().eqNullSafe(expected_field_count), col("line_no")
        ).alias("bad_line"),
    )
    return line_checks.groupBy("feed", "file_name").agg(
        count("*").alias("line_count"),
        count_if("is_crlf").alias("crlf_lines"),
        F.max("has_bom").alias("has_bom"),
        F.max("has_header").alias("has_header"),
        count("bad_line").alias("bad_lines"),
        F.min("bad_line").alias("first_bad_line"),
    )

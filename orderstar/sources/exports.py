"""Readers for order exports, either strictly validated CSV or a typed file format.

Spark's CSV reader repairs stray quotes, drops whitespace-only lines and parses numbers leniently.
An import has to account for every line, so CSV is read as text and validated against the declared
layout instead. An invalid line never affects other lines.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.operators.joins import Lookup, join_lookups
from orderstar.schema import ORDER_COLUMNS
from orderstar.sources.scratch import materialize

GOOD = "good"
EMPTY = "empty"
MALFORMED = "malformed"
MISTYPED = "mistyped"
BAD_HEADER = "bad_header"


class ExportField(NamedTuple):
    """An export field's header, target column, data type and optional validation regex."""

    header: str
    column: str
    kind: str = "string"
    pattern: str | None = None


_AMOUNT_PATTERN = r"-?[0-9]{1,12}(\.[0-9]{1,6})?"

# The fields of an export line, in order.
EXPORT_LAYOUT = (
    ExportField("State", "state"),
    ExportField("City", "city"),
    ExportField(
        "Order Date", "order_date", "date", r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    ),
    ExportField("Restaurant Name", "restaurant_name"),
    ExportField("Location", "location"),
    ExportField("Category", "category"),
    ExportField("Dish Name", "dish_name"),
    ExportField("Price (INR)", "price_inr", "decimal(18,6)", _AMOUNT_PATTERN),
    ExportField("Rating", "rating", "decimal(18,6)", _AMOUNT_PATTERN),
    ExportField("Rating Count", "rating_count", "bigint", r"-?[0-9]{1,18}"),
)
# Layout for zero-padded exports: allows any number of integer digits if the value fits its type.
PADDED_LAYOUT = (
    *EXPORT_LAYOUT[:7],
    *(
        field._replace(pattern=r"-?[0-9]+(\.[0-9]{1,6})?")
        for field in EXPORT_LAYOUT[7:9]
    ),
    EXPORT_LAYOUT[9]._replace(pattern="-?[0-9]+"),
)

# Matches a field and its trailing comma: fully quoted with inner quotes doubled, or without quotes.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"]*+),'
_NULL_MARKERS = ("", r"\N")


def read_orders(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    layout: Sequence[ExportField] = EXPORT_LAYOUT,
    by_header: bool = True,
) -> DataFrame:
    """Read flat orders from the files at `path`.

    For CSV, only valid lines are returned and a header mismatch raises `ValueError`; use
    `read_exports` to get every line. Typed formats such as Parquet or ORC are read by column name
    and may use either the layout's headers or its column names.
    """
    if file_format == "csv":
        parsed_df = read_exports(spark, path, layout, by_header)
        if bad_header_row := parsed_df.filter(F.col("verdict") == BAD_HEADER).first():
            raise ValueError(
                f"the header of {bad_header_row.file_name} does not name the layout's fields"
            )
        return get_valid_orders(parsed_df)
    header_to_column = {field.header: field.column for field in layout}
    source_df = (
        spark.read.format(file_format).load(path).withColumnsRenamed(header_to_column)
    )
    return source_df.select(*(F.col(field.column).cast(field.kind) for field in layout))


def read_exports(
    spark: SparkSession,
    path: str,
    layout: Sequence[ExportField] = EXPORT_LAYOUT,
    by_header: bool = True,
) -> DataFrame:
    """Parse every line of the CSV files under `path`, adding its `file_name` and `line_no`.

    Columns are resolved from each file's header. If `by_header` is false, they are read by
    position in `layout` order, regardless of the header.
    """
    if by_header:
        return materialize(parse_by_header(read_lines(spark, path), layout))
    return _add_line_numbers(parse_lines(_read_lines_with_blocks(spark, path), layout))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under `path` as (`file_name`, `line`, `line_no`) rows."""
    return _add_line_numbers(_read_lines_with_blocks(spark, path))


def parse_by_header(
    lines_df: DataFrame, layout: Sequence[ExportField] = EXPORT_LAYOUT
) -> DataFrame:
    """Run `parse_lines` using the field order in each file's header, added as `positions`.

    Line 1 must contain exactly the headers of `layout`, ignoring order, case and surrounding
    spaces. Otherwise `positions` is null and the file's non-empty lines are marked `BAD_HEADER`.
    """
    line, fields = F.col("line"), F.col("fields")
    header_names = F.transform(
        fields, lambda field: F.lower(F.trim(_decode_field(field)))
    )
    positions = (
        F.array_position("names", field.header.lower()).cast("int") for field in layout
    )
    headers_df = (
        lines_df.filter("line_no = 1")
        .withColumn("fields", split_fields(line))
        .filter(has_expected_fields(line, fields, len(layout)))
        .withColumn("names", header_names)
        .select("file_name", F.array(*positions).alias("positions"))
        .filter(F.array_min("positions") > 0)
    )
    joined_df = join_lookups(
        lines_df, Lookup(materialize(headers_df), ["file_name"]), how="left"
    )
    return parse_lines(joined_df, layout, F.col("positions"))


def parse_lines(
    lines_df: DataFrame,
    layout: Sequence[ExportField] = EXPORT_LAYOUT,
    positions: Column | None = None,
) -> DataFrame:
    """Parse each `line` into a `verdict` and the ten order columns, nulling `line` if it is valid.

    A line is `MALFORMED` unless it has exactly the layout's fields, and `MISTYPED` if a date or
    number fails validation. An unquoted field that is empty or \\N is null; "" is an empty string.
    `positions` gives the 1-based position of each layout field and defaults to layout order.
    """
    line, fields = F.col("line"), F.col("fields")
    if positions is None:
        positions = F.sequence(F.lit(1), F.lit(len(layout)))
    text_columns = {
        f"{field.column}_text": _decode_field(F.get(fields, positions[index] - 1))
        for index, field in enumerate(layout)
    }
    typed_columns = {
        field.column: _cast_field(F.col(f"{field.column}_text"), field)
        for field in layout
    }
    cast_failures = (
        F.isnotnull(f"{field.column}_text") & F.isnull(field.column)
        for field in layout
        if field.pattern
    )
    parse_status = (
        F.when(line == "", EMPTY)
        .when(positions.isNull(), BAD_HEADER)
        .when(~has_expected_fields(line, fields, len(layout)), MALFORMED)
        .when(reduce(or_, cast_failures), MISTYPED)
        .otherwise(GOOD)
    )
    return (
        lines_df.withColumn("fields", split_fields(line))
        .withColumns(text_columns)
        .withColumns(typed_columns)
        .select(*lines_df.columns, parse_status.alias("verdict"), *ORDER_COLUMNS)
        .withColumn("line", F.when(F.col("verdict") != GOOD, line))
    )


def split_fields(line: Column) -> Column:
    """Split `line` into raw fields, stopping before the first malformed one."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN))


def has_expected_fields(line: Column, fields: Column, expected_count: int) -> Column:
    """Return whether `fields` has `expected_count` elements and covers the entire `line`."""
    return (F.size(fields) == expected_count) & (F.array_join(fields, ",") == line)


def get_valid_orders(parsed_df: DataFrame) -> DataFrame:
    """Return the orders from valid lines, including duplicates."""
    return parsed_df.filter(_is_data_line(GOOD)).select(*ORDER_COLUMNS)


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their file names and line numbers."""
    invalid_df = parsed_df.filter(
        _is_data_line(MALFORMED, MISTYPED) | (F.col("verdict") == BAD_HEADER)
    )
    return invalid_df.select("file_name", "line_no", "verdict", "line")


def get_line_statuses(parsed_df: DataFrame) -> DataFrame:
    """Label each data line from `parse_by_header` as "loaded", "bad_line" or "bad_header".

    Order columns are populated only for loaded lines. `state_position` is the position of the
    layout's first field in the file.
    """
    is_loaded = F.col("verdict") == GOOD
    status = (
        F.when(is_loaded, "loaded")
        .when(F.isnull("positions"), BAD_HEADER)
        .otherwise("bad_line")
    )
    return parsed_df.filter(
        _is_data_line(GOOD, MALFORMED, MISTYPED, BAD_HEADER)
    ).select(
        "file_name",
        "line_no",
        status.alias("status"),
        F.col("positions")[0].alias("state_position"),
        *(F.when(is_loaded, F.col(column)).alias(column) for column in ORDER_COLUMNS),
    )


def audit_files(
    parsed_df: DataFrame, layout: Sequence[ExportField] = EXPORT_LAYOUT
) -> DataFrame:
    """Return each file's data line counts by `verdict` and the date range of its valid lines.

    Line 1 is never imported, and `has_header` indicates whether it matches the layout. On a
    mismatch, a file read by header is rejected entirely; a file read by position either loses its
    first order or may have misaligned columns.
    """
    expected_header = ",".join(field.header for field in layout)
    is_header = (F.col("line_no") == 1) & (
        F.replace("line", F.lit('"')) == expected_header
    )
    if "positions" in parsed_df.columns:
        is_header = F.isnotnull("positions")
    valid_order_date = F.when(_is_data_line(GOOD), F.col("order_date"))
    return parsed_df.groupBy("file_name").agg(
        F.count_if(_is_data_line(MALFORMED, MISTYPED, GOOD, BAD_HEADER)).alias(
            "data_lines"
        ),
        F.count_if(_is_data_line(MALFORMED)).alias("malformed_lines"),
        F.count_if(_is_data_line(MISTYPED)).alias("mistyped_lines"),
        F.count_if(_is_data_line(GOOD)).alias("good_lines"),
        F.min(valid_order_date).alias("first_date"),
        F.max(valid_order_date).alias("last_date"),
        (F.count_if(is_header) > 0).alias("has_header"),
    )


def _read_lines_with_blocks(spark: SparkSession, path: str) -> DataFrame:
    lines_df = spark.read.schema("line string").text(path, recursiveFileLookup=True)
    return lines_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        "line",
    )


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add `line_no`: a line's position in its block plus the line counts of preceding blocks.

    This allows large files to be read in parallel and in a single pass.
    """
    lines_df = materialize(lines_df)
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offset = (last_line_no - F.col("last_position")).alias("shift")
    offset_lookup = Lookup(
        blocks_df.select("file_name", "block", offset), ["file_name", "block"], lines_df
    )
    numbered_df = join_lookups(lines_df, offset_lookup).withColumn(
        "line_no", F.expr("position + shift")
    )
    return numbered_df.drop("block", "position", "shift")


def _is_data_line(*parse_statuses: str) -> Column:
    """Return a predicate matching non-header lines whose `verdict` is in `parse_statuses`."""
    return (F.col("line_no") != 1) & F.col("verdict").isin(*parse_statuses)


def _decode_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(
        ~field.isin(*_NULL_MARKERS), field
    )


def _cast_field(text: Column, field: ExportField) -> Column:
    if field.pattern is None:
        return text
    return F.when(text.rlike(rf"\A{field.pattern}\z"), text.try_cast(field.kind))

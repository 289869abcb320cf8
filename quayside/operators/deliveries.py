"""Validation and parsing of downloaded yearly files with varying header layouts.

``deliveries`` has one row per download, and ``lines`` holds their ``raw_line`` values by ``delivery_id``.
Each header is parsed into field positions once, so all layouts are read in a single scan.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions.delimited import (
    decode_line,
    parse_header,
    split_fields,
    unquote,
    parse_integer,
)
from quayside.operators.joins import join_lookup
from quayside.operators.ranking import top_k
from quayside.session import materialize

HTTP_OK = 200
SAMPLE_LINES = 5

# Maps each line error type to its count column, in validation order.
LINE_ERROR_COLUMNS = {
    "fields": "ragged_lines",
    "year": "wrong_year_lines",
    "number": "bad_number_lines",
}


def downloaded() -> Column:
    return F.col("http_status").eqNullSafe(HTTP_OK)


def has_file() -> Column:
    return downloaded() & F.col("header").isNotNull()


def get_latest_downloads(deliveries: DataFrame) -> DataFrame:
    """Return each year's successful download with the highest id, regardless of arrival time."""
    return top_k(
        deliveries.filter(has_file()), ["file_year"], [F.desc("delivery_id")], 1
    ).drop("position")


def _header_is_complete() -> Column:
    required_cols = F.array(*(F.lit(name.upper()) for name in schemas.BRONZE.names))
    return F.coalesce(
        F.size(F.array_except(required_cols, parse_header(F.col("header")))) == 0,
        F.lit(False),
    )


def _parse_header_layouts(deliveries: DataFrame) -> DataFrame:
    column_names = parse_header(F.col("header"))
    return deliveries.select(
        "delivery_id",
        "file_year",
        F.when(_header_is_complete(), F.size(column_names)).alias("field_count"),
        *(
            (F.array_position(column_names, name.upper()) - 1)
            .cast("int")
            .alias(f"{name}_at")
            for name in schemas.BRONZE.names
        ),
    )


def _validate_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add each line's error type as ``fault``, plus the six Bronze columns where they can be parsed."""
    with_layout = join_lookup(
        lines,
        _parse_header_layouts(deliveries),
        "delivery_id",
        how="inner",
        check_unique=False,
    )
    decoded = with_layout.withColumn("line", decode_line(F.col("raw_line")))
    raw_fields = decoded.withColumn("fields", split_fields(F.col("line"))).withColumns(
        {
            f"{name}_text": F.nullif(unquote(F.get("fields", f"{name}_at")), F.lit(""))
            for name in schemas.BRONZE.names
        }
    )
    numeric_fields = [
        field for field in schemas.BRONZE if field.dataType != schemas.STRING
    ]
    typed = raw_fields.withColumns(
        {name: F.col(f"{name}_text") for name in schemas.BRONZE.names}
        | {
            field.name: parse_integer(F.col(f"{field.name}_text"), field.dataType)
            for field in numeric_fields
        }
    )
    parse_failures = (
        F.col(field.name).isNull() & F.col(f"{field.name}_text").isNotNull()
        for field in numeric_fields
    )
    return typed.withColumn(
        "fault",
        F.when(F.col("field_count").isNull(), "header")
        .when(F.size("fields") != F.col("field_count"), "fields")
        .when(~F.col("co_ano").eqNullSafe(F.col("file_year")), "year")
        .when(reduce(or_, parse_failures), "number"),
    )


def parse_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Parse each line of ``deliveries`` into the six Bronze columns, or report its first error in ``fault``.

    The error types are ``header`` (a required column is missing), ``fields`` (field count differs from
    the header's), ``year`` (differs from the file's year) and ``number`` (month or value is not an integer).
    """
    bronze_cols = (
        F.when(F.col("fault").isNull(), F.col(name)).alias(name)
        for name in schemas.BRONZE.names
    )
    # A single-row generator blocks predicate pushdown into the parsing expressions, which would
    # split each line again for every field that a downstream filter references.
    return _validate_lines(lines, deliveries).select(
        *lines.columns, F.inline(F.array(F.struct("fault", *bronze_cols)))
    )


def select_valid_records(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid parsed lines as typed records. Header lines fail the year check, so they are dropped too."""
    return parsed_lines.filter(F.col("fault").isNull()).select(*schemas.BRONZE.names)


def validate_deliveries(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each delivery's line errors and report its rejection reason, if any, in ``refusal``."""
    return validate_parsed_deliveries(deliveries, _validate_lines(lines, deliveries))


def validate_parsed_deliveries(
    deliveries: DataFrame, parsed_lines: DataFrame, lines_hold_header: bool = False
) -> DataFrame:
    """Run the ``validate_deliveries`` checks on lines that already have a ``fault`` column.

    If ``lines_hold_header`` is set, each delivery includes one header line, which is excluded from the counts.
    """
    counts = parsed_lines.groupBy("delivery_id").agg(
        F.count("*").alias("line_count"),
        *(
            F.count_if(F.col("fault") == error_type).alias(column)
            for error_type, column in LINE_ERROR_COLUMNS.items()
        ),
    )
    if lines_hold_header:
        counts = counts.withColumns(
            {
                column: F.col(column) - 1
                for column in ("line_count", LINE_ERROR_COLUMNS["year"])
            }
        )

    is_parseable = downloaded() & _header_is_complete()
    with_counts = deliveries.join(counts, "delivery_id", "left").fillna(
        0, ["line_count", *LINE_ERROR_COLUMNS.values()]
    )
    error_messages = (
        F.when(
            F.col(column) > 0,
            F.concat(F.lit(f"{column}: "), F.col(column).cast("string")),
        )
        for column in LINE_ERROR_COLUMNS.values()
    )
    return with_counts.select(
        "delivery_id",
        F.col("file_year").alias("year"),
        downloaded().alias("downloaded"),
        "line_count",
        *(
            F.when(is_parseable, F.col(column)).alias(column)
            for column in LINE_ERROR_COLUMNS.values()
        ),
        F.when(~downloaded(), "the download failed")
        .when(~is_parseable, "the header lacks a required column")
        .otherwise(F.nullif(F.concat_ws(", ", *error_messages), F.lit("")))
        .alias("refusal"),
    )


def assign_delivery_status(validation_results: DataFrame) -> DataFrame:
    """Add ``verdict``: failed, refused, current (a year's latest accepted delivery) or superseded."""
    latest_accepted_id = F.max(
        F.when(F.col("refusal").isNull(), F.col("delivery_id"))
    ).over(Window.partitionBy("year"))
    return validation_results.withColumn(
        "verdict",
        F.when(~F.col("downloaded"), "failed")
        .when(F.col("refusal").isNotNull(), "refused")
        .when(F.col("delivery_id") == latest_accepted_id, "current")
        .otherwise("superseded"),
    )


def diff_redeliveries(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Count unchanged, removed and added records between consecutive accepted deliveries of each year.

    Records are compared after parsing, so differences in quoting or column order are ignored.
    """
    accepted = validate_deliveries(deliveries, lines).filter(F.col("refusal").isNull())
    replaced_id = (
        F.lag("delivery_id")
        .over(Window.partitionBy("year").orderBy("delivery_id"))
        .alias("replaced_id")
    )
    delivery_pairs = materialize(
        accepted.select(
            F.col("delivery_id").alias("new_id"), "year", replaced_id
        ).dropna()
    )
    pair_lookup = delivery_pairs.select(
        "new_id", F.explode(F.array("new_id", "replaced_id")).alias("delivery_id")
    )

    records = parse_lines(
        lines, deliveries.join(pair_lookup, "delivery_id", "left_semi")
    )
    is_new = F.col("delivery_id") == F.col("new_id")
    record_counts = (
        join_lookup(
            records, pair_lookup, "delivery_id", how="inner", check_unique=False
        )
        .groupBy("new_id", *schemas.BRONZE.names)
        .agg(F.count_if(~is_new).alias("before"), F.count_if(is_new).alias("after"))
    )
    old_count = F.col("before")
    new_count = F.col("after")
    value_usd = F.greatest("vl_fob", F.lit(0))
    unchanged_count = F.least(old_count, new_count)
    changes = record_counts.groupBy("new_id").agg(
        F.sum(unchanged_count).alias("kept_records"),
        F.sum(old_count - unchanged_count).alias("removed_records"),
        F.sum(new_count - unchanged_count).alias("added_records"),
        F.sum(old_count * value_usd).alias("previous_usd"),
        F.sum(new_count * value_usd).alias("value_usd"),
    )
    return (
        delivery_pairs.join(changes, "new_id", "left")
        .fillna(0)
        .withColumnRenamed("new_id", "delivery_id")
    )


def sample_lines(
    deliveries: DataFrame, lines: DataFrame, num_lines: int = SAMPLE_LINES
) -> DataFrame:
    """Return each downloaded file's column names and first lines. Position 0 indicates a file with no lines."""
    column_names = parse_header(F.col("header"))
    first_lines = top_k(lines, ["delivery_id"], [F.asc("line_id")], num_lines)
    return (
        deliveries.filter(has_file())
        .join(first_lines, "delivery_id", "left")
        .select(
            "delivery_id",
            F.coalesce("position", F.lit(0)).alias("position"),
            F.col("file_year").alias("year"),
            F.array_join(column_names, ",").alias("column_names"),
            F.size(column_names).alias("column_count"),
            decode_line(F.col("raw_line")).alias("line_text"),
        )
    )

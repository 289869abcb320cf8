"""Strict parsing of yearly files with Spark's CSV reader: any malformed line fails the job.

An input may be a single file or a directory of part files. Columns are resolved from each file's header,
because Spark applies a schema by position and would silently swap reordered columns.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from quayside import schemas
from quayside.functions.delimited import ENCODING, QUOTE, SEPARATOR, parse_integer
from quayside.sources import files
from quayside.sources.bronze import LandedFile, file_name
from quayside.sources.tables import create_local_df

_RAW_STRING_SCHEMA = schemas.columns(
    **dict.fromkeys([*schemas.BRONZE.names, "path"], schemas.STRING)
)


def split_line(line: str, separator: str = SEPARATOR) -> list[str]:
    """Split a single line, such as a header, into fields."""
    return next(
        csv.reader([line.replace("\r", "")], delimiter=separator, quotechar=QUOTE), []
    )


def first_lines(spark: SparkSession, path: str, count: int) -> list[str]:
    """Return the first ``count`` lines of a file, including the header, without line endings."""
    lines = [line.decode(ENCODING) for line in files.first_lines(spark, path, count)]
    return (
        [line.removesuffix("\r") for line in lines]
        if lines[0].endswith("\r")
        else lines
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect the line separator from the header, so a stray carriage return in a field is treated as data."""
    return "\r\n" if files.first_lines(spark, path, 1)[0].endswith(b"\r") else "\n"


def scan_lines(spark: SparkSession, plain_files: Sequence[LandedFile]) -> DataFrame:
    """Return ``delivery_id`` and the undecoded ``raw_line`` for every line of the files, including headers."""
    raw_line = F.col("value").cast("binary").alias("raw_line")
    dfs = []
    for file in plain_files:
        lines_df = spark.read.text(
            file.path, lineSep=_detect_line_separator(spark, file.path)
        )
        dfs.append(
            lines_df.select(
                F.lit(file.delivery_id).cast("long").alias("delivery_id"), raw_line
            )
        )
    return union_years(*dfs)


def union_years(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, other_dfs, first_df)


def _scan_with_header(
    spark: SparkSession, header: Sequence[str], paths: list[str], **options: str
) -> DataFrame:
    positional_names = [f"field_{position}" for position in range(len(header))]
    schema = schemas.columns(**dict.fromkeys(positional_names, schemas.STRING))
    raw_df = spark.read.csv(
        paths, schema, quote=QUOTE, escape=QUOTE, mode="FAILFAST", **options
    )
    # Filter out the header by value, since only the first part file contains it. Comparing every
    # field also prevents column pruning, which would hide lines with the wrong field count.
    is_header = F.array(*positional_names).eqNullSafe(
        F.lit([name or None for name in header])
    )
    bronze_columns = (
        F.col(positional_names[header.index(name.upper())]).alias(name)
        for name in schemas.BRONZE.names
    )
    return raw_df.filter(~is_header).select(
        *bronze_columns, F.col("_metadata.file_path").alias("path")
    )


def _cast_strict(field: StructField) -> Column:
    raw_value = F.col(field.name)
    cast_error = F.raise_error(
        F.concat("path", F.lit(f": {field.name.upper()} is no integer: "), raw_value)
    )
    return F.when(
        raw_value.isNotNull(),
        F.coalesce(parse_integer(raw_value, field.dataType), cast_error),
    )


def scan_delimited(
    spark: SparkSession,
    paths: Iterable[str],
    separator: str = SEPARATOR,
    encoding: str = ENCODING,
) -> DataFrame:
    """Read files with headers into the six typed Bronze columns, plus each record's source ``path``.

    Other columns are dropped. Files with the same header and line separator share one scan.
    """
    paths_by_layout = defaultdict(list)
    for path in paths:
        header = split_line(
            files.first_lines(spark, path, 1)[0].decode(encoding), separator
        )
        if missing := [
            name.upper() for name in schemas.BRONZE.names if name.upper() not in header
        ]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
        paths_by_layout[tuple(header), _detect_line_separator(spark, path)].append(path)

    dfs = (
        _scan_with_header(
            spark,
            header,
            layout_paths,
            sep=separator,
            encoding=encoding,
            lineSep=line_separator,
        )
        for (header, line_separator), layout_paths in paths_by_layout.items()
    )
    numeric_casts = {
        field.name: _cast_strict(field)
        for field in schemas.BRONZE
        if field.dataType != schemas.STRING
    }
    return union_years(
        create_local_df(spark, [], _RAW_STRING_SCHEMA), *dfs
    ).withColumns(numeric_casts)


def scan_yearly_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read ``IMP_<year>.csv`` files. Fail on a record from a different year, as it would corrupt that year's data."""
    year_matches_file = F.col("path").contains(file_name(F.col("co_ano")))
    year_mismatch_error = F.raise_error(
        F.concat("path", F.lit(" holds a record of another year"))
    )
    records_df = scan_delimited(spark, paths)
    return records_df.withColumn(
        "co_ano",
        F.when(year_matches_file, F.col("co_ano")).otherwise(year_mismatch_error),
    ).drop("path")


def list_yearly_files(
    spark: SparkSession, directory: str, years: Sequence[int] | None = None
) -> dict[int, str]:
    """Map ``years`` (default: all) to their ``<directory>/IMP_<year>.csv`` paths. Raise if a year is missing."""
    if not files.exists(spark, directory):
        raise FileNotFoundError(f"{directory} doesn't exist")
    matches = (
        re.search(r"/IMP_([0-9]+)\.csv$", path)
        for path in files.glob(spark, f"{directory}/IMP_*.csv")
    )
    paths = {int(match[1]): match.string for match in matches if match}
    if missing := [f"IMP_{year}.csv" for year in years or () if year not in paths]:
        raise FileNotFoundError(f"{directory} lacks {', '.join(missing)}")
    return paths if years is None else {year: paths[year] for year in years}


def scan_bronze_years(
    spark: SparkSession, directory: str, years: Sequence[int]
) -> DataFrame:
    """Read ``<directory>/IMP_<year>.csv`` for the given years."""
    return scan_yearly_files(spark, list_yearly_files(spark, directory, years).values())

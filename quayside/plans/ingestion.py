"""Jobs that ingest the downloaded yearly files into Bronze and Silver and build the reports.

Each download is landed unchanged, validated as a whole, and loaded only if it is the latest valid
file for its year. The delivery log records each file's metadata and any rejection reason.
Each line is parsed once: validation and all later loads read the stored typed rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions.delimited import encode_line
from quayside.operators import deliveries as checks
from quayside.operators.gold import DEFAULT_PRODUCT, DEFAULT_STATE
from quayside.operators.nomenclature import parse_snapshot_products
from quayside.plans.common import read_products_for_lake, read_deliveries
from quayside.plans.dimension import upsert_dimension
from quayside.plans.layers import (
    build_silver,
    build_pending_gold,
    enqueue_gold_runs,
    run_gold,
)
from quayside.plans.reports import RaceChart, SeriesChart, read_chart
from quayside.sources import delimited
from quayside.sources.bronze import LandedFile, file_name
from quayside.sources.inputs import scan_nomenclature
from quayside.sources.lake import Lake
from quayside.sources.tables import PartitionedTable, Table, create_local_df
from quayside.sources.year_log import FILE, PLAIN_FILE, YearLogEntry

log = logging.getLogger(__name__)

# Callback that receives a mapping of year to delivery ID for the years just written to Silver.
OnLoaded = Callable[[Mapping[int, int]], None]


def validate_files(
    files: Sequence[LandedFile],
    lines_df: DataFrame,
    parsed_table: PartitionedTable,
    file_log: Table,
) -> None:
    """Parse new files into ``parsed_table``, validate them and record the results in ``file_log``.

    Each entry has the file's header, sample lines, line count and any rejection reason. The log is
    written last, so the files are still treated as new if the run fails before then.
    """
    spark = lines_df.sparkSession
    delivery_ids = [file.delivery_id for file in files]
    first_lines_by_id = {
        file.delivery_id: delimited.first_lines(
            spark, file.path, 1 + checks.SAMPLE_LINES
        )
        for file in files
    }
    delivery_rows = [
        (
            file.delivery_id,
            file.year,
            None,
            checks.HTTP_OK,
            first_lines_by_id[file.delivery_id][0],
        )
        for file in files
    ]
    deliveries_df = create_local_df(spark, delivery_rows, schemas.DELIVERIES)
    parsed_table.replace(delivery_ids, checks.parse_lines(lines_df, deliveries_df))

    log_entries = []
    for result in checks.validate_parsed_deliveries(
        deliveries_df, parsed_table.read(delivery_ids), lines_hold_header=True
    ).collect():
        header, *sample_lines = first_lines_by_id[result.delivery_id]
        log_entries.append(
            (
                *result[:2],
                delimited.split_line(header),
                sample_lines,
                result.line_count,
                result.refusal,
            )
        )
        if result.refusal:
            log.warning(
                "refused file %s for %s: %s",
                result.delivery_id,
                result.year,
                result.refusal,
            )
    file_log.append(create_local_df(spark, log_entries, schemas.DELIVERY_LOG))


def _get_latest_valid_deliveries(
    log_df: DataFrame, source: str
) -> dict[int, YearLogEntry]:
    latest_df = (
        log_df.filter(F.col("refusal").isNull())
        .groupBy("year")
        .agg(F.max("delivery_id"))
    )
    return {
        year: YearLogEntry(source, delivery_id)
        for year, delivery_id in latest_df.collect()
    }


def load_landed_files(
    lake: Lake,
    landed_files: Sequence[LandedFile],
    products: DataFrame,
    on_loaded: OnLoaded,
) -> None:
    """Validate newly landed files and bring each year in Silver up to date with its latest valid file, if any."""
    logged_ids_df = lake.delivery_log.read().select("delivery_id")
    processed_ids = (
        {row.delivery_id for row in logged_ids_df.collect()}
        if lake.delivery_log.exists()
        else set()
    )
    if new_files := [
        file for file in landed_files if file.delivery_id not in processed_ids
    ]:
        validate_files(
            new_files,
            lake.bronze.lines(new_files),
            lake.parsed_deliveries,
            lake.delivery_log,
        )
    with lake.year_log.replacing(
        _get_latest_valid_deliveries(lake.delivery_log.read(), FILE)
    ) as pending:
        if pending:
            build_silver(
                lake,
                checks.select_valid_records(
                    lake.parsed_deliveries.read(pending.values())
                ),
                products,
                pending,
            )
            on_loaded(pending)


def ingest(
    lake: Lake,
    deliveries_df: DataFrame,
    lines_df: DataFrame,
    products: DataFrame,
    on_loaded: OnLoaded,
) -> None:
    """Log downloads that returned no file, land new files in Bronze and load pending years into Silver."""
    lake.store("logs/failed_downloads", deliveries_df.filter(~checks.has_file()))
    lake.bronze.land(deliveries_df.filter(checks.has_file()), lines_df)
    load_landed_files(lake, lake.bronze.files(), products, on_loaded)


def bronze_landing(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Land each year's latest successful download in Bronze, unchanged, and report the status per year.

    Line and byte counts are reconciled against the source after landing, and any mismatch fails the job.
    A year with no successful download is reported as unavailable.
    """
    lake = Lake(spark, lake_dir)
    deliveries_df, lines_df = read_deliveries(spark, data_dir)
    latest_df = checks.get_latest_downloads(deliveries_df)
    lake.bronze.land(latest_df, lines_df)

    delivery_ids = {
        row.delivery_id for row in latest_df.select("delivery_id").collect()
    }
    source_sizes_df = (
        lines_df.filter(F.col("delivery_id").isin(delivery_ids))
        .groupBy("delivery_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(F.length("raw_line")).alias("line_bytes"),
        )
    )
    landed_sizes_df = lake.bronze.measure(
        [file for file in lake.bronze.files() if file.delivery_id in delivery_ids]
    )
    sizes_df = (
        latest_df.join(source_sizes_df, "delivery_id", "left")
        .fillna(0)
        .join(landed_sizes_df, "delivery_id", "left")
    )

    # A landed file also contains the header and one line terminator per line.
    expected_lines = F.col("line_count") + 1
    expected_bytes = (
        F.length(encode_line(F.col("header"))) + F.col("line_bytes") + expected_lines
    )
    status = (
        F.when(F.col("delivery_id").isNull(), "unavailable")
        .when(
            (F.col("file_lines") == expected_lines)
            & (F.col("file_bytes") == expected_bytes),
            "landed",
        )
        .otherwise(
            F.raise_error(
                F.format_string(
                    "delivery %d differs from its landed file", "delivery_id"
                )
            )
        )
    )
    years_df = (
        deliveries_df.select("file_year").distinct().join(sizes_df, "file_year", "left")
    )
    report_df = years_df.select(
        F.col("file_year").alias("year"),
        file_name(F.col("file_year")).alias("file_name"),
        status.alias("status"),
        "delivery_id",
        "line_count",
        "line_bytes",
    )
    return lake.store("reports/bronze_landing", report_df)


def yearly_ingestion(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Land the downloads, validate each file and load the latest valid file per year into Silver.

    An invalid file is rejected in full and leaves its year unchanged. Each loaded year is queued for
    ``gold_requested_runs``. Returns the Silver table.
    """
    lake = Lake(spark, lake_dir)
    deliveries_df, lines_df = read_deliveries(spark, data_dir)
    ingest(
        lake,
        deliveries_df,
        lines_df,
        read_products_for_lake(lake, data_dir),
        lambda loaded: enqueue_gold_runs(lake, loaded),
    )
    return lake.silver.read()


def files_to_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    code: str = DEFAULT_PRODUCT,
    landing_dir: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline end to end, from raw files to Silver, Gold, the state bar chart race and the product series.

    Returns the union of the three reports: ``gold`` and ``series`` in USD millions, ``race`` in USD billions.
    """
    lake = Lake(spark, lake_dir, landing_dir)
    deliveries_df, lines_df = read_deliveries(spark, data_dir)
    ingest(
        lake,
        deliveries_df,
        lines_df,
        read_products_for_lake(lake, data_dir),
        lambda loaded: enqueue_gold_runs(lake, loaded),
    )
    charts = RaceChart(), SeriesChart(state, code)
    build_pending_gold(lake, state, also=charts)
    race_df, series_df = (read_chart(lake, chart) for chart in charts)
    return (
        lake.gold(state)
        .read()
        .select(
            F.lit("gold").alias("report"),
            "year",
            "position",
            F.col("ncm_code").alias("item"),
            "total_usd",
        )
        .union(race_df.select(F.lit("race"), "year", "position", "state", "total_usd"))
        .union(
            series_df.select(
                F.lit("series"), "year", F.lit(1), F.lit(code), "total_usd_millions"
            )
        )
    )


def load_yearly_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str,
    years: Sequence[int] | None = None,
    nomenclature_path: str | None = None,
    state: str = DEFAULT_STATE,
    lake_dir: str | None = None,
) -> DataFrame:
    """Load the plain ``IMP_<year>.csv`` files in ``files_dir`` into Silver and Gold, and return the Gold table.

    Intended for files downloaded outside the pipeline. Loads all files, or only those for ``years``, which
    must all exist. An invalid file is rejected in full and leaves its year unchanged. ``logs/plain_files``
    records each file's columns, sample lines and rejection reason. If ``nomenclature_path`` is given, its
    JSON Lines records are upserted into the product dimension first. ``data_dir`` is only used for the
    nomenclature when the lake has no dimension.
    """
    lake = Lake(spark, lake_dir)
    paths_by_year = delimited.list_yearly_files(spark, files_dir, years)
    if nomenclature_path is not None:
        upsert_dimension(
            lake, parse_snapshot_products(scan_nomenclature(spark, nomenclature_path))
        )

    # Plain files have no delivery ID, so assign sequential IDs after the highest one in the log.
    file_log = lake.plain_file_log
    parsed_table = lake.parsed_plain_files
    first_id = (file_log.read().agg(F.max("delivery_id")).first()[0] or 0) + 1
    if files := [
        LandedFile(delivery_id, *year_and_path)
        for delivery_id, year_and_path in enumerate(paths_by_year.items(), first_id)
    ]:
        validate_files(
            files, delimited.scan_lines(spark, files), parsed_table, file_log
        )
    latest_valid = _get_latest_valid_deliveries(
        file_log.read().filter(F.col("delivery_id") >= first_id), PLAIN_FILE
    )
    with lake.year_log.replacing(latest_valid) as pending:
        build_silver(
            lake,
            checks.select_valid_records(parsed_table.read(pending.values())),
            read_products_for_lake(lake, data_dir),
            pending,
        )
        run_gold(lake, pending, state)
    return lake.gold(state).read().drop("value_usd")


def bronze_inspect(
    spark: SparkSession, data_dir: str, *, lines: int = checks.SAMPLE_LINES
) -> DataFrame:
    """Return each downloaded file's column names and first lines for manual checks of structure and encoding."""
    return checks.sample_lines(*read_deliveries(spark, data_dir), lines)


def delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery as failed, rejected, superseded or current, without loading it.

    The counts of lines with a wrong field count, wrong year or invalid number show what the publisher needs to fix.
    """
    status_df = checks.assign_delivery_status(
        checks.validate_deliveries(*read_deliveries(spark, data_dir))
    )
    return status_df.select(
        "delivery_id",
        "year",
        "verdict",
        "line_count",
        *checks.LINE_ERROR_COLUMNS.values(),
    )


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff successive valid files for each year, since a truncated download passes all line-level validation."""
    return checks.diff_redeliveries(*read_deliveries(spark, data_dir))


def bronze_scan_quarantine(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Parse all downloaded files into one typed table and quarantine invalid lines with their raw bytes.

    A permissive alternative to ``yearly_ingestion`` for when most of an invalid file is still usable. A single
    write populates the ``zone=records`` and ``zone=quarantine`` partitions, so each line goes to exactly one.
    """
    deliveries_df, lines_df = read_deliveries(spark, data_dir)
    is_invalid = F.col("fault").isNotNull()
    routed_df = checks.parse_lines(
        lines_df, deliveries_df.filter(checks.downloaded())
    ).withColumns(
        {
            "raw_line": F.when(is_invalid, F.col("raw_line")),
            "zone": F.when(is_invalid, "quarantine").otherwise("records"),
        }
    )
    table = Lake(spark, lake_dir).partitioned_table(
        "typed_lines", routed_df.schema, "zone"
    )
    table.replace(["records", "quarantine"], routed_df)
    return table.read().select("line_id", "delivery_id", "fault", *schemas.BRONZE.names)

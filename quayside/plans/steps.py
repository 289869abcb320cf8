"""Individual load and chart steps, exposed as standalone jobs.

Use these to debug a figure in a report: each shows one step's output for the full input, without
running downstream steps. They call the same operators as the full jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions import codes, documents, labels
from quayside.functions.money import BILLION, MILLION
from quayside.operators import charts, deliveries, gold, nomenclature, roster, silver
from quayside.operators.gold import (
    DEFAULT_PRODUCT,
    DEFAULT_STATE,
    PRODUCT_KEY,
    STATE_YEAR_KEY,
)
from quayside.plans.common import (
    LAST_COMPLETE_YEAR,
    read_products_for_lake,
    read_deliveries,
    read_edition,
    read_products,
    read_raw,
    read_records,
    read_rosters,
    read_totals,
)
from quayside.plans.layers import (
    load_first_publications,
    open_lake,
    resolve_requested_years,
    run_gold,
)
from quayside.session import materialize
from quayside.sources import delimited, inputs
from quayside.sources.bronze import Bronze, extract_delivery_id
from quayside.sources.inputs import read_input
from quayside.sources.lake import Lake


def _land_valid_deliveries(spark: SparkSession, data_dir: str) -> Bronze:
    """Land the downloads that pass validation in a new Bronze directory."""
    downloads_df, lines_df = read_deliveries(spark, data_dir)
    valid_rows = (
        deliveries.validate_deliveries(downloads_df, lines_df)
        .filter(F.col("refusal").isNull())
        .collect()
    )
    bronze = Lake(spark).bronze
    bronze.land(
        downloads_df.filter(
            F.col("delivery_id").isin([row.delivery_id for row in valid_rows])
        ),
        lines_df,
    )
    return bronze


def _compute_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.to_silver(read_raw(spark, data_dir), read_products(spark, data_dir))


def _compute_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.sum_dollars(read_records(spark, data_dir), *STATE_YEAR_KEY)


def scan_bronze_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each year's latest valid Bronze file as typed records, before any cleaning."""
    latest_files = _land_valid_deliveries(spark, data_dir).newest_files().values()
    return delimited.scan_yearly_files(spark, [file.path for file in latest_files])


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every valid file, including superseded ones, using its own header, and add each record's delivery ID."""
    records_df = delimited.scan_delimited(
        spark, [file.path for file in _land_valid_deliveries(spark, data_dir).files()]
    )
    return records_df.withColumn(
        "delivery_id", extract_delivery_id(F.col("path"))
    ).drop("path")


def union_years(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Read each Silver year partition separately and union the results, keeping duplicates."""
    silver_table = open_lake(spark, data_dir, lake_dir).silver
    return delimited.union_years(
        silver_table.read([]),
        *(silver_table.read([year]) for year in silver_table.years()),
    )


def inspect_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per downloaded file with its column names and first lines."""
    sorted_lines = F.array_sort(F.collect_list(F.struct("position", "line_text")))[
        "line_text"
    ]
    by_file = deliveries.sample_lines(*read_deliveries(spark, data_dir)).groupBy(
        "delivery_id", "column_names"
    )
    return by_file.agg(F.array_join(sorted_lines, "\n").alias("first_lines"))


def sample_rows(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the first ``count`` raw records sorted by all columns, since file order is not deterministic."""
    raw_df = read_raw(spark, data_dir)
    return raw_df.orderBy(*map(F.asc_nulls_last, raw_df.columns)).limit(count)


def write_year(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = LAST_COMPLETE_YEAR,
    lake_dir: str | None = None,
) -> DataFrame:
    """Overwrite one Silver year partition and return row counts and USD totals for all stored years."""
    lake = Lake(spark, lake_dir)
    run_gold(
        lake,
        load_first_publications(
            lake,
            read_raw(spark, data_dir),
            read_products_for_lake(lake, data_dir),
            [year],
        ),
    )
    return gold.sum_and_count(lake.silver.read(), "year")


def scan_year(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = LAST_COMPLETE_YEAR,
    lake_dir: str | None = None,
) -> DataFrame:
    """Read one Silver year partition without scanning the others."""
    return open_lake(spark, data_dir, lake_dir).silver.read([year])


def write_year_sorted(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = LAST_COMPLETE_YEAR,
    lake_dir: str | None = None,
) -> DataFrame:
    """Rebuild one Gold year partition from stored Silver, sorted by rank."""
    lake = open_lake(spark, data_dir, lake_dir)
    run_gold(lake, [year], DEFAULT_STATE)
    return lake.gold(DEFAULT_STATE).read([year])


def scan_all_years(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Scan the full Silver table and return row counts and USD totals per year."""
    return gold.sum_and_count(
        open_lake(spark, data_dir, lake_dir).silver.read(), "year"
    )


def filter_positive_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw records that have a positive value."""
    return silver.filter_positive_value(read_raw(spark, data_dir))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the raw columns used in Silver, keeping all rows."""
    return silver.project_rename(read_raw(spark, data_dir))


def tag_flow(spark: SparkSession, data_dir: str, *, flow: str = "IMPORT") -> DataFrame:
    """Tag the cleaned records with their trade flow direction."""
    return silver.tag_flow(read_records(spark, data_dir), flow)


def filter_leaf_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the nomenclature to leaf product codes, excluding headings."""
    return nomenclature.filter_leaf_codes(read_edition(spark, data_dir))


def load_product_dimension(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Return the product dimension joined during the load."""
    return read_products(spark, data_dir, lake_dir)


def enrich_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join product descriptions to the cleaned records, keeping unmatched records."""
    return silver.enrich_products(
        read_records(spark, data_dir), read_products(spark, data_dir)
    )


def code_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and USD totals per normalized product code (dots removed)."""
    return gold.sum_and_count(
        read_records(spark, data_dir),
        codes.normalize_code(F.col("ncm_code")).alias("ncm_code"),
    )


def filter_state(
    spark: SparkSession, data_dir: str, *, state: str = DEFAULT_STATE
) -> DataFrame:
    """Filter the cleaned records by exact match on state."""
    return gold.filter_state(read_records(spark, data_dir), state)


def filter_product(
    spark: SparkSession, data_dir: str, *, code: str = DEFAULT_PRODUCT
) -> DataFrame:
    """Filter the cleaned records by exact match on product code."""
    return gold.filter_product(read_records(spark, data_dir), code)


def filter_year(
    spark: SparkSession, data_dir: str, *, year: int = LAST_COMPLETE_YEAR
) -> DataFrame:
    """Filter the state totals to one year."""
    return gold.filter_year(_compute_state_totals(spark, data_dir), year)


def empty_result(
    spark: SparkSession, data_dir: str, *, code: str = "no such code"
) -> DataFrame:
    """Build the time series for a product with no imports, returning an empty DataFrame with the chart schema."""
    return charts.build_series_points(read_records(spark, data_dir), code)


def resolve_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the target year of each run request without building Gold."""
    return resolve_requested_years(read_input(spark, data_dir, "run_requests"))


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Silver by year, state and product, including the product description."""
    return gold.product_totals(_compute_silver(spark, data_dir))


def state_product_ranking(
    spark: SparkSession, data_dir: str, *, state: str | None = DEFAULT_STATE
) -> DataFrame:
    """Compute Gold for all years without writing it. If ``state`` is None, rank products within every state."""
    totals_df = read_totals(spark, data_dir)
    filtered_df = totals_df if state is None else gold.filter_state(totals_df, state)
    return gold.describe(
        gold.build_product_ranking(filtered_df), read_products(spark, data_dir)
    ).select(*schemas.GOLD.names)


def yearly_totals(
    spark: SparkSession, data_dir: str, *, state: str = DEFAULT_STATE
) -> DataFrame:
    """Sum one state's product totals per year."""
    return gold.sum_by_year(gold.filter_state(read_totals(spark, data_dir), state))


def scale_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state totals in USD, USD millions and USD billions."""
    return _compute_state_totals(spark, data_dir).select(
        "*", gold.in_millions("millions"), gold.in_billions("billions")
    )


def sort_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state totals sorted by year, then by value descending."""
    return gold.rank_states(read_records(spark, data_dir)).orderBy("year", "position")


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the country's yearly totals in time order."""
    return gold.sum_by_year(read_records(spark, data_dir)).orderBy("year")


def top_k_per_year(
    spark: SparkSession, data_dir: str, *, k: int = charts.RACE_SIZE
) -> DataFrame:
    """Return the top ``k`` states by total value for each year."""
    return charts.top_k_per_year(_compute_state_totals(spark, data_dir), k)


def reverse_top_k(
    spark: SparkSession, data_dir: str, *, k: int = charts.RACE_SIZE
) -> DataFrame:
    """Assign bar positions to each year's top ``k`` states, numbered from the bottom."""
    return charts.reverse_top_k(top_k_per_year(spark, data_dir, k=k))


def distinct_values(
    spark: SparkSession, data_dir: str, *, column: str = "state"
) -> DataFrame:
    """Return the distinct values of a Silver column."""
    return charts.distinct_values(read_records(spark, data_dir), column)


def count_categories(
    spark: SparkSession, data_dir: str, *, column: str = "state"
) -> DataFrame:
    """Count the distinct values of a Silver column, including null."""
    return distinct_values(spark, data_dir, column=column).agg(
        F.count("*").alias("category_count")
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bar chart race legend, mapping each state to a fixed palette index."""
    return charts.category_index(read_records(spark, data_dir))


def attach_category_index(
    spark: SparkSession, data_dir: str, *, k: int = charts.RACE_SIZE
) -> DataFrame:
    """Add the palette index to each year's top ``k`` states."""
    totals_df = materialize(_compute_state_totals(spark, data_dir))
    return charts.attach_category_index(
        charts.top_k_per_year(totals_df, k), charts.category_index(totals_df)
    )


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last year with imports for each state."""
    by_state = read_records(spark, data_dir).groupBy("state")
    return by_state.agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )


def period_label(
    spark: SparkSession, data_dir: str, *, separator: str = "-"
) -> DataFrame:
    """Format each state's year range for a chart title."""
    label = labels.period_label(F.col("first_year"), F.col("last_year"), separator)
    return period_bounds(spark, data_dir).select("state", label.alias("period"))


def magnitude_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an abbreviated axis label to each product total."""
    return read_totals(spark, data_dir).withColumn(
        "label", labels.magnitude_label(F.col("value_usd"))
    )


def currency_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each product total as currency labels in millions and billions."""
    label_cols = (
        labels.currency_label(F.col("value_usd"), unit) for unit in (MILLION, BILLION)
    )
    return (
        read_totals(spark, data_dir)
        .select(*PRODUCT_KEY, *label_cols)
        .toDF(*PRODUCT_KEY, "in_millions", "in_billions")
    )


def scan_json_documents(
    spark: SparkSession, data_dir: str, *, pattern: str
) -> DataFrame:
    """Read the files in ``data_dir`` that match ``pattern``, one row per file, and flag complete JSON objects."""
    documents_df = inputs.scan_json_documents(spark, f"{data_dir}/{pattern}")
    return documents_df.withColumn("is_object", documents.is_json_object(F.col("body")))


def extract_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported head count and the size of the people list for each valid response."""
    valid_df = read_rosters(spark, data_dir).filter(F.col("outcome") == "ok")
    return valid_df.select(
        "response_id", "roster.number", F.size("roster.people").alias("people_count")
    )


def json_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's head count and people list size, using the default roster if it failed or is invalid."""
    rosters_df = roster.json_with_fallback(read_rosters(spark, data_dir))
    return rosters_df.select(
        "response_id", "outcome", "number", F.size("people").alias("people_count")
    )


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each response into one row per person."""
    rosters_df = roster.json_with_fallback(read_rosters(spark, data_dir))
    return roster.explode_records(rosters_df).select("response_id", "craft", "name")


def record_message(
    spark: SparkSession, data_dir: str, *, greeting: str = roster.DEFAULT_GREETING
) -> DataFrame:
    """Build one greeting per distinct person and craft pair across all responses."""
    return roster.record_message(
        explode_records(spark, data_dir).select("craft", "name").distinct(), greeting
    )

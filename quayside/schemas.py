"""Explicit schemas for the input tables and the lake tables.

Schemas are never inferred. Codes are strings, because inferring a numeric type would drop their leading zeros.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def columns(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema of nullable columns, optionally appended to the fields of ``base``."""
    new_fields = [StructField(name, data_type) for name, data_type in types.items()]
    return StructType([*(base.fields if base else []), *new_fields])


# The six columns ingested from a yearly file. Their names are uppercase in the file headers.
BRONZE = columns(
    co_ano=INT, co_mes=INT, co_ncm=STRING, co_pais=STRING, sg_uf_ncm=STRING, vl_fob=LONG
)
PARSED_LINES = columns(BRONZE, fault=STRING, delivery_id=LONG)

IMPORT_RECORDS = columns(
    co_ano=INT,
    co_mes=INT,
    co_ncm=STRING,
    co_pais=STRING,
    sg_uf_ncm=STRING,
    co_via=STRING,
    co_urf=STRING,
    kg_liquido=LONG,
    vl_fob=LONG,
)
IMPORT_REVISIONS = columns(IMPORT_RECORDS, revision_id=LONG, landed_at=TIMESTAMP)
DELIVERIES = columns(
    delivery_id=LONG, file_year=INT, landed_at=TIMESTAMP, http_status=INT, header=STRING
)
DELIVERY_LINES = columns(line_id=LONG, delivery_id=LONG, raw_line=BINARY)
NCM_CODES = columns(codigo_ncm=STRING, descricao_ncm=STRING)
NCM_SNAPSHOTS = columns(entry_id=LONG, fetched_at=TIMESTAMP, payload=STRING)
NCM_SUCCESSIONS = columns(old_code=STRING, new_code=STRING, effective_year=INT)
RUN_REQUESTS = columns(
    run_id=LONG, run_type=STRING, interval_start=TIMESTAMP, target_year=STRING
)
ROSTER_RESPONSES = columns(
    response_id=LONG, fetched_at=TIMESTAMP, http_status=INT, body=STRING
)

ROSTER = columns(number=LONG, people=ArrayType(columns(craft=STRING, name=STRING)))
PRODUCTS = columns(ncm_code=STRING, ncm_description=STRING)

SILVER = columns(
    year=INT,
    month=INT,
    state=STRING,
    country_code=STRING,
    value_usd=LONG,
    flow_type=STRING,
    ncm_code=STRING,
    ncm_description=STRING,
)

PRODUCT_TOTALS = columns(year=INT, state=STRING, ncm_code=STRING, value_usd=LONG)

# total_usd is in millions. Gold also stores value_usd in whole dollars, so that sums stay exact.
DESCRIBED_TOTALS = columns(
    year=INT, state=STRING, ncm_code=STRING, ncm_description=STRING, total_usd=DOUBLE
)
GOLD = columns(DESCRIBED_TOTALS, position=INT, value_usd=LONG)
PRODUCT_RANKS = columns(DESCRIBED_TOTALS, product_rank=INT)
LIVE_TOTALS = columns(DESCRIBED_TOTALS, record_count=LONG)

TOTAL_CHANGES = columns(
    year=INT, state=STRING, ncm_code=STRING, change=STRING, old_usd=LONG, new_usd=LONG
)
BAR_CHART_RACE = columns(
    year=INT,
    state=STRING,
    total_usd=DOUBLE,
    position=INT,
    bar_index=INT,
    category_index=INT,
    palette_position=DOUBLE,
    label=STRING,
    period=STRING,
)
TIME_SERIES = columns(year=INT, total_usd_millions=DOUBLE, label=STRING, period=STRING)
MONTHLY_BAR_CHART_RACE = columns(
    year=INT, month=INT, position=INT, state=STRING, total_usd=DOUBLE
)
SURGE_ALERTS = columns(
    year=INT,
    state=STRING,
    ncm_code=STRING,
    alert_month=INT,
    year_to_date_usd=LONG,
    previous_usd=LONG,
)
PERSONS = columns(
    name=STRING,
    craft=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    response_count=LONG,
    aboard=BOOLEAN,
)

DELIVERY_LOG = columns(
    delivery_id=LONG,
    year=INT,
    column_names=ArrayType(STRING),
    first_lines=ArrayType(STRING),
    line_count=LONG,
    refusal=STRING,
)
YEAR_LOG = columns(
    year=INT, source=STRING, version=LONG, streamed=BOOLEAN, settled=BOOLEAN
)
BACKFILL_LOG = columns(run=INT, event=STRING, year=INT)

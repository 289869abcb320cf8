"""Jobs that process saved JSON rosters, falling back to a default roster instead of failing."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import roster
from quayside.operators.roster import DEFAULT_GREETING, DEFAULT_ROSTER
from quayside.plans.common import read_rosters
from quayside.sources.inputs import scan_json_documents


def roster_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    default: str = DEFAULT_ROSTER,
    greeting: str = DEFAULT_GREETING,
) -> DataFrame:
    """Build one greeting per person per response, using the default roster for failed or invalid responses."""
    people_df = roster.explode_records(
        roster.json_with_fallback(read_rosters(spark, data_dir), default)
    )
    return roster.record_message(people_df, greeting).select(
        "response_id", "number", "craft", "name", "message"
    )


def roster_file_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str,
    default: str = DEFAULT_ROSTER,
    greeting: str = DEFAULT_GREETING,
) -> DataFrame:
    """Build greetings from the JSON files in ``data_dir`` that match ``pattern``, with one roster per file."""
    responses_df = scan_json_documents(spark, f"{data_dir}/{pattern}").withColumn(
        "http_status", F.lit(HTTPStatus.OK.value)
    )
    people_df = roster.explode_records(
        roster.json_with_fallback(roster.parse_rosters(responses_df), default)
    )
    return roster.record_message(people_df, greeting).select(
        "path", "number", "craft", "name", "message"
    )


def roster_documents(
    spark: SparkSession, data_dir: str, *, default: str = DEFAULT_ROSTER
) -> DataFrame:
    """Return one row per response with any fallback reason and whether its head count matches its people list.

    Responses are deduplicated after parsing to avoid shuffling their bodies.
    """
    rosters_df = roster.json_with_fallback(read_rosters(spark, data_dir), default)
    documents_df = rosters_df.select(
        "response_id", "outcome", "number", F.size("people").alias("people_count")
    ).distinct()
    return documents_df.withColumn(
        "count_agrees", F.col("number") == F.col("people_count")
    )

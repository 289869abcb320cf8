"""Transformations for stored JSON API responses that list the people aboard each spacecraft."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions.documents import extract_json, is_json_object

FIRST_HTTP_ERROR = 400
DEFAULT_GREETING = "Hello! :)"
DEFAULT_ROSTER = '{"number": 1, "people": [{"craft": "Spare", "name": "Zed"}]}'


def parse_rosters(responses: DataFrame) -> DataFrame:
    """Parse each response body into ``roster`` and add its validation ``outcome``.

    The outcome is ``fetch_failed``, ``bad_json``, ``bad_fields`` or ``ok``. An empty list of people is valid.
    """
    roster = F.col("roster")
    has_valid_fields = roster.number.isNotNull() & F.forall(
        roster.people, lambda person: person.isNotNull()
    )
    outcome = (
        F.when(
            ~F.coalesce(F.col("http_status") < FIRST_HTTP_ERROR, F.lit(False)),
            "fetch_failed",
        )
        .when(~is_json_object(F.col("body")), "bad_json")
        .when(has_valid_fields, "ok")
        .otherwise("bad_fields")
    )
    parsed = responses.withColumn("roster", extract_json(F.col("body"), schemas.ROSTER))
    # A single-row generator prevents downstream filters from re-parsing the body.
    parse_result = F.struct(outcome.alias("outcome"), "roster")
    return parsed.select(
        *responses.drop("body").columns, F.inline(F.array(parse_result))
    )


def json_with_fallback(rosters: DataFrame, default: str = DEFAULT_ROSTER) -> DataFrame:
    """Extract ``number`` and ``people``, falling back to the JSON string ``default`` for failed or invalid responses."""
    fallback = F.from_json(F.lit(default), schemas.ROSTER, {"mode": "FAILFAST"})
    roster = F.when(F.col("outcome") == "ok", F.col("roster")).otherwise(fallback)
    return rosters.withColumn("roster", roster).select("*", "roster.*").drop("roster")


def explode_records(rosters: DataFrame) -> DataFrame:
    """Explode ``people`` into one row per person, with ``craft`` and ``name``."""
    return rosters.select("*", F.inline("people")).drop("people")


def record_message(people: DataFrame, greeting: str = DEFAULT_GREETING) -> DataFrame:
    """Add the ``message`` for each person; null if the name or the craft is missing."""
    message = F.concat(
        "name",
        F.lit(" is currently in space flying on the "),
        "craft",
        F.lit(f"! {greeting}"),
    )
    return people.withColumn("message", message)


def aggregate_sightings(responses: DataFrame) -> DataFrame:
    """Return each name's first and last sighting, response count, and latest response with its craft.

    Supports streaming, where state consists of the response IDs and one small row per name. Every valid
    response is also counted under a null sentinel name, whose row tracks the latest response overall.
    """
    valid_responses = parse_rosters(responses).filter(F.col("outcome") == "ok")
    deduplicated = valid_responses.select(
        "response_id", "fetched_at", "roster.people"
    ).dropDuplicates(["response_id"])

    # Reverse the array so that array_position finds the last entry for a repeated name.
    rosters = deduplicated.withColumn("people", F.reverse("people")).withColumn(
        "names", F.col("people.name")
    )
    null_sentinel = F.array(F.lit(None).cast("string"))
    sightings = rosters.withColumn(
        "name", F.explode(F.array_union("names", null_sentinel))
    )
    craft = F.get(
        "people", (F.array_position("names", F.col("name")) - 1).cast("int")
    ).craft
    return sightings.groupBy("name").agg(
        F.min("fetched_at").alias("first_seen"),
        F.count("*").alias("response_count"),
        F.max(F.struct("fetched_at", "response_id", craft.alias("craft"))).alias(
            "newest"
        ),
    )


def derive_presence(sightings: DataFrame) -> DataFrame:
    """Return one row per person from ``aggregate_sightings``, flagging those in the latest response as ``aboard``."""
    latest_response_id = (
        sightings.filter(F.col("name").isNull())
        .agg(F.max("newest.response_id"))
        .scalar()
    )
    return sightings.filter(F.col("name").isNotNull()).select(
        "name",
        "newest.craft",
        "first_seen",
        F.col("newest.fetched_at").alias("last_seen"),
        "response_count",
        (F.col("newest.response_id") == latest_response_id).alias("aboard"),
    )

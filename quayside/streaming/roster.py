"""Stream roster responses into the persons table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside import schemas
from quayside.operators import roster
from quayside.sources.inputs import FILES_PER_BATCH, stream_input
from quayside.sources.lake import Lake
from quayside.sources.tables import Table
from quayside.streaming.runner import Trigger, for_each_batch, start


def get_persons_table(lake: Lake) -> Table:
    return lake.table("roster/persons", schemas.PERSONS)


def start_roster_presence(
    responses: DataFrame, lake: Lake, trigger: Trigger = None
) -> StreamingQuery:
    """Overwrite the persons table after each batch, since a new response also affects people it doesn't list."""

    def write_batch(sightings: DataFrame, _: int) -> None:
        get_persons_table(lake).replace(roster.derive_presence(sightings))

    return start(
        for_each_batch(roster.aggregate_sightings(responses), "complete", write_batch),
        lake,
        "roster_presence",
        trigger,
    )


def stream_roster_presence(
    spark: SparkSession,
    data_dir: str,
    *,
    arrivals_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    lake_dir: str | None = None,
) -> DataFrame:
    """Track when each person was first and last listed, on which craft, and who is aboard now.

    Responses are deduplicated, and invalid ones are skipped.
    """
    lake = Lake(spark, lake_dir)
    responses = stream_input(
        spark, arrivals_dir or data_dir, "roster_responses", files_per_batch
    )
    start_roster_presence(responses, lake).awaitTermination()
    return get_persons_table(lake).read()

"""Test file-source streams across restarts, replayed micro-batches and late data."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quayside.sources import files, upserts
from quayside.sources.lake import Lake
from quayside.streaming import records, refresh, roster
from tests.compare import (
    assert_same_rows,
    collect_sorted_rows,
    get_reference_sql,
    stored_files,
)
from tests.datasets import (
    DIESEL,
    HEADER,
    HORMONES,
    append_inputs,
    make_delivery_tables,
    utc_timestamp,
    make_record,
    revision,
    make_roster_body,
)


def test_silver_ingests_each_file_exactly_once(spark, inputs, lake_dir):
    data_dir = inputs(import_records=[make_record(2025, 1), make_record(2025, 0)])
    records.stream_silver_append(spark, data_dir, lake_dir=lake_dir)
    append_inputs(data_dir, import_records=[make_record(2025, 1), make_record(2015, 2)])
    records.stream_silver_append(spark, data_dir, lake_dir=lake_dir)
    silver = records.stream_silver_append(spark, data_dir, lake_dir=lake_dir)
    assert collect_sorted_rows(silver, "year", "value_usd") == [
        (2015, 2),
        (2025, 1),
        (2025, 1),
    ]


def test_new_file_with_old_modification_time_is_not_skipped(spark, inputs, lake_dir):
    data_dir = inputs(import_records=[make_record(2025, 1)])
    records.stream_silver_append(spark, data_dir, lake_dir=lake_dir)
    files_before = stored_files(data_dir)
    append_inputs(data_dir, import_records=[make_record(2015, 2)])
    (new_file,) = stored_files(data_dir).keys() - files_before.keys()
    os.utime(new_file, (utc_timestamp(2016).timestamp(),) * 2)
    assert collect_sorted_rows(
        records.stream_silver_append(spark, data_dir, lake_dir=lake_dir), "year"
    ) == [(2015,), (2025,)]


def test_single_file_table_is_streamed_without_copying(spark, small_dir, lake_dir):
    frames = records.stream_state_race(spark, small_dir, lake_dir=lake_dir)
    assert_same_rows(frames, get_reference_sql(records.stream_state_race), small_dir)
    assert sorted(folder.name for folder in Path(lake_dir).iterdir()) == [
        "checkpoints",
        "reports",
    ]


def test_batch_size_and_source_directory_are_configurable(
    spark, inputs, empty_dir, lake_dir, monkeypatch
):
    monkeypatch.setattr(upserts, "BATCHES_PER_SNAPSHOT", 2)
    arrivals_dir = inputs(import_records=[make_record(2024, 1_000_000)])
    for _ in range(6):
        append_inputs(arrivals_dir, import_records=[make_record(2025, 1_000_000)])
    options = {"arrivals_dir": arrivals_dir, "files_per_batch": 2, "lake_dir": lake_dir}
    totals = records.stream_gold_upsert(spark, empty_dir, **options)
    assert collect_sorted_rows(totals, "year", "total_usd") == [
        (2024, 1.0),
        (2025, 6.0),
    ]
    assert {"/".join(path.split("/")[-4:-2]) for path in totals.inputFiles()} == {
        "kind=snapshot/batch_id=2",
        "kind=changes/batch_id=3",
    }


def fail_after_calls(function, remaining_calls: int):
    """Wrap ``function`` to raise ``ConnectionError`` as soon as it has run ``remaining_calls`` times."""

    def wrapper(*args):
        nonlocal remaining_calls
        if remaining_calls > 0:
            function(*args)
        remaining_calls -= 1
        if remaining_calls <= 0:
            raise ConnectionError("the cluster went away")

    return wrapper


@pytest.mark.parametrize("is_committed", [False, True])
def test_batch_failing_before_or_after_commit_is_applied_exactly_once(
    spark, inputs, lake_dir, monkeypatch, is_committed
):
    data_dir = inputs(
        import_records=[
            make_record(2024, 1_000_000),
            make_record(2025, 1_000_000, None, None),
        ]
    )
    records.stream_gold_upsert(spark, data_dir, lake_dir=lake_dir)
    files_before = stored_files(f"{lake_dir}/gold/live_totals")
    append_inputs(data_dir, import_records=[make_record(2025, 2_000_000, None, None)])

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patched.setattr(
            files, "touch", fail_after_calls(files.touch, int(is_committed))
        )
        records.stream_gold_upsert(spark, data_dir, lake_dir=lake_dir)
    totals_after_failure = records.live_totals(Lake(spark, lake_dir)).read()
    assert collect_sorted_rows(totals_after_failure, "total_usd") == [
        (1.0,),
        (3.0 if is_committed else 1.0,),
    ]

    totals = records.stream_gold_upsert(spark, data_dir, lake_dir=lake_dir)
    assert collect_sorted_rows(totals, "year", "total_usd", "record_count") == [
        (2024, 1.0, 1),
        (2025, 3.0, 2),
    ]
    assert files_before.items() < stored_files(f"{lake_dir}/gold/live_totals").items()


def test_append_failing_between_partitions_resumes_without_duplicates(
    spark, inputs, lake_dir, monkeypatch
):
    data_dir = inputs(import_records=[make_record(2024, 1), make_record(2025, 2)])
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patched.setattr(files, "move", fail_after_calls(files.move, 1))
        records.stream_silver_append(spark, data_dir, lake_dir=lake_dir)
    assert collect_sorted_rows(
        records.stream_silver_append(spark, data_dir, lake_dir=lake_dir), "value_usd"
    ) == [(1,), (2,)]


def test_late_data_updates_and_retracts_alerts(spark, inputs, lake_dir):
    history = [(2024, 500_000, 1), (2025, 1_000_000, 6)]
    rows = [
        make_record(year, value, code, month=month)
        for code in (HORMONES, DIESEL)
        for year, value, month in history
    ]
    data_dir = inputs(import_records=rows)
    alerts = records.stream_surge_alerts(spark, data_dir, lake_dir=lake_dir)
    assert collect_sorted_rows(alerts, "ncm_code", "alert_month") == [
        (DIESEL, 6),
        (HORMONES, 6),
    ]

    append_inputs(
        data_dir,
        import_records=[
            make_record(2025, 1_500_000, month=2),
            make_record(2024, 1, DIESEL),
        ],
    )
    alerts = records.stream_surge_alerts(spark, data_dir, lake_dir=lake_dir)
    assert collect_sorted_rows(alerts) == [
        (2025, "SP", HORMONES, 2, 1_500_000, 500_000)
    ]


def test_revision_can_span_batches_and_stale_revision_is_ignored(
    spark, inputs, lake_dir
):
    initial_records = [
        make_record(year, 1_000_000) for year in (2022, 2023, 2024, 2025)
    ]
    revised_records = revision(5, make_record(2024, 2_000_000)) + revision(
        6, make_record(2023, 7_000_000)
    )
    data_dir = inputs(import_records=initial_records, import_revisions=revised_records)
    lake = Lake(spark, lake_dir)
    refresh.refresh_incremental(spark, data_dir, lake_dir=lake_dir)
    unrevised_files = stored_files(f"{lake.gold('SP').path}/year=2022")

    remaining_records = revision(5, make_record(2024, 3_000_000))
    stale_records = revision(4, make_record(2023, 9_000_000))
    append_inputs(
        data_dir,
        import_revisions=remaining_records
        + stale_records
        + revision(7, make_record(2025, 0)),
    )
    result = refresh.refresh_incremental(spark, data_dir, lake_dir=lake_dir)
    assert collect_sorted_rows(result, "year", "total_usd") == [
        (2022, 1.0),
        (2023, 7.0),
        (2024, 5.0),
    ]
    assert (
        lake.silver.read([2025]).isEmpty()
        and stored_files(f"{lake.gold('SP').path}/year=2022") == unrevised_files
    )


def test_revision_batch_appends_without_rewrite_and_recovers_without_duplicates(
    spark, inputs, lake_dir, monkeypatch
):
    def crash(*_, **__):
        raise ConnectionError("the cluster went away")

    data_dir = inputs(import_revisions=revision(5, make_record(2024, 1_000_000)))
    silver = Lake(spark, lake_dir).silver
    refresh.refresh_incremental(spark, data_dir, lake_dir=lake_dir)
    first_batch_files = stored_files(silver.path)

    append_inputs(data_dir, import_revisions=revision(5, make_record(2024, 2_000_000)))
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patched.setattr(refresh, "run_gold", crash)
        refresh.refresh_incremental(spark, data_dir, lake_dir=lake_dir)
    assert first_batch_files.items() < stored_files(silver.path).items()

    assert collect_sorted_rows(
        refresh.refresh_incremental(spark, data_dir, lake_dir=lake_dir), "total_usd"
    ) == [(3.0,)]
    assert collect_sorted_rows(silver.read(), "value_usd") == [
        (1_000_000,),
        (2_000_000,),
    ]


def test_revision_batch_does_not_reread_earlier_batches(spark, inputs, lake_dir):
    data_dir = inputs(import_revisions=revision(5, make_record(2024, 1_000_000)))
    refresh.refresh_incremental(spark, data_dir, lake_dir=lake_dir)
    for path in stored_files(f"{lake_dir}/silver") | stored_files(
        f"{data_dir}/import_revisions.parquet"
    ):
        Path(path).write_text("made unreadable for the test")

    append_inputs(data_dir, import_revisions=revision(5, make_record(2024, 2_000_000)))
    assert collect_sorted_rows(
        refresh.refresh_incremental(spark, data_dir, lake_dir=lake_dir), "total_usd"
    ) == [(3.0,)]


def test_landing_stream_rejects_invalid_file_and_continues(spark, inputs, lake_dir):
    def make_file(delivery_id: int, year: int, value: object) -> tuple:
        return delivery_id, year, 200, HEADER, [f"{year};01;{HORMONES};249;SP;{value}"]

    data_dir = inputs(
        **make_delivery_tables(make_file(2, 2023, 10), make_file(3, 2024, 20))
    )
    refresh.stream_landed_files(spark, data_dir, lake_dir=lake_dir)
    # The non-numeric value is synthetic test data.
    append_inputs(
        data_dir,
        **make_delivery_tables(
            make_file(1, 2023, 1),
            make_file(4, 2023, "n/d"),
            make_file(5, 2024, 0),
            make_file(6, 2025, 30),
        ),
    )
    loaded = refresh.stream_landed_files(spark, data_dir, lake_dir=lake_dir)
    assert collect_sorted_rows(loaded, "year", "delivery_id", "value_usd") == [
        (2023, 2, 10),
        (2025, 6, 30),
    ]
    assert collect_sorted_rows(
        Lake(spark, lake_dir).gold("SP").read(), "year", "value_usd"
    ) == [(2023, 10), (2025, 30)]


def test_responses_are_deduplicated_and_empty_roster_clears_aboard_flag(
    spark, inputs, lake_dir
):
    # The crew is fictional.
    response = (
        1,
        utc_timestamp(2025),
        200,
        make_roster_body(("Alpha", "Ana"), ("Beta", "Ana")),
    )
    data_dir = inputs(roster_responses=[response])
    columns = ["name", "craft", "response_count", "aboard"]
    presence = roster.stream_roster_presence(spark, data_dir, lake_dir=lake_dir)
    assert collect_sorted_rows(presence, *columns) == [("Ana", "Beta", 1, True)]

    append_inputs(
        data_dir,
        roster_responses=[response, (2, utc_timestamp(2026), 200, make_roster_body())],
    )
    presence = roster.stream_roster_presence(spark, data_dir, lake_dir=lake_dir)
    assert collect_sorted_rows(presence, *columns) == [("Ana", "Beta", 1, False)]

"""Tests for landing, validating and loading the yearly files. The malformed files are synthetic."""

import gzip
from pathlib import Path

import pytest

from quayside.plans import ingestion, layers, quality, roster, surges
from quayside.sources import delimited
from quayside.sources.bronze import Bronze
from quayside.sources.files import glob_in_batches
from quayside.sources.inputs import scan_json_documents
from quayside.sources.lake import Lake
from tests.compare import with_row_counter, collect_sorted_rows, stored_files
from tests.datasets import (
    EXAMPLE_CODES,
    HEADER,
    HORSES,
    append_inputs,
    make_delivery_tables,
    make_roster_body,
)


def line(year: int, value: object) -> str:
    return f"{year};01;{HORSES};023;SP;{value}"


def test_landed_file_matches_download_byte_for_byte(spark, inputs, lake_dir):
    header = "CO_ANO;OBSERVAÇÃO"
    lines = [f"2024;ação \xff {number}\r" for number in range(500)] + [""]
    tables = make_delivery_tables(
        (1, 2024, 200, header, lines),
        (2, 2024, 503, None, []),
        (3, 2025, None, None, []),
    )
    ingestion.bronze_landing(spark, inputs(**tables), lake_dir=lake_dir)

    bronze = Lake(spark, lake_dir).bronze
    landing_dir = Path(bronze.file_of(2024).path.removeprefix("file:"))
    landed_bytes = b"".join(
        part_file.read_bytes() for part_file in sorted(landing_dir.glob("part-*"))
    )
    assert landing_dir.name.endswith("IMP_2024.csv") and landed_bytes == "\n".join(
        [header, *lines, ""]
    ).encode("latin-1")
    with pytest.raises(FileNotFoundError, match="2025"):
        bronze.file_of(2025)


def test_redeliveries_overwrite_clear_or_preserve_their_year_partition(
    spark, inputs, lake_dir
):
    initial_deliveries = [
        (year - 2020, year, 200, HEADER, [line(year, 10)])
        for year in (2023, 2024, 2025)
    ]
    data_dir = inputs(
        ncm_codes=EXAMPLE_CODES, **make_delivery_tables(*initial_deliveries)
    )
    lake = Lake(spark, lake_dir)
    ingestion.yearly_ingestion(spark, data_dir, lake_dir=lake_dir)
    layers.gold_requested_runs(spark, data_dir, queued=True, lake_dir=lake_dir)
    files_2023 = stored_files(f"{lake.silver.path}/year=2023")

    late = (1, 2023, 200, HEADER, [line(2023, 1)])
    malformed = (6, 2023, 200, HEADER, [line(2023, 20), line(2023, "n/d")])
    zeroed = (7, 2024, 200, HEADER, [line(2024, 0)])
    corrected = (8, 2025, 200, HEADER, [line(2025, 30)])
    append_inputs(data_dir, **make_delivery_tables(late, malformed, zeroed, corrected))
    silver_df = ingestion.yearly_ingestion(spark, data_dir, lake_dir=lake_dir)
    assert collect_sorted_rows(silver_df, "year", "value_usd") == [
        (2023, 10),
        (2025, 30),
    ]
    assert stored_files(f"{lake.silver.path}/year=2023") == files_2023

    (log_entry,) = lake.delivery_log.read().filter("delivery_id = 6").collect()
    assert (log_entry.column_names, log_entry.first_lines) == (
        HEADER.split(";"),
        malformed[-1],
    )
    assert log_entry.refusal == "bad_number_lines: 1"

    runs_df = layers.gold_requested_runs(
        spark, data_dir, queued=True, lake_dir=lake_dir
    )
    assert collect_sorted_rows(runs_df, "year", "status") == [
        (2024, "missing"),
        (2025, "built"),
    ]
    assert collect_sorted_rows(lake.gold("SP").read(), "year", "value_usd") == [
        (2023, 10),
        (2025, 30),
    ]
    assert lake.gold_requests.collect() == []


def test_queued_runs_refresh_gold_for_every_state(spark, inputs, lake_dir):
    data_dir = inputs(**make_delivery_tables((1, 2025, 200, HEADER, [line(2025, 10)])))
    ingestion.yearly_ingestion(spark, data_dir, lake_dir=lake_dir)
    layers.gold_requested_runs(spark, data_dir, queued=True, lake_dir=lake_dir)

    append_inputs(
        data_dir, **make_delivery_tables((2, 2025, 200, HEADER, [line(2025, 30)]))
    )
    ingestion.yearly_ingestion(spark, data_dir, lake_dir=lake_dir)
    layers.gold_requested_runs(
        spark, data_dir, queued=True, state="RJ", lake_dir=lake_dir
    )
    assert collect_sorted_rows(
        Lake(spark, lake_dir).gold("SP").read(), "value_usd"
    ) == [(30,)]


def test_parsing_reads_each_line_once(spark, inputs, monkeypatch):
    lines_read = spark.sparkContext.accumulator(0)
    original_lines = Bronze.lines
    monkeypatch.setattr(
        Bronze,
        "lines",
        lambda *args: with_row_counter(original_lines(*args), lines_read),
    )
    data_dir = inputs(
        **make_delivery_tables((1, 2025, 200, HEADER, [line(2025, 10)] * 4))
    )
    ingestion.files_to_reports(spark, data_dir).collect()
    assert lines_read.value == 1 + 4


def write_file(directory: Path, year: int, *lines: str, end: str = "\n") -> None:
    (directory / f"IMP_{year}.csv").write_bytes(
        end.join([*lines, ""]).encode("latin-1")
    )


def test_csv_load_maps_columns_by_header_and_keeps_partition_on_malformed_file(
    spark, example_dir, tmp_path, lake_dir
):
    write_file(tmp_path, 2024, HEADER, line(2024, 2_000_000))
    reordered_header = (
        '"VL_FOB";"EXTRA";"SG_UF_NCM";"CO_PAIS";"CO_NCM";"CO_MES";"CO_ANO"'
    )
    write_file(
        tmp_path,
        2025,
        reordered_header,
        f'500000;"ação;""x""";SP;023;{HORSES};01;2025',
        end="\r\n",
    )
    options = {"files_dir": str(tmp_path), "lake_dir": lake_dir}
    expected = [
        (2024, HORSES, "Cavalos de raça", 2.0),
        (2025, HORSES, "Cavalos de raça", 0.5),
    ]
    loaded_df = ingestion.load_yearly_files(spark, example_dir, **options)
    assert (
        collect_sorted_rows(
            loaded_df, "year", "ncm_code", "ncm_description", "total_usd"
        )
        == expected
    )

    write_file(tmp_path, 2025, HEADER, line(2025, 1), line(2025, 12.5))
    write_file(tmp_path, 2024, HEADER, line(2024, 0))
    write_file(tmp_path, 2023, HEADER, line(2023, 7))
    ingestion.load_yearly_files(spark, example_dir, **options)
    lake = Lake(spark, lake_dir)
    for layer in (lake.silver, lake.gold("SP")):
        assert collect_sorted_rows(layer.read(), "year", "value_usd") == [
            (2023, 7),
            (2025, 500_000),
        ]
    assert collect_sorted_rows(
        lake.plain_file_log.read().dropna(), "year", "refusal"
    ) == [(2025, "bad_number_lines: 1")]
    assert (
        quality.layer_reconciliation(spark, example_dir, lake_dir=lake_dir).count() == 3
    )


def test_csv_load_with_nomenclature_file_needs_no_input_tables(
    spark, tmp_path, lake_dir
):
    write_file(tmp_path, 2024, HEADER, line(2024, 2_000_000))
    write_file(tmp_path, 2025, HEADER, line(2025, 5_000_000))
    files_dir = str(tmp_path)
    nomenclature_path = tmp_path / "nomenclature.json"
    nomenclature_path.write_text(
        '{"codigo_ncm": "0101.21.00", "descricao_ncm": "Reprodutores"}\n' * 2
        + '{"codigo_ncm": "01.01"}'
    )
    options = {
        "files_dir": files_dir,
        "years": [2024, 2025],
        "nomenclature_path": str(nomenclature_path),
        "lake_dir": lake_dir,
    }

    loaded_df = ingestion.load_yearly_files(spark, files_dir, **options)
    assert collect_sorted_rows(loaded_df, "ncm_description", "total_usd") == [
        ("Reprodutores", 2.0),
        ("Reprodutores", 5.0),
    ]
    surges_df = surges.surging_products(spark, files_dir, lake_dir=lake_dir)
    assert collect_sorted_rows(surges_df, "ncm_description", "growth_pct") == [
        ("Reprodutores", 150.0)
    ]


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        ([HEADER, line(2023, 1)], "holds a record of another year"),
        ([HEADER, line(2024, "1;2")], "MALFORMED"),
        ([HEADER, line(2024, 12.5)], "VL_FOB is no integer: 12.5"),
        ([HEADER, "2024;01"], "MALFORMED"),
        (
            [HEADER.replace("SG_UF_NCM", "UF"), line(2024, 1)],
            "lacks the columns SG_UF_NCM",
        ),
    ],
)
def test_strict_scan_fails_on_malformed_file(spark, tmp_path, lines, complaint):
    write_file(tmp_path, 2024, *lines)
    with pytest.raises(Exception, match=complaint):
        delimited.scan_bronze_years(spark, str(tmp_path), [2024]).select(
            "co_ano", "vl_fob"
        ).collect()


def test_missing_yearly_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="IMP_2024.csv"):
        delimited.scan_bronze_years(spark, str(tmp_path), [2024])


def test_multiline_json_document_is_read_as_single_row(spark, tmp_path):
    (tmp_path / "roster.json").write_text('{"number": 0,\n "people": []}')
    assert collect_sorted_rows(scan_json_documents(spark, str(tmp_path)), "body") == [
        ('{"number": 0,\n "people": []}',)
    ]


def test_small_json_files_are_packed_into_few_tasks(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    bodies = [f'{{"number": {number}}}' for number in range(50 * sc.defaultParallelism)]
    for number, body in enumerate(bodies):
        (tmp_path / f"{number}.json").write_text(body)
    sc.setLocalProperty("spark.jobGroup.id", "small-documents")
    try:
        rows = collect_sorted_rows(
            scan_json_documents(spark, f"{tmp_path}/*.json"), "body"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in tracker.getJobIdsForGroup("small-documents")
    ]
    assert rows == [(body,) for body in sorted(bodies)]
    assert (
        0
        < sum(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        < len(bodies) / 5
    )


@pytest.mark.parametrize(
    "patterns",
    [["*"], ["*.json"], ["*/a.json"], ["{old/b,plain}.json"], ["", "old/"], []],
)
def test_batched_json_scan_matches_single_text_scan(spark, tmp_path, patterns):
    # The malformed documents are synthetic.
    file_contents = {
        "plain.json": b"{}",
        "copy.json": b"{}",
        "empty.json": b"",
        "_hidden.json": b"{}",
        "odd [1]{a,b}*%20\u00e9.json": b'\xef\xbb\xbf{"name": "\xff"}\r\n',
        "packed.json.gz": gzip.compress(b'{"number": 1}'),
        "old/a.json": b"[1]",
        "old/b.json": b"[2]",
        "old/c.json": b"[3]",
        "new[1]/a.json": b"[4]",
    }
    for name, body in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(body)
    paths = [f"{tmp_path}/{pattern}" for pattern in patterns]
    actual_df = scan_json_documents(spark, paths, files_per_scan=2).selectExpr(
        "path", "hex(body)"
    )
    expected_df = spark.read.text(paths, wholetext=True).selectExpr(
        "_metadata.file_path", "hex(value)"
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_glob_batch_size_counts_files_inside_directories(spark, tmp_path):
    for name in ("a/1", "a/2", "a/3", "a/4", "b/1", "b/2", "c", "d", "e/1"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).touch()
    batches = glob_in_batches(spark, [f"{tmp_path}/*"], 3)
    assert [[Path(path).name for path in batch] for batch in batches] == [
        ["a"],
        ["b", "c"],
        ["d", "e"],
    ]


def test_json_glob_with_no_matches_raises(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        scan_json_documents(spark, f"{tmp_path}/*.json")


def test_truncated_roster_file_falls_back_to_default(spark, tmp_path):
    # The person is fictional and the truncated file is synthetic.
    (tmp_path / "sound.json").write_text(make_roster_body(("Alpha", "Ana")))
    (tmp_path / "cut.json").write_text('{"number": 3, "peo')
    assert collect_sorted_rows(
        roster.roster_file_messages(spark, str(tmp_path), pattern="*.json"), "name"
    ) == [("Ana",), ("Zed",)]

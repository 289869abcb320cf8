"""Small input tables for the tests. All records, people and malformed files are synthetic."""

from __future__ import annotations

import json
import random
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.sources.inputs import INPUT_SCHEMAS

HORMONES = "30043929"
DIESEL = "27101921"
HORSES = "01012100"
PHONES = "85171300"
UNLISTED = "99999999"
HEADER = "CO_ANO;CO_MES;CO_NCM;CO_PAIS;SG_UF_NCM;VL_FOB"


def utc_timestamp(year: int, month: int = 1, day: int = 1, hour: int = 0) -> datetime:
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


def make_record(
    year,
    value,
    code=HORMONES,
    state="SP",
    month=1,
    country="249",
    via="01",
    office="0817800",
    kg=1,
) -> tuple:
    return year, month, code, country, state, via, office, kg, value


def revision(revision_id: int, *records: tuple) -> list[tuple]:
    return [(*row, revision_id, utc_timestamp(2026)) for row in records]


def make_delivery_tables(
    *files: tuple[int, int, int | None, str | None, Sequence[str]]
) -> dict[str, list[tuple]]:
    """Build both delivery tables from one ``(delivery_id, year, http_status, header, lines)`` tuple per download."""
    return {
        "deliveries": [
            (delivery_id, year, utc_timestamp(2026), status, header)
            for delivery_id, year, status, header, _ in files
        ],
        "delivery_lines": [
            (
                delivery_id * 100_000 + line_index * 3,
                delivery_id,
                line.encode("latin-1"),
            )
            for delivery_id, *_, lines in files
            for line_index, line in enumerate(lines)
        ][::-1],
    }


def make_roster_body(
    *people: tuple[str | None, str | None], number: int | None = None
) -> str:
    entries = [{"craft": craft, "name": name} for craft, name in people]
    return json.dumps(
        {"number": len(people) if number is None else number, "people": entries}
    )


def append_inputs(input_dir: str | Path, **tables: Iterable[Sequence]) -> None:
    """Append one Parquet file to each of the given input tables."""
    for name, rows in tables.items():
        schema = to_arrow_schema(INPUT_SCHEMAS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        table_dir = Path(input_dir, f"{name}.parquet")
        table_dir.mkdir(exist_ok=True)
        pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def write_inputs(input_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    append_inputs(input_dir, **dict.fromkeys(INPUT_SCHEMAS, ()) | tables)
    return str(input_dir)


# Small enough to verify by hand. Covers a tie between states, a duplicate row, an unlisted code and a null state.
EXAMPLE_RECORDS = [
    make_record(2024, 600_000),
    make_record(2024, 400_000, month=6, country="023"),
    make_record(2024, 9_000_000, DIESEL),
    make_record(2024, 2_000_000, HORSES, month=2, country="063"),
    make_record(2024, 12_000_000, DIESEL, "RJ", month=3),
    make_record(2024, 0, DIESEL, "MG", month=3),
    make_record(2024, -5, DIESEL, "MG", month=4),
    make_record(2024, None, DIESEL, "MG", month=4),
    make_record(2025, 4_000_000, month=2),
    make_record(2025, 4_000_000, month=2),
    make_record(2025, 9_000_000, DIESEL, month=3),
    make_record(2025, 500_000, UNLISTED, month=3, country="160"),
    make_record(2025, 3_000_000_000, state="RJ"),
    make_record(2025, 1_000_000, DIESEL, None),
]

EXAMPLE_CODES = [
    (HORMONES, "Outros"),
    (DIESEL, "Óleo diesel"),
    (HORSES, "Cavalos de raça"),
    (PHONES, "Telefones"),
    ("3004", "Medicamentos"),
]


def _make_edge_case_records(
    rng: random.Random, years: Sequence[int], count: int
) -> list[tuple]:
    """Generate low-cardinality records so ties and duplicates are common. One hot key holds a third of the rows."""
    codes = [
        HORMONES,
        DIESEL,
        HORSES,
        PHONES,
        UNLISTED,
        "15079011",
        "15079019",
        "27090010",
        "10000000",
        "20000000",
    ]
    codes += [
        None,
        "",
        "3004",
        "3004.39.29",
        "1012100",
        " 30043929",
        "30043929\n",
        "300439290",
        "٣٠٠٤٣٩٢٩",
        "x" * 300,
    ]
    states = [
        "SP",
        "SP",
        "SP",
        "RJ",
        "MG",
        "PR",
        "SC",
        "BA",
        "AM",
        "sp",
        "SP ",
        "",
        None,
        "Ａ",
        "\U0001d400",
    ]
    values = [
        None,
        -7,
        0,
        1,
        50_000,
        250_000,
        250_000,
        500_000,
        1_000_000,
        1_000_000,
        2_000_000,
    ]

    def make_random_record(code: str | None, state: str | None) -> tuple:
        is_outlier = rng.random() < 0.02
        return make_record(
            rng.choice(years),
            (
                2_350_000_000
                if is_outlier
                else rng.choice([*values, rng.randrange(1, 3_000_000)])
            ),
            code,
            state,
            month=rng.choice([None, 0, 13, *range(1, 13)]),
            country=rng.choice([None, "", "023", "063", "160", "249", "1"]),
            via=rng.choice([None, "01", "04"]),
            kg=rng.choice([None, 0, 10, 20, 4_000]),
        )

    hot_key_rows = [make_random_record(HORMONES, "SP") for _ in range(count // 3)]
    null_key_rows = [make_random_record(None, None) for _ in range(count // 12)]
    return (
        hot_key_rows
        + null_key_rows
        + [
            make_random_record(rng.choice(codes), rng.choice(states))
            for _ in range(count - len(hot_key_rows + null_key_rows))
        ]
    )


def make_market_records() -> list[tuple]:
    """Generate records with per-product scale, trend and seasonality, a dominant state per office, and edge cases."""
    rng = random.Random(11)
    years = range(2015, 2027)
    state_by_office = {"0817800": "SP", "0717600": "RJ", "0227600": "AM"}
    records = _make_edge_case_records(rng, years[:-1], 600)
    for product in range(150):
        base_value = 10 ** rng.uniform(4, 7)
        trend = rng.uniform(0.8, 1.25)
        seasonality = rng.uniform(0.1, 5)
        for year in years:
            for month in (2,) if year == years[-1] else (2, 5, 8, 11):
                value = (
                    base_value
                    * trend ** (year - 2020)
                    * (seasonality if month == 2 else 1)
                    * rng.lognormvariate(0, 0.7)
                )
                office = rng.choice(list(state_by_office))
                state = (
                    state_by_office[office]
                    if rng.random() < 0.85
                    else rng.choice([None, *state_by_office.values()])
                )
                records.append(
                    make_record(
                        year, int(value), f"{product:08d}", state, month, office=office
                    )
                )
    return records


def _make_edge_case_deliveries() -> dict[str, list[tuple]]:
    quoted_header = '"VL_FOB";"OBSERVAÇÃO; ""livre""";"SG_UF_NCM";"CO_PAIS";"CO_NCM";"CO_MES";"CO_ANO"'
    valid_lines = [
        '"70";"a;b ""c"" \x85\xa0";"SP";"023";"30043929";"01";"2021"',
        "70;;SP;023;30043929;01;2021",
        '"9223372036";"";"";"";"";"";"2021"',
        f'5;{"ç" * 4000};"S;""P";1; 01012100 ;13;02021',
        "-3;;RJ;249;27101921;-1;2021",
        "8;two\rlines;RJ;249;27101921;03;2021",
        ';5" disk;RJ;249;27101921;02;2021',
    ]
    invalid_integers = ["+5", " 5", "5 ", "12.5", "1e3", "n/d", "-", "9" * 21, "5\r"]
    invalid_lines = [
        "",
        "2022;01",
        "2022;01;1;2;SP;5;",
        "2021;01;1;2;SP;x",
        ";01;1;2;SP;5",
        "2022;2147483648;1;2;SP;5",
    ]
    invalid_lines += [HEADER, *(f"2022;01;1;2;SP;{text}" for text in invalid_integers)]
    return make_delivery_tables(
        (1, 2020, 200, HEADER, ["2020;01;30043929;249;SP;10"]),
        (
            2,
            2020,
            200,
            HEADER,
            ["2020;01;30043929;249;SP;0", "2020;01;30043929;249;SP;"],
        ),
        (3, 2021, 200, quoted_header, valid_lines),
        (4, 2021, 503, None, []),
        (
            5,
            2021,
            200,
            "CO_ANO;CO_MES;CO_NCM;CO_PAIS;VL_FOB",
            ["2021;01;30043929;249;10"],
        ),
        (
            6,
            2022,
            200,
            HEADER,
            [f"2022;{n % 12 + 1:02};{DIESEL};249;S{n % 13};{n % 4}" for n in range(40)],
        ),
        (7, 2022, 200, HEADER, [*invalid_lines, "2022;01;1;2;SP;5"]),
        (8, 2023, 200, HEADER, []),
        (9, 2024, None, None, []),
        (10, 2024, 500, HEADER, ["2024;01;30043929;249;SP;10"]),
        (11, 2024, 200, None, ["2024;01;30043929;249;SP;10"]),
        (12, 2025, 200, "", []),
    )


def _make_edge_case_snapshots() -> list[tuple]:
    def make_payload(code: str, description: str | None) -> str:
        return json.dumps(
            {
                "codigo_ncm": code,
                "descricao_ncm": description,
                "extra": {"codigo_ncm": "1"},
            }
        )

    valid_json = make_payload(UNLISTED, "Nunca")
    invalid_payloads = [
        None,
        "",
        "null",
        "[]",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + "}",
        valid_json + ', "more": 1',
        f"{valid_json},{valid_json}",
    ]
    snapshots = {
        utc_timestamp(2025, 3, 1, 1): [
            make_payload("3004.39.29", "Hormônios"),
            make_payload(HORMONES, "Outros"),
            make_payload(DIESEL, None),
        ],
        utc_timestamp(2019, 6, 30, 23): [
            make_payload("3004.39.29", "Outros"),
            make_payload(DIESEL, "Diesel"),
            make_payload(HORSES, "Cavalos"),
        ],
        utc_timestamp(2021, 7, 1, 2): [
            make_payload(HORMONES, "Outros"),
            make_payload(DIESEL, None),
            make_payload("30.04", "Medicamentos"),
        ],
        utc_timestamp(2021, 7, 9): [
            make_payload(HORMONES, "Outros"),
            make_payload(DIESEL, None),
            make_payload(HORSES, "Cavalos"),
        ],
        utc_timestamp(2023): [],
    }
    snapshots[utc_timestamp(2025, 3, 1, 1)] += [
        make_payload("1000.00.00", "Novo")
    ] * 2 + [make_payload("101.21.00", "Sete dígitos")]
    entries = [
        (fetched_at, payload)
        for fetched_at, payloads in snapshots.items()
        for payload in payloads + invalid_payloads
    ]
    return [(entry_id, *entry) for entry_id, entry in enumerate(entries)]


def _make_edge_case_rosters() -> list[tuple]:
    valid_body = make_roster_body(
        ("Alpha", "Ana"),
        ("Beta", "Bo"),
        ("Gamma", "Ana"),
        (None, "ana"),
        ("Alpha", None),
    )
    bodies = [
        *(
            None,
            "",
            "<html>",
            "[]",
            "7",
            f"[{valid_body}]",
            valid_body[:-2],
            valid_body + " trailing",
            valid_body.replace('"', "'"),
        ),
        *(valid_body + suffix for suffix in (', "more": 1', "]", ",", valid_body)),
        *(
            '{"number": 2}',
            '{"people": []}',
            '{"number": null, "people": []}',
            '{"number": 1, "people": null}',
        ),
        *(
            f'{{"number": {number}, "people": []}}'
            for number in ('"2"', "2.5", "true", "[2]", "9" * 20, "0", "-1")
        ),
        *(
            f'{{"number": 1, "people": {people}}}'
            for people in ("{}", '"Ana"', '["Ana"]', "[null]", "[[]]", "[{}]")
        ),
        '{"number": 2, "people": [{"name": "Cy"}, 3]}',
        '\n{"people": [{"name": "\\u674e", "craft": "Alpha", "age": 4}],\n "message": "ok", "number": 5} ',
        valid_body,
    ]
    responses = [
        (response_id, utc_timestamp(2026, hour=response_id // 2), 200, body)
        for response_id, body in enumerate(bodies)
    ]
    status_edge_cases = [
        (100, utc_timestamp(2027), None, valid_body),
        (101, utc_timestamp(2027), 400, valid_body),
        (102, utc_timestamp(2025), 399, valid_body),
    ]
    return responses + status_edge_cases + responses[-2:]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build every input table with nulls, ties, duplicates, gaps, look-alike codes and malformed text."""
    rng = random.Random(7)
    years = [2016, 2017, 2018, 2019, 2020, 2021, 2023, 2024, 2025]
    growth_records = [
        make_record(2015 + step, 1_000_000 * 2**step, PHONES, "GO") for step in range(7)
    ]
    boundary_records = [
        make_record(2012, 5, state="RJ"),
        make_record(2013, 0),
        make_record(2026, 950_000, month=3),
        make_record(2026, 9, month=13),
    ]
    chain_edges = [
        (f"{10_000_000 + step}", f"{10_000_001 + step}", 2016) for step in range(11)
    ]
    chain_edges.append(("10000011", PHONES, 2020))
    cycle_edges = [
        ("20000000", "20000001"),
        ("20000001", "20000000"),
        ("20000001", DIESEL),
        ("20000001", HORSES),
    ]
    irregular_edges = [
        (UNLISTED, UNLISTED),
        (UNLISTED, None),
        (None, HORMONES),
        (DIESEL, HORMONES),
        ("3004", HORMONES),
    ]
    return {
        "import_records": _make_edge_case_records(rng, years, 2_400)
        + growth_records
        + boundary_records,
        "import_revisions": [
            *revision(5, *_make_edge_case_records(rng, [2024], 150)),
            *revision(2, *_make_edge_case_records(rng, [2024, 2019], 200)),
            *revision(3, make_record(2020, 10)),
            *revision(4, make_record(2020, 0), make_record(2020, None)),
            *revision(1, make_record(2022, 40, None, None)),
        ],
        "ncm_codes": [
            *EXAMPLE_CODES,
            *(
                ("30", "Produtos farmacêuticos"),
                ("30043", "-- OUTRAS -"),
                ("300439", " - "),
                ("3004392", None),
            ),
            *(
                ("15", "Gorduras"),
                ("1507", "ÓLEO-base de soja"),
                ("15079011", "- outras"),
                ("15079019", None),
            ),
            *(
                ("27090010", "De petróleo, óleos e oleo2"),
                ("2", "óleo"),
                ("300439290", "óleo"),
                ("", "óleo"),
            ),
        ],
        "ncm_snapshots": _make_edge_case_snapshots(),
        "ncm_successions": chain_edges
        + chain_edges[:2]
        + [(*edge, 2022) for edge in cycle_edges + irregular_edges],
        "run_requests": [
            (1, "scheduled", utc_timestamp(2024, hour=1), None),
            (2, "manual", None, None),
            *(
                (3 + index, "triggered", utc_timestamp(2021), target_year)
                for index, target_year in enumerate(
                    [
                        "2024",
                        "2012",
                        "2013",
                        "1999",
                        "",
                        " 2024",
                        "2024\n",
                        "24",
                        "٢٠٢٤",
                    ]
                )
            ),
        ],
        "roster_responses": _make_edge_case_rosters(),
        **_make_edge_case_deliveries(),
    }

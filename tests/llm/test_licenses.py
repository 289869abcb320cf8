"""Tests for license detection. The copyright holders and modified clauses are fictional."""

import textwrap
from importlib.resources import files

from quayside.llm.license_catalogue import ALL_RIGHTS_RESERVED, read_catalogue
from quayside.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

NO_LICENSE_RESULT = ([], None, False)


def wording(license_id):
    """Return the license text without its title and copyright line."""
    return (
        (files("quayside.llm") / "license_texts" / f"{license_id}.txt")
        .read_text()
        .split("\n\n", 2)[-1]
    )


def collect_license_results(spark, rows, catalogue=None):
    return {
        row.doc_id: tuple(row[1:])
        for row in scan_licenses(documents(spark, rows), catalogue).collect()
    }


def test_matching_ignores_formatting_but_not_wording(spark):
    mit, bsd = wording("MIT"), wording("BSD-3-Clause")
    spelling_variant = (
        mit.replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace(" and ", " & ")
    )
    file_header = textwrap.indent(wording("MPL-2.0").replace("https", "http"), "# ")
    cases = {
        f"MIT License\n\nCopyright (c) 2020 Ada Example\n\n{mit}": (
            ["MIT"],
            "permissive",
            True,
        ),
        textwrap.indent(
            "© 2019-2021 Example Ltd\n" + textwrap.fill(spelling_variant.upper(), 500),
            " * ",
        ): (
            ["MIT"],
            "permissive",
            True,
        ),
        textwrap.fill(mit, 10).replace("\n", "\r\n"): (["MIT"], "permissive", True),
        "Copyright 2001 Example\nAll rights reserved.\n"
        + bsd.replace("1.", "*").replace("2.", "(b)"): (
            ["BSD-3-Clause"],
            "permissive",
            True,
        ),
        mit.replace("without restriction", "for private use"): NO_LICENSE_RESULT,
        f"{mit} Not for use at sea.": NO_LICENSE_RESULT,
        "This is not released under the MIT License.": NO_LICENSE_RESULT,
        f"{generate_text(0, 50_000)}\nRELEASED under the MIT licence\n{generate_text(1, 9)}\nLicensed under CC BY-NC 4.0.": (
            ["CC-BY-NC-4.0", "MIT"],
            "non-commercial",
            False,
        ),
        f"{file_header}\nx = 1": (["MPL-2.0"], "copyleft", False),
        "// SPDX-License-Identifier: GPL-2.0-only\nint x;": (
            ["GPL-2.0"],
            "copyleft",
            False,
        ),
        "A story.\nCopyright 2020 Example. All rights reserved.": (
            [ALL_RIGHTS_RESERVED],
            "proprietary",
            False,
        ),
    } | dict.fromkeys([*EDGE_CASE_TEXTS, "-" * 100_000], NO_LICENSE_RESULT)
    assert collect_license_results(spark, enumerate(cases)) == dict(
        enumerate(cases.values())
    )


def test_custom_catalogue_with_duplicate_rows_and_null_ids(spark, tmp_path):
    (tmp_path / "Harbour-1.0.txt").write_text("Harbour Licence\n\nUse it at any quay.")
    rows = [
        (1, "use it at any QUAY"),
        (1, "use it at any QUAY"),
        (None, "Released under the MIT License."),
    ]
    actual = collect_license_results(spark, rows, read_catalogue(spark, str(tmp_path)))
    assert actual == {
        1: (["Harbour-1.0"], "unclassified", True),
        None: NO_LICENSE_RESULT,
    }


def test_empty_input(spark):
    assert collect_license_results(spark, []) == {}

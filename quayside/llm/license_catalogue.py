"""The built-in licence catalogue and the reference texts used to detect each licence."""

from __future__ import annotations

from importlib.resources import files
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Ordered from least to most restrictive. Licences outside the built-in catalogue are unclassified.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "non-commercial",
    "unclassified",
    "proprietary",
)

# Maps each SPDX identifier to its category and common aliases. "{}" is a placeholder for an optional "version" or "v".
LICENSES = {
    "CC0-1.0": ("public-domain", "CC0", "CC0 1.0 Universal"),
    "Unlicense": ("public-domain",),
    "Apache-2.0": ("permissive", "Apache License {} 2.0"),
    "BSD-2-Clause": ("permissive", "2-Clause BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "ISC": ("permissive",),
    "MIT": ("permissive",),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License {} 3", "AGPL {} 3"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "GPL-2.0": ("copyleft", "GNU General Public License {} 2", "GPL {} 2"),
    "GPL-3.0": ("copyleft", "GNU General Public License {} 3", "GPL {} 3"),
    "LGPL-2.1": ("copyleft", "GNU Lesser General Public License {} 2.1"),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License {} 3", "LGPL {} 3"),
    "MPL-2.0": ("copyleft", "Mozilla Public License {} 2.0"),
    "CC-BY-NC-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    ALL_RIGHTS_RESERVED: ("proprietary",),
}

# A one-line notice is one phrase from each group, followed by the licence name and an optional "license".
_NOTICE_PHRASES = (
    ("", "This work is", "This project is", "This software is"),
    ("licensed under", "released under", "distributed under"),
    ("", "the", "a", "the terms of the"),
)


def _generate_notices(license_id: str, aliases: list[str]) -> list[str]:
    if license_id == ALL_RIGHTS_RESERVED:
        return ["All rights reserved."]
    name_variants = sorted(
        {
            name.format(prefix)
            for name in [license_id, *aliases]
            for prefix in ("", "v", "version")
        }
    )
    sentences = [
        " ".join(parts)
        for parts in product(*_NOTICE_PHRASES, name_variants, ("", "license"))
    ]
    suffixes = ("", "-only", "-or-later") if "GPL" in license_id else ("",)
    return sentences + [
        f"SPDX-License-Identifier: {license_id}{suffix}" for suffix in suffixes
    ]


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return ``license_id`` and ``text`` for one-line notices, full short licences, and file headers of long ones."""
    entries = [
        (license_id, notice)
        for license_id, (_, *aliases) in LICENSES.items()
        for notice in _generate_notices(license_id, aliases)
    ]
    for file in (files(__package__) / "license_texts").iterdir():
        entries.append(
            (file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
        )
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*entries, strict=True))), ["license_id", "text"])
    )


def read_catalogue(spark: SparkSession, catalogue_dir: str) -> DataFrame:
    """Read a catalogue from ``<license_id>.txt`` files, such as the texts of the SPDX licence list."""
    texts_df = spark.read.text(catalogue_dir, wholetext=True, pathGlobFilter="*.txt")
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return texts_df.select(license_id.alias("license_id"), F.col("value").alias("text"))

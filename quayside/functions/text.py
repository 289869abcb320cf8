"""Text matching, plus search and cleanup of the nomenclature's Portuguese descriptions."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precomposed letters of the European scripts all lie below this code point.
_PRECOMPOSED_END = 0x2200


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether all of ``text`` matches ``pattern``. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _fold_case_and_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    ).lower()


@cache
def _spellings() -> dict[str, str]:
    """Map each unaccented lowercase character to all of its case and accent variants."""
    variants = defaultdict(str)
    for char in map(chr, range(_PRECOMPOSED_END)):
        variants[_fold_case_and_accents(char)] += char
    return dict(variants)


def contains_word(text: Column, word: str) -> Column:
    """Return whether ``text`` contains ``word`` with no adjacent letter or digit, ignoring case and accents.

    Spark has no Unicode decomposition, so each letter is expanded to a character class of its variants.
    """
    pattern = "".join(
        f"[{re.escape(_spellings().get(char, char))}]"
        for char in _fold_case_and_accents(word)
    )
    return F.regexp_replace(text, r"\p{M}", "").rlike(
        rf"(?<![\p{{L}}0-9]){pattern}(?![\p{{L}}0-9])"
    )


def clean_description(description: Column) -> Column:
    """Trim the hyphens and spaces that indicate a description's hierarchy level in the published table."""
    return F.btrim(description, F.lit(" -"))


def is_generic(description: Column) -> Column:
    """Return whether a description is just the catch-all "outros" or "outras" ("others")."""
    return is_full_match(clean_description(description), "(?i)outr[oa]s")

"""Line-level parsing of the yearly files: Latin-1, ``;``-delimited, with optional double quotes.

Spark's CSV reader applies one schema to all files and can't distinguish a missing last field from an
empty one. These expressions allow files with different headers to be validated in a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from quayside.functions.text import is_full_match

ENCODING = "ISO-8859-1"
SEPARATOR = ";"
QUOTE = '"'

# Matches a separator and the following field. Possessive quantifiers keep matching linear on long lines.
_FIELD_PATTERN = r';("(?:[^"]++|"")*+"(?=;|\z)|[^;]*+)'

# Matches the common case: every field is quoted and has no embedded separators or quotes.
_SIMPLE_QUOTED_LINE_PATTERN = r'"[^";]*+(?:";"[^";]*+)*+"'


def decode_line(raw_line: Column) -> Column:
    return F.decode(raw_line, ENCODING)


def encode_line(line: Column) -> Column:
    """Encode ``line`` as Latin-1, replacing unsupported characters with ``?``."""
    return F.encode(F.regexp_replace(line, r"[^\x00-\xFF]", "?"), ENCODING)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Separators inside quotes are treated as literal text."""
    needs_regex = line.contains(QUOTE) & ~is_full_match(
        line, _SIMPLE_QUOTED_LINE_PATTERN
    )
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(SEPARATOR), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(needs_regex, regex_fields).otherwise(F.split(line, SEPARATOR))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    is_quoted = field.startswith(QUOTE) & field.endswith(QUOTE) & (field != QUOTE)
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        is_quoted, F.replace(content, F.lit(QUOTE * 2), F.lit(QUOTE))
    ).otherwise(field)


def parse_header(header: Column) -> Column:
    return F.transform(split_fields(header), unquote)


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse digits with an optional minus sign as ``data_type``. Return null on malformed input or overflow."""
    return F.when(is_full_match(text, "-?[0-9]+"), text.try_cast(data_type))

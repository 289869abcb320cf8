"""Strict JSON parsing that never fails a job on malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(body: Column) -> Column:
    """Return whether ``body`` is exactly one complete JSON object.

    Spark ignores anything after the first value. To detect trailing content, the body is wrapped in an
    array with a sentinel that only parses as the second element if the body is exactly one value. The
    sentinel is the body's own digest, so the body cannot contain it.
    """
    digest = F.sha2(body, 256)
    wrapped = F.concat(F.lit("["), body, F.lit(',{"_end":"'), digest, F.lit('"}]'))
    parsed = F.from_json(wrapped, "array<struct<_end: string>>", _STRICT_JSON_OPTIONS)
    markers = F.transform(
        parsed,
        lambda value, i: F.when(i > 0, value["_end"]).when(value.isNotNull(), "object"),
    )
    return markers.eqNullSafe(F.array(F.lit("object"), digest))


def extract_json(body: Column, schema: StructType) -> Column:
    """Parse a JSON object with ``schema``. Missing fields and fields with mismatched types are null."""
    return F.from_json(body, schema, _STRICT_JSON_OPTIONS)

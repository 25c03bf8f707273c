"""Strict parsing of JSON response bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from snapmart.schemas import LONG, STRING, struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_json_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse `text` as exactly one well-formed JSON object matching `schema`, or return null.

    On its own, `from_json` stops after the first value and returns partial results for malformed
    input. The text is therefore wrapped in an envelope whose last field is only reached if all of
    it parses. That field is a checksum of the text, so the input cannot forge the envelope's end.
    """
    checksum = xxhash64(text)
    wrapped = concat(lit('{"values":['), text, lit('],"seal":'), checksum, lit("}"))
    envelope = struct(values=ArrayType(schema), seal=LONG, fault=STRING)

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["fault"].isNull() & (parsed["seal"] == checksum)
        return when(is_valid & (size(parsed["values"]) == 1), parsed["values"][0])

    # Use `transform` so that Spark does not re-parse the JSON for each field access.
    return transform(array(from_json(wrapped, envelope, _STRICT_JSON_OPTIONS)), unwrap)[
        0
    ]

"""Strict parsing of raw input strings into typed values.

Spark's casts are lenient: they trim spaces and accept ``2014-1`` as a date or ``1d`` as a number.
Such fields indicate malformed input, so each string must also match the exact format of its type.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_replace, split, struct, when
from pyspark.sql.types import StructField, StructType

# Regex for the accepted format of each column type.
TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i:true|false)",
}


def parse_strictly(text: Column, type_name: str, pattern: str | None = None) -> Column:
    """Cast ``text`` to ``type_name``, returning null if it is malformed or out of range."""
    if type_name == "string":
        return when(text != "", text)
    well_formed = text.rlike(rf"\A(?:{pattern or TYPE_PATTERNS[type_name]})\z")
    value = text.try_cast(type_name)
    if type_name == "double":
        well_formed &= F.abs(value) < float("inf")
    return when(well_formed, value)


def parse_record(raw_fields: Mapping[str, Column], schema: StructType) -> Column:
    """Parse raw strings, keyed by field name, into a struct matching ``schema``."""
    return struct(
        *[
            parse_strictly(raw_fields[field.name], field.dataType.simpleString()).alias(
                field.name
            )
            for field in schema
        ]
    )


def first_invalid_field(
    record: Column, raw_fields: Mapping[str, Column], schema: StructType
) -> Column:
    """Return ``bad <field>`` for the first disallowed null in a `parse_record` result, or null."""
    return coalesce(
        *[
            when(
                record[field.name].isNull()
                & ~_is_missing_value(raw_fields[field.name], field),
                f"bad {field.name}",
            )
            for field in schema
        ]
    )


def split_fields(line: Column, limit: int) -> Column:
    """Split on commas into at most ``limit`` fields, stripping enclosing double quotes."""
    unquoted = regexp_replace(line, r'(?<![^,])"([^,]*)"(?![^,])', "$1")
    return split(when(line.contains('"'), unquoted).otherwise(line), ",", limit)


def _is_missing_value(text: Column, field: StructField) -> Column:
    if not field.nullable:
        return lit(False)
    return (
        text.isin("", "NaN")
        if field.dataType.simpleString() == "double"
        else text == ""
    )

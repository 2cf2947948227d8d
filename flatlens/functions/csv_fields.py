"""Strict parsing and validation of CSV lines and fields.

Spark's CSV parser silently repairs bad quoting. These expressions detect malformed input instead, so that an invalid
line can be quarantined with a rejection reason.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

# Tokens that sources use to represent a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")

# Possessive quantifiers keep matching in linear time and constant stack space, regardless of field length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_INTEGER = r"\A-?[0-9]++\z"
_NUMBER = r"\A-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_BOOLEAN = r"(?i)\A(?:true|false)\z"


def missing_to_null(text: Column) -> Column:
    """Replace missing-value tokens with null. ``isin`` would add eight comparisons per column to the generated code."""
    return when(~array_contains(expr(f"array{MISSING_TOKENS}"), text), text)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields; return null if its quoting is malformed."""
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, transform(fields, _unquote)
    )


def opens_quoted_field(line: Column) -> Column:
    """Check whether a line could start a multiline record, i.e. it ends inside a quoted field."""
    return line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def closes_quoted_field(line: Column) -> Column:
    """Check whether a line could end a multiline record, i.e. it starts inside a quoted field."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\z')


def malformed_record_reason(fields: Column, expected_count: Column) -> Column:
    """Return the rejection reason for a ``split_fields`` result, or null if its quoting and field count are valid."""
    return when(fields.isNull(), "bad_quotes").when(
        size(fields) != expected_count, "wrong_field_count"
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def matches_type(text: Column, data_type: str) -> Column:
    """Check whether text is a plain literal of the given type (``bigint``, ``double`` or ``boolean``); null stays null."""
    if data_type == "bigint":
        return text.rlike(_INTEGER) & (
            text.isNull() | text.try_cast("bigint").isNotNull()
        )
    return text.rlike({"double": _NUMBER, "boolean": _BOOLEAN}[data_type])

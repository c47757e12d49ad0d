"""Parse a column of CSV text into lines, fields and typed values.

``from_csv`` maps fields by position and cannot report the field count, so it is unsuitable when
headers vary between files.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# An RFC 4180 quoted field. Possessive quantifiers prevent a regex stack overflow on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf",({_QUOTED_PATTERN}(?=,|\z)|[^,]*)"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_NUMERIC_NULL_VALUES = ["", "NaN"]


def split_non_empty_lines(text: Column) -> Column:
    """Split text on LF or CRLF, dropping empty lines and any leading byte-order mark."""
    return F.array_remove(F.split(text, r"\r?\n|\A\ufeff"), "")


def fields(line: Column) -> Column:
    """Split a line into unquoted fields. Quotes that do not enclose a whole field are literal."""
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN))
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED_PATTERN}\z"), unescaped).otherwise(field)


def cast_field(field: Column, data_type: str) -> Column:
    """Cast a field to 'string', 'double', 'int' or 'bigint', returning null if empty or invalid."""
    if data_type == "string":
        return F.when(field != "", field)
    value = field.try_cast(data_type)
    if data_type == "double":
        return F.when(field.rlike(_DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)
    return F.when(field.rlike(_INTEGER_PATTERN), value)


def is_null_literal(field: Column, data_type: str) -> Column:
    """Check whether a field that was cast to null is a valid null literal for ``data_type``."""
    return (
        field.isin(_NUMERIC_NULL_VALUES)
        if data_type == "double"
        else F.lit(data_type == "string")
    )

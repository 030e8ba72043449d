"""SQL expressions for parsing CSV text into typed values."""

from milepost.functions.geometry import GEOMETRY_TYPE, from_wkt
from milepost.functions.sql import literal

# Strings that represent a missing value in model exports.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

_NUMBER = r"\A[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?+[0-9]++)?+\z"
_FIELD_AND_COMMA = r'\G((?:"(?:[^"]++|"")*+")?+[^,]*+),'
_QUOTED_PREFIX_AND_SUFFIX = r'(?s)\A(?:"((?:[^"]++|"")*+)")?+(.*+)'

# A quote only opens a quoted field at the start of the field. Inside one, quotes are escaped by doubling.
_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_AND_END = rf"\G({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_ENDS_INSIDE_QUOTES = (
    rf'\A(?:(?:{_OPEN_QUOTED_FIELD}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD}\z'
)


def strip_bom(text: str) -> str:
    return f"if(startswith({text}, '﻿'), substring({text}, 2), {text})"


def ends_inside_quotes(record: str) -> str:
    """Return SQL that checks whether a record has an unterminated quoted field."""
    return (
        f"(contains({record}, '\"') AND {record} RLIKE {literal(_ENDS_INSIDE_QUOTES)})"
    )


def split_csv_records(content: str, multiline: bool = False) -> str:
    """Return SQL that splits a file into non-empty records (one per line by default), without BOM or line endings."""
    body = strip_bom(content)
    if multiline:
        records = f"array_remove(regexp_extract_all({body}, {literal(_RECORD_AND_END)}, 1), '')"
        return f"if(contains({content}, '\"'), {records}, {split_csv_records(content)})"
    return f"array_remove(split(replace({body}, '\\r\\n', '\\n'), '\\n'), '')"


def split_csv_fields(record: str) -> str:
    """Return SQL that splits a record into any number of fields. Only records with quotes take the slow regex path.

    Text after a closing quote is part of the field, and an unterminated quote is treated as literal text.
    """
    prefix, suffix = (
        f"regexp_extract(field, {literal(_QUOTED_PREFIX_AND_SUFFIX)}, {group})"
        for group in (1, 2)
    )
    unquoted = f"""CASE WHEN NOT startswith(field, '"') THEN field
        WHEN position('"', field, 2) = length(field) THEN substring(field, 2, length(field) - 2)
        ELSE replace({prefix}, '""', '"') || {suffix} END"""
    fields = f"transform(regexp_extract_all({record} || ',', {literal(_FIELD_AND_COMMA)}, 1), field -> {unquoted})"
    return f"if(contains({record}, '\"'), {fields}, split({record}, ','))"


def is_malformed_number(field: str) -> str:
    """Return SQL that checks whether a field is neither missing nor a number in decimal or scientific notation."""
    return (
        f"coalesce(NOT {cast_field(field, 'string')} RLIKE {literal(_NUMBER)}, false)"
    )


def cast_field(field: str, data_type: str) -> str:
    """Return SQL that casts a field to string, double, bigint or geometry.

    Missing values and malformed numbers become null. Casts to bigint truncate toward zero, because exports write
    codes like ``2.0``, and go through decimal so that ids wider than 53 bits stay exact.
    """
    if data_type == GEOMETRY_TYPE:
        return from_wkt(cast_field(field, "string"))
    if data_type == "string":
        return (
            f"if({field} IN ({', '.join(map(literal, NULL_MARKERS))}), NULL, {field})"
        )
    double_sql = (
        f"if({field} RLIKE {literal(_NUMBER)}, try_cast({field} AS double), NULL)"
    )
    if data_type == "double":
        return double_sql
    if data_type == "bigint":
        bigint_sql = f"try_cast(try_cast({field} AS decimal(38, 18)) AS bigint)"
        return f"CASE WHEN abs({double_sql}) < 1 THEN 0L WHEN abs({double_sql}) < 1e19D THEN {bigint_sql} END"
    raise ValueError(f"A CSV field cannot be read as {data_type}")

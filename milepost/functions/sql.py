"""Helpers for building Spark SQL strings.

Expressions that repeat across 24 hours or dozens of indicators are built as strings. Spark parses a string in one
call, whereas the equivalent tree of Column objects would take thousands of round trips to the JVM.
"""

from collections.abc import Iterable, Mapping


def literal(text: str | None) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    if text is None:
        return "string(NULL)"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted(name: str) -> str:
    """Quote an arbitrary column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_in_sql(column: str, values: Iterable[str]) -> str:
    """Return a SQL ``IN`` predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{column} IN ({in_list})" if in_list else "false"


def struct_array(rows: Iterable[Mapping[str, str]]) -> str:
    """Return SQL for an array with one struct per mapping of field names to expressions."""
    field_lists = (
        ", ".join(f"{expr} AS `{name}`" for name, expr in row.items()) for row in rows
    )
    return f"array({', '.join(f'struct({fields})' for fields in field_lists)})"


def inline_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Return SQL that explodes each input row into one row per mapping, with the mapping's keys as columns."""
    return f"inline({struct_array(rows)})"

"""Safe quoting of identifiers and literals in Spark SQL expressions."""

from __future__ import annotations

import datetime
import math
import re
from collections.abc import Iterable

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ .,:/+-]*")


def quote(name: str) -> str:
    """Quote a column name, escaping any backticks in it."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | bool | datetime.date | None) -> str:
    """Format a Python value as a SQL literal.

    Strings with special characters are hex-encoded as UTF-8, so that neither escape settings nor
    ``${...}`` substitution can alter them. The optimizer constant-folds them back into strings.
    """
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return f"({value}L)"
    if isinstance(value, float):
        return (
            f"({float(value)!r}D)"
            if math.isfinite(value)
            else f"double('{float(value)}')"
        )
    if isinstance(value, datetime.datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, datetime.date):
        return f"DATE'{value.isoformat()}'"
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def double_array_literal(values: Iterable[float]) -> str:
    """Build a constant array of doubles from one string token, so long arrays parse quickly."""
    text = ",".join(repr(float(value)) for value in values)
    return (
        f"CAST(split('{text}', ',') AS ARRAY<DOUBLE>)"
        if text
        else array_of([], "DOUBLE")
    )


def array_of(items: Iterable[str], empty_type: str = "STRING") -> str:
    """Build an array of expressions, using ``empty_type`` as the element type if it is empty."""
    items_sql = ", ".join(items)
    return (
        f"array({items_sql})" if items_sql else f"CAST(array() AS ARRAY<{empty_type}>)"
    )


def struct_of(**fields: str) -> str:
    """Build a struct from named expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def is_in(value: str, constants: Iterable) -> str:
    """Build an ``IN`` predicate, or ``FALSE`` if ``constants`` is empty."""
    in_list = ", ".join(map(literal, constants))
    return f"({value} IN ({in_list}))" if in_list else "FALSE"


def full_match(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    anchored = r"\A(?:" + pattern + r")\z"
    return f"rlike({text}, {literal(anchored)})"

"""Helpers for building SQL expressions with safely escaped identifiers and literals."""

import math
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

_PLAIN_TEXT = re.compile(r"[\w .,()/#<>-]*", re.ASCII)


def quote(name: str) -> str:
    """Quote a column name as an identifier. One-hot names may contain spaces, dots or slashes."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | None) -> str:
    """Format a value as a SQL literal. Doubles keep full precision; strings are injection-safe."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        if _PLAIN_TEXT.fullmatch(value):
            return f"'{value}'"
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, int):
        return f"({value}L)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"struct({', '.join(to_select_exprs(fields))})"


def struct_of(columns: Iterable[str]) -> str:
    """Build a struct from the named columns. Struct comparison is field by field and null-safe."""
    return f"struct({', '.join(map(quote, columns))})"


def literal_at(values: Iterable[str | int | float | None], index: str) -> str:
    """Select the literal at the 0-based ``index`` in ``values``."""
    return f"{array(map(literal, values))}[{index}]"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. An empty input evaluates to false."""
    return "(" + (" OR ".join(conditions) or "false") + ")"


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Format each entry as ``expression AS name`` for use in ``selectExpr``."""
    return [
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    ]


def to_named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument for use in ``agg`` or ``select``."""
    return [expr(expression) for expression in to_select_exprs(expressions)]

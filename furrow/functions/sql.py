"""Helpers for building Spark SQL strings.

Expressions that span many columns are built as SQL because a string takes one JVM call, while the
equivalent ``Column`` tree takes several calls per node.
"""

from collections.abc import Iterable, Sequence


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float) -> str:
    """Format a finite number as a full-precision double literal."""
    return f"({float(value)!r}D)"


def text(value: str) -> str:
    """Format a string literal, hex-encoding values that the parser would unescape or substitute."""
    if any(char in value for char in "'\\$"):
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    return f"'{value}'"


def array(items: Iterable[str], element_type: str = "DOUBLE") -> str:
    """Build an array expression, cast so that it has the right type even when empty."""
    return f"CAST(array({', '.join(items)}) AS ARRAY<{element_type}>)"


def string_array_sql(values: Iterable[str]) -> str:
    """Build an array of string literals."""
    return array(map(text, values), "STRING")


def total(terms: Sequence[str]) -> str:
    """Sum one or more expressions as a balanced binary tree to limit expression depth."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"

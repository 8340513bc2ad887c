"""Quoting helpers for SQL expressions.

The transformations shared by most jobs are written as SQL strings. A string takes one Py4J call to reach
the JVM, whereas building the same expression from Column objects takes hundreds.
"""

import re
from collections.abc import Iterable


def literal(text: str) -> str:
    """Quote text as a SQL literal. Text with special characters is hex-encoded, as escaping depends on parser settings."""
    return (
        f"'{text}'"
        if re.fullmatch(r"[\w .,:()/+-]*", text)
        else f"string(X'{text.encode().hex()}')"
    )


def quote_identifier(name: str) -> str:
    """Quote a column name. Safe for scraped text containing dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_in(expression: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate over string values, or ``false`` if there are none."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"

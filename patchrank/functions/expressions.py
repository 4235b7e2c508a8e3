"""Helpers for writing Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

Scalar = str | int | float | bool | date | datetime | None


def sql_literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. Datetimes use TIMESTAMP_NTZ to avoid session time zone conversion."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # The brace is escaped because Spark substitutes ${...} even inside quotes.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
            + "'"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value)


def sql_literal_list(values: Iterable[Scalar]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(sql_literal(value) for value in values)


def columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for methods such as ``agg`` that do not accept expression strings."""
    return [expr(expression) for expression in expressions]


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` once no matter how often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def case_when(conditions: dict[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {sql_literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {sql_literal(otherwise)} END"


def is_in(value: str, choices: Iterable[Scalar]) -> str:
    """Check whether the value is in ``choices``; false for null. This form supports predicate pushdown."""
    literals = sql_literal_list(choices)
    return f"({value} IS NOT NULL AND {value} IN ({literals}))" if literals else "false"


def is_at_or_before(timestamp: str, cutoff: datetime | None) -> str:
    """Check whether the timestamp is at or before the cutoff; always true if there is no cutoff."""
    return f"{timestamp} <= {sql_literal(cutoff)}" if cutoff else "true"


def ordinal_position(value: str, order: tuple[str, ...]) -> str:
    """Return the value's zero-based index in ``order``. Unlisted values and nulls rank last."""
    branches = " ".join(
        f"WHEN {sql_literal(item)} THEN {index}" for index, item in enumerate(order)
    )
    return f"CASE {value} {branches} ELSE {len(order)} END"


def rounded_ratio(numerator: str, denominator: str, decimal_places: int) -> str:
    """Return a ratio of counts rounded half up, or null if the denominator is zero.

    Integer arithmetic avoids floating-point error when rounding ties.
    """
    scale = 10**decimal_places
    return f"((2L * ({numerator}) * {scale} + ({denominator})) div nullif(2L * ({denominator}), 0)) / {scale}D"

"""Small general-purpose column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    when,
)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that a downstream filter does not re-evaluate it.

    Predicate pushdown inlines a projected expression into the filter, but Spark cannot push the
    filter through a generator. Use at most one such column per ``select``.
    """
    return explode(array(expr))


def zero_if_null(column: Column | str) -> Column:
    """Replace null values with 0."""
    return coalesce(column, lit(0))


def positive_or_null(column: str) -> Column:
    """Return the column's value if it is positive, otherwise null."""
    return when(col(column) > 0, col(column))


def sum_where(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, col(column)).otherwise(0))


def mean_where(condition: Column, column: str) -> Column:
    """Average ``column`` over the rows matching ``condition``, returning null if none match."""
    return avg(when(condition, col(column)))


def array_sum(array_expr: str) -> Column:
    """Sum the elements of a SQL array expression. Null elements count as 0, and a null array sums to 0."""
    return F.expr(
        f"coalesce(aggregate({array_expr}, 0L, (total, counter) -> total + coalesce(counter, 0)), 0)"
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. The result is exact even beyond double precision."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))

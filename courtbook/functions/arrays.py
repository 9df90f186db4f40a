"""Helpers for array columns."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, get, lit, transform


def find_first(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that satisfies `predicate`, or null."""
    return get(F.filter(array, predicate), 0)


def coalesce_array(array: Column) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(array, F.array())


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches.
    """
    return transform(F.array(value), func)[0]


def explode_values(values: Iterable[object]) -> Column:
    """Explode a list of literals, repeating each input row once per value."""
    return explode(lit(list(values)))

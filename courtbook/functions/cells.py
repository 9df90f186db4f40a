"""Parse numbers from HTML table cells. Invalid or overflowing values become null."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    nanvl,
    regexp_extract_all,
    replace,
    try_add,
    try_multiply,
)

# Plain ASCII notation only: a direct cast would also accept "inf", "nan" and "5f".
_NUMBER_PATTERN = r"([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
_PAIR_PATTERN = r"([0-9]+)\s*-\s*([0-9]+)"


def cell_at(cells: Column, position: int) -> Column:
    """Return the cell at zero-based `position`, or an empty string if the row is too short."""
    return coalesce(get(cells, position), lit(""))


def _extract_full_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract `group` if `pattern` matches all of `text`, ignoring outer whitespace; else null."""
    return get(regexp_extract_all(text, lit(rf"(?U)\A\s*{pattern}\s*\z"), group), 0)


def as_integer(text: Column) -> Column:
    """Parse an integer, dropping commas and truncating toward zero: "1,234" is 1234, "12.9" is 12."""
    return (
        _extract_full_match(replace(text, lit(",")), _NUMBER_PATTERN)
        .cast("double")
        .try_cast("int")
    )


def as_real(text: Column) -> Column:
    """Parse a double, dropping any percent sign without rescaling: "45.5%" is 45.5."""
    value = _extract_full_match(replace(text, lit("%")), _NUMBER_PATTERN).cast("double")
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    return nanvl(value % math.inf, lit(None))


def parse_int_pair(text: Column) -> tuple[Column, Column]:
    """Parse two integers from text like "95-269": shot counts, a win-loss record or a score."""
    first, second = (
        _extract_full_match(text, _PAIR_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return first, second


def as_height(text: Column) -> Column:
    """Convert a feet-inches string to total inches: "6-1" is 73."""
    feet, inches = parse_int_pair(text)
    return try_add(try_multiply(feet, lit(12)), inches)

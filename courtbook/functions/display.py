"""Format values for display, using a dash for missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, floor, lit, when
from pyspark.sql.types import DecimalType

from courtbook.functions.text import blank_to_null

DASH = "\N{EM DASH}"


def format_or_dash(value: Column) -> Column:
    """Cast `value` to a string, returning a dash if it is null or empty."""
    return coalesce(blank_to_null(value.cast("string")), lit(DASH))


def format_stat(value: Column, digits: int = 1) -> Column:
    """Format a number with exactly `digits` decimal places, rounding half away from zero."""
    return format_or_dash(value.try_cast(DecimalType(18, digits)))


def format_height(inches: Column) -> Column:
    """Format a height as feet and inches: 73 is "6-1". The site uses 0 for an unknown height."""
    return format_or_dash(
        when(inches > 0, format_pair(floor(inches / 12), inches % 12))
    )


def format_pair(first: Column, second: Column) -> Column:
    """Format a record or score such as "18-4", using a dash for either missing value."""
    return concat_ws("-", format_or_dash(first), format_or_dash(second))


def player_label(full_name: Column, person_key: Column) -> Column:
    """Return the player's name, falling back to their key if the name is null or empty."""
    return coalesce(blank_to_null(full_name), person_key)

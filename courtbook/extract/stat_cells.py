"""Parse rows of box score cells from team and profile pages."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import get

from courtbook.extract.tables import Fields
from courtbook.functions.cells import as_integer, parse_int_pair, as_real
from courtbook.schemas.messages import STAT_FIELDS
from courtbook.schemas.types import DOUBLE

# Field names for the cells after the first, in order. A tuple denotes a pair such as "95-269".
TEAM_LAYOUT = (
    "games_played",
    "minutes",
    "minutes_per_game",
    ("three_made", "three_attempted"),
    "three_pct",
    ("fg_made", "fg_attempted"),
    "fg_pct",
    ("ft_made", "ft_attempted"),
    "ft_pct",
    ("offensive_reb", "defensive_reb"),
    "total_rebounds",
    "rebounds_pg",
    "personal_fouls",
    "assists",
    "turnovers",
    "blocks",
    "steals",
    "points",
    "points_pg",
)
PROFILE_LAYOUT = (
    ("games_played", "games_started"),
    "minutes",
    "minutes_per_game",
    ("three_made", "three_attempted"),
    "three_pct",
    ("fg_made", "fg_attempted"),
    "fg_pct",
    ("ft_made", "ft_attempted"),
    "ft_pct",
    "total_rebounds",
    "rebounds_pg",
    "personal_fouls",
    "assists",
    "turnovers",
    "blocks",
    "steals",
    "points",
    "points_pg",
)


def parse_stat_cells(cells: Column, layout: Sequence[str | tuple[str, str]]) -> Fields:
    """Parse a row into numeric fields using `layout`. Missing or invalid cells become null."""
    fields = {}
    for position, entry in enumerate(layout, start=1):
        text = get(cells, position)
        if isinstance(entry, tuple):
            fields.update(zip(entry, parse_int_pair(text)))
        else:
            fields[entry] = (
                as_real(text) if STAT_FIELDS[entry] == DOUBLE else as_integer(text)
            )
    return fields

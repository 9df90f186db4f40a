"""Extract the name, biography, playing career and season statistics from a profile page.

The expressions read the `text`, `text_lines`, `bolds` and `tables` columns from `parse_pages`.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lower, size

from courtbook.extract.stat_cells import PROFILE_LAYOUT, parse_stat_cells
from courtbook.extract.tables import (
    Fields,
    Section,
    all_of,
    body_rows,
    first_link_in_cell,
    header,
    header_contains,
    labelled_body_rows,
    find_table_by_labels,
)
from courtbook.functions.arrays import find_first
from courtbook.functions.cells import as_height
from courtbook.functions.text import blank_to_null, first_match, strip
from courtbook.functions.urls import url_param
from courtbook.league import SITE_BANNER, STAT_TYPES
from courtbook.schemas.messages import PLAYER_LINE
from courtbook.schemas.types import null_of

# Patterns for the page intro: "NAME from TOWN, XX, Guard 6-1 Highschool: SCHOOL".
_NAME_LINE_PATTERN = r"(?md)^([A-Z][^\n]+)\nfrom\s"
_HOMETOWN_PATTERN = r"from\s+([A-Za-z .'\-]+,\s*[A-Z]{2})"
_POSITION_AND_HEIGHT_PATTERN = (
    r"from\s+[A-Za-z .'\-]+,\s*[A-Z]{2}\s*,?\s*([A-Za-z/ ]+?)\s+([0-9]+\s*-\s*[0-9]+)"
)
_HIGH_SCHOOL_PATTERN = (
    r"Highschool:\s*([^|]+?)(?:\s+Awards received:|\s+Playing career:|$)"
)

# Bold text that belongs to the site's navigation.
_NAVIGATION_LABELS = (SITE_BANNER, "Search")


def player_name() -> Column:
    """Extract the name above "from ...", or else the first multi-word, non-navigation bold text."""

    def is_name_candidate(text: Column) -> Column:
        return all_of(
            [text.contains(" "), *[~text.contains(word) for word in _NAVIGATION_LABELS]]
        )

    return coalesce(
        strip(first_match(col("text_lines"), _NAME_LINE_PATTERN)),
        find_first(col("bolds"), is_name_candidate),
    )


def player_bio() -> Fields:
    """Extract hometown, position, height and school. Position and height only match as a pair."""
    text = col("text")
    height = first_match(text, _POSITION_AND_HEIGHT_PATTERN, 2)
    return {
        "hometown": strip(first_match(text, _HOMETOWN_PATTERN)),
        "position": strip(first_match(text, _POSITION_AND_HEIGHT_PATTERN, 1)),
        "height_raw": height,
        "height_inches": as_height(height),
        "high_school": strip(first_match(text, _HIGH_SCHOOL_PATTERN), " ,;"),
    }


def career() -> Section:
    """Extract the seasons played, taking the team key and gender from each team link."""

    def parse_career_row(row: Column) -> Fields:
        cells = row["cells"]
        link = first_link_in_cell(row, 1)
        details = (
            "jersey_number",
            "eligibility",
            "team_finish",
            "league_record",
            "overall_record",
        )
        return {
            "season": blank_to_null(cells[0]),
            "team_display": blank_to_null(cells[1]),
            "team_key": url_param(link, "Team"),
            "gender": url_param(link, "Gender"),
            **{
                name: get(cells, position)
                for position, name in enumerate(details, start=2)
            },
        }

    return Section(
        body_rows(find_table_by_labels("career"), lambda cells: size(cells) >= 4),
        parse_career_row,
    )


def stat_lines(stat_types: Sequence[str] = STAT_TYPES) -> Section:
    """Extract the season rows from the stat tables, excluding totals.

    The tables share the same header, so `stat_type` is assigned by table position.
    """

    def is_stat_table(table: Column) -> Column:
        return (get(header(table), 0) == "season") & header_contains(table, "gp")

    def is_season_row(cells: Column) -> Column:
        label = get(cells, 0)
        return (label != "") & ~lower(label).startswith("total")

    def parse_stat_line(row: Column) -> Fields:
        stats = parse_stat_cells(row["cells"], PROFILE_LAYOUT)
        extracted = {"season": row["cells"][0], "stat_type": row["label"], **stats}
        # Profile pages do not split offensive and defensive rebounds, so those fields are null.
        return {
            field.name: (
                extracted[field.name] if field.name in extracted else null_of(field)
            )
            for field in PLAYER_LINE
        }

    tables = F.filter("tables", is_stat_table)
    return Section(
        labelled_body_rows(tables, stat_types, is_season_row), parse_stat_line
    )

"""Extract the coach, league, records, roster, schedule and player statistics from a team page.

The expressions read the `text` and `tables` columns from `parse_pages`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    exists,
    get,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from courtbook.extract.stat_cells import TEAM_LAYOUT, parse_stat_cells
from courtbook.extract.tables import (
    Fields,
    Section,
    all_of,
    body_rows,
    first_link_in_cell,
    header,
    labelled_body_rows,
    alias_fields,
    numbered_rows,
    find_table_by_labels,
)
from courtbook.functions.arrays import bind, find_first
from courtbook.functions.cells import as_height, parse_int_pair, as_real, cell_at
from courtbook.functions.text import blank_to_null, first_match, regex_literal, strip
from courtbook.functions.urls import url_param
from courtbook.league import DIVISIONS, RECORD_SCOPES

# Patterns for the head coach and league labels in the page text.
_HEAD_COACH_PATTERN = (
    r"Head\s*Coach:\s*([^\n]+?)(?:Other\s*staff|Assistant Coach|League:|Website:|$)"
)
_LEAGUE_LABEL_PATTERN = r"League:\s*"

# Keywords that identify schedule header rows, and a mapping from marker keyword to section name.
# Order matters: the first keyword that a marker contains determines its section.
_SCHEDULE_HEADER = ("date", "opponent", "result")
_SECTIONS = {
    "non-conference": "non_conference",
    "playoff": "playoff",
    "conference": "conference",
}

# Scopes of the stat tables, in page order.
STAT_SCOPES = ("overall", "league")


def team_header() -> Fields:
    """Extract `head_coach`, plus `league` and `division` if the page names the crawled league."""
    text = col("text")
    league_pattern = concat(
        lit(f"(?U){_LEAGUE_LABEL_PATTERN}"),
        regex_literal(col("league")),
        lit(rf"\s*({'|'.join(DIVISIONS)})?"),
    )
    return {
        "head_coach": regexp_replace(
            strip(first_match(text, _HEAD_COACH_PATTERN)), r",+\z", ""
        ),
        "league": when(regexp_like(text, league_pattern), col("league")),
        "division": blank_to_null(
            call_function("regexp_extract", text, league_pattern)
        ),
    }


def team_record() -> Column:
    """Parse the record table's value row into one record per scope, four consecutive cells each."""

    def parse_record(cells: Column, start: int) -> Column:
        win_loss, pct, points, per_game = (
            get(cells, start + offset) for offset in range(4)
        )
        fields = {
            **dict(zip(("wins", "losses"), parse_int_pair(win_loss))),
            "pct": as_real(pct),
            **dict(zip(("points_for", "points_against"), parse_int_pair(points))),
            "ppg_raw": blank_to_null(per_game),
        }
        return struct(*alias_fields(fields))

    def parse_records_by_scope(cells: Column) -> Column:
        return struct(
            *[parse_record(cells, 4 * i).alias(s) for i, s in enumerate(RECORD_SCOPES)]
        )

    return bind(get(find_table_by_labels("record"), 2)["cells"], parse_records_by_scope)


def roster() -> Section:
    """Extract the roster, taking each player's key from the link on their name."""

    def parse_roster_row(row: Column) -> Fields:
        jersey, name, position, height, eligibility, hometown, school = (
            blank_to_null(get(row["cells"], index)) for index in range(7)
        )
        link = first_link_in_cell(row, 1)
        return {
            "jersey_number": jersey,
            "full_name": name,
            "person_key": coalesce(
                url_param(link, "Person"), url_param(link, "person")
            ),
            "position": position,
            "height_raw": height,
            "height_inches": as_height(height),
            "eligibility": eligibility,
            "hometown": hometown,
            "high_school": school,
        }

    return Section(
        body_rows(find_table_by_labels("roster"), lambda cells: size(cells) >= 7),
        parse_roster_row,
    )


def _is_schedule_header(row: Column) -> Column:
    text = lower(array_join(row["cells"], " "))
    return all_of([text.contains(word) for word in _SCHEDULE_HEADER])


def _is_section_marker(row: Column) -> Column:
    return (size(row["cells"]) == 1) & get(row["cells"], 0).contains("---")


def _section_for_row(row: Column, markers: Column) -> Column:
    """Return the section name from the nearest marker preceding `row`."""
    preceding_markers = F.filter(
        markers, lambda marker: marker["row_idx"] < row["row_idx"]
    )

    def classify_marker(text: Column) -> Column:
        matches = [when(text.contains(word), name) for word, name in _SECTIONS.items()]
        return coalesce(*matches, when(text.isNull(), "regular").otherwise("other"))

    return bind(
        lower(try_element_at(preceding_markers, lit(-1))["cells"][0]), classify_marker
    )


def schedule() -> Section:
    """Extract the team's games, assigning sections from marker rows such as "--- Playoffs ---"."""

    def is_game_row(row: Column) -> Column:
        return (size(row["cells"]) >= 5) & ~_is_schedule_header(row)

    def assign_game_sections(rows: Column) -> Column:
        return bind(
            F.filter(rows, _is_section_marker),
            lambda markers: transform(
                F.filter(rows, is_game_row),
                lambda row: row.withField("section", _section_for_row(row, markers)),
            ),
        )

    def parse_game_row(row: Column) -> Fields:
        date, location, opponent, result, score, _, comment = (
            cell_at(row["cells"], i) for i in range(7)
        )
        return {
            "section": row["section"],
            "date_raw": date,
            "location": location,
            "opponent_raw": opponent,
            "result": result,
            **dict(zip(("team_score", "opponent_score"), parse_int_pair(score))),
            "score_raw": score,
            "comment": comment,
        }

    table = find_first(col("tables"), lambda rows: exists(rows, _is_schedule_header))
    return Section(bind(numbered_rows(table), assign_game_sections), parse_game_row)


def _stat_rows() -> Column:
    def is_stat_table(table: Column) -> Column:
        cells = header(table)
        return (F.slice(cells, 1, 2) == lit(["player", "gp"])) & (size(cells) > 5)

    tables = F.filter("tables", is_stat_table)
    return labelled_body_rows(tables, STAT_SCOPES, lambda cells: get(cells, 0) != "")


def _parse_stat_line(row: Column) -> Fields:
    return {
        "player_name": row["cells"][0],
        **parse_stat_cells(row["cells"], TEAM_LAYOUT),
    }


def stat_lines() -> Section:
    """Extract every named row from both stat tables, including totals, with its table's `scope`."""
    return Section(
        _stat_rows(), lambda row: {"scope": row["label"], **_parse_stat_line(row)}
    )

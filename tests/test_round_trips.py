"""Render synthetic records as messy HTML and check that extraction recovers them exactly."""

import random
from html import escape
from urllib.parse import quote, quote_plus

import pytest

from courtbook.extract.messages import build_messages
from courtbook.league import DIVISIONS, RECORD_SCOPES, STAT_TYPES
from courtbook.schemas.messages import GAME_MESSAGE, PROFILE_MESSAGE, TEAM_MESSAGE
from courtbook.schemas.tables import SITE_PAGES
from tests.support import pages
from tests.support.frames import collect_dicts, make_df

NAMES = ["Al O'Bo", "Cy van Do-Li", "Zoë Ng", 'A&T <North> "B"', "X 100% + #1?"]
SHOT_COLUMNS = [
    (f"{shot}_made", f"{shot}_attempted", f"{shot}_pct")
    for shot in ("three", "fg", "ft")
]
GAME_TYPE_BY_SECTION = {
    "Non-Conference": "non_conference",
    "Playoff": "playoff",
    "Friendly": "other",
}


class CellGenerator:
    """Generate random values, store them in the expected record and render them as HTML cells."""

    def __init__(self, seed: int):
        self.pick = random.Random(seed).choice

    def text(self, record: dict, field: str, blank: str | None = None) -> str:
        record[field] = self.pick([blank, *NAMES])
        return escape(record[field] or "")

    def count(self, record: dict, field: str) -> str:
        value = record[field] = self.pick([None, 0, 7, 1234])
        return self.pick(["", "-", "DNP", "inf"]) if value is None else f"{value:,}"

    def real(self, record: dict, field: str) -> str:
        value = record[field] = self.pick([None, 0.0, 0.75, 45.5, 100.0])
        return (
            "5f" if value is None else self.pick([f"{value}%", str(value).lstrip("0")])
        )

    def pair(self, record: dict, first_field: str, second_field: str) -> str:
        values = record[first_field], record[second_field] = self.pick(
            [(None, None), (0, 0), (95, 269)]
        )
        return (
            "80-71 OT"
            if None in values
            else self.pick(["{}-{}", "{} - {}"]).format(*values)
        )

    def link(self, record: dict, text: str, **field_by_param: str) -> str:
        is_linked = self.pick([False, True, True])
        encode = self.pick([quote, quote_plus])
        record.update(
            {
                field: self.pick(NAMES) if is_linked else None
                for field in field_by_param.values()
            }
        )
        if not is_linked:
            return text
        query = [
            f"{param}={encode(record[field])}"
            for param, field in field_by_param.items()
        ]
        return pages.link(self.pick(["&", "&amp;"]).join(["x=1", *query]), text)

    def box_score(self, stats: dict, split_rebounds: bool) -> list[str]:
        cells = [self.count(stats, "minutes"), self.real(stats, "minutes_per_game")]
        for made, attempted, pct in SHOT_COLUMNS:
            cells += [self.pair(stats, made, attempted), self.real(stats, pct)]
        stats.update(offensive_reb=None, defensive_reb=None)
        if split_rebounds:
            cells.append(self.pair(stats, "offensive_reb", "defensive_reb"))
        cells += [self.count(stats, "total_rebounds"), self.real(stats, "rebounds_pg")]
        count_fields = [
            "personal_fouls",
            "assists",
            "turnovers",
            "blocks",
            "steals",
            "points",
        ]
        return [
            *cells,
            *[self.count(stats, field) for field in count_fields],
            self.real(stats, "points_pg"),
        ]

    def records(self, **common_fields: str) -> list[dict]:
        return [dict(common_fields) for _ in range(self.pick([0, 1, 4]))]

    def table(self, header: str, rows: list[list[str]]) -> str:
        cell_template = self.pick(
            ["<td>{}</td>", "<TD NOWRAP>{}", "<th>&nbsp;<i>{}</i> <!-- <td> --></th>"]
        )
        row_template = self.pick(["<tr>{}</tr>\r\n", "<TR>{}"])
        body = [
            row_template.format("".join(map(cell_template.format, cells)))
            for cells in [header.split(";"), *rows]
        ]
        return f"<script>'<table>'</script><table><tbody>{''.join(body)}</table>"


def team_page(generator: CellGenerator) -> tuple[dict, dict]:
    record = {scope: {} for scope in RECORD_SCOPES}
    record_cells = []
    for scope_record in record.values():
        record_cells += [
            generator.pair(scope_record, "wins", "losses"),
            generator.real(scope_record, "pct"),
        ]
        record_cells += [
            generator.pair(scope_record, "points_for", "points_against"),
            generator.text(scope_record, "ppg_raw"),
        ]

    def build_roster_row(entry: dict) -> list[str]:
        name = generator.link(
            entry, generator.text(entry, "full_name"), Person="person_key"
        )
        entry["height_raw"], entry["height_inches"] = generator.pick(
            [("6-1", 73), ("185cm", None)]
        )
        leading_cells = [
            generator.text(entry, "jersey_number"),
            name,
            generator.text(entry, "position"),
        ]
        trailing_cells = [
            generator.text(entry, field)
            for field in ("eligibility", "hometown", "high_school")
        ]
        return [*leading_cells, entry["height_raw"], *trailing_cells]

    def build_schedule_row(game: dict) -> list[str]:
        fields = ("date_raw", "location", "opponent_raw", "result")
        game["score_raw"] = generator.pair(game, "team_score", "opponent_score")
        trailing_cells = [
            game["score_raw"],
            "Stats",
            generator.text(game, "comment", blank=""),
        ]
        return [
            *[generator.text(game, field, blank="") for field in fields],
            *trailing_cells,
        ]

    def build_stats_row(stats: dict) -> list[str]:
        name = generator.text(stats, "player_name", blank="Totals")
        return [
            name,
            generator.count(stats, "games_played"),
            *generator.box_score(stats, True),
        ]

    schedule, schedule_rows = [], []
    for title, section in GAME_TYPE_BY_SECTION.items():
        games = generator.records(section=section)
        schedule += games
        schedule_rows += [[f"--- {title} Games ---"], *map(build_schedule_row, games)]
    message = {
        "head_coach": generator.pick(NAMES),
        "league": "NRTH",
        "division": generator.pick([None, *DIVISIONS]),
        "record": record,
        "roster": generator.records(),
        "schedule": schedule,
        "season_stats_overall": generator.records(),
        "season_stats_league": generator.records(),
    }
    html = [
        f"<b>Head Coach:</b> {escape(message['head_coach'])},",
        f"<br>League:&nbsp;NRTH {message['division'] or ''}",
        generator.table(pages.RECORD_HEADER, [["W-L"], record_cells]),
        generator.table(
            pages.ROSTER_HEADER, [*map(build_roster_row, message["roster"])]
        ),
        generator.table(pages.SCHEDULE_HEADER, schedule_rows),
        generator.table(
            pages.TEAM_STATS_HEADER,
            [*map(build_stats_row, message["season_stats_overall"])],
        ),
        generator.table(
            pages.TEAM_STATS_HEADER,
            [*map(build_stats_row, message["season_stats_league"])],
        ),
    ]
    return pages.team_page("".join(html)), message


def profile_page(generator: CellGenerator) -> tuple[dict, dict]:
    def build_career_row(stint: dict) -> list[str]:
        name = generator.text(stint, "team_display")
        team = generator.link(stint, name, Team="team_key", Gender="gender")
        fields = (
            "jersey_number",
            "eligibility",
            "team_finish",
            "league_record",
            "overall_record",
        )
        details = [generator.text(stint, field, blank="") for field in fields]
        return [generator.text(stint, "season"), team, *details]

    def build_stats_row(stats: dict) -> list[str]:
        games = generator.pair(stats, "games_played", "games_started")
        return [
            generator.text(stats, "season", "2025-26"),
            games,
            *generator.box_score(stats, False),
        ]

    bio = {
        "hometown": generator.pick(["Oak, ON", "St. O'ak-Elm,BC"]),
        "position": generator.pick(["Guard", "Guard/Forward", "Point Guard"]),
        "height_raw": generator.pick(["5-11", "5 - 11"]),
        "height_inches": 71,
        "high_school": generator.pick(NAMES),
    }
    name = generator.pick(NAMES)
    career = generator.records()
    stat_groups = [generator.records(stat_type=stat_type) for stat_type in STAT_TYPES]
    html = [
        f"<b>{escape(name)}</b> from {bio['hometown']}, {bio['position']} {bio['height_raw']}",
        f"<i>Highschool:</i> {escape(bio['high_school'])} ;<h3>Playing career:</h3>",
        generator.table(pages.CAREER_HEADER, [*map(build_career_row, career)]),
        *[
            generator.table(
                pages.PROFILE_STATS_HEADER, [*map(build_stats_row, group), ["Total"]]
            )
            for group in stat_groups
        ],
    ]
    season_stats = [stats for group in stat_groups for stats in group]
    message = {
        "full_name": name,
        "bio": bio,
        "career": career,
        "season_stats": season_stats,
    }
    return pages.profile_page("".join(html)), message


def game_page(generator: CellGenerator) -> tuple[dict, dict]:
    game = {}
    cells = [
        generator.text(game, "date_raw", blank=""),
        generator.text(game, "location", blank=""),
        "",
    ]
    for side in ("winner", "loser"):
        cells += [
            generator.text(game, f"{side}_display"),
            generator.count(game, f"{side}_score"),
        ]
    cells += [
        generator.link(game, "Stats", Gameid="game_id"),
        generator.text(game, "comment", ""),
    ]
    return pages.build_game_page(generator.table(pages.GAMES_HEADER, [cells])), game


@pytest.mark.parametrize(
    ("kind", "make_page"),
    [
        (TEAM_MESSAGE, team_page),
        (PROFILE_MESSAGE, profile_page),
        (GAME_MESSAGE, game_page),
    ],
    ids=["team", "profile", "game"],
)
def test_records_round_trip_through_html(spark, kind, make_page):
    rendered_pages, expected = zip(
        *[make_page(CellGenerator(seed)) for seed in range(40)]
    )
    messages_df = build_messages(
        make_df(spark, SITE_PAGES, rendered_pages), kind
    ).orderBy("page_id")
    assert collect_dicts(messages_df.select(*expected[0])) == list(expected)

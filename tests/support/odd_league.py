"""Synthetic league data with nulls, duplicates, ties, malformed values and skewed keys."""

import random
from datetime import date, timedelta
from decimal import Decimal
from functools import cache

from courtbook.league import GENDERS, STAT_TYPES
from courtbook.schemas import tables
from courtbook.schemas.messages import LEAGUE_TOPICS
from courtbook.schemas.types import DATE, DOUBLE, INT, PERCENT, RATE, TEXT, TIMESTAMP
from tests.support.frames import at
from tests.support.messages import delivery, game, profile, team
from tests.support.pages import build_roster_html, team_page

SEASONS = ["2023-24", "2024-25", "2025-26"]
TEAMS = ["Elm", "Elm", "Elm", "elm", "Elm ", "A&T *~", "Élan", "Fir/Oak"]
PEOPLE = ["", "o'day", "é b", *[f"p{number}" for number in range(25)]]

_VALUES = {
    TEXT: [None, "", "x", "X", "Hill HS", "é \xa0"],
    INT: [None, 0, 1, 7, 73, -3, 2**31 - 1],
    DOUBLE: [
        None,
        0.0,
        0.8185,
        2.675,
        -1.005,
        100.0,
        999.994,
        50.0,
        12.5,
        33.3,
        7.0,
        1.5,
    ],
    PERCENT: [
        None,
        Decimal("0.000"),
        Decimal("0.050"),
        Decimal("45.450"),
        Decimal("100.000"),
    ],
    RATE: [None, Decimal("0.00"), Decimal("1.10"), Decimal("10.45"), Decimal("999.99")],
    DATE: [None, *[date(2025, 12, 28) + timedelta(days) for days in range(8)]],
    TIMESTAMP: [at(1)],
}
_VALUES_BY_NAME = {
    "gender": [*GENDERS, "MBB"],
    "season": [*SEASONS, "2025-26"],
    "team_key": TEAMS,
    "person_key": PEOPLE,
    "stat_type": [*STAT_TYPES, "regular", "regular"],
    "league": ["NRTH", "NRTH", "NRTH", "STH&"],
    "division": [None, "", "East", "West"],
    "display_name": ["Elm", "ELM", "Élan", "Fir  Oak"],
    "full_name": ["", "Al Bo", "Cy Do"],
    "jersey_number": [None, "0", "00", "2", "10"],
    "winner_team_key": [None, " ", "Elm", "Elm", "Élan", "fir oak", "Club"],
    "loser_team_key": [None, "Elm", "ÉLAN", "Élan", "Club", "Club", "Club"],
}
_SCRAPE_TIMESTAMPS = [
    None,
    "soon",
    "2026-02-30T06:00:00Z",
    "2026-02-03T01:00:00-05:00",
    *map(at, range(1, 14)),
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "timeout",
    '{"game_id": "G1"',
    '{"game_id": "G1"} extra',
    "{}",
]


@cache
def build() -> dict:
    """Generate deterministic test rows for every table."""
    choice = random.Random(7).choice

    def random_row(schema, **overrides) -> dict:
        values = {
            c.name: _VALUES_BY_NAME.get(c.name) or _VALUES[c.dataType] for c in schema
        }
        return {name: choice(options) for name, options in values.items()} | overrides

    def unique_rows(spec, n: int, key=None, **occasional_overrides) -> list[dict]:
        rows = (
            random_row(spec.schema, **choice([occasional_overrides, {}, {}, {}]))
            for _ in range(n)
        )
        return list(
            {tuple(r[name] for name in key or spec.key): r for r in rows}.values()
        )

    def random_list(factory) -> list | None:
        return choice(
            [None, [], *[[factory() for _ in range(size)] for size in (2, 4, 6, 6)]]
        )

    def envelope() -> dict:
        return {
            "scraped_at": choice(_SCRAPE_TIMESTAMPS),
            "received_at": at(
                choice([1, 3, 9, 10]), choice([0, 6, 23]), choice([1, 2])
            ),
            "gender": choice([*GENDERS, "MBB", "MBB", "MBB", "MBB", "mbb", None]),
        }

    def win_loss_record() -> dict | None:
        pct = choice([*_VALUES[DOUBLE], 999.9995, -1e3])
        return choice(
            [None, {}, *[{"wins": choice([1, 2, 10**11]), "losses": 3, "pct": pct}] * 3]
        )

    def roster_entry() -> dict:
        entry = random_row(
            tables.FACT_ROSTER.snapshot_schema, person_key=choice([None, *PEOPLE[:9]])
        )
        return entry | {"full_name": choice([None, "Al Bo", "Cy Do"])}

    def scheduled_game() -> dict:
        return {
            "date_raw": choice(["TBA", "Fri Nov 7, 2025", "Sat Nov 8, 2025"]),
            "opponent_raw": choice([None, "Club", "CLUB "]),
            "team_score": choice([None, 80, 81]),
            "opponent_score": 70,
        }

    def stat_line() -> dict:
        edge_cases = [
            {"stat_type": "cup"},
            {"season": None},
            {"points_pg": 999.995},
            {"minutes": 10**11},
        ]
        return random_row(
            tables.FACT_PLAYER_STATS.snapshot_schema, **choice([*edge_cases, *[{}] * 6])
        )

    def team_message() -> dict:
        return team(
            choice([*TEAMS, "New", None]),
            season=choice([*SEASONS[1:], "2025-26", "2025-26", "2031-32", "next"]),
            league=choice([None, "NRTH", "NRTH"]),
            head_coach=choice([None, "Ed Fo"]),
            record=choice(
                [
                    None,
                    *[{"conference": win_loss_record(), "overall": win_loss_record()}]
                    * 4,
                ]
            ),
            roster=random_list(roster_entry),
            schedule=random_list(scheduled_game),
            season_stats_league=random_list(
                lambda: {"player_name": "Al Bo", "points": choice([None, 7])}
            ),
            **envelope(),
        )

    def profile_message() -> dict:
        return profile(
            choice([None, *PEOPLE[:7], "new"]),
            full_name=choice([None, "", "Al Bo", "Cy Do"]),
            bio=choice([None, {}, {"hometown": "Oak, ON", "height_inches": 73}]),
            career=random_list(lambda: random_row(tables.FACT_TEAM_SEASON.schema[:3])),
            season_stats=random_list(stat_line),
            **envelope(),
        )

    def game_message() -> dict:
        return game(
            choice([None, "G0", "G0", choice(["", "G900"]), f"G{choice(range(30))}"]),
            season=choice([None, *SEASONS]),
            date_raw=choice(
                [
                    None,
                    "TBA",
                    "Fri Nov 7, 2025",
                    "SAT  NOV 08, 2025",
                    "Mon Feb 30, 2026",
                ]
            ),
            winner_display=choice([None, "Elm", "Elm", "Élan"]),
            loser_display="Club",
            winner_score=choice([None, 80, 81]),
            loser_score=70,
            comment=choice(_VALUES[TEXT]),
            **envelope(),
        )

    message_counts = {team_message: 90, profile_message: 50, game_message: 120}
    messages = [factory() for factory, n in message_counts.items() for _ in range(n)]
    messages += [
        delivery(topic, payload, at(3), None)
        for topic in LEAGUE_TOPICS
        for payload in _MALFORMED_PAYLOADS
    ]
    messages += [delivery("other", '{"schema": 5}'), *messages[::9]]
    html_bodies = [None, "", build_roster_html("p1")]
    return {
        tables.TOPIC_MESSAGES: messages,
        tables.SITE_PAGES: [
            team_page(choice(html_bodies), choice([*TEAMS, None])) for _ in range(20)
        ],
        tables.TRACKED_TEAMS: unique_rows(tables.TRACKED_TEAMS, 9, ["team_key"]) * 2,
        tables.DIM_SEASON: [
            ("2019-20", 2024, 2020),
            ("2024-25", 2024, 2025),
            ("2025-26", 2025, 2026),
        ],
        tables.DIM_TEAM: unique_rows(tables.DIM_TEAM, 30),
        tables.DIM_PLAYER: unique_rows(tables.DIM_PLAYER, 70),
        tables.FACT_TEAM_SEASON: unique_rows(tables.FACT_TEAM_SEASON, 30, league=None),
        tables.FACT_ROSTER: unique_rows(tables.FACT_ROSTER, 150),
        tables.FACT_PLAYER_STATS: unique_rows(
            tables.FACT_PLAYER_STATS, 400, team_key=None
        ),
        tables.FACT_GAME: [
            random_row(tables.FACT_GAME.schema, game_id=f"G{n}") for n in range(200)
        ],
    }

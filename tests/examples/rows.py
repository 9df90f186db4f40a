"""Warehouse row builders for tests. Rows default to the current men's season."""

from datetime import date
from decimal import Decimal

from tests.support.messages import SEASON

DASH = "\N{EM DASH}"

_ROW_DEFAULTS = {"gender": "MBB", "season": SEASON}


def _row(**columns) -> dict:
    decimals = {
        name: Decimal(f"{value}")
        for name, value in columns.items()
        if type(value) is float
    }
    return _ROW_DEFAULTS | columns | decimals


def team_row(team_key: str, display_name: str | None = None, **columns) -> dict:
    return (
        _row(team_key=team_key, display_name=display_name or team_key, league="NRTH")
        | columns
    )


def record(team_key: str, **columns) -> dict:
    return _row(**{"team_key": team_key, "league": "NRTH"} | columns)


def roster_row(person_key: str, team_key: str, season: str = SEASON, **columns) -> dict:
    return _row(person_key=person_key, team_key=team_key, season=season, **columns)


def stat_line(person_key: str, **columns) -> dict:
    return _row(**{"person_key": person_key, "stat_type": "regular"} | columns)


def game_row(
    game_id: str, winner, loser, score=(None, None), day=None, **columns
) -> dict:
    return _row(
        game_id=game_id,
        game_date=day and date(2026, 1, day),
        winner_team_key=winner,
        loser_team_key=loser,
        winner_score=score[0],
        loser_score=score[1],
        **columns,
    )

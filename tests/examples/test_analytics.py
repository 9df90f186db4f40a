from datetime import date

import pytest

from courtbook.analytics.games import compute_strength_ratings
from courtbook.schemas.tables import FACT_GAME
from tests.examples.rows import team_row, game_row, roster_row, stat_line
from tests.support.frames import make_df, collect_tuples
from tests.support.messages import profile


def test_resolve_game_teams(check):
    teams = [
        team_row("e", "Élan  Tech"),
        team_row("t1", "Twin"),
        team_row("t2", "twin"),
        team_row("w", "Oak", gender="WBB"),
    ]
    games = [
        game_row("1", " ÉLAN\xa0tech", "Elan Tech"),
        game_row("2", "Twin", " "),
        game_row("3", None, "Oak"),
    ]
    expected = [
        ("1", "winner", " ÉLAN\xa0tech", "resolved", "e", "NRTH"),
        ("1", "loser", "Elan Tech", "unknown", None, None),
        ("2", "winner", "Twin", "ambiguous", None, None),
        ("2", "loser", " ", "missing", None, None),
        ("3", "winner", None, "missing", None, None),
        ("3", "loser", "Oak", "unknown", None, None),
    ]
    check("resolve_game_teams", expected, fact_game=games, dim_team=teams)


def test_head_to_head(check):
    games = [
        game_row("G9", "a", "Z", (80, 70), day=5),
        game_row("G10", "Z", "a", (60, 61), day=5, season="2024-25"),
        game_row("G99", "Z", "a", (99, None)),
        game_row("W1", "Z", "a", gender="WBB"),
        game_row("X1", "a", "a"),
        game_row("X2", "a", None),
    ]
    expected = [
        ("MBB", "Z", "a", 3, 2, 1, -11, date(2026, 1, 5), "a"),
        ("WBB", "Z", "a", 1, 1, 0, None, None, "Z"),
    ]
    check("head_to_head", expected, fact_game=games)


def test_win_streaks(check):
    games = [
        *[game_row(f"A{day}", "a", "b", (0, 9), day=day) for day in (1, 2, 3)],
        game_row("G9", "b", "a", day=4),
        game_row("G10", "a", "b", day=4),
        game_row("B", "b", "a", day=5),
        game_row("undated", "a", "b"),
        game_row("earlier", "a", "c", day=6, season="2024-25"),
    ]
    expected = [
        ("2025-26", "a", 6, 4, 2, -2, "WWWLL"),
        ("2025-26", "b", 6, 2, 4, 2, "LLLWW"),
        ("2024-25", "a", 1, 1, 0, 1, "W"),
        ("2024-25", "c", 1, 0, 1, -1, "L"),
    ]
    check("win_streaks", expected, "gender", fact_game=games)


def test_team_strength_ratings(spark):
    """With a = 9 + 0.8 b and b = -9 + 0.8 a, the strengths are 5 and -5."""
    games = [
        game_row("1", "a", "b", (90, 70)),
        game_row("2", "a", "b", (70, 72)),
        game_row("3", "a", "c", (70, None)),
        game_row("4", "a", "a", (1, 0)),
    ]
    ratings = compute_strength_ratings(make_df(spark, FACT_GAME, games)).drop(
        "gender", "season"
    )
    assert sorted(collect_tuples(ratings)) == [
        ("a", 2, 9, pytest.approx(105)),
        ("b", 2, -9, pytest.approx(95)),
    ]


def test_career_totals(check):
    stat_lines = [
        stat_line(
            "p",
            season="1",
            games_played=4,
            points=10,
            fg_made=1,
            fg_attempted=8,
            points_pg=9.0,
        ),
        stat_line("p", season="3", games_played=6, assists=3, fg_made=5),
        stat_line("p", season="2", points=100),
        stat_line("p", season="2", stat_type="playoff", games_played=0, points=5),
    ]
    expected = [
        ("regular", 3, "1", "3", 10, 110, None, 3, 2.5, 0.5, 12.5),
        ("playoff", 1, "2", "2", 0, 5, None, None, None, None, None),
    ]
    check(
        "career_totals",
        expected,
        "person_key gender",
        fact_player_season_stats=stat_lines,
    )


def test_player_transfers(check):
    rosters = [
        roster_row("p", "Fir", "2020-21"),
        roster_row("p", "Elm", "2020-21"),
        roster_row("p", "Fir", "2023-24"),
        roster_row("p", "Oak", "2023-24", prior_team="by hand"),
        roster_row("p", "Elm", "2024-25"),
        roster_row("p", "Ash", gender="WBB"),
    ]
    expected = [
        ("2023-24", "Oak", None, "2020-21", "Elm", "NRTH"),
        ("2024-25", "Elm", "NRTH", "2023-24", "Fir", None),
    ]
    teams = [team_row("Elm"), team_row("Fir", gender="WBB")]
    check(
        "player_transfers",
        expected,
        "person_key gender",
        fact_roster=rosters,
        dim_team=teams,
    )


def test_fill_teams_from_careers(check):
    stints = [
        ("1", "Fir", "MBB"),
        ("1", "Elm", "MBB"),
        ("2", "Oak", "WBB"),
        ("3", "Ash", "MBB"),
    ]
    career = [dict(zip(("season", "team_key", "gender"), stint)) for stint in stints]
    stat_lines = [
        stat_line("p", season="1"),
        stat_line("p", season="1", stat_type="overall"),
        stat_line("p", season="2"),
        stat_line("p", season="3", team_key="Known"),
    ]
    tables = {
        "fact_player_season_stats": stat_lines,
        "topic_messages": [profile("p", career=career)],
    }
    check(
        "fill_teams_from_careers",
        [("1", "Elm", 2), ("2", None, 0)],
        "person_key gender",
        **tables,
    )


def test_teammate_networks(check):
    players_by_team_season = {
        ("Elm", "1"): "ab",
        ("Fir", "2"): "bc",
        ("Oak", "3"): "cZ",
        ("Elm", "4"): "d",
    }
    rosters = [
        roster_row(key, *team_season)
        for team_season, keys in players_by_team_season.items()
        for key in keys
    ]
    expected = [
        *[(key, "MBB", "Z", 4) for key in "abcZ"],
        ("d", "MBB", "d", 1),
        ("a", "WBB", "a", 1),
    ]
    check(
        "teammate_networks",
        expected,
        fact_roster=[*rosters, roster_row("a", "Elm", "1", gender="WBB")],
    )

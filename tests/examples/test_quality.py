from datetime import date

from tests.examples.rows import team_row, game_row, record, roster_row, stat_line
from tests.support.frames import at
from tests.support.messages import SEASON, game, line, roster_entries, profile, team


def test_check_column_rules(check):
    stat_lines = [
        line(points_pg=999.994, fg_pct=999.9995),
        *[line(stat_type="cup")] * 2,
    ]
    messages = [
        team(
            "Elm", record={"conference": {"pct": 999.9994}, "overall": {"pct": -1000}}
        ),
        profile("p", full_name="", season_stats=stat_lines),
        profile("q", full_name=None, gender="mbb"),
        game("G1", season=None),
        game("G2", gender="other"),
    ]
    expected = [
        ("fact_team_season", f"Elm|MBB|{SEASON}", "overall_pct", "range"),
        ("fact_player_season_stats", f"p|MBB|{SEASON}|regular", "fg_pct", "range"),
        *[("fact_player_season_stats", f"p|MBB|{SEASON}|cup", "stat_type", "allowed")]
        * 2,
        ("dim_player", "q|mbb", "full_name", "required"),
        ("dim_player", "q|mbb", "gender", "allowed"),
        ("fact_game", "G1", "season", "required"),
    ]
    check("check_column_rules", expected, topic_messages=messages)


def test_check_unique_keys(check):
    messages = [
        team("Elm", roster=roster_entries("old", "old")),
        team(
            "Elm",
            roster=roster_entries("a", "a", "a", "A", "b", None, None),
            scraped_at=at(2),
        ),
        team("Fir", roster=roster_entries("b")),
        profile(
            "a",
            season_stats=[line(points=1), line(points=2), line(stat_type="playoff")],
        ),
    ]
    expected = [
        ("fact_roster", f"a|MBB|Elm|{SEASON}", 3),
        ("fact_player_season_stats", f"a|MBB|{SEASON}|regular", 2),
    ]
    check("check_unique_keys", expected, topic_messages=messages * 2)


def test_check_foreign_keys(check):
    messages = [team("Elm"), team("Elm", gender="WBB"), team("Elm Tech", season="next")]
    expected = [
        ("Elm", "WBB", SEASON, "unknown_team"),
        ("Elm Tech", "MBB", "next", "unknown_team"),
        ("Elm Tech", "MBB", "next", "unknown_season"),
    ]
    dimensions = {"dim_team": [team_row("Elm", "Elm Tech")], "dim_season": [(SEASON,)]}
    check("check_foreign_keys", expected, topic_messages=messages * 2, **dimensions)


def test_stale_roster_rows(check):
    stored_rows = [
        roster_row("stays", "Elm"),
        roster_row("cut", "Elm", jersey_number="07", scraped_at=at(1)),
        roster_row("p", "Fir"),
        roster_row("p", "Not crawled"),
    ]
    messages = [
        team("Elm", roster=roster_entries("stays", "cut")),
        team(
            "Elm",
            roster=[*roster_entries("stays", "Cut", None), "junk"],
            scraped_at=at(2),
        ),
        team("Fir", roster=None, scraped_at=None),
    ]
    expected = [
        ("cut", "Elm", "not_listed", "07", at(1), at(2)),
        ("p", "Fir", "empty_roster", None, None, None),
    ]
    check(
        "stale_roster_rows",
        expected,
        "gender season",
        fact_roster=stored_rows,
        topic_messages=messages,
    )


def test_audit_stat_arithmetic(check):
    shots_made = {"fg_made": 4, "three_made": 1, "ft_made": 2}
    stat_lines = [
        stat_line(
            "fine",
            **shots_made,
            fg_attempted=4,
            points=11,
            games_played=10,
            points_pg=1.2,
        ),
        stat_line(
            "gaps", fg_made=4, three_made=1, points=99, games_played=0, points_pg=5.0
        ),
        stat_line(
            "shots",
            **shots_made,
            fg_attempted=3,
            three_attempted=0,
            ft_attempted=1,
            points=12,
        ),
        stat_line(
            "games",
            stat_type="playoff",
            games_played=4,
            games_started=5,
            points=9,
            points_pg=2.36,
        ),
    ]
    expected = [
        ("shots", "fg_made", 4, 3),
        ("shots", "three_made", 1, 0),
        ("shots", "ft_made", 2, 1),
        ("shots", "points", 12, 11),
        ("games", "games_started", 5, 4),
        ("games", "points_pg", 2.36, 2.25),
    ]
    check(
        "audit_stat_arithmetic",
        expected,
        "gender season stat_type",
        fact_player_season_stats=stat_lines,
    )


def test_reconcile_records_with_games(check):
    reported_records = {
        "a": (1, 1),
        "b": (5, 0),
        "c": (2, 1),
        "d": (1, None),
        "e": (0, 0),
        "unknown": (1, 1),
    }
    games = [
        game_row("1", "Elm", "e"),
        game_row("2", None, "Elm"),
        game_row("3", "elm", "x"),
        game_row("4", "Elm", "x", gender="WBB"),
        game_row("5", "Elm", "x", season="2024-25"),
    ]
    expected = [
        ("a", 1, 1, 1, 1, "match"),
        ("b", 5, 0, 1, 1, "extra_games"),
        ("c", 2, 1, 1, 1, "missing_games"),
        ("d", 1, None, 1, 1, "no_record"),
        ("e", 0, 0, 0, 0, "match"),
    ]
    check(
        "reconcile_records_with_games",
        expected,
        "gender season",
        fact_team_season=[
            record(key, overall_wins=wins, overall_losses=losses)
            for key, (wins, losses) in reported_records.items()
        ],
        dim_team=[*(team_row(key, "Elm") for key in "abcd"), team_row("e", "Fir")],
        fact_game=games,
    )


def test_reconcile_team_and_profile_stats(check):
    roster = [
        {"person_key": key, "full_name": key.upper()} for key in ("a", "a", *"bcde", "")
    ]
    player_points = [("A", 3), ("A", 4), ("B", 1), ("C", 2), ("d", 9), ("E", None)]
    stat_lines = [
        {"player_name": name, "points": points} for name, points in player_points
    ]
    messages = [
        team(
            "Elm",
            roster=roster,
            season_stats_league=stat_lines,
            season_stats_overall=stat_lines,
        ),
        profile(
            "a",
            season_stats=[
                line(points=7),
                line("old", points=1),
                line(stat_type="x", points=1),
            ],
        ),
        profile("b", season_stats=[line(points=1)]),
        profile("b", season_stats=[line(points=1), line(points=1)], scraped_at=at(2)),
        profile("d", season_stats=[line(points=0)]),
    ]
    expected = [
        ("a", 7, 7, "match"),
        ("b", 1, 2, "differs"),
        ("c", 2, None, "team_only"),
        ("d", None, 0, "profile_only"),
        ("e", None, None, "neither"),
    ]
    ignored_columns = "team_key gender season"
    check(
        "reconcile_team_and_profile_stats",
        expected,
        ignored_columns,
        topic_messages=messages,
    )


def test_reconcile_schedules_with_games(check):
    game_date = "Fri Nov 7, 2025"

    def make_schedule_entry(opponent, team_score, opponent_score, date_raw=game_date):
        return {
            "date_raw": date_raw,
            "opponent_raw": opponent,
            "team_score": team_score,
            "opponent_score": opponent_score,
        }

    def make_game_message(game_id, winner, loser):
        names = {"winner_display": winner, "loser_display": loser}
        return game(
            game_id, date_raw=game_date, winner_score=80, loser_score=70, **names
        )

    schedule = [
        make_schedule_entry("FIR ", 70, 80),
        make_schedule_entry("Oak", 81, 70),
        make_schedule_entry("Ash", 80, 70),
        make_schedule_entry("Fir", None, None),
        make_schedule_entry("Fir", 70, 80, "TBA"),
    ]
    messages = [
        team("e", schedule=schedule),
        make_game_message("G1", "Fir", "Elm"),
        make_game_message("G2", "Elm", "Oak"),
    ]
    expected = [
        (date(2025, 11, 7), "FIR ", 70, 80, "G1", "match"),
        (date(2025, 11, 7), "Oak", 81, 70, "G2", "differs"),
        (date(2025, 11, 7), "Ash", 80, 70, None, "unlisted"),
    ]
    tables = {"topic_messages": messages, "dim_team": [team_row("e", "Elm")]}
    check(
        "reconcile_schedules_with_games", expected, "team_key gender season", **tables
    )

import pytest
from courtbook.curate.snapshots import build_snapshot_from_messages
from courtbook.schemas.tables import (
    DIM_PLAYER,
    DIM_SEASON,
    DIM_TEAM,
    FACT_GAME,
    FACT_PLAYER_STATS,
    FACT_TEAM_SEASON,
    TOPIC_MESSAGES,
)
from courtbook.sources.archive import Archive
from courtbook.sources.warehouse import Warehouse
from tests.support.frames import at, to_multiset, make_df, write_archive
from tests.support.messages import SEASON, line, roster_entries, profile, team

MENS_PARTITION = {"gender": "MBB", "season": SEASON}


@pytest.fixture
def warehouse(spark, tmp_path):
    rows_by_table = {
        DIM_SEASON: [(SEASON, 2025, 2026)],
        DIM_TEAM: [("Elm", "MBB", "NRTH", None, "Elm")],
        FACT_GAME: [
            {"game_id": key, **MENS_PARTITION, "location": "Oak", "scraped_at": at(1)}
            for key in "AB"
        ],
    }
    archive = Archive(spark, write_archive(tmp_path / "archive", rows_by_table))
    return Warehouse.copy_of(archive, str(tmp_path / "warehouse"))


def create_snapshot_dfs(spark, rows_by_table: dict) -> dict:
    return {
        spec: make_df(spark, spec.snapshot_schema, rows_by_table[spec])
        for spec in rows_by_table
    }


def test_multiple_teams_in_a_season_do_not_duplicate_player_stats(spark):
    messages = [
        team("Fir", roster=roster_entries("p")),
        team("Elm", roster=roster_entries("p", "p")),
        team("Ash", roster=roster_entries("p")),
        team("Ash", roster=[], scraped_at=at(2)),
        profile(
            "p",
            season_stats=[line(), line("2024-25"), line(None), line(stat_type=None)],
        ),
    ]
    stats_df = build_snapshot_from_messages(
        FACT_PLAYER_STATS, make_df(spark, TOPIC_MESSAGES, messages)
    )
    assert to_multiset(stats_df, "season", "team_key") == to_multiset(
        [(SEASON, "Elm"), ("2024-25", None)]
    )

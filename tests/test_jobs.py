from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark import SparkContext

from courtbook.curate import queries as loads
from courtbook.plans import queries, upkeep
from courtbook.plans.scrape import publish_pages
from courtbook.plans.setup import set_up_warehouse
from courtbook.plans.stages import run_stages
from courtbook.schemas.messages import GAME_MESSAGE
from courtbook.schemas.tables import (
    CURATED_TABLES,
    DIM_SEASON,
    DIM_TEAM,
    FACT_GAME,
    FACT_PLAYER_STATS,
    FACT_TEAM_SEASON,
    SITE_PAGES,
    TOPIC_MESSAGES,
    TRACKED_TEAMS,
    WAREHOUSE_TABLES,
)
from courtbook.sources.archive import Archive
from courtbook.sources.broker import FolderBroker
from courtbook.sources.files import Folder
from courtbook.sources.warehouse import Warehouse
from tests.support.crawl import CRAWL
from tests.support.frames import at, to_multiset, make_df, collect_tuples, write_archive
from tests.support.messages import SEASON, delivery, game, team

ARCHIVE = {
    SITE_PAGES: CRAWL,
    TOPIC_MESSAGES: [
        game("G1", winner_score=1),
        game("G2", winner_score=7, season="2024-25"),
        game("G3", gender=None),
        *[delivery(GAME_MESSAGE.topic, "timeout")] * 2,
    ],
    DIM_SEASON: [(SEASON, 2025, 2026)],
    DIM_TEAM: [("Elm", "MBB", "NRTH", None, "Elm")],
    FACT_GAME: [
        {"game_id": key, "gender": "MBB", "season": SEASON, "scraped_at": at(1)}
        for key in ("G1", "G9")
    ],
}
CONTROL_TOTALS = [
    ("fact_team_season", SEASON, 1, 1, 0, 25),
    ("fact_roster", SEASON, 2, 2, 0, 146),
    ("dim_player", "all", 1, 1, 0, 73),
    ("fact_player_season_stats", SEASON, 1, 1, 0, 0),
    ("fact_game", SEASON, 2, 0, 1, 80),
    ("fact_game", "2024-25", 1, 1, 0, 7),
]


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, write_archive(tmp_path / "archive", ARCHIVE))


def test_scrape_job_reports_published_messages(spark, archive, tmp_path):
    counts = publish_pages(
        archive.read(SITE_PAGES), FolderBroker(str(tmp_path / "broker"))
    )
    assert counts == {
        "team_season": 1,
        "player_profile": 1,
        "game": 2,
        "skipped_pages": 1,
    }
    published_df = queries.scrape_and_publish(spark, archive.folder)
    assert to_multiset(published_df.drop("source_url")) == to_multiset(
        [
            (
                "league.team_season.raw",
                f"MBB:Elm:{SEASON}",
                "team_season",
                1,
                at(25),
                2,
            ),
            ("league.player_profile.raw", "MBB:bo-al", "player_profile", 1, at(25), 1),
            ("league.game.raw", "G1", "game", 1, at(25), None),
            ("league.game.raw", "TBA:None:None", "game", 1, at(25), None),
        ]
    )


def test_setup_creates_tables_and_views_idempotently(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    teams_df = make_df(spark, TRACKED_TEAMS, [("Elm", "NRTH", None, "Elm")] * 2)
    for _ in range(2):
        set_up_warehouse(warehouse, teams_df)
        assert collect_tuples(spark.table("dim_season")) == [(SEASON, 2025, 2026)]
        assert to_multiset(warehouse.read(DIM_TEAM), "gender") == to_multiset(
            [("MBB",), ("WBB",)]
        )
    for spec in WAREHOUSE_TABLES:
        written_df = spark.read.parquet(*warehouse.store.paths(spec.name))
        assert written_df.drop("action").schema == spec.schema
    assert (
        spark.table("v_standings").isEmpty()
        and spark.table("v_player_leaders").isEmpty()
    )


@pytest.mark.parametrize(
    "teams",
    [
        [("Elm", "NRTH", None, "Elm"), ("Elm", "STHN", None, "Elm")],
        [("Elm", None, None, "Elm")],
    ],
)
def test_setup_rejects_conflicting_or_incomplete_teams(spark, tmp_path, teams):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(ValueError, match="Elm"):
        set_up_warehouse(warehouse, make_df(spark, TRACKED_TEAMS, teams))
    assert warehouse.store.manifest().number == 0


def test_run_stages_stops_after_max_retries_and_resumes_at_failed_stage(
    spark, tmp_path
):
    calls = []

    def run_flaky_stage():
        calls.append("flaky")
        if calls.count("flaky") < 5:
            raise OSError("no route")

    stages = {
        "first": lambda: calls.append("first"),
        "flaky": run_flaky_stage,
        "last": lambda: calls.append("last"),
    }
    with pytest.raises(OSError):
        run_stages(
            stages, Folder(spark, str(tmp_path)), retries=2, retry_delay_seconds=0
        )
    assert calls == ["first", *["flaky"] * 3]
    run_stages(stages, Folder(spark, str(tmp_path)), retries=2, retry_delay_seconds=0)
    assert calls == ["first", *["flaky"] * 5, "last"]


def test_organize_preserves_rows_and_range_partitions_files(spark, any_data, tmp_path):
    source_archive = Archive(spark, any_data)
    warehouse = Warehouse.copy_of(source_archive, tmp_path)
    assert upkeep.organize(warehouse) == []
    old_paths = [
        path for spec in CURATED_TABLES for path in warehouse.store.paths(spec.name)
    ]
    assert sorted(upkeep.organize(warehouse, file_bytes=8_000)) == sorted(
        {path.rpartition("/")[0] for path in old_paths}
    )

    n_rows = Counter()
    extra_files = Counter()
    n_files = {}
    for table, *_, rows, files, runs, table_files in collect_tuples(
        upkeep.describe_layout(warehouse)
    ):
        assert runs == files
        n_rows[table] += rows
        extra_files[table] += files - 1
        n_files[table] = table_files
    for spec in CURATED_TABLES:
        stored_rows = to_multiset(warehouse.read(spec))
        assert (
            stored_rows == to_multiset(source_archive.read(spec))
            and stored_rows.total() == n_rows[spec.name]
        )
        assert (
            extra_files[spec.name]
            < n_files[spec.name]
            == len(warehouse.read(spec).inputFiles())
        )


def test_organize_repartitions_large_table_to_default_parallelism(
    spark, tmp_path, tiny_groups, monkeypatch
):
    games = [(f"G{n}", "MBB", SEASON, date(2026, 1, 1 + n % 28)) for n in range(100)]
    source_archive = Archive(
        spark, write_archive(tmp_path / "archive", {FACT_GAME: games})
    )
    warehouse = Warehouse.copy_of(source_archive, tmp_path / "warehouse")
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    upkeep.organize(warehouse)

    rows_by_file = to_multiset(warehouse.read(FACT_GAME), "_metadata.file_path")
    assert len(rows_by_file) == 4 and max(rows_by_file.values()) <= 30
    assert to_multiset(warehouse.read(FACT_GAME)) == to_multiset(
        source_archive.read(FACT_GAME)
    )

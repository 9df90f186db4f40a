import json
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from courtbook.plans import export
from courtbook.reports import answers
from courtbook.reports.endpoints import ENDPOINTS, ask
from courtbook.schemas.tables import DIM_PLAYER, DIM_TEAM, FACT_ROSTER, FACT_TEAM_SEASON
from courtbook.sources.archive import Archive
from courtbook.sources.store import Store
from tests.support.frames import (
    MemoryTables,
    to_multiset,
    collect_dicts,
    get_executed_plan,
    settings,
    collect_tuples,
)
from tests.support.messages import SEASON


@pytest.fixture
def league(spark):
    divisions = {
        "Ash": "West",
        "Elm": "East",
        "Fir": "East",
        "Oak": None,
        "New": None,
        "Old": None,
    }
    win_pcts = {
        "Ash": Decimal("0.9"),
        "Elm": None,
        "Fir": Decimal("0.1"),
        "Oak": Decimal(1),
    }
    jerseys = {"two": "2", "ten": "10", "none": None}
    common_fields = {"gender": "MBB", "league": "NRTH"}
    return MemoryTables(
        spark,
        {
            DIM_TEAM: [
                (key, "MBB", "NRTH", division, key)
                for key, division in divisions.items()
            ],
            FACT_TEAM_SEASON: [
                *[
                    {
                        "team_key": key,
                        "season": SEASON,
                        "conf_pct": pct,
                        **common_fields,
                    }
                    for key, pct in win_pcts.items()
                ],
                {"team_key": "Old", "season": "2019-20", **common_fields},
            ],
            FACT_ROSTER: [
                (key, "MBB", "Elm", SEASON, jersey) for key, jersey in jerseys.items()
            ],
            DIM_PLAYER: [("ten", "MBB", "Al Bo")],
        },
    )


def test_standings_sort_by_division_then_win_pct(league):
    standings_df = ask(league, "standings", gender="MBB", season=SEASON, league="NRTH")
    assert collect_tuples(standings_df, "row_no", "team_key") == [
        (1, "Fir"),
        (2, "Elm"),
        (3, "Ash"),
        (4, "Oak"),
    ]


def test_jersey_numbers_sort_lexicographically(league):
    roster_df = ask(league, "roster", gender="MBB", team_key="Elm")
    assert collect_tuples(roster_df, "jersey_number", "full_name") == [
        ("10", "Al Bo"),
        ("2", None),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("team_key", "n_rows"), [("Elm", 1), ("New", 1), ("Old", 0), ("elm", 0)]
)
def test_team_lookup_excludes_teams_that_only_played_in_other_seasons(
    league, team_key, n_rows
):
    assert ask(league, "team", gender="MBB", team_key=team_key).count() == n_rows


def test_player_without_stats_has_empty_stats_array(league):
    assert collect_tuples(
        ask(league, "player", gender="MBB", person_key="ten"), "stats"
    ) == [([],)]


@pytest.mark.parametrize(
    ("endpoint", "parameters"),
    [
        ("teams", {"gender": "mbb"}),
        ("leaders", {"stat": "assists_pg"}),
        ("leaders", {"stat": []}),
        ("leaders", {"limit": -1}),
        ("games", {"limit": -1}),
        ("health", {}),
    ],
)
def test_invalid_requests_are_rejected(league, endpoint, parameters):
    with pytest.raises(ValueError):
        ask(league, endpoint, **parameters)


@pytest.mark.parametrize("endpoint", ["leaders", "games"])
@pytest.mark.parametrize("limit", [0, 3])
def test_limit_returns_first_n_rows(spark, tiny_data, endpoint, limit):
    result_df = ask(
        Archive(spark, tiny_data), endpoint, gender="MBB", season=SEASON, limit=limit
    )
    assert {row_no for (row_no,) in collect_tuples(result_df, "row_no")} == set(
        range(1, limit + 1)
    )


@pytest.mark.parametrize("name", ENDPOINTS)
def test_single_request_matches_filtered_batch_results(spark, tiny_data, name):
    archive = Archive(spark, tiny_data)
    endpoint = ENDPOINTS[name]
    all_rows = collect_dicts(endpoint.answer_all(archive))
    request = {parameter: all_rows[0][parameter] for parameter in endpoint.parameters}
    expected = [row for row in all_rows if request.items() <= row.items()]
    assert collect_dicts(ask(archive, name, **request)) == sorted(
        expected, key=lambda row: row.get("row_no")
    )


def test_request_pushes_down_filters_and_prunes_columns(spark, tiny_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(
            answers.leaders(Archive(spark, tiny_data), "WBB", SEASON, "NRTH", "blocks")
        )
    assert plan.count("EqualTo(gender,WBB)") == plan.count("FileScan") == 4
    assert "EqualTo(league,NRTH)" in plan and "steals" not in plan


def test_export_writes_one_document_per_request_and_replaces_previous_export(
    spark, league, tmp_path
):
    large_roster = [(f"p{n}", "MBB", "Fir", SEASON) for n in range(10_001)]
    league.rows[FACT_ROSTER] += large_roster
    output_store = Store(spark, str(tmp_path))
    folder = Path(urlparse(export.export_answers(league, output_store)).path)
    assert {path.name for path in folder.iterdir()} == set(ENDPOINTS)
    lines = [
        line
        for path in folder.glob("roster/*.json")
        for line in path.read_text().splitlines()
    ]
    elm_doc, fir_doc = sorted(
        map(json.loads, lines), key=lambda document: document["doc_key"]
    )
    assert [row["jersey_number"] for row in elm_doc["answer"]] == ["10", "2", None]
    assert len(fir_doc["answer"]) == 10_001
    assert ("roster", f"MBB/Fir/{SEASON}", 10_001) in to_multiset(
        export.list_documents(output_store)
    )

    export.export_answers(
        MemoryTables(spark, {DIM_PLAYER: [("p", "WBB", "")]}), output_store
    )
    assert collect_tuples(export.list_documents(output_store)) == [
        ("player", "WBB/p", 0)
    ]

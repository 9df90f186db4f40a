import json
from datetime import datetime

import pytest

from courtbook.extract import markup, queries
from courtbook.extract.messages import (
    FAILED_PAGES_TOPIC,
    build_messages,
    encode_messages,
)
from courtbook.schemas.messages import MESSAGE_KINDS
from courtbook.schemas.tables import SITE_PAGES
from courtbook.sources.archive import Archive
from courtbook.streaming.decoding import decode
from tests.support.crawl import CRAWL
from tests.support.frames import (
    at,
    to_multiset,
    collect_dicts,
    make_df,
    get_executed_plan,
    collect_tuples,
    write_archive,
)
from tests.support.pages import (
    CAREER_HEADER,
    GAMES_HEADER,
    PROFILE_STATS_HEADER,
    RECORD_HEADER,
    ROSTER_HEADER,
    SCHEDULE_HEADER,
    TEAM_STATS_HEADER,
    build_game_page,
    link,
    page,
    profile_page,
    build_roster_html,
    build_scoring_profile_html,
    table,
    team_page,
)

SHOOTING_CELLS = "1,200;30.5;20-50;40.0%;100-200;50.0;30-40;75.0"
EXPECTED_SHOOTING = (1200, 30.5, 20, 50, 40.0, 100, 200, 50.0, 30, 40, 75.0)
TOTALS_CELLS = "101;5.5;41;60;31;5;22;250;12.5"
EXPECTED_TOTALS = (101, 5.5, 41, 60, 31, 5, 22, 250, 12.5)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a runner that queries the given pages and returns rows in page order, without page_id."""

    def run_query(query, *pages, columns=()):
        result_df = query(
            spark,
            write_archive(tmp_path / str(pages[0]["page_id"]), {SITE_PAGES: pages}),
        )
        return collect_tuples(result_df.drop("page_id"), *columns)

    return run_query


def test_page_text_includes_only_fetched_pages(run):
    pages = [
        page("news", "<p>a  b<p>c"),
        team_page(None),
        team_page(""),
        team_page(" "),
    ]
    assert run(queries.page_text, *pages) == [("a  b c", "a  b\nc", 2), ("", "", 0)]


def test_nested_table_rows_are_indexed_per_enclosing_table(run):
    rows = run(queries.page_table_rows, team_page(table([table("a;b")], [])))
    assert rows == [(0, 0, ["a b"]), (0, 1, ["a", "b"]), (0, 2, []), (1, 0, ["a", "b"])]


def test_finds_first_table_matching_all_header_labels(run):
    target_table = table("SEASON TEAM;Number;Eligible", "x")
    html = table() + table("Season;Team") + target_table + table(CAREER_HEADER)
    assert run(
        queries.find_table_by_header, team_page(html), team_page("no tables")
    ) == [("career", 2, 2, ["SEASON TEAM", "Number", "Eligible"])]


def test_extracts_keys_from_link_query_params(run):
    html = link("Team=A%26T&amp;Gender=WBB&Season=2025-26") + link(
        "person=x&Gameid=G1&Person=y"
    )
    assert run(queries.page_link_params, team_page(html)) == [
        (
            0,
            "page.php?Team=A%26T&Gender=WBB&Season=2025-26",
            None,
            "A&T",
            "WBB",
            "2025-26",
            None,
        ),
        (1, "page.php?person=x&Gameid=G1&Person=y", "y", None, None, None, "G1"),
    ]


def test_each_cell_is_counted_once(run):
    rows = run(
        queries.clean_table_cells, team_page(table(["6-1", table("1,200")], "6-1;"))
    )
    assert to_multiset(rows) == to_multiset(
        [
            ("6-1", 2, None, None, 6, 1, 73),
            ("1,200", 2, 1200, None, None, None, None),
            ("", 1, None, None, None, None, None),
        ]
    )


def test_every_page_gets_one_status(run):
    pages = [
        page("news", None),
        page("news", ""),
        page("news", table()),
        build_game_page(" "),
    ]
    rows = run(
        queries.split_failed_pages,
        *pages,
        team_page(table([table()])),
        columns=["status", "n_tables"],
    )
    assert to_multiset(rows) == to_multiset(
        [
            ("failed", None),
            ("not_found", None),
            ("unknown_kind", None),
            ("good", 0),
            ("good", 2),
        ]
    )


def test_extracts_team_header(run):
    expected = {
        "<b>Head\xa0Coach:</b> Sam Reed,, <b>League:</b> NRTH&nbsp;East": (
            "Sam Reed",
            "NRTH",
            "East",
        ),
        "HeadCoach:Jo Li Other  staff: X League: STHN West League:NRTH": (
            "Jo Li",
            "NRTH",
            None,
        ),
        "League: STHN West Head Coach: Last Word": ("Last Word", None, None),
        "Head Coach: Two\nLines Website:": (None, None, None),
        "head coach: x league: NRTH": (None, None, None),
    }
    columns = ["head_coach", "league", "division"]
    assert run(
        queries.extract_team_header, *map(team_page, expected), columns=columns
    ) == [*expected.values()]


def test_league_code_is_not_treated_as_regex(run):
    pages = [
        team_page(f"League: {code} West", league="A.(\\") for code in ("A.(\\", "AB(\\")
    ]
    assert run(queries.extract_team_header, *pages, columns=["division"]) == [
        ("West",),
        (None,),
    ]


def test_team_records_are_parsed_by_position(run):
    values = "18-4;.818;1800-1500;81.8-68.2;-;n/a;;;25 - 6;80.6%;2400-2000"
    rows = run(
        queries.extract_team_record,
        team_page(table(RECORD_HEADER, "W-L", values)),
        team_page(table(RECORD_HEADER, values)),
    )
    null_record = (None,) * 6
    assert rows == [
        ("conference", 18, 4, 0.818, 1800, 1500, "81.8-68.2"),
        ("national", *null_record),
        ("overall", 25, 6, 80.6, 2400, 2000, None),
        *[(scope, *null_record) for scope in ("conference", "national", "overall")],
    ]


def test_extracts_roster(run):
    html = table(
        ROSTER_HEADER,
        f"05;{link('person=no&Person=bo-al', 'Al Bo')};G;6-1;2;Oak, ON;Hill HS;extra",
        "too;short;G;6-1;2;Oak, ON",
        f"{link('Person=wrong-cell', '')};{link('x=1', 'Cy')}{link('Person=second', 'Do')};;6'1;;;",
        f";{link('person=lower', '')};;;;;",
    )
    team = ("Elm", "MBB", "2025-26")
    assert run(queries.extract_roster, team_page(html), team_page("no roster")) == [
        (1, *team, "05", "Al Bo", "bo-al", "G", "6-1", 73, "2", "Oak, ON", "Hill HS"),
        (3, *team, None, "Cy Do", None, None, "6'1", None, None, None, None),
        (4, *team, None, None, "lower", None, None, None, None, None, None),
    ]


def test_outer_layout_table_matches_before_nested_roster(run):
    nested_page = team_page(table([build_roster_html("bo-al")]))
    rows = run(
        queries.extract_roster,
        nested_page,
        columns=["row_idx", "full_name", "person_key"],
    )
    assert rows == [(1, "Player", None), (2, "bo-al", "bo-al")]


def test_schedule_sections_are_forward_filled(run):
    game_row = "Fri;Home;Fir;Win;80-71;Stats;OT"
    markers = ["Non-Conference", "Conference Playoffs", "CONFERENCE", "Exhibition"]
    sections = [
        row
        for name in markers
        for row in (f"--- {name} ---", SCHEDULE_HEADER, game_row)
    ]
    html = table(
        "Notes", ";;;;80-71 OT", *sections, "--- Playoffs ---;two cells", game_row
    )
    expected_game = ("Fri", "Home", "Fir", "Win", 80, 71, "80-71", "OT")
    assert run(queries.extract_team_schedule, team_page(table(game_row) + html)) == [
        (1, "regular", "", "", "", "", None, None, "80-71 OT", ""),
        (4, "non_conference", *expected_game),
        (7, "playoff", *expected_game),
        (10, "conference", *expected_game),
        (13, "other", *expected_game),
        (15, "other", *expected_game),
    ]


def test_team_stat_lines_keep_totals_and_ignore_third_table(run):
    html = (
        table("Player;GP;too;few;cells", "Decoy;1")
        + table(
            TEAM_STATS_HEADER,
            f"Al Bo;20;{SHOOTING_CELLS};25-76;{TOTALS_CELLS};surplus",
            ";9",
            [],
        )
        + table(TEAM_STATS_HEADER.upper(), "Totals;DNP;12.9")
        + table(TEAM_STATS_HEADER, "Third;1")
    )
    assert run(queries.extract_team_stat_lines, team_page(html)) == [
        ("overall", 1, "Al Bo", 20, *EXPECTED_SHOOTING, 25, 76, *EXPECTED_TOTALS),
        ("league", 1, "Totals", None, 12, *[None] * 21),
    ]


def test_extracts_player_name(run):
    menu = "<b>Court Archive</b><b>Search players</b><b>Home</b>"
    expected = {
        f"{menu}<b>Other Name</b><i>Al O&#x27;Bo</i> from Oak, ON": "Al O'Bo",
        f"{menu}<b>Éva Bo</b> from Oak, ON": "Éva Bo",
        "<p>note\rAl Bo</p>from Oak, ON": None,
        f"{menu}<p>A</p>from Oak, ON<p>Al Bo</p>fromage": None,
    }
    rows = run(
        queries.extract_player_name, *map(profile_page, expected), columns=["full_name"]
    )
    assert [name for (name,) in rows] == [*expected.values()]


def test_extracts_player_bio(run):
    expected = {
        "from St. O'ak-Elm,ON , Guard/Forward 6 - 1 Highschool: Hill HS ,; Playing career:": (
            "St. O'ak-Elm,ON",
            "Guard/Forward",
            "6 - 1",
            73,
            "Hill HS",
        ),
        "from Oak, ON, Guard <i>Highschool:</i> Hill, North": (
            "Oak, ON",
            None,
            None,
            None,
            "Hill, North",
        ),
        "from Montréal, QC, Guard 6-1 Highschool: a | b": (None,) * 5,
    }
    assert run(queries.extract_player_bio, *map(profile_page, expected)) == [
        *expected.values()
    ]


def test_extracts_player_bio_at_end_of_long_page(run):
    padding = "a long note. " * 40_000
    html = f"<p>{padding}</p>|<b>Al Bo</b> from Oak, ON, Guard 6-1 Highschool: Hill"
    assert run(queries.extract_player_bio, profile_page(html)) == [
        ("Oak, ON", "Guard", "6-1", 73, "Hill")
    ]


def test_career_distinguishes_empty_from_missing_cells(run):
    team_link = link("Gender=WBB&Team=A%26T+North", "A&T")
    html = table(
        CAREER_HEADER, f"2025-26;{team_link};5;2;3rd;18-4;25-6", "too;short;row", ";;;;"
    )
    assert run(queries.extract_playing_career, profile_page(html)) == [
        (
            1,
            "bo-al",
            "2025-26",
            "A&T",
            "A&T North",
            "WBB",
            "5",
            "2",
            "3rd",
            "18-4",
            "25-6",
        ),
        (3, "bo-al", None, None, None, None, "", "", "", None, None),
    ]


def test_stat_types_are_assigned_by_table_order(run):
    full = table(
        PROFILE_STATS_HEADER,
        f"2025-26;20-18;{SHOOTING_CELLS};{TOTALS_CELLS}",
        "TOTALS;1-1",
        ";1-1",
    )
    header_only = table(PROFILE_STATS_HEADER)
    truncated = table("season;GP", "2024-25;7")
    html = (
        table(CAREER_HEADER, "2025-26")
        + full
        + header_only
        + truncated
        + header_only
        + full
    )
    player = ("bo-al", "MBB")
    assert run(queries.extract_player_stat_lines, profile_page(html)) == [
        (
            "regular",
            1,
            *player,
            "2025-26",
            20,
            18,
            *EXPECTED_SHOOTING,
            None,
            None,
            *EXPECTED_TOTALS,
        ),
        ("national", 1, *player, "2024-25", *[None] * 24),
    ]


GAMES = table("Date range;Winners;Opponents", "1;2;3;4;5;6;7") + table(
    GAMES_HEADER.upper(),
    f"Fri;Oak;{link('Gameid=')};Elm;80;Fir;71.9;{link('Gameid=G1', 'Stats')};OT",
    f";;;;W;Fir;L;{link('gameid=G2', 'Stats')}",
    "Sat;Oak;;Elm;1;Fir;0",
    "Sun;Oak;;Elm;1;Fir",
)


def test_extracts_games(run):
    season = ("MBB", "2025-26")
    assert run(queries.extract_games, build_game_page(GAMES + GAMES)) == [
        (1, *season, "G1", "Fri", "Oak", "Elm", 80, "Fir", 71, "OT"),
        (2, *season, None, "", "", None, None, "Fir", None, "Stats"),
        (3, *season, None, "Sat", "Oak", "Elm", 1, "Fir", 0, ""),
    ]


def test_encoded_messages_have_keys_and_preserve_null_fields(spark):
    pages = [build_game_page(GAMES), team_page("outage", None), profile_page("outage")]
    messages = collect_tuples(
        encode_messages(make_df(spark, SITE_PAGES, pages)), "msg_key", "payload"
    )
    assert [key for key, _ in messages] == [
        "G1",
        ":None:Fir",
        "Sat:Elm:Fir",
        "MBB:None:2025-26",
        "MBB:bo-al",
    ]
    assert json.loads(messages[-1][1]) == {
        "schema": "player_profile",
        "schema_version": 1,
        "source_url": pages[-1]["source_url"],
        "scraped_at": "2026-02-25T06:00:00.000000+00:00",
        "person_key": "bo-al",
        "gender": "MBB",
        "full_name": None,
        "bio": dict.fromkeys(
            ["hometown", "position", "height_raw", "height_inches", "high_school"]
        ),
        "career": [],
        "season_stats": [],
    }


def test_oversized_character_reference_does_not_affect_surrounding_text(run):
    # Synthetic numeric character references that exceed Python's integer conversion limit.
    html = f"a&#{'9' * 5000};b<td>&#{'0' * 5000}65;<td>"
    assert [row[-3:] for row in run(queries.page_text, team_page(html))] == [
        ("a\ufffdb A", "a\ufffdb\nA", 2)
    ]


def test_failed_pages_are_dead_lettered_without_blocking_valid_pages(
    spark, monkeypatch
):
    # No known input breaks the parser, so inject a failure for any page with an HTML entity.
    monkeypatch.setattr(markup, "_decoded", int)
    unparsable = team_page("&digits;")
    pages = [
        team_page(None),
        team_page(""),
        page("news", "x"),
        unparsable,
        team_page("x"),
    ]
    messages = collect_tuples(
        encode_messages(make_df(spark, SITE_PAGES, pages)), "topic", "payload"
    )
    assert [topic for topic, _ in messages] == [
        *[FAILED_PAGES_TOPIC] * 4,
        "league.team_season.raw",
    ]
    reasons = [json.loads(payload)["reason"] for _, payload in messages[:4]]
    assert (
        reasons[:3] == ["failed", "not_found", "unknown_kind"]
        and "digits" in reasons[3]
    )


@pytest.mark.parametrize("kind", MESSAGE_KINDS, ids=lambda kind: kind.name)
def test_encode_decode_round_trip_preserves_all_fields(spark, tiny_data, kind):
    pages_df = Archive(spark, tiny_data).read(SITE_PAGES)
    expected = collect_dicts(build_messages(pages_df, kind).drop("page_id"))
    decoded = collect_dicts(
        decode(encode_messages(pages_df))
        .dropna(subset=kind.name)
        .select(f"{kind.name}.*")
    )
    for message in decoded:
        message["scraped_at"] = datetime.fromisoformat(message["scraped_at"])
    assert expected and decoded == expected


@pytest.mark.parametrize(
    ("nested", "section", "flat"),
    [
        (queries.build_team_messages, "roster", queries.extract_roster),
        (queries.build_team_messages, "schedule", queries.extract_team_schedule),
        (
            queries.build_team_messages,
            "concat(season_stats_overall, season_stats_league)",
            queries.extract_team_stat_lines,
        ),
        (queries.build_profile_messages, "career", queries.extract_playing_career),
        (
            queries.build_profile_messages,
            "season_stats",
            queries.extract_player_stat_lines,
        ),
    ],
)
def test_exploded_message_sections_match_flat_extracts(
    spark, tiny_data, nested, section, flat
):
    exploded_df = nested(spark, tiny_data).selectExpr("page_id", f"inline({section})")
    assert (
        to_multiset(exploded_df)
        == to_multiset(flat(spark, tiny_data), *exploded_df.columns)
        != to_multiset([])
    )


def test_message_encoding_uses_one_python_pass_and_no_shuffle(spark, data_root):
    plan = get_executed_plan(
        encode_messages(Archive(spark, data_root / "sf0.1").read(SITE_PAGES))
    )
    assert plan.count("MapInArrow") == plan.count("FileScan") == 1
    assert "Exchange" not in plan


def test_extraction_health_counts_pages_containing_each_section(run):
    outage_page = team_page("Back soon")
    rows = run(queries.extraction_health, *CRAWL, outage_page)
    assert {day for day, *_ in rows} == {at(25).date()}
    metrics = {(kind, section): tuple(counts) for _, kind, section, *counts in rows}
    assert len(metrics) == 13
    assert (
        metrics["team_season", "roster"]
        == metrics["team_season", "record"]
        == (
            2,
            1,
            outage_page["page_id"],
        )
    )
    assert metrics["team_season", "schedule"] == (2, 0, CRAWL[0]["page_id"])
    assert (
        metrics["player_profile", "position"]
        == metrics["game", "games"]
        == (1, 1, None)
    )


def test_top_scorers_use_latest_fetched_pages(run):
    season, prev_season = "2025-26", "2024-25"
    pages = [
        team_page(
            build_roster_html("a", "b", "nameless", "cut"), "Fir", scraped_at=at(1)
        ),
        team_page(build_roster_html("a", "b", "c", "nameless"), "Fir"),
        team_page(None, "Fir", scraped_at=at(28)),
        team_page(build_roster_html("a"), "Elm"),
        team_page(build_roster_html("cut"), None),
        profile_page(build_scoring_profile_html("Old A", (season, "99")), "a"),
        profile_page(
            build_scoring_profile_html(
                "New A",
                (prev_season, "50"),
                (season, "-"),
                (season, "9"),
                (season, "30"),
            ),
            "a",
        ),
        profile_page(build_scoring_profile_html("Bo B", (season, "9.0")), "b"),
        profile_page(build_scoring_profile_html("Cy C", (season, "12.5")), "c"),
        profile_page(build_scoring_profile_html("Cut Out", (season, "40")), "cut"),
        profile_page(build_scoring_profile_html("", (season, "40")), "nameless"),
    ]
    assert run(queries.top_scorers_from_pages, *pages) == [
        ("MBB", season, 1, "c", "Cy C", "Fir", 12.5, 20),
        ("MBB", season, 2, "a", "New A", "Elm", 9.0, 20),
        ("MBB", season, 3, "b", "Bo B", "Fir", 9.0, 20),
    ]

from tests.support.frames import at
from tests.support.messages import SEASON, roster_entries, profile, team
from tests.support.pages import page

SITE = "https://archive.example/history/"


def test_page_manifest(check):
    expected = []
    for gender in ("MBB", "WBB"):
        query = f"Gender={gender}&Season={SEASON}"
        expected += [
            (
                f"{SITE}teamseason.php?{query}&Team=A%26T+%2A~%C3%A9",
                "team_season",
                gender,
                "A&T *~é",
            ),
            (f"{SITE}teamseason.php?{query}&Team=Elm", "team_season", gender, "Elm"),
            (f"{SITE}seasongames.php?{query}&League=N%2FS", "game", gender, None),
        ]
    teams = [("A&T *~é", "N/S"), ("Elm", "N/S"), ("Elm", "N/S")]
    check(
        "page_manifest",
        expected,
        "league season",
        tracked_teams=teams,
        dim_season=[(SEASON,)],
    )


def test_profile_frontier(check):
    messages = [
        team("Elm", roster=roster_entries("cut since", "done", None, "")),
        team("Elm", roster=roster_entries("twice"), scraped_at=at(2)),
        team("Fir", roster=roster_entries("twice")),
        team("Fir", roster=roster_entries("done"), gender="WBB"),
        team(None, roster=roster_entries("on a keyless page")),
        profile("done"),
        profile("Twice"),
    ]
    expected = [
        ("MBB", "cut since", f"{SITE}person.php?Gender=MBB&Person=cut+since"),
        ("MBB", "twice", f"{SITE}person.php?Gender=MBB&Person=twice"),
        ("WBB", "done", f"{SITE}person.php?Gender=WBB&Person=done"),
    ]
    check("profile_frontier", expected, topic_messages=messages)


def test_crawl_coverage(check):
    def make_attempt(team_key, html, day, kind="team_season", **columns):
        defaults = {"team_key": team_key, "season": SEASON, "scraped_at": at(day)}
        return page(kind, html) | defaults | columns

    pages = [
        make_attempt("Elm", "x", 3),
        make_attempt("Elm", None, 2),
        make_attempt("Elm", "x", 2, gender="WBB"),
        make_attempt("Elm", "", 2, gender="WBB"),
        make_attempt("Fir", "", 1),
        make_attempt("Fir", "x", 1, gender="WBB", season="2024-25"),
        make_attempt("Fir", "x", 1, "game", gender="WBB"),
        make_attempt("elm", "x", 9),
    ]
    expected = [
        ("Elm", "MBB", "A", 2, 1, at(3), "ok"),
        ("Elm", "WBB", "A", 2, 1, at(2), "stale"),
        ("Fir", "MBB", "B", 1, 0, None, "failed"),
        ("Fir", "WBB", "B", 0, 0, None, "never"),
    ]
    teams = [("Elm", "A"), ("Elm", "A"), ("Fir", "B")]
    check("crawl_coverage", expected, site_pages=pages, tracked_teams=teams)


def test_crawl_depths(check):
    def make_stint(team_key, season, gender="MBB"):
        return {"team_key": team_key, "season": season, "gender": gender}

    messages = [
        team("Elm", roster=roster_entries("a", "", None)),
        team("Elm", roster=[], scraped_at=at(2)),
        profile(
            "a",
            career=[
                make_stint("Elm", SEASON),
                make_stint("Fir", "old", "WBB"),
                make_stint(None, "old"),
            ],
        ),
        team("Fir", season="old", gender="WBB", roster=roster_entries("b")),
        team("Unlinked", roster=roster_entries("a")),
    ]
    expected = [
        ("team_season", f"MBB:Elm:{SEASON}", 0, True),
        ("team_season", f"WBB:Elm:{SEASON}", 0, False),
        ("player_profile", "MBB:a", 1, True),
        ("team_season", "WBB:Fir:old", 2, True),
        ("player_profile", "WBB:b", 3, False),
    ]
    check(
        "crawl_depths", expected, topic_messages=messages, tracked_teams=[("Elm", "A")]
    )

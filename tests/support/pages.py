"""Builders for synthetic HTML pages that follow the source site's layout."""

from itertools import count

from tests.support.frames import at

ROSTER_HEADER = "#;Player;Pos;Ht;Elig;Hometown;High School"
RECORD_HEADER = "Conference Record;National Record;Overall Record"
SCHEDULE_HEADER = "Date;Location;Opponent;Result;Score;Stats;Comment"
TEAM_STATS_HEADER = (
    "Player;GP;Mins;Mpg;3Pt;3%;FG;FG%;FT;FT%;O-D;Reb;RPG;PF;A;TO;Bl;St;Pts;PPG"
)
CAREER_HEADER = "Season;Team;Num;Elig;Finish;League;Overall"
PROFILE_STATS_HEADER = (
    "Season;GP-GS;Mins;MPG;3Pt;3%;FG;FG%;FT;FT%;Reb;RPG;PF;AS;TO;Bl;ST;Pts;PPG"
)
GAMES_HEADER = "Date;Location;;Winner;Score;Opponent;Score;Stats;Comment"

_id_counter = count(1)


def table(*rows: str | list[str]) -> str:
    """Build an HTML table. Each row is a list of cells or a semicolon-delimited string."""
    cells = [row.split(";") if isinstance(row, str) else row for row in rows]
    body = "".join(
        f"<tr>{''.join(f'<td>{cell}</td>' for cell in row)}</tr>\n" for row in cells
    )
    return f"<table>{body}</table>"


def link(query: str, text: str = "more") -> str:
    return f'<a href="page.php?{query}">{text}</a>'


def page(kind: str, html: str | None, **columns) -> dict:
    page_id = next(_id_counter)
    defaults = {
        "league": "NRTH",
        "gender": "MBB",
        "source_url": f"https://site.example/{page_id}",
    }
    return {
        "page_id": page_id,
        "kind": kind,
        "html": html,
        "scraped_at": at(25),
        **defaults,
        **columns,
    }


def team_page(html: str | None, team_key: str | None = "Elm", **columns) -> dict:
    return page(
        "team_season", html, **{"team_key": team_key, "season": "2025-26", **columns}
    )


def profile_page(html: str | None, person_key: str | None = "bo-al", **columns) -> dict:
    return page("player_profile", html, person_key=person_key, **columns)


def build_game_page(html: str | None, **columns) -> dict:
    return page("game", html, **{"season": "2025-26", **columns})


def build_roster_html(*person_keys: str) -> str:
    entries = [
        f"5;{link(f'Person={key}', key)};G;6-1;2;Oak, ON;Hill HS" for key in person_keys
    ]
    return table(ROSTER_HEADER, *entries)


def build_scoring_profile_html(name: str, *season_ppg_pairs: tuple[str, str]) -> str:
    rows = [f"{season};20-18{';' * 17}{ppg}" for season, ppg in season_ppg_pairs]
    return f"<b>{name}</b> from Oak, ON, Guard 6-1{table(PROFILE_STATS_HEADER, *rows)}"

"""Synthetic crawl data covering one team, one player, two games and one failed request."""

from tests.support.pages import (
    GAMES_HEADER,
    RECORD_HEADER,
    build_game_page,
    link,
    profile_page,
    build_roster_html,
    build_scoring_profile_html,
    table,
    team_page,
)

_RECORD = table(RECORD_HEADER, "W-L", "18-4;.818;;;;;;;25-6")
_GAMES = table(
    GAMES_HEADER, f"Fri Nov 7, 2025;Oak;;Elm;80;Fir;71;{link('Gameid=G1')}", "TBA;;;;;;"
)

CRAWL = [
    team_page(
        "Head Coach: Sam Reed League: NRTH East"
        + _RECORD
        + build_roster_html("bo-al", "do-cy")
    ),
    profile_page(build_scoring_profile_html("Al Bo", ("2025-26", "12.5"))),
    profile_page(None, "do-cy"),
    build_game_page(_GAMES),
]

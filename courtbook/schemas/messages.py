"""Schemas, topics and natural keys for the three JSON message types."""

from dataclasses import dataclass

from pyspark.sql.types import ArrayType, StructType

from courtbook.league import RECORD_SCOPES
from courtbook.schemas.types import DOUBLE, INT, TEXT, struct

SCHEMA_VERSION = 1


@dataclass(frozen=True, eq=False)
class MessageKind:
    """A message type. `key` lists the payload fields that form its natural key."""

    name: str
    key: tuple[str, ...]
    schema: StructType

    @property
    def topic(self) -> str:
        return f"league.{self.name}.raw"


# Field names of the wire format.
_ENVELOPE_FIELDS = {
    "schema": TEXT,
    "schema_version": INT,
    "source_url": TEXT,
    "scraped_at": TEXT,
}
STAT_FIELDS = {
    "games_played": INT,
    "minutes": INT,
    "minutes_per_game": DOUBLE,
    "three_made": INT,
    "three_attempted": INT,
    "three_pct": DOUBLE,
    "fg_made": INT,
    "fg_attempted": INT,
    "fg_pct": DOUBLE,
    "ft_made": INT,
    "ft_attempted": INT,
    "ft_pct": DOUBLE,
    "offensive_reb": INT,
    "defensive_reb": INT,
    "total_rebounds": INT,
    "rebounds_pg": DOUBLE,
    "personal_fouls": INT,
    "assists": INT,
    "turnovers": INT,
    "blocks": INT,
    "steals": INT,
    "points": INT,
    "points_pg": DOUBLE,
}
_RECORD = struct(
    wins=INT, losses=INT, pct=DOUBLE, points_for=INT, points_against=INT, ppg_raw=TEXT
)
_ROSTER_ENTRY = struct(
    jersey_number=TEXT,
    full_name=TEXT,
    person_key=TEXT,
    position=TEXT,
    height_raw=TEXT,
    height_inches=INT,
    eligibility=TEXT,
    hometown=TEXT,
    high_school=TEXT,
)
_SCHEDULE_ENTRY = struct(
    section=TEXT,
    date_raw=TEXT,
    location=TEXT,
    opponent_raw=TEXT,
    result=TEXT,
    team_score=INT,
    opponent_score=INT,
    score_raw=TEXT,
    comment=TEXT,
)
_TEAM_LINE = struct(player_name=TEXT, **STAT_FIELDS)
_BIO = struct(
    hometown=TEXT, position=TEXT, height_raw=TEXT, height_inches=INT, high_school=TEXT
)
_CAREER_ENTRY = struct(
    season=TEXT,
    team_display=TEXT,
    team_key=TEXT,
    gender=TEXT,
    jersey_number=TEXT,
    eligibility=TEXT,
    team_finish=TEXT,
    league_record=TEXT,
    overall_record=TEXT,
)
PLAYER_LINE = struct(
    season=TEXT,
    stat_type=TEXT,
    **{"games_played": INT, "games_started": INT, **STAT_FIELDS},
)

TEAM_MESSAGE = MessageKind(
    name="team_season",
    key=("gender", "team_key", "season"),
    schema=struct(
        **_ENVELOPE_FIELDS,
        team_key=TEXT,
        gender=TEXT,
        season=TEXT,
        league=TEXT,
        division=TEXT,
        head_coach=TEXT,
        record=struct(**dict.fromkeys(RECORD_SCOPES, _RECORD)),
        roster=ArrayType(_ROSTER_ENTRY),
        schedule=ArrayType(_SCHEDULE_ENTRY),
        season_stats_overall=ArrayType(_TEAM_LINE),
        season_stats_league=ArrayType(_TEAM_LINE),
    ),
)

PROFILE_MESSAGE = MessageKind(
    name="player_profile",
    key=("gender", "person_key"),
    schema=struct(
        **_ENVELOPE_FIELDS,
        person_key=TEXT,
        gender=TEXT,
        full_name=TEXT,
        bio=_BIO,
        career=ArrayType(_CAREER_ENTRY),
        season_stats=ArrayType(PLAYER_LINE),
    ),
)

GAME_MESSAGE = MessageKind(
    name="game",
    key=("game_id",),
    schema=struct(
        **_ENVELOPE_FIELDS,
        gender=TEXT,
        season=TEXT,
        game_id=TEXT,
        date_raw=TEXT,
        location=TEXT,
        winner_display=TEXT,
        winner_score=INT,
        loser_display=TEXT,
        loser_score=INT,
        comment=TEXT,
    ),
)

# Natural key for games that have no ID.
GAME_FALLBACK_KEY = ("date_raw", "winner_display", "loser_display")

MESSAGE_KINDS = (TEAM_MESSAGE, PROFILE_MESSAGE, GAME_MESSAGE)
LEAGUE_TOPICS = [kind.topic for kind in MESSAGE_KINDS]

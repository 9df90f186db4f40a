"""The input tables and the warehouse's star schema.

One `TableSpec` per table drives reading, casting, validation and upserts.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import DecimalType, StructType

from courtbook.league import GENDERS, STAT_TYPES
from courtbook.schemas.types import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    PERCENT,
    RATE,
    TEXT,
    TIMESTAMP,
    struct,
)

# The fact table column that records when each row was first loaded.
FIRST_LOAD = "scraped_at"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, constraints and storage layout.

    `required` lists the non-key columns that cannot be null, and `allowed` maps columns to their
    accepted values. `parents` maps each foreign key constraint name to the referenced table.
    `cluster_by` lists the filter columns that files are sorted by, ending with the lookup column.
    `part_by` is the partition column; each partition is stored and rewritten as a unit.
    `indexes` defines the secondary indexes to create in a database.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    parents: Mapping[str, "TableSpec"] = field(default_factory=dict)
    cluster_by: tuple[str, ...] = ()
    part_by: str | None = None
    indexes: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def snapshot_schema(self) -> StructType:
        """The curated snapshot's schema: unrounded doubles for decimals, and no load timestamp."""
        return struct(
            **{
                column.name: (
                    DOUBLE
                    if isinstance(column.dataType, DecimalType)
                    else column.dataType
                )
                for column in self.schema
                if column.name != FIRST_LOAD
            }
        )


SITE_PAGES = TableSpec(
    "site_pages",
    struct(
        page_id=BIGINT,
        kind=TEXT,
        league=TEXT,
        gender=TEXT,
        season=TEXT,
        team_key=TEXT,
        person_key=TEXT,
        source_url=TEXT,
        scraped_at=TIMESTAMP,
        html=TEXT,
    ),
    key=("page_id",),
)

TOPIC_MESSAGES = TableSpec(
    "topic_messages",
    struct(
        message_id=BIGINT, topic=TEXT, msg_key=TEXT, payload=TEXT, received_at=TIMESTAMP
    ),
)

TRACKED_TEAMS = TableSpec(
    "tracked_teams",
    struct(team_key=TEXT, league=TEXT, division=TEXT, display_name=TEXT),
)

DIM_SEASON = TableSpec(
    "dim_season",
    struct(season=TEXT, start_year=INT, end_year=INT),
    key=("season",),
    required=("start_year", "end_year"),
)

DIM_TEAM = TableSpec(
    "dim_team",
    struct(team_key=TEXT, gender=TEXT, league=TEXT, division=TEXT, display_name=TEXT),
    key=("team_key", "gender"),
    required=("league", "display_name"),
    allowed={"gender": GENDERS},
)

DIM_PLAYER = TableSpec(
    "dim_player",
    struct(
        person_key=TEXT,
        gender=TEXT,
        full_name=TEXT,
        hometown=TEXT,
        position=TEXT,
        height_inches=INT,
        high_school=TEXT,
    ),
    key=("person_key", "gender"),
    required=("full_name",),
    allowed={"gender": GENDERS},
    cluster_by=("gender", "person_key"),
    part_by="gender",
)

FACT_TEAM_SEASON = TableSpec(
    "fact_team_season",
    struct(
        team_key=TEXT,
        gender=TEXT,
        season=TEXT,
        league=TEXT,
        division=TEXT,
        head_coach=TEXT,
        conf_wins=INT,
        conf_losses=INT,
        conf_pct=PERCENT,
        conf_points_for=INT,
        conf_points_against=INT,
        overall_wins=INT,
        overall_losses=INT,
        overall_pct=PERCENT,
        overall_points_for=INT,
        overall_points_against=INT,
        scraped_at=TIMESTAMP,
    ),
    key=("team_key", "gender", "season"),
    parents={"unknown_season": DIM_SEASON, "unknown_team": DIM_TEAM},
    cluster_by=("season", "gender", "team_key"),
    part_by="season",
    indexes={"league": ("league", "gender", "season")},
)

FACT_ROSTER = TableSpec(
    "fact_roster",
    struct(
        person_key=TEXT,
        gender=TEXT,
        team_key=TEXT,
        season=TEXT,
        jersey_number=TEXT,
        position=TEXT,
        height_inches=INT,
        eligibility=TEXT,
        hometown=TEXT,
        high_school=TEXT,
        prior_team=TEXT,
        scraped_at=TIMESTAMP,
    ),
    key=("person_key", "gender", "team_key", "season"),
    cluster_by=("season", "gender", "team_key"),
    part_by="season",
    indexes={"team": ("team_key", "gender", "season")},
)

FACT_PLAYER_STATS = TableSpec(
    "fact_player_season_stats",
    struct(
        person_key=TEXT,
        gender=TEXT,
        season=TEXT,
        team_key=TEXT,
        stat_type=TEXT,
        games_played=INT,
        games_started=INT,
        minutes=INT,
        minutes_per_game=RATE,
        fg_made=INT,
        fg_attempted=INT,
        fg_pct=PERCENT,
        three_made=INT,
        three_attempted=INT,
        three_pct=PERCENT,
        ft_made=INT,
        ft_attempted=INT,
        ft_pct=PERCENT,
        offensive_reb=INT,
        defensive_reb=INT,
        total_rebounds=INT,
        rebounds_pg=RATE,
        personal_fouls=INT,
        assists=INT,
        assists_pg=RATE,
        turnovers=INT,
        blocks=INT,
        steals=INT,
        points=INT,
        points_pg=RATE,
        scraped_at=TIMESTAMP,
    ),
    key=("person_key", "gender", "season", "stat_type"),
    allowed={"stat_type": STAT_TYPES},
    cluster_by=("season", "gender", "person_key"),
    part_by="season",
    indexes={
        "team": ("team_key", "gender", "season"),
        "scoring": ("season", "gender", "stat_type", "points_pg"),
    },
)

# The two team columns hold display names from the game page, not foreign keys to `dim_team`.
FACT_GAME = TableSpec(
    "fact_game",
    struct(
        game_id=TEXT,
        gender=TEXT,
        season=TEXT,
        game_date=DATE,
        location=TEXT,
        winner_team_key=TEXT,
        loser_team_key=TEXT,
        winner_score=INT,
        loser_score=INT,
        comment=TEXT,
        scraped_at=TIMESTAMP,
    ),
    key=("game_id",),
    required=("gender", "season"),
    cluster_by=("season", "gender", "game_date"),
    part_by="season",
    indexes={"date": ("season", "gender", "game_date")},
)

CURATED_TABLES = (
    FACT_TEAM_SEASON,
    FACT_ROSTER,
    DIM_PLAYER,
    FACT_PLAYER_STATS,
    FACT_GAME,
)
WAREHOUSE_TABLES = (DIM_SEASON, DIM_TEAM, *CURATED_TABLES)

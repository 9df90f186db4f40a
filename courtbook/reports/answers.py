"""Endpoint queries: seasons, teams, standings, team, roster, player, leaders and games.

A parameter set to None matches all values, so the same function serves a single request or all
requests in bulk. Filters are pushed down to the table scans. `row_no` gives the order within each
result, and an empty result means "not found".
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    struct,
    when,
)

from courtbook.functions.arrays import coalesce_array
from courtbook.league import (
    CURRENT_SEASON,
    GENDERS,
    PLAYER_KEY,
    TEAM_KEY,
    TEAM_SEASON_KEY,
)
from courtbook.operators.ordered import ROW_NO, number_rows, top_per_group
from courtbook.schemas.tables import (
    DIM_PLAYER,
    DIM_SEASON,
    DIM_TEAM,
    FACT_GAME,
    FACT_PLAYER_STATS,
    FACT_ROSTER,
    FACT_TEAM_SEASON,
)
from courtbook.sources.archive import Tables

# The statistics that leaders can be ranked by.
LEADER_STATS = (
    "points_pg",
    "rebounds_pg",
    "assists",
    "fg_pct",
    "three_pct",
    "ft_pct",
    "points",
    "total_rebounds",
    "steals",
    "blocks",
)

LEAGUE_SEASON = ["gender", "season", "league"]

_RECORD_COLUMNS = [
    f"{scope}_{name}"
    for scope in ("conf", "overall")
    for name in ("wins", "losses", "pct")
]


def filter_by_values(rows: DataFrame, **filters: str | None) -> DataFrame:
    """Apply an equality filter for each given column, skipping filters set to None."""
    for name, value in filters.items():
        if value is not None:
            rows = rows.filter(col(name) == value)
    return rows


def get_regular_season_lines(tables: Tables) -> DataFrame:
    """Return the regular-season stat lines."""
    return filter_by_values(tables.read(FACT_PLAYER_STATS), stat_type="regular")


def standings_sort_order() -> list[Column]:
    """Return the sort order for teams in a division. A null percentage is treated as 0."""
    return [-coalesce("conf_pct", lit(0)), col("team_key")]


def seasons(tables: Tables) -> DataFrame:
    """Return all seasons, newest first. With one row per year, an unpartitioned window is safe."""
    window = Window.orderBy(desc("start_year"), "season")
    return tables.read(DIM_SEASON).withColumn(ROW_NO, row_number().over(window))


def teams(
    tables: Tables, gender: str | None = None, league: str | None = None
) -> DataFrame:
    """Return the teams for each gender and league, ordered by division and name."""
    if gender not in (None, *GENDERS):
        raise ValueError(f"gender must be one of {GENDERS}, got {gender!r}")
    valid_teams = tables.read(DIM_TEAM).filter(col("gender").isin(*GENDERS))
    order = [asc_nulls_last("division"), "display_name", "team_key"]
    return number_rows(
        filter_by_values(valid_teams, gender=gender, league=league),
        ["gender", "league"],
        order,
    )


def get_league_records(tables: Tables, **filters: str | None) -> DataFrame:
    """Return team records with the source page's league and the `dim_team` name and division."""
    records = filter_by_values(tables.read(FACT_TEAM_SEASON), **filters).filter(
        col("league").isNotNull()
    )
    return records.drop("division").join(tables.read(DIM_TEAM).drop("league"), TEAM_KEY)


def standings(
    tables: Tables,
    gender: str | None = None,
    season: str | None = None,
    league: str | None = None,
) -> DataFrame:
    """Return the standings for each league and season, ordered by division, then best record."""
    records = get_league_records(tables, gender=gender, season=season, league=league)
    order = [asc_nulls_last("division"), *standings_sort_order()]
    team_cols = ["team_key", "display_name", "division"]
    facts = filter_by_values(
        tables.read(FACT_TEAM_SEASON), gender=gender, season=season, league=league
    )
    return number_rows(records, LEAGUE_SEASON, order, superset=facts).select(
        *LEAGUE_SEASON,
        ROW_NO,
        *team_cols,
        *_RECORD_COLUMNS,
        "conf_points_for",
        "conf_points_against",
    )


def team(
    tables: Tables,
    gender: str | None = None,
    team_key: str | None = None,
    season: str = CURRENT_SEASON,
) -> DataFrame:
    """Return teams with their coach and records in `season`.

    A team with no records yet is returned with nulls. A team with records only in other seasons
    is considered inactive and excluded.
    """
    facts = filter_by_values(
        tables.read(FACT_TEAM_SEASON), gender=gender, team_key=team_key
    )
    record = when(col("season") == season, struct("head_coach", *_RECORD_COLUMNS))
    summary = facts.groupBy(*TEAM_KEY).agg(
        F.max(record).alias("record"), count("*").alias("n")
    )
    return (
        filter_by_values(tables.read(DIM_TEAM), gender=gender, team_key=team_key)
        .join(summary, TEAM_KEY, "left")
        .filter(col("record").isNotNull() | col("n").isNull())
        .select(*DIM_TEAM.schema.names, "record.*")
    )


def roster(
    tables: Tables,
    gender: str | None = None,
    team_key: str | None = None,
    season: str | None = CURRENT_SEASON,
) -> DataFrame:
    """Return rosters with player names, ordered by jersey as a string since "00" and "0" differ."""
    entries = filter_by_values(
        tables.read(FACT_ROSTER), gender=gender, team_key=team_key, season=season
    )
    order = [asc_nulls_last("jersey_number"), "person_key"]
    roster_cols = [
        "jersey_number",
        "position",
        "height_inches",
        "eligibility",
        "hometown",
        "high_school",
    ]
    return (
        number_rows(entries, TEAM_SEASON_KEY, order)
        .join(
            tables.read(DIM_PLAYER).select(*PLAYER_KEY, "full_name"), PLAYER_KEY, "left"
        )
        .select(*TEAM_SEASON_KEY, ROW_NO, "person_key", "full_name", *roster_cols)
    )


def player(
    tables: Tables, gender: str | None = None, person_key: str | None = None
) -> DataFrame:
    """Return players with stat lines nested as `stats`, sorted by season descending, then type.

    The primary key allows one line per player, season and type, which keeps the array small.
    """

    def compare(left: Column, right: Column) -> Column:
        # Swap the seasons between the two sort keys to sort them in descending order.
        left_key = array(right["season"], left["stat_type"])
        right_key = array(left["season"], right["stat_type"])
        return when(left_key < right_key, -1).when(left_key > right_key, 1).otherwise(0)

    stats = array_sort(collect_list(struct(*FACT_PLAYER_STATS.schema.names)), compare)
    stat_lines = filter_by_values(
        tables.read(FACT_PLAYER_STATS), gender=gender, person_key=person_key
    )
    career_stats = stat_lines.groupBy(*PLAYER_KEY).agg(stats.alias("stats"))
    players = filter_by_values(
        tables.read(DIM_PLAYER), gender=gender, person_key=person_key
    )
    return players.join(career_stats, PLAYER_KEY, "left").withColumn(
        "stats", coalesce_array(col("stats"))
    )


def get_leader_candidates(
    tables: Tables,
    gender: str | None = None,
    season: str | None = None,
    league: str | None = None,
) -> DataFrame:
    """Return regular-season stats of known players on a known team's roster, with its league."""
    leagues = filter_by_values(tables.read(DIM_TEAM), league=league).select(
        *TEAM_KEY, "league"
    )
    return (
        filter_by_values(get_regular_season_lines(tables), gender=gender, season=season)
        .join(leagues, TEAM_KEY)
        .join(tables.read(FACT_ROSTER), list(FACT_ROSTER.key), "left_semi")
        .join(tables.read(DIM_PLAYER).select(*PLAYER_KEY, "full_name"), PLAYER_KEY)
    )


def leaders(
    tables: Tables,
    gender: str | None = None,
    season: str | None = None,
    league: str | None = None,
    stat: str | Sequence[str] | None = "points_pg",
    limit: int = 20,
) -> DataFrame:
    """Return the top players per league and season for one, several or all of `LEADER_STATS`.

    No minimum number of games or attempts applies. Ties are broken by player key.
    """
    stats = (
        [stat]
        if isinstance(stat, str)
        else list(LEADER_STATS if stat is None else stat)
    )
    if not stats or not set(stats) <= set(LEADER_STATS):
        raise ValueError(f"stat must be among {LEADER_STATS}, got {stat!r}")
    player_cols = ["person_key", "full_name", "team_key"]
    context_cols = ["games_played", "points_pg", "rebounds_pg"]
    value_cols = [col(name).cast("double").alias(name) for name in dict.fromkeys(stats)]
    candidates = (
        get_leader_candidates(tables, gender, season, league)
        .unpivot(
            [*LEAGUE_SEASON, *player_cols, *context_cols],
            value_cols,
            "stat",
            "stat_value",
        )
        .filter(col("stat_value").isNotNull())
    )
    group_keys = [*LEAGUE_SEASON, "stat"]
    top_players = top_per_group(
        candidates, group_keys, [desc("stat_value"), "person_key"], limit
    )
    return top_players.select(
        *group_keys, ROW_NO, *player_cols, "stat_value", *context_cols
    )


def games(
    tables: Tables,
    gender: str | None = None,
    season: str | None = None,
    limit: int = 200,
) -> DataFrame:
    """Return the most recent games for each gender and season, with null dates last."""
    games_df = filter_by_values(tables.read(FACT_GAME), gender=gender, season=season)
    order = [desc_nulls_last("game_date"), "game_id"]
    result_cols = ["winner_team_key", "winner_score", "loser_team_key", "loser_score"]
    return top_per_group(games_df, ["gender", "season"], order, limit).select(
        "gender",
        "season",
        ROW_NO,
        "game_id",
        "game_date",
        "location",
        *result_cols,
        "comment",
    )

"""Player analytics: career stats, transfers, teammate networks and percentile benchmarks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    get,
    lit,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
)

from courtbook.league import PLAYER_KEY, PLAYER_SEASON_KEY, TEAM_KEY, TEAM_SEASON_KEY
from courtbook.messages.decode import explode_entries
from courtbook.operators.graph import connected_components, node_id
from courtbook.operators.joins import join_summary
from courtbook.operators.ordered import OrderedGroups
from courtbook.schemas.messages import PROFILE_MESSAGE
from courtbook.sources.workspace import materialize

BENCHMARK_STATS = (
    "points_pg",
    "rebounds_pg",
    "minutes_per_game",
    "fg_pct",
    "three_pct",
    "ft_pct",
)
PERCENTILES = (10, 25, 50, 75, 90, 99)

# A percentile's rank error is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 2_000


def aggregate_career_stats(stat_lines: DataFrame) -> DataFrame:
    """Aggregate totals and rates per player and stat type. Rates are recomputed from the counts."""

    def ratio(numerator_col: str, denominator_col: str, scale: int = 1) -> Column:
        both_not_null = (
            col(numerator_col).isNotNull() & col(denominator_col).isNotNull()
        )
        numerator, denominator = (
            F.sum(when(both_not_null, col(name)))
            for name in (numerator_col, denominator_col)
        )
        return try_divide(scale * numerator, denominator)

    return stat_lines.groupBy(*PLAYER_KEY, "stat_type").agg(
        count("*").alias("n_seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        *[
            F.sum(name).alias(name)
            for name in ("games_played", "points", "total_rebounds", "assists")
        ],
        ratio("points", "games_played").alias("points_pg"),
        ratio("assists", "games_played").alias("assists_pg"),
        ratio("fg_made", "fg_attempted", 100).alias("fg_pct"),
    )


def find_transfers(rosters: DataFrame, dim_team: DataFrame) -> DataFrame:
    """Find roster rows for a team the player was not on in their prior season, allowing gaps."""
    rosters = rosters.select(*PLAYER_SEASON_KEY, "team_key")
    seasons = rosters.groupBy(*PLAYER_SEASON_KEY).agg(
        F.min("team_key").alias("least_team")
    )
    season_summary = struct(
        col("season").alias("prior_season"), col("least_team").alias("prior_team")
    )
    prior_seasons = (
        OrderedGroups.of(seasons, PLAYER_KEY, ["season"])
        .with_previous("prior", season_summary)
        .rows.filter(col("prior").isNotNull())
        .select(*PLAYER_SEASON_KEY, "prior.*")
    )
    prior_rosters = rosters.withColumnRenamed("season", "prior_season")
    leagues = dim_team.select(*TEAM_KEY, "league")
    return (
        rosters.join(prior_seasons, PLAYER_SEASON_KEY)
        .join(prior_rosters, prior_rosters.columns, "left_anti")
        .join(leagues, TEAM_KEY, "left")
        .join(
            leagues.toDF("prior_team", "gender", "prior_league"),
            ["prior_team", "gender"],
            "left",
        )
        .select(
            *PLAYER_SEASON_KEY,
            "team_key",
            "league",
            "prior_season",
            "prior_team",
            "prior_league",
        )
    )


def infer_teams_from_careers(stat_lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Look up the team in the player's career table for each season whose stat lines lack one.

    Stat lines get their team from rosters, so seasons whose team page was never crawled have none
    and are excluded from leaderboards. `profiles` holds the latest profile messages. `n_teams` is
    0 if no career entry matches. If several teams match, the lowest team key is returned.
    """
    # A career entry has its own gender field, which can differ from the profile's.
    renamed_profiles = profiles.withColumnRenamed("gender", "profile_gender")
    career_entries = explode_entries(
        renamed_profiles, PROFILE_MESSAGE, "career", TEAM_SEASON_KEY
    )
    career_entries = career_entries.filter(col("gender") == col("profile_gender"))
    seasons_missing_team = (
        stat_lines.filter(col("team_key").isNull())
        .select(*PLAYER_SEASON_KEY)
        .distinct()
    )
    return (
        seasons_missing_team.join(career_entries, PLAYER_SEASON_KEY, "left")
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.min("team_key").alias("team_key"),
            count_distinct("team_key").alias("n_teams"),
        )
    )


def find_teammate_networks(rosters: DataFrame) -> DataFrame:
    """Return each player's connected component of teammates, with its lowest player key and size.

    To avoid generating teammate pairs, the graph's nodes are team seasons. Each player links all
    their team seasons to the one with the lowest ID, so the graph is far smaller than the rosters.
    """
    memberships = rosters.select(*PLAYER_KEY, node_id(*TEAM_SEASON_KEY).alias("target"))
    players = materialize(
        memberships.groupBy(*PLAYER_KEY).agg(F.min("target").alias("source")), "players"
    )
    components = connected_components(memberships.join(players, PLAYER_KEY))
    player_networks = players.join(
        components.withColumnRenamed("node", "source"), "source", "left"
    ).select(*PLAYER_KEY, coalesce("component", "source").alias("network"))
    summaries = player_networks.groupBy("network").agg(
        F.min("person_key").alias("network_key"), count("*").alias("network_size")
    )
    return join_summary(player_networks, summaries, ["network"]).drop("network")


def compute_stat_percentiles(regular_season_lines: DataFrame) -> DataFrame:
    """Compute approximate `PERCENTILES` of each of `BENCHMARK_STATS` per gender and season.

    There are only a few groups, so each is aggregated map-side rather than fully sorted.
    """
    fractions = [percentile / 100 for percentile in PERCENTILES]

    def summarize_stat(stat: str) -> Column:
        values = percentile_approx(
            col(stat).cast("double"), fractions, _PERCENTILE_ACCURACY
        )
        return struct(count(stat).alias("n_values"), values.alias("values")).alias(stat)

    return (
        regular_season_lines.groupBy("gender", "season")
        .agg(*map(summarize_stat, BENCHMARK_STATS))
        .unpivot(["gender", "season"], list(BENCHMARK_STATS), "stat", "summary")
        .select("*", posexplode("summary.values").alias("index", "approx_value"))
        .withColumn("percentile", get(lit(list(PERCENTILES)), "index"))
        .select(
            "gender", "season", "stat", "percentile", "summary.n_values", "approx_value"
        )
    )

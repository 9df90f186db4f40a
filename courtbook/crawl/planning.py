"""Crawl planning: pages to fetch, fetch coverage and link reachability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    max_by,
    split,
    struct,
    transform,
    when,
)

from courtbook.curate.dimensions import expand_teams_by_gender
from courtbook.extract.pages import is_fetched
from courtbook.functions.urls import build_url
from courtbook.league import CURRENT_SEASON, PLAYER_KEY, SITE_URL, TEAM_KEY
from courtbook.messages.decode import (
    VALID,
    by_topic,
    extract_player_mentions,
    with_envelope,
    with_fields,
)
from courtbook.operators.graph import compute_hop_counts
from courtbook.schemas.messages import (
    GAME_MESSAGE,
    PROFILE_MESSAGE,
    TEAM_MESSAGE,
    MessageKind,
)
from courtbook.sources.workspace import materialize

# The endpoint for each page kind, with a mapping from query parameter to source column.
_ENDPOINTS = {
    TEAM_MESSAGE: (
        "teamseason.php",
        {"Gender": "gender", "Season": "season", "Team": "team_key"},
    ),
    PROFILE_MESSAGE: ("person.php", {"Gender": "gender", "Person": "person_key"}),
    GAME_MESSAGE: (
        "seasongames.php",
        {"Gender": "gender", "Season": "season", "League": "league"},
    ),
}


def _page_url(kind: MessageKind, site_url: str) -> Column:
    endpoint, param_columns = _ENDPOINTS[kind]
    params = {name: col(column) for name, column in param_columns.items()}
    return build_url(site_url + endpoint, **params).alias("url")


def plan_page_fetches(
    tracked_teams: DataFrame, dim_season: DataFrame, site_url: str = SITE_URL
) -> DataFrame:
    """List the tracked team pages and league game pages for every season and gender."""
    # The dimension has one row per year, so it is small enough to collect into a single array.
    seasons = dim_season.agg(collect_list("season")).scalar()

    def build_page_rows(kind: MessageKind, entities: DataFrame) -> DataFrame:
        with_seasons = entities.withColumn("seasons", seasons)
        return with_seasons.withColumn("season", explode("seasons")).select(
            _page_url(kind, site_url),
            lit(kind.name).alias("kind"),
            "league",
            "gender",
            "season",
            "team_key",
        )

    teams = tracked_teams.select("league", "team_key")
    leagues = teams.withColumn("team_key", lit(None).cast("string"))
    return build_page_rows(TEAM_MESSAGE, expand_teams_by_gender(teams)).union(
        build_page_rows(GAME_MESSAGE, expand_teams_by_gender(leagues))
    )


def find_unfetched_profiles(messages: DataFrame, site_url: str = SITE_URL) -> DataFrame:
    """Return players who appear on any roster but have no profile message yet."""
    return (
        extract_player_mentions(messages)
        .groupBy(*PLAYER_KEY)
        .agg(bool_and("on_roster").alias("only_on_rosters"))
        .filter("only_on_rosters")
        .select("gender", "person_key", _page_url(PROFILE_MESSAGE, site_url))
    )


def team_page_coverage(
    tracked_teams: DataFrame, pages: DataFrame, season: str = CURRENT_SEASON
) -> DataFrame:
    """Return the fetch status of each tracked team's page: "never", "failed", "stale" or "ok".

    A page is stale if an earlier fetch succeeded but the latest attempt failed.
    """
    attempts = (
        pages.filter((col("kind") == TEAM_MESSAGE.name) & (col("season") == season))
        .select(*TEAM_KEY, "scraped_at", "page_id", is_fetched().alias("fetched"))
        .groupBy(*TEAM_KEY)
        .agg(
            count("*").alias("n_attempts"),
            count_if("fetched").alias("n_fetched"),
            F.max(when(col("fetched"), col("scraped_at"))).alias("last_fetched_at"),
            max_by("fetched", struct("scraped_at", "page_id")).alias(
                "last_was_fetched"
            ),
        )
    )
    status = (
        when(col("n_attempts") == 0, "never")
        .when(col("n_fetched") == 0, "failed")
        .when(col("last_was_fetched"), "ok")
        .otherwise("stale")
    )
    return (
        expand_teams_by_gender(tracked_teams.select("team_key", "league"))
        .join(attempts, TEAM_KEY, "left")
        .fillna(0, ["n_attempts", "n_fetched"])
        .select(
            *TEAM_KEY,
            "league",
            "n_attempts",
            "n_fetched",
            "last_fetched_at",
            status.alias("status"),
        )
    )


def _page_node_id(kind: MessageKind, *key_columns: Column) -> Column:
    """Build a page's node id, "kind:key:fields", or null if any key column is null."""
    parts = [part for column in key_columns for part in (lit(":"), column)]
    return concat(lit(kind.name), *parts)


def _build_link_edges(messages: DataFrame) -> DataFrame:
    """Build `source` to `target` link edges; a scraped page with no links gets one null target."""
    kinds = [TEAM_MESSAGE, PROFILE_MESSAGE]
    pages = with_envelope(messages, kinds).filter(col("status") == VALID)
    pages = with_fields(pages, TEAM_MESSAGE, ["roster.person_key"])
    pages = with_fields(
        pages, PROFILE_MESSAGE, [f"career.{name}" for name in TEAM_MESSAGE.key]
    )
    profile_nodes = transform(
        array_remove("roster.person_key", ""),
        lambda person_key: _page_node_id(PROFILE_MESSAGE, col("gender"), person_key),
    )
    team_nodes = transform(
        "career",
        lambda stint: _page_node_id(
            TEAM_MESSAGE, *[stint[name] for name in TEAM_MESSAGE.key]
        ),
    )
    return pages.select(
        by_topic(lambda kind: _page_node_id(kind, *map(col, kind.key)), kinds).alias(
            "source"
        ),
        explode_outer(coalesce(profile_nodes, team_nodes)).alias("target"),
    )


def find_reachable_pages(
    tracked_teams: DataFrame, messages: DataFrame, season: str = CURRENT_SEASON
) -> DataFrame:
    """Find pages reachable via roster and career links from the tracked teams' `season` pages.

    `depth` is the minimum hop count, and `scraped` is true if the page already has a message.
    """
    edges = materialize(_build_link_edges(messages).distinct(), "links")
    seed_node = _page_node_id(TEAM_MESSAGE, col("gender"), col("team_key"), lit(season))
    depths = compute_hop_counts(
        edges.dropna(),
        expand_teams_by_gender(tracked_teams).select(seed_node.alias("node")),
    )
    scraped = edges.select(
        col("source").alias("node"), lit(True).alias("scraped")
    ).distinct()
    kind_and_key = split("node", ":", 2)
    return depths.join(scraped, "node", "left").select(
        kind_and_key[0].alias("kind"),
        kind_and_key[1].alias("key_text"),
        "depth",
        col("scraped").isNotNull().alias("scraped"),
    )

"""Track extraction coverage for each page part to detect site layout changes.

Extraction never fails on a missing section, so without these metrics the only symptom of a layout
change would be a growing number of nulls in the warehouse.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    map_from_arrays,
    when,
)

from courtbook.extract import games, profile, team
from courtbook.extract.pages import GOOD, page_status, parse_pages
from courtbook.extract.tables import Section
from courtbook.functions.dates import utc_date
from courtbook.schemas.messages import (
    GAME_MESSAGE,
    PROFILE_MESSAGE,
    TEAM_MESSAGE,
    MessageKind,
)


def _first_row(section: Section) -> Column:
    return get(section.rows, 0)


def _expected_parts() -> dict[MessageKind, dict[str, Column]]:
    """Map each page kind to its expected parts, as expressions that are null when missing."""
    header = team.team_header()
    bio = profile.player_bio()
    return {
        TEAM_MESSAGE: {
            "head_coach": header["head_coach"],
            "league": header["league"],
            "record": team.team_record()["overall"]["wins"],
            "roster": _first_row(team.roster()),
            "schedule": _first_row(team.schedule()),
            "stat_lines": _first_row(team.stat_lines()),
        },
        PROFILE_MESSAGE: {
            "full_name": profile.player_name(),
            **{field: bio[field] for field in ("hometown", "position", "high_school")},
            "career": _first_row(profile.career()),
            "stat_lines": _first_row(profile.stat_lines()),
        },
        GAME_MESSAGE: {"games": _first_row(games.games())},
    }


def compute_part_coverage(pages: DataFrame) -> DataFrame:
    """Count usable pages and those with each part, by day and kind, with an example missing it."""

    def build_presence_map(kind: MessageKind, parts: dict[str, Column]) -> Column:
        is_present = array(*[value.isNotNull() for value in parts.values()])
        return when(
            col("kind") == kind.name, map_from_arrays(lit(list(parts)), is_present)
        )

    presence_map = coalesce(
        *[build_presence_map(kind, parts) for kind, parts in _expected_parts().items()]
    )
    usable_pages = pages.filter(page_status() == GOOD)
    return (
        parse_pages(usable_pages, "text", "text_lines", "bolds", "tables")
        .withColumn("scraped_on", utc_date(col("scraped_at")))
        .select(
            "page_id",
            "scraped_on",
            "kind",
            explode(presence_map).alias("part", "found"),
        )
        .groupBy("scraped_on", "kind", "part")
        .agg(
            count("*").alias("n_pages"),
            count_if("found").alias("n_found"),
            F.min(when(~col("found"), col("page_id"))).alias("example_page_id"),
        )
    )

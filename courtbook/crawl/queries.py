"""Crawl planning queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from courtbook.crawl import planning
from courtbook.schemas.tables import (
    DIM_SEASON,
    SITE_PAGES,
    TOPIC_MESSAGES,
    TRACKED_TEAMS,
)
from courtbook.sources.archive import Archive


def page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the team and game pages to fetch for all known seasons."""
    archive = Archive(spark, data_dir)
    return planning.plan_page_fetches(
        archive.read(TRACKED_TEAMS), archive.read(DIM_SEASON)
    )


def profile_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unfetched profile pages of rostered players."""
    return planning.find_unfetched_profiles(
        Archive(spark, data_dir).read(TOPIC_MESSAGES)
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which current-season team pages were fetched and which need a retry."""
    archive = Archive(spark, data_dir)
    return planning.team_page_coverage(
        archive.read(TRACKED_TEAMS), archive.read(SITE_PAGES)
    )


def crawl_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every page reachable by a full historical crawl, with its link depth."""
    archive = Archive(spark, data_dir)
    return planning.find_reachable_pages(
        archive.read(TRACKED_TEAMS), archive.read(TOPIC_MESSAGES)
    )

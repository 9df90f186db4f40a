"""Entry points that run each job in isolation against a directory of tables.

The input directory is never modified. Each job writes to new work folders, and its output is read
back and returned.
"""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.curate.queries import REPLAY_LOAD_TIME
from courtbook.messages.monitor import describe_published
from courtbook.plans import export, incremental, upkeep
from courtbook.plans.daily import DailyRun
from courtbook.plans.scrape import publish_pages
from courtbook.plans.setup import set_up_warehouse
from courtbook.schemas.tables import DIM_TEAM, SITE_PAGES, TOPIC_MESSAGES, TRACKED_TEAMS
from courtbook.sources.archive import Archive, Tables
from courtbook.sources.broker import FolderBroker
from courtbook.sources.database import Database
from courtbook.sources.store import Store
from courtbook.sources.warehouse import Warehouse, open_tables
from courtbook.sources.workspace import new_work_folder


def _copy_warehouse(archive: Archive) -> Warehouse:
    return Warehouse.copy_of(archive, new_work_folder(archive.spark, "warehouse"))


def scrape_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the messages parsed from the pages and describe them as read from the broker."""
    broker = FolderBroker(new_work_folder(spark, "broker"))
    publish_pages(Archive(spark, data_dir).read(SITE_PAGES), broker)
    return describe_published(broker.read(spark))


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a copy of the warehouse with the tracked teams and return the team dimension."""
    archive = Archive(spark, data_dir)
    warehouse = _copy_warehouse(archive)
    set_up_warehouse(warehouse, archive.read(TRACKED_TEAMS))
    return warehouse.read_with_actions(DIM_TEAM)


def export_read_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export and list every document with its item count."""
    output = Store(spark, new_work_folder(spark, "export"))
    export.export_answers(open_tables(spark, data_dir), output)
    return export.list_documents(output)


def organize_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recluster a copy of the warehouse and return its file layout by team, player or game date."""
    warehouse = Warehouse.copy_of(
        open_tables(spark, data_dir), new_work_folder(spark, "warehouse")
    )
    upkeep.organize(warehouse)
    return upkeep.describe_layout(warehouse)

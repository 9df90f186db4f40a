"""Partition crawled pages by status to separate valid pages from failures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from courtbook.extract.pages import GOOD, page_status, parse_pages
from courtbook.sources.store import Store


def write_pages_by_status(pages: DataFrame, root: str) -> DataFrame:
    """Write all pages partitioned by `status` in a single pass, then read them back.

    Valid pages go to `status=good`; rejected pages are partitioned by rejection reason.
    """
    store = Store(pages.sparkSession, root)
    pages_with_status = pages.withColumn("status", page_status())
    store.commit(
        {"pages": [store.stage("pages", pages_with_status, partition_by=["status"])]}
    )
    return store.read("pages", pages_with_status.schema)


def triage_report(pages_with_status: DataFrame) -> DataFrame:
    """Return each page's status and, for valid pages, the table count (0 for an outage notice)."""
    columns = ["page_id", "kind", "source_url", "status"]
    is_valid = col("status") == GOOD
    valid_pages = parse_pages(
        pages_with_status.filter(is_valid).select(*columns, "html"), "n_tables"
    )
    rejected_pages = pages_with_status.filter(~is_valid).select(*columns)
    return valid_pages.drop("error").unionByName(
        rejected_pages, allowMissingColumns=True
    )

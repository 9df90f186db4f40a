"""Scrape job: parse fetched pages and publish their messages."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from courtbook.extract.messages import FAILED_PAGES_TOPIC, encode_messages
from courtbook.schemas.messages import MESSAGE_KINDS
from courtbook.sources.broker import Broker

log = logging.getLogger(__name__)

SKIPPED_PAGES = "skipped_pages"


def publish_pages(
    pages: DataFrame, broker: Broker, run_id: str | None = None
) -> dict[str, int]:
    """Publish messages parsed from `pages`; return counts per message kind and of skipped pages.

    A skipped page never fails the run. It is recorded with its reason on `FAILED_PAGES_TOPIC`.
    Messages are not deduplicated here: downstream stages keep the latest per key. If the broker
    has already recorded a publish for `run_id`, nothing is sent and all counts are 0.
    """
    topics = {kind.name: kind.topic for kind in MESSAGE_KINDS} | {
        SKIPPED_PAGES: FAILED_PAGES_TOPIC
    }
    counts = [
        count_if(col("topic") == topic).alias(name) for name, topic in topics.items()
    ]
    observation = Observation()
    if not broker.publish(encode_messages(pages).observe(observation, *counts), run_id):
        return dict.fromkeys(topics, 0)
    log.info("published %s", observation.get)
    return observation.get

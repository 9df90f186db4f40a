"""Broker monitoring: message volumes, duplicates, hot keys and badly parsed pages."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    size,
    spark_partition_id,
    split,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from courtbook.functions import strict_json
from courtbook.functions.arrays import coalesce_array
from courtbook.functions.dates import utc_date
from courtbook.messages.decode import (
    UNREADABLE,
    by_topic,
    get_valid_messages,
    with_envelope,
    with_fields,
)
from courtbook.operators.execution import with_column_once
from courtbook.schemas.messages import (
    GAME_MESSAGE,
    PROFILE_MESSAGE,
    TEAM_MESSAGE,
    MessageKind,
)
from courtbook.schemas.types import TEXT, struct

_ENTITY_KEYS = {
    TEAM_MESSAGE: "team_key",
    PROFILE_MESSAGE: "person_key",
    GAME_MESSAGE: "game_id",
}

# 2**14 registers take at most 8 KB and have a standard error of 0.8 percent.
_HLL_PRECISION = 14

# Sketches are pre-merged into this many groups so that no single task receives them all.
_MERGE_GROUPS = 256


def _list_length(array_fields: Mapping[MessageKind, str]) -> Column:
    """Return the size of each message kind's array field; null for other kinds or a null array."""

    def get_length(kind: MessageKind) -> Column:
        schema = struct(**{array_fields[kind]: ArrayType(struct())})
        return array_size(
            strict_json.parse_object(col("payload"), schema)[array_fields[kind]]
        )

    return when(col("status") != UNREADABLE, by_topic(get_length, list(array_fields)))


def describe_lines(raw_lines: DataFrame) -> DataFrame:
    """Summarise each raw line, flagging lines that are not JSON objects instead of failing."""
    return with_envelope(raw_lines, fields=["schema_version", "source_url"]).select(
        "topic",
        "dt",
        (col("status") != UNREADABLE).alias("readable"),
        "schema_version",
        "source_url",
        "gender",
        "scraped_at",
        by_topic(lambda kind: col(_ENTITY_KEYS[kind])).alias("entity_key"),
        _list_length({TEAM_MESSAGE: "schedule", PROFILE_MESSAGE: "career"}).alias(
            "n_items"
        ),
    )


def describe_published(deliveries: DataFrame) -> DataFrame:
    """Return each message's envelope fields and its number of roster entries or stat lines."""
    return with_envelope(
        deliveries, fields=["schema", "schema_version", "source_url"]
    ).select(
        "topic",
        "msg_key",
        col("schema").alias("kind"),
        "schema_version",
        "source_url",
        "scraped_at",
        _list_length({TEAM_MESSAGE: "roster", PROFILE_MESSAGE: "season_stats"}).alias(
            "n_items"
        ),
    )


def count_messages(deliveries: DataFrame) -> DataFrame:
    """Count deliveries, distinct messages and distinct keys per topic and declared kind."""
    probe = strict_json.probe_object(col("payload"), ["schema"])
    declared_kind = strict_json.probed_fields("_probe", struct(schema=TEXT))["schema"]
    kind = coalesce(declared_kind, lit("unknown"))
    return (
        with_column_once(deliveries, "_probe", probe)
        .select("topic", kind.alias("kind"), "message_id", "msg_key")
        .groupBy("topic", "kind")
        .agg(
            count("*").alias("n_deliveries"),
            count_distinct("message_id").alias("n_messages"),
            count_distinct("msg_key").alias("n_keys"),
        )
    )


def measure_rosters(deliveries: DataFrame) -> DataFrame:
    """Count roster entries, and entries missing a key, in each valid team message."""
    team_messages = get_valid_messages(deliveries, TEAM_MESSAGE)
    person_keys = coalesce_array(col("roster.person_key"))
    missing_keys = F.filter(person_keys, lambda key: key.isNull() | (key == ""))
    roster_sizes = with_fields(
        team_messages, TEAM_MESSAGE, ["roster.person_key"]
    ).select(
        "message_id",
        "team_key",
        "gender",
        "season",
        size(person_keys).alias("n_entries"),
        size(missing_keys).alias("n_keyless"),
    )
    return roster_sizes.distinct()


def build_daily_key_sketches(deliveries: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of message keys and a row count per topic and landing date."""
    # Hash the key first, because the sketch ignores empty strings.
    key_hash = when(col("msg_key").isNotNull(), xxhash64("msg_key"))
    return deliveries.groupBy("topic", utc_date(col("received_at")).alias("dt")).agg(
        count("*").alias("n_deliveries"),
        hll_sketch_agg(key_hash, _HLL_PRECISION).alias("sketch"),
    )


def estimate_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate distinct keys per topic for each day in `sketches` and overall (period "all")."""
    period = explode(array(col("dt").cast("string"), lit("all")))
    return (
        sketches.withColumn("period", period)
        .groupBy("topic", "period")
        .agg(
            F.sum("n_deliveries").alias("n_deliveries"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_keys"),
        )
    )


def find_hot_keys(deliveries: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find (topic, key) pairs that account for roughly `min_share` or more of keyed deliveries.

    Uses frequent-items sketches in a single pass, so the raw keys are never shuffled. The count
    error is at most a third of `min_share` times the total.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, got {min_share}")
    max_tracked = lit(math.ceil(12 / min_share))
    top_k = lit(math.ceil(2 / min_share))
    # Topic names cannot contain a newline, so it is a safe delimiter.
    composite_key = concat_ws("\n", "topic", "msg_key")
    key_parts = split("item", "\n", 2)
    return (
        deliveries.filter(col("msg_key").isNotNull())
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            count("*").alias("n_rows"),
            call_function("approx_top_k_accumulate", composite_key, max_tracked).alias(
                "sketch"
            ),
        )
        # Group by a constant so that the merge is skipped on empty input.
        .groupBy(lit("all"))
        .agg(
            F.sum("n_rows").alias("n_total"),
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            ),
        )
        .select(
            "n_total",
            inline(call_function("approx_top_k_estimate", col("sketch"), top_k)),
        )
        .filter(col("count") >= col("n_total") * min_share)
        .select(
            key_parts[0].alias("topic"),
            key_parts[1].alias("msg_key"),
            col("count").alias("approx_count"),
            "n_total",
        )
    )

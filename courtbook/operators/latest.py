"""Deduplication by key for batch and streaming DataFrames."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order_by` (nulls sort first), plus any `aggregates`.

    The whole row is selected, so its nulls are never filled from older rows. Ties are broken by
    the remaining columns, making the result independent of input order. Partial aggregation reduces
    each input partition to one row per key before the shuffle, so hot keys do not cause skew.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest = F.max(struct(*order_by, *value_columns)).alias("_latest")
    grouped = df.groupBy(*keys).agg(latest, *aggregates)
    return grouped.select(*keys, "_latest.*", *grouped.columns[len(keys) + 1 :])


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key in a stream where rows sharing a key are identical.

    Streaming `dropDuplicates` shuffles every duplicate, so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )

"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    inline,
    isnull,
    lit,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from courtbook.operators.execution import max_group_rows
from courtbook.schemas.types import BIGINT, struct
from courtbook.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY_SCHEMA = struct(content=BIGINT, id=BIGINT)


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def pack_rows(rows: DataFrame, /, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `temp_cols`, avoiding name collisions."""
    return rows.select(
        F.struct("*").alias("row"), *(temp_cols[name].alias(name) for name in temp_cols)
    )


def unpack_rows(rows: DataFrame, /, *names: str, **computed_cols: Column) -> DataFrame:
    """Flatten the `row` struct and add the given columns, replacing any with the same name."""
    result_cols = {name: col(name) for name in names} | computed_cols
    row_cols = [
        (
            result_cols.pop(name.lower()).alias(name.lower())
            if name.lower() in result_cols
            else col("row")[name].alias(name)
        )
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *row_cols, *(column.alias(name) for name, column in result_cols.items())
    )


def row_key(*extra_cols: str) -> Column:
    """Build a non-null key that distinguishes documents even if `doc_id` is null or duplicated."""
    content_hash = xxhash64("doc_id", text_or_empty(), isnull("text"), *extra_cols)
    # Match the schema read back from Parquet; casting the join key would add a shuffle.
    return F.struct(content_hash, xxhash64("doc_id")).cast(ROW_KEY_SCHEMA)


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one unchanged row of `docs` for each distinct `row_key` in `keys`."""
    matched = pack_rows(docs, row_key=row_key()).join(
        keys.distinct(), "row_key", "left_semi"
    )
    return unpack_rows(matched.dropDuplicates(["row_key"]))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Build a small DataFrame from a JSON literal, avoiding `createDataFrame`'s Python workers."""
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    parsed = from_json(lit(rows_json), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(inline(parsed))


def with_offsets(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `weight` per `group`, ordered by `row_key`.

    Each group is split into hash ranges small enough for one task, even if the group contains all
    `n_rows` rows. Only the totals are combined across ranges, and the offsets do not depend on the
    range boundaries. `group` must not be null.
    """
    n_ranges = max(n_rows // max_group_rows(rows.sparkSession), 64)
    bucketed = rows.withColumn(
        "range", shiftright("row_key.content", 64 - n_ranges.bit_length())
    )

    def prefix_sum(order_col: str, *keys: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("weight").over(window) - col("weight")

    range_totals = bucketed.groupBy("group", "range").agg(
        F.sum("weight").alias("weight")
    )
    range_starts = range_totals.select(
        "group", "range", prefix_sum("range", "group").alias("range_start")
    )
    return (
        bucketed.withColumn("offset", prefix_sum("row_key", "group", "range"))
        .join(materialize(range_starts, "range-starts"), ["group", "range"])
        .withColumn("offset", col("range_start") + col("offset"))
        .drop("range", "range_start")
    )

"""Block-level mixing of sources to target weights.

Each source's documents are concatenated in pseudorandom order and split into fixed-length blocks of
words. A schedule assigns a block to each slot of each output shard. The layout and the schedule
contain only positions, so they are joined on block index before any text is joined in.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    transform,
    when,
)

from courtbook.llm.mix_schedule import SLOT_SCHEMA, Schedule, allocate_capped_shares
from courtbook.llm.rows import (
    WORD_PATTERN,
    literal_table,
    pack_rows,
    row_key,
    text_or_empty,
    unpack_rows,
    with_offsets,
)
from courtbook.operators.execution import with_column_once
from courtbook.operators.joins import join_summary
from courtbook.schemas.types import BIGINT, DOUBLE, TEXT, struct
from courtbook.sources.workspace import materialize

# Sources are listed in a recipe, so there are few enough to hold in memory and broadcast.
MAX_SOURCES = 100_000

_SOURCES_SCHEMA = struct(group=BIGINT, name=TEXT, source_size=BIGINT, target=DOUBLE)


@dataclass(frozen=True)
class Mix:
    """A mix plan. `layout` holds document offsets within each source; `slots` is the schedule."""

    docs: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_length: int

    def spans(self) -> DataFrame:
        """Return the document spans (`first_word`, `n_words`) that fill each slot."""
        start = col("offset")
        end = col("offset") + col("size")
        block_start = col("block") * self.block_length
        block_range_sql = f"offset div {self.block_length}, (offset + size - 1) div {self.block_length}"
        span_start = greatest(start, block_start)
        return (
            self.layout.filter(col("size") > 0)
            .withColumn("block", explode(expr(f"sequence({block_range_sql})")))
            .join(self.slots, ["group", "block"])
            .withColumn("first_word", span_start - start)
            .withColumn("n_words", least(end, block_start + col("length")) - span_start)
            .filter(col("n_words") > 0)
        )

    def usage(self) -> DataFrame:
        """Return each input row's `size` and sampled word count (`taken`), including repeats."""
        join_keys = ["group", "offset", "size"]
        sampled_counts = (
            self.spans().groupBy(*join_keys).agg(F.sum("n_words").alias("taken"))
        )
        return (
            join_summary(self.layout, sampled_counts, join_keys, "left")
            .fillna({"taken": 0})
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def blocks(self) -> DataFrame:
        """Return one row per `shard` and `position`, with its `source`, `tokens` and `doc_ids`."""
        span_fields = ("shard", "position", "source", "offset")
        doc_spans = self.spans().groupBy("row_key").agg(_span_list(*span_fields))
        rows = with_column_once(
            self._with_rows(doc_spans), "words", _extract_matches(WORD_PATTERN)
        )
        token_spans = transform(
            "spans", lambda span: span.withField("tokens", _slice_words(span))
        )
        exploded = rows.select("row.doc_id", inline(token_spans))
        sorted_spans = array_sort(collect_list(F.struct("offset", "doc_id", "tokens")))
        return exploded.groupBy("shard", "position", "source").agg(
            flatten(sorted_spans["tokens"]).alias("tokens"),
            sorted_spans["doc_id"].alias("doc_ids"),
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch in which it is sampled.

        A partially sampled document keeps only the words in the sampled blocks.
        """
        is_whole = (F.sum("n_words") == F.max("size")).alias("is_whole")
        doc_spans = (
            self.spans()
            .groupBy("row_key", "offset", "epoch")
            .agg(_span_list(), is_whole)
        )
        words_with_whitespace = when(
            ~col("is_whole"), _extract_matches(WORD_PATTERN + r"[\x20\x09-\x0D]*")
        )
        rows = with_column_once(
            self._with_rows(doc_spans), "words", words_with_whitespace
        )
        partial_text = array_join(flatten(transform("spans", _slice_words)), "")
        return unpack_rows(
            rows, text=when(col("is_whole"), col("row.text")).otherwise(partial_text)
        )

    def _with_rows(self, doc_spans: DataFrame) -> DataFrame:
        rows = pack_rows(self.docs, row_key=row_key("source")).dropDuplicates(
            ["row_key"]
        )
        return rows.join(doc_spans, "row_key")


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_length: int = 1024,
    blocks_per_shard: int = 8192,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `share` times the word count of `docs`, allocated to sources by weight.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    cycled over the sources in code point order, nulls last. Each target is capped at `max_epochs`
    times the source size, and the excess is redistributed. Targets are met to the nearest word,
    sampling without replacement within an epoch. Only an epoch's last block can be partial.

    Words are split on whitespace. Null and empty texts have size 0 and are never sampled; long
    texts span multiple blocks. Null is treated as a regular source. Duplicate rows and IDs count
    separately. Empty input gives an empty mix. The result is deterministic for the same rows and
    `seed`, regardless of partitioning.
    """
    spark = docs.sparkSession
    doc_sizes = docs.select(
        "doc_id",
        col("source").cast("string").alias("source"),
        row_key("source").alias("row_key"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("weight"),
    )
    doc_sizes = materialize(doc_sizes, "document-sizes")
    totals = doc_sizes.groupBy("source").agg(
        F.sum("weight").alias("words"), count("*").alias("rows")
    )
    totals = totals.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix can have {MAX_SOURCES} sources; group them into fewer")

    names = [total.source for total in totals]
    sizes = np.array([total.words for total in totals], np.int64)
    targets = allocate_capped_shares(
        share * sizes.sum(), _resolve_weights(names, weights), max_epochs * sizes
    )
    source_rows = zip(range(len(names)), names, sizes.tolist(), targets.tolist())
    sources = broadcast(literal_table(spark, source_rows, _SOURCES_SCHEMA))
    joined = doc_sizes.join(sources, col("source").eqNullSafe(col("name"))).drop("name")
    layout = with_offsets(joined, sum(total.rows for total in totals))
    layout = materialize(layout.withColumnRenamed("weight", "size"), "mix-layout")

    quotas = np.rint(targets).astype(np.int64)
    schedule = Schedule(sizes, quotas, block_length, blocks_per_shard, seed)

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(schedule.slots, batch["id"].to_pylist())

    slots = spark.range(schedule.n_shards).mapInArrow(generate_slots, SLOT_SCHEMA)
    return Mix(docs, layout, materialize(slots, "mix-slots"), block_length)


def _resolve_weights(names: list[str | None], weights) -> np.ndarray:
    if isinstance(weights, Mapping):
        resolved = [weights.get(name, 0) for name in names]
    else:
        resolved = list(islice(cycle(weights), len(names)))
    if len(resolved) < len(names) or not all(
        0 <= weight < np.inf for weight in resolved
    ):
        raise ValueError("weights must be finite and not negative")
    return np.array(resolved, float)


def _span_list(*fields: str) -> Column:
    """Collect a document's spans into a sorted array. There are only a few per block it covers."""
    return array_sort(collect_list(F.struct("first_word", "n_words", *fields))).alias(
        "spans"
    )


def _extract_matches(pattern: str) -> Column:
    return regexp_extract_all("row.text", lit(pattern), 0)


def _slice_words(span: Column) -> Column:
    return F.slice(
        "words", (span["first_word"] + 1).cast("int"), span["n_words"].cast("int")
    )

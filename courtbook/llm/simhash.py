"""Near-duplicate detection with SimHash fingerprints, using a covering code for the join keys.

The join keys (anchors) are the codewords of the length-63 Hamming code plus one unconstrained bit.
Every 64-bit fingerprint is at most one bit away from its nearest anchor (`home`), so any value
within `d` bits of the fingerprint is within `1 + d` bits of that anchor (Afrati et al., "Fuzzy
joins using MapReduce", 2012). At most 64 fingerprints share a nearest anchor, regardless of corpus
size or skew.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    struct,
)

from courtbook.llm.rows import row_key, select_rows_by_key
from courtbook.llm.words import WHITE_SPACE, Words, text_udf
from courtbook.operators.graph import connected_components
from courtbook.operators.joins import join_summary
from courtbook.schemas.types import BIGINT
from courtbook.sources.workspace import materialize

COVERING_RADIUS = 1

# At this distance the broadcast table of bit-flip masks has 679,121 rows.
MAX_DISTANCE = 3

_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, including
    duplicates. Text is split on whitespace and ASCII letters are lowercased. A text shorter than
    `shingle_words` forms a single shingle. Null texts and texts with no words hash to zero.
    """
    return text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), BIGINT
    )(text)


def find_close_pairs(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return (`source`, `target`) pairs of distinct fingerprints within `max_distance` bits.

    Each `fingerprint` is replicated to the anchors within the covering radius plus `max_distance`
    and compared with the fingerprints assigned to them. By symmetry, it only needs to probe anchors
    greater than or equal to its own. The average replication factor is still 341 at distance 2 and
    5,305 at distance 3.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    value = col("fingerprint")
    assigned = fingerprints.select(value, _syndrome(value).alias("syndrome"))
    error_mask = expr("if(syndrome = 0, 0L, shiftleft(1L, syndrome))")
    assigned = assigned.withColumn("home", value.bitwiseXOR(error_mask))

    targets = assigned.select(col("home").alias("anchor"), value.alias("target"))
    flip_masks = _build_flip_masks(
        fingerprints.sparkSession, COVERING_RADIUS + max_distance
    )
    probes = (
        assigned.join(broadcast(flip_masks), "syndrome")
        .withColumn("anchor", value.bitwiseXOR(col("flips")))
        .filter(col("anchor") >= col("home"))
        .select("anchor", value.alias("source"))
    )
    distance = bit_count(col("source").bitwiseXOR(col("target")))
    candidate_pairs = probes.join(targets, "anchor").drop("anchor")
    return candidate_pairs.filter(distance.between(1, max_distance))


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and near-duplicate group (`component_id`).

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest doc_id in the connected component. Exact duplicates share a
    fingerprint and are searched once. Null and empty texts are grouped together. Duplicate rows
    are preserved, and `component_id` is null only if every doc_id in the group is null.
    """
    groups = _with_canonical_rows(docs, shingle_words, max_distance)
    return groups.select(
        "doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def remove_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest doc_id, unchanged, from each of the `near_duplicate_groups`.

    Ties on doc_id are broken by a hash of the text.
    """
    groups = _with_canonical_rows(docs, shingle_words, max_distance)
    return select_rows_by_key(docs, groups.select("keeper.row_key"))


def _with_canonical_rows(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint`, with its group's canonical row as `keeper`."""
    rank = struct(isnull("doc_id").alias("no_id"), "doc_id", row_key().alias("row_key"))
    fingerprinted = docs.select(
        rank.alias("rank"), fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprinted = materialize(fingerprinted, "fingerprints")
    distinct = fingerprinted.groupBy("fingerprint").agg(F.min("rank").alias("rank"))
    distinct = materialize(distinct, "distinct-fingerprints")

    # Repartition explicitly, because the pair search expands this table a few hundred times.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = distinct.select("fingerprint").repartition(
        n_partitions, "fingerprint"
    )
    components = connected_components(find_close_pairs(repartitioned, max_distance))
    members = distinct.join(
        components, col("fingerprint") == col("node"), "left"
    ).select(
        "fingerprint", "rank", coalesce("component", "fingerprint").alias("component")
    )
    canonical = members.groupBy("component").agg(F.min("rank").alias("keeper"))
    canonical = join_summary(members, canonical, ["component"]).select(
        "fingerprint", "keeper"
    )
    return fingerprinted.select("rank.doc_id", "fingerprint").join(
        canonical, "fingerprint"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(texts, WHITE_SPACE)
    text_ids, starts, ends = words.windows(shingle_words)
    data = words.data.tobytes()
    spans = zip(words.offsets[starts].tolist(), (words.offsets[ends] - 1).tolist())
    digests = (xxhash.xxh64_intdigest(data[start:end], _SEED) for start, end in spans)
    hashes = np.fromiter(digests, np.uint64, len(starts))

    nonempty_ids, offsets, n_shingles = np.unique(
        text_ids, return_index=True, return_counts=True
    )
    result = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        majority = 2 * np.add.reduceat(hashes >> bit & 1, offsets) > n_shingles
        result[nonempty_ids[majority]] |= 1 << bit
    return pa.array(result.view(np.int64))


def _syndrome(value: Column) -> Column:
    """Compute the Hamming syndrome (XOR of set bit positions), which is zero only for anchors."""

    def parity(check_bit: int) -> Column:
        mask = sum(1 << position for position in range(64) if position >> check_bit & 1)
        return bit_count(value.bitwiseAND(mask - 2**64)) % 2 * 2**check_bit

    return sum(map(parity, range(6)))


def _build_flip_masks(spark: SparkSession, max_bits: int) -> DataFrame:
    """Build every mask with at most `max_bits` bits set, along with its `syndrome`.

    XORing a mask with a value that has the same syndrome yields an anchor.
    """
    by_weight = [spark.sql("SELECT 0L AS flips, -1 AS highest")]
    for _ in range(max_bits):
        expanded = by_weight[-1].filter("highest < 63")
        expanded = expanded.selectExpr(
            "flips", "explode(sequence(highest + 1, 63)) AS bit"
        )
        by_weight.append(
            expanded.selectExpr("flips | shiftleft(1L, bit) AS flips", "bit AS highest")
        )
    masks = reduce(DataFrame.union, by_weight)
    return masks.select("flips", _syndrome(col("flips")).alias("syndrome"))

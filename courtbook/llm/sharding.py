"""Size-balanced sharding using fixed virtual slots.

Each record hashes to a stable slot, one of several thousand. A small, versioned map assigns slots
to shards, so rebalancing or changing the shard count updates the map and moves only whole slots.
"""

import heapq
import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from courtbook.llm.rows import (
    literal_table,
    pack_rows,
    row_key,
    text_or_empty,
    unpack_rows,
    with_offsets,
)
from courtbook.schemas.types import INT, struct
from courtbook.sources.files import Folder
from courtbook.sources.workspace import materialize

# Bytes per record in addition to the text: an ID and a length.
RECORD_OVERHEAD_BYTES = 16

_NO_SHARD = -1


@dataclass(frozen=True)
class SlotMap:
    """A mapping from virtual slots to shards.

    Records are hashed by text, so duplicates do not leak across shard-based dataset splits. The
    exception is `spread_texts`, the hashes of texts whose duplicates would overflow a shard. These
    hot keys are salted with the document ID.
    """

    version: int
    n_shards: int
    shards: list[int]
    spread_texts: list[int]

    def slot(self) -> Column:
        """Return a record's virtual slot. Requires the columns from `_sharding_columns`."""
        is_hot_key = col("text_hash").isin(self.spread_texts)
        key = when(is_hot_key, col("row_key.content")).otherwise(col("text_hash"))
        return pmod(key, lit(len(self.shards))).cast("int")


class SlotMapStore:
    """Stores every version of a slot map in a folder. Concurrent rebalancing is not supported."""

    def __init__(self, spark: SparkSession, root: str, n_slots: int = 8192):
        """`n_slots` applies only when creating the first version. Allow about 100 per shard."""
        self._folder = Folder(spark, root)
        self._blank = SlotMap(0, 0, [_NO_SHARD] * n_slots, [])

    def read(self, version: int | None = None) -> SlotMap | None:
        """Read the given version. By default, return the latest, or None if the store is empty."""
        name = (
            self._folder.find_last("*.json") if version is None else _file_name(version)
        )
        return SlotMap(**json.loads(self._folder.read_text(name))) if name else None

    def rebalance(
        self, docs: DataFrame, n_shards: int, tolerance: float = 0.01
    ) -> SlotMap:
        """Update the latest map to balance `docs` across `n_shards` and save it as a new version.

        The map is unchanged if every shard is within `tolerance` of the mean size. Only byte totals
        and fewer than `n_shards` hashes are collected to the driver.
        """
        current = self.read() or self._blank
        if not 0 < n_shards <= len(current.shards):
            raise ValueError(
                f"n_shards must be from 1 to the number of slots, {len(current.shards)}"
            )
        records = materialize(
            pack_rows(docs, **_sharding_columns()).drop("row"), "record-sizes"
        )
        target_shard_bytes = (records.agg(F.sum("size")).first()[0] or 0) / n_shards
        is_hot_key = (F.sum("size") > target_shard_bytes) & (count("*") > 1)
        hot_keys = (
            records.groupBy("text_hash")
            .agg(is_hot_key.alias("too_heavy"))
            .filter("too_heavy")
        )
        hashes_to_salt = sorted(
            {*current.spread_texts, *(row.text_hash for row in hot_keys.collect())}
        )

        updated = replace(current, n_shards=n_shards, spread_texts=hashes_to_salt)
        bytes_by_slot = dict(
            records.groupBy(updated.slot()).agg(F.sum("size")).collect()
        )
        slot_bytes = [bytes_by_slot.get(slot, 0) for slot in range(len(current.shards))]
        updated = replace(
            updated,
            shards=balance_slots(current.shards, slot_bytes, n_shards, tolerance),
        )
        if updated == current:
            return current
        updated = replace(updated, version=current.version + 1)
        self._folder.create_text(
            _file_name(updated.version), json.dumps(asdict(updated))
        )
        return updated


def balance_slots(
    shards: list[int], slot_bytes: list[int], n_shards: int, tolerance: float
) -> list[int]:
    """Return the shard for each slot, greedily balancing the shards with as few moves as needed.

    Overloaded shards release slots that fit within their excess over the mean. Released and
    unassigned slots go to the least loaded shard, largest first. Ties go to the lowest index.
    """
    loads = [0] * n_shards
    for shard, size in zip(shards, slot_bytes):
        if 0 <= shard < n_shards:
            loads[shard] += size
    mean = sum(slot_bytes) / n_shards
    is_skewed = any(abs(load - mean) > tolerance * mean for load in loads)

    slots_to_move = []
    for slot in sorted(range(len(shards)), key=lambda slot: -slot_bytes[slot]):
        shard, size = shards[slot], slot_bytes[slot]
        if not 0 <= shard < n_shards:
            slots_to_move.append(slot)
        elif is_skewed and 0 < size <= loads[shard] - mean:
            loads[shard] -= size
            slots_to_move.append(slot)

    assignments = list(shards)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in slots_to_move:
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], shard))
        # Assign empty slots round-robin so that future records are evenly distributed.
        assignments[slot] = shard if slot_bytes[slot] else slot % n_shards
    return assignments


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each row's `size` in bytes, `virtual_slot`, `shard`, and `position` in that shard.

    Positions are contiguous from 0, in a deterministic pseudorandom order. Null text is treated as
    empty. A text larger than the target shard size is not split and gets a shard almost to itself.
    Duplicate rows share a shard and get consecutive positions. Shards may be empty.
    """
    slot_lookup = literal_table(
        docs.sparkSession,
        enumerate(slot_map.shards),
        struct(virtual_slot=INT, group=INT),
    )
    records = pack_rows(docs, weight=lit(1), **_sharding_columns())
    records = records.withColumn("virtual_slot", slot_map.slot())
    assigned = with_offsets(
        records.join(broadcast(slot_lookup), "virtual_slot"), docs.count()
    )
    return unpack_rows(
        assigned, "size", "virtual_slot", shard=col("group"), position=col("offset")
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard."""
    sharded_docs.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def _sharding_columns() -> dict[str, Column]:
    size = octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES
    return {"size": size, "text_hash": xxhash64(text_or_empty()), "row_key": row_key()}


def _file_name(version: int) -> str:
    return f"{version:08d}.json"

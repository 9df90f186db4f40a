import random
from collections import Counter, defaultdict

import pytest

from courtbook.llm.sharding import (
    SlotMapStore,
    assign_shards,
    balance_slots,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import to_multiset, collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def docs(spark):
    """Build a skewed corpus: one text fills a third of the rows and the others appear twice each."""
    rng = random.Random(6)
    texts = [generate_text(rng, rng.randrange(5, 40)) for _ in range(1000)] * 2 + [
        "hot " * 25
    ] * 1000
    return documents(spark, [(n, text, "a") for n, text in enumerate(texts)])


def assert_balanced_shards(assignments, n_shards: int) -> None:
    sizes, positions = Counter(), defaultdict(list)
    for shard, size, position in collect_tuples(
        assignments, "shard", "size", "position"
    ):
        sizes[shard] += size
        positions[shard].append(position)
    assert sizes == pytest.approx(
        dict.fromkeys(range(n_shards), sizes.total() / n_shards), rel=0.02
    )
    assert all(
        sorted(indices) == list(range(len(indices))) for indices in positions.values()
    )


def test_shards_are_balanced_and_only_oversized_groups_are_split(spark, docs, tmp_path):
    slot_map = SlotMapStore(spark, tmp_path).rebalance(docs, 8)
    assignments = assign_shards(docs, slot_map)
    assert_balanced_shards(assignments, 8)
    shards_per_text = Counter(
        text for text, _ in to_multiset(assignments, "text", "shard")
    )
    assert [text for text, n in shards_per_text.items() if n > 1] == ["hot " * 25]
    assert to_multiset(assignments) == to_multiset(
        assign_shards(docs.repartition(7), slot_map)
    )


def test_rebalance_minimises_slot_moves_and_retains_versions(spark, docs, tmp_path):
    store = SlotMapStore(spark, tmp_path)
    assert store.read() is None
    initial = store.rebalance(docs, 8)
    assert store.rebalance(docs, 8) == initial

    scaled_out = store.rebalance(docs, 9)
    assert_balanced_shards(assign_shards(docs, scaled_out), 9)
    assert {
        new for old, new in zip(initial.shards, scaled_out.shards) if old != new
    } == {8}

    scaled_in = SlotMapStore(spark, tmp_path, n_slots=5).rebalance(docs, 7)
    assert_balanced_shards(assign_shards(docs, scaled_in), 7)
    assert {
        old for old, new in zip(scaled_out.shards, scaled_in.shards) if old != new
    } == {7, 8}
    assert [store.read(1), store.read(2), store.read()] == [
        initial,
        scaled_out,
        scaled_in,
    ]


def test_moves_slots_off_shards_exceeding_tolerance():
    assert balance_slots([0, 0, 0, 1], [50, 30, 20, 40], 2, tolerance=0.01) == [
        0,
        1,
        0,
        1,
    ]
    assert balance_slots([0, 0, 0, 1], [50, 30, 20, 40], 2, tolerance=0.5) == [
        0,
        0,
        0,
        1,
    ]


def test_edge_case_rows_round_trip_through_shard_partitions(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (1, "é" * 2_000_000, "a")]
    docs = with_conflicting_columns(documents(spark, rows), "shard")
    slot_map = SlotMapStore(spark, tmp_path / "maps").rebalance(docs, 3)
    write_shards(assign_shards(docs, slot_map), f"{tmp_path}/out")
    written = collect_dicts(spark.read.parquet(f"{tmp_path}/out"))
    assert to_multiset(
        [(row["doc_id"], row["text"], row["source"]) for row in written]
    ) == to_multiset(rows)
    assert all(row["size"] == len((row["text"] or "").encode()) + 16 for row in written)
    assert all(map(keeps_clashing_columns, written))
    assert len({(row["shard"], row["position"]) for row in written}) == len(rows)
    assert [row["doc_id"] for row in written if row["shard"] == 0] == [1]


def test_empty_input_produces_uniform_slot_map(spark, tmp_path):
    empty_docs = documents(spark, [])
    store = SlotMapStore(spark, tmp_path, n_slots=40)
    slot_map = store.rebalance(empty_docs, 4)
    assert Counter(slot_map.shards) == dict.fromkeys(range(4), 10)
    assert assign_shards(empty_docs, slot_map).count() == 0
    with pytest.raises(ValueError, match="n_shards"):
        store.rebalance(empty_docs, 41)

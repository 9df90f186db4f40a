import hashlib
import random
import re
from collections import defaultdict

import pytest

from courtbook.llm.exact_dedup import (
    Directory,
    TextIndex,
    exact_duplicate_groups,
    remove_exact_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import to_multiset, collect_dicts


def groups_by_brute_force(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text))
    expected = []
    for normalized_text, members in groups.items():
        canonical = min(
            members, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
        )
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        expected += [
            (row[0], canonical[0], len(members), row == canonical, digest)
            for row in members
        ]
    return expected


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    texts = [generate_text(rng, 2, 12) + " " * rng.randrange(3) for _ in range(200)]
    texts += ["h o t", "ho\tt"] * 50 + [
        "x" * 2_000_000 + suffix for suffix in ("a", "b", " a")
    ]
    texts += ["\U0001f600  ", "\U0001f600 ", "a row without an id"]
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)] + EDGE_CASE_ROWS


def test_directory_doubles_only_when_splitting_single_cell_bucket():
    directory, snapshots = Directory(), []
    for bucket in (0b1, 0b11, 0b110, 0b10):
        directory.split(bucket)
        snapshots.append(list(directory.cells))
    assert snapshots == [
        [2, 3],
        [2, 2, 6, 7],
        [2, 2, 2, 2, 12, 13, 7, 7],
        [4, 4, 5, 5, 12, 13, 7, 7],
    ]


@pytest.mark.parametrize(
    "settings", [{}, {"bucket_keys": 8}, {"bucket_keys": 2, "key_bits": 3}]
)
def test_groups_match_brute_force_with_splits_overflow_and_collisions(
    spark, rows, settings
):
    docs = with_conflicting_columns(documents(spark, rows), "content", "kept")
    assert to_multiset(exact_duplicate_groups(docs, **settings)) == to_multiset(
        groups_by_brute_force(rows)
    )


def test_incremental_add_rewrites_only_affected_buckets_and_finds_duplicates(
    spark, rows, tmp_path
):
    index = TextIndex(spark, tmp_path, bucket_keys=8)
    index.add(documents(spark, rows[:20]))
    initial_buckets = index.buckets()
    index.add(documents(spark, rows[20:]))
    expanded_buckets = index.buckets()
    assert len(expanded_buckets) > 3 * len(initial_buckets) > 3
    assert [
        bucket.n_pages for bucket in expanded_buckets.values() if bucket.n_pages > 1
    ] == [13]

    late_duplicate = (-1, rows[0][1] + "\n\n\n\n", "a")
    reopened_index = TextIndex(spark, tmp_path)
    reopened_index.add(documents(spark, [late_duplicate]))
    assert len(reopened_index.buckets().items() - expanded_buckets.items()) == 1
    assert to_multiset(reopened_index.groups()) == to_multiset(
        groups_by_brute_force([*rows, late_duplicate])
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    deduplicated = collect_dicts(
        remove_exact_duplicates(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
        )
    )
    assert to_multiset(
        [(row["doc_id"], row["text"], row["source"]) for row in deduplicated]
    ) == to_multiset(EDGE_CASE_ROWS[2:-1])
    assert all(map(keeps_clashing_columns, deduplicated))


def test_empty_table(spark):
    assert exact_duplicate_groups(documents(spark, [])).count() == 0

import random
from itertools import combinations

import pytest
import xxhash

from courtbook.llm.simhash import (
    find_close_pairs,
    near_duplicate_groups,
    remove_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.frames import to_multiset, collect_dicts, make_df, collect_tuples


def simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def groups_by_brute_force(rows) -> list[tuple]:
    """Return (doc_id, unsigned fingerprint, minimum doc_id in its connected component) per row."""
    fingerprints = [simhash(row[1]) for row in rows]
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(list(components), 2):
        if (left ^ right).bit_count() <= 2:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))

    def get_min_doc_id(value: int) -> int | None:
        ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in components[value]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return [
        (row[0], value, get_min_doc_id(value)) for row, value in zip(rows, fingerprints)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = []
    for _ in range(6):
        words = generate_text(rng, 300).split()
        for _ in range(12):
            words[rng.randrange(300)] = generate_text(rng, 1)
            texts.append(" ".join(words))
    texts += [
        texts[0].upper(),
        texts[0].replace(" ", "\n\t"),
        "one",
        "One two",
        "a b c d",
        "x y " * 5000,
    ]
    return [(n, text, "a") for n, text in enumerate(texts)] + EDGE_CASE_ROWS


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_close_pairs_match_brute_force(spark, distance):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    fingerprints = {centre ^ 1 << bit for centre in centres[:3] for bit in range(64)}
    for centre in centres * 25:
        fingerprints.add(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        )
    df = make_df(
        spark, "fingerprint bigint", [(signed(value),) for value in fingerprints]
    )
    expected = {
        frozenset(map(signed, pair))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    }
    assert (
        set(map(frozenset, collect_tuples(find_close_pairs(df, distance)))) == expected
    )


def test_groups_match_brute_force(spark, rows):
    expected = groups_by_brute_force(rows)
    assert (
        len({group for *_, group in expected})
        < len({value for _, value, _ in expected}) - 10
    )
    actual = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows), "fingerprint")
    )
    assert to_multiset(actual) == to_multiset(
        [(doc_id, signed(value), group) for doc_id, value, group in expected]
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark, rows):
    deduplicated = collect_dicts(
        remove_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    )
    expected = {
        (doc_id, value)
        for doc_id, value, group in groups_by_brute_force(rows)
        if doc_id == group
    }
    assert to_multiset(
        [(row["doc_id"], simhash(row["text"])) for row in deduplicated]
    ) == to_multiset(expected)
    assert all(map(keeps_clashing_columns, deduplicated))


def test_fingerprints_long_text_without_truncation(spark):
    text = "a a a " * 200_000 + "b b b " * 200_001
    (row,) = collect_dicts(near_duplicate_groups(documents(spark, [(1, text, "a")])))
    assert row["fingerprint"] == signed(simhash("b b b"))


def test_handles_empty_or_tokenless_input_and_rejects_excessive_distance(spark):
    assert remove_near_duplicates(documents(spark, [])).count() == 0
    assert collect_tuples(
        near_duplicate_groups(documents(spark, EDGE_CASE_ROWS[:1]))
    ) == [(901, 0, 901)]
    with pytest.raises(ValueError, match="max_distance"):
        find_close_pairs(make_df(spark, "fingerprint bigint", []), 4)

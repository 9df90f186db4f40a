import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtbook.llm.decontamination import find_overlaps, remove_overlaps
from courtbook.llm.fm_index import END, FMIndex
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.frames import (
    to_multiset,
    collect_dicts,
    make_df,
    get_executed_plan,
    collect_tuples,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def overlaps_by_brute_force(
    text: str | None, items: list[tuple], window_words: int
) -> tuple:
    words = split_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text, WORD_PATTERN)
        size = min(len(item_words), window_words)
        windows = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in range(len(words)):
            if words[start : start + size] in windows:
                matched_positions.update(range(start, start + size))
                matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions),
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=150),
    st.lists(
        st.lists(st.integers(0, 3), min_size=1, max_size=4), min_size=1, max_size=8
    ),
    st.integers(1, 20),
)
def test_fm_index_matches_linear_scan(raw_symbols, phrases, sample_rate):
    alphabet, symbols = np.unique([*raw_symbols, END], return_inverse=True)
    phrases = [[symbol % len(alphabet) for symbol in phrase] for phrase in phrases]
    end_offsets = np.cumsum(list(map(len, phrases)))
    matches = FMIndex(symbols, sample_rate).find(
        np.concatenate(phrases), np.append(0, end_offsets[:-1]), end_offsets
    )
    assert sorted(zip(*matches)) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(symbols))
        if END not in phrase and symbols[start : start + len(phrase)].tolist() == phrase
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 120}])
def test_overlaps_match_brute_force_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(5)
    items = [
        (item_id, generate_text(rng, rng.randrange(3, 12), 5))
        for item_id in range(5, 14)
    ]
    items += [
        (1, None),
        (2, "?!"),
        (None, "Very SAME"),
        (9, "two texts"),
        (20, "straße École"),
    ]
    rows = [
        (doc_id, generate_text(rng, rng.randrange(60), 5), "a") for doc_id in range(80)
    ] + EDGE_CASE_ROWS
    docs = with_conflicting_columns(documents(spark, rows), "spans")
    overlaps = find_overlaps(
        docs, make_df(spark, BENCHMARK_SCHEMA, items), window_words=4, **sizes
    )
    assert to_multiset(
        overlaps, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == to_multiset(
        [(doc_id, *overlaps_by_brute_force(text, items, 4)) for doc_id, text, _ in rows]
    )
    assert all(map(keeps_clashing_columns, collect_dicts(overlaps)))
    assert "Exchange" not in get_executed_plan(overlaps)


def test_merges_and_removes_spans_preserving_other_text(spark):
    benchmark = make_df(
        spark, BENCHMARK_SCHEMA, [(1, "one two three four"), (2, "five six")]
    )
    texts = [
        "Ça: One, two; THREE four five-six. Où? two three four",
        "five six!",
        "one two",
        "three",
    ]
    docs = documents(
        spark,
        [(doc_id, text, "a") for doc_id, text in enumerate([*texts, None, "..."])],
    )
    spans = collect_dicts(find_overlaps(docs, benchmark, window_words=3))[0]["spans"]
    assert spans == [{"first_word": 1, "n_words": 6}, {"first_word": 8, "n_words": 3}]
    cleaned = remove_overlaps(docs.coalesce(1), benchmark, window_words=3)
    assert collect_tuples(cleaned, "doc_id", "text") == [
        (0, "Ça: \n. Où? \n"),
        (2, "one two"),
        (3, "three"),
        (4, None),
        (5, "..."),
    ]


def test_finds_match_at_end_of_long_repetitive_text(spark):
    docs = documents(spark, [(1, "la " * 200_000 + "stop the needle", "a")])
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(1, "la " * 12), (2, "the needle")])
    overlaps = find_overlaps(docs, benchmark, shard_bytes=1000)
    assert collect_tuples(overlaps, "n_hit", "item_ids", "clean_text") == [
        (200_002, ["1", "2"], "\n stop \n")
    ]


def test_empty_tables(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    assert to_multiset(
        remove_overlaps(docs, make_df(spark, BENCHMARK_SCHEMA, []))
    ) == to_multiset(docs)
    assert (
        find_overlaps(
            documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )

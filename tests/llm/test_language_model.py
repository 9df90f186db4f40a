import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from courtbook.llm import bloom
from courtbook.llm.language_model import score_texts, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.frames import (
    to_multiset,
    collect_dicts,
    get_executed_plan,
    settings,
    collect_tuples,
)

END = " "


def tokenize(text: str | None) -> list[str]:
    return [*split_words(text), END]


def ngrams_at_each_token(text: str | None, order: int) -> list[list[tuple]]:
    tokens = [END, *tokenize(text)]
    return [
        [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]
        for end in range(2, len(tokens) + 1)
    ]


def scores_by_brute_force(
    training_texts: list, texts: list, order: int, prior_weight: float
) -> list[tuple]:
    """Return each text's token count, known-token count, base score and score without Bloom filter errors."""
    counts = Counter(
        ngram
        for text in training_texts
        for ngrams in ngrams_at_each_token(text, order)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + len(unigram_counts) + 1

    def quantize_count(ngram: tuple) -> float:
        lower_bound = 2 ** counts[ngram].bit_length() // 2
        return (lower_bound + 2 * lower_bound - 1) / 2 if lower_bound else 0

    def score_text(text: str | None) -> tuple:
        n_known = base_score = smoothed_score = 0
        for unigram, *higher_order_ngrams in ngrams_at_each_token(text, order):
            probability = (quantize_count(unigram) + 1) / smoothed_total
            for ngram in higher_order_ngrams:
                probability = (quantize_count(ngram) + prior_weight * probability) / (
                    quantize_count(ngram[:-1]) + prior_weight
                )
            n_known += counts[unigram] > 0
            base_score += log10((counts[unigram] + 1) / smoothed_total)
            smoothed_score += log10(probability)
        return len(tokenize(text)), n_known, base_score, smoothed_score

    return list(map(score_text, texts))


def generate_sequential_text(rng: random.Random, n_words: int) -> str:
    """Generate text that cycles through 40 words in order, with a 10% chance of a random jump."""
    word_ids = [rng.randrange(40)]
    while len(word_ids) < n_words:
        word_ids.append(
            (word_ids[-1] + 1) % 40 if rng.random() < 0.9 else rng.randrange(40)
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


@pytest.fixture(scope="module")
def training():
    rng = random.Random(7)
    return [
        (doc_id, generate_sequential_text(rng, 50), "a") for doc_id in range(200)
    ] + EDGE_CASE_ROWS


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = np.append(rng.zipf(2, len(keys) - 1), 2**62)
    blocks = bloom.build_filter(keys, counts)
    errors = bloom.read_levels(blocks, keys) - np.array(
        [int(count).bit_length() for count in counts]
    )
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.025
        and (errors > 1).mean() < 0.002
    )
    assert (bloom.read_levels(blocks, absent_keys) > 0).mean() < 0.025
    assert blocks.nbytes < 2.5 * len(keys)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_brute_force_without_bloom_filter_errors(
    spark, training, order, monkeypatch
):
    monkeypatch.setattr(bloom, "BITS_PER_ENTRY", 2000)
    rows = [*training[190:], (1000, "never seen W1 w2 w3", "a")]
    model = train_language_model(
        documents(spark, training), order=order, prior_weight=5, shard_bytes=20_000
    )
    docs = with_conflicting_columns(documents(spark, rows), "score", "bundle").coalesce(
        1
    )
    expected = scores_by_brute_force(
        [row[1] for row in training], [row[1] for row in rows], order, 5
    )
    for actual, row, scores in zip(
        collect_tuples(score_texts(docs, model)), rows, expected, strict=True
    ):
        assert actual == pytest.approx((row[0], *scores))


def test_held_out_text_scores_higher_than_shuffled_text(spark, training):
    rng = random.Random(8)
    words = generate_sequential_text(rng, 300).split()
    rows = [(1, " ".join(words), "a"), (2, " ".join(rng.sample(words, 300)), "a")]
    model = train_language_model(documents(spark, training), prior_weight=10)
    ordered, shuffled = collect_dicts(
        score_texts(documents(spark, rows), model).orderBy("doc_id")
    )
    assert ordered["base_score"] == pytest.approx(shuffled["base_score"])
    assert shuffled["score"] < ordered["base_score"] < 2 * ordered["score"]


@pytest.mark.parametrize("n_training", [1, 209])
def test_broadcast_and_shuffle_scoring_match(spark, training, n_training):
    model = train_language_model(
        documents(spark, training[-n_training:]), shard_bytes=n_training * 4
    )
    long_doc = (2000, f"{generate_text(random.Random(1), 1000)} " * 2000, "a")
    docs = documents(spark, [*training, long_doc])
    broadcast_scores, shuffle_scores = (
        score_texts(docs, model, max_broadcast_bytes=limit) for limit in (2**30, 0)
    )
    assert "Exchange" not in get_executed_plan(
        broadcast_scores
    ) and "Exchange" in get_executed_plan(shuffle_scores)
    assert to_multiset(broadcast_scores) == to_multiset(shuffle_scores)
    assert (2000, 2_000_001) in to_multiset(broadcast_scores, "doc_id", "n_tokens")


def test_single_row_arrow_batches_give_same_shards_and_scores(spark, training):
    docs = documents(spark, training[-30:])
    baseline_model = train_language_model(docs, shard_bytes=4000)
    expected = to_multiset(score_texts(docs, baseline_model))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        small_batch_model = train_language_model(docs, shard_bytes=4000)
        assert (
            to_multiset(score_texts(docs, small_batch_model, max_broadcast_bytes=0))
            == expected
        )
    assert (
        small_batch_model.n_shards > 1
        and small_batch_model.shards.exceptAll(baseline_model.shards).isEmpty()
    )


def test_empty_tables(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, [(1, "two words", "a")])
    assert collect_tuples(score_texts(docs, train_language_model(empty_docs))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert (
        score_texts(
            empty_docs, train_language_model(docs), max_broadcast_bytes=0
        ).count()
        == 0
    )

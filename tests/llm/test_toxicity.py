import math
import random

import numpy as np
import pytest

from courtbook.llm.ftrl import Ftrl, log_count_ratios
from courtbook.llm.toxicity import (
    ToxicityModel,
    remove_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import (
    to_multiset,
    collect_dicts,
    make_df,
    get_executed_plan,
    collect_tuples,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_labelled_texts(seed: int, n: int) -> list[tuple[str, int]]:
    """Generate (text, label) pairs with a synthetic toxic unigram, bigram or skip-gram.

    Non-toxic texts contain a slightly altered version of one of these phrases instead.
    """
    rng = random.Random(seed)
    toxic_phrases = ("Blorp!", "go away", "you {} sock")
    benign_phrases = ("blorps", "away go", "sock {} you")
    texts = []
    for is_toxic in (i % 3 == 0 for i in range(n)):
        phrase = rng.choice(toxic_phrases if is_toxic else benign_phrases).format(
            generate_text(rng, 1)
        )
        texts.append(
            (
                f"{generate_text(rng, 20)} {phrase} {generate_text(rng, 20)}",
                int(is_toxic),
            )
        )
    return texts


@pytest.fixture(scope="module")
def training(spark):
    rows = list(enumerate(generate_labelled_texts(1, 1500)))
    docs = documents(spark, [(n, text, "a") for n, (text, _) in rows])
    return docs, make_df(spark, LABELS_SCHEMA, [(n, label) for n, (_, label) in rows])


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training, shard_bytes=150_000)


def test_ftrl_updates_match_per_coordinate_reference():
    rng = random.Random(0)
    learner = Ftrl(alpha=0.5, beta=1, l1=0.8, l2=0.2, epochs=3, batch_size=1)
    examples = [sorted(rng.sample(range(8), rng.randrange(4))) for _ in range(40)]
    labels = [int(0 in example) for example in examples]
    x = [*(rng.uniform(0.5, 2) for _ in range(8)), 1]
    z, n = [0.0] * 9, [0.0] * 9

    def compute_weight(i):
        l1, l2 = (0, 0) if i == 8 else (learner.l1, learner.l2)
        denominator = (learner.beta + math.sqrt(n[i])) / learner.alpha + l2
        return (
            0.0 if abs(z[i]) <= l1 else -(z[i] - math.copysign(l1, z[i])) / denominator
        )

    for example, label in list(zip(examples, labels)) * learner.epochs:
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x[i] for i in [*example, 8])))
            - label
        )
        for i in [*example, 8]:
            gradient = error * x[i]
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / learner.alpha
            z[i] += gradient - sigma * compute_weight(i)
            n[i] += gradient**2

    feature_indices = [np.array(indices, int) for indices in examples]
    weights, bias = learner.fit(feature_indices, np.array(labels), np.array(x[:8]))
    assert [*weights, bias] == pytest.approx(
        [compute_weight(i) * x[i] for i in range(9)]
    )


def test_log_count_ratios_are_higher_for_discriminative_features():
    examples = [np.array(indices) for indices in ([0, 1], [0, 1, 3], [0, 2], [0, 2, 4])]
    ratios = log_count_ratios(examples, np.array([True, True, False, False]), 6)
    assert ratios == pytest.approx(np.log([1, 3, 3, 2, 2, 1]))
    assert np.isfinite(log_count_ratios(examples, np.zeros(4, bool), 6)).all()


def test_learns_sparse_weights_for_unigrams_bigrams_and_skip_grams(spark, model):
    held_out = generate_labelled_texts(2, 300)
    docs = documents(spark, [(label, text, "a") for text, label in held_out])
    predictions = collect_tuples(score_toxicity(docs, model), "doc_id", "predicted")
    assert sum(label == predicted for label, predicted in predictions) >= 297
    assert len(model.weights) < 200


def test_detects_toxic_term_at_end_of_long_text(spark, model):
    long_text = "plain words again " * 200_000
    docs = documents(
        spark, [(1, long_text, "a"), (2, long_text + "BLORP", "a"), (3, "go", "a")]
    )
    coalesced_docs = docs.union(documents(spark, [(4, "away", "a")])).coalesce(1)
    assert collect_tuples(remove_toxic(coalesced_docs, model), "doc_id") == [
        (1,),
        (3,),
        (4,),
    ]


def test_training_is_independent_of_partitioning_and_doc_ids(training, model):
    docs, labels = (
        df.withColumn("doc_id", 7 - df.doc_id).repartition(5) for df in training
    )
    retrained = train_toxicity(docs, labels, shard_bytes=150_000)
    assert retrained.bias == model.bias and (retrained.weights == model.weights).all()


def test_json_round_trip_preserves_scores(training, model):
    docs = training[0]
    restored = ToxicityModel.from_json(model.to_json())
    assert to_multiset(score_toxicity(docs, restored)) == to_multiset(
        score_toxicity(docs, model)
    )


def test_training_respects_max_weights_and_max_examples(training):
    assert len(train_toxicity(*training, max_weights=2).weights) == 2
    assert len(train_toxicity(*training, max_examples=2).weights) == 0


def test_scores_edge_case_rows_once_and_preserves_columns(spark, model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "Score")
    scored = collect_dicts(score_toxicity(docs, model))
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        map(keeps_clashing_columns, scored)
    )
    assert [row["score"] for row in scored[:3]] == pytest.approx(
        [1 / (1 + math.exp(-model.bias))] * 3
    )
    assert (
        collect_dicts(score_toxicity(docs, model, threshold=scored[0]["score"]))[0][
            "predicted"
        ]
        == 1
    )
    filtered = remove_toxic(docs, model)
    assert to_multiset(filtered) == to_multiset(docs)
    assert get_executed_plan(filtered).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(filtered)


def test_handles_edge_case_labels_and_empty_input(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    empty_docs = documents(spark, [])
    invalid_labels = make_df(spark, LABELS_SCHEMA, [(901, None), (None, 1), (5, 1)])
    untrained = train_toxicity(docs, invalid_labels)
    assert to_multiset(score_toxicity(docs, untrained), "score", "predicted") == {
        (0.0, 0): len(EDGE_CASE_ROWS)
    }
    assert (
        score_toxicity(empty_docs, train_toxicity(empty_docs, invalid_labels)).count()
        == 0
    )
    assert (
        train_toxicity(docs, make_df(spark, LABELS_SCHEMA, [(901, 0), (901, 1)])).bias
        > 0
    )

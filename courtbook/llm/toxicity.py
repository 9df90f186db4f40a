"""A toxicity classifier: FTRL-proximal logistic regression over hashed n-grams and skip-grams."""

import json
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from courtbook.llm.ftrl import Ftrl, log_count_ratios, sigmoid
from courtbook.llm.rows import pack_rows, text_or_empty, unpack_rows
from courtbook.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    chain_hash,
    chunk_ranges,
    text_udf,
)
from courtbook.schemas.types import DOUBLE
from courtbook.sources.workspace import materialize

# Word offsets for each feature type: unigram, bigram and 1-skip bigram.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))

_BIAS = -1


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model of 32-bit feature hashes and their non-zero weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def to_json(self) -> str:
        return json.dumps([self.features.tolist(), self.weights.tolist(), self.bias])

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        features, weights, bias = json.loads(text)
        return cls(np.array(features, np.uint32), np.array(weights, float), bias)


# Scores every text as 0, since nothing should be rejected without training examples.
_UNTRAINED_MODEL = ToxicityModel(np.empty(0, np.uint32), np.empty(0), -np.inf)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    learner: Ftrl = Ftrl(),
    max_examples: int = 50_000,
    shard_bytes: int = 24 * 2**20,
    min_count: int = 3,
    max_weights: int = 250_000,
) -> ToxicityModel:
    """Train a classifier from `labels`, which marks a `doc_id` as `toxic` (non-zero) or clean (0).

    Up to `max_examples` labelled documents are sampled by hash and split into shards of about
    `shard_bytes`. Each shard is fitted in one task, using the features that occur in at least
    `min_count` of its texts, scaled by their log-count ratios. Weights are then averaged across
    shards. The model keeps the `max_weights` largest by magnitude, although the L1 penalty usually
    leaves far fewer.

    Labels with a null in either column are ignored, and conflicting labels resolve to toxic.
    Duplicate texts count once, and null text is treated as empty. With no training examples, every
    score is 0.
    """
    sampled_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    examples = materialize(
        examples.withColumn("order", xxhash64("text")), "toxicity-examples"
    )
    n_bytes = examples.agg(F.sum(octet_length("text"))).first()[0]
    if n_bytes is None:
        return _UNTRAINED_MODEL

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("order", "ascending"), ("toxic", "ascending")])
        vocab, indices = _index_features(shard["text"].combine_chunks(), min_count)
        toxic = shard["toxic"].to_numpy()
        weights, bias = learner.fit(
            indices, toxic, log_count_ratios(indices, toxic, len(vocab))
        )
        is_nonzero = weights != 0
        features = np.append(vocab[is_nonzero].astype(np.int64), _BIAS)
        return pa.table(
            {"feature": features, "weight": np.append(weights[is_nonzero], bias)}
        )

    is_bias = col("feature") == _BIAS
    sums = (
        examples.groupBy(pmod("order", lit(n_bytes // shard_bytes + 1)))
        .applyInArrow(fit_shard, "feature long, weight double")
        .groupBy("feature")
        # Sum as decimals so the result does not depend on aggregation order.
        .agg(F.sum(col("weight").cast("decimal(20,12)")).cast("double"), count("*"))
        .toDF("feature", "weight", "n_shards")
        .orderBy(is_bias.desc(), F.abs("weight").desc(), "feature")
        .limit(max_weights + 1)
        .toArrow()
    )
    weights = sums["weight"].to_numpy() / sums["n_shards"][0].as_py()
    return ToxicityModel(
        sums["feature"].to_numpy()[1:].astype(np.uint32), weights[1:], weights[0]
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the probability that the whole text is toxic, and `predicted` as 0 or 1.

    Features are binary (present or absent), so a long clean text does not dilute toxic content.
    Null and empty texts are scored on the bias alone. A score equal to `threshold` predicts 1.
    Rows, including duplicates, are scored independently without a shuffle.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights, model.bias)
    )

    def score(texts: pa.Array) -> pa.Array:
        vocab, weights, bias = model_bc.value
        text_ids, features = _extract_features(texts)
        indices = pc.index_in(features, pa.array(vocab)).fill_null(-1).to_numpy()
        text_ids, indices = _distinct_pairs(
            text_ids[indices >= 0], indices[indices >= 0]
        )
        return pa.array(
            sigmoid(bias + np.bincount(text_ids, weights[indices], len(texts)))
        )

    scored = pack_rows(docs, score=text_udf(score, DOUBLE)("text"))
    return unpack_rows(
        scored, "score", predicted=(col("score") >= threshold).cast("int")
    )


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, unchanged."""
    scored = score_toxicity(pack_rows(docs, text=col("text")), model, threshold)
    return unpack_rows(scored.filter(col("predicted") == 0))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every feature occurrence."""
    words = Words.of(texts, NOT_ALPHANUMERIC)
    hashes, text_ids = words.hashes(), words.owners()
    occurrences = []
    for ngram_type, offsets in enumerate(NGRAM_OFFSETS):
        n_starts = max(len(hashes) - offsets[-1], 0)
        first, *rest = (hashes[offset : offset + n_starts] for offset in offsets)
        features = (reduce(chain_hash, rest, first + ngram_type) >> 32).astype(
            np.uint32
        )
        within_text = text_ids[:n_starts] == text_ids[offsets[-1] :]
        occurrences.append((text_ids[:n_starts][within_text], features[within_text]))
    return tuple(map(np.concatenate, zip(*occurrences)))


def _distinct_pairs(
    text_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (text index, value) pairs. `values` must fit in 32 bits."""
    pairs = np.sort(text_ids << 32 | values)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs.astype(np.uint32)


def _index_features(
    texts: pa.Array, min_count: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the feature vocabulary and each text's indices into it.

    The vocabulary contains the features that occur in at least `min_count` texts.
    """
    by_text = []
    for chunk in chunk_ranges(texts):
        text_ids, features = _distinct_pairs(*_extract_features(texts[chunk]))
        by_text += np.split(
            features, np.searchsorted(text_ids, range(1, chunk.stop - chunk.start))
        )
    all_features = np.concatenate(by_text)
    all_features.sort()
    shifted = all_features[min_count - 1 :]
    vocab = np.unique(shifted[shifted == all_features[: len(shifted)]])

    def lookup_indices(features: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(vocab, features)
        return indices[indices < np.searchsorted(vocab, features, "right")].astype(
            np.int32
        )

    return vocab, list(map(lookup_indices, by_text))

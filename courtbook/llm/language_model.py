"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are tokenized on whitespace, with A-Z lowercased, and terminated by an end marker that also
serves as the start marker. Words and n-grams are identified by their 64-bit hashes. The filter is
sharded by hash range, and the shard count scales with the corpus so that no task builds or needs
more than a few megabytes of it. Keys are shuffled as packed arrays rather than individual rows.
A shard with a hot key receives data from the whole corpus, so counts and lookups are streamed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from courtbook.llm import bloom
from courtbook.llm.rows import text_or_empty
from courtbook.llm.words import (
    WHITE_SPACE,
    Words,
    chain_hash,
    chunk_ranges,
    expand_segment_indices,
    lengths_to_offsets,
)
from courtbook.schemas.types import BIGINT, DOUBLE, extend
from courtbook.sources.workspace import materialize

# Sentinel used in place of a word hash. Must be nonzero, since chaining two zeros hashes to zero.
_END_MARKER = 1

# Just under four chunks, to avoid a tiny fifth chunk at the end of a batch.
_BATCH_BYTES = 8_000_000
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Text size of a bundle, whose lookups are batched. Larger bundles have fewer distinct keys per word.
_BUNDLE_BYTES = 8 * 2**20

_LOOKUP_RESULT_DTYPE = np.dtype([("level", np.uint8), ("word_count", np.int64)])
_SHARD_PARTS = ("blocks", "words", "word_counts")
_EMPTY_SHARD = (bytes(8), b"", b"")

# Sorted distinct keys and their counts.
_Counts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters; `n_tokens` and `n_distinct` are statistics of the training corpus."""

    order: int
    prior_weight: float
    n_tokens: int
    n_distinct: int

    def add_one(self, counts: np.ndarray) -> np.ndarray:
        return (np.minimum(counts, self.n_tokens) + 1) / (
            self.n_tokens + self.n_distinct + 1
        )


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model with one row per `shard`, holding its filter blocks and exact word counts."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    smoothing: Smoothing


def train_language_model(
    docs: DataFrame,
    *,
    order: int = 2,
    prior_weight: float = 1000.0,
    shard_bytes: int = 16 * 2**20,
) -> LanguageModel:
    """Train a model by counting all n-grams of up to `order` tokens, without pruning.

    Creates one shard per `shard_bytes` of text per n-gram order. A null text is treated as empty and
    contributes one end marker. Duplicate rows are each counted. If the corpus is empty, every token
    has probability 1.
    """
    texts_df = docs.select(text_or_empty().alias("text"))
    n_shards = _total_bytes(texts_df) * order // shard_bytes + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_ranges(batch["text"]):
                yield from _partial_counts(
                    _NGramHashes(batch["text"][row_slice], order), n_shards
                )

    parts_ddl = ", ".join(f"{name} binary" for name in _SHARD_PARTS)
    shards_df = (
        texts_df.mapInArrow(
            count_ngrams, "shard long, are_words boolean, keys binary, counts binary"
        )
        .groupBy("shard")
        .applyInArrow(
            _build_shard,
            f"shard long, {parts_ddl}, bytes long, tokens long, distinct long",
        )
    )
    shards_df = _materialize_in_small_batches(shards_df, "language-model")
    totals = shards_df.agg(*map(F.sum, ("bytes", "tokens", "distinct"))).first()
    n_bytes, n_tokens, n_distinct = (total or 0 for total in totals)
    smoothing = Smoothing(order, prior_weight, n_tokens, n_distinct)
    return LanguageModel(
        shards_df.select("shard", *_SHARD_PARTS), n_shards, n_bytes, smoothing
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, *, max_broadcast_bytes: int = 256 * 2**20
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` and two log10 text probabilities for each row.

    `score` uses only the Bloom filter. The probability of a token given its history is

        (count(history, token) + prior_weight * lower_order) / (count(history) + prior_weight)

    where `lower_order` is its probability given a shorter history, down to an add-one unigram
    estimate. Each n-gram's count is capped at those of its prefix and suffix, which removes many of
    the filter's errors. `base_score` is a baseline for `score`: the add-one unigram estimate from
    exact counts. `n_known` is the number of tokens that were seen in training.

    Models of up to `max_broadcast_bytes` are broadcast. For larger models, n-grams are shuffled to
    their shards instead, with identical results. Null texts are treated as empty, null and duplicate
    ids are preserved, and other columns are dropped.
    """
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    schema = extend(
        texts_df.drop("text").schema,
        n_tokens=BIGINT,
        n_known=BIGINT,
        base_score=DOUBLE,
        score=DOUBLE,
    )
    score_fn = (
        _score_with_broadcast
        if model.n_bytes <= max_broadcast_bytes
        else _score_with_shard_lookups
    )
    return score_fn(texts_df, model, schema)


class _NGramHashes:
    """Hashes of the n-grams ending at each token in a batch of texts; `keys[0]` holds unigrams."""

    def __init__(self, texts: pa.Array, order: int):
        words = Words.of(texts, WHITE_SPACE)
        self.lengths = words.counts + 1
        self.owners, self.positions = expand_segment_indices(self.lengths)
        self.previous = np.arange(len(self.owners)) - 1
        self.previous[self.positions == 0] += self.lengths
        self.keys = np.empty((order, len(self.owners)), np.uint64)
        self.keys[0] = np.insert(words.hashes(), words.bounds[1:], _END_MARKER)
        for history_len in range(1, order):
            self.keys[history_len] = chain_hash(
                self.keys[history_len - 1][self.previous], self.keys[0]
            )

    def fits(self, history_len: int) -> np.ndarray:
        """Return a mask of the n-grams whose history does not extend past the start marker."""
        return self.positions >= history_len - 1


def _materialize_in_small_batches(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` with a reduced Arrow batch size.

    A task holds several copies of each batch, which at the default size can use about as much memory
    as the model.
    """
    conf = df.sparkSession.conf
    original_batch_bytes = conf.get(_BATCH_BYTES_SETTING)
    conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    try:
        return materialize(df, label)
    finally:
        conf.set(_BATCH_BYTES_SETTING, original_batch_bytes)


def _total_bytes(texts_df: DataFrame) -> int:
    return texts_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 0


def _shard_boundaries(
    sorted_keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys' distinct shard ids and the offsets delimiting them, including both ends."""
    shard_ids = ((sorted_keys >> 32) * n_shards >> 32).view(np.int64)
    offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=n_shards))
    return shard_ids[offsets[:-1]], offsets


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `values` into a binary column with one element per pair of consecutive offsets."""
    buffers = map(
        pa.py_buffer, [(offsets * values.itemsize).astype(np.int32), values.tobytes()]
    )
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def _unpack_binary(column: pa.Array, dtype) -> np.ndarray:
    """Unpack a binary column into a flat array of `dtype`."""
    list_array = pa.ListArray.from_arrays([0, len(column)], column)
    return np.frombuffer(pc.binary_join(list_array, b"")[0].as_py(), dtype)


def _partial_counts(ngrams: _NGramHashes, n_shards: int) -> Iterator[pa.RecordBatch]:
    for history_len, all_keys in enumerate(ngrams.keys):
        keys, counts = np.unique(all_keys[ngrams.fits(history_len)], return_counts=True)
        shard_ids, offsets = _shard_boundaries(keys, n_shards)
        yield pa.record_batch(
            {
                "shard": shard_ids,
                "are_words": np.full(len(shard_ids), history_len == 0),
                "keys": _pack_binary(keys, offsets),
                "counts": _pack_binary(counts.astype(np.uint32), offsets),
            }
        )


def _merge_counts(totals: _Counts, partial: pa.RecordBatch) -> _Counts:
    keys = np.concatenate([totals[0], _unpack_binary(partial["keys"], np.uint64)])
    counts = np.concatenate([totals[1], _unpack_binary(partial["counts"], np.uint32)])
    # The keys are already in sorted runs, so a stable sort only needs to merge them.
    sort_order = np.argsort(keys, kind="stable")
    keys = keys[sort_order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[group_starts], np.add.reduceat(counts[sort_order], group_starts)


def _build_shard(partials: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unigrams = higher_order = (np.empty(0, np.uint64), np.empty(0, np.int64))
    for partial in partials:
        shard_id = partial["shard"][0].as_py()
        is_unigram = partial["are_words"]
        unigrams = _merge_counts(unigrams, partial.filter(is_unigram))
        higher_order = _merge_counts(
            higher_order, partial.filter(pc.invert(is_unigram))
        )
    blocks = bloom.build_filter(*map(np.concatenate, zip(unigrams, higher_order)))
    shard = {
        name: part.tobytes() for name, part in zip(_SHARD_PARTS, (blocks, *unigrams))
    }
    n_bytes = sum(map(len, shard.values()))
    word_counts = unigrams[1]
    stats = {
        "bytes": n_bytes,
        "tokens": word_counts.sum(),
        "distinct": len(word_counts),
    }
    yield pa.RecordBatch.from_pylist([{"shard": shard_id, **shard, **stats}])


def _look_up(shard: tuple[bytes, bytes, bytes], keys: np.ndarray) -> np.ndarray:
    """Return each key's Bloom filter level and, for unigrams, its exact count."""
    blocks, word_keys, word_counts = map(
        np.frombuffer, shard, (np.uint64, np.uint64, np.int64)
    )
    results = np.zeros(len(keys), _LOOKUP_RESULT_DTYPE)
    results["level"] = bloom.read_levels(blocks, keys)
    if len(word_keys):
        indices = np.searchsorted(word_keys[:-1], keys)
        results["word_count"] = np.where(
            word_keys[indices] == keys, word_counts[indices], 0
        )
    return results


def _serve_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serve lookup requests sorted by shard.

    Each shard's data must precede its requests, as a row with a null `bundle`.
    """
    shard_cache = {}
    for batch in batches:
        shard_runs = np.unique(batch["shard"], return_index=True, return_counts=True)
        for shard_id, start, n_rows in zip(*shard_runs):
            if not batch["bundle"][start].is_valid:
                shard_cache = {
                    shard_id: [batch[name][start].as_py() for name in _SHARD_PARTS]
                }
            requests = batch.slice(start, n_rows).drop_columns(_SHARD_PARTS).drop_null()
            keys = _unpack_binary(requests["keys"], np.uint64)
            offsets = (
                lengths_to_offsets(pc.binary_length(requests["keys"]).to_numpy())
                // keys.itemsize
            )
            results = _look_up(shard_cache.get(shard_id, _EMPTY_SHARD), keys)
            # Most word counts are zero, so they compress well when packed separately from levels.
            columns = {
                name: _pack_binary(results[name], offsets)
                for name in _LOOKUP_RESULT_DTYPE.names
            }
            yield pa.record_batch(
                {name: requests[name] for name in ("bundle", "shard")} | columns
            )


def _compute_scores(
    doc_ids: pa.Array,
    ngrams: _NGramHashes,
    lookup_results: np.ndarray,
    smoothing: Smoothing,
) -> dict:
    """Compute the output columns from the lookup results for `ngrams.keys`."""
    levels = lookup_results["level"][0]
    exact_counts = lookup_results["word_count"][0]
    probability = smoothing.add_one(bloom.expected_counts(levels))
    for history_len in range(1, smoothing.order):
        history_levels = levels[ngrams.previous] * ngrams.fits(history_len)
        levels = np.minimum(
            lookup_results["level"][history_len], np.minimum(history_levels, levels)
        )
        smoothed_counts = (
            bloom.expected_counts(levels) + smoothing.prior_weight * probability
        )
        probability = smoothed_counts / (
            bloom.expected_counts(history_levels) + smoothing.prior_weight
        )
    return {
        "doc_id": doc_ids,
        "n_tokens": ngrams.lengths,
        "n_known": np.bincount(ngrams.owners[exact_counts > 0], minlength=len(doc_ids)),
        "base_score": np.bincount(
            ngrams.owners, np.log10(smoothing.add_one(exact_counts))
        ),
        "score": np.bincount(ngrams.owners, np.log10(probability)),
    }


def _score_with_broadcast(
    texts_df: DataFrame, model: LanguageModel, schema
) -> DataFrame:
    n_shards = model.n_shards
    smoothing = model.smoothing
    broadcast = texts_df.sparkSession.sparkContext.broadcast
    # Broadcast one shard at a time so neither the driver nor a worker holds two copies of the model.
    broadcast_shards = {
        shard_id: broadcast(parts)
        for shard_id, *parts in model.shards.toLocalIterator()
    }

    def score_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        ngrams = _NGramHashes(chunk["text"], smoothing.order)
        keys, inverse_indices = np.unique(ngrams.keys, return_inverse=True)
        shard_ids, offsets = _shard_boundaries(keys, n_shards)
        lookup_results = [
            _look_up(
                (
                    broadcast_shards[shard_id].value
                    if shard_id in broadcast_shards
                    else _EMPTY_SHARD
                ),
                shard_keys,
            )
            for shard_id, shard_keys in zip(shard_ids, np.split(keys, offsets[1:-1]))
        ]
        lookup_results = np.concatenate(lookup_results)[inverse_indices]
        return pa.record_batch(
            _compute_scores(chunk["doc_id"], ngrams, lookup_results, smoothing)
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_ranges(batch["text"]):
                yield score_chunk(batch[row_slice])

    scores_df = _materialize_in_small_batches(
        texts_df.mapInArrow(score_batches, schema), "scores"
    )
    for broadcast_shard in broadcast_shards.values():
        broadcast_shard.unpersist()
    return scores_df


def _score_with_shard_lookups(
    texts_df: DataFrame, model: LanguageModel, schema
) -> DataFrame:
    """Score texts in hash-partitioned bundles, each requesting its distinct keys once per shard."""
    n_shards = model.n_shards
    smoothing = model.smoothing
    n_bundles = _total_bytes(texts_df) // _BUNDLE_BYTES + 1
    bundle_id = pmod(xxhash64("doc_id", "text"), lit(n_bundles))
    bundles = texts_df.withColumn("bundle", bundle_id).groupBy("bundle")

    def build_requests(docs: pa.Table) -> pa.Table:
        ngrams = _NGramHashes(docs["text"].combine_chunks(), smoothing.order)
        keys, _ = np.unique(ngrams.keys, return_counts=True)
        shard_ids, offsets = _shard_boundaries(keys, n_shards)
        bundle_ids = pa.repeat(docs["bundle"][0], len(shard_ids))
        return pa.table(
            {
                "bundle": bundle_ids,
                "shard": shard_ids,
                "keys": _pack_binary(keys, offsets),
            }
        )

    def score_bundle(docs: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams = _NGramHashes(docs["text"].combine_chunks(), smoothing.order)
        _, inverse_indices = np.unique(ngrams.keys, return_inverse=True)
        sorted_responses = responses.sort_by("shard")
        fields = [
            _unpack_binary(
                sorted_responses[name].combine_chunks(), _LOOKUP_RESULT_DTYPE[name]
            )
            for name in _LOOKUP_RESULT_DTYPE.names
        ]
        lookup_results = np.rec.fromarrays(fields, _LOOKUP_RESULT_DTYPE)[
            inverse_indices
        ]
        return pa.table(
            _compute_scores(docs["doc_id"], ngrams, lookup_results, smoothing)
        )

    # Replicate shards so that no task is overloaded when the corpus far exceeds the training set.
    n_replicas = n_bundles // (2 * n_shards) + 1
    requests_df = bundles.applyInArrow(
        build_requests, "bundle long, shard long, keys binary"
    )
    requests_df = requests_df.withColumn(
        "copy", (col("bundle") % n_replicas).cast("int")
    )
    replicas_df = model.shards.withColumn(
        "copy", explode(sequence(lit(0), lit(n_replicas - 1)))
    )
    responses_df = (
        requests_df.unionByName(replicas_df, allowMissingColumns=True)
        .repartition("shard", "copy")
        .sortWithinPartitions("shard", asc_nulls_first("bundle"))
        .mapInArrow(
            _serve_lookups, "bundle long, shard long, level binary, word_count binary"
        )
    )
    return bundles.cogroup(responses_df.groupBy("bundle")).applyInArrow(
        score_bundle, schema
    )

"""Assignment of source blocks to the slots of a mix. Each shard can be computed independently."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from courtbook.llm.words import chain_hash, expand_segment_indices, lengths_to_offsets

SLOT_SCHEMA = (
    "shard long, position long, group long, epoch long, block long, length long"
)

_FEISTEL_ROUNDS = 6
_SHARDS_PER_RUN = 256


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate `total` by weight, redistributing any excess over a cap to the uncapped entries."""
    shares = np.zeros(len(weights))
    uncapped = weights > 0
    while uncapped.any():
        remaining = total - shares[~uncapped].sum()
        shares[uncapped] = remaining * weights[uncapped] / weights[uncapped].sum()
        over_cap = shares > caps
        if not over_cap.any():
            break
        shares[over_cap] = caps[over_cap]
        uncapped &= ~over_cap
    return shares


def permute(indices: np.ndarray, size: int, key: list[int]) -> np.ndarray:
    """Map `indices` through a pseudorandom permutation of `range(size)` seeded by `key`.

    Uses a Feistel network over the next power of four, cycle walking until the result is in range,
    so the permutation is never stored. Indices greater than or equal to `size` are unchanged.
    """
    half_bits = ((size - 1).bit_length() + 1) // 2
    mask = (1 << half_bits) - 1
    subkeys = np.random.SeedSequence(key).generate_state(_FEISTEL_ROUNDS, np.uint64)
    result = indices.astype(np.uint64)
    pending = np.flatnonzero(indices < size)
    while len(pending):
        left = result[pending] >> half_bits
        right = result[pending] & mask
        for subkey in subkeys:
            left, right = right, left ^ (chain_hash(right, subkey) & mask)
        result[pending] = left << half_bits | right
        pending = pending[result[pending] >= size]
    return result.astype(np.int64)


@dataclass(frozen=True)
class Schedule:
    """A block sampling schedule. `sizes` and `quotas` are available and target words per source."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_length: int
    blocks_per_shard: int
    seed: int

    @property
    def n_shards(self) -> int:
        return -(-int(self._draws().sum()) // self.blocks_per_shard)

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return a shard's slots, each with its source (`group`), block and length in words."""
        prior_counts, counts = self._source_counts(shard)
        sources, local_indices = expand_segment_indices(counts)
        sizes = self.sizes[sources]
        epochs, draw_indices = np.divmod(
            prior_counts[sources] + local_indices, self._blocks_in(sizes)
        )
        epoch_words = np.minimum(sizes, self.quotas[sources] - epochs * sizes)

        # A source's trailing partial block stays last in each epoch so that quotas are met exactly.
        blocks = np.empty_like(draw_indices)
        source_epochs, n_draws = np.unique(
            np.column_stack([sources, epochs]), return_counts=True, axis=0
        )
        for (source, epoch), start, n in zip(
            source_epochs.tolist(), lengths_to_offsets(n_draws), n_draws
        ):
            segment = slice(start, start + n)
            n_full_blocks = int(self.sizes[source]) // self.block_length
            blocks[segment] = permute(
                draw_indices[segment], n_full_blocks, [self.seed, source, epoch]
            )

        return pa.record_batch(
            {
                "shard": np.full(len(sources), shard),
                "position": self._random(shard, shard + 1).permutation(len(sources)),
                "group": sources,
                "epoch": epochs,
                "block": blocks,
                "length": np.minimum(
                    epoch_words - draw_indices * self.block_length, self.block_length
                ),
            }
        )

    def _blocks_in(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.block_length)

    def _draws(self) -> np.ndarray:
        """Return the total number of slots for each source."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self._blocks_in(self.sizes) + self._blocks_in(remainder)

    def _random(self, first_shard: int, end_shard: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, first_shard, end_shard])

    def _source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source slot counts for all preceding shards and for this shard.

        Within a run of consecutive shards, counts are sampled sequentially from the run's remaining
        slots. The shard range is first bisected down to that run, so a task does not have to replay
        the sampling of all earlier runs.
        """
        low = 0
        high = self.n_shards
        counts = self._draws()
        prior_counts = np.zeros_like(counts)
        while high - low > 1:
            split = (low + high) // 2 if high - low > _SHARDS_PER_RUN else low + 1
            n_slots = (split - low) * self.blocks_per_shard
            left_counts = _capped_multinomial(self._random(low, high), n_slots, counts)
            if shard < split:
                high, counts = split, left_counts
            else:
                low = split
                counts = counts - left_counts
                prior_counts = prior_counts + left_counts
        return prior_counts, counts


def _capped_multinomial(
    rng: np.random.Generator, n: int, available: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts weighted and capped by `available`, resampling any excess."""
    counts = np.zeros_like(available)
    while shortfall := n - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts

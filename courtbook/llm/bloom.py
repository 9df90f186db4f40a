"""A log-frequency Bloom filter (Talbot and Osborne, "Randomised language modelling", 2007).

Each count is quantised to its bit length, and its key is inserted once per level up to that value.
A lookup probes successive levels until one misses, so the level is never underestimated, and each
additional level of overestimation is about fifty times less likely. All bits of a probe are in one
64-bit block, so each probe takes a single memory access.
"""

import numpy as np

from courtbook.llm.words import chain_hash

BITS_PER_ENTRY = 10
MAX_LEVEL = 63

_BITS_PER_PROBE = 5

# Midpoint of the count range for each level: 0, 1, 2 to 3, 4 to 7 and so on.
_EXPECTED_COUNTS = np.array(
    [0, *((3 * 2.0**level - 2) / 4 for level in range(1, MAX_LEVEL + 1))]
)


def quantise(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(1 << np.arange(MAX_LEVEL), counts, "right")


def expected_counts(levels: np.ndarray) -> np.ndarray:
    return _EXPECTED_COUNTS[levels]


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter sized for the 64-bit `keys` and their `counts`, and return its blocks."""
    levels = quantise(counts)
    blocks = np.zeros(levels.sum() * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        np.bitwise_or.at(blocks, *_compute_probes(keys, level, len(blocks)))
        keys = keys[levels > level]
        levels = levels[levels > level]
    return blocks


def read_levels(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the quantised count of each key, or 0 if the key is not in the filter."""
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    for level in range(1, MAX_LEVEL + 1):
        block_indices, masks = _compute_probes(keys[active_indices], level, len(blocks))
        active_indices = active_indices[blocks[block_indices] & masks == masks]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels


def _compute_probes(
    keys: np.ndarray, level: int, n_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and bitmask for each key at `level`."""
    hashes = chain_hash(keys, level)
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * n_blocks >> 32).view(np.int64), masks

"""A word-level FM-index for one shard of documents (Ferragina and Manzini, 2000).

All methods are vectorized over arrays of queries.
"""

import numpy as np

from courtbook.llm.words import expand_segment_indices

# Sentinel symbol that terminates each text. Word ids start at 1.
END = 0


class RankedBits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block = positions >> 6
        low_bits_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[block] + np.bitwise_count(
            self._words[block] & low_bits_mask
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per symbol bit.

    The nodes of each level are stored contiguously, all left children before all right children, so
    no pointers are needed (the wavelet matrix layout of Claude, Navarro and Ordóñez, 2015).
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            is_right = symbols & 1 << shift != 0
            left_symbols = symbols.compress(~is_right)
            self._levels.append((shift, RankedBits(is_right), len(left_symbols)))
            symbols = np.concatenate([left_symbols, symbols.compress(is_right)])
        leaf_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._leaf_start = np.zeros(alphabet_size, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for shift, bits, n_left in self._levels:
            n_ones = bits.rank(positions)
            positions = np.where(
                symbols >> shift & 1, n_left + n_ones, positions - n_ones
            )
        return positions - self._leaf_start[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, bits, n_left in self._levels:
            is_right = bits.get(positions)
            n_ones = bits.rank(positions)
            symbols = symbols * 2 + is_right
            positions = np.where(is_right, n_left + n_ones, positions - n_ones)
        return symbols, positions - self._leaf_start[symbols]


class FMIndex:
    """A phrase search index over concatenated texts, each terminated by `END`.

    Symbol ids must be contiguous. The index stores the Burrows-Wheeler transform and a suffix array
    sampled at the start of each text and every `sample_rate` symbols.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        frequencies = np.bincount(symbols)
        is_sampled = (suffixes % sample_rate == 0) | (bwt == END)
        self._size = len(symbols)
        self._first_row = np.cumsum(frequencies) - frequencies
        self._transform = WaveletTree(bwt, len(frequencies))
        self._sampled = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and position of every match of the phrases `symbols[start:end]`.

        In a query, `END` represents an out-of-vocabulary word and never matches.
        """
        low, high = self._search_backward(symbols, starts, ends)
        phrase_ids, offsets = expand_segment_indices(high - low)
        return phrase_ids, self._locate(low[phrase_ids] + offsets)

    def _search_backward(self, symbols, starts, ends) -> np.ndarray:
        """Find each phrase's suffix array range by backward search, one word at a time."""
        ranges = np.tile([[0], [self._size]], len(starts))
        phrase_ids = np.arange(len(starts))
        cursors = ends - 1
        while len(phrase_ids):
            query_symbols = symbols[cursors]
            new_ranges = self._first_row[query_symbols] + self._transform.rank(
                query_symbols, ranges[:, phrase_ids]
            )
            new_ranges[:, query_symbols == END] = 0
            ranges[:, phrase_ids] = new_ranges
            is_active = (new_ranges[0] < new_ranges[1]) & (cursors > starts[phrase_ids])
            phrase_ids = phrase_ids[is_active]
            cursors = cursors[is_active] - 1
        return ranges

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF mapping to a sample."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            positions[pending] += 1
            bwt_symbols, ranks = self._transform.symbol_and_rank(rows[~is_sampled])
            rows = self._first_row[bwt_symbols] + ranks
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order; `END` symbols sort by position.

    Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane,
    2007). Each `END` is treated as distinct, so no comparison runs past the end of a text.
    """
    size = len(symbols)
    is_end = symbols == END
    keys = np.where(is_end, np.cumsum(is_end) - 1, symbols + np.int64(is_end.sum()))
    keys = keys * (keys.max() + 1) + np.roll(keys, -1)
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    rows, prefix_length = np.arange(size), 2
    while len(rows):
        sort_order = np.argsort(keys)
        tied_suffixes = suffixes[rows] = suffixes[rows][sort_order]
        is_group_start = np.diff(keys[sort_order], prepend=-1, append=-1) != 0
        ranks[tied_suffixes] = np.maximum.accumulate(rows * is_group_start[:-1])
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        rows = rows[is_tied]
        tied_suffixes = tied_suffixes[is_tied]
        keys = ranks[tied_suffixes] * size + ranks[tied_suffixes + prefix_length]
        prefix_length *= 2
    return suffixes

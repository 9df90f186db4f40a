"""Tokenization of Arrow text batches within a task, in chunks of a few megabytes."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.types import DataType

# Separator sets. Bytes of non-ASCII characters are always treated as part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# A chunk's per-word arrays use roughly 30 times as much memory as its text.
CHUNK_BYTES = 2 * 2**20

_SPACE = ord(" ")


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with word order preserved and ASCII letters lowercased.

    `data` holds each word followed by one space. Word `i` starts at `offsets[i]` in `data` and at
    byte `origins[i]` in its source text. Text `t` covers the words `bounds[t]:bounds[t + 1]`.
    """

    data: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Split `texts` on runs of `separators`. A null text yields no words."""
        translation_table = bytes.maketrans(
            ascii_uppercase.encode() + separators,
            ascii_lowercase.encode() + b" " * len(separators),
        )
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        text_starts = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
        joined = b" ".join([*encoded.to_numpy(zero_copy_only=False), b""])
        normalized = np.frombuffer(joined.translate(translation_table), np.uint8)

        in_word = normalized != _SPACE
        is_edge = np.diff(in_word, prepend=False)
        starts, ends = np.flatnonzero(is_edge).reshape(-1, 2).T
        bounds = np.searchsorted(starts, text_starts)
        origins = starts - np.repeat(text_starts[:-1], np.diff(bounds))
        return cls(
            normalized[in_word | is_edge],
            lengths_to_offsets(ends - starts + 1),
            origins,
            bounds,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words as (indices, dictionary), keeping trailing spaces."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.origins), buffers)
        dict_array = words.dictionary_encode()
        return dict_array.indices.to_numpy(), dict_array.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        indices, dictionary = self.encoded()
        digests = map(
            xxhash.xxh3_64_intdigest, dictionary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(dictionary))[indices]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and exclusive end of each sliding window of `length` words.

        Windows never span texts. A shorter text with at least one word yields a single window.
        """
        counts = self.counts
        text_ids, steps = expand_segment_indices(
            np.maximum(counts - length + 1, np.minimum(counts, 1))
        )
        starts = self.bounds[text_ids] + steps
        return text_ids, starts, starts + np.minimum(counts, length)[text_ids]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment index and position in that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def chain_hash(before: np.ndarray, after: np.ndarray | int) -> np.ndarray:
    """Combine the hash of a sequence prefix (`before`) with that of the next element (`after`)."""
    return splitmix64_mix(before * 0x9E3779B97F4A7C15 + after)


def chunk_ranges(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most `max_bytes`. A longer text is yielded alone."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def text_udf(
    func: Callable[..., pa.Array], return_type: DataType, max_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on size-limited chunks of texts and any extra columns.

    The UDF is marked nondeterministic only to stop Spark re-evaluating it in filters on its result.
    """

    def apply_in_chunks(texts, *extra_columns):
        results = [
            func(texts[chunk], *(column[chunk] for column in extra_columns))
            for chunk in chunk_ranges(texts, max_bytes)
        ]
        return pa.concat_arrays(results)

    udf = arrow_udf(apply_in_chunks, return_type).asNondeterministic()
    return lambda text, *extra_columns: udf(coalesce(text, lit("")), *extra_columns)

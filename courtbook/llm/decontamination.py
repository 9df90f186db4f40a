"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards, builds a word-level FM-index for each shard and searches
it for every benchmark window. The corpus is never shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    array_union,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    size,
)
from pyspark.sql.types import ArrayType

from courtbook.llm.fm_index import END, FMIndex
from courtbook.llm.rows import pack_rows, text_or_empty, unpack_rows
from courtbook.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    expand_segment_indices,
    lengths_to_offsets,
    text_udf,
)
from courtbook.schemas.types import BIGINT, TEXT, struct
from courtbook.sources.workspace import materialize

_SPANS_SCHEMA = ArrayType(struct(first_word=BIGINT, n_words=BIGINT))
_OVERLAPS_SCHEMA = struct(
    n_words=BIGINT, spans=_SPANS_SCHEMA, item_ids=ArrayType(TEXT), rest=TEXT
)


class _WindowIndex(NamedTuple):
    """The distinct word windows in a block of benchmark items.

    Window `w` is `codes[firsts[w]:ends[w]]`, as indices into `vocabulary`. The items containing it
    are `items[item_starts[w]:item_starts[w + 1]]`, as indices into `item_ids`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    item_starts: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    shard_bytes: int = 4 * 2**20,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Annotate each document with its overlaps with `benchmark` (columns `item_id` and `text`).

    Matching uses windows of `window_words` consecutive words; a shorter item is a single window.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Adds these columns:

    - `n_words`: the number of words in the document.
    - `spans`: the merged word ranges that match a window.
    - `n_hit`: the total number of words in those spans.
    - `item_ids`: the ids of the matched items, sorted as strings.
    - `contaminated`: whether any window matched.
    - `clean_text`: the text with each span replaced by a newline.

    Each index covers `shard_bytes` of whole documents, or one oversized document. The benchmark is
    broadcast in blocks of `block_bytes`, each requiring a pass over the corpus; neither size affects
    the result. Null texts have no words, and duplicate rows are each searched. Items sharing an id
    are listed once, a null id is listed as "", and an empty benchmark matches nothing.
    """
    empty_spans = array().cast(_SPANS_SCHEMA)
    empty_item_ids = array().cast("array<string>")
    overlaps_df = pack_rows(docs, spans=empty_spans, item_ids=empty_item_ids)
    for block_idx, block in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        previous_df = materialize(overlaps_df, "overlaps") if block_idx else overlaps_df
        overlaps_df = _search_corpus(
            previous_df, _build_window_index(block, window_words), shard_bytes
        )

    n_hit = aggregate("spans.n_words", lit(0).cast("long"), lambda acc, n: acc + n)
    return unpack_rows(
        overlaps_df,
        "n_words",
        "spans",
        "item_ids",
        n_hit=n_hit,
        contaminated=size("spans") > 0,
        clean_text=coalesce("rest", "row.text"),
    )


def remove_overlaps(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Remove the spans found by `find_overlaps`, dropping fully contaminated documents."""
    overlaps_df = find_overlaps(pack_rows(docs, text=col("text")), benchmark, **options)
    is_fully_contaminated = col("contaminated") & (col("n_hit") == col("n_words"))
    return unpack_rows(
        overlaps_df.filter(~is_fully_contaminated), text=col("clean_text")
    )


def _iter_benchmark_blocks(benchmark: DataFrame, max_bytes: int) -> Iterator[list]:
    """Yield benchmark items in blocks of at most `max_bytes`.

    An oversized item gets its own block. At least one block is yielded, even if it is empty.
    """
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    text = text_or_empty()
    items_df = benchmark.select(item_id, text, octet_length(concat(item_id, text)) + 1)
    block, current_bytes = [], 0
    for item in items_df.toDF("item_id", "text", "size").toLocalIterator():
        if block and current_bytes + item.size > max_bytes:
            yield block
            block, current_bytes = [], 0
        block.append(item)
        current_bytes += item.size
    yield block


def _build_window_index(block: list, window_words: int) -> _WindowIndex:
    words = Words.of(
        pa.array([item.text for item in block], pa.string()), NOT_ALPHANUMERIC
    )
    codes, vocabulary = words.encoded()
    item_indices, starts, ends = words.windows(window_words)
    window_codes = np.full((len(starts), window_words), -1, np.int32)
    for offset in range(window_words):
        in_bounds = starts + offset < ends
        window_codes[in_bounds, offset] = codes[starts[in_bounds] + offset]
    _, unique_indices, window_ids, n_items = np.unique(
        window_codes, return_index=True, return_inverse=True, return_counts=True, axis=0
    )
    item_ids = pa.array([item.item_id for item in block], pa.string())
    items_by_window = item_indices[np.argsort(window_ids.ravel())]
    return _WindowIndex(
        vocabulary,
        codes,
        starts[unique_indices],
        ends[unique_indices],
        lengths_to_offsets(n_items),
        items_by_window,
        item_ids,
    )


def _search_corpus(
    previous_df: DataFrame, windows: _WindowIndex, shard_bytes: int
) -> DataFrame:
    """Search each `row` for `windows` and merge the matches into its `spans` and `item_ids`."""
    broadcast_windows = previous_df.sparkSession.sparkContext.broadcast(tuple(windows))

    def search(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _search_shard(texts, spans, _WindowIndex(*broadcast_windows.value))

    overlaps = text_udf(search, _OVERLAPS_SCHEMA, shard_bytes)("row.text", "spans")
    searched_df = previous_df.withColumn("new", overlaps)
    item_ids = array_sort(array_union("item_ids", "new.item_ids")).alias("item_ids")
    return searched_df.select("row", "new.n_words", "new.spans", "new.rest", item_ids)


def _search_shard(
    texts: pa.Array, previous_spans: pa.Array, windows: _WindowIndex
) -> pa.Array:
    words = Words.of(texts, NOT_ALPHANUMERIC)
    codes, vocabulary = words.encoded()
    symbols = np.insert(codes + 1, words.bounds[1:], END)
    text_starts = lengths_to_offsets(words.counts + 1)

    code_to_symbol = (
        pc.index_in(windows.vocabulary, vocabulary).fill_null(END - 1).to_numpy() + 1
    )
    index = FMIndex(symbols)
    window_ids, positions = index.find(
        code_to_symbol[windows.codes], windows.firsts, windows.ends
    )

    previous_starts, previous_lengths = map(
        np.asarray, previous_spans.flatten().flatten()
    )
    previous_text_indices, _ = expand_segment_indices(
        previous_spans.value_lengths().to_numpy()
    )
    starts, lengths = _merge_spans(
        np.concatenate(
            [positions, text_starts[previous_text_indices] + previous_starts]
        ),
        np.concatenate([(windows.ends - windows.firsts)[window_ids], previous_lengths]),
    )

    def get_text_indices(symbol_positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(text_starts, symbol_positions, "right") - 1

    def group_by_text(sorted_text_indices: np.ndarray, values: pa.Array) -> pa.Array:
        offsets = np.searchsorted(sorted_text_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    text_indices = get_text_indices(starts)
    spans = pa.StructArray.from_arrays(
        [starts - text_starts[text_indices], lengths], ["first_word", "n_words"]
    )
    item_text_indices, item_indices = _find_matched_items(
        get_text_indices(positions), window_ids, windows
    )
    fields = {
        "n_words": pa.array(words.counts),
        "spans": group_by_text(text_indices, spans),
        "item_ids": group_by_text(
            item_text_indices, windows.item_ids.take(item_indices)
        ),
        "rest": _remove_spans(
            texts, words, text_indices, starts - text_indices, lengths
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _merge_spans(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans and return their starts and lengths, sorted by start."""
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    is_span_start = starts > np.concatenate([[-1], ends])[:-1]
    return (
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)] - starts[is_span_start],
    )


def _find_matched_items(
    text_indices: np.ndarray, window_ids: np.ndarray, windows: _WindowIndex
) -> tuple[np.ndarray, ...]:
    """Map (text, window) matches to sorted, distinct (text, item) index pairs."""
    text_indices, window_ids = np.divmod(
        np.unique(text_indices << 32 | window_ids), 2**32
    )
    pair_indices, offsets = expand_segment_indices(
        windows.item_starts[window_ids + 1] - windows.item_starts[window_ids]
    )
    item_indices = windows.items[
        windows.item_starts[window_ids][pair_indices] + offsets
    ]
    return np.divmod(np.unique(text_indices[pair_indices] << 32 | item_indices), 2**32)


def _remove_spans(
    texts: pa.Array, words: Words, text_indices, first_words, lengths
) -> pa.Array:
    """Replace each span of `words` with a newline. Return null for texts without spans."""
    last_words = first_words + lengths - 1
    byte_starts = words.origins[first_words]
    byte_ends = (
        words.origins[last_words]
        + words.offsets[last_words + 1]
        - words.offsets[last_words]
        - 1
    )
    clean_texts = [None] * len(texts)
    for text_idx, first_span, n_spans in zip(
        *np.unique(text_indices, return_index=True, return_counts=True)
    ):
        text, span_slice = texts[text_idx].as_buffer().to_pybytes(), slice(
            first_span, first_span + n_spans
        )
        clean_ranges = zip(
            [0, *byte_ends[span_slice]], [*byte_starts[span_slice], len(text)]
        )
        clean_texts[text_idx] = b"\n".join(
            text[start:end] for start, end in clean_ranges
        )
    return pa.array(clean_texts, pa.binary()).view(pa.string())

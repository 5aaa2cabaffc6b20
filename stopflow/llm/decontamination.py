"""Benchmark decontamination with an FM-index per training shard.

Each task splits its documents into shards of a few megabytes, indexes each shard's words, searches
it for the benchmark's windows and merges the matches into removal spans. The corpus is never
shuffled, so neither a hot source nor a passage that many documents share can skew a task.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.llm.arrays import (
    ALPHANUMERIC,
    TokenizedTexts,
    get_bytes_and_offsets,
    concat_ranges,
    run_start_mask,
    split_words,
)
from stopflow.llm.fm_index import FMIndex
from stopflow.llm.frames import with_arrow_columns, broadcast_factory
from stopflow.llm.spans import replace_spans
from stopflow.storage import materialize

_SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, n_words: long>>"
_RESULT_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}, clean_text string"

# A separator follows each document so that matches cannot cross documents. Word IDs start at 2.
_SEPARATOR, _FIRST_WORD = 1, 2


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


class _BenchmarkWindows:
    """Sliding windows over a block of benchmark items, stored as word offsets and lengths."""

    def __init__(self, items: pa.Table, window_words: int):
        self.words = _words(items["text"])
        self.item_ids = items["item_id"].to_pylist()
        lengths = np.minimum(self.words.per_text, window_words)
        n_windows = np.where(lengths > 0, self.words.per_text - lengths + 1, 0)
        self.item = np.repeat(np.arange(len(items)), n_windows)
        self.starts = concat_ranges(self.words.text_offsets[:-1], n_windows)
        self.lengths = lengths[self.item]


def _find_occurrences(
    shard: TokenizedTexts, windows: _BenchmarkWindows
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Return the word offset and length of every match, and the item IDs matched in each text."""
    index = FMIndex(
        np.insert(shard.ids + _FIRST_WORD, shard.text_offsets[1:], _SEPARATOR)
    )
    shard_word_ids = pc.add(
        pc.index_in(windows.words.vocabulary, shard.vocabulary), _FIRST_WORD
    )
    symbols = shard_word_ids.fill_null(-1).to_numpy()[windows.words.ids]
    lo, hi = index.search(symbols, windows.starts, windows.lengths)

    matched_windows = np.flatnonzero(lo < hi)
    matches = np.column_stack([lo, hi - lo, windows.lengths])[matched_windows]
    phrases, window_phrase_ids = np.unique(matches, axis=0, return_inverse=True)
    first_rows, n_rows, lengths = phrases.T
    phrase_ids = np.repeat(np.arange(len(phrases)), n_rows)
    positions = index.locate(concat_ranges(first_rows, n_rows))
    text_starts = shard.text_offsets + np.arange(len(shard.text_offsets))
    text_idx = np.searchsorted(text_starts, positions, "right") - 1

    items_by_phrase = defaultdict(set)
    items_by_text = defaultdict(set)
    for phrase_id, item_idx in zip(
        window_phrase_ids.tolist(), windows.item[matched_windows].tolist()
    ):
        items_by_phrase[phrase_id].add(windows.item_ids[item_idx])
    for packed_pair in np.unique(text_idx << 32 | phrase_ids).tolist():
        items_by_text[packed_pair >> 32] |= items_by_phrase[packed_pair & 0xFFFFFFFF]
    return positions - text_idx, lengths[phrase_ids], items_by_text


def _merge_removal_spans(
    texts: pa.Array, shard: TokenizedTexts, first_words: np.ndarray, lengths: np.ndarray
) -> dict:
    """Merge overlapping or adjacent matches into code point spans, grouped by text."""
    sort_order = first_words.argsort()
    first_words, max_ends = first_words[sort_order], np.maximum.accumulate(
        (first_words + lengths)[sort_order]
    )
    text_idx = np.searchsorted(shard.text_offsets, first_words, "right") - 1
    is_start = run_start_mask(text_idx) | (first_words > np.roll(max_ends, 1))
    text_idx = text_idx[is_start]
    first_words = first_words[is_start]
    last_words = max_ends[np.roll(is_start, -1)] - 1

    data, offsets = get_bytes_and_offsets(texts)
    byte_offsets = np.stack(
        [offsets[text_idx], shard.starts[first_words], shard.ends[last_words]]
    )
    base, starts, ends = byte_offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
    )
    columns = (
        starts - base,
        ends - base,
        first_words - shard.text_offsets[text_idx],
        last_words - first_words + 1,
    )
    spans_by_text = defaultdict(list)
    for row, span in zip(text_idx.tolist(), np.column_stack(columns).tolist()):
        spans_by_text[row].append(tuple(span))
    return spans_by_text


def _search_shard(
    windows, texts: pa.Array, known_spans: pa.Array, known_items: pa.Array
):
    """Search a shard for one benchmark block and merge the matches with those of earlier blocks."""
    shard = _words(texts)
    first_words, lengths, items_by_text = _find_occurrences(shard, windows())
    prev_spans = known_spans.flatten()
    parent_rows = pc.list_parent_indices(known_spans).to_numpy()
    first_words = np.append(
        first_words,
        shard.text_offsets[parent_rows] + prev_spans.field("first_word").to_numpy(),
    )
    lengths = np.append(lengths, prev_spans.field("n_words").to_numpy())
    spans_by_text = _merge_removal_spans(texts, shard, first_words, lengths)

    n_hit = np.zeros(len(texts), np.int64)
    clean_texts = [None] * len(texts)
    item_ids = known_items.to_pylist()
    for row, spans in spans_by_text.items():
        n_hit[row] = sum(n_words for *_, n_words in spans)
        item_ids[row] = sorted({*item_ids[row], *items_by_text[row]} - {None})
        clean_texts[row] = replace_spans(
            texts[row].as_py(), [(*span[:2], "") for span in spans]
        )
    spans = [spans_by_text.get(row, []) for row in range(len(texts))]
    return shard.per_text, n_hit, item_ids, spans, clean_texts


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Hash-partition the items into blocks of about ``block_bytes`` to bound the broadcast size."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    n_bytes = items.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / block_bytes)
    for block_idx in range(n_blocks):
        yield items.filter(
            F.pmod(F.hash(*items.columns), n_blocks) == block_idx
        ).distinct().toArrow()


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find and remove passages of ``benchmark`` (item_id, text) in each document's ``text``.

    Words are runs of ASCII letters, digits and characters of other scripts, with A-Z lower-cased. A
    window is ``window_words`` consecutive words of an item, or the whole item if shorter. Adds:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    - ``item_ids``: the distinct IDs of items with a matching window, as sorted strings;
    - ``spans``: the runs of matched words, in code points (``start``, ``end``) and in words;
    - ``clean_text``: the text with those spans removed.

    The corpus is scanned once per ``block_bytes`` of the benchmark. Texts are never truncated.
    A null or empty text in either table has no words, and its clean text is unchanged. An item with
    a null ID still matches but is omitted from ``item_ids``. Duplicate rows are preserved, other
    columns pass through unless an output column replaces them, and either table may be empty.
    """
    empty_results = {
        "spans": F.array().cast(_SPANS_TYPE),
        "item_ids": F.array().cast("array<string>"),
    }
    result = docs.withColumns(empty_results)
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        get_windows = broadcast_factory(
            docs.sparkSession, partial(_BenchmarkWindows, items, window_words)
        )
        prev_result = materialize(result, "searched") if block_idx else result
        result = with_arrow_columns(
            prev_result,
            _RESULT_SCHEMA,
            partial(_search_shard, get_windows),
            ["text", *empty_results],
        )
    return result.withColumn("clean_text", F.coalesce("clean_text", "text"))

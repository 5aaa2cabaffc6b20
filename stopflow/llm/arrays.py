"""NumPy and Arrow helpers for processing a bounded batch of a corpus within a task."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CACHE_MAX_BYTES = 64 << 20

_BYTES = np.arange(256)

# Masks of UTF-8 word bytes. They exclude ASCII whitespace and ASCII non-alphanumerics respectively.
NON_SPACE = ~np.isin(_BYTES, list(b" \t\n\v\f\r"))
ALPHANUMERIC = np.array([byte >= 128 or chr(byte).isalnum() for byte in _BYTES])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of non-negative 64-bit keys and the inverse indices.

    If the keys have enough unused bits, each index is packed into its key before sorting, which
    is much faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits < 64:
        packed = np.sort(keys.view(np.int64) << index_bits | np.arange(len(keys)))
        sorted_keys = (packed >> index_bits).view(keys.dtype)
        order = packed & (1 << index_bits) - 1
    else:
        order = keys.argsort()
        sorted_keys = keys[order]
    is_run_start = run_start_mask(sorted_keys)
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = is_run_start.cumsum(dtype=np.int32) - 1
    return sorted_keys.compress(is_run_start), inverse


def combine_hashes(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Mix one more element into 64-bit sequence hashes, using the SplitMix64 multipliers."""
    mixed = state * np.uint64(0xBF58476D1CE4E5B9) + value
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting ``data`` at the given byte offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, treating nulls as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> list[slice]:
    """Split a column into row slices that each exceed ``max_bytes`` by at most one text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // max_bytes)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored as a flat array of ``ids`` into ``vocabulary``.

    Text ``i`` has the words from ``text_offsets[i]`` up to ``text_offsets[i + 1]``. ``starts`` and
    ``ends`` are byte offsets into the concatenated texts.
    """

    vocabulary: pa.BinaryArray
    ids: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.text_offsets)

    @property
    def text_of_word(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def distinct(self) -> np.ndarray:
        """Return the vocabulary as an array of Python bytes."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across tasks."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.distinct()), np.uint64)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one integer per vocabulary entry, over the words of each text."""
        return np.diff(lengths_to_offsets(values[self.ids])[self.text_offsets])


def split_words(
    texts: pa.Array | pa.ChunkedArray, alphabet: np.ndarray
) -> TokenizedTexts:
    """Tokenize texts into maximal runs of the bytes in ``alphabet``. Nulls yield no words."""
    data, offsets = get_bytes_and_offsets(texts)
    in_word = np.frombuffer(data.tobytes().translate(alphabet.tobytes()), bool)
    mid_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=mid_word[1:-1])
    mid_word[offsets] = False
    starts = np.flatnonzero(in_word > mid_word[:-1])
    ends = np.flatnonzero(in_word > mid_word[1:]) + 1
    words = to_binary_array(
        lengths_to_offsets(ends - starts), data.compress(in_word)
    ).dictionary_encode()
    ids = words.indices.to_numpy()
    return TokenizedTexts(
        words.dictionary, ids, np.searchsorted(starts, offsets), starts, ends
    )


class WordCache:
    """Memoizes an expensive per-word function. When full, it evicts all but the current batch."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_MAX_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._values = compute(self._words)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        batch_indices = pc.index_in(self._words, distinct_words)
        slots = np.full(len(distinct_words), -1)
        slots[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        values = pa.concat_arrays([self._values, self._compute(new_words)])
        words = pa.concat_arrays([self._words, new_words])
        result = values.take(slots)
        is_full = words.nbytes + values.nbytes > self._max_bytes
        self._words, self._values = (
            (distinct_words, result) if is_full else (words, values)
        )
        return result

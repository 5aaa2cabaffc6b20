"""Document fingerprints from closed syncmers (Edgar, 2021).

A k-mer (``k`` consecutive bytes) is an *anchor* if its s-mer (substring of ``s`` bytes) with the
smallest hash is its first or its last. Selection depends only on the k-mer itself, so an edit
elsewhere never removes an anchor. Anchors are at most ``k - s`` bytes apart, so two texts that
share a substring of ``2k - s - 1`` bytes share an anchor.

A fingerprint is the Base64-encoded sequence of anchors, each stored as a four-byte hash and a
one-byte distance from the previous anchor.
"""

from binascii import a2b_base64, b2a_base64
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from stopflow.llm.arrays import (
    get_bytes_and_offsets,
    combine_hashes,
    lengths_to_offsets,
    run_start_mask,
)
from stopflow.llm.frames import with_arrow_columns

_RECORD_DTYPE = np.dtype([("hash", "<u4"), ("gap", "u1")])

# Keep slices small enough to stay in the CPU cache across repeated passes.
_SLICE_BYTES = 128 << 10


class Anchors(NamedTuple):
    """Ordered anchors for a batch of texts; text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    hashes: np.ndarray
    positions: np.ndarray

    @classmethod
    def parse(cls, fingerprints: pa.Array) -> "Anchors":
        """Decode Base64 fingerprints. A null fingerprint has no anchors."""
        packed = [a2b_base64(value or "") for value in fingerprints.to_pylist()]
        records = np.frombuffer(b"".join(packed), _RECORD_DTYPE)
        offsets = lengths_to_offsets(
            [len(value) // _RECORD_DTYPE.itemsize for value in packed]
        )
        cumulative_gaps = lengths_to_offsets(records["gap"])
        base_positions = np.repeat(cumulative_gaps[offsets[:-1]], np.diff(offsets))
        return cls(offsets, records["hash"], cumulative_gaps[1:] - base_positions)

    def fingerprints(self) -> list[bytes]:
        """Encode each text's anchors as a Base64 fingerprint."""
        records = np.empty(len(self.hashes), _RECORD_DTYPE)
        first_idx = self.offsets[:-1]
        records["hash"], records["gap"] = self.hashes, np.diff(
            self.positions, prepend=0
        )
        records["gap"][first_idx] = self.positions[first_idx]
        data = records.tobytes()
        bounds = (self.offsets * _RECORD_DTYPE.itemsize).tolist()
        return [
            b2a_base64(data[start:end], newline=False)
            for start, end in pairwise(bounds)
        ]

    def by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (text index, hash) keys and their positions; ties keep position order."""
        counts = np.diff(self.offsets)
        keys = np.repeat(np.arange(len(counts)) << 32, counts) | self.hashes
        order = keys.argsort(kind="stable")
        return keys[order], self.positions[order]


def closed_syncmers(texts: pa.Array, k: int, s: int) -> Anchors:
    """Extract each text's anchors. A text too short to have any is hashed as a single anchor."""
    data, offsets = get_bytes_and_offsets(texts)
    padded = np.pad(data, (0, k + 8))
    uint64_windows = np.ndarray(len(data) + k, "<u8", padded, strides=(1,))
    multiplier = np.uint64(0x9E3779B97F4A7C15 << (64 - 8 * s) & 2**64 - 1)
    smer_hashes = (uint64_windows * multiplier >> np.uint64(32)).astype(np.uint32)
    window_min, width = smer_hashes, 1
    while step := min(width, k - s + 1 - width):
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    starts = np.flatnonzero(
        window_min == np.minimum(smer_hashes[: len(window_min)], smer_hashes[k - s :])
    )

    text_idx = offsets.searchsorted(starts, "right") - 1
    in_bounds = starts + k <= offsets.take(text_idx + 1, mode="clip")
    starts = starts[in_bounds]
    text_idx = text_idx[in_bounds]
    hashes = np.zeros(len(starts), np.uint64)
    for byte_offset in range(0, k, 8):
        hashes = combine_hashes(
            hashes, uint64_windows[starts + min(byte_offset, k - 8)]
        )

    counts = np.bincount(text_idx, minlength=len(texts))
    short_rows = np.flatnonzero(counts == 0)
    insert_idx = lengths_to_offsets(counts)[short_rows]
    fallback_hashes = [
        xxhash.xxh32_intdigest(data[offsets[row] : offsets[row + 1]].data)
        for row in short_rows
    ]
    return Anchors(
        lengths_to_offsets(np.maximum(counts, 1)),
        np.insert(hashes.astype(np.uint32), insert_idx, fallback_hashes),
        np.insert(starts - offsets[text_idx], insert_idx, 0),
    )


def likeness(left: Anchors, right: Anchors) -> np.ndarray:
    """Compute row-wise similarity as the fraction of two texts' anchors that match by position.

    The n-th occurrences of a hash in both texts form a pair. A pair matches if its positions are
    equal, or if another pair has the same shift, as happens when a passage has moved.
    """
    (left_keys, left_positions), (right_keys, right_positions) = (
        left.by_hash(),
        right.by_hash(),
    )
    left_idx = np.arange(len(left_keys))
    right_idx = (
        right_keys.searchsorted(left_keys)
        + left_idx
        - np.maximum.accumulate(left_idx * run_start_mask(left_keys))
    )
    paired = np.flatnonzero(
        np.append(right_keys, -1).take(right_idx, mode="clip") == left_keys
    )
    shifts = left_positions[paired] - right_positions[right_idx[paired]]
    diagonals, n_pairs = np.unique(
        left_keys[paired] >> 32 << 32 | shifts & 0xFFFFFFFF, return_counts=True
    )
    n_matches = n_pairs * ((n_pairs > 1) | (diagonals & 0xFFFFFFFF == 0))
    n_anchors = np.diff(left.offsets) + np.diff(right.offsets)
    return (
        2
        * np.bincount(diagonals >> 32, n_matches, len(n_anchors))
        / np.maximum(n_anchors, 1)
    )


def fingerprint(
    docs: DataFrame,
    compare_with: Mapping[str, str] | None = None,
    k: int = 32,
    s: int = 8,
) -> DataFrame:
    """Add a ``fingerprint`` column computed from all UTF-8 bytes of ``text``, without a shuffle.

    ``compare_with`` maps names to additional text columns. Each adds ``<name>_fingerprint`` and
    ``near_<name>``, its similarity to ``text`` from 0 to 1.

    Null text is treated as empty. Identical texts have identical fingerprints and a similarity of
    1, even if empty. When s-mers tie for the smallest hash, the k-mer is an anchor if any of them
    is first or last. Duplicate rows are kept, other columns pass through unless an output column
    overwrites them, and empty input produces empty output.
    """
    if not 1 <= s <= 8 <= k <= 255 or s == k:
        raise ValueError("s must be from 1 to 8, and k greater and from 8 to 255")
    compare_cols = dict(compare_with or {})

    def compute_fingerprints(texts: pa.Array, *other_texts: pa.Array):
        anchors = closed_syncmers(texts, k, s)
        yield anchors.fingerprints()
        for other_anchors in (closed_syncmers(column, k, s) for column in other_texts):
            yield from (other_anchors.fingerprints(), likeness(anchors, other_anchors))

    fields = "".join(
        f", `{name}_fingerprint` string, `near_{name}` double" for name in compare_cols
    )
    input_cols = ["text", *compare_cols.values()]
    return with_arrow_columns(
        docs,
        f"fingerprint string{fields}",
        compute_fingerprints,
        input_cols,
        _SLICE_BYTES,
    )


def with_similarity(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Add ``likeness``, the similarity of two fingerprint columns, or 0 if either is null."""

    def compute_similarity(left: pa.Array, right: pa.Array):
        return [likeness(Anchors.parse(left), Anchors.parse(right))]

    return with_arrow_columns(
        pairs,
        "likeness double",
        compute_similarity,
        [left_col, right_col],
        _SLICE_BYTES,
    )

"""An FM-index over integer symbols (Ferragina and Manzini, 2000) with vectorized queries."""

import numpy as np

from stopflow.llm.arrays import lengths_to_offsets, run_start_mask


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Each pass sorts only suffixes that are still tied.

    The last symbol must be a unique sentinel.
    """
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    rank, prefix_len = symbols.astype(np.int64), 1
    while len(tied):
        starts = order[tied]
        keys = rank[starts] << 32 | rank.take(starts + prefix_len, mode="clip")
        key_order = keys.argsort()
        starts = starts[key_order]
        is_run_start = run_start_mask(keys[key_order])
        order[tied] = starts
        rank[starts] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        prefix_len = 2 * prefix_len
    return order


class _RankBitVector:
    """A bit vector with constant-time rank."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        n_ones = self.rank(positions)
        return np.where(bits, self.n_zeros + n_ones, positions - n_ones)


class FMIndex:
    """Finds and locates phrases in a sequence of positive symbols, without storing the sequence.

    The Burrows-Wheeler transform is stored in a wavelet tree with one bit vector per level
    (Claude and Navarro's wavelet matrix). Its leaves are in symbol order, so following a
    symbol down from row ``i`` ends at ``C[symbol] + rank(symbol, i)``.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_every == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)
        self._size, self._levels = len(symbols), []
        bwt = symbols[suffixes - 1]
        for level in range(int(symbols.max()).bit_length()):
            bits = (bwt & (1 << level)) != 0
            self._levels.append(_RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run a backward search for each phrase ``symbols[start:start + length]``.

        Returns a half-open row range per phrase, which is empty if there is no match. A phrase with
        a negative symbol never matches. No symbol may exceed the largest indexed symbol.
        """
        row_ranges = np.tile([[0], [self._size]], len(starts))
        for step in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero((lengths >= step) & (row_ranges[0] < row_ranges[1]))
            symbol = symbols[starts[active] + lengths[active] - step]
            bounds = row_ranges[:, active]
            for level, bits in enumerate(self._levels):
                bounds = bits.descend(bounds, symbol >> level & 1)
            row_ranges[:, active] = bounds * (symbol >= 0)
        return row_ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the position of each row's suffix by following the LF mapping to a sampled row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            steps = steps + 1
            for bits in self._levels:
                rows = bits.descend(rows, bits.at(rows))
        return positions

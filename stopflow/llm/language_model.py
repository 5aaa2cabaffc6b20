"""Language-model scoring with a weighted backoff automaton (Allauzen, Mohri and Roark, 2003).

The model contains every training n-gram, so it grows with the corpus and is never collected in one
place. Each block of documents fetches the counts of its own n-grams and builds only the reachable
part of the automaton, which gives exactly the same scores as the full automaton.

A context ``h`` that was seen ``c(h)`` times is smoothed towards its shorter context ``h'``::

    P(w | h) = (c(h w) + a(h) P(w | h')) / (c(h) + a(h)),    a(h) = smoothing * sqrt(c(h))

This is Witten-Bell smoothing with the number of distinct continuations estimated by Heaps' law,
which avoids grouping all continuations of a hot context. Unigrams use add-one smoothing.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.llm.arrays import (
    NON_SPACE,
    distinct,
    combine_hashes,
    lengths_to_offsets,
    split_words,
)
from stopflow.llm.block_counts import (
    BlockConfig,
    CorpusCounts,
    Tally,
    apply_with_corpus_counts,
    estimate_corpus_bytes,
)

# Start and end tokens for each text. Their IDs double as their hashes, and word IDs follow them.
_START, _END, _N_MARKS = 0, 1, 2
_ROOT = 0

_NGRAM_HASH_BITS = 56
_LANE_TOKENS = 128


@dataclass(frozen=True)
class _Level:
    """A block's distinct n-grams of one length, sorted by context and last symbol.

    ``context`` is the n-gram without its last symbol, and ``suffix`` is the n-gram without its
    first. Both are indices into the previous level.
    """

    context: np.ndarray
    symbol: np.ndarray
    suffix: np.ndarray


@dataclass(frozen=True)
class _Block:
    """A block's texts as one stream of symbols, and the n-grams in that stream."""

    symbols: np.ndarray
    text_offsets: np.ndarray
    levels: list[_Level]


def _parse_block(order: int, rows: pa.Table) -> tuple[_Block, list[Tally]]:
    words = split_words(pc.ascii_lower(rows["text"]), NON_SPACE)
    boundaries = np.repeat(words.text_offsets, 2)[1:-1]
    symbols = np.insert(
        words.ids + _N_MARKS, boundaries, np.tile([_START, _END], len(rows))
    )
    lengths = words.per_text + _N_MARKS
    training_mask = np.repeat(rows["training"].to_numpy(), lengths) & (
        symbols != _START
    )

    hashes = word_hashes = np.append(np.uint64([_START, _END]), words.distinct_hashes())
    n_symbols = len(hashes)
    root = np.zeros(len(hashes), np.int32)
    levels = [_Level(root, np.arange(n_symbols), root)]
    tallies = [
        Tally.of(hashes, np.bincount(symbols[training_mask], minlength=n_symbols), 64)
    ]
    ends = np.arange(len(symbols))
    ngram_id_by_end = symbols.astype(np.int64)
    for _ in range(1, order):
        ends = ends[symbols[ends] != _END] + 1
        ngrams, ngram_ids = distinct(
            ngram_id_by_end[ends - 1] * n_symbols + symbols[ends]
        )
        suffix = np.empty(len(ngrams), np.int32)
        suffix[ngram_ids] = ngram_id_by_end[ends]
        ngram_id_by_end[ends] = ngram_ids
        context = ngrams // n_symbols
        level = _Level(context, ngrams - context * n_symbols, suffix)
        hashes = combine_hashes(hashes[level.context], word_hashes[level.symbol])
        counts = np.bincount(ngram_ids[training_mask[ends]], minlength=len(ngrams))
        levels.append(level)
        tallies.append(Tally.of(hashes, counts, _NGRAM_HASH_BITS))
    return _Block(symbols, lengths_to_offsets(lengths), levels), tallies


class BackoffAutomaton:
    """An n-gram automaton with contexts as states, seen n-grams as arcs and failure arcs for backoff.

    Weights are log10 probabilities. The root (the empty context) has an arc for every symbol.
    """

    def __init__(self, levels: list[_Level], corpus: CorpusCounts, smoothing: float):
        state_offsets = lengths_to_offsets(
            [1, *(len(level.symbol) for level in levels)]
        )
        counts = corpus.counts[0].astype(float)
        counts[_START] = counts[_END]
        probability = (counts + 1) / (corpus.total + corpus.n_keys + 1)
        probability[_START] = 1
        arcs, failure_arcs = [], [([_ROOT], [0.0])]
        for length, level in enumerate(levels, 1):
            seen = slice(None)
            if length > 1:
                prior, denom = self._shares(counts[level.context], smoothing)
                counts = corpus.counts[length - 1]
                probability = (counts + prior * probability[level.suffix]) / denom
                seen = np.flatnonzero(counts)
            target = backoff_states = state_offsets[length - 1] + level.suffix
            if length < len(levels):
                ngram_states = state_offsets[length] + np.arange(len(counts))
                target = np.where(counts > 0, ngram_states, backoff_states)
                failure_arcs.append(
                    (
                        backoff_states,
                        np.log10(np.divide(*self._shares(counts, smoothing))),
                    )
                )
            keys = (
                state_offsets[length - 1] + level.context[seen]
            ) << 32 | level.symbol[seen]
            target = np.where(level.symbol == _END, _ROOT, target)
            arcs.append((keys, target[seen], np.log10(probability[seen])))
        keys, self._arc_targets, self._arc_weights = map(np.concatenate, zip(*arcs))
        self._arcs = pd.Index(keys)
        self._failure_targets, self._failure_weights = map(
            np.concatenate, zip(*failure_arcs)
        )

    @staticmethod
    def _shares(
        context_counts: np.ndarray, smoothing: float
    ) -> tuple[np.ndarray, np.ndarray]:
        prior = smoothing * np.sqrt(np.maximum(context_counts, 1))
        return prior, context_counts + prior

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state in place by one symbol, backing off as needed, and return the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc = self._arcs.get_indexer(states[pending] << 32 | symbols[pending])
            has_arc = arc >= 0
            matched = pending[has_arc]
            arc = arc[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self._arc_weights[arc]
            states[matched] = self._arc_targets[arc]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return weights

    def traverse(self, symbols: np.ndarray, context_len: int) -> np.ndarray:
        """Traverse a symbol stream from left to right and return each symbol's weight.

        The stream is split into lanes for vectorized processing. A state depends only on the last
        ``context_len`` symbols, so each lane replays those first to reach its correct start state.
        """
        starts = np.arange(0, len(symbols), _LANE_TOKENS)
        padded = np.pad(symbols, (context_len, _LANE_TOKENS), constant_values=_END)
        states = np.full(len(starts), _ROOT)
        step_weights = [
            self._step(states, padded[starts + i])
            for i in range(context_len + _LANE_TOKENS)
        ]
        return np.column_stack(step_weights[context_len:]).ravel()[: len(symbols)]


def _score_block(
    smoothing: float, rows: pa.Table, block: _Block, corpus: CorpusCounts
) -> pa.Table:
    automaton = BackoffAutomaton(block.levels, corpus, smoothing)
    word_counts = corpus.counts[0]
    word_weights = np.log10((word_counts + 1) / (corpus.total + corpus.n_keys + 1))
    word_weights[_START] = 0

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, block.text_offsets[:-1])

    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "training": rows["training"],
            "n_tokens": np.diff(block.text_offsets) - 1,
            "n_known": sum_per_text(np.sign(word_counts)[block.symbols]),
            "train_tokens": np.full(len(rows), corpus.total),
            "base_score": sum_per_text(word_weights[block.symbols]),
            "score": sum_per_text(
                automaton.traverse(block.symbols, len(block.levels) - 1)
            ),
        }
    )


def score_texts(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    smoothing: float = 100.0,
    blocking: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Train an n-gram model on the rows where ``training`` is true, and score every row's full text.

    Tokens are words split on ASCII whitespace, with A-Z lower-cased, plus one end token. Unigrams
    use 64-bit hashes and longer n-grams use 56-bit hashes. Returns ``doc_id``, ``training``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the log10 probabilities
    ``base_score`` (unigrams) and ``score`` (n-grams up to ``order``), and ``perplexity``.

    A null text is treated as empty, leaving only the end token. A null ``training`` is false, and
    null IDs are kept. Duplicate rows are counted and scored separately. Without training rows every
    score is 0, and empty input produces empty output. Other columns are ignored.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        training.eqNullSafe(True).alias("training"),
    )
    scored = apply_with_corpus_counts(
        rows,
        estimate_corpus_bytes(rows),
        partial(_parse_block, order),
        partial(_score_block, smoothing),
        "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
        with_totals=True,
        blocking=blocking,
    )
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )

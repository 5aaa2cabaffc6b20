"""Test the n-gram automaton's scores against the smoothing formula applied token by token."""

from collections import Counter
from math import log10, sqrt
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stopflow.llm.block_counts import (
    BlockConfig,
    Tally,
    apply_with_corpus_counts,
    compress_ints,
    decompress_ints,
)
from stopflow.llm.language_model import score_texts
from stopflow.llm.queries import language_model_scores
from tests.llm import corpora


def tokens(text: str | None) -> tuple:
    return "start", *(text or "").encode().lower().split(), "end"


class ReferenceLanguageModel:
    def __init__(self, texts: list[str], order: int, smoothing: float):
        self.order, self.smoothing = order, smoothing
        self.grams = Counter(
            doc_tokens[end - n : end]
            for doc_tokens in map(tokens, texts)
            for n in range(1, order + 1)
            for end in range(max(n, 2), len(doc_tokens) + 1)
        )
        self.contexts = Counter()
        for ngram, count in self.grams.items():
            self.contexts[ngram[:-1]] += count
        self.vocabulary = [ngram[0] for ngram in self.grams if len(ngram) == 1]

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.grams[ngram] + 1) / (
                self.contexts[()] + len(self.vocabulary) + 1
            )
        backoff_prob = self.probability(ngram[1:])
        context_count = self.contexts[ngram[:-1]]
        prior = self.smoothing * sqrt(context_count)
        return (
            (self.grams[ngram] + prior * backoff_prob) / (context_count + prior)
            if context_count
            else backoff_prob
        )

    def row(self, text: str | None) -> tuple:
        doc_tokens = tokens(text)
        scores = (
            sum(
                log10(self.probability(doc_tokens[max(end - n, 0) : end]))
                for end in range(2, len(doc_tokens) + 1)
            )
            for n in (1, self.order)
        )
        return (
            len(doc_tokens) - 1,
            sum((word,) in self.grams for word in doc_tokens),
            self.contexts[()],
            *scores,
        )


@given(st.lists(st.integers(0, 2**64 - 1), min_size=1))
@settings(deadline=None, database=None)
def test_integer_compression_round_trips(values):
    compressed = compress_ints(np.array(values, np.uint64), zstandard.ZstdCompressor())
    assert decompress_ints(compressed, zstandard.ZstdDecompressor()).tolist() == values


def test_duplicate_rows_are_distributed_across_blocks_and_counted_globally(spark):
    def parse_block(block):
        return None, [Tally.of(np.ones(len(block), np.uint64), None, 64)]

    def finalize_block(block, _, corpus):
        return pa.table({"n_rows": [len(block)], "n_everywhere": corpus.counts[0][:1]})

    docs_df = corpora.make_documents_df(spark, [(1, "same")] * 3000)
    blocks = apply_with_corpus_counts(
        docs_df,
        3000,
        parse_block,
        finalize_block,
        "n_rows long, n_everywhere long",
        blocking=BlockConfig(300),
    ).collect()
    assert len(blocks) >= 10 and all(
        row.n_rows < 400 and row.n_everywhere == 3000 for row in blocks
    )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, order):
    rng = Random(order)
    texts = [
        corpora.generate_text(rng, rng.choice([1, 2, 30, 400]), rng.choice([3, 40]))
        for _ in range(60)
    ]
    rows = corpora.with_edge_case_rows(
        [*texts, texts[3].upper(), corpora.generate_text(rng, 40_000, 900)]
    )
    model = ReferenceLanguageModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 4 != 1],
        order,
        1.5,
    )
    docs_df = corpora.with_conflicting_columns(corpora.make_documents_df(spark, rows))
    result_rows = (
        score_texts(docs_df, F.col("doc_id") % 4 != 1, order, 1.5)
        .fillna({"doc_id": -1})
        .collect()
    )
    expected = sorted(
        (-1 if doc_id is None else doc_id, *model.row(text)) for doc_id, text in rows
    )
    assert np.array(
        sorted((row.doc_id, *row[2:7]) for row in result_rows)
    ) == pytest.approx(np.array(expected), rel=1e-9)
    for context in [("start",), (b"baba",), (b"baba", b"beba"), (b"unseen", b"baba")]:
        next_token_probs = (
            model.probability((*context, word)[-order:])
            for word in [*model.vocabulary, "unknown"]
        )
        assert sum(next_token_probs) == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(spark):
    scored_df = score_texts(
        corpora.make_documents_df(spark, [(1, "a b"), (2, None)]), F.lit(False)
    )
    assert sorted(scored_df.collect()) == [
        (1, False, 3, 0, 0, 0.0, 0.0, 1.0),
        (2, False, 1, 0, 0, 0.0, 0.0, 1.0),
    ]
    assert score_texts(corpora.make_documents_df(spark, []), F.lit(True)).count() == 0


def test_outperforms_unigram_baseline_on_held_out_texts(spark, sample_root):
    held_out = (
        language_model_scores(spark, str(sample_root / "sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)

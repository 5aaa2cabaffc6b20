"""Test that corpus-wide counts are independent of hop count and message volume scales linearly."""

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stopflow.llm.arrays import NON_SPACE, split_words
from stopflow.llm.block_counts import BlockConfig, Tally, apply_with_corpus_counts
from stopflow.llm.language_model import score_texts
from tests.llm import corpora


@pytest.fixture(scope="module")
def rows():
    rng = Random(5)
    texts = [corpora.generate_text(rng, 40, 900) for _ in range(60)]
    return corpora.with_edge_case_rows(
        texts + ["a third of all rows are this one"] * 30
    )


@pytest.mark.parametrize(
    "n_blocks", [1, 2, 512, 513, 7_500, 512**2, 512**2 + 1, 25_000_000]
)
def test_hops_have_bounded_fan_in_and_about_one_bucket_per_block(n_blocks):
    hops = BlockConfig().hops(n_blocks)
    range_counts = [1, *(hop.n_ranges for hop in hops)]
    assert all(
        curr % prev == 0 and curr // prev <= 512
        for prev, curr in pairwise(range_counts)
    )
    assert all(n_blocks <= hop.n_buckets <= 1.1 * n_blocks for hop in hops)
    assert hops[-1].n_ranges == hops[-1].n_buckets and len(hops) <= 3


@pytest.mark.parametrize("fan_in", [3, 5, 512])
def test_computes_corpus_wide_word_counts(spark, rows, fan_in):
    def parse_block(block):
        words = split_words(block["text"], NON_SPACE)
        hashes = words.distinct_hashes()[words.ids]
        return words, [Tally.of(hashes, None, 64), Tally.of(hashes, None, 40)]

    def finalize_block(block, words, corpus):
        totals = [
            np.full(len(words.ids), n or 0) for n in (corpus.n_keys, corpus.total)
        ]
        tokens = words.vocabulary.take(words.ids).cast(pa.string())
        return pa.table(
            [tokens, *corpus.counts, *totals], ["word", "a", "b", "n_keys", "total"]
        )

    result_df = apply_with_corpus_counts(
        corpora.make_documents_df(spark, rows),
        19,
        parse_block,
        finalize_block,
        "word string, a long, b long, n_keys long, total long",
        with_totals=True,
        blocking=BlockConfig(block_bytes=1, fan_in=fan_in),
    )
    counts = Counter(
        word.decode() for _, text in rows for word in (text or "").encode().split()
    )
    expected = {
        (word, n, n, len(counts), counts.total()): n for word, n in counts.items()
    }
    assert corpora.to_multiset(result_df.collect()) == expected


def test_scores_are_independent_of_hop_count(spark, rows):
    docs_df = corpora.make_documents_df(spark, rows)
    is_training = F.col("doc_id") % 3 > 0
    single_hop_df, multi_hop_df = (
        score_texts(docs_df, is_training, blocking=config).select(
            "doc_id", F.round("score", 6)
        )
        for config in (BlockConfig(), BlockConfig(block_bytes=1500, fan_in=4))
    )
    assert corpora.to_multiset(multi_hop_df.collect()) == corpora.to_multiset(
        single_hop_df.collect()
    )

"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopflow.llm import jaccard_join
from stopflow.llm.arrays import lengths_to_offsets
from stopflow.llm.divide_skip import SetShard, merge_skip
from stopflow.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    similarity_classes,
)
from tests.llm import corpora

SMALL_SHARDS = SimilarityConfig(4, Fraction(85, 100), sets_per_shard=6)


def shingles(text: str | None, n_words: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - n_words + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + n_words]) for start in starts)


def jaccard(a: frozenset, b: frozenset) -> Fraction:
    return Fraction(len(a & b), len(a | b) or 1)


def reference_classes(rows: list[tuple], config: SimilarityConfig) -> list[tuple]:
    sets = [shingles(text, config.words_per_shingle) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if jaccard(sets[a], sets[b]) >= config.threshold:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        [i for (i, _), other in zip(rows, labels) if other == label and i is not None]
        for label in labels
    ]
    return [
        (row[0], len(shingle_set), min(ids, default=None))
        for row, shingle_set, ids in zip(rows, sets, member_ids)
    ]


def make_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Build clusters and chains of near-duplicates around the threshold, many sharing a passage."""
    rng, texts = Random(seed), []
    shared_passage = corpora.words(rng, 40)
    for _ in range(8):
        variants = [
            corpora.words(rng, rng.choice([3, 8, 60, 150]))
            + shared_passage * rng.randint(0, 1)
        ]
        for _ in range(rng.choice([1, 8, 45])):
            words = list(rng.choice([variants[0], variants[-1]]))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randint(0, 1)] = corpora.words(
                    rng, rng.randint(0, 1), 3
                )
            variants.append(words)
        texts += [rng.choice(" \n").join(words) for words in variants]
    rng.shuffle(texts)
    return corpora.with_edge_case_rows([*texts, texts[0].upper(), "", "ONE"])


@given(
    st.lists(st.sets(st.integers(0, 19), min_size=1), min_size=1),
    st.integers(1, 4),
    st.sets(st.integers(0, 19)),
)
@settings(deadline=None, database=None)
def test_merge_skip_matches_brute_force_counts(posting_lists, min_count, excluded):
    postings = np.concatenate([sorted(ids) for ids in posting_lists])
    offsets = lengths_to_offsets(list(map(len, posting_lists)))
    is_candidate = bytearray(entry not in excluded for entry in range(20))
    counts = sorted(Counter(postings.tolist()).items())
    actual = merge_skip(
        postings.data, list(zip(offsets, offsets[1:])), min_count, is_candidate
    )
    assert list(actual) == [
        (entry, n) for entry, n in counts if n >= min_count and is_candidate[entry]
    ]


@given(
    st.lists(st.frozensets(st.integers(-8, 8), min_size=1), min_size=1, max_size=12),
    st.integers(1, 10),
)
@settings(deadline=None, database=None)
def test_divide_skip_is_exact_and_pruning_has_no_false_negatives(
    sets, threshold_tenths
):
    threshold = Fraction(threshold_tenths, 10)
    tokens = pa.array([list(token_set) for token_set in sets], pa.list_(pa.int64()))
    shard = SetShard(np.array(list(map(len, sets))), tokens, len(sets), threshold)
    for query_index, query_set in enumerate(sets):
        expected = [
            (n, len(query_set & other))
            for n, other in enumerate(sets)
            if jaccard(query_set, other) >= threshold
        ]
        assert list(shard.search(query_index, bytearray([1] * len(sets)))) == expected
        assert all(shard.within_reach(query_index)[n] for n, _ in expected)


@pytest.mark.parametrize(
    "seed, similarity", [(1, SMALL_SHARDS), (2, SMALL_SHARDS), (3, SimilarityConfig())]
)
def test_similarity_classes_match_reference(spark, seed, similarity):
    rows = make_near_duplicate_corpus(seed)
    docs_df = corpora.with_conflicting_columns(corpora.make_documents_df(spark, rows))
    assert corpora.to_multiset(
        similarity_classes(docs_df, similarity).collect()
    ) == corpora.to_multiset(reference_classes(rows, similarity))


def test_similar_pairs_and_membership_match_brute_force(spark):
    rows = list(enumerate(text for _, text in make_near_duplicate_corpus(4)))
    canonical_ids = {shingles(text, 4): doc_id for doc_id, text in reversed(rows)}
    pairs_df, members_df = find_similar_pairs(
        corpora.make_documents_df(spark, rows), SMALL_SHARDS
    )
    scored = [
        (*sorted([canonical_ids[a], canonical_ids[b]]), jaccard(a, b))
        for a, b in combinations(canonical_ids, 2)
    ]
    expected = [
        (a, b, float(score))
        for a, b, score in scored
        if score >= SMALL_SHARDS.threshold
    ]
    assert len(expected) > 50 and corpora.to_multiset(
        pairs_df.collect()
    ) == corpora.to_multiset(expected)
    assert dict(members_df.collect()) == {
        i: canonical_ids[shingles(t, 4)] if shingles(t, 4) else i for i, t in rows
    }


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    short_doc = [f"w{n}" for n in range(23)]
    long_doc = [f"v{n}" for n in range(60_000)]
    texts = [
        short_doc,
        short_doc[:20],
        short_doc[4:],
        long_doc,
        long_doc[:-99],
        long_doc[:50_000] + short_doc,
    ]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    result_rows = (
        similarity_classes(corpora.make_documents_df(spark, rows), SMALL_SHARDS)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in result_rows] == [0, 0, 2, 3, 3, 5]


def test_large_cluster_is_sharded_and_connected_without_enumerating_pairs(
    spark, monkeypatch
):
    rng = Random(5)
    materialized = {}
    original_materialize = jaccard_join.materialize
    monkeypatch.setattr(
        jaccard_join,
        "materialize",
        lambda df, name: materialized.setdefault(name, original_materialize(df, name)),
    )
    base = corpora.words(rng, 300)
    edit_positions = (rng.randrange(300) for _ in range(600))
    rows = [
        (n, " ".join([*base[:pos], f"edit{n}", *base[pos:]]))
        for n, pos in enumerate(edit_positions)
    ]
    config = SimilarityConfig(4, Fraction(85, 100), sets_per_shard=50)
    assert {
        row.component_id
        for row in similarity_classes(
            corpora.make_documents_df(spark, rows), config
        ).collect()
    } == {0}
    assert (
        max(
            row["count"]
            for row in materialized["homes"].groupBy("shard").count().collect()
        )
        < 100
    )
    assert materialized["visits"].count() < len(rows)


def test_drop_near_duplicates_keeps_one_row_per_class_and_preserves_columns(spark):
    text = corpora.generate_text(Random(6), 80)
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (4, None),
        (5, ""),
        (3, "apart"),
    ]
    docs_df = corpora.with_conflicting_columns(corpora.make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert corpora.to_multiset(
        row[:2] for row in deduplicated_df.collect()
    ) == corpora.to_multiset([rows[1], *rows[4:]])


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(corpora.make_documents_df(spark, [])).count() == 0

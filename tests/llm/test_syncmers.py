"""Test syncmer anchors against a reference implementation, and similarity on edited texts."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopflow.llm.syncmers import Anchors, closed_syncmers, fingerprint, with_similarity
from tests.llm import corpora


def reference_anchors(text: str | None, k: int, s: int) -> list[int]:
    data = (text or "").encode()
    smers = (
        int.from_bytes(data[start : start + s].rjust(8, b"\0"), "little")
        for start in range(len(data) - s + 1)
    )
    ranks = [smer * 0x9E3779B97F4A7C15 % 2**64 >> 32 for smer in smers]
    windows = (ranks[start : start + k - s + 1] for start in range(len(data) - k + 1))
    return [
        start
        for start, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ] or [0]


@given(
    st.lists(st.none() | st.text("abé ", max_size=120), min_size=1),
    st.integers(9, 40),
    st.integers(1, 8),
)
@settings(deadline=None, database=None)
def test_anchors_match_reference_and_round_trip_through_encoding(texts, k, s):
    anchors = closed_syncmers(pa.array(texts, pa.string()), k, s)
    positions_per_text = np.split(anchors.positions, anchors.offsets[1:-1])
    assert [pos.tolist() for pos in positions_per_text] == [
        reference_anchors(text, k, s) for text in texts
    ]
    assert all(np.diff(pos).max(initial=0) <= k - s for pos in positions_per_text)
    assert all(
        map(np.array_equal, Anchors.parse(pa.array(anchors.fingerprints())), anchors)
    )


def test_anchors_are_context_independent():
    passage = corpora.generate_text(Random(1), 100)
    standalone, embedded = (
        closed_syncmers(pa.array([text]), 32, 8)
        for text in (passage, f"before {passage} after")
    )
    assert set(zip(standalone.hashes, standalone.positions + 7)) <= set(
        zip(embedded.hashes, embedded.positions)
    )


def test_similarity_approximates_fraction_of_shared_text(spark):
    rng = Random(2)
    a, b, c, d = (corpora.generate_text(rng, 400) for _ in range(4))
    long_text = corpora.generate_text(rng, 300_000)
    cases = [
        (a, a, 1),
        (None, "", 1),
        ("hi", "hi", 1),
        ("hi", "ho", 0),
        (a, b, 0),
        (a, None, 0),
        (a + b + c, a + b + d, 2 / 3),
        (a + b, b + a, 1),
        (a + b, c + a, 1 / 2),
        (a + a + a, a, 1 / 2),
        ("x" * 999, "x" * 999, 1),
        (long_text[::-1] + long_text, long_text, 2 / 3),
    ]
    docs_df = corpora.table(spark, cases, "text string, other string, expected double")
    similarity_df = with_similarity(
        fingerprint(docs_df, {"other": "other"}), "other_fingerprint", "fingerprint"
    )
    for row in similarity_df.collect():
        assert row.near_other == row.likeness == pytest.approx(row.expected, abs=0.04)


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = corpora.with_edge_case_rows(
        [corpora.generate_text(Random(seed % 3), 50) for seed in range(9)]
    )
    fingerprinted_df = fingerprint(
        corpora.with_conflicting_columns(corpora.make_documents_df(spark, rows))
    )
    corpora.assert_passes_columns_through(fingerprinted_df, {"fingerprint"})
    results = fingerprinted_df.collect()
    assert corpora.to_multiset(row[:2] for row in results) == corpora.to_multiset(rows)
    pairs = {(row.text or "", row.fingerprint) for row in results}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert fingerprint(corpora.make_documents_df(spark, [])).count() == 0
    nulls_df = corpora.table(
        spark, [(None, None), (results[0].fingerprint, None)], "a string, b string"
    )
    assert [row.likeness for row in with_similarity(nulls_df, "a", "b").collect()] == [
        0,
        0,
    ]

"""Test the FM-index and removal spans against brute-force scans."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopflow.llm.decontamination import decontaminate
from stopflow.llm.fm_index import FMIndex, suffix_array
from tests.llm import corpora

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(word.encode().lower() for word in WORD_PATTERN.findall(text or ""))


def reference_decontaminate(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple:
    doc_words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        size = min(ngram_size, len(item))
        ngrams = {
            item[start : start + size] for start in range(len(item) - size + 1) if size
        }
        for start in range(len(doc_words)):
            if doc_words[start : start + size] in ngrams:
                hit_positions |= set(range(start, start + size))
                matched_ids |= {str(item_id)} - {"None"}
    word_spans = [match.span() for match in WORD_PATTERN.finditer(text or "")]
    clean_text = text
    for pos in sorted(hit_positions, reverse=True):
        start = (
            word_spans[pos - 1][1] if pos - 1 in hit_positions else word_spans[pos][0]
        )
        clean_text = clean_text[:start] + clean_text[word_spans[pos][1] :]
    return len(doc_words), len(hit_positions), tuple(sorted(matched_ids)), clean_text


def make_benchmark_df(spark, items):
    return corpora.table(spark, items, "item_id long, text string")


@given(
    st.lists(st.integers(1, 5), max_size=150),
    st.lists(st.integers(1, 5), min_size=1, max_size=4),
)
@settings(deadline=None, database=None)
def test_fm_index_locates_all_occurrences(text, phrase):
    text = [5, *text]
    terminated = [*text, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    index = FMIndex(np.array(text), sample_every=4)
    (start,), (end,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(start, end))) == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_decontaminate_matches_reference(spark, block_bytes):
    rng = Random(1)
    items = [
        (item_id, corpora.generate_text(rng, rng.randint(4, 12), 4))
        for item_id in range(8, 16)
    ]
    items += [
        (1, "ÉTÉ été x y"),
        (2, None),
        (3, "..."),
        (None, "One"),
        items[0],
        (9, "same number"),
    ]
    separators = [" ", ", ", " é ", "\n", "_"]
    texts = [
        "".join(
            rng.choice([word, word.upper()]) + rng.choice(separators)
            for word in corpora.words(rng, 60, 4)
        )
        for _ in range(60)
    ]
    rows = corpora.with_edge_case_rows(
        [*texts, items[0][1], items[1][1] + " " + items[2][1]]
    )
    result_rows = decontaminate(
        corpora.make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        5,
        block_bytes,
    ).collect()
    assert sum(row.n_hit > 0 for row in result_rows) > 20
    actual = (
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.clean_text)
        for r in result_rows
    )
    expected = (
        (doc_id, *reference_decontaminate(text, items, 5)) for doc_id, text in rows
    )
    assert corpora.to_multiset(actual) == corpora.to_multiset(expected)


def test_respects_document_boundaries_and_does_not_truncate_long_texts(spark):
    long_prefix = "é la " * 800_000
    docs_df = corpora.make_documents_df(
        spark, [(0, "x alpha"), (1, "beta y"), (2, long_prefix + "Alpha, beta!")]
    ).coalesce(1)
    result_rows = (
        decontaminate(docs_df, make_benchmark_df(spark, [(1, "alpha beta")]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_hit for row in result_rows] == [0, 0, 2]
    assert result_rows[2].spans == [
        (len(long_prefix), len(long_prefix) + 11, 1_600_000, 2)
    ]


def test_handles_conflicting_columns_and_empty_inputs(spark):
    docs_df = corpora.make_documents_df(spark, [(0, "a b"), (1, None)])
    benchmark_df = make_benchmark_df(spark, [(1, "a")])
    result_df = decontaminate(
        corpora.with_conflicting_columns(docs_df),
        corpora.with_conflicting_columns(benchmark_df),
    )
    corpora.assert_passes_columns_through(result_df, {"spans", "n_words", "item_ids"})
    assert "Exchange" not in corpora.get_physical_plan(result_df)
    assert [
        row.n_hit
        for row in decontaminate(docs_df, make_benchmark_df(spark, [])).collect()
    ] == [0, 0]
    assert (
        decontaminate(corpora.make_documents_df(spark, []), benchmark_df).count() == 0
    )

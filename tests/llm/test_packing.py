"""Test that packing round-trips exactly, and check the cutting-stock solver against brute force."""

import os
from collections import Counter, defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stopflow.llm import packing
from stopflow.llm.cutting_stock import find_best_pattern, plan_bins, solve_relaxation
from stopflow.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tests.llm import corpora


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_lengths_df(spark, lengths):
    return corpora.table(spark, list(enumerate(lengths)), "doc_id long, length long")


@given(st.dictionaries(st.integers(2, 12), st.floats(-1, 1), min_size=1, max_size=4))
@settings(deadline=None, database=None)
def test_knapsack_finds_highest_value_pattern(price_by_size):
    sizes = np.array(list(price_by_size))
    prices = np.array(list(price_by_size.values()))
    feasible = [
        counts
        for counts in product(range(7), repeat=len(sizes))
        if sizes @ counts <= 12
    ]
    pattern = find_best_pattern(sizes, prices, 12)
    assert sizes @ pattern <= 12
    assert prices @ pattern == pytest.approx(
        max(prices @ counts for counts in feasible)
    )


def test_column_generation_reaches_known_optimum():
    """The paper-roll example in Chvátal's Linear Programming has LP optimum 452.25 (integer: 453)."""
    sizes = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211])
    patterns, bins = solve_relaxation(sizes, demand, 100, gap=0)
    assert bins.sum() == pytest.approx(452.25) and patterns @ bins == pytest.approx(
        demand
    )
    assert (
        sum(plan_bins(dict(zip(sizes.tolist(), demand.tolist())), 100, gap=0).values())
        == 453
    )


@given(
    st.dictionaries(
        st.integers(1, 40), st.one_of(st.integers(0, 9), st.integers(0, 10**11))
    )
)
@settings(deadline=None, database=None)
def test_bin_plan_meets_demand_exactly(demand):
    supplied = Counter()
    for pattern, n_bins in plan_bins(demand, 40).items():
        assert n_bins > 0 and 0 < sum(size * count for size, count in pattern) <= 40
        supplied.update({size: count * n_bins for size, count in pattern})
    assert supplied == +Counter(demand)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_round_trip_through_packed_sequences(spark, name):
    rng = Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    texts = [corpora.generate_text(rng, rng.randint(1, 90)) for _ in range(80)]
    texts += [
        "a " * 63,
        "a " * 127,
        corpora.generate_text(rng, 30_000),
        "It's ΟΔΟΣ é ́J̌<|endoftext|>x",
    ]
    rows = corpora.with_edge_case_rows(texts)
    docs_df = corpora.with_conflicting_columns(corpora.make_documents_df(spark, rows))
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, tokenizer_file(name), 2, 64), 64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 0, 64).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual, token_counts = [], defaultdict(int)
    for piece in packed_df.orderBy("sequence_id", "offset").collect():
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        actual.append((piece.doc_id, piece.start, piece.doc_tokens, *ids.tolist()))
    assert all(
        len(row.ids) == 256 and row.n_tokens == token_counts[seq_id] <= 64
        for seq_id, row in sequences.items()
    )
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert corpora.to_multiset(actual) == corpora.to_multiset(
        (doc_id, start, len(ids), *ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    )


def test_packing_has_low_padding_and_is_independent_of_partitioning(spark):
    rng = Random(2)
    lengths = [min(int(rng.lognormvariate(6.5, 1)) + 1, 4096) for _ in range(4000)] + [
        700
    ] * 2000
    packed_rows = pack_pieces(make_lengths_df(spark, lengths)).collect()
    assert sum(lengths) / (4096 * len({row.sequence_id for row in packed_rows})) > 0.985
    assert corpora.to_multiset(
        pack_pieces(make_lengths_df(spark, lengths).repartition(3)).collect()
    ) == corpora.to_multiset(packed_rows)


def test_packs_duplicate_pieces_exceeding_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_TASK", 100)
    packed_rows = pack_pieces(spark.range(3000).selectExpr("1024L AS length")).collect()
    assert sorted(row[1:] for row in packed_rows) == list(
        product(range(750), range(0, 4096, 1024))
    )


@pytest.mark.parametrize("length", [None, -1, 4097])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="needs a length"):
        pack_pieces(make_lengths_df(spark, [5, length]))


def test_handles_conflicting_columns_and_empty_input(spark):
    packed_df = pack_pieces(
        corpora.with_conflicting_columns(make_lengths_df(spark, [5, 9]))
    )
    corpora.assert_passes_columns_through(packed_df, {"offset", "sequence_id"})
    assert (
        pack_pieces(
            tokenize_and_split(
                corpora.make_documents_df(spark, []), tokenizer_file(), 2
            )
        ).count()
        == 0
    )

"""Test that shards are balanced, complete and independent of input partitioning."""

from collections import Counter, defaultdict
from random import Random

import pytest

from stopflow.llm.sharding import assign_shards, write_shards
from tests.llm import corpora


def make_corpus(n_texts: int) -> list[str]:
    rng = Random(1)
    return [
        f"{i} é {corpora.generate_text(rng, rng.randint(0, 30))}"
        for i in range(n_texts)
    ]


def shard_and_validate(spark, rows, n_shards, **options):
    sharded_rows = assign_shards(
        corpora.make_documents_df(spark, rows), n_shards, **options
    ).collect()
    assert corpora.to_multiset(row[:2] for row in sharded_rows) == corpora.to_multiset(
        rows
    )
    slots_by_shard = defaultdict(list)
    for row in sharded_rows:
        assert (
            row.size == len((row.text or "").encode()) + 1 and 0 <= row.shard < n_shards
        )
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sharded_rows


@pytest.mark.parametrize("n_copies, n_repeats", [(0, 0), (3000, 0), (0, 3000)])
def test_shard_boundaries_are_within_half_max_document_size_of_target(
    spark, n_copies, n_repeats
):
    rows = corpora.with_edge_case_rows(
        make_corpus(6000) + ["the same text again and again, " * 3] * n_copies
    )
    rows += [(None, "the very same row, " * 5)] * n_repeats
    sharded_rows = shard_and_validate(spark, rows, 7, tolerance=0)
    total_size = sum(row.size for row in sharded_rows)
    max_size = max(row.size for row in sharded_rows)
    for shard in range(1, 7):
        cumulative_size = sum(row.size for row in sharded_rows if row.shard < shard)
        assert abs(cumulative_size - shard * total_size / 7) <= max_size / 2


def test_small_duplicate_groups_are_contiguous_in_one_shard(spark):
    positions_by_text = defaultdict(list)
    for row in shard_and_validate(
        spark, list(enumerate(make_corpus(2000) * 3)), 16, tolerance=0
    ):
        positions_by_text[row.text].append((row.shard, row.slot))
    assert all(
        max(group) == (min(group)[0], min(group)[1] + 2)
        for group in positions_by_text.values()
    )


def test_text_larger_than_shard_is_not_split(spark):
    shard_and_validate(spark, corpora.with_edge_case_rows(["x" * 3_000_000, "y"]), 16)


def test_sharding_uses_one_native_shuffle_and_is_independent_of_partitioning(
    spark, tmp_path
):
    docs_df = corpora.make_documents_df(
        spark, corpora.with_edge_case_rows(make_corpus(500))
    )
    sharded_df = assign_shards(docs_df, 4)
    assert (
        not corpora.uses_python_workers(sharded_df)
        and corpora.get_physical_plan(sharded_df).count("Exchange hash") == 1
    )
    write_shards(assign_shards(docs_df.repartition(5), 4), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards")).select(*sharded_df.columns)
    assert Counter(stored_df.collect()) == Counter(sharded_df.collect())


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = corpora.with_conflicting_columns(
        corpora.make_documents_df(spark, [(1, "a"), (2, "b")])
    )
    corpora.assert_passes_columns_through(
        assign_shards(docs_df, 2), {"size", "shard", "slot"}
    )
    assert assign_shards(corpora.make_documents_df(spark, []), 16).count() == 0


def test_large_duplicate_group_does_not_add_a_join_per_pass(spark):
    rows = list(enumerate(make_corpus(2000) + ["the same text again and again"] * 6000))
    sharded_df = assign_shards(corpora.make_documents_df(spark, rows), 7, tolerance=0)
    assert corpora.get_physical_plan(sharded_df).count("LeftOuter") == 1

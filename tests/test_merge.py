"""Tests for upserting new files into a long table that is too large to broadcast."""

import re

from stopflow import scaling, schemas
from stopflow.operators.versions import keep_latest_versions
from stopflow.plans import updates
from tests.builders import count, table


def make_counts_df(spark, *records):
    """Build synthetic counts for a single day from (stop_id, file_id, boardings) tuples."""
    rows = (
        dict(zip(["stop_id", "file_id", "boardings"], record)) for record in records
    )
    return table(
        spark, schemas.LONG_TABLE, [count("2025-09-02", **row) for row in rows]
    )


def test_long_table_scan_respects_split_size(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "long")
    updates.store_counts(
        make_counts_df(spark, ("a", 0, 1)), updates.long_table(spark, path)
    )
    monkeypatch.setattr(scaling, "SPLIT_BYTES", 1024, raising=False)
    stored_df = updates.long_table(spark, path).read()
    assert stored_df.rdd.getNumPartitions() > 1
    assert [row.dataset_month[16:] for row in stored_df.collect()] == ["_2025-09-01"]


def test_records_are_sorted_by_hash_and_matched_by_identity(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", -1)
    incoming_df = make_counts_df(
        spark, ("b", 1, 3), ("c", 1, 4), ("c", 2, 5), ("d", 1, 6)
    )
    keep_latest_versions(incoming_df).explain()
    plan = capsys.readouterr().out
    assert re.search(r"SortMergeJoin \[identity_hash#\w+, (cast\()?identity#", plan)
    target = updates.long_table(spark, str(tmp_path / "long"))
    updates.store_counts(make_counts_df(spark, *[("a", 0, 1), ("b", 0, 2)] * 2), target)
    updates.upsert_counts(incoming_df, target)
    assert sorted(target.read().select("stop_id", "boardings", "origin").collect()) == [
        ("a", 1, "kept"),
        ("a", 1, "kept"),
        ("b", 3, "updated"),
        ("c", 5, "inserted"),
        ("d", 6, "inserted"),
    ]

"""Check that task count grows with the counts table while task size stays bounded."""

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stopflow import scaling
from stopflow.registry import QUERIES
from stopflow.sources.tables import TABLE_SCHEMAS, Tables
from tests.builders import make_arrow_table, count, make_dataset, make_gtfs_stop
from tests.comparing import STATEMENTS, assert_matches_sql

SPLIT_BYTES = 4096

STOP_COUNT_QUERIES = [
    "segment_passenger_miles",
    "enrich_stop_attributes",
    "rollup_to_stop",
    "stop_ridership_history",
    "refresh_release",
    "record_id",
    "stream_corrections",
]


@pytest.fixture
def folder(tmp_path, monkeypatch) -> str:
    """Write synthetic tables whose counts span a dozen tiny input splits; return the directory."""
    count_rows = [
        count(
            "2025-09-02",
            stop_id=str(n % 7),
            trip_id=str(n // 6),
            stop_sequence=n,
            boardings=n,
        )
        for n in range(180)
    ]
    count_rows[-1]["received_at"] = count_rows[-1]["received_at"].replace(month=12)
    rows_by_table = {
        "stop_counts": count_rows,
        "agency_datasets": [make_dataset()],
        "gtfs_stops": [
            make_gtfs_stop(str(n), f"Stop {n}", lat=34 + n / 100) for n in range(7)
        ],
    }
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            tmp_path / f"{name}.parquet",
            10,
        )
    monkeypatch.setattr(scaling, "SPLIT_BYTES", SPLIT_BYTES, raising=False)
    return str(tmp_path)


def overwrite_table(
    data_dir: str, name: str, rows: list[dict], row_group_size: int
) -> None:
    path = f"{data_dir}/{name}.parquet"
    pq.write_table(make_arrow_table(TABLE_SCHEMAS[name], rows), path, row_group_size)


def make_duplicated_counts(n_rows: int) -> list[dict]:
    """Build count rows that each appear twice, some with a null stop_id or boardings."""
    return 2 * [
        count(
            f"2025-09-0{1 + n % 9}",
            stop_id=str(n) if n % 5 else None,
            boardings=n % 7 or None,
        )
        for n in range(n_rows // 2)
    ]


def get_max_partition_rows(df) -> int:
    return max(Counter(df.select(F.spark_partition_id()).collect()).values())


def test_scan_and_shuffle_partitions_scale_with_input_size(spark, folder, capsys):
    original_conf = spark.conf.getAll
    counts_df = Tables(spark, folder).counts
    n_splits = math.ceil(scaling.estimate_size_bytes(counts_df) / SPLIT_BYTES)
    counts_df.groupBy("stop_id").count().explain()
    n_partitions = int(
        re.search(r"hashpartitioning\(.*?, (\d+)\)", capsys.readouterr().out)[1]
    )
    assert min(counts_df.rdd.getNumPartitions(), n_partitions) >= n_splits > 8
    assert (
        counts_df.sparkSession.conf.get("spark.sql.session.timeZone")
        == "America/Los_Angeles"
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("name", STOP_COUNT_QUERIES)
def test_query_result_retains_max_partition_bytes(spark, folder, name):
    result_df = QUERIES[name](spark, folder)
    assert result_df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes") == str(
        SPLIT_BYTES
    )
    assert_matches_sql(result_df.columns, result_df.collect(), STATEMENTS[name], folder)


def test_highly_compressed_counts_are_split_by_row_count(spark, folder, monkeypatch):
    overwrite_table(folder, "stop_counts", make_duplicated_counts(6000), 500)
    n_bytes = scaling.estimate_size_bytes(Tables(spark, folder).counts)
    monkeypatch.setattr(scaling, "SPLIT_BYTES", n_bytes - 1)
    monkeypatch.setattr(scaling, "SPLIT_ROWS", 250, raising=False)
    counts_df = Tables(spark, folder).counts
    assert get_max_partition_rows(counts_df) == 500


def test_oversized_counts_row_group_is_split_across_tasks(spark, folder, monkeypatch):
    overwrite_table(folder, "stop_counts", make_duplicated_counts(1000), 1000)
    monkeypatch.setattr(scaling, "MAX_SCAN_ROWS", 300, raising=False)
    tables = Tables(spark, folder)
    assert get_max_partition_rows(tables.counts) <= 300
    source_df = spark.read.parquet(tables.path("stop_counts"))
    assert Counter(tables.counts.collect()) == Counter(source_df.collect())
    result_df = QUERIES["rollup_to_stop"](spark, folder)
    assert_matches_sql(
        result_df.columns, result_df.collect(), STATEMENTS["rollup_to_stop"], folder
    )


def test_ridership_history_reads_gtfs_stops_in_bounded_partitions(
    spark, folder, monkeypatch
):
    stops = [
        make_gtfs_stop(str(n % 900), f"Stop {n}", lat=34 + n / 1000)
        for n in range(1000)
    ]
    name_only_rows = [
        count("2025-08-04", stop_id=None, stop_name=f"stop {n}")
        for n in range(0, 1000, 9)
    ]
    overwrite_table(folder, "gtfs_stops", stops, 1000)
    overwrite_table(
        folder, "stop_counts", make_duplicated_counts(600) + name_only_rows, 1000
    )
    monkeypatch.setattr(scaling, "MAX_SCAN_ROWS", 300, raising=False)
    assert get_max_partition_rows(Tables(spark, folder).gtfs_stops) <= 300
    name = "stop_ridership_history"
    result_df = QUERIES[name](spark, folder)
    assert_matches_sql(result_df.columns, result_df.collect(), STATEMENTS[name], folder)


def test_shuffle_partitions_scale_with_rows_for_compressed_counts(
    spark, folder, monkeypatch, capsys
):
    overwrite_table(folder, "stop_counts", make_duplicated_counts(6000), 500)
    n_bytes = scaling.estimate_size_bytes(Tables(spark, folder).counts)
    monkeypatch.setattr(scaling, "SPLIT_BYTES", n_bytes - 1)
    monkeypatch.setattr(scaling, "SPLIT_ROWS", 250, raising=False)
    result_df = QUERIES["record_id"](spark, folder)
    result_df.explain()
    assert set(
        re.findall(r"hashpartitioning\(.*?, (\d+)\)", capsys.readouterr().out)
    ) == {"24"}
    assert_matches_sql(
        result_df.columns, result_df.collect(), STATEMENTS["record_id"], folder
    )

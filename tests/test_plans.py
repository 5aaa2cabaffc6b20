"""Tests for query plan properties that affect scalability on large clusters."""

import re

import pytest
from pyspark.sql import functions as F

from stopflow import scaling
from stopflow.operators.averages import AveragingRules
from stopflow.operators.catalog import attach_catalog
from stopflow.operators.queries import build_release_from_tables
from stopflow.plans.stages import release_stage
from stopflow.registry import QUERIES
from stopflow.sources import sheets
from stopflow.sources.tables import Tables
from stopflow.storage import materialize, get_checkpoint_dir
from tests.builders import table
from tests.comparing import STATEMENTS, assert_matches_sql


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Plan queries as if every table were too large to broadcast."""
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(scaling, "BYTES_PER_TASK", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_extract_uses_predicate_pushdown_and_column_pruning(spark, data_dir, plan):
    plan_text = plan(QUERIES["extract_paths_filtered"](spark, data_dir))
    pushed_filters, read_schema = (
        re.search(f"{key}: (.*)", plan_text)[1]
        for key in ("PushedFilters", "ReadSchema")
    )
    assert (
        "GreaterThanOrEqual(service_date" in pushed_filters
        and "IsNull(shape_key)" in pushed_filters
    )
    assert "route_id" not in read_schema
    assert "Exchange" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "ridership_grid",
        "reproject_points",
        "scan_geojson",
        "stops_along_shapes",
        "scan_csv",
    ],
)
def test_geometry_and_release_avoid_python_udfs_and_use_equi_joins(
    spark, data_dir, plan, name
):
    plan_text = plan(QUERIES[name](spark, data_dir))
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan_text)


def test_release_prunes_unselected_stop_columns(spark, data_dir, plan):
    averages = build_release_from_tables(Tables(spark, data_dir)).select(
        "stop_key", "avg_daily_boardings"
    )
    assert "stop_lat" not in plan(averages)


def test_release_scans_counts_once(spark, data_dir, tmp_path):
    tables = Tables(spark, data_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    counts = tables.counts.mapInArrow(count_rows, tables.counts.schema)
    release_stage(
        counts, tables.datasets, tables.gtfs_stops, AveragingRules(), str(tmp_path)
    ).collect()
    assert rows_read.value == tables.counts.count()


def test_manifest_is_broadcast_only_within_size_threshold(
    spark, data_dir, plan, request
):
    tables = Tables(spark, data_dir)
    assert "Broadcast" in plan(attach_catalog(tables.counts, tables.datasets))
    request.getfixturevalue("nothing_is_small")
    assert "Broadcast" not in plan(build_release_from_tables(tables))


@pytest.mark.parametrize(
    "name",
    [
        "avg_daily_stop_ridership",
        "enrich_stop_attributes",
        "path_deviation",
        "enrich_as_of",
    ],
)
def test_results_do_not_depend_on_broadcasts(spark, data_dir, nothing_is_small, name):
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result.columns, result.collect(), STATEMENTS[name], data_dir)


def test_large_file_is_distributed_across_partitions(spark):
    content = b"n,padding\n" + b"".join(
        b"%d,%s\n" % (n, b"x" * 90) for n in range(50_000)
    )
    files = table(
        spark, "file_id long, file_name string, content binary", [(1, "a.csv", content)]
    )
    records = sheets.explode_sheet_records(sheets.decode_files(files, []))
    assert records.filter(F.col("cells")[0] == F.col("row_no") - 2).count() == 50_000
    assert records.select(F.spark_partition_id()).distinct().count() > 1


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_join_without_hot_keys_is_not_salted(spark, nothing_is_small, plan):
    df = table(spark, "key long", [(1,), (1,), (2,), (None,)])
    lookup = table(spark, "key long, name string, n long", [(1, "one", 2)])
    joined = scaling.salted_left_join(df, lookup, ["key"], "n")
    assert "salt" not in plan(joined)
    assert joined.orderBy("key").collect() == [
        (None, None),
        (1, "one"),
        (1, "one"),
        (2, None),
    ]

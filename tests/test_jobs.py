"""Tests for batch job output, including idempotency and recovery from partial failures."""

from datetime import date, datetime
from itertools import permutations
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from stopflow import schemas
from stopflow.operators.averages import AveragingRules
from stopflow.operators.checks import CheckFailed
from stopflow.operators.release import build_stop_ridership
from stopflow.plans import collection, ledger, stages, updates
from stopflow.registry import QUERIES
from stopflow.sinks.stored_table import StoredTable
from stopflow.sinks.tabular import write_parquet
from stopflow.sources.delimited import load_catalog, load_release
from stopflow.sources.tables import TABLE_SCHEMAS
from tests.builders import make_arrow_table, count, make_dataset, make_gtfs_stop, table
from tests.comparing import assert_same_rows


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def test_collection_resumes_after_failure_and_restarts_on_new_files(spark, home, run):
    command = (
        "collect --source @landing --manifest @manifest --gtfs-stops @gtfs --work @work"
    )

    def run_and_read_release() -> list:
        run(f"{command} --target @public")
        release = load_release(spark, f"{home}/public/{stages.PUBLIC_RELEASE}")
        return release.select("stop_name", "avg_daily_boardings").collect()

    with patch.object(
        stages, "require_same_count", side_effect=SimulatedJobFailure
    ), pytest.raises(SimulatedJobFailure):
        run_and_read_release()
    with patch.object(collection, "checked_records", side_effect=SimulatedJobFailure):
        assert run_and_read_release() == [("Main St", 15.0)]
    quarantine = pq.read_table(next(home.glob("work/*/standardized/quarantine")))
    assert sorted(quarantine["reason"].to_pylist()) == ["bad_period", "unreadable"]
    assert (
        load_catalog(spark, f"{home}/public/{stages.PUBLIC_CATALOG}")
        .first()
        .stop_name_from_gtfs
    )

    (home / "landing/bus/revised.csv").write_text("Date,Stop ID,Ons\n2025-09-02,1,40\n")
    assert run_and_read_release() == [("Main St", 30.0)]


def test_ledger_recovers_from_failure_and_loads_each_file_once(spark, home):
    datasets = table(spark, schemas.AGENCY_DATASETS, [make_dataset()])
    store = f"{home}/store"

    def load() -> int:
        return ledger.load_new_files(f"{home}/landing", datasets, store)

    with patch.object(
        ledger, "write_parquet", side_effect=SimulatedJobFailure
    ), pytest.raises(SimulatedJobFailure):
        load()
    assert load() == 3
    original = home / "landing/bus/Counts, by stop (1).csv"
    original.with_name("again.csv").write_bytes(original.read_bytes())
    assert [load(), load()] == [1, 0]
    assert_same_rows(
        ledger.read_ledger(spark, store).select("status", "n_rows").collect(),
        [("loaded", 1), ("loaded", 1), ("refused", 0), ("duplicate", 0)],
    )
    assert ledger.read_long_table(spark, store).count() == 2


@pytest.mark.parametrize("before", ["nothing", "file", "partitions"])
def test_dataset_overwrite_removes_stale_output(spark, tmp_path, before):
    target = tmp_path / "counts"
    df = table(spark, "n int, year int", [(1, 2024), (2, 2025)])
    if before == "file":
        target.write_text("old")
    elif before == "partitions":
        write_parquet(df, str(target), ["year"])
    write_parquet(df.filter("year = 2025"), str(target), ["year"])
    assert [partition_dir.name for partition_dir in target.glob("year=*")] == [
        "year=2025"
    ]


@pytest.mark.parametrize(
    "name",
    [
        "ingest_new_files",
        "feed_stop_versions",
        "export_geoparquet",
        "geojson_to_geoparquet",
    ],
)
def test_jobs_handle_empty_tables(spark, tmp_path, name):
    for table_name, schema in TABLE_SCHEMAS.items():
        pq.write_table(make_arrow_table(schema, []), tmp_path / f"{table_name}.parquet")
    assert QUERIES[name](spark, str(tmp_path)).isEmpty()


def test_load_catalog_resolves_columns_by_name_and_parses_int_and_float_flags(
    spark, tmp_path
):
    cells = dict.fromkeys(reversed(schemas.CATALOG.names), "")
    cells |= dict(
        dataset_id="007", stop_name_from_gtfs="0", stop_coords_from_gtfs="1.0"
    )
    path = tmp_path / "catalog, final.csv"
    path.write_text(f",{','.join(cells)}\n0,{','.join(cells.values())}\n")
    row = load_catalog(spark, str(path)).first().asDict()
    assert list(row) == schemas.CATALOG.names
    non_null = {name: value for name, value in row.items() if value is not None}
    assert non_null == dict(
        dataset_id="007", stop_name_from_gtfs=False, stop_coords_from_gtfs=True
    )


def test_release_with_duplicate_ids_is_not_published(spark, tmp_path):
    release = table(spark, schemas.RELEASE, [dict(record_id="A")] * 2)
    stages.store_privately(
        release, table(spark, schemas.CATALOG, []), f"{tmp_path}/private"
    )
    with pytest.raises(CheckFailed, match="record_id"):
        stages.publish_stage(spark, f"{tmp_path}/private", f"{tmp_path}/public")
    assert not (tmp_path / "public").exists()


def test_interrupted_update_is_replayed_from_journal(spark, tmp_path):
    df = table(spark, "n int, part int", [(1, 1), (2, 2), (3, 3)])
    target = StoredTable(spark, f"{tmp_path}/table", df.schema, "part")
    target.create(df)
    untouched_files = list(tmp_path.glob("table/part=3/*"))
    with patch.object(
        StoredTable, "_apply", side_effect=SimulatedJobFailure
    ), pytest.raises(SimulatedJobFailure):
        target.replace(["1", "2"], table(spark, df.schema, [(10, 1)]), version=0)
    target.replace(["1"], table(spark, df.schema, [(99, 1)]), version=0)
    assert_same_rows(target.read().collect(), [(10, 1), (3, 3)])
    assert list(tmp_path.glob("table/part=3/*")) == untouched_files


def test_upsert_counts_is_idempotent(spark, tmp_path):
    target = updates.long_table(spark, f"{tmp_path}/long")
    existing_rows = [
        count("2025-08-01", boardings=1),
        *[count("2025-09-02", boardings=2)] * 2,
    ]
    days = "2025-09-02", "2025-10-01"
    incoming_rows = [count(day, file_id=n, boardings=n) for day in days for n in (5, 6)]
    updates.store_counts(table(spark, schemas.STOP_COUNTS, existing_rows), target)
    for _ in range(2):
        updates.upsert_counts(table(spark, schemas.LONG_TABLE, incoming_rows), target)
        assert_same_rows(
            target.read().select("origin", "boardings").collect(),
            [("kept", 1.0), ("updated", 6.0), ("inserted", 6.0)],
        )


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(spark, tmp_path):
    late_arrival = datetime(2025, 11, 1)
    existing_rows = [
        count("2025-09-02", boardings=1, dataset_name=name) for name in ("bus", "van")
    ]
    rows = [*existing_rows, count("2025-09-03", boardings=3, received_at=late_arrival)]
    counts = table(spark, schemas.STOP_COUNTS, rows)
    datasets = table(
        spark, schemas.AGENCY_DATASETS, [make_dataset("bus"), make_dataset("van")]
    )
    inputs = datasets, table(spark, schemas.GTFS_STOPS, []), AveragingRules()
    target = updates.release_table(spark, f"{tmp_path}/release")
    log_path = f"{tmp_path}/log"
    updates.store_release(
        build_stop_ridership(table(spark, schemas.STOP_COUNTS, existing_rows), *inputs),
        target,
    )

    updates.refresh_stored_release(
        counts, *inputs, target, log_path, since=late_arrival
    )
    assert updates.refresh_stored_release(counts, *inputs, target, log_path).isEmpty()
    assert sorted(pq.read_table(log_path)["change_type"].to_pylist()) == [
        "deleted",
        "inserted",
    ]
    assert_same_rows(
        target.read().to(schemas.RELEASE).collect(),
        build_stop_ridership(counts, *inputs).to(schemas.RELEASE).collect(),
    )


def test_merge_snapshots_is_idempotent(spark, tmp_path):
    january, march, may = (date(2025, month, 1) for month in (1, 3, 5))
    history = updates.stop_history_table(spark, f"{tmp_path}/history")
    for day, stop_id in ((january, "1"), (march, "2"), (march, "2"), (may, "1")):
        snapshot = [make_gtfs_stop(stop_id, "Main St", gtfs_snapshot_date=day)]
        updates.merge_snapshots(table(spark, schemas.GTFS_STOPS, snapshot), history)
    assert_same_rows(
        history.read()
        .select("stop_id", "version_no", "valid_from", "valid_to")
        .collect(),
        [("1", 1, january, march), ("2", 1, march, may), ("1", 2, may, None)],
    )


@pytest.mark.parametrize("order", list(permutations(range(3)))[1::2])
def test_merge_snapshots_is_order_independent(spark, tmp_path, order):
    days = january, march, may = [date(2025, month, 1) for month in (1, 3, 5)]
    history = updates.stop_history_table(spark, f"{tmp_path}/history")
    for index in order:
        names = {"renamed": "ABA"[index], "steady": "A"} | (
            {} if index == 1 else {"paused": "A"}
        )
        snapshot = [
            make_gtfs_stop(*stop, gtfs_snapshot_date=days[index])
            for stop in names.items()
        ]
        updates.merge_snapshots(table(spark, schemas.GTFS_STOPS, snapshot), history)
    assert_same_rows(
        history.read()
        .select("stop_id", "version_no", "stop_name", "valid_from", "valid_to")
        .collect(),
        [
            ("renamed", 1, "A", january, march),
            ("renamed", 2, "B", march, may),
            ("renamed", 3, "A", may, None),
            ("steady", 1, "A", january, None),
            ("paused", 1, "A", january, march),
            ("paused", 2, "A", may, None),
        ],
    )


def test_late_arriving_row_does_not_rewrite_other_datasets(spark, tmp_path):
    target = updates.long_table(spark, f"{tmp_path}/long")
    existing_rows = [count("2025-09-02", dataset_name=name) for name in ("bus", "van")]
    updates.store_counts(table(spark, schemas.STOP_COUNTS, existing_rows), target)

    def get_files() -> dict:
        return dict(
            target.read().selectExpr("dataset_name", "input_file_name()").collect()
        )

    before = get_files()
    updates.upsert_counts(
        table(spark, schemas.LONG_TABLE, [count("2025-09-03", file_id=1)]), target
    )
    assert get_files()["van"] == before["van"] and get_files()["bus"] != before["bus"]


def test_collect_again_is_idempotent_and_preserves_release_on_failure(spark, home, run):
    existing_rows = [
        count("2025-09-02", boardings=99),
        count("2025-09-04", boardings=60, stop_id=None, stop_name="M [1]"),
    ]
    updates.store_counts(
        table(spark, schemas.STOP_COUNTS, existing_rows),
        updates.long_table(spark, f"{home}/long"),
    )
    inputs = (
        "--source @landing --long-table @long --manifest @manifest --gtfs-stops @gtfs"
    )

    def collect_again() -> None:
        run(f"collect-again {inputs} --work @work --target @public --aliases bus=parts")

    def read_published_rows() -> list:
        release = load_release(spark, f"{home}/public/{stages.PUBLIC_RELEASE}")
        catalog = load_catalog(spark, f"{home}/public/{stages.PUBLIC_CATALOG}")
        return (
            release.join(catalog, "dataset_id")
            .select("avg_daily_boardings", "end_date_collected")
            .collect()
        )

    for _ in range(2):
        collect_again()
        assert read_published_rows() == [(30.0, date(2025, 9, 4))]
    (home / "landing/bus/later.csv").write_text("Date,Stop ID,Ons\n2025-09-05,1,2\n")
    with patch.object(
        stages, "write_indexed_catalog", side_effect=SimulatedJobFailure
    ), pytest.raises(SimulatedJobFailure):
        collect_again()
    assert read_published_rows() == [(30.0, date(2025, 9, 4))]

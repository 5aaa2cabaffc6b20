"""Check that streaming output is unaffected by micro-batch boundaries and crash recovery."""

from datetime import datetime, timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stopflow import schemas, storage
from stopflow.operators.feeds import select_feed_stops
from stopflow.sinks.merged_table import MergedTable
from stopflow.streaming import counts, runner, submissions, taps
from tests.builders import make_arrow_table, count, make_dataset, make_gtfs_stop, table
from tests.comparing import assert_same_rows

MAY = ("2025-05-01", "2025-05-31")
JUNE = ("2025-06-01", "2025-06-30")
BASE_TAP_TIME = datetime(2025, 10, 20, 23, 30)


def crash_and_restart(start_query) -> None:
    """Fail a query after it writes a batch but before it checkpoints, then restart it."""
    original_set_mark = storage.set_mark

    def set_mark_and_fail(spark, directory, marker):
        original_set_mark(spark, directory, marker)
        if not marker.endswith("staged"):
            raise RuntimeError("killed")

    with patch.object(storage, "set_mark", set_mark_and_fail):
        with pytest.raises(StreamingQueryException, match="killed"):
            start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a query once per batch, crashing and restarting the last run. Return its storage path."""

    def run_batches(schema, batches, start_query) -> str:
        input_dir = tmp_path / "inbox"
        store_dir = f"{tmp_path}/store"
        input_dir.mkdir()
        stream_df = runner.read_parquet_stream(spark, str(input_dir), schema)
        for batch_number, rows in enumerate(batches, start=1):
            pq.write_table(
                make_arrow_table(schema, rows), input_dir / f"{batch_number}.parquet"
            )
            if batch_number < len(batches):
                start_query(stream_df, store_dir).awaitTermination()
        crash_and_restart(lambda: start_query(stream_df, store_dir))
        return store_dir

    return run_batches


@pytest.fixture
def datasets(spark):
    return table(spark, schemas.AGENCY_DATASETS, [make_dataset("bus", "total")])


def make_tap(tap_id: int, offset_minutes: int, **fields) -> dict:
    tapped_at = BASE_TAP_TIME + timedelta(minutes=offset_minutes)
    return (
        dict(tap_id=tap_id, dataset_name="gate", tapped_at=tapped_at, card_id=1)
        | fields
    )


def test_hourly_taps_drop_duplicates_and_include_late_data(spark, deliver):
    batches = [
        [make_tap(1, 0), make_tap(2, 20_000)],
        [make_tap(1, 0), make_tap(3, 1, riders=4)],
    ]
    store_dir = deliver(schemas.FARE_TAPS, batches, taps.start_hourly)
    hourly_df = taps.hourly_table(spark, store_dir).read()
    assert_same_rows(
        hourly_df.select("n_transactions", "ridership").collect(), [(2, 5), (1, 1)]
    )


def test_late_tap_merges_two_journeys_across_midnight(spark, deliver):
    endpoints = [
        make_tap(1, 0, stop_id="a", route_id="7"),
        make_tap(2, 120, route_id="7"),
    ]
    batches = [endpoints, [endpoints[0]], [make_tap(3, 60, stop_id="b", route_id="8")]]
    store_dir = deliver(schemas.FARE_TAPS, batches, taps.start_journeys)
    journeys_df = taps.flatten_journeys(taps.journey_table(spark, store_dir).read())
    assert journeys_df.collect() == [
        ("gate", 1, BASE_TAP_TIME, endpoints[1]["tapped_at"], "a", None, 3, 2)
    ]


def test_day_split_across_batches_is_counted_once(spark, deliver, datasets):
    feed_stops_df = select_feed_stops(
        datasets, table(spark, schemas.GTFS_STOPS, [make_gtfs_stop("1", "Main St")])
    )
    batches = [
        [count("2025-07-31", boardings=4)],
        [count("2025-07-31", boardings=6), count("2025-07-01", boardings=20)],
    ]
    store_dir = deliver(
        schemas.STOP_COUNTS,
        batches,
        lambda df, store_dir: counts.start_stop_averages(
            df, feed_stops_df, [], store_dir
        ),
    )
    averages_df = counts.averages_table(spark, store_dir).read()
    assert [row[4:7] for row in averages_df.collect()] == [("Main St", 2, 15.0)]


def test_latest_period_ignores_late_rows_from_older_periods(spark, deliver, datasets):
    old_row = count(*MAY, stop_id="2", boardings=1)
    new_row = count(*JUNE, boardings=5)
    store_dir = deliver(
        schemas.STOP_COUNTS,
        [[old_row], [new_row], [old_row, new_row]],
        lambda df, store_dir: counts.start_latest_period(df, datasets, store_dir),
    )
    latest_df = counts.latest_period_table(spark, store_dir).read()
    assert latest_df.select("stop_key", "n_records", "boardings").collect() == [
        ("id:1", 2, 10.0)
    ]


def test_out_of_order_version_does_not_overwrite_newer_record(spark, deliver, datasets):
    correction = count(*MAY, boardings=None, received_at=datetime(2025, 12, 1))
    store_dir = deliver(
        schemas.STOP_COUNTS,
        [[correction], [count(*MAY, boardings=9)]],
        lambda df, store_dir: counts.start_corrections(df, datasets, store_dir),
    )
    current_df = counts.current_records_table(spark, store_dir).read()
    assert current_df.select("boardings", "n_versions").collect() == [(None, 2)]


def test_landing_files_are_standardized_exactly_once(spark, datasets, tmp_path):
    landing_dir = tmp_path / "landing"
    store_dir = f"{tmp_path}/store"
    (landing_dir / "bus").mkdir(parents=True)

    def start_query():
        uploads = runner.watch_landing(spark, str(landing_dir), store_dir)
        return submissions.start_submissions(uploads, datasets, store_dir)

    (landing_dir / "bus/_first.csv").write_text("Date,Ons\n2025-09-02,1\n")
    (landing_dir / "bus/colliding.csv").write_text("Ons,ONS\n1,2\n")
    start_query().awaitTermination()
    (landing_dir / "bus/second, 10:30.csv").write_text("Date,Ons\n2025-01-02,2\n")
    (landing_dir / "bus/empty.csv").touch()
    crash_and_restart(start_query)

    stats_df = submissions.dataset_stats_table(spark, store_dir).read()
    assert stats_df.select("n_files", "n_records", "boardings").collect() == [
        (2, 2, 3.0)
    ]
    assert pq.read_table(f"{store_dir}/long").num_rows == 2
    reasons = pq.read_table(f"{store_dir}/quarantine")["reason"].to_pylist()
    assert sorted(reasons) == ["bad_header", "unreadable"]


def test_upsert_keeps_existing_files_and_compaction_preserves_data(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    def make_batch(batch_id: int):
        return table(spark, "key int, n long", [(0, 1 << batch_id), (batch_id + 1, 1)])

    totals = MergedTable(
        spark, str(tmp_path), make_batch(0).schema, sum_by_key, fan_in=3
    )
    assert totals.read().isEmpty()
    for batch_id in range(11):
        files_before = set(tmp_path.glob("level-*/*/*.parquet"))
        with patch.object(storage, "set_mark", side_effect=OSError), pytest.raises(
            OSError
        ):
            totals.upsert(make_batch(batch_id), batch_id)
        assert totals.read().count() == batch_id + (batch_id > 0)
        for _ in range(2):
            totals.upsert(make_batch(batch_id), batch_id)
        assert batch_id > 2 or files_before < set(tmp_path.glob("level-*/*/*.parquet"))
        assert dict(totals.read().collect()) == dict.fromkeys(
            range(batch_id + 2), 1
        ) | {0: (2 << batch_id) - 1}
    assert len({file.rpartition("/")[0] for file in totals.read().inputFiles()}) == 3

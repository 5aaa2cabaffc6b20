"""Tests for model accuracy on held-out data and the absence of data leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from stopflow import schemas
from stopflow.models import forecast, headers, matcher, queries, regional, uncounted
from stopflow.operators.feeds import select_feed_stops
from stopflow.operators.release import build_stop_ridership
from stopflow.sources.tables import Tables
from tests import by_hand
from tests.builders import count, make_dataset, make_gtfs_stop, table
from tests.comparing import assert_same_rows


@pytest.fixture
def sample(sample_root) -> str:
    return str(sample_root / "sf0.01")


def make_date_range(start: date, n_days: int) -> list[date]:
    return [start + timedelta(offset) for offset in range(n_days)]


def test_forecast_outperforms_mean_baseline(spark, sample):
    error = forecast.evaluate_forecast(queries.forecast_stop_boardings(spark, sample))
    assert error.n_days >= 1000
    assert error.model <= 0.8 * error.baseline


def test_forecast_ignores_future_counts_and_outliers(spark):
    forecast_start = date(2025, 10, 18)
    train_days = make_date_range(forecast_start - timedelta(28), 28)
    rows = [count(str(day), boardings=10.0 * day.weekday() - 10) for day in train_days]
    rows += [
        count(str(day), boardings=9999) for day in (train_days[-1], forecast_start)
    ]
    rows += [count(str(day), stop_id="too new", boardings=1) for day in train_days[:13]]
    predictions = forecast.forecast_stop_boardings(
        table(spark, schemas.STOP_COUNTS, rows), [], forecast_start
    )
    expected = [
        (
            "id:1",
            day,
            9999.0 if day == forecast_start else None,
            max(10.0 * day.weekday() - 10, 0.0),
        )
        for day in make_date_range(forecast_start, 14)
    ]
    columns = ["stop_key", "service_date", "actual", "predicted"]
    assert_same_rows(predictions.select(columns).collect(), expected)


def test_uncounted_stop_estimates_outperform_baseline(spark, sample):
    estimates = queries.estimate_uncounted_stops(spark, sample)
    error = uncounted.evaluate_estimates(estimates)
    assert error.n_stops >= 80
    assert error.model <= 0.5 * error.baseline
    assert all(0 <= row.predicted < float("inf") for row in estimates.collect())


@pytest.mark.parametrize("n_train", [0, 1, 20])
def test_estimates_do_not_depend_on_test_counts(spark, n_train):
    schema = (
        "dataset_name string, stop_id string, split string, actual double, "
        + ", ".join(f"{feature} double" for feature in uncounted.FEATURES)
    )

    def predict(test_count: float) -> list:
        train_rows = [
            ("bus", f"{n}", "train", 3.0 * n, np.log1p(n), 1, 0) for n in range(n_train)
        ]
        scoring_rows = [
            ("bus", "t", "test", test_count, 2, 1, 0),
            ("van", "u", "uncounted", None, 0, 0, 1),
        ]
        estimates = uncounted.estimate_boardings(
            table(spark, schema, train_rows + scoring_rows)
        )
        return estimates.select("stop_id", "predicted").collect()

    predictions = predict(1)
    assert all(row.predicted >= 0 for row in predictions)
    assert_same_rows(predictions, predict(1e6))


def test_week_clusters_have_low_within_cluster_variance(spark, sample):
    rows = queries.stop_week_clusters(spark, sample).collect()
    profiles, labels = (
        np.array([row[name] for row in rows]) for name in ("profile", "cluster_id")
    )
    assert len(rows) >= 50 and set(labels) == {0, 1, 2, 3}
    assert profiles.sum(axis=1) == pytest.approx(1)
    within_var = sum(
        profiles[labels == k].var(axis=0).sum() * (labels == k).mean() for k in range(4)
    )
    assert within_var <= 0.4 * profiles.var(axis=0).sum()


def test_matcher_recovers_held_out_ids(spark, sample):
    matches = queries.learned_stop_matcher(spark, sample)
    accuracy = matcher.evaluate_matches(matches)
    assert accuracy.n_stops >= 100 and accuracy.share >= 0.9
    for row in matches.collect():
        assert (
            row.confidence is None
            if row.predicted_stop_id is None
            else 0 <= row.confidence <= 1
        )


def test_matcher_uses_name_and_coordinates_not_id(spark):
    stops = [make_gtfs_stop("1", "Main St"), make_gtfs_stop("4", "Harbour Road", 35.0)]
    feed = select_feed_stops(
        table(spark, schemas.AGENCY_DATASETS, [make_dataset()]),
        table(spark, schemas.GTFS_STOPS, stops),
    )
    rows = [
        count("2025-09-02", stop_id="1", stop_name="Harbor Road [1]"),
        count("2025-09-02", stop_id="4", stop_lat=34.0001, stop_lon=-118.0),
        count("2025-09-02", stop_id=None, stop_name="Elsewhere"),
        count("2025-09-02", stop_id="no details"),
    ]
    matches = matcher.match_stops(table(spark, schemas.STOP_COUNTS, rows), feed)
    assert_same_rows(
        matches.select("stop_key", "split", "predicted_stop_id").collect(),
        [
            ("id:1", "test", "4"),
            ("id:4", "test", "1"),
            ("name:elsewhere", "unmatched", None),
        ],
    )


def test_header_mapping_generalizes_to_held_out_agencies(spark, sample):
    tables = Tables(spark, sample)
    held_out = by_hand.read_rows(sample, "agency_datasets")[::4]
    expected = {
        (row["dataset_name"], by_hand.normalize_header(header)): field
        for row in held_out
        for field, header in row["headers"].items()
        if header
    }
    train_df = tables.datasets.filter(
        ~F.col("dataset_name").isin([name for name, _ in expected])
    )
    rows = headers.suggest_header_mapping(tables.uploads, train_df).collect()
    is_correct = [
        row.suggested_field == expected[row[:2]] for row in rows if row[:2] in expected
    ]
    assert len(is_correct) >= 30 and np.mean(is_correct) >= 0.8
    assert {row.suggested_field for row in rows if row.header == "checkers_note"} == {
        None
    }


def test_regional_estimate_matches_known_annual_total(spark):
    def true_boardings(day: date) -> float:
        return (130 if day.month < 7 else 70) * 1.1 ** (
            (day - date(2025, 7, 2)).days / 365.25
        )

    def make_count(name: str, stop_id: str, day: date, error: float) -> dict:
        ons, offs = (true_boardings(day) * factor for factor in (1 - error, 1 + error))
        return count(
            str(day), dataset_name=name, stop_id=stop_id, boardings=ons, alightings=offs
        )

    rows = [
        make_count("bus", "1", day, 0) for day in make_date_range(date(2023, 1, 1), 731)
    ]
    rows += [
        make_count("van", "2", day, 0.2)
        for day in make_date_range(date(2022, 9, 1), 30)
    ]
    scheduled_stops = [
        dict(
            gtfs_dataset_name="feed",
            stop_id=stop_id,
            service_date=date(2025, 9, 2),
            n_trips=10,
        )
        for stop_id in "123"
    ]
    counts = table(spark, schemas.STOP_COUNTS, rows)
    datasets = table(
        spark, schemas.AGENCY_DATASETS, [make_dataset("bus"), make_dataset("van")]
    )
    release = build_stop_ridership(
        counts, datasets, table(spark, schemas.GTFS_STOPS, [])
    )
    estimates = regional.estimate_regional_ridership(
        release,
        counts,
        datasets,
        table(spark, schemas.SCHEDULED_STOPS, scheduled_stops),
        [],
        2025,
    )
    total = 3 * sum(map(true_boardings, make_date_range(date(2025, 1, 1), 365)))
    actual = {row.dataset_name: row.estimated_boardings for row in estimates.collect()}
    assert actual == pytest.approx(
        {None: total, "bus": total / 2, "van": total / 2}, rel=0.02
    )


def test_missing_day_types_are_imputed_from_regional_ratios_not_zero_filled(spark):
    averages = {
        "complete": dict(weekday=100, weekend=50),
        "one Tuesday": dict(weekday=10),
        "null average": dict(weekday=None, weekend=5),
        "only all": dict(all=6),
        "mixed": dict(weekday=10, all=12),
    }
    base_row = dict(
        dataset_name="bus", start_date=date(2025, 9, 1), end_date=date(2025, 9, 7)
    )
    rows = [
        base_row | dict(stop_key=stop, day_type=day_type, avg_daily_boardings=average)
        for stop, stop_averages in averages.items()
        for day_type, average in stop_averages.items()
    ]
    release = table(
        spark,
        schemas.extend_schema(
            schemas.RELEASE, dataset_name=schemas.TEXT, stop_key=schemas.TEXT
        ),
        rows,
    )
    actual = {
        row.stop_key: row.unadjusted_boardings
        for row in regional.annualize_boardings(release, 2025, []).collect()
    }
    daily = dict(zip(averages, [(100, 50), (10, 5), (10, 5), (7, 3.5), (10, 7)]))
    assert actual == pytest.approx(
        {
            stop: 261 * weekday + 104 * weekend
            for stop, (weekday, weekend) in daily.items()
        }
    )


def test_applies_all_learned_rewrites(spark):
    examples = [
        (f"{side} long{n}", f"{side} l{n}")
        for n in range(300)
        for side in ("east", "west")
    ]
    rewrites = matcher.learn_rewrites(
        table(spark, "name string, true_name string", examples)
    )
    names = table(
        spark, "name string", [(f"north long{n} long{n}",) for n in range(301)]
    )
    actual = dict(matcher.rewrite_names(names, rewrites).collect())
    assert actual == {f"north long{n} long{n}": f"north l{n} l{n}" for n in range(300)}


def test_saved_metrics_match_returned_predictions(spark, sample, tmp_path):
    test_rows = (
        queries.learned_stop_matcher(spark, sample, f"{tmp_path}/scores")
        .filter("split = 'test'")
        .collect()
    )
    accuracy = np.mean(
        [row.stop_key == f"id:{row.predicted_stop_id}" for row in test_rows]
    )
    metrics = spark.read.parquet(f"{tmp_path}/scores").select("figure", "value")
    assert dict(metrics.collect()) == pytest.approx(
        {"n_stops": len(test_rows), "share": accuracy}
    )

"""Test the agency file queries against a row-by-row reference implementation in plain Python."""

import hashlib
import struct
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest

from stopflow import schemas
from stopflow.functions.sql import to_albers_metres
from stopflow.plans.sql import AVG_DAILY_STOP_RIDERSHIP
from stopflow.registry import QUERIES
from tests import by_hand
from tests.comparing import assert_same_rows, connect


@pytest.fixture
def check(spark, data_dir):
    """Compare a query result with expected rows: tuples, or dicts with at least its columns."""

    def assert_query_matches(query_name, expected):
        result_df = QUERIES[query_name](spark, data_dir)
        expected_rows = [
            [r[c] for c in result_df.columns] if isinstance(r, dict) else r
            for r in expected
        ]
        assert expected_rows
        assert_same_rows(result_df.collect(), expected_rows)

    return assert_query_matches


@pytest.fixture
def files(data_dir):
    return by_hand.submissions(data_dir)


def _iter_expected_records(data_dir, extension, rename_column=str, header_filter=bool):
    for upload in by_hand.read_rows(data_dir, "agency_files"):
        if upload["file_name"].lower().endswith(extension):
            header, records = by_hand.read_file(upload)
            if header and header_filter(
                header := [rename_column(name) for name in header]
            ):
                for row_no, cells in records:
                    yield upload | dict(
                        row_no=row_no, cells=by_hand.label_cells(header, cells)
                    )


def test_snakecase_columns_matches_reference(check, data_dir):
    headers = [
        by_hand.read_file(row)[0] for row in by_hand.read_rows(data_dir, "agency_files")
    ]
    name_counts = Counter(name for header in headers for name in header or [])
    check(
        "snakecase_columns",
        [(name, by_hand.normalize_header(name), n) for name, n in name_counts.items()],
    )


def test_standardized_rows_match_reference(check, files):
    check("standardize_submissions", [row for file in files for row in file.rows])


def test_standardization_steps_match_reference(check, files, data_dir):
    check(
        "drop_timepoints",
        [row for f in files for row in f.texts if row["point_role"] != "T"],
    )
    check("conform_schema", [row for file in files for row in file.typed])
    check("wide_to_long", [row for file in files if file.is_wide for row in file.rows])
    existing = [
        row | dict(file_id=None) for row in by_hand.read_rows(data_dir, "stop_counts")
    ]
    check("union_agencies", existing + [row for file in files for row in file.rows])


def test_submission_rejects_match_reference(check, files):
    expected = []
    for file in files:
        reason_counts = Counter([file.refusal, *(row["reason"] for row in file.typed)])
        expected += [
            file.upload | dict(reason=reason, n=n)
            for reason, n in reason_counts.items()
            if reason
        ]
    check("submission_rejects", expected)


def test_header_drift_matches_reference(check, files):
    received_times = defaultdict(list)
    for file in files:
        for name in file.expected_header ^ set(file.header):
            drift_type = "missing" if name in file.expected_header else "unmapped"
            received_times[file.upload["dataset_name"], name, drift_type].append(
                file.upload["received_at"]
            )
    check(
        "header_drift",
        [
            (*key, len(times), min(times), max(times))
            for key, times in received_times.items()
        ],
    )


def test_ingestion_ledger_matches_reference(check, files):
    first_file_ids, expected = {}, []
    for file in files:
        file_id, dataset_name, content = (
            file.upload[k] for k in ("file_id", "dataset_name", "content")
        )
        first_file_id = first_file_ids.setdefault((dataset_name, content), file_id)
        outcome = "refused" if file.refusal else "loaded", None, len(file.rows)
        outcome = (
            outcome if first_file_id == file_id else ("duplicate", first_file_id, 0)
        )
        expected.append(
            (file_id, dataset_name, hashlib.sha256(content).hexdigest(), *outcome)
        )
    check("ingest_new_files", expected)


def test_resubmissions_are_upserted_into_long_table(check, data_dir):
    existing = by_hand.read_rows(data_dir, "stop_counts")
    incoming = by_hand.get_latest_rows(data_dir)
    existing_keys, incoming_keys = (
        set(map(by_hand.identity, rows)) for rows in (existing, incoming)
    )
    merged = [
        ("kept", row) for row in existing if by_hand.identity(row) not in incoming_keys
    ]
    merged += [
        ("updated" if by_hand.identity(row) in existing_keys else "inserted", row)
        for row in incoming
    ]
    rows_by_period = defaultdict(list)
    for action, row in merged:
        rows_by_period[row["dataset_name"], row["start_date"], row["end_date"]].append(
            (action, row)
        )
    expected = []
    for period, rows in rows_by_period.items():
        action_counts = Counter(action for action, _ in rows)
        totals = [
            by_hand.total(row[name] for _, row in rows)
            for name in by_hand.NUMERIC_COLUMNS[2:]
        ]
        expected.append(
            (
                *period,
                action_counts["kept"],
                action_counts["updated"],
                action_counts["inserted"],
                *totals,
            )
        )
    check("merge_resubmissions", expected)


def test_streamed_dataset_aggregates_match_reference(check, files):
    rows_by_dataset = defaultdict(list)
    for row in (row for file in files for row in file.rows):
        rows_by_dataset[row["dataset_name"]].append(row)
    expected = [
        dict(
            dataset_name=name,
            n_files=len({row["file_id"] for row in rows}),
            n_records=len(rows),
            start_date_collected=min(row["start_date"] for row in rows),
            end_date_collected=max(row["end_date"] for row in rows),
            boardings=by_hand.total(row["boardings"] for row in rows),
            **{
                f"{f}_exists": any(r[f] is not None for r in rows)
                for f in schemas.TRACKED_FIELDS
            },
        )
        for name, rows in rows_by_dataset.items()
    ]
    check("stream_submissions", expected)


def _expected_column_profile(cells: list[str], is_id: bool) -> tuple:
    timestamps = [
        datetime.fromisoformat(cell)
        for cell in cells
        if isinstance(cell, by_hand.DateCell)
    ]
    numbers = [number for number in map(by_hand.number, cells) if number is not None]
    strings = [cell.strip(" ") for cell in cells]
    if not is_id and not any(
        text[0] == "0" and text[1:2].isdigit() for text in strings
    ):
        if 2 * len(timestamps) > len(cells):
            return (
                "timestamp_ntz",
                len(timestamps),
                len(cells) - len(timestamps),
                None,
                min(timestamps),
                max(timestamps),
                None,
            )
        if 2 * len(numbers) > len(cells):
            return (
                "double",
                len(numbers),
                len(cells) - len(numbers),
                sum(numbers),
                None,
                None,
                None,
            )
    return "string", len(cells), 0, None, None, None, min(strings, default=None)


def test_geojson_layers_convert_to_projected_geoparquet(check, data_dir):
    connection, expected = connect(data_dir), []

    def project_ring(ring: list) -> np.ndarray:
        relation = connection.from_arrow(
            pa.table(
                list(np.array([position[:2] for position in ring], float).T),
                ["stop_lon", "stop_lat"],
            )
        )
        return np.array(relation.select(f"unnest({to_albers_metres()})").fetchall())

    def compute_area(ring: np.ndarray) -> float:
        return abs(np.trapezoid(*(ring - ring[0]).T))

    for layer, properties, geometry in by_hand.read_map_features(data_dir):
        geometry_type, parts, metrics = (
            geometry.get("type"),
            geometry.get("coordinates") or [],
            [None] * 9,
        )
        for _ in range(
            dict(Point=3, LineString=2, Polygon=1).get(geometry_type, 0) if parts else 0
        ):
            parts = [parts]
        positions = [position for part in parts for ring in part for position in ring]
        if positions and all(
            -125 <= position[0] <= -114 and 32 <= position[1] <= 43
            for position in positions
        ):
            rings = [
                (1 if n == 0 else -1, project_ring(ring))
                for part in parts
                for n, ring in enumerate(part)
            ]
            points = np.vstack([ring for _, ring in rings])
            is_polygon = geometry_type.endswith("Polygon")
            length = sum(np.hypot(*np.diff(ring, axis=0).T).sum() for _, ring in rings)
            measurements = (
                *points.min(0),
                *points.max(0),
                length,
                is_polygon * sum(sign * compute_area(ring) for sign, ring in rings),
            )
            metrics = [
                geometry_type,
                is_polygon * len(rings),
                len(points),
                *map(float, measurements),
            ]
        expected.append(
            (layer, *map(properties.get, schemas.LAYER_PROPERTIES.names), *metrics)
        )
    check("geojson_to_geoparquet", expected)

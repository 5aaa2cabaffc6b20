"""End-to-end tests for the CLI commands."""

import json

import pyarrow.parquet as pq
import pytest

from stopflow import schemas
from stopflow.plans import stages
from stopflow.registry import QUERIES
from stopflow.sources.tables import Tables
from stopflow.sources.warehouse import register_table


def test_stages_run_individually(home, run):
    run("standardize --source @landing --manifest @manifest --target @out")
    for stage in ("enrich", "release", "catalog"):
        run(
            f"{stage} --counts @out/long --manifest @manifest --gtfs-stops @gtfs --target @out"
        )
    assert (
        pq.read_table(home / "out/counts")["stop_name"].to_pylist() == ["Main St"] * 2
    )
    release_lines = (
        next(home.glob(f"out/{stages.PUBLIC_RELEASE}/*.csv")).read_text().splitlines()
    )
    assert release_lines[0].split(",") == schemas.RELEASE.names
    catalog_lines = (
        next(home.glob(f"out/{stages.PUBLIC_CATALOG}/*.csv")).read_text().splitlines()
    )
    assert catalog_lines[1].endswith("2026-01-14,feed,1,1,0,0,0,1,0,0,0,1,0,0")


def test_ingest_derives_target_names_from_sources(home, run):
    for command in ("ingest-csv", "ingest-excel", "ingest-sites"):
        run(f"{command} --source @landing --target @{command}")
    by_stop = pq.read_table(home / "ingest-csv/bus_by_stop")
    assert by_stop.column_names[2:] == ["date", "ons", "stop_id"]
    assert pq.read_table(home / "ingest-csv/refused")["file_name"].to_pylist() == [
        "empty.csv"
    ]
    converted = pq.read_table(home / "ingest-excel/workbooks/bus/v1.2.parquet")
    assert converted.select(["Date", "Ons"]).to_pylist() == [
        {"Date": "2025-09-03", "Ons": "20"}
    ]
    sites_metadata = pq.read_metadata(
        home / "ingest-sites/sites/bus/sites/clinics.parquet"
    )
    assert b"geo" in sites_metadata.metadata


def test_incremental_commands_create_missing_tables(home, run):
    run("load-new --source @landing --manifest @manifest --target @loads")
    run("merge --counts @loads/long --target @long")
    run(
        "refresh --counts @long --manifest @manifest --gtfs-stops @gtfs --target @now --log @log"
    )
    assert pq.read_table(home / "now")["avg_daily_boardings"].to_pylist() == [15.0]
    run("stop-history --gtfs-stops @gtfs --target @history")
    assert pq.read_table(home / "history")["version_no"].to_pylist() == [1]


def test_csv_round_trips_through_geojson(home, run):
    (home / "stops, new.csv").write_text("Stop ID,Lon.,Lat.\n007,-118.5,34.5\n")
    run(
        "export --source '@stops, new.csv' --lon-lat lon_ lat_ --format geojson --target @maps/new"
    )
    (home / "maps/empty.geojson").touch()
    run(
        "import-geojson --source @maps --properties 'stop_id string' --target @back --log @broken"
    )
    (feature,) = pq.read_table(home / "back").to_pylist()
    assert feature["stop_id"] == "007"
    assert json.loads(feature["geometry"]["coordinates"]) == [-118.5, 34.5]
    assert pq.read_table(home / "broken")["source_file"].to_pylist() == [
        "empty.geojson"
    ]


def test_extract_writes_projected_geoparquet(spark, data_dir, home, run):
    table_name = ".".join(register_table(Tables(spark, data_dir), "scheduled_stops"))
    options = "--columns stop_id pt_geom --where 'n_trips > 0' --wkt-column pt_geom --crs EPSG:3310"
    run(f"extract --table {table_name} {options} --target @served")
    assert pq.read_table(home / "served.parquet").column_names == [
        "stop_id",
        "geometry",
    ]


def test_stream_processes_available_files_and_stops(home, run):
    run(
        "stream --name submissions --source @landing --manifest @manifest --target @store"
    )
    assert pq.read_table(home / "store/facts")["boardings"].to_pylist() == [30.0]
    with pytest.raises(SystemExit, match="--manifest"):
        run("stream --name submissions --source @landing --target @store")


def test_queries_are_listed_and_run_by_name(data_dir, home, run, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    run(f"query --name collection_window --data {data_dir} --target @windows.csv")
    assert next(home.glob("windows.csv/*.csv")).read_text().startswith("dataset_name,")
    with pytest.raises(SystemExit, match="--replace"):
        run(f"query --name collection_window --data {data_dir} --target @landing")
    with pytest.raises(SystemExit, match="unknown query"):
        run(f"query --name nothing --data {data_dir}")

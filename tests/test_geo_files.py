"""Tests for geospatial exports, using independent readers so reader bugs can't mask writer bugs."""

import json
import struct
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stopflow import schemas, storage
from stopflow.functions.projection import ALBERS_METRES
from stopflow.functions.shapes import geometry_metrics, geometry_parts
from stopflow.operators import geo
from stopflow.sinks.geojson import write_geojson
from stopflow.sinks.geoparquet import geoparquet_path, write_geoparquet
from stopflow.sources import geojson
from stopflow.sources.geoparquet import read_geoparquet
from tests.builders import table


@pytest.fixture
def points(spark):
    def build(n: int, partitions: int):
        df = spark.range(n, numPartitions=partitions).withColumns(
            {
                "stop_lon": F.lit(-118.0),
                "stop_lat": F.when(F.col("id") > 0, F.lit(34.1)),
            }
        )
        return geo.points_from_lonlat(df)

    return build


@pytest.mark.parametrize(("n", "partitions"), [(0, 1), (2, 4), (8, 1), (19, 2)])
def test_geojson_export_overwrites_with_one_collection_per_file(
    points, tmp_path, n, partitions
):
    write_geojson(points(50, 6), str(tmp_path), "maps/stops.geojson")
    write_geojson(
        points(n, partitions), str(tmp_path), "maps/stops", features_per_collection=4
    )
    files = [
        json.loads(f.read_text()) for f in tmp_path.glob("maps/stops.geojson/*.geojson")
    ]
    assert {file["type"] for file in files} == {"FeatureCollection"}
    assert max(len(file["features"]) for file in files) <= 4
    features = [feature for file in files for feature in file["features"]]
    assert sorted(feature["properties"]["id"] for feature in features) == list(range(n))
    for feature in features:
        point = {"type": "Point", "coordinates": [-118.0, 34.1]}
        assert feature["geometry"] == (
            point if feature["properties"]["stop_lat"] else None
        )


def test_geojson_export_rejects_unknown_types_and_projected_points(points, tmp_path):
    with pytest.raises(ValueError, match="unknown GeoJSON type"):
        write_geojson(points(1, 1), str(tmp_path), "stops", "shp")
    with pytest.raises(ValueError, match="EPSG:4326"):
        write_geojson(
            geo.reproject(points(1, 1), ALBERS_METRES), str(tmp_path), "stops"
        )


@pytest.mark.parametrize("name", ["zones, (v1.2)", "zones, (v1.2).geojsonl"])
def test_reports_malformed_lines_and_reads_valid_lines(spark, tmp_path, name):
    # The malformed line is synthetic test data.
    lines = [
        '{"type": "Feature", "properties": {"population": "many", "name": "a"}}',
        "",
        '{"ty',
    ]
    (tmp_path / "zones, (v1.2).geojsonl").write_text("\n".join(lines))
    (tmp_path / "other.geojsonl").write_text(lines[0])
    documents = geojson.read_documents(spark, str(tmp_path), geojson.LINES, name)
    features = geojson.parse_features(
        documents, schemas.LAYER_PROPERTIES, geojson.LINES
    )
    assert features.select("name", "population").collect() == [("a", None)]
    malformed_df = geojson.broken_documents(documents, geojson.LINES)
    assert malformed_df.collect() == [("zones, (v1.2).geojsonl", lines[2])]


def test_geoparquet_export_writes_geo_metadata_and_removes_stale_files(
    spark, points, tmp_path
):
    output_dir = str(tmp_path / "my exports")
    write_geoparquet(points(50, 6), output_dir, "maps/stops")
    projected = geo.reproject(points(3, 2), ALBERS_METRES)
    path = write_geoparquet(
        projected, output_dir, "maps/stops.parquet", compression="zstd"
    )
    assert path == f"{output_dir}/maps/stops.parquet"

    wkb_values = pq.read_table(path).sort_by("id")["geometry"].to_pylist()
    point = projected.filter("id = 1").first().geometry
    assert wkb_values == [None, *[struct.pack("<BIdd", 1, 1, *point)] * 2]
    for file in Path(path).iterdir():
        geo_metadata = json.loads(pq.read_metadata(file).metadata[b"geo"])
        column = geo_metadata["columns"][geo_metadata["primary_column"]]
        assert column["encoding"] == "WKB"
        assert column["crs"]["id"] == {"authority": "EPSG", "code": 3310}
    assert geo.crs_of(read_geoparquet(spark, path)) == ALBERS_METRES


def test_task_retries_do_not_duplicate_features(points, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    stops = points(30, 3)
    flaky_df = geo.with_geometry(
        stops.mapInArrow(fail_once, stops.schema), F.col("geometry")
    )
    assert (
        pq.read_table(write_geoparquet(flaky_df, str(tmp_path), "stops")).num_rows == 30
    )
    files = Path(write_geojson(flaky_df, str(tmp_path), "stops")).glob("*.geojson")
    assert sum(len(json.loads(file.read_text())["features"]) for file in files) == 30


def test_geoparquet_export_rejects_directory_with_unrelated_files(points, tmp_path):
    (tmp_path / "stops.parquet").mkdir()
    (tmp_path / "stops.parquet" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_geoparquet(points(1, 1), str(tmp_path), "stops")


@pytest.mark.parametrize("write", [write_geoparquet, write_geojson])
def test_failed_export_preserves_previous_output(points, tmp_path, write):
    path = Path(write(points(40, 4), str(tmp_path), "stops"))
    before = {file: file.read_bytes() for file in path.iterdir()}
    failing_df = points(40, 2).withColumn(
        "id", F.when(F.col("id") < 30, 1).otherwise(F.raise_error("lost"))
    )
    with pytest.raises(PySparkException, match="lost"):
        write(failing_df, str(tmp_path), "stops")
    assert {file: file.read_bytes() for file in path.iterdir()} == before


def test_partial_replace_is_rolled_back(spark, tmp_path):
    original_rename = storage.rename

    def fail_on_second_file(spark, source, target):
        if "_draft" in source and source.endswith("b"):
            raise OSError("no space")
        original_rename(spark, source, target)

    for name in "ab":
        (tmp_path / name).write_text("old")
    with patch.object(storage, "rename", fail_on_second_file), pytest.raises(OSError):
        with storage.replacing(spark, str(tmp_path)) as staging_dir:
            for name in "ab":
                Path(staging_dir, name).write_text("new")
    assert [(tmp_path / name).read_text() for name in "ab"] == ["old", "old"]


def test_dotted_export_names_do_not_collide():
    names = [
        "shapes_2025.09",
        "shapes_2025.09.parquet",
        "shapes_2025.10",
        "maps/a.b.geojson",
    ]
    paths = ["x/shapes_2025.09.parquet"] * 2 + [
        "x/shapes_2025.10.parquet",
        "x/maps/a.b.parquet",
    ]
    assert [geoparquet_path("x", name) for name in names] == paths


@pytest.mark.parametrize("name", ["zones [2]", "_zones {a,b}* 10:30.geojson"])
def test_layer_name_is_not_treated_as_glob(spark, tmp_path, name):
    layer = dict(
        type="FeatureCollection",
        features=[dict(type="Feature", properties=dict(name=name))],
    )
    Path(geojson.geojson_path(str(tmp_path), name, geojson.COLLECTION)).write_text(
        json.dumps(layer)
    )
    features = geojson.read_geojson(
        spark, str(tmp_path), schemas.LAYER_PROPERTIES, name=name
    )
    assert [row.name for row in features.collect()] == [name]


def test_converts_geojson_geometry_types_to_wkb(spark, home, run):
    ring = [[-118.0, 34.0], [-117.5, 34.0], [-118.0, 34.125], [-118.0, 34.0]]
    positions = struct.pack("<I8d", 4, *sum(ring, []))
    point = struct.pack("<BIdd", 1, 1, *ring[0])
    polygon = struct.pack("<BII", 1, 3, 2) + positions * 2
    cases = [
        ("Point", [*ring[0], 12.5], point),
        ("LineString", ring, struct.pack("<BI", 1, 2) + positions),
        ("Polygon", [ring, ring], polygon),
        ("MultiPoint", ring[:1], struct.pack("<BII", 1, 4, 1) + point),
        (
            "MultiPolygon",
            [[ring, ring]] * 2,
            struct.pack("<BII", 1, 6, 2) + polygon * 2,
        ),
        ("LineString", [ring[0], [0, 0]], None),
        ("Polygon", [], None),
        ("Polygon", ring, None),
    ]
    features = [
        dict(
            type="Feature",
            properties=dict(n=n),
            geometry=dict(type=kind, coordinates=coordinates),
        )
        for n, (kind, coordinates, _) in enumerate(cases)
    ]
    (home / "layers").mkdir()
    (home / "layers/a.geojson").write_text(
        json.dumps(dict(type="FeatureCollection", features=features[:3]))
    )
    (home / "layers/b.geojsonl").write_text("\n".join(map(json.dumps, features[3:])))
    (home / "layers/empty.geojson").touch()
    run("convert-geojson --source @layers --properties 'n int' --target @map")
    assert pq.read_table(home / "map/features.parquet").sort_by("n")[
        "geometry"
    ].to_pylist() == [c[2] for c in cases]
    assert pq.read_table(home / "map/damaged")["source_file"].to_pylist() == [
        "empty.geojson"
    ]
    geometries = (
        read_geoparquet(spark, f"{home}/map/features.parquet")
        .orderBy("n")
        .select("geometry.*")
        .collect()
    )
    assert [
        (kind, json.loads(coords_json)) for kind, coords_json in geometries[1:5]
    ] == [case[:2] for case in cases[1:5]]


def test_polygon_holes_count_toward_length_but_not_area(spark):
    outer = [[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]]
    hole = [[1, 1], [4, 1], [4, 5], [1, 1]]
    geometries = [
        ("MultiPolygon", [[outer, hole], [outer[::-1]]]),
        ("LineString", hole),
        ("Point", [3, 4]),
    ]
    df = table(
        spark,
        "type string, coordinates string",
        [(kind, str(coords)) for kind, coords in geometries],
    )
    assert df.select(
        *geometry_metrics(F.col("type"), geometry_parts(F.struct("*"))).values()
    ).collect() == [
        (3, 14, 0, 0, 10, 10, 92, 194),
        (0, 4, 1, 1, 4, 5, 12, 0),
        (0, 1, 3, 4, 3, 4, 0, 0),
    ]

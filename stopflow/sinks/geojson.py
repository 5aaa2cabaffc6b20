"""Write geo tables as a folder of GeoJSON FeatureCollections or newline-delimited features."""

import posixpath
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow import storage
from stopflow.arrow_files import atomic_output, get_part_filename, write_partitions
from stopflow.functions.columns import quoted
from stopflow.functions.projection import WGS84
from stopflow.functions.wkb import MIXED, POINT
from stopflow.operators.geo import GEOMETRY, crs_of, geometry_kind
from stopflow.sources.geojson import COLLECTION, geojson_path

# A FeatureCollection must be parsed in full, so cap each file to fit in a reader's memory.
FEATURES_PER_COLLECTION = 20_000

_COLLECTION = b'{"type":"FeatureCollection","features":[\n%b\n]}\n'


def _position(point: Column) -> Column:
    return F.array(point["x"], point["y"])


def _geometry_json(geo_table: DataFrame) -> Column:
    geometry = F.col(GEOMETRY)
    geometry_type = geometry_kind(geo_table)
    if geometry_type == MIXED:
        type_name = geometry["type"]
        coordinates = geometry["coordinates"]
    elif geometry_type == POINT:
        type_name = F.when(geometry.isNotNull(), geometry_type)
        coordinates = F.to_json(_position(geometry))
    else:
        type_name = F.lit(geometry_type)
        coordinates = F.to_json(F.transform(geometry, _position))
    json_text = F.concat(
        F.lit('{"type":"'),
        type_name,
        F.lit('","coordinates":'),
        coordinates,
        F.lit("}"),
    )
    return F.coalesce(json_text, F.lit("null"))


def serialize_features(geo_table: DataFrame) -> DataFrame:
    """Serialize each row as a GeoJSON Feature, with the non-geometry columns as properties."""
    if crs_of(geo_table) != WGS84:
        raise ValueError(f"GeoJSON holds {WGS84} coordinates, not {crs_of(geo_table)}")
    property_columns = [quoted(name) for name in geo_table.columns if name != GEOMETRY]
    feature = F.concat(
        F.lit('{"type":"Feature","properties":'),
        F.to_json(F.struct(*property_columns), {"ignoreNullFields": "false"}),
        F.lit(',"geometry":'),
        _geometry_json(geo_table),
        F.lit("}"),
    )
    return geo_table.select(feature.alias("value"))


def _write_part(
    folder_uri: str, name: str, features: Iterable[bytes], geojson_type: str
) -> None:
    with atomic_output(folder_uri, name) as stream:
        if geojson_type == COLLECTION:
            stream.write(_COLLECTION % b",\n".join(features))
        else:
            stream.writelines(
                b"\n".join([*chunk, b""]) for chunk in batched(features, 1000)
            )


def write_geojson(
    geo_table: DataFrame,
    folder: str,
    name: str,
    geojson_type: str = COLLECTION,
    features_per_collection: int = FEATURES_PER_COLLECTION,
) -> str:
    """Overwrite the export ``name`` with standalone GeoJSON part files and return its path.

    Tasks write to a staging directory, so a failure leaves the previous export intact.
    """
    spark = geo_table.sparkSession
    path = geojson_path(folder, name, geojson_type)
    lines, (parent, basename) = serialize_features(geo_table), posixpath.split(path)
    with storage.replacing(spark, parent) as staging_dir:
        staging_uri = storage.to_uri(spark, f"{staging_dir}/{basename}")

        def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
            features = (
                feature
                for batch in batches
                for feature in batch[0].cast(pa.binary()).to_pylist()
            )
            parts = (
                batched(features, features_per_collection)
                if geojson_type == COLLECTION
                else [features]
            )
            for index, part in enumerate(parts):
                _write_part(
                    staging_uri,
                    get_part_filename(f"-{index}.{geojson_type}"),
                    part,
                    geojson_type,
                )

        write_partitions(lines, write_partition)
        if not storage.exists(spark, f"{staging_dir}/{basename}"):
            _write_part(staging_uri, f"part-00000-0.{geojson_type}", [], geojson_type)
    return path

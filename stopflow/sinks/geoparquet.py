"""Write geo tables as GeoParquet using Arrow, since Spark cannot add ``geo`` footer metadata."""

import json
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from stopflow import storage
from stopflow.arrow_files import get_part_filename, write_partitions, write_parquet_file
from stopflow.functions.projection import WGS84
from stopflow.functions.shapes import project_shape
from stopflow.functions.wkb import MIXED, encode
from stopflow.operators.geo import GEOMETRY, crs_of, geometry_kind
from stopflow.sinks.projjson import projjson

FileWriter = Callable[[str, Iterable[pa.RecordBatch]], None]

_KNOWN_EXTENSION = re.compile(
    r"\.(parquet|geoparquet|geojsonl?|xlsx|csv)\Z", re.IGNORECASE
)
_FIRST_PART = "part-00000.parquet"


def geoparquet_path(folder: str, name: str) -> str:
    """Return the ``.parquet`` export path, replacing any known extension and keeping subfolders."""
    return f"{folder}/{_KNOWN_EXTENSION.sub('', name)}.parquet"


def with_geometry_column(
    schema: pa.Schema, name: str, geometry_type: str, crs: str
) -> pa.Schema:
    """Append a WKB geometry column to ``schema`` and declare it in the ``geo`` metadata."""
    geometry_types = [] if geometry_type == MIXED else [geometry_type]
    column_metadata = {
        "encoding": "WKB",
        "geometry_types": geometry_types,
        "crs": projjson(crs),
    }
    geo_metadata = {
        "version": "1.1.0",
        "primary_column": name,
        "columns": {name: column_metadata},
    }
    return schema.append(pa.field(name, pa.binary())).with_metadata(
        {"geo": json.dumps(geo_metadata)}
    )


def _make_file_writer(geo_table: DataFrame, folder: str, options: dict) -> FileWriter:
    """Return a function that tasks call to write ``geo_table`` batches to one GeoParquet file."""
    geometry_type = geometry_kind(geo_table)
    attribute_schema = to_arrow_schema(geo_table.drop(GEOMETRY).schema)
    schema = with_geometry_column(
        attribute_schema, GEOMETRY, geometry_type, crs_of(geo_table)
    )
    folder_uri = storage.to_uri(geo_table.sparkSession, folder)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [
            *batch.select(attribute_schema.names).columns,
            encode(batch[GEOMETRY], geometry_type),
        ]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    def write_file(name: str, batches: Iterable[pa.RecordBatch]) -> None:
        write_parquet_file(
            folder_uri, name, schema, map(encode_batch, batches), **options
        )

    return write_file


def _normalize_geometries(geo_table: DataFrame) -> DataFrame:
    """Normalize raw GeoJSON geometries, which unlike projected ones may be malformed or 3D."""
    if geometry_kind(geo_table) == MIXED and crs_of(geo_table) == WGS84:
        return geo_table.withColumn(GEOMETRY, project_shape(F.col(GEOMETRY), WGS84))
    return geo_table


def write_geoparquet(geo_table: DataFrame, folder: str, name: str, **options) -> str:
    """Export a geo table as a folder with one GeoParquet file per partition; return its path.

    Tasks write to a staging directory, which replaces the previous export only after all part
    files are complete. ``options`` are passed to the Arrow writer.
    """
    spark = geo_table.sparkSession
    path = geoparquet_path(folder, name)
    if not storage.exists(spark, f"{path}/{_FIRST_PART}") and storage.list_names(
        spark, path
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier GeoParquet export"
        )
    parent, basename = posixpath.split(path)
    with storage.replacing(spark, parent) as staging_dir:
        write_file = _make_file_writer(geo_table, f"{staging_dir}/{basename}", options)
        write_file(_FIRST_PART, [])
        write_partitions(
            _normalize_geometries(geo_table),
            lambda batches: write_file(get_part_filename(".parquet"), batches),
        )
    return path


def write_geoparquet_files(
    geo_table: DataFrame, folder: str, path_column: str, **options
) -> None:
    """Write one GeoParquet file under ``folder`` for each relative path in ``path_column``."""
    write_file = _make_file_writer(geo_table.drop(path_column), folder, options)

    def write_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        write_file(key[0].as_py(), batches)
        yield from ()

    _normalize_geometries(geo_table).groupBy(path_column).applyInArrow(
        write_group, "nothing int"
    ).collect()

"""Convert a directory of GeoJSON map layers to one GeoParquet table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stopflow import storage
from stopflow.functions.columns import prevent_inlining
from stopflow.functions.shapes import shape_in_region_or_null
from stopflow.operators.geo import GEOMETRY, reproject, with_geometry
from stopflow.session import run_concurrently
from stopflow.sinks.geoparquet import write_geoparquet
from stopflow.sinks.tabular import write_parquet
from stopflow.sources.geojson import (
    COLLECTION,
    LINES,
    broken_documents,
    parse_features,
    read_documents,
)


def convert_layers(
    spark: SparkSession,
    source: str,
    properties_schema: StructType,
    target: str,
    crs: str,
) -> str:
    """Overwrite ``features.parquet`` and ``damaged`` under ``target`` and return the features path.

    Reads both FeatureCollections and line-delimited files. Geometries that are empty or extend
    outside the service region are stored as null. Malformed files and lines are listed in
    ``damaged``.
    """
    formats = COLLECTION, LINES
    document_dfs = run_concurrently(
        spark, *(partial(read_documents, spark, source, fmt) for fmt in formats)
    )
    features = DataFrame.union(
        *(
            parse_features(df, properties_schema, fmt)
            for df, fmt in zip(document_dfs, formats)
        )
    )
    cleaned = with_geometry(
        features, prevent_inlining(shape_in_region_or_null(F.col(GEOMETRY)))
    )
    malformed = DataFrame.union(*map(broken_documents, document_dfs, formats))
    with storage.replacing(spark, target) as staging_dir:
        run_concurrently(
            spark,
            partial(write_geoparquet, reproject(cleaned, crs), staging_dir, "features"),
            partial(write_parquet, malformed, f"{staging_dir}/damaged"),
        )
    return f"{target}/features.parquet"

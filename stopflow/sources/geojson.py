"""Read GeoJSON FeatureCollections and line-delimited features as geo tables, parsing in the JVM."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, StructField, StructType

from stopflow.functions.columns import prevent_inlining, quoted
from stopflow.functions.text import strip_bom
from stopflow.operators.geo import GEOMETRY, with_geometry
from stopflow.scaling import spread
from stopflow.schemas import TEXT, struct_of
from stopflow.sources.folders import (
    in_runs_of_lines,
    list_files,
    unescaped,
    unpack_files,
    with_content,
)

COLLECTION = "geojson"
LINES = "geojsonl"

_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def geojson_path(folder: str, name: str, geojson_type: str) -> str:
    """Return the path of a layer, given its name with or without an extension."""
    if geojson_type not in (COLLECTION, LINES):
        raise ValueError(
            f"unknown GeoJSON type {geojson_type!r}; use {COLLECTION} or {LINES}"
        )
    stem = name.removesuffix(f".{LINES}").removesuffix(f".{COLLECTION}")
    return f"{folder}/{stem}.{geojson_type}"


def _feature_schema(properties_schema: StructType) -> StructType:
    """Build the schema for parsing a feature.

    Properties and coordinates are read as strings, so one bad value cannot invalidate a feature.
    """
    return struct_of(
        type=TEXT,
        properties=struct_of(**dict.fromkeys(properties_schema.names, TEXT)),
        geometry=struct_of(type=TEXT, coordinates=TEXT),
    )


def _parse_documents(
    documents: DataFrame, properties_schema: StructType, geojson_type: str
) -> DataFrame:
    """Add ``features``, which is null unless ``value`` is one valid document of the given type."""
    feature_schema = _feature_schema(properties_schema)
    is_collection = geojson_type == COLLECTION
    schema = (
        struct_of(type=TEXT, features=ArrayType(feature_schema))
        if is_collection
        else feature_schema
    )
    # The parser ignores content after the first value; wrapping it in an array makes that an error.
    is_single_document = (
        F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1
    )
    parsed = F.when(is_single_document, F.from_json("value", schema, _STRICT_JSON))
    document = F.col("document")
    if is_collection:
        features = F.when(document["type"] == "FeatureCollection", document["features"])
    else:
        features = F.when(document["type"] == "Feature", F.array(document))
    parsed_df = documents.withColumn("document", prevent_inlining(parsed))
    return parsed_df.withColumn("features", features).drop("document")


def _extract_property(field: StructField) -> Column:
    text = F.col("properties")[field.name]
    is_atomic = isinstance(field.dataType, AtomicType)
    value = (
        text.try_cast(field.dataType)
        if is_atomic
        else F.from_json(text, field.dataType)
    )
    return value.alias(field.name)


def parse_features(
    documents: DataFrame, properties_schema: StructType, geojson_type: str
) -> DataFrame:
    """Parse the GeoJSON in ``value`` into one row per feature, preserving the other columns."""
    passthrough_columns = [
        quoted(name) for name in documents.columns if name != "value"
    ]
    features = _parse_documents(documents, properties_schema, geojson_type).select(
        *passthrough_columns, F.inline("features")
    )
    df = features.select(
        *passthrough_columns, *map(_extract_property, properties_schema), GEOMETRY
    )
    return with_geometry(df, F.col(GEOMETRY))


def broken_documents(documents: DataFrame, geojson_type: str) -> DataFrame:
    """Return the files or lines that ``parse_features`` skips as malformed, except blank lines."""
    malformed_df = _parse_documents(documents, StructType(), geojson_type).filter(
        F.col("features").isNull()
    )
    if geojson_type == LINES:
        malformed_df = malformed_df.filter(F.col("value").rlike(r"\S"))
    return malformed_df.drop("features")


def read_documents(
    spark: SparkSession,
    folder: str,
    geojson_type: str = COLLECTION,
    name: str | None = None,
) -> DataFrame:
    """Read the text of each collection or line into ``value``, with its ``source_file``.

    Reads the layer ``name``, or every file of the given type in ``folder``. Line-delimited files
    are split across tasks; a collection is not splittable.
    """
    path = geojson_path(folder, name or "", geojson_type)
    files = list_files(spark, path if name else folder, geojson_type)
    text = strip_bom(F.col("content").cast("string"))
    source_file = unescaped(F.col("relative_path")).alias("source_file")
    if geojson_type == COLLECTION:
        return with_content(files).select(source_file, text.alias("value"))
    lines = in_runs_of_lines(files).select(
        source_file, F.explode(F.split(text, "\n")).alias("value")
    )
    return lines.withColumn("value", F.explode(F.split("value", "\r")))


def read_geojson(
    spark: SparkSession,
    folder: str,
    properties_schema: StructType,
    geojson_type: str = COLLECTION,
    name: str | None = None,
) -> DataFrame:
    """Read GeoJSON files as one geo table with the columns in ``properties_schema``."""
    documents = read_documents(spark, folder, geojson_type, name)
    return parse_features(documents, properties_schema, geojson_type)


def unpack_layers(geo_files: DataFrame, folder: str) -> None:
    """Write each map layer in ``geo_files`` to a subfolder of ``folder`` named after its ID."""
    path_parts = [F.col("geo_file_id").cast("string"), "file_name"]
    unpack_files(spread(geo_files, "geo_file_id"), path_parts, folder)


def layer_id() -> Column:
    """Extract a feature's layer ID from its path in a folder written by ``unpack_layers``."""
    return F.substring_index("source_file", "/", 1).cast("long").alias("geo_file_id")


def layer_features(
    geo_files: DataFrame, properties_schema: StructType, geojson_type: str
) -> DataFrame:
    """Parse features from the files of the given type in a table of GeoJSON file contents."""
    content = F.col("content")
    value = (
        content
        if geojson_type == COLLECTION
        else F.explode(F.split(content, "[\r\n]+"))
    )
    files = geo_files.filter(F.col("file_name").endswith(f".{geojson_type}"))
    documents = files.select("geo_file_id", value.alias("value"))
    return parse_features(documents, properties_schema, geojson_type)


def geometry_type() -> Column:
    """Return a feature's geometry type as declared in the source."""
    return F.col(GEOMETRY)["type"].alias("geometry_type")


def flat_coordinates() -> Column:
    """Return a feature's coordinates as a flat array in document order."""
    text = F.coalesce(F.col(GEOMETRY)["coordinates"], F.lit(""))
    coords = F.regexp_extract_all(text, F.lit(_NUMBER), 0).cast("array<double>")
    return F.when(F.col(GEOMETRY).isNotNull(), coords).alias("coords")


def polygons() -> Column:
    """Parse a Polygon or MultiPolygon into MultiPolygon coordinate arrays; null for other types."""
    geom_type = F.col(GEOMETRY)["type"]
    coords_json = F.col(GEOMETRY)["coordinates"]
    wrapped_json = F.concat(F.lit("["), coords_json, F.lit("]"))
    polygons_json = F.when(geom_type == "MultiPolygon", coords_json).when(
        geom_type == "Polygon", wrapped_json
    )
    return F.from_json(polygons_json, "array<array<array<array<double>>>>").alias(
        "polygons"
    )


def ring_count() -> Column:
    """Count a geometry's polygon rings, including holes; 0 for points and lines."""
    n_rings = F.coalesce(F.array_size(F.flatten(polygons())), F.lit(0))
    return F.when(F.col(GEOMETRY).isNotNull(), n_rings).alias("n_rings")

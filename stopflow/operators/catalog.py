"""Build the dataset catalog from agency-declared metadata and statistics on the counts."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow import schemas
from stopflow.functions.columns import map_lookup
from stopflow.functions.keys import SERVICE_KEYS, dataset_id
from stopflow.scaling import broadcast_if_small

DECLARED_COLUMNS = [
    *SERVICE_KEYS,
    "reporting_unit",
    "ridership_measure",
    "geographic_grain",
]

ALIAS_RULES = ("none", "parts", "copies")


def with_settings(
    datasets: DataFrame,
    alias_rules: Mapping[str, str] | None = None,
    counted_through: Mapping[str, date] | None = None,
) -> DataFrame:
    """Add the ``DATASET_SETTINGS`` columns to the manifest, applying per-dataset overrides."""
    if unknown := set((alias_rules or {}).values()) - set(ALIAS_RULES):
        raise ValueError(
            f"unknown alias rules {sorted(unknown)}; use one of {ALIAS_RULES}"
        )
    for field, overrides in zip(
        schemas.DATASET_SETTINGS, (alias_rules, counted_through)
    ):
        value = F.col(field.name) if field.name in datasets.columns else F.lit(None)
        if overrides:
            value = F.coalesce(map_lookup(overrides, F.col("dataset_name")), value)
        datasets = datasets.withColumn(field.name, value.cast(field.dataType))
    return datasets


def attach_catalog(
    df: DataFrame,
    datasets: DataFrame,
    columns: Sequence[Column | str] = DECLARED_COLUMNS,
    how="left",
) -> DataFrame:
    """Join manifest columns on ``dataset_name``; ``how="inner"`` drops unlisted datasets."""
    manifest = broadcast_if_small(datasets.select("dataset_name", *columns))
    return df.join(manifest, "dataset_name", how)


def collection_window_aggs() -> list[Column]:
    """Return aggregate expressions for the first and last date covered by the counts."""
    return [
        F.min("start_date").alias("start_date_collected"),
        F.max("end_date").alias("end_date_collected"),
    ]


def field_presence_aggs() -> list[Column]:
    """Return aggregate expressions for whether each optional field has any non-null value."""
    return [
        (F.count(field) > 0).alias(f"{field}_exists")
        for field in schemas.TRACKED_FIELDS
    ]


def collection_window(counts: DataFrame) -> DataFrame:
    """Return each dataset's earliest and latest date."""
    return counts.groupBy("dataset_name").agg(*collection_window_aggs())


def field_presence(counts: DataFrame) -> DataFrame:
    """Flag the optional fields present in each dataset. An all-null column counts as absent."""
    return counts.groupBy("dataset_name").agg(*field_presence_aggs())


def gtfs_provenance(stops: DataFrame) -> DataFrame:
    """Flag, per dataset, whether ``enrich_stops`` took any name or coordinates from GTFS."""
    return stops.groupBy("dataset_name").agg(
        F.bool_or("name_from_gtfs").alias("stop_name_from_gtfs"),
        F.bool_or("coords_from_gtfs").alias("stop_coords_from_gtfs"),
    )


def build_dataset_catalog(
    datasets: DataFrame, counts: DataFrame, stops: DataFrame
) -> DataFrame:
    """Build the catalog from the manifest, unenriched counts and ``enrich_stops`` output."""
    dataset_stats = counts.groupBy("dataset_name").agg(
        *collection_window_aggs(), *field_presence_aggs()
    )
    return (
        datasets.withColumn("dataset_id", dataset_id())
        .join(dataset_stats, "dataset_name", "left")
        .join(gtfs_provenance(stops), "dataset_name", "left")
        .select(*schemas.CATALOG.names)
        .fillna(False)
    )

"""Readers that load the input tables with explicit schemas."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stopflow import schemas
from stopflow.scaling import bounded_scan, spread

TABLE_SCHEMAS = {
    "agency_datasets": schemas.AGENCY_DATASETS,
    "agency_files": schemas.AGENCY_FILES,
    "fare_taps": schemas.FARE_TAPS,
    "geo_files": schemas.GEO_FILES,
    "gtfs_stops": schemas.GTFS_STOPS,
    "holidays": schemas.HOLIDAYS,
    "route_shapes": schemas.ROUTE_SHAPES,
    "scheduled_stops": schemas.SCHEDULED_STOPS,
    "stop_counts": schemas.STOP_COUNTS,
    "vehicle_paths": schemas.VEHICLE_PATHS,
}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet using the schema's types and column order, including partition columns."""
    return spark.read.schema(schema).parquet(path).to(schema)


def read_counts(
    spark: SparkSession, path: str, schema: StructType = schemas.STOP_COUNTS
) -> DataFrame:
    """Read a long-format table with ``bounded_scan``. Downstream queries inherit its session."""
    return bounded_scan(spark, lambda session: read_parquet(session, path, schema))


def read_gtfs_stops(spark: SparkSession, path: str) -> DataFrame:
    """Read GTFS stops with ``bounded_scan``, because deduplicating IDs sorts each input split."""
    return bounded_scan(
        spark, lambda session: read_parquet(session, path, schemas.GTFS_STOPS)
    )


def read_holidays(spark: SparkSession, path: str) -> tuple[date, ...]:
    """Return the sorted, distinct holiday dates. At most one per day, so safe to collect."""
    dates = (
        read_parquet(spark, path, schemas.HOLIDAYS)
        .select("holiday_date")
        .dropna()
        .distinct()
    )
    return tuple(sorted(row.holiday_date for row in dates.collect()))


@dataclass(frozen=True)
class Tables:
    """Accessors for input tables stored as ``<folder>/<name>.parquet`` files or directories."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        if name == "stop_counts":
            return self.counts
        if name == "gtfs_stops":
            return self.gtfs_stops
        return read_parquet(self.spark, self.path(name), TABLE_SCHEMAS[name])

    @property
    def datasets(self) -> DataFrame:
        """The manifest of dataset metadata declared by each agency."""
        return read_parquet(self.spark, self.path("agency_datasets"), schemas.MANIFEST)

    @property
    def uploads(self) -> DataFrame:
        """Raw files uploaded by agencies."""
        return spread(self.read("agency_files"), "file_id")

    @cached_property
    def counts(self) -> DataFrame:
        """Passenger counts in long format."""
        return read_counts(self.spark, self.path("stop_counts"))

    @property
    def taps(self) -> DataFrame:
        """Raw fare transactions."""
        return self.read("fare_taps")

    @cached_property
    def gtfs_stops(self) -> DataFrame:
        """Stops from every GTFS feed and snapshot."""
        return read_gtfs_stops(self.spark, self.path("gtfs_stops"))

    @property
    def schedule(self) -> DataFrame:
        """Scheduled service per stop and day."""
        return self.read("scheduled_stops")

    @property
    def shapes(self) -> DataFrame:
        """Scheduled shape geometry per route, direction and month."""
        return self.read("route_shapes")

    @property
    def vehicle_paths(self) -> DataFrame:
        """Reported vehicle positions, one row per trip."""
        return self.read("vehicle_paths")

    @property
    def geo_files(self) -> DataFrame:
        """Map layers as GeoJSON text."""
        return self.read("geo_files")

    @cached_property
    def holidays(self) -> tuple[date, ...]:
        """The holiday calendar."""
        return read_holidays(self.spark, self.path("holidays"))

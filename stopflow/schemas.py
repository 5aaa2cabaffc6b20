"""Schemas for the input tables, the standardized long table and the two release tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TEXT_ARRAY = ArrayType(TEXT)


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType([*schema, *struct_of(**fields)])


_COUNT_FIELDS = dict(
    dataset_name=TEXT,
    start_date=DATE,
    end_date=DATE,
    day_label=TEXT,
    time_period=TEXT,
    route_id=TEXT,
    route_name=TEXT,
    direction=TEXT,
    trip_id=TEXT,
    stop_sequence=INT,
    stop_id=TEXT,
    stop_name=TEXT,
    stop_lat=DOUBLE,
    stop_lon=DOUBLE,
    boardings=DOUBLE,
    alightings=DOUBLE,
    ridership=DOUBLE,
)

# Fields that the manifest can map to agency-specific column headers.
MAPPED_FIELDS = (
    "period",
    "day_label",
    "time_period",
    "route_id",
    "route_name",
    "direction",
    "trip_id",
    "stop_sequence",
    "stop_id",
    "stop_name",
    "stop_lat",
    "stop_lon",
    "point_role",
    "boardings",
    "alightings",
    "ridership",
)

# Optional fields whose presence the catalog reports as <field>_exists.
TRACKED_FIELDS = (
    "route_id",
    "route_name",
    "direction",
    "stop_id",
    "stop_name",
    "stop_lat",
    "stop_lon",
    "boardings",
    "alightings",
    "ridership",
)

AGENCY_DATASETS = struct_of(
    dataset_name=TEXT,
    organization_name=TEXT,
    service_name=TEXT,
    reporting_unit=TEXT,
    ridership_measure=TEXT,
    geographic_grain=TEXT,
    notes=TEXT,
    gtfs_url=TEXT,
    gtfs_snapshot_date=DATE,
    gtfs_dataset_name=TEXT,
    period_format=TEXT,
    headers=struct_of(**dict.fromkeys(MAPPED_FIELDS, TEXT)),
    wide_headers=TEXT_ARRAY,
)

# Optional settings the publisher can add to a manifest row: how to interpret "name [id]" rows
# (none, parts or copies), and the last date included in the totals for an incomplete period.
DATASET_SETTINGS = struct_of(alias_rule=TEXT, counted_through=DATE)

MANIFEST = StructType([*AGENCY_DATASETS, *DATASET_SETTINGS])

HOLIDAYS = struct_of(holiday_date=DATE, holiday_name=TEXT)

AGENCY_FILES = struct_of(
    file_id=LONG,
    dataset_name=TEXT,
    file_name=TEXT,
    file_kind=TEXT,
    received_at=LOCAL_TIME,
    content=BinaryType(),
)

STOP_COUNTS = struct_of(**_COUNT_FIELDS, received_at=LOCAL_TIME)

FARE_TAPS = struct_of(
    tap_id=LONG,
    dataset_name=TEXT,
    tapped_at=LOCAL_TIME,
    card_id=LONG,
    route_id=TEXT,
    direction=TEXT,
    stop_id=TEXT,
    stop_lat=DOUBLE,
    stop_lon=DOUBLE,
    riders=INT,
    received_at=LOCAL_TIME,
)

GTFS_STOPS = struct_of(
    gtfs_dataset_name=TEXT,
    gtfs_snapshot_date=DATE,
    stop_id=TEXT,
    stop_name=TEXT,
    stop_lat=DOUBLE,
    stop_lon=DOUBLE,
)

SCHEDULED_STOPS = struct_of(
    stop_day_key=LONG,
    service_date=DATE,
    gtfs_dataset_name=TEXT,
    stop_id=TEXT,
    n_trips=INT,
    route_ids=TEXT_ARRAY,
    pt_geom=TEXT,
)

ROUTE_SHAPES = struct_of(
    shape_key=LONG,
    month_first_day=DATE,
    gtfs_dataset_name=TEXT,
    shape_id=TEXT,
    route_id=TEXT,
    direction_id=INT,
    pt_array=TEXT_ARRAY,
)

VEHICLE_PATHS = struct_of(
    path_key=LONG,
    service_date=DATE,
    gtfs_dataset_name=TEXT,
    trip_id=TEXT,
    route_id=TEXT,
    direction_id=INT,
    shape_key=LONG,
    pt_array=TEXT_ARRAY,
)

GEO_FILES = struct_of(geo_file_id=LONG, file_name=TEXT, content=TEXT)

LAYER_PROPERTIES = struct_of(feature_id=TEXT, layer=TEXT, name=TEXT, population=LONG)

SITES = struct_of(file_id=LONG, row_no=INT, name=TEXT, x=DOUBLE, y=DOUBLE)

LONG_TABLE = struct_of(file_id=LONG, **_COUNT_FIELDS, received_at=LOCAL_TIME)

QUARANTINE = struct_of(
    file_id=LONG,
    dataset_name=TEXT,
    file_name=TEXT,
    reason=TEXT,
    row_no=INT,
    header=TEXT_ARRAY,
    cells=TEXT_ARRAY,
)

RELEASE = struct_of(
    record_id=TEXT,
    dataset_id=TEXT,
    organization_name=TEXT,
    service_name=TEXT,
    stop_id=TEXT,
    stop_name=TEXT,
    stop_lat=DOUBLE,
    stop_lon=DOUBLE,
    avg_daily_boardings=DOUBLE,
    avg_daily_alightings=DOUBLE,
    avg_daily_ridership=DOUBLE,
    day_type=TEXT,
    avg_daily_method=TEXT,
    start_date=DATE,
    end_date=DATE,
)

CATALOG = struct_of(
    dataset_id=TEXT,
    dataset_name=TEXT,
    organization_name=TEXT,
    service_name=TEXT,
    start_date_collected=DATE,
    end_date_collected=DATE,
    reporting_unit=TEXT,
    ridership_measure=TEXT,
    geographic_grain=TEXT,
    notes=TEXT,
    gtfs_url=TEXT,
    gtfs_snapshot_date=DATE,
    gtfs_dataset_name=TEXT,
    stop_name_from_gtfs=BOOLEAN,
    stop_coords_from_gtfs=BOOLEAN,
    **{f"{field}_exists": BOOLEAN for field in TRACKED_FIELDS},
)

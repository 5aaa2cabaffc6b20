"""Keys and IDs for datasets, stops, count records and release records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopflow.functions.columns import as_column
from stopflow.functions.text import normalize_text

STOP_KEYS = ["dataset_name", "stop_key"]
SERVICE_KEYS = ["organization_name", "service_name"]
PERIOD_KEYS = ["start_date", "end_date"]
TRIP_CALL_KEYS = ["route_id", "direction", "trip_id", "stop_sequence"]
RECORD_KEYS = [*STOP_KEYS, *PERIOD_KEYS, "day_label", "time_period", *TRIP_CALL_KEYS]

UNKNOWN_STOP = "unknown"


def id_key(stop_id: Column | str = "stop_id") -> Column:
    """Build a stop key from a stop ID."""
    return F.concat(F.lit("id:"), stop_id)


def name_key(stop_name: Column | str = "stop_name") -> Column:
    """Build a stop key from the normalized name, for stops without an ID."""
    return F.concat(F.lit("name:"), normalize_text(stop_name))


def stop_key(
    stop_id: Column | str = "stop_id", stop_name: Column | str = "stop_name"
) -> Column:
    """Build a non-null, per-dataset stop key: the ID, else normalized name, else ``unknown``."""
    return F.coalesce(id_key(stop_id), name_key(stop_name), F.lit(UNKNOWN_STOP)).alias(
        "stop_key"
    )


def record_key_columns() -> list[Column]:
    """Return the ``RECORD_KEYS`` columns, which identify a count record across versions."""
    derived = {
        "stop_key": stop_key(),
        "day_label": normalize_text("day_label").alias("day_label"),
    }
    return [derived[name] if name in derived else F.col(name) for name in RECORD_KEYS]


def record_join_key() -> Column:
    """Build a null-safe join key from ``record_key_columns``. Nulls in a struct compare equal."""
    return F.struct(*record_key_columns()).alias("identity")


def _sha1_prefix(text: Column, digits: int) -> Column:
    return F.upper(F.substring(F.sha1(text), 1, digits))


def dataset_id(dataset_name: Column | str = "dataset_name") -> Column:
    """Return a dataset's public ID: the first 16 hex digits of the SHA-1 hash of its name."""
    return _sha1_prefix(as_column(dataset_name), 16).alias("dataset_id")


def record_id(digits: int = 32) -> Column:
    """Hash a release row's dataset, stop, day type and period into its public ID.

    With 32 hex digits, collisions are negligible at any table size. With 16, they start to occur
    at billions of rows.
    """
    composite_key = F.concat_ws("|", "dataset_id", "stop_key", "day_type", *PERIOD_KEYS)
    return _sha1_prefix(composite_key, digits).alias("record_id")


def hash_partition_key(*columns: str) -> Column:
    """Hash free-text columns into a short key that is safe as a partition directory name."""
    return _sha1_prefix(F.to_json(F.array(*columns)), 16)

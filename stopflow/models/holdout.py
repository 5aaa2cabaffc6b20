"""Deterministic train/test split of stops."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def assign_split(stop_id: Column | str = "stop_id") -> Column:
    """Return ``test`` for IDs whose SHA-1 starts with 0 to 3 (about 25%), otherwise ``train``."""
    return F.when(F.sha1(stop_id) < "4", "test").otherwise("train")

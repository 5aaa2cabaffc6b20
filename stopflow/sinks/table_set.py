"""Write multiple Parquet tables with different schemas in a single job."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopflow import storage
from stopflow.arrow_files import get_part_filename, write_partitions, write_parquet_file
from stopflow.functions.projection import WGS84
from stopflow.functions.wkb import POINT, encode
from stopflow.sinks.geoparquet import with_geometry_column


@dataclass(frozen=True)
class TableSpec:
    """A table's output folder and schema. Set ``geometry`` to write WGS84 points as GeoParquet."""

    folder: str
    columns: StructType
    geometry: str | None = None

    def file_schema(self) -> pa.Schema:
        """Return the Arrow schema of the table's files."""
        base_schema = to_arrow_schema(self.columns)
        return (
            with_geometry_column(base_schema, self.geometry, POINT, WGS84)
            if self.geometry
            else base_schema
        )


def _split_batches_by_table(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split record batches wherever the ``table`` value changes."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch["table"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in zip([0, *run_ends], run_ends))


def _cast_batch(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    data_rows = batch.filter(batch["values"].is_valid())
    has_geometry = bool(schema.metadata)
    columns = [
        pc.list_element(data_rows["values"], i)
        for i in range(len(schema) - has_geometry)
    ]
    columns += [encode(data_rows["point"], POINT)] if has_geometry else []
    return pa.record_batch(columns, schema.names).cast(schema)


def write_tables(
    rows: DataFrame, layouts: Mapping[str, TableSpec], folder: str
) -> None:
    """Write rows to the tables in ``layouts``, routed by ``table``, under a new ``folder``.

    ``values`` holds a row's columns as strings castable to the target types, and ``point`` holds
    its geometry if required. A row with null ``values`` is a placeholder that only ensures its
    table is created.
    """
    folder_uri = storage.to_uri(rows.sparkSession, folder)
    targets = {
        table: (spec.folder, spec.file_schema()) for table, spec in layouts.items()
    }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        for table, table_batches in groupby(
            _split_batches_by_table(batches), lambda batch: batch["table"][0].as_py()
        ):
            subfolder, schema = targets[table]
            part_path = f"{subfolder}/{get_part_filename('.parquet')}"
            write_parquet_file(
                folder_uri,
                part_path,
                schema,
                (_cast_batch(batch, schema) for batch in table_batches),
            )

    write_partitions(rows.sortWithinPartitions("table"), write_partition)

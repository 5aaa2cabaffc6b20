"""A partitioned Parquet table that is updated by overwriting only the changed partitions."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stopflow import storage
from stopflow.sinks.tabular import write_parquet
from stopflow.sources.tables import read_parquet

_EMPTY_MARKER_PREFIX = "_emptied."


@dataclass(frozen=True)
class StoredTable:
    """A plain Parquet table that any reader can open. Only its single writer should use this class.

    Spark's partition overwrite tolerates executor loss, but not a job that is killed mid-commit.
    New partitions are therefore staged in ``_journal`` first, and an interrupted update is replayed
    from there before the next read. Updates are versioned and already committed versions are
    skipped, so retrying a streaming batch is idempotent.

    Values of ``partition_column`` must be non-null dates, numbers or ``hash_partition_key`` digests.
    Methods identify partitions by those values cast to strings.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_column: str

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, overwriting any existing data."""
        write_parquet(df.to(self.schema), self.path, [self.partition_column])

    def version(self) -> int:
        """Return the latest update's version, or -1 if none. Replays the update if interrupted."""
        if (marker := storage.read_marker(self.spark, self._journal("mark"))) is None:
            return -1
        latest_version, state = marker.split(".")
        if state == "staged":
            self._apply(int(latest_version))
        return int(latest_version)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        self.version()
        if not storage.exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = read_parquet(self.spark, self.path, self.schema)
        return (
            df
            if partitions is None
            else df.filter(self._partition().isin(list(partitions)))
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        partition_values = df.select(self.partition_column).distinct()
        return [row[0] for row in partition_values.select(self._partition()).collect()]

    def hold(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Materialize incoming rows and return them with their partition values.

        The input is evaluated only once, as stateful streaming requires.
        """
        partitions = self._write_journal("incoming", df)
        return (
            read_parquet(self.spark, self._journal("incoming"), self.schema),
            partitions,
        )

    def replace(
        self, partitions: Collection[str], df: DataFrame, version: int | None = None
    ) -> None:
        """Overwrite ``partitions``, and any other partition present in ``df``, with ``df``."""
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version <= latest_version or not partitions:
            return
        staged_partitions = self._write_journal(
            "rows", df.hint("rebalance", self.partition_column)
        )
        for value in set(partitions) - set(staged_partitions):
            storage.touch(
                self.spark, self._journal(f"rows/{_EMPTY_MARKER_PREFIX}{value}")
            )
        self._set_mark(f"{version}.staged")
        self._apply(version)

    def _journal(self, name: str = "") -> str:
        return f"{self.path}/_journal/{name}"

    def _set_mark(self, marker: str) -> None:
        storage.set_mark(self.spark, self._journal("mark"), marker)

    def _partition(self) -> Column:
        return F.col(self.partition_column).cast("string")

    def _write_journal(self, name: str, df: DataFrame) -> list[str]:
        """Write ``df`` to the journal and collect its partition values in the same pass."""
        observation = Observation()
        partition_values = F.array_join(F.collect_set(self._partition()), " ")
        observed_df = df.to(self.schema).observe(
            observation, partition_values.alias("values")
        )
        write_parquet(observed_df, self._journal(name))
        return observation.get["values"].split()

    def _apply(self, version: int) -> None:
        """Apply the update staged in the journal to the table. This is idempotent."""
        staged_df = read_parquet(self.spark, self._journal("rows"), self.schema)
        writer = staged_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self.partition_column).parquet(self.path)
        for name in storage.list_names(self.spark, self._journal("rows")):
            if name.startswith(_EMPTY_MARKER_PREFIX):
                partition_path = f"{self.path}/{self.partition_column}={name.removeprefix(_EMPTY_MARKER_PREFIX)}"
                write_parquet(
                    staged_df.drop(self.partition_column).limit(0), partition_path
                )
        self._set_mark(f"{version}.applied")

"""A merge-on-read table for streaming upserts whose cost scales with batch size, not table size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stopflow import storage
from stopflow.sinks.tabular import write_parquet


@dataclass(frozen=True)
class MergedTable:
    """A table that stores batches as Parquet segments and merges rows by key with ``combine``.

    ``combine`` must give the same result regardless of how rows are grouped into calls. When a
    level reaches ``fan_in`` segments, they are compacted into one segment at the next level, so
    write amplification is logarithmic and reads open few segments. Each digit of the update count
    in base ``fan_in`` is the number of active segments at that level. The count is committed last.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]
    fan_in: int = 8

    def read(self) -> DataFrame:
        """Read the table as of its latest committed update."""
        n_updates = self._progress()[1]
        level = 0
        active_segments = []
        while n_updates:
            n_updates, n_segments = divmod(n_updates, self.fan_in)
            active_segments = active_segments + self._segments(level, n_segments)
            level = level + 1
        return self.combine(self._stored(active_segments)).to(self.schema)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table unless it has already been committed."""
        last_batch_id, n_updates = self._progress()
        if batch_id <= last_batch_id:
            # Force evaluation: a stateful stream commits its state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        position = n_updates
        level = 0
        segments_to_compact = []
        while position % self.fan_in == self.fan_in - 1:
            segments_to_compact += self._segments(level, self.fan_in - 1)
            position = position // self.fan_in
            level = level + 1
        merged = self.combine(
            batch_df.to(self.schema).union(self._stored(segments_to_compact))
        ).to(self.schema)
        write_parquet(
            merged, self._segments(level, self.fan_in)[position % self.fan_in]
        )
        storage.set_mark(
            self.spark, f"{self.path}/_progress", f"{batch_id}.{n_updates + 1}"
        )

    def _progress(self) -> tuple[int, ...]:
        marker = storage.read_marker(self.spark, f"{self.path}/_progress") or "-1.0"
        return tuple(map(int, marker.split(".")))

    def _segments(self, level: int, n_segments: int) -> list[str]:
        return [
            f"{self.path}/level-{level}/segment-{index}" for index in range(n_segments)
        ]

    def _stored(self, segment_paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*segment_paths)

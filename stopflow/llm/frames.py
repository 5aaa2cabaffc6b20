"""Spark utilities shared by the corpus operators: input tables, task helpers and text columns."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stopflow.functions.columns import as_column, quoted
from stopflow.llm.arrays import slice_by_bytes
from stopflow.scaling import estimate_size_bytes

SLICE_BYTES = 4 << 20

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning small document and conversation tables across cores."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    if (
        name in ("documents", "conversations")
        and estimate_size_bytes(df) < n_cores * SLICE_BYTES
    ):
        return df.repartition(n_cores, *df.columns[:2])
    return df


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def broadcast_factory[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast a bounded-size factory and return a getter that calls it once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["recipe"])()
        return state["built"]

    return get_or_create


def with_arrow_columns(
    df: DataFrame,
    output_ddl: str,
    compute: Callable[..., Iterable],
    inputs: Iterable[Column | str] = ("text",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``output_ddl``, replacing any of the same name, without a shuffle.

    ``compute`` takes one Arrow array per input and returns one array per output column. Each call
    receives at most ``slice_bytes`` of the first input plus one whole value. Other columns stay in
    the JVM.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slice_by_bytes(columns[0], slice_bytes):
                values = compute(*(column[row_slice] for column in columns))
                arrays = [
                    pa.array(value, field.type)
                    for value, field in zip(values, arrow_fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
            # Workers are reused, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    input_struct = F.struct(
        *(as_column(value).alias(f"input{n}") for n, value in enumerate(inputs))
    )
    passthrough_columns = [
        quoted(name) for name in df.columns if name.lower() not in schema.names
    ]
    return df.select(
        *passthrough_columns, F.inline_outer(F.array(compute_batches(input_struct)))
    )

"""Small test corpora. All texts are synthetic."""

from collections import Counter
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï çödé 😀 ÉTÉ été x y",
    "a\x00b \x0b c\x0cd\x1ce",
]

# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMNS = [
    "score",
    "Predicted",
    "size",
    "shard",
    "slot",
    "key",
    "cell",
    "row",
    "block",
    "node",
    "label",
    "spans",
    "n_words",
    "item_ids",
    "masked_text",
    "fingerprint",
    "category",
    "training",
    "offset",
    "position",
    "piece",
    "rank",
    "salt",
    "count",
    "a.b",
    "c d",
]


def table(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def words(rng: Random, n_words: int, vocab_size: int = 400) -> list[str]:
    syllables = "ba be bi bo da de di do ka ke ki ko la le li lo na ne ni no".split()
    word_ids = (rng.randrange(vocab_size) for _ in range(n_words))
    return [
        syllables[n % 20] + syllables[n // 20 % 20] + "s" * (n // 400) for n in word_ids
    ]


def generate_text(rng: Random, n_words: int, vocab_size: int = 400) -> str:
    return " ".join(words(rng, n_words, vocab_size))


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign IDs and append edge-case texts, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under the same number"),
        (None, "a text without a number"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows))


def assert_passes_columns_through(
    result_df: DataFrame, added_columns: set[str]
) -> None:
    """Assert that each conflicting column appears once and is unchanged unless overwritten."""
    names = [name.lower() for name in result_df.columns]
    assert len(names) == len(set(names)) and added_columns <= set(names)
    row = result_df.first().asDict()
    assert all(
        row[name] == "extra"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in added_columns
    )
    assert all(row[name] != "extra" for name in added_columns)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    return any(
        marker in get_physical_plan(df)
        for marker in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )

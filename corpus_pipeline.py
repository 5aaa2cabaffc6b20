"""Convert raw documents into packed training sequences in five materialized stages.

Every stage takes a session, the documents and the data directory containing the labels and the
benchmark. All but the last preserve the input columns, regardless of their names. Texts are never
truncated, null texts stay null and empty input produces empty output. Duplicate rows are processed
identically until the second stage deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow.llm.decontamination import decontaminate
from stopflow.llm.frames import read_table
from stopflow.llm.jaccard_join import drop_near_duplicates
from stopflow.llm.pii import find_pii
from stopflow.llm.queries import build_packing_manifest, fit_toxicity_model
from stopflow.llm.toxicity import score_toxicity
from stopflow.storage import materialize


def _pack_rows_with_text(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct that protects input columns from being overwritten."""
    return docs.select(F.struct("*").alias("row"), "text")


def _replace_text(packed_df: DataFrame, new_text_col: str) -> DataFrame:
    """Unpack ``row`` with the new text, updating ``n_chars`` (if present) when the text changes."""
    row = F.col("row").withField("text", F.col(new_text_col))
    if "n_chars" in packed_df.schema["row"].dataType.names:
        n_chars = F.when(F.col(new_text_col) != F.col("text"), F.length(new_text_col))
        row = row.withField("n_chars", F.coalesce(n_chars, "row.n_chars"))
    return packed_df.select(row.alias("row")).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are predicted toxic and have a toxic window. Empty documents are kept."""
    scored = score_toxicity(
        _pack_rows_with_text(docs), fit_toxicity_model(spark, docs, sf_dir)
    )
    return scored.filter("predicted = 0 OR n_toxic_windows = 0").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the lowest ID per group. Texts without words are not grouped.

    Two texts are near duplicates if their five-word shingles have a Jaccard similarity >= 0.8.
    """
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from the texts and drop fully contaminated documents."""
    cleaned = decontaminate(
        _pack_rows_with_text(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _replace_text(cleaned.filter("n_hit = 0 OR n_hit < n_words"), "clean_text")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type. No documents are dropped."""
    return _replace_text(find_pii(_pack_rows_with_text(docs)), "masked_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4096-token sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

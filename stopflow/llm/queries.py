"""Queries that run the corpus operators with production settings on a data directory's tables."""

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopflow.llm.decontamination import decontaminate
from stopflow.llm.frames import in_fold, read_table
from stopflow.llm.jaccard_join import SimilarityConfig, similarity_classes
from stopflow.llm.language_model import score_texts
from stopflow.llm.licenses import scan_licenses
from stopflow.llm.packing import tokenize_and_split, pack_pieces
from stopflow.llm.pii import BASE_RULES, find_pii
from stopflow.llm.quotations import link_quotations, render_chatml
from stopflow.llm.sharding import assign_shards
from stopflow.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

NEAR_DUPLICATE_CONFIG = SimilarityConfig(
    words_per_shingle=4, threshold=Fraction(85, 100)
)
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
N_SHARDS = 16


def _is_toxicity_holdout() -> Column:
    return in_fold(5, 0)


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out 20% for evaluation."""
    return train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum instead of token IDs."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = tokenize_and_split(
        docs, os.path.join(resolved_dir, TOKENIZER_FILE), END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, fit_toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        "predicted",
        "n_toxic_windows",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of near duplicates."""
    return similarity_classes(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and count the benchmark items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based spans."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span.base)
    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_RULES),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by size in bytes."""
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    docs = read_table(spark, data_dir, "documents").withColumn("text_crc32", checksum)
    return assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render all conversations as ChatML, in reply order and with quoted text removed."""
    return render_chatml(link_quotations(read_table(spark, data_dir, "conversations")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and the category of the most restrictive one."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "category",
        F.array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by log10 probability under a trigram model trained on 6/7 of the corpus."""
    scored = score_texts(
        read_table(spark, data_dir, "documents"), training=~in_fold(7, 2)
    )
    renamed = scored.withColumnRenamed("training", "held_out")
    return renamed.withColumn("held_out", ~F.col("held_out"))

"""Test each corpus pipeline stage on injected cases. All texts are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stopflow.llm.frames import TABLE_SCHEMAS, read_table
from stopflow.storage import materialize
from tests.llm import corpora
from tests.llm.test_toxicity import make_labelled_texts


def write_input_tables(spark, data_dir, **tables) -> str:
    for name, rows in tables.items():
        corpora.table(spark, rows, TABLE_SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_stages_detect_injected_cases_and_preserve_clean_documents(spark, tmp_path):
    rng = Random(1)
    texts, toxic_labels = zip(*make_labelled_texts(3, 150))
    benchmark_text = corpora.generate_text(rng, 25)
    original = corpora.generate_text(rng, 30_000)
    other_benchmark_text = corpora.generate_text(rng, 25)
    injected_docs = {
        1000: original,
        1001: original,
        1002: f"{original} bade",
        1003: "bade snarvish kilo zwirker grumph",
        1004: f"Before. {benchmark_text.upper()}. After.",
        1005: other_benchmark_text,
        1006: "Write to jo@example.org soon",
    }
    rows = [
        (*row, None, "source", len(row[1] or ""))
        for row in [*corpora.with_edge_case_rows(texts[1:]), *injected_docs.items()]
    ]
    labels = [(doc_id, None, label) for doc_id, label in enumerate(toxic_labels[1:])]
    benchmark = [(1, benchmark_text), (2, None), (3, other_benchmark_text)]
    data_dir = write_input_tables(
        spark, tmp_path, documents=rows, labels=labels, benchmark=benchmark
    )

    docs_df, changes = (
        corpora.with_conflicting_columns(read_table(spark, data_dir, "documents")),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir), name)
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.filter(F.col("n_chars") != F.length("text")).isEmpty()
        )
        before, after = (
            corpora.to_multiset(df.collect()) for df in (input_df, docs_df)
        )
        changes[name] = sorted(row[0] for row in before - after), [
            row[:2] for row in after - before
        ]
    assert changes == {
        "toxicity": ([doc_id for doc_id, _, label in labels if label] + [1003], []),
        "near_duplicates": ([0, 1001, 1002], []),
        "decontamination": ([1004, 1005], [(1004, "Before. . After.")]),
        "pii": ([1006], [(1006, "Write to [EMAIL] soon")]),
    }
    first_pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir).filter(
        "start = 0"
    )
    assert corpora.to_multiset(
        first_pieces_df.select("doc_id").collect()
    ) == corpora.to_multiset(docs_df.select("doc_id").collect())


def test_deduplication_requires_80_percent_overlap_of_five_word_shingles(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    # The first pair has a Jaccard similarity of exactly 0.8. The second pair would only reach
    # that threshold with four-word shingles.
    texts = [
        make_text("a", 20),
        make_text("a", 25),
        make_text("b", 19),
        make_text("b", 24),
    ]
    docs_df = corpora.make_documents_df(spark, list(enumerate(texts)))
    deduplicated_df = corpus_pipeline.keep_one_of_each_group(spark, docs_df, "")
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 3]


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)]])
def test_empty_tables_and_null_rows_pass_through(spark, tmp_path, rows):
    data_dir = write_input_tables(
        spark, tmp_path, documents=rows, labels=[], benchmark=[]
    )
    assert corpus_pipeline.run(spark, data_dir).count() == len(rows)

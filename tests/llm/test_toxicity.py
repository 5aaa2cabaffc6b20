"""Test the compression-based toxicity classifier on held-out documents and edge-case rows."""

from random import Random

import pytest

from stopflow.llm.queries import toxicity_scores
from stopflow.llm.toxicity import score_toxicity, train_toxicity
from tests.llm import corpora

# Synthetic insults: one standalone word and two stems combined with suffixes.
INSULTS = [
    "grumph",
    *(
        stem + suffix
        for stem in ("snarv", "zwirk")
        for suffix in ("er", "ish", "ling", "o")
    ),
]


def make_labelled_texts(seed: int, n_texts: int) -> list[tuple[str, int]]:
    rng, rows = Random(seed), []
    for i in range(n_texts):
        words = corpora.words(rng, rng.randint(20, 200))
        is_toxic = i % 5 == 0
        for _ in range(3 * is_toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((" ".join(words), int(is_toxic)))
    return rows


def make_labels_df(spark, rows):
    return corpora.table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*make_labelled_texts(1, 300))
    edge_case_labels = [(None, 1), (2, None), (3, 0), (5, 0), (300, 1), (99_999, 1)]
    docs_df = corpora.with_conflicting_columns(
        corpora.make_documents_df(spark, corpora.with_edge_case_rows(texts))
    )
    return train_toxicity(
        docs_df, make_labels_df(spark, [*enumerate(labels), *edge_case_labels])
    )


def collect_scores(spark, model, texts):
    scored_df = score_toxicity(
        corpora.make_documents_df(spark, list(enumerate(texts))), model
    )
    return scored_df.orderBy("doc_id").collect()


def test_classifies_held_out_texts(spark, model):
    texts, labels = zip(*make_labelled_texts(2, 200))
    assert tuple(row.predicted for row in collect_scores(spark, model, texts)) == labels


def test_toxic_dictionary_compresses_insults_better_even_with_unseen_suffix(model):
    insult_gain, unseen_gain, clean_gain = model.dictionaries.gains(
        [b"snarvling", b"snarvette", b"bade"]
    )
    assert insult_gain >= unseen_gain > 0 >= clean_gain


def test_detects_toxicity_at_end_of_very_long_text(spark, model):
    clean_text = corpora.generate_text(Random(3), 1_000_000)
    clean_row, toxic_row = collect_scores(
        spark, model, [clean_text, f"{clean_text} {' '.join(INSULTS * 3).upper()}"]
    )
    assert (clean_row.predicted, toxic_row.predicted) == (0, 1)
    assert toxic_row.n_toxic_windows - clean_row.n_toxic_windows == 3 * len(INSULTS)


def test_scores_every_edge_case_row(spark, model):
    rows = corpora.with_edge_case_rows(["bade kilo", "bade kilo"])
    scored_df = score_toxicity(
        corpora.with_conflicting_columns(corpora.make_documents_df(spark, rows)), model
    )
    corpora.assert_passes_columns_through(
        scored_df, {"score", "predicted", "n_toxic_windows"}
    )
    results = scored_df.collect()
    assert corpora.to_multiset(
        (row.doc_id, row.text) for row in results
    ) == corpora.to_multiset(rows)
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in results)
    assert len({row.score for row in results if not row.text}) == 1
    assert "Exchange" not in corpora.get_physical_plan(scored_df)


@pytest.mark.parametrize("known", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_labels(spark, known):
    docs_df = corpora.make_documents_df(spark, [(0, "grumph"), (1, "bade")])
    assert [
        row.predicted
        for row in score_toxicity(
            docs_df, train_toxicity(docs_df, make_labels_df(spark, known))
        ).collect()
    ] == [0, 0]


def test_handles_empty_input_and_blank_documents(spark):
    empty_df = corpora.make_documents_df(spark, [])
    labels_df = make_labels_df(spark, [(0, 1), (1, 0)])
    assert score_toxicity(empty_df, train_toxicity(empty_df, labels_df)).count() == 0
    blank_df = corpora.make_documents_df(spark, [(0, ""), (1, " ")])
    assert all(
        0 <= row.score <= 1
        for row in score_toxicity(
            blank_df, train_toxicity(blank_df, labels_df)
        ).collect()
    )


def test_held_out_precision_and_recall_on_sample_corpus(spark, sample_root):
    data_dir = sample_root / "sf0.1"
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    rows = (
        toxicity_scores(spark, str(data_dir))
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives / sum(row.toxic for row in rows) > 0.85
    assert true_positives / sum(row.predicted for row in rows) > 0.9

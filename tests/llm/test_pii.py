"""Test PII detection against reference regexes, brute-force enumeration and held-out examples.

All names, numbers, addresses and credentials in these tests are synthetic.
"""

import re
from random import Random

import numpy as np
import pytest

from stopflow.llm.pii import TRIGGER_PATTERN, default_tagger, find_pii, train_tagger
from stopflow.llm.pii_examples import generate_synthetic_examples
from stopflow.llm.semi_crf import Lattice, SemiCRF, train_semi_crf
from tests.llm import corpora


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def reference_base_spans(text: str) -> set[tuple]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+){3}",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    spans = set()
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            if (
                kind == "email"
                or kind == "ip"
                and max(map(int, match[0].split("."))) <= 255
                or kind == "card"
                and 14 <= len(digits) <= 19
                and passes_luhn(digits)
                or kind == "phone"
                and 10 <= len(digits) <= 15
            ):
                spans.add((*match.span(), kind))
    return spans


def enumerate_segmentations(
    scores: np.ndarray, transitions: np.ndarray, start: int = 0, prev_label: int = 0
):
    """Yield ``(score, segments)`` for every labelled segmentation beginning at ``start``.

    Each segment is a tuple of (last token index, length - 1, label).
    """
    if start == len(scores):
        yield 0.0, []
    for last in range(start, len(scores)):
        for label in np.flatnonzero(scores[last, last - start] > -1000):
            segment_score = (
                scores[last, last - start, label] + transitions[prev_label, label]
            )
            for suffix_score, segments in enumerate_segmentations(
                scores, transitions, last + 1, label
            ):
                yield segment_score + suffix_score, [
                    (last, last - start, label),
                    *segments,
                ]


@pytest.mark.parametrize("seed", range(3))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    weights, transitions = (
        rng.normal(0, 0.4, shape).astype("f") for shape in ((1 << 18, 2), (3, 3))
    )
    model = SemiCRF(("x", "y"), TRIGGER_PATTERN, weights, transitions)
    lattice = Lattice(["a 1-2\nb 3", "", "4 c"], TRIGGER_PATTERN, {})
    scores = model.potentials(lattice)
    marginals, _ = model.expectations(scores, lattice.lengths)
    for text_idx, entities in enumerate(model.decode(lattice)):
        paths = list(
            enumerate_segmentations(
                scores[text_idx, : lattice.lengths[text_idx]], transitions
            )
        )
        best_segments = max(paths, key=lambda path: path[0])[1]
        starts, ends = lattice.starts[text_idx], lattice.ends[text_idx]
        assert entities == [
            (starts[last - offset], ends[last], "xy"[label - 1])
            for last, offset, label in best_segments
            if label
        ]
        expected = np.zeros_like(scores[text_idx])
        normalizer = sum(np.exp(score) for score, _ in paths)
        for score, segments in paths:
            for segment in segments:
                expected[segment] += np.exp(score) / normalizer
        assert marginals[text_idx] == pytest.approx(expected, abs=1e-4)


def test_exact_match_precision_and_recall_on_held_out_spans():
    texts, expected = zip(*generate_synthetic_examples(1000, seed=99))
    predicted = default_tagger().tag(texts)
    n_correct = sum(len(set(a) & set(b)) for a, b in zip(predicted, expected))
    assert (
        n_correct / sum(map(len, predicted)) > 0.98
        and n_correct / sum(map(len, expected)) > 0.98
    )


def test_learns_new_entity_type_from_annotated_texts(spark):
    rng = Random(1)
    prefixes = (corpora.generate_text(rng, 3) + " " for _ in range(200))
    rows = [
        (
            f"{prefix}BADGE/{rng.randrange(1000, 9999)} {corpora.generate_text(rng, 2)}",
            [(len(prefix), len(prefix) + 10, "badge")],
        )
        for prefix in prefixes
    ]
    labelled_df = corpora.table(
        spark,
        rows,
        "text string, spans array<struct<start: long, end: long, kind: string>>",
    )
    docs_df = corpora.make_documents_df(spark, [(1, "lost BADGE/4711 in room 4711")])
    assert (
        find_pii(docs_df, train_tagger(labelled_df, n_made_up=500)).first().masked_text
        == "lost [BADGE] in room 4711"
    )


def test_training_rejects_entity_without_candidate_span():
    with pytest.raises(ValueError, match="needs a clue"):
        train_semi_crf([("plain words 1", [(0, 5, "name")])], TRIGGER_PATTERN)


def test_base_spans_match_reference_regexes(spark):
    rng = Random(1)
    fragments = [
        "a",
        "b.c",
        "@",
        "@x.y",
        ".",
        "-",
        "_",
        " ",
        "+",
        "+1 (555) 010-",
        "4111111111111111",
        "0",
        "25",
        "256",
    ]
    fragments += ["10.0.0.", "é😀", "\n", "0000", ")"]
    rows = corpora.with_edge_case_rows(
        ["".join(rng.choices(fragments, k=25)) for _ in range(600)]
    )
    results = find_pii(corpora.make_documents_df(spark, rows)).collect()
    assert corpora.to_multiset(row[:2] for row in results) == corpora.to_multiset(rows)
    assert {span.kind for row in results for span in row.spans if span.base} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    for row in results:
        assert {span[:3] for span in row.spans if span.base} == reference_base_spans(
            row.text or ""
        )
        assert [span.start for span in row.spans] == sorted(
            span.start for span in row.spans
        )
        assert (row.masked_text == row.text) == (not row.spans)


def test_model_masks_pii_missed_by_rules_without_false_positives(spark):
    expected = {
        "Écris à jo.doe [at] example [dot] org today": "Écris à [EMAIL] today",
        "Reach us on (555) 210-0199, or jo@example.org.": "Reach us on [PHONE], or [EMAIL].",
        "The number is 000-12-3456 and no other": "The number is [SSN] and no other",
        "and password=hunter2abc is weak": "and password=[SECRET] is weak",
        "Ask Dr. Jo Doe in 12 Example Street about it": "Ask [NAME] in [ADDRESS] about it",
    }
    non_pii_texts = [
        "Version 2.0 of 2021-03-14 cost $19.99 at 10:30",
        "Order 4111111111111112 went to 999.1.1.1 again",
    ]
    rows = list(enumerate([*expected, *non_pii_texts]))
    masked = dict(
        find_pii(corpora.make_documents_df(spark, rows))
        .select("text", "masked_text")
        .collect()
    )
    assert masked == expected | dict(zip(non_pii_texts, non_pii_texts))


def test_masks_pii_at_end_of_very_long_text(spark):
    fillers = [
        "a" * 500_000,
        "7" * 100_000 + ".1.1.1",
        "12, " * 10_000,
        "word " * 1_000_000,
    ]
    rows = [
        (doc_id, f"{filler} and (555) 210-0199 or jo@example.org")
        for doc_id, filler in enumerate(fillers)
    ]
    for row in find_pii(corpora.make_documents_df(spark, rows)).collect():
        assert row.masked_text.endswith(" and [PHONE] or [EMAIL]")


def test_handles_conflicting_columns_and_empty_input(spark):
    pii_df = find_pii(
        corpora.with_conflicting_columns(
            corpora.make_documents_df(spark, [(1, "10.0.0.1")])
        )
    )
    corpora.assert_passes_columns_through(pii_df, {"spans", "masked_text"})
    assert "Exchange" not in corpora.get_physical_plan(pii_df)
    assert find_pii(corpora.make_documents_df(spark, [])).count() == 0

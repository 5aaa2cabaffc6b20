"""PII detection and masking with a semi-Markov conditional random field.

Four regex rules produce *base* spans, which are always kept. The model tags the context around each
trigger match, jointly predicting span boundaries and kinds, and adds what the rules miss:
obfuscated email addresses, national phone numbers, account numbers, credentials, street addresses
and names with titles. Detection takes one pass over the corpus and needs no shuffle.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopflow.llm.frames import with_arrow_columns, broadcast_factory
from stopflow.llm.pii_examples import FORMATS, generate_synthetic_examples
from stopflow.llm.semi_crf import SemiCRF, Span, luhn_checksum, train_semi_crf
from stopflow.llm.spans import replace_spans

PII_KINDS = tuple(FORMATS)
SPANS_TYPE = "array<struct<start: long, end: long, kind: string, base: boolean>>"

# Every entity contains a trigger: a digit, an at sign, an obfuscated email separator, or a title.
TRIGGER_PATTERN = re.compile(
    r"[0-9@]|[\[(]at[\])]|\b(?:dot|Mrs?|Ms|Dr|Prof|Herr|Mme|Señora?)\b", re.ASCII
)

# Maximum length of a run of triggers passed to the model, and the context margin on either side.
_RUN_CHARS, _MARGIN_CHARS = 512, 64


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    return (
        14 <= len(digits := _extract_digits(value)) <= 19 and luhn_checksum(digits) == 0
    )


# Maps each kind to (required substring, pattern, validator). A match that fails at the start of a
# run also fails within it, so (*SKIP) skips the rest of the run to keep scans linear.
BASE_RULES = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        bool,
    ),
    "ip": (".", r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _is_ip),
    "card": ("", r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
}


class _CandidateRegion(NamedTuple):
    """A row's triggers from ``first`` to ``last``, with context ``text`` starting at ``origin``."""

    row: int
    first: int
    last: int
    origin: int
    text: str


@cache
def default_tagger(n_examples: int = 3000) -> SemiCRF:
    """Return a tagger trained on ``n_examples`` synthetic texts."""
    return train_semi_crf(generate_synthetic_examples(n_examples), TRIGGER_PATTERN)


def train_tagger(
    labelled: DataFrame, max_texts: int = 5000, n_made_up: int = 3000
) -> SemiCRF:
    """Train a tagger on synthetic examples and short annotated rows of ``text`` and ``spans``.

    Up to ``max_texts`` rows are sampled by hash and combined with ``n_made_up`` synthetic examples.
    The annotations may introduce new entity kinds.
    """
    sample = (
        labelled.select("text", "spans")
        .dropna()
        .orderBy(F.xxhash64("text"))
        .take(max_texts)
    )
    examples = [
        (text, [(span.start, span.end, span.kind) for span in spans])
        for text, spans in sample
    ]
    return train_semi_crf(
        examples + generate_synthetic_examples(n_made_up), TRIGGER_PATTERN
    )


def _find_base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    return {
        kind: [
            match.span()
            for match in regex.finditer(pattern, text)
            if is_valid(match[0])
        ]
        for kind, (required_substring, pattern, is_valid) in BASE_RULES.items()
        if required_substring in text
    }


def _iter_candidate_regions(
    row: int, text: str, trigger: re.Pattern
) -> Iterator[_CandidateRegion]:
    runs: list[list[int]] = []
    for pos in (match.start() for match in trigger.finditer(text)):
        if (
            runs
            and pos - runs[-1][1] <= _MARGIN_CHARS
            and pos - runs[-1][0] <= _RUN_CHARS
        ):
            runs[-1][1] = pos
        else:
            runs.append([pos, pos])
    for first, last in runs:
        context_start = max(first - _MARGIN_CHARS, 0)
        yield _CandidateRegion(
            row, first, last, context_start, text[context_start : last + _MARGIN_CHARS]
        )


def _is_new_span(span: Span, base_spans: dict[str, list[tuple[int, int]]]) -> bool:
    """Return whether a span is neither inside a base span nor overlapping one of the same kind."""
    start, end, span_kind = span
    for kind, spans in base_spans.items():
        if n_before := bisect_left(spans, (end,)):
            base_start, base_end = spans[n_before - 1]
            if (
                base_start <= start
                and end <= base_end
                or kind == span_kind
                and start < base_end
            ):
                return False
    return True


def _detect_and_mask(tagger: SemiCRF, column: pa.Array) -> tuple[list, list]:
    has_trigger = pc.match_substring_regex(column, tagger.clue.pattern).fill_null(False)
    texts = dict(
        zip(
            np.flatnonzero(has_trigger).tolist(), column.filter(has_trigger).to_pylist()
        )
    )
    regions = [
        region
        for row, text in texts.items()
        for region in _iter_candidate_regions(row, text, tagger.clue)
    ]
    model_spans = {row: set() for row in texts}
    for region, entities in zip(
        regions, tagger.tag([region.text for region in regions])
    ):
        for start, end, kind in entities:
            if (
                region.origin + start <= region.last
                and region.first < region.origin + end
            ):
                model_spans[region.row].add(
                    (region.origin + start, region.origin + end, kind)
                )

    kind_rank = {
        kind: i for i, kind in enumerate(dict.fromkeys([*PII_KINDS, *tagger.kinds]))
    }
    spans = [[] for _ in range(len(column))]
    masked = [None] * len(column)
    for row, text in texts.items():
        base_spans = _find_base_spans(text)
        detected = [
            (*span, kind, True)
            for kind, kind_spans in base_spans.items()
            for span in kind_spans
        ]
        detected += [
            (*span, False)
            for span in model_spans[row]
            if _is_new_span(span, base_spans)
        ]
        if detected:
            spans[row] = sorted(
                detected, key=lambda span: (span[0], kind_rank[span[2]], span[1])
            )
            masks = [
                (start, end, f"[{kind.upper()}]") for start, end, kind, _ in detected
            ]
            masked[row] = replace_spans(text, masks)
    return spans, masked


def find_pii(docs: DataFrame, tagger: SemiCRF | None = None) -> DataFrame:
    """Add PII ``spans`` and ``masked_text``, which replaces each span with a tag such as ``[IP]``.

    Each span has ``start`` and ``end`` offsets in code points, a ``kind``, and a ``base`` flag that
    is true for rule matches. Spans are sorted by start and then in ``PII_KINDS`` order; overlapping
    spans are merged for masking. Texts are not truncated. A null or empty text has no spans and is
    copied to ``masked_text`` unchanged. Duplicate rows are preserved, other columns pass through
    unless overwritten by an output column, and empty input produces empty output.
    """
    tagger = tagger or default_tagger()
    get_tagger = broadcast_factory(docs.sparkSession, lambda: tagger)
    tagged_df = with_arrow_columns(
        docs,
        f"spans {SPANS_TYPE}, masked_text string",
        lambda texts: _detect_and_mask(get_tagger(), texts),
    )
    return tagged_df.withColumn("masked_text", F.coalesce("masked_text", "text"))

"""Utilities for text spans, represented as half-open [start, end) code-point offsets."""

from collections.abc import Iterable


def merge_spans(spans: Iterable[tuple]) -> list[tuple]:
    """Merge overlapping spans, keeping any extra fields from the first span in sort order."""
    merged: list[tuple] = []
    for start, end, *rest in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]), *merged[-1][2:])
        else:
            merged.append((start, end, *rest))
    return merged


def replace_spans(text: str, spans: Iterable[tuple[int, int, str]]) -> str:
    """Apply each span's replacement to the text. Overlapping spans are merged first."""
    parts, position = [], 0
    for start, end, replacement in merge_spans(spans):
        parts += text[position:start], replacement
        position = end
    return "".join([*parts, text[position:]])

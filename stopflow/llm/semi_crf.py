"""A semi-Markov conditional random field over tokens (Sarawagi and Cohen, 2004).

A segmentation splits a text into single non-entity tokens and entities of at most ``MAX_TOKENS``
tokens. Its score sums the weights of hashed entity-level features and of label transitions. Texts
are processed in batches, as arrays indexed by (text, last token, segment length - 1).
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from stopflow.llm.arrays import combine_hashes

MAX_TOKENS = 16

Span = tuple[int, int, str]

_TOKEN = re.compile(r"[^\W_]+|\S")
_NUM_FEATURES = 1 << 18
_TOKENS_PER_BATCH = 8192
_LOG_ZERO = -1e4

# Keywords get a dedicated token shape because they occur inside entities or just before them.
_KEYWORDS = {
    "at": "at",
    "dot": "dot",
    "title": "mr mrs ms dr prof herr frau mme señor señora",
    "street": "street avenue ave road rd lane drive boulevard blvd",
    "credential": "password passwd pwd passphrase token secret key apikey bearer",
}
_KEYWORD_SHAPES = {
    word: shape for shape, words in _KEYWORDS.items() for word in words.split()
}

# The Luhn algorithm adds every other digit unchanged, and the rest doubled and reduced to one digit.
_LUHN_DOUBLED_DIGITS = str.maketrans("0123456789", "0246813579")


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum of ASCII digits, which is 0 for a valid number."""
    return (
        sum(map(int, digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLED_DIGITS)))
        % 10
    )


def _get_token_shapes(token: str) -> tuple[str, str]:
    """Return the fine and coarse shape features of a token."""
    if token.isdigit():
        return f"number{min(len(token), 20)}", "number"
    if token.isalpha():
        case = "lower" if token.islower() else "upper" if token.isupper() else "capital"
        keyword_shape = _KEYWORD_SHAPES.get(token.lower())
        return keyword_shape or case, keyword_shape or "word"
    if token.isalnum():
        return f"mixed{token.isupper()}{min(len(token) // 5, 7)}", "word"
    return token, token


def _extract_token_features(token: str) -> tuple[int, ...]:
    """Return a token's shape, word and prefix hashes, its length and its numeric features."""
    string_features = (
        *_get_token_shapes(token),
        token.lower() if token.isalpha() else "",
        token[:4],
    )
    digits = token if token.isascii() and token.isdigit() else ""
    over_255 = len(digits) > 3 or int(digits or 0) > 255
    numeric_features = (
        len(digits),
        luhn_checksum(digits),
        luhn_checksum(digits + "0"),
        over_255,
    )
    return (
        *(zlib.crc32(value.encode()) for value in string_features),
        len(token),
        *numeric_features,
    )


def _lag(values: np.ndarray, offset: int) -> np.ndarray:
    """Lag values by ``offset`` tokens (lead if negative), padding with zeros."""
    padded = np.pad(values, [(0, 0), (max(offset, 0), max(-offset, 0))])
    return padded[:, max(-offset, 0) :][:, : values.shape[1]]


class Lattice:
    """Candidate entity spans and their features for a batch of texts.

    A candidate must lie within one line and contain the start of a match of the ``clue`` regex.
    """

    def __init__(self, texts: Sequence[str], clue: re.Pattern, feature_cache: dict):
        rows = [self._tokens(text, clue, feature_cache) for text in texts]
        self.lengths = np.array([len(row) for row in rows])
        table = np.zeros((len(rows), max(self.lengths.max(), 1), 14), np.uint64)
        for i, row in enumerate(rows):
            table[i, : len(row)] = np.reshape(row, (-1, table.shape[2]))
        self.starts, self.ends, line, is_clue, is_adjacent, *token_features = (
            np.moveaxis(table, 2, 0)
        )
        lags = range(MAX_TOKENS)
        same_line = np.stack(
            [(_lag(line, lag) == line) & (line > 0) for lag in lags], 2
        )
        has_clue = np.stack([_lag(is_clue, lag) for lag in lags], 2).cumsum(axis=2) > 0
        self.candidates = np.nonzero(same_line & has_clue)
        self.features = self._features(is_adjacent, *token_features)

    @staticmethod
    def _tokens(text: str, clue: re.Pattern, feature_cache: dict) -> list[tuple]:
        clue_mask = bytearray(len(text))
        for match in clue.finditer(text):
            clue_mask[match.start()] = 1
        tokens, line, prev_end = [], 1, -1
        for match in _TOKEN.finditer(text):
            (start, end), token = match.span(), match[0]
            line += text.count("\n", max(prev_end, 0), start)
            features = feature_cache.get(token) or feature_cache.setdefault(
                token, _extract_token_features(token)
            )
            tokens.append(
                (
                    start,
                    end,
                    line,
                    1 in clue_mask[start:end],
                    start == prev_end,
                    *features,
                )
            )
            prev_end = end
        return tokens

    def _features(
        self, is_adjacent, fine, coarse, word, prefix, *numeric_features
    ) -> np.ndarray:
        fine_seq = fine
        coarse_seq = coarse
        shape_mask = np.uint64(1) << coarse % 61
        n_chars, n_digits, luhn, _, n_over_255 = numeric_features
        span_features = [
            (fine_seq, coarse_seq, shape_mask, n_chars, n_digits, luhn, n_over_255)
        ]
        for lag in range(1, MAX_TOKENS):
            chars, digits, even_sum, odd_sum, over_255 = (
                _lag(v, lag) for v in numeric_features
            )
            adjacent_to_next = _lag(is_adjacent, lag - 1)
            fine_seq = combine_hashes(fine_seq, _lag(fine, lag) + adjacent_to_next)
            coarse_seq = combine_hashes(
                coarse_seq, _lag(coarse, lag) + adjacent_to_next
            )
            shape_mask = (
                shape_mask
                | np.uint64(1) << _lag(coarse, lag) % 61
                | (1 - adjacent_to_next) << 63
            )
            luhn = (luhn + np.where(n_digits % 2, odd_sum, even_sum)) % 10
            n_chars = n_chars + chars
            n_digits = n_digits + digits
            n_over_255 = n_over_255 + over_255
            span_features.append(
                (fine_seq, coarse_seq, shape_mask, n_chars, n_digits, luhn, n_over_255)
            )
        fine_seq, coarse_seq, shape_mask, n_chars, n_digits, luhn, n_over_255 = (
            np.stack(by_length, 2)[self.candidates] for by_length in zip(*span_features)
        )
        text_idx, end, lag = self.candidates
        first = (text_idx, end - lag)
        last = (text_idx, end)
        last_word_idx = np.maximum.accumulate(
            (word > 0) * np.arange(word.shape[1]), axis=1
        )
        prev_word, prev_word_shape = (
            _lag(np.take_along_axis(v, last_word_idx, 1), 1)[first]
            for v in (word, coarse)
        )
        left_context = combine_hashes(_lag(coarse, 1)[first], is_adjacent[first])
        right_context = combine_hashes(
            _lag(coarse, -1)[last], _lag(is_adjacent, -1)[last]
        )
        templates = [
            [fine_seq],
            [coarse_seq],
            [shape_mask],
            [shape_mask, n_digits],
            [shape_mask, np.minimum(n_chars // 4, 12)],
            [fine_seq, luhn == 0],
            [shape_mask, np.minimum(n_digits, 13), luhn == 0],
            [coarse_seq, n_over_255 > 0],
            [left_context, fine[first]],
            [right_context, fine[last]],
            [right_context, _lag(is_adjacent, -2)[last], coarse[last]],
            [prev_word_shape, left_context, shape_mask],
            [prev_word],
            [prefix[first], fine[first]],
        ]
        feature_ids = []
        for i, template in enumerate(templates):
            hashed = np.full(len(text_idx), i + 1, np.uint64)
            for feature in template:
                hashed = combine_hashes(hashed, feature.astype(np.uint64))
            feature_ids.append((hashed % _NUM_FEATURES).astype(np.int32))
        return np.stack(feature_ids)


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    maxima = values.max(axis, keepdims=True)
    return np.log(np.exp(np.maximum(values - maxima, -50)).sum(axis)) + maxima.squeeze(
        axis
    )


def _batch_by_length(texts: Sequence[str], max_tokens: int) -> Iterator[list[int]]:
    """Yield batches of indices of similar-length texts, estimating two characters per token."""
    batch = []
    for text_idx in sorted(range(len(texts)), key=lambda i: len(texts[i])):
        batch.append(text_idx)
        if len(batch) * len(texts[text_idx]) >= 2 * max_tokens:
            yield batch
            batch = []
    if batch:
        yield batch


@dataclass(frozen=True)
class SemiCRF:
    """A model with feature weights per entity type and label transition weights.

    Label 0 marks tokens outside any entity.
    """

    kinds: tuple[str, ...]
    clue: re.Pattern
    weights: np.ndarray
    transitions: np.ndarray

    def potentials(self, lattice: Lattice) -> np.ndarray:
        """Return segment scores indexed by (text, last token, segment length - 1, label)."""
        shape = *lattice.starts.shape, MAX_TOKENS, len(self.kinds) + 1
        scores = np.full(shape, _LOG_ZERO, np.float32)
        scores[:, :, 0, 0] = 0
        scores[*lattice.candidates, 1:] = sum(
            self.weights[ids] for ids in lattice.features
        )
        return scores

    def _forward(self, scores: np.ndarray, reduce_fn) -> tuple[np.ndarray, np.ndarray]:
        """Return forward scores by boundary and label, for segments ending and starting there."""
        n_texts, n_tokens, _, n_labels = scores.shape
        alpha_end = np.full((n_texts, n_tokens + 1, n_labels), _LOG_ZERO, np.float32)
        alpha_end[:, 0, 0] = 0
        alpha_start = np.empty((n_texts, n_tokens, n_labels), np.float32)
        for last in range(n_tokens):
            alpha_start[:, last] = reduce_fn(
                alpha_end[:, last, :, None] + self.transitions, 1
            )
            start_scores = alpha_start[:, last::-1][:, :MAX_TOKENS]
            alpha_end[:, last + 1] = reduce_fn(
                start_scores + scores[:, last, : last + 1], 1
            )
        return alpha_end, alpha_start

    def decode(self, lattice: Lattice) -> list[list[Span]]:
        """Return the entities in each text's best segmentation, using semi-Markov Viterbi."""
        scores = self.potentials(lattice)
        alpha_end, alpha_start = self._forward(scores, np.max)
        entities = [[] for _ in lattice.lengths]
        text_idx = np.flatnonzero(lattice.lengths)
        boundary = lattice.lengths[text_idx]
        label = alpha_end[text_idx, boundary].argmax(1)
        while len(text_idx):
            start_idx = boundary[:, None] - 1 - np.arange(MAX_TOKENS)
            start_scores = alpha_start[
                text_idx[:, None], np.maximum(start_idx, 0), label[:, None]
            ]
            first = (
                boundary
                - 1
                - (start_scores + scores[text_idx, boundary - 1, :, label]).argmax(1)
            )
            for i in np.flatnonzero(label):
                start = lattice.starts[text_idx[i], first[i]]
                end = lattice.ends[text_idx[i], boundary[i] - 1]
                entities[text_idx[i]].append(
                    (int(start), int(end), self.kinds[label[i] - 1])
                )
            label = (alpha_end[text_idx, first] + self.transitions.T[label]).argmax(1)
            text_idx = text_idx[first > 0]
            boundary = first[first > 0]
            label = label[first > 0]
        return [spans[::-1] for spans in entities]

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the entity spans of each text."""
        entities, feature_cache = {}, {}
        for batch in _batch_by_length(texts, _TOKENS_PER_BATCH):
            lattice = Lattice([texts[i] for i in batch], self.clue, feature_cache)
            entities.update(zip(batch, self.decode(lattice)))
        return [entities[i] for i in range(len(texts))]

    def expectations(
        self, scores: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute segment marginals and expected transition counts using forward-backward."""
        alpha_end, alpha_start = self._forward(scores, _logsumexp)
        log_z = _logsumexp(alpha_end[np.arange(len(lengths)), lengths], 1)[
            :, None, None
        ]
        marginals = np.zeros_like(scores)
        transition_counts = np.zeros_like(self.transitions)
        beta_start = np.full_like(alpha_end, _LOG_ZERO)
        for last in reversed(range(scores.shape[1])):
            beta_end = _logsumexp(
                self.transitions + beta_start[:, last + 1, None, :], 2
            )
            beta_end[lengths == last + 1] = 0
            suffix_scores = scores[:, last, : last + 1] + beta_end[:, None, :]
            start_idx = np.arange(last, -1, -1)[:MAX_TOKENS]
            beta_start[:, start_idx] = _logsumexp(
                np.stack([beta_start[:, start_idx], suffix_scores]), 0
            )
            marginals[:, last, : last + 1] = np.exp(
                alpha_start[:, start_idx] + suffix_scores - log_z
            )
            edge_scores = (
                alpha_end[:, last, :, None]
                + self.transitions
                + beta_start[:, last, None, :]
            )
            transition_counts += np.exp(edge_scores - log_z).sum(0)
        return marginals, transition_counts


def _encode_gold_labels(
    lattice: Lattice, entities: list[list[Span]], kinds: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Return one-hot gold entity types for the candidates, and gold transition counts."""
    segments = np.zeros((*lattice.starts.shape, MAX_TOKENS, len(kinds)), np.float32)
    transition_counts = np.zeros((len(kinds) + 1, len(kinds) + 1), np.float32)
    for text_idx, spans in enumerate(entities):
        starts = lattice.starts[text_idx, : lattice.lengths[text_idx]]
        labels = np.zeros(len(starts) + 1, int)
        for start, end, kind in spans:
            start_idx, end_idx = starts.searchsorted([start, end])
            if 0 < end_idx - start_idx <= MAX_TOKENS:
                segments[
                    text_idx, end_idx - 1, end_idx - 1 - start_idx, kinds.index(kind)
                ] = 1
                labels[start_idx + 1 : end_idx], labels[end_idx] = (
                    -1,
                    kinds.index(kind) + 1,
                )
        labels = labels[labels >= 0]
        np.add.at(transition_counts, (labels[:-1], labels[1:]), 1)
    candidate_labels = segments[lattice.candidates]
    if candidate_labels.sum() != sum(map(len, entities)):
        raise ValueError(
            f"an entity needs a clue and at most {MAX_TOKENS} tokens in one line"
        )
    return candidate_labels, transition_counts


def train_semi_crf(
    examples: Sequence[tuple[str, list[Span]]],
    clue: re.Pattern,
    epochs: int = 4,
    learning_rate: float = 0.5,
) -> SemiCRF:
    """Maximise the conditional likelihood of labelled texts using mini-batch AdaGrad."""
    texts, entities = zip(*examples)
    kinds = tuple(sorted({kind for spans in entities for *_, kind in spans}))
    weights = np.zeros((_NUM_FEATURES, len(kinds)), np.float32)
    model = SemiCRF(kinds, clue, weights, np.zeros((len(kinds) + 1,) * 2, np.float32))
    batches, feature_cache = [], {}
    for batch in _batch_by_length(texts, _TOKENS_PER_BATCH // 8):
        lattice = Lattice([texts[i] for i in batch], clue, feature_cache)
        gold = _encode_gold_labels(lattice, [entities[i] for i in batch], kinds)
        batches.append(
            (lattice, *gold, *np.unique(lattice.features.ravel(), return_inverse=True))
        )

    grad_sq_sum = np.ones_like(weights)
    transition_grad_sq_sum = np.ones_like(model.transitions)
    rng = np.random.default_rng(0)
    for batch_idx in np.concatenate(
        [rng.permutation(len(batches)) for _ in range(epochs)]
    ):
        lattice, gold_segments, gold_transitions, feature_ids, inverse_idx = batches[
            batch_idx
        ]
        marginals, expected_transitions = model.expectations(
            model.potentials(lattice), lattice.lengths
        )
        errors = (gold_segments - marginals[*lattice.candidates, 1:]).T
        n_templates = len(lattice.features)
        grad = np.stack(
            [np.bincount(inverse_idx, np.tile(error, n_templates)) for error in errors],
            1,
        )
        grad_sq_sum[feature_ids] += grad**2
        weights[feature_ids] += learning_rate * grad / np.sqrt(grad_sq_sum[feature_ids])
        transition_grad_sq_sum += (gold_transitions - expected_transitions) ** 2
        model.transitions[:] += (
            learning_rate
            * (gold_transitions - expected_transitions)
            / np.sqrt(transition_grad_sq_sum)
        )
    return model

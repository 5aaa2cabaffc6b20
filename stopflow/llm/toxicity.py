"""Toxicity classification based on compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. Every window of a
document (a word surrounded by spaces) is compressed with both, and its *gain* is the fraction of
bytes that the toxic dictionary saves. The gain threshold for a toxic window, and the probability
that a document is toxic given its toxic windows, are calibrated by cross-validation on all
labelled documents.

Windows are single words because compressed lengths are whole bytes: in longer windows, noise from
random matches on other words outweighs the few bytes saved on a toxic word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopflow.llm.arrays import (
    ALPHANUMERIC,
    CACHE_MAX_BYTES,
    WordCache,
    TokenizedTexts,
    run_start_mask,
    slice_by_bytes,
    split_words,
)
from stopflow.llm.frames import SLICE_BYTES, with_arrow_columns, broadcast_factory
from stopflow.scaling import broadcast_if_small
from stopflow.storage import materialize

_NUM_FOLDS = 4
_GAIN_THRESHOLDS = range(1, 9)
_FEATURES = ["windows", "toxic_windows", "surplus"]

# Fallback log odds against toxicity when the training data has no toxic examples.
_UNLIKELY = 5.0

# A stem is a word or its first 4 to 12 bytes. A toxic stem must reach a minimum lift (its rate in
# toxic versus non-toxic documents) and merit (toxic documents covered in excess of chance).
_STEM_BYTES = range(4, 13)
_MIN_LIFT, _MIN_MERIT = 12, 1.5

_DICTIONARY_BYTES = 96 << 10
_COMMON_WORDS = 40_000

# Zstandard stores incompressible input raw, which would hide a short match. Padding each window
# with a run of identical bytes makes it compressible.
_PADDING = b"\x01" * 40


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(texts), ALPHANUMERIC)


def _compressed_lengths(dictionary: bytes, words: Sequence[bytes]) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=4,
        search_log=6,
        hash_log=17,
        chain_log=17,
        window_log=18,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return np.array(
        [len(compress(b" %b %b" % (word, _PADDING))) for word in words], np.int64
    )


@dataclass(frozen=True)
class Dictionaries:
    """Raw contents of the toxic and non-toxic Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gains(self, words: Sequence[bytes]) -> np.ndarray:
        """Return each window's saving with the toxic dictionary, in tenths of its baseline size."""
        toxic_len, nontoxic_len = (
            _compressed_lengths(d, words) for d in (self.toxic, self.ordinary)
        )
        overhead = _compressed_lengths(self.ordinary, [b""]) - 1
        return np.rint(
            10 * (nontoxic_len - toxic_len) / np.maximum(nontoxic_len - overhead, 1)
        ).astype(np.int64)

    def memo(self, n_caches: int = 1) -> WordCache:
        """Memoize ``gains`` for Arrow arrays, using 1 / ``n_caches`` of the cache memory budget."""

        def compute_gains(words: pa.Array) -> pa.Array:
            return pa.array(self.gains(words.to_numpy(zero_copy_only=False)))

        return WordCache(compute_gains, CACHE_MAX_BYTES // n_caches)


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, the toxic-window gain threshold and logistic regression weights."""

    dictionaries: Dictionaries
    min_gain: int
    weights: np.ndarray


def _extract_features(
    words: TokenizedTexts, gains: np.ndarray, min_gain: int
) -> np.ndarray:
    """Return each text's window count, toxic window count and total gain above the threshold."""
    excess_gain = np.maximum(gains - min_gain, 0)
    features = (
        words.per_text,
        words.sum_per_text(gains >= min_gain),
        words.sum_per_text(excess_gain),
    )
    return np.column_stack(features)


def _predict_probabilities(log_features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((weights[0] + log_features @ weights[1:]) / 2)


def _fit_logistic_regression(bins: pd.DataFrame) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression with damped Newton steps and return the loss and weights."""
    features, toxic, n_texts = (
        bins[key].to_numpy() for key in (_FEATURES, "toxic", "count")
    )
    design_matrix = np.column_stack([np.ones(len(bins)), features])
    ridge = np.diag([0.01, 0.3, 0.1, 0.1])

    def loss(weights: np.ndarray) -> float:
        log_losses = np.logaddexp(0, np.where(toxic, -1, 1) * (design_matrix @ weights))
        return n_texts @ log_losses + weights @ ridge @ weights / 2

    weights = np.zeros(len(ridge))
    for _ in range(25):
        probs = _predict_probabilities(features, weights)
        hessian = (
            design_matrix.T * (n_texts * probs * (1 - probs))
        ) @ design_matrix + ridge
        step = np.linalg.solve(
            hessian, design_matrix.T @ (n_texts * (probs - toxic)) + ridge @ weights
        )
        weights = min((weights - step / 4**damping for damping in range(4)), key=loss)
    return loss(weights), weights


def _build_training_lines(words: Sequence[bytes]) -> list[bytes]:
    return [b" %b " % b" ".join(batch) for batch in batched(words, 16)]


def _train_dictionary(lines: list[bytes]) -> bytes:
    """Use all the text as the dictionary if it fits; otherwise run Zstandard's trainer."""
    if sum(map(len, lines)) <= 2 * _DICTIONARY_BYTES or len(lines) < 16:
        return b"".join(lines).rjust(8)
    return zstandard.train_dictionary(_DICTIONARY_BYTES, lines, k=48, d=6).as_bytes()


def _tokenize_in_slices(texts: pa.Array) -> Iterator[tuple[slice, TokenizedTexts]]:
    return (
        (span, _words(texts[span])) for span in slice_by_bytes(texts, SLICE_BYTES // 2)
    )


class _TrainingSample:
    """Labelled texts, with indexes of each text's distinct words and each word's stems."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        self.texts = texts
        self.toxic = toxic
        text_id_chunks = []
        word_chunks = []
        for span, words in _tokenize_in_slices(texts):
            pairs = np.sort((words.text_of_word + span.start) << 32 | words.ids)
            text_ids, word_ids = (
                ids.astype(np.int32)
                for ids in np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
            )
            text_id_chunks.append(text_ids)
            word_chunks.append(
                pa.DictionaryArray.from_arrays(word_ids, words.vocabulary)
            )
        unified = pa.chunked_array(word_chunks).unify_dictionaries().combine_chunks()
        self._text = np.concatenate(text_id_chunks)
        self._word = unified.indices.to_numpy()
        self._vocabulary = unified.dictionary

        # Stem ID 0 is a sentinel for words that are too short for a given prefix length.
        lengths = pc.binary_length(self._vocabulary).to_numpy()
        stems = [np.arange(len(lengths), dtype=np.int32) + 1]
        self._stem_sizes = np.append(0, lengths + 1)
        for size in _STEM_BYTES:
            longer_words = self._vocabulary.filter(lengths > size)
            prefixes = pc.binary_slice(longer_words, 0, size).dictionary_encode()
            stems.append(np.zeros_like(stems[0]))
            stems[-1][lengths > size] = prefixes.indices.to_numpy() + len(
                self._stem_sizes
            )
            self._stem_sizes = np.append(
                self._stem_sizes, np.full(len(prefixes.dictionary), size)
            )
        self._stems = np.stack(stems)

    def _spelt(self, word_ids: np.ndarray) -> np.ndarray:
        return self._vocabulary.take(word_ids).to_numpy(zero_copy_only=False)

    def _per_stem(self, word_counts: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(row, word_counts, len(self._stem_sizes)) for row in self._stems
        )

    def _toxic_stems(
        self, is_toxic_pair: np.ndarray, cost: np.ndarray, eligible: np.ndarray
    ) -> list:
        """Select stems by greedy set cover, to exclude words that merely co-occur with toxic ones.

        A toxic text's weight is halved for each selected stem that covers it.
        """
        pairs = np.flatnonzero(
            is_toxic_pair & eligible[self._stems].any(axis=0)[self._word]
        )
        stems = self._stems[:, self._word[pairs]]
        stem_idx, text_idx = np.divmod(
            np.unique(
                (stems.astype(np.int64) << 32 | self._text[pairs])[eligible[stems]]
            ),
            1 << 32,
        )
        candidate_ids, stem_idx = np.unique(stem_idx, return_inverse=True)
        bias = self._stem_sizes[candidate_ids] / 1000 - cost[candidate_ids]
        weights, selected = np.ones(len(self.toxic)), []
        while (scores := np.bincount(stem_idx, weights[text_idx]) + bias).max(
            initial=0
        ) >= _MIN_MERIT:
            best = scores.argmax()
            selected.append(candidate_ids[best])
            weights[text_idx[stem_idx == best]] /= 2
            bias[best] = -np.inf
        return selected

    def dictionaries(self, train_mask: np.ndarray) -> Dictionaries:
        """Train both dictionaries on the texts selected by ``train_mask``.

        Most words in a toxic text are non-toxic, so only those with a toxic stem are used.
        Common words that are then false positives are added to the non-toxic dictionary.
        """
        is_toxic = train_mask & self.toxic
        is_nontoxic = train_mask & ~self.toxic
        toxic_freq, nontoxic_freq = (
            np.bincount(self._word[mask[self._text]], minlength=len(self._vocabulary))
            for mask in (is_toxic, is_nontoxic)
        )
        prior_odds = (is_toxic.sum() + 1) / (is_nontoxic.sum() + 1)
        observed = self._per_stem(toxic_freq)
        expected = self._per_stem(nontoxic_freq) * prior_odds
        eligible = (
            (observed >= 3)
            & (observed >= _MIN_LIFT * expected)
            & (self._stem_sizes > 0)
        )
        stems = self._toxic_stems(is_toxic[self._text], 2 * expected, eligible)
        is_toxic_word = np.isin(self._stems, stems).any(axis=0) & (
            toxic_freq > nontoxic_freq * prior_odds * 2
        )
        toxic_ids = np.flatnonzero(is_toxic_word)
        nontoxic_batches = (
            words.distinct()[words.ids]
            for _, words in _tokenize_in_slices(self.texts.filter(is_nontoxic))
        )
        initial = Dictionaries(
            _train_dictionary(
                _build_training_lines(
                    self._spelt(toxic_ids[toxic_freq[toxic_ids].argsort(kind="stable")])
                )
            ),
            _train_dictionary(
                [
                    line
                    for words in nontoxic_batches
                    for line in _build_training_lines(words)
                ]
            ),
        )
        common = np.argsort(-nontoxic_freq, kind="stable")[:_COMMON_WORDS]
        common = self._spelt(
            common[(nontoxic_freq[common] > 0) & ~is_toxic_word[common]]
        )
        false_positives = common[initial.gains(common) > 0]
        return Dictionaries(
            initial.toxic,
            initial.ordinary
            + _train_dictionary(_build_training_lines(false_positives[::-1])),
        )


def _train_without_fold(rows: pa.Table) -> pa.Table:
    rows, held_out_fold = rows.sort_by("text"), rows["left_out"][0].as_py()
    sample = _TrainingSample(rows["text"].combine_chunks(), rows["toxic"].to_numpy())
    pa.default_memory_pool().release_unused()
    dictionaries = sample.dictionaries(rows["fold"].to_numpy() != held_out_fold)
    return pa.Table.from_pylist([{"left_out": held_out_fold, **asdict(dictionaries)}])


def _train_dictionaries(sample: DataFrame) -> list[Dictionaries]:
    """Train one dictionary pair per held-out fold, plus a final pair on the full sample."""
    replicated = sample.withColumn(
        "left_out", F.explode(F.sequence(F.lit(0), F.lit(_NUM_FOLDS)))
    )
    by_fold = replicated.repartitionById(_NUM_FOLDS + 1, "left_out").groupBy("left_out")
    trained = by_fold.applyInArrow(
        _train_without_fold, "left_out long, toxic binary, ordinary binary"
    )
    fallback = [Dictionaries(_train_dictionary([]), _train_dictionary([]))] * (
        _NUM_FOLDS + 1
    )
    return [
        Dictionaries(row.toxic, row.ordinary) for row in sorted(trained.collect())
    ] or fallback


def _compute_feature_histogram(
    labelled: DataFrame, fold_dicts: list[Dictionaries]
) -> pd.DataFrame:
    """Count texts by ``min_gain``, label and out-of-fold feature values.

    The log features are rounded, which bounds the histogram size for any number of texts.
    """
    get_caches = broadcast_factory(
        labelled.sparkSession, lambda: [d.memo(_NUM_FOLDS) for d in fold_dicts]
    )

    def featurize(texts: pa.Array, folds: pa.Array):
        features = np.zeros((len(texts), len(_GAIN_THRESHOLDS), len(_FEATURES)))
        for fold in range(_NUM_FOLDS):
            rows = np.flatnonzero(folds.to_numpy() == fold)
            words = _words(texts.take(rows))
            gains = get_caches()[fold](words.vocabulary).to_numpy()
            features[rows] = np.stack(
                [_extract_features(words, gains, n) for n in _GAIN_THRESHOLDS], 1
            )
        return [np.log1p(features).round(1).tolist()]

    featurized = with_arrow_columns(
        labelled, "evidence array<array<double>>", featurize, ["text", "fold"]
    )
    feature_cols = (F.col("col")[i].alias(name) for i, name in enumerate(_FEATURES))
    min_gain = (F.col("pos") + _GAIN_THRESHOLDS.start).alias("min_gain")
    bins = featurized.select("toxic", F.posexplode("evidence")).groupBy(
        min_gain, "toxic", *feature_cols
    )
    return (
        bins.count()
        .toArrow()
        .to_pandas()
        .sort_values(["min_gain", "toxic", *_FEATURES])
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts_per_class: int = 4000,
    max_bytes_per_class: int = 12 << 20,
) -> ToxicityModel:
    """Fit a model on the documents that have a row in ``labels`` (doc_id, toxic).

    The dictionaries are trained on a hash-based sample, capped per class at ``max_texts_per_class``
    distinct, untruncated texts and ``max_bytes_per_class`` bytes. Texts larger than an eighth of
    the byte limit are not sampled. The thresholds are calibrated on all labelled documents.

    Rows with a null ID, label or text are ignored, and a document with conflicting labels is
    treated as toxic. If nothing is labelled toxic, every score is below 0.5.
    """
    doc_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    matched = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    doc_labels = materialize(
        matched.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    texts = docs.select(
        "doc_id", "text", F.pmod(F.hash("text"), F.lit(_NUM_FOLDS)).alias("fold")
    ).dropna()

    hash_ordered = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id")
    toxic_labels, nontoxic_labels = (
        hash_ordered.where(predicate).limit(max_texts_per_class)
        for predicate in ("toxic", "NOT toxic")
    )
    class_window = Window.partitionBy("toxic").orderBy(F.xxhash64("text"), "text")
    sample = (
        texts.where(F.octet_length("text") <= max_bytes_per_class / 8)
        .join(F.broadcast(toxic_labels.union(nontoxic_labels)), "doc_id")
        .select("toxic", "text", "fold")
        .distinct()
        .withColumn(
            "bytes_so_far", F.sum(F.octet_length("text") + 1).over(class_window)
        )
        .where(F.col("bytes_so_far") <= max_bytes_per_class)
    )
    *fold_dicts, final_dicts = _train_dictionaries(sample)

    histogram = _compute_feature_histogram(
        texts.join(broadcast_if_small(doc_labels), "doc_id"), fold_dicts
    )
    if not histogram["toxic"].any():
        return ToxicityModel(
            final_dicts, _GAIN_THRESHOLDS[-1], np.array([-_UNLIKELY, 0, 0, 0])
        )
    fits = {
        min_gain: _fit_logistic_regression(bins)
        for min_gain, bins in histogram.groupby("min_gain")
    }
    min_gain = min(fits, key=lambda gain: fits[gain][0])
    return ToxicityModel(final_dicts, min_gain, fits[min_gain][1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if score >= 0.5) and ``n_toxic_windows`` to every row.

    Only ``text`` is read, and it is never truncated. Null and empty texts have no windows and get
    the intercept-only score. Duplicate rows are kept and score the same. Other columns pass through
    unless an output column overwrites them, and empty input gives empty output.
    """
    get_cache = broadcast_factory(docs.sparkSession, model.dictionaries.memo)

    def score_batch(texts: pa.Array):
        words = _words(texts)
        features = _extract_features(
            words, get_cache()(words.vocabulary).to_numpy(), model.min_gain
        )
        score = _predict_probabilities(np.log1p(features), model.weights)
        return score, (score >= 0.5).astype(np.int32), features[:, 1]

    return with_arrow_columns(
        docs, "score double, predicted int, n_toxic_windows long", score_batch
    )

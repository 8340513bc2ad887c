"""Text quality classifier: a linear SVM over binary n-gram features scaled by naive Bayes log-count ratios (NBSVM).

Based on Wang and Manning, "Baselines and Bigrams" (2012). Training follows Hsieh et al., "A Dual Coordinate
Descent Method for Large-scale Linear SVM" (2008). Margins are converted to probabilities with Platt scaling,
fitted on out-of-fold margins.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, size, xxhash64

from canvass.llm.arrays import (
    HASH_MULTIPLIER,
    extract_words,
    hash_ngrams,
    hash_words,
    join_texts,
    list_array,
    is_run_start,
)
from canvass.llm.bloom import BlockedBloomFilter
from canvass.llm.frames import freeing_stages, stage
from canvass.llm.tasks import map_texts
from canvass.operators.joins import salted_join

FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS
WORD_NGRAM_SIZES = (1, 2)
SHAPE_NGRAM_SIZES = (3, 6)

# The SVM is trained on a sample of the labelled rows that stays within both limits.
MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_NGRAMS = 16_000_000
# Training stops when no example violates its optimality condition by more than this.
TOLERANCE = 0.05
CALIBRATION_FOLDS = 3

_BLANK, _WORD, _SIGNS, _LINE_END = range(4)
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_BYTE_CLASSES = bytes(
    (
        _WORD
        if byte in _WORD_BYTES
        else _LINE_END if byte == ord("\n") else _BLANK if byte <= ord(" ") else _SIGNS
    )
    for byte in range(256)
)
_BYTE_SHAPE_FLAGS = bytes(
    char.islower() + 2 * char.isupper() + 4 * char.isdigit()
    for char in map(int.to_bytes, range(256))
)
_REPEATED_FLAG = 8


def _extract_ngrams(texts: list[bytes]) -> pa.ListArray:
    """Return the distinct hashed n-grams of each text.

    Tokens are words, punctuation runs and newlines. Features include both token n-grams and word-shape n-grams.
    A word's shape encodes only its casing, whether it has digits and whether it repeats the previous word, so
    shapes generalize to words and languages missing from the training data.
    """
    joined, text_offsets = join_texts(texts, b" ")
    byte_classes = np.frombuffer(joined.translate(_BYTE_CLASSES), np.uint8)
    is_token_start = is_run_start(byte_classes) & (byte_classes != _BLANK)
    tokens = extract_words(
        np.frombuffer(joined, np.uint8),
        text_offsets,
        is_token_start,
        byte_classes != _BLANK,
    )
    hashes = hash_words(tokens.values)
    text_idx = tokens.value_parent_indices().to_numpy()

    token_starts = np.flatnonzero(is_token_start)
    word_idx = np.flatnonzero(byte_classes[token_starts] == _WORD)
    shape_flags = np.bitwise_or.reduceat(
        np.frombuffer(joined.translate(_BYTE_SHAPE_FLAGS), np.uint8), token_starts
    )[word_idx]
    shapes = hashes.copy()
    shapes[word_idx] = (
        shape_flags + _REPEATED_FLAG * ~is_run_start(hashes[word_idx])
    ).astype(np.uint64) * HASH_MULTIPLIER

    key_arrays = []
    for sequence, ngram_sizes in (
        (hashes, WORD_NGRAM_SIZES),
        (shapes, SHAPE_NGRAM_SIZES),
    ):
        for ngram_size in ngram_sizes:
            features = (
                hash_ngrams(sequence, ngram_size) >> np.uint64(64 - FEATURE_BITS)
            ).view(np.int64)
            start_text_idx = text_idx[: len(features)]
            key_arrays.append(
                (start_text_idx * N_FEATURES + features)[
                    start_text_idx == text_idx[ngram_size - 1 :]
                ]
            )
    keys = np.sort(np.concatenate(key_arrays))
    keys = keys[is_run_start(keys)]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * N_FEATURES)
    return list_array((keys & N_FEATURES - 1).astype(np.int32), offsets)


def _compute_margins(
    ngrams: pa.ListArray, ratios: np.ndarray, weights: np.ndarray, bias: float
) -> np.ndarray:
    """Evaluate the decision function on each text's ratio-scaled, L2-normalized feature vector."""
    features = ngrams.flatten().to_numpy()
    text_idx = ngrams.value_parent_indices().to_numpy()
    values = ratios[features]
    norms = np.sqrt(np.bincount(text_idx, values * values, len(ngrams)))
    return (
        np.bincount(text_idx, values * weights[features], len(ngrams))
        / np.where(norms > 0, norms, 1)
        + bias
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_linear_svm(
    examples: list[np.ndarray], targets: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize half their squared L2 norm plus ``cost`` times the total hinge loss.

    Each coordinate descent step solves exactly for one example's dual variable. A pass visits only the examples
    updated in the previous pass, and training stops once a full pass finds no violation above ``TOLERANCE``.
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(examples))
    norms = [float(np.linalg.norm(ratios[features])) for features in examples]
    rng = np.random.default_rng(0)
    active_set = range(len(examples))
    while True:
        updated, max_violation = [], 0.0
        for i in rng.permutation(active_set).tolist():
            features = examples[i].astype(np.intp)
            values = ratios[features] / (norms[i] or 1.0)
            gradient = targets[i] * (weights[features] @ values + bias) - 1
            dual = min(max(duals[i] - gradient / (1 + (norms[i] > 0)), 0.0), cost)
            if dual != duals[i]:
                delta, duals[i] = (dual - duals[i]) * targets[i], dual
                weights[features] += delta * values
                bias += delta
                updated.append(i)
                max_violation = max(max_violation, abs(gradient))
        if max_violation <= TOLERANCE and len(active_set) == len(examples):
            return weights, bias
        active_set = updated if max_violation > TOLERANCE else range(len(examples))


def _fit_logistic(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to probabilities, using Newton's method on smoothed targets."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, inputs @ candidate).sum()
            - targets @ inputs @ candidate
            + candidate @ candidate / 200
        )

    while True:
        probabilities = _sigmoid(inputs @ coefs)
        hessian = (inputs.T * probabilities * (1 - probabilities)) @ inputs + np.eye(
            2
        ) / 100
        step = np.linalg.solve(
            hessian, inputs.T @ (probabilities - targets) + coefs / 100
        )
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-6:
            return float(coefs[0]), float(coefs[1])


def _count_features(examples: DataFrame) -> np.ndarray:
    """Return each feature's document frequency in the bad and good classes, over all examples."""
    occurrences = examples.select("is_good", explode("ngrams").alias("feature"))
    counts_table = (
        occurrences.groupBy("feature")
        .agg(count_if(~col("is_good")), count_if("is_good"))
        .toArrow()
    )
    features, *class_counts = (column.to_numpy() for column in counts_table.columns)
    counts = np.zeros((2, N_FEATURES), np.int64)
    counts[:, features] = class_counts
    return counts


def _log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of good to bad texts, or 0 for unseen features."""
    features = np.flatnonzero(counts.any(axis=0))
    bad_counts, good_counts = counts[:, features] + 1
    ratios = np.zeros(N_FEATURES, np.float32)
    ratios[features] = np.log(good_counts / good_counts.sum()) - np.log(
        bad_counts / bad_counts.sum()
    )
    return ratios


def _fit_linear(
    examples: list[np.ndarray], is_good: np.ndarray, counts: np.ndarray, cost: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the NBSVM and return its log-count ratios, weights and bias."""
    ratios = _log_count_ratios(counts)
    weights, bias = fit_linear_svm(examples, np.where(is_good, 1.0, -1.0), ratios, cost)
    return ratios, weights.astype(np.float32), bias


def _calibrate(
    examples: list[np.ndarray], is_good: np.ndarray, counts: np.ndarray, cost: float
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, scoring each example with out-of-fold ratios and weights.

    In-sample margins are overconfident even when the labels are noise. Folds are assigned from the n-grams alone,
    so duplicate texts land in the same fold and cannot leak labels.
    """
    folds = np.array([features.sum() % CALIBRATION_FOLDS for features in examples])
    margins = np.zeros(len(examples))
    for fold in np.unique(folds):
        holdout_idx, train_idx, train_counts = (
            np.flatnonzero(folds == fold),
            np.flatnonzero(folds != fold),
            counts.copy(),
        )
        for i in holdout_idx:
            train_counts[int(is_good[i]), examples[i]] -= 1
        ratios, weights, bias = _fit_linear(
            [examples[i] for i in train_idx], is_good[train_idx], train_counts, cost
        )
        for i in holdout_idx:
            values = ratios[examples[i]]
            margins[i] = (
                weights[examples[i]] @ values / (np.linalg.norm(values) or 1.0) + bias
            )
    slope, intercept = _fit_logistic(margins, is_good)
    # A non-positive slope means the margins are uninformative, so fall back to the class prior.
    return (
        (slope, intercept)
        if slope > 0
        else _fit_logistic(np.zeros(len(examples)), is_good)
    )


def _build_training_examples(docs: DataFrame, doc_labels: DataFrame) -> DataFrame:
    """Extract the n-grams of labelled texts. A Bloom filter drops nearly all unlabelled texts before the join."""
    key = col("doc_id").cast("string")
    candidates = BlockedBloomFilter.build(doc_labels, key).possible_hits(
        docs.select("doc_id", "text"), key
    )
    ngrams = map_texts(_extract_ngrams, "array<int>", "text").alias("ngrams")
    labelled_docs = salted_join(candidates, doc_labels, "doc_id", ["text"])
    examples = labelled_docs.select(
        xxhash64("doc_id", "text").alias("ticket"), "is_good", ngrams
    )
    return examples.withColumn("n_ngrams", size("ngrams"))


def _sample_examples(examples: DataFrame, max_rows: int, max_ngrams: int) -> pa.Table:
    """Sample the distinct examples with the lowest hashes (``ticket``), up to ``max_rows`` and ``max_ngrams``."""
    sizes = (
        examples.select("ticket", "n_ngrams")
        .distinct()
        .orderBy("ticket")
        .limit(max_rows)
        .collect()
    )
    n_sampled = np.searchsorted(
        np.cumsum([row.n_ngrams for row in sizes]), max_ngrams, side="right"
    )
    is_sampled = (
        col("ticket") <= sizes[n_sampled - 1].ticket if n_sampled else lit(False)
    )
    return examples.filter(is_sampled).distinct().toArrow()


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier of fixed size: one ratio and one weight per hashed feature."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        cost: float = 1.0,
        max_rows: int = MAX_TRAINING_ROWS,
        max_ngrams: int = MAX_TRAINING_NGRAMS,
    ) -> "QualityModel":
        """Train on the texts whose ``doc_id`` is labelled 1 (good) or 0 (bad) in ``labels``.

        Log-count ratios are computed over all labelled texts. The SVM is trained on a hash-based sample of at
        most ``max_rows`` texts, whose distinct n-gram counts sum to at most ``max_ngrams``.

        Null ids and labels other than 0 and 1 are ignored; an id with both labels is treated as bad. Duplicate
        documents carry more weight in the ratios but are sampled only once. With no labels every score is 0.5,
        and with a single class every score is biased towards that class. Scores depend only on the text column.
        """
        label = col(label_column).cast("int")
        doc_labels = (
            labels.filter(label.isin(0, 1))
            .groupBy("doc_id")
            .agg((F.min(label) == 1).alias("is_good"))
        )
        with freeing_stages():
            examples = stage(_build_training_examples(docs, stage(doc_labels)))
            counts = _count_features(examples)
            sample = _sample_examples(examples, max_rows, max_ngrams)
        order = np.argsort(sample["ticket"].to_numpy())
        ngram_arrays = [row.values.to_numpy() for row in sample["ngrams"]]
        fit_args = (
            [ngram_arrays[i] for i in order],
            sample["is_good"].to_numpy()[order],
            counts,
            cost,
        )
        return cls(*_fit_linear(*fit_args), *_calibrate(*fit_args))

    def _scores(self, texts: list[bytes]) -> pa.Array:
        margins = _compute_margins(
            _extract_ngrams(texts), self.ratios, self.weights, self.bias
        )
        return pa.array(_sigmoid(self.slope * margins + self.intercept))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Null and empty texts are scored as having no features."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            lambda texts: broadcast_model.value._scores(texts), "double", text
        )

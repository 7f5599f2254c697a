"""Document quality scoring with regularised quadratic discriminant analysis (QDA) on full-text features.

Based on Friedman, "Regularized discriminant analysis" (1989). Each class is modelled as a Gaussian over
the transformed features. Its covariance is shrunk towards the pooled covariance and then towards the
pooled variances, so it stays positive definite even with very few examples.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import find_run_offsets, sums
from tallyhouse.llm.labels import probability, get_valid_labels
from tallyhouse.llm.rows import store
from tallyhouse.llm.tasks import Columns, annotate, map_batches
from tallyhouse.llm.texts import WHITESPACE_TABLE, Texts, Words, pair_hashes
from tallyhouse.operators.skew import join_salted

# To stabilise variance, sizes get a log transform and ratios an arcsine square root transform.
SIZE_FEATURES = ("words", "bytes_per_word", "words_per_line")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "symbols",
    "sentence_marks",
    "short_words",
    "commonest_word",
    "repeated_words",
    "repeated_trigrams",
)

_NUM_FEATURES = len(SIZE_FEATURES) + len(RATIO_FEATURES)
_SENTENCE_PUNCTUATION = ".,;:?'\"-()"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    [symbol for symbol in string.punctuation if symbol not in _SENTENCE_PUNCTUATION],
    _SENTENCE_PUNCTUATION,
    "\n",
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (index for index, chars in enumerate(_BYTE_CLASSES) if chr(code) in chars), 255
    )
    for code in range(256)
)
_SHORT_WORD_BYTES = 3
_MIN_VARIANCE = 1e-4
# Cap on a text's Mahalanobis distance from the low-quality class.
_OUTLIER_DISTANCE = 30


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``statistics``: the transformed ``SIZE_FEATURES`` and ``RATIO_FEATURES``, all 0 for null or empty text."""
    return annotate(docs, text_column, "statistics array<float>", _compute_statistics)


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional density. ``whitening`` is the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        """Build a Gaussian by factorising ``covariance``, which must be positive definite."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Compute log(prior * density), up to a constant, from the squared Mahalanobis distance."""
        return (
            self.log_weight
            - np.square((features - self.mean) @ self.whitening.T).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one Gaussian each for low quality (class 0) and high quality (class 1)."""

    poor: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls, examples: DataFrame, pooling: float = 0.2, shrinkage: float = 0.2
    ) -> QualityModel:
        """Fit on the ``statistics`` and ``label`` columns of all rows in a single aggregation.

        ``pooling`` is the weight of the pooled covariance in each class covariance, and ``shrinkage`` is the
        weight of the pooled variances. If either class has no examples, the score is the smoothed class 1 prior.
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError(
                "pooling and shrinkage lie between 0 and 1, and shrinkage is not 0."
            )
        moments = _compute_class_moments(examples)
        counts = moments[:, 0, 0]
        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            return cls(
                *(
                    Gaussian.of(np.zeros(_NUM_FEATURES), np.eye(_NUM_FEATURES), prior)
                    for prior in priors
                )
            )
        means = moments[:, 0, 1:] / counts[:, None]
        class_covs = (
            moments[:, 1:, 1:] / counts[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        pooled_cov = np.average(class_covs, axis=0, weights=counts)
        variances = np.diag(np.maximum(pooled_cov.diagonal(), _MIN_VARIANCE))
        covariances = (1 - shrinkage) * (
            (1 - pooling) * class_covs + pooling * pooled_cov
        ) + shrinkage * variances
        return cls(*map(Gaussian.of, means, covariances, priors))

    def score(self, features_column: str = "statistics") -> Column:
        """Return the probability of class 1 given the feature column added by :func:`with_statistics`.

        Outliers far from both classes score as low quality instead of going to the class with higher variance.
        """
        poor, good = self.poor, self.good

        def predict_proba(vectors: pa.Array) -> pa.Array:
            features = _to_feature_matrix(vectors)
            poor_log_density = np.maximum(
                poor.log_density(features), poor.log_weight - _OUTLIER_DISTANCE**2 / 2
            )
            return pa.array(probability(good.log_density(features) - poor_log_density))

        return F.arrow_udf(predict_proba, "double")(features_column)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    **regularisation: float,
) -> DataFrame:
    """Fit a model on the rows labelled 0 or 1 in ``labels`` and return every row's id and ``score`` in [0, 1].

    Each text is read once, in full, and is the only source of features. Null and empty texts are scored as
    having no words. Null and conflicting labels are skipped; with no valid labels, the score is 0.5.
    Duplicate rows are counted and scored individually, as are rows with a null id. Empty input returns
    no rows. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    features = store(with_statistics(texts).drop("text"), "statistics")
    examples = join_salted(
        features, get_valid_labels(labels, id_column, label_column), ["id"]
    )
    model = QualityModel.fit(examples, **regularisation)
    return features.select(F.col("id").alias(id_column), model.score().alias("score"))


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, features) per class, giving the count, sums and second moments in one matrix."""

    def compute_batch_moments(batch: pa.RecordBatch) -> Iterator[Columns]:
        features = np.insert(_to_feature_matrix(batch["statistics"]), 0, 1, axis=1)
        labels = batch["label"].to_numpy()
        cells = np.stack(
            [
                features[labels == label].T @ features[labels == label]
                for label in (0, 1)
            ]
        ).ravel()
        yield [np.arange(len(cells)), cells]

    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    partial_sums = map_batches(
        examples.select("statistics", "label"),
        "cell int, total double",
        compute_batch_moments,
    )
    for cell, total in partial_sums.groupBy("cell").sum("total").collect():
        moments.flat[cell] = total
    return moments


def _to_feature_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, _NUM_FEATURES).astype(np.float64)


def _compute_statistics(texts: Texts) -> Columns:
    words = Words(texts, WHITESPACE_TABLE)
    byte_classes = np.frombuffer(
        texts.data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    *char_counts, line_breaks = (
        sums(byte_classes == i, texts.bounds, np.uint32)
        for i in range(len(_BYTE_CLASSES))
    )
    lengths = words.ends - words.starts
    text_indices = words.owners()
    hashes = words.hashes()
    n_bytes = sums(lengths, words.bounds)
    n_words = np.maximum(words.counts, 1)

    max_word_freq, repeated_words = _count_repeats(text_indices, hashes, len(texts))
    same_text = text_indices[:-2] == text_indices[2:]
    trigrams = pair_hashes(pair_hashes(hashes[:-2], hashes[1:-1]), hashes[2:])
    _, repeated_trigrams = _count_repeats(
        text_indices[2:][same_text], trigrams[same_text], len(texts)
    )
    word_stats = [
        sums(lengths <= _SHORT_WORD_BYTES, words.bounds),
        max_word_freq,
        repeated_words,
        repeated_trigrams,
    ]

    sizes = [words.counts, n_bytes / n_words, words.counts / (line_breaks + 1)]
    ratios = [
        *(np.array(char_counts) / np.maximum(n_bytes, 1)),
        *(np.array(word_stats) / n_words),
    ]
    features = np.concatenate([np.log1p(sizes), np.arcsin(np.sqrt(ratios))]).T
    return [
        pa.FixedSizeListArray.from_arrays(
            features.astype(np.float32).ravel(), _NUM_FEATURES
        )
    ]


def _count_repeats(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's highest hash frequency and the number of its hashes that duplicate an earlier one."""
    keys = np.sort(text_indices << 40 | (hashes >> np.uint64(24)).view(np.int64))
    run_offsets = find_run_offsets(keys)
    text_indices = keys[run_offsets[:-1]] >> 40
    counts = np.diff(run_offsets)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, text_indices, counts)
    return max_counts, np.bincount(text_indices, counts - 1, n_texts)

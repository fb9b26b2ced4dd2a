"""A quality classifier: regularised quadratic discriminant analysis of document features.

Good and bad documents are each modelled as one Gaussian over a few transformed features. Class
covariances are shrunk toward the pooled covariance and the identity (Friedman, "Regularized
Discriminant Analysis", 1989). Fitting needs only counts, sums and sums of products, which Spark
aggregates over all labelled rows.
"""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm import arrays
from scorelake.llm.tasks import (
    Batches,
    Columns,
    add_columns,
    filter_texts,
    map_partitions,
    map_texts,
)
from scorelake.llm.words import Words
from scorelake.sources.scratch import stage

ACCEPT_SCORE = 0.7

# Cross-validation grid of shrinkage weights: (pooled covariance, identity).
SHRINKAGE_GRID = tuple(product((0.0, 0.1, 0.4), (0.003, 0.01, 0.03, 0.1, 0.3)))
FOLDS = 3

# Typical per-word rates for prose, used as smoothing priors. Each text is smoothed with
# _PRIOR_WORDS pseudo-words at these rates, so very short texts do not get extreme values by chance.
_PRIOR_RATES_PER_WORD = {
    "letters": 5.0,
    "capitals": 0.15,
    "digits": 0.02,
    "punctuation": 0.18,
    "symbols": 0.01,
    "line_breaks": 0.03,
    "short_words": 0.35,
    "doubled_words": 0.005,
    "repeated_pairs": 0.02,
}
_PRIOR_WORDS = 10
FEATURE_NAMES = ("log_words", *_PRIOR_RATES_PER_WORD)

_CHARACTER_CLASSES = {
    "letters": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": b".,;:?'\"()-",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}
_BYTE_TO_CLASS = bytes(
    next(
        (i for i, chars in enumerate(_CHARACTER_CLASSES.values()) if byte in chars),
        len(_CHARACTER_CLASSES),
    )
    for byte in range(256)
)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a ``FEATURE_NAMES`` row per text: log word count and square-rooted per-word rates."""
    words = Words.split(texts)
    byte_classes = np.frombuffer(words.data.translate(_BYTE_TO_CLASS), np.uint8)
    counts = {
        name: np.add.reduceat(
            byte_classes == class_id, words.text_starts[:-1], dtype=np.int32
        )
        for class_id, name in enumerate(_CHARACTER_CLASSES)
    }
    bigram_starts = words.window_starts(2)
    text_ids = words.text_of[bigram_starts]
    left = words.hashes[bigram_starts]
    right = words.hashes[bigram_starts + 1]
    sorted_keys = np.sort(
        text_ids << 44 | ((arrays.mix64(left) + right) >> 20).view(np.int64)
    )
    counts["short_words"] = arrays.segment_sums(
        words.ends - words.starts <= 3, words.offsets
    )
    counts["doubled_words"] = np.bincount(text_ids[left == right], minlength=len(texts))
    counts["repeated_pairs"] = np.bincount(
        text_ids[~arrays.changes(sorted_keys)], minlength=len(texts)
    )
    rates = [
        (counts[name] + _PRIOR_WORDS * prior_rate) / (words.counts + _PRIOR_WORDS)
        for name, prior_rate in _PRIOR_RATES_PER_WORD.items()
    ]
    return np.column_stack([np.log(words.counts + _PRIOR_WORDS), *np.sqrt(rates)])


def featurize_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and full-text features in ``statistics``. Null text is treated as empty."""

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        values = extract_features(batch["text"]).ravel()
        offsets = len(FEATURE_NAMES) * np.arange(len(batch) + 1)
        return {
            "doc_id": batch["doc_id"],
            "statistics": arrays.to_list_array(values, offsets),
        }

    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    return map_texts(docs, featurize_batch, "doc_id bigint, statistics array<double>")


@dataclass(frozen=True)
class _Gaussian:
    """A class-conditional Gaussian.

    ``whitening`` is the precomputed inverse Cholesky factor of its covariance.
    """

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, count: float, mean: np.ndarray, covariance: np.ndarray) -> Self:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(count) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log of the density weighted by class size, up to an additive constant."""
        whitened = np.einsum("ij,nj->ni", self.whitening, features - self.mean)
        return self.log_weight - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability that a text is of good quality.

    The score depends only on the text, with no length limit. Null is scored as empty text,
    identical texts get identical scores, and empty input returns no rows. A model not trained on
    both classes always predicts ``constant``: 0 if all its examples were bad, otherwise 1.
    """

    classes: Sequence[_Gaussian] = ()
    constant: float = 1.0

    @classmethod
    def fit(cls, statistics: DataFrame, labels: DataFrame) -> Self:
        """Fit on ``featurize_documents`` output and labels (doc_id, ``quality``: 1 good, 0 bad).

        Other label values, labels with no matching document and duplicate labels are ignored. The
        shrinkage weights are chosen to minimise the cross-validated squared error.
        """
        labels = (
            labels.filter(F.col("quality").isin(0, 1))
            .select("doc_id", "quality")
            .distinct()
        )
        # Hash the features so duplicates share a fold and cannot leak into each other's training.
        fold = F.pmod(F.xxhash64("statistics"), F.lit(FOLDS)).alias("fold")
        examples = statistics.join(labels, "doc_id").select(
            fold, "quality", "statistics"
        )
        examples = stage(examples, "examples")
        moments = _compute_moments(examples)
        total = moments.sum(axis=0)
        fold_models = [
            [cls._of(total - held_out, *params) for params in SHRINKAGE_GRID]
            for held_out in moments
        ]
        return cls._of(
            total, *SHRINKAGE_GRID[_squared_errors(examples, fold_models).argmin()]
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each feature row."""
        if not self.classes:
            return np.full(len(features), self.constant)
        log_bad, log_good = (
            gaussian.log_density(features) for gaussian in self.classes
        )
        return np.exp(-np.logaddexp(0, log_bad - log_good))

    def score(self, statistics: DataFrame) -> DataFrame:
        """Add a ``score`` column to the output of ``featurize_documents``."""

        def score_batch(column: pa.Array) -> Columns:
            return {"score": self.scores(_to_feature_matrix(column))}

        return add_columns(statistics, score_batch, "score double", source="statistics")

    def accepted(self, docs: DataFrame, min_score: float = ACCEPT_SCORE) -> DataFrame:
        """Return the rows whose text scores at least ``min_score``, preserving all columns."""
        return filter_texts(
            docs, lambda texts: self.scores(extract_features(texts)) >= min_score
        )

    @classmethod
    def _of(
        cls, moments: np.ndarray, pooled_weight: float, identity_weight: float
    ) -> Self:
        counts = moments[:, 0, 0]
        if not counts.all():
            return cls(constant=float(counts[0] == 0))
        means = moments[:, 0, 1:] / counts[:, np.newaxis]
        covariances = [_covariance(class_moments) for class_moments in moments]
        pooled = np.average(covariances, axis=0, weights=counts)
        # The identity in standardized feature space. The variance floor handles constant features.
        identity = np.diag(
            np.maximum(_covariance(moments.sum(axis=0)).diagonal(), 1e-3)
        )
        blended = [
            (1 - pooled_weight) * cov + pooled_weight * pooled for cov in covariances
        ]
        shrunk = [
            (1 - identity_weight) * cov + identity_weight * identity for cov in blended
        ]
        return cls(list(map(_Gaussian.of, counts, means, shrunk)))


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))


def _covariance(moments: np.ndarray) -> np.ndarray:
    means = moments / moments[0, 0]
    return means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])


def _compute_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of the augmented vectors ``[1, *features]`` by fold and class."""
    shape = (FOLDS, 2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1)

    def aggregate_batch(
        folds: np.ndarray, labels: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(features)), features])
        group_keys = np.ndindex(shape[:2])
        groups = (
            augmented[(folds == fold) & (labels == label)] for fold, label in group_keys
        )
        return np.array([group.T @ group for group in groups])

    return _sum_over_batches(examples, aggregate_batch, shape)


def _squared_errors(
    examples: DataFrame, fold_models: Sequence[Sequence[QualityModel]]
) -> np.ndarray:
    """Return the total out-of-fold squared error for each shrinkage setting."""

    def aggregate_batch(
        folds: np.ndarray, labels: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        errors = np.zeros(len(SHRINKAGE_GRID))
        for fold, models in enumerate(fold_models):
            val_features, val_labels = features[folds == fold], labels[folds == fold]
            errors += [
                np.square(model.scores(val_features) - val_labels).sum()
                for model in models
            ]
        return errors

    return _sum_over_batches(examples, aggregate_batch, (len(SHRINKAGE_GRID),))


def _sum_over_batches(
    examples: DataFrame, aggregate_batch: Callable[..., np.ndarray], shape: tuple
) -> np.ndarray:
    """Apply ``aggregate_batch`` to each batch of examples and sum the small arrays it returns."""

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        total = np.zeros(shape).ravel()
        for batch in batches:
            folds = batch["fold"].to_numpy()
            labels = batch["quality"].to_numpy()
            total += aggregate_batch(
                folds, labels, _to_feature_matrix(batch["statistics"])
            ).ravel()
        yield {"place": np.arange(len(total)), "value": total}

    partial_sums = map_partitions(examples, sum_partition, "place bigint, value double")
    total = np.zeros(shape)
    for index, value in partial_sums.groupBy("place").agg(F.sum("value")).collect():
        total.flat[index] = value
    return total

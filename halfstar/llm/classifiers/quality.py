"""Document quality scoring with regularized quadratic discriminant analysis (Friedman, 1989) on text features.

Each class is a Gaussian with its own covariance, because prose clusters tightly on every feature while low-quality
text varies in many directions. Fitting needs only sums, which tasks compute over all labelled rows without sampling.

Scores depend only on the text. Null text is treated as empty, rows are scored independently, and long texts are not
truncated. If either class has no training rows, every text is scored with the smoothed prior of the good class.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import to_list_array
from halfstar.llm.blocks import map_text
from halfstar.llm.classifiers.calibration import sigmoid
from halfstar.llm.classifiers.labels import get_valid_labels
from halfstar.llm.classifiers.statistics import FEATURE_NAMES, compute_text_features

POOLING = 0.1
SHRINKAGE = 0.1
# Prevents a feature that is constant in training from dominating the score when it varies at inference time.
_VARIANCE_FLOOR = 1e-4
_N_FEATURES = len(FEATURE_NAMES)


def extract_features(text: Column | str = "text") -> Column:
    """Compute the model's feature array. Persist it to fit and score with a single pass over the texts."""

    def extract_block(texts: pa.Array) -> pa.Array:
        return to_list_array(
            compute_text_features(texts).ravel(),
            np.arange(len(texts) + 1) * _N_FEATURES,
        )

    return map_text(text, extract_block, "array<double>")


class Gaussian(NamedTuple):
    """A multivariate normal distribution with a precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density up to a constant: -0.5 * (squared Mahalanobis distance + log det(covariance))."""
        whitened = np.einsum("ij,nj->ni", self.whitening, features - self.mean)
        return np.log(np.diag(self.whitening)).sum() - 0.5 * np.square(whitened).sum(
            axis=1
        )


@dataclass(frozen=True)
class QualityModel:
    """Class-conditional densities for poor and good documents, and the prior log odds of the good class."""

    poor: Gaussian
    good: Gaussian
    prior_log_odds: float

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        labels: DataFrame,
        pooling: float = POOLING,
        shrinkage: float = SHRINKAGE,
    ) -> Self:
        """Fit the model on `features_df` (doc_id, statistics) and `labels` (doc_id, label), where 1 is good.

        Each class covariance is shrunk by `pooling` towards the pooled covariance, then by `shrinkage` towards its own
        diagonal. Both must be between 0 and 1.
        """
        moments = _compute_moments(
            features_df.select("doc_id", "statistics").join(
                get_valid_labels(labels), "doc_id"
            )
        )
        counts = moments[:, 0, 0]
        prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            return cls(
                *[Gaussian(np.zeros(_N_FEATURES), np.eye(_N_FEATURES))] * 2,
                prior_log_odds
            )
        means = moments[:, 0, 1:] / counts[:, None]
        covariances = (
            moments[:, 1:, 1:] / counts[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        blended = (1 - pooling) * covariances + pooling * np.average(
            covariances, axis=0, weights=counts
        )
        regularized = (1 - shrinkage) * blended + (
            shrinkage * blended + _VARIANCE_FLOOR
        ) * np.eye(_N_FEATURES)
        return cls(
            *map(Gaussian, means, np.linalg.inv(np.linalg.cholesky(regularized))),
            prior_log_odds
        )

    def score(self, features_col: Column | str = "statistics") -> Column:
        """Return the probability that a document is good, given its features from `extract_features`."""

        def compute_posterior(features: pa.Array) -> pa.Array:
            rows = features.flatten().to_numpy().reshape(-1, _N_FEATURES)
            return pa.array(
                sigmoid(
                    self.prior_log_odds
                    + self.good.log_density(rows)
                    - self.poor.log_density(rows)
                )
            )

        return F.arrow_udf(compute_posterior, "double")(features_col)


def _compute_moments(labelled_df: DataFrame) -> np.ndarray:
    """Sum the outer product of (1, *features) with itself over the rows of each class."""
    shape = (2, _N_FEATURES + 1, _N_FEATURES + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.insert(
                batch["statistics"].flatten().to_numpy().reshape(-1, _N_FEATURES),
                0,
                1,
                axis=1,
            )
            for label in (0, 1):
                class_rows = rows[batch["label"].to_numpy() == label]
                sums[label] += class_rows.T @ class_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    moments = np.zeros(shape)
    partial_sums = labelled_df.mapInArrow(
        compute_partial_sums, "cell bigint, total double"
    )
    for flat_index, total in partial_sums.groupBy("cell").sum("total").collect():
        moments.flat[flat_index] = total
    return moments

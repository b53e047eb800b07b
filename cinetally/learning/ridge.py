"""Multi-target ridge regression, fitted and tuned in a single pass over the data.

The pass sums the cross products of features and targets for each cross-validation fold. The size
of these matrices is independent of the number of examples, and they are sufficient statistics for
cross-validating every penalty for every target and then solving for the weights.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.operators.vectors import map_vectors, sum_matrices, to_matrix
from cinetally.sinks.tables import write_table
from cinetally.sources.literals import create_local_df

_NUM_FOLDS = 5

_MAX_MEAN_SQUARE = 1e6

# Candidate penalties, as multiples of the mean feature variance.
_RELATIVE_PENALTIES = np.logspace(-2, 6, 25)


@dataclass(frozen=True)
class RidgeModel:
    """Linear model that predicts the named `targets` from vectors of the named `features`.

    `means` holds each target's training mean, and `explained` holds its cross-validated R^2
    (the fraction of variance explained).
    """

    features: list[str]
    targets: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    means: np.ndarray
    explained: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: list[str],
        targets: list[str],
        fallback: float = 0.0,
    ) -> Self:
        """Fit on (movie_id, vector, labels) rows. With no rows, the model predicts `fallback`."""
        fold_products, scales = _cross_products(
            examples, 1 + len(features) + len(targets)
        )
        feature_scales, target_scales = np.split(scales[1:], [len(features)])
        full_regression = _Regression(fold_products.sum(axis=0), len(features))
        penalties = _RELATIVE_PENALTIES * max(
            full_regression.mean_feature_variance(), 1e-9
        )
        cv_errors = sum(
            _Regression(full_regression.products - held_out, len(features)).errors(
                held_out, penalties
            )
            for held_out in fold_products
        )
        intercepts, weights = full_regression.solve(penalties[cv_errors.argmin(axis=0)])
        explained = 1 - cv_errors.min(axis=0) / np.maximum(
            full_regression.target_spreads(), 1e-12
        )
        if full_regression.count == 0:
            intercepts = intercepts + fallback
        weights = weights / feature_scales[:, np.newaxis] * target_scales
        means = full_regression.target_means * target_scales
        return cls(
            features, targets, weights, intercepts * target_scales, means, explained
        )

    def predict(self, vectors: Column | str, low: float, high: float) -> Column:
        """Return an array column with one prediction per target, clipped to the label range."""
        return map_vectors(
            vectors, lambda batch: np.clip(self._scores(batch), low, high)
        )

    def probabilities(self, vectors: Column | str) -> Column:
        """Return an array column with the probability of each binary (0/1) target.

        Least squares on binary labels finds the same direction as linear discriminant analysis,
        whose log odds can be derived from a target's base rate and explained variance.
        """
        base_rate = np.clip(self.means, 1e-6, 1 - 1e-6)
        explained = np.clip(self.explained, 0, 0.95)
        midpoint = base_rate + explained * (0.5 - base_rate)
        slope = 1 / ((1 - explained) * base_rate * (1 - base_rate))

        def predict_proba(batch: np.ndarray) -> np.ndarray:
            log_odds = np.log(base_rate / (1 - base_rate)) + slope * (
                self._scores(batch) - midpoint
            )
            return np.exp(-np.logaddexp(0, -log_odds))

        return map_vectors(vectors, predict_proba)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a one-row table."""
        numeric_fields = ("weights", "intercepts", "means", "explained")
        schema = "features array<string>, targets array<string>"
        schema += "".join(f", {name} array<double>" for name in numeric_fields)
        arrays = {name: [getattr(self, name).ravel()] for name in numeric_fields}
        model_df = create_local_df(
            spark, schema, features=[self.features], targets=[self.targets], **arrays
        )
        write_table(model_df, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        features, targets, weights, *per_target_fields = spark.read.parquet(
            path
        ).first()
        weights = np.reshape(weights, (len(features), len(targets)))
        return cls(features, targets, weights, *map(np.array, per_target_fields))

    def _scores(self, vectors: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore", invalid="ignore"):
            scores = vectors @ self.weights + self.intercepts
        return np.where(np.isnan(scores), self.means, scores)


def _cross_products(
    examples: DataFrame, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-fold cross products of (1, features, targets) and each column's scale factor.

    The scale factor is 1 unless the column's squares would dominate all others or overflow.
    """
    folds_df = examples.select(
        "vector", "labels", F.pmod(F.xxhash64("movie_id"), _NUM_FOLDS).alias("fold")
    )

    def to_augmented_matrix(batch: pa.RecordBatch) -> np.ndarray:
        ones = np.ones((len(batch), 1))
        return np.hstack([ones, to_matrix(batch["vector"]), to_matrix(batch["labels"])])

    def compute_fold_products(scales: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        scaled = to_augmented_matrix(batch) / scales
        folds = (scaled[batch["fold"].to_numpy() == fold] for fold in range(_NUM_FOLDS))
        with np.errstate(over="ignore", invalid="ignore"):
            return np.stack([fold.T @ fold for fold in folds])

    scales, shape = np.ones(num_columns), (_NUM_FOLDS, num_columns, num_columns)
    fold_products = sum_matrices(
        folds_df, partial(compute_fold_products, scales), shape
    )
    count = fold_products[:, 0, 0].sum()
    needs_scaling = (
        fold_products.diagonal(axis1=1, axis2=2).max(axis=0) > _MAX_MEAN_SQUARE * count
    )
    if needs_scaling.any():
        mean_abs = sum_matrices(
            folds_df,
            lambda batch: abs(to_augmented_matrix(batch) / count).sum(axis=0),
            (num_columns,),
        )
        scales = np.where(needs_scaling, mean_abs, 1.0)
        fold_products = sum_matrices(
            folds_df, partial(compute_fold_products, scales), shape
        )
    return fold_products, scales


class _Regression:
    """Least-squares problem defined by the summed cross products of (1, features, targets)."""

    def __init__(self, products: np.ndarray, num_features: int):
        self.products = products
        self.count = products[0, 0]
        means = products[0, 1:] / max(self.count, 1)
        self.feature_means, self.target_means = np.split(means, [num_features])
        self.centred = products[1:, 1:] - self.count * np.outer(means, means)
        eigenvalues, self.axes = np.linalg.eigh(
            self.centred[:num_features, :num_features]
        )
        self.spreads = np.maximum(eigenvalues, 0)
        self.projected = self.axes.T @ self.centred[:num_features, num_features:]

    def mean_feature_variance(self) -> float:
        return self.spreads.sum() / max(self.count * len(self.spreads), 1)

    def target_spreads(self) -> np.ndarray:
        return self.centred.diagonal()[len(self.spreads) :]

    def solve(self, penalty: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
        """Return the intercepts and weights for a shared penalty or one penalty per target."""
        weights = self.axes @ (self.projected / (self.spreads[:, np.newaxis] + penalty))
        return self.target_means - self.feature_means @ weights, weights

    def errors(self, held_out: np.ndarray, penalties: np.ndarray) -> np.ndarray:
        """Return the sum of squared errors on held-out cross products, by penalty and target."""
        errors = []
        for penalty in penalties:
            residual_weights = np.vstack(
                [*self.solve(penalty), -np.eye(len(self.target_means))]
            )
            errors.append(
                np.sum(residual_weights * (held_out @ residual_weights), axis=0)
            )
        return np.array(errors)

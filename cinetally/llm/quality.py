"""Text quality scoring by ordinal regression with a cumulative logit link.

All grades share one weight vector over hashed text features, which gives each text a latent score
s (the `merit` column). Ordered thresholds divide that scale into grades:
P(grade > k-th grade) = sigmoid(s - threshold k).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.evaluation import pushdown_barrier
from cinetally.llm.arrays import TextBuffer, iter_slices, sums
from cinetally.llm.rows import utf8_bytes, with_results
from cinetally.llm.training import (
    Sample,
    SampleLimits,
    draw_sample,
    fit_on_sample,
    minimize,
)
from cinetally.llm.word_features import NUM_HASH_BUCKETS, WordFeatures

_PREFIX_BYTES, _SUFFIX_BYTES = (1, 2), (1, 2, 3)

# Counts are bucketed by bit length, with larger values clipped to the last bucket.
_NUM_LOG_BUCKETS = 16
_NUM_WEIGHTS = NUM_HASH_BUCKETS + 2 * _NUM_LOG_BUCKETS


class _DocumentFeatures:
    """Per-document features: mean hashed word features (sensitive to case and punctuation), the
    fraction of words that repeat after 1, 2, 4, ... words, and the bucketed word count.
    """

    def __init__(self, documents: list[bytes]):
        texts = TextBuffer(documents)
        num_docs = len(documents)
        self.words = WordFeatures.of(texts, _PREFIX_BYTES, _SUFFIX_BYTES, plain=False)
        self.sizes = texts.count_in_each(self.words.starts)
        self._of_word = np.repeat(np.arange(num_docs), self.sizes)
        self._scale = 1 / np.maximum(self.sizes, 1)

        order = np.argsort(self.words.spelling, kind="stable")
        doc_idx = self._of_word[order]
        is_repeat = (np.diff(self.words.spelling[order]) == 0) & (np.diff(doc_idx) == 0)
        doc_idx = doc_idx[1:][is_repeat]
        distance = np.diff(order)[is_repeat]
        bucket_idx = doc_idx * _NUM_LOG_BUCKETS + _log_bucket(distance)
        repeat_rates = sums(
            bucket_idx, self._scale[doc_idx], num_docs * _NUM_LOG_BUCKETS
        ).reshape(num_docs, -1)
        self._shape = np.hstack(
            [repeat_rates, np.eye(_NUM_LOG_BUCKETS)[_log_bucket(self.sizes)]]
        )

    def merits(self, weights: np.ndarray) -> np.ndarray:
        """Return each document's latent score, the weighted sum of its features."""
        totals = self.words.totals(weights, self._of_word, len(self.sizes))
        return self._scale * totals + (self._shape * weights[NUM_HASH_BUCKETS:]).sum(
            axis=1
        )

    def gradient(self, grad_scores: np.ndarray) -> np.ndarray:
        """Backpropagate the gradient with respect to the latent scores to the weights."""
        grad_hashed = self.words.gradient(self._scale * grad_scores, self._of_word)
        return np.append(grad_hashed, grad_scores @ self._shape)


@dataclass(frozen=True)
class QualityModel:
    """Shared weights, ascending grades, and increasing thresholds between adjacent grades."""

    weights: np.ndarray
    grades: list[int]
    thresholds: list[float]

    @classmethod
    def fit(cls, sample: Sample, l1: float = 0.02, steps: int = 100) -> "QualityModel":
        """Fit the model on integer grades.

        With a single distinct grade the model always predicts it; with none it predicts 0.
        """
        grades, grade_idx = np.unique(sample.labels, return_inverse=True)
        if len(grades) < 2:
            return cls(np.zeros(_NUM_WEIGHTS, np.float32), grades.tolist() or [0], [])
        features = _DocumentFeatures(sample.texts)

        # Parameterize as the first threshold plus log gaps so that the thresholds stay ordered.
        def to_thresholds(unconstrained: np.ndarray) -> np.ndarray:
            return np.cumsum([unconstrained[0], *np.exp(unconstrained[1:])])

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            unconstrained = params[_NUM_WEIGHTS:]
            cutpoints = np.array([-np.inf, *to_thresholds(unconstrained), np.inf])
            scores = features.merits(params[:_NUM_WEIGHTS])
            gap_term = 1 / np.expm1(np.minimum(np.diff(cutpoints), 700))[grade_idx]
            grad_lower = sample.weights * (
                _sigmoid(cutpoints[grade_idx] - scores) + gap_term
            )
            grad_upper = sample.weights * (
                -_sigmoid(scores - cutpoints[grade_idx + 1]) - gap_term
            )
            grad_cutpoints = (
                np.bincount(grade_idx, grad_lower)[1:]
                + np.bincount(grade_idx, grad_upper)[:-1]
            )
            grad_unconstrained = np.cumsum(grad_cutpoints[::-1])[::-1] * [
                1,
                *np.exp(unconstrained[1:]),
            ]
            return np.concatenate(
                [features.gradient(-grad_lower - grad_upper), grad_unconstrained]
            )

        grade_cdf = np.cumsum(np.bincount(grade_idx, sample.weights))[:-1]
        prior_logits = np.log(grade_cdf / (1 - grade_cdf))
        initial_params = np.concatenate(
            [np.zeros(_NUM_WEIGHTS), prior_logits[:1], np.log(np.diff(prior_logits))]
        )
        penalties = np.where(
            np.arange(len(initial_params)) < _NUM_WEIGHTS, l1 / len(grade_idx), 0
        )
        fitted = minimize(compute_gradient, initial_params, penalties, steps, rate=1.0)
        weights = fitted[:_NUM_WEIGHTS].astype(np.float32)
        unconstrained = fitted[_NUM_WEIGHTS:]
        return cls(weights, grades.tolist(), to_thresholds(unconstrained).tolist())


def train_quality(
    docs: DataFrame,
    ratings: DataFrame,
    grade_col: str = "quality",
    limits: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Fit a model on a sample, capped by `limits`, of the documents labelled in `ratings`.

    Ratings are matched on doc_id. Grades are integers on any scale, where higher is better. See
    `draw_sample` for how null and duplicate rows are handled.
    """
    return fit_on_sample(
        QualityModel, draw_sample(docs, ratings, F.col(grade_col), limits)
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` and `selected` to every row.

    The tail probability is P(grade >= `min_grade`), where `min_grade` defaults to the highest
    grade. A row is selected if it is at least `min_probability`. Scores depend only on the full
    `text`, so duplicate rows get identical results. Null or wordless text gets the lowest grade
    with probability 1. Other columns pass through unless an output column has the same name. No
    shuffle is required.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for batch in iter_slices(texts):
            features = _DocumentFeatures(texts[batch].to_pylist())
            scores[batch] = np.where(
                features.sizes > 0, features.merits(broadcast_weights.value), -np.inf
            )
        return pa.array(scores)

    tail_probs = [
        F.lit(1.0),
        *(
            1 / (1 + F.exp(threshold - F.col("merit")))
            for threshold in model.thresholds
        ),
    ]
    grade_deltas = np.diff(model.grades, prepend=0).tolist()
    target_grade = model.grades[-1] if min_grade is None else min_grade
    tail_prob = next(
        (p for grade, p in zip(model.grades, tail_probs) if grade >= target_grade),
        F.lit(0.0),
    )
    return with_results(
        docs.select(
            F.struct("*").alias("row"),
            pushdown_barrier(merit=score_texts(utf8_bytes("text"))),
        ),
        expected_grade=sum(delta * p for delta, p in zip(grade_deltas, tail_probs)),
        tail_probability=tail_prob,
        selected=tail_prob >= min_probability,
    )


def _log_bucket(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(counts)[1], _NUM_LOG_BUCKETS - 1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))

"""Toxicity classification with multiple-instance learning.

A logistic model scores each sentence, and a document is toxic if any sentence is: its score is the
noisy-or 1 - prod(1 - p). Training maximizes the likelihood of the document labels, so the model
learns to identify toxic sentences without sentence-level labels.
"""

import heapq
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cinetally.functions.evaluation import pushdown_barrier
from cinetally.llm.arrays import TextBuffer, find_equal_runs, iter_slices, sums
from cinetally.llm.rows import utf8_bytes, with_results
from cinetally.llm.training import (
    Sample,
    SampleLimits,
    draw_sample,
    fit_on_sample,
    minimize,
)
from cinetally.llm.word_features import NUM_HASH_BUCKETS, WordFeatures

_STEM_BYTES = (4, 5, 6, 7, 8, 10)

# Feature selection assumes that each occurrence of a feature adds this much to a document's hazard.
_TRIAL_HAZARD = 0.25

# A selected feature adds only this fraction of the trial hazard, so that co-occurring toxic terms
# can still be selected.
_EXPLAINED_SHARE = 0.3

# Initialize so that any single selected feature makes a sentence toxic. Only non-toxic documents
# that contain a feature push its weight down.
_FIRST_WEIGHT, _FIRST_BIAS = 8.0, -6.0

_PREDICTION_SCHEMA = (
    "score double, sentences array<struct<start: bigint, text: string, score: double>>"
)


class _Sentences:
    """Texts split into sentences at line feeds and at `.`, `!` or `?` followed by whitespace."""

    def __init__(self, documents: list[bytes]):
        self.texts = texts = TextBuffer(documents)
        self.words = words = WordFeatures.of(texts, _STEM_BYTES, (), plain=True)
        spaces = np.flatnonzero(texts.is_space())
        boundaries = spaces[
            (texts.data[spaces] == 0x0A) | np.isin(texts.data[spaces - 1], list(b".!?"))
        ]
        first_word, word_counts = find_equal_runs(
            np.searchsorted(boundaries, words.starts)
        )
        self.starts = words.starts[first_word]
        self.ends = words.ends[first_word + word_counts - 1]
        self.of_word = np.repeat(np.arange(len(word_counts)), word_counts)
        self.document = np.repeat(
            np.arange(len(documents)), texts.count_in_each(self.starts)
        )

    def hazards(self, logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return -log(1 - p) per sentence and per document. In this form the noisy-or is a sum."""
        sentence_hazards = np.logaddexp(0, logits)
        return sentence_hazards, sums(
            self.document, sentence_hazards, len(self.texts.starts)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model with one weight per hashed word or stem, plus a bias."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, sample: Sample, min_gain: float = 3.0, l1: float = 1e-4, steps: int = 300
    ) -> "ToxicityModel":
        """Fit on binary labels. With no toxic examples, the model scores every text 0.

        Only features that raise the log-likelihood by at least `min_gain` get a weight. Without
        feature selection, the model would overfit to a rare word in each toxic example.
        """
        weights = np.zeros(NUM_HASH_BUCKETS, np.float32)
        if not sample.labels.any():
            return cls(weights, -np.inf)
        sentences = _Sentences(sample.texts)
        is_toxic = sample.labels == 1
        features = _select_features(sentences, is_toxic, min_gain)
        word_idx, feature_idx = sentences.words.uses(features)
        sentence_idx = sentences.of_word[word_idx]
        num_sentences = len(sentences.starts)

        def gradient(params: np.ndarray) -> np.ndarray:
            hazards, doc_hazards = sentences.hazards(
                params[-1] + sums(sentence_idx, params[feature_idx], num_sentences)
            )
            odds = np.expm1(np.clip(doc_hazards, 1e-300, 700))
            doc_grad = sample.weights * np.where(is_toxic, -1 / odds, 1)
            logit_grad = doc_grad[sentences.document] * _hazard_to_probability(hazards)
            return np.append(
                sums(feature_idx, logit_grad[sentence_idx], len(features)),
                logit_grad.sum(),
            )

        initial_params = np.append(np.full(len(features), _FIRST_WEIGHT), _FIRST_BIAS)
        penalties = np.append(np.full(len(features), l1 / len(is_toxic)), 0)
        *weights[features], bias = minimize(
            gradient, initial_params, penalties, steps, rate=0.3
        )
        return cls(weights, float(bias))

    def judge(self, documents: list[bytes], sentence_threshold: float) -> list[dict]:
        """Return each document's score and its sentences that score at least `sentence_threshold`."""
        sentences = _Sentences(documents)
        weight_sums = sentences.words.totals(
            self.weights, sentences.of_word, len(sentences.starts)
        )
        sentence_scores, doc_scores = map(
            _hazard_to_probability, sentences.hazards(self.bias + weight_sums)
        )
        flagged_idx = np.flatnonzero(sentence_scores >= sentence_threshold)
        starts = sentences.starts[flagged_idx]
        doc_idx = sentences.document[flagged_idx]
        flagged = [
            {"start": start, "text": text.decode(errors="replace"), "score": score}
            for start, text, score in zip(
                starts - sentences.texts.starts[doc_idx],
                sentences.texts.cut(starts, sentences.ends[flagged_idx]),
                sentence_scores[flagged_idx],
            )
        ]
        bounds = pairwise(np.searchsorted(doc_idx, np.arange(len(documents) + 1)))
        return [
            {"score": score, "sentences": flagged[lo:hi]}
            for score, (lo, hi) in zip(doc_scores, bounds)
        ]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Fit a model on a sample of `docs` joined to `labels` on doc_id, capped by `limits`.

    Any nonzero label means toxic. See `draw_sample` for how nulls and duplicates are handled.
    """
    is_toxic = F.col(label_col).cast("double") != 0
    return fit_on_sample(ToxicityModel, draw_sample(docs, labels, is_toxic, limits))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    sentence_threshold: float = 0.5,
) -> DataFrame:
    """Add `score`, `predicted` (1 if score >= `threshold`) and `offending_sentences` to every row.

    Each offending sentence includes its UTF-8 byte offset and its own score. Scoring uses only
    `text`, without truncation, so duplicate rows get the same result. Text that is null or has no
    words scores 0. Other columns pass through unless an output column has the same name. No shuffle
    is required.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.bias)
    )
    prediction_type = to_arrow_type(StructType.fromDDL(_PREDICTION_SCHEMA))

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        local_model = ToxicityModel(*broadcast_params.value)
        predictions = []
        for batch_slice in iter_slices(texts):
            predictions += local_model.judge(
                texts[batch_slice].to_pylist(), sentence_threshold
            )
        return pa.array(predictions, prediction_type)

    scored_df = docs.select(
        F.struct("*").alias("row"),
        pushdown_barrier(verdict=predict(utf8_bytes("text"))),
    )
    return with_results(
        scored_df,
        score=F.col("verdict.score"),
        predicted=(F.col("verdict.score") >= threshold).cast("int"),
        offending_sentences=F.col("verdict.sentences"),
    )


def _select_features(
    sentences: _Sentences, is_toxic: np.ndarray, min_gain: float
) -> np.ndarray:
    """Greedily select word and stem features by their marginal log-likelihood gain.

    Each word in a toxic document counts toward at most one selected feature. A stem therefore
    covers all its word forms, and unseen forms get the same weight as those in the sample.
    """
    words, num_docs = sentences.words, len(is_toxic)
    word_to_doc = sentences.document[sentences.of_word]
    hazards = np.full(num_docs, -np.log1p(-is_toxic.sum() / (num_docs + 1)))

    def compute_doc_gains(doc_idx: np.ndarray, counts: np.ndarray) -> np.ndarray:
        current = hazards[doc_idx]
        delta = _TRIAL_HAZARD * counts
        toxic_gain = np.log(
            _hazard_to_probability(current + delta) / _hazard_to_probability(current)
        )
        return np.where(is_toxic[doc_idx], toxic_gain, -delta)

    def compute_initial_gains(buckets: np.ndarray) -> np.ndarray:
        pairs, counts = np.unique_counts(
            buckets[words.spelling] * num_docs + word_to_doc
        )
        return sums(
            pairs // num_docs,
            compute_doc_gains(pairs % num_docs, counts),
            NUM_HASH_BUCKETS,
        )

    gains = sum(map(compute_initial_gains, words.slots))
    candidates = np.flatnonzero(gains >= min_gain)
    word_idx, candidate_idx = words.uses(candidates)
    words_by_candidate = np.split(
        word_idx[np.argsort(candidate_idx)], np.bincount(candidate_idx).cumsum()
    )
    heap = sorted((-gains[bucket], idx) for idx, bucket in enumerate(candidates))
    selected = []
    is_covered = np.zeros(len(word_to_doc), bool)
    # Lazy greedy: gains only fall as features are added, so recompute only the top of the heap.
    while heap:
        _, idx = heapq.heappop(heap)
        uncovered = words_by_candidate[idx][~is_covered[words_by_candidate[idx]]]
        doc_idx, counts = np.unique(word_to_doc[uncovered], return_counts=True)
        gain = compute_doc_gains(doc_idx, counts).sum()
        if gain >= min_gain and heap and gain < -heap[0][0]:
            heapq.heappush(heap, (-gain, idx))
        elif gain >= min_gain:
            selected.append(candidates[idx])
            hazards[doc_idx] += _EXPLAINED_SHARE * _TRIAL_HAZARD * counts
            is_covered[uncovered] = is_toxic[word_to_doc[uncovered]]
    return np.array(selected, np.int64)


def _hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards)

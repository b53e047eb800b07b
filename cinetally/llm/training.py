"""Utilities for training small linear models on a bounded sample of labelled documents."""

import pickle
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.draws import DEFAULT_SEED, signed_noise
from cinetally.llm.rows import DOCUMENT_KEY, with_document_key
from cinetally.operators.joins import lookup_join
from cinetally.sources.literals import create_local_df
from cinetally.workspace import materialize

Model = TypeVar("Model")


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size of a training sample."""

    documents: int = 20_000
    text_bytes: int = 16 << 20


@dataclass(frozen=True)
class Sample:
    """Labelled, untruncated texts. `weights` sum to 1 and restore the corpus label distribution."""

    texts: list[bytes]
    labels: np.ndarray
    weights: np.ndarray


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return a predicate that selects the third of documents held out for evaluation."""
    return F.coalesce(
        F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )


def draw_sample(
    docs: DataFrame, labels: DataFrame, label_expr: Column, limits: SampleLimits
) -> DataFrame:
    """Draw a hash-based stratified sample of (text, label, weight) rows, capped by `limits`.

    Documents are drawn round-robin across labels. Rows with a null id or label are ignored.
    Duplicate texts count once, with their maximum label. A text that exceeds the remaining byte
    budget is skipped, never truncated.
    """
    keyed_df = with_document_key(docs.select("doc_id", "text").dropna(subset="doc_id"))
    valid_labels_df = labels.select(
        F.col("doc_id").alias("doc"), label_expr.cast("long").alias("label")
    ).dropna()
    labelled_df = materialize(
        keyed_df.select(*DOCUMENT_KEY, F.length("text").alias("size"))
        .join(valid_labels_df.groupBy("doc").agg(F.max("label").alias("label")), "doc")
        .groupBy("version", "size")
        .agg(F.max("label").alias("label"))
    )
    # A uniform hash scaled by the label's row count approximates a random rank within that label.
    counted_df = lookup_join(
        labelled_df, materialize(labelled_df.groupBy("label").count()), ["label"]
    )
    approx_rank = F.abs(signed_noise(DEFAULT_SEED, "version")) * F.col("count")
    candidates_df = materialize(
        counted_df.orderBy(approx_rank, "version").limit(limits.documents)
    )
    label_counters = defaultdict(count)
    sampled_rows = []
    remaining_bytes = limits.text_bytes
    for row in sorted(
        candidates_df.orderBy(approx_rank).collect(),
        key=lambda row: next(label_counters[row.label]),
    ):
        if row.size <= remaining_bytes:
            sampled_rows.append(row)
            remaining_bytes -= row.size

    sampled_counts = Counter(row.label for row in sampled_rows)
    sample_keys_df = create_local_df(
        docs.sparkSession,
        "version long, label long, weight double",
        version=[row.version for row in sampled_rows],
        label=[row.label for row in sampled_rows],
        weight=[row["count"] / sampled_counts[row.label] for row in sampled_rows],
    )
    sample_df = keyed_df.join(F.broadcast(sample_keys_df), "version").select(
        "text", "label", "weight"
    )
    return materialize(sample_df.distinct())


def fit_on_sample(model_cls: type[Model], sample_df: DataFrame) -> Model:
    """Run `model_cls.fit` on an executor, which has more memory available than the driver."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels, weights = pa.Table.from_batches(batches).sort_by("text").columns
        normalized_weights = weights.to_numpy() / weights.to_numpy().sum()
        model = model_cls.fit(
            Sample(texts.to_pylist(), labels.to_numpy(), normalized_weights)
        )
        yield pa.record_batch({"fields": [pickle.dumps(vars(model))]})

    if sample_df.isEmpty():
        return model_cls.fit(Sample([], np.empty(0, int), np.empty(0)))
    (result,) = (
        sample_df.coalesce(1).mapInArrow(fit_partition, "fields binary").collect()
    )
    return model_cls(**pickle.loads(result.fields))


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    l1: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Minimize a loss with per-parameter L1 penalties using proximal AdaGrad with momentum.

    Step sizes are capped at a fixed multiple of the smallest, so frequent features are learned
    first and rare features fit only the residual.
    """
    params = initial_params.copy()
    velocity = np.zeros_like(initial_params)
    grad_sq_sum = np.zeros_like(initial_params)
    for _ in range(steps):
        lookahead = params + 0.9 * velocity
        grad = gradient_fn(lookahead)
        grad_sq_sum += grad**2
        step_size = rate / np.sqrt(
            grad_sq_sum + 1e-3 * grad_sq_sum[l1 > 0].max(initial=0) + 1e-24
        )
        new_params = lookahead - step_size * grad
        new_params -= np.clip(new_params, -step_size * l1, step_size * l1)
        params, velocity = new_params, new_params - params
    return params

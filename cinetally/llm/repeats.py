"""Distributed pipeline for finding duplicate text windows with a pluggable dedup strategy.

A window is a fixed number of units (words or bytes). Most of a corpus is unique, so:

1. Chunks of documents exchange hashed keys to find the windows that may have a duplicate.
2. These candidates are extracted as excerpts, each with a routing key derived only from content,
   so equal windows land in the same shard. Identical excerpts are deduplicated to the earliest.
3. Each shard compares the actual text and reports the first occurrence of every window.
4. Any candidate window that is not a first occurrence is a duplicate.

Hashes only select the candidates to compare, so the result is exact. Chunks and shards have a
fixed size, and their number scales with the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cinetally.llm.arrays import (
    SLICE_BYTES,
    TextBuffer,
    find_equal_runs,
    expand_groups,
    iter_slices,
)
from cinetally.llm.rows import (
    DOCUMENT_KEY,
    with_document_key,
    checkpoint_and_clean_shuffles,
    utf8_bytes,
)
from cinetally.llm.shared_keys import TAG_SCHEMA, KeyExchange, KeyPredicate
from cinetally.operators.joins import lookup_join
from cinetally.session import get_shuffle_partitions

_RUN_SCHEMA = "doc long, version long, start long, windows long"
_EXCERPT_SCHEMA = f"{_RUN_SCHEMA}, lead long, route long, text binary"
_POSITION_KEY = [*DOCUMENT_KEY, "start"]


class Excerpts(NamedTuple):
    """Runs of consecutive windows that share a routing key (`route`)."""

    document: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    route: np.ndarray
    text: list[bytes]


class DedupStrategy(Protocol):
    """Interface for the algorithm-specific steps of the deduplication pipeline."""

    window: int

    def keys(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes to index and the hashes that only probe the index."""

    def excerpts(self, texts: TextBuffer, is_shared: KeyPredicate) -> Excerpts:
        """Extract every candidate duplicate window exactly once. `lead` is strategy-specific."""

    def first_occurrences(self, shard: pa.Table) -> np.ndarray:
        """Return a first-occurrence mask over all windows, given excerpts in corpus order."""

    def window_texts(self, excerpt: Column, offsets: Column) -> Column:
        """Return a key for each window at `offsets`. Keys match if and only if the windows do."""


@dataclass(frozen=True)
class TaskSizes:
    """Bytes of text a task processes at once. These bound memory and never affect results."""

    chunk: int = 8 << 20
    shard: int = 2 << 20
    route: int = 256 << 10


def with_repeated_spans(
    docs: DataFrame, strategy: DedupStrategy, sizes: TaskSizes
) -> DataFrame:
    """Return `with_document_key(docs)` plus `spans`, the maximal duplicate (start, end) ranges."""
    documents = with_document_key(docs.select("doc_id", "text")).drop("row")
    excerpts = checkpoint_and_clean_shuffles(
        _extract_excerpts(documents, strategy, sizes)
    )
    first_runs = _first_occurrences(excerpts, strategy, sizes)
    spans = checkpoint_and_clean_shuffles(
        _covered_spans(excerpts, first_runs, strategy.window)
    )
    empty_spans = F.array().cast(spans.schema["spans"].dataType)
    # A shuffle hash join streams the texts. A sort-merge join would sort them and spill a copy.
    joined = (
        with_document_key(docs)
        .drop("text")
        .join(spans.hint("shuffle_hash"), DOCUMENT_KEY, "left")
    )
    return joined.withColumns(
        {"text": utf8_bytes("row.text"), "spans": F.coalesce("spans", empty_spans)}
    )


def _extract_excerpts(
    documents: DataFrame, strategy: DedupStrategy, sizes: TaskSizes
) -> DataFrame:
    exchange = KeyExchange(buckets=_num_partitions(documents, sizes.chunk))

    def emit_tags(chunk: pa.Table) -> pa.Table:
        index_hashes, probe_hashes = zip(
            *(strategy.keys(texts) for _, texts in _iter_text_batches(chunk))
        )
        build_tags = partial(exchange.offer, chunk["chunk"][0].as_py())
        return pa.concat_tables(
            [
                build_tags(index_hashes, indexed=True),
                build_tags(probe_hashes, indexed=False),
            ]
        )

    def extract_candidates(chunk: pa.Table, shared_tags: pa.Table) -> pa.Table:
        tables = []
        is_shared = exchange.key_test(shared_tags)
        for batch, texts in _iter_text_batches(chunk):
            excerpts = strategy.excerpts(texts, is_shared)
            columns = {
                name: batch[name].take(excerpts.document) for name in DOCUMENT_KEY
            }
            columns |= {
                "start": excerpts.start,
                "windows": excerpts.windows,
                "lead": excerpts.lead,
            }
            columns |= {
                "route": excerpts.route.view(np.int64),
                "text": pa.array(excerpts.text, "binary"),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    # Both passes reuse the same shuffle of the documents.
    tags = _group_into_chunks(documents, exchange.buckets).applyInArrow(
        emit_tags, TAG_SCHEMA
    )
    shared_tags = _dealt(exchange.answer(tags), "chunk", exchange.buckets).groupBy(
        "chunk"
    )
    return (
        _group_into_chunks(documents, exchange.buckets)
        .cogroup(shared_tags)
        .applyInArrow(extract_candidates, _EXCERPT_SCHEMA)
    )


def _group_into_chunks(documents: DataFrame, num_chunks: int) -> GroupedData:
    row_number = F.row_number().over(
        Window.partitionBy("chunk", *DOCUMENT_KEY).orderBy("version")
    )
    chunk_id = F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(num_chunks)).cast("int")
    return (
        _dealt(documents.withColumn("chunk", chunk_id), "chunk", num_chunks)
        .withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
        .drop("copy")
        .groupBy("chunk")
    )


def _first_occurrences(
    excerpts: DataFrame, strategy: DedupStrategy, sizes: TaskSizes
) -> DataFrame:
    """Return the runs of windows that have no earlier duplicate."""

    def find_first_runs(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in _POSITION_KEY])
        is_first = strategy.first_occurrences(shard)
        excerpt_idx, offset = expand_groups(shard["windows"].to_numpy())
        starts, lengths = find_equal_runs(excerpt_idx, is_first)
        starts, lengths = starts[is_first[starts]], lengths[is_first[starts]]
        runs = {
            name: shard[name].to_numpy()[excerpt_idx[starts]] for name in _POSITION_KEY
        }
        return pa.table(
            runs | {"start": runs["start"] + offset[starts], "windows": lengths}
        )

    deduped = checkpoint_and_clean_shuffles(
        _select_earliest(excerpts, "route", "text", "windows", "lead")
    )
    route_sizes = deduped.groupBy("route").agg(F.sum(F.length("text")).alias("bytes"))
    hot_routes = checkpoint_and_clean_shuffles(
        route_sizes.filter(F.col("bytes") > sizes.route).select("route")
    )
    num_shards = _num_partitions(deduped, sizes.shard)
    shard_id = F.pmod(F.xxhash64("route"), F.lit(num_shards)).cast("int")
    unskewed = lookup_join(deduped, hot_routes, ["route"], "left_anti").withColumn(
        "shard", shard_id
    )
    first_runs = (
        _dealt(unskewed, "shard", num_shards)
        .groupBy("shard")
        .applyInArrow(find_first_runs, _RUN_SCHEMA)
    )
    if hot_routes.isEmpty():
        return checkpoint_and_clean_shuffles(first_runs)

    # A common passage in many different contexts creates a hot route too large for one shard.
    # Explode such routes into single windows, which a plain aggregation can deduplicate.
    offsets = F.sequence(F.lit(0), (F.col("windows") - 1).cast("int"))
    exploded = (
        lookup_join(deduped, hot_routes, ["route"], "left_semi")
        .select(
            *_POSITION_KEY, F.posexplode(strategy.window_texts(F.col("text"), offsets))
        )
        .withColumn("start", F.col("start") + F.col("pos"))
    )
    hot_first_runs = _select_earliest(exploded, "col").select(
        *_POSITION_KEY, F.lit(1).alias("windows")
    )
    return checkpoint_and_clean_shuffles(first_runs).unionByName(
        checkpoint_and_clean_shuffles(hot_first_runs)
    )


def _select_earliest(df: DataFrame, *group_cols: str) -> DataFrame:
    first_position = F.min(F.struct(*_POSITION_KEY)).alias("first")
    return df.groupBy(*group_cols).agg(first_position).select(*group_cols, "first.*")


def _covered_spans(
    candidates: DataFrame, first_runs: DataFrame, window: int
) -> DataFrame:
    """Subtract `first_runs` from `candidates` with a sweep line and merge touching windows."""

    def to_boundaries(runs: DataFrame, sign: int) -> DataFrame:
        endpoints = (
            F.col("start"),
            F.lit(sign),
            F.col("start") + F.col("windows"),
            F.lit(-sign),
        )
        return runs.select(
            *DOCUMENT_KEY, F.stack(F.lit(2), *endpoints).alias("at", "step")
        )

    # Boundaries alternate between the start and end of a run of duplicate windows. Two runs stay
    # separate only if the last window of the first run does not cover the gap between them.
    by_position = Window.partitionBy(*DOCUMENT_KEY).orderBy("at")
    position = F.col("at")
    is_start = F.col("step") > 0
    gap = F.when(is_start, position - F.lag(position).over(by_position)).otherwise(
        F.lead(position).over(by_position) - position
    )
    starts = F.sort_array(F.collect_list(F.when(is_start, position))).alias("start")
    ends = F.sort_array(F.collect_list(F.when(~is_start, position + window - 1))).alias(
        "end"
    )
    return (
        to_boundaries(candidates, 1)
        .unionByName(to_boundaries(first_runs, -1))
        .groupBy(*DOCUMENT_KEY, "at")
        .agg(F.sum("step").alias("step"))
        .filter(F.col("step") != 0)
        .withColumn("gap", gap)
        .filter(F.isnull("gap") | (F.col("gap") >= window))
        .groupBy(*DOCUMENT_KEY)
        .agg(starts, ends)
        .select(*DOCUMENT_KEY, F.arrays_zip("start", "end").alias("spans"))
    )


def _num_partitions(df: DataFrame, max_bytes: int) -> int:
    """Return a partition count that bounds partition size and keeps the cluster utilized."""
    total_bytes = df.agg(F.sum(F.length("text") + 32)).first()[0] or 1
    min_partitions = min(
        get_shuffle_partitions(df.sparkSession), math.ceil(total_bytes / SLICE_BYTES)
    )
    return max(math.ceil(total_bytes / max_bytes), min_partitions)


def _dealt(df: DataFrame, id_col: str, num_groups: int) -> DataFrame:
    """Assign numbered groups to partitions round-robin. Hash partitioning would cause skew."""
    return df.repartitionById(
        min(num_groups, get_shuffle_partitions(df.sparkSession)), id_col
    )


def _iter_text_batches(chunk: pa.Table) -> Iterator[tuple[pa.Table, TextBuffer]]:
    for row_slice in iter_slices(chunk["text"]):
        yield chunk[row_slice], TextBuffer(chunk["text"][row_slice].to_pylist())

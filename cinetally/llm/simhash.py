"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint is split into three segments, treated cyclically. Each segment is decoded to its
nearby codeword indices, and each index is combined with the exact next segment to form a join key.
If two fingerprints differ in at most two bits, one segment is identical and the preceding one
decodes to a common index, so they share a key. Fingerprints are self-joined on these keys, and the
Hamming distance of each candidate pair is then verified.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.llm.golay import INDEX_BITS, nearby_indices
from cinetally.llm.rows import (
    DOCUMENT_KEY,
    with_document_key,
    checkpoint_and_clean_shuffles,
)
from cinetally.operators.components import connected_components
from cinetally.operators.joins import lookup_join

# The start bit and width of each segment.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))

_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    hot_key_threshold: int = 32,
) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, fingerprint, component_id) for every row.

    Text is split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is set
    in the XXH64 of more than half of the text's shingles. A text shorter than `shingle_words` is a
    single shingle; a null or blank text has fingerprint 0, which is matched like any other.
    Fingerprints are linked if their Hamming distance is within `max_distance` (at most 2), and
    `component_id` is the smallest doc_id in the connected component. Duplicate rows are preserved.
    A null id is a regular member, but is the `component_id` only if the component has no other id.
    Other columns are dropped.

    `hot_key_threshold` only selects how a key's fingerprints are compared; it never loses a match.
    """
    clustered = _assign_components(docs, shingle_words, max_distance, hot_key_threshold)
    return clustered.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    hot_key_threshold: int = 32,
) -> DataFrame:
    """Keep the full row with the smallest doc_id from each `near_duplicate_groups` component."""
    clustered = _assign_components(docs, shingle_words, max_distance, hot_key_threshold)
    canonical_keys = checkpoint_and_clean_shuffles(
        clustered.select("first.doc", "first.version").distinct()
    )
    dedup_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    ranked = (
        with_document_key(docs)
        .drop("text")
        .withColumn("copy", F.row_number().over(dedup_window))
    )
    return (
        ranked.filter(F.col("copy") == 1)
        .join(canonical_keys, DOCUMENT_KEY, "left_semi")
        .select("row.*")
    )


def fingerprint_links(
    fingerprints: DataFrame, max_distance: int, hot_key_threshold: int
) -> DataFrame:
    """Return verified edges (a, b) that connect all fingerprints within `max_distance` bits."""
    if not 0 <= max_distance < len(_SEGMENTS):
        raise ValueError(f"max_distance must be 0, 1 or 2, not {max_distance}")
    golay_keys = F.array_distinct(
        F.arrow_udf(_golay_keys, "array<long>")("fingerprint")
    )
    deduped = fingerprints.select("fingerprint").distinct()
    keyed = checkpoint_and_clean_shuffles(
        deduped.withColumn("key", F.explode_outer(golay_keys))
    )
    key_counts = checkpoint_and_clean_shuffles(
        keyed.groupBy("key").count().filter(F.col("count") > 1)
    )
    candidates = checkpoint_and_clean_shuffles(lookup_join(keyed, key_counts, ["key"]))

    is_hot_key = F.col("count") >= hot_key_threshold
    unskewed = candidates.filter(~is_hot_key).select("key", "fingerprint")
    pairs = (
        unskewed.toDF("key", "a").join(unskewed.toDF("key", "b"), "key").filter("a < b")
    )
    star_edges = _link_hot_keys(
        candidates.filter(is_hot_key).select("fingerprint").distinct()
    )
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (
        pairs.drop("key")
        .unionByName(star_edges)
        .filter(distance.between(1, max_distance))
        .distinct()
    )


def _link_hot_keys(fingerprints: DataFrame) -> DataFrame:
    """Link the fingerprints of hot keys in linear time, avoiding a quadratic self-join.

    Fingerprints within two bits of each other are within one bit of a common center. The at most
    65 around a center are all within two bits of each other, so linking each to one hub suffices.
    """
    fingerprint = F.col("fingerprint")
    flip_masks = [
        F.lit(0),
        *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)),
    ]
    hub = F.min_by(fingerprint, F.struct(F.col("flip") != 0, fingerprint))
    by_center = Window.partitionBy(fingerprint.bitwiseXOR(F.col("flip")))
    exploded = fingerprints.withColumn("flip", F.explode(F.array(*flip_masks)))
    return exploded.select(hub.over(by_center).alias("a"), fingerprint.alias("b"))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, hot_key_threshold: int
) -> DataFrame:
    """Return each row's doc_id and fingerprint with the `first` document of its component."""
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    documents = with_document_key(docs.select("doc_id", "text"))
    fingerprints = checkpoint_and_clean_shuffles(
        documents.select(
            *DOCUMENT_KEY, "row.doc_id", fingerprint_udf("text").alias("fingerprint")
        )
    )
    edges = fingerprint_links(fingerprints, max_distance, hot_key_threshold)
    components = connected_components(edges).toDF("fingerprint", "component")
    members = checkpoint_and_clean_shuffles(
        lookup_join(fingerprints, components, ["fingerprint"], "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    first_doc = F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("first")
    return lookup_join(
        members,
        checkpoint_and_clean_shuffles(members.groupBy("component").agg(first_doc)),
        ["component"],
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _golay_keys(fingerprints: pa.Array) -> pa.Array:
    segments = [
        fingerprints.to_numpy() >> start_bit & (1 << width) - 1
        for start_bit, width in _SEGMENTS
    ]
    keys = np.hstack(
        [
            (exact[:, None] * len(segments) + segment_idx) << INDEX_BITS
            | nearby_indices(fuzzy)
            for segment_idx, (fuzzy, exact) in enumerate(
                zip(segments, [*segments[1:], segments[0]])
            )
        ]
    )
    offsets = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
    return pa.ListArray.from_arrays(offsets, keys.ravel())

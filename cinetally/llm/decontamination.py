"""Detect benchmark passages in training text with spaced seeds, using only column expressions.

A seed hashes the tokens at a mask's 1 positions and ignores those at its 0 positions, so it still
matches when an ignored token has been substituted. Benchmark seeds are joined with the seeds at
every position of every document, and each hit is then verified by comparing the tokens around it.

Benchmarks are often generated from templates. A seed shared by many items is a hot join key that
would pair each of them with every document containing the phrase, so these hits are refined with
longer seeds before any pairs are generated.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.evaluation import pushdown_barrier
from cinetally.llm.rows import (
    DOCUMENT_KEY,
    with_document_key,
    checkpoint_and_clean_shuffles,
    with_results,
)
from cinetally.operators.joins import lookup_join
from cinetally.session import get_shuffle_partitions

_NOT_IN_TOKEN = r"[^\p{L}\p{M}\p{N}]+"

# Broadcast benchmarks of up to this many tokens. Their seeds take at most about 100 MB.
BROADCAST_TOKENS = 1_000_000

# A seed with at least this many benchmark occurrences is hot: its hits are refined before pairing.
CROWDED_FROM = 64


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` aligned tokens with at most `substitutions` mismatches.

    An item with fewer tokens must match exactly and in full. An item shorter than every mask is
    too short to indicate contamination and never matches. The masks must be lossless: wherever
    the substitutions fall in a window, some mask can be placed so that it ignores them all.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "111100011")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(
            range(self.window), min(self.substitutions, self.window)
        ):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )

    @property
    def shortest(self) -> int:
        """The minimum number of tokens an item needs in order to overlap."""
        return min(map(len, self.masks))

    def exact_masks(self) -> list[str]:
        """Return masks that match only overlaps: one per short-item size and substitution pattern."""
        offsets = range(self.window)
        return ["1" * size for size in range(self.shortest, self.window)] + [
            "".join("0" if offset in mismatches else "1" for offset in offsets)
            for mismatches in combinations(offsets, self.substitutions)
        ]


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    broadcast_tokens: int = BROADCAST_TOKENS,
    crowded_from: int = CROWDED_FROM,
) -> DataFrame:
    """Return one row per alignment of a benchmark item (item_id, text) that overlaps a document.

    The columns are doc_id, item_id, doc_start, item_start, length and substitutions. The last four
    are measured in tokens, from the first overlapping window to the end of the last. See
    `flag_contamination` for tokenization and edge cases.
    """
    items = _build_items(benchmark)
    item_ids = lookup_join(
        _deduplicate_benchmark(benchmark), items, ["item_tokens"]
    ).select("item", "item_id")
    overlaps = checkpoint_and_clean_shuffles(
        _find_overlaps(docs, items, rule, broadcast_tokens, crowded_from)
    )
    overlaps_with_ids = lookup_join(
        overlaps, checkpoint_and_clean_shuffles(item_ids), ["item"]
    )
    return overlaps_with_ids.select(
        "doc_id", "item_id", "doc_start", "item_start", "length", "substitutions"
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    broadcast_tokens: int = BROADCAST_TOKENS,
    crowded_from: int = CROWDED_FROM,
) -> DataFrame:
    """Add `contaminated`, `n_items` (overlapping items) and `longest_overlap` to every document.

    Tokens are lowercased runs of letters and digits. Texts are searched in full; a null text has
    no tokens. Ids may be null or duplicated on either side: each row is evaluated on its own text,
    and items with the same id and text count once. An empty benchmark flags no documents. Other
    columns are passed through, unless their name collides with a result column.

    `broadcast_tokens` and `crowded_from` affect only the query plan; no overlap is ever missed.
    """
    overlap_stats = (
        _find_overlaps(
            docs, _build_items(benchmark), rule, broadcast_tokens, crowded_from
        )
        .groupBy(*DOCUMENT_KEY, "item", "copies")
        .agg(F.max("length").alias("length"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sum("copies").alias("items"), F.max("length").alias("longest"))
    )
    return with_results(
        with_document_key(docs).join(
            checkpoint_and_clean_shuffles(overlap_stats), DOCUMENT_KEY, "left"
        ),
        contaminated=F.isnotnull("items"),
        n_items=F.coalesce("items", F.lit(0)),
        longest_overlap=F.coalesce("longest", F.lit(0)),
    )


def _deduplicate_benchmark(benchmark: DataFrame) -> DataFrame:
    tokens = _tokenize("text").alias("item_tokens")
    grouped = benchmark.select("item_id", "text", tokens).groupBy(
        "item_id", "item_tokens"
    )
    return grouped.agg(F.min("text").alias("text"))


def _build_items(benchmark: DataFrame) -> DataFrame:
    """Return one row per distinct token sequence, with a surrogate `item` key and `copies` count."""
    return checkpoint_and_clean_shuffles(
        _deduplicate_benchmark(benchmark)
        .groupBy("item_tokens")
        .agg(F.min("text").alias("text"), F.count("*").alias("copies"))
        .withColumns(
            {
                "item": F.monotonically_increasing_id(),
                "item_size": F.size("item_tokens"),
            }
        )
    )


def _find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    rule: OverlapRule,
    broadcast_tokens: int,
    crowded_from: int,
) -> DataFrame:
    documents = with_document_key(docs.select("doc_id", "text")).select(
        *DOCUMENT_KEY, "row.doc_id", "text"
    )
    hits = _find_seed_hits(
        documents.drop("doc_id"), items, rule, broadcast_tokens, crowded_from
    )
    hit_offset = F.least("at", "item_at")
    alignment_starts = {name: F.col(name) - hit_offset for name in ("at", "item_at")}
    alignments = checkpoint_and_clean_shuffles(
        hits.drop("seed", "width").withColumns(alignment_starts).distinct()
    )
    length = F.col("item_size") - F.col("item_at")
    excerpts = _attach_excerpts(documents, alignments, DOCUMENT_KEY, "at", length)
    return _verify(
        lookup_join(excerpts, items.drop("item_size"), ["item"], probe=alignments), rule
    )


def _find_seed_hits(
    documents: DataFrame,
    items: DataFrame,
    rule: OverlapRule,
    broadcast_tokens: int,
    crowded_from: int,
) -> DataFrame:
    """Return seed matches as positions `at` in a document and `item_at` in an item.

    Every overlap contains at least one such match.
    """
    can_broadcast = (items.agg(F.sum("item_size")).first()[0] or 0) <= broadcast_tokens
    items = items.select("item", "item_size", "text")
    item_seeds = _generate_seeds(_with_tokens(items), "item_at", rule.masks)
    doc_seeds = _generate_seeds(_with_tokens(documents), "at", rule.masks).drop("width")

    def join_doc_seeds(seeds: DataFrame) -> DataFrame:
        if can_broadcast:
            return doc_seeds.join(F.broadcast(seeds), "seed")
        return lookup_join(doc_seeds, seeds, ["seed"])

    seed_counts = item_seeds.groupBy("seed").count()
    hot_seeds = checkpoint_and_clean_shuffles(
        seed_counts.filter(F.col("count") >= crowded_from).select("seed")
    )
    if hot_seeds.isEmpty():
        return join_doc_seeds(item_seeds)
    refined_item_seeds = _refine_seeds(
        items, lookup_join(item_seeds, hot_seeds, ["seed"]), ["item"], "item_at", rule
    )
    refined_item_seeds = checkpoint_and_clean_shuffles(
        refined_item_seeds.filter(
            F.col("width") == F.least("item_size", F.lit(rule.window))
        )
    )
    refined_doc_seeds = _refine_seeds(
        documents, join_doc_seeds(hot_seeds), DOCUMENT_KEY, "at", rule
    ).drop("width")
    regular_hits = join_doc_seeds(
        lookup_join(item_seeds, hot_seeds, ["seed"], "left_anti")
    )
    return regular_hits.unionByName(
        lookup_join(refined_doc_seeds, refined_item_seeds, ["seed"])
    )


def _refine_seeds(
    texts: DataFrame, hits: DataFrame, key: list[str], position: str, rule: OverlapRule
) -> DataFrame:
    """Generate seeds from the rule's exact masks for every window that could contain a hit."""
    earliest_start = F.greatest(
        F.col(position) - (rule.window - rule.shortest), F.lit(0)
    )
    starts = hits.select(
        *key, F.explode(F.sequence(earliest_start, position)).alias(position)
    )
    windows = checkpoint_and_clean_shuffles(
        _attach_excerpts(
            texts,
            checkpoint_and_clean_shuffles(starts.distinct()),
            key,
            position,
            F.lit(rule.window),
        )
    )
    repartitioned = windows.repartition(
        get_shuffle_partitions(texts.sparkSession), *key, position
    )
    return (
        _generate_seeds(repartitioned, "offset", rule.exact_masks())
        .filter(F.col("offset") == 0)
        .drop("offset")
    )


def _attach_excerpts(
    texts: DataFrame,
    locations: DataFrame,
    key: list[str],
    position: str,
    length: Column,
) -> DataFrame:
    """Add to each location the `tokens` starting at its `position`, tokenizing each text once."""
    other_columns = texts.drop("text").columns
    tokenized = texts.join(locations, key, "left_semi").select(
        *other_columns, pushdown_barrier(tokens=_tokenize("text"))
    )
    excerpt = F.slice("tokens", F.col(position) + 1, length)
    return tokenized.join(locations, key).withColumn("tokens", excerpt)


def _generate_seeds(texts: DataFrame, position: str, masks: Sequence[str]) -> DataFrame:
    """Explode `tokens` into a `seed` and `width` per mask and `position`, keeping other columns."""
    other_columns = texts.drop("tokens").columns
    hashes, start = F.col("hashes"), F.col(position)
    stack_args = []
    for mask_index, mask in enumerate(masks):
        seed = F.xxhash64(
            F.lit(mask_index),
            *(hashes[start + offset] for offset in _mask_offsets(mask)),
        )
        stack_args += [
            F.when(start + len(mask) <= F.size(hashes), seed),
            F.lit(len(mask)),
        ]
    # posexplode_outer stops the optimizer from tokenizing a second time to filter out empty texts.
    return (
        texts.select(
            *other_columns,
            F.transform("tokens", lambda t: F.xxhash64(t)).alias("hashes"),
        )
        .select("*", F.posexplode_outer(hashes).alias(position, "hash"))
        .select(
            *other_columns,
            position,
            F.stack(F.lit(len(masks)), *stack_args).alias("seed", "width"),
        )
        .dropna(subset="seed")
    )


def _verify(candidates: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare each excerpt with its item token by token, and return the overlaps that meet `rule`."""
    item_size = F.col("item_size")
    aligned_length = F.size("differs")
    width = F.col("width")
    max_mismatches = F.when(item_size >= rule.window, rule.substitutions).otherwise(0)
    mismatch_flags = F.zip_with(
        F.slice("item_tokens", F.col("item_at") + 1, F.size("tokens")),
        "tokens",
        lambda item_token, doc_token: (item_token != doc_token).cast("int"),
    )

    def count_mismatches(start: Column, length: Column) -> Column:
        return F.aggregate(
            F.slice("differs", start + 1, length), F.lit(0), lambda acc, x: acc + x
        )

    window_starts = F.when(
        aligned_length >= width, F.sequence(F.lit(0), aligned_length - width)
    )
    first_start = F.array_min("windows")
    length = F.array_max("windows") - first_start + width
    overlap = F.struct(
        (F.col("at") + first_start).alias("doc_start"),
        (F.col("item_at") + first_start).alias("item_start"),
        length.alias("length"),
        count_mismatches(first_start, length).alias("substitutions"),
    )
    overlap_columns = F.inline(F.when(first_start.isNotNull(), F.array(overlap)))
    return (
        candidates.withColumn("differs", mismatch_flags)
        .withColumn("width", F.least(item_size, F.lit(rule.window)))
        .withColumn(
            "windows",
            F.filter(
                window_starts,
                lambda start: count_mismatches(start, width) <= max_mismatches,
            ),
        )
        .select(*DOCUMENT_KEY, "doc_id", "item", "copies", overlap_columns)
        .distinct()
    )


def _with_tokens(texts: DataFrame) -> DataFrame:
    return texts.withColumn("tokens", _tokenize("text")).drop("text")


def _tokenize(name: str) -> Column:
    text = F.coalesce(F.col(name).cast("string"), F.lit(""))
    return F.array_remove(F.split(F.lower(text), _NOT_IN_TOKEN), "")

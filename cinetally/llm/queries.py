"""Queries that run each corpus operator on a data directory's tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm.bpe import encode_documents, load_vocabulary
from cinetally.llm.decontamination import flag_contamination
from cinetally.llm.neighbours import nearest_neighbours
from cinetally.llm.quality import score_quality, train_quality
from cinetally.llm.rows import checkpoint_and_clean_shuffles, utf8_bytes
from cinetally.llm.sharding import assign_shards
from cinetally.llm.simhash import near_duplicate_groups
from cinetally.llm.style_tree import extract_main_text
from cinetally.llm.substring_dedup import remove_repeated_passages
from cinetally.llm.suffix_dedup import remove_repeated_bytes
from cinetally.llm.tables import read_corpus_table, read_training_labels
from cinetally.llm.toxicity import score_toxicity, train_toxicity
from cinetally.llm.training import is_held_out


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages; return removed spans and a digest of the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, window=20, keep_spacing=False).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("kept_text", 256).alias("kept_sha256"),
        "removed_spans",
    )


def jump_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards by id, and report each one's shard after resharding to 17."""
    digests = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(utf8_bytes("text")).cast("long") + 1).alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(checkpoint_and_clean_shuffles(digests), shards=16)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing two token mismatches."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 embeddings by inner product for every twentieth vec_id."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_documents(
        docs, load_vocabulary(tokenizer), packed=True, decode_again=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split and return each document's toxicity and offending sentences."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(
        docs, train_toxicity(docs, read_training_labels(spark, data_dir))
    )
    held_out = is_held_out().alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", "predicted", "offending_sentences"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return removed spans and a digest of the remaining bytes."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs, length=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed_spans",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by SimHash of 3-word shingles, linking at Hamming distance <= 2."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split and return expected grades and top-grade probabilities."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(
        docs, train_quality(docs, read_training_labels(spark, data_dir))
    )
    held_out = is_held_out().alias("held_out")
    return scored.select(
        "doc_id", held_out, "expected_grade", "tail_probability", "selected"
    )

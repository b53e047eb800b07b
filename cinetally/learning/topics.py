"""Topic modelling of the free-text tags that users apply to movies."""

from typing import NamedTuple

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cinetally.functions.draws import DEFAULT_SEED
from cinetally.insights.free_tags import with_terms
from cinetally.operators.vectors import constant_array
from cinetally.session import get_shuffle_partitions
from cinetally.sources.literals import create_local_df
from cinetally.workspace import checkpoint, materialize

_MIX_SCHEMA = "movie_id long, topic int, weight double, label string, num_terms int"
_TOPIC_SCHEMA = "topic int, terms array<string>, term_weights array<double>"


class Topics(NamedTuple):
    """Each movie's topic distribution and each topic's top terms."""

    movie_topics: DataFrame
    topics: DataFrame


def free_tag_topics(
    user_tags: DataFrame,
    count: int = 10,
    num_buckets: int = 1 << 16,
    max_iterations: int = 12,
    seed: int = DEFAULT_SEED,
) -> Topics:
    """Fit latent Dirichlet allocation, treating each movie's normalized tags as one document.

    Terms are hashed into `num_buckets` buckets, which bounds the size of the model and of each
    document regardless of vocabulary size. A movie's weights sum to 1, and `num_terms` is the
    number of terms they are based on. `label` lists the most frequent term in each of the topic's
    top three buckets.
    """
    spark = user_tags.sparkSession
    # The bucket expression matches how HashingTF assigns a 64-bit code to a bucket.
    term_counts = materialize(
        with_terms(user_tags, "movie_id", "user_id")
        .distinct()
        .groupBy("movie_id", "term")
        .count()
        .withColumn("code", F.xxhash64("term"))
        .withColumn("bucket", F.pmod(F.hash("code"), F.lit(num_buckets)))
    )
    num_used_buckets = term_counts.select("bucket").distinct().count()
    if num_used_buckets == 0:
        return Topics(
            create_local_df(spark, _MIX_SCHEMA), create_local_df(spark, _TOPIC_SCHEMA)
        )

    hashing_tf = HashingTF(
        inputCol="codes", outputCol="features", numFeatures=num_buckets
    )
    features_df = hashing_tf.transform(checkpoint(_build_documents(term_counts)))
    # Keep empty buckets from taking probability mass through the prior or the initialization.
    model = LDA(
        k=count,
        maxIter=max_iterations,
        subsamplingRate=1.0,
        topicConcentration=num_used_buckets / num_buckets / count,
        learningOffset=1e-9,
        seed=seed,
    ).fit(features_df)

    terms, weights = _top_terms(sorted(model.describeTopics().collect()), term_counts)
    topics = create_local_df(
        spark, _TOPIC_SCHEMA, topic=range(count), terms=terms, term_weights=weights
    )
    labels = constant_array(
        [", ".join(topic_terms[:3]) for topic_terms in terms], "string"
    )
    topic_weights = F.posexplode(vector_to_array("topicDistribution")).alias(
        "topic", "weight"
    )
    movie_topics = (
        model.transform(features_df)
        .select("movie_id", topic_weights, "num_terms")
        .select(
            "movie_id",
            "topic",
            "weight",
            labels[F.col("topic")].alias("label"),
            "num_terms",
        )
    )
    return Topics(movie_topics, topics)


def _build_documents(term_counts: DataFrame) -> DataFrame:
    """Return (movie_id, codes, num_terms), repeating one code per bucket by its log frequency."""
    log_frequency = F.ceil(F.log2(F.sum("count") + 1)).cast("int")
    return (
        term_counts.groupBy("movie_id", "bucket")
        .agg(
            F.array_repeat(F.min("code"), log_frequency).alias("codes"),
            F.count("*").alias("terms"),
        )
        .repartition(get_shuffle_partitions(term_counts.sparkSession), "movie_id")
        .groupBy("movie_id")
        .agg(
            F.flatten(F.collect_list("codes")).alias("codes"),
            F.sum("terms").cast("int").alias("num_terms"),
        )
        .sortWithinPartitions("movie_id")
    )


def _top_terms(
    topics: list[Row], term_counts: DataFrame
) -> tuple[list[list], list[list]]:
    """Return, per topic, the most frequent term in each top bucket and that bucket's weight."""
    term_by_bucket = dict(
        term_counts.filter(
            F.col("bucket").isin([i for topic in topics for i in topic.termIndices])
        )
        .groupBy("bucket", "term")
        .agg(F.sum("count").alias("count"))
        .groupBy("bucket")
        .agg(F.max_by("term", F.struct("count", "term")))
        .collect()
    )
    terms = [
        [term_by_bucket[i] for i in topic.termIndices if i in term_by_bucket]
        for topic in topics
    ]
    weights = [
        [w for i, w in zip(t.termIndices, t.termWeights) if i in term_by_bucket]
        for t in topics
    ]
    return terms, weights

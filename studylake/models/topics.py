"""Research topic clustering with k-means on study conditions and keywords."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.functions import trials
from studylake.models.features import build_hashing_tf
from studylake.operators.joins import lookup_join
from studylake.operators.ranking import top_k_per_key
from studylake.scratch import materialize
from studylake.sources.published import publish

_N_TOP_TERMS = 8


def trial_topics(
    silver: DataFrame, folder: str, k: int = 12, min_studies: int = 3, seed: int = 1
) -> DataFrame:
    """Return each study's `topic` and squared `distance` to its centroid, and publish one row per topic to `folder`.

    Each study is a unit vector of its terms that occur in at least `min_studies` studies. Clustering runs on hashed
    vectors to keep the model small. Centroids and distances are then computed by joining on the unhashed terms.
    """
    study_terms = materialize(
        silver.select("nct_id", F.explode(trials.subject_terms()).alias("term"))
    )
    vocabulary = (
        study_terms.groupBy("term").count().filter(F.col("count") >= min_studies)
    )
    filtered = lookup_join(study_terms, vocabulary, ["term"], "left_semi")
    studies = _assign_topics(
        materialize(
            filtered.groupBy("nct_id").agg(F.collect_list("term").alias("tokens"))
        ),
        k,
        seed,
    )

    n_terms = F.array_size("tokens").alias("n_terms")
    topic_terms = studies.select(
        "nct_id", n_terms, "topic", F.explode("tokens").alias("term")
    )
    weight = 1 / F.sqrt("n_terms")
    sizes = studies.groupBy("topic").agg(F.count("*").alias("n_studies"))
    sums = topic_terms.groupBy("topic", "term").agg(F.sum(weight).alias("total"))
    # `sizes` and `topics` have at most k rows, so they are safe to broadcast.
    centroids = materialize(
        sums.join(F.broadcast(sizes), "topic").withColumn(
            "mean", F.col("total") / F.col("n_studies")
        )
    )
    topics = publish(_describe_topics(centroids), folder)

    dot_products = (
        lookup_join(topic_terms, centroids, ["topic", "term"], "left")
        .groupBy("nct_id", "n_terms", "topic")
        .agg(F.sum(weight * F.col("mean")).alias("product"))
    )
    distance = F.greatest(
        1 - 2 * F.col("product") + F.col("squared_length"), F.lit(0.0)
    )
    return dot_products.join(F.broadcast(topics), "topic").select(
        "nct_id", "n_terms", "topic", distance.alias("distance")
    )


def _assign_topics(studies: DataFrame, k: int, seed: int) -> DataFrame:
    if studies.isEmpty():
        return studies.withColumn("topic", F.lit(0))
    vectors = Normalizer(inputCol="features", outputCol="unit").transform(
        build_hashing_tf().transform(studies)
    )
    model = KMeans(
        k=k, seed=seed, featuresCol="unit", predictionCol="topic", maxIter=15
    ).fit(vectors)
    return materialize(model.transform(vectors).select(*studies.columns, "topic"))


def _describe_topics(centroids: DataFrame) -> DataFrame:
    """Return each topic's study count, squared centroid norm and top terms."""
    top_terms = top_k_per_key(
        centroids, ["topic"], _N_TOP_TERMS, F.desc("mean"), "term"
    )
    term_lists = top_terms.groupBy("topic").agg(
        F.sort_array(F.collect_list(F.struct("rank", "term")))["term"].alias(
            "leading_terms"
        )
    )
    squared_norms = centroids.groupBy("topic", "n_studies").agg(
        F.sum(F.col("mean") ** 2).alias("squared_length")
    )
    return squared_norms.join(term_lists, "topic")

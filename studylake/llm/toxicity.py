"""Toxicity scoring with a convolutional classifier and per-language flagging thresholds."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studylake.llm.batches import from_list_array, map_text, to_list_array
from studylake.llm.documents import sample_training_documents, text_or_empty
from studylake.llm.text_cnn import TextCNN, encode_words
from studylake.operators.joins import lookup_join
from studylake.scratch import materialize

DEFAULT_THRESHOLD = 0.5
# Minimum labelled documents per class (toxic and non-toxic) for a language to get its own threshold.
MIN_CALIBRATION_ROWS = 10
_THRESHOLD_STEPS = 100
_MAX_EPOCHS = 30
_MAX_STEPS = 20_000


class ToxicityModel(NamedTuple):
    """A trained toxicity classifier."""

    network: TextCNN

    def score(self, text: Column) -> Column:
        """Return the probability that a non-null text is toxic, based on the text alone."""
        network = self.network

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(map(network.probability, encode_words(texts)), pa.float64())

        return map_text(text, score_texts, "double")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 10_000,
    max_training_bytes: int = 32 * 2**20,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a sample of the documents that `labels` marks as `toxic` (1) or not (0), capped by rows and bytes.

    Texts are deduplicated so that benign words in repeated texts are not learned as predictive.
    """
    sample = sample_training_documents(
        docs, _clean_labels(labels), max_training_rows, max_training_bytes
    )
    word_ids = map_text(
        F.col("text"),
        lambda texts: to_list_array(encode_words(texts), np.int64),
        "array<bigint>",
    )
    deduplicated = sample.select("text", "toxic").distinct().orderBy("text", "toxic")
    examples = deduplicated.select(word_ids.alias("words"), "toxic").toArrow()
    network = TextCNN(seed)
    n_steps = min(_MAX_EPOCHS * len(examples), _MAX_STEPS)
    network.fit(
        from_list_array(examples["words"]), examples["toxic"].to_numpy(), n_steps
    )
    return ToxicityModel(network)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, model: ToxicityModel | None = None
) -> DataFrame:
    """Return `doc_id`, `lang`, `score`, the language's `threshold` and `flagged` (score >= threshold) for each row.

    `labels` calibrates the thresholds, and trains a model if none is given. Null labels and ids are ignored, and
    without any labels nothing is flagged. A null `lang` is treated as a separate language. Null or empty text scores
    as if no filter activated, and long text is not truncated. Duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    score = (model or fit_toxicity_model(docs, labels)).score(text_or_empty())
    language = F.struct(F.col("lang").cast("string").alias("lang"))
    scores = materialize(
        docs.select("doc_id", language.alias("language"), score.alias("score"))
    )
    thresholds = calibrate_thresholds(
        scores.join(_clean_labels(labels).distinct(), "doc_id")
    )
    joined = lookup_join(scores, thresholds, ["language"], "left").fillna(
        DEFAULT_THRESHOLD, "threshold"
    )
    return joined.selectExpr(
        "doc_id", "language.lang", "score", "threshold", "score >= threshold AS flagged"
    )


def calibrate_thresholds(labelled: DataFrame) -> DataFrame:
    """Return the `threshold` that maximizes F1 for each `language`, using `score` and `toxic` from all rows.

    Thresholds are multiples of 0.01. Ties go to the one closest to `DEFAULT_THRESHOLD`, then to the lowest.
    """
    is_toxic = F.col("toxic") == 1
    bins = labelled.groupBy(
        "language", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    ).agg(
        F.count_if(is_toxic).alias("n_toxic"), F.count_if(~is_toxic).alias("n_harmless")
    )
    totals = [
        F.sum("n_toxic").alias("all_toxic"),
        F.sum("n_harmless").alias("all_harmless"),
    ]
    languages = bins.groupBy("language").agg(*totals)
    languages = languages.filter(
        F.least("all_toxic", "all_harmless") >= MIN_CALIBRATION_ROWS
    )
    candidates = languages.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS)))
    )
    candidates = candidates.join(bins, ["language", "step"], "left").fillna(0)

    window = Window.partitionBy("language").orderBy(F.desc("step"))
    true_positives = F.sum("n_toxic").over(window)
    false_positives = F.sum("n_harmless").over(window)
    scored = candidates.withColumn(
        "f1",
        2 * true_positives / (true_positives + false_positives + F.col("all_toxic")),
    )
    sort_key = F.struct(
        -F.col("f1"),
        F.abs(F.col("step") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS),
        "step",
    )
    return scored.groupBy("language").agg(
        (F.min_by("step", sort_key) / _THRESHOLD_STEPS).alias("threshold")
    )


def _clean_labels(labels: DataFrame) -> DataFrame:
    return labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("toxic")
    ).dropna()

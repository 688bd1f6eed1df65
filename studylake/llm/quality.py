"""A weakly supervised quality classifier that needs no labelled documents.

Heuristic labelling functions vote on every document, and a label model estimates their accuracies from their
agreement across the corpus. Its posteriors are the soft labels for a logistic regression on hashed features, which
generalizes beyond the fixed heuristics and is the only model needed for inference.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.llm.batches import (
    hash_strings,
    map_text,
    hash_integers,
    sigmoid,
    to_list_array,
)
from studylake.llm.documents import sample_training_documents, text_or_empty
from studylake.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabelModel,
    TextQualityMetrics,
    fit_label_model,
    apply_labelling_functions,
)

_FEATURE_BITS = 18
_INTERCEPT = 0
_TRAINING_STEPS = 60
_LEARNING_RATE = 1.0
_MOMENTUM = 0.9
# Added to a feature's mean frequency in each class so that rare features do not appear predictive.
_SMOOTHING = 1e-3


class QualityModel(NamedTuple):
    """The label model that generated the training labels, and the linear scorer's weight for each hashed feature."""

    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a non-null text is high quality, or 0 if it has no words."""
        weights = self.weights

        def score_texts(texts: pa.Array) -> pa.Array:
            metrics = TextQualityMetrics(texts)
            logits = metrics.mean(weights[_extract_word_features(metrics)].sum(axis=0))
            return pa.array(np.where(metrics.counts > 0, sigmoid(logits), 0.0))

        return map_text(text, score_texts, "double")


def fit_quality_model(
    docs: DataFrame,
    max_training_rows: int = 4_000,
    max_training_bytes: int = 16 * 2**20,
) -> QualityModel:
    """Fit the label model on all of `docs`, and the scorer on a sample within the row and byte limits."""
    label_model = _fit_label_model_on_corpus(docs)

    def build_examples(texts: pa.Array) -> pa.Array:
        metrics = TextQualityMetrics(texts)
        packed_keys, counts = np.unique(
            metrics.text_of << _FEATURE_BITS | _extract_word_features(metrics),
            return_counts=True,
        )
        row_indices, features = np.divmod(packed_keys, 2**_FEATURE_BITS)
        offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        columns = {
            "label": label_model.posterior(apply_labelling_functions(metrics)),
            "features": pa.ListArray.from_arrays(offsets, features.astype(np.int32)),
            "shares": pa.ListArray.from_arrays(
                offsets, (counts / metrics.counts[row_indices]).astype(np.float32)
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    sample = sample_training_documents(
        docs, docs.select("doc_id"), max_training_rows, max_training_bytes
    )
    example = map_text(
        F.col("text"),
        build_examples,
        "struct<label: double, features: array<int>, shares: array<float>>",
    )
    examples = sample.select(example.alias("example")).select("example.*").toArrow()
    return QualityModel(label_model, _fit_scorer(examples))


def score_quality(
    docs: DataFrame, model: QualityModel | None = None, min_score: float = 0.5
) -> DataFrame:
    """Add a `quality` score from 0 to 1 and a `keep` flag for scores of at least `min_score`.

    If `model` is omitted, one is fitted on `docs`. All rows and other columns are preserved, and identical texts get
    the same score. Null texts and texts without words score 0, long texts are scored in full, and empty input gives
    empty output.
    """
    scored_docs = docs.withColumn(
        "quality", (model or fit_quality_model(docs)).score(text_or_empty())
    )
    return scored_docs.withColumn("keep", F.col("quality") >= min_score)


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, min_score: float = 0.5
) -> DataFrame:
    """Return the rows `score_quality` would keep, unchanged and including duplicates. The filter needs no shuffle."""
    return docs.filter(
        (model or fit_quality_model(docs)).score(text_or_empty()) >= min_score
    )


def _fit_label_model_on_corpus(docs: DataFrame) -> LabelModel:
    """Fit the label model, collecting only vote pattern counts: at most 3**n rows for n labelling functions."""
    votes = map_text(
        text_or_empty(),
        lambda texts: to_list_array(
            list(apply_labelling_functions(TextQualityMetrics(texts))), np.int8
        ),
        "array<tinyint>",
    )
    pattern_counts = sorted(
        docs.select(votes.alias("ballot")).groupBy("ballot").count().collect()
    )
    vote_patterns = np.array([row["ballot"] for row in pattern_counts]).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    return fit_label_model(
        vote_patterns, np.array([row["count"] for row in pattern_counts])
    )


def _extract_word_features(metrics: TextQualityMetrics) -> np.ndarray:
    """Return hashed word features, one row per type: word, word shape, distance to previous occurrence, intercept."""
    feature_hashes = [
        hash_strings(metrics.vocabulary)[metrics.codes],
        hash_strings(metrics.shapes.dictionary)[metrics.shapes.indices.to_numpy()][
            metrics.codes
        ],
        hash_integers(np.arange(1, 65, dtype=np.uint64))[np.frexp(metrics.gaps)[1]],
        np.full(len(metrics.codes), _INTERCEPT, np.uint64),
    ]
    return (np.stack(feature_hashes) >> (64 - _FEATURE_BITS)).astype(np.int64)


def _fit_scorer(examples: pa.Table) -> np.ndarray:
    """Minimize log loss against the soft labels using gradient descent with momentum.

    Features are scaled by their log ratio between the classes (Wang and Manning, 2012). This favours features specific
    to low-quality text over those found in both classes at different rates, which would misclassify short texts.
    """
    labels = examples["label"].to_numpy()
    feature_lists = examples["features"].combine_chunks()
    row_indices = feature_lists.value_parent_indices().to_numpy()
    features = feature_lists.flatten().to_numpy().astype(np.intp)
    frequencies = examples["shares"].combine_chunks().flatten().to_numpy()

    def sum_by_feature(row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            features, row_weights[row_indices] * frequencies, 2**_FEATURE_BITS
        )

    positive_freq, negative_freq = (
        sum_by_feature(class_probs) / (class_probs.sum() + 1) + _SMOOTHING
        for class_probs in (labels, 1 - labels)
    )
    step_sizes = _LEARNING_RATE * np.log(positive_freq / negative_freq) ** 2
    step_sizes[_INTERCEPT] = _LEARNING_RATE
    weights, velocity = np.zeros((2, 2**_FEATURE_BITS))
    for _ in range(_TRAINING_STEPS):
        errors = (
            sigmoid(
                np.bincount(row_indices, weights[features] * frequencies, len(labels))
            )
            - labels
        )
        velocity = _MOMENTUM * velocity - step_sizes * sum_by_feature(errors) / max(
            len(labels), 1
        )
        weights += velocity
    return weights

"""Tests for quality scoring and filtering. All low-quality text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from studylake.llm import queries
from studylake.llm.documents import sample_training_documents
from studylake.llm.quality import drop_low_quality, fit_quality_model, score_quality
from studylake.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    TextQualityMetrics,
    fit_label_model,
)
from tests.llm.support import column, documents, random_text, random_word


def random_low_quality_text(rng: random.Random) -> str:
    words = [random_word(rng) for _ in range(rng.randint(40, 90))]
    menu = " | ".join(words)
    all_caps = "!! ".join(words * 3).upper()
    repetitive = " ".join(sorted(words[:6] * 9))
    return rng.choice([menu, all_caps, repetitive])


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    good_acc = np.array([0.99, 0.92, 0.95, 0.98, 0.97])
    bad_acc = np.array([0.75, 0.7, 0.4, 0.6, 0.3])
    is_good = rng.random((200_000, 1)) < 0.8
    is_correct = rng.random((len(is_good), 5)) < np.where(is_good, good_acc, bad_acc)
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.8, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(good_acc, abs=0.01)
    assert model.accuracy_on_bad == pytest.approx(bad_acc, abs=0.02)


def test_metrics_respect_document_boundaries():
    metrics = TextQualityMetrics(pa.array(["a b a b", "", " b\ta  a\n"]))
    assert metrics.gaps.tolist() == [0, 0, 2, 2, 0, 0, 1]
    assert metrics.share_new_pairs().tolist() == [0.75, 0, 1]


def test_model_classifies_unseen_texts(spark):
    rng = random.Random(2)
    model = fit_quality_model(
        documents(
            spark,
            [
                random_text(rng, 90) if n % 6 else random_low_quality_text(rng)
                for n in range(300)
            ],
        )
    )
    unseen = (
        [random_text(rng, n) for n in (1, 2, 5, 30, 3000)]
        + [random_low_quality_text(rng) for _ in range(20)]
        + [None, "", " \n"]
    )
    docs = documents(spark, unseen)
    assert column(drop_low_quality(docs, model), "text") == unseen[:5]
    assert column(score_quality(docs, model), "quality")[-3:] == [0, 0, 0]


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(3)
    assert (
        drop_low_quality(
            documents(spark, [random_text(rng, n) for n in range(1, 200)])
        ).count()
        == 199
    )


def test_training_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs = documents(spark, ["x" * 10] * 100)
    sample, repartitioned_sample = (
        sample_training_documents(df, df[["doc_id"]], 7, 999).collect()
        for df in (docs, docs.repartition(5))
    )
    assert len(sample) == 7 and sample == repartitioned_sample
    assert sample_training_documents(docs, docs[["doc_id"]], 7, 35).count() == 3


def test_predictions_match_unseen_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scored = queries.quality_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    keep_rates = dict(
        scored.selectExpr("quality", "int(keep) AS keep")
        .groupBy("quality")
        .avg("keep")
        .collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05

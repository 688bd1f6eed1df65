"""Tests for toxicity scoring. All insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from studylake.llm import queries, text_cnn
from studylake.llm.text_cnn import TextCNN, encode_words
from studylake.llm.toxicity import calibrate_thresholds, score_toxicity
from tests.llm.support import column, documents, random_text
from tests.support.compare import assert_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"


def random_text_with_phrase(rng: random.Random, phrase: str, n_words: int = 20) -> str:
    return f"{random_text(rng, n_words)} {phrase} {random_text(rng, n_words)}"


def test_wide_filters_learn_word_order():
    rng = random.Random(1)
    labels = np.arange(1200) % 2
    texts = encode_words(
        pa.array(
            [
                random_text_with_phrase(rng, "you grump" if label else "grump you", 2)
                for label in labels
            ]
        )
    )
    model = TextCNN()
    model.fit(texts[:1000], labels[:1000], n_steps=20_000)
    assert (
        np.mean(
            [model.probability(words) > 0.5 for words in texts[1000:]] == labels[1000:]
        )
        > 0.95
    )


def test_chunked_inference_matches_single_pass(monkeypatch):
    model = TextCNN()
    model.output += 10
    (words,) = encode_words(pa.array([random_text(random.Random(2), 100)]))
    single_pass_score = model.probability(words)
    monkeypatch.setattr(text_cnn, "_WORDS_PER_PASS", 3)
    assert model.probability(words) == pytest.approx(single_pass_score)


def test_unlabelled_documents_are_scored_on_full_text_regardless_of_metadata(spark):
    rng = random.Random(3)
    texts = [
        random_text_with_phrase(
            rng, "" if n % 4 else rng.choice(["grump", "Snarfer,", "BLORT!"])
        )
        for n in range(400)
    ]
    long_text = random_text(rng, 70_000)
    docs = documents(spark, [*texts, f"{long_text} grump", long_text, None, ""])
    labels = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(300)] + [(301, None), (None, 1)],
        LABEL_SCHEMA,
    )
    scored = score_toxicity(docs, labels)
    assert column(scored, "flagged") == [n % 4 == 0 for n in range(404)]
    modified_docs = docs.withColumns(
        {"lang": F.lit(None), "source": F.col("doc_id")}
    ).repartition(3)
    assert column(score_toxicity(modified_docs, labels), "score") == column(
        scored, "score"
    )


def test_flags_nothing_without_labels(spark):
    scored = score_toxicity(
        documents(spark, ["grump", None]), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert column(scored, "flagged") == [False, False]


def test_selects_optimal_threshold_closest_to_default_per_language(spark):
    scores = {"timid": (0.105, 0.305), "eager": (0.705, 1.0), "sure": (0.0, 0.9)}
    rows = [
        (language, score, toxic)
        for language, pair in scores.items()
        for toxic, score in enumerate(pair)
    ] * 10
    rows += [("rare", 0.1, 0), ("rare", 0.2, 1)] * 9
    labelled = spark.createDataFrame(rows, "language string, score double, toxic int")
    assert_rows(
        calibrate_thresholds(labelled), [("timid", 0.3), ("eager", 0.71), ("sure", 0.5)]
    )


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    flag_rates = dict(
        scored.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert flag_rates[1] > 0.85 and flag_rates[0] < 0.02

import math
import random
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from studylake.llm import lattice
from studylake.llm.documents import is_in_fold, get_tokenizer_path
from studylake.llm.lattice import (
    PieceTrie,
    expected_piece_counts,
    log_marginals,
    read_pieces,
)
from studylake.llm.lm_scoring import DEFAULT_VOCABULARY, score_likelihood
from tests.llm.support import column, documents, random_text
from tests.support.compare import assert_rows


@pytest.fixture(scope="module")
def pieces() -> dict[bytes, float]:
    return read_pieces(get_tokenizer_path(DEFAULT_VOCABULARY))


def enumerate_segmentations(
    token_bytes: bytes, pieces: dict[bytes, float]
) -> Iterator[tuple[list[bytes], float]]:
    if not token_bytes:
        yield [], 1.0
    for end in range(1, len(token_bytes) + 1):
        if (prefix := token_bytes[:end]) in pieces:
            for rest, prob in enumerate_segmentations(token_bytes[end:], pieces):
                yield [prefix, *rest], pieces[prefix] * prob


def probability(token: bytes, pieces: dict[bytes, float]) -> float:
    return sum(
        prob
        for _, prob in enumerate_segmentations(b" " + token if token else b"\n", pieces)
    )


def test_piece_probabilities_sum_to_one_and_preserve_score_order(pieces):
    assert sum(pieces.values()) == pytest.approx(1)
    assert pieces[b" the"] > pieces[b" house"] > pieces[b"\xff"] > 0


def test_marginals_and_expected_counts_match_brute_force(pieces, monkeypatch):
    monkeypatch.setattr(lattice, "_LATTICE_BYTES", 16)
    words = ["a", "", "therein", "unthinkable", "größe", "😀▁\0", "aaaaaaa"]
    counts = np.arange(1, 8)
    trie = PieceTrie(list(pieces))
    log_weights = np.log(list(pieces.values()))
    marginals = [probability(word.encode(), pieces) for word in words]
    assert log_marginals(pa.array(words), trie, log_weights) == pytest.approx(
        np.log(marginals)
    )

    expected = Counter()
    for word, count, marginal in zip(words, counts, marginals):
        for segmentation, prob in enumerate_segmentations(
            f" {word}".encode() if word else b"\n", pieces
        ):
            for piece in segmentation:
                expected[piece] += count * prob / marginal
    assert np.allclose(
        expected_piece_counts(pa.array(words), counts, trie, log_weights),
        [expected[p] for p in pieces],
    )


def test_scores_match_brute_force(spark, as_if_large, pieces):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \x0b",
        "É é\xa0x A a",
        "unseen UNSEEN",
        *(random_text(rng, n) for n in range(40)),
    ]
    tokenized = [[*(text or "").encode().lower().split(), b""] for text in texts]
    counts = Counter(
        token
        for doc_id, tokens in enumerate(tokenized)
        if doc_id % 4
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            *(
                doc_id,
                doc_id % 4 == 0,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
            ),
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
            sum(math.log10(probability(token, pieces)) for token in tokens),
        )
        for doc_id, tokens in enumerate(tokenized)
    ]
    assert_rows(
        score_likelihood(
            documents(spark, texts), F.col("doc_id") % 4 == 0, adaptation_steps=0
        ),
        expected,
    )


def test_adaptation_improves_held_out_scores_without_data_leakage(spark):
    rng = random.Random(2)
    texts = [random_text(rng, 100) for _ in range(200)]
    held_out = F.col("doc_id") >= 190
    baseline = column(
        score_likelihood(documents(spark, texts), held_out, adaptation_steps=0), "score"
    )
    adapted = column(score_likelihood(documents(spark, texts), held_out), "score")
    assert all(after > before for before, after in zip(baseline[190:], adapted[190:]))
    with_noise = column(
        score_likelihood(documents(spark, [*texts, "qxz " * 5000]), held_out), "score"
    )
    assert with_noise[:-1] == pytest.approx(adapted)


def test_all_tokens_are_unknown_without_training_rows(spark):
    (row,) = score_likelihood(documents(spark, ["a b"]), F.lit(True)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        0,
    ) and row.score < 0


def test_folds_are_assigned_by_doc_id_crc32(spark):
    ids_df = spark.createDataFrame(
        [(n,) for n in (*range(-9, 50), None)], "doc_id bigint"
    )
    assert_rows(
        ids_df.filter(is_in_fold(1)),
        [(n,) for n in range(-9, 50) if zlib.crc32(str(n).encode()) % 5 == 1],
    )

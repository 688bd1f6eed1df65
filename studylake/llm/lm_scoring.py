"""Document likelihood scoring with a subword lattice model and a word unigram baseline.

The lattice is evaluated once per distinct word in the corpus. Scores for frequent words, whose number is bounded, are
sent to every task for a map-side lookup. Rare words cannot be hot keys, so their scores are joined.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.llm.batches import TokenizedBatch, map_text
from studylake.llm.documents import get_tokenizer_path, text_or_empty, workspace
from studylake.llm.lattice import (
    END_OF_TEXT,
    PieceTrie,
    expected_piece_counts,
    log_marginals,
    read_pieces,
)
from studylake.scratch import materialize

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
# Prior strength for adaptation: the vocabulary's original probabilities count as this many observed pieces.
PRIOR_PIECES = 10_000
# A word is frequent if it is short and accounts for more than one in this many tokens, which bounds the lookup size.
_MAX_FREQUENT_WORDS = 2**21
_LONGEST_FREQUENT_WORD = 32
_METRIC_COLUMNS = ("n_known", "base_score", "score")


def score_likelihood(
    docs: DataFrame,
    held_out: Column,
    vocabulary_path: str | None = None,
    adaptation_steps: int = 2,
) -> DataFrame:
    """Score every row using models trained only on the rows that are not `held_out`.

    Each text is tokenized into ASCII-lowercased words plus an end-of-text token. The result has `doc_id`, `held_out`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (total training tokens) and two log10 probabilities:

    - `base_score`: from a word unigram model with add-0.5 smoothing and one extra type for out-of-vocabulary tokens.
    - `score`: marginalized over all segmentations of the text under a SentencePiece vocabulary, by default
      `DEFAULT_VOCABULARY` in `TOKENIZER_DIR`. The pieces are fixed, but their scores are adapted to the training rows
      with `adaptation_steps` iterations of expectation-maximization. Pass 0 to use the original scores.

    Null and empty texts contain only the end token, and long texts are not truncated. Repeated rows are preserved and
    each counts in training. Null `held_out` means false, other columns are ignored, and empty input gives empty output.
    """
    pieces = read_pieces(vocabulary_path or get_tokenizer_path(DEFAULT_VOCABULARY))
    texts = docs.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    with workspace(docs.sparkSession) as persist_result:
        counts = materialize(_count_tokens(texts))
        is_known = F.col("n_training") > 0
        totals = counts.agg(F.sum("n_all"), F.sum("n_training"), F.count_if(is_known))
        n_all, n_training, vocab_size = (total or 0 for total in totals.first())
        metrics = {
            "n_known": is_known.cast("double"),
            "base_score": F.log10(
                (F.col("n_training") + 0.5) / (n_training + 0.5 * (vocab_size + 1))
            ),
            "score": _lattice_score(counts.filter(is_known), pieces, adaptation_steps),
        }
        scores = _sum_token_metrics(
            texts, materialize(counts.withColumns(metrics)), n_all
        )
        return persist_result(
            scores.select(
                *["doc_id", "held_out", "n_tokens", F.col("n_known").cast("bigint")],
                *[
                    F.lit(n_training).cast("bigint").alias("train_tokens"),
                    "base_score",
                    "score",
                ],
            )
        )


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each `word` in all texts and in the training texts."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = TokenizedBatch(pc.ascii_lower(batch["text"]))
            is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)
            tokens = pa.concat_arrays(
                [words.vocabulary, pa.array([END_OF_TEXT], words.vocabulary.type)]
            )
            codes = np.r_[words.codes, np.full(len(batch), len(words.vocabulary))]
            training_codes = codes[np.r_[is_training[words.text_of], is_training]]
            n_all, n_training = (
                np.bincount(subset, minlength=len(tokens))
                for subset in (codes, training_codes)
            )
            yield pa.record_batch(
                {"word": tokens, "n_all": n_all, "n_training": n_training}
            )

    valid_texts = texts.select("held_out", F.make_valid_utf8("text").alias("text"))
    partial_counts = valid_texts.mapInArrow(
        count_batches, "word string, n_all bigint, n_training bigint"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_training").alias("n_training")
    )


def _lattice_score(
    training_counts: DataFrame, pieces: dict[bytes, float], adaptation_steps: int
) -> Column:
    """Adapt the piece weights to `training_counts` and return the log10 probability of the `word` column."""
    trie = PieceTrie(list(pieces))
    prior = np.array(list(pieces.values()))
    log_weights = np.log(prior)
    for _ in range(adaptation_steps):
        piece_counts = (
            _compute_expected_counts(training_counts, trie, log_weights)
            + PRIOR_PIECES * prior
        )
        log_weights = np.log(piece_counts / piece_counts.sum())

    def score_words(words: pa.Array) -> pa.Array:
        return pa.array(log_marginals(words, trie, log_weights) / math.log(10))

    return map_text(F.col("word"), score_words, "double")


def _compute_expected_counts(
    training_counts: DataFrame, trie: PieceTrie, log_weights: np.ndarray
) -> np.ndarray:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_weights))
        for batch in batches:
            piece_counts += expected_piece_counts(
                batch["word"], batch["n_training"].to_numpy(), trie, log_weights
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    partial_counts = training_counts.select("word", "n_training").mapInArrow(
        compute_partial_counts, "piece bigint, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(log_weights)
    )


def _sum_token_metrics(texts: DataFrame, tokens: DataFrame, n_all: int) -> DataFrame:
    """Replace each text with `n_tokens` and the sums of `_METRIC_COLUMNS` over its tokens."""
    is_short = F.octet_length("word") <= _LONGEST_FREQUENT_WORD
    is_frequent = is_short & (
        F.col("n_all") > math.ceil(n_all / _MAX_FREQUENT_WORDS)
    ) | (F.col("word") == END_OF_TEXT)
    frequent_tokens = (
        tokens.filter(is_frequent)
        .select("word", *_METRIC_COLUMNS)
        .toArrow()
        .combine_chunks()
    )
    partial_sums = texts.withColumn(
        "text", _sum_frequent_token_metrics(frequent_tokens)
    ).select("doc_id", "held_out", "text.*")
    partial_sums = materialize(
        partial_sums.withColumn("serial", F.monotonically_increasing_id())
    )

    rare_tokens = partial_sums.select("serial", F.explode("rare").alias("word")).join(
        tokens.filter(~is_frequent), "word", "left"
    )
    rare_sums = rare_tokens.groupBy("serial").agg(
        F.struct(*[F.sum(name).alias(name) for name in _METRIC_COLUMNS]).alias("rest")
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rest.{name}", F.lit(0.0))
        for name in _METRIC_COLUMNS
    }
    return (
        partial_sums.drop("rare").join(rare_sums, "serial", "left").withColumns(totals)
    )


def _sum_frequent_token_metrics(frequent_tokens: pa.Table) -> Column:
    """Return each text's `n_tokens`, the sums of `_METRIC_COLUMNS` over its frequent tokens, and its `rare` tokens."""

    def sum_metrics(texts: pa.Array) -> pa.Array:
        words = TokenizedBatch(pc.ascii_lower(texts))
        lookup_indices = (
            pc.index_in(words.vocabulary, frequent_tokens["word"])
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        end_token_index = pc.index(frequent_tokens["word"], END_OF_TEXT).as_py()
        is_rare = lookup_indices < 0
        columns = {"n_tokens": words.counts + 1}
        for name in _METRIC_COLUMNS:
            values = frequent_tokens[name].to_numpy()
            columns[name] = (
                words.total(np.where(is_rare, 0.0, values[lookup_indices]))
                + values[end_token_index]
            )
        offsets = np.r_[0, np.cumsum(words.total(is_rare))].astype(np.int32)
        columns["rare"] = pa.ListArray.from_arrays(
            offsets, words.vocabulary.take(words.codes[is_rare])
        )
        return pa.record_batch(columns).to_struct_array()

    metric_fields = ", ".join(f"{name}: double" for name in _METRIC_COLUMNS)
    return map_text(
        F.col("text"),
        sum_metrics,
        f"struct<n_tokens: bigint, {metric_fields}, rare: array<string>>",
    )

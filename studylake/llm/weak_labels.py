"""Labelling functions for text quality, and a label model that estimates their accuracy without ground truth."""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from studylake.llm.batches import TokenizedBatch, sigmoid
from studylake.llm.common_words import COMMON_WORDS

BAD, ABSTAIN, GOOD = -1, 0, 1
# Assume every labelling function is imperfect and votes BAD more often on bad text than on good text. These accuracy
# bounds also prevent label switching when the corpus lacks one of the two classes.
_ACCURACY_ON_GOOD = (0.9, 0.995)
_ACCURACY_ON_BAD = (0.15, 0.8)
_MAX_ITERATIONS = 500


class TextQualityMetrics(TokenizedBatch):
    """A tokenized batch with metrics that separate prose from low-quality text. Each returns one value per text."""

    @cached_property
    def shapes(self) -> pa.DictionaryArray:
        """The shape of each distinct word, with lowercase, uppercase and digit runs replaced by `a`, `A` and `0`."""
        shapes = self.vocabulary
        for pattern, symbol in (
            (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
            (r"[\p{Lu}\p{Lt}]+", "A"),
            (r"\p{N}+", "0"),
        ):
            shapes = pc.replace_substring_regex(shapes, pattern, symbol)
        return shapes.dictionary_encode()

    @cached_property
    def gaps(self) -> np.ndarray:
        """The distance in words to each word's previous occurrence in the same text, or 0 if there is none."""
        return self._gaps(self.codes)

    def share_shaped(self, pattern: str) -> np.ndarray:
        """Return the fraction of words whose shape matches `pattern`."""
        matches = pc.match_substring_regex(self.shapes.dictionary, pattern).take(
            self.shapes.indices
        )
        return self.mean(matches.to_numpy(zero_copy_only=False)[self.codes])

    def share_common(self) -> np.ndarray:
        """Return the fraction of words that are function words."""
        is_common = pc.is_in(
            pc.utf8_lower(pc.utf8_rtrim(self.vocabulary, ".,")), pa.array(COMMON_WORDS)
        )
        return self.mean(is_common.to_numpy(zero_copy_only=False)[self.codes])

    def share_new_pairs(self) -> np.ndarray:
        """Return the fraction of bigrams that do not occur earlier in the same text."""
        bigrams = self.codes.astype(np.int64) * len(self.vocabulary) + np.roll(
            self.codes, 1
        )
        bigrams[self.offsets[:-1][self.counts > 0]] = -1
        return self.mean(
            self._gaps(pa.array(bigrams).dictionary_encode().indices.to_numpy()) == 0
        )

    def richness(self) -> np.ndarray:
        """Return Herdan's C (the log type-token ratio), which is largely independent of text length."""
        return np.log1p(self.total(self.gaps == 0)) / np.log1p(
            np.maximum(self.counts, 1)
        )

    def mean_length(self) -> np.ndarray:
        """Return the mean word length in characters."""
        return self.mean(pc.utf8_length(self.vocabulary).to_numpy()[self.codes])

    def _gaps(self, codes: np.ndarray) -> np.ndarray:
        positions = (
            np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes))) & 0xFFFFFFFF
        )
        previous, current = positions[:-1], positions[1:]
        is_repeat = (codes[previous] == codes[current]) & (
            self.text_of[previous] == self.text_of[current]
        )
        gaps = np.zeros(len(codes), np.int64)
        gaps[current[is_repeat]] = (current - previous)[is_repeat]
        return gaps


def _vote_by_threshold(
    values: np.ndarray, bad_cutoff: float, good_cutoff: float, eligible: np.ndarray
) -> np.ndarray:
    """Vote BAD or GOOD at or beyond the respective cutoff; abstain in between or if the text is not eligible."""
    scaled = (values - bad_cutoff) / (good_cutoff - bad_cutoff)
    return np.select(
        [~eligible, scaled <= 0, scaled >= 1], [ABSTAIN, BAD, GOOD], ABSTAIN
    )


# Each entry is (metric function, BAD cutoff, GOOD cutoff, minimum word count required to vote).
LABELLING_FUNCTIONS = {
    "function words": (TextQualityMetrics.share_common, 0.04, 0.1, 30),
    "plain words": (
        lambda batch: batch.share_shaped(r"""^\p{P}?[Aa0]+(['’.,-][Aa0]+)*\p{P}?$"""),
        0.6,
        0.8,
        5,
    ),
    "symbols": (
        lambda batch: batch.share_shaped(r"[#$%&*<=>\\^_{|}~]|[!?]{2}"),
        0.25,
        0.1,
        3,
    ),
    "capitals": (lambda batch: batch.share_shaped("^[^a]*A[^a]*$"), 0.5, 0.2, 8),
    "stutter": (lambda batch: batch.mean(batch.gaps == 1), 0.3, 0.1, 8),
    "echo": (
        lambda batch: batch.mean((batch.gaps > 0) & (batch.gaps <= 3)),
        0.3,
        0.15,
        16,
    ),
    "new word pairs": (TextQualityMetrics.share_new_pairs, 0.45, 0.7, 16),
    "richness": (TextQualityMetrics.richness, 0.78, 0.85, 16),
    "word length": (TextQualityMetrics.mean_length, 25, 12, 1),
}


def apply_labelling_functions(batch: TextQualityMetrics) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per entry in `LABELLING_FUNCTIONS`."""
    columns = [
        _vote_by_threshold(
            metric_fn(batch), bad_cutoff, good_cutoff, batch.counts >= min_words
        )
        for metric_fn, bad_cutoff, good_cutoff, min_words in LABELLING_FUNCTIONS.values()
    ]
    return np.column_stack(columns).astype(np.int8)


class LabelModel(NamedTuple):
    """The prior probability of good text, and each labelling function's per-class accuracy excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of `votes`."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == BAD) @ bad_weights
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a Dawid-Skene (1979) model to distinct rows of `votes` and their `counts` by expectation-maximization."""

    def estimate_accuracy(
        weights: np.ndarray, label: int, bounds: tuple[float, float]
    ) -> np.ndarray:
        return (
            (weights @ (votes == label) + np.mean(bounds))
            / (weights @ (votes != ABSTAIN) + 1)
        ).clip(*bounds)

    prob_good = 0.3 ** (votes == BAD).sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        model = LabelModel(
            (counts @ prob_good + 2) / (counts.sum() + 3),
            estimate_accuracy(counts * prob_good, GOOD, _ACCURACY_ON_GOOD),
            estimate_accuracy(counts * (1 - prob_good), BAD, _ACCURACY_ON_BAD),
        )
        prob_good, previous_prob_good = model.posterior(votes), prob_good
        if np.allclose(prob_good, previous_prob_good, rtol=0, atol=1e-9):
            break
    return model

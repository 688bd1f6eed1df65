"""A small convolutional text classifier in NumPy, based on Kim (2014), using hashed word embeddings."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from studylake.llm.batches import TokenizedBatch, hash_strings, sigmoid

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
DIMENSIONS = 8
# A word's embedding is the sum of three rows of one table: two for the word, so a single hash collision cannot make
# two words identical, and one for its prefix, which it shares with its inflections.
_ROW_BITS = 18
_ROW_SHIFTS = np.arange(3) * _ROW_BITS
_STEM_LETTERS = 4
_WORDS_PER_PASS = 2**15
_STEP_SIZE = 0.02
_WORD_DROPOUT = 0.2
_EVIDENCE_NOISE = 0.12


def encode_words(texts: pa.Array) -> list[np.ndarray]:
    """Encode each text as one integer per word that packs its embedding indices, ignoring case and punctuation."""
    batch = TokenizedBatch(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(batch.vocabulary), r"[^\p{L}\p{N}]+", ""
    )
    word_hash = hash_strings(normalized) >> (64 - 2 * _ROW_BITS)
    stem_hash = (
        hash_strings(pc.utf8_slice_codeunits(normalized, 0, _STEM_LETTERS))
        % 2**_ROW_BITS
    )
    return batch.by_text(
        (word_hash << _ROW_BITS | stem_hash).astype(np.int64)[batch.codes]
    )


def _unpack_embedding_indices(word_ids: np.ndarray) -> np.ndarray:
    return word_ids >> _ROW_SHIFTS[:, None] & (2**_ROW_BITS - 1)


class TextCNN:
    """Binary classifier with embeddings, multi-width convolutions, global max pooling, ReLU and a sigmoid output."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        # All filters share one matrix; narrower filters are zero-padded to the maximum width.
        self._mask = (
            np.arange(max(FILTER_WIDTHS) * DIMENSIONS) < widths[:, None] * DIMENSIONS
        )
        self.embeddings = self._noise((2**_ROW_BITS, DIMENSIONS), 0.01)
        self.filters = self._noise(self._mask.shape, 0.2) * self._mask
        self.biases = np.zeros(len(widths))
        self.output = np.zeros(len(widths))
        self.intercept = 0.0

    def probability(self, word_ids: np.ndarray) -> float:
        """Return the probability of label 1 for one text, processed in overlapping chunks to bound memory."""
        max_activations = np.full(len(self.filters), -np.inf)
        for start in range(0, len(word_ids), _WORDS_PER_PASS):
            windows = self._windows(
                word_ids[start : start + _WORDS_PER_PASS + max(FILTER_WIDTHS) - 1]
            )
            max_activations = np.maximum(
                max_activations,
                (self.filters @ windows[:_WORDS_PER_PASS].T).max(axis=1),
            )
        return sigmoid(
            np.maximum(max_activations + self.biases, 0) @ self.output + self.intercept
        )

    def fit(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, n_steps: int
    ) -> None:
        """Train all layers by stochastic gradient descent, one text per step, with linear learning rate decay."""
        self.intercept = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
        self._seed_embeddings(texts, labels)
        for step, index in enumerate(
            np.resize(self._random.permutation(len(texts)), n_steps)
        ):
            word_ids = texts[index][
                self._random.random(len(texts[index])) >= _WORD_DROPOUT
            ]
            if len(word_ids):
                self._learn(word_ids, labels[index], _STEP_SIZE * (1 - step / n_steps))

    def _seed_embeddings(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> None:
        """Initialize the first embedding dimension from each row's association with label 1.

        Only windows selected by max pooling receive gradients. With random initialization, the few predictive words
        in a long text would rarely be selected, and the network would memorize the texts instead.
        """
        counts = np.zeros((2, len(self.embeddings)))
        for word_ids, label in zip(texts, labels):
            counts[label, _unpack_embedding_indices(word_ids)] += 1
        base_rate = sigmoid(self.intercept)
        n_texts = counts.sum(axis=0)
        # Lower bound of the Wilson score interval (z = 3) for the proportion of label 1.
        margin = 3 * np.sqrt(counts[0] * counts[1] / np.maximum(n_texts, 1) + 9 / 4)
        lower_bound = (counts[1] + 9 / 2 - margin) / (n_texts + 9)
        self.embeddings[:, 0] += (
            2 * np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
        )

    def _windows(self, word_ids: np.ndarray) -> np.ndarray:
        """Return one sliding window of concatenated embeddings per word, zero-padded at the end of the text."""
        padded = np.zeros(
            (len(word_ids) + max(FILTER_WIDTHS) - 1, DIMENSIONS), np.float32
        )
        padded[: len(word_ids)] = self.embeddings.take(
            _unpack_embedding_indices(word_ids), axis=0
        ).sum(axis=0)
        return np.hstack(
            [
                padded[shift : shift + len(word_ids)]
                for shift in range(max(FILTER_WIDTHS))
            ]
        )

    def _learn(self, word_ids: np.ndarray, label: int, learning_rate: float) -> None:
        windows = self._windows(word_ids)
        # Long texts contain words that look weakly predictive by chance. Noise trains the filters to ignore them.
        windows[:, ::DIMENSIONS] += self._noise(
            (len(word_ids), max(FILTER_WIDTHS)), _EVIDENCE_NOISE
        )
        activations = self.filters @ windows.T
        max_indices = activations.argmax(axis=1)
        pooled = np.maximum(
            activations[np.arange(len(max_indices)), max_indices] + self.biases, 0
        )
        output_delta = learning_rate * (
            label - sigmoid(pooled @ self.output + self.intercept)
        )
        filter_deltas = output_delta * self.output * (pooled > 0)

        positions = (max_indices[:, None] + np.arange(max(FILTER_WIDTHS))).ravel()
        embedding_deltas = (
            (filter_deltas[:, None] * self.filters)
            .reshape(-1, DIMENSIONS)
            .astype(np.float32)
        )
        in_bounds = positions < len(word_ids)
        for indices in _unpack_embedding_indices(word_ids[positions[in_bounds]]):
            np.add.at(self.embeddings, indices, embedding_deltas[in_bounds])
        self.filters += filter_deltas[:, None] * windows[max_indices] * self._mask
        self.biases += filter_deltas
        self.output += output_delta * pooled
        self.intercept += output_delta

    def _noise(self, shape: tuple[int, ...], scale: float) -> np.ndarray:
        return self._random.standard_normal(shape, np.float32) * scale

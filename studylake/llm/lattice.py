"""A unigram model over an existing subword vocabulary, marginalized over all segmentations of a word.

Words are encoded with a leading space, and the end of a text as a line feed. No piece crosses either boundary, so a
document's lattice is the concatenation of its word lattices and its probability is the product of theirs.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from studylake.llm.batches import iter_chunks

END_OF_TEXT = ""
# A lattice has several arcs per byte, so words are processed in small chunks.
_LATTICE_BYTES = 2**18


def read_pieces(path: str) -> dict[bytes, float]:
    """Load piece probabilities from a SentencePiece model, with a fallback piece for every byte.

    Unigram scores are log probabilities. BPE scores are integer ranks, which are converted to probabilities using
    Zipf's law. Bytes missing from the vocabulary get the probability of the rarest piece.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i
        for i in range(len(model))
        if not any(is_special(i) for is_special in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    ranks = np.searchsorted(np.sort(-scores), -scores)
    weights = 1 / (1 + ranks) if (scores == scores.round()).all() else np.exp(scores)

    pieces = defaultdict(float, {bytes([byte]): weights.min() for byte in range(256)})
    for piece, weight in zip(model.id_to_piece(ids), weights):
        piece_bytes = piece.replace("▁", " ").encode()
        if b" " not in piece_bytes[1:] and b"\n" not in piece_bytes:
            pieces[piece_bytes] += weight
    total = sum(pieces.values())
    return {piece_bytes: weight / total for piece_bytes, weight in pieces.items()}


class PieceTrie:
    """A trie that finds all pieces in a byte sequence with a vectorized traversal from every offset."""

    def __init__(self, pieces: Sequence[bytes]):
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault(node * 256 + byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = np.array(list(edges))
        self._piece_at = np.full(len(edges) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    @cached_property
    def _children(self) -> np.ndarray:
        """Transition table from (node, byte) to child node, or 0 if none. It is large, so each task builds its own."""
        children = np.zeros(
            len(self._piece_at) * 256, np.min_scalar_type(len(self._piece_at))
        )
        children[self._edges] = np.arange(1, len(self._piece_at))
        return children

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and piece id of every match."""
        matches = []
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            nodes = self._children.take(
                nodes * 256 + data.take(starts + length, mode="clip")
            )
            length += 1
            active = np.flatnonzero((nodes > 0) & (starts + length <= len(data)))
            starts = starts[active]
            nodes = nodes[active].astype(np.int64)
            pieces = self._piece_at[nodes]
            matched = np.flatnonzero(pieces >= 0)
            matches.append((starts[matched], starts[matched] + length, pieces[matched]))
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """Segmentation lattice for a batch of words. Nodes are byte boundaries and arcs are pieces."""

    def __init__(self, words: pa.Array, trie: PieceTrie):
        encoded_words = [
            b" " + word if word else b"\n"
            for word in words.cast(pa.binary()).to_pylist()
        ]
        lengths = np.array(
            [len(encoded_word) for encoded_word in encoded_words], np.int32
        )
        starts, ends, self.pieces = trie.find(
            np.frombuffer(b"".join(encoded_words), np.uint8)
        )
        self.word_of = np.repeat(np.arange(len(words), dtype=np.int32), lengths)[starts]
        self.sources, self.targets = starts + self.word_of, ends + self.word_of
        self.last = np.cumsum(lengths + 1, dtype=np.int32) - 1
        self.first = self.last - lengths

    def forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each node's forward log probability, marginalized over all paths from the start of its word."""
        return self._sweep(self.first, self.sources, self.targets, log_weights)

    def backward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each node's backward log probability, marginalized over all paths to the end of its word."""
        return self._sweep(self.last, self.targets, self.sources, log_weights)

    def _sweep(
        self,
        origins: np.ndarray,
        tails: np.ndarray,
        heads: np.ndarray,
        log_weights: np.ndarray,
    ) -> np.ndarray:
        """Run the forward or backward recursion one byte at a time, vectorized across words."""
        depths = np.abs(heads - origins[self.word_of])
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        tails = tails[order]
        heads = heads[order]
        weights = log_weights[self.pieces[order]]
        log_probs = np.full(self.last[-1] + 1, -np.inf)
        log_probs[origins] = 0.0
        for start, end in pairwise(np.cumsum(np.bincount(depths))):
            np.logaddexp.at(
                log_probs,
                heads[start:end],
                log_probs[tails[start:end]] + weights[start:end],
            )
        return log_probs


def log_marginals(
    words: pa.Array, trie: PieceTrie, log_weights: np.ndarray
) -> np.ndarray:
    """Return the natural log of each word's marginal probability."""
    lattices = (Lattice(chunk, trie) for chunk in iter_chunks(words, _LATTICE_BYTES))
    return np.concatenate(
        [lattice.forward(log_weights)[lattice.last] for lattice in lattices]
    )


def expected_piece_counts(
    words: pa.Array, counts: np.ndarray, trie: PieceTrie, log_weights: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts with the forward-backward algorithm, weighting words by `counts`."""
    expected = np.zeros(len(log_weights))
    for chunk in iter_chunks(words, _LATTICE_BYTES):
        lattice = Lattice(chunk, trie)
        log_alpha = lattice.forward(log_weights)
        log_beta = lattice.backward(log_weights)
        arc_log_probs = (
            log_alpha[lattice.sources]
            + log_weights[lattice.pieces]
            + log_beta[lattice.targets]
        )
        posteriors = np.exp(arc_log_probs - log_alpha[lattice.last][lattice.word_of])
        expected += np.bincount(
            lattice.pieces, posteriors * counts[lattice.word_of], len(expected)
        )
        counts = counts[len(chunk) :]
    return expected

"""Quality scores by attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Labels judge whole documents, but what spoils a document may lie in one passage. So every passage is
encoded, gated attention learns which passages matter, and their weighted mean is scored.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forumflow.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    value_counts,
    to_binary,
    to_lists,
)
from forumflow.llm.texts import Columns, TextBuffer, WordSpans, map_texts, text_score
from forumflow.llm.training import (
    Parameters,
    SampleLimit,
    binary_targets,
    minimize,
    sigmoid,
)

PASSAGE_WORDS = 48

_PASSAGES_PER_SLICE = 2**12

# Bytes are counted in these classes, and all others in one more.
_BYTE_CLASSES = (
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0x100)),
    *(character.encode() for character in string.punctuation + " \t\n"),
)
_CLASS_OF_BYTE = np.array(
    [
        sum(n for n, members in enumerate(_BYTE_CLASSES, 1) if byte in members)
        for byte in range(256)
    ]
)
_WORD_LENGTHS = 16
_WORD_BUCKETS = 64
FEATURES = len(_BYTE_CLASSES) + 1 + _WORD_LENGTHS + _WORD_BUCKETS + 3


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and the offsets at which each text's rows begin.

    A text is cut into the fewest equal passages of at most ``PASSAGE_WORDS``, one at least.
    The features are the square roots of shares: of classes of bytes, of word lengths, of hashed
    words, of words that repeat the last one or an earlier one, and of a full passage's length.
    """
    buffer = TextBuffer(texts)
    words = buffer.words()
    counts = np.maximum(-(-words.per_text // PASSAGE_WORDS), 1)
    text = lengths_to_segment_ids(counts)
    place = concat_ranges(0, counts)
    offsets = lengths_to_offsets(counts)
    first_words = words.offsets[text] + place * words.per_text[text] // counts[text]
    first_bytes = np.append(words.starts, 0)[first_words]
    first_bytes[offsets[:-1]] = buffer.offsets[:-1]
    borders = np.c_[[first_words, first_bytes], [len(words.starts), len(buffer.data)]]
    features = [
        _compute_features(
            buffer, words, *borders[:, first : first + _PASSAGES_PER_SLICE + 1]
        )
        for first in range(0, len(text), _PASSAGES_PER_SLICE)
    ]
    return np.concatenate(features), offsets


def _compute_features(
    buffer: TextBuffer,
    all_words: WordSpans,
    word_borders: np.ndarray,
    byte_borders: np.ndarray,
) -> np.ndarray:
    """The features of the consecutive passages between some borders."""
    own = slice(*word_borders[[0, -1]])
    data = buffer.data[byte_borders[0] : byte_borders[-1]]
    words = buffer.slices(all_words.starts[own], all_words.ends[own])
    word_counts = np.diff(word_borders)
    byte_counts = np.diff(byte_borders)

    def shares(classes: np.ndarray, width: int, sizes: np.ndarray) -> np.ndarray:
        cells = np.repeat(np.arange(len(sizes)) * width, sizes) + classes
        counted = np.bincount(cells, minlength=len(sizes) * width).reshape(-1, width)
        return counted / np.maximum(sizes, 1)[:, None]

    # Each word's hash gets its passage's number in the upper bits.
    placed = (lengths_to_segment_ids(word_counts) << 32) | (
        buffer.hashes(words) >> 32
    ).astype(np.int64)
    distinct = np.bincount(value_counts(placed)[0] >> 32, minlength=len(word_counts))
    columns = [
        shares(_CLASS_OF_BYTE[data], len(_BYTE_CLASSES) + 1, byte_counts),
        shares(
            np.minimum(words.lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS, word_counts
        ),
        shares(placed % _WORD_BUCKETS, _WORD_BUCKETS, word_counts),
        shares(np.diff(placed, prepend=-1) == 0, 2, word_counts)[:, 1],
        (word_counts - distinct) / np.maximum(word_counts, 1),
        word_counts / PASSAGE_WORDS,
    ]
    return np.sqrt(np.column_stack(columns), dtype=np.float32)


class AttentionPass:
    """One pass of the network over some documents, which keeps what the gradient needs."""

    def __init__(self, weights: Parameters, features: np.ndarray, offsets: np.ndarray):
        self._weights, self._features = weights, features
        self._document = lengths_to_segment_ids(np.diff(offsets))
        firsts = offsets[:-1]
        self._encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = sigmoid(self._encoded @ weights["gate"])
        energy = (self._content * self._gate) @ weights["attention"]
        odds = np.exp(energy - np.maximum.reduceat(energy, firsts)[self._document])
        self.shares = odds / np.add.reduceat(odds, firsts)[self._document]
        self._pooled = np.add.reduceat(self.shares[:, None] * self._encoded, firsts)
        self.scores = sigmoid(self._pooled @ weights["output"] + weights["output_bias"])

    def gradient(self, targets: np.ndarray) -> Parameters:
        """The gradient of the mean cross-entropy of the scores."""
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        at_logit = (self.scores - targets) / len(targets)
        at_passage = np.outer(self.shares * at_logit[self._document], weights["output"])
        at_energy = (at_passage * (encoded - self._pooled[self._document])).sum(axis=1)
        at_gated = np.outer(at_energy, weights["attention"])
        at_content = at_gated * gate * (1 - content**2)
        at_gate = at_gated * content * gate * (1 - gate)
        at_encoded = (
            at_passage + at_content @ weights["content"].T + at_gate @ weights["gate"].T
        )
        at_input = at_encoded * (1 - encoded**2)
        return {
            "encoder": self._features.T @ at_input,
            "encoder_bias": at_input.sum(axis=0),
            "content": encoded.T @ at_content,
            "gate": encoded.T @ at_gate,
            "attention": (content * gate).T @ at_energy,
            "output": self._pooled.T @ at_logit,
            "output_bias": at_logit.sum(keepdims=True),
        }


def init_weights(hidden: int, random: np.random.Generator) -> Parameters:
    """Random weights, but for an output layer that gives every document a score of 0.5."""

    def drawn(*shape: int) -> np.ndarray:
        return random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    return {
        "encoder": drawn(FEATURES, hidden),
        "encoder_bias": np.zeros(hidden, np.float32),
        "content": drawn(hidden, hidden // 2),
        "gate": drawn(hidden, hidden // 2),
        "attention": drawn(hidden // 2),
        "output": np.zeros(hidden, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


@dataclass(frozen=True)
class QualityModel:
    weights: Parameters
    centre: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Each row's ``doc_id``, ``score`` from 0 to 1, and the ``attention`` on each passage.

        Only the text counts, and null is empty. Every row is scored, whatever its id. A long text
        is described some passages at a time, and needs about ten times its bytes.
        """

        def score_texts(texts: pa.Array) -> Columns:
            network, offsets = self._attend(texts)
            return [
                network.scores.astype(np.float64),
                to_lists(network.shares, offsets),
            ]

        added = "score double, attention array<float>"
        return map_texts(docs.select("doc_id", "text"), score_texts, added)

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """The rows, unchanged, that have at least this ``score``. Nothing is shuffled."""
        return docs.filter(
            text_score(lambda texts: self._attend(texts)[0].scores) >= min_score
        )

    def _attend(self, texts: pa.Array) -> tuple[AttentionPass, np.ndarray]:
        features, offsets = passage_features(texts)
        return AttentionPass(self.weights, features - self.centre, offsets), offsets


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimit = SampleLimit(rows=8_000, text_bytes=2**25),
    hidden: int = 32,
    steps: int = 600,
    batch_size: int = 64,
    weight_decay: float = 1e-4,
) -> QualityModel:
    """Learn from a bounded ``sample`` of the documents whose ``label`` is 0 (bad) or 1 (good).

    Other labels, and those without a document, are ignored. With no labels all scores are 0.5.
    """

    def encode(texts: pa.Array) -> Columns:
        features, offsets = passage_features(texts)
        halves = features.astype(np.float16, order="C")
        return [
            to_binary(halves, offsets * FEATURES * halves.itemsize),
            np.diff(offsets),
        ]

    drawn = sample.draw(docs, binary_targets(labels))
    bags = (
        map_texts(drawn, encode, "features binary, passages long")
        .toArrow()
        .sort_by("doc_id")
    )
    random = np.random.default_rng(sample.seed)
    weights = init_weights(hidden, random)
    if not len(bags):
        return QualityModel(weights, np.zeros(FEATURES, np.float32))

    features = from_binary(bags["features"])[0].view(np.float16).reshape(-1, FEATURES)
    centre = features.mean(axis=0, dtype=np.float32)
    offsets = lengths_to_offsets(bags["passages"])
    targets = bags["target"].to_numpy().astype(np.float32)

    def gradient(_step: int) -> Parameters:
        batch = random.permutation(len(targets))[:batch_size]
        sizes = offsets[batch + 1] - offsets[batch]
        passages = features[concat_ranges(offsets[batch], sizes)] - centre
        slopes = AttentionPass(weights, passages, lengths_to_offsets(sizes)).gradient(
            targets[batch]
        )
        return {
            name: slope + weight_decay * weights[name] for name, slope in slopes.items()
        }

    minimize(weights, gradient, steps, rate=0.02)
    return QualityModel(weights, centre)

"""Tokenize texts and build the token graph used to label personal data."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forumflow.llm.arrays import (
    changes,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    value_counts,
)
from forumflow.llm.personal_patterns import KINDS, find_emails, find_pattern_spans
from forumflow.llm.skip_chain import TokenGraph
from forumflow.llm.texts import (
    WORD_BOUNDARY,
    TextBuffer,
    is_alphanumeric,
    slice_ranges,
    slices,
)

# Label 0 is non-personal text; the remaining labels follow the order of KINDS.
NUM_LABELS = 1 + len(KINDS)

# Role-based mailbox names, which do not identify a person. Mostly from RFC 2142.
_ROLE_MAILBOX = re.compile(
    rb"(?i)(abuse|admin|contact|hello|help|hostmaster|info|mail|marketing|news|no-?reply|office"
    rb"|postmaster|sales|security|service|support|team|webmaster)@"
)

# Token shapes: one per punctuation mark, one per number length, and three for words.
_NUMBER = len(string.punctuation)
_MAX_NUMBER_LENGTH = 12
_WORD, _WITH_DIGITS, _AT = range(
    _NUMBER + _MAX_NUMBER_LENGTH, _NUMBER + _MAX_NUMBER_LENGTH + 3
)
_SHAPE_BY_FIRST_BYTE = np.full(256, _WORD, np.uint8)
_SHAPE_BY_FIRST_BYTE[list(string.punctuation.encode())] = range(_NUMBER)
# Each shape has variants with and without a leading space. One extra shape pads text boundaries.
_NUM_SHAPES = 2 * (_AT + 1) + 1
_NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)
NUM_FEATURES = 1 + _NUM_SHAPES + len(_NEIGHBOUR_OFFSETS) * _NUM_SHAPES**2
_FEATURE_DTYPE = np.min_scalar_type(NUM_FEATURES)

# Tokens never span these bytes, so it is safe to split the buffer on them.
_TOKEN_DELIMITER = re.compile(rb"[^0-9A-Za-z\x80-\xFF]")

# Shorter tokens often repeat by chance, so they get no skip edges.
_MIN_REPEATED_TOKEN_BYTES = 3


class Tokens:
    """Word, number and punctuation tokens for a batch of texts, with their pattern matches.

    To limit memory use, the bytes are scanned in slices and only a few small integers are stored
    per token.
    """

    def __init__(self, texts: pa.Array):
        self._column = texts
        self.buffer = buffer = TextBuffer(texts)
        scanned = [
            self._scan(*bounds)
            for bounds in slice_ranges(buffer.data, _TOKEN_DELIMITER)
        ]
        self._slice_offsets = lengths_to_offsets(
            [len(shapes) for *_, shapes in scanned]
        )
        starts, ends, self._shapes = map(np.concatenate, zip(*scanned))
        self.words = buffer.slices(starts, ends)
        self.rows = np.repeat(
            np.arange(len(texts), dtype=np.int32), self.words.per_text
        )
        self.is_mark = self._shapes < _NUMBER
        self._is_number = ~self.is_mark & (self._shapes < _WORD)

        self.texts = [
            buffer.data[start : end - 1].tobytes()
            for start, end in pairwise(buffer.offsets)
        ]
        has_digit = np.zeros(len(texts), bool)
        has_digit[self.rows[self._is_number | (self._shapes == _WITH_DIGITS)]] = True
        # Every pattern requires a digit or an "@", so skip texts that have neither.
        self.matches = [
            find_pattern_spans(text) if contains_digit or b"@" in text else []
            for text, contains_digit in zip(self.texts, has_digit)
        ]
        self.matched = np.zeros(len(self.rows), np.int8)
        self._is_mailbox = np.zeros(len(self.rows), bool)
        for row, spans in enumerate(self.matches):
            for start, kind, end in reversed(spans):
                self.matched[self.covering(row, start, end)] = 1 + kind
                if KINDS[kind] == "email" and not _ROLE_MAILBOX.match(
                    self.texts[row], start
                ):
                    at_sign = self.texts[row].index(b"@", start)
                    self._is_mailbox[self.covering(row, start, at_sign)] = True

    def covering(self, row: int, start: int, end: int) -> slice:
        """Return the slice of tokens that overlap a byte range of one text."""
        # Use int32: a wider dtype would make searchsorted cast the whole array on every call.
        start, end = (
            np.int32(self.buffer.offsets[row] + position) for position in (start, end)
        )
        first_token = self.words.ends.searchsorted(start, "right")
        return slice(first_token, self.words.starts.searchsorted(end))

    def graph(self, common_hashes: np.ndarray) -> TokenGraph:
        """Build the token graph. Words in ``common_hashes`` (must be sorted) get no skip edges."""
        last_tokens = np.flatnonzero(np.diff(self.rows))
        skip_edges = self._skip_edges(common_hashes)
        return TokenGraph(self._features(), self.matched, last_tokens, *skip_edges)

    def _scan(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize a byte range and return each token's start offset, end offset and shape."""
        data = self.buffer.data[start:end]
        is_word = is_alphanumeric(data)
        is_punctuation = ~is_word & (data > 0x20) & (data < 0x7F)
        is_boundary = np.diff(is_word, prepend=False, append=False)
        starts = start + np.flatnonzero(is_punctuation | (is_word & is_boundary[:-1]))
        ends = start + 1 + np.flatnonzero(is_punctuation | (is_word & is_boundary[1:]))
        lengths = ends - starts
        digit_positions = start + np.flatnonzero(
            (data >= ord("0")) & (data <= ord("9"))
        )
        digit_counts = np.bincount(
            ends.searchsorted(digit_positions, "right"), minlength=len(ends)
        )

        shapes = _SHAPE_BY_FIRST_BYTE[self.buffer.data[starts]]
        shapes[
            self.buffer.packed(starts, lengths) == int.from_bytes(b"at", "little")
        ] = _AT
        shapes[digit_counts > 0] = _WITH_DIGITS
        number_tokens = np.flatnonzero(digit_counts == lengths)
        shapes[number_tokens] = (
            _NUMBER + np.minimum(lengths[number_tokens], _MAX_NUMBER_LENGTH) - 1
        )
        return starts.astype(np.int32), ends.astype(np.int32), shapes

    def _features(self) -> np.ndarray:
        """Return feature ids per token: a bias, its shape, and a shape pair for each neighbour."""
        has_leading_space = self.words.starts != np.roll(self.words.ends, 1)
        shapes = (2 * self._shapes + has_leading_space).astype(_FEATURE_DTYPE)
        padding = max(_NEIGHBOUR_OFFSETS)
        padded_shapes = np.pad(shapes, padding)
        padded_rows = np.pad(self.rows, padding, constant_values=-1)
        features = np.zeros((2 + len(_NEIGHBOUR_OFFSETS), len(shapes)), _FEATURE_DTYPE)
        features[1] = shapes
        for pair_features, offset in zip(features[2:], _NEIGHBOUR_OFFSETS):
            shifted = slice(padding + offset, padding + offset + len(shapes))
            neighbour_shapes = np.where(
                padded_rows[shifted] == self.rows,
                padded_shapes[shifted],
                _NUM_SHAPES - 1,
            )
            pair_features[:] = shapes * _NUM_SHAPES + neighbour_shapes
        base_ids = lengths_to_offsets(
            [1, _NUM_SHAPES, *[_NUM_SHAPES**2] * len(_NEIGHBOUR_OFFSETS)]
        )[:-1]
        features += base_ids[:, None].astype(_FEATURE_DTYPE)
        return features

    def _likeness(self, lowercased: TextBuffer, tokens: np.ndarray) -> np.ndarray:
        """Hash tokens so that similar tokens get the same value.

        Numbers are similar if their last four digits match. Words are similar if they are equal
        ignoring ASCII case.
        """
        starts = self.words.starts[tokens]
        ends = self.words.ends[tokens]
        suffix_lengths = np.minimum(ends - starts, 4)
        word_hashes = lowercased.hashes(lowercased.slices(starts, ends))
        return np.where(
            self._is_number[tokens],
            mix64(lowercased.packed(ends - suffix_lengths, suffix_lengths)),
            word_hashes,
        )

    def _skip_edges(self, common_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Link similar tokens within a text to the first pattern-matched one, or else the first.

        A star topology needs no more edges than a chain, and propagates evidence to every mention
        in one hop.
        """
        tokens, keys = map(np.concatenate, zip(*self._recurring(common_hashes)))
        order = np.lexsort((tokens, self.matched[tokens] == 0, keys))
        tokens = tokens[order]
        is_source = changes(keys[order])
        sources = tokens[is_source][np.cumsum(is_source) - 1]
        return sources[~is_source], tokens[~is_source]

    def _recurring(
        self, common_hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each slice's skip-edge candidates, with keys combining row and similarity hash.

        Candidates are at least three bytes long. Words must also appear in a mailbox name in the
        same text and be absent from ``common_hashes``.
        """
        lowercased = TextBuffer(pc.ascii_lower(self._column))
        is_long = self.words.lengths >= _MIN_REPEATED_TOKEN_BYTES
        name_tokens = np.flatnonzero(is_long & self._is_mailbox)
        name_hashes = self._likeness(lowercased, name_tokens)
        is_rare = common_hashes.searchsorted(name_hashes) == common_hashes.searchsorted(
            name_hashes, "right"
        )
        name_keys = (name_hashes + self.rows[name_tokens].astype(np.uint64))[is_rare]
        has_name = (
            np.bincount(self.rows[name_tokens[is_rare]], minlength=len(self.texts)) > 0
        )
        is_eligible = is_long & (
            self._is_number | np.repeat(has_name, self.words.per_text)
        )
        for start, end in pairwise(self._slice_offsets):
            tokens = start + np.flatnonzero(is_eligible[start:end])
            keys = self._likeness(lowercased, tokens) + self.rows[tokens].astype(
                np.uint64
            )
            is_candidate = self._is_number[tokens] | np.isin(keys, name_keys)
            yield tokens[is_candidate], keys[is_candidate]


def word_uses(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and document frequencies, ignoring texts with the word in an email address."""
    parts = [
        _deduplicate_occurrences(*_extract_word_occurrences(part))
        for part in slices(texts, WORD_BOUNDARY)
    ]
    if len(parts) > 1:
        parts = [_deduplicate_occurrences(*map(np.concatenate, zip(*parts)))]
    _, hashes, in_email = parts[0]
    return value_counts(hashes[~in_email])


def _extract_word_occurrences(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each occurrence's (word, text) key, word hash, and whether it is in an email address."""
    buffer = TextBuffer(pc.ascii_lower(texts))
    words = buffer.words(is_alphanumeric(buffer.data))
    is_long = words.lengths >= _MIN_REPEATED_TOKEN_BYTES
    words = buffer.slices(words.starts[is_long], words.ends[is_long])
    hashes = buffer.hashes(words)

    in_email = np.zeros(len(hashes), bool)
    at_signs = np.flatnonzero(buffer.data == ord("@"))
    for row in np.unique(np.searchsorted(buffer.offsets, at_signs, "right")) - 1:
        start, end = buffer.offsets[row : row + 2]
        for match in find_emails(buffer.data[start:end].tobytes()):
            in_email[
                slice(*np.searchsorted(words.starts, start + np.array(match.span())))
            ] = True
    return (
        hashes + lengths_to_segment_ids(words.per_text).astype(np.uint64),
        hashes,
        in_email,
    )


def _deduplicate_occurrences(
    keys: np.ndarray, hashes: np.ndarray, in_email: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    group_starts = np.flatnonzero(changes(keys[order]))
    unique_indices = order[group_starts]
    return (
        keys[unique_indices],
        hashes[unique_indices],
        np.logical_or.reduceat(in_email[order], group_starts),
    )

"""Byte-pair encoding (BPE) and decoding of whole texts using a compiled automaton.

The merges are compiled once and broadcast (about 5 MB for 50,000 merges, regardless of corpus
size). Texts are then encoded and decoded within their input partitions, without a shuffle.
"""

from __future__ import annotations

import json
import struct
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.llm.arrays import from_binary, lengths_to_offsets, to_binary, to_lists
from forumflow.llm.merge_automaton import MergeAutomaton
from forumflow.llm.sharing import broadcast_by_value
from forumflow.llm.texts import Columns, map_texts
from forumflow.llm.tokens import TOKEN_DTYPE
from forumflow.llm.word_splitting import (
    CHAR_TO_BYTE,
    WordSplitter,
    token_to_bytes,
    get_tokenizer_steps,
)

# Limits of the per-worker token id cache: maximum entries, and maximum bytes per text segment.
_KNOWN_STRETCHES, _KNOWN_STRETCH_BYTES = 2**19, 64


@dataclass(frozen=True)
class BytePairCodec:
    """Encodes texts to token ids, and decodes them back, as defined by a tokenizer file.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers. No special tokens are
    added, and nothing is truncated or padded; a special token that appears in a text gets its own
    id. Each input row produces one output row, including duplicates and rows with a null id, and
    empty input produces empty output. Nulls are treated as empty. Long texts are encoded in slices,
    so encoding needs little more memory than the result.
    """

    encoder: _Encoder
    labels: _ArcLabels

    @classmethod
    def from_file(cls, path: Path | str) -> BytePairCodec:
        """Compile a byte-level BPE ``tokenizers`` file; end-of-word suffixes are supported."""
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(definition)
        return cls(_Encoder(definition), _ArcLabels(definition))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode each row's ``text``, returning ``doc_id`` and ``ids``."""
        encoder = broadcast_by_value(docs.sparkSession, self.encoder)
        return map_texts(
            docs.select("doc_id", "text"),
            lambda texts: [encoder.value.encode(texts)],
            "ids binary",
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each row's ``ids``, returning ``doc_id`` and ``text``. Unknown ids are skipped."""
        labels = self.labels
        decode_udf = F.arrow_udf(lambda ids: labels.emit(ids), "binary")
        text = decode_udf(F.coalesce("ids", F.lit(b""))).cast("string")
        return encoded.select("doc_id", F.make_valid_utf8(text).alias("text"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode ``text`` in one pass, returning ``doc_id``, ``ids`` and ``decoded``."""
        encoder = broadcast_by_value(docs.sparkSession, self.encoder)
        labels = self.labels

        def encode_and_decode(texts: pa.Array) -> Columns:
            ids = encoder.value.encode(texts)
            return [ids, labels.emit(ids)]

        texts = docs.select("doc_id", "text")
        result = map_texts(texts, encode_and_decode, "ids binary, decoded binary")
        return result.withColumn("decoded", F.col("decoded").cast("string"))


class _Encoder:
    """Splits texts into segments that no token crosses and runs the automaton on uncached ones."""

    def __init__(self, definition: dict):
        model = definition["model"]
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._inner = {byte: vocabulary[char] for char, byte in CHAR_TO_BYTE.items()}
        self._last = {
            byte: vocabulary[char + word_suffix] for char, byte in CHAR_TO_BYTE.items()
        }
        self._automaton = MergeAutomaton.compile(
            sorted({*self._inner.values(), *self._last.values()}),
            [
                tuple(map(vocabulary.get, (left, right, left + right)))
                for left, right in pairs
            ],
        )
        self._splitter = WordSplitter(definition)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, offsets = from_binary(texts)
        packed, sizes = [], np.zeros(len(texts), np.int64)
        for boundaries in self._splitter.cuts(data, offsets):
            segments = to_binary(data, boundaries).dictionary_encode()
            encoded_segments = [
                self._known.get(segment) or self._learn(segment)
                for segment in np.asarray(segments.dictionary)
            ]
            ids, id_offsets = from_binary(
                pa.array(encoded_segments, pa.binary()).take(segments.indices)
            )
            packed.append(ids)
            sizes += np.diff(
                id_offsets[
                    np.searchsorted(
                        boundaries, offsets.clip(boundaries[0], boundaries[-1])
                    )
                ]
            )
        return to_binary(
            np.concatenate([np.empty(0, np.uint8), *packed]), lengths_to_offsets(sizes)
        )

    def _learn(self, segment: bytes) -> bytes:
        ids = []
        for word in self._splitter.words(segment.decode()):
            if isinstance(word, int):
                ids.append(word)
            else:
                symbols = [*map(self._inner.get, word[:-1]), self._last[word[-1]]]
                ids += self._automaton.path(symbols)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self._known) >= _KNOWN_STRETCHES:
            self._known.clear()
        if len(segment) <= _KNOWN_STRETCH_BYTES:
            self._known[segment] = packed
        return packed


class _ArcLabels:
    """Maps each token id (an arc of the automaton) to the bytes it decodes to.

    With a byte-level decoder, tokens decode to the bytes they represent. Without a decoder, tokens
    are emitted as written in the vocabulary, separated by spaces.
    """

    def __init__(self, definition: dict):
        is_byte_level = definition.get("decoder") is not None
        labels = {
            token_id: token_to_bytes(token) if is_byte_level else token.encode()
            for token, token_id in definition["model"]["vocab"].items()
        } | {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        self._labels = pa.array(map(labels.get, range(max(labels) + 2)), pa.binary())
        self._is_known = self._labels.is_valid().to_numpy(zero_copy_only=False)
        self._separator = b"" if is_byte_level else b" "

    def emit(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = from_binary(packed_ids)
        ids = np.minimum(data.view(TOKEN_DTYPE), len(self._labels) - 1)
        skipped = np.flatnonzero(~self._is_known[ids])
        token_offsets = offsets // TOKEN_DTYPE.itemsize
        labels = self._labels.take(np.delete(ids, skipped))
        labels_per_text = to_lists(
            labels, token_offsets - np.searchsorted(skipped, token_offsets)
        )
        return pc.binary_join(labels_per_text, self._separator)


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    decoder = definition.get("decoder")
    pre_tokenizers = [
        step["type"] for step in get_tokenizer_steps(definition, "pre_tokenizer")
    ]
    flags = ["single_word", "lstrip", "rstrip"]
    if definition.get("normalizer"):
        flags.append("normalized")
    checks = {
        "is no byte-level BPE": model.get("type") != "BPE"
        or pre_tokenizers[-1:] != ["ByteLevel"],
        "does not always follow its merges": model.get("dropout")
        or model.get("ignore_merges"),
        "marks the inner parts of words": model.get("continuing_subword_prefix"),
        "has a decoder that is not byte-level": decoder
        and decoder["type"] != "ByteLevel",
        "has special tokens that are not matched literally": any(
            token[flag] for token in definition["added_tokens"] for flag in flags
        ),
    }
    if errors := list(filter(checks.get, checks)):
        raise ValueError(f"The tokenizer {' and '.join(errors)}.")

"""Byte-level pre-tokenization: split texts into special tokens and words before BPE merges."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np

from forumflow.llm.tokens import is_word_boundary

_SLICE_BYTES = 2**19

_LOWER_CASE = {"type": "Lowercase"}
_DROP_WHITE_SPACE = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# Tokenizer steps whose output for a word does not depend on text beyond its surrounding whitespace.
_PER_WORD_STEPS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    _LOWER_CASE,
    _DROP_WHITE_SPACE,
    {"type": "ByteLevel", "add_prefix_space": False},
)

# Letters that are precomposed and have a single lowercase form in every Unicode version.
_PLAIN_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿА-я가-힣]+"

# A byte-level vocabulary maps these bytes to themselves and all others to U+0100 and above.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(code_point): byte
    for code_point, byte in enumerate(
        sorted({*range(256)} - {*_PRINTABLE_BYTES}), 0x100
    )
}


def token_to_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return bytes(map(CHAR_TO_BYTE.get, token))


def get_tokenizer_steps(definition: dict, component: str) -> list[dict]:
    """Return the steps of a tokenizer definition's 'normalizer' or 'pre_tokenizer'."""
    step = definition.get(component)
    if step and step["type"] == "Sequence":
        return step.get("normalizers") or step.get("pretokenizers") or []
    return [step] if step else []


class WordSplitter:
    """Normalizes and pre-tokenizes text according to a tokenizer definition.

    Everything except plain words is delegated to the ``tokenizers`` library, so the two agree on
    every Unicode class. The library loads the definition without its vocabulary and merges.
    """

    def __init__(self, definition: dict):
        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._steps = {
            name: definition.get(name) for name in ("normalizer", "pre_tokenizer")
        }

        normalizers, pre_tokenizers = (
            get_tokenizer_steps(definition, name) for name in self._steps
        )
        self._is_wordwise = (
            all(
                any(supported.items() <= step.items() for supported in _PER_WORD_STEPS)
                for step in (*normalizers, *pre_tokenizers)
            )
            and pre_tokenizers[0].get("use_regex", True)
            and not any(
                re.search(r"[^!-~]|[,.]|\A[A-Za-z]+\Z", token)
                for token in self._special
            )
        )
        self._lowers = _LOWER_CASE in normalizers
        prefix = r"[ \n]*(" if _DROP_WHITE_SPACE in pre_tokenizers else "( ?"
        self._plain_word = re.compile(f"{prefix}{_PLAIN_LETTERS})")

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per slice, the boundaries of segments that can be pre-tokenized independently.

        If any tokenizer step is not known to be safe to apply per word, each text is one segment.
        """
        is_boundary = (
            is_word_boundary(data)
            if self._is_wordwise
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.zeros(1, np.int64)
        for start, end in pairwise(
            [*range(1, len(is_boundary), _SLICE_BYTES), len(is_boundary)]
        ):
            boundaries = np.append(
                boundaries[-1], start + np.flatnonzero(is_boundary[start:end])
            )
            yield boundaries

    def words(self, segment: str) -> Iterator[bytes | int]:
        """Yield a segment's words (as bytes) and special tokens (as ids) in order."""
        if self._is_wordwise and (match := self._plain_word.fullmatch(segment)):
            yield (match[1].lower() if self._lowers else match[1]).encode()
            return
        normalizer, pre_tokenizer = self._library_steps
        for part in self._special_pattern.split(segment):
            if part in self._special:
                yield self._special[part]
            elif part:
                normalized = normalizer.normalize_str(part) if normalizer else part
                yield from (
                    token_to_bytes(word)
                    for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )

    @cached_property
    def _library_steps(self):
        from tokenizers import Tokenizer

        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(json.dumps(self._steps | {"model": empty_model}))
        return tokenizer.normalizer, tokenizer.pre_tokenizer

"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from itertools import chain, count

import numpy as np
import pyarrow as pa

from forumflow.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from forumflow.llm.texts import is_space

TOKEN_DTYPE = np.dtype("<u4")

# An encoder forgets the words that it knows when they become more than this.
_MAX_CACHED_WORDS = 2**20


class CachingEncoder:
    """Gives the ids that the tokenizer gives, but asks it only once for each distinct word.

    A byte-level tokenizer never merges a word with the white space, comma or full stop after it, so
    a text's ids are those of its words, each taken with the white space before it. Any other kind
    of tokenizer gets whole texts.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_at_spaces = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets at which each text's ids begin."""
        if not self._splits_at_spaces:
            return self._ask(texts)
        data, offsets = from_binary(texts)
        is_cut = is_word_boundary(data)
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        words = to_binary(data, cuts).dictionary_encode()
        entries = self._look_up(words.dictionary)[words.indices.to_numpy()]
        starts = self._id_offsets[entries]
        counts = self._id_offsets[entries + 1] - starts
        return (
            self._ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[np.searchsorted(cuts, offsets)],
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """The place of each of some distinct words among the known ones, which they join."""
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget()
        known = len(self._words)
        places = np.fromiter(
            map(self._words.__getitem__, np.asarray(words)), np.int64, len(words)
        )
        data, offsets = from_binary(words.filter(places >= known))
        # New words are asked for in rows of 64, which is faster, unless they would run together.
        breaks = ~is_word_boundary(data)[offsets]
        breaks[::64] = breaks[-1] = True
        ids, _ = self._ask(to_binary(data, offsets[breaks]).cast(pa.string()))
        ends = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._id_offsets = np.concatenate([self._id_offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
        return places

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # One text at a time keeps the tokenizer on the task's own core.
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), lengths_to_offsets(
            list(map(len, ids))
        )

    def _forget(self) -> None:
        self._words: dict[bytes, int] = defaultdict(count().__next__)
        self._ids, self._id_offsets = np.empty(0, TOKEN_DTYPE), np.zeros(1, np.int64)


def _is_plain_byte_level(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        not definition.get("normalizer")
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            not (
                re.search("[^!-~]|[,.]", token["content"])
                or token["lstrip"]
                or token["rstrip"]
            )
            for token in definition["added_tokens"]
        )
    )


def is_word_boundary(data: np.ndarray) -> np.ndarray:
    """For each of the places around the bytes, whether it is certain that no token spans it."""
    padded = np.append(data, np.uint8(0))
    follows_word = np.append(False, data > 0x20)
    # Beyond ASCII, the UTF-8 of white space begins with 0xC2 (two bytes) or 0xE1 to 0xE3 (three).
    follows_word[2:] &= data[:-1] != 0xC2
    follows_word[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    follows_letter = np.append(False, (data >= ord("a")) & (data <= ord("z")))
    is_mark = (padded == ord(",")) | (padded == ord("."))
    return (follows_word & is_space(padded)) | (follows_letter & is_mark)

"""Detect personal data (PII) with regexes and a skip-chain conditional random field (CRF).

Regexes match the standard formats of email addresses, IP addresses, card and phone numbers. The CRF
labels every token of a text and adds what the regexes miss: an obfuscated address, or a mailbox
name or the last digits of a card that recur far from the full value. It needs no annotated data,
because it is trained on synthetic variants of the corpus's own regex matches.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, cycle, islice, pairwise
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.llm.arrays import changes
from forumflow.llm.personal_patterns import (
    KINDS,
    Span,
    context_dependent_variants,
    find_pattern_spans,
    standalone_variants,
)
from forumflow.llm.personal_tokens import NUM_FEATURES, NUM_LABELS, Tokens, word_uses
from forumflow.llm.sharing import broadcast_by_value
from forumflow.llm.skip_chain import TokenGraph, block_marginals, fit_skip_chain
from forumflow.llm.tables import text_or_empty
from forumflow.llm.texts import Columns, map_chunks, map_texts
from forumflow.llm.training import Parameters, SampleLimit
from forumflow.operators.keyed import total
from forumflow.sources.storage import release, stage_with_metrics

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

# Negative examples: non-PII uses of digits and punctuation. Each # is replaced by a random digit.
_NON_PII_TEMPLATES = (
    b"19##",
    b"20##",
    b"(20##)",
    b"19##-20##",
    b"20##-0#-1#",
    b"1#.0#.20##",
    b"1#:3#",
    b"##",
    b"###",
    b"#####",
    b"#,###",
    b"$###.##",
    b"##%",
    b"[##]",
    b"(###)",
    b"###-###",
    b"#.#.##",
    b"+##",
    b"+# ###",
    b"9##.##.3##.###",
    b"#############",
    b"####-####-####",
    b"at ####",
    b"(at ##)",
    b"(at most)",
    b"at example.org",
    b"www.example.org",
    b"notes.txt",
    b"[sic]",
    b"x#.y.z",
    b"fig.##",
)
# Random sequences of these tokens cover contexts that are missing from the real examples.
_NOISE_TOKENS = [
    *map(str.encode, string.punctuation),
    *[b" ", b" ", b"word", b"#", b"##"] * 6,
]

# Maximum address length in bytes (RFC 5321); longer values and words would only bloat the examples.
_MAX_PART_LENGTH = 254

# A training text as a list of (segment, label) pairs.
Example = list[tuple[bytes, int]]


@dataclass(frozen=True)
class PersonalDataModel:
    weights: Parameters
    # Hashes of common words. A mailbox name may be a common word whose other uses are not PII.
    ordinary_words: np.ndarray

    def find(self, docs: DataFrame, min_probability: float = 0.8) -> DataFrame:
        """Return each row's ``doc_id``, regex ``base_spans``, and combined regex and CRF ``spans``.

        A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted
        by start, then in ``KINDS`` order. The CRF adds runs of tokens outside the base spans that
        have the same kind with at least ``min_probability``. Null and empty texts have no spans.
        Every row is scanned, regardless of its id. Each text is a single graph whatever its length,
        but inference runs in blocks: 20 MB of prose needs about 300 MB, and numeric text more.
        """
        weights = self.weights
        ordinary = broadcast_by_value(docs.sparkSession, self.ordinary_words)

        def find_spans(texts: pa.Array) -> Columns:
            return spans_of(texts, weights, ordinary.value, min_probability)

        added_schema = f"base_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}"
        return map_texts(
            docs.select("doc_id", "text"), find_spans, added_schema, chunk_bytes=2**16
        )


def spans_of(
    texts: pa.Array, weights: Parameters, ordinary: np.ndarray, min_probability: float
) -> Columns:
    """Return two columns: each text's regex spans, and its combined regex and CRF spans."""
    tokens = Tokens(texts)
    labels = np.zeros_like(tokens.matched)
    for block, marginals in block_marginals(weights, tokens.graph(ordinary)):
        confident = np.flatnonzero(marginals[1:].max(axis=0) >= min_probability)
        labels[block] = 0
        labels[block.start + confident] = 1 + marginals[1:, confident].argmax(axis=0)
    all_spans = [list(spans) for spans in tokens.matches]
    for row, span in _extract_predicted_spans(tokens, labels):
        all_spans[row].append(span)
    return [
        list(map(_to_code_point_spans, tokens.texts, spans))
        for spans in (tokens.matches, all_spans)
    ]


def fit_personal_data_model(
    docs: DataFrame,
    sample: SampleLimit = SampleLimit(rows=1_000, text_bytes=2**23),
    num_examples: int = 2_000,
    common_word_share: float = 1e-6,
) -> PersonalDataModel:
    """Train the CRF on ``num_examples`` examples built from a ``sample`` of texts with a match.

    ``ordinary_words`` is computed over all of ``docs``. If the corpus has no regex match, the CRF
    learns nothing and adds no spans.
    """

    def has_match(texts: pa.Array) -> Columns:
        return [
            [
                bool(find_pattern_spans(text))
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    candidates = docs.filter(text_or_empty().rlike("[0-9@]")).select("doc_id", "text")
    matched = map_texts(candidates, has_match, "has_match boolean").filter("has_match")
    sampled = sample.draw(docs, matched).toArrow().sort_by("doc_id")
    texts = sampled["text"].cast(pa.binary()).to_pylist()
    return _fit(
        texts,
        ordinary_words(docs, common_word_share),
        num_examples,
        Random(sample.seed),
    )


def ordinary_words(docs: DataFrame, min_share: float) -> np.ndarray:
    """Return the sorted hashes of common words, selected by document frequency.

    A word is common if it occurs in at least two texts and accounts for at least ``min_share`` of
    all occurrences. Each word counts once per text, excluding words in that text's own email
    addresses. The result has at most ``1 / min_share`` words.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            word_hashes, doc_counts = word_uses(batch["text"])
            yield [word_hashes.view(np.int64), doc_counts]

    doc_frequencies, metrics = stage_with_metrics(
        map_chunks(
            docs.select("text"), count_words, "word long, texts long", chunk_bytes=2**21
        )
        .groupBy("word")
        .agg(F.sum("texts").alias("texts")),
        "word_uses",
        uses=total("texts"),
    )
    common_words = doc_frequencies.filter(
        F.col("texts") >= max(2, min_share * metrics["uses"])
    ).toArrow()
    release(doc_frequencies)
    return np.sort(common_words["word"].to_numpy().view(np.uint64))


def _fit(
    texts: list[bytes], ordinary: np.ndarray, num_examples: int, rng: Random
) -> PersonalDataModel:
    sources = [source for source in map(_ExampleSource, texts) if source.values]
    examples = [source.example(rng) for source in islice(cycle(sources), num_examples)]
    batches = [
        _build_labelled_graph(batch, ordinary) for batch in batched(examples, 100)
    ]
    return PersonalDataModel(
        fit_skip_chain(batches, NUM_FEATURES, NUM_LABELS), ordinary
    )


class _ExampleSource:
    """Generates short training examples from one text's regex matches and remaining words."""

    def __init__(self, text: bytes):
        spans = find_pattern_spans(text)
        self.values = [
            (kind, text[start:end])
            for start, kind, end in spans
            if end - start <= _MAX_PART_LENGTH
        ]
        masked = bytearray(text)
        for start, _, end in spans:
            masked[start:end] = b" " * (end - start)
        self._words = [
            word for word in bytes(masked).split() if len(word) <= _MAX_PART_LENGTH
        ]

    def example(self, rng: Random) -> Example:
        """Mix a variant of a value, and sometimes the value itself, with filler and negatives."""
        kind, value = rng.choice(self.values)
        random_name = "".join(rng.choices(string.ascii_lowercase, k=7))
        value = re.sub(rb"\A[A-Za-z]++(?=.*@)", random_name.encode(), value)
        label = 1 + kind
        include_value = rng.random() < 0.6
        variants = [
            (variant, label) for variant in standalone_variants(KINDS[kind], value)
        ]
        variants += [
            (variant, label * include_value)
            for variant in context_dependent_variants(KINDS[kind], value)
        ]
        mentions = [(value, label)] * include_value + rng.sample(
            variants, min(len(variants), 1)
        )
        noise = b"".join(rng.choices(_NOISE_TOKENS, k=16))
        for template in (*rng.sample(_NON_PII_TEMPLATES, 2), noise):
            negative = re.sub(b"#", lambda _: b"%d" % rng.randrange(10), template)
            mentions += [(negative, 0)] * rng.randint(1, 2)
        rng.shuffle(mentions)
        example = [(self._passage(rng, least=0), 0)]
        for position, mention in enumerate(mentions, 1):
            separator = rng.choice([b" ", b" ", b". ", b", "])
            filler = self._passage(rng, least=2 if position < len(mentions) else 0)
            example += [(b" ", 0), mention, (separator + filler, 0)]
        return example

    def _passage(self, rng: Random, least: int) -> bytes:
        start = rng.randrange(max(len(self._words) - least, 1))
        return b" ".join(self._words[start : start + rng.randint(least, 10)])


def _build_labelled_graph(
    examples: tuple[Example, ...], ordinary: np.ndarray
) -> tuple[TokenGraph, np.ndarray]:
    tokens = Tokens(
        pa.array([b"".join(part for part, _ in parts).decode() for parts in examples])
    )
    labels = np.zeros(len(tokens.rows), np.int64)
    for row, parts in enumerate(examples):
        for (part, label), end in zip(
            parts, accumulate(len(part) for part, _ in parts)
        ):
            if label:
                labels[tokens.covering(row, end - len(part), end)] = label
    return tokens.graph(ordinary), np.where(tokens.matched, tokens.matched, labels)


def _extract_predicted_spans(
    tokens: Tokens, labels: np.ndarray
) -> Iterator[tuple[int, Span]]:
    """Yield (row, byte span) for each run of labelled, unmatched tokens, unless all punctuation."""
    predicted = np.flatnonzero((labels > 0) & (tokens.matched == 0))
    kinds = labels[predicted] - 1
    rows = tokens.rows[predicted]
    is_run_start = (
        changes(predicted - np.arange(len(predicted))) | changes(kinds) | changes(rows)
    )
    for first, end in pairwise([*np.flatnonzero(is_run_start), len(predicted)]):
        run = predicted[first:end]
        offset = tokens.buffer.offsets[rows[first]]
        if len(words := run[~tokens.is_mark[run]]):
            start = tokens.words.starts[words[0]]
            end = tokens.words.ends[words[-1]]
            start -= words[0] > run[0] and tokens.buffer.data[start - 1] == ord("(")
            yield rows[first], Span(start - offset, kinds[first], end - offset)


def _to_code_point_spans(text: bytes, spans: list[Span]) -> list[tuple[str, int, int]]:
    byte_offsets = sorted(
        {0, *(span.start for span in spans), *(span.end for span in spans)}
    )
    lengths = (len(text[start:end].decode()) for start, end in pairwise(byte_offsets))
    char_offsets = dict(zip(byte_offsets, accumulate(lengths, initial=0)))
    return [
        (KINDS[kind], char_offsets[start], char_offsets[end])
        for start, kind, end in sorted(spans)
    ]

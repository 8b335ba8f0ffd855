"""Term extraction and counting. A term is the hash of a lowercase word or of a word prefix."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.llm.arrays import (
    changes,
    from_lists,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    merge_value_counts,
    value_counts,
    to_lists,
)
from forumflow.llm.texts import (
    WORD_BOUNDARY,
    Columns,
    TextBuffer,
    is_alphanumeric,
    map_chunks,
    map_texts,
    slices,
)

# Prefix lengths in bytes. Prefixes act as language-independent stems that match inflected forms.
STEM_LENGTHS = (4, 5, 6, 7)

# A chunk of this size has at most 2**14 rows. Term hashes drop their lowest 14 bits so that a term
# and a row index can be packed into one 64-bit integer.
CHUNK_BYTES = 2**20
_ROW_BITS = 14
_FILTER_BITS = 20

# Fixed-point scale. Summing integers instead of floats makes results independent of task order.
_UNITS = 1000


@dataclass(frozen=True)
class TermCounts:
    """Sparse document-term matrix of texts (``rows``) by vocabulary terms (``columns``)."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    words_per_text: np.ndarray

    @property
    def shares(self) -> np.ndarray:
        """Term frequency of each entry: its count divided by the word count of its text."""
        return self.counts / self.words_per_text[self.rows]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, values, len(self.words_per_text))


class Vocabulary:
    """A fixed set of terms, sorted in ascending order."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.unique(terms)

    def count(self, texts: pa.Array) -> TermCounts:
        # A bitmap prefilter rejects nearly all out-of-vocabulary terms before the exact lookup.
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        prefilter[self.terms & (2**_FILTER_BITS - 1)] = True
        terms, rows, counts, words_per_text = _count_terms(texts, prefilter)
        in_vocab = np.isin(terms, self.terms)
        columns = np.searchsorted(self.terms, terms[in_vocab])
        return TermCounts(rows[in_vocab], columns, counts[in_vocab], words_per_text)

    def gather(self, sample: DataFrame) -> tuple[TermCounts, np.ndarray]:
        """Collect the term counts and ``target`` values of a bounded sample to the driver."""

        def count_chunk(texts: pa.Array) -> Columns:
            term_counts = self.count(texts)
            order = np.argsort(term_counts.rows, kind="stable")
            offsets = lengths_to_offsets(
                np.bincount(term_counts.rows, minlength=len(texts))
            )
            lists = [
                to_lists(values[order], offsets)
                for values in (term_counts.columns, term_counts.counts)
            ]
            return [*lists, term_counts.words_per_text]

        added_schema = "columns array<long>, counts array<long>, words long"
        table = (
            map_texts(sample, count_chunk, added_schema, CHUNK_BYTES)
            .toArrow()
            .sort_by("doc_id")
        )
        (columns, offsets), (counts, _) = from_lists(table["columns"]), from_lists(
            table["counts"]
        )
        term_counts = TermCounts(
            lengths_to_segment_ids(np.diff(offsets)),
            columns,
            counts,
            table["words"].to_numpy(),
        )
        return term_counts, table["target"].to_numpy()


def get_word_terms(words: Sequence[str]) -> np.ndarray:
    """Return the whole-word terms of ``words``, excluding their stems."""
    terms, _, words_per_text = _find_term_occurrences(pa.array(words, pa.string()))
    return terms[: words_per_text.sum()]


def scale_term_frequency(frequencies: np.ndarray) -> np.ndarray:
    """Scale term frequencies to the range 0 to 1, saturating at a frequency of a few percent."""
    return np.tanh(100 * frequencies)


def select_predictive_terms(sample: DataFrame, significance: float) -> np.ndarray:
    """Return the terms that occur in multiple texts and whose frequency predicts a high target.

    The correlation of a term's scaled frequency with ``target`` must be more than ``significance``
    standard deviations above chance.
    """

    def compute_term_stats(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            terms, rows, counts, words_per_text = _count_terms(
                chunk["text"], np.ones(1, bool)
            )
            weights = np.ceil(
                _UNITS * scale_term_frequency(counts / words_per_text[rows])
            ).astype(np.int64)
            group_starts = np.flatnonzero(changes(terms))
            products = (weights * weights, weights * chunk["excess"].to_numpy()[rows])
            sums = [np.add.reduceat(values, group_starts) for values in products]
            yield [terms[group_starts], np.diff(group_starts, append=len(terms)), *sums]

    mean, stddev = sample.agg(F.avg("target"), F.stddev_pop("target")).fillna(0).first()
    centered_target = F.round(_UNITS * (F.col("target") - mean))
    centered_df = sample.select("text", centered_target.cast("long").alias("excess"))
    correlation = F.sum("product") / F.sqrt(F.sum("square") + _UNITS**2) / _UNITS
    terms_df = (
        map_chunks(
            centered_df,
            compute_term_stats,
            "term long, texts long, square long, product long",
            CHUNK_BYTES,
        )
        .groupBy("term")
        .agg(
            ((F.sum("texts") > 1) & (correlation > significance * stddev)).alias(
                "tells"
            )
        )
    )
    return terms_df.filter("tells").select("term").toArrow()["term"].to_numpy()


def _find_term_occurrences(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all term occurrences (whole words first), their row indices and words per row."""
    buffer = TextBuffer(pc.utf8_lower(texts))
    words = buffer.words(is_alphanumeric(buffer.data))
    lengths = words.lengths
    word_rows = lengths_to_segment_ids(words.per_text)
    hashes, rows = [buffer.hashes(words)], [word_rows]
    for length in STEM_LENGTHS:
        long_enough = np.flatnonzero(lengths >= length)
        hashes.append(mix64(buffer.packed(words.starts[long_enough], length)))
        rows.append(word_rows[long_enough])
    terms = (np.concatenate(hashes) >> _ROW_BITS).view(np.int64)
    return terms, np.concatenate(rows), words.per_text


def _count_terms(texts: pa.Array, prefilter: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count the terms in each row that pass ``prefilter``, a mask indexed by a term's low bits.

    Returns the terms, their row indices, their counts and the number of words per row.
    """
    partial_counts, words_per_text = [], 0
    for terms, rows, word_counts in map(
        _find_term_occurrences, slices(texts, WORD_BOUNDARY)
    ):
        matches = np.flatnonzero(prefilter[terms & (len(prefilter) - 1)])
        partial_counts.append(
            value_counts((terms[matches] << _ROW_BITS | rows[matches]).view(np.uint64))
        )
        words_per_text += word_counts
    packed_keys, counts = merge_value_counts(partial_counts)
    terms = (packed_keys >> _ROW_BITS).view(np.int64)
    rows = packed_keys.view(np.int64) % 2**_ROW_BITS
    return terms, rows, counts, words_per_text

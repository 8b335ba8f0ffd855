"""Helpers for running NumPy code over whole texts in size-bounded chunks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forumflow.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
    find_true_runs,
)
from forumflow.llm.tables import text_or_empty

# Small enough that the arrays derived from a chunk fit in a CPU core's cache.
CHUNK_BYTES = 2**18

# Longer texts are processed in slices of roughly this size.
SLICE_BYTES = 2**21

# A slice may end just before a byte that matches one of these patterns.
WORD_BOUNDARY = re.compile(rb"[\x09-\x0D\x20]")
CHARACTER_BOUNDARY = re.compile(rb"[^\x80-\xBF]")

Columns = Sequence[np.ndarray | pa.Array | list]

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def map_chunks(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as an iterator of chunks of whole rows.

    A chunk holds at most ``chunk_bytes`` of ``text`` plus one more row. Its texts are valid UTF-8
    and never null. ``func`` must yield lists of columns in ``schema`` order.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_iter_chunks(batches, chunk_bytes)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.withColumn("text", F.make_valid_utf8(text_or_empty())).mapInArrow(
        process_partition, schema
    )


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.Array], Columns],
    added_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``text`` with the ``added_schema`` columns that ``func`` computes from it."""
    passthrough_schema = rows.drop("text").schema
    passthrough_cols = passthrough_schema.names

    def process_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            yield [*chunk.select(passthrough_cols).columns, *func(chunk["text"])]

    return map_chunks(
        rows,
        process_chunks,
        StructType([*passthrough_schema, *StructType.fromDDL(added_schema)]),
        chunk_bytes,
    )


def text_score(score_func: Callable[[pa.Array], np.ndarray]) -> Column:
    """Return a column expression that applies ``score_func`` to ``text`` as an Arrow UDF."""

    def score(texts: pa.Array) -> pa.Array:
        chunks = _iter_chunks(pa.table({"text": texts}).to_batches(), CHUNK_BYTES)
        return pa.array(
            np.concatenate([[], *(score_func(chunk["text"]) for chunk in chunks)])
        )

    return F.arrow_udf(score, "double")(F.make_valid_utf8(text_or_empty()))


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # A fixed per-row overhead also bounds the row count of a chunk, even if texts are empty.
        starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 64)[
            :-1
        ]
        boundaries = np.flatnonzero(changes(starts // chunk_bytes))
        for start, end in pairwise([*boundaries, len(batch)]):
            yield batch.slice(start, end - start)


def slices(texts: pa.Array, boundary: re.Pattern) -> Iterator[pa.Array]:
    """Slice the concatenated texts and yield, per slice, each text's (possibly empty) part."""
    data, offsets = from_binary(texts)
    for start, end in slice_ranges(data, boundary):
        # Some of Arrow's string functions misread a column whose first offset is not 0.
        part = to_binary(data[start:end], offsets.clip(start, end) - start)
        yield texts if end - start == len(data) else part.cast(pa.string())


def slice_ranges(
    data: np.ndarray, boundary: re.Pattern, size: int | None = None
) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each slice. Empty input yields one empty slice."""
    start = 0
    while match := boundary.search(data, start + (size or SLICE_BYTES)):
        yield start, match.start()
        start = match.start()
    yield start, len(data)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are in ``WHITE_SPACE``."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII alphanumeric or may belong to a non-ASCII letter.

    All non-ASCII characters match, except the Latin-1 symbols (U+0080 to U+00BF) and the
    punctuation and symbols from U+2000 to U+2FFF.
    """
    lowercase = data | 0x20
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    mask = (
        ((lowercase >= ord("a")) & (lowercase <= ord("z"))) | is_digit | (data > 0x7F)
    )
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return mask


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges in a ``TextBuffer``. Text ``i`` has the spans ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.offsets)


class TextBuffer:
    """The concatenated UTF-8 bytes of a batch of texts, each terminated by a newline."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.data, self.offsets = from_binary(terminated)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        self._eight_bytes = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def words(self, mask: np.ndarray | None = None) -> WordSpans:
        """Return the maximal runs of bytes selected by ``mask`` (default: non-whitespace)."""
        return self.slices(
            *find_true_runs(~is_space(self.data) if mask is None else mask)
        )

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> WordSpans:
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def packed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack up to the first eight bytes of each range into a 64-bit integer."""
        return self._eight_bytes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, words: WordSpans) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = words.lengths
        sums = (
            self.packed(words.starts, lengths)
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        block_offsets = 8 * concat_ranges(1, extra_block_counts)
        word_indices = np.repeat(long_words, extra_block_counts)
        blocks = self.packed(
            words.starts[word_indices] + block_offsets,
            lengths[word_indices] - block_offsets,
        )
        block_hashes = mix64(blocks + block_offsets.astype(np.uint64) * GOLDEN_GAMMA)
        sums[long_words] += np.add.reduceat(
            block_hashes, lengths_to_offsets(extra_block_counts)[:-1]
        )
        return mix64(sums)

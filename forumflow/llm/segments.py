"""Split a corpus into numbered segments, each reduced to a few packed rows by a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from forumflow.llm.arrays import lengths_to_offsets, to_binary
from forumflow.llm.texts import Columns, WordSpans, map_chunks


def map_segments(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    segment_bytes: int,
    split_fn: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]] = lambda batch: [
        batch
    ],
) -> DataFrame:
    """Apply ``map_fn`` to each segment, prepending the segment id as ``schema``'s first column.

    A segment holds at most ``segment_bytes`` of ``text`` plus one extra row, and ``split_fn`` may
    split it further. Stage the result before reusing it, because recomputing it may produce
    different segment boundaries.
    """

    def map_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        segments = (segment for chunk in chunks for segment in split_fn(chunk))
        for segment_id, segment in enumerate(
            segments, TaskContext.get().partitionId() << 32
        ):
            for columns in map_fn(segment):
                yield [np.full(len(columns[0]), segment_id), *columns]

    return map_chunks(df, map_partition, schema, segment_bytes)


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    return data | is_upper.view(np.uint8) << 5


def dictionary_encode_words(
    word_bytes: np.ndarray, words: WordSpans
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode concatenated words, returning the vocabulary and each word's index."""
    encoded = to_binary(
        word_bytes, lengths_to_offsets(words.lengths)
    ).dictionary_encode()
    return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy()

"""Count the frequent phrases in a corpus exactly, using Rabin-Karp fingerprints.

1. Dictionary-encode each segment of the corpus as a vocabulary and an array of word codes.
2. Fingerprint every n-gram in a segment with a polynomial prefix hash, and pre-aggregate its
   occurrences into one 12-byte entry: the fingerprint, a pointer to one occurrence, and the count.
3. Shuffle the entries into hash buckets. Each bucket sums the counts and returns the pointers of
   frequent fingerprints to their segments. Phrase lengths are shuffled one at a time, so the disks
   never hold more than one entry per word.
4. Decode only those pointers and re-aggregate by phrase text. This separates phrases whose
   fingerprints collided, so a collision adds a little work but never changes a count.

Nothing is broadcast, and a phrase produces one entry per segment regardless of its frequency. A
larger corpus increases the number of tasks rather than their size, and each task processes one
segment or bucket at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    from_binary,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    to_binary,
    to_lists,
)
from forumflow.llm.segments import fold_case, map_segments, dictionary_encode_words
from forumflow.llm.texts import Columns, TextBuffer, slice_ranges
from forumflow.operators.keyed import union_by_name, total
from forumflow.sources.storage import release, stage, stage_with_metrics

UNKNOWN_LANGUAGE = "und"

# PIECE_ENDS delimit clauses, which phrases cannot span. BLANKS only separate words.
PIECE_ENDS, BLANKS = b".,;:!?\n\v\f\r", b" \t"
_IS_PIECE_END_BYTE = np.isin(np.arange(256), list(PIECE_ENDS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(PIECE_ENDS + BLANKS))
_WORD_DELIMITER = re.compile(b"[%s]" % (PIECE_ENDS + BLANKS))

_FIELD_DTYPE = np.dtype("<u4")

# Decode batch size. Bounds memory, since most of a segment's phrases are frequent in a large corpus.
SPELLED_AT_ONCE = 2**16

# ``words`` stores each word as 2 * its vocabulary index, plus 1 if it starts a clause. Words are
# grouped in ``langs`` order, and ``sizes`` is the word count per language. A segment that continues
# a text repeats the last ``borrowed`` words of the previous one, so no phrase is lost at the split.
_SEGMENTS_SCHEMA = """segment long, langs array<string>, sizes array<long>, vocabulary array<string>,
    words binary, borrowed int"""
_ENTRY_SCHEMA = (
    "bucket long, segment long, fingerprints binary, pointers binary, counts binary"
)
_FREQUENT_ENTRY_SCHEMA = "segment long, pointers binary, counts binary"
_PHRASE_SCHEMA = "lang string, phrase string, count long"


@dataclass(frozen=True)
class PhraseCounts:
    """Frequent ``phrases`` (``lang``, ``phrase``, ``count``) and total ``words`` (``lang``, ``n``)."""

    phrases: DataFrame
    words: DataFrame


def count_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    segment_bytes: int = 2**23,
    bucket_entries: int = 2**22,
    fingerprint_bits: int = 32,
) -> PhraseCounts:
    """Count phrases of 1 to ``max_words`` words that occur at least ``min_count`` times per ``lang``.

    ASCII letters are lowercased. Overlapping occurrences and duplicate rows are all counted. A null
    language is treated as 'und' and a null text as empty.

    Each segment holds about ``segment_bytes`` of text and needs roughly 15 times as much memory.
    Texts longer than a quarter of ``segment_bytes`` are split at word boundaries into overlapping
    segments. Buckets average at most ``bucket_entries`` n-grams, which are distinguished within a
    bucket by ``fingerprint_bits`` additional hash bits.
    """
    spark = docs.sparkSession
    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNKNOWN_LANGUAGE)
    )
    texts = docs.select(lang.alias("lang"), "text", F.lit(0).alias("borrowed"))
    split_texts = partial(
        _split_long_texts, size=math.ceil(segment_bytes / 4), overlap=max_words - 1
    )
    segments, metrics = stage_with_metrics(
        map_segments(
            texts, _encode_segment, _SEGMENTS_SCHEMA, segment_bytes, split_texts
        ),
        "segments",
        large_rows=True,
        words=total(F.length("words").cast("long")) / _FIELD_DTYPE.itemsize,
    )
    num_buckets = max(
        math.ceil(metrics["words"] / bucket_entries),
        spark.sparkContext.defaultParallelism,
    )
    fingerprinter = _Fingerprinter(max_words, num_buckets, fingerprint_bits)

    def find_frequent_pointers(length: int) -> DataFrame:
        return (
            segments.mapInArrow(
                lambda batches: fingerprinter.entries(batches, length), _ENTRY_SCHEMA
            )
            .repartition(num_buckets, "bucket")
            .groupBy("bucket")
            .applyInArrow(
                lambda entries: _filter_frequent_entries(entries, min_count),
                _FREQUENT_ENTRY_SCHEMA,
            )
        )

    pointer_dfs = [
        stage(find_frequent_pointers(length), "pointers")
        for length in range(1, max_words + 1)
    ]
    phrases = stage(
        union_by_name([segments, *pointer_dfs])
        .repartition(num_buckets, "segment")
        .sortWithinPartitions("segment", F.col("words").isNull())
        .mapInArrow(
            lambda batches: _decode_phrase_batches(batches, max_words), _PHRASE_SCHEMA
        )
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count),
        "phrases",
    )
    lang_sizes = segments.select(F.inline(F.arrays_zip("langs", "sizes")), "borrowed")
    word_count = F.sum(F.col("sizes") - F.col("borrowed")).alias("n")
    word_totals = stage(
        lang_sizes.groupBy(F.col("langs").alias("lang")).agg(word_count), "words"
    )
    release(segments, *pointer_dfs)
    return PhraseCounts(phrases, word_totals)


def _split_long_texts(
    rows: pa.RecordBatch, size: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Yield short rows unchanged, then long texts in chunks that overlap by up to ``overlap`` words."""
    is_long = pc.binary_length(rows["text"]).to_numpy() > size
    if not is_long.all():
        yield rows.filter(~is_long) if is_long.any() else rows
    for index in np.flatnonzero(is_long):
        row, overlap_words = rows.slice(index, 1), []
        data = from_binary(row["text"])[0]
        for start, end in slice_ranges(data, _WORD_DELIMITER, size):
            text = b" ".join(overlap_words) + data[start:end].tobytes()
            yield pa.record_batch(
                [row["lang"], [text], [len(overlap_words)]], schema=rows.schema
            )
            last_clause = text[max(map(text.rfind, PIECE_ENDS)) + 1 :]
            overlap_words = (
                last_clause.rsplit(None, overlap)[-overlap:] if overlap else []
            )


def _encode_segment(rows: pa.RecordBatch) -> Iterator[Columns]:
    """Dictionary-encode a segment as a single row, or yield nothing if it has no words."""
    rows = rows.sort_by("lang")
    buffer = TextBuffer(rows["text"])
    is_word_byte = _IS_WORD_BYTE[buffer.data]
    words = buffer.words(is_word_byte)
    if not len(words.starts):
        return
    vocabulary, codes = dictionary_encode_words(
        fold_case(buffer.data[is_word_byte]), words
    )
    is_clause_start = np.zeros(len(codes) + 1, bool)
    is_clause_start[
        np.searchsorted(words.starts, np.flatnonzero(_IS_PIECE_END_BYTE[buffer.data]))
    ] = True
    langs = rows["lang"].dictionary_encode()
    sizes = np.bincount(langs.indices.to_numpy(), words.per_text).astype(np.int64)
    list_columns = [
        to_lists(values, [0, len(values)])
        for values in (langs.dictionary, sizes, vocabulary)
    ]
    yield [
        *list_columns,
        [(2 * codes + is_clause_start[:-1]).astype(_FIELD_DTYPE).tobytes()],
        rows["borrowed"][:1],
    ]


@dataclass(frozen=True)
class _Segment:
    """A deserialized segment, with a language index and a vocabulary index for each word."""

    langs: pa.Array
    lang_codes: np.ndarray
    vocabulary: pa.Array
    codes: np.ndarray
    begins_piece: np.ndarray
    borrowed: int

    @classmethod
    def read(cls, rows: pa.RecordBatch, index: int) -> _Segment:
        words = np.frombuffer(rows["words"][index].as_buffer(), _FIELD_DTYPE)
        langs, sizes, vocabulary = (
            rows[name][index].values for name in ("langs", "sizes", "vocabulary")
        )
        lang_codes = lengths_to_segment_ids(sizes.to_numpy()).astype(
            np.min_scalar_type(len(langs))
        )
        overlap = rows["borrowed"][index].as_py()
        return cls(
            langs, lang_codes, vocabulary, words >> 1, (words & 1).astype(bool), overlap
        )

    def phrase_starts(self, length: int) -> np.ndarray:
        """Return the start indices of n-grams that fit in one clause and end after the overlap."""
        min_start = max(self.borrowed - length + 1, 0)
        clause_ids = np.cumsum(self.begins_piece[min_start:], dtype=_FIELD_DTYPE)
        end_clause_ids = clause_ids[length - 1 :]
        return (
            np.flatnonzero(clause_ids[: len(end_clause_ids)] == end_clause_ids)
            + min_start
        )

    def word_values(self) -> np.ndarray:
        """Return a hash of each word that depends only on its bytes and language."""
        lang_hashes = (_hash_strings(self.langs) * GOLDEN_GAMMA)[self.lang_codes]
        return mix64(_hash_strings(self.vocabulary)[self.codes] + lang_hashes)


def _hash_strings(strings: pa.Array) -> np.ndarray:
    buffer = TextBuffer(strings)
    return buffer.hashes(buffer.slices(buffer.offsets[:-1], buffer.offsets[1:]))


class PolynomialHasher:
    """Rolling hash modulo 2**64 that hashes any window with one subtraction and one multiplication."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), GOLDEN_GAMMA)), out=self._sums[1:]
        )
        self._shifts = np.cumprod(
            np.full(len(values), pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64)
        )

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mix64(
            (self._sums[starts + length] - self._sums[starts]) * self._shifts[starts]
        )


@dataclass(frozen=True)
class _Fingerprinter:
    """Splits n-gram hashes into a bucket (from the high 32 bits) and a fingerprint (low ``bits``)."""

    max_words: int
    buckets: int
    bits: int

    def entries(
        self, batches: Iterator[pa.RecordBatch], length: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row of packed entries per segment and bucket, for phrases of ``length`` words."""
        for batch in batches:
            for index, segment_id in enumerate(batch["segment"].to_pylist()):
                segment = _Segment.read(batch, index)
                hasher = PolynomialHasher(segment.word_values())
                starts, counts = _group_equal_ngrams(
                    segment, hasher, segment.phrase_starts(length), length
                )
                pointers = starts * self.max_words + length - 1
                yield self._pack(
                    segment_id, hasher.of(starts, length), pointers, counts
                )

    def _pack(
        self, segment: int, hashes: np.ndarray, pointers: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        bucket_ids = (hashes >> 32) * np.uint64(self.buckets) >> 32
        bucket_starts = np.flatnonzero(changes(bucket_ids))
        offsets = np.append(bucket_starts, len(hashes))
        return pa.record_batch(
            {
                "bucket": bucket_ids[bucket_starts].astype(np.int64),
                "segment": np.full(len(bucket_starts), segment),
                "fingerprints": _pack_binary(
                    hashes & np.uint64(2**self.bits - 1), offsets
                ),
                "pointers": _pack_binary(pointers, offsets),
                "counts": _pack_binary(counts, offsets),
            }
        )


def _group_equal_ngrams(
    segment: _Segment, hasher: PolynomialHasher, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort n-grams by hash and return one start index and a count for each run of equal n-grams.

    Hashes are only used for sorting; adjacent n-grams are compared word by word for equality.
    """
    position_mask = np.uint64(2 ** len(segment.codes).bit_length() - 1)
    keys = np.sort(hasher.of(starts, length) & ~position_mask | starts.view(np.uint64))
    starts = (keys & position_mask).view(np.int64)
    is_group_start = changes(segment.lang_codes[starts])
    for offset in range(length):
        is_group_start |= changes(segment.codes[offset:][starts])
    group_starts = np.flatnonzero(is_group_start)
    return starts[group_starts], np.diff(group_starts, append=len(starts))


def _filter_frequent_entries(entries: pa.Table, min_count: int) -> pa.Table:
    """Return pointers and counts, by segment, for a bucket's fingerprints that reach ``min_count``."""
    fingerprints, pointers, counts = (
        _unpack_binary(entries[name]) for name in ("fingerprints", "pointers", "counts")
    )
    keys = fingerprints.astype(np.int64) << 32
    keys |= np.arange(len(keys))
    keys.sort()
    order = keys.astype(_FIELD_DTYPE)
    group_starts = np.flatnonzero(changes(keys >> 32))
    is_frequent = (
        np.add.reduceat(counts[order], group_starts, dtype=np.int64) >= min_count
    )
    group_sizes = np.diff(group_starts, append=len(keys))
    frequent_indices = np.sort(
        order[concat_ranges(group_starts[is_frequent], group_sizes[is_frequent])]
    )

    row_sizes = pc.binary_length(entries["counts"]).to_numpy() // _FIELD_DTYPE.itemsize
    offsets = np.searchsorted(frequent_indices, lengths_to_offsets(row_sizes))
    columns = {
        "segment": entries["segment"],
        "pointers": _pack_binary(pointers[frequent_indices], offsets),
        "counts": _pack_binary(counts[frequent_indices], offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _decode_phrase_batches(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[pa.RecordBatch]:
    """Decode pointers into phrases and counts. Each segment row must be followed by its pointer rows."""
    for batch in batches:
        is_segment = batch["words"].is_valid().to_numpy(zero_copy_only=False)
        for run_start, run_end in pairwise(
            [*np.flatnonzero(changes(is_segment)), len(batch)]
        ):
            if is_segment[run_start]:
                # In a run of consecutive segment rows, only the last can have pointer rows.
                segment = _Segment.read(batch, run_end - 1)
                continue
            pointers, counts = (
                _unpack_binary(batch[name][run_start:run_end])
                for name in ("pointers", "counts")
            )
            for start in range(0, len(pointers), SPELLED_AT_ONCE):
                chunk = slice(start, start + SPELLED_AT_ONCE)
                yield _decode_segment_phrases(
                    segment, pointers[chunk], counts[chunk], max_words
                )


def _decode_segment_phrases(
    segment: _Segment, pointers: np.ndarray, counts: np.ndarray, max_words: int
) -> pa.RecordBatch:
    """Decode pointers into one segment and return the phrases with their counts in that segment."""
    starts, extra_words = np.divmod(pointers.astype(np.int64), max_words)
    words = segment.vocabulary.take(
        segment.codes[concat_ranges(starts, extra_words + 1)]
    )
    return pa.record_batch(
        {
            "lang": segment.langs.take(segment.lang_codes[starts]),
            "phrase": pc.binary_join(
                to_lists(words, lengths_to_offsets(extra_words + 1)), " "
            ),
            "count": counts.astype(np.int64),
        }
    )


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary(values.astype(_FIELD_DTYPE), offsets * _FIELD_DTYPE.itemsize).cast(
        pa.binary()
    )


def _unpack_binary(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_binary(column)[0].view(_FIELD_DTYPE)

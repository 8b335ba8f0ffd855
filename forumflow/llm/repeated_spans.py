"""Deduplicate long substrings by merging per-shard Burrows-Wheeler transforms (BWTs).

A *window* is a substring of ``min_length`` bytes, and its *anchor* (minimizer) is the minimum hash
of its short substrings. Equal windows have equal anchors, so the corpus can be split into *pieces*,
runs of windows that share an anchor, and bucketed by anchor without losing a match. Each shard of a
bucket sorts its suffixes once; merging the shards' BWTs then makes equal windows adjacent.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumflow.llm.anchors import find_anchor_runs
from forumflow.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    to_binary,
    to_lists,
    find_true_runs,
)
from forumflow.llm.burrows_wheeler import (
    BurrowsWheelerTransform,
    find_later_occurrences,
)
from forumflow.llm.tables import select_texts_with_id, deduplicate_texts_by_id
from forumflow.llm.texts import Columns, map_chunks, map_texts
from forumflow.operators.keyed import join_summary, union_by_name, total
from forumflow.session import get_shuffle_partitions
from forumflow.sources.storage import release, stage, stage_with_metrics

_PIECES_PER_BATCH = 2**13

_SHARD_SCHEMA = """
    bucket long, preceding binary, heads array<int>, lengths array<int>, doc_ids array<long>,
    starts array<int>"""


def remove_repeated_spans(
    docs: DataFrame, min_length: int = 100, **tuning: int
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each document.

    Returns ``doc_id``, ``n_bytes`` (the original UTF-8 length), ``spans`` (the removed spans, in
    order) and ``kept`` (the remaining bytes). Span boundaries may split a multi-byte character.
    """
    spans = find_repeated_spans(docs, min_length, **tuning)
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    joined = deduplicate_texts_by_id(select_texts_with_id(docs)).join(
        spans_by_doc, "doc_id", "left"
    )
    text_bytes = F.col("text").cast("binary")
    has_spans = F.col("spans").isNotNull()
    cleaned = F.arrow_udf(_remove_spans, "binary")(
        F.when(has_spans, text_bytes), "spans"
    )
    return joined.select(
        "doc_id",
        F.length(text_bytes).cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(cleaned, text_bytes).alias("kept"),
    )


def find_repeated_spans(
    docs: DataFrame,
    min_length: int = 100,
    shards: int = 4,
    bucket_bytes: int = 2**17,
    crowd: int = 512,
) -> DataFrame:
    """Find the spans of ``docs`` (``doc_id``, ``text``) covered by windows that occurred earlier.

    An earlier occurrence has a smaller ``doc_id``, or a smaller offset in the same document; the
    two may overlap. Returns the maximal spans as ``doc_id``, ``start`` and exclusive ``end``, in
    UTF-8 byte offsets.

    The tuning parameters do not affect the result, which is exact. Each bucket holds about
    ``bucket_bytes``, split into ``shards`` shards. An anchor with more than ``crowd`` pieces is
    skewed and would overfill its bucket, so its pieces are deduplicated and re-split by
    progressively longer anchors before the merge.

    Null and short texts have no spans. Rows with a null id are ignored, and rows that share an id
    are deduplicated to the text with the smallest hash. Empty input gives empty output. A long text
    is hashed one slice at a time and needs a few times its size in memory.
    """
    anchored = stage(
        deduplicate_texts_by_id(_with_anchors(select_texts_with_id(docs), min_length)),
        "anchors",
    )
    # Exact duplicates of an earlier text are removed whole, as they contain no first occurrence.
    first_ids = anchored.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    duplicates = anchored.filter(F.col("n_bytes") >= min_length).join(
        first_ids, "doc_id", "left_anti"
    )
    full_spans = duplicates.select(
        "doc_id", F.lit(0).alias("start"), F.col("n_bytes").alias("end")
    )
    duplicate_spans = stage(full_spans, "copies")
    originals = stage(
        anchored.join(duplicate_spans, "doc_id", "left_anti").drop("digest"),
        "originals",
    )
    release(anchored)

    runs = originals.select(
        "doc_id", F.inline(F.arrays_zip("anchor", "start", "windows"))
    )
    run_bytes = F.col("windows") + (min_length - 1)
    is_skewed = F.col("count") > crowd
    shared_runs, metrics = stage_with_metrics(
        _recurring(runs), "runs", bytes=total(run_bytes), crowded=F.count_if(is_skewed)
    )
    release(originals)

    texts = deduplicate_texts_by_id(select_texts_with_id(docs))
    pieces = _extract_pieces(shared_runs.filter(~is_skewed), texts, min_length)
    span_dfs = [duplicate_spans]
    levels = []
    if metrics["crowded"]:
        skewed_runs = shared_runs.filter(is_skewed)
        levels = list(
            _split_skewed_pieces(
                _extract_pieces(skewed_runs, texts, min_length), min_length, crowd
            )
        )
        remaining_pieces = union_by_name(levels).filter(~F.col("is_crowded"))
        pieces = pieces.unionByName(
            remaining_pieces.filter("recurs").select(pieces.columns)
        )
        span_dfs.append(
            _find_deduplicated_spans(skewed_runs, remaining_pieces, min_length)
        )

    transforms = _build_shard_transforms(
        pieces, metrics["bytes"] // bucket_bytes + 1, shards
    )
    span_dfs.append(_find_repeats_by_merging(transforms, min_length))
    spans = stage(_merge_overlapping_spans(union_by_name(span_dfs)), "spans")
    release(shared_runs, duplicate_spans, *levels)
    return spans


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def strip_spans(data: bytes, doc_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(span[key] for span in doc_spans for key in ("start", "end")),
            len(data),
        ]
        return b"".join(data[start:end] for start, end in batched(bounds, 2))

    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [data and strip_spans(data, doc_spans) for data, doc_spans in rows], pa.binary()
    )


def _extract_pieces(runs: DataFrame, texts: DataFrame, min_length: int) -> DataFrame:
    """Extract each run's bytes, grouping runs before the join to avoid copying the text per run."""

    def extract(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            data, offsets = from_binary(chunk["text"])
            rows = lengths_to_segment_ids(chunk["runs"].value_lengths().to_numpy())
            anchors, starts, windows = map(
                np.asarray, chunk["runs"].flatten().flatten()
            )
            for batch in np.array_split(
                np.arange(len(rows)), len(rows) // _PIECES_PER_BATCH + 1
            ):
                positions = offsets[rows[batch]] + starts[batch]
                pieces = _gather_slices(
                    data, positions, windows[batch] + min_length - 1
                )
                yield [
                    chunk["doc_id"].take(rows[batch]),
                    anchors[batch],
                    starts[batch],
                    pieces,
                ]

    run_list = F.collect_list(F.struct("anchor", "start", "windows")).alias("runs")
    joined = runs.groupBy("doc_id").agg(run_list).join(texts, "doc_id")
    return map_chunks(
        joined, extract, "doc_id long, anchor long, start int, piece binary"
    )


def _with_anchors(texts: DataFrame, min_length: int) -> DataFrame:
    """Add each text's anchor runs as arrays of ``anchor``, ``start`` and ``windows`` (a count)."""

    def find_runs(chunk: pa.Array) -> Columns:
        data, offsets = from_binary(chunk)
        rows, anchors, starts, windows = find_anchor_runs(
            data, offsets, min_length, min_length // 3
        )
        run_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        return [to_lists(column, run_offsets) for column in (anchors, starts, windows)]

    with_metadata = texts.withColumns(
        {"n_bytes": F.octet_length("text"), "digest": F.unhex(F.sha2("text", 256))}
    )
    runs_schema = "anchor array<long>, start array<int>, windows array<int>"
    return map_texts(with_metadata, find_runs, runs_schema, chunk_bytes=2**16)


def _split_skewed_pieces(
    pieces: DataFrame, min_length: int, crowd: int
) -> Iterator[DataFrame]:
    """Deduplicate and re-split skewed pieces, yielding one staged table per anchor length.

    Pieces flagged ``is_crowded`` are still skewed and feed the next level. Of the rest, only those
    flagged ``recurs`` can contain a repeat. The last level anchors on the whole window, where
    pieces with the same anchor differ only if they repeat a single byte, so few survive
    deduplication.
    """
    pieces = _deduplicate_pieces(pieces)
    for slack in (min_length // 4, min_length // 16, 0):
        split_pieces = _with_longer_anchors(pieces, min_length, min_length - slack)
        distinct = stage(_deduplicate_pieces(split_pieces), "pieces")
        anchor_flags = distinct.groupBy("anchor").agg(
            (F.sum("copies") > 1).alias("recurs"),
            ((F.count("*") > crowd) & F.lit(slack > 0)).alias("is_crowded"),
        )
        flagged = join_summary(
            distinct, anchor_flags.filter("recurs"), ["anchor"], "left"
        ).fillna(False)
        level, metrics = stage_with_metrics(
            flagged, "level", crowded=F.count_if("is_crowded")
        )
        release(distinct)
        yield level
        if not metrics["crowded"]:
            return
        pieces = level.filter("is_crowded")


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Count each piece's ``copies`` and keep the earliest; no other can hold a first occurrence."""
    deduplicated = pieces.groupBy("anchor", "piece").agg(
        F.min(F.struct("doc_id", "start")).alias("earliest"),
        F.count("*").alias("copies"),
    )
    return deduplicated.select("anchor", "piece", "earliest.*", "copies")


def _with_longer_anchors(
    pieces: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Re-split pieces by longer anchors, which are less likely to fit inside a common line."""
    pieces = pieces.select("doc_id", "anchor", "start", "piece")

    def split_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = from_binary(batch["piece"])
            rows, anchors, starts, windows = find_anchor_runs(
                data, offsets, min_length, anchor_length
            )
            subpieces = _gather_slices(
                data, offsets[rows] + starts, windows + min_length - 1
            )
            doc_offsets = batch["start"].to_numpy()[rows] + starts
            columns = [batch["doc_id"].take(rows), anchors, doc_offsets, subpieces]
            yield pa.record_batch(columns, schema=batch.schema)

    return pieces.mapInArrow(split_pieces, pieces.schema)


def _gather_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return to_binary(
        data.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
    )


def _recurring(runs: DataFrame) -> DataFrame:
    """Keep runs that share an anchor and add its ``count``; no other run can contain a repeat."""
    return join_summary(
        runs, runs.groupBy("anchor").count().filter(F.col("count") > 1), ["anchor"]
    )


def _build_shard_transforms(
    pieces: DataFrame, num_buckets: int, shards: int
) -> DataFrame:
    """Return one row per bucket and shard with the BWT of its pieces and their source positions."""

    def build_bwt(shard: pa.Table) -> pa.Table:
        bwt = BurrowsWheelerTransform.of(*from_binary(shard["piece"]))
        return pa.table(
            {
                "bucket": shard["bucket"][:1],
                "preceding": [bwt.preceding.tobytes()],
                "heads": [bwt.heads.astype(np.int32)],
                "lengths": [bwt.lengths.astype(np.int32)],
                "doc_ids": [shard["doc_id"].to_numpy()],
                "starts": [shard["start"].to_numpy()],
            }
        )

    bucketed = pieces.select(
        F.pmod(F.xxhash64("anchor"), F.lit(num_buckets)).alias("bucket"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"),
        "doc_id",
        "start",
        "piece",
    )
    partitioned = bucketed.repartition(
        get_shuffle_partitions(pieces.sparkSession), "bucket", "shard"
    )
    return partitioned.groupBy("bucket", "shard").applyInArrow(build_bwt, _SHARD_SCHEMA)


def _find_repeats_by_merging(transforms: DataFrame, min_length: int) -> DataFrame:
    def merge_bucket(bucket: pa.Table) -> pa.Table:
        heads, lengths, doc_ids, starts = (
            [values.values.to_numpy() for values in bucket[name]]
            for name in ("heads", "lengths", "doc_ids", "starts")
        )
        preceding = [
            np.frombuffer(value.as_buffer(), np.uint8) for value in bucket["preceding"]
        ]
        shards = list(map(BurrowsWheelerTransform, preceding, heads, lengths))
        doc_ids = np.concatenate(doc_ids)
        starts = np.concatenate(starts)
        sizes = np.concatenate(lengths) + 1

        _, doc_ranks = np.unique(doc_ids, return_inverse=True)
        order_keys = concat_ranges((doc_ranks << 32) + starts, sizes)
        run_starts, run_ends = find_true_runs(
            find_later_occurrences(shards, min_length, order_keys)
        )
        span_starts = order_keys[run_starts] & (2**32 - 1)
        return pa.table(
            {
                "doc_id": doc_ids[
                    np.searchsorted(np.cumsum(sizes), run_starts, "right")
                ],
                "start": span_starts.astype(np.int32),
                "end": (span_starts + run_ends - run_starts + min_length - 1).astype(
                    np.int32
                ),
            }
        )

    partitioned = transforms.repartition(
        get_shuffle_partitions(transforms.sparkSession), "bucket"
    )
    return partitioned.groupBy("bucket").applyInArrow(
        merge_bucket, "doc_id long, start int, end int"
    )


def _find_deduplicated_spans(
    runs: DataFrame, remaining_pieces: DataFrame, min_length: int
) -> DataFrame:
    """Return spans for the windows of ``runs`` that deduplication left in no remaining piece.

    Uses a sweep line: a run emits +1 at its start and -1 at its end, and a piece does the reverse.
    Events at the same offset cancel, so a duplicated passage of any length reduces to two events.
    """

    def to_events(df: DataFrame, num_windows: Column, delta: int) -> DataFrame:
        starts = df.select("doc_id", "start", F.lit(delta).alias("step"))
        return starts.union(
            df.select("doc_id", F.col("start") + num_windows, F.lit(-delta))
        )

    piece_events = to_events(remaining_pieces, F.length("piece") - (min_length - 1), -1)
    next_start = F.lead("start").over(Window.partitionBy("doc_id").orderBy("start"))
    return (
        to_events(runs, F.col("windows"), 1)
        .union(piece_events)
        .groupBy("doc_id", "start")
        .agg(F.sum("step").alias("step"))
        .filter(F.col("step") != 0)
        .withColumn("end", next_start + (min_length - 1))
        .filter(F.col("step") > 0)
        .drop("step")
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    return (
        spans.withColumn("opening", group_start)
        .withColumn("start", F.max("opening").over(doc_window))
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
    )

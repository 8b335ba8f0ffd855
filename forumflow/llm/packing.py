"""Split tokenized documents into pieces, and pack the pieces into as few sequences as possible."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forumflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    to_binary,
)
from forumflow.llm.packing_plan import Pattern, plan_packing
from forumflow.llm.texts import Columns, map_chunks
from forumflow.llm.tokens import TOKEN_DTYPE, CachingEncoder
from forumflow.operators.ordered import Ordering, with_row_number
from forumflow.sources.storage import stage

# For larger capacities, lengths are rounded up into this many width buckets. This bounds the
# broadcast plan to fewer than 88,000 full patterns of three widths, plus a few others per width.
MAX_WIDTHS = 1024

_SLOT_COLUMNS = ("width", "first_rank", "ranks", "first_sequence", "per_sequence")


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int,
    end_id: int,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), append ``end_id``, and split into pieces.

    Only documents longer than ``capacity`` are split, and every piece but the first is full.
    Returns ``doc_id``, a 0-based ``piece``, its ``start`` in the document, ``length``, and ``ids``
    as little-endian uint32 values. A null or empty text yields one piece containing only
    ``end_id``. Duplicate rows and rows with a null id are treated as separate documents. Each piece
    also keeps the ``passthrough_cols`` of its source row.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse a broadcast value across tasks, which also preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = CachingEncoder(
                broadcast_state.value["definition"]
            )
        for batch in batches:
            ids, offsets = broadcast_state.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            rows = lengths_to_segment_ids(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            ends = (
                doc_lengths[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            payloads = to_binary(
                ids, lengths_to_offsets(ends - starts) * TOKEN_DTYPE.itemsize
            )
            doc_ids, *passthrough = batch.drop_columns("text").take(rows).columns
            yield [
                doc_ids,
                piece_indices,
                starts,
                ends - starts,
                payloads,
                *passthrough,
            ]

    base_schema = StructType.fromDDL(
        "doc_id long, piece int, start long, length long, ids binary"
    )
    schema = StructType([*base_schema, *docs.select(*passthrough_cols).schema])
    return map_chunks(
        docs.select("doc_id", "text", *passthrough_cols),
        tokenize_batches,
        schema,
        chunk_bytes=2**22,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece to a sequence; every ``length`` must be between 1 and ``capacity``.

    Sets ``sequence_id`` and ``offset``, which runs from 0 without gaps; all other columns pass
    through. Only the length histogram is collected to the driver for planning. Each piece is then
    assigned a slot by its rank within its length bucket. A full-length piece forms its own sequence
    and is never shuffled. Empty input yields an empty result.
    """
    row_struct = F.struct(*pieces.drop("sequence_id", "offset").columns).alias("row")
    numbered = stage(
        pieces.select(
            row_struct, "length", F.monotonically_increasing_id().alias("number")
        ),
        "pieces",
    )
    is_short = ~F.col("length").eqNullSafe(capacity)
    num_widths = min(capacity, MAX_WIDTHS)
    short_pieces = numbered.filter(is_short).withColumn(
        "width", F.ceil(F.col("length") * num_widths / capacity)
    )

    histogram = np.zeros(num_widths + 1, np.int64)
    for width, count in short_pieces.groupBy("width").count().take(num_widths + 1):
        if width is None or not 0 < width <= num_widths:
            raise ValueError(f"Every length must lie between 1 and {capacity}.")
        histogram[width] = count
    plan = plan_packing(histogram)

    # The upper bits of "number" hold the source partition id, which keeps each ranking block small.
    ordering = Ordering(["width"], ["number"], F.shiftright("number", 33))
    relative_rank = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.floor(
        relative_rank / F.col("per_sequence")
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("number")
    )
    packed_short = (
        with_row_number(short_pieces, ordering, "rank")
        .join(F.broadcast(_build_slots(pieces.sparkSession, plan)), "width")
        .filter(relative_rank.between(0, F.col("ranks") - 1))
        .withColumn("sequence_id", sequence_id)
        .select("row", "sequence_id", (end_offset - F.col("length")).alias("offset"))
    )
    packed_full = numbered.filter(~is_short).select(
        "row", F.col("number") + plan.total(), F.lit(0)
    )
    return packed_short.union(packed_full).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def _build_slots(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Build a lookup table of the piece ranks assigned to each width of each pattern."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for pattern, num_sequences in plan.items():
        for width, per_sequence in Counter(pattern).items():
            slots.append(
                (
                    width,
                    assigned_counts[width] + 1,
                    per_sequence * num_sequences,
                    first_sequence,
                    per_sequence,
                )
            )
            assigned_counts[width] += per_sequence * num_sequences
        first_sequence += num_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))

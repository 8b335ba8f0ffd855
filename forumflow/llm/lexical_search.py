"""Ranked search with integer BM25 scores over an inverted index sharded by document.

Each shard holds the postings for a bounded portion of the corpus, so even a term that occurs in
every document causes no skew. A search shuffles only the postings of its query terms. Each task uses
presence masks to find the top-k documents in its shards, and only those enter the final ranking.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.llm.arrays import (
    changes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    merge_value_counts,
    value_counts,
    to_binary,
)
from forumflow.llm.presence_masks import (
    POSTING_DTYPE,
    ItemBlock,
    TopKDocuments,
    BM25Scorer,
    IndexShard,
)
from forumflow.llm.segments import fold_case, map_segments, dictionary_encode_words
from forumflow.llm.sharing import broadcast_by_value
from forumflow.llm.tables import text_or_empty
from forumflow.llm.texts import Columns, TextBuffer, slices
from forumflow.operators.keyed import (
    semi_join_keys,
    first_per_key,
    join_summary,
    union_by_name,
    top_per_key,
    total,
)
from forumflow.operators.ordered import order_by_number, with_running_sum
from forumflow.session import get_shuffle_partitions
from forumflow.sources.storage import Table, release, stage, stage_with_metrics

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_TERM_DELIMITER = re.compile(rb"[^0-9A-Za-z\x80-\xFF]")
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Sentinel term for the row that lists a shard's documents: ids in ``docs``, lengths in ``counts``.
ALL_DOCS_TERM = ""

_POSTINGS_SCHEMA = """shard long, term string, df long, occurrences long, max_count long, min_spacing long,
    docs binary, counts binary"""
_HITS_SCHEMA = "item_id long, doc_id long, score long"


@dataclass(frozen=True)
class LexicalIndex:
    """Inverted index with one ``postings`` row per shard and term, plus document and token counts."""

    postings: DataFrame
    documents: int
    length: int

    def search(
        self,
        items: DataFrame,
        count: int = 10,
        saturation: int = 8,
        length_share: int = 75,
        block_terms: int = 2**16,
    ) -> DataFrame:
        """Return the top ``count`` documents for each query in ``items`` (``item_id``, ``text``).

        ``saturation`` is BM25's k1 in tenths and ``length_share`` is b in hundredths. Repeated query
        terms count once per occurrence. The result is exact and has ``item_id``, a 1-based ``rank``,
        ``doc_id`` and ``score``. Ties are broken by ascending id, and zero scores are omitted.

        Items that are null, empty or share no term with the corpus produce no rows. Items with a
        null id are dropped, and duplicate ids keep the text with the smallest hash. Items are
        broadcast one block at a time, each holding up to ``block_terms`` terms plus one more item.
        """
        scorer = BM25Scorer(self.documents, self.length, saturation, length_share)
        queries, metrics = stage_with_metrics(
            _assign_blocks(self._weighted_terms(items), block_terms),
            "items",
            blocks=F.collect_set("block"),
        )
        block_results = [
            stage(
                self._rank(queries.filter(F.col("block") == block), scorer, count),
                "ranked",
            )
            for block in sorted(metrics["blocks"]) or [0]
        ]
        release(queries)
        return union_by_name(block_results)

    def _weighted_terms(self, items: DataFrame) -> DataFrame:
        """Return each item's scoring terms, with ``weight`` set to IDF times query term frequency."""
        texts = items.filter(F.col("item_id").isNotNull()).select(
            F.col("item_id").cast("long"),
            F.make_valid_utf8(text_or_empty()).alias("text"),
        )
        lowercased = F.translate("text", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
        terms = F.explode(
            F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)
        ).alias("term")
        query_terms, metrics = stage_with_metrics(
            first_per_key(texts, ["item_id"], F.xxhash64("text"))
            .select("item_id", terms)
            .groupBy("item_id", "term")
            .agg(F.count("*").alias("repeats")),
            "item_terms",
            terms=F.count("*"),
        )
        doc_freqs = semi_join_keys(
            self.postings.select("term", "df"),
            query_terms.select("term"),
            metrics["terms"],
        )
        idf_ratio = F.lit(float(2 * self.documents + 2)) / (2 * F.sum("df") + 1)
        weights = doc_freqs.groupBy("term").agg(
            F.floor(1000 * F.ln(idf_ratio)).alias("weight")
        )
        return join_summary(
            query_terms, weights.filter(F.col("weight") > 0), ["term"]
        ).select(
            "item_id", "term", (F.col("weight") * F.col("repeats")).alias("weight")
        )

    def _rank(self, items: DataFrame, scorer: BM25Scorer, count: int) -> DataFrame:
        spark = items.sparkSession
        block = ItemBlock.of(items.toArrow())
        block_bc = broadcast_by_value(spark, block)

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = TopKDocuments(block_bc.value, count)
            for shard_rows in _group_by_shard(batches):
                top_k.consider(IndexShard(shard_rows[:1], shard_rows[1:], scorer))
            yield top_k.to_arrow()

        terms = spark.createDataFrame(
            pa.table({"term": [ALL_DOCS_TERM, *block.vocabulary.to_pylist()]})
        )
        hits = (
            semi_join_keys(self.postings, terms, len(block.vocabulary))
            .repartition(get_shuffle_partitions(spark), "shard")
            .sortWithinPartitions("shard", "term")
            .mapInArrow(search_shards, _HITS_SCHEMA)
        )
        top_hits = top_per_key(hits, ["item_id"], [F.desc("score"), "doc_id"], count)
        return top_hits.select(
            "item_id", F.col("place").alias("rank"), "doc_id", "score"
        )


def build_lexical_index(docs: DataFrame, shard_bytes: int = 2**23) -> LexicalIndex:
    """Build an inverted index of ``docs`` (``doc_id``, ``text``) without a shuffle.

    Only A to Z are lowercased. Rows with a null id, a null text or no terms are skipped. Every other
    row is indexed as a separate document, including duplicates. A shard holds up to ``shard_bytes``
    of text plus one more row. Terms are counted one slice at a time, so a very long text needs
    memory only for its own bytes and its distinct terms.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text"
    )
    shards = map_segments(texts, _index_shard, _POSTINGS_SCHEMA, shard_bytes)
    postings, corpus_stats = stage_with_metrics(
        shards, "postings", **_corpus_stats_aggregates()
    )
    return LexicalIndex(postings, **corpus_stats)


def add_to_lexical_index(
    path: str, docs: DataFrame, shard_bytes: int = 2**23
) -> LexicalIndex:
    """Append ``docs`` to the index stored at ``path``, creating the index if it does not exist.

    New documents go into new shards, so existing data is never rewritten. Term weights and average
    lengths are computed at query time, so scores match those of a full rebuild. Rows are handled as
    in ``build_lexical_index``: a document added twice is indexed twice. Concurrent writers are not
    supported.
    """
    table = Table(docs.sparkSession, path)
    max_shard = (
        table.read(_POSTINGS_SCHEMA).agg(F.max("shard")).first()[0]
        if table.current()
        else None
    )
    new_postings = build_lexical_index(docs, shard_bytes).postings
    table.append(
        new_postings.withColumn("shard", F.col("shard") + (max_shard or 0) + 1)
    )
    release(new_postings)
    return read_lexical_index(docs.sparkSession, path)


def read_lexical_index(spark: SparkSession, path: str) -> LexicalIndex:
    """Load the current version of the index that ``add_to_lexical_index`` wrote to ``path``."""
    postings = Table(spark, path).read(_POSTINGS_SCHEMA)
    aggregates = _corpus_stats_aggregates()
    corpus_stats = (
        postings.filter(F.col("term") == ALL_DOCS_TERM)
        .agg(*aggregates.values())
        .first()
    )
    return LexicalIndex(postings, **dict(zip(aggregates, corpus_stats)))


def _corpus_stats_aggregates() -> dict[str, Column]:
    is_all_docs_row = F.col("term") == ALL_DOCS_TERM
    return {
        "documents": total(F.when(is_all_docs_row, F.col("df"))),
        "length": total(F.when(is_all_docs_row, F.col("occurrences"))),
    }


def _index_shard(rows: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the ``ALL_DOCS_TERM`` row, then each term's shard-local document indices and counts."""
    terms, keys, counts = _count_terms(rows["text"])
    row_indices = keys.astype(POSTING_DTYPE)
    lengths = np.bincount(row_indices, counts, len(rows)).astype(np.int64)
    doc_indices = (np.cumsum(lengths > 0) - 1).astype(POSTING_DTYPE)[row_indices]
    doc_ids, lengths = rows["doc_id"].to_numpy()[lengths > 0], lengths[lengths > 0]
    if not len(doc_ids):
        return
    doc_buffers = [
        doc_ids.astype("<i8").tobytes(),
        lengths.astype(POSTING_DTYPE).tobytes(),
    ]
    yield [
        [value]
        for value in (
            ALL_DOCS_TERM,
            len(doc_ids),
            int(lengths.sum()),
            0,
            0,
            *doc_buffers,
        )
    ]

    term_starts = np.flatnonzero(changes(keys >> 32))
    doc_freqs = np.diff(term_starts, append=len(keys))
    byte_offsets = lengths_to_offsets(doc_freqs) * POSTING_DTYPE.itemsize
    yield [
        terms,
        doc_freqs,
        np.add.reduceat(counts, term_starts),
        np.maximum.reduceat(counts, term_starts),
        np.minimum.reduceat(lengths[doc_indices] // counts, term_starts),
        to_binary(doc_indices, byte_offsets),
        to_binary(counts.astype(POSTING_DTYPE), byte_offsets),
    ]


def _count_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the distinct ``term_index << 32 | text_index`` keys and their counts."""
    vocabularies, slice_counts = [], []
    for text_slice in slices(texts, _TERM_DELIMITER):
        buffer = TextBuffer(text_slice)
        term_mask = _IS_TERM_BYTE[buffer.data]
        words = buffer.words(term_mask)
        terms, codes = dictionary_encode_words(fold_case(buffer.data[term_mask]), words)
        vocabularies.append(terms)
        slice_counts.append(
            value_counts(
                codes.astype(np.int64) << 32 | lengths_to_segment_ids(words.per_text)
            )
        )

    merged_vocabulary = pa.concat_arrays(vocabularies).dictionary_encode()
    codes = merged_vocabulary.indices.to_numpy().astype(np.int64)
    remapped_counts = [
        (codes[offset + (keys >> 32)] << 32 | keys.astype(POSTING_DTYPE), counts)
        for offset, (keys, counts) in zip(
            lengths_to_offsets(list(map(len, vocabularies))), slice_counts
        )
    ]
    return merged_vocabulary.dictionary, *merge_value_counts(remapped_counts)


def _assign_blocks(weighted_terms: DataFrame, block_terms: int) -> DataFrame:
    """Return one row per item with its ``terms`` and its assigned ``block`` number."""
    items = weighted_terms.groupBy("item_id").agg(
        F.collect_list(F.struct("term", "weight")).alias("terms")
    )
    num_terms = F.size("terms").cast("long")
    with_offsets = with_running_sum(
        items, order_by_number([], "item_id"), "end", num_terms
    )
    block = F.floor((F.col("end") - num_terms) / block_terms)
    return with_offsets.select("item_id", "terms", block.alias("block"))


def _group_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per shard. The input batches must be sorted by shard."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_starts = np.flatnonzero(changes(batch["shard"].to_numpy()))
            yield from (
                batch[start:end] for start, end in pairwise([*shard_starts, len(batch)])
            )

    for _, shard_batches in groupby(
        split_batches(), key=lambda batch: batch["shard"][0].as_py()
    ):
        yield pa.Table.from_batches(shard_batches)

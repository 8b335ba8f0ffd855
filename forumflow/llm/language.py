"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.llm.arrays import segment_sums, merge_value_counts, value_counts
from forumflow.llm.tables import text_or_empty
from forumflow.llm.texts import (
    CHARACTER_BOUNDARY,
    Columns,
    map_chunks,
    map_texts,
    slices,
)

UNDETERMINED = "und"

# Maximum number of cells in the likelihood matrix (128 MB), which is broadcast to the executors.
MAX_MODEL_CELLS = 2**25

# This chunk size allows at most 1,024 rows, so a row index and a bucket pack into 32 bits.
_CHUNK_BYTES = 2**16
_MAX_BUCKET_BITS = 21

# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes lowercased n-grams of 1 to ``longest`` code points into ``2**bits`` buckets."""

    longest: int = 3
    bits: int = 17

    def __post_init__(self):
        if not 0 < self.bits <= _MAX_BUCKET_BITS:
            raise ValueError(f"bits must lie between 1 and {_MAX_BUCKET_BITS}.")

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse text-by-bucket matrix as (rows, columns, counts), sorted by row."""
        padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
        row_keys = np.arange(len(texts), dtype=np.uint32) << self.bits
        slice_counts = []
        chars = np.empty((2, 0), np.uint32)
        for parts in map(pa.Array.to_pylist, slices(padded, CHARACTER_BOUNDARY)):
            code_points = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
            overlap = chars[:, -self.longest :]
            chars = np.hstack(
                [overlap, [code_points, np.repeat(row_keys, list(map(len, parts)))]]
            )
            slice_counts.append(value_counts(self._cells(*chars, overlap.shape[1])))
        cells, counts = merge_value_counts(slice_counts)
        return cells >> self.bits, cells & (2**self.bits - 1), counts

    def _cells(
        self, code_points: np.ndarray, row_keys: np.ndarray, overlap_len: int
    ) -> np.ndarray:
        """Return the packed (row, bucket) key of each n-gram that ends after the overlap."""
        cells = []
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(self.longest):
            hashes = (
                (hashes[:-1] >> 15) ^ hashes[:-1] ^ code_points[offset:]
            ) * _HASH_MULTIPLIER
            is_valid = row_keys[: len(hashes)] == row_keys[offset:]
            is_valid[: max(overlap_len - offset, 0)] = False
            cells.append((row_keys[offset:] | (hashes >> (32 - self.bits)))[is_valid])
        return np.concatenate(cells)


@dataclass(frozen=True)
class LanguageModel:
    grams: CharNgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray  # shape: (buckets, languages)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, predicted ``lang_pred`` and its probability ``score``.

        Texts that are null or contain no letters get 'und' and a score of 0, as do all texts if the
        model has no languages. Ties go to the language that sorts first. Every row is scored,
        regardless of its id. Long texts are processed in slices and need roughly ten times their
        size in memory.
        """
        if not self.languages:
            return docs.select(
                "doc_id",
                F.lit(UNDETERMINED).alias("lang_pred"),
                F.lit(0.0).alias("score"),
            )
        likelihoods_bc = docs.sparkSession.sparkContext.broadcast(self.log_likelihoods)
        hasher = self.grams
        languages = self.languages
        log_priors = self.log_priors

        def classify(texts: pa.Array) -> Columns:
            rows, buckets, counts = hasher.counts(texts)
            ngram_scores = likelihoods_bc.value.take(buckets, axis=0) * counts[:, None]
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1, dtype=rows.dtype))
            log_joint = log_priors + segment_sums(ngram_scores, offsets)
            odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            return [
                pa.array(languages).take(log_joint.argmax(axis=1)),
                1 / odds.sum(axis=1),
            ]

        inputs = docs.select(
            "doc_id", "text", text_or_empty().rlike(r"\p{L}").alias("has_letter")
        )
        has_letter = F.col("has_letter")
        return map_texts(
            inputs, classify, "best string, score double", _CHUNK_BYTES
        ).select(
            "doc_id",
            F.when(has_letter, F.col("best"))
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            F.when(has_letter, F.col("score")).otherwise(0.0).alias("score"),
        )


def fit_language_model(
    docs: DataFrame,
    hasher: CharNgramHasher = CharNgramHasher(),
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``, including duplicates.

    Each task pre-aggregates into one count matrix, so its shuffle size does not grow with its input.
    ``smoothing`` is the fraction of a language's probability mass spread uniformly over the buckets.
    Unlike a fixed pseudo-count, it gives an unseen n-gram the same penalty in every language.
    """
    labelled = docs.select("text", F.col("lang").cast("string")).filter(
        F.col("lang").isNotNull()
    )
    max_languages = MAX_MODEL_CELLS >> hasher.bits
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; hash to fewer bits."
        )
    languages = list(doc_counts)
    shape = (2**hasher.bits, len(doc_counts))

    def count_ngrams(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(shape[0] * shape[1], np.int64)
        for chunk in chunks:
            lang_indices = pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()
            rows, buckets, counts = hasher.counts(chunk["text"])
            np.add.at(totals, buckets * shape[1] + lang_indices[rows], counts)
        nonzero_cells = np.flatnonzero(totals)
        yield [nonzero_cells, totals[nonzero_cells]]

    partial_counts = map_chunks(
        labelled, count_ngrams, "cell long, count long", _CHUNK_BYTES
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    likelihoods = (1 - smoothing) * counts / counts.sum(axis=0) + smoothing / shape[0]
    support = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        hasher,
        languages,
        np.log(support / support.sum()),
        np.log(likelihoods).astype(np.float32),
    )

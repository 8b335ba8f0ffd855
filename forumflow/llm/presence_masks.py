"""Top-k BM25 retrieval within a shard, grouping documents by the query terms they contain.

Each term's posting list is stored as a bitmap. Partitioning the documents with AND and AND NOT
against each term's bitmap in turn gives one bitmap per distinct *mask* of matched terms. The sum of
a mask's maximum term scores is an upper bound on its documents' scores, so masks are evaluated in
descending order of that bound until it falls below the current top-k threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forumflow.llm.arrays import (
    changes,
    from_binary,
    lengths_to_offsets,
    lengths_to_segment_ids,
)

POSTING_DTYPE = np.dtype("<u4")

# A term's impact on a document is its saturated term frequency, in fixed-point millionths.
_SCALE, _COUNT_UNIT = 10**9, 1000

# Maximum number of (term, document) pairs to look up per batch.
_MAX_CELLS = 2**18


@dataclass(frozen=True)
class BM25Scorer:
    """Fixed-point BM25. ``documents`` is the corpus size and ``length`` its total term count."""

    documents: int
    length: int
    saturation: int
    length_share: int

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """Return each document's length normalization factor, where 100 is the average length."""
        relative_lengths = (
            self.length_share * self.documents * lengths.astype(object) // self.length
        )
        return 100 - self.length_share + relative_lengths.astype(np.int64)

    def impacts(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return _SCALE * counts // (_COUNT_UNIT * counts + self.saturation * norms)

    def maxima(self, max_counts: np.ndarray, min_spacings: np.ndarray) -> np.ndarray:
        """Return impact upper bounds from each term's maximum count and minimum length/count ratio."""
        slope = self.length_share * self.documents / self.length
        unrounded = (100 - self.length_share) / max_counts + slope * min_spacings
        norm_per_count = np.maximum(unrounded - 1, 0)
        return (_SCALE / (_COUNT_UNIT + self.saturation * norm_per_count)).astype(
            np.int64
        ) + 1


@dataclass(frozen=True)
class ItemBlock:
    """A batch of query items with terms encoded as indices into a shared vocabulary.

    The terms of item ``i`` are ``terms[offsets[i]:offsets[i + 1]]``.
    """

    item_ids: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, items: pa.Table) -> ItemBlock:
        term_lists = items["terms"].combine_chunks()
        terms, weights = term_lists.flatten().flatten()
        encoded_terms = terms.dictionary_encode()
        return cls(
            items["item_id"].to_numpy(),
            lengths_to_offsets(term_lists.value_lengths().to_numpy()),
            encoded_terms.indices.to_numpy(),
            weights.to_numpy(),
            encoded_terms.dictionary,
        )


class IndexShard:
    """An inverted index shard: its documents, plus postings and bitmaps for a subset of its terms."""

    def __init__(self, doc_table: pa.Table, postings: pa.Table, scorer: BM25Scorer):
        self.doc_ids = from_binary(doc_table["docs"])[0].view("<i8")
        self.terms = postings["term"].combine_chunks()
        self.maxima = scorer.maxima(
            postings["max_count"].to_numpy(), postings["min_spacing"].to_numpy()
        )
        self._scoring = scorer
        self._norms = scorer.norms(
            from_binary(doc_table["counts"])[0].view(POSTING_DTYPE)
        )
        self._counts = from_binary(postings["counts"])[0].view(POSTING_DTYPE)
        doc_indices = from_binary(postings["docs"])[0].view(POSTING_DTYPE)
        self._keys = (
            lengths_to_segment_ids(postings["df"].to_numpy()) << 32 | doc_indices
        )

        # Bitmaps are sparse: only their non-zero 64-bit words are stored.
        word_starts = np.flatnonzero(changes(self._keys >> 6))
        self._bits = np.bitwise_or.reduceat(
            np.uint64(1) << (doc_indices & 63), word_starts
        )
        self._words = doc_indices[word_starts] >> 6
        self._offsets = np.searchsorted(
            self._keys[word_starts] >> 32, np.arange(len(postings) + 1)
        )
        self.word_count = -(-len(self.doc_ids) // 64)

    def bitmap(self, term: int) -> np.ndarray:
        term_slice = slice(self._offsets[term], self._offsets[term + 1])
        bitmap = np.zeros(self.word_count, np.uint64)
        bitmap[self._words[term_slice]] = self._bits[term_slice]
        return bitmap

    def scores(
        self, terms: np.ndarray, weights: np.ndarray, places: np.ndarray
    ) -> np.ndarray:
        """Return exact scores for the documents at the shard-local indices ``places``."""
        scores = np.zeros(len(places), np.int64)
        batch_size = max(_MAX_CELLS // len(places), 1)
        for start in range(0, len(terms), batch_size):
            keys = terms[start : start + batch_size, None] << 32 | places
            posting_indices = np.searchsorted(self._keys, keys).clip(
                max=len(self._keys) - 1
            )
            counts = self._counts[posting_indices].astype(np.int64)
            impacts = self._scoring.impacts(counts, self._norms[places])
            scores += weights[start : start + batch_size] @ (
                impacts * (self._keys[posting_indices] == keys)
            )
        return scores


def group_by_mask(
    shard: IndexShard, terms: np.ndarray, max_scores: np.ndarray, needed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bitmaps of masks whose score upper bound reaches ``needed``, highest bound first.

    For each bitmap word, returns its mask's upper bound, its word index and its bits. A group is
    pruned as soon as its bound drops below ``needed``, so the highest-scoring terms go first.
    """
    upper_bounds = np.array([max_scores.sum()])
    words = np.arange(shard.word_count if upper_bounds[0] >= needed else 0)
    bits = np.full(len(words), ~np.uint64(0))
    groups = np.zeros(len(words), np.int64)
    for index in np.argsort(-max_scores):
        if not len(words):
            break
        matched_bits = bits & shard.bitmap(terms[index])[words]
        bits = np.concatenate([matched_bits, bits & ~matched_bits])
        words = np.concatenate([words, words])
        groups = np.concatenate([groups, groups + len(upper_bounds)])
        upper_bounds = np.concatenate([upper_bounds, upper_bounds - max_scores[index]])

        active = np.flatnonzero((bits != 0) & (upper_bounds >= needed)[groups])
        bits = bits[active]
        words = words[active]
        groups = groups[active]
        is_used = np.zeros(len(upper_bounds), bool)
        is_used[groups] = True
        groups = (np.cumsum(is_used) - 1)[groups]
        upper_bounds = upper_bounds[is_used]
    order = np.lexsort((groups, -upper_bounds[groups]))
    return upper_bounds[groups[order]], words[order], bits[order]


class TopKDocuments:
    """Tracks each item's top-k documents across shards, using their scores to prune later shards."""

    def __init__(self, block: ItemBlock, count: int):
        self._block, self._count = block, count
        self._doc_ids = [np.empty(0, np.int64)] * len(block.item_ids)
        self._scores = list(self._doc_ids)
        self.evaluated = 0

    def consider(self, shard: IndexShard) -> None:
        block = self._block
        shard_term_ids = (
            pc.index_in(block.vocabulary, shard.terms).fill_null(-1).to_numpy()
        )
        for item, (start, end) in enumerate(pairwise(block.offsets)):
            terms = shard_term_ids[block.terms[start:end]].astype(np.int64)
            self._search(
                item, shard, terms[terms >= 0], block.weights[start:end][terms >= 0]
            )

    def to_arrow(self) -> pa.RecordBatch:
        empty = np.empty(0, np.int64)
        sizes = np.array(list(map(len, self._scores)), np.int64)
        return pa.record_batch(
            {
                "item_id": np.repeat(self._block.item_ids, sizes),
                "doc_id": np.concatenate([empty, *self._doc_ids]),
                "score": np.concatenate([empty, *self._scores]),
            }
        )

    def _search(
        self, item: int, shard: IndexShard, terms: np.ndarray, weights: np.ndarray
    ) -> None:
        max_scores = weights * shard.maxima[terms]
        upper_bounds, words, bits = group_by_mask(
            shard, terms, max_scores, self._needed(item)
        )
        start, batch_size = 0, self._count
        while size := np.count_nonzero(
            upper_bounds[start : start + batch_size] >= self._needed(item)
        ):
            batch = slice(start, start + size)
            unpacked_bits = np.unpackbits(
                bits[batch].astype("<u8").view(np.uint8), bitorder="little"
            )
            word, bit = np.nonzero(unpacked_bits.reshape(-1, 64))
            doc_indices = 64 * words[batch][word] + bit
            self._admit(
                item,
                shard.doc_ids[doc_indices],
                shard.scores(terms, weights, doc_indices),
            )
            start, batch_size = start + size, 2 * batch_size

    def _needed(self, item: int) -> int:
        """Return the minimum score to enter the top k. Inclusive, as ties are broken by document id."""
        scores = self._scores[item]
        return scores[-1] if len(scores) == self._count else 1

    def _admit(self, item: int, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        self.evaluated += len(doc_ids)
        doc_ids = np.concatenate([self._doc_ids[item], doc_ids[scores > 0]])
        scores = np.concatenate([self._scores[item], scores[scores > 0]])
        top_k = np.lexsort((doc_ids, -scores))[: self._count]
        self._doc_ids[item], self._scores[item] = doc_ids[top_k], scores[top_k]

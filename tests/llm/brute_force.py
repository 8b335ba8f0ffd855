"""Brute-force reference implementations of the corpus operators, over lists of ids and texts."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def exact_duplicates(docs):
    """Return (doc id, canonical id, group size, is canonical) for each document."""
    groups = defaultdict(list)
    for doc_id, text in sorted(docs, key=lambda doc: (-len(doc[1] or ""), doc[0])):
        groups["".join(split_words(text))].append(doc_id)
    return [
        (key, ids[0], len(ids), key == ids[0]) for ids in groups.values() for key in ids
    ]


def near_duplicates(docs, threshold=0.8, shingle_size=5):
    """Return (doc id, cluster id, cluster size, degree) for each document."""
    shingles, postings = {}, defaultdict(list)
    for doc_id, text in docs:
        words = split_words(text)
        starts = range(max(len(words) - shingle_size + 1, 1))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
        for shingle in shingles[doc_id]:
            postings[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    degrees = Counter()
    for left, right in {
        pair for ids in postings.values() for pair in combinations(ids, 2)
    }:
        if (
            len(shingles[left] & shingles[right])
            / len(shingles[left] | shingles[right])
            >= threshold
        ):
            degrees.update([left, right])
            merged_cluster = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged_cluster, merged_cluster))
    return [
        (key, min(members), len(members), degrees[key])
        for key, members in clusters.items()
    ]


def without_repeats(docs, min_length=100):
    """Remove repeated substrings and return (doc id, byte count, removed spans, retained bytes)."""
    seen, rows = set(), []
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removed)
        ]
        retained = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        rows.append((doc_id, len(data), spans, retained))
    return rows


def chunk_tokens(docs, tokenizer, capacity, eos_id):
    """Return (doc id, chunk index, start, length, token ids) for each chunk."""
    rows = []
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [eos_id]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            rows.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    return rows


def source_targets(sizes, weights, max_epochs=3):
    """Allocate the word budget by weight, iteratively redistributing any excess over the caps."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | targets
        capped |= {source: max_epochs * sizes[source] for source in over_cap}


def min_sequence_count(lengths, capacity, loads=()):
    """Return the minimum number of sequences needed, using exhaustive bin packing."""
    if not lengths:
        return len(loads)
    first, *rest = lengths
    packings = [
        (*loads[:n], load + first, *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
    ]
    return min(
        min_sequence_count(rest, capacity, packing)
        for packing in packings
        if max(packing) <= capacity
    )


def language_posteriors(training_data, text, num_buckets, smoothing=0.01):
    """Compute naive Bayes language posteriors over unhashed character n-grams of length 1 to 3."""

    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return [
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        ]

    joint = {}
    for lang in sorted({lang for _, lang in training_data}):
        lang_texts = [text for text, label in training_data if label == lang]
        counts = Counter(ngram for text in lang_texts for ngram in extract_ngrams(text))
        joint[lang] = len(lang_texts) * math.prod(
            (1 - smoothing) * counts[ngram] / counts.total() + smoothing / num_buckets
            for ngram in extract_ngrams(text)
        )
    return {lang: value / sum(joint.values()) for lang, value in joint.items()}


def gated_attention_score(weights, passages):
    """Score a document with gated attention pooling, processing one passage at a time."""

    def sigmoid(value):
        return 1 / (1 + np.exp(-value))

    pooled, total = 0, 0
    for passage in passages:
        encoded = np.tanh(passage @ weights["encoder"] + weights["encoder_bias"])
        gated = np.tanh(encoded @ weights["content"]) * sigmoid(
            encoded @ weights["gate"]
        )
        attention_weight = math.exp(gated @ weights["attention"])
        pooled = pooled + attention_weight * encoded
        total = total + attention_weight
    return sigmoid(pooled / total @ weights["output"] + weights["output_bias"][0])


def linear_word_score(weights, bias, text):
    """Score text with a logistic model over each vocabulary word's count and relative frequency."""
    words = re.findall("[a-z0-9]+", text.lower())
    logit = bias
    for word, (count_weight, freq_weight) in weights.items():
        if count := words.count(word):
            freq = count / len(words)
            logit += count_weight * math.log2(1 + count) + freq_weight * math.tanh(
                100 * freq
            )
    return 1 / (1 + math.exp(-logit))


def find_pii_spans(text):
    """Return (kind, start, end) for each email, IP address, card and phone number, in order."""

    def extract_digits(match):
        return [int(character) for character in match if character in "0123456789"]

    def passes_luhn(digits):
        doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
        return (sum(digits[::-2]) + sum(doubled)) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: all(int(octet) <= 255 for octet in match.split(".")),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


def label_marginals(scores, edges):
    """Compute each token's label marginals by enumerating all labellings, with per-edge costs."""
    num_tokens, num_labels = scores.shape
    marginals = np.zeros((num_labels, num_tokens))
    for labels in product(range(num_labels), repeat=num_tokens):
        cost = sum(costs[labels[src], labels[dst]] for src, dst, costs in edges)
        marginals[labels, range(num_tokens)] += np.exp(
            scores[range(num_tokens), labels].sum() - cost
        )
    return marginals / marginals.sum(axis=0)


def nearest(vectors, query_ids, count):
    """Return (id, inner product) for each query's nearest neighbors, excluding the query itself."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    neighbors = {}
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], np.float64)).sum(axis=1)
        order = [
            index for index in np.lexsort((ids, -scores)) if ids[index] != query_id
        ]
        neighbors[query_id] = [
            (int(ids[index]), float(scores[index])) for index in order[:count]
        ]
    return neighbors


def merged(word, merges):
    """Tokenize a word by applying each BPE merge in order, from left to right."""
    tokens = list(word)
    for left, right, merged_token in merges:
        pos = 0
        while pos < len(tokens):
            if tokens[pos : pos + 2] == [left, right]:
                tokens[pos : pos + 2] = [merged_token]
            pos += 1
    return tokens


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def bm25_top_matches(docs, items, count=10, saturation=8, length_share=75):
    """Return (item id, rank, doc id, score) for each item's top BM25 matches."""

    def tokenize(text):
        return re.findall("[0-9a-z\x80-\U0010ffff]+", lowercase_ascii(text))

    doc_terms = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    total_length = sum(term_freqs.total() for _, term_freqs in doc_terms)
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)

    def score(terms, term_freqs):
        norm = (
            100
            - length_share
            + length_share * term_freqs.total() * len(doc_terms) // total_length
        )
        return sum(
            math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (
                10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + saturation * norm)
            )
            for term in terms
            if term in term_freqs
        )

    rows = []
    for item_id, text in items:
        terms = tokenize(text)
        top_matches = sorted(
            (-score(terms, term_freqs), doc_id) for doc_id, term_freqs in doc_terms
        )[:count]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_matches, 1)
            if neg_score
        ]
    return rows


def phrase_counts(docs, max_words):
    """Count word n-grams, keyed by (language, tuple of words)."""
    counts = Counter()
    for text, lang in docs:
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", lowercase_ascii(text)):
            words = split_words(clause)
            counts.update(
                ("und" if lang is None else lang, tuple(words[start : start + size]))
                for size in range(1, max_words + 1)
                for start in range(len(words) - size + 1)
            )
    return counts


def collocations(docs, min_count, max_words=4, places=2000):
    """Return rows of (lang, rank, phrase, count, left count, right count, total words, score)."""
    counts = phrase_counts(docs, max_words)
    totals = Counter()
    ranked = defaultdict(list)
    for (lang, words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    candidates = {
        key: freq
        for key, freq in counts.items()
        if freq >= min_count and len(key[1]) > 1
    }
    nested = {
        (lang, words[start:end])
        for (lang, words), freq in candidates.items()
        for start, end in combinations(range(len(words) + 1), 2)
        if end - start < len(words)
        and 100 * freq >= 80 * counts[lang, words[start:end]]
    }
    for lang, words in candidates.keys() - nested:
        freq = candidates[lang, words]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(splits, key=lambda split: 2_000_000 * freq // sum(split))
        score = 2_000_000 * freq // (left + right)
        ranked[lang].append((-score, -freq, " ".join(words).encode(), left, right))
    return [
        (lang, rank, phrase.decode(), -neg_freq, left, right, totals[lang], -neg_score)
        for lang, rows in ranked.items()
        for rank, (neg_score, neg_freq, phrase, left, right) in enumerate(
            sorted(rows)[:places], 1
        )
    ]

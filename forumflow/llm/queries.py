"""Queries that run each corpus operator on a full table with production parameters."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.llm.byte_pairs import BytePairCodec
from forumflow.llm.collocations import mine_collocations
from forumflow.llm.exact_duplicates import find_exact_duplicates
from forumflow.llm.language import fit_language_model
from forumflow.llm.lexical_search import build_lexical_index
from forumflow.llm.mixing import mix_sources, round_robin_weights
from forumflow.llm.near_duplicates import find_near_duplicates
from forumflow.llm.neighbours import find_nearest_neighbours
from forumflow.llm.packing import tokenize_and_chunk, pack_pieces
from forumflow.llm.personal_data import fit_personal_data_model
from forumflow.llm.personal_patterns import KINDS
from forumflow.llm.quality import QualityModel, fit_quality_model
from forumflow.llm.repeated_spans import remove_repeated_spans
from forumflow.llm.tables import in_fold, read_corpus_table
from forumflow.llm.tokens import TOKEN_DTYPE
from forumflow.llm.toxicity import fit_toxicity_model

MIN_SCORE = 0.7
# Each pair is (fold held out from training, number of folds).
QUALITY_FOLD = (2, 4)
TOXICITY_FOLD = (1, 3)
LANGUAGE_FOLD = (0, 5)
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical up to whitespace and pick one to keep per group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, capped at 3 epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mix = mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_FOLD)
    predictions = fit_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at 0.8 similarity over five-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occurred earlier and summarize the result per document."""
    cleaned = remove_repeated_spans(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Pack document pieces into sequences of at most 1,024 tokens and return their positions."""
    pieces = tokenize_into_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_dir: str = "", carried: Sequence[str] = ()
) -> DataFrame:
    """Tokenize and chunk documents; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, TOKENIZER_FILE)
    return tokenize_and_chunk(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT, carried
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = BytePairCodec.from_file(
        _resolve_tokenizer_path(tokenizer_dir, WORD_TOKENIZER_FILE)
    )
    return codec.round_trip(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.length("ids") / TOKEN_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    index = build_lexical_index(read_corpus_table(spark, data_dir, "documents"))
    return index.search(read_corpus_table(spark, data_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 strongest collocations that occur at least 30 times."""
    return mine_collocations(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out a quarter of the labels from training."""
    scores = quality_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _select_predictions(scores, in_fold(*QUALITY_FOLD))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = _labels(spark, data_dir, "quality").filter(~in_fold(*QUALITY_FOLD))
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(*TOXICITY_FOLD)
    model = fit_toxicity_model(
        docs, _labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(model.score(docs), held_out)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII match counts by kind and all its spans as a string."""

    def count_matches(kind: str) -> Column:
        spans = F.filter("base_spans", lambda span: span.kind == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(column: str) -> Column:
        parts = F.transform(
            column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    return (
        fit_personal_data_model(docs)
        .find(docs)
        .select(
            "doc_id",
            *map(count_matches, KINDS),
            F.sha2(format_spans("base_spans"), 256).alias("base_sha256"),
            format_spans("spans").alias("spans"),
        )
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, excluding self, of vectors with an id divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), count=20
    )


def _resolve_tokenizer_path(tokenizer_dir: str, name: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def _labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.select("doc_id", F.col(column).alias("label"))


def _select_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)

"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the input schema. Deduplication is keyed on id, so it drops rows with a null id. Null
text is treated as empty, and an empty input produces no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.llm import queries
from forumflow.llm.exact_duplicates import find_exact_duplicates
from forumflow.llm.mixing import mix_sources, repeat_documents, round_robin_weights
from forumflow.llm.near_duplicates import find_near_duplicates
from forumflow.llm.packing import pack_pieces
from forumflow.llm.tables import (
    deduplicate_rows_by_id,
    read_corpus_table,
    filter_by_doc_ids,
)
from forumflow.sources.storage import release, stage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality model trained on the labels in ``sf_dir``."""
    return queries.quality_model(spark, sf_dir).keep(docs, queries.MIN_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping one row per id."""
    return deduplicate_rows_by_id(
        filter_by_doc_ids(docs, find_exact_duplicates(docs).filter("kept"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return filter_by_doc_ids(
        docs, find_near_duplicates(docs).filter(F.col("doc_id") == F.col("class_id"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources to their target weights. Repeated documents keep their id."""
    return repeat_documents(
        docs, mix_sources(docs, round_robin_weights(queries.SOURCE_WEIGHTS))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, split the token ids into pieces, and pack them into training sequences.

    Each row gets a unique ``copy`` id to distinguish repeats of the same document.
    """
    docs_with_copy_id = docs.withColumn("copy", F.monotonically_increasing_id())
    return pack_pieces(
        queries.tokenize_into_pieces(docs_with_copy_id, carried=["copy"]),
        queries.SEQUENCE_LENGTH,
    )


STAGES = [
    ("quality", keep_good),
    ("exact_duplicates", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each one."""
    source_docs = docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        previous_docs = docs
        docs = stage(stage_fn(spark, docs, sf_dir), stage_name)
        if previous_docs is not source_docs:
            release(previous_docs)
    return docs

"""Corpus table schemas and readers, plus derived columns shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.operators.keyed import first_per_key

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary labels (0 or 1) for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    # Query texts to search for in the documents.
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its stored schema; ``SCHEMAS`` lists the required columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` deterministically hashes to ``fold``; false for a null id."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the text hash ``variant`` from rows with a non-null id."""
    text = F.make_valid_utf8(text_or_empty())
    with_id = docs.filter(F.col("doc_id").isNotNull())
    return with_id.select(
        F.col("doc_id").cast("long"), text.alias("text"), _variant_hash()
    )


def deduplicate_texts_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate rows derived from ``select_texts_with_id``, keeping each id's lowest text hash."""
    return first_per_key(df, ["doc_id"], F.col("variant")).drop("variant")


def deduplicate_rows_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by the same rule as ``deduplicate_texts_by_id``, preserving all columns."""
    rows = docs.select("doc_id", F.struct("*").alias("row"), _variant_hash())
    return deduplicate_texts_by_id(rows).select("row.*")


def filter_by_doc_ids(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``doc_id`` appears in ``selected_ids``."""
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return rows.join(selected_ids.select("doc_id"), "doc_id", "left_semi").select(
        "row.*"
    )


def _variant_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("variant")

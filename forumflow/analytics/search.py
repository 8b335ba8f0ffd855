"""BM25 full-text search over the posts of all sites, ignoring Korean suffixes.

The index consists of three Parquet tables: ``postings`` sorted by word, the ``posts`` they refer
to, and corpus-level ``totals``. Korean attaches particles to a word, so a term also matches any
word that extends it with Hangul syllables only. Those words are adjacent in sort order, so a
search reads only their row groups.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.functions.text import HANGUL_SYLLABLES, normalize_nfc, words
from forumflow.operators.keyed import join_summary, total
from forumflow.operators.posts import POST_KEY, read_current_posts
from forumflow.sources.storage import (
    VersionedFolder,
    resolve_output_folder,
    release,
    stage_with_metrics,
)

# BM25 parameters: k1 (term frequency saturation) and b (document length normalization).
SATURATION, LENGTH_SHARE = 1.2, 0.75

# Columns returned in search results alongside the post key.
DISPLAY_COLUMNS = ("title", "post_date", "url")

# Target number of words each indexing task aggregates and sorts, regardless of corpus size.
WORDS_PER_TASK = 2**20

# Spark cannot plan a filter with too many OR conditions, so cap the number of prefixes per scan.
_MAX_PREFIXES = 100


def search_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    searches: Sequence[str] = ("AI", "junior SQL", "remote AI offer", "돔금콤픈"),
    reindex: bool = False,
) -> DataFrame:
    """Find and score the posts that match any term of each query, highest score first.

    Queries run against the index in the output folder, which is built from the latest snapshots
    if it is missing or ``reindex`` is set. A query with no terms or no matches returns no rows,
    and repeated queries are deduplicated.
    """
    index = PostIndex(spark, resolve_output_folder(spark, output_dir, "post_index"))
    if reindex or not index.current():
        index.build(read_current_posts(spark, data_dir, *DISPLAY_COLUMNS, "content"))
    return index.search(searches)


class PostIndex(VersionedFolder):
    """A persisted inverted index of posts. Rebuilding replaces it atomically."""

    def build(self, posts: DataFrame) -> None:
        """Index ``title`` and ``content``. The input must have one row per post."""
        tokens = words(normalize_nfc(F.concat_ws(" ", "title", "content"))).alias(
            "words"
        )
        surrogate_key = F.monotonically_increasing_id().alias("post")
        tokenized_posts, metrics = stage_with_metrics(
            posts.select(surrogate_key, *POST_KEY, *DISPLAY_COLUMNS, tokens),
            "words",
            size=total(F.size("words")),
        )
        default_parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            math.ceil(metrics["size"] / WORDS_PER_TASK), default_parallelism
        )
        doc_length = F.size("words").alias("length")
        # Include the post in the range partitioning key so that very common words don't cause skew.
        postings = (
            tokenized_posts.select("post", doc_length, F.explode("words").alias("word"))
            .repartitionByRange(num_partitions, "word", "post")
            .groupBy("word", "post", "length")
            .agg(F.count("*").alias("count"))
            .sortWithinPartitions("word", "post")
        )
        totals = tokenized_posts.agg(
            F.count("*").alias("posts"), F.avg(doc_length).alias("mean_length")
        )
        with self.publish() as folder:
            tokenized_posts.drop("words").write.parquet(f"{folder}/posts")
            postings.write.parquet(f"{folder}/postings")
            totals.write.parquet(f"{folder}/totals")
        release(tokenized_posts)

    def search(self, searches: Sequence[str]) -> DataFrame:
        """Return one row per query and post matching any of its terms, by query and then score."""
        queries = pa.table({"search": pa.array(sorted(set(searches)), pa.string())})
        term = F.explode(F.array_distinct(words(normalize_nfc("search")))).alias("term")
        query_terms = (
            self.spark.createDataFrame(queries)
            .coalesce(1)
            .select("search", term)
            .toArrow()
        )
        hits = self.hits(sorted(set(query_terms["term"].to_pylist())))

        num_posts, mean_length = self._read("totals").first()
        doc_freq = F.col("holders")
        term_freq = F.col("count")
        idf = F.log1p((num_posts - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = (
            1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / (mean_length or 1)
        )
        score = (
            idf * (SATURATION + 1) * term_freq / (term_freq + SATURATION * length_norm)
        )
        scores = (
            join_summary(
                hits, hits.groupBy("term").agg(F.count("*").alias("holders")), ["term"]
            )
            .join(F.broadcast(self.spark.createDataFrame(query_terms)), "term")
            .groupBy("search", "post")
            .agg(
                F.count("*").cast("int").alias("terms_matched"),
                F.sum(score).alias("score"),
            )
        )
        scored_posts = scores.join(self._read("posts"), "post")
        results = scored_posts.select(
            "search", *POST_KEY, *DISPLAY_COLUMNS, "terms_matched", "score"
        )
        return results.orderBy("search", F.desc("score"), *POST_KEY)

    def hits(self, terms: Sequence[str]) -> DataFrame:
        """Return the ``count`` of matching words and post ``length`` per ``term`` and ``post``."""
        word = F.col("word")
        prefix_filter = reduce(
            operator.or_,
            map(word.startswith, _truncate_to_prefixes(terms)),
            F.lit(False),
        )
        terms_df = self.spark.createDataFrame(
            pa.table({"term": pa.array(terms, pa.string())})
        )
        join_condition = (_stem("word") == _stem("term")) & word.startswith(
            F.col("term")
        )
        return (
            self._read("postings")
            .filter(prefix_filter)
            .join(F.broadcast(terms_df), join_condition)
            .groupBy("term", "post", "length")
            .agg(F.sum("count").alias("count"))
        )

    def _read(self, table: str) -> DataFrame:
        if not self.current():
            raise FileNotFoundError(f"No index has been built in {self.root}.")
        return self.spark.read.parquet(f"{self.current()}/{table}")


def _stem(word: str) -> Column:
    """Return the join key shared by a term and its matches.

    Strips trailing Hangul syllables. An all-Hangul word is reduced to its first syllable.
    """
    return F.regexp_extract(word, f"\\A(.*[^{HANGUL_SYLLABLES}]|.)", 1)


def _truncate_to_prefixes(terms: Sequence[str]) -> list[str]:
    """Truncate the terms until at most ``_MAX_PREFIXES`` distinct prefixes remain."""
    prefixes = set(terms)
    while len(prefixes) > _MAX_PREFIXES:
        max_length = max(map(len, prefixes)) - 1
        prefixes = {prefix[:max_length] for prefix in prefixes}
    return sorted(prefixes)

"""Collocation mining: find frequent phrases whose parts rarely occur separately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumflow.llm.phrase_counts import PhraseCounts, count_phrases
from forumflow.operators.keyed import first_per_key
from forumflow.operators.ordered import order_by_global_sort, with_row_number
from forumflow.sources.storage import release, stage

# A score is the Dice coefficient of a phrase's two parts, in millionths.
SCORE_SCALE = 1_000_000

_PHRASE_KEY = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    nested_percent: int = 80,
    places: int = 2000,
    **count_options: int,
) -> DataFrame:
    """Return the top ``places`` phrases of 2 to ``max_words`` words for each language.

    ``docs`` must have ``lang`` and ``text`` columns. Each phrase whose count ``a`` is at least
    ``min_count`` is scored at its lowest-scoring two-way split (the leftmost on ties); ``l`` and
    ``r`` are the counts of the two parts. A phrase is dropped if a longer frequent phrase that
    contains it occurs at least ``nested_percent`` percent as often.

    Returns ``lang``, 1-based ``rank``, ``phrase``, ``a``, ``l``, ``r``, the language's word count
    ``n``, and ``score``. Ties are broken by descending frequency, then by byte order. Empty input
    and languages without frequent phrases produce no rows. See ``count_phrases`` for the handling
    of nulls, long texts and duplicate rows, and for the supported ``count_options``.
    """
    counts = count_phrases(docs, min_count, max_words, **count_options)
    ranked = stage(rank_collocations(counts, nested_percent, places), "collocations")
    release(counts.phrases, counts.words)
    return ranked


def rank_collocations(
    counts: PhraseCounts, nested_percent: int, places: int
) -> DataFrame:
    """Score and rank counted phrases. Every subphrase of a frequent phrase is also frequent."""
    candidates = counts.phrases.filter(F.col("phrase").contains(" ")).select(
        *_PHRASE_KEY, F.split("phrase", " ").alias("words"), F.col("count").alias("a")
    )
    is_nested = 100 * _widen_count("longer") >= nested_percent * _widen_count("a")
    non_nested = (
        _find_weakest_splits(candidates, counts.phrases)
        .join(_max_superphrase_counts(candidates), _PHRASE_KEY, "left")
        .filter(F.col("longer").isNull() | ~is_nested)
    )
    # Use a distributed sort to handle skew: one language may have nearly all of the phrases.
    ordered = order_by_global_sort(
        non_nested, ["lang"], F.desc("score"), F.desc("a"), "phrase"
    )
    top_phrases = with_row_number(*ordered, "rank").filter(F.col("rank") <= places)
    return top_phrases.join(counts.words, "lang").select(
        "lang", "rank", "phrase", *"alrn", "score"
    )


def _find_weakest_splits(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    num_words = F.size("words")
    split_index = F.col("cut")
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), num_words - 1))
    ).select(
        *_PHRASE_KEY,
        "a",
        "cut",
        _subphrase(F.lit(1), split_index).alias("first"),
        _subphrase(split_index + 1, num_words - split_index).alias("rest"),
    )
    dice = F.call_function(
        "div",
        2 * SCORE_SCALE * _widen_count("a"),
        _widen_count("l") + _widen_count("r"),
    )
    scored = (
        splits.join(phrases.toDF("lang", "first", "l"), ["lang", "first"])
        .join(phrases.toDF("lang", "rest", "r"), ["lang", "rest"])
        .select(*_PHRASE_KEY, "a", "l", "r", "cut", dice.alias("score"))
    )
    return first_per_key(scored, _PHRASE_KEY, F.struct("score", "cut"))


def _max_superphrase_counts(candidates: DataFrame) -> DataFrame:
    """For each subphrase, return the highest count of any candidate containing it as ``longer``."""
    num_words = F.size("words")
    length = F.col("length")
    return (
        candidates.filter(num_words > 2)
        .withColumn("length", F.explode(F.sequence(F.lit(2), num_words - 1)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), num_words - length + 1)))
        .groupBy("lang", _subphrase(F.col("start"), length).alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )


def _subphrase(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def _widen_count(col_name: str) -> Column:
    """Cast a count column to decimal so that multiplication does not overflow."""
    return F.col(col_name).cast("decimal(20, 0)")

"""Mix sources to target weights by capped water-filling, then sample per-document repeat counts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumflow.llm.tables import WHITE_SPACE, text_or_empty
from forumflow.operators.keyed import total
from forumflow.operators.ordered import (
    BLOCK_WIDTH,
    Ordering,
    order_by_global_sort,
    with_row_number,
    with_running_sum,
)
from forumflow.sources.storage import stage

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        sorted_sources, ordering = order_by_global_sort(
            sources.withColumn("corpus", F.lit(0)),
            ["corpus"],
            F.col("source").asc_nulls_last(),
        )
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        weight = F.lit([float(weight) for weight in weights])[weight_index]
        numbered = with_row_number(sorted_sources, ordering, "place")
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


def weights_from_table(weights: DataFrame) -> Weighting:
    """Look up weights in a (``source``, ``weight``) table. Missing sources count as weight 0."""
    source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    return lambda sources: _join_by_source(sources, source_weights)


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    max_epochs: float = 3,
    budget: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row of ``docs`` (``doc_id``, ``text``, ``source``).

    A total of ``budget`` times the corpus word count is allocated to the sources by weight, with
    each source capped at ``max_epochs`` epochs. Each document is sampled once per full epoch of its
    source. For the remaining partial epoch, documents are added in seeded order as long as they
    bring the source closer to its target, so the error is at most half a document.

    Returns ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and ``target``,
    the seeded hash ``draw``, ``copies``, and ``taken`` (copies times size). Null texts have size 0,
    and a null source is treated like any other. Sources with no words or no weight are never
    sampled. Duplicate rows and rows with a null id count as separate documents. The result is
    independent of partitioning, and empty input produces an empty result.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(f"[^{WHITE_SPACE}]+")).cast(
        "long"
    )
    doc_sizes = stage(
        docs.select("doc_id", "source", word_count.alias("size"), _sampling_hash(seed)),
        "sizes",
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    targets = allocate_targets(weighting(sources), max_epochs, budget)

    # The hashes are uniform, so equal-width ranges split a source of any size into balanced blocks.
    normalized_hash = F.col("draw") / 2.0**64 + 0.5
    block = F.floor(normalized_hash * F.ceil(F.col("documents") / BLOCK_WIDTH))
    ordering = Ordering(["source"], ["draw"], block)
    with_targets = stage(_join_by_source(doc_sizes, targets), "targets")
    with_cumulative_size = with_running_sum(
        with_targets, ordering, "so_far", F.col("size")
    )

    full_epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    copies = full_epochs + (F.col("so_far") - F.col("size") / 2 < remainder).cast(
        "long"
    )
    return with_cumulative_size.select(
        "doc_id",
        "source",
        "draw",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def allocate_targets(sources: DataFrame, max_epochs: float, budget: float) -> DataFrame:
    """Add each source's ``target`` word count, based on its ``weight`` and ``source_size``.

    Uses water-filling, where the level is the number of words per unit of weight. Each iteration
    clamps the sources that have reached their cap and raises the level to redistribute the excess
    among the rest, until no more sources are clamped. The sources are not collected to the driver
    because their cardinality can be high (for example, one per web host).
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = stage(sources.withColumn("weight", weight), "sources")
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_clamped = F.col("weight") * level >= cap
        total_words, clamped_words, unclamped_weight = sources.agg(
            total("source_size"),
            total(F.when(is_clamped, cap)),
            total(F.when(~is_clamped, F.col("weight"))),
        ).first()
        next_level = (
            (budget * total_words - clamped_words) / unclamped_weight
            if unclamped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        level = next_level


def repeat_documents(docs: DataFrame, mix: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` in ``mix``. Use the ``mix_sources`` seed."""
    # The sampling hash distinguishes rows that share an id. If it also matches, copies are summed.
    copy_counts = mix.groupBy(F.struct("doc_id", "draw").alias("key")).agg(
        F.sum("copies").alias("copies")
    )
    distinct_docs = docs.groupBy(
        F.struct("doc_id", _sampling_hash(seed)).alias("key")
    ).agg(F.first(F.struct("*")).alias("row"))
    sampled = distinct_docs.join(copy_counts.filter(F.col("copies") > 0), "key")
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("draw")


def _join_by_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    lookup = per_source.withColumnRenamed("source", "other_source")
    join_condition = F.col("source").eqNullSafe(F.col("other_source"))
    return df.join(lookup, join_condition, "left").drop("other_source")

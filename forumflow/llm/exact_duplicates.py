"""Exact deduplication with an extendible hash index on shared storage, using the DataFrame API.

The index consists of two Parquet tables. The *directory* maps the leading bits of a key's hash to a
bucket, which is a range of hashes. The *chains* hold one link per distinct key, sorted by bucket
and hash. Hashes are used only for lookup; key equality is always decided by comparing bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumflow.llm.tables import WHITE_SPACE, text_or_empty
from forumflow.operators.keyed import SALT_BUCKETS, union_by_name
from forumflow.sources.storage import release, stage, stage_with_metrics


@dataclass(frozen=True)
class HashDirectory:
    """A table with a ``slot`` for each value of the leading ``depth`` bits of a hash.

    Each slot points to a ``bucket``, identified by the bucket's lowest hash. Slots with the same
    leading ``local_depth`` bits share a bucket.
    """

    slots: DataFrame
    depth: int
    hash_bits: int

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` of each row's ``key_hash``."""
        with_slot = df.withColumn(
            "slot", F.shiftright("key_hash", self.hash_bits - self.depth)
        )
        return with_slot.join(self.slots, "slot").select(*df.columns, "bucket")

    def doubled(self, overfull: DataFrame) -> HashDirectory:
        """Increment the global depth, doubling the slots but splitting only overfull buckets."""
        depth = self.depth + 1
        flagged = self.slots.join(
            overfull.withColumn("splits", F.lit(True)), "bucket", "left"
        )
        child_slots = F.explode(F.array(2 * F.col("slot"), 2 * F.col("slot") + 1))
        split_bucket = F.shiftleft("slot", self.hash_bits - depth)
        slots = flagged.withColumn("slot", child_slots).select(
            "slot",
            F.when(F.col("splits"), split_bucket)
            .otherwise(F.col("bucket"))
            .alias("bucket"),
            F.when(F.col("splits"), depth)
            .otherwise(F.col("local_depth"))
            .alias("local_depth"),
        )
        return HashDirectory(stage(slots, "directory"), depth, self.hash_bits)


@dataclass(frozen=True)
class HashIndex:
    """A hash directory plus the ``keep_id`` and ``group_size`` of each distinct key."""

    directory: HashDirectory
    chains: DataFrame

    def probe(self, entries: DataFrame) -> DataFrame:
        """Look up each entry by hash, resolving collisions by comparing key bytes."""
        links = self.chains.withColumnRenamed("key", "link_key")
        candidates = self.directory.locate(entries).join(links, ["bucket", "key_hash"])
        return candidates.filter(F.col("key").eqNullSafe(F.col("link_key"))).drop(
            "link_key"
        )


def remove_whitespace(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text


def find_exact_duplicates(
    docs: DataFrame,
    key: Column | None = None,
    bucket_capacity: int = 256,
    hash_bits: int = 62,
) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) that have a byte-identical ``key``.

    The key defaults to the text with all whitespace removed. In each group, the row whose text has
    the most code points is kept, with ties broken by the smallest id.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the key's ``text_sha256``. Null
    texts and keys are treated as empty, and rows with a null id are ignored. Rows with the same id
    and key all count toward ``group_size`` but produce one output row. Empty input produces no rows.
    """
    key = (
        remove_whitespace(text_or_empty())
        if key is None
        else F.coalesce(key, F.lit(""))
    )
    docs = docs.filter(F.col("doc_id").isNotNull())
    hashed = stage(_entries(docs, key, hash_bits).drop("key"), "entries")
    hash_counts = stage(hashed.groupBy("key_hash").count(), "hashes")

    # A key whose hash occurs only once is never compared, so its bytes need not be stored.
    colliding = hashed.join(
        hash_counts.filter(F.col("count") > 1), "key_hash", "left_semi"
    )
    colliding_ids = stage(colliding.select("doc_id"), "contested")
    keyed_entries = stage(
        _entries(docs.join(colliding_ids, "doc_id", "left_semi"), key, hash_bits),
        "keys",
    )
    singletons = hashed.join(colliding_ids, "doc_id", "left_anti")
    entries = union_by_name([keyed_entries, singletons])

    hot_hashes = hash_counts.filter(F.col("count") > bucket_capacity).select("key_hash")
    candidates = union_by_name(
        [
            preaggregate_hot_keys(_to_key_candidates(keyed_entries), hot_hashes),
            _to_key_candidates(singletons),
        ]
    )
    index = build_index(
        candidates, grow_directory(hash_counts, bucket_capacity, hash_bits)
    )
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    matches = index.probe(entries).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )
    duplicates = stage(matches.distinct(), "duplicates")
    release(hashed, hash_counts, colliding_ids, keyed_entries, index.chains)
    return duplicates


def grow_directory(
    hashes: DataFrame, bucket_capacity: int, hash_bits: int
) -> HashDirectory:
    """Double a directory until no bucket has more than ``bucket_capacity`` distinct hashes.

    Duplicates share a hash, so they cannot overflow a bucket. The initial depth is derived from the
    number of hashes, which skips the doublings that are certain to be needed.
    """
    depth = max((hashes.count() // bucket_capacity).bit_length() - 1, 0)
    slots = hashes.sparkSession.range(2**depth).select(
        F.col("id").alias("slot"),
        F.shiftleft("id", hash_bits - depth).alias("bucket"),
        F.lit(depth).alias("local_depth"),
    )
    directory = HashDirectory(slots, depth, hash_bits)
    while True:
        bucket_sizes = (
            directory.locate(hashes.select("key_hash")).groupBy("bucket").count()
        )
        overfull, metrics = stage_with_metrics(
            bucket_sizes.filter(F.col("count") > bucket_capacity).select("bucket"),
            "overfull",
            buckets=F.count("*"),
        )
        if not metrics["buckets"]:
            return directory
        directory = directory.doubled(overfull)


def preaggregate_hot_keys(candidates: DataFrame, hot_hashes: DataFrame) -> DataFrame:
    """Reduce the candidates of ``hot_hashes`` to a few salted rows per key to avoid task skew."""
    hot_candidates = candidates.join(hot_hashes, "key_hash", "left_semi")
    aggregated = hot_candidates.groupBy(
        "key_hash", "key", F.pmod("holder.doc_id", SALT_BUCKETS).alias("salt")
    ).agg(F.min("holder").alias("holder"), F.sum("rows").alias("rows"))
    return candidates.join(hot_hashes, "key_hash", "left_anti").unionByName(
        aggregated.drop("salt")
    )


def build_index(candidates: DataFrame, directory: HashDirectory) -> HashIndex:
    """Build the hash chains from the candidates, range-partitioned by directory bucket.

    Each task sorts the candidates of a hash by key bytes, creates one link per distinct key, and
    sets its ``keep_id`` from the minimum ``holder``. Each task writes its chains to a separate file.
    """
    partitioned = directory.locate(candidates).repartitionByRange("bucket")
    chain_window = Window.partitionBy("bucket", "key_hash").orderBy("key")
    chains = (
        partitioned.withColumn("link", F.dense_rank().over(chain_window))
        .groupBy("bucket", "key_hash", "link")
        .agg(
            F.first("key").alias("key"),
            F.min("holder")["doc_id"].alias("keep_id"),
            F.sum("rows").alias("group_size"),
        )
    )
    return HashIndex(directory, stage(chains, "chains"))


def _to_key_candidates(entries: DataFrame) -> DataFrame:
    """Convert entries to candidates with a ``rows`` count; each key's minimum ``holder`` is kept."""
    sort_key = F.struct((-F.col("code_points")).alias("shortness"), "doc_id")
    candidates = entries.withColumns(
        {"holder": sort_key, "rows": F.lit(1).cast("long")}
    )
    return candidates.drop("doc_id", "code_points", "text_sha256")


def _entries(docs: DataFrame, key: Column, hash_bits: int) -> DataFrame:
    keyed = docs.select(
        "doc_id",
        F.length(text_or_empty()).alias("code_points"),
        key.cast("binary").alias("key"),
    )
    return keyed.withColumns(
        {
            "key_hash": F.shiftrightunsigned(F.xxhash64("key"), 64 - hash_bits),
            "text_sha256": F.sha2("key", 256),
        }
    )

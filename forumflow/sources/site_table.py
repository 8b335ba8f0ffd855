"""A versioned table sharded by site, where an update rewrites only the affected shards.

    v00000002/rows/bundle=.../  the shards written by this version, many per file
    v00000002/index/            a mapping from every shard of the table to its folder

The file count scales with the size of the table, not the number of sites. A rewritten shard's old
rows stay in their original file, visible only to readers of older versions.
Versions are published atomically, so a reader sees all of an update or none of it.
"""

from __future__ import annotations

import posixpath
from collections import Counter
from collections.abc import Collection, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forumflow.sources.storage import VersionedFolder, empty_dataframe

# Sites are hashed into this many shards, so few sites share one while the index size stays bounded.
NUM_SHARDS = 2**16

# Number of consecutive shards that share a folder.
SHARDS_PER_BUNDLE = 2**10

# Maximum number of versions that a bundle can span, which bounds the stale rows in a scan.
MAX_LAYERS = 4

_INDEX_SCHEMA = "shard bigint, version string, folder string"


class _PartitionLocation(NamedTuple):
    """The version that stores a shard, and the subfolder under that version's ``rows``."""

    version: str
    folder: str


def site_shard() -> Column:
    """Return the shard ID of the row's ``site``."""
    return F.pmod(F.xxhash64("site"), F.lit(NUM_SHARDS))


class SiteTable(VersionedFolder):
    """A sharded table with a fixed schema, which must include a ``site`` column."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        super().__init__(spark, root)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def versions(self) -> list[int]:
        """Return the published version numbers, ascending. Version 0 denotes the empty table."""
        return sorted(self.published())

    def rewritten(self, since: int, until: int) -> set[int]:
        """Return the shards that were written or cleared between two versions."""
        return {
            shard
            for shard, _ in self._index(since).items() ^ self._index(until).items()
        }

    def read(
        self, shards: Collection[int] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the current or given version, optionally restricted to ``shards``."""
        index = self._index(version)
        shard_ids = sorted(index if shards is None else index.keys() & shards)
        if not shard_ids:
            return empty_dataframe(self.spark, self._schema)
        locations = {shard: index[shard] for shard in shard_ids}
        folders = [
            f"{self.root}/{loc.version}/rows/{loc.folder}"
            for loc in sorted(set(locations.values()))
        ]
        file_schema = StructType([*self._schema]).add("shard", "long")
        rows = self.spark.read.schema(file_schema).parquet(*folders)
        index_df = self._listed(locations)
        # This range enables Parquet data skipping. Files in single-shard folders lack the column.
        in_range = (
            rows["shard"].between(shard_ids[0], shard_ids[-1]) | rows["shard"].isNull()
        )
        relative_path = F.substring_index("_metadata.file_path", "/", -4)
        matches_index = (site_shard() == index_df["shard"]) & relative_path.startswith(
            index_df["version"]
        )
        return (
            rows.filter(in_range)
            .join(F.broadcast(index_df), matches_index, "left_semi")
            .drop("shard")
        )

    def rewrite(self, rows: DataFrame, shards: Collection[int] = ()) -> None:
        """Overwrite the shards present in ``rows``, and clear the rest of ``shards``.

        If ``shards`` is not empty, it must include every shard present in ``rows``.
        """
        index, observation = self._index(), Observation()
        if shards_to_compact := _get_shards_to_compact(index, set(shards)):
            rows = rows.unionByName(self.read(shards_to_compact))
        partitioned = (
            rows.withColumn("shard", site_shard())
            .withColumn("bundle", F.floor(F.col("shard") / SHARDS_PER_BUNDLE))
            .hint("rebalance", "bundle")
            .observe(observation, F.collect_set("shard").alias("shards"))
            .sortWithinPartitions("bundle", "shard")
        )
        with self.publish() as folder:
            partitioned.write.partitionBy("bundle").parquet(f"{folder}/rows")
            index = {shard: index[shard] for shard in index.keys() - shards}
            for shard in observation.get["shards"]:
                index[shard] = _PartitionLocation(
                    posixpath.basename(folder), f"bundle={_get_bundle_id(shard)}"
                )
            self._listed(index).coalesce(1).write.parquet(f"{folder}/index")

    def _index(self, version: int | None = None) -> dict[int, _PartitionLocation]:
        """Load each shard's location. Entries without a folder default to ``shard=<id>``."""
        if version == 0:
            return {}
        folder = self.current() if version is None else self.published()[version]
        reader = self.spark.read.schema(_INDEX_SCHEMA)
        entries = reader.parquet(f"{folder}/index").collect() if folder else []
        return {
            shard: _PartitionLocation(name, subfolder or f"shard={shard}")
            for shard, name, subfolder in entries
        }

    def _listed(self, index: Mapping[int, _PartitionLocation]) -> DataFrame:
        columns = {
            name: [getattr(loc, name) for loc in index.values()]
            for name in _PartitionLocation._fields
        }
        return self.spark.createDataFrame(
            pa.table({"shard": list(index), **columns}), _INDEX_SCHEMA
        )


def _get_bundle_id(shard: int) -> int:
    return shard // SHARDS_PER_BUNDLE


def _get_shards_to_compact(
    index: Mapping[int, _PartitionLocation], shards: set[int]
) -> set[int]:
    """Return the extra shards to rewrite with ``shards`` so that no bundle exceeds ``MAX_LAYERS``."""
    affected_bundles = set(map(_get_bundle_id, shards))
    other_shards = [
        shard
        for shard in index.keys() - shards
        if _get_bundle_id(shard) in affected_bundles
    ]
    layer_counts = Counter(
        bundle
        for bundle, _ in {(_get_bundle_id(s), index[s].version) for s in other_shards}
    )
    return {
        shard
        for shard in other_shards
        if layer_counts[_get_bundle_id(shard)] >= MAX_LAYERS
    }

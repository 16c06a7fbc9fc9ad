"""Skew-tolerant comparison of each bucket's probes with its index entries.

The entries and probes of a skewed bucket are hash-partitioned into strips, and each bounded-size tile pairs one entry
strip with one probe strip. The number of tiles is quadratic in the bucket size. However, a very large (hot) bucket is
mostly a single cluster of near duplicates, and fingerprints already known to share a component need not be compared.
Each probe in a hot bucket is therefore first compared with a single strip, which connects most of the bucket into a
core component. Only the pairs with at least one side outside that core are then tiled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, expr, least, struct

from clickloom.llm.components import MEMBERSHIP_SCHEMA, UnionFind, connected_components
from clickloom.llm.texts import chunk_by_size
from clickloom.plans.lookup import lookup_join
from clickloom.plans.storage import materialize
from clickloom.plans.workers import settle_worker, ship_package

_PAIRS_PER_CHUNK = 1 << 19


@dataclass(frozen=True)
class Tiling:
    """Finds connected components from ``(bucket, probe, fingerprint)`` rows. Only ``max_distance`` affects the result.

    A strip holds about ``tile_rows`` rows. Core pruning applies to hot buckets, which have more than ``core_strips``
    strips on both the entry and the probe side.
    """

    max_distance: int
    tile_rows: int
    core_strips: int = 8

    def components(self, buckets_df: DataFrame) -> DataFrame:
        """Return each fingerprint that matches another as ``node``, with its component's ``root``."""
        tiles_df, known_components_df = self.tiles(buckets_df)
        forests_df = self._forests(tiles_df)
        return connected_components(
            forests_df
            if known_components_df is None
            else forests_df.unionByName(known_components_df)
        )

    def tiles(self, buckets_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows of each ``tile`` that remains to be compared, and the components already found, if any."""
        skewed_buckets_df = self._crowded(buckets_df)
        hot_buckets_df = skewed_buckets_df.filter(
            least("entry_strips", "probe_strips") > self.core_strips
        )
        if hot_buckets_df.isEmpty():
            return _build_all_pairs_tiles(buckets_df, skewed_buckets_df), None
        flagged_df = lookup_join(
            buckets_df,
            hot_buckets_df.selectExpr(
                "bucket", "greatest(entry_strips, probe_strips) AS strips"
            ),
            ["bucket"],
        )
        hot_rows_df = materialize(flagged_df.filter("strips IS NOT NULL"))
        known_components_df = connected_components(
            self._forests(_assign_single_tiles(hot_rows_df))
        )
        remaining_df = (
            flagged_df.filter("strips IS NULL")
            .drop("strips")
            .unionByName(_prune_core_pairs(hot_rows_df, known_components_df))
        )
        return (
            _build_all_pairs_tiles(remaining_df, self._crowded(remaining_df)),
            known_components_df,
        )

    def _crowded(self, buckets_df: DataFrame) -> DataFrame:
        side_filters = {"entry_strips": ~col("probe"), "probe_strips": col("probe")}
        return materialize(
            buckets_df.groupBy("bucket")
            .agg(
                *(
                    ceil(count_if(condition) / self.tile_rows).alias(name)
                    for name, condition in side_filters.items()
                )
            )
            .filter("entry_strips > 1 OR probe_strips > 1")
        )

    def _forests(self, tiles_df: DataFrame) -> DataFrame:
        def build_spanning_forests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            settle_worker()
            return (
                _verify_candidates(batch, self.max_distance)
                for batch in _rebatch_by_tile(batches)
            )

        ship_package(tiles_df.sparkSession)
        return (
            tiles_df.repartition("tile")
            .sortWithinPartitions("tile")
            .mapInArrow(build_spanning_forests, MEMBERSHIP_SCHEMA)
        )


def _build_all_pairs_tiles(
    buckets_df: DataFrame, skewed_buckets_df: DataFrame
) -> DataFrame:
    """Replicate rows into tiles so that every probe shares a tile with every entry in its bucket."""
    return (
        lookup_join(buckets_df, skewed_buckets_df, ["bucket"])
        .fillna(1, ["entry_strips", "probe_strips"])
        .filter("entry_strips > 0 AND probe_strips > 0")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), IF(probe, probe_strips, entry_strips)) AS own",
            "explode(sequence(0, IF(probe, entry_strips, probe_strips) - 1)) AS met",
        )
        .selectExpr(
            "xxhash64(bucket, IF(probe, own, met), IF(probe, met, own)) AS tile",
            "probe",
            "fingerprint",
        )
    )


def _assign_single_tiles(hot_rows_df: DataFrame) -> DataFrame:
    """Assign each row to a single tile.

    A fingerprint's probe and entry rows are hashed independently, which connects components across tiles.
    """
    tile_expr = (
        "xxhash64(bucket, pmod(xxhash64(bucket, fingerprint, probe), strips)) AS tile"
    )
    return hot_rows_df.selectExpr(tile_expr, "probe", "fingerprint")


def _prune_core_pairs(
    hot_rows_df: DataFrame, known_components_df: DataFrame
) -> DataFrame:
    """Split each bucket into two that cover all of its pairs except those within its core (largest known component).

    Probes outside the core are still compared with all entries. Probes inside it move to a new bucket that contains
    only the entries outside the core.
    """
    with_roots_df = materialize(
        lookup_join(
            hot_rows_df,
            known_components_df.toDF("fingerprint", "root"),
            ["fingerprint"],
        )
    )
    component_sizes_df = (
        with_roots_df.filter("root IS NOT NULL").groupBy("bucket", "root").count()
    )
    cores_df = materialize(
        component_sizes_df.groupBy("bucket").agg(
            F.max(struct("count", "root"))["root"].alias("core")
        )
    )
    flagged_df = lookup_join(with_roots_df, cores_df, ["bucket"]).withColumn(
        "inside", expr("coalesce(root = core, false)")
    )
    retained_df = flagged_df.filter("NOT (probe AND inside)").select(
        "bucket", "probe", "fingerprint"
    )
    rebucketed_df = flagged_df.filter("probe = inside").selectExpr(
        "xxhash64(bucket) AS bucket", "probe", "fingerprint"
    )
    return retained_df.unionByName(rebucketed_df)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by tile so that no tile spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        tile_ids = combined["tile"].to_numpy()
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _verify_candidates(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare each probe with the entries in its tile, in bounded chunks, and merge the matches using union-find."""
    tile_ids = batch["tile"].to_numpy()
    is_probe = batch["probe"].to_numpy(zero_copy_only=False)
    nodes, node_indices = np.unique(
        batch["fingerprint"].to_numpy(), return_inverse=True
    )
    entries = node_indices[~is_probe]
    probes = node_indices[is_probe]
    fingerprints = nodes.view(np.uint64)
    entry_starts = np.searchsorted(tile_ids[~is_probe], tile_ids[is_probe])
    entry_counts = (
        np.searchsorted(tile_ids[~is_probe], tile_ids[is_probe], side="right")
        - entry_starts
    )
    union_find = UnionFind(nodes)
    for chunk in chunk_by_size(entry_counts, _PAIRS_PER_CHUNK):
        chunk_counts = entry_counts[chunk]
        left = probes[chunk].repeat(chunk_counts)
        right = entries[
            np.arange(len(left))
            + (entry_starts[chunk] - chunk_counts.cumsum() + chunk_counts).repeat(
                chunk_counts
            )
        ]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        union_find.link(left[is_match], right[is_match])
    return union_find.memberships()

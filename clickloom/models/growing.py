"""Distributed training of a single decision tree on Spark, based on Panda et al. 2009 ("PLANET").

Large nodes are split level by level, using histograms aggregated by node in a shuffle. Once a node's rows fit in one
task, they are shuffled to that task, which builds the entire subtree locally. The number of passes therefore does not
grow with the node count of a deep tree, and only the few large nodes are collected to the driver. Binning,
information gain and tie-breaking follow Spark ML.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_prepend, col, posexplode

from clickloom.functions.arrow import from_binary, to_binary
from clickloom.models.splitting import (
    NODES_SCHEMA,
    SPLIT_DTYPE,
    Splitter,
    route_to_nodes,
    compute_quantile_thresholds,
)
from clickloom.models.tuning import FeatureRows
from clickloom.plans.parameters import sum_by_index
from clickloom.plans.storage import ScratchTable
from clickloom.plans.workers import settle_worker, ship_package
from clickloom.session import BRANCH_ROWS

_MAX_DEPTH = 30
_MIN_SAMPLE_ROWS = 10_000
# The seed Spark ML uses to sample rows for binning when the estimator's seed is 42.
_SAMPLE_SEED = 444_206_279
# Building a subtree of this many rows locally is faster than another pass over the table.
_FAST_SUBTREE_ROWS = 16_384
# Bytes of binned rows per histogram task. The rows are so compact that startup overhead would dominate a smaller task.
_HISTOGRAM_BYTES = 16 << 20
_PACKED_SCHEMA = "id BIGINT, packed BINARY"


def grow_tree(
    train: DataFrame,
    size: int,
    classes: int | None,
    impurity: str,
    depth: int,
    bins: int,
) -> DataFrame:
    """Fit a tree on ``size`` materialized rows of ``label``, ``indicator`` and ``features``; return its stored nodes."""
    if impurity not in (("gini", "entropy") if classes else ("variance",)):
        raise ValueError(f"the impurity {impurity!r} does not suit these labels")
    if not (0 <= depth <= _MAX_DEPTH and bins >= 2):
        raise ValueError(
            f"a tree needs a depth from 0 to {_MAX_DEPTH} and at least two bins"
        )
    if not size:
        raise ValueError("there are no rows to fit")
    spark = train.sparkSession
    ship_package(spark)
    splitter = Splitter(
        impurity,
        classes,
        depth,
        _compute_split_thresholds(train, size, min(bins, size)),
    )
    parallelism = spark.sparkContext.defaultParallelism
    max_subtree_rows = min(
        BRANCH_ROWS.of(spark), max(_FAST_SUBTREE_ROWS, 2 * size // parallelism)
    )

    def bin_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = FeatureRows.of(batch["indicator"], batch["features"])
            rows = splitter.binned(
                features, batch["label"].to_numpy(zero_copy_only=False)
            )
            yield _packed(np.zeros(len(rows), np.int64), rows)

    def route_to_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (_unpack_rows(batch, splitter.row_type) for batch in batches):
            node_ids = route_to_nodes(rows, top_splits)
            in_subtree = ~np.isin(node_ids, top_splits["id"])
            yield _packed(node_ids[in_subtree], rows.compress(in_subtree))

    def build_subtree(root_key: tuple[pa.Scalar], packed: pa.Table) -> pa.Table:
        return splitter.nodes(
            splitter.branch(
                root_key[0].as_py(), _unpack_rows(packed, splitter.row_type)
            ),
            root_key[0].as_py(),
        )

    binned_df = train.mapInArrow(bin_features, _PACKED_SCHEMA).persist()
    try:
        coalesced_df = binned_df.coalesce(
            1 + size * splitter.row_type.itemsize // _HISTOGRAM_BYTES
        )
        if size > max_subtree_rows:
            # Binning is the expensive pass, so materialize the cache at full parallelism before the coalesced reads.
            binned_df.count()
        top_splits = _split_large_nodes(coalesced_df, splitter, size, max_subtree_rows)
        routed_df = (
            binned_df.mapInArrow(route_to_subtrees, _PACKED_SCHEMA)
            if len(top_splits)
            else binned_df
        )
        by_subtree = routed_df.repartition(
            1 + 2 * size // max_subtree_rows, "id"
        ).groupBy("id")
        nodes_df = by_subtree.applyInArrow(build_subtree, NODES_SCHEMA)
        return ScratchTable(
            (
                nodes_df.union(spark.createDataFrame(splitter.nodes(top_splits)))
                if len(top_splits)
                else nodes_df
            ),
            "tree",
        ).rows
    finally:
        binned_df.unpersist()


def _compute_split_thresholds(
    train: DataFrame, size: int, bins: int
) -> list[np.ndarray]:
    """Compute :class:`Splitter` thresholds as Spark ML does, from quantiles of ``max(bins², 10,000)`` sampled rows."""
    spark = train.sparkSession
    fraction = min(1.0, max(bins * bins, _MIN_SAMPLE_ROWS) / size)
    num_indicators, num_dense = train.selectExpr(
        "indicator.width", "size(features)"
    ).first()
    if fraction < 1:
        # Only the JVM sampler selects the same rows as Spark ML.
        sampled_rdd = train._jdf.javaRDD().sample(False, fraction, _SAMPLE_SEED)
        train = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, train._jdf.schema()),
            spark,
        )

    def compute_feature_thresholds(
        feature: tuple[pa.Scalar], group: pa.Table
    ) -> pa.Table:
        quantiles = compute_quantile_thresholds(
            *np.unique(group["value"].to_numpy(), return_counts=True),
            fraction * size,
            bins,
        )
        return pa.table(
            {
                "feature": pa.array(feature, pa.int32()),
                "thresholds": [np.append(quantiles, np.inf)],
            }
        )

    values_df = train.select(
        "indicator", posexplode(array_prepend("features", col("indicator.value")))
    ).selectExpr(
        "int(IF(pos = 0, indicator.position, indicator.width + pos - 1)) AS feature",
        "col AS value",
    )
    by_feature = values_df.filter("value != 0").groupBy("feature")
    thresholds_by_feature = dict(
        by_feature.applyInArrow(
            compute_feature_thresholds, "feature INT, thresholds ARRAY<DOUBLE>"
        ).collect()
    )
    all_thresholds = [
        thresholds_by_feature.get(feature, [np.inf])
        for feature in range(num_indicators + num_dense)
    ]
    return [
        np.array(
            [np.inf, *(thresholds[0] for thresholds in all_thresholds[:num_indicators])]
        ),
        *map(np.array, all_thresholds[num_indicators:]),
    ]


def _split_large_nodes(
    binned_df: DataFrame, splitter: Splitter, size: int, max_subtree_rows: int
) -> np.ndarray:
    """Return the splits of all nodes with more than ``max_subtree_rows`` rows, in ascending id order."""
    top_splits = np.empty(0, SPLIT_DTYPE)
    node_ids = np.array([0])
    node_sizes = np.array([size])
    while (node_sizes > max_subtree_rows).any():
        level_splits = _split_level(
            binned_df, splitter, top_splits, node_ids[node_sizes > max_subtree_rows]
        )
        top_splits = np.append(top_splits, level_splits)
        internal_nodes = level_splits[level_splits["column"] >= 0]
        node_ids = (2 * internal_nodes["id"][:, None] + [1, 2]).ravel()
        node_sizes = np.column_stack(
            [
                internal_nodes["left_rows"],
                internal_nodes["rows"] - internal_nodes["left_rows"],
            ]
        ).ravel()
    return top_splits


def _split_level(
    binned_df: DataFrame, splitter: Splitter, top: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Find the best splits for the nodes ``ids``, which are children of nodes in ``top``, in one pass over the rows."""
    bin_offsets = np.cumsum([0, *map(len, splitter.thresholds)])
    entry_dtype = np.dtype(
        [("place", np.int64), ("sums", float, (splitter.classes or 3,))]
    )

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = []
        for rows in (_unpack_rows(batch, splitter.row_type) for batch in batches):
            node_ids = route_to_nodes(rows, top)
            in_level = np.isin(node_ids, ids)
            histograms = splitter.histograms(
                rows.compress(in_level),
                np.searchsorted(ids, node_ids[in_level]),
                len(ids),
            )
            for (start, end), (indices, sums) in zip(
                itertools.pairwise(bin_offsets), histograms
            ):
                partial_sums.append(
                    (
                        indices // (end - start) * bin_offsets[-1]
                        + start
                        + indices % (end - start),
                        sums,
                    )
                )
            partial_sums = [sum_by_index(*map(np.concatenate, zip(*partial_sums)))]
        for flat_indices, sums in partial_sums:
            entries = np.empty(len(flat_indices), entry_dtype)
            entries["place"], entries["sums"] = flat_indices % bin_offsets[-1], sums
            yield _packed(flat_indices // bin_offsets[-1], entries)

    def find_best_split(node_key: tuple[pa.Scalar], packed: pa.Table) -> pa.Table:
        entries = _unpack_rows(packed, entry_dtype)
        sums = np.stack(
            [
                np.bincount(entries["place"], stat, bin_offsets[-1])
                for stat in entries["sums"].T
            ],
            1,
        )
        histograms = (
            (np.flatnonzero(hist.any(1)), hist[hist.any(1)])
            for hist in np.split(sums, bin_offsets[1:-1])
        )
        return pa.table(
            {
                "split": to_binary(
                    splitter.best_splits(ids[[node_key[0].as_py()]], histograms)[None]
                )
            }
        )

    num_partitions = min(
        len(ids), binned_df.sparkSession.sparkContext.defaultParallelism
    )
    by_node = (
        binned_df.mapInArrow(build_histograms, _PACKED_SCHEMA)
        .repartition(num_partitions, "id")
        .groupBy("id")
    )
    splits = by_node.applyInArrow(find_best_split, "split BINARY").toArrow()["split"]
    return np.sort(from_binary(splits, SPLIT_DTYPE, 1).ravel(), order="id")


def _packed(ids: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Group records by id and serialize each group to bytes, returning one row per distinct id."""
    order = np.argsort(ids, kind="stable")
    unique_ids, starts = np.unique(ids[order], return_index=True)
    payloads = [group.tobytes() for group in np.split(records.take(order), starts)[1:]]
    return pa.record_batch(
        {"id": unique_ids, "packed": pa.array(payloads, pa.binary())}
    )


def _unpack_rows(rows: pa.Table | pa.RecordBatch, kind: np.dtype) -> np.ndarray:
    settle_worker()
    return np.frombuffer(
        b"".join(payload.as_buffer() for payload in rows["packed"]), kind
    )

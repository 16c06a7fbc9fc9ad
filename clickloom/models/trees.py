"""Decision tree training over a hyperparameter grid.

Trees are grown greedily from the root, so a shallow tree is a truncation of a deeper one with the same impurity and
bins. Trials that differ only in depth can therefore share one fit.
"""

from __future__ import annotations

import time
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    expr,
    monotonically_increasing_id,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from clickloom.functions.arrow import to_list_array
from clickloom.models.growing import grow_tree
from clickloom.models.splitting import NODES_SCHEMA
from clickloom.models.tuning import (
    FeatureRows,
    LocalModel,
    Model,
    Trial,
    explode_predictions,
)
from clickloom.plans.fitting import laid_out, side_by_side
from clickloom.plans.lookup import measure_size_bytes
from clickloom.plans.storage import Location, materialize
from clickloom.plans.workers import ship_package
from clickloom.session import BRANCH_ROWS, BROADCAST_BYTES
from clickloom.sources.output import new_version, require_latest_version


@dataclass(frozen=True)
class Tree(LocalModel):
    """An in-memory node table, sorted by id and traversed down to ``depth``. Rows at or below a threshold go left."""

    nodes: pa.Table
    depth: int

    def predict_rows(self, rows: FeatureRows) -> np.ndarray:
        return self.nodes["prediction"].to_numpy()[self.walk(rows)]

    def walk(self, rows: FeatureRows) -> np.ndarray:
        """Traverse the tree and return the table index of each row's terminal node."""
        ids, feature, threshold, left, right = (
            self.nodes[name].to_numpy()
            for name in ("id", "feature", "threshold", "left", "right")
        )
        active_rows = np.arange(len(rows.dense))
        node_idx = np.zeros(len(rows.dense), np.int32)
        for _ in range(self.depth):
            active_rows = active_rows[feature[node_idx[active_rows]] >= 0]
            nodes = node_idx[active_rows]
            child_ids = np.where(
                rows.at(active_rows, feature[nodes]) <= threshold[nodes],
                left[nodes],
                right[nodes],
            )
            node_idx[active_rows] = np.searchsorted(ids, child_ids)
        return node_idx

    def predict(self, df: DataFrame) -> DataFrame:
        if self.nodes.nbytes <= BROADCAST_BYTES.of(df.sparkSession):
            return super().predict(df)
        return DistributedTree(
            materialize(df.sparkSession.createDataFrame(self.nodes)), self.depth
        ).predict(df)

    def save(self, folder: Location) -> None:
        DistributedTree(
            folder.spark.createDataFrame(self.nodes).coalesce(1), self.depth
        ).save(folder)

    @staticmethod
    def load(folder: Location) -> Tree | DistributedTree:
        version = require_latest_version(folder)
        nodes_df = folder.spark.read.schema(NODES_SCHEMA).parquet(version.folder.path)
        return DistributedTree(nodes_df, version.note["depth"]).local_if_small()


@dataclass(frozen=True)
class DistributedTree(Model):
    """A tree too large to collect to the driver.

    Rows are routed through the broadcast top levels, then cogrouped with their subtree in one shuffle.
    """

    nodes: DataFrame
    depth: int

    def local_if_small(self, num_trees: int = 1) -> Tree | DistributedTree:
        """Collect the tree if ``num_trees`` trees of its size fit in one broadcast; otherwise return it unchanged."""
        fits_broadcast = num_trees * measure_size_bytes(
            self.nodes
        ) <= BROADCAST_BYTES.of(self.nodes.sparkSession)
        return (
            Tree(self.nodes.toArrow().sort_by("id"), self.depth)
            if fits_broadcast
            else self
        )

    @property
    def shared_pass(self) -> Hashable:
        return id(self.nodes)

    def predict(self, df: DataFrame) -> DataFrame:
        return self.predict_together({0: self}, df).drop("model_no")

    def predict_together(
        self, models: Mapping[int, DistributedTree], df: DataFrame
    ) -> DataFrame:
        spark = df.sparkSession
        depths = [model.depth for model in models.values()]
        ship_package(spark)
        # Treat subtree roots as leaves when traversing the top levels.
        top_df = self.nodes.where("branch IS NULL OR id = branch")
        top_df = top_df.withColumn("feature", expr("IF(branch IS NULL, feature, -1)"))
        top_broadcast = spark.sparkContext.broadcast(top_df.toArrow().sort_by("id"))
        schema = StructType(
            [*df.schema, StructField("_predictions", ArrayType(DoubleType()))]
        )
        arrow_schema = to_arrow_schema(schema)

        @arrow_udf("INT")
        def route_rows(indicator: pa.Array, features: pa.Array) -> pa.Array:
            node_idx = Tree(top_broadcast.value, max(depths)).walk(
                FeatureRows.of(indicator, features)
            )
            return pa.array(top_broadcast.value["id"].to_numpy()[node_idx])

        def predict_subtree(rows: pa.Table, subtree: pa.Table) -> pa.Table:
            if not len(rows):
                return arrow_schema.empty_table()
            top_nodes = top_broadcast.value.filter(
                top_broadcast.value["branch"].is_null()
            )
            nodes = pa.concat_tables(
                [top_nodes, subtree.select(top_nodes.column_names)],
                promote_options="default",
            ).sort_by("id")
            features = FeatureRows.of(rows["_indicator"], rows["features"])
            predictions = np.column_stack(
                [Tree(nodes, depth).predict_rows(features) for depth in depths]
            )
            return (
                rows.append_column("_predictions", to_list_array(predictions))
                .select(arrow_schema.names)
                .cast(arrow_schema)
            )

        indicator, features = FeatureRows.columns(df)
        # The nondeterministic row id is safe to salt on because it is materialized before anything reads it.
        routing_cols = {
            "_indicator": indicator,
            "_at": route_rows(indicator, features),
            "_row": monotonically_increasing_id(),
        }
        routed_df = materialize(df.withColumns(routing_cols))
        # Salt the rows and replicate skewed subtrees so that no task has to hold all of a hot subtree's rows.
        replica_counts = ceil(count("*") / BRANCH_ROWS.of(spark)).alias("_copies")
        replica_counts = broadcast(routed_df.groupBy("_at").agg(replica_counts))
        salted_df = routed_df.join(replica_counts, "_at").withColumn(
            "_copy", expr("pmod(xxhash64(_row), _copies)")
        )
        subtrees_df = self.nodes.join(
            replica_counts.toDF("branch", "_copies"), "branch"
        )
        subtrees_df = subtrees_df.selectExpr(
            "*", "explode(sequence(0L, _copies - 1)) AS _copy"
        )
        scored_df = (
            salted_df.groupBy("_at", "_copy")
            .cogroup(subtrees_df.groupBy("branch", "_copy"))
            .applyInArrow(predict_subtree, schema)
        )
        return explode_predictions(scored_df, col("_predictions"), list(models)).drop(
            "_predictions"
        )

    def save(self, folder: Location) -> None:
        with new_version(folder, {"depth": self.depth}) as target:
            self.nodes.write.parquet(target.path)


def fit_trees(
    examples_df: DataFrame,
    key: str,
    num_classes: int | None,
    param_grid: Sequence[Mapping],
    time_separately: bool = False,
) -> list[Trial]:
    """Fit a tree for each set of ``impurity``, ``max_depth`` and ``max_bins``; regression if ``num_classes`` is None.

    ``examples_df`` has ``label``, ``features`` and an optional ``indicator``; all features are treated as continuous.
    Fits run concurrently, and trials that share a fit split its time by depth. With ``time_separately``, distinct
    trials are fitted sequentially and independently, so each duration reflects the cost of its own parameters.
    """
    spark = examples_df.sparkSession
    num_rows = examples_df.count()
    input_df = examples_df.select(key, "label", *FeatureRows.columns(examples_df))
    train_df = materialize(laid_out(input_df, key, num_rows)).selectExpr(
        "double(label) AS label",
        "indicator",
        "CAST(features AS ARRAY<DOUBLE>) AS features",
    )

    def get_fit_key(params: Mapping) -> tuple:
        impurity = params.get("impurity", "gini" if num_classes else "variance")
        return (
            impurity,
            params["max_bins"],
            params["max_depth"] if time_separately else None,
        )

    def fit_tree(fit_key: tuple) -> tuple[Tree | DistributedTree, float]:
        start_time = time.monotonic()
        depth = max(
            params["max_depth"]
            for params in param_grid
            if get_fit_key(params) == fit_key
        )
        nodes_df = grow_tree(
            train_df, num_rows, num_classes, fit_key[0].lower(), depth, fit_key[1]
        )
        seconds = time.monotonic() - start_time
        return DistributedTree(nodes_df, depth).local_if_small(len(fit_keys)), seconds

    fit_keys = list(dict.fromkeys(map(get_fit_key, param_grid)))
    fits = (
        list(map(fit_tree, fit_keys))
        if time_separately
        else side_by_side(spark, fit_tree, fit_keys)
    )
    trials = []
    for params in param_grid:
        fit_idx = fit_keys.index(get_fit_key(params))
        tree, seconds = fits[fit_idx]
        if not time_separately:
            total_levels = sum(
                1 + other["max_depth"]
                for other in param_grid
                if get_fit_key(other) == get_fit_key(params)
            )
            seconds *= (1 + params["max_depth"]) / total_levels
        trials.append(
            Trial(
                params, replace(tree, depth=params["max_depth"]), seconds, fit_idx + 1
            )
        )
    return trials

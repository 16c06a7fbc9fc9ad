"""Explicit-feedback matrix factorization by alternating least squares.

Ratings are rows of ``user_id, item_id, rating`` with 64-bit ids. The L2 penalty on each user or item vector is scaled
by its number of ratings. An entity's normal equations are sums over its ratings, so a hot key is salted across many
blocks and the partial sums are combined. Initialization is deterministic given the ids, and items are solved before
users. Data size only determines whether vectors are broadcast or joined, which does not affect the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, xxhash64

from clickloom.functions.arrow import to_matrix
from clickloom.functions.vectors import dot
from clickloom.operators.topk import find_top_k_matches
from clickloom.plans.blocks import KEYS_COL, Blocks
from clickloom.plans.lookup import lookup_join
from clickloom.plans.parameters import (
    LocalVectors,
    UpdateRule,
    RandomNormalInitializer,
    BlockUpdate,
    VectorStore,
    sum_by_index,
)
from clickloom.plans.storage import Location, materialize, spread
from clickloom.sources.output import new_version, require_latest_version

_FACTORS_SCHEMA = "side STRING, id BIGINT, factors ARRAY<DOUBLE>"


@dataclass(frozen=True)
class FactorModel:
    """A fitted ALS model. ``factors`` has one row of ``side, id, factors`` per user and per item."""

    factors: DataFrame
    rank: int

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        rank: int = 10,
        iterations: int = 10,
        penalty: float = 0.01,
        seed: int = 42,
        pairs_per_share: int = 1024,
    ) -> FactorModel:
        """Fit the model, salting each entity's user-item pairs across blocks in groups of about ``pairs_per_share``."""
        if min(rank, iterations, pairs_per_share) < 1 or penalty <= 0:
            raise ValueError(
                "rank, iterations, penalty and pairs_per_share must be positive"
            )
        aggregations = (
            count("*").alias("n"),
            F.sum("rating").cast("double").alias("total"),
        )
        pairs = materialize(ratings.groupBy("user_id", "item_id").agg(*aggregations))
        build_blocks = partial(
            _partition_ratings, pairs, pairs.count(), pairs_per_share
        )
        initializer = RandomNormalInitializer((rank**-0.5,) * rank, seed, np.float64)
        update_rule = UpdateRule(
            partial(_solve_factors, penalty),
            initializer,
            1 + rank + rank * (rank + 1) // 2,
        )
        with build_blocks("item", "user") as item_blocks, build_blocks(
            "user", "item"
        ) as user_blocks:
            vectors = VectorStore.for_training([item_blocks, user_blocks], update_rule)
            for blocks in [item_blocks, user_blocks] * iterations:
                vectors, _ = vectors.step(
                    blocks, partial(_compute_normal_equations, initializer), update_rule
                )
        entities = pairs.selectExpr(
            "stack(2, 'user', user_id, 'item', item_id) AS (side, id)"
        ).distinct()
        factors = entities.withColumn("key", xxhash64("side", "id")).join(
            vectors.table(), "key"
        )
        return cls(
            materialize(factors.selectExpr("side", "id", "vector AS factors")), rank
        )

    def side(self, side: str) -> DataFrame:
        """Return ``(user_id, user_factors)`` or ``(item_id, item_factors)``, depending on ``side``."""
        return self.factors.filter(col("side") == side).selectExpr(
            f"id AS {side}_id", f"factors AS {side}_factors"
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows with ``user_id`` and ``item_id``; null if either id is unknown to the model."""
        for side in ("user", "item"):
            pairs = lookup_join(
                pairs, self.side(side), [f"{side}_id"], costly_rows=True
            )
        prediction = expr(dot("user_factors", "item_factors", self.rank))
        return pairs.withColumn("prediction", prediction).drop(
            "user_factors", "item_factors"
        )

    def recommend_items(self, k: int, users: DataFrame | None = None) -> DataFrame:
        """Return the top ``k`` items as ``(user_id, rank, item_id, score)`` for all or the given users, rated or not."""
        return self._best("user", "item", k, users)

    def recommend_users(self, k: int, items: DataFrame | None = None) -> DataFrame:
        """Return the top ``k`` users as ``(item_id, rank, user_id, score)`` for all or the given items."""
        return self._best("item", "user", k, items)

    def _best(
        self, query_side: str, candidate_side: str, k: int, query_ids: DataFrame | None
    ) -> DataFrame:
        queries = self.side(query_side)
        queries = (
            spread(queries)
            if query_ids is None
            else queries.join(query_ids, f"{query_side}_id", "left_semi")
        )
        matches = find_top_k_matches(queries, self.side(candidate_side), self.rank, k)
        return matches.toDF(f"{query_side}_id", "rank", f"{candidate_side}_id", "score")

    def save(self, directory: Location) -> None:
        """Save the model. Raises ``FileExistsError`` if the directory already contains one."""
        with new_version(directory, {"rank": self.rank}, only=True) as target:
            self.factors.write.partitionBy("side").parquet(target.path)

    @classmethod
    def load(cls, directory: Location) -> FactorModel:
        """Load a saved model. Raises ``FileNotFoundError`` if the directory contains no committed model."""
        version = require_latest_version(directory)
        factors = directory.spark.read.schema(_FACTORS_SCHEMA).parquet(
            version.folder.path
        )
        return cls(factors.select("side", "id", "factors"), version.note["rank"])


def _partition_ratings(
    pairs: DataFrame, size: int, pairs_per_share: int, solved_side: str, fixed_side: str
) -> Blocks:
    """Partition pairs into blocks by ``solved_side`` id and salt, so that each entity emits few partial sums."""
    id_col = f"{solved_side}_id"
    hot_keys = (
        pairs.groupBy(id_col)
        .agg(ceil(count("*") / pairs_per_share).alias("shares"))
        .filter("shares > 1")
    )
    salted_df = lookup_join(pairs, materialize(hot_keys), [id_col]).selectExpr(
        id_col,
        f"pmod(xxhash64({fixed_side}_id), coalesce(shares, 1)) AS share",
        f"array(xxhash64('{solved_side}', {id_col}), xxhash64('{fixed_side}', {fixed_side}_id)) AS {KEYS_COL}",
        "n",
        "total",
    )
    return Blocks(salted_df, [id_col, "share"], size)


def _compute_normal_equations(
    start: RandomNormalInitializer, block: pa.Table, vectors: LocalVectors
) -> BlockUpdate:
    """Compute partial sums per solved entity: rating count, right-hand side and the Gram matrix's upper triangle."""
    solved_keys, fixed_keys = to_matrix(block[KEYS_COL], 2).T
    unique_keys, inverse = np.unique(fixed_keys, return_inverse=True)
    fixed_factors = vectors.take(unique_keys, start).T.take(inverse, axis=1)
    counts = block["n"].to_numpy().astype(np.float64)
    group_starts = np.flatnonzero(np.append(True, solved_keys[1:] != solved_keys[:-1]))
    gram_terms = (
        fixed_factors[dim:] * (fixed_factors[dim] * counts)
        for dim in range(len(fixed_factors))
    )
    terms = (counts[None], fixed_factors * block["total"].to_numpy(), *gram_terms)
    return BlockUpdate(
        *sum_by_index(
            solved_keys[group_starts],
            np.vstack(
                [np.add.reduceat(term, group_starts, axis=1) for term in terms]
            ).T,
        )
    )


def _solve_factors(penalty: float, vectors: np.ndarray, sums: np.ndarray) -> np.ndarray:
    rank = vectors.shape[1]
    has_ratings = sums[:, 0] > 0
    counts, rhs, upper_triangles = np.hsplit(sums[has_ratings], [1, 1 + rank])
    rows, columns = np.triu_indices(rank)
    matrices = np.zeros((len(counts), rank, rank))
    matrices[:, rows, columns] = matrices[:, columns, rows] = upper_triangles
    matrices += penalty * counts[:, :, None] * np.eye(rank)
    vectors[has_ratings] = np.linalg.solve(matrices, rhs[:, :, None])[:, :, 0]
    return vectors

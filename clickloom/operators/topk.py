"""Exact top-k dot product search between two large vector tables, without a cross join.

A dot product is the product of the two norms and the cosine of the angle between the vectors. A group of candidates
with similar norms and directions therefore has a score upper bound, which lets a query prune it without scoring it.

1. Every query searches a broadcast shortlist of the candidates with the largest norms. If all candidates fit in the
   shortlist, no further steps are needed.
2. The remaining candidates are clustered into cells by direction, neighbouring cells are grouped into regions, and
   regions are split into chunks by norm. Bounds are checked per cell, where they are tight, but a query is shuffled
   to a chunk only once for all its cells. Hot chunks are replicated across several tasks.
3. A query whose results could still improve searches its nearest region first, which raises its k-th score, and then
   only the chunks whose upper bound is at least that score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from clickloom.functions.arrow import split_batches, to_list_array, to_matrix
from clickloom.functions.vectors import dot
from clickloom.plans.lookup import broadcast_if_small
from clickloom.plans.ordering import add_row_numbers
from clickloom.plans.storage import materialize
from clickloom.plans.workers import ship_package
from clickloom.session import BROADCAST_BYTES, SEARCH_CHUNK_ROWS

# Added to cosine upper bounds so that rounding errors never prune a true match.
_COSINE_TOLERANCE = 1e-6
_QUERY_BATCH_SIZE = 4096
_MAX_COSINES_PER_BATCH = 1 << 17
_LEAF_ROWS = 128
_CELLS_PER_CHUNK = 16
# Lower than _CELLS_PER_CHUNK so that a region with larger-than-average cells still fits in one chunk.
_CELLS_PER_REGION = 12
_CHUNK_KEYS = ["region", "chunk"]
_MATCHES_SCHEMA = "query_id BIGINT, ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>"


def find_top_k_matches(
    queries: DataFrame, candidates: DataFrame, dim: int, k: int
) -> DataFrame:
    """Return ``(query_id, rank, candidate_id, score)`` for each query's top ``k`` candidates; ties go to the smaller id.

    Both inputs have two columns: a unique BIGINT id and an ARRAY<DOUBLE> of ``dim`` finite values.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    ship_package(queries.sparkSession)
    queries = queries.toDF("query_id", "vector")
    candidates = candidates.toDF("id", "vector")
    chunk_rows = max(
        min(
            SEARCH_CHUNK_ROWS.of(queries.sparkSession),
            _vectors_per_broadcast(queries, dim),
        ),
        k,
    )
    if candidates.count() <= chunk_rows:
        all_candidates = candidates.toArrow()
        return _explode_ranked_matches(
            _search_shortlist(
                queries,
                _CandidateChunk.of(all_candidates, dim),
                np.sort(all_candidates["id"])[:k],
            )
        )

    norm_expr = f"sqrt({dot('vector', 'vector', dim)}) AS length"
    # Among duplicate vectors, only the k smallest ids can be in the top k.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    eligible = (
        candidates.withColumn("copy", duplicate_rank)
        .filter(f"copy <= {k}")
        .selectExpr("id", "vector", norm_expr)
    )
    ranked_by_norm = add_row_numbers(eligible, [desc("length"), "id"], "place")
    shortlist = ranked_by_norm.filter(f"place < {chunk_rows}").toArrow()
    smallest_ids = (
        candidates.select("id").orderBy("id").limit(k).toArrow()["id"].to_numpy()
    )
    shortlist_matches = materialize(
        _search_shortlist(queries, _CandidateChunk.of(shortlist, dim), smallest_ids)
    )

    remaining = ranked_by_norm.filter(f"place >= {chunk_rows}").drop("place")
    max_remaining_norm = float(np.min(shortlist["length"])) * (1 + _COSINE_TOLERANCE)
    pending = shortlist_matches.selectExpr(
        "query_id", "vector", f"scores[{k - 1}] AS floor", norm_expr
    )
    pending = pending.filter(
        (col("length") > 0) & (col("length") * max_remaining_norm >= col("floor"))
    )
    if pending.isEmpty() or remaining.isEmpty():
        return _explode_ranked_matches(shortlist_matches)
    index = _CellIndex.of(remaining, dim, chunk_rows)
    nearest_region_matches = index.search(index.route(pending, home=True), k)
    matches = materialize(
        _best(
            _explode_ranked_matches(
                shortlist_matches.drop("vector").unionByName(nearest_region_matches)
            ),
            k,
        )
    )
    thresholds = matches.filter(f"rank = {k}").selectExpr("query_id", "score AS floor")
    other_region_matches = index.search(
        index.route(pending.drop("floor").join(thresholds, "query_id"), home=False), k
    )
    return _best(matches.unionByName(_explode_ranked_matches(other_region_matches)), k)


def _vectors_per_broadcast(df: DataFrame, dim: int) -> int:
    return BROADCAST_BYTES.of(df.sparkSession) // (8 * (dim + 4))


def _best(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "candidate_id")
    )
    return matches.withColumn("rank", rank).filter(f"rank <= {k}")


def _explode_ranked_matches(matches: DataFrame) -> DataFrame:
    exploded = matches.selectExpr(
        "query_id", "scores", "posexplode(ids) AS (place, candidate_id)"
    )
    exploded = exploded.selectExpr(
        "query_id", "place + 1 AS rank", "candidate_id", "scores[place] + 0D AS score"
    )
    return exploded.filter("score > double('-inf')")


def _search_shortlist(
    queries: DataFrame, shortlist: _CandidateChunk, smallest_ids: np.ndarray
) -> DataFrame:
    """Add each query's top ``ids`` and ``scores``. All candidates tie for a zero vector, so it gets the smallest ids."""
    broadcast_shortlist = queries.sparkSession.sparkContext.broadcast(shortlist)
    dim = shortlist.width

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"], dim)
            is_zero = ~vectors.any(axis=1)
            ids, scores = broadcast_shortlist.value.search(
                vectors, np.where(is_zero, np.inf, -np.inf), len(smallest_ids)
            )
            ids[is_zero], scores[is_zero] = smallest_ids, 0.0
            yield _build_matches_batch(batch["query_id"], ids, scores).append_column(
                "vector", batch["vector"]
            )

    return queries.mapInArrow(
        search_batches, f"{_MATCHES_SCHEMA}, vector ARRAY<DOUBLE>"
    )


def _build_matches_batch(
    query_ids: pa.Array, ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "query_id": query_ids,
            "ids": to_list_array(ids),
            "scores": to_list_array(scores),
        }
    )


@dataclass(frozen=True)
class _CellIndex:
    """An index of candidates clustered into cells around sampled centroids, with cell regions and pruning bounds."""

    centres: np.ndarray
    regions: np.ndarray
    members: DataFrame
    cell_bounds: pa.Table
    bounds: DataFrame
    chunk_rows: int

    @classmethod
    def of(cls, candidates: DataFrame, dim: int, chunk_rows: int) -> _CellIndex:
        max_centroids = max(1, _vectors_per_broadcast(candidates, dim))
        fraction = min(
            1.0, _CELLS_PER_CHUNK / chunk_rows, max_centroids / candidates.count()
        )
        sample = (
            candidates.sample(fraction, seed=0)
            .select("vector")
            .limit(max_centroids)
            .toArrow()
        )
        groups = _partition_centroids(
            _normalize_vectors(
                np.vstack([to_matrix(sample["vector"], dim), np.ones((1, dim))])
            )
        )
        centroids = np.vstack(groups)
        regions = np.arange(len(groups)).repeat(list(map(len, groups)))

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells, cosines = _find_nearest_centroids(
                    to_matrix(batch["vector"], dim), centroids
                )
                with_cells = batch.append_column("cell", pa.array(cells)).append_column(
                    "cosine", pa.array(cosines)
                )
                yield with_cells.append_column("region", pa.array(regions[cells]))

        schema = f"{candidates.schema.toNullable().toDDL()}, cell BIGINT, cosine DOUBLE, region BIGINT"
        assigned = materialize(candidates.mapInArrow(assign_cells, schema))
        members = add_row_numbers(assigned, [desc("length"), "id"], "place", ["region"])
        members = members.selectExpr("*", f"place DIV {chunk_rows} AS chunk")
        norm_aggs = (
            F.max("length").alias("longest"),
            F.min("length").alias("shortest"),
        )
        cell_bounds = (
            assigned.groupBy("cell")
            .agg(F.min("cosine"), *norm_aggs)
            .toArrow()
            .sort_by("cell")
        )
        return cls(
            centroids,
            regions,
            members,
            cell_bounds,
            materialize(members.groupBy(_CHUNK_KEYS).agg(*norm_aggs)),
            chunk_rows,
        )

    def route(self, queries: DataFrame, home: bool) -> DataFrame:
        """Return one row per query and chunk that may contain a candidate scoring at least the query's ``floor``.

        If ``home`` is true, only the region of the query's nearest cell is considered; otherwise, all other regions are.
        """
        cells, min_cosines, max_norms, min_norms = (
            column.to_numpy() for column in self.cell_bounds.columns
        )
        centroids = self.centres[cells]
        cell_regions = self.regions[cells]
        regions, region_offsets = np.unique(cell_regions, return_index=True)

        def route_to_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, _rows_per_batch(centroids)):
                cosines = (
                    _normalize_vectors(to_matrix(batch["vector"], centroids.shape[1]))
                    @ centroids.T
                )
                max_projection = batch["length"].to_numpy()[
                    :, None
                ] * _cosine_upper_bound(cosines, min_cosines)
                probe_mask = (
                    np.maximum(max_projection * max_norms, max_projection * min_norms)
                    >= batch["floor"].to_numpy()[:, None]
                )
                probe_mask &= (
                    cell_regions == cell_regions[cosines.argmax(axis=1), None]
                ) == home
                max_projection = np.maximum.reduceat(
                    np.where(probe_mask, max_projection, -np.inf),
                    region_offsets,
                    axis=1,
                )
                query_idx, region_idx = np.nonzero(max_projection > -np.inf)
                probes = batch.take(query_idx).append_column(
                    "region", pa.array(regions[region_idx])
                )
                yield probes.append_column(
                    "reach", pa.array(max_projection[query_idx, region_idx])
                )

        return materialize(
            queries.mapInArrow(
                route_to_regions,
                f"{queries.schema.toNullable().toDDL()}, region BIGINT, reach DOUBLE",
            )
            .join(broadcast_if_small(self.bounds), "region")
            .filter("greatest(reach * longest, reach * shortest) >= floor")
            .select(*_CHUNK_KEYS, "query_id", "vector", "floor")
        )

    def search(self, probes: DataFrame, k: int) -> DataFrame:
        """Return the top candidates per query and chunk. Chunks get one replica per ``chunk_rows`` queries to limit skew."""
        dim = self.centres.shape[1]
        replica_counts = probes.groupBy(_CHUNK_KEYS).agg(
            expr(f"1 + count(*) DIV {self.chunk_rows} AS copies")
        )
        replica_counts = broadcast_if_small(materialize(replica_counts))
        probes = probes.join(replica_counts, _CHUNK_KEYS).selectExpr(
            "*", "pmod(xxhash64(query_id), copies) AS copy"
        )
        replicas = self.members.select(*_CHUNK_KEYS, "id", "vector").join(
            replica_counts, _CHUNK_KEYS
        )
        replicas = replicas.selectExpr(
            "*", "explode(sequence(0, copies - 1)) AS copy"
        ).drop("copies")

        def search_chunk(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            vectors = to_matrix(queries["vector"], dim)
            thresholds = queries["floor"].to_numpy()
            ids, scores = _CandidateChunk.of(candidates, dim).search(
                vectors, thresholds, k
            )
            return pa.table(
                _build_matches_batch(queries["query_id"].combine_chunks(), ids, scores)
            ).filter(scores[:, 0] > -np.inf)

        cogrouped = probes.groupBy(*_CHUNK_KEYS, "copy").cogroup(
            replicas.groupBy(*_CHUNK_KEYS, "copy")
        )
        return cogrouped.applyInArrow(search_chunk, _MATCHES_SCHEMA)


class _ConeLeaf(NamedTuple):
    """A small group of candidates whose cosine similarity to ``centre`` is at least ``cosine``."""

    ids: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    cosine: float
    longest: float
    shortest: float


@dataclass(frozen=True)
class _CandidateChunk:
    """An in-memory index of the candidates searched by one task."""

    bundles: list[_ConeLeaf]
    width: int

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> _CandidateChunk:
        """Cluster the candidates into leaves by direction, within buckets of descending norm.

        Buckets double in size, so score thresholds are already high by the time the large ones are searched.
        """
        ids = table["id"].to_numpy()
        vectors = to_matrix(table["vector"], dim)
        norms = np.linalg.norm(vectors, axis=1)
        leaves = []
        for bucket in filter(len, np.split(np.argsort(-norms), 2 ** np.arange(3, 32))):
            centroids = _normalize_vectors(vectors[bucket[::_LEAF_ROWS]])
            nearest, cosines = _find_nearest_centroids(vectors[bucket], centroids)
            for centroid_idx in np.unique(nearest):
                cluster = np.flatnonzero(nearest == centroid_idx)
                for leaf_positions in np.array_split(
                    cluster, 1 + len(cluster) // (4 * _LEAF_ROWS)
                ):
                    rows = bucket[leaf_positions]
                    bounds = (
                        cosines[leaf_positions].min(),
                        norms[rows].max(),
                        norms[rows].min(),
                    )
                    leaves.append(
                        _ConeLeaf(
                            ids[rows], vectors[rows], centroids[centroid_idx], *bounds
                        )
                    )
        return cls(leaves, dim)

    def search(
        self, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of each query's top candidates at or above its threshold; ``-inf`` marks an empty slot."""
        ids = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), -np.inf)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            self._improve(queries[batch], thresholds[batch], ids[batch], scores[batch])
        return ids, scores

    def _improve(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        norms = np.linalg.norm(queries, axis=1)
        unit_queries = _normalize_vectors(queries)
        for leaf in self.bundles:
            cutoffs = np.maximum(scores[:, -1], thresholds)
            max_projection = norms * _cosine_upper_bound(
                unit_queries @ leaf.centre, leaf.cosine
            )
            active = np.flatnonzero(
                np.maximum(
                    max_projection * leaf.longest, max_projection * leaf.shortest
                )
                >= cutoffs
            )
            relaxed_cutoffs = (
                cutoffs[active] - norms[active] * leaf.longest * _COSINE_TOLERANCE
            )
            hits = np.flatnonzero(
                queries[active] @ leaf.vectors.T >= relaxed_cutoffs[:, None]
            )
            if len(hits):
                query_idx = active[hits // len(leaf.ids)]
                candidate_idx = hits % len(leaf.ids)
                # Rescore with a fixed summation order so that identical vectors score the same regardless of position.
                exact_scores = (queries[query_idx] * leaf.vectors[candidate_idx]).sum(
                    axis=1
                )
                _merge_top_k(
                    ids, scores, query_idx, leaf.ids[candidate_idx], exact_scores
                )


def _merge_top_k(
    ids: np.ndarray,
    scores: np.ndarray,
    rows: np.ndarray,
    new_ids: np.ndarray,
    new_scores: np.ndarray,
) -> None:
    """Merge new candidates into the sorted top-k lists of the given rows, in place."""
    updated_rows, k = np.unique(rows), ids.shape[1]
    rows = np.concatenate([np.repeat(updated_rows, k), rows])
    all_ids = np.concatenate([ids[updated_rows].ravel(), new_ids])
    all_scores = np.concatenate([scores[updated_rows].ravel(), new_scores])
    order = np.lexsort((all_ids, -all_scores, rows))
    top_idx = order[np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)]
    ids[updated_rows], scores[updated_rows] = all_ids[top_idx], all_scores[top_idx]


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit norm. A zero vector, whose direction is irrelevant, maps to the first basis vector."""
    vectors = vectors.copy()
    vectors[~vectors.any(axis=1), 0] = 1.0
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _partition_centroids(centroids: np.ndarray) -> list[np.ndarray]:
    """Partition centroids into balanced groups of neighbours by recursively splitting on the highest-variance dimension."""
    num_groups = math.ceil(len(centroids) / _CELLS_PER_REGION)
    if num_groups == 1:
        return [centroids]
    sorted_centroids = centroids[
        np.argsort(centroids[:, centroids.var(axis=0).argmax()])
    ]
    split_idx = len(centroids) * (num_groups // 2) // num_groups
    return _partition_centroids(sorted_centroids[:split_idx]) + _partition_centroids(
        sorted_centroids[split_idx:]
    )


def _rows_per_batch(centroids: np.ndarray) -> int:
    return max(1, _MAX_COSINES_PER_BATCH // len(centroids))


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest centroid by cosine similarity, and that similarity."""
    unit_vectors = _normalize_vectors(vectors)
    batches = np.array_split(
        unit_vectors, 1 + len(unit_vectors) // _rows_per_batch(centroids)
    )
    nearest = np.concatenate(
        [(batch @ centroids.T).argmax(axis=1) for batch in batches]
    )
    return nearest, np.einsum("ij,ij->i", unit_vectors, centroids[nearest])


def _cosine_upper_bound(
    query_cosine: np.ndarray, boundary_cosine: np.ndarray | float
) -> np.ndarray:
    """Return an upper bound on the cosine between a query and any vector in a cone.

    Both arguments are cosines with the cone's centroid: that of the query and that of the cone's boundary.
    """
    sine_product = np.sqrt(
        np.maximum(1 - query_cosine**2, 0) * np.maximum(1 - boundary_cosine**2, 0)
    )
    return (
        np.where(
            query_cosine >= boundary_cosine,
            1,
            query_cosine * boundary_cosine + sine_product,
        )
        + _COSINE_TOLERANCE
    )

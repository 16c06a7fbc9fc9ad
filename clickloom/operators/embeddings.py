"""Features and scores computed from a pretrained embedding table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.fields import FeatureSpec, Field
from clickloom.functions.arrow import split_batches, to_list_array, to_matrix
from clickloom.functions.literals import array_literal, double_literal, quoted, texts
from clickloom.functions.values import category, hash_bucket, missing_to_zero, sigmoid
from clickloom.functions.vectors import build_vector, total, strip_padding
from clickloom.plans.lookup import lookup_columns
from clickloom.plans.workers import settle_worker, ship_package

_CHUNK_ROWS = 1024
# Maximum number of values per row for which the pairwise sums still compile as one unrolled expression.
_MAX_UNROLLED_VALUES = 56


@dataclass(frozen=True)
class EmbeddingTable:
    """A DataFrame of unique ids and their vectors of ``width`` doubles. Null or unknown ids map to the zero vector."""

    vectors: DataFrame
    width: int

    def attach(self, df: DataFrame, key: str, id_exprs: Mapping[str, str]) -> DataFrame:
        """Add one embedding column per entry of ``id_exprs``, which maps output column names to SQL id expressions."""
        joined_df = lookup_columns(
            df, key, list(id_exprs.values()), self.vectors, list(id_exprs)
        )
        vector_exprs = (
            f"coalesce({name}, array_repeat(0D, {self.width})) AS {name}"
            for name in id_exprs
        )
        return joined_df.selectExpr(*map(quoted, df.columns), *vector_exprs)


def _position_exprs(array_col: str, length: int) -> dict[str, str]:
    """Map a column name for each position in ``array_col`` to the SQL expression for the id at that position."""
    return {f"{array_col}_{i}": f"get({array_col}, {i})" for i in range(length)}


def _field_input_expr(field: Field) -> str:
    """Return SQL for a field's numeric value, id or unpadded id array. Hashed fields use their buckets as ids."""
    column = quoted(field.name)
    if field.role == "dense":
        return missing_to_zero(column)
    if field.role == "sparse":
        return hash_bucket(category(column), field.buckets) if field.buckets else column
    ids = strip_padding(column, field.slots)
    return (
        f"transform({ids}, _id -> {hash_bucket(category('_id'), field.buckets)})"
        if field.buckets
        else ids
    )


def _pooled(values: Sequence[str], count: str, combiner: str) -> str:
    """Return SQL that pools one dimension over all positions. Padded positions are 0 and count toward the maximum."""
    if combiner == "max":
        return f"array_max({array_literal(values)})"
    return (
        total(values) if combiner == "sum" else f"{total(values)} / ({count} + 1e-8D)"
    )


def _pairwise_product_sum_expr(values: Sequence[str]) -> str:
    """Return SQL for the sum of all pairwise products.

    Recursing on halves avoids enumerating the pairs, since the cross terms factor into one product of sums.
    """
    left = values[: len(values) // 2]
    right = values[len(values) // 2 :]
    return total(
        [
            f"{total(left)} * {total(right)}",
            *(
                _pairwise_product_sum_expr(half)
                for half in (left, right)
                if len(half) > 1
            ),
        ]
    )


def pool_sequence(
    df: DataFrame, key: str, column: str, max_length: int, table: EmbeddingTable
) -> DataFrame:
    """Compute masked sum, mean and max pooling per row and ``dim`` over a padded array's first ``max_length`` ids."""
    id_exprs = _position_exprs("_ids", max_length)
    embedded_df = table.attach(
        df.selectExpr(
            quoted(key), f"{strip_padding(quoted(column), max_length)} AS _ids"
        ),
        key,
        id_exprs,
    )
    embedded_df = embedded_df.selectExpr(
        "*",
        "array_size(_ids) AS n_ids",
        f"explode(sequence(0, {table.width - 1})) AS dim",
    )
    values = [f"{name}[dim]" for name in id_exprs]
    pooling_exprs = (
        f"{_pooled(values, 'n_ids', combiner)} AS {combiner}_value"
        for combiner in ("sum", "mean", "max")
    )
    return embedded_df.selectExpr(quoted(key), "dim", "n_ids", *pooling_exprs)


@dataclass(frozen=True)
class FieldEmbeddings:
    """A DataFrame with a unique ``key`` and one embedding column per field, named ``e0, e1, ...``."""

    rows: DataFrame
    key: str
    fields: Sequence[str]
    width: int

    @classmethod
    def embed(
        cls,
        df: DataFrame,
        key: str,
        spec: FeatureSpec,
        table: EmbeddingTable,
        dense_vectors: Mapping[str, Sequence[float]],
    ) -> FieldEmbeddings:
        """Look up sparse fields, pool multi-valued fields, and scale each dense field's vector by its value."""
        spec.validate(df.schema)
        fields = spec.having("sparse", "multi", "dense")
        if len(fields) < len(spec.fields):
            raise ValueError("only sparse, multi and dense fields can be stacked")
        if any(
            len(dense_vectors.get(name, ())) != table.width
            for name in spec.names("dense")
        ):
            raise ValueError(f"every dense field needs a vector of width {table.width}")
        input_exprs, id_exprs, vector_exprs = [], {}, []
        for i, field in enumerate(fields):
            input_col = f"_f{i}"
            if field.role == "sparse":
                vector = f"{input_col}_0"
                id_exprs[vector] = input_col
            elif field.role == "multi":
                position_exprs = _position_exprs(input_col, field.slots)
                id_exprs |= position_exprs
                values = [f"{name}[dim]" for name in position_exprs]
                vector = build_vector(
                    table.width,
                    _pooled(values, f"array_size({input_col})", field.combiner),
                )
            else:
                vector = array_literal(
                    f"{input_col} * {double_literal(factor)}"
                    for factor in dense_vectors[field.name]
                )
            input_exprs.append(f"{_field_input_expr(field)} AS {input_col}")
            vector_exprs.append(f"{vector} AS e{i}")
        embedded_df = table.attach(
            df.selectExpr(quoted(key), *input_exprs), key, id_exprs
        ).selectExpr(quoted(key), *vector_exprs)
        return cls(embedded_df, key, [field.name for field in fields], table.width)

    def _dimension(self, dim: int | str) -> list[str]:
        return [f"e{i}[{dim}]" for i in range(len(self.fields))]

    def _stacked(self) -> str:
        return array_literal(f"e{i}" for i in range(len(self.fields)))

    def _bi_interaction(self, width: int) -> str:
        """Return SQL for the sum of ``e_i * e_j`` over all fields i < j, in each of the first ``width`` dimensions."""
        if width * len(self.fields) > _MAX_UNROLLED_VALUES:
            return build_vector(
                width, _pairwise_product_sum_expr(self._dimension("dim"))
            )
        return array_literal(
            _pairwise_product_sum_expr(self._dimension(dim)) for dim in range(width)
        )

    def by_field(self) -> DataFrame:
        """Unpivot the embeddings to ``(key, field_no, field, vector)`` rows."""
        df = self.rows.selectExpr(
            quoted(self.key), f"posexplode({self._stacked()}) AS (field_no, vector)"
        )
        return df.selectExpr(
            quoted(self.key),
            "field_no",
            f"{texts(self.fields)}[field_no] AS field",
            "vector",
        )

    def linear_terms(self, field_groups: Mapping[str, Sequence[str]]) -> DataFrame:
        """Sum linear weights (embeddings of width 1) for each named field group, and overall as ``linear_logit``."""
        weight_exprs = dict(zip(self.fields, self._dimension(0)))
        sum_exprs = (
            f"{total(weight_exprs[field] for field in fields)} AS {quoted(name)}"
            for name, fields in field_groups.items()
        )
        return self.rows.selectExpr(
            quoted(self.key),
            *sum_exprs,
            f"{total(weight_exprs.values())} AS linear_logit",
        )

    def second_order(self) -> DataFrame:
        """Return the bi-interaction vector ``b0, b1, ...`` and its sum, the factorization machine term ``fm_term``."""
        key, dims = quoted(self.key), range(self.width)
        df = self.rows.selectExpr(key, f"{self._bi_interaction(self.width)} AS b")
        fm_term = total(f"b[{dim}]" for dim in dims)
        return df.selectExpr(
            key, *(f"b[{dim}] AS b{dim}" for dim in dims), f"{fm_term} AS fm_term"
        )

    def machine_scores(self, bias: float) -> DataFrame:
        """Compute the factorization machine ``logit`` and ``probability``. The last dimension is the linear weight."""
        num_factors = self.width - 1
        key = quoted(self.key)
        linear_expr = total([double_literal(bias), *self._dimension(num_factors)])
        df = self.rows.selectExpr(
            key, f"{linear_expr} AS linear", f"{self._bi_interaction(num_factors)} AS b"
        )
        df = df.selectExpr(
            key, f"linear + {total(f'b[{dim}]' for dim in range(num_factors))} AS logit"
        )
        return df.selectExpr("*", f"{sigmoid('logit')} AS probability")

    def pair_products(
        self, scalars: np.ndarray, vectors: np.ndarray, matrices: np.ndarray
    ) -> DataFrame:
        """Compute the inner product and three kernel products for each row and field pair ``field_i < field_j``.

        Each argument holds one kernel per pair, in pair order. Matrix kernels are applied as ``e_j @ matrix @ e_i``.
        """
        key = self.key
        num_fields = len(self.fields)
        width = self.width
        left_idx, right_idx = np.int32(np.triu_indices(num_fields, 1))
        if [np.shape(k) for k in (scalars, vectors, matrices)] != [
            (len(left_idx), *[width] * rank) for rank in range(3)
        ]:
            raise ValueError(
                f"expected kernels for {len(left_idx)} pairs of width {width}"
            )

        # Use NumPy because a matrix product per pair generates too much code for the JVM to compile as an expression.
        def compute_products(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            settle_worker()
            for batch in split_batches(batches, _CHUNK_ROWS):
                embeddings = to_matrix(batch["stack"], num_fields, width).swapaxes(0, 1)
                left = embeddings[left_idx]
                right = embeddings[right_idx]
                inner = np.einsum("prd,prd->rp", left, right)
                yield pa.record_batch(
                    {
                        key: batch[key].take(
                            np.repeat(np.arange(len(batch)), len(left_idx))
                        ),
                        "field_i": np.tile(left_idx, len(batch)),
                        "field_j": np.tile(right_idx, len(batch)),
                        "inner_product": inner.ravel(),
                        "kernel_num": (inner * scalars).ravel(),
                        "kernel_vec": np.einsum(
                            "prd,pd->rp", left * right, vectors
                        ).ravel(),
                        "kernel_mat": np.einsum(
                            "prd,prd->rp", left, right @ matrices
                        ).ravel(),
                    }
                )

        ship_package(self.rows.sparkSession)
        products_ddl = ", ".join(
            f"{name} DOUBLE"
            for name in ("inner_product", "kernel_num", "kernel_vec", "kernel_mat")
        )
        schema = f"{self.rows.select(key).schema.toDDL()}, field_i INT, field_j INT, {products_ddl}"
        return self.rows.selectExpr(
            quoted(key), f"{self._stacked()} AS stack"
        ).mapInArrow(compute_products, schema)

    def largest(self, k: int) -> DataFrame:
        """Apply k-max pooling across fields, returning ``top1, top2, ...`` for each row and ``dim``."""
        if not 1 <= k <= len(self.fields):
            raise ValueError(f"k must lie between 1 and {len(self.fields)}")
        df = self.rows.selectExpr("*", f"explode(sequence(0, {self.width - 1})) AS dim")
        df = df.selectExpr(
            "*",
            f"sort_array({array_literal(self._dimension('dim'))}, false) AS falling",
        )
        return df.selectExpr(
            quoted(self.key), "dim", *(f"falling[{i}] AS top{i + 1}" for i in range(k))
        )


@dataclass(frozen=True)
class PretrainedFactorizationMachine:
    """A pretrained factorization machine: ``(feature_id, weight, vec)`` rows, a bias and dense field parameters."""

    spec: FeatureSpec
    features: DataFrame
    width: int
    bias: float
    dense_weights: Mapping[str, float]
    dense_vectors: Mapping[str, Sequence[float]]

    def embeddings(self) -> EmbeddingTable:
        return EmbeddingTable(self.features.select("feature_id", "vec"), self.width)

    def field_vectors(self, df: DataFrame, key: str) -> FieldEmbeddings:
        return FieldEmbeddings.embed(
            df, key, self.spec, self.embeddings(), self.dense_vectors
        )

    def field_weights(self, df: DataFrame, key: str) -> FieldEmbeddings:
        table = EmbeddingTable(
            self.features.selectExpr("feature_id", "array(weight)"), 1
        )
        return FieldEmbeddings.embed(
            df,
            key,
            self.spec,
            table,
            {name: [w] for name, w in self.dense_weights.items()},
        )

    def score(self, df: DataFrame, key: str) -> DataFrame:
        """Return ``(key, logit, probability)``. The weight is appended to the vector so each id is looked up once."""
        table = EmbeddingTable(
            self.features.selectExpr("feature_id", "array_append(vec, weight)"),
            self.width + 1,
        )
        dense_vectors = {
            name: [*vector, self.dense_weights[name]]
            for name, vector in self.dense_vectors.items()
        }
        return FieldEmbeddings.embed(
            df, key, self.spec, table, dense_vectors
        ).machine_scores(self.bias)


def attention_pool(
    df: DataFrame,
    key: str,
    candidate_expr: str,
    history_expr: str,
    max_length: int,
    table: EmbeddingTable,
    layers: Sequence[tuple[np.ndarray, np.ndarray | float]],
    normalize: bool = False,
) -> DataFrame:
    """Return ``(key, scores, vector)``: each history item's attention score and the weighted sum of their embeddings.

    ``candidate_expr`` is SQL for an id, and ``history_expr`` for an unpadded array of at most ``max_length`` ids.
    Given their embeddings q and k, ``[q, k, q - k, q * k]`` is fed through the ``(weights, bias)`` layers, with a
    sigmoid activation on all but the last. ``normalize`` applies a softmax to each row's scores.
    """
    width = table.width
    id_exprs = _position_exprs("_ids", max_length)
    input_df = df.selectExpr(
        quoted(key), f"{candidate_expr} AS _shown", f"{history_expr} AS _ids"
    )
    input_df = table.attach(input_df, key, {"query": "_shown", **id_exprs})
    input_df = input_df.selectExpr(
        quoted(key),
        "query",
        f"slice({array_literal(id_exprs)}, 1, coalesce(array_size(_ids), 0)) AS entries",
    )

    def pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        for batch in batches:
            lengths = batch["entries"].value_lengths().to_numpy()
            row_idx = np.repeat(np.arange(len(batch)), lengths)
            history_vectors = to_matrix(batch["entries"].flatten(), width)
            scores = _relevance(
                to_matrix(batch["query"], width)[row_idx], history_vectors, layers
            )
            if normalize:
                max_scores = np.full(len(batch), -np.inf)
                np.maximum.at(max_scores, row_idx, scores)
                scores = np.exp(scores - max_scores[row_idx])
                scores /= np.bincount(row_idx, scores, len(batch))[row_idx]
            pooled = np.zeros((len(batch), width))
            for dim in range(width):
                pooled[:, dim] = np.bincount(
                    row_idx, scores * history_vectors[:, dim], len(batch)
                )
            scores_per_row = pa.ListArray.from_arrays(
                pa.array([0, *np.cumsum(lengths)], pa.int32()), pa.array(scores)
            )
            yield pa.record_batch(
                {
                    key: batch[key],
                    "scores": scores_per_row,
                    "vector": to_list_array(pooled),
                }
            )

    ship_package(df.sparkSession)
    return input_df.mapInArrow(
        pool_batches,
        f"{df.select(key).schema.toDDL()}, scores ARRAY<DOUBLE>, vector ARRAY<DOUBLE>",
    )


def _relevance(
    queries: np.ndarray, keys: np.ndarray, layers: Sequence[tuple]
) -> np.ndarray:
    *hidden_layers, (output_weights, output_bias) = layers
    scores = np.empty(len(keys))
    for start in range(0, len(keys), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        q, k = queries[chunk], keys[chunk]
        activations = np.hstack([q, k, q - k, q * k])
        for weights, bias in hidden_layers:
            activations = 1 / (
                1 + np.exp(np.minimum(-(activations @ weights + bias), 700))
            )
        scores[chunk] = (activations @ output_weights + output_bias).ravel()
    return scores

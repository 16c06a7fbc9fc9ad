"""Models on token count features, with no limit on vocabulary size.

Each row's ``features`` is an array of strings, and repeated tokens count multiple times. Each feature's parameters
are stored as one keyed vector, and each training step is one pass over the row blocks.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, array_distinct, lit, transform, xxhash64

from clickloom.functions.arrow import factorize, to_list_array
from clickloom.plans.blocks import KEYS_COL, TOTALS_SCHEMA, Blocks
from clickloom.plans.parameters import (
    BroadcastVectors,
    LocalVectors,
    UpdateRule,
    RandomNormalInitializer,
    BlockUpdate,
    VectorStore,
    sum_by_index,
)
from clickloom.session import EXCHANGE_BYTES

# The intercept is modelled as the weight of a constant feature that appears once in every row.
_INTERCEPT_KEY = 0
# Candidate step sizes for the line search, as multiples of the Newton step. Ties go to the earliest entry.
_LINE_SEARCH_STEP_SIZES = np.array([1, 1.5, 2, 4, *0.5 ** np.arange(1, 13)])
_MAX_CG_ITERATIONS = 1000
_PAIRS_PER_CHUNK = 1 << 21
_HESSIAN_CELL_SCHEMA = "stripe INT, places ARRAY<BIGINT>, values ARRAY<DOUBLE>"


class _CountMatrix:
    """A block's sparse count matrix, with one column per distinct feature key."""

    def __init__(self, block: pa.Table):
        key_lists = block[KEYS_COL].combine_chunks()
        self.keys, col_indices = factorize(key_lists.flatten().to_numpy())
        self.lengths = key_lists.value_lengths().to_numpy()
        row_indices = np.repeat(np.arange(len(block)), self.lengths)
        flat_indices, self._counts = np.unique(
            row_indices * len(self.keys) + col_indices, return_counts=True
        )
        self._rows, self._columns = np.divmod(flat_indices, max(len(self.keys), 1))

    def per_row(self, key_values: np.ndarray, power: int = 1) -> np.ndarray:
        """Multiply the matrix, with its counts raised to ``power``, by a dense matrix with one row per key."""
        return self._product(
            key_values, self._columns, self._rows, len(self.lengths), power
        )

    def per_key(self, row_values: np.ndarray, power: int = 1) -> np.ndarray:
        """Multiply the transpose, with its counts raised to ``power``, by a dense matrix with one row per example."""
        return self._product(
            row_values, self._rows, self._columns, len(self.keys), power
        )

    def per_pair(
        self, row_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the weighted Gram matrix entries as (lower key, higher key, one value per weight column)."""
        row_nnz = np.bincount(self._rows)[self._rows]
        left = np.arange(len(row_nnz)).repeat(row_nnz)
        right = (
            np.arange(len(left))
            + (np.searchsorted(self._rows, self._rows) - row_nnz.cumsum() + row_nnz)[
                left
            ]
        )
        is_upper = self.keys[self._columns[left]] <= self.keys[self._columns[right]]
        left, right = left[is_upper], right[is_upper]
        products = (
            row_weights[self._rows[left]]
            * (self._counts[left] * self._counts[right])[:, None]
        )
        flat_indices, sums = sum_by_index(
            self._columns[left] * len(self.keys) + self._columns[right], products
        )
        return (
            self.keys[flat_indices // len(self.keys)],
            self.keys[flat_indices % len(self.keys)],
            sums,
        )

    def _product(
        self, dense: np.ndarray, src: np.ndarray, dst: np.ndarray, size: int, power: int
    ) -> np.ndarray:
        scales = self._counts.astype(np.float64) ** power
        return np.stack(
            [np.bincount(dst, column[src] * scales, size) for column in dense.T],
            1,
            dtype=np.float64,
        )


def _add_feature_keys(df: DataFrame, intercept: bool = False) -> DataFrame:
    keys = transform("features", lambda feature: xxhash64(feature))
    return df.withColumn(
        KEYS_COL, array_append(keys, _INTERCEPT_KEY) if intercept else keys
    ).drop("features")


def _build_blocks(keyed_df: DataFrame, key: str, *columns: str) -> Blocks:
    num_rows = keyed_df.count()
    if not num_rows:
        raise ValueError("there are no rows to fit")
    return Blocks(keyed_df.select(key, "label", KEYS_COL, *columns), [key], num_rows)


@dataclass(frozen=True)
class FactorizationMachine:
    """``score = bias + w·x + Σ_(i<j) (V_i·V_j) x_i x_j``. A feature's vector holds its weight, then its factors."""

    vectors: VectorStore
    start: RandomNormalInitializer
    bias: float
    train_errors: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        key: str,
        factors: int = 10,
        steps: int = 50,
        rate: float = 0.01,
        penalty: float = 0.001,
        deviation: float = 0.01,
        seed: int = 42,
    ) -> FactorizationMachine:
        """Fit by full-batch gradient descent on ``mean squared error + penalty × (Σw² + ΣV²)``.

        ``train_errors`` holds the mean squared error before each step.
        """
        initializer = RandomNormalInitializer((0.0, *[deviation] * factors), seed)
        bias = 0.0
        train_errors = []
        with _build_blocks(_add_feature_keys(examples), key) as blocks:
            num_rows, width = blocks.size, 1 + factors
            update_rule = UpdateRule(
                lambda params, grads: params
                - rate * (grads / num_rows + 2 * penalty * params),
                initializer,
                width,
                totals=2,
            )
            vectors = VectorStore.for_training([blocks], update_rule, steps=steps)
            for _ in range(steps):
                vectors, (bias_grad, squared_error) = vectors.step(
                    blocks,
                    partial(_compute_fm_gradient, initializer, bias),
                    update_rule,
                )
                bias -= rate * float(bias_grad) / num_rows
                train_errors.append(float(squared_error) / num_rows)
        return cls(vectors, initializer, bias, tuple(train_errors))

    def score(self, df: DataFrame, key: str) -> DataFrame:
        """Replace the ``features`` column with a ``score`` column."""
        initializer, bias = self.start, self.bias

        def score_block(block: pa.Table, vectors: LocalVectors) -> pa.Array:
            counts = _CountMatrix(block)
            return pa.array(
                _compute_fm_scores(
                    counts, vectors.take(counts.keys, initializer), bias
                )[0]
            )

        return self.vectors.append(
            _add_feature_keys(df), [key], "score DOUBLE", score_block
        )


def _compute_fm_scores(
    counts: _CountMatrix, params: np.ndarray, bias: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's score and the sum of its factor vectors."""
    linear, factor_sums = np.hsplit(counts.per_row(params), [1])
    self_interactions = counts.per_row(
        np.square(params[:, 1:], dtype=np.float64).sum(axis=1, keepdims=True), power=2
    )
    return (
        bias
        + linear[:, 0]
        + (np.square(factor_sums).sum(axis=1) - self_interactions[:, 0]) / 2,
        factor_sums,
    )


def _compute_fm_gradient(
    start: RandomNormalInitializer, bias: float, block: pa.Table, vectors: LocalVectors
) -> BlockUpdate:
    counts = _CountMatrix(block)
    params = vectors.take(counts.keys, start)
    scores, factor_sums = _compute_fm_scores(counts, params, bias)
    errors = scores - block["label"].to_numpy()
    score_grads = 2 * errors[:, None]
    gradient = counts.per_key(np.hstack([score_grads, score_grads * factor_sums]))
    gradient[:, 1:] -= params[:, 1:] * counts.per_key(score_grads, power=2)
    return BlockUpdate(
        counts.keys, gradient, np.array([score_grads.sum(), errors @ errors])
    )


@dataclass(frozen=True)
class LogisticModels:
    """Jointly fitted logistic regressions with intercepts. A feature's vector starts with one weight per model."""

    vectors: VectorStore
    models: int

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        key: str,
        folds: int | None = None,
        loss_weight: float = 1000.0,
        tolerance: float = 1e-6,
        most_steps: int = 100,
    ) -> LogisticModels:
        """Minimise ``½Σw² + loss_weight × summed log loss`` on all rows, or once per held-out ``fold``.

        Uses Newton-CG with a line search, so no single process has to hold all the weights. The fit converges when
        every model's gradient, divided by the square root of the Hessian diagonal, has a norm of at most
        ``tolerance``. Raises ``ArithmeticError`` if it does not converge within ``most_steps`` iterations.
        """
        num_models = folds or 1
        examples = examples if folds else examples.withColumn("fold", lit(-1))
        initializer = RandomNormalInitializer(
            (0.0,) * num_models * len(_SolverState._fields), seed=0, dtype=np.float64
        )
        alpha = step_size = np.zeros(num_models)
        with _build_blocks(
            _add_feature_keys(examples, intercept=True), key, "fold"
        ) as blocks:
            widest_rule = UpdateRule(np.add, initializer, len(initializer.deviations))
            create_store = partial(
                VectorStore.for_training, [blocks], widest_rule, steps=most_steps
            )
            vectors, solver = create_store(), _Newton(
                blocks,
                initializer,
                loss_weight,
                create_store,
                _choose_hessian_strategy(blocks, num_models),
            )
            for step in range(most_steps + 1):
                vectors = solver.moved(vectors, alpha, step_size)
                grad_norms = np.sqrt(vectors.total(_compute_cg_dot_products)[0])
                if (grad_norms <= tolerance).all():
                    return cls(vectors, num_models)
                if step < most_steps:
                    cg_tolerances = np.maximum(
                        grad_norms * np.minimum(grad_norms, 0.1), tolerance / 4
                    )
                    vectors, alpha = solver.solved(vectors, cg_tolerances)
                    step_size = solver.best_length(vectors, alpha)
        raise ArithmeticError(
            f"logistic regression has not converged: the gradient is {grad_norms.max():.3g} long"
        )

    def probabilities(self, df: DataFrame, key: str) -> DataFrame:
        """Replace the ``features`` column with ``probabilities``, holding each model's probability of label 1."""
        num_models = self.models

        def predict_block(block: pa.Table, vectors: LocalVectors) -> pa.Array:
            counts = _CountMatrix(block)
            # Summation order varies by block; round the weights to float32 so identical rows get identical values.
            return to_list_array(
                _sigmoid(
                    counts.per_row(
                        vectors.take(counts.keys)[:, :num_models].astype(np.float32)
                    )
                )
            )

        return self.vectors.append(
            _add_feature_keys(df, intercept=True),
            [key],
            "probabilities ARRAY<DOUBLE>",
            predict_block,
        )


class _SolverState(NamedTuple):
    """The per-feature solver state, split into arrays with one column per model.

    The last four fields are the conjugate gradient (CG) state. The current estimate of the Newton step is
    ``step + alpha × direction``, where ``alpha`` is the CG step size. ``product`` is the Hessian times ``direction``.
    """

    weights: np.ndarray
    penalties: np.ndarray
    curvatures: np.ndarray
    residual: np.ndarray
    step: np.ndarray
    direction: np.ndarray
    product: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> _SolverState:
        return cls(*np.hsplit(vectors, len(cls._fields)))

    def newton_step(self, alpha: np.ndarray) -> np.ndarray:
        return self.step + alpha * self.direction

    def turned(self, alpha: np.ndarray, beta: np.ndarray) -> _SolverState:
        """Return the state after a CG step of size ``alpha``, with the next conjugate search direction."""
        residual = self.residual - alpha * self.product
        direction = residual / self.curvatures + beta * self.direction
        return self._replace(
            residual=residual, step=self.newton_step(alpha), direction=direction
        )

    def multiplied(self, loss_product: np.ndarray) -> np.ndarray:
        return np.hstack(
            self._replace(product=loss_product + self.penalties * self.direction)
        )


class _ExampleBlock(_CountMatrix):
    """A block with the solver state of its features. ``shares`` holds each row's loss weight in each model."""

    def __init__(self, block: pa.Table, vectors: LocalVectors, loss_weight: float):
        super().__init__(block)
        self.state = _SolverState.of(vectors.take(self.keys))
        self.signs = 2.0 * block["label"].to_numpy()[:, None] - 1
        self.shares = loss_weight * (
            block["fold"].to_numpy()[:, None] != np.arange(self.state.weights.shape[1])
        )

    def slopes_and_curvatures(
        self, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        margins = self.signs * self.per_row(weights)
        weighted_errors = self.shares * _sigmoid(-margins)
        return -self.signs * weighted_errors, weighted_errors * _sigmoid(margins)


class _HessianStrategy(Enum):
    """How Hessian-vector products are computed: from entries collected to the driver, or with one data pass each."""

    CELLS_BY_BLOCK = auto()
    SUMMED_CELLS = auto()
    PASSES = auto()


def _choose_hessian_strategy(blocks: Blocks, num_models: int) -> _HessianStrategy:
    """Choose a strategy from the estimated Hessian size: one entry per distinct pair of co-occurring features."""
    max_bytes = EXCHANGE_BYTES.of(blocks.rows.sparkSession)
    entry_bytes = 16 + 8 * num_models
    keys_df = blocks.rows.select(array_distinct(KEYS_COL).alias("keys"))
    num_pairs, max_row_keys = keys_df.selectExpr(
        "sum(pow(size(keys), 2))", "max(size(keys))"
    ).collect()[0]
    if num_pairs * entry_bytes <= max_bytes:
        return _HessianStrategy.CELLS_BY_BLOCK
    if max_row_keys**2 * entry_bytes > max_bytes:
        return _HessianStrategy.PASSES
    pairs_df = keys_df.selectExpr("keys", "explode(keys) AS low").selectExpr(
        "low", "explode(keys) AS high"
    )
    count_exprs = (
        "approx_count_distinct(xxhash64(low, high))",
        "approx_count_distinct(low)",
    )
    num_entries, num_keys = (
        pairs_df.filter("low <= high").selectExpr(*count_exprs).collect()[0]
    )
    fits_on_driver = (
        num_entries * entry_bytes
        + num_keys * 8 * num_models * len(_SolverState._fields)
        <= max_bytes
    )
    return _HessianStrategy.SUMMED_CELLS if fits_on_driver else _HessianStrategy.PASSES


@dataclass(frozen=True)
class _Newton:
    """The data passes of one Newton iteration. ``placed`` builds a training vector store from a DataFrame."""

    blocks: Blocks
    start: RandomNormalInitializer
    loss_weight: float
    placed: Callable[[DataFrame], VectorStore]
    hessian: _HessianStrategy

    def moved(
        self, vectors: VectorStore, alpha: np.ndarray, step_size: np.ndarray
    ) -> VectorStore:
        """Apply the Newton step scaled by ``step_size``, and restart CG from the gradient at the new weights."""
        loss_weight = self.loss_weight
        num_models = len(step_size)

        def compute_derivatives(
            block: pa.Table, local_vectors: LocalVectors
        ) -> BlockUpdate:
            examples = _ExampleBlock(block, local_vectors, loss_weight)
            grads, curvatures = examples.slopes_and_curvatures(
                examples.state.weights + step_size * examples.state.newton_step(alpha)
            )
            updates = [
                examples.per_key(grads),
                examples.per_key(curvatures, power=2),
                examples.keys == _INTERCEPT_KEY,
            ]
            return BlockUpdate(examples.keys, np.column_stack(updates))

        def restart_cg(current: np.ndarray, sums: np.ndarray) -> np.ndarray:
            state, (grads, loss_curvatures, is_intercept) = _SolverState.of(
                current
            ), np.hsplit(sums, [num_models, 2 * num_models])
            weights = state.weights + step_size * state.newton_step(alpha)
            zeros = np.zeros_like(grads)
            penalties = zeros + (is_intercept == 0)
            curvatures = np.maximum(loss_curvatures + penalties, 1e-6)
            return np.hstack(
                _SolverState(
                    weights,
                    penalties,
                    curvatures,
                    -grads - penalties * weights,
                    zeros,
                    zeros,
                    zeros,
                )
            )

        return vectors.step(
            self.blocks,
            compute_derivatives,
            UpdateRule(restart_cg, self.start, 2 * num_models + 1),
        )[0]

    def solved(
        self, vectors: VectorStore, tolerances: np.ndarray
    ) -> tuple[VectorStore, np.ndarray]:
        """Run CG until the residual norms are within ``tolerances``. Return the vectors and the last CG step size."""
        if self.hessian is _HessianStrategy.PASSES:
            return _run_conjugate_gradient(
                vectors,
                self._multiply,
                lambda store: store.total(_compute_cg_dot_products),
                tolerances,
            )
        if not isinstance(vectors, BroadcastVectors):
            local_vectors = LocalVectors.from_arrow(
                vectors.table().toArrow(), vectors.width
            )
            solution, alpha = self.solved(
                BroadcastVectors(self.blocks.rows.sparkSession, local_vectors),
                tolerances,
            )
            solution_df = solution.table()
            solution.release()
            return self.placed(solution_df), alpha
        values, alpha = _run_conjugate_gradient(
            vectors.local.values,
            self._multiplier(vectors),
            _compute_cg_dot_products,
            tolerances,
        )
        return vectors.replaced(LocalVectors(vectors.local.keys, values)), alpha

    def best_length(self, vectors: VectorStore, alpha: np.ndarray) -> np.ndarray:
        loss_weight = self.loss_weight

        def compute_losses(block: pa.Table, local_vectors: LocalVectors) -> pa.Table:
            examples = _ExampleBlock(block, local_vectors, loss_weight)
            margins, deltas = (
                examples.signs * examples.per_row(x)
                for x in (examples.state.weights, examples.state.newton_step(alpha))
            )
            losses = [
                (examples.shares * np.logaddexp(0, -margins - step_size * deltas)).sum(
                    axis=0
                )
                for step_size in _LINE_SEARCH_STEP_SIZES
            ]
            return pa.table({"totals": to_list_array(np.reshape(losses, (1, -1)))})

        def compute_penalties(values: np.ndarray) -> np.ndarray:
            state = _SolverState.of(values)
            candidates = (
                state.weights + step_size * state.newton_step(alpha)
                for step_size in _LINE_SEARCH_STEP_SIZES
            )
            return np.array(
                [
                    (state.penalties * weights**2).sum(axis=0) / 2
                    for weights in candidates
                ]
            )

        objectives = vectors.total(compute_penalties)
        total_losses = self.blocks.total(
            vectors.map_blocks(self.blocks, compute_losses, TOTALS_SCHEMA),
            objectives.size,
        )
        objectives += total_losses.reshape(objectives.shape)
        # Compare with a tolerance: near the optimum, the objectives differ only by rounding error.
        return _LINE_SEARCH_STEP_SIZES[
            np.argmax(objectives <= objectives.min(axis=0) * (1 + 1e-12), axis=0)
        ]

    def _multiply(
        self, vectors: VectorStore, alpha: np.ndarray, beta: np.ndarray
    ) -> VectorStore:
        loss_weight = self.loss_weight

        def compute_hessian_product(
            block: pa.Table, local_vectors: LocalVectors
        ) -> BlockUpdate:
            examples = _ExampleBlock(block, local_vectors, loss_weight)
            _, curvatures = examples.slopes_and_curvatures(examples.state.weights)
            return BlockUpdate(
                examples.keys,
                examples.per_key(
                    curvatures
                    * examples.per_row(examples.state.turned(alpha, beta).direction)
                ),
            )

        def update_state(current: np.ndarray, sums: np.ndarray) -> np.ndarray:
            return _SolverState.of(current).turned(alpha, beta).multiplied(sums)

        return vectors.step(
            self.blocks,
            compute_hessian_product,
            UpdateRule(update_state, self.start, len(alpha)),
        )[0]

    def _multiplier(self, vectors: BroadcastVectors) -> Callable[..., np.ndarray]:
        """Collect the sparse Hessian, whose size has been checked, and return a driver-side :meth:`_multiply`."""
        loss_weight = self.loss_weight
        keys = vectors.local.keys
        num_partitions = (
            self.blocks.tasks if self.hessian is _HessianStrategy.SUMMED_CELLS else 1
        )

        def compute_chunk_entries(
            chunk: pa.Table, local_vectors: LocalVectors
        ) -> tuple[np.ndarray, np.ndarray]:
            examples = _ExampleBlock(chunk, local_vectors, loss_weight)
            left, right, values = examples.per_pair(
                examples.slopes_and_curvatures(examples.state.weights)[1]
            )
            return (
                np.searchsorted(local_vectors.keys, left) * len(local_vectors.keys)
                + np.searchsorted(local_vectors.keys, right),
                values,
            )

        def compute_block_entries(
            block: pa.Table, local_vectors: LocalVectors
        ) -> pa.Table:
            cumulative_pairs = np.square(
                block[KEYS_COL].combine_chunks().value_lengths().to_numpy(),
                dtype=np.int64,
            ).cumsum()
            bounds = [
                0,
                *(
                    np.flatnonzero(np.diff(cumulative_pairs // _PAIRS_PER_CHUNK)) + 1
                ).tolist(),
                len(block),
            ]
            chunk_entries = [
                compute_chunk_entries(block[start:end], local_vectors)
                for start, end in itertools.pairwise(bounds)
            ]
            return _pack_hessian_cells(
                *sum_by_index(*map(np.concatenate, zip(*chunk_entries))), num_partitions
            )

        entries_df = vectors.map_blocks(
            self.blocks, compute_block_entries, _HESSIAN_CELL_SCHEMA
        )
        if self.hessian is _HessianStrategy.SUMMED_CELLS:
            by_partition = entries_df.repartitionById(num_partitions, "stripe").groupBy(
                "stripe"
            )
            entries_df = by_partition.applyInArrow(
                lambda group: _pack_hessian_cells(*_sum_hessian_cells(group)),
                _HESSIAN_CELL_SCHEMA,
            )
        indices, values = _sum_hessian_cells(entries_df.toArrow())
        low, high = np.divmod(indices, len(keys))
        indices, values = np.append(
            indices, (high * len(keys) + low)[low < high]
        ), np.vstack([values, values[low < high]])
        order = np.argsort(indices)
        (row_indices, col_indices), values = (
            np.divmod(indices[order], len(keys)),
            values[order].T.copy(),
        )
        row_offsets = np.searchsorted(row_indices, np.arange(len(keys)))

        def multiply(
            current: np.ndarray, alpha: np.ndarray, beta: np.ndarray
        ) -> np.ndarray:
            state = _SolverState.of(current).turned(alpha, beta)
            return state.multiplied(
                np.add.reduceat(
                    values * state.direction.T.take(col_indices, axis=1),
                    row_offsets,
                    axis=1,
                ).T
            )

        return multiply


def _pack_hessian_cells(
    indices: np.ndarray, values: np.ndarray, num_partitions: int = 1
) -> pa.Table:
    """Partition Hessian entries by flat index modulo ``num_partitions``, with one row per non-empty partition."""
    order = np.argsort(indices % num_partitions)
    partition_ids, starts = np.unique(
        indices[order] % num_partitions, return_index=True
    )
    offsets = np.int32([*starts, len(indices)])
    index_lists = pa.ListArray.from_arrays(offsets, indices[order])
    value_lists = pa.ListArray.from_arrays(
        offsets * values.shape[1], values[order].ravel()
    )
    return pa.table(
        {
            "stripe": np.int32(partition_ids),
            "places": index_lists,
            "values": value_lists,
        }
    )


def _sum_hessian_cells(entries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    indices, values = (
        entries[name].combine_chunks().flatten().to_numpy()
        for name in ("places", "values")
    )
    return sum_by_index(indices, values.reshape(len(indices), -1))


def _run_conjugate_gradient[States](
    states: States,
    multiply: Callable[..., States],
    dot_products: Callable[[States], np.ndarray],
    tolerances: np.ndarray,
) -> tuple[States, np.ndarray]:
    """Iterate until each model's residual is within tolerance. A truncated run still gives a descent direction."""
    alpha = beta = np.zeros(len(tolerances))
    for _ in range(_MAX_CG_ITERATIONS):
        states = multiply(states, alpha, beta)
        residual_sq, curvature, cross_term, product_sq = dot_products(states)
        active = (residual_sq > tolerances**2) & (curvature > 0)
        alpha = np.divide(
            residual_sq, curvature, out=np.zeros(len(tolerances)), where=active
        )
        # Derive the next squared residual norm from these dot products to save a pass.
        next_residual_sq = residual_sq - 2 * alpha * cross_term + alpha**2 * product_sq
        beta = np.divide(
            next_residual_sq, residual_sq, out=np.zeros(len(tolerances)), where=active
        )
        if not (active & (next_residual_sq > tolerances**2)).any():
            break
    return states, alpha


def _compute_cg_dot_products(vectors: np.ndarray) -> np.ndarray:
    _, _, curvatures, residual, _, direction, product = _SolverState.of(vectors)
    preconditioned = residual / curvatures
    return np.sum(
        [
            residual * preconditioned,
            direction * product,
            product * preconditioned,
            product**2 / curvatures,
        ],
        axis=1,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))

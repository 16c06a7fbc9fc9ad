"""Mini-batch inputs and the trainable layers used to build the architectures."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np

from clickloom.fields import FeatureSpec, Field
from clickloom.models.neural.recurrence import PackedSequence, compute_gru_states
from clickloom.models.neural.tensor import (
    Tensor,
    affine,
    cache_sized_slices,
    concat,
    fused_op,
    largest,
    placed,
    relu,
    sigmoid,
    softmax,
    segment_softmax,
    standardized,
    scatter_add,
    gather_rows,
    tanh,
)

# Roles whose values map to a vector, in the order their keys appear in a row.
KEYED_ROLES = ("sparse", "multi", "history", "negative")
ACTIVATIONS = {"relu": relu, "sigmoid": sigmoid, "tanh": tanh, "linear": lambda x: x}


class Batch:
    """A mini-batch of rows as tensors. Each key's vector has named parts, such as its embedding and linear weight."""

    def __init__(
        self,
        spec: FeatureSpec,
        parts: Mapping[str, Tensor],
        mask: np.ndarray,
        values: np.ndarray,
    ):
        self.spec = spec
        self.parts = parts
        self._filled = mask
        self._values = values
        keyed = spec.having(*KEYED_ROLES)
        self._first_slot = dict(
            zip(
                (field.name for field in keyed),
                np.cumsum([0, *(f.slots for f in keyed)]),
            )
        )

    def dense(self, names: Sequence[str] | None = None) -> Tensor:
        """Return the ``(rows, fields)`` values of the dense fields, optionally filtered by ``names``."""
        indices = [
            i
            for i, name in enumerate(self.spec.names("dense"))
            if names is None or name in names
        ]
        return Tensor(self._values[:, indices])

    def vectors(self, part: str, names: Sequence[str] | None = None) -> Tensor:
        """Return ``(rows, fields, width)`` vectors for the sparse fields, then the pooled multi-valued fields."""
        selected = [
            field
            for field in self.spec.having("sparse", "multi")
            if names is None or field.name in names
        ]
        slots = [
            self._first_slot[field.name] for field in selected if field.role == "sparse"
        ]
        all_vectors = self.parts[part]
        sparse = (
            all_vectors if len(slots) == all_vectors.shape[1] else all_vectors[:, slots]
        )
        return concat(
            [
                sparse,
                *(
                    self._pooled(part, field)
                    for field in selected
                    if field.role == "multi"
                ),
            ],
            axis=1,
        )

    def candidate(self) -> Tensor:
        """Return the concatenated embeddings of the fields that have a history, with shape ``(rows, 1, width)``."""
        slots = [self._first_slot[field.of] for field in self.spec.having("history")]
        return concat([self.parts["embedding"][:, slot : slot + 1] for slot in slots])

    def entries(self, role: str) -> tuple[Tensor, np.ndarray]:
        """Return the concatenated embeddings of a role's sequence fields, and a mask that is false on padding."""
        sequences = [self._list("embedding", field) for field in self.spec.having(role)]
        return concat([vectors for vectors, _ in sequences]), sequences[0][1]

    def _list(self, part: str, field: Field) -> tuple[Tensor, np.ndarray]:
        slots = slice(
            self._first_slot[field.name], self._first_slot[field.name] + field.slots
        )
        shape = (len(self._filled), *field.shape, -1)
        mask = self._filled[:, slots].reshape(shape)
        return self.parts[part][:, slots].reshape(*shape) * mask, mask

    def _pooled(self, part: str, field: Field) -> Tensor:
        vectors, mask = self._list(part, field)
        if field.combiner == "max":
            return largest(vectors.swap(1, 2), 1).swap(1, 2)
        total = vectors.sum(1, keep=True)
        return (
            total
            if field.combiner == "sum"
            else total * (1 / (mask.sum(1, keepdims=True) + 1e-8))
        )


class Layers:
    """Layer operations for a single forward pass over named weights.

    Passing a random generator enables training mode, which tracks gradients, applies dropout, normalizes with batch
    statistics, and lazily initializes missing weights.
    """

    def __init__(
        self, weights: dict[str, np.ndarray], rng: np.random.Generator | None = None
    ):
        self.weights = weights
        self.random = rng
        self.training = rng is not None
        self.used: dict[str, Tensor] = {}
        self.penalties: dict[str, float] = {}
        self.statistics: dict[str, np.ndarray] = {}
        self.extra_losses: list[Tensor] = []

    def weight(
        self, name: str, *shape: int, fill: float | None = None, l2: float = 0.0
    ) -> Tensor:
        """Get or create a weight, initialized to the constant ``fill`` if given and Glorot normal otherwise."""
        if name not in self.weights and self.training:
            stddev = math.sqrt(2 / (math.prod(shape[:-1]) + shape[-1]))
            self.weights[name] = (
                self.random.normal(0, stddev, shape)
                if fill is None
                else np.full(shape, fill)
            )
        if name not in self.used:
            self.used[name] = Tensor(self.weights[name], tracked=self.training)
            self.penalties[name] = l2
        return self.used[name]

    def dense(
        self,
        name: str,
        x: Tensor,
        units: int,
        bias: float | None = 0.0,
        l2: float = 0.0,
    ) -> Tensor:
        """Apply a fully connected layer to the last axis. ``bias`` is the initial bias, or None for no bias."""
        kernel = self.weight(f"{name}.kernel", x.shape[-1], units, l2=l2)
        return (
            x @ kernel
            if bias is None
            else affine(x, kernel, self.weight(f"{name}.bias", units, fill=bias))
        )

    def standardize(self, name: str, x: Tensor, epsilon: float) -> Tensor:
        """Standardize each unit, using batch statistics in training and the stored statistics at inference."""
        if not self.training:
            return (x - self.weights[f"{name}.mean"]) * (
                1 / np.sqrt(self.weights[f"{name}.variance"] + epsilon)
            )
        y, mean, variance = standardized(x.reshape(-1, x.shape[-1]), epsilon)
        self.statistics |= {f"{name}.mean": mean, f"{name}.variance": variance}
        return y.reshape(*x.shape)

    def batch_norm(self, name: str, x: Tensor) -> Tensor:
        scaled = self.standardize(name, x, 1e-3) * self.weight(
            f"{name}.scale", x.shape[-1], fill=1.0
        )
        return scaled + self.weight(f"{name}.shift", x.shape[-1], fill=0.0)

    def dropout(self, x: Tensor, rate: float) -> Tensor:
        if not (self.training and rate):
            return x
        return x * ((self.random.random(x.shape) >= rate) / (1 - rate))

    def activate(self, name: str, x: Tensor, activation: str) -> Tensor:
        if activation != "dice":
            return ACTIVATIONS[activation](x)
        gate = sigmoid(self.standardize(f"{name}.dice", x, 1e-9))
        alpha = self.weight(f"{name}.dice.leak", x.shape[-1], fill=0.0)
        return x * (gate * (1 - alpha) + alpha)

    def network(
        self,
        name: str,
        x: Tensor,
        units: Sequence[int],
        activation: str,
        l2: float = 0.0,
        dropout: float = 0.0,
        batch_norm: bool = False,
    ) -> Tensor:
        for layer, width in enumerate(units):
            x = self.dense(f"{name}.{layer}", x, width, l2=l2)
            x = self.batch_norm(f"{name}.{layer}.norm", x) if batch_norm else x
            x = self.dropout(self.activate(f"{name}.{layer}", x, activation), dropout)
        return x

    def convolve(self, name: str, x: Tensor, width: int, filters: int) -> Tensor:
        """Apply a same-padded convolution along the field axis of ``(rows, dimensions, fields, channels)``.

        There are few fields, so a single multiplication by the kernel's banded matrix is fastest.
        """
        n_rows, n_dims, n_fields, channels = x.shape
        tap_idx = np.arange(n_fields)[:, None] - np.arange(n_fields) + (width - 1) // 2
        kernel = self.weight(f"{name}.kernel", width, channels, filters).reshape(
            width, -1
        )
        band = ((tap_idx.reshape(-1, 1) == np.arange(width)) @ kernel).reshape(
            n_fields, n_fields, channels, filters
        )
        bias = (
            np.ones((n_fields, 1)) * self.weight(f"{name}.bias", filters, fill=0.0)
        ).reshape(-1)
        y = affine(
            x.reshape(n_rows * n_dims, -1),
            band.swap(1, 2).reshape(n_fields * channels, -1),
            bias,
        )
        return y.reshape(n_rows, n_dims, n_fields, filters)

    def relevance(
        self,
        name: str,
        candidate: Tensor,
        history: Tensor,
        mask: np.ndarray,
        units: Sequence[int],
        activation: str,
        normalize: bool,
    ) -> Tensor:
        """Return ``(rows, steps, 1)`` attention scores of the history against the candidate. Padding is not scored."""
        valid = mask[:, :, 0]
        scores = history.like(np.zeros(mask.shape))
        if valid.any():
            q = (candidate + np.zeros(mask.shape))[valid]
            k = history[valid]
            hidden = self.network(name, concat([q, k, q - k, q * k]), units, activation)
            scores = placed(self.dense(f"{name}.score", hidden, 1), valid)
        return softmax(scores, 1, mask) if normalize else scores

    def gru(
        self,
        name: str,
        x: Tensor,
        mask: np.ndarray,
        attention: Tensor | None = None,
        update_gate: bool = True,
    ) -> tuple[Tensor, Tensor]:
        """Run a GRU over ``(rows, steps, width)`` and return all states (zero on padding) and the last valid state.

        Attention reduces the fraction of the previous state retained at each step. If ``update_gate`` is false,
        attention alone determines that fraction.
        """
        width, valid = x.shape[2], mask[:, :, 0]
        packed = PackedSequence(valid)
        inputs = x.reshape(-1, width)[packed.places]
        states = compute_gru_states(
            packed,
            self.dense(f"{name}.gates", inputs, 2 * width, bias=1.0),
            self.dense(f"{name}.proposal", inputs, width),
            self.weight(f"{name}.gates.state.kernel", width, 2 * width),
            self.weight(f"{name}.proposal.state.kernel", width, width),
            (
                x.like(np.ones(inputs.shape))
                if attention is None
                else 1 - attention.reshape(-1, 1)[packed.places]
            ),
            update_gate,
        )
        return placed(states[packed.ranks], valid), placed(
            states[packed.last], valid.any(1)
        )

    def lstm(
        self, name: str, x: Tensor, reverse: bool, hard_gates: bool = False
    ) -> Tensor:
        n_rows, n_steps, width = x.shape
        gate_fn = _hard_sigmoid if hard_gates else sigmoid
        # Put rows on the last axis so that each gate of a step is a contiguous block.
        inputs = (
            self.dense(name, x, 4 * width, bias=1.0)
            .flat()
            .swap(0, 1)
            .reshape(n_steps, -1, n_rows)
        )
        kernel = self.weight(f"{name}.state.kernel", width, 4 * width).swap(0, 1)
        state = cell = x.like(np.zeros((width, n_rows)))
        states = {}
        for step in sorted(range(n_steps), reverse=reverse):
            gates = inputs[step] + kernel @ state
            in_gate, forget_gate, cell_gate, out_gate = (
                gates[gate * width : (gate + 1) * width] for gate in range(4)
            )
            cell = gate_fn(forget_gate) * cell + gate_fn(in_gate) * tanh(cell_gate)
            state = states[step] = gate_fn(out_gate) * tanh(cell)
        return (
            concat([states[step] for step in range(n_steps)], axis=0)
            .swap(0, 1)
            .reshape(n_rows, n_steps, width)
        )


def _hard_sigmoid(x: Tensor) -> Tensor:
    return relu(x * 0.2 + 0.5) - relu(x * 0.2 - 0.5)


def multi_head_attention(
    queries: Tensor,
    keys: Tensor,
    values: Tensor,
    heads: int,
    mask: np.ndarray | None = None,
) -> Tensor:
    """Apply multi-head attention to ``(rows, seq_len, width)`` inputs.

    ``mask`` has shape ``(rows, 1, key position, query position)`` and is true where attention is allowed.

    Rows are processed in small chunks. The key position is the outermost axis of the attention weights, so the softmax
    over it operates on long contiguous blocks.
    """
    n_rows, seq_len, width = queries.shape
    dtype = values.value.dtype
    requires_grad = queries.tracked or keys.tracked or values.tracked

    def split_heads(x: np.ndarray) -> np.ndarray:
        return x.reshape(len(x), seq_len, heads, width // heads).swapaxes(1, 2)

    def to_batch_first(weights: np.ndarray) -> np.ndarray:
        return weights.transpose(1, 2, 0, 3)

    def matmul_key_first(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        products = np.empty((seq_len, len(left), heads, seq_len), dtype)
        np.matmul(left, right, out=to_batch_first(products))
        return products

    attended = np.empty(values.shape, dtype)
    saved_weights = []
    for chunk in cache_sized_slices(n_rows, heads * seq_len**2):
        query, value = (
            np.ascontiguousarray(split_heads(x.value[chunk]).mT)
            for x in (queries, values)
        )
        weights = matmul_key_first(split_heads(keys.value[chunk]), query)
        if mask is not None:
            np.copyto(to_batch_first(weights), -(2.0**32), where=~mask[chunk])
        weights -= weights.max(0)
        np.exp(weights, out=weights)
        weights /= weights.sum(0)
        split_heads(attended[chunk])[:] = (value @ to_batch_first(weights)).mT
        if requires_grad:
            saved_weights.append((chunk, weights))

    def backward(gradient):
        d_queries, d_keys, d_values = np.empty((3, *attended.shape), dtype)
        for chunk, weights in saved_weights:
            d_output = split_heads(gradient[chunk])
            np.matmul(
                to_batch_first(weights), d_output, out=split_heads(d_values[chunk])
            )
            d_scores = matmul_key_first(
                split_heads(values.value[chunk]), np.ascontiguousarray(d_output.mT)
            )
            d_scores -= (d_scores * weights).sum(0)
            d_scores *= weights
            if mask is not None:
                np.copyto(to_batch_first(d_scores), 0, where=~mask[chunk])
            np.matmul(
                to_batch_first(d_scores),
                split_heads(queries.value[chunk]),
                out=split_heads(d_keys[chunk]),
            )
            np.matmul(
                to_batch_first(d_scores).mT,
                split_heads(keys.value[chunk]),
                out=split_heads(d_queries[chunk]),
            )
        return d_queries, d_keys, d_values

    return fused_op(attended, [queries, keys, values], backward)


def attention_excluding_self(
    queries: Tensor, keys: Tensor, values: Tensor, heads: int, mask: np.ndarray
) -> Tensor:
    """Apply attention from each valid position to the other valid positions in its row. Padding outputs are zero.

    Only pairs of valid positions are scored. If a row has a single valid position, it has no keys to attend to and
    weights all positions in the row uniformly, including padding.
    """
    _, seq_len, width = queries.shape
    lengths = mask.sum(1)
    positions = np.flatnonzero(mask)
    key_counts = lengths.repeat(lengths) - 1
    rank_in_row = mask.cumsum(1)[mask] - 1
    query_idx = np.arange(len(positions)).repeat(key_counts)
    offset = (
        np.arange(len(query_idx))
        - (key_counts.cumsum() - key_counts + rank_in_row)[query_idx]
    )
    key_idx = query_idx + offset + (offset >= 0)
    query, key, value = (
        gather_rows(x.reshape(-1, width), positions[idx]).reshape(
            len(idx), heads, width // heads
        )
        for x, idx in ((queries, query_idx), (keys, key_idx), (values, key_idx))
    )
    weights = segment_softmax((query * key).sum(2), key_counts[key_counts > 0]).reshape(
        len(key_idx), heads, 1
    )
    singletons = positions[key_counts == 0]
    terms = [
        (weights * value).reshape(len(key_idx), width),
        values[singletons // seq_len].sum(1) * (1 / seq_len),
    ]
    return scatter_add(
        concat(terms, axis=0), np.append(positions[query_idx], singletons), mask.size
    ).reshape(*values.shape)


def bi_interaction(embeddings: Tensor) -> Tensor:
    """Sum the elementwise products of all field pairs, in time linear in the number of fields."""
    total = embeddings.sum(1)
    return (total * total - (embeddings * embeddings).sum(1)) * 0.5


def gather_field_pairs(embeddings: Tensor) -> tuple[Tensor, Tensor]:
    """Return the left and right embeddings of every field pair ``(i, j)`` with ``i < j``."""
    one_hot = np.eye(embeddings.shape[1])
    left_idx, right_idx = np.triu_indices(embeddings.shape[1], 1)
    return one_hot[left_idx] @ embeddings, one_hot[right_idx] @ embeddings

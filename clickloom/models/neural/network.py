"""Executor-side scoring and mini-batch Adam training for one block of encoded rows."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickloom.fields import FeatureSpec
from clickloom.functions.arrow import factorize, to_matrix
from clickloom.models.neural.architectures import Architecture
from clickloom.models.neural.layers import KEYED_ROLES, Batch, Layers
from clickloom.models.neural.tensor import Tensor, cache_sized_slices, sigmoid, softplus
from clickloom.plans.blocks import KEYS_COL
from clickloom.plans.parameters import (
    LocalVectors,
    RandomNormalInitializer,
    BlockUpdate,
    sum_by_index,
)

VALUES_COLUMN = "_values"
LABEL_COLUMN = "_label"
PADDING_KEY = 0

_SCORING_BATCH_SIZE = 256
# Weight of each mini-batch in the running batch normalisation statistics.
_BATCH_NORM_MOMENTUM = 0.5


class Gradients(NamedTuple):
    """The result of a forward and backward pass. Gradients include regularisation; the mean ``loss`` does not."""

    loss: float
    slots: np.ndarray
    layers: dict[str, np.ndarray]
    statistics: dict[str, np.ndarray]


class Network:
    """An architecture bound to a feature spec.

    Its parameters are one embedding vector of size ``width`` per key, plus the layer weights, whose count does not
    depend on the data. Layer weights are passed around as one flat array, with the layout given by ``shapes``.
    """

    def __init__(self, architecture: Architecture, spec: FeatureSpec):
        architecture.check(spec)
        self.architecture = architecture
        self.spec = spec
        self.slots = sum(field.slots for field in spec.having(*KEYED_ROLES))
        widths = architecture.parts(spec)
        self.width = sum(widths.values())
        self.parts = _spans(widths)
        self.shapes = {
            name: value.shape for name, value in self._draw_layers(0).items()
        }
        self._spans = _spans(
            {name: math.prod(shape) for name, shape in self.shapes.items()}
        )
        self.size = sum(map(math.prod, self.shapes.values()))

    def start_vectors(self, seed: int) -> RandomNormalInitializer:
        return RandomNormalInitializer(
            (self.architecture.init_deviation,) * self.width, seed
        )

    def start_layers(self, seed: int, mean_label: float) -> np.ndarray:
        weights = self._draw_layers(seed)
        prior = np.clip(mean_label, 1e-4, 1 - 1e-4)
        weights["bias"][:] = (
            np.log(prior / (1 - prior))
            if self.architecture.task == "binary"
            else mean_label
        )
        return self.flatten(weights)

    def _draw_layers(self, seed: int) -> dict[str, np.ndarray]:
        """Create and initialise the layer weights by running a forward pass on two dummy rows."""
        net = Layers({}, np.random.default_rng(seed))
        vectors = np.zeros((2, self.slots, self.width))
        values = np.zeros((2, len(self.spec.having("dense"))))
        self.architecture.output(
            self._batch(vectors, np.ones((2, self.slots), bool), values), net
        )
        init_stats = {
            name: np.full_like(value, name.endswith(".variance"))
            for name, value in net.statistics.items()
        }
        return net.weights | init_stats

    def flatten(self, weights: Mapping[str, np.ndarray]) -> np.ndarray:
        actual = {name: np.shape(value) for name, value in weights.items()}
        if actual != self.shapes:
            mismatched = sorted(
                name
                for name in actual | self.shapes
                if actual.get(name) != self.shapes.get(name)
            )
            raise ValueError(
                f"layer weights are missing, unknown or misshapen: {mismatched}"
            )
        return np.concatenate(
            [np.ravel(weights[name]) for name in self.shapes], dtype=np.float32
        )

    def unflatten(self, layers: np.ndarray) -> dict[str, np.ndarray]:
        """Return views into the flat weight array, keyed by weight name."""
        return {
            name: layers[span].reshape(self.shapes[name])
            for name, span in self._spans.items()
        }

    def _batch(
        self,
        vectors: np.ndarray,
        mask: np.ndarray,
        values: np.ndarray,
        tracked: bool = False,
    ) -> Batch:
        parts = {
            name: np.ascontiguousarray(vectors[:, :, span])
            for name, span in self.parts.items()
        }
        return Batch(
            self.spec,
            {name: Tensor(part, tracked=tracked) for name, part in parts.items()},
            mask,
            values,
        )

    def _unpack(
        self, block: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the block's distinct keys, each slot's index into them, the non-padding mask and the dense values."""
        slot_keys = to_matrix(block[KEYS_COL], self.slots)
        keys, indices = factorize(slot_keys)
        values = to_matrix(block[VALUES_COLUMN], len(self.spec.having("dense")))
        return keys, indices, slot_keys != PADDING_KEY, values

    def losses(self, outputs: Tensor, labels: np.ndarray) -> Tensor:
        if self.architecture.task == "binary":
            return softplus(outputs) - outputs * labels
        return (outputs - labels) * (outputs - labels)

    def outputs(
        self, block: pa.Table, vectors: LocalVectors, layers: np.ndarray
    ) -> Tensor:
        """Return each row's logit or regression output, computed in the dtype of ``layers``."""
        keys, indices, mask, values = self._unpack(block)
        table = vectors.take(keys).astype(layers.dtype)
        values = values.astype(layers.dtype)
        weights = self.unflatten(layers)
        outputs = np.empty(len(indices))
        for start in range(0, len(indices), _SCORING_BATCH_SIZE):
            rows = slice(start, start + _SCORING_BATCH_SIZE)
            batch = self._batch(
                table.take(indices[rows], axis=0), mask[rows], values[rows]
            )
            outputs[rows] = self.architecture.output(batch, Layers(weights)).value[:, 0]
        return Tensor(outputs)

    def predictions(
        self, block: pa.Table, vectors: LocalVectors, layers: np.ndarray
    ) -> np.ndarray:
        """Compute scores in double precision and round them, so identical rows score the same in any mini-batch."""
        outputs = self.outputs(block, vectors, layers.astype(np.float64))
        return (
            sigmoid(outputs) if self.architecture.task == "binary" else outputs
        ).value.round(12)

    def gradients(
        self,
        vectors: np.ndarray,
        mask: np.ndarray,
        values: np.ndarray,
        labels: np.ndarray,
        net: Layers,
    ) -> Gradients:
        batch = self._batch(vectors, mask, values, tracked=True)
        loss = self.losses(
            self.architecture.output(batch, net).reshape(-1), labels
        ).mean()
        sum(net.extra_losses, loss).backward()
        slot_grads = [
            np.zeros_like(part.value) if part.gradient is None else part.gradient
            for part in batch.parts.values()
        ]
        layer_grads = {
            name: (
                weight.gradient + 2 * net.penalties[name] * weight.value
                if net.penalties[name]
                else weight.gradient
            )
            for name, weight in net.used.items()
        }
        return Gradients(
            float(loss.value),
            np.concatenate(slot_grads, axis=2),
            layer_grads,
            net.statistics,
        )

    def train(
        self,
        block: pa.Table,
        vectors: LocalVectors,
        layers: np.ndarray,
        initializer: RandomNormalInitializer,
        lr: float,
        batch_size: int,
        rng: np.random.Generator,
    ) -> BlockUpdate:
        """Take one Adam step per mini-batch and return the parameter deltas.

        Each key's update is ``[1, delta...]``, and the totals are ``[row count, total loss, row count * delta...]``.
        Updates are sparse: a step only updates and regularises the embeddings used by its mini-batch.
        """
        keys, indices, mask, values = self._unpack(block)
        values = values.astype(np.float32)
        labels = block[LABEL_COLUMN].to_numpy()
        initial_table = vectors.take(keys, initializer)
        table = initial_table.copy()
        trained_layers = layers.copy()
        weights = self.unflatten(trained_layers)
        decay = np.empty(self.width, np.float32)
        for name, span in self.parts.items():
            is_embedding = name.endswith("embedding")
            decay[span] = 2 * (
                self.architecture.l2_embedding
                if is_embedding
                else self.architecture.l2_linear
            )
        table_moments = np.zeros((2, *table.shape), np.float32)
        layer_moments = {
            name: np.zeros((2, *shape), np.float32)
            for name, shape in self.shapes.items()
        }
        total_loss = 0.0
        batches = np.array_split(
            rng.permutation(len(labels)), math.ceil(len(labels) / batch_size)
        )
        for step, rows in enumerate(batches, 1):
            slot_vectors = table.take(indices[rows], axis=0)
            grads = self.gradients(
                slot_vectors,
                mask[rows],
                values[rows],
                labels[rows],
                Layers(weights, rng),
            )
            total_loss += grads.loss * len(rows)
            for name, grad in grads.layers.items():
                _apply_adam_step(weights[name], layer_moments[name], grad, step, lr)
            for name, statistic in grads.statistics.items():
                weights[name] += (statistic - weights[name]) * max(
                    _BATCH_NORM_MOMENTUM, 1 / step
                )
            active_idx, grad = sum_by_index(
                indices[rows].ravel(), grads.slots.reshape(-1, self.width)
            )
            current = table.take(active_idx, axis=0)
            active_moments = table_moments.take(active_idx, axis=1)
            table[active_idx] = current - _compute_adam_update(
                active_moments, grad + decay * current, step, lr
            )
            table_moments[:, active_idx] = active_moments
        totals = np.concatenate(
            [
                np.float32([len(labels), total_loss]),
                (trained_layers - layers) * len(labels),
            ]
        )
        non_padding = keys != PADDING_KEY
        return BlockUpdate(
            keys[non_padding],
            np.insert(table - initial_table, 0, 1, axis=1)[non_padding],
            totals,
        )


def _spans(sizes: Mapping[str, int]) -> dict[str, slice]:
    bounds = itertools.pairwise([0, *itertools.accumulate(sizes.values())])
    return {name: slice(*span) for name, span in zip(sizes, bounds)}


def _apply_adam_step(
    weights: np.ndarray, moments: np.ndarray, grad: np.ndarray, step: int, lr: float
) -> None:
    """Apply an Adam step in place. It makes about a dozen passes over the data, so large layers are chunked."""
    for chunk in cache_sized_slices(len(weights), math.prod(weights.shape[1:])):
        weights[chunk] -= _compute_adam_update(moments[:, chunk], grad[chunk], step, lr)


def _compute_adam_update(
    moments: np.ndarray, grad: np.ndarray, step: int, lr: float
) -> np.ndarray:
    """Update both moment estimates in place and return the update to subtract from the weights."""
    first_moment, second_moment = moments
    buffer = grad - first_moment
    first_moment += np.multiply(buffer, 0.1, out=buffer)
    np.subtract(np.square(grad, out=buffer), second_moment, out=buffer)
    second_moment += np.multiply(buffer, 0.001, out=buffer)
    np.add(
        np.sqrt(second_moment, out=buffer),
        1e-7 * math.sqrt(1 - 0.999**step),
        out=buffer,
    )
    np.divide(first_moment, buffer, out=buffer)
    return np.multiply(
        buffer, lr * math.sqrt(1 - 0.999**step) / (1 - 0.9**step), out=buffer
    )

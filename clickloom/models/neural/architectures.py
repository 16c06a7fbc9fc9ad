"""CTR model architectures. Each defines validated hyperparameters and a forward pass."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

import numpy as np

from clickloom.fields import FeatureSpec
from clickloom.models.neural.interactions import compressed_products
from clickloom.models.neural.layers import (
    ACTIVATIONS,
    Batch,
    Layers,
    multi_head_attention,
    attention_excluding_self,
    bi_interaction,
    gather_field_pairs,
)
from clickloom.models.neural.tensor import (
    Tensor,
    concat,
    largest,
    log,
    max_pool,
    pairwise_dot_products,
    permuted,
    relu,
    sigmoid,
    softmax,
    softplus,
    scatter_add,
    tanh,
)

FieldNames = Sequence[str] | None

# Each embedding chunk adds a row to the join, so cap the number of chunks even for the widest embedding.
_MAX_PIECES = 8


def _require(condition: object, message: str) -> None:
    if not condition:
        raise ValueError(message)


def _require_activation(name: str) -> None:
    _require(name in (*ACTIVATIONS, "dice"), f"unknown activation {name!r}")


def _require_known_fields(spec: FeatureSpec, *name_lists: FieldNames) -> None:
    unknown = [
        name for names in name_lists for name in names or () if name not in spec.names()
    ]
    _require(not unknown, f"the field list does not hold {unknown}")


@dataclass(frozen=True, kw_only=True)
class Architecture(ABC):
    """Base architecture. ``task`` is ``binary`` (logit output, log loss) or ``regression`` (squared error loss)."""

    task: str = "binary"
    init_deviation: float = 1e-4
    l2_embedding: float = 1e-5
    l2_linear: float = 1e-5

    roles: ClassVar = ("sparse", "multi", "dense")
    least_fields: ClassVar = 1
    needs_vocabulary: ClassVar = False

    def check(self, spec: FeatureSpec) -> None:
        """Raise ``ValueError`` if the hyperparameters are invalid or incompatible with the feature spec."""
        name = type(self).__name__
        _require(self.task in ("binary", "regression"), f"unknown task {self.task!r}")
        _require(
            min(self.init_deviation, self.l2_embedding, self.l2_linear) >= 0,
            "negative deviation or penalty",
        )
        _require(
            all(field.role in self.roles for field in spec),
            f"{name} takes only fields of the roles {self.roles}",
        )
        _require(
            len(spec.fields) >= self.least_fields,
            f"{name} needs at least {self.least_fields} fields",
        )

    def stored_fields(self, spec: FeatureSpec) -> FeatureSpec:
        """Return the feature spec to use for storage, where all of a model's vectors have the same width."""
        return spec

    @abstractmethod
    def parts(self, spec: FeatureSpec) -> dict[str, int]:
        """Return the width of each named part of a key's vector. Names ending in ``embedding`` denote embeddings."""

    @abstractmethod
    def output(self, batch: Batch, net: Layers) -> Tensor:
        """Compute the ``(rows, 1)`` model output. The ``bias`` weight is initialized to fit the mean label."""

    def _linear(
        self, batch: Batch, net: Layers, part: str = "linear", names: FieldNames = None
    ) -> Tensor:
        total = batch.vectors(part, names).sum(1)
        dense = batch.dense(names)
        if not dense.shape[1]:
            return total
        return total + dense @ net.weight(
            f"{part}.kernel",
            dense.shape[1],
            total.shape[1],
            fill=0.0,
            l2=self.l2_linear,
        )


@dataclass(frozen=True, kw_only=True)
class MLR(Architecture):
    """Softmax-gated mixture of linear models, optionally scaled by the sigmoid of a linear model of ``bias_fields``."""

    regions: int = 4
    region_fields: FieldNames = None
    learner_fields: FieldNames = None
    bias_fields: FieldNames = None

    def check(self, spec):
        super().check(spec)
        _require(self.regions >= 2, "a mixture needs at least two regions")
        _require(
            not any(field.buckets for field in spec), "MLR does not take hashed fields"
        )
        _require_known_fields(
            spec, self.region_fields, self.learner_fields, self.bias_fields
        )

    def parts(self, spec):
        return {"region": self.regions, "learner": self.regions} | (
            {"damping": 1} if self.bias_fields else {}
        )

    def output(self, batch, net):
        gating = self.region_fields or [
            name for name in batch.spec.names() if name not in (self.bias_fields or ())
        ]
        gates = self._linear(batch, net, "region", gating) + net.weight(
            "region.bias", self.regions, fill=0.0
        )
        learners = self._linear(batch, net, "learner", self.learner_fields or gating)
        learners = learners + net.weight("bias", self.regions, fill=0.0)
        mixture = (
            softmax(gates, 1)
            * (sigmoid(learners) if self.task == "binary" else learners)
        ).sum(1, keep=True)
        if self.bias_fields:
            damping = self._linear(
                batch, net, "damping", self.bias_fields
            ) + net.weight("damping.bias", 1, fill=0.0)
            mixture = mixture * sigmoid(damping)
        return (
            log(mixture + 1e-6) - log((1 + 1e-6) - mixture)
            if self.task == "binary"
            else mixture
        )


@dataclass(frozen=True, kw_only=True)
class _EmbeddingArchitecture(Architecture):
    """Base class for models that sum a bias, an optional linear term, and terms computed from field embeddings.

    Dense values are embedded by scaling a learned vector, which is shared across dense fields if ``share_dense`` is
    set and is per field otherwise.
    """

    width: int = 8
    share_dense: bool = True

    linear: ClassVar = True

    def check(self, spec):
        super().check(spec)
        _require(
            self.needs_vocabulary or self.width >= 1,
            "the embedding width must be positive",
        )

    def parts(self, spec):
        return {"embedding": self.width} | ({"linear": 1} if self.linear else {})

    def output(self, batch, net):
        bias = net.weight("bias", 1, fill=0.0)
        return sum(
            self._terms(batch, net),
            bias + self._linear(batch, net) if self.linear else bias,
        )

    @abstractmethod
    def _terms(self, batch: Batch, net: Layers) -> Iterator[Tensor]: ...

    def _fields(self, batch: Batch, net: Layers, part: str = "embedding") -> Tensor:
        """Return ``(rows, fields, width)`` embeddings of the sparse, multi-valued and dense fields."""
        vectors = batch.vectors(part)
        dense = batch.dense()
        if not dense.shape[1]:
            return vectors
        count = 1 if self.share_dense else dense.shape[1]
        scaled = dense.reshape(*dense.shape, 1) * net.weight(
            f"{part}.dense", count, self.width, l2=self.l2_embedding
        )
        return concat([vectors, scaled], axis=1)


@dataclass(frozen=True, kw_only=True)
class AFM(_EmbeddingArchitecture):
    """Factorization machine with attention-weighted pairwise interactions."""

    attention: bool = True
    attention_units: int = 8
    l2_attention: float = 1e-5
    dropout: float = 0.0

    least_fields: ClassVar = 2

    def check(self, spec):
        super().check(spec)
        _require(
            self.attention_units >= 1 and 0 <= self.dropout < 1,
            "attention needs units and a dropout in [0, 1)",
        )

    def _terms(self, batch, net):
        embeddings = self._fields(batch, net)
        if not self.attention:
            yield bi_interaction(embeddings).sum(1, keep=True)
            return
        left, right = gather_field_pairs(embeddings)
        products = left * right
        hidden = relu(
            net.dense("attention", products, self.attention_units, l2=self.l2_attention)
        )
        weights = softmax(
            net.dense("attention.score", hidden, 1, bias=None).swap(1, 2), 2
        )
        yield net.dense(
            "head", net.dropout((weights @ products).flat(), self.dropout), 1, bias=None
        )


@dataclass(frozen=True, kw_only=True)
class _DeepArchitecture(_EmbeddingArchitecture):
    """Base class for models with a multilayer perceptron (MLP)."""

    hidden_units: Sequence[int] = (128, 128)
    activation: str = "relu"
    dropout: float = 0.0
    batch_norm: bool = False
    l2_hidden: float = 0.0

    def check(self, spec):
        super().check(spec)
        _require(
            all(units >= 1 for units in self.hidden_units),
            "every hidden layer needs at least one unit",
        )
        _require_activation(self.activation)
        _require(0 <= self.dropout < 1, "dropout must lie in [0, 1)")

    def _hidden(self, net: Layers, *inputs: Tensor) -> Tensor:
        x = concat([tensor.flat() for tensor in inputs if tensor.value.size])
        options = (self.activation, self.l2_hidden, self.dropout, self.batch_norm)
        return net.network("hidden", x, self.hidden_units, *options)

    def _deep_term(self, net: Layers, *inputs: Tensor) -> Tensor:
        return net.dense("head", self._hidden(net, *inputs), 1, bias=None)


@dataclass(frozen=True, kw_only=True)
class WideDeep(_DeepArchitecture):
    """Linear model over ``wide_fields`` plus an MLP over ``deep_fields``. Both default to all fields."""

    wide_fields: FieldNames = None
    deep_fields: FieldNames = None

    def check(self, spec):
        super().check(spec)
        _require_known_fields(spec, self.wide_fields, self.deep_fields)
        _require(
            self.deep_fields is None or self.deep_fields, "the deep part needs a field"
        )

    def _linear(self, batch, net, part="linear", names=None):
        return super()._linear(batch, net, part, self.wide_fields)

    def _terms(self, batch, net):
        yield self._deep_term(
            net,
            batch.vectors("embedding", self.deep_fields),
            batch.dense(self.deep_fields),
        )


@dataclass(frozen=True, kw_only=True)
class FNN(_DeepArchitecture):
    """MLP over the concatenated field embeddings."""

    def _terms(self, batch, net):
        yield self._deep_term(net, self._fields(batch, net))


@dataclass(frozen=True, kw_only=True)
class DeepFM(_DeepArchitecture):
    """Factorization machine and MLP with shared embeddings. Either component can be disabled."""

    pairs: bool = True

    def _terms(self, batch, net):
        embeddings = self._fields(batch, net)
        if self.pairs:
            yield bi_interaction(embeddings).sum(1, keep=True)
        if self.hidden_units:
            yield self._deep_term(net, embeddings)


@dataclass(frozen=True, kw_only=True)
class NFM(_DeepArchitecture):
    """MLP over bi-interaction pooling, the sum of the elementwise products of all field pairs."""

    pair_dropout: float = 0.0

    def _terms(self, batch, net):
        if self.hidden_units:
            yield self._deep_term(
                net,
                net.dropout(
                    bi_interaction(self._fields(batch, net)), self.pair_dropout
                ),
            )


@dataclass(frozen=True, kw_only=True)
class PNN(_DeepArchitecture):
    """MLP over the embeddings and their pairwise inner products and ``mat``, ``vec`` or ``num`` kernel products."""

    inner: bool = True
    kernel: str | None = None

    linear: ClassVar = False
    least_fields: ClassVar = 2

    def check(self, spec):
        super().check(spec)
        _require(
            self.kernel in (None, "mat", "vec", "num"),
            f"unknown kernel {self.kernel!r}",
        )

    def _terms(self, batch, net):
        embeddings = self._fields(batch, net)
        products = [pairwise_dot_products(embeddings)] if self.inner else []
        if self.kernel:
            left, right = gather_field_pairs(embeddings)
            n_pairs = left.shape[1]
            if self.kernel == "mat":
                left = (
                    left.swap(0, 1)
                    @ net.weight("pair.kernel", n_pairs, self.width, self.width)
                ).swap(0, 1)
            else:
                left = left * net.weight(
                    "pair.kernel", n_pairs, self.width if self.kernel == "vec" else 1
                )
            products.append((left * right).sum(2))
        yield self._deep_term(net, embeddings, *products)


@dataclass(frozen=True, kw_only=True)
class DCN(_DeepArchitecture):
    """Cross network in parallel with an MLP. If ``width`` is None, each field's width depends on its cardinality."""

    width: int | None = None
    cross_layers: int = 2
    l2_cross: float = 1e-5

    linear: ClassVar = False

    @property
    def needs_vocabulary(self):
        return self.width is None

    def check(self, spec):
        super().check(spec)
        _require(
            self.cross_layers > 0 or self.hidden_units,
            "DCN needs cross layers or hidden layers",
        )

    def stored_fields(self, spec):
        """Split embeddings into chunks, so each field is padded to a whole chunk rather than to the widest field."""
        if self.width:
            return spec
        size = max(
            min(self._widths(spec), default=1),
            math.ceil(max(self._widths(spec), default=1) / _MAX_PIECES),
        )
        chunks = [
            chunk
            for field in spec.having("sparse", "multi")
            for chunk in field.pieces(size)
        ]
        return FeatureSpec([*chunks, *spec.having("dense")])

    def parts(self, spec):
        return {"embedding": self.width or max(self._widths(spec), default=1)}

    @staticmethod
    def _widths(spec: FeatureSpec) -> list[int]:
        return [field.own_width for field in spec.having("sparse", "multi")]

    def _terms(self, batch, net):
        if self.width:
            x0 = self._fields(batch, net).flat()
        else:
            vectors = batch.vectors("embedding")
            width_mask = (
                np.arange(vectors.shape[2])
                < np.array(self._widths(batch.spec))[:, None]
            )
            x0 = concat([vectors.flat()[:, np.flatnonzero(width_mask)], batch.dense()])
        crossed = x0
        for layer in range(self.cross_layers):
            projection = net.dense(
                f"cross.{layer}", crossed, 1, bias=None, l2=self.l2_cross
            )
            crossed = (
                x0 * projection
                + net.weight(f"cross.{layer}.bias", x0.shape[1], fill=0.0)
                + crossed
            )
        branches = ([crossed] if self.cross_layers else []) + (
            [self._hidden(net, x0)] if self.hidden_units else []
        )
        yield net.dense("head", concat(branches), 1, bias=None)


@dataclass(frozen=True, kw_only=True)
class XDeepFM(_DeepArchitecture):
    """Compressed interaction network (CIN) plus an MLP. With ``split_half``, half the maps feed the next layer."""

    hidden_units: Sequence[int] = (256, 256)
    maps: Sequence[int] = (128, 128)
    split_half: bool = True
    map_activation: str = "relu"
    l2_maps: float = 0.0

    def check(self, spec):
        super().check(spec)
        _require(
            self.map_activation in ACTIVATIONS,
            f"unknown activation {self.map_activation!r}",
        )
        _require(
            not (self.split_half and any(n % 2 for n in self.maps[:-1])),
            "only an even number of maps splits",
        )

    def _terms(self, batch, net):
        embeddings = self._fields(batch, net)
        if self.hidden_units:
            yield self._deep_term(net, embeddings)
        n_rows, n_fields, _ = embeddings.shape
        x0 = embeddings.flat().swap(0, 1).reshape(n_fields, -1)
        hidden, outputs = x0, []
        for layer, n_maps in enumerate(self.maps):
            kernel = net.weight(
                f"maps.{layer}.kernel",
                n_fields * hidden.shape[0],
                n_maps,
                l2=self.l2_maps,
            )
            kernel = kernel.reshape(n_fields, -1, n_maps)
            bias = net.weight(f"maps.{layer}.bias", n_maps, fill=0.0)
            if layer and self.map_activation == "relu":
                # Skip feature maps that are zero for every row: they affect neither the output nor the gradients.
                active_idx = np.flatnonzero(hidden.value.any(1))
                hidden = hidden[active_idx]
                kernel = kernel[:, active_idx]
            pre_activation = compressed_products(x0, hidden, kernel) + bias.reshape(
                -1, 1
            )
            hidden = output_maps = ACTIVATIONS[self.map_activation](pre_activation)
            if self.split_half and layer < len(self.maps) - 1:
                hidden = output_maps[: n_maps // 2]
                output_maps = output_maps[n_maps // 2 :]
            outputs.append(
                output_maps.reshape(-1, self.width, n_rows).sum(1).swap(0, 1)
            )
        if outputs:
            yield net.dense("maps.head", concat(outputs), 1, bias=None)


@dataclass(frozen=True, kw_only=True)
class AutoInt(_DeepArchitecture):
    """Unscaled self-attention across fields, in parallel with an MLP."""

    hidden_units: Sequence[int] = (256, 256)
    attention_layers: int = 3
    heads: int = 2
    head_width: int = 8
    residual: bool = True

    linear: ClassVar = False

    def check(self, spec):
        super().check(spec)
        _require(
            self.heads >= 1 and self.head_width >= 1,
            "attention needs heads of a positive width",
        )
        _require(
            self.attention_layers > 0 or self.hidden_units,
            "AutoInt needs attention layers or hidden layers",
        )

    def _terms(self, batch, net):
        embeddings = attended = self._fields(batch, net)
        width = self.heads * self.head_width
        for layer in range(self.attention_layers):
            name = f"attention.{layer}"
            qkv = [
                net.dense(f"{name}.{proj}", attended, width, bias=None)
                for proj in ("query", "key", "value")
            ]
            residual = (
                net.dense(f"{name}.residual", attended, width, bias=None)
                if self.residual
                else 0.0
            )
            attended = relu(multi_head_attention(*qkv, self.heads) + residual)
        branches = [attended.flat()] if self.attention_layers else []
        branches += [self._hidden(net, embeddings)] if self.hidden_units else []
        yield net.dense("head", concat(branches), 1, bias=None)


@dataclass(frozen=True, kw_only=True)
class CCPM(_DeepArchitecture):
    """Convolutions over the field axis with shrinking k-max pooling, followed by an MLP. Field order matters."""

    hidden_units: Sequence[int] = (256,)
    kernel_widths: Sequence[int] = (6, 5)
    filters: Sequence[int] = (4, 4)

    def check(self, spec):
        super().check(spec)
        _require(
            len(self.kernel_widths) == len(self.filters),
            "every level needs a kernel width and a filter count",
        )

    def _terms(self, batch, net):
        embeddings = self._fields(batch, net)
        n_rows, n_fields, _ = embeddings.shape
        maps = embeddings.swap(1, 2).reshape(n_rows, self.width, n_fields, 1)
        n_layers = len(self.filters)
        for layer, (kernel_width, filters) in enumerate(
            zip(self.kernel_widths, self.filters), 1
        ):
            top_k = (
                3
                if layer == n_layers
                else max(
                    1, int((1 - (layer / n_layers) ** (n_layers - layer)) * n_fields)
                )
            )
            convolved = net.convolve(
                f"convolution.{layer}", maps, kernel_width, filters
            ).swap(2, 3)
            # tanh is monotonic, so it can be applied after k-max pooling, to fewer values.
            maps = tanh(largest(convolved, min(top_k, convolved.shape[3])).swap(2, 3))
        yield self._deep_term(net, maps)


@dataclass(frozen=True, kw_only=True)
class FGCNN(_DeepArchitecture):
    """CNN over separate embeddings that generates extra features for an MLP over all pairwise inner products."""

    hidden_units: Sequence[int] = (128,)
    kernel_widths: Sequence[int] = (7, 7, 7, 7)
    filters: Sequence[int] = (14, 16, 18, 20)
    pool_widths: Sequence[int] = (2, 2, 2, 2)
    new_maps: Sequence[int] = (3, 3, 3, 3)

    linear: ClassVar = False

    @property
    def least_fields(self):
        return max(2, math.prod(self.pool_widths))

    def check(self, spec):
        super().check(spec)
        lengths = {
            len(self.kernel_widths),
            len(self.filters),
            len(self.pool_widths),
            len(self.new_maps),
        }
        _require(
            len(lengths) == 1,
            "every level needs a kernel width, filters, a pool width and new maps",
        )

    def parts(self, spec):
        return {"embedding": self.width, "generator_embedding": self.width}

    def _terms(self, batch, net):
        embeddings = [self._fields(batch, net)]
        n_rows, n_fields, _ = embeddings[0].shape
        maps = (
            self._fields(batch, net, "generator_embedding")
            .swap(1, 2)
            .reshape(n_rows, self.width, n_fields, 1)
        )
        layer_configs = zip(
            self.kernel_widths, self.filters, self.pool_widths, self.new_maps
        )
        for layer, (kernel_width, filters, pool_width, new_maps) in enumerate(
            layer_configs, 1
        ):
            convolved = net.convolve(
                f"convolution.{layer}", maps, kernel_width, filters
            )
            n_fields //= pool_width
            maps = tanh(max_pool(convolved, pool_width))
            generated = tanh(
                net.dense(
                    f"generator.{layer}", maps.flat(), n_fields * new_maps * self.width
                )
            )
            embeddings.append(generated.reshape(n_rows, -1, self.width))
        yield self._deep_term(
            net, pairwise_dot_products(concat(embeddings, axis=1), with_fields=True)
        )


@dataclass(frozen=True, kw_only=True)
class NFFM(_DeepArchitecture):
    """MLP over field-aware pairwise products, where each field has a separate embedding for every other field."""

    width: int = 4
    linear: bool = True
    normalize_products: bool = True
    sum_products: bool = False

    roles: ClassVar = ("sparse", "dense")
    least_fields: ClassVar = 2

    def parts(self, spec):
        return super().parts(spec) | {"embedding": (len(spec.fields) - 1) * self.width}

    def _terms(self, batch, net):
        vectors = batch.vectors("embedding")
        dense = batch.dense()
        if dense.shape[1]:
            dense_weights = net.weight(
                "embedding.dense",
                dense.shape[1],
                vectors.shape[2],
                l2=self.l2_embedding,
            )
            vectors = concat(
                [vectors, dense.reshape(*dense.shape, 1) * dense_weights], axis=1
            )
        n_rows, n_fields, _ = vectors.shape
        # Field i stores one embedding per other field, in field order with index i skipped.
        i, j = np.triu_indices(n_fields, 1)
        order = np.concatenate([i * (n_fields - 1) + j - 1, j * (n_fields - 1) + i])
        pairs = permuted(vectors.reshape(n_rows, -1, self.width), order, 1).reshape(
            n_rows, 2, -1, self.width
        )
        products = pairs[:, 0] * pairs[:, 1]
        products = (products.sum(2) if self.sum_products else products).flat()
        yield self._deep_term(
            net,
            (
                net.batch_norm("products", products)
                if self.normalize_products
                else products
            ),
        )


@dataclass(frozen=True, kw_only=True)
class _BehaviourArchitecture(_DeepArchitecture):
    """Base class for models that add a user history summary, weighted by attention to the candidate, as an input."""

    hidden_units: Sequence[int] = (200, 80)
    l2_embedding: float = 1e-6
    attention_units: Sequence[int] = (64, 16)
    attention_activation: str = "dice"
    normalize_attention: bool = True

    linear: ClassVar = False
    roles: ClassVar = ("sparse", "multi", "dense", "history")
    history_depth: ClassVar = 1

    def check(self, spec):
        super().check(spec)
        shapes = {field.shape for field in spec.having("history", "negative")}
        _require(
            spec.having("history") and len(shapes) == 1,
            "the model needs history fields, all of one shape",
        )
        _require(
            len(shapes.pop()) == self.history_depth,
            f"histories must be lists of depth {self.history_depth}",
        )
        _require_activation(self.attention_activation)

    def _terms(self, batch, net):
        yield self._deep_term(
            net, batch.vectors("embedding"), *self._interests(batch, net), batch.dense()
        )

    @abstractmethod
    def _interests(self, batch: Batch, net: Layers) -> Iterator[Tensor]: ...

    def _relevance(
        self,
        batch: Batch,
        net: Layers,
        keys: Tensor,
        mask: np.ndarray,
        name: str = "attention",
    ) -> Tensor:
        options = (
            self.attention_units,
            self.attention_activation,
            self.normalize_attention,
        )
        return net.relevance(name, batch.candidate(), keys, mask, *options)


@dataclass(frozen=True, kw_only=True)
class DIN(_BehaviourArchitecture):
    """Deep Interest Network: pools the history as an attention-weighted sum of its embeddings."""

    attention_units: Sequence[int] = (80, 40)
    normalize_attention: bool = False

    def _interests(self, batch, net):
        history, mask = batch.entries("history")
        yield self._relevance(batch, net, history, mask).swap(1, 2) @ history


@dataclass(frozen=True, kw_only=True)
class DIEN(_BehaviourArchitecture):
    """Deep Interest Evolution Network: encodes the history with two GRU layers.

    Attention pools the second layer's states (``GRU``), scales its inputs (``AIGRU``), replaces its update gate
    (``AGRU``) or scales that gate (``AUGRU``). With negative fields, an auxiliary loss trains each state of the
    first layer to distinguish the next click from the negative sample.
    """

    recurrence: str = "GRU"
    auxiliary_weight: float = 1.0

    roles: ClassVar = (*_BehaviourArchitecture.roles, "negative")

    def check(self, spec):
        super().check(spec)
        _require(
            self.recurrence in ("GRU", "AIGRU", "AGRU", "AUGRU"),
            f"unknown recurrence {self.recurrence!r}",
        )
        if negatives := [field.of for field in spec.having("negative")]:
            _require(
                self.recurrence == "AUGRU",
                "negative sampling needs the AUGRU recurrence",
            )
            _require(
                negatives == [field.of for field in spec.having("history")],
                "each history needs its negatives",
            )

    def _interests(self, batch, net):
        history, mask = batch.entries("history")
        states, _ = net.gru("extraction", history, mask)
        if net.training and batch.spec.having("negative") and mask.shape[1] > 1:
            net.extra_losses.append(
                self._auxiliary_loss(batch, net, states, history, mask)
                * self.auxiliary_weight
            )
        if self.recurrence == "GRU":
            states, _ = net.gru("evolution", states, mask)
            yield self._relevance(batch, net, states, mask).swap(1, 2) @ states
        elif self.recurrence == "AIGRU":
            yield net.gru(
                "evolution", states * self._relevance(batch, net, states, mask), mask
            )[1]
        else:
            attention = self._relevance(batch, net, states, mask)
            yield net.gru(
                "evolution",
                states,
                mask,
                attention,
                update_gate=self.recurrence == "AUGRU",
            )[1]

    @staticmethod
    def _auxiliary_loss(
        batch: Batch, net: Layers, states: Tensor, clicks: Tensor, mask: np.ndarray
    ) -> Tensor:
        rows, steps = np.nonzero(mask[:, 1:, 0])
        if not len(rows):
            return states.like(0.0)
        prev_states = states[rows, steps]
        negatives, _ = batch.entries("negative")
        pairs = concat(
            [
                concat([prev_states, items[rows, steps + 1]])
                for items in (clicks, negatives)
            ],
            axis=0,
        )
        hidden = net.network(
            "auxiliary", net.batch_norm("auxiliary", pairs), (100, 50), "sigmoid"
        )
        losses = softplus(
            net.dense("auxiliary.score", hidden, 1).reshape(-1)
            * np.repeat([-1, 1], len(rows))
        )
        return losses.sum(0) * (1 / mask[:, 1:].size)


@dataclass(frozen=True, kw_only=True)
class DSIN(_BehaviourArchitecture):
    """Self-attention within each session and a bidirectional LSTM across sessions, both pooled by attention.

    Positions within a session use a fixed sinusoidal encoding, learned embeddings with ``learned_positions``, or
    learned biases with ``bias_encoding``. With ``hard_gates`` the LSTM gates use a hard sigmoid.
    """

    activation: str = "sigmoid"
    attention_activation: str = "sigmoid"
    heads: int = 8
    bias_encoding: bool = False
    learned_positions: bool = False
    hard_gates: bool = False
    lstm_dropout: float = 0.2

    history_depth: ClassVar = 2

    def check(self, spec):
        super().check(spec)
        entry_width = len(spec.having("history")) * self.width
        _require(
            self.heads >= 1 and entry_width % self.heads == 0,
            f"the heads must divide the width {entry_width}",
        )

    def _interests(self, batch, net):
        history, mask = batch.entries("history")
        sessions = self._encode_sessions(net, history, mask)
        session_mask = mask.any(axis=2)
        lstm_outputs = []
        for name in ("forward", "backward"):
            states = sessions
            for layer in range(2):
                states = net.dropout(states, self.lstm_dropout)
                states = net.lstm(
                    f"{name}.{layer}", states, name == "backward", self.hard_gates
                )
            lstm_outputs.append(states)
        for name, states in (
            ("session_attention", sessions),
            ("linked_attention", sum(lstm_outputs) * 0.5),
        ):
            yield self._relevance(batch, net, states, session_mask, name).swap(
                1, 2
            ) @ states

    def _encode_sessions(
        self, net: Layers, history: Tensor, mask: np.ndarray
    ) -> Tensor:
        n_rows, n_sessions, seq_len, width = history.shape
        pos_encoding = np.zeros((seq_len, width))
        encoding = history.like(np.zeros((n_sessions, seq_len, width)))
        if self.bias_encoding:
            for axis, shape in (
                ("session", (n_sessions, 1, 1)),
                ("place", (seq_len, 1)),
                ("dimension", (width,)),
            ):
                encoding = encoding + net.weight(f"encoding.{axis}", *shape, fill=0.0)
        elif self.learned_positions:
            pos_encoding = net.weight("encoding.position", seq_len, width, fill=0.0)
        else:
            angles = np.arange(seq_len)[:, None] / 10_000 ** (
                2 * np.arange(width) / width
            )
            pos_encoding = np.where(
                np.arange(width) % 2, np.cos(angles), np.sin(angles)
            ) * math.sqrt(width)
        encoding = encoding + pos_encoding
        nonempty = np.flatnonzero(mask.any(axis=2))
        inputs = (history + encoding).reshape(-1, seq_len, width)[nonempty]
        valid = mask.reshape(-1, seq_len)[nonempty]
        # Keys get the positional encoding twice, values are projected from the keys, and no position attends to itself.
        queries = net.dense("session.query", inputs, width, bias=None) * math.sqrt(
            self.heads / width
        )
        keys = net.dense("session.key", inputs + pos_encoding, width, bias=None)
        values = net.dense("session.value", keys, width, bias=None)
        attended = (
            attention_excluding_self(queries, keys, values, self.heads, valid) + inputs
        )

        def feed_forward(x: Tensor) -> Tensor:
            hidden = relu(net.dense("session.widen", x, 4 * width, bias=None))
            return x + net.dense("session.narrow", hidden, width, bias=None)

        click_sums = scatter_add(
            feed_forward(attended[valid]),
            nonempty.repeat(valid.sum(1)),
            n_rows * n_sessions,
        )
        # Padded positions contain only the encoding, so their term in the session mean is computed once for all rows.
        padding_sums = (~mask[..., 0].swapaxes(0, 1) @ feed_forward(encoding)).swap(
            0, 1
        )
        return (click_sums.reshape(n_rows, n_sessions, width) + padding_sums) * (
            1 / seq_len
        )


ARCHITECTURES: dict[str, type[Architecture]] = {
    "wide_deep": WideDeep,
    "fnn": FNN,
    "deepfm": DeepFM,
    "nfm": NFM,
    "afm": AFM,
    "pnn": PNN,
    "dcn": DCN,
    "xdeepfm": XDeepFM,
    "autoint": AutoInt,
    "ccpm": CCPM,
    "fgcnn": FGCNN,
    "nffm": NFFM,
    "mlr": MLR,
    "din": DIN,
    "dien": DIEN,
    "dsin": DSIN,
}


def build_architecture(name: str, **parameters) -> Architecture:
    """Instantiate the named architecture, using its defaults for any parameters not given."""
    _require(
        name in ARCHITECTURES,
        f"unknown architecture {name!r}; choose from {list(ARCHITECTURES)}",
    )
    return ARCHITECTURES[name](**parameters)


def serialize_architecture(architecture: Architecture) -> dict:
    """Return the :func:`build_architecture` arguments that recreate this architecture."""
    names_by_class = {cls: name for name, cls in ARCHITECTURES.items()}
    return {"name": names_by_class[type(architecture)], **asdict(architecture)}

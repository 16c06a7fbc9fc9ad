"""Spark-free tests of each architecture on a small batch: forward pass, gradients and parameter validation."""

import itertools
from dataclasses import replace

import numpy as np
import pytest

from clickloom.fields import FeatureSpec, Field
from clickloom.models.neural import architectures as models
from clickloom.models.neural.layers import Batch, Layers
from clickloom.models.neural.network import Network
from clickloom.models.neural.tensor import Tensor
from tests.helpers import plain_sigmoid as sigmoid

SPARSE_FIELDS = [
    Field(name, vocabulary=size) for name, size in (("a", 3), ("b", 20), ("c", 5))
]
FLAT_SPEC = FeatureSpec([*SPARSE_FIELDS, Field("x", "dense"), Field("y", "dense")])
POOLED_SPEC = FLAT_SPEC.plus(
    *(
        Field(combiner, "multi", shape=(3,), combiner=combiner, vocabulary=4)
        for combiner in ("sum", "mean", "max")
    )
)
CLICK_HISTORY_SPEC = FLAT_SPEC.plus(
    *(Field(f"past_{name}", "history", shape=(4,), of=name) for name in "ab")
)
NEGATIVE_SAMPLING_SPEC = CLICK_HISTORY_SPEC.plus(
    *(Field(f"other_{name}", "negative", shape=(4,), of=name) for name in "ab")
)
SESSION_SPEC = FLAT_SPEC.plus(Field("sessions", "history", shape=(2, 3), of="a"))
SMALL_MODEL_PARAMS = {"width": 4, "hidden_units": (5,)}
ATTENTION_PARAMS = {**SMALL_MODEL_PARAMS, "attention_units": (3,)}
CONV_PARAMS = {**SMALL_MODEL_PARAMS, "kernel_widths": (2, 3), "filters": (2, 3)}

MODEL_VARIANTS = [
    (models.MLR(), POOLED_SPEC),
    (
        models.MLR(
            task="regression",
            region_fields=["a", "x"],
            learner_fields=["b"],
            bias_fields=["c", "y"],
        ),
        FLAT_SPEC,
    ),
    (
        models.WideDeep(
            **SMALL_MODEL_PARAMS, wide_fields=["x"], deep_fields=["b", "mean", "y"]
        ),
        POOLED_SPEC,
    ),
    (
        models.FNN(
            **SMALL_MODEL_PARAMS,
            activation="dice",
            batch_norm=True,
            dropout=0.3,
            l2_hidden=0.1,
        ),
        POOLED_SPEC,
    ),
    (models.FNN(**SMALL_MODEL_PARAMS), FeatureSpec.of(dense="xy")),
    (models.DeepFM(**SMALL_MODEL_PARAMS, task="regression"), POOLED_SPEC),
    (models.DeepFM(hidden_units=()), FeatureSpec(SPARSE_FIELDS)),
    (
        models.NFM(**SMALL_MODEL_PARAMS, pair_dropout=0.2, share_dense=False),
        POOLED_SPEC,
    ),
    (models.AFM(width=4, dropout=0.2), POOLED_SPEC),
    (models.AFM(attention=False), FLAT_SPEC),
    *(
        (models.PNN(**SMALL_MODEL_PARAMS, kernel=kernel), FLAT_SPEC)
        for kernel in (None, "mat", "vec", "num")
    ),
    (models.DCN(hidden_units=(5,)), POOLED_SPEC),
    (models.DCN(width=4, hidden_units=()), FLAT_SPEC),
    *(
        (models.XDeepFM(**SMALL_MODEL_PARAMS, maps=(4, 3), split_half=split), FLAT_SPEC)
        for split in (True, False)
    ),
    (models.AutoInt(**SMALL_MODEL_PARAMS, attention_layers=2, head_width=3), FLAT_SPEC),
    (models.CCPM(**CONV_PARAMS), FLAT_SPEC),
    (models.FGCNN(**CONV_PARAMS, pool_widths=(2, 2), new_maps=(2, 1)), FLAT_SPEC),
    *(
        (
            models.NFFM(**SMALL_MODEL_PARAMS, sum_products=enabled, linear=enabled),
            FLAT_SPEC,
        )
        for enabled in (True, False)
    ),
    (models.DIN(**ATTENTION_PARAMS), CLICK_HISTORY_SPEC),
    *(
        (models.DIEN(**ATTENTION_PARAMS, recurrence=gru_type), CLICK_HISTORY_SPEC)
        for gru_type in ("GRU", "AIGRU", "AGRU")
    ),
    (models.DIEN(**ATTENTION_PARAMS, recurrence="AUGRU"), NEGATIVE_SAMPLING_SPEC),
    *(
        (
            models.DSIN(**ATTENTION_PARAMS, heads=heads, bias_encoding=heads == 2),
            SESSION_SPEC,
        )
        for heads in (2, 4)
    ),
    (
        models.DSIN(
            **ATTENTION_PARAMS, heads=2, learned_positions=True, hard_gates=True
        ),
        SESSION_SPEC,
    ),
]


class RandomNetworkSample:
    """Random inputs and weights for a network. List features are right-padded, and empty in row 0."""

    def __init__(self, architecture, spec):
        rng = np.random.default_rng(1)
        self.network = Network(architecture, spec)
        self.vectors = rng.normal(0, 0.5, (6, self.network.slots, self.network.width))
        self.values = rng.normal(size=(6, len(spec.having("dense"))))
        self.labels = np.array([0.0, 1.0] * 3)
        lengths = np.array([0, 1, 2, 4, 5, 6])[:, None]
        list_masks = [
            np.arange(field.slots) < lengths
            for field in spec.having("multi", "history", "negative")
        ]
        self.filled = np.hstack(
            [np.ones((6, len(spec.having("sparse"))), bool), *list_masks]
        )
        self.weights = {
            name: rng.normal(0, 0.4, shape)
            for name, shape in self.network.shapes.items()
        }
        self.weights |= {
            name: value**2 + 0.1
            for name, value in self.weights.items()
            if name.endswith(".variance")
        }

    def outputs(self, layers: Layers, vectors: np.ndarray) -> Tensor:
        parts = {
            name: Tensor(vectors[:, :, span])
            for name, span in self.network.parts.items()
        }
        batch = Batch(self.network.spec, parts, self.filled, self.values)
        return self.network.architecture.output(batch, layers).reshape(-1)


def name_of(value):
    return type(value).__name__ if isinstance(value, models.Architecture) else ""


@pytest.mark.parametrize(("architecture", "spec"), MODEL_VARIANTS, ids=name_of)
def test_gradients_match_finite_differences(architecture, spec):
    sample = RandomNetworkSample(architecture, spec)
    rng = np.random.default_rng(2)

    def objective(name, delta):
        params = sample.weights | {"vectors": sample.vectors}
        layers = Layers(params | {name: params[name] + delta}, np.random.default_rng(0))
        loss = sample.network.losses(
            sample.outputs(layers, layers.weights["vectors"]), sample.labels
        ).mean()
        penalty = sum(
            l2 * (layers.weights[weight_name] ** 2).sum()
            for weight_name, l2 in layers.penalties.items()
        )
        return sum(layers.extra_losses, loss).value + penalty

    layers = Layers(sample.weights, np.random.default_rng(0))
    actual = sample.network.gradients(
        sample.vectors, sample.filled, sample.values, sample.labels, layers
    )
    assert set(actual.layers) | set(actual.statistics) == set(sample.weights)
    for name, gradient in (actual.layers | {"vectors": actual.slots}).items():
        direction = rng.normal(size=gradient.shape)
        numerical_derivative = (
            objective(name, 1e-6 * direction) - objective(name, -1e-6 * direction)
        ) / 2e-6
        assert (gradient * direction).sum() == pytest.approx(
            numerical_derivative, rel=1e-4, abs=1e-6
        ), name


def relu(x):
    return np.maximum(x, 0)


def softmax(x):
    return np.exp(x - np.max(x)) / np.exp(x - np.max(x)).sum()


class ReferenceForwardPass:
    """Loop-based reference implementation of each model's forward pass for a single row."""

    def __init__(self, sample: RandomNetworkSample, row: int):
        self.model = sample.network.architecture
        self.w = sample.weights
        self.x = sample.values[row]
        self.part = {
            name: sample.vectors[row, :, span]
            for name, span in sample.network.parts.items()
        }
        self.filled = sample.filled[row]

    def affine(self, name, x):
        return x @ self.w[f"{name}.kernel"] + self.w.get(f"{name}.bias", 0)

    def linear(self, part="linear"):
        return self.part[part].sum(axis=0) + self.affine(part, self.x)

    def fields(self, part="embedding"):
        return np.vstack(
            [self.part[part], *(value * self.w[f"{part}.dense"] for value in self.x)]
        )

    def products(self, fields=None):
        return np.array(
            [
                a * b
                for a, b in itertools.combinations(
                    self.fields() if fields is None else fields, 2
                )
            ]
        )

    def hidden(self, *inputs):
        activation_fn = {"relu": relu, "sigmoid": sigmoid}[self.model.activation]
        return activation_fn(
            self.affine("hidden.0", np.concatenate([np.ravel(x) for x in inputs]))
        )

    def deep(self, *inputs):
        return self.affine("head", self.hidden(*inputs))

    def mlr(self):
        p = softmax(self.linear("region")) @ sigmoid(
            self.linear("learner") + self.w["bias"]
        )
        return np.log(p / (1 - p))

    def wide_deep(self):
        return self.linear() + self.deep(self.part["embedding"], self.x)

    def fnn(self):
        return self.linear() + self.deep(self.fields())

    def deepfm(self):
        return self.fnn() + self.products().sum()

    def nfm(self):
        return self.linear() + self.deep(self.products().sum(axis=0))

    def afm(self):
        attention = softmax(
            self.affine(
                "attention.score", relu(self.affine("attention", self.products()))
            )
        )
        return self.linear() + self.affine(
            "head", (attention * self.products()).sum(axis=0)
        )

    def pnn(self):
        pairs = zip(itertools.combinations(self.fields(), 2), self.w["pair.kernel"])
        return self.deep(
            self.fields(),
            self.products().sum(axis=1),
            [a @ kernel @ b for (a, b), kernel in pairs],
        )

    def dcn(self):
        x = x0 = np.concatenate(
            [
                *(e[:width] for e, width in zip(self.part["embedding"], (6, 12, 6))),
                self.x,
            ]
        )
        for layer in range(2):
            x = (
                x0 * (x @ self.w[f"cross.{layer}.kernel"])
                + self.w[f"cross.{layer}.bias"]
                + x
            )
        return self.affine("head", np.concatenate([x, self.hidden(x0)]))

    def xdeepfm(self):
        def cin_layer(layer, prev_maps):
            return relu(
                self.affine(
                    f"maps.{layer}",
                    np.array([e * h for e in self.fields() for h in prev_maps]).T,
                )
            ).T

        first_maps = cin_layer(0, self.fields())
        return self.fnn() + self.affine(
            "maps.head",
            np.vstack([first_maps[2:], cin_layer(1, first_maps[:2])]).sum(axis=1),
        )

    def autoint(self):
        q, k, v, residual = (
            self.affine(f"attention.0.{n}", self.fields())
            for n in ("query", "key", "value", "residual")
        )
        heads = [
            [softmax(k[:, h] @ query[h]) @ v[:, h] for query in q]
            for h in (slice(0, 8), slice(8, 16))
        ]
        return self.affine(
            "head",
            np.append(relu(np.hstack(heads) + residual), self.hidden(self.fields())),
        )

    def convolved(self, layer, maps):
        kernel = self.w[f"convolution.{layer}.kernel"]
        padded = np.pad(
            maps, ((0, 0), ((len(kernel) - 1) // 2, len(kernel) // 2), (0, 0))
        )
        total = sum(
            padded[:, offset : offset + maps.shape[1]] @ matrix
            for offset, matrix in enumerate(kernel)
        )
        return np.tanh(total + self.w[f"convolution.{layer}.bias"])

    def ccpm(self):
        maps = self.fields().T[:, :, None]
        for layer, top_k in ((1, 2), (2, 3)):
            maps = -np.sort(-self.convolved(layer, maps), axis=1)[:, :top_k]
        return self.linear() + self.deep(maps)

    def fgcnn(self):
        maps = self.fields("generator_embedding").T[:, :, None]
        fields = self.fields()
        for layer, pooled_size in ((1, 2), (2, 1)):
            maps = (
                self.convolved(layer, maps)[:, : 2 * pooled_size]
                .reshape(4, pooled_size, 2, -1)
                .max(axis=2)
            )
            fields = np.vstack(
                [
                    fields,
                    np.tanh(self.affine(f"generator.{layer}", maps.ravel())).reshape(
                        -1, 4
                    ),
                ]
            )
        return self.deep(fields, self.products(fields).sum(axis=1))

    def nffm(self):
        embeddings = np.vstack(
            [self.part["embedding"], self.x[:, None] * self.w["embedding.dense"]]
        ).reshape(5, 4, 4)
        field_aware = [
            dict(zip((j for j in range(5) if j != i), embeddings[i])) for i in range(5)
        ]
        z = np.ravel(
            [
                field_aware[i][j] * field_aware[j][i]
                for i, j in itertools.combinations(range(5), 2)
            ]
        )
        z = (z - self.w["products.mean"]) / np.sqrt(self.w["products.variance"] + 1e-3)
        return self.linear() + self.deep(
            z * self.w["products.scale"] + self.w["products.shift"]
        )

    def relevance(self, q, keys, name="attention"):
        scores = []
        for k in keys:
            z = self.affine(f"{name}.0", np.concatenate([q, k, q - k, q * k]))
            if self.model.attention_activation == "dice":
                p = sigmoid(
                    (z - self.w[f"{name}.0.dice.mean"])
                    / np.sqrt(self.w[f"{name}.0.dice.variance"])
                )
                z = p * z + self.w[f"{name}.0.dice.leak"] * (1 - p) * z
            else:
                z = sigmoid(z)
            scores.append(self.affine(f"{name}.score", z)[0])
        return (
            softmax(np.array(scores))
            if scores and self.model.normalize_attention
            else np.array(scores)
        )

    def clicks(self):
        e = self.part["embedding"]
        return e[:2].ravel(), np.hstack([e[3:7], e[7:11]])[self.filled[3:7]]

    def din(self):
        q, history = self.clicks()
        return self.deep(
            self.part["embedding"][:3], self.relevance(q, history) @ history, self.x
        )

    def gru(self, name, inputs, update_gate=lambda step, update: update):
        states = [np.zeros(8)]
        for step, x in enumerate(inputs):
            h = states[-1]
            gates = sigmoid(
                self.affine(f"{name}.gates", x) + self.affine(f"{name}.gates.state", h)
            )
            reset, update = np.split(gates, 2)
            candidate = np.tanh(
                self.affine(f"{name}.proposal", x)
                + self.affine(f"{name}.proposal.state", reset * h)
            )
            states.append(
                update_gate(step, update) * h
                + (1 - update_gate(step, update)) * candidate
            )
        return np.array(states)

    def dien(self):
        q, history = self.clicks()
        states = self.gru("extraction", history)[1:]
        attention = self.relevance(q, states)
        evolved = self.gru("evolution", states)[1:]
        interest = {
            "GRU": self.relevance(q, evolved) @ evolved,
            "AIGRU": self.gru("evolution", attention[:, None] * states)[-1],
            "AGRU": self.gru(
                "evolution", states, lambda step, update: 1 - attention[step]
            )[-1],
            "AUGRU": self.gru(
                "evolution", states, lambda step, update: (1 - attention[step]) * update
            )[-1],
        }
        return self.deep(
            self.part["embedding"][:3], interest[self.model.recurrence], self.x
        )

    def session(self, embeddings, mask):
        angles = np.outer(range(3), [1, 1e-2, 1e-4, 1e-6])
        positional_encoding = 2 * np.where(
            [True, False, True, False], np.sin(angles), np.cos(angles)
        )
        x = embeddings + positional_encoding
        q = self.affine("session.query", x)
        k = self.affine("session.key", x + positional_encoding)
        v = self.affine("session.value", k)
        for t, h in itertools.product(np.flatnonzero(mask), (slice(0, 2), slice(2, 4))):
            x[t, h] += (
                softmax(
                    np.where(
                        mask & (np.arange(3) != t), k[:, h] @ q[t, h] / 2**0.5, -1e9
                    )
                )
                @ v[:, h]
            )
        return (
            x + self.affine("session.narrow", relu(self.affine("session.widen", x)))
        ).mean(axis=0)

    def lstm(self, name, inputs):
        for layer in range(2):
            h, cell, outputs = np.zeros(4), np.zeros(4), []
            for x in inputs:
                i, f, g, o = np.split(
                    self.affine(f"{name}.{layer}", x)
                    + self.affine(f"{name}.{layer}.state", h),
                    4,
                )
                cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
                outputs.append(h := sigmoid(o) * np.tanh(cell))
            inputs = np.array(outputs)
        return inputs

    def dsin(self):
        e = self.part["embedding"]
        mask = self.filled[3:].reshape(2, 3)
        sessions = np.array(
            [
                self.session(*pair)
                for pair in zip(e[3:].reshape(2, 3, 4) * mask[:, :, None], mask)
            ]
        )
        bilstm_states = (
            self.lstm("forward", sessions) + self.lstm("backward", sessions[::-1])[::-1]
        ) / 2
        session_mask = mask.any(axis=1)
        interests = (
            (
                self.relevance(e[0], states[session_mask], name) @ states[session_mask]
                if session_mask.any()
                else states.mean(axis=0)
            )
            for name, states in (
                ("session_attention", sessions),
                ("linked_attention", bilstm_states),
            )
        )
        return self.deep(e[:3], *interests, self.x)


@pytest.mark.parametrize(
    ("architecture", "spec"),
    [
        *(
            (models.build_architecture(name, **SMALL_MODEL_PARAMS), FLAT_SPEC)
            for name in ("wide_deep", "fnn", "deepfm", "nfm", "nffm")
        ),
        (models.MLR(), FLAT_SPEC),
        (models.AFM(), FLAT_SPEC),
        (models.PNN(**SMALL_MODEL_PARAMS, kernel="mat"), FLAT_SPEC),
        (models.DCN(hidden_units=(5,)), FLAT_SPEC),
        (models.XDeepFM(**SMALL_MODEL_PARAMS, maps=(4, 3)), FLAT_SPEC),
        (models.AutoInt(**SMALL_MODEL_PARAMS, attention_layers=1), FLAT_SPEC),
        (models.CCPM(**CONV_PARAMS), FLAT_SPEC),
        (models.FGCNN(**CONV_PARAMS, pool_widths=(2, 2), new_maps=(2, 1)), FLAT_SPEC),
        (models.DIN(**ATTENTION_PARAMS), CLICK_HISTORY_SPEC),
        *(
            (models.DIEN(**ATTENTION_PARAMS, recurrence=gru_type), CLICK_HISTORY_SPEC)
            for gru_type in ("GRU", "AIGRU", "AGRU", "AUGRU")
        ),
        (models.DSIN(**ATTENTION_PARAMS, heads=2), SESSION_SPEC),
    ],
    ids=name_of,
)
def test_outputs_match_reference_forward_pass(architecture, spec):
    sample = RandomNetworkSample(architecture, spec)
    name = models.serialize_architecture(architecture)["name"]
    expected = np.ravel(
        [getattr(ReferenceForwardPass(sample, row), name)() for row in range(6)]
    )
    expected += 0 if name == "mlr" else sample.weights["bias"]
    assert sample.outputs(
        Layers(sample.weights), sample.vectors
    ).value == pytest.approx(expected, abs=2e-5)


@pytest.mark.parametrize(
    ("architecture", "spec", "complaint"),
    [
        (models.MLR(regions=1), FLAT_SPEC, "two regions"),
        (models.MLR(), FeatureSpec.of("ab", buckets=10), "hashed"),
        (models.DIEN(), NEGATIVE_SAMPLING_SPEC, "AUGRU"),
        (models.DIEN(recurrence="LSTM"), CLICK_HISTORY_SPEC, "unknown recurrence"),
        (models.DIN(), FLAT_SPEC, "history fields"),
        (models.DIN(), SESSION_SPEC, "depth 1"),
        (models.DSIN(heads=3), SESSION_SPEC, "divide"),
        (models.DeepFM(), CLICK_HISTORY_SPEC, "roles"),
        (models.DeepFM(task="ranking"), FLAT_SPEC, "unknown task"),
        (models.FNN(activation="step"), FLAT_SPEC, "unknown activation"),
        (models.FNN(dropout=1.0), FLAT_SPEC, "dropout"),
        (models.FGCNN(), FLAT_SPEC, "at least 16 fields"),
        (models.NFFM(), POOLED_SPEC, "roles"),
        (models.XDeepFM(maps=(3, 4)), FLAT_SPEC, "even"),
        (
            models.DCN(cross_layers=0, hidden_units=()),
            FLAT_SPEC,
            "cross layers or hidden layers",
        ),
        (models.WideDeep(wide_fields=["z"]), FLAT_SPEC, "does not hold"),
    ],
    ids=name_of,
)
def test_invalid_parameters_are_rejected(architecture, spec, complaint):
    with pytest.raises(ValueError, match=complaint):
        architecture.check(spec)


def test_large_vocabulary_does_not_inflate_storage_of_other_fields():
    spec = FeatureSpec(
        [
            Field("huge", vocabulary=10**8),
            *(Field(f"small{n}", vocabulary=20_000) for n in range(25)),
        ]
    )
    original, stored = (
        Network(models.DCN(), fields)
        for fields in (spec, models.DCN().stored_fields(spec))
    )
    assert stored.shapes == original.shapes and stored.slots * stored.width < 1.2 * (
        600 + 25 * 66
    )


@pytest.mark.parametrize("name", models.ARCHITECTURES)
def test_architecture_serialization_round_trip(name):
    architecture = replace(models.build_architecture(name), task="regression")
    assert (
        models.build_architecture(**models.serialize_architecture(architecture))
        == architecture
    )

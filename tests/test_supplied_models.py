"""Test imported models against row-by-row reference implementations that use the supplied table layout."""

import itertools
import random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from clickloom.models.neural.architectures import ARCHITECTURES
from clickloom.plans.parameters import BroadcastVectors, VectorStore
from clickloom.queries import click_models, histories, streams
from clickloom.queries.features import DISPLAY_SPEC
from clickloom.sources.tables import (
    DISPLAY_DENSE_COLUMNS,
    DISPLAY_SPARSE_COLUMNS,
    read_table,
    table_path,
)
from clickloom.streaming import jobs
from tests.helpers import plain_sigmoid as sigmoid
from tests.helpers import run_sql


def relu(x):
    return np.maximum(x, 0)


def softmax(x):
    exp_x = np.exp(x - np.max(x, axis=-1, keepdims=True, initial=-1e300))
    return exp_x / exp_x.sum(axis=-1, keepdims=True)


def flatten_and_concat(*arrays):
    return np.concatenate([np.ravel(array) for array in arrays])


def products(fields):
    left_idx, right_idx = np.triu_indices(len(fields), 1)
    return fields[left_idx] * fields[right_idx]


class ReferenceModels:
    def __init__(self, tensors: dict):
        self.t = tensors

    def layer(self, name, x):
        return x @ self.t[f"{name}.w"] + self.t.get(f"{name}.b", [0])[0]

    def deep(self, *inputs, activate=relu):
        x = activate(self.layer("deep1", flatten_and_concat(*inputs)))
        return activate(self.layer("deep2", x)) if "deep2.w" in self.t else x

    def out(self, *inputs):
        return self.layer("out", flatten_and_concat(*inputs))[0]


class DisplayReferenceModels(ReferenceModels):
    def __init__(self, tensors, row, embeddings):
        super().__init__(tensors)
        dense = np.nan_to_num(
            np.array([row[name] for name in DISPLAY_DENSE_COLUMNS], float)
        )
        self.d = ((dense - tensors["low"]) / (tensors["high"] - tensors["low"]))[0]
        self.entries = embeddings
        self.cells = [
            (name, "-1" if row[name] is None else row[name])
            for name in DISPLAY_SPARSE_COLUMNS
        ]

    def each(self, column):
        zeros = {
            field: 0 * np.array(entry[column])
            for (field, _), entry in self.entries.items()
        }
        return [
            (
                np.array(self.entries[key][column])
                if key in self.entries
                else zeros[key[0]]
            )
            for key in self.cells
        ]

    def fields(self, column="vec"):
        return np.vstack(
            [self.each(column), self.d[:, None] * self.t[f"dense_{column}"]]
        )

    def lin(self):
        return sum(self.each("weight")) + self.layer("linear", self.d)[0]

    def convolved(self, name, x, width):
        padded = np.pad(x, (((width - 1) // 2, width // 2), (0, 0), (0, 0)))
        windows = [
            [padded[field : field + width, k].ravel() for k in range(8)]
            for field in range(len(x))
        ]
        return np.tanh(self.layer(name, np.array(windows)))

    def wide_deep(self):
        return self.lin() + self.out(self.deep(self.each("vec"), self.d))

    def fnn(self):
        return self.lin() + self.out(self.deep(self.fields()))

    def deepfm(self):
        return self.fnn() + products(self.fields()).sum()

    def nfm(self):
        return self.lin() + self.out(self.deep(products(self.fields()).sum(axis=0)))

    def afm(self):
        z = products(self.fields())
        return self.lin() + self.out(
            softmax(self.layer("att2", relu(self.layer("att1", z)))[:, 0]) @ z
        )

    def pnn(self):
        return self.out(self.deep(self.fields(), products(self.fields()).sum(axis=1)))

    def dcn(self):
        x = x0 = flatten_and_concat(*self.each("cross_vec"), self.d)
        for level in (1, 2):
            x = self.layer(f"cross{level}", x) * x0 + self.t[f"shift{level}"][0] + x
        return self.out(x, self.deep(x0))

    def xdeepfm(self):
        pooled = 0
        for e in self.fields().T:
            h = relu(self.layer("cin1", np.outer(e, e).ravel()))
            pooled = pooled + flatten_and_concat(
                h[64:], relu(self.layer("cin2", np.outer(e, h[:64]).ravel()))
            )
        return self.fnn() + self.layer("cin_out", pooled)[0]

    def autoint(self):
        x = self.fields()
        for level in (1, 2, 3):
            q, k, v, skip = (
                self.layer(f"{name}{level}", x)
                for name in ("query", "key", "value", "res")
            )
            x = relu(
                np.hstack(
                    [
                        softmax(q[:, h] @ k[:, h].T) @ v[:, h]
                        for h in (slice(8), slice(8, 16))
                    ]
                )
                + skip
            )
        return self.out(x, self.deep(self.fields()))

    def ccpm(self):
        x = self.fields()[:, :, None]
        for name, width, top_k in (("conv1", 6, 19), ("conv2", 5, 3)):
            x = -np.sort(-self.convolved(name, x, width), axis=0)[:top_k]
        return self.lin() + self.out(self.deep(x))

    def fgcnn(self):
        g = self.fields("gen_vec")[:, :, None]
        fields = self.fields()
        for level in (1, 2, 3, 4):
            g = self.convolved(f"conv{level}", g, 7)
            g = np.maximum(g[:-1:2], g[1::2])
            fields = np.vstack(
                [fields, np.tanh(self.layer(f"new{level}", g.ravel())).reshape(-1, 8)]
            )
        return self.out(self.deep(fields, products(fields).sum(axis=1)))

    def nffm(self):
        p = self.fields("pair_vec").reshape(39, 38, 4)
        x = np.ravel(
            [p[i, j - 1] * p[j, i] for i, j in itertools.combinations(range(39), 2)]
        )
        x = (
            self.t["norm.gamma"]
            * (x - self.t["norm.mean"])
            / np.sqrt(self.t["norm.var"] + 0.001)
            + self.t["norm.beta"]
        )
        return self.lin() + self.out(self.deep(x))

    def mlr(self):
        logits = sum(self.each("region_vec")) + self.layer("regions", self.d)
        score = softmax(logits[:4]) @ sigmoid(logits[4:])
        return np.log(score / (1 - score))


class ShopReferenceModels(ReferenceModels):
    def __init__(self, tensors, row, vectors):
        super().__init__(tensors)
        self.row, self.vectors = row, vectors
        self.candidate = self.of([row["item_id"], row["category_id"]]).ravel()
        self.clicks = np.hstack(
            [self.of(row["hist_items"]), self.of(row["hist_categories"])]
        )[: row["hist_len"]]

    def of(self, ids):
        return np.reshape(
            [self.vectors.get(feature_id, [0.0] * 8) for feature_id in ids], (-1, 8)
        )

    def logit(self, interest, activate=relu):
        context = self.of(
            [
                self.row[f"{name}_id"]
                for name in ("user", "item", "category", "brand", "slot")
            ]
        )
        return self.out(
            self.deep(
                context,
                interest,
                np.nan_to_num(self.row["discount"] or 0),
                activate=activate,
            )
        )

    def ratings(self, name, query, keys):
        x = np.hstack([query + 0 * keys, keys, query - keys, query * keys])
        for layer in (f"{name}1", f"{name}2"):
            x = self.layer(layer, x)
            if f"{layer}.alpha" in self.t:
                p = sigmoid(
                    (x - self.t[f"{layer}.mean"])
                    / np.sqrt(self.t[f"{layer}.var"] + 1e-9)
                )
                x = p * x + self.t[f"{layer}.alpha"] * (1 - p) * x
            else:
                x = sigmoid(x)
        return self.layer(f"{name}3", x)[:, 0]

    def din(self):
        return self.logit(
            self.ratings("att", self.candidate, self.clicks) @ self.clicks
        )

    def dien(self):
        states = self.clicks.copy()
        for level in (1, 2):
            h = np.zeros(16)
            for x in states:
                r, u = np.split(
                    sigmoid(self.layer(f"gates{level}", flatten_and_concat(x, h))), 2
                )
                x[:] = h = u * h + (1 - u) * np.tanh(
                    self.layer(f"state{level}", flatten_and_concat(x, r * h))
                )
        return self.logit(softmax(self.ratings("att", self.candidate, states)) @ states)

    def session(self, items):
        x = self.of([*items, *[None] * 10][:10]) + self.t["position"]
        q = self.layer("query", x)
        k = self.layer("key", x + self.t["position"])
        v = self.layer("value", k)
        for pos in range(len(items)):
            others = [other for other in range(len(items)) if other != pos]
            x[pos] += (
                (softmax((q[pos] * k[others]).T) * v[others].T).sum(axis=1)
                if others
                else v.mean(axis=0)
            )
        return (x + self.layer("ff2", relu(self.layer("ff1", x)))).mean(axis=0)

    def linked(self, direction, sessions):
        states = sessions.copy()
        for level in (1, 2):
            h = c = np.zeros(8)
            for x in states:
                i, f, g, o = np.split(
                    self.layer(f"{direction}{level}", flatten_and_concat(x, h)), 4
                )
                i, f, o = np.clip(0.2 * np.array([i, f, o]) + 0.5, 0, 1)
                c = f * c + i * np.tanh(g)
                x[:] = h = o * np.tanh(c)
        return states

    def dsin(self):
        sessions = np.array(
            [self.session(items) for items in [*self.row["sessions"], *[[]] * 5][:5]]
        )
        lstm_states = (
            self.linked("forward", sessions)
            + self.linked("backward", sessions[::-1])[::-1]
        ) / 2
        n = self.row["n_sessions"]
        interests = [
            (
                softmax(self.ratings(name, self.candidate[:8], states[:n])) @ states[:n]
                if n
                else states.mean(0)
            )
            for name, states in (("att", sessions), ("seq_att", lstm_states))
        ]
        return self.logit(interests, sigmoid)


def read_rows(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


@pytest.fixture(scope="module")
def scores(spark, tiny_tables) -> pd.Series:
    return (
        click_models.neural_score_given_weights(spark, tiny_tables)
        .toPandas()
        .set_index(["model", "row_id"])
        .score
    )


@pytest.fixture(scope="module")
def logs(tiny_tables) -> dict:
    """Map each reference model class to its input rows (keyed by ID) and its embeddings."""
    entries = sorted(
        read_rows(tiny_tables, "model_embeddings"), key=lambda entry: entry["entry_id"]
    )
    shop = {
        row["impression_id"]: row for row in read_rows(tiny_tables, "shop_impressions")
    }
    for sql in (histories.CLICK_HISTORIES_SQL, histories.SESSION_HISTORIES_SQL):
        for history in run_sql(tiny_tables, sql).to_pylist():
            shop[history["impression_id"]] = history | shop[history["impression_id"]]
    display = {row["line_id"]: row for row in read_rows(tiny_tables, "display_ads")}
    return {
        DisplayReferenceModels: (
            display,
            {(entry["field"], entry["value"]): entry for entry in entries},
        ),
        ShopReferenceModels: (
            shop,
            {
                row["feature_id"]: row["vec"]
                for row in read_rows(tiny_tables, "field_vectors")
            },
        ),
    }


@pytest.mark.parametrize("name", ARCHITECTURES)
def test_imported_model_scores_match_reference(tiny_tables, scores, logs, name):
    layers = pd.read_parquet(
        table_path(tiny_tables, "model_layers"), filters=[("model", "==", name)]
    )
    tensors = {
        tensor: np.stack(rows.weights)
        for tensor, rows in layers.sort_values("row_no").groupby("tensor")
    }
    model_cls = (
        ShopReferenceModels
        if hasattr(ShopReferenceModels, name)
        else DisplayReferenceModels
    )
    rows, embeddings = logs[model_cls]
    assert sorted(scores[name].index) == sorted(rows)
    sample_ids = random.Random(name).sample(
        sorted(rows), 80 if model_cls is ShopReferenceModels else 4
    )
    logits = np.array(
        [
            getattr(model_cls(tensors, rows[row_id], embeddings), name)()
            for row_id in sample_ids
        ]
    )
    assert scores[name][sample_ids].tolist() == pytest.approx(sigmoid(logits), abs=2e-6)


def test_streaming_scores_match_batch_scores(spark, tiny_tables, scores):
    streamed = streams.stream_score_saved_model(spark, tiny_tables).collect()
    assert len(streamed) == len(scores["deepfm"]) and dict(streamed) == pytest.approx(
        scores["deepfm"].to_dict()
    )


def test_each_imported_model_is_released_before_loading_the_next(
    spark, tiny_tables, monkeypatch
):
    events = []
    load = VectorStore.of
    release = BroadcastVectors.release
    monkeypatch.setattr(
        VectorStore, "of", lambda *args: events.append("load") or load(*args)
    )
    monkeypatch.setattr(
        BroadcastVectors,
        "release",
        lambda vectors: events.append("release") or release(vectors),
    )
    scores_df = click_models.neural_score_given_weights(spark, tiny_tables)
    assert (
        events == ["load", "release"] * 16
        and scores_df.select("model").distinct().count() == 16
    )

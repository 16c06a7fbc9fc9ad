"""A fitted click model: feature encoding, scoring, persistence and weight import."""

from __future__ import annotations

import io
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.fields import FeatureSpec, Field
from clickloom.functions.literals import array_literal, quoted, text
from clickloom.functions.values import category, hash_bucket, missing_to_zero
from clickloom.functions.vectors import pad_array, strip_padding
from clickloom.models.neural.architectures import (
    Architecture,
    build_architecture,
    serialize_architecture,
)
from clickloom.models.neural.layers import KEYED_ROLES
from clickloom.models.neural.network import PADDING_KEY, VALUES_COLUMN, Network
from clickloom.operators.scaling import MinMaxScaler
from clickloom.plans.blocks import KEYS_COL, Blocks
from clickloom.plans.parameters import LocalVectors, VectorStore
from clickloom.plans.storage import Location
from clickloom.sources.output import new_version, require_latest_version


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes each row as an array of embedding keys and an array of dense values, using a projection and no joins.

    A category's key is the 64-bit hash of its field name and string value (or its bucket, for a hashed field), so the
    vocabulary is simply the set of keys that have an embedding. All out-of-vocabulary values of a field share one
    reserved zero vector.
    """

    spec: FeatureSpec
    scaling: MinMaxScaler

    @classmethod
    def fit(cls, df: DataFrame, spec: FeatureSpec) -> FeatureEncoder:
        spec.validate(df.schema)
        return cls(
            spec,
            MinMaxScaler.fit(
                df, [field.name for field in spec.having("dense") if field.scaled]
            ),
        )

    def encode(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and the key and value arrays. Negative-sample fields (training only) may be missing."""
        missing_cols = [
            name for name in self.spec.names("negative") if name not in df.columns
        ]
        df = df.selectExpr(
            "*",
            *(
                f"CAST(NULL AS ARRAY<STRING>) AS {quoted(name)}"
                for name in missing_cols
            ),
        )
        self.spec.validate(df.schema)
        sparse_keys = array_literal(
            self._key(field, quoted(field.column))
            for field in self.spec.having("sparse")
        )
        list_keys = (
            self._keys(field) for field in self.spec.having(*KEYED_ROLES) if field.shape
        )
        dense_values = array_literal(
            (
                self.scaling.scaled(name)
                if name in self.scaling.ranges
                else missing_to_zero(quoted(name))
            )
            for name in self.spec.names("dense")
        )
        return df.selectExpr(
            *map(quoted, keep_cols),
            f"CAST(concat({', '.join([sparse_keys, *list_keys])}) AS ARRAY<BIGINT>) AS {KEYS_COL}",
            f"CAST({dense_values} AS ARRAY<DOUBLE>) AS {VALUES_COLUMN}",
        )

    def _key(self, field: Field, expr: str) -> str:
        vocab_field = self.spec[field.of or field.name]
        expr = (
            f"string({hash_bucket(category(expr), vocab_field.buckets)})"
            if vocab_field.buckets
            else category(expr)
        )
        return f"xxhash64({text(vocab_field.name)}, {expr})"

    def _keys(self, field: Field) -> str:
        """Build the SQL for a list field's keys, padded to its shape. Longer sequences keep their last elements."""

        def pad_or_truncate(array_expr: str, shape: Sequence[int]) -> str:
            length, *inner_shape = shape
            item = f"_entry{len(shape)}"
            tail = f"slice({array_expr}, greatest(array_size({array_expr}) - {length}, 0) + 1, {length})"
            if not inner_shape:
                return pad_array(
                    f"transform({tail}, {item} -> {self._key(field, item)})",
                    length,
                    f"{PADDING_KEY}L",
                )
            nested_keys = (
                f"transform({tail}, {item} -> {pad_or_truncate(item, inner_shape)})"
            )
            return pad_array(f"flatten({nested_keys})", field.slots, f"{PADDING_KEY}L")

        column = quoted(field.column)
        return pad_or_truncate(
            strip_padding(column, field.slots) if field.role == "multi" else column,
            field.shape,
        )


@dataclass(frozen=True)
class ClickModel:
    encoder: FeatureEncoder
    network: Network
    vectors: VectorStore
    layers: np.ndarray

    def score(
        self, df: DataFrame, key_cols: Sequence[str], keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``key_cols``, ``keep_cols`` and ``score``, which is a click probability or a regression prediction."""
        return self.score_encoded(
            self.encoder.encode(df, [*key_cols, *keep_cols]), key_cols
        )

    def score_encoded(
        self, encoded_df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        network, layers = self.network, self.layers

        def predict(block: pa.Table, vectors: LocalVectors) -> pa.Array:
            return pa.array(network.predictions(block, vectors, layers))

        return self.vectors.append(
            encoded_df,
            key_cols,
            "score DOUBLE",
            predict,
            inputs=(KEYS_COL, VALUES_COLUMN),
        )

    def score_blocks(self, blocks: Blocks, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and ``score`` for encoded rows already partitioned into blocks, avoiding a shuffle."""
        network, layers = self.network, self.layers
        schema = blocks.rows.select(*map(quoted, keep_cols)).schema.toNullable()

        def predict(block: pa.Table, vectors: LocalVectors) -> pa.Table:
            return block.select(schema.names).append_column(
                "score", [network.predictions(block, vectors, layers)]
            )

        return self.vectors.map_blocks(
            blocks, predict, f"{schema.toDDL()}, score DOUBLE"
        )

    def save(self, path: Location, only: bool = True, **metadata) -> None:
        """Save the encoder, fields and weights. If ``only`` is set, raise ``FileExistsError`` when a model exists."""
        with new_version(path, self.note() | metadata, only) as version_dir:
            self.vectors.save(version_dir)
            self.save_layers(version_dir)

    def note(self) -> dict:
        """Return the metadata saved alongside the weights."""
        return {
            "architecture": serialize_architecture(self.network.architecture),
            "fields": self.encoder.spec.to_dicts(),
            "ranges": self.encoder.scaling.ranges,
        }

    def save_layers(self, version_dir: Location) -> None:
        buffer = io.BytesIO()
        np.savez(buffer, **self.network.unflatten(self.layers))
        (version_dir / "layers.npz").create(buffer.getvalue())

    @classmethod
    def load(cls, path: Location) -> ClickModel:
        version = require_latest_version(path)
        encoder = FeatureEncoder(
            FeatureSpec.from_dicts(version.note["fields"]),
            MinMaxScaler(version.note["ranges"]),
        )
        network = Network(
            build_architecture(**version.note["architecture"]), encoder.spec
        )
        layers = np.load(io.BytesIO((version.folder / "layers.npz").read()))
        return cls(
            encoder,
            network,
            VectorStore.load(version.folder, network.width),
            network.flatten(dict(layers)),
        )

    @classmethod
    def from_weights(
        cls,
        architecture: Architecture,
        encoder: FeatureEncoder,
        embeddings: DataFrame,
        layers: Mapping[str, np.ndarray],
    ) -> ClickModel:
        """Build a model from pretrained weights.

        ``embeddings`` has one row per ``field`` and ``category`` (the bucket, for a hashed field), and an array column
        for each of ``architecture.parts(spec)``. ``layers`` holds an array for each of ``Network(...).shapes``.
        """
        network = Network(architecture, encoder.spec)
        widths = architecture.parts(encoder.spec)
        if missing_cols := [
            name
            for name in ("field", "category", *widths)
            if name not in embeddings.columns
        ]:
            raise ValueError(f"the embedding table has no columns {missing_cols}")
        widths_match = " AND ".join(
            f"array_size({name}) = {width}" for name, width in widths.items()
        )
        error_expr = (
            f"raise_error({text(f'embedding parts must have the widths {widths}')})"
        )
        vectors_df = embeddings.selectExpr(
            f"xxhash64(field, {category('category')}) AS key",
            f"CAST(IF({widths_match}, concat({', '.join(widths)}), {error_expr}) AS ARRAY<FLOAT>) AS vector",
        )
        return cls(
            encoder,
            network,
            VectorStore.of(vectors_df, network.width),
            network.flatten(layers),
        )

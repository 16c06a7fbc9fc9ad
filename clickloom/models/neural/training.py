"""Distributed training by model averaging.

The training rows are partitioned into blocks. Each block runs mini-batch Adam on its own rows from the same initial
weights; Spark then averages the deltas, and the next round starts from the result. Adam is reset at each merge (Wang
et al. 2021, "Local Adaptivity in Federated Learning"), so the weights are the entire training state and no optimiser
moments are transferred. Row keys determine the blocks and their order, so the result does not depend on the cluster.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.fields import FeatureSpec
from clickloom.functions.literals import quoted
from clickloom.functions.values import key_hash
from clickloom.models.neural.architectures import Architecture, serialize_architecture
from clickloom.models.neural.layers import KEYED_ROLES
from clickloom.models.neural.model import ClickModel, FeatureEncoder
from clickloom.models.neural.network import LABEL_COLUMN, VALUES_COLUMN, Network
from clickloom.plans.blocks import (
    BLOCK_COL,
    BLOCK_ROWS,
    KEYS_COL,
    TOTALS_SCHEMA,
    Blocks,
)
from clickloom.plans.parameters import (
    LocalVectors,
    UpdateRule,
    BlockUpdate,
    VectorStore,
    bytes_per_key,
)
from clickloom.plans.storage import Location, materialize, spread
from clickloom.sources.output import get_latest_version, new_version

# A task holds four float32 arrays per embedding: the initial value, the current value and Adam's two moments.
_BYTES_PER_VECTOR_VALUE = 16


@dataclass(frozen=True)
class Schedule:
    """Training hyperparameters and block size limits.

    Attributes:
        batch_size: Rows per Adam step within a block.
        learning_rate: Defaults to twice Adam's usual rate, as each step averages at least ``least_blocks`` batches.
        least_blocks: Minimum number of blocks averaged per merge. A key's summed delta is divided by this or by the
            number of blocks containing the key, whichever is larger, which keeps rare values from overfitting.
        block_rows: Maximum number of rows per block.
        block_bytes: Memory limit for a block's embeddings; see :meth:`within_memory`.
        merges_per_epoch: Number of averaging rounds per epoch, regardless of row count. The blocks of a round train
            in parallel, so more merges mean more sequential steps; each merge reads and writes all embeddings.
    """

    epochs: int = 10
    batch_size: int = 256
    learning_rate: float = 0.002
    least_blocks: int = 8
    block_rows: int = BLOCK_ROWS
    block_bytes: int = 512 << 20
    merges_per_epoch: int = 1
    seed: int = 1024

    def __post_init__(self):
        for name, value in asdict(self).items():
            if name != "seed" and value <= 0:
                raise ValueError(f"{name} must be positive, not {value}")

    def within_memory(self, architecture: Architecture, spec: FeatureSpec) -> Schedule:
        """Return a copy with ``block_rows`` capped so embeddings fit ``block_bytes`` even if all keys are distinct."""
        n_slots = sum(field.slots for field in spec.having(*KEYED_ROLES))
        row_bytes = max(
            1,
            n_slots * sum(architecture.parts(spec).values()) * _BYTES_PER_VECTOR_VALUE,
        )
        return replace(
            self, block_rows=max(1, min(self.block_rows, self.block_bytes // row_bytes))
        )


class EpochMetrics(NamedTuple):
    """Mean losses for one epoch, excluding regularisation. ``validation_loss`` is ``None`` without validation rows.

    ``block_seconds`` is the total training time of all blocks. Unlike ``seconds``, it excludes waiting for other jobs.
    """

    epoch: int
    n_train: int
    n_validation: int
    train_loss: float
    validation_loss: float | None
    seconds: float
    block_seconds: float = 0.0


@dataclass(frozen=True)
class Trainer:
    """Fits any number of architectures on the same encoded, cached examples, ``fits`` of them concurrently."""

    encoder: FeatureEncoder
    encoded: DataFrame
    key: Sequence[str]
    schedule: Schedule
    train: Sequence[Blocks]
    validation: Blocks
    n_train: int
    mean_label: float
    binary_labels: bool
    checksum: int
    fits: int = 1

    @classmethod
    @contextmanager
    def of(
        cls,
        examples: DataFrame,
        key_cols: Sequence[str],
        spec: FeatureSpec,
        schedule: Schedule = Schedule(),
        max_width: int = 0,
    ) -> Iterator[Trainer]:
        """Yield a trainer for examples with unique ``key_cols``, a ``split``, a ``label`` and the feature columns.

        Given ``max_width``, the size of the widest embeddings to be fitted, the blocks of a task share embeddings as
        far as memory allows.
        """
        encoder = FeatureEncoder.fit(examples, spec)
        encoded_df = materialize(
            encoder.encode(examples, [*key_cols, "split", "label"])
        )
        df = encoded_df.filter("split IN ('train', 'validation')")
        df = df.selectExpr(
            *map(quoted, key_cols),
            "split",
            "label",
            KEYS_COL,
            VALUES_COLUMN,
            f"double(label) AS {LABEL_COLUMN}",
        )
        n_train, n_validation, mean_label, binary_labels, checksum = (
            df.drop("label")
            .selectExpr(
                "count_if(split = 'train')",
                "count_if(split = 'validation')",
                f"avg(IF(split = 'train', {LABEL_COLUMN}, NULL))",
                f"every(coalesce({LABEL_COLUMN} IN (0, 1), false))",
                "bit_xor(xxhash64(*))",
            )
            .collect()[0]
        )
        if not n_train:
            raise ValueError("there are no rows to train on")

        def build_blocks(
            condition: str, n_rows: int, break_lineage: bool = False
        ) -> Blocks:
            subset_df = df.filter(condition)
            key_bytes = bytes_per_key(max_width) if max_width else 0
            # In a union of two DataFrames with the same source, Spark only uses the first one's cache.
            subset_df = (
                materialize(subset_df.toDF(*subset_df.columns))
                if break_lineage
                else subset_df
            )
            return Blocks(
                subset_df,
                key_cols,
                n_rows,
                schedule.block_rows,
                schedule.least_blocks,
                key_bytes,
            )

        n_merges = schedule.merges_per_epoch
        round_expr = (
            f"split = 'train' AND pmod({key_hash(key_cols, 'merge')}, {n_merges})"
        )
        with ExitStack() as stack:
            train = [
                stack.enter_context(
                    build_blocks(f"{round_expr} = {i}", n_train // n_merges)
                )
                for i in range(n_merges)
            ]
            validation = stack.enter_context(
                build_blocks("split = 'validation'", n_validation, break_lineage=True)
            )
            yield cls(
                encoder,
                encoded_df,
                key_cols,
                schedule,
                train,
                validation,
                n_train,
                mean_label,
                binary_labels,
                checksum,
            )

    def fit(
        self,
        architecture: Architecture,
        state: Location | None = None,
        rescore_train: bool = False,
    ) -> tuple[ClickModel, list[EpochMetrics]]:
        """Train a model and return it with its per-epoch metrics.

        Given a ``state`` directory, each epoch is checkpointed there and a later call resumes after the last completed
        epoch. The training loss is the mean over an epoch's mini-batches or, with ``rescore_train``, is recomputed
        from the epoch's final weights.
        """
        if architecture.task == "binary" and not self.binary_labels:
            raise ValueError("a binary model needs labels of 0 and 1")
        schedule = self.schedule
        network = Network(architecture, self.encoder.spec)
        initializer = network.start_vectors(schedule.seed)
        update_rule = UpdateRule(
            partial(_apply_averaged_updates, schedule.least_blocks),
            initializer,
            1 + network.width,
            totals=3 + network.size,
        )
        fingerprint = self._recipe(architecture)
        table = None
        layers = network.start_layers(schedule.seed, self.mean_label)
        history = []
        if state and (checkpoint := get_latest_version(state)):
            if checkpoint.note["recipe"] != fingerprint:
                raise ValueError(
                    f"{state.path} holds a training run on other data or with other parameters"
                )
            resumed = ClickModel.load(state)
            table = resumed.vectors.table()
            layers = resumed.layers
            history = [EpochMetrics(*e) for e in checkpoint.note["epochs"]]
        vectors = VectorStore.for_training(
            self.train, update_rule, table, schedule.epochs, self.validation, self.fits
        )
        model = ClickModel(self.encoder, network, vectors, layers)

        # A version's metadata is written last, so its history includes the epoch saved in that version.
        metadata = model.note() | {"recipe": fingerprint, "epochs": history}
        for epoch in range(len(history) + 1, schedule.epochs + 1):
            with (
                new_version(state, metadata) if state else nullcontext()
            ) as version_dir:
                model, metrics = self._epoch(
                    model, update_rule, epoch, rescore_train, version_dir
                )
                history.append(metrics)
        return model, history

    def _epoch(
        self,
        model: ClickModel,
        update_rule: UpdateRule,
        epoch: int,
        rescore_train: bool,
        version_dir: Location | None,
    ) -> tuple[ClickModel, EpochMetrics]:
        """Train for one epoch and save the updated weights to ``version_dir``, if given."""
        start_time = time.monotonic()
        total_loss = 0.0
        block_seconds = 0.0
        for round_idx, blocks in enumerate(self.train):
            train_fn = partial(
                _train_block,
                model.network,
                model.layers,
                self.schedule,
                (epoch, round_idx),
            )
            if version_dir and blocks is self.train[-1]:
                vectors, totals = model.vectors.saved_step(
                    blocks, train_fn, update_rule, version_dir
                )
            else:
                vectors, totals = model.vectors.step(blocks, train_fn, update_rule)
            layers = (model.layers + totals[2:-1] / totals[0]).astype(np.float32)
            model = replace(model, vectors=vectors, layers=layers)
            total_loss += float(totals[1])
            block_seconds += float(totals[-1])
        if not math.isfinite(total_loss):
            raise FloatingPointError(
                f"the loss is not finite in epoch {epoch}; check the labels and the rate"
            )
        if version_dir:
            model.save_layers(version_dir)
        if rescore_train:
            total_loss = sum(
                _compute_total_loss(model, blocks) for blocks in self.train
            )
        n_validation = self.validation.size
        validation_loss = (
            _compute_total_loss(model, self.validation) / n_validation
            if n_validation
            else None
        )
        train_loss = total_loss / self.n_train
        seconds = time.monotonic() - start_time
        return model, EpochMetrics(
            epoch,
            self.n_train,
            n_validation,
            train_loss,
            validation_loss,
            seconds,
            block_seconds,
        )

    def scores(self, model: ClickModel, split: str | None = None) -> DataFrame:
        """Return ``(key..., split, label, score)`` for all examples, or only those in ``split``."""
        if split is not None:
            return model.score_encoded(
                spread(self.encoded.filter(self.encoded["split"] == split)), self.key
            )
        remaining_df = self.encoded.filter(
            "split IS NULL OR split NOT IN ('train', 'validation')"
        )
        scored_dfs = (
            model.score_blocks(blocks, [*self.key, "split", "label"])
            for blocks in (*self.train, self.validation)
        )
        return reduce(
            DataFrame.union,
            [*scored_dfs, model.score_encoded(spread(remaining_df), self.key)],
        )

    def _recipe(self, architecture: Architecture) -> str:
        """Return the fingerprint a resumed run must share with its checkpoint. Only the epoch count may differ."""
        config = asdict(self.schedule) | {"epochs": None}
        return json.dumps(
            [
                serialize_architecture(architecture),
                self.encoder.spec.to_dicts(),
                config,
                self.checksum,
            ]
        )


def _train_block(
    network: Network,
    layers: np.ndarray,
    schedule: Schedule,
    round_id: tuple[int, int],
    block: pa.Table,
    vectors: LocalVectors,
) -> BlockUpdate:
    rng = np.random.default_rng([schedule.seed, *round_id, block[BLOCK_COL][0].as_py()])
    initializer = network.start_vectors(schedule.seed)
    start_time = time.monotonic()
    update = network.train(
        block,
        vectors,
        layers,
        initializer,
        schedule.learning_rate,
        schedule.batch_size,
        rng,
    )
    return update._replace(
        totals=np.append(update.totals, np.float32(time.monotonic() - start_time))
    )


def _apply_averaged_updates(
    least_blocks: int, vectors: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    return vectors + sums[:, 1:] / np.maximum(sums[:, :1], least_blocks)


def _compute_total_loss(model: ClickModel, blocks: Blocks) -> float:
    network, layers = model.network, model.layers

    def compute_block_loss(block: pa.Table, vectors: LocalVectors) -> pa.Table:
        losses = network.losses(
            network.outputs(block, vectors, layers), block[LABEL_COLUMN].to_numpy()
        )
        return pa.table({"totals": [[losses.value.sum()]]})

    return float(
        blocks.total(
            model.vectors.map_blocks(blocks, compute_block_loss, TOTALS_SCHEMA), 1
        )[0]
    )

"""Model parameter storage with one vector per key, for any number of keys.

A task receives one block of rows and the vectors for its keys, and emits one update per distinct key, so even heavily
skewed keys are pre-aggregated before any shuffle. Three strategies make the vectors available to the blocks:

* :class:`BroadcastVectors` is used while the update volume per pass and per fit stays within the configured limits.
* :class:`JoinedVectors` is used above those limits. The vectors stay in a table sharded by key. Each bundle of blocks
  fetches the vectors it needs and sends back aggregated updates, as one compressed message row per shard in each
  direction. The table is bucketed by shard, so it is never shuffled itself. No process ever holds the full table.
* :class:`ResidentVectors` is used instead when many keys are so rare that only one bundle uses them. Their vectors are
  colocated with that bundle and never shuffled.

When the latter two train on bucketed blocks, a bounded number of hot vectors (those used by many bundles) are broadcast
after each step instead of being sent to each bundle separately. Because such bundles share many keys, their updates are
also combined, a few bundles at a time, before the shuffle.

All strategies produce identical results. An update's totals, such as the changes to a network's layers, are aggregated
separately: each task sums them over its blocks, and a shuffle sums them across tasks unless their volume is small.
"""

from __future__ import annotations

import itertools
import math
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, expr

from clickloom.functions.arrow import factorize, to_binary, to_list_array, to_matrix
from clickloom.functions.compression import compress, decompress
from clickloom.functions.literals import array_literal
from clickloom.plans.blocks import (
    BLOCK_COL,
    BUNDLE_COL,
    KEYS_COL,
    Blocks,
    iter_blocks,
    distinct_keys,
)
from clickloom.plans.storage import (
    Location,
    ScratchTable,
    bucket_labels,
    release_shuffles,
)
from clickloom.plans.workers import settle_worker, ship_package
from clickloom.session import (
    BROADCAST_BYTES,
    BUNDLE_BYTES,
    EXCHANGE_BYTES,
    FIT_EXCHANGE_BYTES,
    HOT_ENTRY_BYTES,
)
from clickloom.sources.tables import create_local_df

VECTORS_SCHEMA = "key BIGINT, vector ARRAY<FLOAT>"

# Subdirectories for saved vectors: either a ``(key, vector)`` table or the packed messages written by a step.
_SAVED_TABLE = "vectors"
_SAVED_PARCELS = "parcels"
# Target volume of updates merged by one task.
_SHARD_BYTES = 32 << 20
# Volume of shuffled updates after which the files of completed shuffles are cleaned up.
_RELEASE_BYTES = 256 << 20
_RANDOM_BATCH_SIZE = 1 << 15
# Larger than the key count of any shard, so that two positions can be packed into one integer.
_SHARD_STRIDE = 1 << 32
# Each row is an indexed chunk of the totals, or a message of packed keys and values identified by block or shard ID.
_UPDATE_ROWS_SCHEMA = "is_total BOOLEAN, key BIGINT, vector BINARY"
# Update message flags: (lists shard positions instead of keys, needs double precision for its sums).
_MESSAGE_FORMATS = tuple(itertools.product((False, True), repeat=2))
# The keys a bundle requests from shard ``key``, and the offset of the first one among all of the bundle's keys.
_REQUEST_SCHEMA = pa.schema(
    {"asker": pa.int32(), "key": pa.int64(), "place": pa.int64(), "wanted": pa.binary()}
)
# Message kinds a bundle receives: vectors from the shards, its resident vectors, and positions of its exclusive keys.
_SERVED, _RESIDENT, _LONE = range(3)
# Sentinel shard position for a resident vector, which is stored with its bundle.
_NO_SHARD_POSITION = -_SHARD_STRIDE
# Minimum fraction of key requests that resident vectors must eliminate to justify a second table.
_MIN_EXCLUSIVE_FRACTION = 0.2
# A shard's hot vectors are stored separately, under message ID ``shard + num_shards * _HOT_FORMAT``.
_HOT_FORMAT = 1
# Minimum number of bundles that must use a vector to justify routing it through the driver.
_MIN_HOT_KEY_BUNDLES = 4
# Minimum and maximum number of bundles whose updates one task combines.
_BUNDLES_PER_COMBINER = (4, 8)


@dataclass(frozen=True)
class RandomNormalInitializer:
    """Normally distributed initial values derived from the key alone, so all tasks agree without a lookup table.

    ``dtype`` also sets the precision of the stored vectors and their updates.
    """

    deviations: tuple[float, ...]
    seed: int
    dtype: type = np.float32

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        # Keys are already hashes; random odd multipliers derive a separate draw for each dimension.
        multipliers = np.random.default_rng(self.seed).integers(
            2**64, size=(2, len(self.deviations)), dtype=np.uint64
        )
        values = []
        for key_batch in np.array_split(
            keys.astype(np.uint64),
            1 + len(keys) * multipliers.size // _RANDOM_BATCH_SIZE,
        ):
            draws = (
                key_batch[:, None] * (multipliers[:, None] | np.uint64(1))
            ) >> np.uint64(41)
            radius, angle = (draws.astype(np.float32) + 0.5) / 2**23
            values.append(np.sqrt(-2 * np.log(radius)) * np.cos(2 * np.pi * angle))
        return np.concatenate(values) * self.dtype(self.deviations)


@dataclass(frozen=True)
class LocalVectors:
    """The in-memory vectors available to one task, sorted by key."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def empty(cls, width: int, dtype: type = np.float32) -> LocalVectors:
        return cls(np.empty(0, np.int64), np.empty((0, width), dtype))

    @classmethod
    def from_arrow(cls, table: pa.Table | pa.RecordBatch, width: int) -> LocalVectors:
        """Build from Arrow data with ``key`` and ``vector`` columns."""
        return cls.ordered(table["key"].to_numpy(), to_matrix(table["vector"], width))

    @classmethod
    def ordered(cls, keys: np.ndarray, values: np.ndarray) -> LocalVectors:
        order = np.argsort(keys, kind="stable")
        return cls(keys[order], values[order])

    def to_arrow(self) -> pa.RecordBatch:
        return pa.record_batch({"key": self.keys, "vector": to_list_array(self.values)})

    def merged(
        self, keys: np.ndarray, updates: np.ndarray, merge: UpdateRule
    ) -> LocalVectors:
        """Sum the updates by key, apply them and return the new vectors. Keys without updates get sums of zero."""
        updated_keys, update_sums = sum_by_index(keys, np.asarray(updates, np.float64))
        keys = np.sort(pa.array(np.concatenate([self.keys, updated_keys])).unique())
        sums = np.zeros((len(keys), merge.width))
        sums[np.searchsorted(keys, updated_keys)] = update_sums
        return LocalVectors(
            keys,
            merge.apply(self.take(keys, merge.start), sums).astype(merge.start.dtype),
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's position and a mask of the keys that have a vector."""
        positions = np.searchsorted(self.keys, keys)
        found = positions < len(self.keys)
        found[found] = self.keys[positions[found]] == keys[found]
        return positions, found

    def take(
        self, keys: np.ndarray, initializer: RandomNormalInitializer | None = None
    ) -> np.ndarray:
        """Return a copy of the vectors for ``keys``. Missing keys use ``initializer``, or zeros if it is None."""
        positions, found = self.find(keys)
        values = np.zeros((len(keys), self.values.shape[1]), self.values.dtype)
        values[found] = self.values[positions[found]]
        if initializer is not None:
            values[~found] = initializer(keys[~found])
        return values


type Task[Result] = Callable[[pa.Table, LocalVectors], Result]


class BlockUpdate(NamedTuple):
    """One block's contribution to a step: a row of ``amounts`` per distinct key, plus model-wide ``totals``."""

    keys: np.ndarray
    amounts: np.ndarray
    totals: np.ndarray = np.empty(0)


@dataclass(frozen=True)
class UpdateRule:
    """Defines how a step updates the vectors. Each update has ``width`` values per key and ``totals`` global values.

    New vectors are ``apply(vectors, summed updates)``; keys without a vector are initialized by ``start``.
    """

    apply: Callable[[np.ndarray, np.ndarray], np.ndarray]
    start: RandomNormalInitializer
    width: int
    totals: int = 0

    def report_bytes(self, blocks: Blocks) -> int:
        """Return the size in bytes of all per-key updates in one step."""
        return blocks.request_count * (
            8 + np.dtype(self.start.dtype).itemsize * self.width
        )


class _HotVectors(NamedTuple):
    """Vectors broadcast to every task. They come last in their shards, so their positions are negative indices."""

    vectors: LocalVectors
    stored_at: np.ndarray

    @classmethod
    def of(
        cls, messages: pa.Table, width: int, dtype: type, num_shards: int
    ) -> _HotVectors:
        vectors = LocalVectors.ordered(*_unpack_messages(messages, width, dtype))
        shard_positions = np.arange(len(vectors.keys))
        for _, span in _split_by_shard(vectors.keys, num_shards):
            shard_positions[span] -= span.stop
        return cls(vectors, shard_positions)


class _BundleState(NamedTuple):
    """A bundle's rows, their distinct keys, the existing vectors for those keys, and each vector's shard position.

    ``lone`` holds the positions of exclusive keys, which have no vector yet and will be stored with the bundle.
    """

    rows: pa.Table
    keys: np.ndarray
    vectors: LocalVectors
    stored_at: np.ndarray
    lone: np.ndarray = np.empty(0, np.int64)

    @classmethod
    def of(
        cls,
        rows: pa.Table,
        messages: pa.Table | None,
        hot: _HotVectors | None,
        width: int,
        dtype: type,
    ) -> _BundleState:
        def filter_messages(kind: int) -> pa.Table | None:
            return messages and messages.filter(pc.equal(messages["kind"], kind))

        packed_positions, served_values = _unpack_messages(
            filter_messages(_SERVED), width, dtype
        )
        resident_keys, resident_values = _unpack_messages(
            filter_messages(_RESIDENT), width, dtype
        )
        keys, (bundle_positions, shard_positions) = distinct_keys(rows), np.divmod(
            packed_positions, _SHARD_STRIDE
        )
        parts = [
            (keys[bundle_positions], served_values, shard_positions),
            (
                resident_keys,
                resident_values,
                np.full(len(resident_values), _NO_SHARD_POSITION),
            ),
        ]
        if hot:
            hot_positions, found = hot.vectors.find(keys)
            parts.append(
                (
                    keys[found],
                    hot.vectors.values[hot_positions[found]],
                    hot.stored_at[hot_positions[found]],
                )
            )
        known_keys, values, shard_positions = map(np.concatenate, zip(*parts))
        order = np.argsort(known_keys, kind="stable")
        vectors = LocalVectors(known_keys[order], values[order])
        return cls(
            rows,
            keys,
            vectors,
            shard_positions[order],
            _unpack_messages(filter_messages(_LONE), 0, np.float32)[0],
        )


class _TotalsAccumulator:
    """A running sum of totals, split into indexed chunks so that a shuffle can distribute the sum across tasks."""

    def __init__(self, length: int, num_chunks: int):
        self._length = length
        self._piece = max(1, math.ceil(length / num_chunks))
        self._sums: dict[int, np.ndarray] = {}

    def cut(self, totals: np.ndarray) -> pa.RecordBatch:
        chunks = np.pad(totals, (0, -len(totals) % self._piece)).reshape(
            -1, self._piece
        )
        return _build_update_rows(np.arange(len(chunks)), chunks, is_total=True)

    def absorb[Rows: (pa.Table, pa.RecordBatch)](self, rows: Rows) -> Rows:
        """Accumulate the totals chunks in ``rows``, in any float precision, and return the remaining rows."""
        for row_index in (
            pc.indices_nonzero(rows["is_total"]).to_pylist() if len(rows) else ()
        ):
            chunk_id = rows["key"][row_index].as_py()
            buffer = rows["vector"][row_index].as_buffer()
            if chunk_id not in self._sums:
                self._sums[chunk_id] = np.zeros(self._piece)
            self._sums[chunk_id] += np.frombuffer(
                buffer, f"f{len(buffer) // self._piece}"
            )
        return rows.filter(pc.invert(rows["is_total"]))

    def drained(self) -> pa.RecordBatch:
        sums, self._sums = self._sums, {}
        chunks = np.reshape(list(sums.values()), (-1, self._piece))
        return _build_update_rows(np.array(list(sums), np.int64), chunks, is_total=True)

    def combine(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a task's update rows, with the totals aggregated to one row per chunk."""
        yield from map(self.absorb, batches)
        yield self.drained()

    def result(self) -> np.ndarray:
        chunks = [self._sums[chunk_id] for chunk_id in sorted(self._sums)]
        return (
            np.concatenate(chunks)[: self._length] if chunks else np.zeros(self._length)
        )


def _build_update_rows(
    keys: np.ndarray, values: np.ndarray, is_total: bool = False
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "is_total": np.full(len(keys), is_total),
            "key": keys,
            "vector": to_binary(values),
        }
    )


def _pack_message(
    message_id: int, keys: np.ndarray, values: np.ndarray, dtype: type
) -> pa.RecordBatch:
    """Pack keys and values into one compressed row, which Spark transfers much faster than one row per key."""
    return _build_update_rows(
        np.int64([message_id]),
        np.frombuffer(compress(keys, np.asarray(values, dtype)), np.uint8)[None],
    )


def _unpack_messages(
    messages: pa.Table | pa.RecordBatch | None, width: int, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress the messages and return their concatenated keys and values."""
    if not messages:
        return np.empty(0, np.int64), np.empty((0, width), dtype)
    keys, values = zip(
        *(
            decompress(payload.as_buffer(), width, dtype)
            for payload in messages["vector"]
        )
    )
    return np.concatenate(keys), np.concatenate(values)


def _split_by_shard(keys: np.ndarray, num_shards: int) -> Iterator[tuple[int, slice]]:
    """Range-partition sorted keys into non-empty ``(shard, slice)`` pairs. Keys are hashes, so ranges fill evenly."""
    bounds = np.int64(
        [(shard << 64) // num_shards - (1 << 63) for shard in range(1, num_shards)]
    )
    spans = itertools.pairwise([0, *np.searchsorted(keys, bounds).tolist(), len(keys)])
    return (
        (shard, slice(start, end))
        for shard, (start, end) in enumerate(spans)
        if end > start
    )


def _choose_shard_count(spark: SparkSession, size_bytes: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(size_bytes / (cores * _SHARD_BYTES)))


def _update_rows_to_table(rows: Iterable[pa.RecordBatch]) -> pa.Table:
    return pa.Table.from_batches(
        rows, _build_update_rows(np.empty(0, np.int64), np.empty((0, 1))).schema
    )


def bytes_per_key(width: int) -> int:
    """Return a bundle's training memory per key: the packed and unpacked vector, plus its summed updates."""
    return 16 * (2 + width)


def _get_vectors_schema(dtype: type) -> str:
    return (
        VECTORS_SCHEMA.replace("FLOAT", "DOUBLE")
        if dtype == np.float64
        else VECTORS_SCHEMA
    )


def _messages_to_df(messages_df: DataFrame, width: int, dtype: type) -> DataFrame:
    """Unpack messages into a ``(key, vector)`` DataFrame."""
    ship_package(messages_df.sparkSession)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            LocalVectors.ordered(*_unpack_messages(batch, width, dtype)).to_arrow()
            for batch in batches
        )

    return messages_df.mapInArrow(unpack_batches, _get_vectors_schema(dtype))


def sum_by_index(
    indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group the rows of ``values`` by index and return the distinct indices and the sum for each."""
    unique_indices, group_ids = factorize(indices)
    width = values.shape[1]
    sums = np.zeros(len(unique_indices) * width, values.dtype)
    np.add.at(
        sums, (group_ids[:, None] * width + np.arange(width)).ravel(), values.ravel()
    )
    return unique_indices, sums.reshape(-1, width)


class VectorStore(ABC):
    """Stores one vector of length ``width`` per 64-bit key."""

    width: int

    @staticmethod
    def for_training(
        blocks: Sequence[Blocks],
        merge: UpdateRule,
        initial_df: DataFrame | None = None,
        steps: int = 1,
        held_out: Blocks | None = None,
        concurrent_fits: int = 1,
    ) -> VectorStore:
        """Create a store for ``steps`` steps over ``blocks``, either empty or from a ``(key, vector)`` DataFrame.

        Passing the ``held_out`` blocks, which read the vectors between steps, allows resident vectors to be used.
        The size limit for collected hot vectors is divided among the ``concurrent_fits`` that run in parallel.
        """
        spark = blocks[0].rows.sparkSession
        width = len(merge.start.deviations)
        dtype = merge.start.dtype
        totals_bytes = 8 * merge.totals * max(block_set.tasks for block_set in blocks)
        update_bytes = sum(map(merge.report_bytes, blocks))
        if update_bytes > EXCHANGE_BYTES.of(
            spark
        ) or update_bytes * steps > FIT_EXCHANGE_BYTES.of(spark):
            hot_bytes = min(
                HOT_ENTRY_BYTES.of(spark),
                FIT_EXCHANGE_BYTES.of(spark) // max(1, steps * len(blocks)),
            )
            can_broadcast = blocks[0].bucketed and steps > 1
            max_hot_keys = (
                hot_bytes // concurrent_fits // (16 + np.dtype(dtype).itemsize * width)
                if can_broadcast
                else 0
            )
            num_shards = _choose_shard_count(spark, update_bytes + totals_bytes)
            joined = JoinedVectors(
                spark, initial_df, width, num_shards, dtype, most_hot=max_hot_keys
            )
            can_colocate = (
                held_out
                and initial_df is None
                and steps > 1
                and len(blocks) == 1
                and blocks[0].bucketed
            )
            return (
                ResidentVectors.if_worthwhile(joined, blocks[0], held_out)
                if can_colocate
                else joined
            )
        local = (
            LocalVectors.empty(width, dtype)
            if initial_df is None
            else LocalVectors.from_arrow(initial_df.toArrow(), width)
        )
        return BroadcastVectors(spark, local)

    @staticmethod
    def of(df: DataFrame, width: int) -> VectorStore:
        """Create a store from a ``(key, vector)`` DataFrame."""
        spark = df.sparkSession
        size_bytes = df.count() * (8 + 4 * width)
        if size_bytes <= BROADCAST_BYTES.of(spark):
            return BroadcastVectors(spark, LocalVectors.from_arrow(df.toArrow(), width))
        return JoinedVectors(spark, df, width, _choose_shard_count(spark, size_bytes))

    @staticmethod
    def load(directory: Location, width: int) -> VectorStore:
        """Load the single-precision vectors written by :meth:`save` or :meth:`saved_step`."""
        reader = directory.spark.read
        if not (directory / _SAVED_PARCELS).exists():
            return VectorStore.of(
                reader.schema(VECTORS_SCHEMA).parquet((directory / _SAVED_TABLE).path),
                width,
            )
        rows = reader.schema(_UPDATE_ROWS_SCHEMA).parquet(
            (directory / _SAVED_PARCELS).path, recursiveFileLookup=True
        )
        return VectorStore.of(
            _messages_to_df(rows.filter("NOT is_total"), width, np.float32), width
        )

    def save(self, directory: Location) -> None:
        self.table().write.parquet((directory / _SAVED_TABLE).path)

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the vectors as a ``(key, vector)`` DataFrame."""

    @abstractmethod
    def map_blocks(
        self, blocks: Blocks, task: Task[pa.Table], schema: str
    ) -> DataFrame:
        """Run ``task`` on each block with the vectors for its keys."""

    @abstractmethod
    def _map_rows(
        self, df: DataFrame, row_key: Sequence[str], task: Task[pa.Table], schema: str
    ) -> DataFrame:
        """Like :meth:`map_blocks`, for a task that processes each row independently."""

    def append(
        self,
        df: DataFrame,
        row_key: Sequence[str],
        column_ddl: str,
        compute: Task[pa.Array],
        inputs: Sequence[str] = (KEYS_COL,),
    ) -> DataFrame:
        """Replace the ``inputs`` columns with a computed column whose name and type are given by ``column_ddl``."""
        passthrough_schema = df.drop(*inputs).schema.toNullable()
        column_name = column_ddl.split()[0]

        def append_column(block: pa.Table, vectors: LocalVectors) -> pa.Table:
            return block.select(passthrough_schema.names).append_column(
                column_name, compute(block, vectors)
            )

        return self._map_rows(
            df, row_key, append_column, f"{passthrough_schema.toDDL()}, {column_ddl}"
        )

    @abstractmethod
    def step(
        self, blocks: Blocks, task: Task[BlockUpdate], merge: UpdateRule
    ) -> tuple[VectorStore, np.ndarray]:
        """Aggregate the updates from all blocks and return the new store and the totals. Invalidates this store."""

    def saved_step(
        self,
        blocks: Blocks,
        task: Task[BlockUpdate],
        merge: UpdateRule,
        directory: Location,
    ) -> tuple[VectorStore, np.ndarray]:
        """Run :meth:`step` and save the new vectors. Stores that write on every step write straight to ``directory``."""
        vectors, totals = self.step(blocks, task, merge)
        vectors.save(directory)
        return vectors, totals

    @abstractmethod
    def total(self, partial_sum: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum over all vectors, where ``partial_sum`` reduces any matrix of vectors to a small array."""

    @abstractmethod
    def release(self) -> None:
        """Free the memory or disk space used to distribute the vectors. Invalidates this store."""


class BroadcastVectors(VectorStore):
    """Broadcasts all vectors to every task. Each step collects the updates, whose size was checked in advance."""

    def __init__(self, spark: SparkSession, local: LocalVectors):
        self.width = local.values.shape[1]
        self.local = local
        self._spark = spark
        self._broadcast = spark.sparkContext.broadcast(local)

    def table(self):
        rows = pa.table(self.local.to_arrow())
        schema = _get_vectors_schema(self.local.values.dtype)
        return (
            self._spark.createDataFrame(rows, schema)
            if len(rows)
            else create_local_df(self._spark, [], schema)
        )

    def total(self, partial_sum):
        return partial_sum(self.local.values)

    def replaced(self, local: LocalVectors) -> BroadcastVectors:
        """Release this store and return a new one that broadcasts ``local``."""
        self.release()
        return BroadcastVectors(self._spark, local)

    def release(self):
        self._broadcast.destroy()

    def map_blocks(self, blocks, task, schema):
        vectors = self._broadcast
        return blocks.map(lambda block: task(block, vectors.value), schema)

    def _map_rows(self, df, row_key, task, schema):
        ship_package(self._spark)
        vectors = self._broadcast

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            settle_worker()
            for batch in batches:
                yield from task(
                    pa.Table.from_batches([batch]), vectors.value
                ).to_batches()

        return df.mapInArrow(process_partition, schema)

    def step(self, blocks, task, merge):
        dtype = merge.start.dtype
        totals = _TotalsAccumulator(merge.totals, blocks.tasks)

        def compute_packed_update(block: pa.Table, vectors: LocalVectors) -> pa.Table:
            update = task(block, vectors)
            message = _pack_message(
                block[BLOCK_COL][0].as_py(), update.keys, update.amounts, dtype
            )
            return _update_rows_to_table(
                [message, totals.cut(np.asarray(update.totals, dtype))]
            )

        updates_df = self.map_blocks(blocks, compute_packed_update, _UPDATE_ROWS_SCHEMA)
        if blocks.count > blocks.tasks:
            updates_df = updates_df.mapInArrow(totals.combine, _UPDATE_ROWS_SCHEMA)
        if blocks.tasks * 4 * merge.totals > EXCHANGE_BYTES.of(self._spark):
            by_chunk_df = updates_df.repartitionById(
                blocks.tasks, col("key").cast("int")
            )
            updates_df = by_chunk_df.mapInArrow(totals.combine, _UPDATE_ROWS_SCHEMA)
        keys, updates = _unpack_messages(
            totals.absorb(updates_df.toArrow()).sort_by("key"), merge.width, dtype
        )
        return self.replaced(self.local.merged(keys, updates, merge)), totals.result()


class JoinedVectors(VectorStore):
    """Keeps the vectors in a sharded table and joins them to the bundles that need them.

    Before the first step, ``rows`` is a ``(key, vector)`` table, messages keyed by shard ID, or None. After a step, it
    holds one message per shard, stored in ``scratch``, which the next step drops. The first step selects up to
    ``most_hot`` vectors updated by the most bundles. These go in a second message per shard and are broadcast as ``hot``.
    """

    def __init__(
        self,
        spark: SparkSession,
        rows: DataFrame | None,
        width: int,
        num_shards: int,
        dtype: type = np.float32,
        scratch: ScratchTable | None = None,
        shuffled_bytes: int = 0,
        most_hot: int = 0,
        hot: Broadcast[_HotVectors] | None = None,
    ):
        self.width = width
        self._shards = num_shards
        self._labels = bucket_labels(spark, num_shards)
        self._dtype = dtype
        self._spark = spark
        self._rows = rows
        self._packed = rows is not None and "is_total" in rows.columns
        self._scratch = scratch
        self._shuffled_bytes = shuffled_bytes
        self._most_hot = most_hot
        self._hot = hot
        self._is_hot = f"key DIV {num_shards} = {_HOT_FORMAT}"
        self._unpack = lambda messages: LocalVectors.ordered(
            *_unpack_messages(messages, width, dtype)
        )

    def table(self):
        if self._rows is None:
            return create_local_df(self._spark, [], _get_vectors_schema(self._dtype))
        return (
            _messages_to_df(self._rows, self.width, self._dtype)
            if self._packed
            else self._rows
        )

    def total(self, partial_sum):
        unpack = self._unpack
        zero = partial_sum(np.empty((0, self.width)))

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            subtotal = sum(
                (partial_sum(unpack(batch).values) for batch in batches), zero
            )
            yield pa.record_batch(
                {"place": np.arange(subtotal.size), "part": subtotal.ravel()}
            )

        sums = (
            self._parcels()
            .mapInArrow(sum_partition, "place BIGINT, part DOUBLE")
            .groupBy("place")
            .sum("part")
            .toArrow()
        )
        return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), zero.size).reshape(
            zero.shape
        )

    def release(self):
        release_shuffles(self._spark)

    def map_blocks(self, blocks, task, schema, resident_df: DataFrame | None = None):
        def process_blocks(bundle: _BundleState) -> pa.Table:
            return pa.concat_tables(
                task(block, bundle.vectors) for block in iter_blocks(bundle.rows)
            )

        return self._map_bundles(blocks, process_blocks, schema, resident_df)

    def _map_rows(self, df, row_key, task, schema):
        cores = self._spark.sparkContext.defaultParallelism
        blocks = Blocks(
            df,
            row_key,
            df.count(),
            multiple_of=cores,
            key_bytes=bytes_per_key(self.width),
        )
        return self.map_blocks(blocks, task, schema)

    def step(self, blocks, task, merge, output_dir: Location | None = None):
        updates_df = self._reports(blocks, task, merge)
        if not self._hot:
            return self._merged(blocks, updates_df, merge, output_dir)
        try:
            # Populate the cache at full parallelism before coalescing to fewer tasks to combine the updates.
            updates_df.persist().count()
            return self._merged(blocks, updates_df, merge, output_dir)
        finally:
            updates_df.unpersist()

    def saved_step(self, blocks, task, merge, directory):
        return self.step(blocks, task, merge, directory / _SAVED_PARCELS)

    def _reports(
        self,
        blocks: Blocks,
        task: Task[BlockUpdate],
        merge: UpdateRule,
        resident_df: DataFrame | None = None,
    ) -> DataFrame:
        totals = _TotalsAccumulator(merge.totals, self._shards)
        compute_update = partial(
            _compute_bundle_update, task, merge, totals, self._shards
        )
        updates_df = self._map_bundles(
            blocks, compute_update, _UPDATE_ROWS_SCHEMA, resident_df
        )
        return (
            updates_df.mapInArrow(totals.combine, _UPDATE_ROWS_SCHEMA)
            if blocks.bundles > blocks.tasks
            else updates_df
        )

    def _merged(
        self,
        blocks: Blocks,
        updates_df: DataFrame,
        merge: UpdateRule,
        output_dir: Location | None,
    ) -> tuple[JoinedVectors, np.ndarray]:
        """Apply ``updates_df`` and return the new store and the totals. It must be cached if any vectors are hot."""
        unpack = self._unpack
        dtype = self._dtype
        num_shards = self._shards
        labels = self._labels
        totals = _TotalsAccumulator(merge.totals, num_shards)
        shuffled_bytes = self._shuffled_bytes
        max_hot_per_shard = self._most_hot // num_shards
        if shuffled_bytes > _RELEASE_BYTES:
            release_shuffles(self._spark)
            shuffled_bytes = 0

        def merge_shard(
            group_key: tuple[pa.Scalar], update_rows: pa.Table, stored_rows: pa.Table
        ) -> pa.Table:
            shard = labels.index(group_key[0].as_py())
            update_rows = totals.absorb(update_rows)
            message_ids = shard, shard + num_shards * _HOT_FORMAT
            cold, hot = (
                unpack(stored_rows.filter(pc.equal(stored_rows["key"], message_id)))
                for message_id in message_ids
            )
            stored_keys = np.append(cold.keys, hot.keys)
            keys = []
            updates = []
            for format_id, (by_position, is_double) in enumerate(_MESSAGE_FORMATS):
                messages = update_rows.filter(
                    pc.equal(update_rows["key"], shard + num_shards * format_id)
                )
                key_refs, sums = _unpack_messages(
                    messages, merge.width, np.float64 if is_double else dtype
                )
                keys.append(stored_keys[key_refs] if by_position else key_refs)
                updates.append(sums)
            keys = np.concatenate(keys)
            updates = np.vstack(updates)
            updated = LocalVectors.ordered(
                stored_keys, np.vstack([cold.values, hot.values])
            ).merged(keys, updates, merge)
            is_hot = np.isin(
                updated.keys,
                (
                    _select_hot_keys(keys, max_hot_per_shard)
                    if max_hot_per_shard
                    else hot.keys
                ),
                assume_unique=True,
            )
            parts = zip(
                message_ids, (~is_hot, is_hot) if is_hot.any() else (slice(None),)
            )
            return _update_rows_to_table(
                [
                    *(
                        _pack_message(
                            message_id,
                            updated.keys[selector],
                            updated.values[selector],
                            dtype,
                        )
                        for message_id, selector in parts
                    ),
                    totals.drained(),
                ]
            )

        if self._hot:
            coalesce_factor = np.clip(
                blocks.tasks // self._spark.sparkContext.defaultParallelism,
                *_BUNDLES_PER_COMBINER,
            )
            combine = partial(
                _combine_updates, merge, num_shards, BUNDLE_BYTES.of(self._spark) // 2
            )
            updates_df = updates_df.coalesce(
                max(2, math.ceil(blocks.tasks / coalesce_factor))
            ).mapInArrow(combine, _UPDATE_ROWS_SCHEMA)
        merged_df = (
            self._grouped(updates_df)
            .cogroup(self._stored())
            .applyInArrow(merge_shard, _UPDATE_ROWS_SCHEMA)
        )
        new_scratch = ScratchTable(
            self._labelled(merged_df), "vectors", (num_shards, "shard"), output_dir
        )
        if self._scratch:
            self._scratch.drop()
        hot = None
        if merge.totals or max_hot_per_shard or self._hot:
            hot_messages = totals.absorb(
                new_scratch.rows.filter(f"is_total OR {self._is_hot}").toArrow()
            )
            hot = (
                self._spark.sparkContext.broadcast(
                    _HotVectors.of(hot_messages, self.width, dtype, num_shards)
                )
                if hot_messages
                else None
            )
        if self._hot:
            self._hot.destroy()
        rows = new_scratch.rows.filter("NOT is_total")
        shuffled_bytes = shuffled_bytes + merge.report_bytes(blocks)
        return (
            JoinedVectors(
                self._spark,
                rows,
                self.width,
                num_shards,
                dtype,
                new_scratch,
                shuffled_bytes,
                hot=hot,
            ),
            totals.result(),
        )

    def _parcels(self) -> DataFrame:
        width = self.width
        dtype = self._dtype
        num_shards = self._shards
        if self._rows is None:
            return create_local_df(self._spark, [], _UPDATE_ROWS_SCHEMA)

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for vectors in (LocalVectors.from_arrow(batch, width) for batch in batches):
                messages = (
                    _pack_message(
                        shard, vectors.keys[span], vectors.values[span], dtype
                    )
                    for shard, span in _split_by_shard(vectors.keys, num_shards)
                )
                yield from _update_rows_to_table(messages).combine_chunks().to_batches()

        return (
            self._rows
            if self._packed
            else self._rows.mapInArrow(pack_batches, _UPDATE_ROWS_SCHEMA)
        )

    def _labelled(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            "*",
            f"{array_literal(map(str, self._labels))}[int(key % {self._shards})] AS shard",
        )

    def _sharded(self, rows: DataFrame) -> DataFrame:
        return self._labelled(rows).repartition(self._shards, "shard")

    def _grouped(self, rows: DataFrame) -> GroupedData:
        return self._sharded(rows).groupBy("shard")

    def _stored(self, condition: str = "true") -> GroupedData:
        messages_df = self._parcels().filter(condition)
        return (
            messages_df.groupBy("shard")
            if self._scratch
            else self._grouped(messages_df)
        )

    def _requests(self, blocks: Blocks) -> GroupedData:
        """Return each bundle's key requests, grouped by shard."""
        num_shards = self._shards

        def build_bundle_requests(bundle: pa.Table, _: None) -> pa.Table:
            keys = distinct_keys(bundle)
            bundle_id = bundle[BUNDLE_COL][0].as_py()
            rows = [
                {
                    "asker": bundle_id,
                    "key": shard,
                    "place": span.start,
                    "wanted": keys[span].tobytes(),
                }
                for shard, span in _split_by_shard(keys, num_shards)
            ]
            return pa.Table.from_pylist(rows, _REQUEST_SCHEMA)

        def build_requests_df() -> DataFrame:
            requests_df = blocks.map_bundles(
                build_bundle_requests,
                "asker INT, key BIGINT, place BIGINT, wanted BINARY",
            )
            return self._sharded(requests_df).sortWithinPartitions("shard")

        return blocks.derived(num_shards, build_requests_df).groupBy("shard")

    def _map_bundles(
        self,
        blocks: Blocks,
        task: Callable[[_BundleState], pa.Table],
        schema: str,
        resident_df: DataFrame | None,
    ) -> DataFrame:
        """Run ``task`` on each bundle with its vectors and its messages in ``resident_df``, partitioned by bundle.

        Both sides know the keys, so vectors are identified by bundle and shard position, which compress much better.
        """
        unpack = self._unpack
        width = self.width
        dtype = self._dtype
        hot = self._hot

        def serve_requests(requests: pa.Table, stored_rows: pa.Table) -> pa.Table:
            vectors, messages = unpack(stored_rows), []
            for request in requests.to_pylist():
                positions, found = vectors.find(
                    np.frombuffer(request["wanted"], np.int64)
                )
                packed_positions = (
                    request["place"] + np.flatnonzero(found)
                ) * _SHARD_STRIDE + positions[found]
                messages.append(
                    _pack_message(
                        request["asker"],
                        packed_positions,
                        vectors.values[positions[found]],
                        dtype,
                    )
                )
            return _update_rows_to_table(messages)

        def process_bundle(rows: pa.Table, messages: pa.Table | None) -> pa.Table:
            return task(
                _BundleState.of(rows, messages, hot and hot.value, width, dtype)
            )

        messages_df = resident_df
        if self._rows is not None:
            stored_by_shard = (
                self._stored(f"NOT {self._is_hot}") if hot else self._stored()
            )
            served_df = (
                self._requests(blocks)
                .cogroup(stored_by_shard)
                .applyInArrow(serve_requests, _UPDATE_ROWS_SCHEMA)
            )
            served_df = blocks.by_bundle(
                served_df.selectExpr(
                    f"int(key) AS {BUNDLE_COL}", f"{_SERVED} AS kind", "vector"
                )
            )
            messages_df = (
                served_df if resident_df is None else served_df.union(resident_df)
            )
        return blocks.map_bundles(process_bundle, schema, messages_df)


class ResidentVectors(VectorStore):
    """Colocates vectors used by only one bundle of the ``home`` blocks with that bundle.

    Vectors used by several bundles, or by any ``held_out`` block, are kept in ``shared``. Every other vector is updated
    by the single task that uses it and stored in that task's bucket of ``scratch``. Before the first step,
    ``resident_df`` only identifies each bundle's exclusive keys.
    """

    def __init__(
        self,
        shared: JoinedVectors,
        home: Blocks,
        held_out: Blocks,
        resident_df: DataFrame,
        scratch: ScratchTable | None = None,
    ):
        self.width = shared.width
        self._shared = shared
        self._home = home
        self._held_out = held_out
        self._own = resident_df.selectExpr(
            BUNDLE_COL, f"{_RESIDENT if scratch else _LONE} AS kind", "vector"
        )
        self._scratch = scratch

    @classmethod
    def if_worthwhile(
        cls, empty_store: JoinedVectors, home: Blocks, held_out: Blocks
    ) -> VectorStore:
        """Return a resident store if enough keys are exclusive to one bundle, otherwise ``empty_store``."""
        schema = f"{BUNDLE_COL} INT, wanted BIGINT, lone BIGINT, vector BINARY"
        cogrouped_requests = empty_store._requests(home).cogroup(
            empty_store._requests(held_out)
        )
        positions_df = home.derived(
            (empty_store._shards, held_out),
            lambda: cogrouped_requests.applyInArrow(_find_exclusive_positions, schema),
        )
        exclusive_fraction = positions_df.selectExpr(
            "coalesce(sum(lone) / sum(wanted), 0)"
        ).collect()[0][0]
        return (
            cls(empty_store, home, held_out, home.by_bundle(positions_df))
            if exclusive_fraction >= _MIN_EXCLUSIVE_FRACTION
            else empty_store
        )

    def table(self):
        return self._joined().table()

    def total(self, partial_sum):
        return self._joined().total(partial_sum)

    def release(self):
        self._shared.release()

    def map_blocks(self, blocks, task, schema):
        if blocks is self._home:
            return self._shared.map_blocks(blocks, task, schema, self._own)
        return (
            self._shared if blocks is self._held_out else self._joined()
        ).map_blocks(blocks, task, schema)

    def _map_rows(self, df, row_key, task, schema):
        return self._joined()._map_rows(df, row_key, task, schema)

    def step(self, blocks, task, merge, output_dir: Location | None = None):
        if blocks is not self._home:
            raise ValueError(
                "resident vectors learn only from the blocks that they reside with"
            )
        bundle_label = expr(
            f"int(key DIV {self._shared._shards}) - {len(_MESSAGE_FORMATS)}"
        )
        # One pass feeds both tables, so cache its output until both are written.
        updates_df = self._shared._reports(blocks, task, merge, self._own).persist()
        try:
            resident_df = updates_df.filter(bundle_label >= 0).withColumn(
                BUNDLE_COL, bundle_label
            )
            new_scratch = ScratchTable(
                resident_df, "resident-vectors", (blocks.tasks, BUNDLE_COL), output_dir
            )
            shared, totals = self._shared._merged(
                blocks, updates_df.filter(bundle_label < 0), merge, output_dir
            )
        finally:
            updates_df.unpersist()
        if self._scratch:
            self._scratch.drop()
        return (
            ResidentVectors(
                shared, blocks, self._held_out, new_scratch.rows, new_scratch
            ),
            totals,
        )

    def saved_step(self, blocks, task, merge, directory):
        return self.step(blocks, task, merge, directory / _SAVED_PARCELS)

    def _joined(self) -> JoinedVectors:
        """Return the union of shared and resident vectors, for rows that may reference any key."""
        shared = self._shared
        if not self._scratch:
            return shared
        messages_df = shared._rows.drop("shard").union(
            self._scratch.rows.drop(BUNDLE_COL)
        )
        return JoinedVectors(
            shared._spark,
            messages_df,
            self.width,
            shared._shards,
            shared._dtype,
            hot=shared._hot,
        )


def _combine_updates(
    merge: UpdateRule,
    num_shards: int,
    max_buffer_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the updates of several bundles, flushing whenever the buffer reaches ``max_buffer_bytes``."""
    totals, buffered = _TotalsAccumulator(merge.totals, num_shards), []
    for batch in batches:
        buffered.append(totals.absorb(batch))
        if sum(rows.nbytes for rows in buffered) >= max_buffer_bytes:
            yield from _sum_messages_by_key(buffered, merge, num_shards)
            buffered = []
    yield from _sum_messages_by_key(buffered, merge, num_shards)
    yield totals.drained()


def _sum_messages_by_key(
    update_batches: Iterable[pa.RecordBatch], merge: UpdateRule, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Sum update messages by key, decompressing one shard at a time. Sums are never rounded to a lower precision."""
    dtype = merge.start.dtype
    message_groups = defaultdict(list)
    precisions = dtype, np.float64
    for batch in update_batches:
        for message_id, payload in zip(batch["key"].to_pylist(), batch["vector"]):
            by_position, is_double = _MESSAGE_FORMATS[message_id // num_shards]
            message_groups[message_id % num_shards, by_position].append(
                (payload.as_buffer(), merge.width, precisions[is_double])
            )
    for (shard, by_position), messages in message_groups.items():
        key_refs, updates = zip(*itertools.starmap(decompress, messages))
        unique_refs = np.sort(pa.array(np.concatenate(key_refs)).unique())
        sums = np.zeros((len(unique_refs), merge.width))
        for message_refs, message_updates in zip(key_refs, updates):
            sums[np.searchsorted(unique_refs, message_refs)] += message_updates
        needs_double = (sums != sums.astype(dtype)).any(axis=1)
        for is_double in (False, True):
            if (mask := needs_double == is_double).any():
                message_id = shard + num_shards * _MESSAGE_FORMATS.index(
                    (by_position, is_double)
                )
                yield _pack_message(
                    message_id, unique_refs[mask], sums[mask], precisions[is_double]
                )


def _select_hot_keys(updated_keys: np.ndarray, limit: int) -> np.ndarray:
    """Return up to ``limit`` keys updated by at least ``_MIN_HOT_KEY_BUNDLES`` bundles, most frequent first."""
    keys, bundle_counts = np.unique(updated_keys, return_counts=True)
    top_indices = np.argsort(-bundle_counts, kind="stable")[:limit]
    return keys[top_indices[bundle_counts[top_indices] >= _MIN_HOT_KEY_BUNDLES]]


def _find_exclusive_positions(
    home_requests: pa.Table, held_out_requests: pa.Table
) -> pa.Table:
    """For each of a shard's ``home_requests``, return the bundle positions of keys that no other request contains."""
    requests, rows = home_requests.to_pylist(), []
    keys_per_request = [
        np.frombuffer(request["wanted"], np.int64)
        for request in (*requests, *held_out_requests.to_pylist())
    ]
    keys, request_counts = np.unique(
        np.concatenate(keys_per_request), return_counts=True
    )
    for request, requested_keys in zip(requests, keys_per_request):
        positions = request["place"] + np.flatnonzero(
            request_counts[np.searchsorted(keys, requested_keys)] == 1
        )
        payload = compress(positions, np.empty((len(positions), 0), np.float32))
        rows.append(
            {
                BUNDLE_COL: request["asker"],
                "wanted": len(requested_keys),
                "lone": len(positions),
                "vector": payload,
            }
        )
    schema = pa.schema(
        {
            BUNDLE_COL: pa.int32(),
            "wanted": pa.int64(),
            "lone": pa.int64(),
            "vector": pa.binary(),
        }
    )
    return pa.Table.from_pylist(rows, schema)


def _compute_bundle_update(
    task: Task[BlockUpdate],
    merge: UpdateRule,
    totals: _TotalsAccumulator,
    num_shards: int,
    bundle: _BundleState,
) -> pa.Table:
    """Sum the updates of a bundle's blocks and return them as per-shard messages and chunks of the totals.

    A message's ID is ``shard + num_shards * format_id``. Sums are never rounded to a lower precision, so the result
    does not depend on how blocks are bundled. Resident vectors are updated here; their format ID is the bundle's label
    offset by the number of regular formats.
    """
    dtype = merge.start.dtype
    keys = bundle.keys
    vectors = bundle.vectors
    sums = np.zeros((len(keys), merge.width))
    has_update = np.zeros(len(keys), bool)
    summed_totals = None
    for block in iter_blocks(bundle.rows):
        update = task(block, vectors)
        positions = np.searchsorted(keys, update.keys)
        block_totals = np.asarray(update.totals, dtype)
        sums[positions] += np.asarray(update.amounts, dtype)
        has_update[positions] = True
        summed_totals = (
            block_totals
            if summed_totals is None
            else np.add(summed_totals, block_totals, dtype=np.float64)
        )

    is_stored = vectors.find(keys)[1]
    key_refs = keys.copy()
    key_refs[is_stored] = bundle.stored_at
    is_resident = np.zeros(len(keys), bool)
    is_resident[bundle.lone], is_resident[is_stored] = (
        True,
        bundle.stored_at == _NO_SHARD_POSITION,
    )
    should_send = has_update & ~is_resident
    needs_double = (sums != sums.astype(dtype)).any(axis=1)
    resident_format_id = len(_MESSAGE_FORMATS) + bundle.rows[BUNDLE_COL][0].as_py()
    messages = []
    for shard, span in _split_by_shard(keys, num_shards):
        for format_id, (by_position, is_double) in enumerate(_MESSAGE_FORMATS):
            if (
                mask := should_send[span]
                & (is_stored[span] == by_position)
                & (needs_double[span] == is_double)
            ).any():
                shard_updates = LocalVectors.ordered(
                    key_refs[span][mask], sums[span][mask]
                )
                messages.append(
                    _pack_message(
                        shard + num_shards * format_id,
                        shard_updates.keys,
                        shard_updates.values,
                        np.float64 if is_double else dtype,
                    )
                )
        if is_resident[span].any():
            existing_keys = keys[span][is_resident[span] & is_stored[span]]
            update_mask = is_resident[span] & has_update[span]
            updated = LocalVectors(existing_keys, vectors.take(existing_keys)).merged(
                keys[span][update_mask], sums[span][update_mask], merge
            )
            messages.append(
                _pack_message(
                    shard + num_shards * resident_format_id,
                    updated.keys,
                    updated.values,
                    dtype,
                )
            )
    return _update_rows_to_table([*messages, totals.cut(summed_totals)])

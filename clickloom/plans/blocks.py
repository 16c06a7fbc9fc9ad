"""Partition a table into blocks of bounded size for iterative model fitting.

Rows are assigned by a hash of the row key, so hot values never skew a block and a task can hold one as NumPy arrays.
Blocks share many keys, so the blocks processed by one task form a bundle, which requests each key only once.
For the same reason a bundle's rows compress well by column, so they are shuffled and cached as compressed packs.
"""

from __future__ import annotations

import itertools
import math
import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, hll_sketch_agg, posexplode

from clickloom.functions.arrow import buffer_batches, to_matrix
from clickloom.functions.compression import compress_table, decompress_table
from clickloom.functions.literals import array_literal
from clickloom.functions.values import key_hash
from clickloom.plans.storage import bucket_labels
from clickloom.plans.workers import settle_worker, ship_package
from clickloom.session import BUNDLE_BYTES, EXCHANGE_BYTES, get_max_parallelism

BLOCK_COL = "_block"
BUNDLE_COL = "_bundle"
# Array column holding the keys of the model parameters that each row needs.
KEYS_COL = "_keys"
BLOCK_ROWS = 32_768
TOTALS_SCHEMA = "totals ARRAY<DOUBLE>"
CELLS_SCHEMA = "place BIGINT, value DOUBLE"

_ORDER_COL = "_order"
_PACK_COL = "_pack"
# Bytes of rows that a task buffers before flushing them as one pack per bundle.
_GATHERED_BYTES = 32 << 20
# With more bundles than this, packs would be too small to amortize their header overhead.
_MOST_PACKED_BUNDLES = 1024
# Candidate bundle sizes, in blocks, for which memory usage is estimated.
_BUNDLE_SIZES = (2, 3, 4, 6, 8, 12, 16, 24)


class Blocks:
    """``size`` rows partitioned into blocks of up to about ``block_rows`` and sorted within them, by row key hashes.

    A block lost to an executor failure is recomputed identically. Inside a ``with`` statement the blocks are cached.
    Each block is its own bundle unless ``key_bytes`` gives the memory a task needs per distinct key. In that case the
    bundles are ``bucketed``: each has a label that maps to its own bucket, so stored tables join it without a shuffle.
    """

    def __init__(
        self,
        df: DataFrame,
        row_key: Sequence[str],
        size: int,
        block_rows: int = BLOCK_ROWS,
        multiple_of: int = 2,
        key_bytes: int = 0,
    ):
        ship_package(df.sparkSession)
        self.size = size
        self.count = multiple_of * max(1, math.ceil(size / (block_rows * multiple_of)))
        block_id = expr(
            f"CAST(pmod({key_hash(row_key, 'block')}, {self.count}) AS INT)"
        )
        with_block = df.withColumn(BLOCK_COL, block_id)
        self.bundles = (
            _choose_bundle_count(with_block, self.count, key_bytes)
            if key_bytes
            else self.count
        )
        self.tasks = (
            self.bundles
            if key_bytes
            else min(self.count, get_max_parallelism(df.sparkSession))
        )
        self.bucketed, bundle_expr = bool(key_bytes), f"{BLOCK_COL} % {self.bundles}"
        if self.bucketed:
            bundle_expr = f"{array_literal(map(str, bucket_labels(df.sparkSession, self.bundles)))}[{bundle_expr}]"
        with_bundle = with_block.withColumn(BUNDLE_COL, expr(bundle_expr))
        sort_key = expr(key_hash(row_key, "order"))
        # Hashes do not compress, so for unpacked rows the sort key is computed after the shuffle.
        self.rows = (
            self.by_bundle(with_bundle)
            .withColumn(_ORDER_COL, sort_key)
            .sortWithinPartitions(BUNDLE_COL, BLOCK_COL, _ORDER_COL)
        )
        self._stored, self._packed = (
            self.rows,
            self.bucketed and self.bundles <= _MOST_PACKED_BUNDLES,
        )
        if self._packed:
            # Input rows and output packs share the worker's socket. Buffering keeps it from filling in both directions at once.
            with_sort_key = with_bundle.withColumn(_ORDER_COL, sort_key)
            max_bytes = BUNDLE_BYTES.of(df.sparkSession)
            packs = with_sort_key.mapInArrow(
                lambda batches: buffer_batches(_pack_batches(batches), max_bytes),
                f"{BUNDLE_COL} INT, {_PACK_COL} BINARY",
            )
            self._stored = self.by_bundle(packs).sortWithinPartitions(BUNDLE_COL)
        self._groups = self.rows.groupBy(BUNDLE_COL, BLOCK_COL)
        self._cached: list[DataFrame] = []
        self._derived: dict[object, DataFrame] = {}
        self._request_count: int | None = None
        # Guards the derived results, which concurrent fits share.
        self._deriving = threading.Lock()

    def __enter__(self) -> Blocks:
        self._cached.append(self._stored.persist())
        return self

    def __exit__(self, *exc_info) -> None:
        while self._cached:
            self._cached.pop().unpersist()

    def by_bundle(self, rows: DataFrame) -> DataFrame:
        """Repartition rows by their bundle column, co-locating them with that bundle."""
        return (
            rows.repartition(self.tasks, BUNDLE_COL)
            if self.bucketed
            else rows.repartitionById(self.tasks, BUNDLE_COL)
        )

    def map(self, task: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        if not self._packed:
            return self._groups.applyInArrow(
                lambda block: task(_sort_block(block)), schema
            )

        def process_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if packs := [pack for batch in batches for pack in batch[_PACK_COL]]:
                for block in iter_blocks(_unpack_to_table(packs)):
                    yield from task(block).to_batches()

        return self._stored.mapInArrow(process_blocks, schema)

    def map_bundles(
        self,
        task: Callable[[pa.Table, pa.Table | None], pa.Table],
        schema: str,
        other_df: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``task`` on each bundle, cogrouped with its rows of ``other_df`` as partitioned by :meth:`by_bundle`."""
        bundles = self._stored.groupBy(BUNDLE_COL)
        is_packed = self._packed

        def process_bundle(stored: pa.Table, other_rows: pa.Table | None) -> pa.Table:
            return task(
                _unpack_to_table(stored[_PACK_COL]) if is_packed else stored, other_rows
            )

        if other_df is None:
            return bundles.applyInArrow(
                lambda stored: process_bundle(stored, None), schema
            )
        return bundles.cogroup(other_df.groupBy(BUNDLE_COL)).applyInArrow(
            process_bundle, schema
        )

    def derived(self, name: object, derive: Callable[[], DataFrame]) -> DataFrame:
        """Return a DataFrame derived only from the blocks, memoized by ``name`` and persisted if the blocks are."""
        with self._deriving:
            if name not in self._derived:
                self._derived[name] = derive()
                if self._cached:
                    self._cached.append(self._derived[name].persist())
        return self._derived[name]

    def total(self, results: DataFrame, length: int) -> np.ndarray:
        """Sum the per-block ``totals`` arrays, on the driver if they are small enough and otherwise in Spark."""
        if self.count * length * 8 <= EXCHANGE_BYTES.of(results.sparkSession):
            return to_matrix(results.toArrow()["totals"], length).sum(axis=0)
        return self.sparse_total(
            results.select(posexplode("totals").alias("place", "value")), length
        )

    def sparse_total(self, entries: DataFrame, length: int) -> np.ndarray:
        """Like :meth:`total`, but for sparse arrays given as rows of ``place`` (the index) and ``value``."""
        if self.count * length * 8 > EXCHANGE_BYTES.of(entries.sparkSession):
            entries = entries.groupBy("place").agg(F.sum("value").alias("value"))
        collected = entries.toArrow()
        return np.bincount(
            collected["place"].to_numpy(), collected["value"].to_numpy(), length
        )

    @property
    def request_count(self) -> int:
        """The number of distinct keys per block, summed over all blocks."""
        with self._deriving:
            if self._request_count is None:
                counts = self.map(
                    lambda block: pa.table({"keys": [len(distinct_keys(block))]}),
                    "keys BIGINT",
                )
                self._request_count = counts.selectExpr(
                    "coalesce(sum(keys), 0L)"
                ).collect()[0][0]
        return self._request_count


def distinct_keys(rows: pa.Table) -> np.ndarray:
    """Return the distinct keys referenced by the rows, in ascending order."""
    return np.sort(pc.unique(pc.list_flatten(rows[KEYS_COL])).to_numpy())


def iter_blocks(bundle: pa.Table) -> Iterator[pa.Table]:
    """Iterate over the blocks of a bundle, each in its deterministic row order."""
    if (np.diff(bundle[BLOCK_COL].to_numpy()) < 0).any():
        bundle = bundle.sort_by(BLOCK_COL)
    return (_sort_block(block) for _, block in _runs(bundle, BLOCK_COL))


def _runs(rows: pa.Table, column: str) -> Iterator[tuple[int, pa.Table]]:
    """Yield ``(value, rows)`` for each run of consecutive rows with the same value in ``column``."""
    values = rows[column].to_numpy()
    boundaries = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(rows)]
    return (
        (int(values[start]), rows[start:end])
        for start, end in itertools.pairwise(boundaries)
        if end > start
    )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the batches into packs, each holding rows of a single bundle sorted by block."""
    buffers, buffered_bytes = defaultdict(list), 0

    def flush() -> pa.RecordBatch:
        labels = list(buffers)
        packs = [
            compress_table(pa.concat_tables(buffers.pop(label)).sort_by(BLOCK_COL))
            for label in labels
        ]
        return pa.record_batch(
            {
                BUNDLE_COL: pa.array(labels, pa.int32()),
                _PACK_COL: pa.array(packs, pa.binary()),
            }
        )

    settle_worker()
    for batch in batches:
        for label, rows in _runs(pa.table(batch).sort_by(BUNDLE_COL), BUNDLE_COL):
            buffers[label].append(rows)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _GATHERED_BYTES:
            yield flush()
            buffered_bytes = 0
    yield flush()


def _unpack_to_table(packs: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Decompress the packs into one table sorted by block, without making a second copy of the rows."""
    runs = (
        run
        for pack in packs
        for run in _runs(decompress_table(pack.as_buffer()), BLOCK_COL)
    )
    return pa.concat_tables(rows for _, rows in sorted(runs, key=lambda run: run[0]))


def _choose_bundle_count(df: DataFrame, blocks: int, key_bytes: int) -> int:
    """Return the smallest bundle count that keeps all cores busy and lets each bundle fit in a task's memory.

    Blocks are statistically similar, so only the first few are measured.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if blocks <= cores:
        return blocks
    target_size = min(math.ceil(blocks / cores), _BUNDLE_SIZES[-1])
    sizes = [*(size for size in _BUNDLE_SIZES if size < target_size), target_size]
    keys = df.filter(col(BLOCK_COL) < target_size).select(
        BLOCK_COL, explode(KEYS_COL).alias("key")
    )
    sketches = keys.groupBy(BLOCK_COL).agg(
        count("*").alias("listed"), hll_sketch_agg("key").alias("sketch")
    )
    memory_exprs = (
        f"8 * sum(listed) FILTER (WHERE {BLOCK_COL} < {size})"
        f" + {key_bytes} * hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE {BLOCK_COL} < {size}))"
        for size in sizes
    )
    estimates = zip(sizes, sketches.selectExpr(*memory_exprs).collect()[0])
    max_size = max(
        (
            size
            for size, required_bytes in estimates
            if (required_bytes or 0) <= BUNDLE_BYTES.of(spark)
        ),
        default=1,
    )
    return min(blocks, cores * math.ceil(blocks / (max_size * cores)))


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort the block if needed. Spark usually preserves row order within a group but does not guarantee it."""
    settle_worker()
    sort_keys = block[_ORDER_COL].to_numpy()
    return (
        block if (sort_keys[1:] >= sort_keys[:-1]).all() else block.sort_by(_ORDER_COL)
    )

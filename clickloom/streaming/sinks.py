"""An exactly-once table sink for streaming micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickloom.plans.lookup import broadcast_if_small
from clickloom.plans.storage import materialize
from clickloom.sources.output import Output, get_latest_version, new_version
from clickloom.sources.tables import create_local_df

# Number of parts in a bucket that are compacted into one. Compaction bounds read amplification.
_PARTS_PER_MERGE = 16


class _BucketPart(NamedTuple):
    """A directory of data files for one bucket, with its compaction ``level``."""

    path: str
    level: int


class StreamTable:
    """A Parquet table with one version per micro-batch. Version metadata lists the active parts of every bucket.

    Rows are appended if ``keys`` is empty and upserted by key otherwise. Keys are hash-partitioned into ``buckets``,
    so a batch reads and rewrites only the affected buckets. The bucket count is fixed by the first batch. Batches
    that Spark replays after a restart are detected by batch ID.
    """

    def __init__(
        self,
        output: Output,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        buckets: int = 1,
    ):
        self._spark = output.spark
        self._folder = output.folder / name
        self._checkpoint = output.folder / f"{name}_checkpoint"
        self._schema = schema
        self._keys = list(keys)
        self._buckets = buckets if keys else 1

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys present in ``only``."""
        manifest = self._manifest()
        if only is not None and len(manifest) > 1 and any(manifest):
            manifest = [
                manifest[row.bucket]
                for row in only.select(self._bucket(len(manifest))).distinct().collect()
            ]
        return self._current(manifest, only)

    def feed(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
        mode: str = "append",
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a query that writes ``transform(batch)`` for each micro-batch.

        ``every`` is a trigger interval such as ``"1 minute"``. Without it, the query stops once all available input
        is processed.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", self._checkpoint.path
        )
        return (
            writer.trigger(**trigger)
            .foreachBatch(lambda batch, number: self.apply(batch, number, transform))
            .start()
        )

    def apply(
        self, batch: DataFrame, number: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        latest_version = get_latest_version(self._folder)
        if latest_version and latest_version.note["batch"] > number:
            raise RuntimeError(
                f"{self._folder.path} is ahead of its stream; was the checkpoint replaced?"
            )
        if latest_version and latest_version.note["batch"] == number:
            # This batch is already in the table, but it must still run for Spark to commit the streaming state.
            batch.write.format("noop").mode("append").save()
            return
        df, manifest = transform(batch), self._manifest()
        parts_to_compact = [self._due(parts) for parts in manifest]
        if any(parts_to_compact):
            df = materialize(df)
            existing_df = self._current(parts_to_compact)
            df = df.unionByName(
                existing_df.join(df, self._keys, "left_anti")
                if self._keys
                else existing_df
            )
        df = df.withColumns(
            {
                "_batch": lit(number).cast("bigint"),
                "_bucket": self._bucket(len(manifest)),
            }
        )
        df = df.hint("rebalance", "_bucket") if len(manifest) > 1 else df
        with new_version(
            self._folder, {"batch": number, "buckets": manifest}
        ) as target:
            df.write.partitionBy("_bucket").parquet(target.path)
            version = target.path.rpartition("/")[2]
            written_names = set(target.names())
            for bucket, (parts, compacted) in enumerate(
                zip(manifest, parts_to_compact)
            ):
                del parts[len(parts) - len(compacted) :]
                if f"_bucket={bucket}" in written_names:
                    parts.append(
                        _BucketPart(
                            f"{version}/_bucket={bucket}",
                            compacted[0].level + 1 if compacted else 0,
                        )
                    )

    def _manifest(self) -> list[list[_BucketPart]]:
        """Return the active parts of each bucket, oldest first."""
        latest_version = get_latest_version(self._folder)
        raw_manifest = (
            latest_version.note["buckets"] if latest_version else [[]] * self._buckets
        )
        return [[_BucketPart(*part) for part in parts] for parts in raw_manifest]

    def _due(self, parts: list[_BucketPart]) -> list[_BucketPart]:
        """Return a bucket's latest parts if due for compaction. Append-only tables compact only same-level parts."""
        latest = parts[-_PARTS_PER_MERGE:]
        return (
            latest
            if len(latest) == _PARTS_PER_MERGE
            and (self._keys or latest[0].level == latest[-1].level)
            else []
        )

    def _bucket(self, buckets: int) -> Column:
        if buckets == 1:
            return lit(0).alias("bucket")
        table_schema = StructType.fromDDL(self._schema)
        key_cols = (col(key).cast(table_schema[key].dataType) for key in self._keys)
        return pmod(xxhash64(*key_cols), lit(buckets)).alias("bucket")

    def _current(
        self, buckets: Sequence[list[_BucketPart]], only: DataFrame | None = None
    ) -> DataFrame:
        paths = [(self._folder / part.path).path for parts in buckets for part in parts]
        if not paths:
            return create_local_df(self._spark, [], self._schema)
        df = self._spark.read.schema(f"{self._schema}, _batch BIGINT").parquet(*paths)
        if only is not None:
            keys_df = broadcast_if_small(only.select(*self._keys).distinct())
            df = df.join(keys_df, self._keys, "left_semi").select(*df.columns)
        if self._keys and max(map(len, buckets)) > 1:
            recency_rank = row_number().over(
                Window.partitionBy(*self._keys).orderBy(desc("_batch"))
            )
            df = df.withColumn("_age", recency_rank).filter("_age = 1")
        return df.drop("_batch", "_age")

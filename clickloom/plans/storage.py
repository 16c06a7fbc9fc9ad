"""Shared cluster storage for checkpoints, scratch tables and small files."""

from __future__ import annotations

import atexit
import gc
import shutil
import tempfile
import uuid
from contextlib import closing
from functools import cached_property, lru_cache

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory on any Hadoop-compatible file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        return self._system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._system.getContentSummary(self._handle).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM, because fetching thousands of entries one Py4J call at a time takes seconds.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._handle)
        )
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(
            f",{listing[1:-1]}".split(f",{self.qualified().rstrip('/')}/")[1:]
        )

    def read(self) -> bytes:
        with closing(self._system.open(self._handle)) as stream:
            return bytes(stream.readAllBytes())

    def create(self, content: bytes) -> None:
        """Create a small file by writing to a temporary path and renaming it, so partial writes are never visible."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_path = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path._handle, False)) as stream:
            stream.write(content)
        if not self._system.rename(temp_path._handle, self._handle):
            raise OSError(f"could not create {self.path}")


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = context.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            Location(spark, configured_dir).qualified()
        ):
            context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="clickloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        context.setCheckpointDir(temp_dir)
    return Location(spark, context.getCheckpointDir())


def new_scratch_path(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under the checkpoint directory."""
    return get_checkpoint_dir(spark) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and truncate its lineage. The data survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection, since Spark only cleans up unreferenced shuffle files after a GC."""
    gc.collect()
    getattr(spark._jvm, "java.lang.System").gc()


@lru_cache(maxsize=16)
def bucket_labels(spark: SparkSession, num_buckets: int) -> list[int]:
    """Return an integer that Spark hashes to each bucket. Hashing the bucket IDs would leave a third of them empty."""
    candidates_df = spark.range(0, 64 * num_buckets, 1, 1).selectExpr(
        "int(id) AS label", f"pmod(hash(int(id)), {num_buckets}) AS n"
    )
    return [
        label for _, label in sorted(candidates_df.groupBy("n").min("label").collect())
    ]


class ScratchTable:
    """The intermediate state of one loop iteration, stored as Parquet in shared storage.

    Unlike a checkpoint, it gives the planner accurate size statistics instead of estimates that compound across
    iterations, and it can be dropped as soon as the next iteration is written. With ``buckets``, a ``(count, column)``
    pair, rows can be grouped by that column without a shuffle. A table written to ``output_dir`` is never dropped.
    """

    def __init__(
        self,
        df: DataFrame,
        prefix: str,
        buckets: tuple[int, str] | None = None,
        output_dir: Location | None = None,
    ):
        spark = df.sparkSession
        self._own_folder = None if output_dir else new_scratch_path(spark, prefix)
        path = (
            (output_dir / prefix).qualified() if output_dir else self._own_folder.path
        )
        if buckets:
            table_name = f"clickloom_{uuid.uuid4().hex}"
            df.write.bucketBy(*buckets).saveAsTable(table_name, "parquet", path=path)
            self.rows = spark.table(table_name)
            # The DataFrame retains its bucketing metadata, and dropping an external table leaves its files in place.
            spark.sql(f"DROP TABLE {table_name}")
        else:
            df.write.parquet(path)
            self.rows = spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        if self._own_folder:
            self._own_folder._system.delete(self._own_folder._handle, True)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan or checkpoint across all cores by its first column, unless it already has enough splits."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_files = len(df.inputFiles())
    # Spark divides a small file into up to one split per core, even when a single split contains all of its rows.
    if num_files >= cores or df.rdd.getNumPartitions() >= cores + bool(num_files):
        return df
    return df.repartition(cores, df.columns[0])

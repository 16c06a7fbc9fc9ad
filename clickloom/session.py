"""Spark session setup and the size thresholds used to select execution strategies."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """A threshold configurable through the Spark conf ``key``. Limits only select a strategy and never drop rows."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured table size for a broadcast join; larger tables use a shuffle join.
BROADCAST_BYTES = ConfigLimit("spark.clickloom.broadcastBytes", 64 << 20)
# Maximum measured size at which the hot-key entries of a large table are broadcast.
HOT_ENTRY_BYTES = ConfigLimit("spark.clickloom.hotEntryBytes", 64 << 20)
# Maximum size of the weight updates aggregated on the driver per training pass.
EXCHANGE_BYTES = ConfigLimit("spark.clickloom.exchangeBytes", 64 << 20)
# The same limit across all passes of a fit. Larger fits collect at most this many bytes of hot vectors to broadcast.
FIT_EXCHANGE_BYTES = ConfigLimit("spark.clickloom.fitExchangeBytes", 128 << 20)
# Memory budget for the keys, vectors and updates of the blocks that one task processes together.
BUNDLE_BYTES = ConfigLimit("spark.clickloom.bundleBytes", 256 << 20)
# Maximum number of rows for which a single task trains a whole decision subtree or traverses a stored one.
BRANCH_ROWS = ConfigLimit("spark.clickloom.branchRows", 131_072)
# Maximum size of a text batch that the corpus pipeline sends to a Python worker.
TEXT_BATCH_BYTES = ConfigLimit("spark.clickloom.textBatchBytes", 3 << 20)
# Maximum size of a lexicon compiled into a single regular expression; larger lexicons use a join.
LEXICON_BYTES = ConfigLimit("spark.clickloom.lexiconBytes", 1 << 20)
# Number of vectors per chunk in top-k search.
SEARCH_CHUNK_ROWS = ConfigLimit("spark.clickloom.searchChunkRows", 131_072)

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming deduplication keeps every id in state, which quickly outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The JVM does not JIT-compile larger methods, so wide stages are faster without whole-stage code generation.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording Python call sites costs about ten JVM calls per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "clickloom", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also works with any other classic (non-Connect) session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )


def get_max_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's default parallelism and its shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

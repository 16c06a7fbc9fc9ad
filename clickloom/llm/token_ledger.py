"""Token totals by source, language and tokenizer version, updated incrementally from batches of changes.

Each batch tokenizes only its own documents and appends signed deltas to a journal: a debit that reverses each
affected document's previous counts, and a credit for its new counts. The deltas are summed and added to the previous
totals. The journal and totals become visible atomically when the batch's commit metadata is written, and that
metadata lists every committed batch. A crash therefore leaves the totals unchanged, and replaying a batch is a no-op.

Previous counts are read from runs: compacted journal segments without the rows that cancel out. Runs covering the
same number of batches are merged, so the number of tables a commit reads is logarithmic in the number of batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    struct,
)

from clickloom.functions.arrow import to_list_array
from clickloom.llm.corpus import text_or_empty
from clickloom.llm.texts import chunk_texts
from clickloom.llm.tokens import BroadcastTokenizer
from clickloom.plans.lookup import broadcast_if_small
from clickloom.plans.storage import Location, materialize
from clickloom.sources.output import get_latest_version, new_version
from clickloom.sources.tables import create_local_df

_GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
_COUNT_COLUMNS = ("n_docs", "n_bytes", "n_tokens")
_TOTALS_SCHEMA = "source STRING, lang STRING, tokenizer_version STRING, n_docs BIGINT, n_bytes BIGINT, n_tokens BIGINT"
_JOURNAL_SCHEMA = f"doc_id BIGINT, {_TOTALS_SCHEMA}"
_CHANGES_SCHEMA = "doc_id BIGINT, text STRING, source STRING, lang STRING"


class _Run(NamedTuple):
    """A journal segment: ``table``, in the ledger directory, holds the net deltas of ``batches`` consecutive batches."""

    table: str
    batches: int


class TokenLedger:
    """A token ledger stored under ``path``. Only one application may commit at a time.

    Runs are compacted ``fan_in`` at a time. A higher value makes commits write less and read more.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tokenizers: Sequence[BroadcastTokenizer],
        fan_in: int = 8,
    ):
        if not tokenizers or len({tokenizer.version for tokenizer in tokenizers}) < len(
            tokenizers
        ):
            raise ValueError("a ledger needs one or more different tokenizers")
        if fan_in < 2:
            raise ValueError(f"fan_in must be 2 or more, not {fan_in}")
        self.spark = spark
        self.folder = Location(spark, path)
        self.tokenizers = tuple(tokenizers)
        self.fan_in = fan_in

    def batches(self) -> dict[str, str]:
        """Return a mapping from committed batch id to directory name, oldest first."""
        version = get_latest_version(self.folder)
        return version.note["batches"] if version else {}

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_bytes`` and ``n_tokens`` per non-empty (source, language, tokenizer version) group."""
        return self._read(
            _TOTALS_SCHEMA,
            [f"{batch_dir}/totals" for batch_dir in self.batches().values()][-1:],
        )

    def journal(self) -> DataFrame:
        """Return all signed deltas by ``doc_id``. They sum to the totals."""
        return self._read(
            _JOURNAL_SCHEMA,
            (f"{batch_dir}/journal" for batch_dir in self.batches().values()),
        )

    def balances(self) -> DataFrame:
        """Return current counts per document and tokenizer version. Documents with a null id share one row per group."""
        return _aggregate_deltas(
            self._rows_of(self._runs()), ["doc_id", *_GROUP_COLUMNS]
        )

    def commit(
        self,
        batch_id: str | int,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return True if it was applied, or False if ``batch_id`` was already committed.

        ``upserts`` (``doc_id``, ``text``, ``source``, ``lang``) inserts new documents and updates existing ones, which
        may move to another group; an update replaces the counts for all tokenizer versions. ``deletes`` needs only
        ``doc_id``; unknown or null ids in it are ignored.

        A null text is treated as empty, and a null source or language forms its own group. Rows are deduplicated by
        id: a delete takes precedence, then the text with the most bytes, then the most tokens. Rows with a null id are
        all counted and can never be updated. Other columns are ignored. An empty batch leaves the totals unchanged.
        """
        batch_id = str(batch_id)
        committed_batches = self.batches()
        if batch_id in committed_batches:
            return False
        empty_df = create_local_df(self.spark, [], _CHANGES_SCHEMA)
        changes = self._changes(
            empty_df if upserts is None else upserts,
            empty_df if deletes is None else deletes,
        )
        journal_df = _aggregate_deltas(
            self._credits(changes).unionByName(self._debits(changes)),
            ["doc_id", *_GROUP_COLUMNS],
        )
        metadata = {"batches": dict(committed_batches)}
        with new_version(self.folder, metadata) as target:
            batch_dir = metadata["batches"][batch_id] = target.path.rpartition("/")[2]
            journal_df.write.parquet((target / "journal").path)
            new_run = _Run(f"{batch_dir}/journal", 1)
            deltas = self._rows_of([new_run]).drop("doc_id")
            _aggregate_deltas(
                self.totals().unionByName(deltas), _GROUP_COLUMNS
            ).write.parquet((target / "totals").path)
            metadata["runs"] = self._merged(
                [*self._runs(), new_run], f"{batch_dir}/merged"
            )
            if self.batches() != committed_batches:
                raise RuntimeError(
                    f"another batch was committed while {batch_id!r} was; commit it again"
                )
        return True

    def _changes(self, upserts: DataFrame, deletes: DataFrame) -> DataFrame:
        """Deduplicate to one change per non-null id. Texts are reduced to their counts before the shuffle."""
        tokenizers = self.tokenizers

        @arrow_udf("array<bigint>")
        def count_tokens(texts: pa.Array) -> pa.Array:
            counts = np.zeros((len(texts), len(tokenizers)), np.int64)
            for chunk in chunk_texts(texts, 6 << 20):
                for i, tokenizer in enumerate(tokenizers):
                    counts[chunk, i] = (
                        tokenizer.encode(texts[chunk]).value_lengths().to_numpy()
                    )
            return to_list_array(counts)

        doc_id = col("doc_id").cast("bigint")
        upsert_counts = upserts.select(
            doc_id,
            lit(False).alias("deleted"),
            octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
            count_tokens(text_or_empty()).alias("counts"),
            col("source").cast("string"),
            col("lang").cast("string"),
        )
        tombstones = deletes.select(doc_id, lit(True).alias("deleted"))
        changes = materialize(
            upsert_counts.unionByName(tombstones, allowMissingColumns=True)
        )
        max_change = F.max(struct(*changes.columns[1:])).alias("change")
        deduplicated = (
            changes.filter("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(max_change)
            .select("doc_id", "change.*")
        )
        return materialize(deduplicated.unionByName(changes.filter("doc_id IS NULL")))

    def _credits(self, changes: DataFrame) -> DataFrame:
        versions = array(*(lit(tokenizer.version) for tokenizer in self.tokenizers))
        counts = explode(map_from_arrays(versions, "counts")).alias(
            "tokenizer_version", "n_tokens"
        )
        n_docs = lit(1).cast("bigint").alias("n_docs")
        return changes.filter("NOT deleted").select(
            "doc_id", "source", "lang", n_docs, "n_bytes", counts
        )

    def _debits(self, changes: DataFrame) -> DataFrame:
        changed_ids = changes.select("doc_id")
        # The range filter is pushed down to the scan, so a batch of new, increasing ids skips every journal row group.
        min_id, max_id = changed_ids.agg(F.min("doc_id"), F.max("doc_id")).collect()[0]
        history = self._rows_of(self._runs()).filter(
            col("doc_id").between(lit(min_id), lit(max_id))
        )
        previous_counts = history.join(
            broadcast_if_small(changed_ids), "doc_id", "left_semi"
        )
        return previous_counts.withColumns(
            {column: -col(column) for column in _COUNT_COLUMNS}
        )

    def _runs(self) -> list[_Run]:
        version = get_latest_version(self.folder)
        return [_Run(*run) for run in version.note["runs"]] if version else []

    def _merged(self, runs: list[_Run], table: str) -> list[_Run]:
        """Compact the newest runs into ``table`` if a tier is full, cascading to larger tiers. Return the updated runs."""
        merge_start, n_batches = len(runs) - 1, 1
        while (tier_start := merge_start - self.fan_in + 1) >= 0 and runs[
            tier_start
        ].batches <= n_batches:
            merge_start = tier_start
            n_batches = sum(run.batches for run in runs[tier_start:])
        if n_batches == 1:
            return runs
        _aggregate_deltas(
            self._rows_of(runs[merge_start:]), ["doc_id", *_GROUP_COLUMNS]
        ).write.parquet((self.folder / table).path)
        return [*runs[:merge_start], _Run(table, n_batches)]

    def _rows_of(self, runs: Iterable[_Run]) -> DataFrame:
        return self._read(_JOURNAL_SCHEMA, (run.table for run in runs))

    def _read(self, schema: str, tables: Iterable[str]) -> DataFrame:
        paths = [(self.folder / table).path for table in tables]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )


def _aggregate_deltas(deltas: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Sum signed deltas per group and drop groups whose counts all net to zero."""
    sums = deltas.groupBy(*group_columns).agg(
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    )
    return sums.filter(" OR ".join(f"{column} != 0" for column in _COUNT_COLUMNS))

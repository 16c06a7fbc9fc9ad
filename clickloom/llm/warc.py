"""Web archives (WARC 1.1) stored as seekable Zstandard bundles, with an index of each record's frame and offset.

Each frame holds many complete records, which compresses far better than one record per frame, while fetching a page
still reads only one frame. Tasks write bundles directly to shared storage through Arrow file systems. Bundles are
named by content hash and visible only if listed in the index, so failed or retried tasks add no extra records.
"""

from __future__ import annotations

import hashlib
import itertools
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    nullif,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom.llm.corpus import text_or_empty, join_results
from clickloom.llm.seekable import FrameReader, FrameWriter
from clickloom.llm.texts import chunk_texts
from clickloom.plans.lookup import lookup_join
from clickloom.plans.storage import Location, ScratchTable, materialize
from clickloom.plans.workers import ship_package
from clickloom.session import get_max_parallelism
from clickloom.sources.output import new_version, require_latest_version

# Literals defined by the WARC specification.
_VERSION_LINE = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "original_id": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Frames roll over at ``frame_bytes`` of uncompressed records, and bundles at ``bundle_bytes`` of compressed frames."""

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 64 << 20
    level: int = 3


class WarcArchive:
    """A WARC archive stored under ``path``, as created by :meth:`write`."""

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        self.spark = spark
        self.folder = require_latest_version(Location(spark, path)).folder

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        path: str,
        min_revisit_bytes: int = 100,
        captured_at: datetime | None = None,
        layout: ArchiveLayout = ArchiveLayout(),
    ) -> WarcArchive:
        """Write one record per row of ``page_id``, ``url`` and ``html``. An existing archive is never overwritten.

        The payload is the UTF-8 encoded page, or empty if null. Identical payloads of at least ``min_revisit_bytes``
        are deduplicated: the page with the smallest id (nulls last, ties broken by url) is written as a response and
        the rest as revisits of it. Rows identical in all three columns produce identical records. A null url is
        written as ``about:blank``, and characters that are invalid in a URI are percent-encoded. A frame grows to fit
        an oversized page. Other columns are ignored, and empty input produces an archive with no bundles.
        """
        spark = pages.sparkSession
        ship_package(spark)
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        with new_version(
            Location(spark, path), {"captured_at": date}, only=True
        ) as target:
            bundles_dir = (target / "bundles").qualified()

            def write_bundles(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                chunks = (
                    batch[chunk].to_pylist()
                    for batch in batches
                    for chunk in chunk_texts(batch["payload"])
                )
                return _write_bundles(
                    itertools.chain.from_iterable(chunks), bundles_dir, date, layout
                )

            index = _build_captures(pages, min_revisit_bytes).mapInArrow(
                write_bundles, from_arrow_schema(_INDEX_SCHEMA)
            )
            index.write.parquet((target / "index").path)
        return cls(spark, path)

    def index(self) -> DataFrame:
        """Return each record's ``bundle`` and ``frame``, and its ``offset`` and ``length`` in the decompressed frame."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            (self.folder / "index").path
        )

    def records(self, payloads: bool = True) -> DataFrame:
        """Scan all records as stored, using the bundles' seek tables and verifying payload digests.

        A revisit has no payload; its ``original_id`` references the record that holds it.
        """
        bundles_dir = (self.folder / "bundles").qualified()

        def scan_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for name in (
                name for batch in batches for name in batch["bundle"].to_pylist()
            ):
                with _open_input_file(bundles_dir, name) as file:
                    reader = FrameReader(file)
                    for frame_index in range(len(reader)):
                        yield pa.RecordBatch.from_pylist(
                            list(_parse_records(reader.frame(frame_index), payloads)),
                            _RECORD_SCHEMA,
                        )

        bundle_names = (
            self.index()
            .select("bundle")
            .distinct()
            .repartition(get_max_parallelism(self.spark))
        )
        return bundle_names.mapInArrow(scan_bundles, from_arrow_schema(_RECORD_SCHEMA))

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return the :meth:`records` matching a table of ``record_id`` or ``page_id``, reading only their frames."""
        bundles_dir = (self.folder / "bundles").qualified()

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries = (entry for batch in batches for entry in batch.to_pylist())
            for name, bundle_entries in itertools.groupby(
                entries, itemgetter("bundle")
            ):
                with _open_input_file(bundles_dir, name) as file:
                    reader = FrameReader(file)
                    for frame_index, frame_entries in itertools.groupby(
                        bundle_entries, itemgetter("frame")
                    ):
                        frame = reader.frame(frame_index)
                        data = b"".join(
                            frame[entry["offset"] : entry["offset"] + entry["length"]]
                            for entry in frame_entries
                        )
                        yield pa.RecordBatch.from_pylist(
                            list(_parse_records(data, payloads=True)), _RECORD_SCHEMA
                        )

        matched_df = self.index().join(keys_df.distinct(), keys_df.columns, "left_semi")
        sorted_df = matched_df.repartition(
            get_max_parallelism(self.spark), "bundle"
        ).sortWithinPartitions("bundle", "frame", "offset")
        return sorted_df.mapInArrow(read_records, from_arrow_schema(_RECORD_SCHEMA))

    def pages(self, payloads: bool = True) -> DataFrame:
        """Return the :meth:`records`, giving each revisit its response's payload and page id (as ``refers_to``)."""
        records = ScratchTable(self.records(payloads), "records").rows
        payload_columns = ["payload_digest", "payload_bytes", "payload"]
        responses = records.where("original_id IS NULL")
        revisits = records.where("original_id IS NOT NULL")
        originals = materialize(
            responses.select(
                col("record_id").alias("original_id"),
                col("page_id").alias("refers_to"),
                *payload_columns,
            )
            .join(revisits.select("original_id").distinct(), "original_id", "left_semi")
            .dropDuplicates(["original_id"])
        )
        resolved = lookup_join(
            revisits.drop(*payload_columns), originals, ["original_id"]
        )
        return responses.unionByName(resolved, allowMissingColumns=True)


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with its payload and digest. For duplicate payloads, ``original`` is the canonical page."""
    page_id = col("page_id").cast("bigint")
    url = coalesce(nullif(col("url").cast("string"), lit("")), lit("about:blank"))
    page = struct(
        page_id.isNull().alias("unnamed"), page_id.alias("id"), url.alias("url")
    )
    captures = pages.select(
        page.alias("page"), text_or_empty("html").cast("binary").alias("payload")
    )
    captures = captures.withColumn("digest", sha2("payload", 256))
    originals = (
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy(col("digest").alias("key"))
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    return join_results(
        captures, col("digest"), materialize(originals.drop("copies"))
    ).select("row.*", "original")


def _make_record_id(*key_parts) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn


def _serialize_record(
    record_type: str, record_id: str, date: str, fields: dict, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        **fields,
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([_VERSION_LINE, *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _serialize_page_record(capture: dict, date: str) -> tuple[str, bytes]:
    page, original, payload, digest = itemgetter(
        "page", "original", "payload", "digest"
    )(capture)
    record_id = _make_record_id(page["id"], page["url"], digest)
    fields = {
        "WARC-Target-URI": quote(page["url"], string.punctuation),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original in (None, page):
        return record_id, _serialize_record(
            "response", record_id, date, fields, http_header + payload
        )
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{_make_record_id(original['id'], original['url'], digest)}>",
        "WARC-Refers-To-Target-URI": quote(original["url"], string.punctuation),
        "WARC-Refers-To-Date": date,
    }
    return record_id, _serialize_record("revisit", record_id, date, fields, http_header)


def _build_frames(
    captures: Iterable[dict], date: str, frame_bytes: int
) -> Iterator[tuple[bytearray, list[dict]]]:
    frame, entries = bytearray(), []
    for capture in captures:
        record_id, record = _serialize_page_record(capture, date)
        entry = {
            "record_id": record_id,
            "page_id": capture["page"]["id"],
            "offset": len(frame),
            "length": len(record),
        }
        entries.append(entry)
        frame += record
        if len(frame) >= frame_bytes:
            yield frame, entries
            frame, entries = bytearray(), []
    if entries:
        yield frame, entries


def _write_bundles(
    captures: Iterable[dict], directory: str, date: str, layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    """Write the captures to bundles, yielding each bundle's index rows once it has been fully written."""
    frames = _build_frames(captures, date, layout.frame_bytes)
    for bundle_index, (first_frame, first_entries) in enumerate(frames):
        writer = FrameWriter(layout.level)
        index_batches = []
        info_block = b"software: clickloom\r\nformat: WARC File Format 1.1\r\n"
        info_id = _make_record_id("warcinfo", first_entries[0]["record_id"])
        writer.add(
            _serialize_record(
                "warcinfo",
                info_id,
                date,
                {"Content-Type": "application/warc-fields"},
                info_block,
            )
        )
        for frame, entries in itertools.chain([(first_frame, first_entries)], frames):
            frame_index = writer.add(frame)
            index_batches.append(
                pa.RecordBatch.from_pylist(
                    [entry | {"frame": frame_index} for entry in entries], _INDEX_SCHEMA
                )
            )
            if writer.size >= layout.bundle_bytes:
                break
        name = _publish_file(
            writer.finish(),
            directory,
            f"{TaskContext.get().partitionId():06d}-{bundle_index:04d}",
        )
        for batch in index_batches:
            yield batch.set_column(
                _INDEX_SCHEMA.get_field_index("bundle"),
                "bundle",
                pa.repeat(name, len(batch)),
            )


def _resolve_file_system(directory: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(directory, "/:@"))


def _publish_file(content: bytearray, directory: str, prefix: str) -> str:
    fs, path = _resolve_file_system(directory)
    name = f"{prefix}-{hashlib.sha256(content).hexdigest()[:24]}.warc.zst"
    temp_path = f"{path}/_{uuid.uuid4().hex}"
    fs.create_dir(path)
    with fs.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    fs.move(temp_path, f"{path}/{name}")
    return name


def _open_input_file(directory: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_file_system(directory)
    return fs.open_input_file(f"{path}/{name}")


def _parse_records(data: bytes, payloads: bool) -> Iterator[dict]:
    """Parse concatenated WARC records, yielding only responses and revisits."""
    position = 0
    while position < len(data):
        header_end = data.index(_BLANK_LINE, position)
        version, *lines = data[position:header_end].decode().split("\r\n")
        if version != _VERSION_LINE:
            raise ValueError(f"no record begins at byte {position}")
        fields = dict(line.split(": ", 1) for line in lines)
        start = header_end + len(_BLANK_LINE)
        end = start + int(fields["Content-Length"])
        position = end + len(_BLANK_LINE)
        if fields["WARC-Type"] in ("response", "revisit"):
            yield _build_record_row(
                fields,
                data[data.index(_BLANK_LINE, start) + len(_BLANK_LINE) : end],
                payloads,
            )


def _build_record_row(fields: dict[str, str], payload: bytes, payloads: bool) -> dict:
    record = {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
    }
    if record["record_type"] == "revisit":
        return record | {"original_id": fields["WARC-Refers-To"].strip("<>")}
    if hashlib.sha256(payload).hexdigest() != record["payload_digest"]:
        raise ValueError(
            f"the payload of {record['record_id']} does not match its digest"
        )
    return record | {
        "payload_bytes": len(payload),
        "payload": payload if payloads else None,
    }

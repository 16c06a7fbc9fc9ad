import hashlib
import io
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from clickloom.llm import queries
from clickloom.llm.seekable import FrameReader, FrameWriter
from clickloom.llm.warc import WarcArchive, ArchiveLayout
from clickloom.sources.tables import create_local_df
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, add_conflicting_columns

SCHEMA = "page_id BIGINT, url STRING, html STRING"
# Synthetic page content that mimics a WARC record boundary and header.
FAKE_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\n"
)
ROWS = [
    *((n, f"https://example.org/{n}", generate_text(n, 200)) for n in range(40)),
    *((n, None, "é" * 50) for n in (52, 50, None, 51)),
    *((n, "https://example.org/ü x\r\nWARC-Type: revisit", "x" * 99) for n in (60, 61)),
    (70, "", FAKE_WARC_HEADER),
    *((page_id, None, html) for page_id, html in EDGE_CASE_ROWS),
    (9999, None, generate_text(9008)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("archives") / "with space"


@pytest.fixture(scope="module")
def archive(large, folder):
    pages_df = add_conflicting_columns(create_local_df(large, ROWS, SCHEMA))
    return WarcArchive.write(
        pages_df, str(folder), layout=ArchiveLayout(frame_bytes=3000, bundle_bytes=2000)
    )


def test_pages_round_trip_with_duplicate_payloads_as_revisits(archive):
    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        refers_to = (
            50
            if html == "é" * 50 and page_id != 50
            else 9008 if page_id == 9999 else None
        )
        record_type = "revisit" if refers_to else "response"
        return (
            page_id,
            payload,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            refers_to,
        )

    actual_df = archive.pages().select(
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert_rows_equal(actual_df, [build_expected_row(*row) for row in ROWS])


def test_bundles_are_valid_zstandard_and_index_offsets_locate_records(archive, folder):
    index_entries = archive.index().collect()
    assert (
        len(index_entries) == len(ROWS)
        and max(row.frame for row in index_entries) > 1
        and max(row.offset for row in index_entries) > 0
    )
    for entry in index_entries:
        content = (folder / "v000001" / "bundles" / entry.bundle).read_bytes()
        num_frames, _, magic = struct.unpack("<IBI", content[-9:])
        assert magic == 0x8F92EAB1
        assert struct.unpack_from("<II", content, -17 - 12 * num_frames) == (
            0x184D2A5E,
            12 * num_frames + 9,
        )
        compressed_sizes, decompressed_sizes, _ = zip(
            *struct.iter_unpack("<III", content[-9 - 12 * num_frames : -9])
        )
        frame = zstandard.decompress(
            content[sum(compressed_sizes[: entry.frame]) :][
                : compressed_sizes[entry.frame]
            ]
        )
        record = frame[entry.offset :][: entry.length]
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and f"WARC-Record-ID: <{entry.record_id}>".encode() in record
        )
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(io.BytesIO(content), read_across_frames=True)
            .read()
        )
        assert len(decompressed) == sum(decompressed_sizes) and decompressed[
            sum(decompressed_sizes[: entry.frame]) :
        ].startswith(frame)


def test_fetches_records_by_id(large, archive):
    record_ids_df = archive.index().where("page_id IN (7, 60, 70)").select("record_id")
    expected = [
        ("https://example.org/7", generate_text(7, 200).encode()),
        ("https://example.org/%C3%BC%20x%0D%0AWARC-Type:%20revisit", b"x" * 99),
        ("about:blank", FAKE_WARC_HEADER.encode()),
    ]
    assert_rows_equal(archive.fetch(record_ids_df).select("url", "payload"), expected)


def test_ignores_orphan_bundle_from_failed_task(archive, folder):
    bundle = next((folder / "v000001" / "bundles").glob("*.warc.zst"))
    bundle.with_name("orphan.warc.zst").write_bytes(bundle.read_bytes())
    assert archive.records(payloads=False).count() == len(ROWS)


def test_write_accepts_empty_input_and_rejects_overwrite(spark, tmp_path):
    assert (
        WarcArchive.write(create_local_df(spark, [], SCHEMA), str(tmp_path))
        .pages()
        .isEmpty()
    )
    with pytest.raises(FileExistsError):
        WarcArchive.write(create_local_df(spark, ROWS[:1], SCHEMA), str(tmp_path))


def test_corruption_is_detected_and_other_frames_remain_readable():
    writer = FrameWriter(level=3)
    writer.add(b"first")
    writer.add(b"second")
    content = bytes(writer.finish())
    reader = FrameReader(pa.BufferReader(content.replace(b"first", b"frist")))
    assert reader.frame(1) == b"second"
    with pytest.raises(ValueError, match="does not match"):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(content[:-1]))


def test_archived_pages_match_sql(spark, small_tables):
    assert_matches_sql(
        queries.archived_pages(spark, small_tables),
        small_tables,
        queries.PAGE_RECORDS_SQL,
    )


def test_unique_payloads_are_written_without_shuffle(large, tmp_path):
    html_expr = "repeat(concat(IF(id % 50 = 0, 0, id), ' '), 100) AS html"
    pages_df = large.range(0, 600, numPartitions=3).selectExpr(
        "id AS page_id", "string(id) AS url", html_expr
    )
    archive = WarcArchive.write(pages_df, str(tmp_path))
    unique_entries = archive.index().where("page_id % 50 > 0").toPandas()
    assert len(unique_entries) == 588 and unique_entries.groupby(
        unique_entries.page_id // 200
    ).bundle.nunique().tolist() == [1, 1, 1]
    revisits_df = archive.records(payloads=False).where("record_type = 'revisit'")
    assert_rows_equal(
        revisits_df.select("page_id"), [(page_id,) for page_id in range(50, 600, 50)]
    )
